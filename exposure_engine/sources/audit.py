"""The run audit: one logical row per run, kept in an append-only table.

A run opens its row with completed 0 before its first stage and records counts and
stage minutes after every stage; each record appends a new version of the row, so
earlier rows are never rewritten and a stopped run's row stays at completed 0. A run's
current state is its latest version.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from exposure_engine.session import FileSystem
from exposure_engine.sources.schemas import RUN_AUDIT
from exposure_engine.spec import ExperimentSpec

AUDIT_LOG = StructType(
    RUN_AUDIT.fields + [StructField("version", IntegerType(), True), StructField("logged_at", TimestampNTZType(), True)]
)


def minute_boundaries_between(start: dt.datetime, end: dt.datetime) -> int:
    """Minute boundaries crossed from start to end (10:00:59 -> 10:01:01 is 1)."""
    def minute(t: dt.datetime) -> int:
        return int(t.replace(second=0, microsecond=0).timestamp() // 60)

    return max(0, minute(end) - minute(start))


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every run row."""
    if not FileSystem(spark).exists(path):
        return spark.createDataFrame([], AUDIT_LOG)
    return spark.read.schema(AUDIT_LOG).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every run: its latest version."""
    log = read_audit_log(spark, path)
    latest = log.groupBy("run_id").agg(F.max_by(F.struct(*RUN_AUDIT.fieldNames()), F.col("version")).alias("r"))
    return latest.select("r.*")


def next_run_id(spark: SparkSession, path: str) -> int:
    """An id above every logged run: the current time in microseconds, or one above the last id."""
    last = read_audit_log(spark, path).agg(F.max("run_id")).first()[0]
    now = time.time_ns() // 1000
    return now if last is None or now > last else last + 1


@dataclass
class RunAudit:
    spark: SparkSession
    path: str
    row: dict
    version: int = 0
    marks: dict = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, spec: ExperimentSpec, run_id: int | None = None, write: bool = True
    ) -> "RunAudit":
        rid = run_id if run_id is not None else next_run_id(spark, path)
        row = {f: None for f in RUN_AUDIT.fieldNames()}
        row.update(
            run_id=rid,
            feature_id=spec.feature_id,
            startdate=spec.start_date,
            enddate=spec.end_date,
            fvt=spec.mode_code,
            xday=spec.xday,
            pages=spec.pages_text if spec.pages_text is not None else (",".join(map(str, spec.pages)) or None),
            completed=0,
            time_subsession=0,
            time_pagespots_filters=0,
            time_visitor_table=0,
            time_table_creation=0,
        )
        audit = cls(spark, path, row)
        if write:
            audit._append()
        return audit

    @property
    def run_id(self) -> int:
        return self.row["run_id"]

    def _next_version(self) -> tuple:
        self.version += 1
        return tuple([self.row[f] for f in RUN_AUDIT.fieldNames()] + [self.version, dt.datetime.now()])

    def _append(self) -> None:
        write_versions(self.spark, self.path, [self])


    def record(self, **fields) -> None:
        unknown = set(fields) - set(self.row)
        if unknown:
            raise KeyError(f"unknown audit fields {sorted(unknown)}")
        self.row.update(fields)
        self._append()


def write_versions(spark: SparkSession, path: str, audits: list[RunAudit]) -> None:
    """Append the next version of several runs' rows in one write."""
    rows = [a._next_version() for a in audits]
    spark.createDataFrame(rows, AUDIT_LOG).coalesce(1).write.mode("append").parquet(path)
