"""The subsession stage and the visitor table, kept current as tracking rows arrive.

Each batch of rows changes only what it concerns. Its tracking records are put together from
the stored logs, and their combinations are merged into the stored stage by subsession. The
visitors of those subsessions are then attributed anew from all their stored subsessions: their
published rows are updated, added, or removed when a visitor turns out to be excluded. Stored
tables are bucketed, by tracking record or visitor. New rows are added to the buckets of the logs;
of the stage and the visitors, only touched buckets are rewritten.

Rows may arrive in any order, however late, and repeatedly. A batch that is replayed after a
crash changes nothing, because every step merges the same values again. Readers see each table
before or after a batch, never in between.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.operators import exposures, incremental
from exposure_engine.operators.reports import publication_changes
from exposure_engine.plans.visitor_table import page_filtered_stage, published_rows, visitor_stage
from exposure_engine.session import FileSystem
from exposure_engine.sources.bucketed import BucketedTable
from exposure_engine.sources.schemas import SOURCE_SCHEMAS, STORED_STAGE, VISITOR_TABLE
from exposure_engine.sources.tables import Sources
from exposure_engine.spec import ExperimentSpec
from exposure_engine.streaming.logs import read_stream, run_to_end

RECORD_LOGS = ("assignments", "assignment_variants", "touches")
_RECORD = "treatment_tracking_id"


class MaintainedExposures:
    """The stage and published visitors of one experiment (or all) under `folder`.

    Logs named in `streamed` arrive in batches; `sources` holds the other tables as they stand.
    """

    def __init__(
        self, spark: SparkSession, sources: Sources, spec: ExperimentSpec, folder: str,
        streamed: tuple[str, ...] = RECORD_LOGS, buckets: int = 64,
    ) -> None:
        self.spark, self.sources, self.spec, self.folder = spark, sources, spec, folder
        # Rows of a log that streams alone meet the other logs' rows as they arrive, so they needn't be kept.
        stored = streamed if len(streamed) > 1 else ()
        self._logs = {t: BucketedTable(spark, f"{folder}/{t}", SOURCE_SCHEMAS[t], _RECORD, buckets) for t in stored}
        self._stage = BucketedTable(spark, f"{folder}/stage", STORED_STAGE, "real_visitor_id", buckets)
        self._visitors = BucketedTable(spark, f"{folder}/visitors", VISITOR_TABLE, "visitor_id", buckets)

    def stage(self) -> DataFrame:
        return exposures.stage_columns(self._stage.read())

    def visitors(self) -> DataFrame:
        return self._visitors.read()

    def _relevant(self, log: str, rows: DataFrame) -> DataFrame:
        if log == "assignments":
            return rows.where(exposures.is_counted(self.spec))
        if self.spec.feature_id is None:
            return rows
        if log == "touches":
            return rows.where(F.col("feature_id") == self.spec.feature_id)
        variants = exposures.experiment_variants(self.sources.variants, self.spec.feature_id)
        return rows.join(self.sources.as_broadcast("variants", variants.select("feature_value_id")), "feature_value_id", "left_semi")

    def apply(self, arrived: dict[str, DataFrame]) -> None:
        """Bring newly arrived rows of the streamed logs into the stored tables."""
        with self.changes_of(arrived) as changes:
            self._refresh(changes)

    @contextmanager
    def changes_of(self, arrived: dict[str, DataFrame]) -> Iterator[DataFrame]:
        """The stage rows that newly arrived rows bring about, to be merged into a stored stage."""
        relevant = {log: self._relevant(log, rows) for log, rows in arrived.items()}
        buckets: set[int] = set()
        for log in self._logs.keys() & relevant.keys():
            buckets.update(self._logs[log].append(relevant[log].distinct()))
        # A stored table is read in as many tasks as its size asks for; a cached one keeps every
        # shuffle partition, however small, and passes them on to each step that reads it.
        changed = f"{self.folder}/changed/{uuid.uuid4().hex}"
        stage = incremental.stage_with_variants(self._sources_of(relevant, sorted(buckets)), self.spec)
        stage.write.parquet(changed)
        yield self.spark.read.schema(stage.schema).parquet(changed)
        FileSystem(self.spark).delete_own(changed)

    def _sources_of(self, arrived: dict[str, DataFrame], buckets: list[int]) -> Sources:
        """The sources with only the tracking records that have arrived, which lie in `buckets` of the stored logs."""
        records = reduce(DataFrame.union, [rows.select(_RECORD) for rows in arrived.values()]).distinct()
        current = self.sources
        for log in RECORD_LOGS:
            if log in arrived and log not in self._logs:
                current = current.with_table(log, arrived[log])
                continue
            rows = self._logs[log].read(buckets) if log in self._logs else self.sources.tables[log]
            current = current.with_table(log, rows.join(records, _RECORD, "left_semi"))
        return current

    def _refresh(self, changes: DataFrame) -> None:
        """Merge changed subsessions into the stage, then attribute their visitors anew."""
        buckets = self._stage.update(changes, incremental.merge_stages)
        visitors = changes.select("real_visitor_id").distinct()
        stage = self._stage.read(buckets).join(visitors, "real_visitor_id", "left_semi")
        others = self._visitors.read(buckets).join(visitors.withColumnRenamed("real_visitor_id", "visitor_id"), "visitor_id", "left_anti")
        self._visitors.replace(others.unionByName(self._published(stage)), buckets)

    def _published(self, stage: DataFrame) -> DataFrame:
        attributed = visitor_stage(page_filtered_stage(stage, self.sources, self.spec), self.sources, self.spec)
        return published_rows(attributed, self.sources)

    def visitors_with(self, stage: DataFrame) -> DataFrame:
        """Published rows of the visitors in `stage` (see `changes_of`), as if its exposures counted, too."""
        own = self._stage.read().join(stage.select("real_visitor_id").distinct(), "real_visitor_id", "left_semi")
        return self._published(incremental.merge_stages(own, stage))


def run_on_arrivals(
    spark: SparkSession, inputs: dict[str, str], checkpoint: str, apply: Callable[[dict[str, DataFrame]], None],
    files_per_trigger: int | None = None,
) -> None:
    """Apply every batch of files that has arrived in the logs' input folders since the checkpoint."""
    logs = [read_stream(spark, folder, log, files_per_trigger).withColumn("log", F.lit(log)) for log, folder in inputs.items()]
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)

    def of_batch(batch: DataFrame, _: int) -> None:
        batch.persist()
        apply({log: batch.where(F.col("log") == log).select(*SOURCE_SCHEMAS[log].fieldNames()) for log in inputs})
        batch.unpersist()

    run_to_end(arriving.writeStream.foreachBatch(of_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


class LateTouchEffect:
    """What touches that arrive long after their assignment change in the published tables.

    The published visitors are maintained without late touches. Exposures by late touches are a
    stage of their own, and the visitors they concern are also published with them; all others
    are the same either way. A touch is late if it was created more than `grace` after the first
    assignment of its tracking record. All touches of a batch meet the other tables together, and
    only the resulting stage rows are told apart.
    """

    def __init__(self, spark: SparkSession, sources: Sources, spec: ExperimentSpec, folder: str, grace: dt.timedelta, buckets: int = 64) -> None:
        self.spark, self.folder, self._buckets = spark, folder, buckets
        apart = spec.replace(touch_groups=("on_time",))
        self._on_time = MaintainedExposures(spark, sources, apart, f"{folder}/on_time", ("touches",), buckets)
        self._late = BucketedTable(spark, f"{folder}/late", STORED_STAGE, "real_visitor_id", buckets)
        self._revised = BucketedTable(spark, f"{folder}/revised", VISITOR_TABLE, "visitor_id", buckets)
        deadline = F.min("recorded_date") + F.make_dt_interval(secs=F.lit(grace.total_seconds()))
        self._deadlines = sources.assignments.groupBy(_RECORD).agg(deadline.alias("deadline"))

    def apply(self, arrived: dict[str, DataFrame]) -> None:
        touches = arrived["touches"]
        timed = f"{self.folder}/timed/{uuid.uuid4().hex}"
        on_time = F.coalesce(F.col("created") <= F.col("deadline"), F.lit(False))
        judged = touches.join(self._deadlines, _RECORD).select(*touches.columns, on_time.alias("on_time"))
        judged.write.parquet(timed)
        rows = self.spark.read.schema(judged.schema).parquet(timed)
        with self._on_time.changes_of({"touches": rows}) as changes:
            self._on_time._refresh(changes.where("on_time"))
            self._late.update(changes.where("not on_time"), incremental.merge_stages)
        self._revised.replace(self._on_time.visitors_with(self._late.read()), list(range(self._buckets)))
        FileSystem(self.spark).delete_own(timed)

    def changes(self) -> DataFrame:
        """Per experiment: visitors published either way, and how many the late touches changed, added or removed."""
        before, concerned = self._on_time.visitors(), self._late.read().select(F.col("real_visitor_id").alias("visitor_id")).distinct()
        return publication_changes(before, before.join(concerned, "visitor_id", "left_anti").unionByName(self._revised.read()))
