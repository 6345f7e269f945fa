"""Reading the tracking logs with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposure_engine.sources.schemas import DIMENSION_TABLES, OPTIONAL_TABLES, SOURCE_SCHEMAS

# Largest dimension we are willing to ship to every executor. The dimensions have a
# fixed size (hundreds of rows); anything beyond this joins by shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(table: str, actual: StructType, declared: StructType) -> None:
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        have = found.get(f.name.lower())
        if have is None:
            problems.append(f"missing column {f.name}")
        elif have != f.dataType:
            problems.append(f"{f.name} is {have.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, path: str, table: str, schema: StructType | None = None, verify: bool = False
) -> DataFrame:
    """Read one Parquet table with its declared schema.

    Spark fails the scan when a stored column has another type. With verify, the
    Parquet footer schema is checked first, which also fails on a missing column
    (a declared-schema read alone would return nulls for it); the check reads
    footers only, never data.
    """
    declared = schema or SOURCE_SCHEMAS[table]
    if verify:
        check_schema(table, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce a frame to a declared stage schema: the declared columns, by name, cast to their types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True if df holds at most max_rows rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


@dataclass
class Sources:
    """The twelve tracking tables of one data set, read lazily.

    Dimensions are size-checked once (a bounded count) and only then broadcast to the
    joins that use them. A dimension beyond the bound is joined unhinted, and Spark
    plans a shuffle join or converts it at run time under AQE.
    """

    tables: Mapping[str, DataFrame]
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    _small: dict[str, bool] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def broadcastable(self, name: str) -> bool:
        if name not in DIMENSION_TABLES:
            return False
        if name not in self._small:
            self.check_dimensions()
        return self._small.get(name, False)

    def check_dimensions(self) -> None:
        """Size-check every loaded dimension in one job: at most max_broadcast_rows + 1 rows each are read."""
        names = [n for n in DIMENSION_TABLES if n in self.tables and n not in self._small]
        if not names:
            return
        probes = [self.tables[n].limit(self.max_broadcast_rows + 1).select(F.lit(n).alias("t")) for n in names]
        union = probes[0]
        for p in probes[1:]:
            union = union.unionAll(p)
        counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        for n in names:
            self._small[n] = counts.get(n, 0) <= self.max_broadcast_rows

    def as_broadcast(self, name: str, df: DataFrame) -> DataFrame:
        """df, derived from dimension `name` by filters and projections, hinted for broadcast
        when that dimension passed its size check."""
        return F.broadcast(df) if self.broadcastable(name) else df

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy with one table replaced, for example by a streamed or filtered version."""
        tables = dict(self.tables)
        tables[name] = df
        return Sources(tables, self.max_broadcast_rows, dict(self._small))


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_sources(
    spark: SparkSession,
    root: str,
    tables: tuple[str, ...] | None = None,
    locations: Mapping[str, str] | None = None,
    verify: bool = True,
) -> Sources:
    """Read the tracking tables found under root (one ``<name>.parquet`` each) with their
    declared schemas.

    ``locations`` may point individual tables elsewhere. Only the requested tables are
    opened; by default, all but the optional ones. Their footer schemas are checked against the declarations unless verify is off.
    """
    names = tables or tuple(n for n in SOURCE_SCHEMAS if n not in OPTIONAL_TABLES)
    locations = locations or {}
    frames = {n: read_table(spark, locations.get(n, table_path(root, n)), n, verify=verify) for n in names}
    return Sources(frames)
