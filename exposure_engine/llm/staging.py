"""Tables that a job writes once to the cluster's shared folder and reads back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.session import new_run_folder

# Shuffle files are removed as soon as a query ends. Python tasks get few rows at once, because
# both they and Spark hold a whole batch of texts.
_WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """The settings under which tables are stored."""
    before = {name: spark.conf.get(name, None) for name in _WHILE_STORING}
    for name, value in _WHILE_STORING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """`df` as a table in the shared folder: computed once, read by every later step.

    A lost executor costs only a re-read, and the shuffles that made the table are freed.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    with storing(spark):
        df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StoredParts:
    """A table in the shared folder that is written in several steps. Without any, it is empty."""

    def __init__(self, spark: SparkSession, label: str, schema: str) -> None:
        self._spark, self._schema, self._path = spark, schema, new_run_folder(spark, label)
        spark.createDataFrame([], schema).write.parquet(self._path)

    def add(self, rows: DataFrame) -> None:
        with storing(self._spark):
            rows.write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)
