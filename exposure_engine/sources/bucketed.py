"""Stored tables that are kept current by changing only the hash buckets that new rows touch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposure_engine.session import FileSystem
from exposure_engine.sources.manifest import Manifest

KEEP_STATES = 3  # so readers that started on an earlier state can finish
MOST_PARTS = 8  # of one bucket, before they are put together

_BUCKET = "__bucket"


def _parts(folders: dict, bucket: int | str) -> list[str]:
    """A bucket's folders. Older manifests name one, as text."""
    parts = folders.get(str(bucket), [])
    return [parts] if isinstance(parts, str) else parts


class BucketedTable:
    """Rows dealt into buckets by the hash of one column, each bucket in folders of its own.

    A change writes new folders for the buckets it touches; then the manifest names them, in one
    atomic step. They take the place of a bucket's earlier folders, or are added to them. Choose
    so many buckets that one fits into a task.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, bucket_by: str, buckets: int) -> None:
        self.spark, self.schema, self.bucket_by, self.buckets = spark, schema, bucket_by, buckets
        self.folder = folder.rstrip("/")
        self._manifest = Manifest(spark, f"{self.folder}/_manifest")
        self._replaced: list[list[str]] = []  # folders that this object wrote and replaced, by change
        self._written: set[str] = set()

    def read(self, only: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        folders = self._manifest.read()
        paths = [f"{self.folder}/{part}" for b in (folders if only is None else only) for part in _parts(folders, b)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")

    def touched_by(self, keys: DataFrame) -> list[int]:
        """The buckets of the keys in column `bucket_by`; at most `buckets` numbers reach the driver."""
        return sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())

    def _write(self, rows: DataFrame, tasks: int) -> dict[str, list[str]]:
        """Write rows to new folders, one for each of their buckets, which nothing refers to yet."""
        state = f"rows/{uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.fieldNames()).withColumn(_BUCKET, self._bucket()).repartition(tasks, _BUCKET)
        dealt.write.partitionBy(_BUCKET).parquet(f"{self.folder}/{state}")
        names = FileSystem(self.spark).list_dirs(f"{self.folder}/{state}")
        new = {name.split("=")[1]: [f"{state}/{name}"] for name in names if name.startswith(_BUCKET)}
        self._written.update(part for parts in new.values() for part in parts)
        return new

    def replace(self, rows: DataFrame, touched: list[int]) -> None:
        """Make `rows` the whole content of the touched buckets."""
        if not touched:
            return
        new = self._write(rows, len(touched))
        old: list[str] = []

        def edit(folders: dict) -> dict:
            old[:] = [part for b in touched for part in _parts(folders, b)]
            return {b: parts for b, parts in folders.items() if int(b) not in touched} | new

        self._manifest.change(edit)
        self._replaced.append([f for f in old if f in self._written])
        while len(self._replaced) > KEEP_STATES:
            for unused in self._replaced.pop(0):
                FileSystem(self.spark).delete_own(f"{self.folder}/{unused}")

    def append(self, rows: DataFrame) -> list[int]:
        """Add `rows` to their buckets, whose other rows are not read. Returns the buckets.

        Rows that a bucket has already are stored again, until it has more than MOST_PARTS parts:
        then these are put together, without repeats.
        """
        new = self._write(rows, self.buckets)
        if not new:
            return []
        folders = self._manifest.change(lambda folders: folders | {b: _parts(folders, b) + parts for b, parts in new.items()})
        crowded = [int(b) for b in new if len(folders[b]) > MOST_PARTS]
        if crowded:
            self.replace(self.read(crowded).distinct(), crowded)
        return sorted(map(int, new))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of `changes` by merge(their rows, changes). Returns the buckets."""
        touched = self.touched_by(changes)
        self.replace(merge(self.read(touched), changes), touched)
        return touched
