"""Publishing one experiment's visitor table, replacing the previous result.

Every run writes a new version, ``<root>/test_id=<id>/run=<run>/``, as Parquet files without a
test_id column. One manifest under the root says which version of each experiment readers get.
It is switched in one atomic step, for all experiments of a run together. So a run that stops
anywhere leaves the earlier results readable, an empty result replaces like any other, and
readers can be returned to an earlier version without computing it again.

The newest `keep` versions stay listed. Files of older ones are deleted if this process wrote
them; those of earlier processes are left for the owner of the root to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_engine.session import FileSystem
from exposure_engine.sources.manifest import Manifest
from exposure_engine.sources.schemas import VISITOR_TABLE

KEEP_VERSIONS = 3
FILES_PER_EXPERIMENT = 16  # at most, when all experiments are written at once

_written: set[str] = set()  # version folders written by this process


def _manifest(spark: SparkSession, root: str) -> Manifest:
    return Manifest(spark, f"{root.rstrip('/')}/_manifest")


def _switch(spark: SparkSession, root: str, folders: dict[int, str], keep: int) -> None:
    """Make these folders the newest versions of their experiments, then delete what is no longer listed."""
    root = root.rstrip("/")
    _written.update(f"{root}/{folder}" for folder in folders.values())
    dropped: list[str] = []

    def edit(content: dict) -> dict:
        dropped.clear()
        for feature_id, folder in folders.items():
            entry = content.setdefault(str(feature_id), {"newest": 0, "stored": {}})
            entry["newest"] += 1
            entry["current"] = entry["newest"]
            entry["stored"][str(entry["newest"])] = folder
            old = sorted(entry["stored"], key=int)[:-keep]
            dropped.extend(f"{root}/{entry['stored'].pop(version)}" for version in old)
        return content

    _manifest(spark, root).change(edit)
    for folder in _written.intersection(dropped):
        FileSystem(spark).delete_own(folder)
        _written.discard(folder)


def publish_visitors(
    spark: SparkSession, published: DataFrame, root: str, feature_id: int, run_id: int, keep: int = KEEP_VERSIONS
) -> None:
    """Replace experiment feature_id's result under root with these rows, even when there are none."""
    folder = f"test_id={feature_id}/run={run_id}"
    published.where(F.col("test_id") == feature_id).drop("test_id").write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{folder}")
    _switch(spark, root, {feature_id: folder}, keep)


def publish_experiments(
    spark: SparkSession, published: DataFrame, root: str, feature_ids: list[int], run_id: int, keep: int = KEEP_VERSIONS
) -> None:
    """Replace the result of every listed experiment with its rows from one multi-experiment result.

    The rows are written once, partitioned by test_id; experiments without rows get an
    empty version with the full schema.
    """
    fs = FileSystem(spark)
    root = root.rstrip("/")
    staging = f"{root}/_staging/{run_id}"
    part = F.pmod(F.xxhash64("visitor_id"), F.lit(FILES_PER_EXPERIMENT))
    published.repartition("test_id", part).write.mode("errorifexists").partitionBy("test_id").parquet(staging)
    written = set(fs.list_dirs(staging))
    empty = published.where(F.lit(False)).drop("test_id")
    folders = {}
    for feature_id in feature_ids:
        folders[feature_id] = f"test_id={feature_id}/run={run_id}"
        if f"test_id={feature_id}" in written:
            fs.mkdirs(f"{root}/test_id={feature_id}")
            fs.rename(f"{staging}/test_id={feature_id}", f"{root}/{folders[feature_id]}")
        else:
            empty.write.mode("errorifexists").parquet(f"{root}/{folders[feature_id]}")
    _switch(spark, root, folders, keep)


def return_to_version(spark: SparkSession, root: str, feature_id: int, version: int) -> None:
    """Give readers a stored earlier (or later) version of an experiment's result, as it was published."""

    def edit(content: dict) -> dict:
        entry = content.get(str(feature_id), {"stored": {}})
        if str(version) not in entry["stored"]:
            raise ValueError(f"version {version} of experiment {feature_id} is not stored; stored are {sorted(entry['stored'], key=int)}")
        entry["current"] = version
        return content

    _manifest(spark, root).change(edit)


def stored_versions(spark: SparkSession, root: str, feature_id: int) -> tuple[dict[int, str], int | None]:
    """Folders of an experiment's stored versions, and the version that readers get."""
    entry = _manifest(spark, root).read().get(str(feature_id), {"stored": {}})
    return {int(v): f"{root.rstrip('/')}/{folder}" for v, folder in entry["stored"].items()}, entry.get("current")


def read_published(spark: SparkSession, root: str, feature_id: int | None = None, version: int | None = None) -> DataFrame:
    """Published rows under root (of one experiment, or all), with the declared 21 columns.

    `version` reads a stored version of one experiment instead of the current one.
    """
    content = _manifest(spark, root).read()
    wanted = content if feature_id is None else {k: v for k, v in content.items() if k == str(feature_id)}
    folders = [f"{root.rstrip('/')}/{entry['stored'][str(version or entry['current'])]}" for entry in wanted.values()]
    if not folders:
        raise FileNotFoundError(f"nothing published under {root}" + ("" if feature_id is None else f" for experiment {feature_id}"))
    return spark.read.schema(VISITOR_TABLE).option("basePath", root).parquet(*folders).select(*VISITOR_TABLE.fieldNames())
