"""Session helpers: building a session and finding the shared folder jobs may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library is written for. AQE re-plans joins and coalesces
# partitions at run time and splits skewed join partitions. Streaming state (the exact
# repeat removal keeps every distinct row) lives in RocksDB on local disk, with
# changelog checkpoints, instead of executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "exposure_engine", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job scratch and results.

    This is the folder named by spark.checkpoint.dir (or set with setCheckpointDir);
    failing that, Spark's warehouse folder, where managed tables live.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no other run uses."""
    return f"{shared_root(spark)}/exposure_engine/{label}/{uuid.uuid4().hex}"


class FileSystem:
    """Directory operations on the cluster file system behind a path (HDFS, object store, local)."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def mkdirs(self, p: str) -> None:
        path, fs = self._path(p)
        fs.mkdirs(path)

    def rename(self, src: str, dst: str) -> None:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, p: str) -> None:
        """Delete a folder this process created in the current run (scratch only)."""
        path, fs = self._path(p)
        fs.delete(path, True)

    def list_dirs(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]

    def list_files(self, p: str) -> list[str]:
        path, fs = self._path(p)
        return [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()] if fs.exists(path) else []

    def read_text(self, p: str) -> str:
        path, fs = self._path(p)
        stream = fs.open(path)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_new(self, p: str, text: str) -> bool:
        """Write a file that appears whole or not at all; False if there is one of that name already."""
        draft = f"{p}.{uuid.uuid4().hex}.draft"
        path, fs = self._path(draft)
        stream = fs.create(path, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        taken = self.exists(p) or not fs.rename(path, self._path(p)[0])
        if taken:
            fs.delete(path, False)
        return not taken
