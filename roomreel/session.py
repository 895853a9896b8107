"""Session construction and the shared work folder.

Jobs that must write (stored tables, exports, checkpoints, stream state) write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a ``local`` master may fall back to a fresh folder on the local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast decisions by measured
# size, skew-join splitting, partition coalescing), a fixed UTC clock, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.bucketing.enabled": "true",
    # Remove checkpoint files of iterative jobs once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roomreel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the master is
    local, a fresh local folder is created and registered; on a cluster an unset value is an
    error, because a machine-local folder is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="roomreel-work-")
    spark.sparkContext.setCheckpointDir(configured)
    current = spark.sparkContext.getCheckpointDir() or configured
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the work folder for one job run."""
    base = work_dir(spark)
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder for ``purpose`` and the input ``source``, the same in every application that
    uses the same ``spark.checkpoint.dir``."""
    work_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it is in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def file_marks(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of every file under ``path``: equal as long as its data is."""
    found, files = _hadoop_path(spark, path)
    listed, marks = files.listFiles(found, True), []
    while listed.hasNext():
        file = listed.next()
        marks.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(marks))


class Staging:
    """Intermediate tables of one job run, written under one folder the run creates.

    ``table`` writes a DataFrame as Parquet and reads it back: the plan is computed once,
    the lineage is cut (a lost executor re-reads the table instead of recomputing it), and
    adaptive execution sees the table's real size when it plans joins on it.  ``drop``
    removes the run's own staging folder once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._count = 0

    def table(self, df, name: str):
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        path, files = _hadoop_path(self.spark, self.root)
        files.delete(path, True)
