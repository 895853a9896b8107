"""A result table kept current by a streaming query, one version per micro-batch.

Each micro-batch writes the whole current result (from a complete-mode aggregation, or
the previous version merged with the batch's own totals) as the Parquet partition
``version=<batch id>`` with dynamic partition overwrite.  A batch replayed after a failure
rewrites exactly its own version from the version before it, so no row is counted twice;
readers take the highest version.  Together with the query's checkpoint of source offsets
every input row is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    def __init__(self, root: str):
        self.root = root

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("version", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.root))

    def read_before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The latest version written by a batch before ``batch_id`` (empty if none)."""
        try:
            versions = spark.read.parquet(self.root)
        except AnalysisException:
            return spark.createDataFrame([], schema)
        prior = versions.where(F.col("version") < F.lit(batch_id)).agg(F.max("version")).first()[0]
        if prior is None:
            return spark.createDataFrame([], schema)
        return versions.where(F.col("version") == F.lit(prior)).drop("version")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The latest version; empty with ``schema`` when nothing was written yet."""
        try:
            versions = spark.read.parquet(self.root)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        latest = versions.agg(F.max("version")).first()[0]
        return versions.where(F.col("version") == F.lit(latest)).drop("version")
