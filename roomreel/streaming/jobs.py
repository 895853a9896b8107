"""Streaming jobs: hourly rental counts, daily category revenue, and the dorm load.

Each job reads its input table as a file stream and keeps its progress in a checkpoint
folder, so a restart resumes without skipping or repeating input.  ``start_*`` functions
start the query with any trigger (for example ``{"processingTime": "1 minute"}``) and return
the running ``StreamingQuery``; the plain functions run to the end of what is available
(``availableNow``) and return the current result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from roomreel.plans.dorm_load import DormStore, create_tables_if_absent, load_runs, stored_students
from roomreel.plans.rental_paths import film_category_names
from roomreel.schemas import DORM_DOCS, RENTAL_TABLES, TOTAL
from roomreel.streaming.snapshots import SnapshotTable


def open_stream(spark: SparkSession, schema, source: str, files_per_trigger: int | None):
    """A file stream over ``source``: a folder of Parquet files, a single file, or
    ``folder/pattern`` to pick matching files from a folder holding other tables too."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, _, pattern = source.rstrip("/").rpartition("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in pattern for ch in "*?[") or files.exists(path) and files.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(source)


AVAILABLE_NOW = {"availableNow": True}


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query that stops by itself has done so."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_hourly_rental_counts(spark: SparkSession, rental_source: str, out_dir: str,
                               checkpoint_dir: str, trigger: dict | None = None,
                               files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the hourly rental count stream; see ``hourly_rental_counts``."""
    counts = (open_stream(spark, RENTAL_TABLES["rental"], rental_source, files_per_trigger)
              .groupBy(F.window("rental_date", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rentals"))
              .select(F.col("w.start").alias("window_start"), "rentals"))
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(SnapshotTable(out_dir).write_batch)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def hourly_rental_counts(spark: SparkSession, rental_source: str, out_dir: str,
                         checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, rentals) per clock hour of rental_date, as rental rows arrive.

    No watermark is set: a row arriving long after its hour still updates that hour.  The
    state holds one counter per hour with rentals, so it grows with the covered time span,
    not with the number of rows.
    """
    run_to_end(start_hourly_rental_counts(spark, rental_source, out_dir, checkpoint_dir,
                                    files_per_trigger=files_per_trigger))
    return SnapshotTable(out_dir).read(spark, "window_start timestamp_ntz, rentals bigint")


References = tuple[DataFrame, DataFrame, DataFrame, DataFrame]
REVENUE_SCHEMA = "day date, category_name string, revenue decimal(22,2)"


def start_daily_category_revenue(spark: SparkSession, payment_source: str,
                                 references: Callable[[], References], out_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None,
                                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily category revenue stream; see ``daily_category_revenue``."""
    table = SnapshotTable(out_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch is a batch plan, so adaptive execution sizes its joins: the
        # batch's per-rental totals are small and meet the reference tables without
        # shuffling them.  The tables are opened anew, as they may have grown.
        rental, inventory, film_category, category = references()
        paid = (batch.where(F.col("rental_id").isNotNull())
                .groupBy("rental_id", F.col("payment_date").cast("date").alias("day"))
                .agg(F.sum("amount").alias("amount")))
        credited = (paid.join(rental.select("rental_id", "inventory_id"), "rental_id")
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .join(film_category_names(film_category, category), "film_id")
                    .select("day", "category_name", F.col("amount").alias("revenue")))
        merged = (table.read_before(spark, batch_id, REVENUE_SCHEMA).unionByName(credited)
                  .groupBy("day", "category_name")
                  .agg(F.sum("revenue").cast(TOTAL).alias("revenue")))
        table.write_batch(merged, batch_id)

    payments = open_stream(spark, RENTAL_TABLES["payment"], payment_source, files_per_trigger)
    return (payments.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(add_batch).trigger(**(trigger or AVAILABLE_NOW)).start())


def daily_category_revenue(spark: SparkSession, payment_source: str, references: Callable[[], References],
                           out_dir: str, checkpoint_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """(day, category_name, revenue) as payments stream in.  ``references`` opens the rental,
    inventory, film_category and category tables; it is called for each micro-batch, whose
    totals are added to the previous version of the result."""
    run_to_end(start_daily_category_revenue(spark, payment_source, references, out_dir, checkpoint_dir,
                                            files_per_trigger=files_per_trigger))
    return SnapshotTable(out_dir).read(spark, REVENUE_SCHEMA)


def start_continuous_dorm_load(spark: SparkSession, docs_source: str, store: DormStore,
                               checkpoint_dir: str, trigger: dict | None = None,
                               files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous dorm load; see ``continuous_dorm_load``."""
    docs = open_stream(spark, DORM_DOCS, docs_source, files_per_trigger)

    landed = f"{store.root}/landed"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own rows.
        batch.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        rows = spark.read.schema(DORM_DOCS).parquet(landed)
        changed = rows.where(F.col("batch") == batch_id).select("run_id").distinct()
        load_runs(spark, rows.drop("batch"), store, by_landing=True, changed=changed)

    return (docs.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(apply).trigger(**(trigger or AVAILABLE_NOW)).start())


def continuous_dorm_load(spark: SparkSession, docs_source: str, store: DormStore,
                         checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply dorm runs as their files land, in landing order, and return stored students.

    Each run is loaded by the batch rules (all or nothing, new ids only) in the order in which
    runs have landed in full, then by run id.  Landed elements are kept: when more of a run
    arrives, or a run lands late, it and the runs after it are decided again.  A replayed
    micro-batch changes nothing.
    """
    run_to_end(start_continuous_dorm_load(spark, docs_source, store, checkpoint_dir,
                                    files_per_trigger=files_per_trigger))
    create_tables_if_absent(spark, store)
    return stored_students(spark, store)
