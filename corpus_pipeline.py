"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before the
next stage reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.decontamination import find_leaks
from roomreel.llm.line_dedup import drop_boilerplate
from roomreel.llm.near_duplicates import near_duplicates
from roomreel.llm.packing import pack_documents
from roomreel.llm.quality_rules import judge_quality
from roomreel.llm.tokens import tokenizer_path
from roomreel.session import Staging
from roomreel.sources.tables import table_path


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame, purpose: str) -> DataFrame:
    """``docs`` whose ``doc_id`` isn't in ``ids``.  The ids are written first, so that Spark knows
    their size when it chooses between broadcasting them and shuffling the texts."""
    gone = Staging(spark, purpose).table(ids.distinct(), "ids")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed against each other, find more good than bad."""
    judged = judge_quality(spark, docs, ["doc_id"])
    return _without(spark, docs, judged.where(~F.col("kept")).select("doc_id"), "rejected")


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their site repeats on many pages."""
    return drop_boilerplate(spark, docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    groups = near_duplicates(spark, docs)
    return _without(spark, docs, groups.where(~F.col("kept")).select("doc_id"), "copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(spark, docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return _without(spark, docs, leaks.select("doc_id"), "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every token goes in training sequences of at most 1024 tokens."""
    return pack_documents(spark, docs, tokenizer_path(), 1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_site_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staging.table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
