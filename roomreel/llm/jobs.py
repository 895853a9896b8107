"""Runnable corpus jobs: each reads the tables of a data folder and returns its result.

``data_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.decontamination import find_leaks
from roomreel.llm.html_text import extract_pages
from roomreel.llm.importance_sampling import draw_like_target
from roomreel.llm.language_model import score_texts
from roomreel.llm.length_histogram import context_limits, length_histogram
from roomreel.llm.license_scan import scan_licences
from roomreel.llm.line_dedup import drop_boilerplate
from roomreel.llm.near_duplicates import near_duplicates
from roomreel.llm.packing import pack_documents
from roomreel.llm.personal_data import certain_spans, count_of, find_personal_data, spans_as_text
from roomreel.llm.quality_rules import judge_quality
from roomreel.llm.token_store import read_token_store, write_token_store
from roomreel.llm.tokens import tokenizer_path
from roomreel.llm.vector_codes import compress_vectors
from roomreel.session import Staging, fresh_dir
from roomreel.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that their site repeats on many pages."""
    return drop_boilerplate(spark, _table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(spark, _table(spark, data_dir, "documents"), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the corpus, in documents and tokens, under every context limit."""
    histogram = length_histogram(_table(spark, data_dir, "documents"), tokenizer_path())
    # Written first: the limits read it more than once, and texts are to be encoded only once.
    return context_limits(Staging(spark, "lengths").table(histogram, "histogram"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, by family."""
    return scan_licences(spark, _table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and quality verdict of every document."""
    judged = judge_quality(spark, _table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", *(f"signals.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "good", "votes")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards; place, length and checksum of each as read back."""
    folder = fresh_dir(spark, "token-store")
    write_token_store(spark, _table(spark, data_dir, "documents"), folder, tokenizer_path())
    return read_token_store(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 1024 tokens as possible."""
    return pack_documents(spark, _table(spark, data_dir, "documents"), tokenizer_path(), 1024)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of each group to keep."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as four bytes, with its error and that of all rows of its label."""
    found = compress_vectors(spark, _table(spark, data_dir, "embeddings"))
    # The sums are written first: Spark then knows their size, and splits a frequent label's rows
    # if it has to shuffle them.
    errors = Staging(spark, "label-errors").table(
        found.codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "errors")
    return found.codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.fingerprint()).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark texts being the likeliest."""
    return draw_like_target(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data, with a digest of the spans that need no context."""
    found = find_personal_data(_table(spark, data_dir, "documents"), ["doc_id"])
    spans = F.col("personal_data")
    return found.select(
        "doc_id", *(count_of(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(spans_as_text(certain_spans(spans)), 256).alias("base_sha256"),
        spans_as_text(spans).alias("spans"), F.transform(spans, lambda s: s["score"]).alias("scores"))
