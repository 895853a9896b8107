"""Find benchmark items inside training documents, however long the documents are.

A test item is short, a document may be thousands of times longer, so their similarity says
nothing; what counts is the share of the item's five-word shingles that the document contains.

Items are parted by size, and each keeps a bottom-k MinHash sketch: its k smallest shingle
hashes, k being just over the share of shingles that may be missing at the largest size of
its part.  A document that contains enough of an item must contain at least one hash of the
item's sketch, so looking up document shingles in the sketches finds every match.  Each
candidate is then confirmed by counting the item's shingles that the document really holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roomreel.llm.text import SHINGLE_WORDS
from roomreel.session import Staging

BLANKS = r"[\x20\x09-\x0D]+"
SIZE_STEP = 1.25  # each size part reaches to this many times its smallest item


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BLANKS), lambda w: w != "")


def _shingles(table: DataFrame, key: str) -> DataFrame:
    """(key, shingle): a row for every run of five words; a shorter text is one shingle."""
    words = table.select(F.col(key).alias("key"), _words("text").alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    places = words.select("key", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return places.select("key", F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS)])
                         .alias("shingle"))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
               percent: int = 75) -> DataFrame:
    """(doc_id, item_id, n_item_shingles, n_found): benchmark items of which a document holds
    at least ``percent`` % of the distinct five-word shingles.

    Needs ``doc_id`` and ``text`` in ``docs``, ``item_id`` and ``text`` in ``benchmark``.
    Words are read in lower case.  An item under five words is one shingle and is only found
    in a text of just these words.  Texts without words match nothing.  Rows that share an id
    count as one document or item; rows with a null id are left out, as they can't be named.
    """
    staging = Staging(spark, "leaks")
    items = staging.table(
        _shingles(benchmark.where(F.col("item_id").isNotNull()), "item_id").distinct(), "items")
    sizes = items.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    # The largest size of an item's part decides how many hashes a sketch needs.
    part = F.floor(F.log("size") / F.log(F.lit(SIZE_STEP)))
    largest = F.ceil(F.pow(F.lit(SIZE_STEP), part + 1))
    sizes = sizes.withColumn("sketch_size", F.floor(largest * (100 - percent) / 100) + 1)
    rank = F.row_number().over(Window.partitionBy("key").orderBy("shingle"))
    sketches = staging.table(
        items.join(sizes, "key").withColumn("rank", rank).where(F.col("rank") <= F.col("sketch_size"))
        .select(F.col("key").alias("item_id"), "shingle"), "sketches")

    # Written tables have known sizes: Spark broadcasts them while they are small and joins
    # by shuffling when they are not.
    named = docs.where(F.col("doc_id").isNotNull())
    candidates = staging.table(
        _shingles(named, "doc_id").join(sketches, "shingle")
        .select(F.col("key").alias("doc_id"), "item_id").distinct(), "candidates")

    suspects = named.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (_shingles(suspects, "doc_id")
             .join(items.select(F.col("key").alias("item_id"), "shingle"), "shingle")
             .select(F.col("key").alias("doc_id"), "item_id", "shingle").distinct()
             .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n_found")))
    return (found.join(candidates, ["doc_id", "item_id"], "left_semi")
            .join(sizes.select(F.col("key").alias("item_id"), F.col("size").alias("n_item_shingles")), "item_id")
            .where(100 * F.col("n_found") >= percent * F.col("n_item_shingles"))
            .select("doc_id", "item_id", "n_item_shingles", "n_found"))
