"""Drop the lines that a site repeats on many of its pages: menus, notices, footers.

Whether a line is boilerplate is relative to its site: the pages of the site that contain it
are divided by all pages of the site.  Copies of a page count once, also those with small
edits, or a page copied often enough would lose its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import mix
from roomreel.session import Staging

_INK = r"[^\x20\x09-\x0D]"
_SURE = 1.645  # standard errors; chance alone puts a line this far over a share once in 20 times
# Pages with nine tenths of their text in common share a key nearly always.  With 6 draws a key, those
# with half of it in common do so in 1 of 5 cases at most, with 12 draws hardly ever.
KEYS, DRAWS, STRICT_DRAWS = 16, 6, 12


def _hash(line: Column) -> Column:
    """Outer blanks of a line don't matter."""
    return F.xxhash64(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))


def _copy_keys(draws: int):
    """KEYS keys of each page, each made of ``draws`` of its lines, drawn alike on all pages and
    with chances that follow the lines' lengths.  Copies with small edits share some key."""
    def copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("lines")).to_numpy(zero_copy_only=False)
            lines = batch.column("lines").flatten()
            names, lengths = (lines.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            starts = np.cumsum(sizes) - sizes
            keys = np.empty((len(sizes), KEYS), np.uint64)
            for k in range(KEYS):
                key = batch.column("site").to_numpy().view(np.uint64) + np.uint64(k)
                for draw in range(draws):
                    number = mix(names.view(np.uint64) ^ mix(np.full(1, k * draws + draw + 1, np.uint64)))
                    drawn = -np.log((number >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / lengths
                    key = mix(key ^ np.minimum.reduceat(drawn, starts).view(np.uint64)) if len(sizes) else key
                keys[:, k] = key
            offsets = np.arange(0, keys.size + 1, KEYS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))], ["page", "keys"])

    return copy_keys


def _alike(staging: Staging, pages: DataFrame, draws: int) -> DataFrame:
    """(page, original) for pages that share a key with another page of their site."""
    keys = staging.table(pages.where(F.size("lines") > 0).select("site", "page", "lines")
                         .mapInArrow(_copy_keys(draws), "page bigint, keys array<bigint>")
                         .select("page", F.explode("keys").alias("key")), "keys")
    shared = (keys.groupBy("key").agg(F.min("page").alias("original"), F.max("page").alias("last"))
              .where(F.col("original") < F.col("last")).select("key", "original"))
    return staging.table(keys.join(shared, "key").groupBy("page").agg(F.min("original").alias("original")), "alike")


def _copies(staging: Staging, pages: DataFrame) -> DataFrame:
    """(page, original): pages that share most of their text with another page of their site.

    Lines on over half of a site's pages are left out of the comparison, or pages with little
    text besides the site's menu would pass for copies of each other.  Pages that are almost the
    same as a whole count once for that, so that a much copied article's own lines are compared.
    """
    alike = _alike(staging, pages, STRICT_DRAWS)
    once = pages.join(alike, "page", "left").select(
        "site", F.coalesce("original", "page").alias("page"), "lines")
    totals = once.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    common = (once.select("site", "page", F.explode("lines.line").alias("line")).distinct()
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("on_pages")).where(F.col("on_pages") > 1)
              .join(totals, "site").where(2 * F.col("on_pages") > F.col("pages"))
              .groupBy("site").agg(F.collect_list("line").alias("common")))
    own = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", x["line"]), F.lit(False)))
    # Written first, so that Spark knows it is small and leaves a large site's pages where they are.
    compared = pages.join(staging.table(common, "common"), "site", "left").select("site", "page", own.alias("lines"))
    return _alike(staging, compared, DRAWS)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, host: str, ratio: float, min_pages: int) -> DataFrame:
    """(host, lines): per host, the hashes of lines on at least ``min_pages`` of its pages and
    surely on more than ``ratio`` of them: the lower confidence bound of the share is above it.

    A host has at most (mean distinct lines a page) / ratio such lines, so the array stays
    short however many pages there are.
    """
    staging = Staging(spark, "site-pages")
    lines = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_INK)),
        lambda line: F.struct(_hash(line).alias("line"), F.length(F.trim(line)).alias("length"))))
    # A site's number tells a missing host from an empty one.
    site = F.xxhash64(F.col(host).isNull(), F.col(host))
    texts = docs.select(F.col(host).alias("host"), site.alias("site"), F.coalesce("text", F.lit("")).alias("text"))
    pages = staging.table(texts.select("host", "site", F.xxhash64("site", "text").alias("page"), lines.alias("lines"))
                          .dropDuplicates(["page"]), "pages")
    copies = _copies(staging, pages)
    counted = staging.table(pages.join(copies, "page", "left").select(
        "host", "site", F.coalesce("original", "page").alias("page"), F.col("lines.line").alias("lines")), "counted")
    totals = counted.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    seen = (counted.select("host", "site", "page", F.explode("lines").alias("line")).distinct()
            .groupBy("host", "site", "line").agg(F.count(F.lit(1)).alias("on_pages"))
            .where(F.col("on_pages") >= min_pages))
    chance = _SURE * F.sqrt(ratio * (1 - ratio) * F.col("pages"))
    return (seen.join(totals, "site")
            .where(F.col("on_pages") > ratio * F.col("pages") + chance)
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, host: str = "source",
                     ratio: float = 0.02, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all rows and columns stay.

    A line goes if surely over ``ratio`` of its host's distinct pages contain it, where pages that
    share most of their text count once.  The fewer pages a host has, the higher the share that
    this takes; a line on fewer than ``min_pages`` pages isn't repeated and stays.  Rows without a
    host form one site of their own.  Blank lines stay.  A null text stays null; a text of nothing
    but boilerplate becomes empty.  Texts are never moved between tasks as long as the table of
    boilerplate lines, a few rows a host, is small enough for Spark to broadcast.
    """
    found = Staging(spark, "boilerplate").table(boilerplate_lines(spark, docs, host, ratio, min_pages), "lines")
    rows = docs.select(F.struct("*").alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("lines", _hash(line)))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(found, F.col(f"row.{host}").eqNullSafe(F.col("host")), "left")
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))
