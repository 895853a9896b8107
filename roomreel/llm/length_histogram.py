"""How many tokens a corpus has, and how many are left under any context limit.

Documents are counted by encoded length; running sums over that histogram then answer totals,
quantiles and truncated totals exactly for every limit, without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.llm.text import text_slices
from roomreel.llm.tokens import text_encoder

_BLOCK = 4096  # lengths summed together first, so that no task orders all lengths


def _count(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                lengths = np.diff(encoder.encode_array(part.column("text"))[1])
                yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(lengths, pa.int64())})

    return count


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, documents): documents of ``docs`` by the encoded length of their ``text``.

    A null or empty text has length 0; repeated rows count each time; an empty table gives no
    rows.
    """
    return (docs.select("text").mapInArrow(_count(tokenizer), "n_tokens bigint")
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What remains of the corpus for every context limit that is a document's length.

    Per limit ``n_tokens``: ``documents`` of exactly this length, ``longer_documents`` that a
    limit this size cuts, ``kept_tokens`` after cutting every document at the limit,
    ``whole_tokens`` in documents that fit, and ``quantile``, the share of documents that fit.
    Between two listed limits, kept tokens grow by the longer documents for each further token.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    cells = histogram.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    blocks = cells.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sums = blocks.select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_after"),
                         F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"),
                         F.sum("d").over(every).alias("all_docs"),
                         F.sum("t").over(every).alias("all_tokens"))
    inside = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    longer = F.col("docs_after") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    longer_tokens = F.col("tokens_after") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    return (cells.join(sums, "block").withColumn("longer_documents", longer)
            .withColumn("whole_tokens", F.col("all_tokens") - longer_tokens)
            .select("n_tokens", "documents", "longer_documents",
                    (F.col("whole_tokens") + F.col("n_tokens") * F.col("longer_documents"))
                    .alias("kept_tokens"), "whole_tokens",
                    (1 - F.col("longer_documents") / F.col("all_docs")).alias("quantile")))


def tokens_under(limits: DataFrame, limit: int) -> DataFrame:
    """One row, ``kept_tokens``: the corpus after cutting every document at ``limit`` tokens."""
    fits = F.col("n_tokens") <= limit
    from_below = F.max_by(F.col("kept_tokens") + F.col("longer_documents") * (limit - F.col("n_tokens")),
                          F.when(fits, F.col("n_tokens")))
    all_cut = F.max(F.col("documents") + F.col("longer_documents")) * limit
    return limits.agg(F.coalesce(F.when(F.count_if(fits) > 0, from_below), all_cut, F.lit(0))
                      .alias("kept_tokens"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """One row, ``n_tokens``: the least limit that at least ``share`` of the documents fit."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
