"""Draw the documents that look most like a target set, with chance deciding close cases.

Words and pairs of neighbouring words are hashed into buckets.  A bucket's gain says how much
more frequent it is in the target texts than in the corpus; a document's weight is the mean
gain of its features.  Weight plus Gumbel noise (fixed by seed and id) gives a score, and the
highest scores are a draw without replacement in proportion to the exponential of the weight.

The draw never sorts the corpus: the score at which it ends is found by counting the stored
scores above trial values and halving the range, and only drawn rows are then put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import text_slices
from roomreel.session import Staging

BUCKETS = 10_000
MIN_WORDS = 20
_LONG = 64  # bytes; longer words are hashed one at a time

# Words are runs of ASCII digits, letters and bytes of other characters; capitals are lowered.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    """What one byte adds to a CRC-32, from its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


_CRC = _crc_table()


def _crc_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes from ``first`` to ``last`` of every word, going on from ``begin``."""
    length = last - first
    order = np.argsort(-np.minimum(length, _LONG + 1), kind="stable")
    at, state = first[order], ~begin[order]
    counts = np.searchsorted(-np.minimum(length, _LONG + 1)[order], -np.arange(_LONG + 1), side="left")
    for step in range(_LONG):
        n = counts[step]  # words with more bytes than ``step``
        if n == 0:
            break
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + step]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    crc = np.empty_like(state)
    crc[order] = ~state
    for i in np.flatnonzero(length > _LONG):
        crc[i] = zlib.crc32(data[first[i]:last[i]].tobytes(), int(begin[i]))
    return crc


def text_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of each text, where each text's features begin (one extra end),
    and the number of words of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    # A blank after every text keeps words of neighbouring texts apart.
    parted = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""),
                                         pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    if len(parted) == 0:
        return np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)
    _, offsets, data = parted.buffers()
    offsets = np.frombuffer(offsets, np.int64)[parted.offset:parted.offset + len(parted) + 1]
    data = _LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
    edge = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    first, last = edge[::2], edge[1::2]
    bounds = np.searchsorted(first, offsets - offsets[0])
    words = _crc_words(data, first, last, np.zeros(len(first), np.uint32))
    # A pair goes on from the CRC of its first word and a space.
    after_space = ~(_CRC[(~words ^ np.uint32(0x20)) & np.uint32(255)] ^ (~words >> np.uint32(8)))
    follows = np.ones(len(words), bool)
    follows[bounds[:-1][bounds[:-1] < len(words)]] = False  # a text's first word
    second = np.flatnonzero(follows)
    pairs = _crc_words(data, first[second], last[second], after_space[second - 1])
    n_words = np.diff(bounds)
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    buckets = np.concatenate([words, pairs]).astype(np.int64) % BUCKETS
    order = np.argsort(np.concatenate([text_of, text_of[second]]), kind="stable")
    return buckets[order], np.concatenate([[0], np.cumsum(np.maximum(2 * n_words - 1, 0))]), n_words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in text_slices(batch):
            total += np.bincount(text_buckets(part.column("text"))[0], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all ``text`` values by bucket; every task sums its own texts first."""
    rows = (texts.select("text").mapInArrow(_count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, rounded down."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                buckets, bounds, n_words = text_buckets(part.column("text"))
                n = np.diff(bounds)
                sums = np.diff(np.concatenate([[0], np.cumsum(gains[buckets])])[bounds])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(sums // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def place_of_nth(rows: DataFrame, columns: list[str], n: int) -> list[int]:
    """Values of ``columns`` (whole numbers, never null) in the ``n``-th row, counted from 1, in
    their ascending order.

    One column after the other is settled by bisection: each job counts the rows up to a few
    trial values at once, and keeps the part of the range that holds the row.  No row is moved.
    """
    found: list[int] = []
    for column in columns:
        same = rows
        for name, value in zip(columns, found):
            same = same.where(F.col(name) == value)
        low, high = same.agg(F.min(column), F.max(column)).first()
        while low < high:
            trials = sorted({low + (high - low) * k // 16 for k in range(16)})
            counts = same.where(F.col(column).between(low, high)).agg(
                *(F.count_if(F.col(column) <= t) for t in trials)).first()
            enough = next((k for k, count in enumerate(counts) if count >= n), len(trials))
            if enough < len(trials):
                high = trials[enough]
            if enough > 0:  # the rows up to the trial value before come earlier than the row sought
                low, n = trials[enough - 1] + 1, n - counts[enough - 1]
        found.append(low)
    return found


def _up_to(columns: list[str], values: list[int]) -> Column:
    """Whether a row comes no later than ``values`` in the ascending order of ``columns``."""
    up_to = F.lit(True)
    for column, value in reversed(list(zip(columns, values))):
        up_to = (F.col(column) < value) | ((F.col(column) == value) & up_to)
    return up_to


def _ranked(staging: Staging, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 1 in ``order``: ranges are sorted apart and written, and the
    sizes of the ranges before add up to where each begins."""
    placed = staging.table(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("place", F.monotonically_increasing_id()), "drawn")
    part, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r.part, r.n) for r in
                   placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    before, starts = 0, []
    for number, n in sizes:
        starts.append((number, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("start") + inside + 1).drop("place", "part", "start"))


def draw_like_target(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25,
                     seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null
    where a row isn't drawn.

    Drawn are ``percent`` % (rounded down) of the documents with at least 20 words: those with
    the highest scores, of equal ones the smaller ids, rows without an id last.  Rows that
    repeat an id each count and are drawn in no particular order.  A null or empty text has no
    features, weight 0 and is never drawn; an empty table gives no rows; an empty target makes
    rare features the likelier ones.
    """
    staging = Staging(spark, "importance")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weighed = texts.mapInArrow(_weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = staging.table(
        weighed.withColumn("score", F.col("weight") + _noise(seed))
        .withColumn("falling", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    able = F.col("n_words") >= MIN_WORDS
    wanted = percent * scored.where(able).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    order = ["falling", "id", "row"]
    drawn = able & _up_to(order, place_of_nth(scored.where(able), order, wanted))
    ranked = _ranked(staging, scored.where(drawn), order)
    return ranked.select(*result, "rank").unionByName(
        scored.where(~drawn).select(*result, F.lit(None).cast("bigint").alias("rank")))
