"""Group near-duplicate texts: those whose sets of five-word shingles overlap by 75 % or more.

A text's signature has 60 MinHash symbols of 16 bits; two texts differ in a share of symbols
that follows their similarity.  The signature is split into 12 chunks of five symbols.  If two
signatures differ in at most 23 symbols, then by the pigeonhole principle some chunk differs
in at most one symbol.  So every chunk is entered five times in an index, each time with one
symbol left out, and all pairs within that distance meet under a common key.  (At exactly 75 %
a pair of texts misses all 60 keys once in about 100,000 pairs, and more alike pairs less.)

Texts with equal sets are one node of the search.  Under each key, nodes are first compared
with the most central one only, the node that shares the most keys with others: in a group of
copies that is the text they were made from, so confirmed links merge the group at once.  Where
a key still holds several groups, its nodes are compared across groups by their rarest
shingles.  Sets that are alike must share one among their rarest quarter, early enough that what
follows can make up the overlap; texts that merely have a passage in common share none, or one
that comes too late.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomreel.llm.text import batch_words, mix, shingle_set, similar_sets, text_slices
from roomreel.operators.graph import edge_components
from roomreel.session import Staging

CHUNKS, CHUNK_SYMBOLS = 12, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DIFFERENT = 34  # of 60; texts that are 75 % alike differ in 15 on average, 3.4 either way
_MARKS = 4          # 64-bit columns holding 4 bits of every symbol, 15 symbols a column
_MEMBERS_A_TASK = 256

_U64, _U32 = np.uint64, np.uint32
_random = np.random.default_rng(7)
_FACTOR = (_random.integers(0, 2**31, SYMBOLS, dtype=_U32) * _U32(2) + _U32(1))[:, None]
_SHIFT = _random.integers(0, 2**32, SYMBOLS, dtype=_U32)[:, None]
_KEY_SEED = _random.integers(0, 2**63, (CHUNKS, CHUNK_SYMBOLS), dtype=_U64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The signature of a non-empty set of shingle hashes, as unsigned 16-bit values."""
    x = (shingles >> _U64(32)).astype(_U32)
    least = np.full(SYMBOLS, 2**32 - 1, _U32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (x[at:at + 2048] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return (mix(least.astype(_U64)) >> _U64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: one for every chunk and symbol left out of it."""
    symbols = signatures.astype(_U64).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty(symbols.shape, _U64)
    for left_out in range(CHUNK_SYMBOLS):
        key = np.zeros(symbols.shape[:2], _U64)
        for k in range(CHUNK_SYMBOLS):
            if k != left_out:
                key = (key << _U64(16)) | symbols[:, :, k]
        keys[:, :, left_out] = mix(mix(key) + _KEY_SEED[:, left_out])
    return keys.reshape(len(signatures), -1)


def _marks(signatures: np.ndarray) -> np.ndarray:
    low = (signatures & 15).astype(_U64).reshape(-1, _MARKS, SYMBOLS // _MARKS)
    return (low << (_U64(4) * np.arange(SYMBOLS // _MARKS, dtype=_U64))).sum(axis=2, dtype=_U64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, bounds = batch_words(part.column("text"))
            n = part.num_rows
            sizes, names = np.zeros(n, np.int64), np.zeros((n, 2), _U64)
            signatures = np.zeros((n, SYMBOLS), np.uint16)
            for i in range(n):
                shingles = shingle_set(words[bounds[i]:bounds[i + 1]])
                if len(shingles):
                    sizes[i] = len(shingles)
                    names[i] = shingles.sum(dtype=_U64), mix(shingles).sum(dtype=_U64)
                    signatures[i] = minhash(shingles)
            keys, marks = index_keys(signatures).view(np.int64), _marks(signatures).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, SYMBOLS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(names[:, k].view(np.int64)) for k in (0, 1)),
                 *(pa.array(marks[:, k]) for k in range(_MARKS)), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", *(f"mark{k}" for k in range(_MARKS)), "keys"])


_SKETCH_SCHEMA = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                  + "".join(f"mark{k} bigint, " for k in range(_MARKS)) + "keys array<bigint>")


def _near(a: str, b: str) -> Column:
    """Whether sizes and signatures of two nodes allow the similarity."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    different = F.lit(0)
    for k in range(_MARKS):
        x = F.col(f"{a}.mark{k}").bitwiseXOR(F.col(f"{b}.mark{k}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different = different + F.bit_count(x.bitwiseAND(F.lit(0x0111111111111111)))
    return (100 * F.least(n, m) >= 75 * F.greatest(n, m)) & (different <= MAX_DIFFERENT)


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, []
        for batch in batches:
            for part in text_slices(batch):
                words, bounds = batch_words(part.column("text"))
                rows = zip(*(part.column(c).to_pylist() for c in ("first", "part", "doc_id", "later")))
                links = []
                for i, (leader, share, doc_id, later) in enumerate(rows):
                    shingles = shingle_set(words[bounds[i]:bounds[i + 1]])
                    if (leader, share) != group:
                        group, first = (leader, share), []
                    if not later:
                        first.append(shingles)
                    elif any(similar_sets(shingles, other, percent) for other in first):
                        links.append((leader, doc_id))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def _confirmed(staging: Staging, docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' full shingle sets are similar.

    Each text ``b`` is sent to its ``a``; an ``a`` with many partners is copied to several tasks.
    """
    partners = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _MEMBERS_A_TASK).alias("parts"))
    firsts = partners.select(F.col("a").alias("doc_id"), F.col("a").alias("first"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                             F.lit(0).alias("later"))
    seconds = pairs.join(partners, "a").select(
        F.col("b").alias("doc_id"), F.col("a").alias("first"),
        F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.lit(1).alias("later"))
    wanted = staging.table(firsts.unionByName(seconds), "wanted")
    together = (docs.join(wanted, "doc_id").repartition("first", "part")
                .sortWithinPartitions("first", "part", "later")
                .select("first", "part", "doc_id", "later", "text"))
    return staging.table(together.mapInArrow(_compare(percent), "a bigint, b bigint").distinct(), "links")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, bounds = batch_words(part.column("text"))
            sets = [shingle_set(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """(node, shingle, rank): of each text, so many of its rarest shingles that two texts that
    are ``percent`` % alike have one of them in common; the rarest has rank 1."""
    rows = (texts.mapInArrow(_shingle_rows, "node bigint, shingles array<bigint>")
            .select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("texts", "shingle"))
    return (rows.join(common, "shingle").withColumn("rank", rank)
            .where((F.col("rank") <= F.floor(F.col("size") * (100 - percent) / 100) + 1) & (F.col("texts") > 1))
            .select("node", "shingle", "rank"))


def _may_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two sets whose first common shingle has these ranks can still be alike."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    most = 1 + F.least(n - F.col(f"{a}.rank"), m - F.col(f"{b}.rank"))
    return (100 + percent) * most >= percent * (n + m)


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when their distinct five-word shingles overlap by at least ``percent`` %
    (75 or more) of their union; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the row that has it.  A text under five words is one shingle, a
    null or empty one has none and is linked with nothing.  Rows that share an id stand for one
    document and are kept or dropped together; a row without an id is kept, linked with nothing.
    """
    if percent < 75:
        raise ValueError("signatures are sized for a similarity of 75 % or more")
    staging = Staging(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = staging.table(texts.mapInArrow(_sketch, _SKETCH_SCHEMA), "sketches")
    alike = (sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
             .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")))
    named = sketches.join(alike, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
    named = staging.table(named, "named")
    nodes = sketches.join(alike.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    about = staging.table(nodes.select(F.col("doc_id").alias("node"), "n_shingles",
                                       *(f"mark{k}" for k in range(_MARKS))).dropDuplicates(["node"]), "about")

    entries = nodes.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = staging.table(entries.join(shared, "key"), "members")
    # Only these texts are looked at again; they are picked out once.
    sharing = staging.table(members.select(F.col("node").alias("doc_id")).distinct(), "sharing")
    texts = staging.table(texts.join(sharing, "doc_id", "left_semi"), "texts")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    most_central = F.max_by("node", F.struct("weight", -F.col("node"))).alias("first")
    centres = members.join(weights, "node").groupBy("key").agg(most_central)

    def allowed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(about.alias("x"), F.col("a") == F.col("x.node"))
                .join(about.alias("y"), F.col("b") == F.col("y.node"))
                .where(_near("x", "y")).select("a", "b"))

    with_first = members.join(centres, "key").where(F.col("first") != F.col("node")).select(
        F.col("first").alias("a"), F.col("node").alias("b"))
    tried = staging.table(allowed(with_first.distinct()), "first-pairs")
    links = _confirmed(staging, texts, tried, percent)
    groups = staging.table(edge_components(spark, links, "a", "b"), "groups")

    # Nodes under keys that are not yet all in one group: compare across the groups.
    placed = members.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("grp"))
    mixed = (placed.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
             .where(F.col("low") < F.col("high")).select("key"))
    rest = staging.table(placed.join(mixed, "key").select("node", "grp").distinct().join(about, "node"), "rest")
    open_texts = texts.join(rest.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    rarest = staging.table(_rarest_shingles(open_texts, percent).join(rest, "node"), "rarest")
    x, y = rarest.alias("x"), rarest.alias("y")
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                    & (F.col("x.grp") != F.col("y.grp")) & _near("x", "y") & _may_overlap("x", "y", percent))
    across = across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    in_order = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    untried = staging.table(across.join(in_order, ["a", "b"], "left_anti"), "other-pairs")
    if not untried.isEmpty():
        links = links.unionByName(_confirmed(staging, texts, untried, percent))
        groups = staging.table(edge_components(spark, links, "a", "b"), "all-groups")

    component = F.coalesce("component", "node", "doc_id")
    return (named.join(groups, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
