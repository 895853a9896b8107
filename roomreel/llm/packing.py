"""Pack documents into as few training sequences as possible, without cutting short ones.

This is bin packing over the documents' token counts.  It is solved by a grouping genetic
algorithm: an individual is a set of bins, and a child takes over whole well-filled bins of
one parent, drops the other parent's bins that hold the same documents, and puts what this
displaced back by best fit.  Documents are dealt into blocks; every block is worked on by
several islands in separate tasks, which pass their best individual on after each epoch.
A block is finished as soon as it uses the fewest bins its token count allows.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import text_slices
from roomreel.llm.tokens import text_encoder
from roomreel.session import Staging

BLOCK_PIECES = 8192
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 3, 12, 4

Bins = list[list[int]]  # each bin lists the positions of its pieces


@dataclass
class Packing:
    """One individual: the pieces of every bin, and how full each bin is."""

    bins: Bins = field(default_factory=list)
    loads: list[int] = field(default_factory=list)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins first; then uneven ones, whose emptiest bin is easiest to dissolve."""
        return -len(self.bins), sum(load * load for load in self.loads)


def best_fit(packing: Packing, pieces: list[int], sizes: list[int], capacity: int) -> Packing:
    """Put ``pieces``, largest first, each into the fullest bin that still takes it."""
    bins, loads = packing.bins, packing.loads
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    for i, load in enumerate(loads):
        by_room[capacity - load].append(i)
    for room, waiting in enumerate(by_room):
        if waiting:
            open_rooms |= 1 << room
    for piece in sorted(pieces, key=sizes.__getitem__, reverse=True):
        size = sizes[piece]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(piece)
            loads[at] += size
        else:
            room, at = capacity, len(bins)
            bins.append([piece])
            loads.append(size)
        by_room[room - size].append(at)
        open_rooms |= 1 << (room - size)
    return packing


def cross(mother: Packing, father: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """A child with a random half of the father's well-filled bins, the rest from the mother."""
    middle = sorted(father.loads)[len(father.loads) // 2]
    taken = [i for i, load in enumerate(father.loads) if load >= middle and rng.random() < 0.5]
    child = [(father.loads[i], father.bins[i]) for i in taken]
    inside = set().union(*(members for _, members in child))
    displaced = []
    for load, members in zip(mother.loads, mother.bins):
        if inside.isdisjoint(members):
            child.append((load, members))
        else:
            displaced += [piece for piece in members if piece not in inside]
    # The emptiest bins are dissolved too, which is what may save a bin.
    child.sort(key=itemgetter(0))
    for _, members in child[:3]:
        displaced += members
    return best_fit(Packing([list(members) for _, members in child[3:]], [load for load, _ in child[3:]]),
                    displaced, sizes, capacity)


def evolve(sizes: list[int], elites: list[Bins], capacity: int, seed: int) -> Bins:
    """The best individual after one epoch, starting from ``elites`` and shuffled best fits."""
    rng = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    population = [Packing(bins, [sum(map(sizes.__getitem__, members)) for members in bins]) for bins in elites]
    population = population or [best_fit(Packing(), list(range(len(sizes))), sizes, capacity)]
    while len(population) < POPULATION and min(len(p.bins) for p in population) > fewest:
        half = [p for p in range(len(sizes)) if rng.random() < 0.5]
        rest = set(range(len(sizes))).difference(half)
        population.append(best_fit(best_fit(Packing(), half, sizes, capacity), list(rest), sizes, capacity))
    ranked = [(individual.fitness(), individual) for individual in population]
    for _ in range(GENERATIONS):
        ranked.sort(key=itemgetter(0), reverse=True)
        if len(ranked[0][1].bins) <= fewest:
            break
        (_, mother), (_, father) = rng.sample(ranked, 2)
        child = cross(mother, father, sizes, capacity, rng)
        ranked[-1] = (child.fitness(), child)
    return max(ranked, key=itemgetter(0))[1].bins


def _as_groups(bins: Bins, n: int) -> bytes:
    group = np.empty(n, "<i4")
    for i, members in enumerate(bins):
        group[members] = i
    return group.tobytes()


def _as_bins(groups: bytes) -> Bins:
    group = np.frombuffer(groups, "<i4")
    order = np.argsort(group, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]


_ISLAND = ("block bigint, island int, pieces binary, sizes binary, bins binary, n_bins int, "
           "fewest int")


def _settle(capacity: int):
    def settle(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        block, island = map(int, key)
        rows = rows.sort_values("piece_id")
        sizes = rows["length"].tolist()
        bins = evolve(sizes, [], capacity, 31 * block + island)
        return pd.DataFrame([[block, island, rows["piece_id"].to_numpy("<i8").tobytes(),
                              np.array(sizes, "<i4").tobytes(), _as_groups(bins, len(sizes)), len(bins),
                              -(-sum(sizes) // capacity)]],
                            columns=[c.split()[0] for c in _ISLAND.split(", ")])

    return settle


def _next_epoch(capacity: int, epoch: int):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, row in batch.iterrows():
                sizes = np.frombuffer(row["sizes"], "<i4").tolist()
                elites = [_as_bins(row["bins"]), _as_bins(row["migrant"])]
                bins = evolve(sizes, elites, capacity, 31 * row["block"] + row["island"] + 7919 * epoch)
                batch.at[i, "bins"], batch.at[i, "n_bins"] = _as_groups(bins, len(sizes)), len(bins)
            yield batch.drop(columns="migrant")

    return step


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            group, sizes = np.frombuffer(row.bins, "<i4"), np.frombuffer(row.sizes, "<i4")
            order = np.argsort(group, kind="stable")
            ends = np.cumsum(sizes[order], dtype=np.int64)
            begins = ends - sizes[order]
            first = np.r_[True, np.diff(group[order]) > 0]
            offset = begins - np.maximum.accumulate(np.where(first, begins, 0))
            yield pd.DataFrame({"piece_id": np.frombuffer(row.pieces, "<i8")[order],
                                "sequence_id": 2 * ((row.block << 32) + group[order].astype(np.int64)),
                                "offset": offset})


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """(piece_id, sequence_id, offset) for ``pieces`` of (piece_id, length), lengths from 1 to
    ``capacity`` and unique ids.  Full pieces are sequences of their own."""
    staging = Staging(spark, "packing")
    partial = pieces.where(F.col("length") < capacity).select("piece_id", "length")
    blocks = max(1, -(-partial.count() // BLOCK_PIECES))
    dealt = partial.withColumn("block", F.pmod(F.xxhash64("piece_id"), F.lit(blocks)))
    islands = staging.table(
        dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        .groupBy("block", "island").applyInPandas(_settle(capacity), _ISLAND), "epoch-0")
    best = F.min_by(F.struct("pieces", "sizes", "bins"), F.struct("n_bins", "island")).alias("best")
    finished = []
    for epoch in range(1, EPOCHS):
        done = islands.groupBy("block").agg(F.min(F.col("n_bins") - F.col("fewest")).alias("over"))
        open_blocks = done.where(F.col("over") > 0).select("block")
        finished.append(islands.join(done.where(F.col("over") <= 0).select("block"), "block", "left_semi"))
        migrants = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                  F.col("bins").alias("migrant"))
        going_on = islands.join(open_blocks, "block", "left_semi").join(migrants, ["block", "island"])
        islands = staging.table(going_on.mapInPandas(_next_epoch(capacity, epoch), _ISLAND), f"epoch-{epoch}")
        if islands.isEmpty():
            break
    for part in finished:
        islands = islands.unionByName(part)
    packed = (islands.groupBy("block").agg(best).select("block", "best.*")
              .mapInPandas(_places, "piece_id bigint, sequence_id bigint, offset bigint"))
    full = pieces.where(F.col("length") == capacity).select(
        "piece_id", (2 * F.col("piece_id") + 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.unionByName(full)


def _cut(tokenizer: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encoder.encode_documents(part.column("text"))
                data, rows = memoryview(ids.astype("<u4").tobytes()), []
                for doc_id, at, end in zip(part.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    first = (end - at - 1) % capacity + 1
                    cuts = [at, *range(at + first, end + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, a - at, b - a, zlib.crc32(data[4 * a:4 * b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): where every token of
    ``docs`` goes, in sequences of at most ``capacity`` tokens.

    A document is its text's ids and one end id; a null or empty text is the end id alone.
    Only documents over ``capacity`` are cut, into full pieces after a first one that may be
    shorter.  ``start`` and ``length`` give the piece's span of its document's ids, and
    ``ids_crc32`` their checksum as little-endian 32-bit integers.  Repeated rows are packed
    each time, rows without an id keep a null one; an empty table gives no rows.
    """
    pieces = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
              .mapInArrow(_cut(tokenizer, capacity),
                          "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
              .withColumn("piece_id", F.monotonically_increasing_id()))
    pieces = Staging(spark, "pieces").table(pieces, "pieces")
    return pieces.join(pack_pieces(spark, pieces, capacity), "piece_id").drop("piece_id")
