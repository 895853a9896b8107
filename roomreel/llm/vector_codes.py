"""Compress vectors to one byte a part, with codebooks fitted in exact whole numbers.

Vectors are cut into equal parts; each part position has a codebook of at most 256 entries,
fitted by assigning every part to its nearest entry and moving entries to the mean of their
parts.  All values are whole numbers, so results don't depend on how rows are distributed.

The parts are written once as flat blocks, in the order of a Hilbert curve so that a block
holds neighbours, each with the box around its parts and their sums.  In every round the
distances between box and entries leave a short list of entries that can be nearest.  A block
with one entry left is assigned as a whole by its sums; others compare their parts with the
list only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.session import Staging

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_BLOCK = 128  # parts in a block
_CHUNK_CELLS = 1 << 19  # numbers held at once; a chunk is one row of the written blocks
_CURVE_AXES, _CURVE_BITS = 16, 3


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of whole numbers under ``2 ** bits``) on a Hilbert curve.

    Cubes are halved along every axis, from the largest on; each step turns or mirrors the
    smaller cubes so that the curve stays connected.
    """
    axes = list(points.astype(np.uint64).T)
    for level in range(bits - 1, 0, -1):
        half, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            upper = (axis & half) != 0
            swapped = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[i] = axis ^ swapped
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    keys = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return keys


def _curve_order(parts: np.ndarray) -> np.ndarray:
    """Order of parts along a Hilbert curve through the axes on which they differ most."""
    low, high = parts.min(axis=0), parts.max(axis=0)
    axes = np.sort(np.argsort(low - high, kind="stable")[:_CURVE_AXES])
    width = (high - low)[axes] + 1
    return np.argsort(hilbert_keys((parts[:, axes] - low[axes]) * (1 << _CURVE_BITS) // width, _CURVE_BITS),
                      kind="stable")


def _whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """One row of whole numbers a vector; missing components at the end are zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), length), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Squared distances of whole vectors, and what the kernels add up, must fit 64 bits.
    if len(values) and 4 * length * np.abs(values).max() ** 2 >= 2.0**62:
        raise OverflowError("vector components are too large for exact distances")
    out[np.arange(length) < sizes[:, None]] = values.astype(np.int64)
    return out


def _block_starts(n: int) -> np.ndarray:
    return np.arange(0, n, _BLOCK)


_PART_COLUMNS = ["flat", "order", "boxes"]


def _write_blocks(length: int, names: list[str]):
    """Chunks of blocks: per part position the sorted parts, where they were, and their boxes."""
    rows = max(_BLOCK, _CHUNK_CELLS // max(length, 1) // _BLOCK * _BLOCK)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                chunk = batch.slice(at, rows)
                numbers = _whole_numbers(chunk.column("vector"), length)
                n, columns = len(numbers), []
                for name in names:
                    values = chunk.column(name)
                    columns.append(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), values))
                for parts in np.split(numbers, PARTS, axis=1):
                    order = _curve_order(parts)
                    flat, starts = parts[order], _block_starts(n)
                    boxes = np.stack([np.minimum.reduceat(flat, starts), np.maximum.reduceat(flat, starts),
                                      np.add.reduceat(flat, starts)])
                    small = np.abs(flat).max(initial=0) < 2**15
                    columns += [pa.array([flat.astype(np.int16 if small else np.int64).tobytes()], pa.binary()),
                                pa.array([order.astype(np.int32).tobytes()], pa.binary()),
                                pa.array([boxes.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    columns, [*names, *(f"{c}{p}" for p in range(PARTS) for c in _PART_COLUMNS)])

    return write


def _read_part(batch: pa.RecordBatch, row: int, part: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat, order, boxes = (batch.column(f"{c}{part}")[row].as_py() for c in _PART_COLUMNS)
    order = np.frombuffer(order, np.int32)
    kind = np.int16 if len(flat) == 2 * width * len(order) else np.int64
    return (np.frombuffer(flat, kind).reshape(len(order), width).astype(np.int64), order,
            np.frombuffer(boxes, np.int64).reshape(3, -1, width))


def short_lists(boxes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For every box, which entries can be the nearest one (or tie for it) of a point inside."""
    low, high = boxes[0][:, None], boxes[1][:, None]
    below, above = low - entries, entries - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of every part's nearest entry, the first of several."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Floating point is exact for whole numbers up to 2 ** 53, and faster.
    kind = np.float64 if 4 * parts.shape[1] * float(largest) ** 2 < 2.0**53 else np.int64
    entries = entries.astype(kind)
    lengths, turned = (entries * entries).sum(axis=1), 2 * entries.T
    return np.concatenate([np.argmin(lengths - parts[at:at + 2048].astype(kind) @ turned, axis=1)
                           for at in range(0, len(parts), 2048)])


def assign(flat: np.ndarray, boxes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of every part's nearest entry, and which blocks have only one possible entry."""
    lists = short_lists(boxes, entries)
    left = lists.sum(axis=1)
    chosen = np.repeat(np.argmax(lists, axis=1), _BLOCK)[:len(flat)]
    block_of = np.arange(len(flat)) // _BLOCK
    many = left > len(entries) // 4  # lists too long to be worth their own kernel
    rows = np.flatnonzero(many[block_of])
    if len(rows):
        chosen[rows] = nearest_entries(flat[rows], entries)
    for block in np.flatnonzero((left > 1) & ~many):
        span, listed = slice(block * _BLOCK, (block + 1) * _BLOCK), np.flatnonzero(lists[block])
        chosen[span] = listed[nearest_entries(flat[span], entries[listed])]
    return chosen, left == 1


def _sum_parts(shared, width: int):
    """Per task: sums and number of the parts assigned to each entry, as (slot, total) rows."""
    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = shared.value
        totals = np.zeros((PARTS, len(codebooks[0]), width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, entries in enumerate(codebooks):
                    flat, _, boxes = _read_part(batch, row, part, width)
                    chosen, whole = assign(flat, boxes, entries)
                    starts = _block_starts(len(flat))
                    sizes = np.diff(np.append(starts, len(flat)))
                    np.add.at(totals[part], chosen[starts[whole]],
                              np.column_stack([boxes[2][whole], sizes[whole]]))
                    rest = np.flatnonzero(~whole[np.arange(len(flat)) // _BLOCK])
                    if len(rest):
                        order = rest[np.argsort(chosen[rest], kind="stable")]
                        first = np.flatnonzero(np.diff(chosen[order], prepend=-1))
                        sums = np.add.reduceat(flat[order], first)
                        totals[part][chosen[order[first]]] += np.column_stack(
                            [sums, np.diff(np.append(first, len(order)))])
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals.ravel()[seen])], ["slot", "total"])

    return sum_parts


def _encode(shared, width: int, names: list[str]):
    """One row a vector: its code and squared distance from what the code stands for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                kept = [batch.column(name).slice(row, 1).flatten() for name in names]
                codes, error = np.zeros((len(kept[0]), PARTS), np.uint8), np.zeros(len(kept[0]), np.int64)
                for part, entries in enumerate(codebooks):
                    flat, order, boxes = _read_part(batch, row, part, width)
                    chosen, _ = assign(flat, boxes, entries)
                    codes[order, part] = chosen
                    error[order] += ((flat - entries[chosen]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                code = [text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(code, pa.string()), pa.array(error)],
                                                 [*names, "code", "error"])

    return encode


@dataclass
class CompressedVectors:
    """``codes``: a row a vector; ``codebooks``: entries by part position."""

    codes: DataFrame
    codebooks: list[np.ndarray]

    def fingerprint(self) -> str:
        """SHA-256 of all entries' components, in order, as decimal numbers joined by commas."""
        numbers = (str(x) for entries in self.codebooks for x in entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_vectors(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id",
                     vector_column: str = "embedding", keep: tuple[str, ...] = ("label",)) -> CompressedVectors:
    """Codes of all usable vectors: the id, the columns in ``keep``, ``code`` (two hex digits a
    part) and ``error`` (squared distance, in units of 1/1024 squared).

    A vector that is null or holds a null or non-finite component is left out.  Vectors shorter
    than the longest one, or with a length that 4 doesn't divide, are read as if zeros followed.
    Codebooks start from the vectors with the 256 smallest ids (all, if fewer; null ids last).
    Repeated rows each count and get a row.  Without usable vectors there are no rows, and
    codebooks are empty.  Components beyond what exact 64-bit distances allow (about 100,000)
    stop the job.
    """
    names = [id_column, *keep]
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vector_column).isNotNull() & usable).select(
        *names, F.col(vector_column).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-(longest or 0) // PARTS))
    first = (rows.orderBy(F.col(id_column).asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow())
    codebooks = np.split(_whole_numbers(first.column("vector"), PARTS * width), PARTS, axis=1)

    staging = Staging(spark, "vector-blocks")
    types = {name: vectors.schema[name].dataType.simpleString() for name in names}
    columns = [f"`{name}` array<{types[name]}>" for name in names]
    columns += [f"{c}{p} binary" for p in range(PARTS) for c in _PART_COLUMNS]
    blocks = staging.table(rows.mapInArrow(_write_blocks(PARTS * width, names), ", ".join(columns)), "blocks")
    trained = blocks.drop(*names)
    for _ in range(ROUNDS if longest is not None else 0):
        shared = spark.sparkContext.broadcast(codebooks)
        sums = (trained.mapInArrow(_sum_parts(shared, width), "slot bigint, total bigint")
                .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
        totals = np.zeros((PARTS, len(codebooks[0]), width + 1), np.int64)
        totals.ravel()[sums.column("slot").to_numpy()] = sums.column("total").to_numpy()
        codebooks = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), entries)
                     for t, entries in zip(totals, codebooks)]
        shared.unpersist()
    codes = blocks.mapInArrow(_encode(spark.sparkContext.broadcast(codebooks), width, names), ", ".join(
        [*(f"`{name}` {types[name]}" for name in names), "code string", "error bigint"]))
    return CompressedVectors(staging.table(codes, "codes"), codebooks)
