"""Words and word shingles of many texts at once, as NumPy arrays.

A word is a run of characters other than the ASCII blanks (space and tab to carriage
return).  ASCII capitals are read as small letters.  Words and shingles are represented by
64-bit hashes computed straight from the UTF-8 bytes of a whole Arrow batch, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_U64 = np.uint64
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BLOCK = 1 << 19  # bytes hashed at a time, so that the work stays in the processor's cache

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=_U64) * _U64(2) + _U64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = int(_random.integers(2**40, 2**62)) * 2 + 1
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=_U64) * _U64(2) + _U64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), dtype=_U64)
    out[0] = 1
    return np.cumprod(out, dtype=_U64)


_UP = _powers(_BASE, _BLOCK * 2)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK * 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def hash_words(data: np.ndarray, with_ending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of every word in a UTF-8 byte array.

    ``with_ending`` makes the low byte of each hash depend on the word's last two bytes alone.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and not _BLANK[data[end]]:  # finish the last word
            more = np.flatnonzero(_BLANK[data[end:end + 4096]])
            end = end + int(more[0]) if len(more) else min(end + 4096, len(data))
        part = data[at:end]
        edge = np.flatnonzero(np.diff(~_BLANK[part], prepend=False, append=False))
        first, last = edge[::2], edge[1::2]
        if len(part) <= len(_UP):
            up, down = _UP, _DOWN
        else:  # one word longer than a block
            up = _powers(_BASE, len(part))
            down = _powers(pow(_BASE, -1, 2**64), len(part))
        total = np.zeros(len(part) + 1, dtype=_U64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        found = mix((total[last] - total[first]) * down[first])
        if with_ending:
            before = np.where(last - first > 1, part[last - 2], 0)
            ending = mix(_BYTE[part[last - 1]] * _U64(3) + np.where(last - first > 1, _BYTE[before], _U64(0)))
            found = (found & ~_U64(255)) | (ending >> _U64(56))
        hashes.append(found)
        starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, _U64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def batch_words(texts: pa.Array, with_ending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin (one extra end).

    A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parted = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()),
                                         pa.scalar(" ", pa.large_string()))
    if len(parted) == 0:
        return np.empty(0, _U64), np.zeros(1, np.int64)
    _, offsets, data = parted.buffers()
    offsets = np.frombuffer(offsets, np.int64)[parted.offset:parted.offset + len(parted) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    hashes, starts = hash_words(data, with_ending)
    return hashes, np.searchsorted(starts, offsets - offsets[0])


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``max_bytes`` of text (one row at least).

    Memory that Arrow keeps from earlier batches is given back first: workers live on between
    tasks, beside the executor's own memory.
    """
    pa.default_memory_pool().release_unused()
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's word hashes.

    A text with fewer words than a shingle has its whole sequence as its one shingle; a text
    without words has none.
    """
    n = len(words)
    if n == 0:
        return words
    span = min(n, SHINGLE_WORDS)
    total = words[:n - span + 1] * _PLACE[0]
    for k in range(1, span):
        total = total + words[k:n - span + 1 + k] * _PLACE[k]
    shingles = np.sort(mix(total + _U64(span)))
    if len(shingles) > 1:
        keep = np.empty(len(shingles), bool)
        keep[0] = True
        np.not_equal(shingles[1:], shingles[:-1], out=keep[1:])
        shingles = shingles[keep]
    return shingles


def similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b| for two sorted distinct arrays."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
