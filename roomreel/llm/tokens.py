"""Exact token ids of whole texts from a byte-level tokenizer file, at corpus speed.

A byte-level tokenizer never joins a word with the blank or the punctuation after it, so a text
cut there gives the same ids piece by piece.  Each worker keeps the ids of short pieces in
a table of fixed size and looks up all pieces of a batch at once; only pieces that aren't in
the table go to the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
_SLOT_BITS = 20
_KEY_BYTES = 23  # longest piece kept; a key is its bytes, its length and whether a space comes before
_U64 = np.uint64
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], _U64)
_MIX = [_U64(0x9E3779B97F4A7C15), _U64(0xC2B2AE3D27D4EB4F), _U64(0x165667B19E3779F9)]
# Blanks that a piece may start with, by their first three bytes in UTF-8.
_BLANKS = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_SHORT_BLANK = np.zeros(256, bool)
_SHORT_BLANK[[ord(c) for c in _BLANKS if ord(c) < 128]] = True
_LONG_BLANKS = {n: np.array([int.from_bytes(c.encode(), "little") for c in _BLANKS if len(c.encode()) == n], _U64)
                for n in (2, 3)}
# What each byte is: 1 an ASCII letter or digit, 2 another ASCII mark but no apostrophe, 4 any of
# these or an apostrophe, 8 a space, 16 a line break, 32 part of a character beyond ASCII.
_WORD, _MARK, _VISIBLE, _SPACE, _BREAK, _WIDE = 1, 2, 4, 8, 16, 32
_CLASS = bytes(_SPACE if b == 32 else _BREAK if b == 10 else _WIDE if b >= 128 else 0 if not 32 < b < 127 else
               _VISIBLE | (_WORD if chr(b).isalnum() else 0 if b == 39 else _MARK) for b in range(256))


def tokenizer_path(folder: str | None = None, name: str = BYTE_TOKENIZER) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _piece_ends(data: np.ndarray) -> np.ndarray:
    """Where pieces end: at spaces, before a mark that follows a word (in ASCII letters or digits,
    or in accented Latin or Cyrillic letters), and after a single line break."""
    kind = np.frombuffer(data.tobytes().translate(_CLASS), np.uint8)
    before, at = kind[:-1], kind[1:]
    cut = kind == _SPACE
    cut[1:] |= ((before << 1) & at & _MARK) != 0
    wide = np.flatnonzero((before & _WIDE) & ((at & _MARK) << 4)) + 1
    lead, last = data[wide - 2], data[wide - 1]
    cut[wide] = ((lead == 0xC3) & (last != 0x97) & (last != 0xB7)) | (lead == 0xD0) | (lead == 0xD1)
    lines = np.flatnonzero(kind[1:-1] == _BREAK) + 1
    cut[lines[(kind[lines - 1] & kind[lines + 1] & _VISIBLE) != 0] + 1] = True
    return np.flatnonzero(cut)


def _keys(data: np.ndarray, begin: np.ndarray, length: np.ndarray, first: np.ndarray,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three numbers that tell pieces of up to 23 bytes apart; ``data`` has 24 bytes to spare."""
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    a = words[begin] & _MASKS[np.minimum(length, 8)]
    b = np.zeros(len(begin), _U64)
    c = (length.astype(_U64) & _U64(127)) << _U64(56) | first.astype(_U64) << _U64(63)
    more = np.flatnonzero(length > 8)
    b[more] = words[begin[more] + 8] & _MASKS[np.minimum(length[more] - 8, 8)]
    more = more[length[more] > 16]
    c[more] |= words[begin[more] + 16] & _MASKS[np.minimum(length[more] - 16, 7)]
    return a, b, c


def _starts_blank(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether pieces are empty or start with a blank character."""
    byte = data[begin]
    blank = byte <= 32
    blank[blank] = _SHORT_BLANK[byte[blank]]
    other = np.flatnonzero(byte >= 128)
    three = data[begin[other]].astype(_U64) | data[begin[other] + 1].astype(_U64) << _U64(8) | data[
        begin[other] + 2].astype(_U64) << _U64(16)
    for n, blanks in _LONG_BLANKS.items():
        blank[other] |= np.isin(three & _MASKS[n], blanks)
    return blank


class TextEncoder:
    """Encodes texts as the tokenizer does by itself, adding no special tokens.  Where a text
    contains the string of an added token, that token's id stands for it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.vocabulary = self.tokenizer.get_vocab_size()
        # In a byte-level vocabulary the letter Ġ stands for the space byte.
        self.after_space = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ")
                                     for i in range(self.vocabulary)])
        slots = 1 << _SLOT_BITS
        self.keys = [np.zeros(slots, _U64) for _ in range(3)]
        self.begins, self.counts = np.zeros(slots, np.int32), np.zeros(slots, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _encode_all(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [np.array(ids, np.uint32) for ids in found], [len(ids) for ids in found]

    def _encode_after_space(self, pieces: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of pieces that follow a space, encoded as running text and told apart by the spaces."""
        runs = [" " + " ".join(pieces[i:i + 100]) for i in range(0, len(pieces), 100)]
        ids = [np.array(e.ids, np.uint32)
               for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        joined = np.concatenate([*ids, np.empty(0, np.uint32)])
        counts = np.diff(np.append(np.flatnonzero(self.after_space[joined]), len(joined))).tolist()
        if len(counts) != len(pieces):
            raise ValueError("the tokenizer joins words across spaces")
        return ids, counts

    def _keep(self, keys: list[np.ndarray], slots: np.ndarray, begins: np.ndarray, counts: np.ndarray,
              ids: np.ndarray) -> None:
        """Put new short pieces where the table has room; frequent ones come early."""
        free = np.flatnonzero(self.keys[2][slots] == 0)
        free = free[np.unique(slots[free], return_index=True)[1]]
        if len(free) == 0:
            return
        n = counts[free]
        ends = np.cumsum(n)
        for column, key in zip(self.keys, keys):
            column[slots[free]] = key[free]
        self.begins[slots[free]], self.counts[slots[free]] = len(self.ids) + ends - n, n
        self.ids = np.concatenate([self.ids, ids[np.repeat(begins[free] - (ends - n), n) + np.arange(n.sum())]])

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (one extra end); a null text
        has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(texts) == 0:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        # A space ends every text, so that every piece ends at a space.
        blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        _, offsets, data = pc.binary_join_element_wise(texts, none, blank).buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
        data = np.concatenate([np.frombuffer(data, np.uint8)[:offsets[-1]], np.zeros(24, np.uint8)])
        end = _piece_ends(data[:-24])
        after_space = data[end[:-1]] == 32
        begin = np.concatenate([[0], end[:-1] + after_space])
        length = end - begin
        bounds = np.searchsorted(end, offsets)
        first = np.concatenate([[True], ~after_space])  # pieces with no space before them
        first[bounds[:-1]] = True

        keys = _keys(data, begin, length, first)
        mixed = keys[0] * _MIX[0] ^ keys[1] * _MIX[1] ^ keys[2] * _MIX[2]
        slots = ((mixed ^ (mixed >> _U64(29))) * _MIX[0] >> _U64(64 - _SLOT_BITS)).astype(np.int64)
        hit = length <= _KEY_BYTES
        for column, key in zip(self.keys, keys):
            hit &= column[slots] == key
        starts, counts = self.begins[slots].astype(np.int64), self.counts[slots].astype(np.int64)

        # Runs of blanks must not be cut, and added tokens are found before a text is cut into
        # words: such texts are encoded whole, in place of their first piece.
        uncut = np.logical_or.reduceat(~first & _starts_blank(data, begin), bounds[:-1])
        if self.added:
            uncut |= pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)
        uncut = np.flatnonzero(uncut)
        new_ids, new_counts = self._encode_all(texts.take(pa.array(uncut)).to_pylist())
        whole = np.zeros(len(texts), bool)
        whole[uncut] = True
        in_whole = np.repeat(whole, np.diff(bounds))

        missed = np.flatnonzero(~hit & ~in_whole)
        raw = data.tobytes()
        for_missed = np.empty(len(missed), np.int64)
        for kind in (True, False):
            at = np.flatnonzero(first[missed] == kind)
            chosen = missed[at]
            pieces = [raw[a:b] for a, b in zip(begin[chosen].tolist(), end[chosen].tolist())]
            place = {piece: len(new_counts) + k for k, piece in enumerate(dict.fromkeys(pieces))}
            new = [piece.decode() for piece in place]
            more_ids, more_counts = self._encode_all(new) if kind else self._encode_after_space(new)
            new_ids += more_ids
            new_counts += more_counts
            for_missed[at] = [place[p] for p in pieces]
        fresh = np.concatenate([*new_ids, np.empty(0, np.uint32)])
        sizes = np.array(new_counts, np.int64)
        places = np.cumsum(sizes) - sizes
        pool = np.concatenate([self.ids, fresh])
        starts[missed], counts[missed] = len(self.ids) + places[for_missed], sizes[for_missed]
        counts[in_whole] = 0
        starts[bounds[:-1][uncut]], counts[bounds[:-1][uncut]] = len(self.ids) + places[:len(uncut)], sizes[:len(uncut)]

        ends = np.cumsum(counts)
        ids = pool[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])]
        short = length[missed] <= _KEY_BYTES
        kept = missed[short]
        self._keep([key[kept] for key in keys], slots[kept], places[for_missed[short]], sizes[for_missed[short]], fresh)
        return ids, np.concatenate([[0], ends])[bounds]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        ids, bounds = self.encode_array(pa.array(texts, pa.large_string()))
        data = ids.astype("<u4").tobytes()
        return [data[4 * a:4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_array``, with the end id after every text."""
        ids, bounds = self.encode_array(texts)
        return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TextEncoder(path)
