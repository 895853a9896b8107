"""Token ids of a corpus in binary shards that a trainer can map into memory.

A shard holds the ids of consecutive documents, one after the other, as little-endian
unsigned 16-bit integers (32-bit for larger vocabularies).  Where each document ends, and
which document it is, are two rising sequences kept in Elias-Fano form: the low bits of every
value packed side by side, the high bits in unary with a position sample every 256 values.
That takes about two bits plus log2(average gap) per document instead of 64-bit tables, and
any document's offset is still found without decoding the rest.

Layout of a shard: ids, packed ends, packed document ids, then a JSON footer and its length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import text_slices
from roomreel.llm.tokens import text_encoder

_SAMPLE = 256
_READ_BYTES = 4 << 20


class EliasFano:
    """A non-decreasing sequence of non-negative integers with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray):
        self.count, self.low_bits = count, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        low_bits = max(0, low_bits)
        bits = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> bits) & np.uint64(1)).astype(np.uint8).ravel(),
                          bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low, np.packbits(high, bitorder="little"),
                   ones[::_SAMPLE].astype("<u4" if n == 0 or ones[-1] < 2**32 else "<u8"))

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.int64)
        for bit in range(self.low_bits):
            place = at * self.low_bits + bit
            out |= ((self.low[place >> 3] >> (place & 7)) & 1).astype(np.int64) << bit
        return out

    def __getitem__(self, i: int) -> int:
        """Value ``i``: jump to the sampled position before it, then select within that run."""
        first = int(self.samples[i // _SAMPLE])
        rest, at = i % _SAMPLE, first
        while True:
            byte = at >> 3
            run = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
            ones = np.flatnonzero(run[at & 7:])
            if rest < len(ones):
                high = at + int(ones[rest]) - i
                return (high << self.low_bits) | int(self._low(np.array([i]))[0])
            rest -= len(ones)
            at = (byte + 64) << 3

    def unpack(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        places = np.arange(self.count)
        return ((ones - places) << self.low_bits) | self._low(places)

    def parts(self) -> tuple[dict, bytes]:
        arrays = [self.low, self.high, self.samples]
        about = {"count": self.count, "low_bits": self.low_bits, "sizes": [a.nbytes for a in arrays],
                 "sample_type": self.samples.dtype.str}
        return about, b"".join(a.tobytes() for a in arrays)

    @classmethod
    def read(cls, about: dict, data: bytes) -> EliasFano:
        low, high, samples = np.split(np.frombuffer(data, np.uint8), np.cumsum(about["sizes"])[:2])
        return cls(about["count"], about["low_bits"], low, high,
                   np.frombuffer(samples.tobytes(), about["sample_type"]))


class TokenShard:
    """Read access to one shard file."""

    def __init__(self, uri: str):
        files, path = pafs.FileSystem.from_uri(uri)
        self.file = files.open_input_file(path)
        size = self.file.size()
        footer = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.about = json.loads(self.file.read_at(footer, size - 8 - footer))
        at = self.about["id_bytes"]
        packed = []
        for name in ("ends", "doc_ids"):
            length = sum(self.about[name]["sizes"])
            packed.append(EliasFano.read(self.about[name], self.file.read_at(length, at)))
            at += length
        self.ends, self.packed_doc_ids = packed
        self.type = np.dtype(self.about["id_type"])

    def document(self, i: int) -> np.ndarray:
        """Ids of the shard's document ``i``."""
        start = self.ends[i - 1] if i else 0
        return self.ids(start, self.ends[i])

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.type)

    def doc_ids(self) -> list[int | None]:
        known = (self.packed_doc_ids.unpack() + self.about["first_doc_id"]).tolist()
        return [None] * self.about["without_id"] + known


def _write_shard(folder: str, tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        id_type = np.dtype("<u2" if encoder.vocabulary <= 2**16 else "<u4")
        task = TaskContext.get()
        uri = f"{folder}/ids-{task.partitionId():06d}.bin"
        files, path = pafs.FileSystem.from_uri(uri)
        lengths, doc_ids, file = [], [], None
        for batch in batches:
            for part in text_slices(batch):
                if file is None:
                    files.create_dir(os.path.dirname(path), recursive=True)
                    # An attempt writes its own file and renames it when complete.
                    file = files.open_output_stream(f"{path}.{task.taskAttemptId()}")
                ids, bounds = encoder.encode_documents(part.column("text"))
                file.write(ids.astype(id_type).tobytes())
                lengths += np.diff(bounds).tolist()
                doc_ids += part.column("doc_id").to_pylist()
        if file is None:
            return
        known = np.array([d for d in doc_ids if d is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        ends = np.cumsum(lengths)
        about = {"id_type": id_type.str, "id_bytes": int(ends[-1]) * id_type.itemsize,
                 "first_doc_id": first, "without_id": len(doc_ids) - len(known)}
        for name, values in (("ends", ends), ("doc_ids", known - first)):
            about[name], data = EliasFano.pack(values).parts()
            file.write(data)
        footer = json.dumps(about).encode()
        file.write(footer + len(footer).to_bytes(8, "little"))
        file.close()
        files.move(f"{path}.{task.taskAttemptId()}", path)
        yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "uri": [uri],
                                          "documents": [len(lengths)], "ids": [int(ends[-1])]})

    return write


def write_token_store(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` and write its ids, each document ended by id 2, in
    ascending ``doc_id`` order under ``folder`` (a URI all executors can write to).

    Needs columns ``doc_id`` and ``text``; others are ignored.  A null or empty text is a
    document of the end id alone; rows without an id come first, rows that share one stay
    separate documents, ordered by text.  Each task writes one shard; a repeated task
    replaces its shard.  Only the list of shards passes through Spark's driver.
    """
    shards = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(_write_shard(folder, tokenizer),
                          "shard bigint, uri string, documents bigint, ids bigint")).collect()
    rows, start = [], 0
    for shard in sorted(shards):
        rows.append((shard.shard, shard.uri, shard.documents, start))
        start += shard.ids
    (spark.createDataFrame(rows, "shard bigint, uri string, documents bigint, start bigint")
     .coalesce(1).write.parquet(f"{folder}/shards"))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = TokenShard(row["uri"])
            ends, doc_ids = shard.ends.unpack(), shard.doc_ids()
            at, step = 0, _READ_BYTES // shard.type.itemsize
            while at < len(ends):
                start = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, start + step, side="right")))
                ids = shard.ids(start, int(ends[to - 1])).astype("<u4").tobytes()
                bounds = [start, *ends[at:to].tolist()]
                cuts = [4 * (b - start) for b in bounds]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids[at:to], pa.int64()),
                    "start": pa.array([row["start"] + b for b in bounds[:-1]], pa.int64()),
                    "ids": pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})
                at = to


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document: ``start`` counts the ids of all
    documents before it, ``ids`` holds little-endian unsigned 32-bit integers."""
    shards = spark.read.parquet(f"{folder}/shards")
    return (shards.select("uri", "start").repartition(max(1, shards.count()))
            .mapInArrow(_read_shards, "doc_id bigint, start bigint, ids binary"))
