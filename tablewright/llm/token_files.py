"""Token ids in files of fixed-width bit fields, for training jobs that read at random places.

Each id takes the fewest bits that hold the largest id of the vocabulary. A file has

* the magic bytes, then blocks of ``BLOCK_IDS`` ids (the last may be shorter). Within a
  block, 64 ids lie in as many 64-bit little-endian words as an id has bits, lowest bits first;
* tables of 64-bit integers: where each document ends (in ids), the byte where each block
  begins, the document keys (if they are integers) and whether a key is present;
* a trailer with the bits per id, the number of documents, ids and blocks, and the
  byte where the tables begin.

Any document or range of ids is read with one seek and unpacked with whole-array operations.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import as_bytes, text_encoder

MAGIC = b"TWBITS01"
BLOCK_IDS = 65_536
TRAILER = struct.Struct("<6Q")
#: Ids unpacked at once when whole files are read.
READ_IDS = 2_000_000


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as bit fields; the last group of 64 is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), bits), "<u8")
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack_bits`` made."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    ids = np.empty((len(words), 64), "<u4")
    mask = np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        field = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            field = field | (words[:, word + 1] << np.uint64(64 - shift))
        ids[:, i] = field & mask
    return ids.reshape(-1)[:count]


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes one file, block by block, so that memory doesn't grow with the ids."""

    def __init__(self, uri: str, bits: int):
        system, path = _open(uri)
        self.out, self.bits = system.open_output_stream(path), bits
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.ends, self.blocks, self.keys = [], [], []
        self.position = self.out.write(MAGIC)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.ends.append(self.n_ids)
        self.keys.append(key)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for first in range(0, count, BLOCK_IDS):
            self.blocks.append(self.position)
            self.position += self.out.write(pack_bits(ids[first:min(first + BLOCK_IDS, count)], self.bits))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        present = [key is not None for key in self.keys]
        for values in (self.ends, self.blocks, [key or 0 for key in self.keys], present):
            self.out.write(np.array(values, "<i8").tobytes())
        self.out.write(TRAILER.pack(self.bits, len(self.ends), self.n_ids, len(self.blocks), self.position, BLOCK_IDS) + MAGIC)
        self.out.close()


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(TRAILER.size + len(MAGIC), size - TRAILER.size - len(MAGIC))
        if not tail.endswith(MAGIC):
            raise ValueError(f"{uri} is not a complete token file")
        self.bits, self.n_docs, self.n_ids, n_blocks, tables, self.block_ids = TRAILER.unpack(tail[:-len(MAGIC)])
        values = np.frombuffer(self.file.read_at(8 * (3 * self.n_docs + n_blocks), tables), "<i8")
        self.ends, self.blocks, keys, present = np.split(values, np.cumsum([self.n_docs, n_blocks, self.n_docs]))
        self.keys = [int(k) if p else None for k, p in zip(keys, present)]
        self.blocks = np.append(self.blocks, tables)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only their blocks are read."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids + 1
        begin = first * self.block_ids
        packed = self.file.read_at(int(self.blocks[last] - self.blocks[first]), int(self.blocks[first]))
        return unpack_bits(packed, self.bits, min(last * self.block_ids, self.n_ids) - begin)[start - begin:stop - begin]

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(key, start, ids) of every document in order, reading about ``READ_IDS`` ids at once."""
        i = 0
        while i < self.n_docs:
            start = int(self.ends[i - 1]) if i else 0
            stop = max(i + 1, int(np.searchsorted(self.ends, start + READ_IDS, "right")))
            ids, begin = self.ids(start, int(self.ends[stop - 1])), start
            for k in range(i, stop):
                end = int(self.ends[k])
                yield self.keys[k], start, ids[start - begin:end - begin]
                start = end
            i = stop


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int = 2, partitions: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids in ascending order of an integer key; returns the list of files.

    The list (part, file, n_docs, n_ids, first_id) is a Parquet table in ``out_dir/files``, and
    ``part`` gives the order. ``out_dir`` must be storage that all executors share. Each attempt of a
    task writes a file of its own name, and only files of finished tasks are listed, so
    lost executors and repeated attempts leave nothing wrong. NULL keys come first, rows of
    the same key in order of their texts; a NULL text has just the end id.
    """
    spark = docs.sparkSession
    bits = max(text_encoder(tokenizer_path).vocabulary_size() - 1, end_id).bit_length()

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, writer = text_encoder(tokenizer_path), None
        part = TaskContext.get().partitionId()
        uri = f"{out_dir}/ids-{part:06d}-{uuid.uuid4().hex}.bits"
        for batch in batches:
            writer = writer or TokenFileWriter(uri, bits)
            for key, ids in zip(batch.column("id").to_pylist(), encoder.ids(as_bytes(batch.column("text")))):
                writer.add(key, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [uri], "n_docs": [len(writer.ends)], "n_ids": [writer.n_ids]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ranges = rows.repartitionByRange(partitions, "id") if partitions else rows.repartitionByRange("id")
    files = ranges.sortWithinPartitions("id", "text").mapInArrow(write, "part long, file string, n_docs long, n_ids long")
    files.write.parquet(f"{out_dir}/files")
    return read_file_list(spark.read.parquet(f"{out_dir}/files"))


def read_file_list(files: DataFrame) -> DataFrame:
    """Adds ``first_id``, the number of ids in all files before; the list has one row per file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the listed files, each file read by one task."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["id", "start", "ids"]
        for batch in batches:
            for uri, first in zip(batch.column("file").to_pylist(), batch.column("first_id").to_pylist()):
                rows, size = [], 0
                for key, start, ids in TokenFile(uri).documents():
                    rows.append((key, first + start, ids.tobytes()))
                    size += len(ids)
                    if size >= READ_IDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], names)

    listed = files.select("file", "first_id")
    spread = listed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "id long, start long, ids binary").withColumnRenamed("id", id_col)
