"""Token ids on disk in the fewest bits that the vocabulary allows.

A file holds, all little-endian: a header (8-byte mark, bits per id, ids per block, ids, documents,
blocks), the document ids, the place of each document's first id, the byte offset of every block,
and the blocks. Inside a block, each 64 ids fill exactly ``bits`` 64-bit words, so that numpy packs
and unpacks all groups of a block at once and a reader can seek to any id.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.llm.byte_level import kept_in_worker, tokenizer_file
from tsreduce.llm.texts import id_and_text, pieces, task_count
from tsreduce.session import new_output_dir
from tsreduce.sources.tables import table

MARK = b"IDBITS01"
BLOCK = 1 << 14
# Ids of a file, which are packed while they are gathered.
FILE_IDS = 1 << 23


def bits_for(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in groups of 64, each group in ``bits`` words; the last group is filled up with zeros."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of ``pack``'s result."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[:n]


class IdWriter:
    """Gathers one file; ids are packed as soon as they fill a block."""

    def __init__(self, bits: int):
        self._bits, self.doc_ids, self._starts = bits, [], [0]
        self._blocks: list[bytes] = []
        self._open = np.zeros(0, np.uint32)  # ids that don't fill a block yet
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    @property
    def n_ids(self) -> int:
        return self._starts[-1]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self._starts.append(self.n_ids + len(ids))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= 8 * BLOCK:
            self._pack()

    def _pack(self) -> None:
        ids = np.concatenate([self._open, *self._waiting])
        full = len(ids) // BLOCK * BLOCK
        self._blocks += [pack(ids[at:at + BLOCK], self._bits) for at in range(0, full, BLOCK)]
        self._open, self._waiting, self._n_waiting = ids[full:].copy(), [], 0

    def write(self, file) -> None:
        """Write all to a binary stream."""
        self._pack()
        blocks = self._blocks + ([pack(self._open, self._bits)] if len(self._open) else [])
        head = np.array([self._bits, BLOCK, self.n_ids, len(self.doc_ids), len(blocks)], "<u8").tobytes()
        tables = np.array(self.doc_ids, "<i8").tobytes() + np.array(self._starts, "<u8").tobytes()
        first = len(MARK) + len(head) + len(tables) + 8 * (len(blocks) + 1)
        offsets = first + np.cumsum([0, *map(len, blocks)])
        for part in (MARK, head, tables, offsets.astype("<u8").tobytes(), *blocks):
            file.write(part)


class IdFile:
    """Reads a file of packed ids; ``read`` fetches only the blocks that hold the range."""

    def __init__(self, file):
        self._file = file
        if file.read(8) != MARK:
            raise ValueError("not a file of packed ids")
        self.bits, self.block, self.n_ids, n_docs, n_blocks = np.frombuffer(file.read(40), "<u8").astype(int).tolist()
        self.doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
        self.starts = np.frombuffer(file.read(8 * n_docs + 8), "<u8").astype(np.int64)
        self._offsets = np.frombuffer(file.read(8 * n_blocks + 8), "<u8").astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block + 1
        self._file.seek(int(self._offsets[first]))
        packed = self._file.read(int(self._offsets[last] - self._offsets[first]))
        n = min(last * self.block, self.n_ids) - first * self.block
        return unpack(packed, n, self.bits)[start - first * self.block:stop - first * self.block]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark writes local ones as ``file:/path``."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    encoder, (store, path) = kept_in_worker(tokenizer, lambda: tokenizer_file(tokenizer)), _store(folder)
    bits = bits_for(max(encoder.vocabulary_size, (end_id or 0) + 1))
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    held = IdWriter(bits)

    def close() -> pa.RecordBatch:
        name = f"{path}/{uuid.uuid4().hex}.ids"  # a repeated task writes new files; only listed ones count
        with store.open_output_stream(name) as file:
            held.write(file)
        return pa.RecordBatch.from_pydict({"file": [os.path.basename(name)], "first_doc": [held.doc_ids[0]], "n_ids": [held.n_ids]})

    store.create_dir(path, recursive=True)
    for batch in pieces(batches, limit=1 << 20):
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
            held.add(doc, np.frombuffer(ids + end, "<u4"))
            if held.n_ids >= FILE_IDS:
                yield close()
                held = IdWriter(bits)
    if held.doc_ids:
        yield close()


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts below ``folder`` in ascending order of ``id_col``; list the files.

    The list has ``file``, ``first_doc`` and ``start`` (ids in all files before it) and is itself
    written to ``folder``, so that reading it never writes ids again. A missing text is empty and
    has only the end id. Rows that share an id stand side by side. ``folder`` must be one that all
    executors reach.
    """
    ordered = (id_and_text(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(lambda batches: _write(batches, f"{folder}/ids", tokenizer, end_id),
                       "file string, first_doc long, n_ids long").write.parquet(f"{folder}/files")
    # One row for each file of some million ids: few enough for one ordered window.
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/files").select(
        "file", "first_doc", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Each document's place, length and checksum, as read back from the listed files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(f"{folder}/ids")
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    ids = IdFile(file)
                    sums = []
                    for a, b in zip(ids.starts[:-1].tolist(), ids.starts[1:].tolist(), strict=True):
                        if not sums or b > read_to:
                            read_from, read_to = a, max(b, min(a + 64 * BLOCK, ids.n_ids))
                            some = ids.read(read_from, read_to).astype("<u4")
                        sums.append(zlib.crc32(some[a - read_from:b - read_from]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids.doc_ids), pa.array(ids.starts[:-1] + start), pa.array(np.diff(ids.starts)),
                         pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("file", "start").repartition(task_count(files), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the whole corpus as packed token ids for a trainer, and report every document from the files."""
    out = new_output_dir(spark, "token-ids")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_ids(table(spark, folder, "documents"), out, tokenizer, end_id), out)
