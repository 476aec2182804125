"""Whole batches of UTF-8 text as numpy arrays: words, lines and hashes of any span.

Tasks receive Arrow batches. Their string column already lies in one buffer of bytes, so words and
spans of all documents of a batch can be found and hashed at once, without a Python object for
each of them. Words are runs of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text that are handled at once; a longer document is a batch of its own.
BATCH_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that text operators read; a missing text is an empty one."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def task_count(df: DataFrame) -> int:
    """Partitions for a shuffle whose small rows take long or much memory: adaptive execution, which goes by
    bytes, doesn't put them together."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, the list of its ``span`` numbers, from one row for each.

    Rows are sorted by Spark and only strung together here, so that no table of lists fills up.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # spans of the last document so far
        for batch in batches:
            doc, span = (column.to_numpy() for column in batch.columns)
            if not len(doc):
                continue
            if held and held[0][0][0] != doc[0]:
                yield strung(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            last = int(np.searchsorted(doc, doc[-1]))
            if last:
                held.append((doc[:last], span[:last]))
                yield strung(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append((doc[last:].copy(), span[last:].copy()))
        if held:
            yield strung(*map(np.concatenate, zip(*held, strict=True)))

    def strung(doc: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(span))
        return pa.RecordBatch.from_arrays([pa.array(doc[first]), lists], names=["doc_id", "spans"])

    return (spans.select("doc_id", "span").repartition(task_count(spans), "doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(gather, "doc_id long, spans array<long>"))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``limit`` bytes of text."""
    for batch in batches:
        _, ends = buffer_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their n + 1 bounds, starting at 0. The column has no nulls."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; no run crosses a bound."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    first, last = inside.copy(), inside.copy()
    if n:
        first[1:] &= ~inside[:-1] | cut[1:n]
        last[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words of a batch."""
    return runs(~SPACES[data], bounds)


def document_of(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the document that holds each start; empty documents hold none."""
    return np.searchsorted(bounds, starts, side="right") - 1


def totals(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the marks between each two bounds."""
    running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return running[bounds[1:]] - running[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift finaliser)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class SpanHashes:
    """64-bit hashes of any spans of a buffer, from running sums of a polynomial.

    Equal bytes have equal hashes in every batch and task. Instead of bytes, ``data`` can be any
    64-bit values, such as hashes of words.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls, n = SpanHashes, len(data) + 1
        if len(cls._powers) < n or len(cls._powers) > 4 * max(n, BATCH_BYTES):
            n = max(n, BATCH_BYTES)
            cls._powers, cls._inverses = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x, np.uint64))])
                                          for x in (_ODD, _ODD_INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * cls._powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts] + (ends - starts).astype(np.uint64))
