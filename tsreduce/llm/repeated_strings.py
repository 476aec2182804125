"""Remove every string of 100 bytes that already stood earlier in the corpus.

Strings are ranked at growing lengths, as when a suffix array is built by prefix doubling, and
only those that still tie go on:

1. Of the pieces of 25 bytes in a window of 100, the one with the smallest hash stands for the
   window. Equal windows have equal pieces, so Spark sorts only these sampled places, about one in
   forty bytes, and drops all whose piece is unique.
2. Windows around a tied piece lie in one stretch of text. Where the whole stretch ties with an
   earlier one, all its windows repeat.
3. In stretches that tie only in part, every position gets the rank of its 25 bytes, then of 50 and
   100 from pairs of ranks, until it is unique or the length is reached.

Documents are read again for steps 3 and 4 (the cut); no array of all positions is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import SpanHashes, buffer_of, document_of, id_and_text, pieces, runs, spans_by_document, task_count
from tsreduce.operators.materialize import materialize
from tsreduce.sources.tables import table

LENGTH, PIECE = 100, 25
_SPREAD = LENGTH - PIECE + 1  # pieces of a window
# Bytes of text whose places are compared at once, also inside a long document.
SLICE = 1 << 20
# A stretch is one number: its first window's start, and how many windows follow it.
_AFTER = 1 << 7


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Ids, bytes and bounds of some texts; long ones come in slices that share all but one byte of a
    window, with the number of bytes before each."""
    for batch in pieces(batches, limit=SLICE):
        data, bounds = buffer_of(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        if len(data) <= 2 * SLICE:
            yield ids, data, bounds, 0
            continue
        for at in range(0, len(data) - LENGTH + 1, SLICE):  # one text
            part = data[at:at + SLICE + LENGTH - 1]
            yield ids, part, np.array([0, len(part)]), at


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sampled piece: its hash, that of its stretch of text, and the stretch.

    ``sure`` marks stretches that already repeat an earlier one of the same batch, as in periodic
    texts. They need no comparison, so a piece that fills whole documents does not fill one task.
    """
    for ids, data, bounds, before in _slices(batches):
        if len(data) < LENGTH:
            continue
        hashes, at = SpanHashes(data), np.arange(len(data) - PIECE + 1)
        piece = hashes.of(at, at + PIECE)
        # The upper half of the hash, then the place: the least is the first of the smallest.
        least, width = piece >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), 1
        while 2 * width <= _SPREAD:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = _SPREAD - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        chosen, start = (least & np.uint64(0xFFFFFFFF)).astype(np.int64), np.arange(len(least))
        document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(start)]
        inside = start + LENGTH <= bounds[document + 1]
        chosen, start, document = chosen[inside], start[inside], document[inside]
        if not len(start):
            continue
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        windows = np.diff(np.append(first, len(start)))
        begin, owner = start[first], document[first]
        stretch = hashes.of(begin, begin + windows - 1 + LENGTH)
        rows = np.stack([piece[chosen[first]].view(np.int64), stretch.view(np.int64), ids[owner],
                         (begin - bounds[owner] + before) * _AFTER + windows - 1])
        rows = rows[:, np.lexsort(rows[::-1])]
        same = np.concatenate([[False], (rows[:2, 1:] == rows[:2, :-1]).all(0)])
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        sure = (rows[2:] != rows[2:, head]).any(0)  # a repeated row is no repeated text
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(sure)], names=["piece", "stretch", "doc_id", "span", "sure"])


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by piece, stretch and place: stretches that repeat as a whole, and those
    whose piece ties while the stretch is the first of its kind (``open``)."""
    head = np.zeros((0, 5), np.int64)  # the last first-of-its-kind, and whether it was already told
    for batch in batches:
        sure = batch.column("sure").to_numpy(zero_copy_only=False)
        rows = np.stack([*(column.to_numpy() for column in batch.columns[:4]), np.zeros(batch.num_rows, np.int64)], 1)
        yield _told(rows[sure], False)
        rows = np.concatenate([head, rows[~sure]])
        if not len(rows):
            continue
        same_piece = np.concatenate([[False], rows[1:, 0] == rows[:-1, 0]])
        same_stretch = same_piece & np.concatenate([[False], rows[1:, 1] == rows[:-1, 1]])
        again = same_stretch & np.concatenate([[False], (rows[1:, 2:4] == rows[:-1, 2:4]).all(1)])  # a repeated row
        firsts = np.flatnonzero(~same_stretch)
        others = np.zeros(len(firsts), bool)  # another kind of stretch has the same piece
        follows = same_piece[firsts]
        others |= follows
        others[:-1] |= follows[1:]
        tied = firsts[others & (rows[firsts, 4] == 0)]
        head = rows[firsts[-1:]].copy()
        head[:, 4] |= others[-1:]
        yield _told(rows[same_stretch & ~again], False)
        yield _told(rows[tied], True)


def _told(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(rows[:, i]) for i in (0, 2, 3)), pa.array(np.full(len(rows), is_open))],
                                      names=["piece", "doc_id", "span", "open"])


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch."""
    for batch in batches:
        made = []
        for doc, text, stretches in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "stretches")), strict=True):
            data = text.encode()
            made += [(x["piece"], doc, x["span"] // _AFTER, data[x["span"] // _AFTER:x["span"] // _AFTER + x["span"] % _AFTER + LENGTH]) for x in stretches]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in made], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                         names=["piece", "doc_id", "start", "bytes"])


def tied_windows(hashes: SpanHashes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places between each start and end whose ``LENGTH`` bytes occur again there, and a rank that equal ones share."""
    length = end - start - PIECE + 1
    place = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    end = np.repeat(end, length)
    rank = np.full(int(end.max()) + LENGTH, -1)
    key, size = hashes.of(place, place + PIECE), PIECE
    while True:
        _, own, count = np.unique(key, return_inverse=True, return_counts=True)
        tied = count[own] > 1
        rank[:] = -1
        place, own, end = place[tied], own[tied], end[tied]
        rank[place] = own
        if size == LENGTH or not len(place):
            return place, own
        after = rank[place + size]  # -1 where the second half is unique
        goes_on = (after >= 0) & (place + 2 * size <= end)
        place, own, end, after = place[goes_on], own[goes_on], end[goes_on], after[goes_on]
        key, size = own * np.int64(len(count)) + after, 2 * size


def _compare(batches: Iterator[pa.RecordBatch], together: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Windows of open stretches, sorted by piece, that have an equal and earlier one."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        data, bounds = buffer_of(rows.column("bytes").combine_chunks())
        place, rank = tied_windows(SpanHashes(data), bounds[:-1], bounds[1:])
        row = document_of(place, bounds)
        doc, start = rows.column("doc_id").to_numpy()[row], rows.column("start").to_numpy()[row] + place - bounds[row]
        order = np.lexsort((start, doc, rank))
        doc, start, rank = doc[order], start[order], rank[order]
        head = np.maximum.accumulate(np.where(np.concatenate([[True], rank[1:] != rank[:-1]]), np.arange(len(rank)), 0)) if len(rank) else order
        later = (doc != doc[head]) | (start != start[head])
        return spans_of(doc[later], start[later])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) > together:
            rows = pa.Table.from_batches(held)
            piece = rows.column("piece").to_numpy()
            cut = int(np.searchsorted(piece, piece[-1]))
            if cut:
                yield settle(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def spans_of(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring windows as stretches."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    # A long run is cut, as a stretch holds few windows.
    at = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
    first = np.flatnonzero(at % (_AFTER - 1) == 0)
    last = np.append(first, len(doc))[1:] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first] * _AFTER + start[last] - start[first])], names=["doc_id", "span"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the stretches with the hash of its bytes."""
    for batch in pieces(batches, "bytes", SLICE):
        data, bounds = buffer_of(batch.column("bytes"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds) - LENGTH + 1)
        place = bounds[row] + np.arange(len(row)) - np.searchsorted(row, row)
        start = batch.column("start").to_numpy()[row] + place - bounds[row]
        yield pa.RecordBatch.from_arrays([pa.array(SpanHashes(data).of(place, place + LENGTH).view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[row]),
                                          pa.array(start)], names=["rank", "doc_id", "start"])


def repeated_spans(docs: DataFrame, largest: int = 10_000) -> DataFrame:
    """``doc_id`` and ``span`` of windows that stood earlier in ``docs`` (``doc_id``, ``text``).

    Open stretches with one piece are compared in one task, unless there are over ``largest``; the
    windows of those are ranked by Spark instead, one by one.
    """
    sampled = docs.mapInArrow(_sample, "piece long, stretch long, doc_id long, span long, sure boolean")
    ties = materialize(sampled.repartition(F.when(F.col("sure"), F.xxhash64("doc_id", "span")).otherwise(F.col("piece"))).sortWithinPartitions("piece", "stretch", "doc_id", "span").mapInArrow(
        _ties, "piece long, doc_id long, span long, open boolean"))
    opened = ties.filter("open")
    stretches = opened.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "span")).alias("stretches"))
    texts = materialize(docs.join(stretches, "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        _texts_of, "piece long, doc_id long, start long, bytes binary"))
    large = materialize(opened.groupBy("piece").count().filter(F.col("count") > largest).select("piece"))
    spans = "doc_id long, span long"
    found = ties.filter("NOT open").select("doc_id", "span").union(
        texts.join(large, "piece", "left_anti").repartition(task_count(docs), "piece").sortWithinPartitions("piece").mapInArrow(_compare, spans))
    if not large.isEmpty():
        windows = texts.join(large, "piece", "left_semi").select("piece", "doc_id", "start", "bytes").mapInArrow(
            _windows, "rank long, doc_id long, start long")
        first = windows.groupBy("rank").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        later = windows.join(first, "rank").filter(F.struct("doc_id", "start") != F.col("first"))
        found = found.union(later.select("doc_id", (F.col("start") * _AFTER).alias("span")))
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        made = []
        for doc, text, spans in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "spans")), strict=True):
            data = text.encode()
            removed = np.zeros(len(data) + 1, np.int32)
            for span in spans or ():
                removed[min(span // _AFTER, len(data))] += 1
                removed[min(span // _AFTER + span % _AFTER + LENGTH, len(data))] -= 1
            removed = np.cumsum(removed[:-1], dtype=np.int32) > 0
            left = np.frombuffer(data, np.uint8)[~removed].tobytes()
            made.append((doc, len(data), len(data) - len(left), len(runs(removed, np.array([0, len(data)]))[0]), left))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in made], kind) for i, kind in enumerate([pa.int64()] * 4 + [pa.binary()])],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that are left) of each row.

    A byte goes if it lies in any string of ``LENGTH`` bytes that also starts earlier: in a document
    with a smaller id, or further up in the same one. Strings are judged on the texts as they come
    and never cross documents. A missing text is empty. Equal rows with one id count as one document
    and all have its result. Rows without an id are left out.
    """
    texts = id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    spans = spans_by_document(repeated_spans(texts, **options))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What exact deduplication of long strings removes from every document, with a checksum of the rest."""
    cut = remove_repeated_strings(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
