"""Remove passages that already stood in an earlier document, word for word.

A window is ``WINDOW`` consecutive words. The phrase of five words with the smallest hash stands for
the windows around it, so equal windows have equal phrases; neighbouring windows with one phrase form
a stretch.

1. Spark counts the phrases of all documents. Those found in two or more documents recur.
2. Each different stretch around a recurring phrase is written out once, by its first document.
3. Stretches are dealt out by their phrase. Each share of them gets an Aho-Corasick automaton of its
   windows, word by word, through which its stretches are streamed: every place of a window is found,
   and with it the first document that has the window.
4. All documents learn of their stretches which windows stood earlier, and lose the words under them.

Which phrases recur is told to the tasks by a bit table of bounded size. Where it is too small it lets
other phrases pass, which costs time but changes nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import (
    BATCH_BYTES,
    SPACES,
    SpanHashes,
    buffer_of,
    document_of,
    id_and_text,
    mix,
    pieces,
    spans_by_document,
    task_count,
    totals,
    words,
)
from tsreduce.operators.materialize import materialize
from tsreduce.session import new_output_dir
from tsreduce.sources.tables import table

WINDOW, PHRASE = 13, 5
_PHRASES = WINDOW - PHRASE + 1  # phrases of a window, and so the most windows of a stretch
# A span is one number: first word, a short checksum of the text, and a bit for each window that is meant.
_SUM_BITS = 16
# Largest bit table (as a power of two) that is sent to every task: 64 MB.
MOST_BITS = 29
# Words of stretches that share one automaton, and windows of very common phrases that do.
TOGETHER, PATTERNS = 200_000, 100_000


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Batches of whole texts, and long texts in parts that share all but one word of a window.

    Yields ids, checksums of the texts, bytes, starts and ends of words, bounds of texts and the
    number of the first word.
    """
    for batch in pieces(batches):
        data, bounds = buffer_of(batch.column("text"))
        ids, sums = batch.column("doc_id").to_numpy(), checksums(data, bounds)
        if len(data) <= 2 * BATCH_BYTES:
            yield ids, sums, data, *words(data, bounds), bounds, 0
            continue
        start, number, size = 0, 0, BATCH_BYTES  # one text
        while True:
            end = min(start + size, len(data))
            while end < len(data) and not SPACES[data[end]]:
                end += 1
            part = data[start:end]
            first, last = words(part, np.array([0, len(part)]))
            if end < len(data) and len(first) < 2 * WINDOW:
                size *= 2
                continue
            yield ids, sums, part, first, last, np.array([0, len(part)]), number
            if end == len(data):
                break
            start, number, size = start + int(first[1 - WINDOW]), number + len(first) + 1 - WINDOW, BATCH_BYTES


def checksums(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Short checksums that tell apart the texts of rows with one id."""
    return np.array([zlib.crc32(data[a:b]) & ((1 << _SUM_BITS) - 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64)


class Stretches:
    """All stretches of a segment: hash of the phrase and of the whole, document, first word and number of windows."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray, bounds: np.ndarray):
        sequence, at = SpanHashes(SpanHashes(data).of(starts, ends)), np.arange(len(starts) - PHRASE + 1)
        phrase = sequence.of(at, at + PHRASE)
        # The upper half of the hash, then the place: the least is the first of the smallest.
        least, width = phrase >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), 1
        while 2 * width <= _PHRASES:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = _PHRASES - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        chosen, start = (least & np.uint64(0xFFFFFFFF)).astype(np.int64), np.arange(len(least))
        document = document_of(starts, bounds)
        inside = document[start] == document[start + WINDOW - 1]
        chosen, start = chosen[inside], start[inside]
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])) if len(start) else start
        self.windows, self.start = np.diff(np.append(first, len(start))), start[first]
        self.phrase, self.document = phrase[chosen[first]].view(np.int64), document[self.start]
        self.whole = sequence.of(self.start, self.start + self.windows - 1 + WINDOW).view(np.int64)


def bit_table(keys: DataFrame, n: int) -> np.ndarray:
    """The low bits of ``n`` well-spread numbers ``key``, as a table of bounded size."""
    size = min(max(16 * n, 1 << 16).bit_length(), MOST_BITS)
    words_of_bits = keys.select(F.col("key").bitwiseAND(F.lit((1 << size) - 1)).alias("key")).groupBy(F.shiftrightunsigned("key", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.int64)
    bits[words_of_bits.column("word").to_numpy()] = words_of_bits.column("bits").to_numpy()
    return bits


def in_table(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (64 * len(bits) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 > 0


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase of a document that stands for windows."""
    for ids, _, data, starts, ends, bounds, _ in _segments(batches):
        if len(starts) >= WINDOW:
            found = Stretches(starts, ends, data, bounds)
            yield _batch(phrase=found.phrase, doc_id=ids[found.document])


def _recurring_stretches(batches: Iterator[pa.RecordBatch], recurring: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches around phrases that other documents have too."""
    for ids, sums, data, starts, ends, bounds, number in _segments(batches):
        if len(starts) >= WINDOW:
            found = Stretches(starts, ends, data, bounds)
            here = in_table(recurring, found.phrase)
            first = found.start[here] - np.searchsorted(starts, bounds)[found.document[here]] + number
            span = (first << _SUM_BITS | sums[found.document[here]]) << _PHRASES
            yield _batch(stretch=found.whole[here], doc_id=ids[found.document[here]], span=span)


def _first_key(stretch: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(stretch.view(np.uint64) ^ mix(doc.astype(np.int64).view(np.uint64))).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(key=_first_key(batch.column("stretch").to_numpy(), batch.column("doc_id").to_numpy()))


def _wordings(batches: Iterator[pa.RecordBatch], recurring: np.ndarray, firsts: np.ndarray, common: np.ndarray,
              are_common: bool) -> Iterator[pa.RecordBatch]:
    """The words of recurring stretches, joined by spaces, from the first document of each; either those
    around ``common`` phrases or the others."""
    for ids, _, data, starts, ends, bounds, _ in _segments(batches):
        if len(starts) >= WINDOW:
            found = Stretches(starts, ends, data, bounds)
            doc = ids[found.document]
            here = np.flatnonzero(in_table(recurring, found.phrase) & in_table(firsts, _first_key(found.whole, doc))
                                  & (np.isin(found.phrase, common) == are_common))
            first, last = starts[found.start[here]], ends[found.start[here] + found.windows[here] + WINDOW - 2]
            text = data.tobytes()
            wording = [b" ".join(text[a:b].split()) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            yield _batch(phrase=found.phrase[here], stretch=found.whole[here], doc_id=doc[here], words=pa.array(wording, pa.binary()))


class PassageAutomaton:
    """Finds windows in word sequences, each with the first document that has it."""

    def __init__(self) -> None:
        self._numbers: dict[bytes, int] = {}  # of words; 0 is any other word
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self._firsts: list[int] = []

    def add(self, sequence: list[bytes], doc: int) -> None:
        """Learn all windows of a sequence of words that a document has."""
        numbers = tuple(self._numbers.setdefault(word, len(self._numbers) + 1) for word in sequence)
        for at in range(len(numbers) - WINDOW + 1):
            window = numbers[at:at + WINDOW]
            known = self._automaton.get(window, -1)
            if known < 0:
                self._automaton.add_word(window, len(self._firsts))
                self._firsts.append(doc)
            elif doc < self._firsts[known]:
                self._firsts[known] = doc

    def ready(self) -> PassageAutomaton:
        self._automaton.make_automaton()
        return self

    def firsts(self, sequence: list[bytes]) -> dict[int, int]:
        """First documents of the windows of a sequence, each with one bit for every window that it was first to have."""
        found: dict[int, int] = {}
        for end, index in self._automaton.iter(tuple([self._numbers.get(word, 0) for word in sequence])):
            first = self._firsts[index]
            found[first] = found.get(first, 0) | 1 << end - WINDOW + 1
        return found


LOCATED = "stretch long, first long, windows int"


def _located(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    stretch, first, windows = zip(*rows, strict=True) if rows else ((), (), ())
    return _batch(stretch=pa.array(stretch, pa.int64()), first=pa.array(first, pa.int64()), windows=pa.array(windows, pa.int32()))


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of stretches sorted by phrase; all stretches with one phrase share an automaton."""

    def groups() -> Iterator[dict[int, tuple[int, bytes]]]:
        group: dict[int, tuple[int, bytes]] = {}
        last = None
        for batch in batches:
            for phrase, stretch, doc, wording in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if phrase != last and group:
                    yield group
                    group = {}
                last = phrase
                known = group.get(stretch)
                group[stretch] = (doc if known is None else min(doc, known[0]), wording)
        if group:
            yield group

    def settle() -> pa.RecordBatch:
        automaton.ready()
        return _located(ready + [(stretch, first, windows) for stretch, sequence in held for first, windows in automaton.firsts(sequence).items()])

    ready, held, size, automaton = [], [], 0, PassageAutomaton()
    for group in groups():
        if len(group) == 1:  # the phrase has the same words around it everywhere
            (stretch, (doc, wording)), = group.items()
            ready.append((stretch, doc, (1 << wording.count(b" ") + 2 - WINDOW) - 1))
        else:
            for stretch, (doc, wording) in group.items():
                sequence = wording.split()
                automaton.add(sequence, doc)
                held.append((stretch, sequence))
                size += len(sequence)
        if size > TOGETHER or len(ready) > TOGETHER:
            yield settle()
            ready, held, size, automaton = [], [], 0, PassageAutomaton()
    yield settle()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[bytes, tuple[int, int]] = {}
        for wording, first, last in zip(*(batch.column(x).to_pylist() for x in ("words", "doc_id", "last")), strict=True):
            sequence = wording.split()
            for at in range(len(sequence) - WINDOW + 1):
                window = b" ".join(sequence[at:at + WINDOW])
                low, high = found.get(window, (first, last))
                found[window] = min(low, first), max(high, last)
        yield _batch(window=pa.array(list(found), pa.binary()), low=pa.array([x[0] for x in found.values()], pa.int64()),
                     high=pa.array([x[1] for x in found.values()], pa.int64()))


def _locate_common(wordings: DataFrame) -> DataFrame:
    """The same for phrases with too many stretches for one task.

    Spark confirms which of their windows recur (``last`` is the last document of a stretch); automata of a bounded number of these go to all
    tasks, one after the other.
    """
    windows = materialize(wordings.mapInArrow(_windows, "window binary, low long, high long").groupBy("window").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("window", "low"))
    shares = -(-windows.count() // PATTERNS)
    found = None
    for share in range(shares):
        patterns = windows.filter(F.pmod(F.xxhash64("window"), F.lit(shares)) == share).toArrow()

        def run(batches: Iterator[pa.RecordBatch], patterns: pa.Table = patterns) -> Iterator[pa.RecordBatch]:
            automaton = PassageAutomaton()
            for window, doc in zip(patterns.column("window").to_pylist(), patterns.column("low").to_pylist(), strict=True):
                automaton.add(window.split(), doc)
            automaton.ready()
            for batch in batches:
                yield _located([(stretch, first, bits) for stretch, wording in zip(batch.column("stretch").to_pylist(), batch.column("words").to_pylist(), strict=True)
                                for first, bits in automaton.firsts(wording.split()).items()])

        located = wordings.mapInArrow(run, LOCATED)
        found = located if found is None else found.union(located)
    return found


def repeated_windows(docs: DataFrame, largest: int = 20_000) -> DataFrame:
    """``doc_id`` and ``span`` of windows that an earlier document has.

    Phrases with over ``largest`` places, or over a ten-thousandth of all, are handled apart.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "passages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    phrases = stored(docs.mapInArrow(_phrases, "phrase long, doc_id long").groupBy("phrase").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).filter("low < high").select("phrase", "n"), "phrases")
    n, places = phrases.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # By their number, at most ten thousand phrases can be common.
    common = np.array([row.phrase for row in phrases.filter(F.col("n") > max(largest, places // 10_000)).collect()], np.int64)
    recurring = spark.sparkContext.broadcast(bit_table(phrases.select(F.col("phrase").alias("key")), n))
    stretches = stored(docs.mapInArrow(lambda batches: _recurring_stretches(batches, recurring.value), "stretch long, doc_id long, span long"), "stretches")
    kinds = stored(stretches.groupBy("stretch").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("n")), "kinds")
    firsts = spark.sparkContext.broadcast(bit_table(kinds.mapInArrow(_keys, "key long"), kinds.count()))

    def wordings(are_common: bool) -> DataFrame:
        return docs.mapInArrow(lambda batches: _wordings(batches, recurring.value, firsts.value, common, are_common),
                               "phrase long, stretch long, doc_id long, words binary")

    located = _sorted(wordings(False)).mapInArrow(_locate, LOCATED)
    if len(common):
        # Each stretch once: the bit table lets some of its other documents pass, and the first may repeat it.
        once = wordings(True).join(kinds.select("stretch", "doc_id", "last"), ["stretch", "doc_id"]).dropDuplicates(["stretch"])
        more = _locate_common(stored(once, "common"))
        located = located if more is None else located.union(more)
    # Stretches with many places go to all tasks, so that none is held up by them; they are at most ten thousand too.
    frequent = F.broadcast(kinds.filter(F.col("n") > max(1000, places // 10_000)).select("stretch"))
    located, tasks = stored(located, "located"), task_count(docs)
    found = stretches.join(frequent, "stretch", "left_anti").repartition(tasks, "stretch").join(located.repartition(tasks, "stretch"), "stretch").union(
        stretches.join(F.broadcast(located.join(frequent, "stretch", "left_semi")), "stretch"))
    return found.filter("first < doc_id").select("doc_id", F.col("span").bitwiseOR(F.col("windows").cast("long")).alias("span"))


def _sorted(wordings: DataFrame) -> DataFrame:
    return wordings.repartition(task_count(wordings), "phrase").sortWithinPartitions("phrase")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words under repeated windows; those that stay are joined by single spaces."""
    for batch in pieces(batches):
        data, bounds = buffer_of(batch.column("text"))
        starts, ends = words(data, bounds)
        own = np.searchsorted(starts, bounds)  # first word of each text
        spans = batch.column("spans")
        marks = np.zeros(len(starts) + 1, np.int64)
        if spans.null_count < len(spans):
            owner = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
            span = spans.flatten().to_numpy()
            place, windows = span >> _PHRASES, span & ((1 << _PHRASES) - 1)
            same = place & ((1 << _SUM_BITS) - 1) == checksums(data, bounds)[owner]  # not those of another text with this id
            first, windows = own[owner[same]] + (place[same] >> _SUM_BITS), windows[same]
            for at in range(_PHRASES):
                here = first[windows >> at & 1 > 0] + at
                np.add.at(marks, here, 1)
                np.add.at(marks, here + WINDOW, -1)
        kept = np.cumsum(marks[:-1]) == 0
        text = data.copy()
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts[kept]] += 1
        inside[ends[kept]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        document = document_of(starts[kept], bounds)
        follows = np.flatnonzero(document[1:] == document[:-1]) + 1
        spaces = starts[kept][follows] - 1
        text[spaces], inside[spaces] = ord(" "), True
        offsets = np.concatenate([[0], np.cumsum(totals(inside, bounds))])
        left = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(own)), pa.array(totals(~kept, own)), left.cast(pa.binary())],
                                         names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8 words that are left, joined by spaces) of each row.

    A word goes if it lies in a window of ``WINDOW`` words that also starts in a document with a smaller
    id. Windows are judged on the texts as they come, never cross documents, and repeats within one
    document stay. A missing text has no words. Repeated rows have equal results, as rows with one id
    are never earlier than each other. Rows without an id are left out.
    """
    texts = id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    spans = spans_by_document(repeated_windows(texts, **options))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept binary")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of earlier ones, with a checksum of the rest."""
    cut = remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
