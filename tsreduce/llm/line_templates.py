"""Boilerplate lines that recur across documents, also where a few of their fields vary.

Every line goes down a tree of fixed depth: its number of words, then its first words. In the leaf
it is seen as at most eight fields of consecutive words. A template fixes the values of just enough
of these fields and leaves the others open, whatever stands there and however often. All templates
that a line fits are tried, and the line is dropped if one of them recurs in many documents.

Copies of a whole document also repeat its lines. Documents that share most of their runs of three
words therefore count as one, however many there are. Each document has a sketch of these runs, and
a template is boilerplate if enough of its documents have sketches that are unlike each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import SpanHashes, buffer_of, document_of, id_and_text, mix, pieces, runs, words
from tsreduce.operators.materialize import materialize
from tsreduce.sources.tables import table

FIELDS = 8
SLOTS = 16  # bytes of a document's sketch
ALIKE = 8  # equal bytes of two sketches from which their documents count as one
_SLOT_VALUES = np.random.default_rng(9).integers(1, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True


def _sketches(hashes: SpanHashes, word_starts: np.ndarray, word_ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each document: per byte, the least of differently mixed hashes of its runs of three words.

    ``first`` holds the place of each document's first word; each has one at least.
    """
    counts = np.diff(np.append(first, len(word_starts)))
    begin, last = np.repeat(first, counts), np.repeat(first + counts - 1, counts)
    begin = np.maximum(np.minimum(np.arange(len(word_starts)), last - 2), begin)
    run = hashes.of(word_starts[begin], word_ends[np.minimum(begin + 2, last)])
    sketch = np.zeros((len(first), SLOTS), np.uint8)
    for slot in range(SLOTS):
        least = np.minimum.reduceat(run * _SLOT_VALUES[slot], first)
        sketch[:, slot] = mix(least) >> np.uint64(56)
    return sketch.view(np.int64)


def _unlike(keys: np.ndarray, sketches: np.ndarray, enough: int) -> np.ndarray:
    """Places of up to ``enough`` rows of each key whose sketches are unlike each other."""
    left, chosen = np.argsort(keys, kind="stable"), []
    for _ in range(enough):
        if not len(left):
            break
        new = np.append(True, keys[left[1:]] != keys[left[:-1]])
        heads = left[new]
        chosen.append(heads)
        head = heads[np.cumsum(new) - 1]
        equal = (sketches[left].view(np.uint8) == sketches[head].view(np.uint8)).sum(1)
        left = left[equal < ALIKE]
    return np.concatenate(chosen) if chosen else left


def _distinct_documents(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``(template, s0, s1)`` without those that add no unlike document.

    What is left of a batch's last template goes on to the next batch, so sorted rows leave at most
    ``enough`` of each template, and unsorted ones a few more.
    """
    keys, sketches = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    for batch in batches:
        new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        keys, sketches = np.append(keys, new[0]), np.concatenate([sketches, np.stack(new[1:], 1)])
        places = _unlike(keys, sketches, enough)
        keys, sketches = keys[places], sketches[places]
        if len(keys):
            done = keys != keys.max()
            yield pa.RecordBatch.from_arrays([pa.array(x[done]) for x in (keys, *sketches.T)], names=["template", "s0", "s1"])
            keys, sketches = keys[~done], sketches[~done]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *sketches.T)], names=["template", "s0", "s1"])


def _templates(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each ``template`` that a line fits, with the columns ``names`` of the line.

    It fixes ``fixed`` fields. Those with value 0 are too rare to be fixed.
    """
    for batch in batches:
        leaf, fixed = batch.column("leaf").to_numpy(), batch.column("fixed").to_numpy()
        fields = batch.column("fields").flatten().to_numpy().reshape(-1, FIELDS)
        values = mix(fields.view(np.uint32).astype(np.uint64) * np.uint64(FIELDS) + np.arange(FIELDS, dtype=np.uint64))
        lines, templates = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for n in np.unique(fixed):
            for chosen in map(list, combinations(range(FIELDS), int(n))):
                fits = np.flatnonzero((fixed == n) & (fields[:, chosen] != 0).all(1))
                lines.append(fits)
                templates.append(mix(leaf[fits].view(np.uint64) + values[fits][:, chosen].sum(1, dtype=np.uint64)))
        lines = pa.array(np.concatenate(lines))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(templates).view(np.int64)), *(batch.column(x).take(lines) for x in names)],
                                         names=["template", *names])


def _parse(batches: Iterator[pa.RecordBatch], depth: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """Leaf, fields and the document's sketch of each line of at least ``shortest`` words."""
    for batch in pieces(batches):
        data, bounds = buffer_of(batch.column("text"))
        hashes = SpanHashes(data)
        word_starts, word_ends = words(data, bounds)
        starts, ends = runs(data != 10, bounds)
        first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        spoken = last > first
        starts, ends, first, last = starts[spoken], ends[spoken], first[spoken], last[spoken]
        document, n = document_of(starts, bounds), last - first

        spoken_documents, its_document = np.unique(document, return_inverse=True)
        sketches = np.zeros((0, 2), np.int64)
        if len(spoken_documents):
            sketches = _sketches(hashes, word_starts, word_ends, np.searchsorted(word_starts, bounds[spoken_documents]))[its_document]

        digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
        leaf = n.astype(np.uint64)
        for level in range(depth):
            word = np.minimum(first + level, last - 1)
            a, b = word_starts[word], word_ends[word]
            leaf = mix(leaf * np.uint64(31) + np.where(digits[b] > digits[a], np.uint64(0), hashes.of(a, b)))
        fields = np.zeros((len(n), FIELDS), np.uint64)
        for i in range(FIELDS):
            a, b = first + n * i // FIELDS, first + n * (i + 1) // FIELDS
            real = b > a
            fields[real, i] = hashes.of(word_starts[a[real]], word_ends[b[real] - 1])

        long = n >= shortest
        number = np.arange(len(n)) - np.searchsorted(document, document)
        doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        fields = (fields[long] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[document[long]], pa.int64()), pa.array(number[long].astype(np.int32)), pa.array(leaf[long].view(np.int64)),
             pa.array(sketches[long, 0]), pa.array(sketches[long, 1]),
             pa.FixedSizeListArray.from_arrays(pa.array(fields.reshape(-1)), FIELDS).cast(pa.list_(pa.int32()))],
            names=["doc_id", "line", "leaf", "s0", "s1", "fields"])


def recurring_lines(docs: DataFrame, min_docs: int = 10, min_constant: float = 0.6,
                    depth: int = 2, shortest: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``line`` (its number among the lines that have words) of each boilerplate line.

    A template recurs in at least ``min_docs`` documents that are no copies of each other, and
    ``min_constant`` of its fields are the same in all of them. Lines of under ``shortest`` words are left
    alone, and so are missing texts and rows without an id.
    """
    lines = materialize(id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _parse(batches, depth, shortest), "doc_id long, line int, leaf long, s0 long, s1 long, fields array<int>"))
    busy = lines.groupBy("leaf").count().filter(F.col("count") >= min_docs).select("leaf")
    fields = lines.join(busy, "leaf", "left_semi").select("doc_id", "line", "leaf", "s0", "s1", F.posexplode("fields").alias("at", "value"))
    fields = fields.filter("value <> 0")
    # Values of fewer lines can't be fixed in a template of so many documents.
    common = fields.groupBy("leaf", "at", "value").count().filter(F.col("count") >= min_docs).drop("count")
    marked = fields.join(common.withColumn("common", F.lit(1)), ["leaf", "at", "value"], "left")
    fits = materialize(marked.groupBy("doc_id", "line", "leaf", "s0", "s1").agg(
        F.ceil(F.count("*") * min_constant - 1e-9).cast("int").alias("fixed"), F.count("common").alias("common"),
        F.array(*(F.coalesce(F.max(F.when((F.col("at") == i) & (F.col("common") == 1), F.col("value"))), F.lit(0)) for i in range(FIELDS))).alias("fields"),
    ).filter("common >= fixed").drop("common").withColumn("kind", F.xxhash64("leaf", "fields")))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _distinct_documents(_templates(batches, ["s0", "s1"]), min_docs)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _distinct_documents(batches, min_docs)

    columns = "template long, s0 long, s1 long"
    few = fits.select("leaf", "fixed", "fields", "s0", "s1").mapInArrow(places, columns).repartition("template").sortWithinPartitions("template")
    recurring = few.mapInArrow(distinct, columns).groupBy("template").count().filter(F.col("count") >= min_docs).select("template")
    kinds = fits.select("leaf", "fixed", "fields", "kind").dropDuplicates(["kind"]).mapInArrow(
        lambda batches: _templates(batches, ["kind"]), "template long, kind long")
    return fits.join(kinds.join(recurring, "template", "left_semi").select("kind").distinct(), "kind", "left_semi").select("doc_id", "line")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text_col``, and ``dropped_lines``, their number.

    All rows and columns stay. A document that was nothing but boilerplate keeps an empty text.
    """
    drops = recurring_lines(docs, id_col=id_col, text_col=text_col, **options).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    joined = docs.join(drops.withColumnRenamed("doc_id", "id of dropped lines"), F.col(id_col) == F.col("id of dropped lines"), "left")

    @F.pandas_udf("string")
    def without(texts, drops):
        return texts.combine(drops, _without)

    changed = F.when(F.col("dropped_lines").isNull(), F.col(text_col)).otherwise(without(text_col, "dropped_lines"))
    return joined.withColumn(text_col, changed).select(
        *docs.columns, F.coalesce(F.size("dropped_lines"), F.lit(0)).alias("dropped_lines"))


def _without(text: str | None, drops) -> str | None:
    if drops is None or text is None:
        return text
    drops, kept, number = set(drops), [], 0
    for line in text.split("\n"):
        spoken = bool(line.strip(" \t\n\x0b\x0c\r"))
        if not (spoken and number in drops):
            kept.append(line)
        number += spoken
    return "\n".join(kept)


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their boilerplate lines."""
    return drop_recurring_lines(table(spark, folder, "documents")).select("doc_id", "dropped_lines", "text")
