"""Benchmark items that stand in documents, word for word or with a few changed characters.

An item with a budget of k edits is cut into k + 1 pieces: wherever it occurs with at most k edits,
one piece is unchanged. One automaton finds all pieces in one pass over a text, and the stretch
around each hit is then measured by bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import pieces
from tsreduce.sources.tables import table

# Benchmark items that are searched in one pass over the documents; more take further passes.
ITEMS = 50_000


def normal(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def least_distance(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where the first such part ends.

    Bits of one integer hold the differences down a column of the edit table; each character of
    the text moves it on by a few operations.
    """
    places: dict[str, int] = defaultdict(int)
    for i, character in enumerate(pattern):
        places[character] |= 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        equal = places.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right = right << 1 & every  # a match may start anywhere, so no difference comes in from above
        up, down = left << 1 & every | ~(diagonal | right) & every, right & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class Leaks:
    """Finds items in texts; built once for each task."""

    def __init__(self, items: list[tuple[int, str]], edits: float, shortest: int):
        self._items = [(key, text, int(edits * len(text))) for key, text in ((key, normal(text)) for key, text in items)
                       if len(text) >= shortest]
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self._items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                owners[text[a:b]].append((number, a))
        self._pieces = ahocorasick.Automaton()
        for piece, where in owners.items():
            self._pieces.add_word(piece, (len(piece), where))
        if owners:
            self._pieces.make_automaton()

    def found(self, text: str) -> Iterator[tuple[int, int]]:
        """Item key and least edits of each item that stands in the text."""
        if not len(self._pieces):
            return
        text = normal(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, where) in self._pieces.iter(text):
            for number, offset in where:
                starts[number].add(end + 1 - length - offset)
        for number, places in starts.items():
            key, item, budget = self._items[number]
            best, seen = budget + 1, None
            for start in sorted(places):
                if best and (seen is None or start > seen):
                    # One stretch also holds what starts a little later.
                    seen = start + budget
                    best = min(best, least_distance(item, text[max(0, start - budget):seen + len(item) + budget])[0])
            if best <= budget:
                yield key, best


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """All items in lists of about ``ITEMS``; those without a text are left out."""
    items = items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).dropna().toDF("key", "item").distinct()
    blocks = items.count() // ITEMS + 1
    for block in range(blocks):
        yield [tuple(row) for row in items.filter(F.pmod(F.xxhash64("key", "item"), F.lit(blocks)) == block).collect()]


def find_leaks(docs: DataFrame, items: DataFrame, edits: float = 0.06, shortest: int = 40,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for each item that stands in a text.

    An item may differ by ``edits`` of its length in characters; case and white space don't count.
    Items of under ``shortest`` characters are too common to tell a leak and are not searched.
    Missing texts hold nothing. Repeated documents are reported each. Documents stay where they
    are: items go to them, a bounded block at a time.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaks = Leaks(block, edits, shortest)
            for batch in pieces(batches):
                rows = [(doc, key, distance) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                        for key, distance in leaks.found(text)]
                yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)],
                                                 names=["doc_id", "item_id", "distance"])

        return docs.mapInArrow(run, "doc_id long, item_id long, distance long")

    found = None
    for block in _blocks(items, item_col, item_text_col):
        found = search(block) if found is None else found.union(search(block))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edits: float = 0.06, shortest: int = 40, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item as ``find_leaks`` finds them."""

    def without(kept: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaks = Leaks(block, edits, shortest)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
                yield batch.filter(pa.array([not any(leaks.found(text or "")) for text in texts], pa.bool_()))

        return kept.mapInArrow(run, kept.schema)

    for block in _blocks(items, item_col, item_text_col):
        docs = without(docs, block)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
