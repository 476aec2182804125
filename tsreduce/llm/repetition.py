"""Quality rules on repeated passages, from a suffix array over the words of each document.

All documents of a batch are sorted together: prefix doubling orders the suffixes of word
sequences, each within its own document, and only suffixes that still tie are sorted again. The
longest common prefixes of neighbours give, for every word, the longest passage that starts there
and occurs elsewhere in the document. The union of the spans of those maximal repeats, and the
longest of them, decide whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import SpanHashes, buffer_of, document_of, id_and_text, pieces, runs, totals, words
from tsreduce.sources.tables import table

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_covered_words long, longest_repeat long")


def longest_repeats(symbols: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of symbols that starts there and also
    starts elsewhere in the same document.

    ``symbols`` are small non-negative integers and ``document`` ascends. 1 is reported as 0: a
    repeated single symbol is no passage.
    """
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    room = np.bincount(document)[document] - (np.arange(n) - np.searchsorted(document, document))  # to the document's end
    wide = np.int64(symbols.max()) + 2
    second = np.zeros(n, np.int64)
    second[:-1] = np.where(room[:-1] > 1, symbols[1:] + 1, 0)
    key = (document.astype(np.int64) * wide + symbols) * wide + second
    order = np.argsort(key, kind="stable")
    ranks, length = [], 2
    rank = np.empty(n, np.int64)
    slots = np.arange(n)  # places in the order whose suffixes may still tie
    key = key[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        ranks.append(rank.copy())
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if not len(slots):
            break
        at = order[slots]
        after = np.where(room[at] > length, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = rank[at] * np.int64(n + 1) + after
        inner = np.argsort(key, kind="stable")
        order[slots], key = at[inner], key[inner]
        length *= 2
    left, right = order[:-1], order[1:]
    near = np.flatnonzero(ranks[0][left] == ranks[0][right])  # neighbours that share two symbols or more
    left, right = left[near], right[near]
    a, b, common = left.copy(), right.copy(), np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = 2 << level
        fits = (common + step <= room[left]) & (common + step <= room[right])
        a, b = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
        common += step * (fits & (ranks[level][a] == ranks[level][b]))
    a, b = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
    common += (common < room[left]) & (common < room[right]) & (symbols[a] == symbols[b])
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(length: np.ndarray) -> np.ndarray:
    """Which positions lie in a span that starts at some position and has its length there."""
    at = np.arange(len(length))
    return np.maximum.accumulate(np.where(length > 0, at + length, 0)) > at if len(at) else np.zeros(0, bool)


def _measure(batches: Iterator[pa.RecordBatch], min_repeat: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, bounds = buffer_of(batch.column("text"))
        hashes = SpanHashes(data)
        starts, ends = words(data, bounds)
        document = document_of(starts, bounds)
        word_bounds = np.searchsorted(starts, bounds)
        _, symbols = np.unique(hashes.of(starts, ends), return_inverse=True)
        repeat = longest_repeats(symbols, document)
        longest = np.zeros(len(bounds) - 1, np.int64)
        np.maximum.at(longest, document, np.where(repeat >= min_repeat, repeat, 0))

        line_starts, line_ends = runs(data != 10, bounds)
        spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[spoken], line_ends[spoken]
        owner, line = document_of(line_starts, bounds), hashes.of(line_starts, line_ends)
        by = np.lexsort((line, owner))
        again = (owner[by][1:] == owner[by][:-1]) & (line[by][1:] == line[by][:-1])

        letters = ((data & 0xC0) != 0x80) & ~((data == 32) | ((data >= 9) & (data <= 13)))
        columns = [
            np.diff(word_bounds), totals(letters, bounds), totals(_SYMBOLS[data], bounds),
            np.bincount(owner[by][1:][again], minlength=len(bounds) - 1),
            totals(covered(np.where(repeat >= 3, 3, 0)), word_bounds),
            totals(covered(np.where(repeat >= min_repeat, repeat, 0)), word_bounds), longest]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in columns)],
            names=[x.split()[0] for x in SCHEMA.split(", ")])


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeat: int = 10,
                     max_covered: float = 0.25, max_longest: int = 100, min_words: int = 50) -> DataFrame:
    """Counts of repeated words and lines for each row of ``docs``, and the verdict ``kept``.

    A repeat is a passage of at least ``min_repeat`` words found twice or more in a document. A
    document fails if repeats cover over ``max_covered`` of its words, if one is longer than
    ``max_longest`` words, if it has under ``min_words`` words, or if over half of its words lie in
    three-word windows that recur (``base_failed`` holds the last two).

    A missing or empty text has zero counts and fails. Repeated rows are measured one by one.
    Other columns of ``docs`` are not read. Batches are bounded by bytes of text, and a document
    is handled as a whole.
    """
    measured = id_and_text(docs, id_col, text_col).mapInArrow(lambda batches: _measure(batches, min_repeat), SCHEMA)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document: which pages repeat themselves too much."""
    return repetition_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")
