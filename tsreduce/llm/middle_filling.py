"""Texts turned into exercises that ask a model to fill in their middle.

Two cuts divide a text into prefix, middle and suffix, which are written in another order behind
marks. Cuts fall between units: a run of the letters A to Z, or any other single character. To
find the n-th unit, texts are divided into chunks where a rolling hash of their last bytes says so.
Passages that many texts share therefore give the same chunks, whatever stands before them. A chunk
is looked up by its content, and only new ones are read: its summary says how many units and
characters it has, and whether a letter stands at either end, since a word can go on in the next
chunk. Sums over the summaries tell which chunk holds a cut, and only that one is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import buffer_of, pieces
from tsreduce.sources.tables import table

MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A chunk ends where this many bits of the hash of its last 32 bytes are zero, or after so many bytes.
ZERO_BITS, LONGEST = 9, 1 << 13
# Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 32 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_GEAR = np.random.default_rng(12).integers(0, 1 << 32, 256, dtype=np.uint32)


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Places at which a unit starts: characters that are no letters, and first letters of runs."""
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    return np.flatnonzero(first | ~letter & ((data & 0xC0) != 0x80))


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places at which chunks start, and the end; always between two characters, and at all text bounds."""
    rolling, width = _GEAR[data], 1
    while width < 32:  # hash of the last 32 bytes, each shifted by its age
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        width *= 2
    whole = (data & 0xC0) != 0x80
    cut = np.flatnonzero(rolling >> np.uint32(32 - ZERO_BITS) == 0) + 1
    cut = np.unique(np.concatenate([cut[cut < len(data)], bounds]))
    long = np.flatnonzero(np.diff(cut) > LONGEST)
    cut = np.unique(np.concatenate([cut, *(np.arange(cut[i], cut[i + 1], LONGEST) for i in long)]))
    inside = cut[cut < len(data)]
    while len(late := np.flatnonzero(~whole[inside])):  # never inside a character
        inside[late] -= 1
    return np.unique(np.append(inside, len(data)))


class ChunkMemory:
    """Summaries of chunks by their content: units, characters, and whether the first and last byte are letters."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self._size = 0

    def summaries(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """One row for each chunk between two of the ``starts``."""
        if self._size > REMEMBERED:
            self._known, self._size = {}, 0
        found = []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            chunk = data[start:end]
            summary = self._known.get(chunk)  # equal hashes are compared byte by byte
            if summary is None:
                read = np.frombuffer(chunk, np.uint8)
                summary = (len(unit_starts(read)), int(np.count_nonzero((read & 0xC0) != 0x80)), bool(_LETTER[read[0]]), bool(_LETTER[read[-1]]))
                self._known[chunk] = summary
                self._size += len(chunk)
            found.append(summary)
        return np.array(found, np.int64).reshape(-1, 4)


class Units:
    """Counts and places of the units of a batch of texts, from the summaries of their chunks."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, memory: ChunkMemory):
        self._data, self._bounds = data, bounds
        self._starts = chunk_bounds(data, bounds)
        units, characters, first, last = memory.summaries(data.tobytes(), self._starts).T
        # A word that goes on from the chunk before is no new unit, unless a text starts here.
        self._joined = np.zeros(len(units), np.int64)
        self._joined[1:] = first[1:] & last[:-1]
        self._joined[np.searchsorted(self._starts[:-1], bounds[:-1][np.diff(bounds) > 0])] = 0
        self._units = np.concatenate([[0], np.cumsum(units - self._joined)])
        self._characters = np.concatenate([[0], np.cumsum(characters)])
        self._first = np.searchsorted(self._starts, bounds)  # chunk at which each text starts
        self.count = np.diff(self._units[self._first])

    def place(self, text: int, units: int) -> tuple[int, int]:
        """Bytes and characters of a text that its first ``units`` units take up."""
        start, chunk = int(self._bounds[text]), int(self._first[text + 1])
        at = int(self._bounds[text + 1])
        inside = 0
        if units < self.count[text]:
            wanted = self._units[self._first[text]] + units
            chunk = int(np.searchsorted(self._units, wanted, side="right")) - 1
            read = self._data[self._starts[chunk]:self._starts[chunk + 1]]
            at = int(unit_starts(read)[wanted - self._units[chunk] + self._joined[chunk]])
            inside, at = int(np.count_nonzero((read[:at] & 0xC0) != 0x80)), at + int(self._starts[chunk])
        return at - start, int(self._characters[chunk] - self._characters[self._first[text]]) + inside


def _rearrange(batches: Iterator[pa.RecordBatch], plain_share: int, suffix_first_share: int) -> Iterator[pa.RecordBatch]:
    memory = ChunkMemory()
    marks = [mark.encode() for mark in MARKS]
    for batch in pieces(batches):
        data, bounds = buffer_of(batch.column("text"))
        units = Units(data, bounds, memory)
        draws = batch.column("draws").to_pylist()
        made = []
        for i, (h1, h2, h3, h4) in enumerate(draws):
            text, n = data[bounds[i]:bounds[i + 1]].tobytes(), int(units.count[i])
            if not text or h3 % 100 >= 100 - plain_share or any(mark in text for mark in marks):
                made.append((n, "plain", None, None, text))
                continue
            (a, before), (b, until) = (units.place(i, x) for x in sorted((h1 % (n + 1), h2 % (n + 1))))
            prefix, middle, suffix = text[:a], text[a:b], text[b:]
            if h4 % 100 < suffix_first_share:
                form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
            else:
                form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
            made.append((n, form, before, until - before, b"".join(parts)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)]
        output = pa.array([row[4] for row in made], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, output],
                                         names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_share: int = 10,
                   suffix_first_share: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each row.

    ``output`` is ``<P>prefix<S>suffix<M>middle`` in form psm, ``<S>suffix<P>prefix<M>middle`` in form spm
    (``suffix_first_share`` percent), and the text itself in form plain: for ``plain_share`` percent, and
    wherever a text is empty or already holds a mark. Prefix or middle may be empty. Cuts and forms
    depend on ``seed`` and the id alone, so repeated rows have equal results. A missing text is an empty one; rows
    without an id are left out.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    draws = F.array(*(F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    return (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), draws.alias("draws"))
            .mapInArrow(lambda batches: _rearrange(batches, plain_share, suffix_first_share),
                        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an exercise was made of."""

    def between(first: str, second: str) -> Column:
        """Parts behind the first, the second and the last mark; no part holds a mark."""
        a, b = F.locate(second, output), F.locate(MIDDLE, output)
        size = len(first)
        return F.array(F.substring(output, F.lit(size + 1), a - size - 1), F.substring(output, a + size, b - a - size),
                       F.substring(output, b + size, F.length(output)))

    prefix_first, suffix_first = between(PREFIX, SUFFIX), between(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix_first[0], prefix_first[2], prefix_first[1]))
            .when(form == "spm", F.concat(suffix_first[1], suffix_first[2], suffix_first[0])).otherwise(output))


def document_middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Turn all documents into exercises, with checksums of these and of the texts rebuilt from them."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
