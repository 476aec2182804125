"""Text quality from word vectors that random indexing gathers over the whole corpus.

Every word has a fixed sparse random vector. Its context vector is the sum of those of its
neighbours, added up over all documents in one pass; no matrix is factored. A document is the mean
of its words' context vectors, and a small two-layer network, fitted with numpy on labelled
documents, turns that into a probability. Its temperature is set on labelled documents that it was
not fitted on, so that scores can be read as chances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.llm.texts import SpanHashes, buffer_of, document_of, id_and_text, mix, pieces
from tsreduce.sources.tables import table

# Words share this many vectors by hash; with the length of a vector it bounds what tasks hold and send.
WORDS, LENGTH, BLOCKS = 1 << 14, 48, 64
_ONES = 4  # entries of a random vector that are not zero
_WINDOW = 2
_TEXT = 1 << 20
# Letters, digits and other marks divide words: "end.*" is "end" and ".*".
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _words(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each word's vector and of its document; the number of documents."""
    data, bounds = buffer_of(batch.column(column))
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    real = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][real], edges[1:][real]
    return (SpanHashes(data).of(starts, ends) % np.uint64(WORDS)).astype(np.int64), document_of(starts, bounds), len(bounds) - 1


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' random vectors for each word of the task's texts, in blocks."""
    drawn = mix(np.arange(WORDS * _ONES, dtype=np.uint64) + np.uint64(77)).reshape(WORDS, _ONES)
    at, sign = (drawn % np.uint64(LENGTH)).astype(np.int64), (drawn >> np.uint64(40) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.zeros(WORDS * LENGTH)
    for batch in pieces(batches, limit=_TEXT):
        word, document, _ = _words(batch)
        for step in range(1, _WINDOW + 1):
            near = document[step:] == document[:-step]
            left, right = word[:-step][near], word[step:][near]
            for a, b in ((left, right), (right, left)):
                for i in range(_ONES):
                    sums += np.bincount(a * LENGTH + at[b, i], weights=sign[b, i], minlength=len(sums))
    yield _blocks(dict(enumerate(sums.reshape(BLOCKS, -1))))


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.astype("<f4").tobytes() for x in sums.values()], pa.binary())],
                                      names=["block", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist(), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(values, "<f4").astype(float)
    yield _blocks(sums)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length one for each of the ``WORDS`` hashed words, from all rows of ``docs``.

    Tasks send a matrix of fixed size. Its blocks are added in two steps, so that no task reads the
    block of every other one.
    """
    schema = "block int, sums binary"
    sums = (docs.mapInArrow(_gather, schema).withColumn("part", F.spark_partition_id() % 32)
            .repartition("block", "part").select("block", "sums").mapInArrow(_add, schema)
            .repartition("block").mapInArrow(_add, schema))
    vectors = np.zeros((BLOCKS, WORDS * LENGTH // BLOCKS))
    for block, values in sums.collect():  # BLOCKS rows
        vectors[block] = np.frombuffer(values, "<f4")
    vectors = vectors.reshape(WORDS, LENGTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(batch: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each document's words and its length, how alike words one and two places apart
    are on average, and the logarithm of the number of words."""
    word, document, n = _words(batch)
    pooled = np.zeros((n, LENGTH + 2 + _WINDOW), np.float32)
    if len(word):
        first = np.flatnonzero(np.concatenate([[True], document[1:] != document[:-1]]))
        count = np.diff(np.append(first, len(word)))[:, None]
        each = vectors[word]
        mean = np.add.reduceat(each, first, axis=0) / count
        pooled[document[first], :-_WINDOW] = np.hstack([mean, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(count) / 10])
        for step in range(1, _WINDOW + 1):
            alike = np.einsum("ij,ij->i", each[step:], each[:-step]) * (document[step:] == document[:-step])
            pooled[:, -step] = np.bincount(document[step:], alike, minlength=n) / np.maximum(np.bincount(document, minlength=n) - step, 1)
    return pooled


class Network:
    """Two layers and a temperature; ``score`` gives probabilities of label 1."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 1500, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.centre, self.spread = inputs.mean(0), inputs.std(0) + 1e-3
        x, y = (inputs - self.centre) / self.spread, labels.astype(float)
        apart = draw.random(len(x)) < 0.2  # for the temperature
        if not apart.any() or apart.all():
            apart = np.zeros(len(x), bool)
        fit_x, fit_y = x[~apart], y[~apart]
        self.layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        mean, square = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        for step in range(1, rounds + 1):
            rows = draw.integers(0, len(fit_x), min(512, len(fit_x)))
            inner, logit = self._logits(fit_x[rows])
            error = (1 / (1 + np.exp(-logit)) - fit_y[rows]) / len(rows)
            back = error[:, None] * self.layers[2] * (1 - inner ** 2)
            slopes = [fit_x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
            for w, slope, m, s in zip(self.layers, slopes, mean, square, strict=True):
                slope = slope + 1e-4 * w
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        if apart.any():
            logit, sign = self._logits(x[apart])[1], 2 * y[apart] - 1
            choices = np.geomspace(0.25, 8, 61)
            self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logit / t).mean()))

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.layers[0] + self.layers[1])
        return inner, inner @ self.layers[2] + self.layers[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        logit = self._logits((inputs - self.centre) / self.spread)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
        label_id_col: str = "doc_id", label_col: str = "quality") -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
    """A function from batches with a ``text`` to their scores.

    Word vectors come from all of ``docs``; the network from at most ``examples`` labelled rows,
    chosen by a hash of their id. Missing labels are left out. With labels of one value only, or
    none, every text scores that value or 0.5.
    """
    texts = id_and_text(docs, id_col, text_col)
    vectors = docs.sparkSession.sparkContext.broadcast(context_vectors(texts))
    chosen = (labels.select(F.col(label_id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=_TEXT):
            rows = _pool(batch, vectors.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in rows], pa.binary())], names=["label", "pooled"])

    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(pool, "label int, pooled binary").collect()
    values = np.array([row.label for row in rows])
    if len(set(values.tolist())) < 2:
        constant = float(values[0]) if len(values) else 0.5
        return lambda batches: (np.full(batch.num_rows, constant) for batch in batches)
    network = Network(np.stack([np.frombuffer(row.pooled, np.float32) for row in rows]).astype(float), values)
    return lambda batches: (network.score(_pool(batch, vectors.value)) for batch in batches)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of each row of ``docs``.

    ``labels`` holds the rows to learn from. Only texts are inputs of a score; a missing text is an
    empty one and has a score too.
    """
    score = fit(docs, labels, id_col=id_col, text_col=text_col, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=_TEXT):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(next(iter(score([batch]))))], names=["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""
    score = fit(docs, labels, text_col=text_col, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(text_col)).cast(pa.string()).fill_null("")], names=["text"])
            scores = [next(iter(score([part]))) for part in pieces([texts], limit=_TEXT)]
            yield batch.filter(pa.array(np.concatenate(scores) >= threshold)) if scores else batch

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id falls in the fold that is kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out to test them."""
    labels = table(spark, folder, "labels").filter(~held_out("doc_id", 4, 2))
    scores = score_quality(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")
