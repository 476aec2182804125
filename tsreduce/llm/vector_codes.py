"""Vectors as short codes: one byte for each part of a vector names the nearest entry of a codebook.

Codebooks are fitted by rounds of k-means on whole numbers, so results don't depend on the order of
rows or on rounding. Between rounds each part keeps its few closest entries with lower bounds of
their distances, in ascending order, and one outer bound below the distances of all other entries.
Once the codebooks have moved, bounds give way by as much as their entries moved. Most parts can then
prove from their bounds that their entry is still the nearest; for the others distances are computed
again in whole numbers, first to the kept entries, and to all only where the outer bound leaves doubt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.session import new_output_dir
from tsreduce.sources.tables import table

# Largest component (scaled) for which sums of squares stay exact in double precision and in a long.
LARGEST = 1 << 22
# Close entries that a part keeps at first, and at least.
CLOSE, FEWEST = 6, 2
# Share of doubtful parts that the kept entries should settle.
SETTLED = 0.95
# Totals of labels that are sent to every task; with more labels they are joined by a shuffle.
FEW_LABELS = 50_000

STATE = "vec_id long, label string, vector binary, codes binary, error long, near binary, low binary, outer binary"


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each entry; whole numbers, exact in double precision."""
    return (parts ** 2).sum(1)[:, None] + (entries ** 2).sum(1) - 2 * parts @ entries.T


def _below(distance: np.ndarray) -> np.ndarray:
    """The largest short float that is certainly not above a distance."""
    short = np.minimum(distance, 60_000).astype(np.float16)
    return np.maximum(np.nextafter(short, np.float16(-1)), 0)


class Bounds:
    """What a batch's parts at one position know of their codebook.

    ``code`` is the nearest entry, ``near`` the closest others in the order of ``low``, lower bounds
    of their distances, and ``outer`` is below the distance of every entry that is in neither.
    """

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        self.code, self.near, self.low, self.outer = code, near, low, outer

    @classmethod
    def of_all(cls, parts: np.ndarray, entries: np.ndarray, close: int) -> Bounds:
        """Compare with every entry; ties go to the lower index."""
        n = len(entries)
        order = _squares(parts, entries).astype(np.int64) * n + np.arange(n)  # distance, then index
        kept = min(close + 2, n)
        if kept < n:
            order = np.partition(order, kept - 1, axis=1)[:, :kept]
        order.sort(1)
        distance, index = np.divmod(order, n)
        low = _below(np.sqrt(distance))
        outer = low[:, -1] if kept == close + 2 else np.full(len(parts), np.inf, np.float16)
        last = close + 1 if kept == close + 2 else kept
        return cls(index[:, 0].astype(np.uint8), index[:, 1:last].astype(np.uint8), low[:, 1:last], outer)

    def give_way(self, moved: np.ndarray) -> None:
        """Lower all bounds after the entries moved by at most these distances."""
        low = _below(self.low - moved[self.near])
        order = np.argsort(low, axis=1, kind="stable")
        self.near, self.low = np.take_along_axis(self.near, order, 1), np.take_along_axis(low, order, 1)
        self.outer = np.where(np.isfinite(self.outer), _below(self.outer - moved.max()), self.outer)

    def keep(self, close: int) -> None:
        """Keep only the closest entries; the outer bound then covers the others too."""
        if close < self.near.shape[1]:
            self.outer = np.minimum(self.outer, self.low[:, close])
            self.near, self.low = self.near[:, :close], self.low[:, :close]

    def assign(self, parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Find the nearest entries again.

        Returns exact squared distances, how many kept entries each doubtful part had to look at, and
        how many parts were compared with every entry.
        """
        own = ((parts - entries[self.code]) ** 2).sum(1)
        reach = np.sqrt(own) * (1 + 1e-12)
        closest = np.minimum(self.low[:, 0], self.outer) if self.near.shape[1] else self.outer
        doubt = np.flatnonzero(reach >= closest)
        if not len(doubt):
            return own, np.zeros(0, np.int64), 0
        depth = (self.low[doubt] <= reach[doubt, None]).sum(1)
        # The old entry and those kept, in whole numbers.
        index = np.concatenate([self.code[doubt, None], self.near[doubt]], 1).astype(np.int64)
        squares = ((parts[doubt, None] - entries[index]) ** 2).sum(2)
        order = np.argsort(squares.astype(np.int64) * len(entries) + index, axis=1)
        index, squares = np.take_along_axis(index, order, 1), np.take_along_axis(squares, order, 1)
        own[doubt], self.code[doubt] = squares[:, 0], index[:, 0]
        self.near[doubt], self.low[doubt] = index[:, 1:], _below(np.sqrt(squares[:, 1:]))
        open_ = doubt[np.sqrt(squares[:, 0]) * (1 + 1e-12) >= self.outer[doubt]]
        if len(open_):
            full = Bounds.of_all(parts[open_], entries, self.near.shape[1])
            self.code[open_], self.near[open_], self.low[open_], self.outer[open_] = full.code, full.near, full.low, full.outer
            own[open_] = ((parts[open_] - entries[full.code]) ** 2).sum(1)
        return own, depth, len(open_)


def _bytes(column: pa.Array, kind: str) -> np.ndarray:
    """Rows of equally long binary values as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _rows(columns: dict[str, np.ndarray]) -> list[pa.Array]:
    return [pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary()) for values in columns.values()]


def _first_pass(batches: Iterator[pa.RecordBatch], books: np.ndarray, close: int) -> Iterator[pa.RecordBatch]:
    parts_n, _, width = books.shape
    for batch in batches:
        vector = np.floor(np.array(batch.column("vector").flatten().to_numpy(), np.float64)).reshape(batch.num_rows, parts_n, width)
        if np.abs(vector).max(initial=0) > LARGEST:
            raise ValueError(f"scaled components beyond {LARGEST} can't be compared exactly")
        yield _state(batch, vector, [Bounds.of_all(vector[:, i], books[i], close) for i in range(parts_n)], books)


def _state(batch: pa.RecordBatch, vector: np.ndarray, bounds: list[Bounds], books: np.ndarray) -> pa.RecordBatch:
    codes = np.stack([x.code for x in bounds], 1)
    error = ((vector - books[np.arange(len(books)), codes]) ** 2).sum((1, 2)).astype(np.int64)
    stacked = {"near": np.stack([x.near for x in bounds], 1), "low": np.stack([x.low for x in bounds], 1).astype("<f2"),
               "outer": np.stack([x.outer for x in bounds], 1).astype("<f2")}
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("label"), *_rows({"vector": vector.astype("<i4"), "codes": codes}), pa.array(error), *_rows(stacked)],
        names=["vec_id", "label", "vector", "codes", "error", "near", "low", "outer"])


def _next_pass(batches: Iterator[pa.RecordBatch], before: np.ndarray, books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Assign again after the codebooks moved, and keep as many close entries as the doubtful parts needed."""
    parts_n, _, width = books.shape
    moved = np.sqrt(((books - before) ** 2).sum(2)) * (1 + 1e-12)
    for batch in batches:
        vector = _bytes(batch.column("vector"), "<i4").astype(np.float64).reshape(-1, parts_n, width)
        codes, outer = _bytes(batch.column("codes"), "u1"), _bytes(batch.column("outer"), "<f2")
        near = [np.frombuffer(x, np.uint8).reshape(parts_n, -1) for x in batch.column("near").to_pylist()]
        low = [np.frombuffer(x, "<f2").reshape(parts_n, -1) for x in batch.column("low").to_pylist()]
        close = min(x.shape[1] for x in near)  # rows of several tasks may have kept more or fewer
        outer = np.stack([np.minimum(o, x[:, close]) if x.shape[1] > close else o for o, x in zip(outer, low, strict=True)])
        near, low = np.stack([x[:, :close] for x in near]), np.stack([x[:, :close] for x in low])
        bounds, depths = [], []
        for i in range(parts_n):
            part = Bounds(codes[:, i].copy(), near[:, i].copy(), low[:, i].copy(), outer[:, i].copy())
            part.give_way(moved[i])
            depths.append(part.assign(vector[:, i], books[i])[1])
            bounds.append(part)
        depths = np.concatenate(depths)
        needed = int(np.quantile(depths, SETTLED)) + 1 if len(depths) else FEWEST
        for part in bounds:
            part.keep(max(FEWEST, needed))
        yield _state(batch, vector, bounds, books)


def _sums(batches: Iterator[pa.RecordBatch], entries: int) -> Iterator[pa.RecordBatch]:
    """Number of parts and sums of their components for each entry of each codebook."""
    counts = sums = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = _bytes(batch.column("codes"), "u1").astype(np.int64)
        parts_n = codes.shape[1]
        vector = _bytes(batch.column("vector"), "<i4").reshape(len(codes), parts_n, -1)
        width = vector.shape[2]
        slot = codes + np.arange(parts_n) * entries
        if counts is None:
            counts, sums = np.zeros(parts_n * entries, np.int64), np.zeros((parts_n * entries, width), np.int64)
        counts += np.bincount(slot.reshape(-1), minlength=len(counts))
        for at in range(width):  # a batch's sums are exact in double precision
            sums[:, at] += np.bincount(slot.reshape(-1), vector[:, :, at].reshape(-1), len(counts)).astype(np.int64)
    if counts is not None:
        slot, at = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(at), pa.array(counts[slot]), pa.array(sums.reshape(-1))],
                                         names=["slot", "at", "n", "total"])


def _updated(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the rounded-down mean of the parts assigned to it; unused entries stay."""
    parts_n, entries, width = books.shape
    sums = (state.select("codes", "vector").mapInArrow(lambda batches: _sums(batches, entries), "slot long, at long, n long, total long")
            .groupBy("slot", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    books = books.copy()
    for slot, at, n, total in sums.collect():  # as many rows as the codebooks have components
        if n:
            books[slot // entries, slot % entries, at] = total // n
    return books


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, place in the part) that they refer to.

    Components become ``floor(scale * x)``. The codebooks start as the vectors with the ``entries``
    (at most 256) smallest ids and are fitted to all vectors in ``rounds`` rounds. Each row of the result has
    ``vec_id``, ``label`` (as text), ``codes`` (a byte for each part) and ``error``, the exact squared distance
    to the vector that the codes stand for. It is read from a table below the shared folder.

    Rows are left out whose id or vector is null, whose vector holds a null or a number that isn't
    finite, or whose length differs from that of the vector with the smallest id. Repeated rows count
    each, but start only one entry. With fewer vectors than ``entries`` codebooks are smaller; without any, the
    result and the codebooks are empty.
    """
    spark = vectors.sparkSession
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    clean = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), scaled.alias("vector")).filter(
        "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    length = clean.agg(F.min(F.struct("vec_id", F.size("vector"))).alias("first")).first().first
    if length is None:
        return spark.createDataFrame([], STATE).select("vec_id", "label", "codes", "error"), np.zeros((parts, 0, 0))
    length = length[1]
    if length % parts or not 0 < entries <= 256:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts of at most 256 entries")
    clean = clean.filter(F.size("vector") == length)
    last = clean.select("vec_id").distinct().orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    first = clean.filter(F.col("vec_id") <= last).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    books = np.floor(np.array([row.vector for row in first], np.float64)).reshape(len(first), parts, -1).transpose(1, 0, 2)
    out = new_output_dir(spark, "vector-codes")

    def stored(passed: DataFrame, name: int) -> DataFrame:
        passed.write.option("compression", "zstd").parquet(f"{out}/{name}")
        return spark.read.schema(STATE).parquet(f"{out}/{name}")

    state = stored(clean.mapInArrow(lambda batches, books=books: _first_pass(batches, books, CLOSE), STATE), 0)
    for number in range(1, rounds + 1):
        before, books = books, _updated(state, books)
        state = stored(state.mapInArrow(lambda batches, before=before, books=books: _next_pass(batches, before, books), STATE), number)
    return state.select("vec_id", "label", "codes", "error"), books


def with_label_totals(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows with the same label; null is a label too."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    if totals.limit(FEW_LABELS + 1).count() <= FEW_LABELS:
        totals = F.broadcast(totals)
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).drop("same")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all ``embeddings`` to codes of 16 bytes; errors also by label, codebooks as a checksum."""
    codes, books = compress_vectors(table(spark, folder, "embeddings"))
    listed = ",".join(map(str, books.astype(np.int64).reshape(-1).tolist()))
    return with_label_totals(codes).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
