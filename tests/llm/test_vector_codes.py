"""Codes and codebooks against plain k-means on whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tsreduce.llm.vector_codes import Bounds, compress_vectors, embedding_codes, with_label_totals


def by_loops(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of whole vectors by comparing each part with each entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {i: nearest(cut[i][p], books[p])[1] for i in cut}
            for j in range(len(books[p])):
                if mine := [cut[i][p] for i in cut if own[i] == j]:
                    books[p][j] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: (bytes(j for _, j in x), sum(d for d, _ in x)) for i, x in found.items()}, books


@pytest.mark.parametrize(("parts", "entries", "rounds", "spread"), [(2, 12, 2, 1.0), (4, 5, 3, 0.02), (1, 1, 1, 1.0), (2, 64, 2, 0.3)])
def test_codes_equal_those_of_plain_loops(spark, parts, entries, rounds, spread):
    draw = random.Random(entries)
    vectors = {i * 3 % 401: [draw.gauss(draw.choice([-1, 0, 2]), spread) for _ in range(4)] for i in range(400)}
    rows = spark.createDataFrame([(i, v, None) for i, v in vectors.items()], "vec_id long, embedding array<double>, label int").repartition(3)
    codes, books = compress_vectors(rows, parts=parts, entries=entries, rounds=rounds)
    wanted, wanted_books = by_loops(vectors, parts, entries, rounds)
    assert books.tolist() == wanted_books
    assert {r.vec_id: (bytes(r.codes), r.error) for r in codes.collect()} == wanted


def test_bounds_stay_below_real_distances():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-300, 300, (500, 4)).astype(float), draw.integers(-300, 300, (40, 4)).astype(float)
    bounds = Bounds.of_all(parts, entries, 6)
    for step in range(6):
        moved = entries + draw.integers(-40, 40, entries.shape) * (draw.random((40, 1)) < 0.3)
        bounds.give_way(np.sqrt(((moved - entries) ** 2).sum(1)))
        entries = moved
        _, depth, full = bounds.assign(parts, entries)
        assert full <= len(depth) < len(parts)
        bounds.keep(6 - step)
        real = np.sqrt(((parts[:, None] - entries) ** 2).sum(2))
        assert (bounds.code == real.argmin(1)).all()
        assert (bounds.low <= np.take_along_axis(real, bounds.near.astype(int), 1)).all()
        assert (np.diff(bounds.low.astype(float), axis=1) >= 0).all()
        rest = real.copy()
        np.put_along_axis(rest, np.concatenate([bounds.code[:, None], bounds.near], 1).astype(int), np.inf, 1)
        assert (bounds.outer <= rest.min(1)).all()


def test_odd_vectors_are_left_out_and_labels_add_up(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 2.0], 1, "x"), (5, [1.0, 2.0], 1, "x"), (7, None, 1, "x"), (8, [1.0, None], 1, "x"), (9, [nan, 1.0], 1, None), (10, [inf, 1.0], 1, "x"),
            (None, [1.0, 1.0], 1, "x"), (11, [1.0], 1, "x"), (12, [], 1, "x"), (13, [-0.001, 4.0], None, "x"), (14, [1.0, 3.0], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    codes, books = compress_vectors(table, parts=2, entries=2, rounds=1)
    assert books.tolist() == [[[256], [-1]], [[597], [1024]]]  # (512 + 512 + 768) // 3
    found = sorted((r.vec_id, r.label, bytes(r.codes).hex(), r.error, r.label_error) for r in with_label_totals(codes).collect())
    assert found == [(5, "1", "0000", 85 ** 2, 2 * 85 ** 2), (5, "1", "0000", 85 ** 2, 2 * 85 ** 2),
                     (13, None, "0101", 0, 171 ** 2), (14, None, "0000", 171 ** 2, 171 ** 2)]
    codes, books = compress_vectors(table.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_job_returns_codes_in_hexadecimal(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, [draw.random() for _ in range(16)], i % 3 or None) for i in range(70)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == 70 and {len(r.code) for r in found} == {32} and len({r.codebooks_sha256 for r in found}) == 1
    assert {r.label_error for r in found} == {sum(r.error for r in found if r.vec_id % 3 == rest) for rest in range(3)}
