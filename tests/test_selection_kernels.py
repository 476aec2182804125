"""Day-selection kernels against brute force on small inputs built here."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tsreduce.operators.duration import exceeded_bins
from tsreduce.plans.selection import SelectionInputs, optimal_days_of, three_day_choice, two_day_choice


def mix_error(l, a1, a2, d, w):
    return float(np.abs(l - (w * a1 + (d - w) * a2) / d).sum())


def exact_min(l, a1, a2, d):
    """Minimum of a convex piecewise-linear function over [0, d]: at an end or a kink."""
    g = a1 - a2
    kinks = [d * (lj - bj) / gj for lj, bj, gj in zip(l, a2, g) if gj != 0]
    cands = [0.0, float(d)] + [k for k in kinks if 0 <= k <= d]
    return min(mix_error(l, a1, a2, d, w) for w in cands)


def tiny_features(spark, n_days=7, seed=3):
    """Made-up hourly features of one dataset and season: two zones of PV and one Load."""
    rng = np.random.default_rng(seed)
    rows = []
    for day in range(1, n_days + 1):
        for hour in range(24):
            for tech, zone in (("PV", "north"), ("PV", "south"), ("Load", "north")):
                base = max(0.0, np.sin((hour - 6) / 12 * np.pi)) if tech == "PV" else 1.0 + 0.3 * np.cos(hour / 4)
                value = float(base * rng.uniform(0.5, 1.5))
                if day == 3 and hour == 5 and tech == "Load":
                    value = None  # a missing value
                rows.append(("ds", 2020, f"{tech}_{zone}", tech, zone, 1, day, hour, value))
    return spark.createDataFrame(
        rows, "dataset string, year int, feature string, tech string, zone string, season int, day int, "
              "hour int, value double")


def shares(inp):
    l = {(r.feature, r.b): r.l for r in inp.l().collect() if r.l is not None}
    a = {(r.day, r.feature, r.b): r.a for r in inp.a().collect()}
    d_s = inp.d_s.collect()[0].d_s
    days = sorted({k[0] for k in a})
    keys = sorted(l)
    vec = {d: np.array([a.get((d, *k), 0.0) for k in keys]) for d in days}
    return np.array([l[k] for k in keys]), vec, d_s, days


def test_two_days_match_brute_force(spark):
    feat = tiny_features(spark)
    none = spark.createDataFrame([], "dataset string, season int, day int, weight int")
    inp = SelectionInputs(feat, none, feat, n_bins=6)
    got = two_day_choice(inp).collect()
    assert len(got) == 1
    l, vec, d_s, days = shares(inp)
    best = min(exact_min(l, vec[i], vec[j], d_s) for i, j in itertools.combinations(days, 2))
    assert got[0].error == pytest.approx(best, abs=1e-9)
    own = mix_error(l, vec[got[0].day_1], vec[got[0].day_2], d_s, got[0].weight_1)
    assert own == pytest.approx(best, abs=1e-9)
    assert got[0].weight_1 + got[0].weight_2 == pytest.approx(d_s)


def test_more_days_never_worse_and_weights_sum(spark):
    feat = tiny_features(spark, n_days=9, seed=11)
    none = spark.createDataFrame([], "dataset string, season int, day int, weight int")
    inp = SelectionInputs(feat, none, feat, n_bins=6)
    two = two_day_choice(inp).collect()[0].error
    three = optimal_days_of(inp, 3)
    rows = three.collect()
    assert sum(r.weight for r in rows) == pytest.approx(inp.d_s.collect()[0].d_s)
    assert rows[0].error <= two + 1e-12
    l, vec, d_s, _ = shares(inp)
    mix = sum(r.weight * vec[r.day] for r in rows) / d_s
    assert float(np.abs(l - mix).sum()) == pytest.approx(rows[0].error, abs=1e-9)


def test_every_day_with_weight_one_has_no_error(spark):
    feat = tiny_features(spark, n_days=5, seed=5)
    none = spark.createDataFrame([], "dataset string, season int, day int, weight int")
    inp = SelectionInputs(feat, none, feat, n_bins=6)
    l, vec, d_s, days = shares(inp)
    assert d_s == len(days)
    mix = sum(vec[d] for d in days) / d_s
    assert float(np.abs(l - mix).sum()) == pytest.approx(0.0, abs=1e-12)
    assert inp.a().filter(F.col("a") > 1).count() == 0


def least_error_by_corners(target: np.ndarray, days: np.ndarray, total: float, sets: np.ndarray) -> np.ndarray:
    """Least error of every set of three days, from all weights at which two cells or bounds hold exactly."""
    best = np.full(len(sets), np.inf)
    own = days[sets]  # set, day, cell
    held = [*((own[:, :, c], target[c]) for c in range(len(target))), *((np.broadcast_to(np.eye(3)[i], (len(sets), 3)), 0.0) for i in range(3))]
    for (a, x), (b, y) in itertools.combinations(held, 2):
        rows = np.stack([np.ones((len(sets), 3)), a, b], 1)
        fine = np.abs(np.linalg.det(rows)) > 1e-9
        weights = np.full((len(sets), 3), np.nan)
        weights[fine] = np.linalg.solve(rows[fine], np.array([total, x, y])[:, None])[..., 0]
        error = np.abs(target - np.einsum("sd,sdc->sc", weights, own)).sum(1)
        best = np.fmin(best, np.where((weights >= -1e-9).all(1), error, np.inf))
    return best


def test_days_without_values_are_no_candidates(spark):
    feat = tiny_features(spark, n_days=6).withColumn("value", F.when(F.col("day") == 2, F.lit(0.0)).otherwise(F.col("value")))
    none = spark.createDataFrame([], "dataset string, season int, day int, weight int")
    inp = SelectionInputs(feat, none, feat, n_bins=6)
    row, = three_day_choice(inp).collect()
    days = [row.day_1, row.day_2, row.day_3]
    assert sorted(set(days) - {2}) == days and row.weight_1 + row.weight_2 + row.weight_3 == pytest.approx(5)
    l, vec, d_s, _ = shares(inp)
    mix = (row.weight_1 * vec[days[0]] + row.weight_2 * vec[days[1]] + row.weight_3 * vec[days[2]]) / d_s
    assert float(np.abs(l - mix).sum()) == pytest.approx(row.error)
    assert three_day_choice(SelectionInputs(feat.filter("day < 4"), none, feat.filter("day < 4"), n_bins=6)).count() == 0


def test_thresholds_of_a_near_constant_series_are_counted_exactly(spark):
    rows = [("d", "f", 1, 0.1 + i * 1e-17 * 3, 1) for i in range(40)]
    counted = exceeded_bins(spark.createDataFrame(rows, "dataset string, feature string, season int, value double, day int"))
    for row in counted.collect():
        assert row.m == sum(row.lo + (row.hi - row.lo) / 31.0 * b < row.value for b in range(1, 31))
