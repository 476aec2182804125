"""Reservoir schedules keep water and limits; the incremental upsert resumes and is idempotent."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import tables
from pyspark.sql import functions as F

from tsreduce.operators.least_rough import least_rough_levels
from tsreduce.operators.release import flattest_release, roughness
from tsreduce.plans.profile import ingest_hourly_series
from tsreduce.plans.reservoir import reservoir_smoothing
from tsreduce.plans.upsert import apply_batches, changes_by, compact, current_table
from tsreduce.session import new_output_dir
from tsreduce.sources.tables import table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_schedule_keeps_water_and_limits(spark, name):
    folder = tables(name)
    hours = reservoir_smoothing(spark, folder).toPandas()
    limits = table(spark, folder, "reservoirs").toPandas().drop_duplicates("reservoir_id").set_index("reservoir_id")
    assert len(hours) > 0
    for (reservoir, _), year in hours.groupby(["reservoir_id", "year"]):
        year = year.sort_values("t")
        inflow, release, storage = (year[x].to_numpy(float) for x in ("inflow", "release", "storage"))
        own = limits.loc[reservoir]
        assert year["feasible"].all()
        assert release.sum() == pytest.approx(inflow.sum(), rel=1e-9)
        assert np.allclose(storage - np.roll(storage, 1), inflow - release, atol=1e-5)
        assert storage.min() >= own.storage_min_mwh - 1e-5 and storage.max() <= own.storage_max_mwh + 1e-5
        assert release.min() >= -1e-9 and release.max() <= own.capacity_mw + 1e-9
        assert not year["peak"].any() or release[year["peak"]].min() >= own.min_release_mw - 1e-9
        assert roughness(release) < roughness(inflow)


def test_schedules_exist_exactly_where_a_search_over_levels_finds_one():
    draw, found = np.random.default_rng(3), 0
    for _ in range(400):
        inflow, floor = draw.integers(0, 6, 6).astype(float), draw.integers(0, 2, 6) * 2.0
        capacity, most = float(draw.integers(2, 5)), float(draw.integers(0, 6))
        possible = False
        for start in range(int(most) + 1):
            levels = {start}
            for x, least in zip(inflow, floor, strict=True):
                levels = {s + int(x) - d for s in levels for d in range(int(least), int(capacity) + 1) if 0 <= s + x - d <= most}
            possible |= start in levels
        schedule = flattest_release(inflow, floor, capacity, 0.0, most)
        assert (schedule is not None) == possible
        found += possible
    assert 50 < found < 350


def test_no_schedule_in_whole_numbers_is_smoother():
    draw, compared = np.random.default_rng(11), 0
    for _ in range(120):
        n, capacity, most = int(draw.integers(5, 8)), int(draw.integers(2, 4)), int(draw.integers(1, 6))
        inflow, floor = draw.integers(0, 6, n).astype(float), draw.integers(0, 2, n) * 2.0
        every = np.indices((capacity + 1,) * n).reshape(n, -1).T
        drift = np.cumsum(inflow - every, axis=1)
        swing = np.maximum(drift.max(axis=1), 0) - np.minimum(drift.min(axis=1), 0)
        possible = every[(every >= floor).all(axis=1) & (drift[:, -1] == 0) & (swing <= most)]
        if len(possible):
            least = min(roughness(x) for x in possible)
            release, storage = flattest_release(inflow, floor, float(capacity), 0.0, float(most))
            assert roughness(release) <= 1.01 * least + 1e-5
            assert least_rough_levels(inflow, floor, float(capacity), 0.0, float(most))[1] <= least + 1e-9
            assert release.sum() == pytest.approx(inflow.sum()) and storage.min() > -1e-5 and storage.max() < most + 1e-5
            compared += 1
    assert compared > 30


def test_real_years_are_within_one_percent_of_the_lower_bound(spark):
    folder = tables("sf0.01")
    hours = reservoir_smoothing(spark, folder).filter("feasible").toPandas()
    limits = table(spark, folder, "reservoirs").toPandas().drop_duplicates("reservoir_id").set_index("reservoir_id")
    for (reservoir, _), year in hours.groupby(["reservoir_id", "year"]):
        year, own = year.sort_values("t"), limits.loc[reservoir]
        _, bound = least_rough_levels(year["inflow"].to_numpy(float), year["peak"].to_numpy() * own.min_release_mw, own.capacity_mw,
                                      own.storage_min_mwh, own.storage_max_mwh)
        assert bound <= roughness(year["release"].to_numpy(float)) <= 1.01 * bound


def test_upsert_resumes_and_is_idempotent(spark):
    folder = tables("sf0.001")
    raw = table(spark, folder, "hourly_series")
    locations = table(spark, folder, "locations")
    root = new_output_dir(spark, "upsert_test")
    assert apply_batches(raw, root, batches_per_commit=3, max_commits=1) == 1
    made = apply_batches(raw, root, batches_per_commit=3)
    assert made >= 1
    assert apply_batches(raw, root, batches_per_commit=3) == 0
    cols = ["dataset", "tech", "latitude", "longitude", "ts", "zone", "year", "season", "day", "hour", "value"]
    got = current_table(spark, root, locations).select(*cols)
    want = ingest_hourly_series(spark, folder).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_late_files_change_nothing_twice_and_survive_compaction(spark, monkeypatch):
    folder = tables("sf0.001")
    locations, root = table(spark, folder, "locations"), new_output_dir(spark, "late_test")
    for _ in range(2):
        apply_batches(table(spark, folder, "hourly_series"), root, batches_per_commit=40, compact_after=2)
        apply_batches(table(spark, folder, "hourly_late"), root, batches_per_commit=40, origin="hourly_late", compact_after=100)
    before = changes_by(spark, root, locations, "hourly_late")
    counts = {row.change: row["count"] for row in before.groupBy("change").count().collect()}
    assert set(counts) == {"added", "changed", "same"}
    first = before.agg(F.count("*"), F.expr("bit_xor(xxhash64(*))")).first()
    # A compaction that stopped before its log was written leaves no trace.
    monkeypatch.setattr("tsreduce.plans.upsert._write_once", lambda rows, root, kind, name: rows.write.parquet(f"{root}/{kind}/{name}") if kind == "compacted" else None)
    compact(spark, root)
    monkeypatch.undo()
    assert changes_by(spark, root, locations, "hourly_late").agg(F.count("*"), F.expr("bit_xor(xxhash64(*))")).first() == first
    compact(spark, root)
    after = changes_by(spark, root, locations, "hourly_late")
    assert after.agg(F.count("*"), F.expr("bit_xor(xxhash64(*))")).first() == first
    assert not any("deltas" in file for file in after.inputFiles())
