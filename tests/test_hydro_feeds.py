"""The band chart table: band rows equal the quantile band, scenario rows equal chosen years."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import tables
from pyspark.sql import functions as F

from tsreduce.plans.hydro import (
    MONTH_DAYS,
    basin_totals,
    quantile_band_feed,
    representative_years_scenarios,
    scenario_band_feed,
    scenario_probabilities,
    scenario_production,
    synthetic_hydro_years,
    tail_years,
)
from tsreduce.sources.hydro import hydro_input


def test_scenario_band_feed(spark):
    folder = tables("odd")
    feed = scenario_band_feed(spark, folder)
    band = quantile_band_feed(spark, folder)
    for level in ("q0", "q10", "q25", "q75", "q90", "q100"):
        got = feed.filter((F.col("kind") == "band") & (F.col("name") == level)).select("basin", "month", "value")
        want = band.select("basin", "month", F.col(level).alias("value"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    reps = representative_years_scenarios(spark, folder).select("basin", "year", F.col("scenario").alias("name"))
    want = (basin_totals(spark, folder).join(reps, ["basin", "year"])
            .select("basin", "month", "name", "year", F.col("total_mw").alias("value")))
    got = feed.filter(F.col("kind") == "scenario").select("basin", "month", "name", "year", "value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.select("basin", "name").distinct().count() == reps.count()


def test_scenario_production(spark):
    folder = tables("sf0.01")
    got = {(r.basin, r.scenario, r.month): r for r in scenario_production(spark, folder).collect()}
    totals = {(r.basin, r.year, r.month): r for r in basin_totals(spark, folder).collect()}
    reps = representative_years_scenarios(spark, folder).collect()
    tails = [r for r in tail_years(spark, folder).collect() if r.tail != "body"]
    probs = {(r.basin, r.scenario): r.probability for r in scenario_probabilities(spark, folder).collect()}
    members = {}
    for r in reps:
        members.setdefault((r.basin, r.scenario), []).append(r.year)
    for r in tails:
        members.setdefault((r.basin, r.tail), []).append(r.year)
    assert {(b, s) for b, s, _ in got} == set(members)
    for (basin, scenario), years in members.items():
        for month in range(1, 13):
            vals = [totals[(basin, y, month)].total_mw for y in years if (basin, y, month) in totals]
            vals = [v for v in vals if v is not None]
            row = got.get((basin, scenario, month))
            if not vals:
                assert row is None or row.total_mw is None
                continue
            mean = sum(vals) / len(vals)
            assert row.total_mw == pytest.approx(mean)
            assert row.gwh == pytest.approx(mean * MONTH_DAYS[month - 1] * 24 / 1000)
            assert row.probability == pytest.approx(probs[(basin, scenario)])
    assert sum(probs[key] for key in members if key[0] == reps[0].basin) == pytest.approx(1.0)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_synthetic_years_are_centres_of_all_year_cases(spark, size):
    """Points from plain loops: the weighted centres give their mean, and no split into two by yearly output is much better."""
    folder = tables(size)
    values, plants = {}, {}
    for r in hydro_input(spark, folder, 1980).collect():
        plants.setdefault(r.basin, set()).add(r.plant_key)
        if r.value_mw is not None:
            values[r.basin, r.plant_key, r.year, r.month] = r.value_mw

    def month_of(basin, plant, year, month):
        if 7 <= month <= 10:
            return values.get((basin, plant, year, month))
        season = year + (month >= 11)
        dry = [(season - 1, 11), (season - 1, 12), *((season, m) for m in range(1, 7))]
        found = [values[basin, plant, *at] for at in dry if (basin, plant, *at) in values]
        return sum(found) / len(found) if found else None

    cases = [r.fraction for r in spark.read.parquet(f"{folder}/climate_cases.parquet").collect()]
    points = {}
    for basin, names in plants.items():
        for year in {key[2] for key in values if key[0] == basin}:
            grid = [[month_of(basin, plant, year, month) for plant in names] for month in range(1, 13)]
            if all(v is not None for row in grid for v in row):
                points.setdefault(basin, []).extend(np.array([sum(row) for row in grid]) * (1 + f) for f in cases)
    got = {}
    for r in synthetic_hydro_years(spark, folder).collect():
        got.setdefault(r.basin, {}).setdefault((r.scenario, r.probability), {})[r.month] = r.value_mw
    assert set(got) == set(points) and points
    for basin, scenarios in got.items():
        x = np.array(points[basin])
        made = sorted(scenarios)
        centres = np.array([[scenarios[key][m] for m in range(1, 13)] for key in made])
        assert [number for number, _ in made] == list(range(1, len(made) + 1)) and (np.diff(centres.sum(1)) >= 0).all()
        distance = ((x[:, None] - centres) ** 2).sum(2)
        nearest = distance.argmin(1)
        for i, (_, probability) in enumerate(made):
            assert probability == pytest.approx((nearest == i).mean())
            assert centres[i] == pytest.approx(x[nearest == i].mean(0))
        order = x[np.argsort(x.sum(1))]
        splits = [sum(((part - part.mean(0)) ** 2).sum() for part in (order[:i], order[i:])) for i in range(1, len(x))]
        assert distance.min(1).sum() <= 1.1 * min(splits) + 1e-6
