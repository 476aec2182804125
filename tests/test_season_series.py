"""Season arrays and what is made from them, against plain hourly rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsreduce.operators import season_series
from tsreduce.operators.duration import day_counts
from tsreduce.operators.season_series import curves_of, hours_of, scaled_vectors_of, season_arrays
from tsreduce.plans.features import feature_means_of, interactions_of, standardise_of

COLUMNS = ["dataset", "feature", "season", "day", "hour", "value"]


@pytest.fixture(scope="module")
def hourly(spark):
    """Made-up values of six features in two seasons, with gaps, nulls and an hour in which all are equal."""
    draw = np.random.default_rng(21)
    rows = [("d", f"f{i}", season, day, hour, None if draw.random() < 0.05 else 0.3 if hour == 0 else float(draw.random()))
            for i in range(6) for season in (1, 2) for day in (1, 2, 5) for hour in range(24) if draw.random() > 0.1 and not (i == 4 and season == 2)]
    return spark.createDataFrame(rows, "dataset string, feature string, season int, day int, hour int, value double").cache()


@pytest.mark.parametrize("largest", [4, 1000])
def test_arrays_give_the_curves_and_scaled_values_of_hourly_rows(hourly, largest):
    series = hourly.unionByName(interactions_of(hourly).select(*COLUMNS)).filter("value IS NOT NULL").cache()
    arrays = season_arrays(hourly).join(feature_means_of(hourly).select("dataset", "feature", "mean"), ["dataset", "feature"])
    curves = curves_of(arrays, 5, largest).select("feature", "season", F.inline("days")).collect()
    assert len(curves) == len({row[:3] for row in curves})
    assert {row[:3]: row.n for row in curves} == {(r.feature, r.season, r.day): r.n for r in day_counts(series, 5).collect()}
    scaled = {(r.feature, r.season): np.array(r.x) for r in scaled_vectors_of(arrays, largest).collect()}
    for row in standardise_of(series).collect():
        at = (row.day - 1) * 24 + row.hour
        assert scaled[row.feature, row.season][at] == pytest.approx(row.scaled, abs=1e-9)


def test_products_take_one_row_for_a_season_not_one_for_each_hour(hourly):
    arrays = season_arrays(hourly).join(feature_means_of(hourly).select("dataset", "feature", "mean"), ["dataset", "feature"])
    assert curves_of(arrays, 5).count() == 21 + 15


def test_only_kept_products_are_made(spark, hourly):
    kept = spark.createDataFrame([("d", "f1_f3_corr"), ("d", "f2")], "dataset string, feature string")
    every = {tuple(r) for r in interactions_of(hourly).filter("feature = 'f1_f3_corr'").collect()}
    assert {tuple(r) for r in interactions_of(hourly, kept).collect()} == every


def test_parts_of_a_season_make_one_row_of_each_feature(hourly, monkeypatch):
    monkeypatch.setattr(season_series, "TOGETHER", 1)
    found = season_arrays(hourly.repartition(5)).collect()
    assert len(found) == hourly.filter("value IS NOT NULL").select("season", "feature").distinct().count()
    made = {(r.feature, r.season, at): x for r in found for at, x in zip(r.places, r["values"], strict=True)}
    assert made == {(r.feature, r.season, (r.day - 1) * 24 + r.hour): r.value for r in hourly.filter("value IS NOT NULL").collect()}


def test_hours_of_kept_series_are_written_without_a_shuffle_of_hours(spark, hourly):
    kept = spark.createDataFrame([("d", "f1_f3_corr"), ("d", "f2"), ("d", "f4_f5_corr")], "dataset string, feature string")
    series = hourly.unionByName(interactions_of(hourly).select(*COLUMNS)).filter("value IS NOT NULL").join(kept, ["dataset", "feature"], "left_semi")
    arrays = season_arrays(hourly).join(feature_means_of(hourly).select("dataset", "feature", "mean"), ["dataset", "feature"]).cache()
    found = hours_of(arrays, kept).collect()
    expected = {tuple(r)[:-1]: r.value for r in series.select(*COLUMNS).collect()}
    assert len(found) == len(expected) and {tuple(r)[:-1]: r.value for r in found} == pytest.approx(expected, abs=1e-12)
