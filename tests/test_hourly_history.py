"""Deviations of the years of an hourly history, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tsreduce.operators.deviations import year_deviations


def test_yearly_deviations_count_the_latest_delivery_of_each_hour(spark):
    """Made-up deliveries with repeats, corrections, ties, nulls and NaN, and a dataset year without any value."""
    draw, start, rows = np.random.default_rng(3), datetime(2019, 1, 1, tzinfo=timezone.utc), []
    for dataset, lat in (("a", 1.0), ("a", 0.0), ("b", 1.0)):
        for year in (2019, 2020, 2021):
            for hour in range(30):
                for _ in range(int(draw.integers(1, 4))):
                    value = None if (dataset, year) == ("b", 2020) else [None, float("nan"), *map(float, draw.random(4))][int(draw.integers(0, 6))]
                    rows.append((dataset, -lat if draw.random() < 0.5 and lat == 0 else lat, start.replace(year=year) + timedelta(hours=hour), hour,
                                 start + timedelta(days=int(draw.integers(0, 2))), value))
    latest, cells, expected = {}, defaultdict(list), defaultdict(float)
    for dataset, lat, ts, hour, loaded, value in rows:
        known = value is not None and value == value
        latest[dataset, abs(lat), hour, ts] = max(latest.get((dataset, abs(lat), hour, ts), (start - timedelta(1), False, 0.0)), (loaded, known, value if known else 0.0))
    for (dataset, lat, hour, ts), (_, known, value) in latest.items():
        expected[dataset, ts.year] += 0.0
        if known:
            cells[dataset, lat, hour].append((ts.year, value))
    for (dataset, _, _), values in cells.items():
        for year, value in values:
            expected[dataset, year] += abs(value - sum(v for _, v in values) / len(values))
    given = spark.createDataFrame(rows, "dataset string, latitude double, ts timestamp, cell int, loaded_at timestamp, value double")
    found = year_deviations(given.repartition(3, "dataset", "latitude", "cell"), ["dataset", "latitude"]).collect()
    assert {(r.dataset, r.year): r.deviation for r in found} == pytest.approx(dict(expected))
