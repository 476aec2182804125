"""Gaps and outlier days against plain loops over every hour of the years that have rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from conftest import tables
from pyspark.sql import functions as F

from tsreduce.plans.irregularities import series_irregularities
from tsreduce.session import new_output_dir
from tsreduce.sources.hourly import clean_profile

HOUR = timedelta(hours=1)


def expected(values: dict[datetime, float | None]) -> set[tuple]:
    years, found, run = {t.year for t in values}, set(), []
    t, end = datetime(min(years), 1, 1, tzinfo=UTC), datetime(max(years) + 1, 1, 1, tzinfo=UTC)
    days = defaultdict(list)
    while t <= end:
        if t < end and t.year in years and values.get(t) is None:
            run.append(t)
        elif run:
            found.add(("gap", int(run[0].timestamp()), len(run), None))
            run = []
        if values.get(t) is not None:
            days[t.date()].append(values[t])
        t += HOUR
    months = defaultdict(dict)
    for day, own in days.items():
        if len(own) == 24:
            months[day.month][day] = sum(own)
    for totals in months.values():
        low, high = np.quantile(list(totals.values()), [0.25, 0.75])
        for day, total in totals.items():
            below, above = low - 1.5 * (high - low), high + 1.5 * (high - low)
            if total < below - 1e-9 * abs(below) or total > above + 1e-9 * abs(above):
                found.add(("outlier", int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()), 24, round(total, 6)))
    return found


def check(spark, folder: str) -> int:
    series, got = defaultdict(dict), defaultdict(set)
    for r in clean_profile(spark, folder).select("*", F.unix_seconds("ts").alias("s")).collect():
        series[r.dataset, r.tech, r.latitude, r.longitude][datetime.fromtimestamp(r.s, UTC)] = r.value
    rows = series_irregularities(spark, folder).select("*", F.unix_seconds("start").alias("s")).collect()
    for r in rows:
        got[r.dataset, r.tech, r.latitude, r.longitude].add((r.kind, r.s, r.hours, None if r.total is None else round(r.total, 6)))
    for key, values in series.items():
        assert got.pop(key, set()) == expected(values), key
    assert not got
    return len(rows)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_tables(spark, size):
    assert check(spark, tables(size)) > 0


def test_gaps_over_new_year_and_years_without_rows(spark):
    """A made-up series: a gap over New Year, a year without rows, and a last year of nulls alone."""
    folder = new_output_dir(spark, "irregular")
    hours = spark.range(24 * 365 * 7).select(F.timestamp_seconds(F.lit(1420070400) + F.col("id") * 3600).alias("ts"), "id")
    year = F.year("ts")
    rows = hours.filter((year != 2017) & ~F.col("id").between(8750, 8770) & ((year < 2019) | (F.col("id") % 1000 == 0))).select(
        F.lit("made").alias("dataset"), F.lit("PV").alias("tech"), F.lit(1.5).alias("latitude"), F.lit(2.5).alias("longitude"), "ts",
        F.when(year < 2019, F.when(F.col("id").between(2400, 2423), 9.0).otherwise(F.col("id") % 7 / 10)).alias("value"),
        F.col("ts").alias("loaded_at"))
    rows.write.parquet(f"{folder}/hourly_series.parquet")
    spark.read.parquet(f"{tables('odd')}/locations.parquet").write.parquet(f"{folder}/locations.parquet")
    assert check(spark, folder) >= 3
