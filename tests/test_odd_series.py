"""Series that are rare in real tables: dead, tied, named like numbers, delivered twice a day."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import tables
from pyspark.sql import functions as F
from tsreduce.plans.hydro import hydro_scenarios
from tsreduce.plans.load import coefficients_of, synthetic_of
from tsreduce.plans.profile import ingest_hourly_series
from tsreduce.plans.upsert import apply_batches, current_table
from tsreduce.session import new_output_dir
from tsreduce.sources.files import read_multi_year_csv

RAW = "dataset string, tech string, latitude double, longitude double, ts timestamp, local_time string, value double, loaded_at timestamp, source string"
PLACES = "location_id long, dataset string, tech string, zone string, name string, latitude double, longitude double"


def delivery(dataset: str, hour: int, value: float, loaded: datetime) -> tuple:
    return (dataset, "PV", 1.0, 2.0, datetime(2019, 5, 1, hour), "", value, loaded, "api")


def test_number_like_dataset_names_stay_text(spark):
    folder = new_output_dir(spark, "numbers")
    spark.createDataFrame([delivery("007", 1, 0.5, datetime(2020, 1, 1))], RAW).write.parquet(f"{folder}/hourly_series.parquet")
    spark.createDataFrame([], PLACES).write.parquet(f"{folder}/locations.parquet")
    assert [r.dataset for r in ingest_hourly_series(spark, folder).collect()] == ["007"]


def test_second_delivery_of_an_applied_date_wins(spark):
    root, places = new_output_dir(spark, "twice"), spark.createDataFrame([], PLACES)
    first = [delivery("a", 1, 0.1, datetime(2020, 1, 1, 6)), delivery("a", 2, 0.2, datetime(2020, 1, 1, 6))]
    assert apply_batches(spark.createDataFrame(first, RAW), root) == 1
    both = spark.createDataFrame([*first, delivery("a", 1, 0.9, datetime(2020, 1, 1, 18))], RAW)
    assert apply_batches(both, root) == 1
    assert apply_batches(both, root) == 0
    assert sorted(r.value for r in current_table(spark, root, places).collect()) == [0.2, 0.9]


def test_dead_load_series_does_not_stop_the_others(spark):
    rows = [("a", lat, 0.0, 2019, m, d, h, value * (1 + h), 2019) for lat, value in ((1.0, 0.0), (2.0, 3.0))
            for m in (1, 2) for d in (1, 2) for h in range(24)]
    coefficients = coefficients_of(spark.createDataFrame(
        rows, "dataset string, latitude double, longitude double, year int, season int, day int, hour int, value double, last_year int"))
    largest = {r.latitude: r.c for r in coefficients.groupBy("latitude").agg(F.max("coefficient").alias("c")).collect()}
    assert largest == {1.0: None, 2.0: 1.0}
    assert synthetic_of(coefficients).filter("latitude = 2 AND load_factor = 1").count() > 0


def test_csv_files_with_different_years(spark, tmp_path):
    for name, years, values in (("a", "2018,2019", "1,2"), ("b", "2020,2019", "3,4")):
        (tmp_path / f"{name}.csv").write_text(f"zone,season,day,hour,{years}\n{name},1,1,0,{values}\n")
    found = {(r.zone, r.year): r.value for r in read_multi_year_csv(spark, str(tmp_path)).collect()}
    assert found == {("a", 2018): 1, ("a", 2019): 2, ("b", 2020): 3, ("b", 2019): 4}


def test_scenario_probabilities_sum_to_one_under_every_climate_case(spark):
    result = hydro_scenarios(spark, tables("sf0.001"))
    sums = result.select("basin", "case_name", "scenario", "probability").distinct().groupBy("basin", "case_name").agg(F.sum("probability").alias("p")).collect()
    cases = spark.read.parquet(f"{tables('sf0.001')}/climate_cases.parquet").count()
    assert len(sums) == cases * len({r.basin for r in sums})
    assert all(r.p == pytest.approx(1) for r in sums)
