"""Laws of the whole selection jobs on real tables."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F
from tsreduce.plans.reservoir import reservoir_report
from tsreduce.plans.selection import SelectionInputs, day_selection_classic, reduce_selection_series


def test_classic_day_types_stand_for_every_day_of_the_season(spark):
    folder = tables("sf0.001")
    days = day_selection_classic(spark, folder, n_days=3).groupBy("dataset", "season").agg(
        F.sum("weight").alias("all"), F.count("*").alias("n"), F.max("daytype").alias("last"), F.count_if(F.col("source") == "special").alias("special")).collect()
    length = {(r.dataset, r.season): r.d_s for r in SelectionInputs.classic(spark, folder).d_s.collect()}
    assert len(days) == len(length)
    for row in days:
        assert row["all"] - row.special == length[row.dataset, row.season] and row.n == row["last"]


def test_one_series_is_kept_of_each_cluster(spark):
    rows = reduce_selection_series(spark, tables("sf0.001"), n_series=2).groupBy("dataset", "cluster").agg(F.count_if("kept").alias("kept")).collect()
    assert rows and all(r.kept == 1 for r in rows)


def test_released_energy_equals_the_inflow_of_the_year(spark):
    years = reservoir_report(spark, tables("sf0.001")).groupBy("reservoir_id", "year").agg(
        F.sum("inflow_mwh").alias("inflow"), F.sum("release_mwh").alias("release"), F.count("*").alias("seasons")).collect()
    assert years and all(r.seasons == 4 and r.release == pytest.approx(r.inflow) for r in years)
