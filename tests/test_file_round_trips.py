"""Wide CSV files written by the exports read back to the same long rows."""

from __future__ import annotations

import os

from conftest import tables
from pyspark.sql import functions as F

from tsreduce.plans.profile import multi_year_wide_export
from tsreduce.plans.selection import SelectionInputs, _export, classic_days, phours_of, vre_profiles_of
from tsreduce.session import new_output_dir
from tsreduce.sources.files import read_hour_columns_csv, read_multi_year_csv, read_plant_matrix_csv


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_multi_year_file_round_trip(spark):
    out = new_output_dir(spark, "round_trip_multi_year")
    stored = multi_year_wide_export(spark, tables("odd"), out)
    want = stored.select("dataset", "tech", "zone", "latitude", "longitude", "time_only", "season", "day", "hour",
                         F.explode("years").alias("year", "value"))
    got = read_multi_year_csv(spark, os.path.join(out, "csv"))
    # A year column exists for every year of the file: cells absent in a year read back as null.
    got = got.join(want.select("dataset", "tech", "latitude", "longitude", "season", "day", "hour", "year"),
                   ["dataset", "tech", "latitude", "longitude", "season", "day", "hour", "year"], "left_semi")
    cols = ["dataset", "tech", "zone", "latitude", "longitude", "time_only", "season", "day", "hour", "year", "value"]
    assert same_rows(got.select(*cols), want.select(*cols))


def test_planning_files_round_trip(spark):
    inp = SelectionInputs.classic(spark, tables("sf0.001"))
    days = classic_days(inp)
    out = new_output_dir(spark, "round_trip_planning")
    phours = _export(spark, phours_of(days), "phours", ["dataset", "season_label", "daytype_label"], "hours",
                     os.path.join(out, "phours"))
    got = read_hour_columns_csv(spark, os.path.join(out, "phours", "csv"), ["season_label", "daytype_label"])
    want = phours.select("dataset", "season_label", "daytype_label",
                         F.posexplode("hours").alias("hour", "value"))
    assert same_rows(got.select("dataset", "season_label", "daytype_label", "hour", F.col("value").cast("int")),
                     want.select("dataset", "season_label", "daytype_label", "hour", "value"))
    vre = _export(spark, vre_profiles_of(inp.features, days), "vre",
                  ["dataset", "zone", "fuel", "season_label", "daytype_label"], "profile", os.path.join(out, "vre"))
    got = read_hour_columns_csv(spark, os.path.join(out, "vre", "csv"), ["zone", "fuel", "season_label", "daytype_label"])
    want = vre.select("dataset", "zone", "fuel", "season_label", "daytype_label",
                      F.posexplode("profile").alias("hour", "value"))
    assert same_rows(got, want)


def test_plant_files_with_different_years(spark, tmp_path):
    # Made-up plant files: two plants with different year columns, one name with a trailing blank.
    (tmp_path / "Upper Dam.csv").write_text("month,2001,2002\n1,10.5,11.0\n2,,12.5\n")
    (tmp_path / "Lower .csv").write_text("month,2002,2003,2004\n1,1.0,2.0,3.0\n")
    (tmp_path / "Gorge + extension.csv").write_text("month,2004\n3,7.25\n")
    got = sorted(tuple(r) for r in read_plant_matrix_csv(spark, str(tmp_path)).collect())
    assert got == sorted([
        ("Upper Dam", 2001, 1, 10.5), ("Upper Dam", 2002, 1, 11.0), ("Upper Dam", 2001, 2, None),
        ("Upper Dam", 2002, 2, 12.5), ("Lower", 2002, 1, 1.0), ("Lower", 2003, 1, 2.0), ("Lower", 2004, 1, 3.0),
        ("Gorge + extension", 2004, 3, 7.25),
    ], key=lambda r: tuple((x is None, x) for x in r))
