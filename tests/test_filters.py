"""Filters by time and place keep exactly the rows inside, and sizes are scaled over what is kept."""

from __future__ import annotations

from compare import compare
from conftest import tables

from tsreduce.plans.maps import MAP_POINTS_SQL, map_points_feed
from tsreduce.plans.profile import select_time_period
from tsreduce.sources.tables import table


def test_period_filters_hold_together_and_one_by_one(spark):
    folder = tables("sf0.001")
    every = select_time_period(spark, folder).select("year", "season", "day", "hour").toPandas()
    year, season = int(every["year"].min()), int(every["season"].max())
    chosen = {"year": [year], "season": [season], "day": [1, 15], "hour": [0, 23]}
    kept = every
    for name, values in chosen.items():
        rows = select_time_period(spark, folder, **{f"{name}s": values})
        assert 0 < rows.count() == every[name].isin(values).sum() < len(every)
        kept = kept[kept[name].isin(values)]
    assert 0 < len(kept) == select_time_period(spark, folder, [year], [season], [1, 15], [0, 23]).count()


def test_map_of_a_part_of_the_globe(spark):
    folder = tables("sf0.01")
    plants = table(spark, folder, "plants").select("longitude", "latitude").toPandas()
    west, east = (float(plants["longitude"].sort_values().iloc[i]) for i in (len(plants) // 5, -len(plants) // 5))
    south, north = float(plants["latitude"].min()), float(plants["latitude"].median())
    statement = MAP_POINTS_SQL.replace("BETWEEN -180 AND 180", f"BETWEEN {west!r} AND {east!r}").replace("BETWEEN -90 AND 90", f"BETWEEN {south!r} AND {north!r}")
    points = map_points_feed(spark, folder, (west, east, south, north))
    assert 0 < points.filter("kind = 'plant'").count() < len(plants)
    assert not compare(points, folder, statement)
