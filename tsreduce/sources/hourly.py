"""Clean hourly profile from raw deliveries.

Raw ``hourly_series`` rows repeat exactly, carry late corrections (same series and hour, later
``loaded_at``) and NaN values. The clean profile has one row per (series, hour): the latest
delivery wins, NaN becomes null, the zone comes from the registered locations and the calendar
fields are UTC (season = month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.functions.columns import utc_day, utc_hour, utc_month, utc_year
from tsreduce.operators.dedup import latest_delivery, spread
from tsreduce.operators.joins import lookup_join
from tsreduce.sources.tables import table

SERIES = ["dataset", "tech", "latitude", "longitude"]
KEY = SERIES + ["ts"]
CLEAN_COLUMNS = SERIES + ["ts", "zone", "year", "season", "day", "hour", "value"]


def zone_lookup(locations: DataFrame) -> DataFrame:
    """One zone per registered point; the smallest zone when a point is registered twice."""
    return locations.groupBy(*SERIES).agg(F.min("zone").alias("zone"))


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.select(
        "*",
        utc_year(ts).alias("year"),
        utc_month(ts).alias("season"),
        utc_day(ts).alias("day"),
        utc_hour(ts).alias("hour"),
    )


def clean_hourly(raw: DataFrame, locations: DataFrame, keep_loaded_at: bool = False, landed: DataFrame | None = None) -> DataFrame:
    """Latest delivery per (series, ts), zone attached, UTC calendar fields.

    ``landed`` is the table that the rows of ``raw`` were taken from, if they are not all of it.
    """
    rows = spread(raw.select(*KEY, "value", "loaded_at"), raw if landed is None else landed, KEY)
    latest = latest_delivery(rows, ["dealt", *KEY])
    zoned = lookup_join(latest, zone_lookup(locations), on=SERIES, how="left")
    cols = CLEAN_COLUMNS + (["loaded_at"] if keep_loaded_at else [])
    return with_calendar(zoned).select(*cols)


def clean_profile(spark: SparkSession, tables_dir: str, keep_loaded_at: bool = False) -> DataFrame:
    """Clean profile of the tables in ``tables_dir`` (not written)."""
    return clean_hourly(table(spark, tables_dir, "hourly_series"),
                        table(spark, tables_dir, "locations"), keep_loaded_at)


def write_partitioned_by_dataset(df: DataFrame, path: str, fine_keys=("tech", "latitude", "longitude", "year")) -> None:
    """Write a long table partitioned by dataset.

    Rows are first spread by dataset *and* series-year, so the files of a hot dataset are
    written by many tasks, while every task writes few dataset folders.
    """
    (df.repartition("dataset", *fine_keys)
       .sortWithinPartitions("dataset", *fine_keys)
       .write.mode("errorifexists").partitionBy("dataset").parquet(path))
