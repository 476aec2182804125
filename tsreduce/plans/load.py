"""Synthetic load curves from month and hour shape coefficients of each load series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.operators.materialize import as_table
from tsreduce.plans.hydro import MONTH_DAYS
from tsreduce.plans.profile import CLEAN_PROFILE_CTE, not_feb29
from tsreduce.session import new_output_dir
from tsreduce.sources.hourly import clean_profile

SERIES = ["dataset", "latitude", "longitude"]


def load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean Load rows without Feb 29, with ``last_year`` of their series."""
    df = clean_profile(spark, tables_dir).filter((F.col("tech") == "Load") & not_feb29())
    return df.select(*SERIES, "year", "season", "day", "hour", "value",
                     F.max("year").over(Window.partitionBy(*SERIES)).alias("last_year"))


def coefficients_of(rows: DataFrame) -> DataFrame:
    """Rows ``(*SERIES, kind, position, coefficient)``; kind 'month' 1..12, kind 'hour' 0..23."""
    years = rows.select(*SERIES, "year").distinct()
    recent = years.withColumn("r", F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("year").desc())))
    recent = recent.filter("r <= 2").select(*SERIES, "year")
    mm = (rows.join(recent, [*SERIES, "year"], "left_semi")
          .groupBy(*SERIES, "year", "season").agg(F.avg("value").alias("m")))
    mm = mm.withColumn("ratio", F.try_divide("m", F.avg("m").over(Window.partitionBy(*SERIES, "year"))))
    month = mm.groupBy(*SERIES, "season").agg(F.avg("ratio").alias("c"))
    month = month.select(*SERIES, F.lit("month").alias("kind"), F.col("season").alias("position"),
                         F.try_divide("c", F.max("c").over(Window.partitionBy(*SERIES))).alias("coefficient"))
    hm = (rows.filter(F.col("year") == F.col("last_year"))
          .groupBy(*SERIES, "season", "hour").agg(F.avg("value").alias("h")))
    hm = hm.withColumn("ratio", F.try_divide("h", F.avg("h").over(Window.partitionBy(*SERIES, "season"))))
    hour = hm.groupBy(*SERIES, "hour").agg(F.avg("ratio").alias("c"))
    hour = hour.select(*SERIES, F.lit("hour").alias("kind"), F.col("hour").alias("position"),
                       F.try_divide("c", F.max("c").over(Window.partitionBy(*SERIES))).alias("coefficient"))
    return month.unionByName(hour).select(*SERIES, "kind", F.col("position").cast("int").alias("position"),
                                          "coefficient")


def load_shape_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and hour shape coefficients of each load series, largest = 1."""
    return coefficients_of(as_table(load_rows(spark, tables_dir)))


def day_coefficients_of(rows: DataFrame) -> DataFrame:
    """Mean load of each day of a series' last year, relative to the mean day of its month."""
    days = (rows.filter(F.col("year") == F.col("last_year")).groupBy(*SERIES, "year", "season", "day")
            .agg(F.avg("value").alias("level")))
    month = F.avg("level").over(Window.partitionBy(*SERIES, "season"))
    return days.select(*SERIES, "year", "season", "day",
                       (F.weekday(F.make_date("year", "season", "day")) + 1).cast("int").alias("weekday"),
                       F.try_divide("level", month).alias("coefficient"))


def load_day_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load level of each series within its month, to tell working days from weekends."""
    return day_coefficients_of(load_rows(spark, tables_dir))


def synthetic_of(coef: DataFrame) -> DataFrame:
    """Month coefficient x hour coefficient over the 365 days of a non-leap year, scaled to max 1."""
    month = coef.filter(F.col("kind") == "month").select(*SERIES, F.col("position").alias("season"),
                                                         F.col("coefficient").alias("mc"))
    days = F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), F.col("season"))
    month_days = month.select(*SERIES, "season", "mc", F.explode(F.sequence(F.lit(1), days)).alias("day"))
    hour = coef.filter(F.col("kind") == "hour").select(*SERIES, F.col("position").alias("hour"),
                                                       F.col("coefficient").alias("hc"))
    cal = month_days.join(hour, SERIES)
    raw = F.col("mc") * F.col("hc")
    return cal.select(*SERIES, F.col("season").cast("int").alias("season"), F.col("day").cast("int").alias("day"),
                      F.col("hour").cast("int").alias("hour"),
                      F.try_divide(raw, F.max(raw).over(Window.partitionBy(*SERIES))).alias("load_factor"))


def synthetic_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Synthetic year of hourly load factors per load series; one CSV file per series."""
    syn = synthetic_of(load_shape_coefficients(spark, tables_dir))
    path = out_dir or new_output_dir(spark, "synthetic_load")
    syn.write.mode("errorifexists").parquet(os.path.join(path, "long"))
    stored = spark.read.parquet(os.path.join(path, "long"))
    (stored.repartition(*SERIES).sortWithinPartitions("season", "day", "hour")
     .write.mode("errorifexists").option("header", True).partitionBy(*SERIES).csv(os.path.join(path, "csv")))
    return stored


def load_curve_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real (last year) versus synthetic load per hour of the year, both scaled to their maximum."""
    rows = as_table(load_rows(spark, tables_dir))
    syn = synthetic_of(coefficients_of(rows))
    last = rows.filter(F.col("year") == F.col("last_year")).select(*SERIES, "season", "day", "hour", "value")
    last = last.withColumn("mx", F.max("value").over(Window.partitionBy(*SERIES)))
    real = last.select(*SERIES, "season", "day", "hour", F.try_divide("value", "mx").alias("real"))
    return (syn.join(real, [*SERIES, "season", "day", "hour"], "left")
            .select(*SERIES, "season", "day", "hour", "real", F.col("load_factor").alias("synthetic")))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used to test the jobs on small tables).

LOAD_SHAPE_CTE = f"""{CLEAN_PROFILE_CTE},
load_rows AS (
    SELECT dataset, latitude, longitude, year, season, day, hour, value,
           max(year) OVER (PARTITION BY dataset, latitude, longitude) AS last_year
    FROM clean WHERE tech = 'Load' AND NOT (season = 2 AND day = 29)
),
recent AS (
    SELECT dataset, latitude, longitude, year FROM (SELECT DISTINCT dataset, latitude, longitude, year FROM load_rows)
    QUALIFY row_number() OVER (PARTITION BY dataset, latitude, longitude ORDER BY year DESC) <= 2
),
month_ratio AS (
    SELECT *, m / avg(m) OVER (PARTITION BY dataset, latitude, longitude, year) AS ratio
    FROM (SELECT l.dataset, l.latitude, l.longitude, l.year, l.season, avg(l.value) AS m
          FROM load_rows l JOIN recent r USING (dataset, latitude, longitude, year)
          GROUP BY l.dataset, l.latitude, l.longitude, l.year, l.season)
),
hour_ratio AS (
    SELECT *, h / avg(h) OVER (PARTITION BY dataset, latitude, longitude, season) AS ratio
    FROM (SELECT dataset, latitude, longitude, season, hour, avg(value) AS h
          FROM load_rows WHERE year = last_year GROUP BY dataset, latitude, longitude, season, hour)
),
coef AS (
    SELECT dataset, latitude, longitude, 'month' AS kind, CAST(season AS INTEGER) AS position,
           c / max(c) OVER (PARTITION BY dataset, latitude, longitude) AS coefficient
    FROM (SELECT dataset, latitude, longitude, season, avg(ratio) AS c FROM month_ratio
          GROUP BY dataset, latitude, longitude, season)
    UNION ALL
    SELECT dataset, latitude, longitude, 'hour', CAST(hour AS INTEGER),
           c / max(c) OVER (PARTITION BY dataset, latitude, longitude)
    FROM (SELECT dataset, latitude, longitude, hour, avg(ratio) AS c FROM hour_ratio
          GROUP BY dataset, latitude, longitude, hour)
),
calendar AS (
    SELECT CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
    FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d)
),
synthetic AS (
    SELECT dataset, latitude, longitude, season, day, hour,
           raw / max(raw) OVER (PARTITION BY dataset, latitude, longitude) AS load_factor
    FROM (SELECT m.dataset, m.latitude, m.longitude, c.month AS season, c.day, h.position AS hour,
                 m.coefficient * h.coefficient AS raw
          FROM coef m JOIN calendar c ON c.month = m.position
          JOIN coef h ON h.dataset = m.dataset AND h.latitude = m.latitude AND h.longitude = m.longitude
                     AND h.kind = 'hour'
          WHERE m.kind = 'month')
)"""

LOAD_SHAPE_COEFFICIENTS_SQL = f"""WITH {LOAD_SHAPE_CTE}
SELECT dataset, latitude, longitude, kind, position, coefficient FROM coef"""

LOAD_DAY_COEFFICIENTS_SQL = f"""WITH {LOAD_SHAPE_CTE}
SELECT dataset, latitude, longitude, year, season, day, CAST(isodow(make_date(year, season, day)) AS INTEGER) AS weekday,
       level / nullif(avg(level) OVER (PARTITION BY dataset, latitude, longitude, season), 0) AS coefficient
FROM (SELECT dataset, latitude, longitude, year, season, day, avg(value) AS level
      FROM load_rows WHERE year = last_year GROUP BY dataset, latitude, longitude, year, season, day)"""

SYNTHETIC_LOAD_SQL = f"""WITH {LOAD_SHAPE_CTE}
SELECT dataset, latitude, longitude, season, day, hour, load_factor FROM synthetic"""

LOAD_CURVE_FEED_SQL = f"""WITH {LOAD_SHAPE_CTE},
real AS (
    SELECT dataset, latitude, longitude, season, day, hour,
           value / max(value) OVER (PARTITION BY dataset, latitude, longitude) AS real
    FROM load_rows WHERE year = last_year
)
SELECT s.dataset, s.latitude, s.longitude, s.season, s.day, s.hour, r.real, s.load_factor AS synthetic
FROM synthetic s LEFT JOIN real r USING (dataset, latitude, longitude, season, day, hour)"""

REFERENCE_SQL = {
    "load_shape_coefficients": LOAD_SHAPE_COEFFICIENTS_SQL,
    "load_day_coefficients": LOAD_DAY_COEFFICIENTS_SQL,
    "synthetic_load": SYNTHETIC_LOAD_SQL,
    "load_curve_feed": LOAD_CURVE_FEED_SQL,
}
