"""Jobs over the clean multi-year hourly profile: ingest, audits, representative years, exports.

Every job starts from the raw ``hourly_series`` table and the registered ``locations`` of one
tables folder. The clean profile (latest delivery per series-hour, NaN as null, UTC calendar) is
recomputed inside the plan, so that Catalyst prunes the columns each job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.functions.columns import time_only, utc_day, utc_hour, utc_month, utc_year
from tsreduce.operators.dedup import latest_delivery, spread
from tsreduce.operators.deviations import year_deviations
from tsreduce.operators.joins import lookup_join
from tsreduce.session import new_output_dir
from tsreduce.sources.hourly import (
    CLEAN_COLUMNS,
    KEY,
    SERIES,
    clean_profile,
    write_partitioned_by_dataset,
    zone_lookup,
)
from tsreduce.sources.tables import read_back, table

def _is_leap(year):
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def hours_in_year(year_col: str = "year"):
    y = F.col(year_col)
    return F.when(_is_leap(y), F.lit(8784)).otherwise(F.lit(8760)).cast("long")


def not_feb29(month: str = "season", day: str = "day"):
    return ~((F.col(month) == 2) & (F.col(day) == 29))


# ---------------------------------------------------------------------------------------------
# ingest and filters


def ingest_hourly_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean profile, written as a table partitioned by dataset and read back."""
    path = out_dir or new_output_dir(spark, "clean_profile")
    profile = clean_profile(spark, tables_dir)
    write_partitioned_by_dataset(profile, path)
    return read_back(profile, path).select(*CLEAN_COLUMNS)


def select_time_period(spark: SparkSession, tables_dir: str, years=None, seasons=None, days=None,
                       hours=None) -> DataFrame:
    """Clean rows whose year, season (month), day and hour are all in the given lists.

    An absent list keeps everything. The filters are one conjunction, so their order does
    not matter and Catalyst evaluates them right after the calendar projection.
    """
    df = clean_profile(spark, tables_dir)
    cond = F.lit(True)
    for name, values in (("year", years), ("season", seasons), ("day", days), ("hour", hours)):
        if values is not None:
            cond = cond & F.col(name).isin(list(values))
    return df.filter(cond)


# ---------------------------------------------------------------------------------------------
# audits


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, tech and zone (unknown zone as its own group): rows and null values."""
    return (
        clean_profile(spark, tables_dir)
        .groupBy("dataset", "tech", "zone")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"))
        .withColumn("has_missing", F.col("n_null") > 0)
    )


def location_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series without a registered point, and registered points without a series."""
    raw = table(spark, tables_dir, "hourly_series")
    loc = table(spark, tables_dir, "locations")
    series = raw.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_rows"))
    points = loc.select(*SERIES, "location_id")
    no_point = (series.join(points.select(*SERIES).distinct(), SERIES, "left_anti")
                .select(F.lit("series_without_point").alias("kind"), *SERIES,
                        F.lit(None).cast("long").alias("location_id"), "n_rows"))
    no_series = (points.join(series.select(*SERIES), SERIES, "left_anti")
                 .select(F.lit("point_without_series").alias("kind"), *SERIES, "location_id",
                         F.lit(0).cast("long").alias("n_rows")))
    return no_point.unionByName(no_series)


def hourly_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and UTC year: expected, present, missing, null, repeated and corrected hours.

    The raw rows are shuffled once by the hash of (series, ts); the per-triple and per-hour aggregations
    reuse that partitioning, and the per-year totals are a partial aggregation.
    """
    raw = table(spark, tables_dir, "hourly_series").select(*KEY, "loaded_at", "value")
    by_key = spread(raw, raw, KEY)
    triples = (by_key.groupBy("dealt", *KEY, "loaded_at", F.col("value").alias("v"))
               .agg(F.count(F.lit(1)).alias("rows")))
    per_hour = (
        triples.groupBy("dealt", *KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("triples"),
            F.count_distinct("loaded_at").alias("n_loaded"),
            F.max(F.struct(
                F.col("loaded_at"),
                (F.col("v").isNotNull() & ~F.isnan(F.col("v"))).alias("ok"),
                F.when(F.isnan(F.col("v")), None).otherwise(F.col("v")).alias("v"),
            )).alias("win"),
        )
        .withColumn("year", utc_year("ts"))
    )
    return (
        per_hour.groupBy(*SERIES, "year")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count_if(F.col("win.v").isNull()).alias("null_values"),
            F.sum(F.col("rows") - F.col("triples")).alias("repeated_rows"),
            F.count_if(F.col("n_loaded") > 1).alias("corrected"),
        )
        .select(*SERIES, "year", hours_in_year().alias("expected"), "present",
                (hours_in_year() - F.col("present")).alias("missing"),
                "null_values", F.col("repeated_rows").cast("long").alias("repeated_rows"), "corrected")
    )


def densify_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of every calendar year in which a series has rows; undelivered hours marked."""
    clean = clean_profile(spark, tables_dir).select(*SERIES, "ts", "year", "value")
    series_years = clean.select(*SERIES, "year").distinct()
    start = F.unix_date(F.make_date(F.col("year"), F.lit(1), F.lit(1))).cast("long") * 86400
    grid = series_years.select(
        *SERIES,
        F.explode(F.sequence(F.lit(0), (hours_in_year() - 1).cast("int"))).alias("i"),
        start.alias("start"),
    ).select(*SERIES, F.timestamp_seconds(F.col("start") + F.col("i").cast("long") * 3600).alias("ts"))
    present = clean.select(*KEY, "value", F.lit(True).alias("delivered"))
    return (grid.join(present, KEY, "left")
            .select(*KEY, "value", F.coalesce("delivered", F.lit(False)).alias("delivered")))


# ---------------------------------------------------------------------------------------------
# representative years


def choose_smallest(df: DataFrame, group: list[str], score: str, order: str, rel_tol: float = 1e-12) -> DataFrame:
    """Flag per group the row with the smallest score; scores within ``rel_tol`` tie and the
    smallest ``order`` wins."""
    w = Window.partitionBy(*group)
    best = F.min(score).over(w)
    near = F.col(score) <= best + F.abs(best) * rel_tol
    first = F.min(F.when(near, F.col(order))).over(w)
    return df.withColumn("chosen", F.col(order) == first)


def representative_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, the year whose hourly values deviate least from the multi-year mean profile.

    The history is shuffled once: all deliveries of an hour, and that hour in all years, have the same
    series and ``cell`` (month, day and hour).
    """
    raw = table(spark, tables_dir, "hourly_series")
    cell = (utc_month("ts") * 100 + utc_day("ts")) * 100 + utc_hour("ts")
    by_cell = spread(raw.select(*KEY, "value", "loaded_at", cell.alias("cell")), raw, [*SERIES, "cell"])
    return choose_smallest(year_deviations(by_cell, SERIES), ["dataset"], "deviation", "year").select(
        "dataset", "year", "deviation", "chosen")


def representative_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, year) of the chosen representative year; one row per dataset."""
    return (representative_year_profile(spark, tables_dir)
            .filter("chosen").select("dataset", F.col("year").alias("repr_year")))


def representative_year_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the year whose yearly total is closest to the median of the yearly totals.

    Totals are rounded to 3 decimals and compared as decimals, so that the two middle years of
    an even count are exactly as far from the median and the earlier one wins.
    """
    clean = clean_profile(spark, tables_dir)
    totals = (clean.groupBy(*SERIES, "year")
              .agg(F.round(F.coalesce(F.sum("value"), F.lit(0.0)), 3).alias("total")))
    w = Window.partitionBy(*SERIES)
    ordered = Window.partitionBy(*SERIES).orderBy("total", "year")
    t = (totals.withColumn("dec", F.col("total").cast("decimal(38,3)"))
         .withColumn("n", F.count(F.lit(1)).over(w))
         .withColumn("rn", F.row_number().over(ordered))
         .withColumn("std", F.stddev_samp("total").over(w)))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    mid = (F.sum(F.when((F.col("rn") == lo) | (F.col("rn") == hi), F.col("dec"))).over(w)
           / F.when(lo == hi, F.lit(1)).otherwise(F.lit(2)))
    t = t.withColumn("median_dec", mid).withColumn("dist", F.abs(F.col("dec") - F.col("median_dec")))
    best = Window.partitionBy(*SERIES).orderBy("dist", "year")
    return (t.withColumn("pick", F.row_number().over(best)).filter("pick = 1")
            .select(*SERIES, F.col("year").alias("year_repr"), "total",
                    F.col("median_dec").cast("double").alias("median"), "std"))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset: span, series, zones, raw and clean rows, nulls, representative year.

    Everything but the representative year comes from one latest-delivery pass: every raw row
    belongs to exactly one clean key, so raw rows are the sum of deliveries per key, and the span
    and series are those of the clean keys.
    """
    raw = table(spark, tables_dir, "hourly_series")
    latest = latest_delivery(spread(raw.select(*KEY, "value", "loaded_at"), raw, KEY), ["dealt", *KEY])
    zoned = lookup_join(latest, zone_lookup(table(spark, tables_dir, "locations")), on=SERIES, how="left")
    per_series = (zoned.groupBy(*SERIES, "zone")
                  .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                       F.sum("n_deliveries").alias("raw_rows"), F.count(F.lit(1)).alias("clean_rows"),
                       F.count_if(F.col("value").isNull()).alias("null_rows")))
    stats = (per_series.groupBy("dataset")
             .agg(utc_year(F.min("first_ts")).alias("first_year"), utc_year(F.max("last_ts")).alias("last_year"),
                  F.count(F.lit(1)).alias("n_series"), F.count_distinct("zone").alias("n_zones"),
                  F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("clean_rows").cast("long").alias("clean_rows"),
                  F.sum("null_rows").cast("long").alias("null_rows")))
    repr_year = representative_years(spark, tables_dir)
    return (stats.join(repr_year, "dataset", "left")
            .select("dataset", "first_year", "last_year", "n_series", "n_zones", "raw_rows", "clean_rows",
                    "null_rows", F.col("repr_year").cast("int").alias("repr_year")))


# ---------------------------------------------------------------------------------------------
# wide and seasonal exports


def multi_year_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series and calendar cell, the values of all years as a year -> value map."""
    clean = clean_profile(spark, tables_dir)
    return (
        clean.groupBy(*SERIES, "season", "day", "hour")
        .agg(F.min("zone").alias("zone"), F.min(time_only("ts")).alias("time_only"),
             F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("years"))
        .select("dataset", "tech", "zone", "latitude", "longitude", "time_only", "season", "day",
                "hour", "years")
    )


def multi_year_wide_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide-by-year profile per series; one CSV file per dataset and tech, one column per year."""
    from tsreduce.sources.writers import write_multi_year_csv

    path = out_dir or new_output_dir(spark, "multi_year_wide")
    long_path = os.path.join(path, "long")
    multi_year_wide(spark, tables_dir).write.mode("errorifexists").parquet(long_path)
    result = spark.read.parquet(long_path)
    write_multi_year_csv(result, os.path.join(path, "csv"))
    return result


def regroup_seasons(spark: SparkSession, tables_dir: str, scheme: str = "quarter",
                    out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Hourly profile in coarser seasons, days renumbered 1..n inside each season."""
    clean = clean_profile(spark, tables_dir).filter(not_feb29())
    seasons = (table(spark, tables_dir, "season_map").filter(F.col("scheme") == scheme)
               .select(F.col("month").alias("season"), F.col("season").alias("new_season")).distinct())
    df = lookup_join(clean, seasons, on="season", how="inner")
    w = Window.partitionBy(*SERIES, "year", "new_season").orderBy("season", "day")
    out = df.select(
        "dataset", "tech", "zone", "latitude", "longitude", "year",
        F.col("new_season").alias("season"),
        F.dense_rank().over(w).cast("int").alias("season_day"),
        "hour", time_only("ts").alias("time_only"), F.round("value", 4).alias("value"))
    if not write:
        return out
    from tsreduce.sources.writers import write_per_dataset_tech

    path = out_dir or new_output_dir(spark, "season_profile")
    out.write.mode("errorifexists").parquet(os.path.join(path, "long"))
    result = spark.read.parquet(os.path.join(path, "long"))
    write_per_dataset_tech(result, os.path.join(path, "csv"))
    return result


# ---------------------------------------------------------------------------------------------
# approximate spreads for very large tables


def approx_quantile_band(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per series and month over all years: min, approximate 10/25/75/90 %, max.

    ``percentile_approx`` keeps a bounded sketch per group, merged after partial aggregation,
    so a very large or hot series never gathers its values in one place. Rank error <= 1/accuracy.
    """
    clean = clean_profile(spark, tables_dir).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.25, 0.75, 0.9], accuracy)
    return (clean.groupBy(*SERIES, "season")
            .agg(F.min("value").alias("q0"), q.alias("q"), F.max("value").alias("q100"))
            .select(*SERIES, "season", "q0", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q25"),
                    F.col("q")[2].alias("q75"), F.col("q")[3].alias("q90"), "q100"))


def approx_boxplot_feed(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per dataset, tech and hour of day over all years: exact count, min and max, approximate
    quartiles from a mergeable sketch."""
    clean = clean_profile(spark, tables_dir).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (clean.groupBy("dataset", "tech", "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("q0"), q.alias("q"),
                 F.max("value").alias("q100"))
            .select("dataset", "tech", "hour", "n", "q0", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "q100"))



# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return, over the landed tables registered as views under
# their own names. They state results only and are used to test the jobs on small tables.



def round_decimal_sql(expr: str, scale: int) -> str:
    """Half-away rounding of a double's shortest decimal form, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {scale}) AS DOUBLE)"


# Clean profile: latest delivery per (series, ts), NaN as null, zone of the point, UTC calendar.
CLEAN_PROFILE_CTE = """
zone_of_point AS (
    SELECT dataset, tech, latitude, longitude, min(zone) AS zone
    FROM locations GROUP BY dataset, tech, latitude, longitude
),
deliveries AS (
    SELECT dataset, tech, latitude, longitude, ts, loaded_at,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM hourly_series
),
latest AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY dataset, tech, latitude, longitude, ts
                               ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
),
clean AS (
    SELECT l.dataset, l.tech, l.latitude, l.longitude, l.ts, z.zone,
           CAST(year(make_timestamp(epoch_us(l.ts))) AS INTEGER) AS year,
           CAST(month(make_timestamp(epoch_us(l.ts))) AS INTEGER) AS season,
           CAST(day(make_timestamp(epoch_us(l.ts))) AS INTEGER) AS day,
           CAST(hour(make_timestamp(epoch_us(l.ts))) AS INTEGER) AS hour,
           l.value, l.loaded_at
    FROM latest l
    LEFT JOIN zone_of_point z
      ON l.dataset = z.dataset AND l.tech = z.tech AND l.latitude = z.latitude AND l.longitude = z.longitude
)"""

CLEAN_PROFILE_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, latitude, longitude, ts, zone, year, season, day, hour, value FROM clean"""

NULL_AUDIT_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, zone, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NULL) > 0 AS has_missing
FROM clean GROUP BY dataset, tech, zone"""

LOCATION_MATCH_SQL = """
WITH series AS (
    SELECT dataset, tech, latitude, longitude, count(*) AS n_rows
    FROM hourly_series GROUP BY dataset, tech, latitude, longitude
)
SELECT 'series_without_point' AS kind, s.dataset, s.tech, s.latitude, s.longitude,
       CAST(NULL AS BIGINT) AS location_id, s.n_rows
FROM series s
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.dataset = s.dataset AND l.tech = s.tech
                  AND l.latitude = s.latitude AND l.longitude = s.longitude)
UNION ALL
SELECT 'point_without_series', l.dataset, l.tech, l.latitude, l.longitude, l.location_id, 0
FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM series s WHERE l.dataset = s.dataset AND l.tech = s.tech
                  AND l.latitude = s.latitude AND l.longitude = s.longitude)"""

HOURLY_COMPLETENESS_SQL = f"""WITH {CLEAN_PROFILE_CTE},
triples AS (
    SELECT dataset, tech, latitude, longitude, ts, loaded_at, value, count(*) AS n
    FROM hourly_series GROUP BY ALL
),
hours AS (
    SELECT dataset, tech, latitude, longitude, ts, sum(n) AS n_rows, count(*) AS n_triples,
           count(DISTINCT loaded_at) AS n_loaded
    FROM triples GROUP BY dataset, tech, latitude, longitude, ts
),
per_hour AS (
    SELECT h.*, c.value, c.year
    FROM hours h JOIN clean c USING (dataset, tech, latitude, longitude, ts)
)
SELECT dataset, tech, latitude, longitude, year,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS BIGINT) AS expected,
       count(*) AS present,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS BIGINT) - count(*) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(sum(n_rows - n_triples) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n_loaded > 1) AS corrected
FROM per_hour GROUP BY dataset, tech, latitude, longitude, year"""

DENSIFY_PROFILE_SQL = f"""WITH {CLEAN_PROFILE_CTE},
series_years AS (
    SELECT DISTINCT dataset, tech, latitude, longitude, year FROM clean
),
grid AS (
    SELECT dataset, tech, latitude, longitude,
           to_timestamp(epoch(make_date(year, 1, 1)) + 3600 * i) AS ts
    FROM series_years,
         LATERAL (SELECT unnest(range(0, CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                                              THEN 8784 ELSE 8760 END)) AS i)
)
SELECT g.dataset, g.tech, g.latitude, g.longitude, g.ts, c.value, c.dataset IS NOT NULL AS delivered
FROM grid g LEFT JOIN clean c
  ON g.dataset = c.dataset AND g.tech = c.tech AND g.latitude = c.latitude
 AND g.longitude = c.longitude AND g.ts = c.ts"""

# Representative year: smallest summed |value - multi-year mean of the cell|, earliest on ties.
REPRESENTATIVE_YEAR_CTE = f"""{CLEAN_PROFILE_CTE},
year_deviation AS (
    SELECT dataset, year, coalesce(sum(abs(d)), 0) AS deviation
    FROM (SELECT dataset, year,
                 value - avg(value) OVER (PARTITION BY dataset, tech, latitude, longitude, season, day, hour) AS d
          FROM clean)
    GROUP BY dataset, year
),
year_choice AS (
    SELECT dataset, year, deviation,
           year = min(CASE WHEN deviation <= best + abs(best) * 1e-12 THEN year END)
                  OVER (PARTITION BY dataset) AS chosen
    FROM (SELECT *, min(deviation) OVER (PARTITION BY dataset) AS best FROM year_deviation)
),
repr_year AS (SELECT dataset, year AS repr_year FROM year_choice WHERE chosen)"""

REPRESENTATIVE_YEAR_PROFILE_SQL = f"""WITH {REPRESENTATIVE_YEAR_CTE}
SELECT dataset, year, deviation, chosen FROM year_choice"""

REPRESENTATIVE_YEAR_CF_SQL = f"""WITH {CLEAN_PROFILE_CTE},
totals AS (
    SELECT dataset, tech, latitude, longitude, year,
           round(coalesce(sum(value), 0), 3) AS total
    FROM clean GROUP BY dataset, tech, latitude, longitude, year
),
stats AS (
    SELECT dataset, tech, latitude, longitude,
           quantile_cont(CAST(total AS DECIMAL(38, 4)), 0.5) AS median,
           stddev_samp(total) AS std
    FROM totals GROUP BY dataset, tech, latitude, longitude
)
SELECT t.dataset, t.tech, t.latitude, t.longitude, t.year AS year_repr, t.total,
       CAST(s.median AS DOUBLE) AS median, s.std
FROM totals t JOIN stats s USING (dataset, tech, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY t.dataset, t.tech, t.latitude, t.longitude
                           ORDER BY abs(CAST(t.total AS DECIMAL(38, 4)) - s.median), t.year) = 1"""

DATASET_OVERVIEW_SQL = f"""WITH {REPRESENTATIVE_YEAR_CTE},
raw_stats AS (
    SELECT dataset,
           CAST(year(make_timestamp(epoch_us(min(ts)))) AS INTEGER) AS first_year,
           CAST(year(make_timestamp(epoch_us(max(ts)))) AS INTEGER) AS last_year,
           count(DISTINCT (tech, latitude, longitude)) AS n_series,
           count(*) AS raw_rows
    FROM hourly_series GROUP BY dataset
),
clean_stats AS (
    SELECT dataset, count(DISTINCT zone) AS n_zones, count(*) AS clean_rows,
           count(*) FILTER (WHERE value IS NULL) AS null_rows
    FROM clean GROUP BY dataset
)
SELECT r.dataset, r.first_year, r.last_year, r.n_series, c.n_zones, r.raw_rows, c.clean_rows,
       c.null_rows, CAST(y.repr_year AS INTEGER) AS repr_year
FROM raw_stats r JOIN clean_stats c USING (dataset) LEFT JOIN repr_year y USING (dataset)"""

MULTI_YEAR_WIDE_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, min(zone) AS zone, latitude, longitude,
       min(strftime(make_timestamp(epoch_us(ts)), '%m-%d %H:%M:%S')) AS time_only,
       season, day, hour, map_from_entries(list({{'k': year, 'v': value}})) AS years
FROM clean GROUP BY dataset, tech, latitude, longitude, season, day, hour"""

REGROUP_SEASONS_SQL = f"""WITH {CLEAN_PROFILE_CTE},
seasons AS (SELECT DISTINCT month, season AS new_season FROM season_map WHERE scheme = 'quarter')
SELECT c.dataset, c.tech, c.zone, c.latitude, c.longitude, c.year, s.new_season AS season,
       CAST(dense_rank() OVER (PARTITION BY c.dataset, c.tech, c.latitude, c.longitude, c.year, s.new_season
                               ORDER BY c.season, c.day) AS INTEGER) AS season_day,
       c.hour, strftime(make_timestamp(epoch_us(c.ts)), '%m-%d %H:%M:%S') AS time_only,
       {round_decimal_sql('c.value', 4)} AS value
FROM clean c JOIN seasons s ON c.season = s.month
WHERE NOT (c.season = 2 AND c.day = 29)"""

REFERENCE_SQL = {
    "ingest_hourly_series": CLEAN_PROFILE_SQL,
    "select_time_period": CLEAN_PROFILE_SQL,
    "null_audit": NULL_AUDIT_SQL,
    "location_match_audit": LOCATION_MATCH_SQL,
    "hourly_completeness_audit": HOURLY_COMPLETENESS_SQL,
    "densify_profile": DENSIFY_PROFILE_SQL,
    "representative_year_profile": REPRESENTATIVE_YEAR_PROFILE_SQL,
    "representative_year_cf": REPRESENTATIVE_YEAR_CF_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "multi_year_wide_export": MULTI_YEAR_WIDE_SQL,
    "regroup_seasons": REGROUP_SEASONS_SQL,
}

__all__ = [
    "approx_boxplot_feed", "approx_quantile_band", "dataset_overview", "densify_profile",
    "hourly_completeness_audit", "ingest_hourly_series", "location_match_audit",
    "multi_year_wide_export", "null_audit", "regroup_seasons", "representative_year_cf",
    "representative_year_profile", "select_time_period", "zone_lookup",
]
