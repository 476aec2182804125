"""Reservoir inflow jobs: ingest, variability, seasonal totals, flat-release audit and smoothing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.operators.joins import lookup_join
from tsreduce.operators.release import flattest_release
from tsreduce.session import new_output_dir
from tsreduce.sources.inflow import inflow_series
from tsreduce.sources.tables import table

RY = ["reservoir_id", "year"]


def ingest_inflow(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long hourly inflow per reservoir-year, written and read back."""
    path = out_dir or new_output_dir(spark, "inflow")
    (inflow_series(spark, tables_dir).repartition(*RY).sortWithinPartitions(*RY, "t")
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def inflow_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-to-hour changes plus changes between four equal blocks of the reservoir-year."""
    return roughness_of(inflow_series(spark, tables_dir).select(*RY, "t", F.coalesce("inflow", F.lit(0.0)).alias("x")))


def roughness_of(x: DataFrame) -> DataFrame:
    """``hourly_change``, ``block_change`` and their sum ``score`` of each series ``x`` over ``t``."""
    w = Window.partitionBy(*RY).orderBy("t")
    n = F.count(F.lit(1)).over(Window.partitionBy(*RY))
    x = x.select("*", F.abs(F.col("x") - F.lag("x").over(w)).alias("dx"), n.alias("n"))
    x = x.withColumn("block", F.floor(F.col("t") / F.ceil(F.col("n") / 4)))
    hourly = x.groupBy(*RY).agg(F.coalesce(F.sum("dx"), F.lit(0.0)).alias("hourly_change"))
    blocks = x.groupBy(*RY, "block").agg(F.sum("x").alias("d"))
    bw = Window.partitionBy(*RY).orderBy("block")
    block = (blocks.select("*", F.abs(F.col("d") - F.lag("d").over(bw)).alias("dd"))
             .groupBy(*RY).agg(F.coalesce(F.sum("dd"), F.lit(0.0)).alias("block_change")))
    return (hourly.join(block, RY)
            .select(*RY, "hourly_change", "block_change",
                    (F.col("hourly_change") + F.col("block_change")).alias("score")))


def reservoir_season_totals(spark: SparkSession, tables_dir: str, scheme: str = "wet_dry") -> DataFrame:
    """Inflow energy and hours per reservoir, year and season of a month-to-season scheme."""
    x = inflow_series(spark, tables_dir)
    seasons = (table(spark, tables_dir, "season_map").filter(F.col("scheme") == scheme)
               .select("month", "season").distinct())
    return (lookup_join(x, seasons, on="month", how="inner")
            .groupBy(*RY, "season")
            .agg(F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("hours")))


def _limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reservoirs").select(
        "reservoir_id", "capacity_mw", "storage_max_mwh", "storage_min_mwh", "min_release_mw", "peak_hours")


def flat_release_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether releasing the mean inflow every hour keeps storage, capacity and floors in limits."""
    x = inflow_series(spark, tables_dir).select(*RY, "t", F.coalesce("inflow", F.lit(0.0)).alias("x"))
    x = x.withColumn("release", F.avg("x").over(Window.partitionBy(*RY)))
    run = Window.partitionBy(*RY).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select("*", F.sum(F.col("x") - F.col("release")).over(run).alias("cum"),
                 F.first(F.when(F.col("t") == 0, F.col("x") - F.col("release")), ignorenulls=True)
                 .over(Window.partitionBy(*RY)).alias("first"))
    lim = _limits(spark, tables_dir)
    s0 = (F.col("storage_max_mwh") + F.col("storage_min_mwh")) / 2
    x = lookup_join(x, lim, on="reservoir_id", how="inner").withColumn("s0", s0)
    x = x.withColumn("s", F.col("s0") + F.col("cum") - F.col("first"))
    g = (x.groupBy(*RY)
         .agg(F.first("release").alias("release"), F.min("s").alias("min_storage"), F.max("s").alias("max_storage"),
              F.max_by("s", "t").alias("s_last"), F.first("first").alias("first"), F.first("s0").alias("s0"),
              F.first("storage_min_mwh").alias("smin"), F.first("storage_max_mwh").alias("smax"),
              F.first("capacity_mw").alias("cap"), F.first("min_release_mw").alias("floor"),
              F.first("peak_hours").alias("peak")))
    return g.select(
        *RY, "release", "min_storage", "max_storage",
        ((F.col("min_storage") >= F.col("smin")) & (F.col("max_storage") <= F.col("smax"))).alias("storage_ok"),
        (F.col("release") <= F.col("cap")).alias("capacity_ok"),
        ((F.size("peak") == 0) | (F.col("release") >= F.col("floor"))).alias("floor_ok"),
        (F.col("s_last") + F.col("first") - F.col("s0")).alias("end_minus_start"))


def schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ``release`` and ``storage`` of every reservoir-year, and whether limits can be kept
    (``feasible``); both are null where they cannot, or where the reservoir has no limits."""
    x = inflow_series(spark, tables_dir).select(*RY, "month", "day", "hour", "t", F.coalesce("inflow", F.lit(0.0)).alias("inflow"))
    x = lookup_join(x, _limits(spark, tables_dir).withColumn("known", F.lit(True)), on="reservoir_id", how="left")
    peak = F.coalesce(F.array_contains("peak_hours", F.col("hour")), F.lit(False))
    x = x.withColumn("peak", peak).drop("peak_hours")

    def run(rows: pd.DataFrame) -> pd.DataFrame:  # the hours of one reservoir-year
        rows = rows.sort_values("t").reset_index(drop=True)
        first = rows.iloc[0]
        known = bool(pd.notna(first["known"]))
        found = flattest_release(rows["inflow"].to_numpy(), rows["peak"].to_numpy() * first["min_release_mw"], first["capacity_mw"], first["storage_min_mwh"],
                                 first["storage_max_mwh"]) if known else None
        rows["release"], rows["storage"] = found or (None, None)
        rows["feasible"] = found is not None if known else None
        return rows[["reservoir_id", "year", "month", "day", "hour", "t", "inflow", "peak", "release", "storage", "feasible"]]

    return x.groupBy(*RY).applyInPandas(run, "reservoir_id long, year int, month int, day int, hour int, t int, inflow double, "
                                             "peak boolean, release double, storage double, feasible boolean")


def reservoir_smoothing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flattest release per reservoir-year that keeps storage limits, capacity and peak-hour
    floors and ends the year as it began; written and read back."""
    path = out_dir or new_output_dir(spark, "reservoir_schedule")
    schedules(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reservoir_report(spark: SparkSession, tables_dir: str, scheme: str = "quarter", out_dir: str | None = None) -> DataFrame:
    """Inflow, release and storage per season of each smoothed reservoir-year, with its roughness."""
    hours = reservoir_smoothing(spark, tables_dir, out_dir)
    seasons = table(spark, tables_dir, "season_map").filter(F.col("scheme") == scheme).select("month", "season").distinct()
    rough = roughness_of(hours.filter("feasible").select(*RY, "t", F.col("release").alias("x"))).select(*RY, F.col("score").alias("roughness"))
    season = (lookup_join(hours, seasons, on="month", how="inner").groupBy(*RY, "season")
              .agg(F.first("feasible").alias("feasible"), F.sum("inflow").alias("inflow_mwh"), F.sum("release").alias("release_mwh"),
                   F.min("storage").alias("min_storage_mwh"), F.max("storage").alias("max_storage_mwh"), F.max("release").alias("max_release_mw"),
                   F.min(F.when(F.col("peak"), F.col("release"))).alias("min_peak_release_mw")))
    return season.join(rough, RY, "left").select(
        "reservoir_id", "year", "season", "feasible", "inflow_mwh", "release_mwh", "min_storage_mwh", "max_storage_mwh",
        "max_release_mw", "min_peak_release_mw", "roughness")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used to test the jobs on small tables).

INFLOW_CTE = """
inflow_cells AS (
    SELECT reservoir_id, year, month, day, CAST(hour AS INTEGER) AS hour, max(v) AS inflow
    FROM (SELECT reservoir_id, year, month, day, unnest(range(24)) AS hour,
                 unnest([HOURS]) AS v
          FROM inflow_hourly WHERE NOT (month = 2 AND day = 29))
    GROUP BY reservoir_id, year, month, day, hour
),
inflow AS (
    SELECT reservoir_id, year, month, day, hour,
           CAST(row_number() OVER (PARTITION BY reservoir_id, year ORDER BY month, day, hour) - 1 AS INTEGER) AS t,
           inflow
    FROM inflow_cells
)""".replace("HOURS", "h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23")

INGEST_INFLOW_SQL = f"""WITH {INFLOW_CTE}
SELECT reservoir_id, year, month, day, hour, t, inflow FROM inflow"""

INFLOW_VARIABILITY_SQL = f"""WITH {INFLOW_CTE},
x AS (
    SELECT reservoir_id, year, t, coalesce(inflow, 0) AS x,
           count(*) OVER (PARTITION BY reservoir_id, year) AS n
    FROM inflow
),
hourly AS (
    SELECT reservoir_id, year, coalesce(sum(abs(x - prev)), 0) AS hourly_change
    FROM (SELECT *, lag(x) OVER (PARTITION BY reservoir_id, year ORDER BY t) AS prev FROM x)
    GROUP BY reservoir_id, year
),
blocks AS (
    SELECT reservoir_id, year, floor(t / ceil(n / 4.0)) AS block, sum(x) AS d
    FROM x GROUP BY reservoir_id, year, block
),
block AS (
    SELECT reservoir_id, year, coalesce(sum(abs(d - prev)), 0) AS block_change
    FROM (SELECT *, lag(d) OVER (PARTITION BY reservoir_id, year ORDER BY block) AS prev FROM blocks)
    GROUP BY reservoir_id, year
)
SELECT reservoir_id, year, hourly_change, block_change, hourly_change + block_change AS score
FROM hourly JOIN block USING (reservoir_id, year)"""

RESERVOIR_SEASON_TOTALS_SQL = f"""WITH {INFLOW_CTE}
SELECT i.reservoir_id, i.year, s.season, coalesce(sum(i.inflow), 0) AS total, count(*) AS hours
FROM inflow i JOIN (SELECT DISTINCT month, season FROM season_map WHERE scheme = 'wet_dry') s USING (month)
GROUP BY i.reservoir_id, i.year, s.season"""

FLAT_RELEASE_AUDIT_SQL = f"""WITH {INFLOW_CTE},
x AS (
    SELECT reservoir_id, year, t, coalesce(inflow, 0) AS x,
           avg(coalesce(inflow, 0)) OVER (PARTITION BY reservoir_id, year) AS release
    FROM inflow
),
s AS (
    SELECT x.*, (r.storage_max_mwh + r.storage_min_mwh) / 2 AS s0,
           sum(x - release) OVER (PARTITION BY reservoir_id, year ORDER BY t
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           first_value(x - release) OVER (PARTITION BY reservoir_id, year ORDER BY t) AS first_step,
           r.storage_min_mwh, r.storage_max_mwh, r.capacity_mw, r.min_release_mw, r.peak_hours
    FROM x JOIN reservoirs r USING (reservoir_id)
),
g AS (
    SELECT reservoir_id, year, min(release) AS release, min(s0 + cum - first_step) AS min_storage,
           max(s0 + cum - first_step) AS max_storage, arg_max(s0 + cum - first_step, t) AS s_last,
           min(first_step) AS first_step, min(s0) AS s0, min(storage_min_mwh) AS smin,
           min(storage_max_mwh) AS smax, min(capacity_mw) AS cap, min(min_release_mw) AS floor_mw,
           min(len(peak_hours)) AS n_peak
    FROM s GROUP BY reservoir_id, year
)
SELECT reservoir_id, year, release, min_storage, max_storage,
       min_storage >= smin AND max_storage <= smax AS storage_ok,
       release <= cap AS capacity_ok,
       n_peak = 0 OR release >= floor_mw AS floor_ok,
       s_last + first_step - s0 AS end_minus_start
FROM g"""

REFERENCE_SQL = {
    "ingest_inflow": INGEST_INFLOW_SQL,
    "inflow_variability": INFLOW_VARIABILITY_SQL,
    "reservoir_season_totals": RESERVOIR_SEASON_TOTALS_SQL,
    "flat_release_audit": FLAT_RELEASE_AUDIT_SQL,
}
