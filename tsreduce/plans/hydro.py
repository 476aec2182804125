"""Hydro scenarios: monthly plant output reduced to weighted low / medium / high and extreme years."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.operators.joins import lookup_join
from tsreduce.operators.kmeans import kmeans_groups
from tsreduce.operators.materialize import materialize
from tsreduce.plans.profile import round_decimal_sql
from tsreduce.session import new_output_dir
from tsreduce.sources.hydro import hydro_input, plant_monthly_long, unmatched_plant_files
from tsreduce.sources.tables import read_back, table

# Days per month used to turn mean MW into energy (February always 28 days).
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def ingest_plant_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long plant table keyed by plant; unmatched files reported; written and read back."""
    path = out_dir or new_output_dir(spark, "plant_monthly")
    long = plant_monthly_long(table(spark, tables_dir, "plant_monthly"), table(spark, tables_dir, "plants"))
    long = long.select("basin", "plant_key", "plant_id", "plant_name", "year", "month", "value_mw")
    (long.repartition("basin", "plant_key").write.mode("errorifexists").partitionBy("basin")
     .parquet(os.path.join(path, "plants")))
    unmatched_plant_files(spark, tables_dir).write.mode("errorifexists").parquet(os.path.join(path, "unmatched"))
    return read_back(long, os.path.join(path, "plants")).select(long.columns)


def dry_season_average(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Dry months (Nov-Jun) replaced by their mean per plant and seasonal year."""
    df = hydro_input(spark, tables_dir, from_year)
    sy = F.when(F.col("month") >= 11, F.col("year") + 1).otherwise(F.col("year"))
    dry = (F.col("month") >= 11) | (F.col("month") <= 6)
    w = Window.partitionBy("basin", "plant_key", "seasonal_year", "dry")
    return (df.select("basin", "plant_key", "year", "month", "value_mw", sy.alias("seasonal_year"), dry.alias("dry"))
            .select("basin", "plant_key", "year", "month", "seasonal_year",
                    F.when(F.col("dry"), F.avg("value_mw").over(w)).otherwise(F.col("value_mw")).alias("value_mw")))


def basin_totals_of(df: DataFrame) -> DataFrame:
    """Monthly basin totals, null when any plant with rows in the basin lacks the month."""
    plants = df.select("basin", "plant_key", "attribute").distinct()
    counts = (plants.groupBy("basin")
              .agg(F.count(F.lit(1)).alias("n_all"),
                   F.count_if(F.col("attribute") == "Existing").alias("n_existing")))
    ex = F.col("attribute") == "Existing"
    agg = (df.groupBy("basin", "year", "month")
           .agg(F.sum("value_mw").alias("s"), F.count("value_mw").alias("n"),
                F.sum(F.when(ex, F.col("value_mw"))).alias("se"),
                F.count(F.when(ex, F.col("value_mw"))).alias("ne")))
    return (lookup_join(agg, counts, on="basin", how="inner")
            .select("basin", "year", "month",
                    F.when(F.col("n") == F.col("n_all"), F.col("s")).alias("total_mw"),
                    F.when((F.col("n_existing") > 0) & (F.col("ne") == F.col("n_existing")), F.col("se"))
                    .alias("existing_total_mw"),
                    F.col("n").alias("n_plants")))


def basin_totals(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Monthly total output of all plants and of existing plants per basin."""
    return basin_totals_of(hydro_input(spark, tables_dir, from_year))


def month_days():
    return F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), F.col("month"))


def production_indicators(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Mean yearly energy and mean energy per month per basin, in GWh."""
    tot = basin_totals(spark, tables_dir, from_year)
    gwh = tot.select("basin", "year", "month", (F.col("total_mw") * month_days() * 24 / 1000).alias("gwh"))
    monthly = gwh.groupBy("basin", "month").agg(F.avg("gwh").alias("mean_gwh"))
    yearly = (gwh.groupBy("basin", "year").agg(F.sum("gwh").alias("y"))
              .groupBy("basin").agg(F.avg("y").alias("mean_gwh"))
              .select("basin", F.lit(None).cast("int").alias("month"), "mean_gwh"))
    return monthly.unionByName(yearly)


# Levels of the yearly spread band: percentiles 0, 10, 25, 75, 90 and 100 of monthly totals.
BAND_LEVELS = [("q0", 0.0), ("q10", 0.1), ("q25", 0.25), ("q75", 0.75), ("q90", 0.9), ("q100", 1.0)]


def band_of(totals: DataFrame) -> DataFrame:
    """Per (basin, month) the band levels over years with a total (linear interpolation)."""
    tot = totals.filter(F.col("total_mw").isNotNull())
    q = F.percentile("total_mw", F.array(*[F.lit(p) for _, p in BAND_LEVELS]))
    return (tot.groupBy("basin", "month").agg(q.alias("q"))
            .select("basin", "month", *[F.col("q")[i].alias(n) for i, (n, _) in enumerate(BAND_LEVELS)]))


def quantile_band_feed(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Spread of monthly basin totals over years: min, 10, 25, 75, 90 % and max."""
    return band_of(basin_totals(spark, tables_dir, from_year))


def scenario_band_feed(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                       from_year: int = 1980) -> DataFrame:
    """The table behind the hydro band chart, long: per basin and month the band levels of the
    monthly totals over years (kind 'band', name q0 .. q100) and the monthly totals of each
    representative scenario year (kind 'scenario', name low / medium / high, with its year)."""
    totals = materialize(basin_totals(spark, tables_dir, from_year))
    band = band_of(totals)
    levels = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n, _ in BAND_LEVELS])
    band_rows = band.select("basin", "month", F.explode(levels).alias("x")).select(
        "basin", "month", F.lit("band").alias("kind"), F.col("x.name").alias("name"),
        F.lit(None).cast("int").alias("year"), F.col("x.value").alias("value"))
    reps = representatives_of(totals, kmeans_years_of(totals, tails_of(totals, divisor), k))
    scenario_rows = (totals.join(reps.select("basin", "year", "scenario"), ["basin", "year"])
                     .select("basin", "month", F.lit("scenario").alias("kind"), F.col("scenario").alias("name"),
                             "year", F.col("total_mw").alias("value")))
    return band_rows.unionByName(scenario_rows)


def tails_of(totals: DataFrame, divisor: int = 20) -> DataFrame:
    yearly = totals.groupBy("basin", "year").agg(F.sum("total_mw").alias("total_mw"))
    has = F.col("total_mw").isNotNull()
    w_all = Window.partitionBy("basin")
    up = Window.partitionBy("basin").orderBy(F.when(has, 0).otherwise(1), "total_mw", "year")
    dn = Window.partitionBy("basin").orderBy(F.when(has, 0).otherwise(1), F.col("total_mw").desc(), "year")
    t = yearly.select("basin", "year", "total_mw",
                      F.count("total_mw").over(w_all).alias("n"),
                      F.row_number().over(up).alias("up"), F.row_number().over(dn).alias("dn"))
    k = F.floor(F.col("n") / divisor)
    tail = (F.when(has & (F.col("up") <= k), "min").when(has & (F.col("dn") <= k), "max").otherwise("body"))
    return t.select("basin", "year", "total_mw", tail.alias("tail"), k.cast("long").alias("k"), "n")


def tail_years(spark: SparkSession, tables_dir: str, divisor: int = 20, from_year: int = 1980) -> DataFrame:
    """Driest ('min') and wettest ('max') years per basin, a 1/divisor of the years at each end."""
    return tails_of(basin_totals(spark, tables_dir, from_year), divisor).select("basin", "year", "total_mw", "tail")


def extreme_scenarios_of(df: DataFrame, tails: DataFrame) -> DataFrame:
    ext = tails.filter(F.col("tail") != "body").select("basin", "year", F.col("tail").alias("scenario"), "k", "n")
    rows = (df.filter(F.col("plant_id").isNotNull() & F.col("capacity_mw").isNotNull())
            .join(ext, ["basin", "year"]))
    return (rows.groupBy("basin", "scenario", "plant_id", "month")
            .agg(F.avg("value_mw").alias("value"), F.first("capacity_mw").alias("cap"),
                 F.first("k").alias("k"), F.first("n").alias("n"))
            .select("basin", "scenario", "plant_id", "month",
                    F.round(F.try_divide("value", "cap"), 3).alias("availability"),
                    (F.col("k") / F.col("n")).alias("probability")))


def extreme_scenarios(spark: SparkSession, tables_dir: str, divisor: int = 20, from_year: int = 1980) -> DataFrame:
    """'min' and 'max' scenarios: per plant and month the mean over the tail years, as availability."""
    df = materialize(hydro_input(spark, tables_dir, from_year))
    return extreme_scenarios_of(df, tails_of(basin_totals_of(df), divisor))


def climate_case_expansion(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Every plant-month row scaled by every climate case: value x (1 + fraction)."""
    df = hydro_input(spark, tables_dir, from_year).select("basin", "plant_key", "year", "month", "value_mw")
    return (in_all_cases(df, table(spark, tables_dir, "climate_cases"))
            .select("basin", "plant_key", "year", "month", "case_name",
                    F.concat(F.col("year").cast("string"), F.lit("-"), F.col("case_name")).alias("label"), "value_mw"))


def in_all_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Every row once per climate case, with ``value_mw`` scaled; the cases are a fixed small table."""
    every = cases.agg(F.collect_list(F.struct("case_name", "fraction")).alias("cases"))
    return (df.crossJoin(F.broadcast(every)).withColumn("c", F.explode("cases"))
            .select(*[x for x in df.columns if x != "value_mw"], F.col("c.case_name").alias("case_name"),
                    (F.col("value_mw") * (1 + F.col("c.fraction"))).alias("value_mw")))


def availability_factors(spark: SparkSession, tables_dir: str, from_year: int = 1980,
                         out_dir: str | None = None) -> DataFrame:
    """Monthly availability = output / capacity per plant; plants without capacity or register
    match are written to an audit table instead."""
    df = materialize(hydro_input(spark, tables_dir, from_year))
    audit = (df.filter(F.col("plant_id").isNull() | F.col("capacity_mw").isNull())
             .select("basin", "plant_key", "plant_id",
                     F.when(F.col("plant_id").isNull(), "no_register_match").otherwise("no_capacity").alias("reason"))
             .distinct())
    path = out_dir or new_output_dir(spark, "availability_audit")
    audit.write.mode("errorifexists").parquet(path)
    return (df.filter(F.col("plant_id").isNotNull() & F.col("capacity_mw").isNotNull())
            .select("plant_id", "basin", "year", "month",
                    F.try_divide(F.col("value_mw"), F.col("capacity_mw")).alias("availability")))


# ---------------------------------------------------------------------------------------------
# clustering of years


def year_points(totals: DataFrame, tails: DataFrame) -> DataFrame:
    body = tails.filter(F.col("tail") == "body").select("basin", "year")
    pts = (totals.join(body, ["basin", "year"])
           .select("basin", "year", "month", F.coalesce("total_mw", F.lit(0.0)).alias("v")))
    return pts


def kmeans_years_of(totals: DataFrame, tails: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    pts = year_points(totals, tails)
    return kmeans_groups(pts, ["basin"], "year", "month", "v", k, seed)


def kmeans_years(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                 from_year: int = 1980, seed: int = 42) -> DataFrame:
    """k-means of a basin's body years as 12-month vectors of total output."""
    totals = materialize(basin_totals(spark, tables_dir, from_year))
    res = kmeans_years_of(totals, tails_of(totals, divisor), k, seed)
    return res.select("basin", F.col("year").cast("int").alias("year"), "cluster", "probability", "closest")


def representatives_of(totals: DataFrame, clusters: DataFrame) -> DataFrame:
    """Closest real year of each cluster, labelled low / medium / high by its total output."""
    reps = clusters.filter("closest").select("basin", "year", "cluster", "probability")
    yearly = totals.groupBy("basin", "year").agg(F.sum("total_mw").alias("total_mw"))
    r = reps.join(yearly, ["basin", "year"], "left")
    w = Window.partitionBy("basin")
    o = Window.partitionBy("basin").orderBy("total_mw", "year")
    r = r.select("*", F.count(F.lit(1)).over(w).alias("m"), F.row_number().over(o).alias("rank"))
    label = (F.when(F.col("m") == 1, "baseline").when(F.col("rank") == 1, "low")
             .when(F.col("rank") == F.col("m"), "high").otherwise(
                 F.when(F.col("m") == 3, F.lit("medium")).otherwise(F.concat(F.lit("medium_"), F.col("rank").cast("string")))))
    return r.select("basin", label.alias("scenario"), "year", "cluster", "probability", "total_mw")


def representative_years_scenarios(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                                   from_year: int = 1980) -> DataFrame:
    """Per basin the real year closest to each k-means centre, labelled low / medium / high."""
    totals = materialize(basin_totals(spark, tables_dir, from_year))
    clusters = kmeans_years_of(totals, tails_of(totals, divisor), k)
    return representatives_of(totals, clusters)


def scenario_probabilities_of(reps: DataFrame, tails: DataFrame) -> DataFrame:
    ext = (tails.filter(F.col("tail") != "body").groupBy("basin", F.col("tail").alias("scenario"))
           .agg((F.first("k") / F.first("n")).alias("probability"), F.min("year").alias("year")))
    p_ext = ext.groupBy("basin").agg(F.sum("probability").alias("p_ext"))
    scaled = (reps.join(p_ext, "basin", "left")
              .select("basin", "scenario", "year",
                      (F.col("probability") * (1 - F.coalesce("p_ext", F.lit(0.0)))).alias("probability")))
    return scaled.unionByName(ext.select("basin", "scenario", F.lit(None).cast("int").alias("year"), "probability"))


def scenario_probabilities(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                           from_year: int = 1980) -> DataFrame:
    """Probabilities of the cluster scenarios (rescaled) and of the 'min' and 'max' tails."""
    totals = materialize(basin_totals(spark, tables_dir, from_year))
    tails = tails_of(totals, divisor)
    reps = representatives_of(totals, kmeans_years_of(totals, tails, k))
    return scenario_probabilities_of(reps, tails).select("basin", "scenario", "year", "probability")


def scenario_production(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                        from_year: int = 1980) -> DataFrame:
    """Monthly production of every hydro scenario per basin, with its probability.

    Cluster scenarios (low / medium / high) take the basin totals of their representative year;
    the 'min' and 'max' scenarios the mean over their tail years. total_mw and existing_mw are
    mean MW of all plants and of existing plants; gwh is the energy of total_mw in that month
    (February always 28 days).
    """
    totals = materialize(basin_totals(spark, tables_dir, from_year))
    tails = tails_of(totals, divisor)
    reps = representatives_of(totals, kmeans_years_of(totals, tails, k))
    probs = scenario_probabilities_of(reps, tails).select("basin", "scenario", "probability")
    members = reps.select("basin", "scenario", "year").unionByName(
        tails.filter(F.col("tail") != "body").select("basin", F.col("tail").alias("scenario"), "year"))
    monthly = (totals.join(members, ["basin", "year"])
               .groupBy("basin", "scenario", "month")
               .agg(F.avg("total_mw").alias("total_mw"), F.avg("existing_total_mw").alias("existing_mw")))
    return (monthly.join(probs, ["basin", "scenario"], "left")
            .select("basin", "scenario", "month", "total_mw", "existing_mw",
                    (F.col("total_mw") * month_days() * 24 / 1000).alias("gwh"), "probability"))


def full_years_of(df: DataFrame) -> DataFrame:
    """Monthly basin totals of the years for which every plant of the basin has all twelve months.

    Each dry month (November to June) of a plant counts with the mean of its seasonal year, also if it is missing.
    """
    value = df.filter(F.col("value_mw").isNotNull()).select("basin", "plant_key", "year", "month", "value_mw")
    wet = F.col("month").between(7, 10)
    season = F.col("year") + F.when(F.col("month") >= 11, 1).otherwise(0)
    dry = (value.filter(~wet).groupBy("basin", "plant_key", season.alias("season")).agg(F.avg("value_mw").alias("value_mw"))
           .withColumn("month", F.explode(F.array(*[F.lit(m) for m in (11, 12, 1, 2, 3, 4, 5, 6)])))
           .select("basin", "plant_key", (F.col("season") - F.when(F.col("month") >= 11, 1).otherwise(0)).alias("year"),
                   "month", "value_mw"))
    plants = df.groupBy("basin").agg(F.count_distinct("plant_key").alias("plants"))
    monthly = (value.filter(wet).unionByName(dry).groupBy("basin", "year", "month")
               .agg(F.sum("value_mw").alias("value_mw"), F.count(F.lit(1)).alias("n")).join(plants, "basin"))
    year = Window.partitionBy("basin", "year")
    return (monthly.withColumn("full", F.count_if(F.col("n") == F.col("plants")).over(year) == 12)
            .filter("full").select("basin", "year", "month", "value_mw"))


def synthetic_hydro_years(spark: SparkSession, tables_dir: str, k: int = 2, from_year: int = 1980) -> DataFrame:
    """Made-up hydro years per basin: the centres of its clustered years under all climate cases.

    Scenarios are numbered by rising yearly output; ``probability`` is the share of year-case pairs in the cluster.
    """
    years = full_years_of(materialize(hydro_input(spark, tables_dir, from_year)))
    points = materialize(in_all_cases(years, table(spark, tables_dir, "climate_cases"))
                         .withColumn("point", F.to_json(F.struct("year", "case_name"))))
    clusters = kmeans_groups(points, ["basin"], "point", "month", "value_mw", k).select("basin", "point", "cluster", "probability")
    centres = (points.join(clusters, ["basin", "point"]).groupBy("basin", "cluster", "month")
               .agg(F.avg("value_mw").alias("value_mw"), F.first("probability").alias("probability"))
               .withColumn("total", F.sum("value_mw").over(Window.partitionBy("basin", "cluster"))))
    rank = F.dense_rank().over(Window.partitionBy("basin").orderBy("total", "cluster"))
    return centres.select("basin", rank.alias("scenario"), F.col("month").cast("int").alias("month"), "value_mw", "probability")


def hydro_scenarios(spark: SparkSession, tables_dir: str, k: int = 3, divisor: int = 20,
                    from_year: int = 1980, out_dir: str | None = None) -> DataFrame:
    """Whole job: availability per climate case, scenario, plant and month (hydro and other plants),
    with probabilities that sum to one per basin and case; one file per scenario plus the
    probability table. Dry months count with their seasonal mean, as plants store water over them.
    """
    df = hydro_input(spark, tables_dir, from_year)
    dry = dry_season_average(spark, tables_dir, from_year).select("basin", "plant_key", "year", "month", "value_mw").distinct()
    df = df.drop("value_mw").join(dry, ["basin", "plant_key", "year", "month"])
    # A basin under one case is a basin of its own from here on.
    df = in_all_cases(df, table(spark, tables_dir, "climate_cases")).withColumn(
        "basin", F.to_json(F.struct("basin", "case_name"))).drop("case_name")
    df = materialize(df)
    totals = materialize(basin_totals_of(df))
    tails = tails_of(totals, divisor)
    reps = materialize(representatives_of(totals, kmeans_years_of(totals, tails, k)))
    probs = scenario_probabilities_of(reps, tails)
    plants = df.filter(F.col("plant_id").isNotNull() & F.col("capacity_mw").isNotNull())
    cluster_av = (plants.join(reps.select("basin", "year", "scenario"), ["basin", "year"])
                  .select("basin", "scenario", F.col("plant_name").alias("plant"), "month",
                          F.round(F.try_divide("value_mw", "capacity_mw"), 3).alias("availability")))
    ext = (extreme_scenarios_of(df, tails)
           .join(plants.select("plant_id", F.col("plant_name").alias("plant")).distinct(), "plant_id")
           .select("basin", "scenario", "plant", "month", "availability"))
    hydro = cluster_av.unionByName(ext)
    other = table(spark, tables_dir, "other_availability").select(
        F.col("plant_name").alias("plant"), "month", "availability").distinct()
    other_av = repeat_for_scenarios(other, probs.select("basin", "scenario").distinct())
    result = hydro.unionByName(other_av.select("basin", "scenario", "plant", "month", "availability"))
    result = by_case(result.join(probs.select("basin", "scenario", "probability"), ["basin", "scenario"], "left"))
    path = out_dir or new_output_dir(spark, "hydro_scenarios")
    result.write.mode("errorifexists").parquet(os.path.join(path, "long"))
    stored = spark.read.parquet(os.path.join(path, "long"))
    (stored.groupBy("basin", "case_name", "scenario", "plant").pivot("month", list(range(1, 13))).agg(F.first("availability"))
     .repartition("basin", "case_name", "scenario").write.mode("errorifexists").option("header", True)
     .partitionBy("basin", "case_name", "scenario").csv(os.path.join(path, "availability")))
    by_case(probs).write.mode("errorifexists").option("header", True).csv(os.path.join(path, "probabilities"))
    return stored


def by_case(df: DataFrame) -> DataFrame:
    """``basin`` and ``case_name`` from the joint key of a basin under a climate case."""
    key = F.from_json("basin", "basin string, case_name string")
    return df.select(key["basin"].alias("basin"), key["case_name"].alias("case_name"), *[c for c in df.columns if c != "basin"])


def repeat_for_scenarios(other: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Other plants' monthly availability repeated for every (basin, scenario).

    The availability table is a fixed small one: it travels as one row, and the scenarios, of which
    there are a few per basin, stay where they are.
    """
    every = other.agg(F.collect_list(F.struct("plant", "month", "availability")).alias("plants"))
    return (scenarios.crossJoin(F.broadcast(every)).withColumn("x", F.explode("plants"))
            .select("basin", "scenario", "x.plant", "x.month", "x.availability"))



# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used to test the jobs on small tables).


def hydro_input_cte(from_year: int | None = 1980) -> str:
    """Plant-month cells keyed by the trimmed file stem, matched to the register; basin totals
    (null when a plant of the basin lacks the month) and tail years."""
    since = "" if from_year is None else f"WHERE year >= {int(from_year)}"
    return rf"""
cells AS (
    SELECT basin, trim(regexp_extract(file_name, '([^/]*)\.csv$', 1)) AS plant_key, year, month,
           avg(value_mw) AS value_mw
    FROM (SELECT DISTINCT basin, file_name, year, month, value_mw FROM plant_monthly {since})
    GROUP BY ALL
),
register AS (
    SELECT basin, lower(trim(plant_name)) AS match_name, plant_id, plant_name, capacity_mw, attribute FROM plants
),
hydro AS (
    SELECT c.basin, c.plant_key, r.plant_id, coalesce(r.plant_name, c.plant_key) AS plant_name,
           c.year, c.month, c.value_mw, r.capacity_mw, r.attribute
    FROM cells c LEFT JOIN register r ON r.basin = c.basin AND r.match_name = lower(c.plant_key)
),
plant_counts AS (
    SELECT basin, count(*) AS n_all, count(*) FILTER (WHERE attribute = 'Existing') AS n_existing
    FROM (SELECT DISTINCT basin, plant_key, attribute FROM hydro) GROUP BY basin
),
totals AS (
    SELECT a.basin, a.year, a.month,
           CASE WHEN a.n = c.n_all THEN a.s END AS total_mw,
           CASE WHEN c.n_existing > 0 AND a.ne = c.n_existing THEN a.se END AS existing_total_mw,
           a.n AS n_plants
    FROM (SELECT basin, year, month, sum(value_mw) AS s, count(value_mw) AS n,
                 sum(value_mw) FILTER (WHERE attribute = 'Existing') AS se,
                 count(value_mw) FILTER (WHERE attribute = 'Existing') AS ne
          FROM hydro GROUP BY basin, year, month) a
    JOIN plant_counts c USING (basin)
),
yearly AS (
    SELECT basin, year, sum(total_mw) AS total_mw FROM totals GROUP BY basin, year
),
tails AS (
    SELECT basin, year, total_mw, n // 20 AS k, n,
           CASE WHEN total_mw IS NOT NULL AND up <= n // 20 THEN 'min'
                WHEN total_mw IS NOT NULL AND dn <= n // 20 THEN 'max'
                ELSE 'body' END AS tail
    FROM (SELECT *, count(total_mw) OVER (PARTITION BY basin) AS n,
                 row_number() OVER (PARTITION BY basin ORDER BY total_mw IS NULL, total_mw, year) AS up,
                 row_number() OVER (PARTITION BY basin ORDER BY total_mw IS NULL, total_mw DESC, year) AS dn
          FROM yearly)
)"""


INGEST_PLANT_MONTHLY_SQL = f"""WITH {hydro_input_cte(None)}
SELECT basin, plant_key, plant_id, plant_name, year, month, value_mw FROM hydro"""

DRY_SEASON_AVERAGE_SQL = f"""WITH {hydro_input_cte()}
SELECT basin, plant_key, year, month, seasonal_year,
       CASE WHEN dry THEN avg(value_mw) OVER (PARTITION BY basin, plant_key, seasonal_year, dry)
            ELSE value_mw END AS value_mw
FROM (SELECT *, CASE WHEN month >= 11 THEN year + 1 ELSE year END AS seasonal_year,
             month >= 11 OR month <= 6 AS dry
      FROM hydro)"""

BASIN_TOTALS_SQL = f"""WITH {hydro_input_cte()}
SELECT basin, year, month, total_mw, existing_total_mw, n_plants FROM totals"""

PRODUCTION_INDICATORS_SQL = f"""WITH {hydro_input_cte()},
gwh AS (
    SELECT basin, year, month, total_mw * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month] * 24 / 1000 AS gwh
    FROM totals
)
SELECT basin, month, avg(gwh) AS mean_gwh FROM gwh GROUP BY basin, month
UNION ALL
SELECT basin, CAST(NULL AS INTEGER), avg(y) FROM (SELECT basin, year, sum(gwh) AS y FROM gwh GROUP BY basin, year)
GROUP BY basin"""

QUANTILE_BAND_SQL = f"""WITH {hydro_input_cte()}
SELECT basin, month, quantile_cont(total_mw, 0.0) AS q0, quantile_cont(total_mw, 0.1) AS q10,
       quantile_cont(total_mw, 0.25) AS q25, quantile_cont(total_mw, 0.75) AS q75,
       quantile_cont(total_mw, 0.9) AS q90, quantile_cont(total_mw, 1.0) AS q100
FROM totals WHERE total_mw IS NOT NULL GROUP BY basin, month"""

TAIL_YEARS_SQL = f"""WITH {hydro_input_cte()}
SELECT basin, year, total_mw, tail FROM tails"""

EXTREME_SCENARIOS_SQL = f"""WITH {hydro_input_cte()}
SELECT h.basin, t.tail AS scenario, h.plant_id, h.month,
       {round_decimal_sql('avg(h.value_mw) / min(h.capacity_mw)', 3)} AS availability,
       min(t.k) / min(t.n) AS probability
FROM hydro h JOIN tails t USING (basin, year)
WHERE t.tail <> 'body' AND h.plant_id IS NOT NULL AND h.capacity_mw IS NOT NULL
GROUP BY h.basin, t.tail, h.plant_id, h.month"""

CLIMATE_CASE_EXPANSION_SQL = f"""WITH {hydro_input_cte()}
SELECT h.basin, h.plant_key, h.year, h.month, c.case_name,
       CAST(h.year AS VARCHAR) || '-' || c.case_name AS label, h.value_mw * (1 + c.fraction) AS value_mw
FROM hydro h CROSS JOIN climate_cases c"""

AVAILABILITY_FACTORS_SQL = f"""WITH {hydro_input_cte()}
SELECT plant_id, basin, year, month, CASE WHEN capacity_mw <> 0 THEN value_mw / capacity_mw END AS availability
FROM hydro WHERE plant_id IS NOT NULL AND capacity_mw IS NOT NULL"""

REFERENCE_SQL = {
    "ingest_plant_monthly": INGEST_PLANT_MONTHLY_SQL,
    "dry_season_average": DRY_SEASON_AVERAGE_SQL,
    "basin_totals": BASIN_TOTALS_SQL,
    "production_indicators": PRODUCTION_INDICATORS_SQL,
    "quantile_band_feed": QUANTILE_BAND_SQL,
    "tail_years": TAIL_YEARS_SQL,
    "extreme_scenarios": EXTREME_SCENARIOS_SQL,
    "climate_case_expansion": CLIMATE_CASE_EXPANSION_SQL,
    "availability_factors": AVAILABILITY_FACTORS_SQL,
}
