"""Single-year feature table of each dataset and the jobs built on it.

A feature is ``tech_zone``: the hourly mean over all series of that tech in that zone, in the
dataset's representative year, Feb 29 removed. The table is long
``(dataset, year, feature, tech, zone, season, day, hour, value)`` so that new zones are rows,
not columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.operators.joins import lookup_join
from tsreduce.operators.materialize import as_table, materialize
from tsreduce.plans.profile import REPRESENTATIVE_YEAR_CTE, not_feb29, representative_years
from tsreduce.session import new_output_dir
from tsreduce.functions.columns import utc_year
from tsreduce.sources.hourly import KEY, clean_hourly
from tsreduce.sources.tables import read_back, table

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["dataset", "year", "feature", "tech", "zone", "season", "day", "hour", "value"]
DAY = ["dataset", "season", "day"]
HOUR = ["dataset", "season", "day", "hour"]


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the representative year of every dataset (not written).

    All deliveries of one series-hour share its timestamp, hence its year, so the raw rows are
    cut to the representative year before the latest-delivery shuffle: only the chosen year of
    each dataset is reduced a second time, not the whole history.
    """
    chosen = representative_years(spark, tables_dir)
    raw = table(spark, tables_dir, "hourly_series")
    # One row per dataset, so it is always small; without the hint the whole history would be dealt out by dataset.
    in_year = (raw.select(*KEY, "value", "loaded_at").join(F.broadcast(chosen), "dataset")
               .filter(utc_year("ts") == F.col("repr_year")).drop("repr_year"))
    clean = clean_hourly(in_year, table(spark, tables_dir, "locations"), landed=raw)
    rows = clean.filter(not_feb29() & F.col("zone").isNotNull())
    return (rows.groupBy("dataset", "year", "tech", "zone", "season", "day", "hour")
            .agg(F.avg("value").alias("value"))
            .select("dataset", "year", F.concat_ws("_", "tech", "zone").alias("feature"), "tech", "zone",
                    "season", "day", "hour", "value"))


def build_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table written partitioned by dataset; features with missing values are listed in a table beside it."""
    path = out_dir or new_output_dir(spark, "features")
    made = features(spark, tables_dir)
    (made.repartition("dataset", "feature", "season")
     .sortWithinPartitions("dataset", "feature", "season", "day", "hour")
     .write.mode("errorifexists").partitionBy("dataset").parquet(path))
    result = read_back(made, path).select(*FEATURE_COLUMNS)
    missing = result.filter(F.col("value").isNull()).groupBy("dataset", "feature").agg(F.count(F.lit(1)).alias("n"))
    missing.write.mode("errorifexists").parquet(f"{path.rstrip('/')}-missing")
    if n := spark.read.parquet(f"{path.rstrip('/')}-missing").count():
        log.warning("%d features have missing hourly values; see %s-missing", n, path.rstrip("/"))
    return result


def capacity_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per dataset, zone and tech in the representative year."""
    return (features(spark, tables_dir).groupBy("dataset", "zone", "tech")
            .agg(F.avg("value").alias("mean_value")))


def daily_totals_of(feat: DataFrame) -> DataFrame:
    return (feat.groupBy("dataset", "feature", "tech", "zone", "season", "day")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("n_hours")))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, feature and day: sum of non-null hourly values and number of hour rows."""
    return daily_totals_of(features(spark, tables_dir)).select(
        "dataset", "feature", "tech", "season", "day", "total", "n_hours")


def family_totals_of(feat: DataFrame) -> DataFrame:
    return (feat.groupBy("dataset", "tech", "season", "day")
            .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total")))


def family_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of each tech family summed over all zones of a dataset."""
    return family_totals_of(features(spark, tables_dir))


# Special-day rules: the family and whether its lowest (True) or highest (False) day is kept.
SPECIAL_RULES = [("PV", True), ("Wind", True), ("Load", False)]


def special_days_of(feat: DataFrame) -> DataFrame:
    """Per dataset and season: lowest PV day, lowest Wind day, highest Load day (earliest on ties)."""
    fam = family_totals_of(feat.filter(F.col("tech").isin([t for t, _ in SPECIAL_RULES])))
    lowest = F.create_map(*[x for t, low in SPECIAL_RULES for x in (F.lit(t), F.lit(low))])
    score = F.when(lowest[F.col("tech")], F.col("total")).otherwise(-F.col("total"))
    w = Window.partitionBy("dataset", "season", "tech").orderBy(score, F.col("day"))
    picked = fam.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
    return (picked.groupBy(*DAY)
            .agg(F.array_join(F.array_sort(F.collect_set("tech")), ",").alias("reasons"))
            .select(*DAY, F.lit(1).alias("weight"), "reasons"))


def special_days_classic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight-one special days: lowest solar, lowest wind and highest load day per season."""
    return special_days_of(features(spark, tables_dir))


def without_special_days(feat: DataFrame, special: DataFrame) -> DataFrame:
    return lookup_join(feat, special.select(*DAY), on=DAY, how="left_anti")


def feature_means_of(feat_rest: DataFrame) -> DataFrame:
    return (feat_rest.groupBy("dataset", "feature")
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n")))


def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and non-null count of each feature after the special days are removed."""
    feat = as_table(features(spark, tables_dir))
    return feature_means_of(without_special_days(feat, special_days_of(feat)))


def interactions_of(feat_rest: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Centred products of every pair of features a < b at every hour where both have a row.

    An equi-join on (dataset, season, day, hour): each hour joins only its own feature rows. With ``kept``
    (dataset, feature), only the products named there are made.
    """
    means = feature_means_of(feat_rest).select("dataset", "feature", "mean")
    centred = (lookup_join(feat_rest, means, on=["dataset", "feature"], how="inner")
               .select(*HOUR, "feature", (F.col("value") - F.col("mean")).alias("c")))
    a = centred.select(*HOUR, F.col("feature").alias("feature_a"), F.col("c").alias("ca"))
    b = centred.select(*HOUR, F.col("feature").alias("feature_b"), F.col("c").alias("cb"))
    name = F.concat(F.col("feature_a"), F.lit("_"), F.col("feature_b"), F.lit("_corr"))
    if kept is not None:
        one, other = (means.select("dataset", F.col("feature").alias(f"feature_{x}")) for x in "ab")
        pairs = (one.join(other, "dataset").filter(F.col("feature_a") < F.col("feature_b")).withColumn("feature", name)
                 .join(kept, ["dataset", "feature"], "left_semi").drop("feature"))
        a = lookup_join(a, pairs, on=["dataset", "feature_a"], how="inner")
    return (a.join(b, HOUR if kept is None else [*HOUR, "feature_b"]).filter(F.col("feature_a") < F.col("feature_b"))
            .select("dataset", name.alias("feature"), "feature_a", "feature_b", "season", "day", "hour",
                    (F.col("ca") * F.col("cb")).alias("value")))


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise centred products of the features, special days removed."""
    feat = as_table(features(spark, tables_dir))
    return interactions_of(without_special_days(feat, special_days_of(feat)))


def standardise_of(feat: DataFrame, scaling: str = "standard") -> DataFrame:
    """Each hour's values scaled across the features of the dataset.

    'standard' takes the population z-score; 'minmax' runs from 0 for the lowest value to 1 for the highest.
    Where all values are equal, they become 0.
    """
    w = Window.partitionBy(*HOUR)
    if scaling not in ("standard", "minmax"):
        raise ValueError(f"unknown scaling {scaling!r}; use standard or minmax")
    standard = scaling == "standard"
    mu = (F.avg("value") if standard else F.min("value")).over(w)
    sigma = F.stddev_pop("value").over(w) if standard else F.max("value").over(w) - F.min("value").over(w)
    scaled = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
              .when(F.col("sigma") == 0, F.lit(0.0))
              .otherwise((F.col("value") - F.col("mu")) / F.col("sigma")))
    return (feat.select("dataset", "feature", "season", "day", "hour", "value",
                        mu.alias("mu"), sigma.alias("sigma"))
            .select("dataset", "feature", "season", "day", "hour", "value", scaled.alias("scaled")))


def standardise_across_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature values z-scored across the features of the dataset, hour by hour."""
    return standardise_of(features(spark, tables_dir))


def heatmap_of(daily: DataFrame) -> DataFrame:
    """Day positions and season starts come from the distinct days (at most 366 per dataset)."""
    days = daily.select(*DAY).distinct()
    w = Window.partitionBy("dataset").orderBy("season", "day")
    first = Window.partitionBy("dataset", "season")
    marks = days.select(*DAY, F.dense_rank().over(w).cast("int").alias("position"),
                        (F.col("day") == F.min("day").over(first)).alias("season_start"))
    return (daily.join(marks, DAY)
            .select("dataset", "feature", "season", "day",
                    F.concat_ws("-", F.col("season").cast("string"), F.col("day").cast("string")).alias("label"),
                    "position", "total", "season_start"))


def heatmap_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per feature with day positions and season-start marks for a heat map."""
    return heatmap_of(materialize(daily_totals_of(features(spark, tables_dir))))


def boxplot_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary (linear interpolation) of daily totals per dataset, zone, tech, season."""
    daily = daily_totals_of(features(spark, tables_dir))
    q = F.percentile("total", F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)]))
    return (daily.groupBy("dataset", "zone", "tech", "season").agg(q.alias("q"))
            .select("dataset", "zone", "tech", "season",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["q0", "q25", "q50", "q75", "q100"])]))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used to test the jobs on small tables).

# Feature rows of the representative year, Feb 29 and unknown zones left out.
FEATURES_CTE = f"""{REPRESENTATIVE_YEAR_CTE},
feat AS (
    SELECT c.dataset, c.year, c.tech || '_' || c.zone AS feature, c.tech, c.zone,
           c.season, c.day, c.hour, avg(c.value) AS value
    FROM clean c JOIN repr_year r ON c.dataset = r.dataset AND c.year = r.repr_year
    WHERE NOT (c.season = 2 AND c.day = 29) AND c.zone IS NOT NULL
    GROUP BY c.dataset, c.year, c.tech, c.zone, c.season, c.day, c.hour
),
family AS (
    SELECT dataset, tech, season, day, coalesce(sum(value), 0) AS total
    FROM feat GROUP BY dataset, tech, season, day
),
special_pick AS (
    SELECT dataset, season, day, tech FROM family
    WHERE tech IN ('PV', 'Wind', 'Load')
    QUALIFY row_number() OVER (PARTITION BY dataset, season, tech
                               ORDER BY CASE WHEN tech = 'Load' THEN -total ELSE total END, day) = 1
),
special AS (
    SELECT dataset, season, day, 1 AS weight, string_agg(DISTINCT tech, ',' ORDER BY tech) AS reasons
    FROM special_pick GROUP BY dataset, season, day
),
rest AS (
    SELECT f.* FROM feat f
    WHERE NOT EXISTS (SELECT 1 FROM special s
                      WHERE s.dataset = f.dataset AND s.season = f.season AND s.day = f.day)
),
means AS (
    SELECT dataset, feature, avg(value) AS mean, count(value) AS n FROM rest GROUP BY dataset, feature
),
centred AS (
    SELECT r.dataset, r.feature, r.season, r.day, r.hour, r.value - m.mean AS c
    FROM rest r JOIN means m USING (dataset, feature)
),
inter AS (
    SELECT a.dataset, a.feature || '_' || b.feature || '_corr' AS feature, a.feature AS feature_a,
           b.feature AS feature_b, a.season, a.day, a.hour, a.c * b.c AS value
    FROM centred a JOIN centred b
      ON a.dataset = b.dataset AND a.season = b.season AND a.day = b.day AND a.hour = b.hour
     AND a.feature < b.feature
),
daily AS (
    SELECT dataset, feature, tech, zone, season, day, coalesce(sum(value), 0) AS total, count(*) AS n_hours
    FROM feat GROUP BY dataset, feature, tech, zone, season, day
)"""

BUILD_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, year, feature, tech, zone, season, day, hour, value FROM feat"""

CAPACITY_FACTORS_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, zone, tech, avg(value) AS mean_value FROM feat GROUP BY dataset, zone, tech"""

DAILY_TOTALS_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, feature, tech, season, day, total, n_hours FROM daily"""

FAMILY_DAILY_TOTALS_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, tech, season, day, total FROM family"""

SPECIAL_DAYS_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, season, day, weight, reasons FROM special"""

FEATURE_MEANS_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, feature, mean, n FROM means"""

INTERACTION_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, feature, feature_a, feature_b, season, day, hour, value FROM inter"""

STANDARDISE_SQL = f"""WITH {FEATURES_CTE},
scaled AS (
    SELECT *, avg(value) OVER w AS mu, stddev_pop(value) OVER w AS sigma
    FROM feat WINDOW w AS (PARTITION BY dataset, season, day, hour)
)
SELECT dataset, feature, season, day, hour, value,
       CASE WHEN value IS NULL THEN NULL WHEN sigma = 0 THEN 0.0 ELSE (value - mu) / sigma END AS scaled
FROM scaled"""

HEATMAP_SQL = f"""WITH {FEATURES_CTE},
marks AS (
    SELECT dataset, season, day,
           CAST(dense_rank() OVER (PARTITION BY dataset ORDER BY season, day) AS INTEGER) AS position,
           day = min(day) OVER (PARTITION BY dataset, season) AS season_start
    FROM (SELECT DISTINCT dataset, season, day FROM daily)
)
SELECT d.dataset, d.feature, d.season, d.day, CAST(d.season AS VARCHAR) || '-' || CAST(d.day AS VARCHAR) AS label,
       m.position, d.total, m.season_start
FROM daily d JOIN marks m USING (dataset, season, day)"""

BOXPLOT_SQL = f"""WITH {FEATURES_CTE}
SELECT dataset, zone, tech, season,
       quantile_cont(total, 0.0) AS q0, quantile_cont(total, 0.25) AS q25, quantile_cont(total, 0.5) AS q50,
       quantile_cont(total, 0.75) AS q75, quantile_cont(total, 1.0) AS q100
FROM daily GROUP BY dataset, zone, tech, season"""

REFERENCE_SQL = {
    "build_features": BUILD_FEATURES_SQL,
    "capacity_factors": CAPACITY_FACTORS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "family_daily_totals": FAMILY_DAILY_TOTALS_SQL,
    "special_days_classic": SPECIAL_DAYS_SQL,
    "feature_means": FEATURE_MEANS_SQL,
    "interaction_features": INTERACTION_FEATURES_SQL,
    "standardise_across_series": STANDARDISE_SQL,
    "heatmap_feed": HEATMAP_SQL,
    "boxplot_feed": BOXPLOT_SQL,
}
