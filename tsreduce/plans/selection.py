"""Duration curves and representative-day selection (classic special days + optimal days).

Inputs per dataset: the base features and their pairwise centred products, on the days left
after removing the special days; null values are left out.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.operators.day_sets import best_days, by_season, choose_days
from tsreduce.operators.duration import GROUP, day_share_of, threshold
from tsreduce.operators.joins import lookup_join
from tsreduce.operators.materialize import as_table, materialize
from tsreduce.operators.product_clusters import cluster_products, distances_of_products, packed_seasons
from tsreduce.operators.season_series import curves_of, hours_of, season_arrays
from tsreduce.plans.features import (
    DAY,
    FEATURES_CTE,
    feature_means_of,
    features,
    interactions_of,
    special_days_of,
    standardise_of,
    without_special_days,
)
from tsreduce.plans.profile import round_decimal_sql
from tsreduce.session import new_output_dir

SEASON = ["dataset", "season"]


class SelectionInputs:
    """The tables every selection job shares, each computed once and checkpointed.

    ``rest`` are the base feature rows left after removing the special days, ``reduced`` the
    rows whose series enter the duration curves (all of ``rest`` unless series were reduced).
    """

    def __init__(self, feat: DataFrame, special: DataFrame, rest: DataFrame, reduced: DataFrame | None = None,
                 n_bins: int = 30):
        self.n_bins = n_bins
        self.features = feat
        self.rest = rest
        self.special = special
        self.reduced = rest if reduced is None else reduced
        means = feature_means_of(self.reduced).select("dataset", "feature", "mean")
        self.arrays = materialize(lookup_join(season_arrays(self.reduced), means, on=["dataset", "feature"], how="inner"))
        self.d_s = materialize(days_in_season_of(rest))
        self.curves = as_table(curves_of(self.arrays, n_bins))

    @classmethod
    def classic(cls, spark: SparkSession, tables_dir: str, n_bins: int = 30) -> "SelectionInputs":
        feat = as_table(features(spark, tables_dir))
        special = materialize(special_days_of(feat))
        return cls(feat, special, without_special_days(feat, special), n_bins=n_bins)

    def keep_series(self, kept: DataFrame) -> None:
        """Go on with the curves of the ``kept`` (dataset, feature) only."""
        self.curves = self.curves.join(kept, ["dataset", "feature"], "left_semi")

    def series(self) -> DataFrame:
        """Hourly values of the base features and their products."""
        base, inter = (x.select("dataset", "feature", *DAY[1:], "hour", "value") for x in (self.reduced, interactions_of(self.reduced)))
        return base.unionByName(inter).filter(F.col("value").isNotNull())

    def bins(self) -> DataFrame:
        b = F.explode(F.sequence(F.lit(1), F.lit(self.n_bins)))
        return (self.curves.select(*GROUP, "lo", "hi", b.alias("b"))
                .select(*GROUP, "b", threshold(F.col("lo"), F.col("hi"), F.col("b"), self.n_bins).alias("threshold")))

    def shares(self) -> DataFrame:
        """The curves with ``l``, the shares of the season's hours above each threshold; null in a season without days."""
        hours = (F.col("d_s") * 24).cast("double")
        return lookup_join(self.curves, self.d_s, on=SEASON, how="left").withColumn(
            "l", F.when(F.col("d_s") > 0, F.transform("above", lambda k: k / hours)))

    def l(self) -> DataFrame:
        share = F.posexplode(F.coalesce("l", F.transform("above", lambda k: F.lit(None).cast("double"))))
        return self.shares().select(*GROUP, share.alias("i", "l")).select(*GROUP, (F.col("i") + 1).alias("b"), "l")

    def a(self) -> DataFrame:
        return day_share_of(self.curves.select(*GROUP, F.inline("days")))


def duration_bins(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Thresholds of the duration curves per dataset, feature, season and bin."""
    return SelectionInputs.classic(spark, tables_dir, n_bins).bins()


def days_in_season_of(rest: DataFrame) -> DataFrame:
    return rest.groupBy(*SEASON).agg(F.count_distinct(
        F.when(F.col("value").isNotNull() & (F.col("value") != 0), F.col("day"))).alias("d_s"))


def days_in_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real days per dataset and season carrying a non-zero base feature value (specials removed)."""
    feat = as_table(features(spark, tables_dir))
    return days_in_season_of(without_special_days(feat, special_days_of(feat)))


def duration_share(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Share l of the season's hours above each threshold."""
    return SelectionInputs.classic(spark, tables_dir, n_bins).l()


def day_share(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Share a of each day's hours above each threshold."""
    return SelectionInputs.classic(spark, tables_dir, n_bins).a()


# ---------------------------------------------------------------------------------------------
# one day


def apart(l: Column | str, n: Column | str) -> Column:
    """Sum over all thresholds of |l - a|, with a = n / 24."""
    return F.aggregate(F.zip_with(l, n, lambda l, k: F.abs(l - k / F.lit(24.0))), F.lit(0.0), lambda total, x: total + x)


def total_of(l: Column | str) -> Column:
    return F.aggregate(l, F.lit(0.0), lambda total, x: total + x)


def single_day_errors(inp: SelectionInputs) -> DataFrame:
    """Error of every candidate day standing alone for its season.

    sum over (feature, b) of |l - a(d)| with a missing share counted as 0, written as
    sum(l) + sum over the day's own rows of (|l - a| - l): no day x grid expansion.
    """
    shares = inp.shares().filter(F.col("l").isNotNull()).select(*SEASON, "l", total_of("l").alias("all"), "days")
    total = shares.groupBy(*SEASON).agg(F.sum("all").alias("l_total"))
    own = (shares.select(*SEASON, "l", "all", F.inline("days")).groupBy(*SEASON, "day")
           .agg(F.sum(apart("l", "n") - F.col("all")).alias("own")))
    return (own.join(total, SEASON, "inner")
            .select("dataset", "season", "day", (F.col("l_total") + F.col("own")).alias("error")))


def best_single_day_of(inp: SelectionInputs) -> DataFrame:
    err = single_day_errors(inp)
    w = Window.partitionBy(*SEASON)
    best = F.min("error").over(w)
    near = err.withColumn("near", F.col("error") <= best + F.lit(1e-12))
    first = F.min(F.when(F.col("near"), F.col("day"))).over(w)
    picked = near.withColumn("first", first).filter(F.col("day") == F.col("first"))
    return (picked.join(inp.d_s, SEASON, "inner")
            .select("dataset", "season", "day", F.col("d_s").cast("long").alias("weight"), "error"))


def best_single_day(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Per dataset and season, the day whose duration curves best match the season's."""
    return best_single_day_of(SelectionInputs.classic(spark, tables_dir, n_bins))


def selection_error(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Duration-curve error per feature of the best single day weighted d_s, and the season total."""
    inp = SelectionInputs.classic(spark, tables_dir, n_bins)
    chosen = best_single_day_of(inp).select("dataset", "season", F.col("day").alias("sel_day"))
    n = F.get(F.filter("days", lambda d: d["day"] == F.col("sel_day")), F.lit(0))["n"]
    per = (lookup_join(inp.shares().filter(F.col("l").isNotNull()), chosen, on=SEASON, how="left")
           .select(*SEASON, "feature", F.coalesce(apart("l", n), total_of("l")).alias("error")))
    return per.withColumn("total_error", F.sum("error").over(Window.partitionBy(*SEASON)))


# ---------------------------------------------------------------------------------------------
# two and more days


def _as_one_row(n_days: int):
    """Solver of a season that gives one row: ``day_i`` and ``weight_i`` in the order of days, and ``error``."""
    names = [f"{name}_{i + 1}" for name in ("day", "weight") for i in range(n_days)] + ["error"]

    def solve(numbers: np.ndarray, target: np.ndarray, days: np.ndarray, total: float) -> pd.DataFrame:
        if len(days) < n_days:
            return pd.DataFrame()
        chosen, weights, error = best_days(target, days, total, n_days)
        return pd.DataFrame([[*numbers[chosen], *weights, error / total]], columns=names)

    return solve, ", ".join(f"{name} {'int' if name.startswith('day') else 'double'}" for name in names)


def two_day_choice(inp: SelectionInputs) -> DataFrame:
    return by_season(inp.curves, inp.d_s, *_as_one_row(2))


def select_two_days(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Per dataset and season, the pair of days and weights that best reproduce the curves."""
    return two_day_choice(SelectionInputs.classic(spark, tables_dir, n_bins)).select(
        "dataset", "season", "day_1", "day_2", *(F.bround(f"weight_{i}", 0).cast("int").alias(f"weight_{i}") for i in (1, 2)), "error")


def three_day_choice(inp: SelectionInputs) -> DataFrame:
    real = inp.rest.filter("value IS NOT NULL AND value <> 0").groupBy(*SEASON).agg(F.collect_set("day").alias("free"))
    return by_season(inp.curves, inp.d_s, *_as_one_row(3), real)


def select_three_days(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Per dataset and season, the three days and unrounded weights with the least error of all sets of three.

    Days without any base value other than 0 can't be chosen. Seasons with fewer than three other days are left out.
    """
    return three_day_choice(SelectionInputs.classic(spark, tables_dir, n_bins))


def optimal_days_of(inp: SelectionInputs, n_days: int = 3) -> DataFrame:
    """Up to N days per season with real weights summing to d_s, and the best whole ones with the same sum.

    No other set of up to four days has a smaller error. Beyond that no exchange of a single day and no other
    split of the weights does.
    """
    return choose_days(inp.curves, inp.d_s, n_days).withColumn("n_days", F.count(F.lit(1)).over(Window.partitionBy(*SEASON)))


def select_days_optimal(spark: SparkSession, tables_dir: str, n_days: int = 3, n_bins: int = 30) -> DataFrame:
    """Per dataset and season: N days and weights (sum d_s) minimising the duration-curve error."""
    return optimal_days_of(SelectionInputs.classic(spark, tables_dir, n_bins), n_days).select(
        "dataset", "season", "day", "weight", "weight_int", "error", "n_days")


def whole_days_of(inp: SelectionInputs, n_days: int) -> DataFrame:
    """Up to N days per season with the set and the whole weights that are best together, as a planning model needs them."""

    def solve(numbers: np.ndarray, target: np.ndarray, days: np.ndarray, total: float) -> pd.DataFrame:
        chosen, weights, error = best_days(target, days, total, n_days, whole=True)
        found = pd.DataFrame({"day": numbers[chosen], "weight": np.rint(weights).astype(int), "error": error / total})
        return found[found["weight"] > 0]

    return by_season(inp.curves, inp.d_s, solve, "day int, weight int, error double")


# ---------------------------------------------------------------------------------------------
# final day types and planning-model files


def finalise_of(special: DataFrame, selected: DataFrame) -> DataFrame:
    """Special days first, then selected days not already special; numbered day types."""
    sp = special.select("dataset", "season", "day", F.lit("special").alias("source"),
                        F.col("weight").cast("double").alias("weight"))
    sel = (selected.join(special.select(*DAY), DAY, "left_anti")
           .select("dataset", "season", "day", F.lit("selected").alias("source"),
                   F.col("weight").cast("double").alias("weight")))
    days = sp.unionByName(sel).filter(F.abs(F.col("weight")) > 1e-6)
    w = Window.partitionBy(*SEASON).orderBy(F.when(F.col("source") == "special", 0).otherwise(1), "day")
    return days.select(
        "dataset", "season", "day", "source", F.bround("weight", 0).cast("int").alias("weight"),
        F.row_number().over(w).cast("int").alias("daytype")
    ).select("*", F.concat(F.lit("Q"), F.col("season").cast("string")).alias("season_label"),
             F.concat(F.lit("d"), F.col("daytype").cast("string")).alias("daytype_label"))


def classic_days(inp: SelectionInputs) -> DataFrame:
    best = best_single_day_of(inp).select("dataset", "season", "day", "weight")
    return finalise_of(inp.special, best)


def finalise_days(spark: SparkSession, tables_dir: str, n_bins: int = 30) -> DataFrame:
    """Special days plus the best single day as numbered, weighted day types."""
    return classic_days(SelectionInputs.classic(spark, tables_dir, n_bins))


def phours_of(days: DataFrame) -> DataFrame:
    return days.select("dataset", "season_label", "daytype_label",
                       F.array_repeat(F.col("weight"), 24).alias("hours"))


def _profiles(feat: DataFrame, days: DataFrame, techs: list[str], extra: list[str]) -> DataFrame:
    picked = lookup_join(feat.filter(F.col("tech").isin(techs)),
                         days.select(*DAY, "season_label", "daytype_label"), on=DAY, how="inner")
    hours = F.map_from_entries(F.collect_list(F.struct("hour", "value")))
    return (picked.groupBy("dataset", "zone", *extra, "season_label", "daytype_label")
            .agg(hours.alias("h"))
            .select("dataset", "zone", *extra, "season_label", "daytype_label",
                    F.transform(F.sequence(F.lit(0), F.lit(23)),
                                lambda i: F.round(F.try_element_at(F.col("h"), i), 5)).alias("profile")))


def vre_profiles_of(feat: DataFrame, days: DataFrame) -> DataFrame:
    return _profiles(feat.withColumn("fuel", F.col("tech")), days, ["PV", "Wind"], ["fuel"])


def demand_profiles_of(feat: DataFrame, days: DataFrame) -> DataFrame:
    return _profiles(feat, days, ["Load"], [])


def _export(spark, result: DataFrame, name: str, keys: list[str], array_col: str, out_dir: str | None) -> DataFrame:
    from tsreduce.sources.writers import write_hour_columns

    path = out_dir or new_output_dir(spark, name)
    result.write.mode("errorifexists").parquet(os.path.join(path, "long"))
    stored = spark.read.parquet(os.path.join(path, "long"))
    write_hour_columns(stored, os.path.join(path, "csv"), keys, array_col)
    return stored


def phours_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hours-weight table: the day-type weight repeated for each hour; one file per dataset."""
    days = classic_days(SelectionInputs.classic(spark, tables_dir))
    return _export(spark, phours_of(days), "phours", ["dataset", "season_label", "daytype_label"],
                   "hours", out_dir)


def vre_profile_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Solar and wind hourly profiles of the chosen day types per zone; one file per dataset."""
    inp = SelectionInputs.classic(spark, tables_dir)
    return _export(spark, vre_profiles_of(inp.features, classic_days(inp)), "vre_profile",
                   ["dataset", "zone", "fuel", "season_label", "daytype_label"], "profile", out_dir)


def demand_profile_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load hourly profile of the chosen day types per zone; one file per dataset."""
    inp = SelectionInputs.classic(spark, tables_dir)
    return _export(spark, demand_profiles_of(inp.features, classic_days(inp)), "demand_profile",
                   ["dataset", "zone", "season_label", "daytype_label"], "profile", out_dir)


def selection_report_of(feat: DataFrame, days: DataFrame) -> DataFrame:
    season_days = feat.select(*DAY).distinct().groupBy(*SEASON).agg(F.count(F.lit(1)).alias("season_days"))
    rep = (days.groupBy(*SEASON)
           .agg(F.count(F.lit(1)).alias("n_days"), F.sum("weight").cast("long").alias("total_weight"),
                F.count_if(F.col("source") == "special").alias("n_special")))
    return (rep.join(season_days, SEASON, "left")
            .select("dataset", "season", "n_days", "total_weight",
                    (F.col("total_weight") * 24).alias("hours"), "n_special",
                    F.coalesce("season_days", F.lit(0)).cast("long").alias("season_days")))


def selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and season: day types kept, total weight, hours, specials and season days."""
    inp = SelectionInputs.classic(spark, tables_dir)
    return selection_report_of(inp.features, classic_days(inp))


def repday_overlay_of(feat: DataFrame, days: DataFrame) -> DataFrame:
    hourly = (feat.groupBy("dataset", F.col("tech").alias("fuel"), "season", "day", "hour")
              .agg(F.sum("value").alias("value")))
    chosen = days.select(*DAY, "weight")
    w = Window.partitionBy(*SEASON)
    chosen = chosen.select(*DAY, "weight", F.min("weight").over(w).alias("wmin"), F.max("weight").over(w).alias("wmax"))
    opacity = (F.when(F.col("weight").isNull(), F.lit(None).cast("double"))
               .when(F.col("wmax") == F.col("wmin"), F.lit(0.6))
               .otherwise(0.2 + 0.8 * (F.col("weight") - F.col("wmin")) / (F.col("wmax") - F.col("wmin"))))
    return (lookup_join(hourly, chosen, on=DAY, how="left")
            .select("dataset", "fuel", "season", "day", "hour", "value",
                    F.col("weight").isNotNull().alias("chosen"), "weight", opacity.alias("opacity")))


def repday_overlay_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fuel totals of all days and chosen day types, with opacity by weight."""
    inp = SelectionInputs.classic(spark, tables_dir)
    return repday_overlay_of(inp.features, classic_days(inp))


def reduced_series_of(inp: SelectionInputs, n_series: int, scaling: str = "standard", metric: str = "euclidean", linkage: str = "ward") -> DataFrame:
    """Clusters of the base and interaction series, and the one that is ``kept`` of each."""
    from tsreduce.plans.clustering import nearest_to_mean, series_clusters_of

    if (scaling, metric, linkage) == ("standard", "euclidean", "ward"):  # needs no row for each hour of a product
        seasons = materialize(packed_seasons(inp.arrays))
        labels = materialize(cluster_products(seasons, inp.curves.select("dataset", "feature").distinct(), n_series))
        found = nearest_to_mean(distances_of_products(seasons, labels))
    else:
        found = series_clusters_of(standardise_of(inp.series(), scaling), n_series, linkage, metric)
    return found.withColumnRenamed("representative", "kept")


def reduce_selection_series(spark: SparkSession, tables_dir: str, n_series: int = 30, n_bins: int = 30,
                            out_dir: str | None = None, scaling: str = "standard", metric: str = "euclidean",
                            linkage: str = "ward") -> DataFrame:
    """Cut each dataset's base and interaction series to ``n_series`` real ones; their hourly values
    are written as a table.

    ``scaling`` is standard or minmax, ``metric`` euclidean, cosine or correlation, ``linkage`` ward (euclidean
    only), average or complete.
    """
    inp = SelectionInputs.classic(spark, tables_dir, n_bins)
    result = materialize(reduced_series_of(inp, n_series, scaling, metric, linkage))
    hours_of(inp.arrays, result.filter("kept").select("dataset", "feature")).write.mode("errorifexists").parquet(out_dir or new_output_dir(spark, "selection_series"))
    return result


def classic_selection_of(inp: SelectionInputs, n_days: int = 2, n_series: int = 30) -> tuple[DataFrame, DataFrame]:
    """Final day types of special and optimal days, and the ``selection_error`` of each season.

    Days are chosen on at most ``n_series`` series of each dataset, each standing for similar ones.
    """
    inp.keep_series(materialize(reduced_series_of(inp, n_series).filter("kept").select("dataset", "feature")))
    return day_types_of(inp, n_days)


def day_types_of(inp: SelectionInputs, n_days: int) -> tuple[DataFrame, DataFrame]:
    chosen = materialize(whole_days_of(inp, n_days))
    days = materialize(finalise_of(inp.special, chosen.select("dataset", "season", "day", "weight")))
    return days, chosen.groupBy(*SEASON).agg(F.first("error").alias("selection_error"))


def write_model_files(spark: SparkSession, feat: DataFrame, days: DataFrame, path: str) -> None:
    """Hour weights, solar and wind profiles and demand profiles of the final day types."""
    _export(spark, phours_of(days), "phours", ["dataset", "season_label", "daytype_label"], "hours",
            os.path.join(path, "phours"))
    _export(spark, vre_profiles_of(feat, days), "vre", ["dataset", "zone", "fuel", "season_label",
            "daytype_label"], "profile", os.path.join(path, "vre_profile"))
    _export(spark, demand_profiles_of(feat, days), "demand", ["dataset", "zone", "season_label",
            "daytype_label"], "profile", os.path.join(path, "demand_profile"))


def day_selection_classic(spark: SparkSession, tables_dir: str, n_days: int = 2, n_bins: int = 30,
                          n_series: int = 30, out_dir: str | None = None) -> DataFrame:
    """Whole job: features, special days, interactions, series reduction, optimal days, day types and files.

    Returns the final day types with the duration-curve error of the selection.
    """
    inp = SelectionInputs.classic(spark, tables_dir, n_bins)
    days, error = classic_selection_of(inp, n_days, n_series)
    write_model_files(spark, inp.features, days, out_dir or new_output_dir(spark, "day_selection_classic"))
    return days.join(error, SEASON, "left")


# ---------------------------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used to test the jobs on small tables).

# Duration curves of the base features and their pair products on the non-special days, the
# best single day per season and the final day types.
SELECTION_CTE = f"""{FEATURES_CTE},
series AS (
    SELECT dataset, feature, season, day, hour, value FROM rest WHERE value IS NOT NULL
    UNION ALL
    SELECT dataset, feature, season, day, hour, value FROM inter WHERE value IS NOT NULL
),
days_in_season AS (
    SELECT dataset, season, count(DISTINCT day) FILTER (WHERE value IS NOT NULL AND value <> 0) AS d_s
    FROM rest GROUP BY dataset, season
),
bins AS (
    SELECT dataset, feature, season, CAST(b AS INTEGER) AS b, lo + (hi - lo) / 31.0 * b AS threshold
    FROM (SELECT dataset, feature, season, min(value) AS lo, max(value) AS hi
          FROM series GROUP BY dataset, feature, season),
         range(1, 31) AS t(b)
),
day_share AS (
    SELECT s.dataset, s.feature, s.season, s.day, b.b,
           count(*) FILTER (WHERE s.value > b.threshold) / 24.0 AS a
    FROM series s JOIN bins b USING (dataset, feature, season)
    GROUP BY s.dataset, s.feature, s.season, s.day, b.b
),
duration_share AS (
    SELECT k.dataset, k.feature, k.season, k.b,
           CASE WHEN d.d_s > 0 THEN k.n / (d.d_s * 24.0) END AS l
    FROM (SELECT s.dataset, s.feature, s.season, b.b, count(*) FILTER (WHERE s.value > b.threshold) AS n
          FROM series s JOIN bins b USING (dataset, feature, season)
          GROUP BY s.dataset, s.feature, s.season, b.b) k
    LEFT JOIN days_in_season d USING (dataset, season)
),
single_error AS (
    SELECT c.dataset, c.season, c.day, sum(abs(l.l - coalesce(a.a, 0))) AS error
    FROM (SELECT DISTINCT dataset, season, day FROM day_share) c
    JOIN duration_share l ON l.dataset = c.dataset AND l.season = c.season AND l.l IS NOT NULL
    LEFT JOIN day_share a
      ON a.dataset = c.dataset AND a.season = c.season AND a.day = c.day AND a.feature = l.feature AND a.b = l.b
    GROUP BY c.dataset, c.season, c.day
),
best_day AS (
    SELECT e.dataset, e.season, e.day, CAST(d.d_s AS BIGINT) AS weight, e.error
    FROM (SELECT *, min(error) OVER (PARTITION BY dataset, season) AS best FROM single_error) e
    JOIN days_in_season d USING (dataset, season)
    WHERE e.error <= e.best + 1e-12
    QUALIFY row_number() OVER (PARTITION BY e.dataset, e.season ORDER BY e.day) = 1
),
chosen_days AS (
    SELECT dataset, season, day, 'special' AS source, CAST(weight AS DOUBLE) AS weight FROM special
    UNION ALL
    SELECT dataset, season, day, 'selected', CAST(weight AS DOUBLE) FROM best_day b
    WHERE NOT EXISTS (SELECT 1 FROM special s
                      WHERE s.dataset = b.dataset AND s.season = b.season AND s.day = b.day)
),
day_types AS (
    SELECT dataset, season, day, source, CAST(round_even(weight, 0) AS INTEGER) AS weight,
           CAST(row_number() OVER (PARTITION BY dataset, season
                                   ORDER BY CASE WHEN source = 'special' THEN 0 ELSE 1 END, day) AS INTEGER) AS daytype
    FROM chosen_days WHERE abs(weight) > 1e-6
),
final_days AS (
    SELECT *, 'Q' || CAST(season AS VARCHAR) AS season_label, 'd' || CAST(daytype AS VARCHAR) AS daytype_label
    FROM day_types
)"""

DAYS_IN_SEASON_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, season, d_s FROM days_in_season"""

DURATION_BINS_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, feature, season, b, threshold FROM bins"""

DURATION_SHARE_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, feature, season, b, l FROM duration_share"""

DAY_SHARE_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, feature, season, day, b, a FROM day_share"""

BEST_SINGLE_DAY_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, season, day, weight, error FROM best_day"""

SELECTION_ERROR_SQL = f"""WITH {SELECTION_CTE},
per_feature AS (
    SELECT l.dataset, l.season, l.feature, sum(abs(l.l - coalesce(a.a, 0))) AS error
    FROM duration_share l JOIN best_day d USING (dataset, season)
    LEFT JOIN day_share a
      ON a.dataset = l.dataset AND a.season = l.season AND a.feature = l.feature AND a.b = l.b AND a.day = d.day
    WHERE l.l IS NOT NULL
    GROUP BY l.dataset, l.season, l.feature
)
SELECT dataset, season, feature, error, sum(error) OVER (PARTITION BY dataset, season) AS total_error
FROM per_feature"""

FINALISE_DAYS_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, season, day, source, weight, daytype, season_label, daytype_label FROM final_days"""

PHOURS_SQL = f"""WITH {SELECTION_CTE}
SELECT dataset, season_label, daytype_label, list_transform(range(24), lambda i: weight) AS hours
FROM final_days"""


def _profile_sql(techs: str, fuel: bool) -> str:
    fuel_col = "g.tech AS fuel, " if fuel else ""
    fuel_key = "g.tech, " if fuel else ""
    return f"""WITH {SELECTION_CTE},
picked AS (
    SELECT DISTINCT f.dataset, f.zone, f.tech, f.feature, d.season, d.day, d.season_label, d.daytype_label
    FROM feat f JOIN final_days d USING (dataset, season, day)
    WHERE f.tech IN ({techs})
),
grid AS (SELECT p.*, CAST(h.hour AS INTEGER) AS hour FROM picked p, range(24) AS h(hour))
SELECT g.dataset, g.zone, {fuel_col}g.season_label, g.daytype_label,
       list({round_decimal_sql('f.value', 5)} ORDER BY g.hour) AS profile
FROM grid g LEFT JOIN feat f
  ON f.dataset = g.dataset AND f.feature = g.feature AND f.season = g.season AND f.day = g.day AND f.hour = g.hour
GROUP BY g.dataset, g.zone, {fuel_key}g.season_label, g.daytype_label"""


VRE_PROFILE_SQL = _profile_sql("'PV', 'Wind'", True)
DEMAND_PROFILE_SQL = _profile_sql("'Load'", False)

SELECTION_REPORT_SQL = f"""WITH {SELECTION_CTE},
season_days AS (
    SELECT dataset, season, count(DISTINCT day) AS season_days FROM feat GROUP BY dataset, season
)
SELECT d.dataset, d.season, count(*) AS n_days, CAST(sum(d.weight) AS BIGINT) AS total_weight,
       CAST(24 * sum(d.weight) AS BIGINT) AS hours, count(*) FILTER (WHERE d.source = 'special') AS n_special,
       CAST(coalesce(min(s.season_days), 0) AS BIGINT) AS season_days
FROM final_days d LEFT JOIN season_days s USING (dataset, season)
GROUP BY d.dataset, d.season"""

REPDAY_OVERLAY_SQL = f"""WITH {SELECTION_CTE},
hourly AS (
    SELECT dataset, tech AS fuel, season, day, hour, sum(value) AS value
    FROM feat GROUP BY dataset, tech, season, day, hour
),
chosen AS (
    SELECT dataset, season, day, weight,
           min(weight) OVER (PARTITION BY dataset, season) AS wmin,
           max(weight) OVER (PARTITION BY dataset, season) AS wmax
    FROM final_days
)
SELECT h.dataset, h.fuel, h.season, h.day, h.hour, h.value, c.weight IS NOT NULL AS chosen, c.weight,
       CASE WHEN c.weight IS NULL THEN NULL
            WHEN c.wmax = c.wmin THEN 0.6
            ELSE 0.2 + 0.8 * (c.weight - c.wmin) / (c.wmax - c.wmin) END AS opacity
FROM hourly h LEFT JOIN chosen c USING (dataset, season, day)"""

REFERENCE_SQL = {
    "days_in_season": DAYS_IN_SEASON_SQL,
    "duration_bins": DURATION_BINS_SQL,
    "duration_share": DURATION_SHARE_SQL,
    "day_share": DAY_SHARE_SQL,
    "best_single_day": BEST_SINGLE_DAY_SQL,
    "selection_error": SELECTION_ERROR_SQL,
    "finalise_days": FINALISE_DAYS_SQL,
    "phours_export": PHOURS_SQL,
    "vre_profile_export": VRE_PROFILE_SQL,
    "demand_profile_export": DEMAND_PROFILE_SQL,
    "selection_report": SELECTION_REPORT_SQL,
    "repday_overlay_feed": REPDAY_OVERLAY_SQL,
}
