"""Seasons that follow a dataset's own patterns instead of a fixed scheme."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.plans.features import features


def groupings(k: int) -> dict[tuple[int, ...], list[tuple[int, int]]]:
    """All ways to cut the circular year into ``k`` unbroken seasons.

    Maps each month's season number, counted from the season that holds January, to the seasons'
    first months (0 is January) and lengths.
    """
    found = {}
    for starts in combinations(range(12), k):
        runs = [(a, (b - a) % 12 or 12) for a, b in zip(starts, [*starts[1:], starts[0]], strict=True)]
        if starts[0]:  # January belongs to the last run, which began in the year before
            runs = [runs[-1], *runs[:-1]]
        season = {(a + i) % 12: number for number, (a, n) in enumerate(runs, 1) for i in range(n)}
        found.setdefault(tuple(season[m] for m in range(12)), runs)
    return found


def standard_months(rows: DataFrame) -> DataFrame:
    """``z``: the twelve monthly means of each feature in standard deviations from their mean; 0 if all are equal."""
    monthly = rows.groupBy("dataset", "feature", "season").agg(F.avg("value").alias("m")).filter("m IS NOT NULL")
    year = (monthly.groupBy("dataset", "feature")
            .agg(F.sort_array(F.collect_list(F.struct("season", "m")))["m"].alias("months"), F.avg("m").alias("mean"),
                 F.stddev_pop("m").alias("sd"), (F.max("m") - F.min("m")).alias("range"), F.max(F.abs("m")).alias("top"))
            .filter(F.size("months") == 12))
    flat = F.col("range") <= F.col("top") * 1e-9
    return year.select("dataset", "feature", F.transform(
        "months", lambda m: F.when(flat, 0.0).otherwise((m - F.col("mean")) / F.col("sd"))).alias("z"))


def derive_season_map(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The ``k`` seasons of each dataset inside which its features vary least from month to month.

    All groupings are compared: each possible season is costed once per feature, and a grouping costs
    the sum of its seasons. Of equal ones, the smallest sequence of season numbers wins.
    """
    values = F.slice(F.concat("z", "z"), F.col("first") + 1, F.col("length"))
    mean = F.aggregate("v", F.lit(0.0), lambda total, x: total + x) / F.col("length")
    spread = F.aggregate("v", F.lit(0.0), lambda total, x: total + (x - F.col("mean")) * (x - F.col("mean")))
    costs = (standard_months(features(spark, tables_dir))
             .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(11))))
             .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(12))))
             .withColumn("v", values).withColumn("mean", mean)
             .groupBy("dataset", "first", "length").agg(F.sum(spread).alias("cost")))
    options = spark.createDataFrame([(list(seasons), *run) for seasons, runs in groupings(k).items() for run in runs],
                                    "seasons array<int>, first int, length int")  # some thousand rows at most
    total = costs.join(F.broadcast(options), ["first", "length"]).groupBy("dataset", "seasons").agg(F.sum("cost").alias("cost"))
    least = F.min("cost").over(Window.partitionBy("dataset"))
    best = (total.withColumn("least", least).filter("cost <= least + 1e-9")
            .groupBy("dataset").agg(F.min(F.struct("seasons", "cost")).alias("best")))
    return (best.select("dataset", F.posexplode("best.seasons").alias("month", "season"), F.col("best.cost").alias("cost"))
            .withColumn("month", F.col("month") + 1))
