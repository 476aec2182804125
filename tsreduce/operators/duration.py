"""Duration-curve operators for day selection.

For every (dataset, feature, season) the values span [lo, hi]; bin b of B has the threshold
``lo + (hi - lo) / (B + 1) * b``. ``l`` is the share of the season's hours above a threshold,
``a`` the same share within one day. Each hourly row is reduced to one integer, the number of
thresholds it exceeds, so the B shares come from one aggregation without repeating rows B times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsreduce.operators.joins import lookup_join

GROUP = ["dataset", "feature", "season"]


def threshold(lo: Column, hi: Column, b: Column | int, n_bins: int) -> Column:
    b = F.lit(b) if isinstance(b, int) else b
    return lo + (hi - lo) / F.lit(float(n_bins + 1)) * b


def ranges(series: DataFrame) -> DataFrame:
    return series.groupBy(*GROUP).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def exceeded_bins(series: DataFrame, n_bins: int = 30) -> DataFrame:
    """Adds ``m``: the number of thresholds b = 1..B strictly below the value.

    Every threshold is compared with the value as it is, so rounding of a bin's width has no part.
    """
    df = lookup_join(series, ranges(series), on=GROUP, how="inner")
    above = [(threshold(F.col("lo"), F.col("hi"), b, n_bins) < F.col("value")).cast("int") for b in range(1, n_bins + 1)]
    return df.withColumn("m", sum(above[1:], above[0]))


def day_counts(series: DataFrame, n_bins: int = 30) -> DataFrame:
    """Per (dataset, feature, season, day): array ``n`` of hours above each threshold."""
    ex = exceeded_bins(series, n_bins)
    counts = [F.count_if(F.col("m") >= b) for b in range(1, n_bins + 1)]
    return ex.groupBy(*GROUP, "day").agg(F.array(*counts).alias("n"))


def day_share_of(counts: DataFrame) -> DataFrame:
    return (counts.select(*GROUP, "day", F.posexplode("n").alias("i", "k"))
            .select("dataset", "feature", "season", "day", (F.col("i") + 1).cast("int").alias("b"),
                    (F.col("k") / F.lit(24.0)).alias("a")))
