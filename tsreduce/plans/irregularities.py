"""Gaps and outlier days of hourly series, to be looked at before days or years are selected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.functions.columns import utc_date
from tsreduce.operators.dedup import latest_delivery
from tsreduce.operators.materialize import materialize
from tsreduce.sources.hourly import KEY, SERIES
from tsreduce.sources.tables import table


def _stretch(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _first_hour(year: Column) -> Column:
    """Hours from the epoch to a UTC year's start."""
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * 24


def gaps_of(days: DataFrame) -> DataFrame:
    """Unbroken runs of hours without a value, within the unbroken runs of years that have rows.

    A full day is one stretch of hours with values, so only days with gaps are taken apart.
    """
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    years = days.select(*SERIES, "year").distinct().withColumn("run", F.col("year") - F.row_number().over(by_year))
    start, end = _first_hour(F.min("year")) - 1, _first_hour(F.max("year") + 1)
    edges = years.groupBy(*SERIES, "run").agg(F.array(_stretch(start, start), _stretch(end, end)).alias("stretches"))
    hours = F.col("hours")
    stretches = F.when(F.size(hours) == 24, F.array(_stretch(F.array_min(hours), F.array_max(hours)))).otherwise(
        F.transform(hours, lambda h: _stretch(h, h)))
    following = F.lead("first").over(Window.partitionBy(*SERIES, "run").orderBy("first"))
    return (days.join(years, [*SERIES, "year"]).select(*SERIES, "run", stretches.alias("stretches")).unionByName(edges)
            .select(*SERIES, "run", F.inline("stretches")).withColumn("missing", following - F.col("last") - 1)
            .filter("missing > 0")
            .select(F.lit("gap").alias("kind"), *SERIES, F.timestamp_seconds((F.col("last") + 1) * 3600).alias("start"),
                    F.col("missing").alias("hours"), F.lit(None).cast("double").alias("total")))


def outlier_days_of(days: DataFrame) -> DataFrame:
    """Full days whose total is over 1.5 quartile ranges away from the quartiles of the series in that month."""
    same = Window.partitionBy(*SERIES, F.month("date"))
    full = days.filter(F.size("hours") == 24).withColumn("q", F.percentile("total", F.array(F.lit(0.25), F.lit(0.75))).over(same))
    low, high = F.col("q")[0], F.col("q")[1]
    below, above = low - 1.5 * (high - low), high + 1.5 * (high - low)
    # Totals that equal a limit but for rounding are no outliers.
    outside = (F.col("total") < below - F.abs(below) * 1e-9) | (F.col("total") > above + F.abs(above) * 1e-9)
    return full.filter(outside).select(
        F.lit("outlier").alias("kind"), *SERIES, F.timestamp_seconds(F.array_min("hours") * 3600).alias("start"),
        F.lit(24).cast("long").alias("hours"), "total")


def series_irregularities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and outlier days of every series, from one row per series-day."""
    latest = latest_delivery(table(spark, tables_dir, "hourly_series").select(*KEY, "value", "loaded_at"), KEY)
    hour = F.floor(F.unix_seconds("ts") / 3600)
    days = materialize(latest.groupBy(*SERIES, utc_date("ts").alias("date")).agg(
        F.collect_list(F.when(F.col("value").isNotNull(), hour)).alias("hours"), F.sum("value").alias("total"))
        .withColumn("year", F.year("date")))
    return gaps_of(days).unionByName(outlier_days_of(days))
