"""Hourly reservoir inflow from wide daily rows (one column per hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.sources.tables import table

DAY = ["reservoir_id", "year", "month", "day"]


def inflow_long(wide: DataFrame) -> DataFrame:
    """Unpivot h00..h23, collapse repeats (largest non-null per hour), drop Feb 29, number hours."""
    hours = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"h{h:02d}").alias("v")) for h in range(24)])
    long = (wide.filter(~((F.col("month") == 2) & (F.col("day") == 29)))
            .select(*DAY, F.explode(hours).alias("x"))
            .select(*DAY, F.col("x.hour").alias("hour"), F.col("x.v").alias("v")))
    cells = long.groupBy(*DAY, "hour").agg(F.max("v").alias("inflow"))
    w = Window.partitionBy("reservoir_id", "year").orderBy("month", "day", "hour")
    return cells.select(*DAY, F.col("hour").cast("int").alias("hour"),
                        (F.row_number().over(w) - 1).cast("int").alias("t"), "inflow")


def inflow_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inflow_long(table(spark, tables_dir, "inflow_hourly"))
