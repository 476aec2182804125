"""Tables that a job stores for its own use."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tsreduce.operators.materialize import as_table


def test_stored_hourly_tables_take_little_room(spark):
    hourly = spark.range(100_000).select(F.lit("study_area").alias("dataset"), F.lit("PV_north").alias("feature"),
                                         (F.col("id") % 24).cast("int").alias("hour"), (F.col("id") % 1000 / 7).alias("value"))
    table = as_table(hourly)
    assert table.exceptAll(hourly).isEmpty() and table.count() == 100_000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles()) < 20 * 100_000
