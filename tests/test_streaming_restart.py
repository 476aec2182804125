"""Streaming jobs restarted from their checkpoint give the same table, with no repeated rows."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F

from tsreduce.session import new_output_dir
from tsreduce.streaming.hourly import stream_daily_totals, stream_hourly_upsert, stream_payload_ingest

KEYS = {
    stream_hourly_upsert: ["dataset", "tech", "latitude", "longitude", "ts"],
    stream_daily_totals: ["dataset", "tech", "latitude", "longitude", "date"],
    stream_payload_ingest: ["dataset", "tech", "latitude", "longitude", "ts"],
}


@pytest.mark.parametrize("job", list(KEYS), ids=lambda f: f.__name__)
def test_restart_gives_same_table(spark, job):
    folder = tables("odd")
    out = new_output_dir(spark, "restart_" + job.__name__)
    first = job(spark, folder, out_dir=out)
    rows = first.count()
    assert first.select(*KEYS[job]).distinct().count() == rows
    again = job(spark, folder, out_dir=out)
    assert again.count() == rows
    assert again.exceptAll(first).count() == 0


@pytest.mark.parametrize("job", [stream_hourly_upsert, stream_daily_totals], ids=lambda f: f.__name__)
def test_files_in_mixed_order_give_same_table(spark, job):
    """One file a batch, corrections before and after what they correct."""
    folder, mixed = tables("odd"), new_output_dir(spark, "mixed_" + job.__name__)
    rows = spark.read.parquet(f"{folder}/hourly_series.parquet")
    rows.repartition(4, F.xxhash64("ts", "loaded_at", "value")).write.parquet(f"{mixed}/hourly_series.parquet")
    at_once, by_file = job(spark, folder), job(spark, mixed, max_files=1)
    if "total" in at_once.columns:
        at_once, by_file = (df.withColumn("total", F.round("total", 6)) for df in (at_once, by_file))
    assert by_file.count() == at_once.count() > 0
    assert by_file.exceptAll(at_once).count() == 0
