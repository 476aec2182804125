"""Structured Streaming over hourly deliveries and web-service answers.

The jobs read a folder of Parquet files as a stream, keep their state in a checkpoint folder
below the shared root and write every micro-batch's changed rows to an append-only change log
(``batch_id`` partitions). The current table is the last change of every key, so a restart from
the checkpoint, a repeated batch or a different arrival order gives the same table.
No watermark is used: late corrections weeks after the hour must still win.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.functions.columns import nan_to_null, utc_date, utc_hour
from tsreduce.plans.payloads import PARSED_PAYLOADS_SQL
from tsreduce.plans.profile import CLEAN_PROFILE_CTE
from tsreduce.session import new_output_dir
from tsreduce.sources.payloads import COLUMNS, KEY as PAYLOAD_KEY, failed_answers, ok_answers, parse_answers

SERIES = ["dataset", "tech", "latitude", "longitude"]
KEY = SERIES + ["ts"]

# Every series-hour keeps its state, so the state must be able to outgrow an executor's memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a file stream: a folder is watched as it is; a single file is read
    from its parent folder with a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _source_dir(tables_dir: str, name: str) -> str:
    """A table stored as ``<name>.parquet`` (a folder or a single file)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _run(spark: SparkSession, query_builder, checkpoint: str, sink: str):
    """Run a stream until all present input is read; only this stream gets the state store."""
    setting, store = STATE_STORE
    before = spark.conf.get(setting)
    spark.conf.set(setting, store)
    try:
        q = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        spark.conf.set(setting, before)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return sink


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch replayed after a failure rewrites its own folder, so a replay is a no-op.
        target = os.path.join(path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(target)

    return write


def current_rows(spark: SparkSession, changes: str, key: list[str]) -> DataFrame:
    """The last change of every key from an append-only change log."""
    log = spark.read.parquet(changes)
    last = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(last)).filter("_r = 1").drop("_r", "batch_id")


def stream_hourly_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Latest value per series-hour kept up to date from a stream of deliveries."""
    root = out_dir or new_output_dir(spark, "stream_hourly_upsert")
    src = _stream(spark, _source_dir(tables_dir, "hourly_series"), max_files)
    v = nan_to_null(F.col("value"))
    agg = (src.select(*KEY, F.struct("loaded_at", v.isNotNull().alias("ok"), v.alias("value")).alias("o"))
           .groupBy(*KEY).agg(F.max("o").alias("o"), F.count(F.lit(1)).alias("n_deliveries"))
           .select(*KEY, F.col("o.value").alias("value"), F.col("o.loaded_at").alias("loaded_at"), "n_deliveries"))
    changes = os.path.join(root, "changes")
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(_append_changes(changes)),
         os.path.join(root, "checkpoint"), changes)
    return current_rows(spark, changes, KEY)


def stream_daily_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Daily totals per series kept up to date from a stream; late corrections update the day.

    State is one row per series-day with the winning delivery of each of its 24 UTC hours.
    """
    root = out_dir or new_output_dir(spark, "stream_daily_totals")
    src = _stream(spark, _source_dir(tables_dir, "hourly_series"), max_files)
    v = nan_to_null(F.col("value"))
    rows = src.select(*SERIES, utc_date("ts").alias("date"), utc_hour("ts").alias("hour"),
                      F.struct("loaded_at", v.isNotNull().alias("ok"), v.alias("value")).alias("o"))
    winners = [F.max(F.when(F.col("hour") == h, F.col("o"))).alias(f"h{h}") for h in range(24)]
    day = F.filter(F.array(*[f"h{h}" for h in range(24)]), lambda o: o.isNotNull())
    out = (rows.groupBy(*SERIES, "date").agg(*winners).select(*SERIES, "date", day.alias("day"))
           .select(*SERIES, "date",
                   F.aggregate("day", F.lit(0.0), lambda total, o: total + F.coalesce(o["value"], F.lit(0.0))).alias("total"),
                   F.size("day").cast("long").alias("hours"),
                   F.size(F.filter("day", lambda o: ~o["ok"])).cast("long").alias("nulls")))
    changes = os.path.join(root, "changes")
    _run(spark, out.writeStream.outputMode("update").foreachBatch(_append_changes(changes)),
         os.path.join(root, "checkpoint"), changes)
    return current_rows(spark, changes, SERIES + ["date"])


def stream_payload_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Hourly rows per point parsed from answers as they land; failed requests go to a
    dead-letter folder."""
    root = out_dir or new_output_dir(spark, "stream_payload_ingest")
    src = _stream(spark, _source_dir(tables_dir, "api_payloads"), max_files)
    dead = os.path.join(root, "dead_letter")
    _run(spark, failed_answers(src).select("request_id", "dataset", "tech", "latitude", "longitude", "year",
                                    "requested_at", "status")
         .writeStream.format("parquet").option("path", dead), os.path.join(root, "checkpoint_dead"), dead)
    parsed = parse_answers(ok_answers(src))
    pick = F.max(F.struct("requested_at", "request_id", "year", "local_time", "value")).alias("w")
    agg = parsed.groupBy(*PAYLOAD_KEY).agg(pick).select(
        "dataset", "tech", "latitude", "longitude", F.col("w.year").alias("year"), "ts",
        F.col("w.local_time").alias("local_time"), F.col("w.value").alias("value"))
    changes = os.path.join(root, "changes")
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(_append_changes(changes)),
         os.path.join(root, "checkpoint"), changes)
    return current_rows(spark, changes, PAYLOAD_KEY).select(*COLUMNS)



# ---------------------------------------------------------------------------------------------
# DuckDB statements of the final tables after the whole input was read as a stream.

LATEST_DELIVERY_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, latitude, longitude, ts, value, loaded_at, n_deliveries
FROM (SELECT *, count(*) OVER (PARTITION BY dataset, tech, latitude, longitude, ts) AS n_deliveries,
             row_number() OVER (PARTITION BY dataset, tech, latitude, longitude, ts
                                ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
      FROM deliveries)
WHERE rn = 1"""

DAILY_SERIES_TOTALS_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, latitude, longitude, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS date,
       coalesce(sum(value), 0) AS total, count(*) AS hours, count(*) FILTER (WHERE value IS NULL) AS nulls
FROM latest GROUP BY dataset, tech, latitude, longitude, date"""

REFERENCE_SQL = {
    "stream_hourly_upsert": LATEST_DELIVERY_SQL,
    "stream_daily_totals": DAILY_SERIES_TOTALS_SQL,
    "stream_payload_ingest": PARSED_PAYLOADS_SQL,
}
