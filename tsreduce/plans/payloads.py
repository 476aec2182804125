"""Batch ingest of the landed web-service answers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.session import new_output_dir
from tsreduce.sources.payloads import COLUMNS, failed_answers, latest_answer, ok_answers, parse_answers
from tsreduce.sources.tables import read_back, table


def ingest_api_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rows per requested point from successful answers; failed requests are counted in a
    side table; the parsed rows are written as a table and read back."""
    requests = table(spark, tables_dir, "api_payloads")
    path = out_dir or new_output_dir(spark, "api_rows")
    (failed_answers(requests).groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
     .write.mode("errorifexists").parquet(os.path.join(path, "failed")))
    rows = latest_answer(parse_answers(ok_answers(requests)))
    rows.write.mode("errorifexists").partitionBy("dataset").parquet(os.path.join(path, "rows"))
    return read_back(rows, os.path.join(path, "rows")).select(*COLUMNS)



# DuckDB statement of the parsed answers (used to test the batch and the streaming ingest).
PARSED_PAYLOADS_SQL = """
WITH answers AS (
    SELECT dataset, tech, latitude, longitude, year, requested_at, request_id,
           unnest(map_entries(json_transform(payload,
               '{"data": "MAP(VARCHAR, STRUCT(electricity DOUBLE, local_time VARCHAR))"}').data)) AS e
    FROM api_payloads WHERE status = 200 AND payload IS NOT NULL
)
SELECT dataset, tech, latitude, longitude, year, to_timestamp(CAST(e.key AS BIGINT) / 1000.0) AS ts,
       e.value.local_time AS local_time, e.value.electricity AS value
FROM answers
QUALIFY row_number() OVER (PARTITION BY dataset, tech, latitude, longitude, ts
                           ORDER BY requested_at DESC, request_id DESC) = 1"""

REFERENCE_SQL = {"ingest_api_payloads": PARSED_PAYLOADS_SQL}
