"""Landed answers of the weather / power web service.

One successful answer covers one point-year: ``{"data": {"<epoch ms>": {"electricity": x,
"local_time": "<ISO with offset>"}, ...}}``. Point, tech and year come from the request row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "struct<data: map<string, struct<electricity: double, local_time: string>>>"
POINT = ["dataset", "tech", "latitude", "longitude"]
KEY = POINT + ["ts"]
COLUMNS = POINT + ["year", "ts", "local_time", "value"]


def ok_answers(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("status") == 200) & F.col("payload").isNotNull())


def failed_answers(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("status") != 200) | F.col("payload").isNull())


def parse_answers(ok: DataFrame) -> DataFrame:
    """One row per hourly entry of each successful answer (no deduplication)."""
    parsed = ok.select(*POINT, "year", "requested_at", "request_id",
                       F.explode(F.from_json("payload", PAYLOAD_SCHEMA)["data"]).alias("k", "e"))
    return parsed.select(*POINT, "year", "requested_at", "request_id",
                         F.timestamp_millis(F.col("k").cast("long")).alias("ts"),
                         F.col("e.local_time").alias("local_time"), F.col("e.electricity").alias("value"))


def latest_answer(rows: DataFrame) -> DataFrame:
    """Repeated answers collapse to the one of the latest request (then largest request id)."""
    pick = F.max(F.struct("requested_at", "request_id", "year", "local_time", "value")).alias("w")
    return rows.groupBy(*KEY).agg(pick).select(
        *POINT, F.col("w.year").alias("year"), "ts", F.col("w.local_time").alias("local_time"),
        F.col("w.value").alias("value"))
