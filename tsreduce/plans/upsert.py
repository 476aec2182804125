"""Restartable batch upsert of hourly deliveries into the clean profile table.

Deliveries are grouped into batches by the UTC date of ``loaded_at`` and applied in date order.
The table folder holds

* ``deltas/commit=<id>/``       the rows of the batches that a commit applied, the latest per key;
* ``applied/commit=<id>/``      the commit log: what each commit has seen of its batches;
* ``compacted/table=<id>/``     the latest row per key over many commits;
* ``compactions/table=<id>/``   which commits such a table holds.

Files only count once the log names them, and logs are written last. So a run may stop at any
point and resume there; a batch that the log has as it is now is skipped, and applying one again changes
nothing. The current table is the latest delivery per key over the newest compacted table and the commits
after it, which doesn't depend on the order in which batches were applied. Several batches go into one
Spark job (``batches_per_commit``) so that a long history does not become thousands of jobs.
"""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tsreduce.functions.columns import utc_date
from tsreduce.operators.dedup import latest_delivery
from tsreduce.plans.profile import CLEAN_PROFILE_CTE
from tsreduce.session import new_output_dir
from tsreduce.sources.hourly import KEY, SERIES, with_calendar, zone_lookup
from tsreduce.sources.tables import table

UPSERT_COLUMNS = SERIES + ["ts", "zone", "year", "season", "day", "hour", "value", "loaded_at"]
STORED = "dataset string, tech string, latitude double, longitude double, ts timestamp, value double, loaded_at timestamp, origin string"
LOGGED = "batch date, deliveries long, latest timestamp, content long"
# Commits after which the table is compacted.
COMPACT_AFTER = 16


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(empty.columns)  # without folder names that weren't asked for
    except AnalysisException:
        return empty


def _write_once(rows: DataFrame, root: str, kind: str, name: str) -> None:
    rows.write.mode("errorifexists").parquet(os.path.join(root, kind, name))


def apply_batches(raw: DataFrame, root: str, batches_per_commit: int = 64, max_commits: int | None = None,
                  origin: str = "hourly_series", compact_after: int = COMPACT_AFTER) -> int:
    """Apply the pending batches of ``raw`` in date order; returns the number of commits made.

    A date is pending while the log has no batch with the same deliveries: their number, the latest one and a
    checksum. So neither deliveries that are added to an applied date are lost, nor those of another table
    with the same dates. ``origin`` names the table, to tell later what it changed.
    """
    spark = raw.sparkSession
    done = {tuple(row) for row in _read(spark, os.path.join(root, "applied"), LOGGED).collect()}  # a few rows for each calendar day
    dated = raw.select(*KEY, "value", "loaded_at", utc_date("loaded_at").alias("batch"))
    seen = dated.groupBy("batch").agg(F.count(F.lit(1)).alias("deliveries"), F.max("loaded_at").alias("latest"),
                                      F.expr(f"bit_xor(xxhash64({', '.join(KEY)}, value, loaded_at))").alias("content"))
    pending = sorted(tuple(row) for row in seen.collect() if tuple(row) not in done)
    commits = 0
    for i in range(0, len(pending), batches_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        group = pending[i:i + batches_per_commit]
        # The range of times lets Parquet skip row groups; the dates alone are computed values.
        first, last = group[0][0] - timedelta(days=1), group[-1][0] + timedelta(days=2)
        rows = dated.filter(F.col("loaded_at").between(F.lit(str(first)).cast("timestamp"), F.lit(str(last)).cast("timestamp"))
                            & F.col("batch").isin([row[0] for row in group]))
        name = f"commit=c{uuid.uuid4().hex}"
        _write_once(latest_delivery(rows, KEY).drop("n_deliveries").withColumn("origin", F.lit(origin)), root, "deltas", name)
        _write_once(spark.createDataFrame(group, LOGGED).coalesce(1), root, "applied", name)
        commits += 1
        if len(_open_commits(spark, root)[1]) >= compact_after:
            compact(spark, root)
    return commits


def _open_commits(spark: SparkSession, root: str) -> tuple[str | None, list[str], list[str]]:
    """The newest compacted table, the commits after it, and all commits."""
    commits = [row[0] for row in _read(spark, os.path.join(root, "applied"), f"{LOGGED}, commit string").select("commit").distinct().collect()]
    tables = _read(spark, os.path.join(root, "compactions"), "commits array<string>, table string").collect()
    newest = max(tables, key=lambda row: len(row.commits), default=None)
    return (None, commits, commits) if newest is None else (newest.table, sorted(set(commits) - set(newest.commits)), commits)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The latest row per key and origin."""
    newest, after, _ = _open_commits(spark, root)
    rows = _read(spark, os.path.join(root, "deltas"), f"{STORED}, commit string").filter(F.col("commit").isin(after)).drop("commit")
    if newest is not None:
        rows = rows.unionByName(spark.read.schema(STORED).parquet(os.path.join(root, "compacted", f"table={newest}")))
    return latest_delivery(rows, [*KEY, "origin"]).drop("n_deliveries")


def compact(spark: SparkSession, root: str) -> None:
    """Write the latest rows of all commits as one table, from which later reads start."""
    commits = _open_commits(spark, root)[2]
    name = f"table=t{uuid.uuid4().hex}"
    _write_once(_stored(spark, root), root, "compacted", name)
    _write_once(spark.createDataFrame([(commits,)], "commits array<string>").coalesce(1), root, "compactions", name)


def _zoned(rows: DataFrame, locations: DataFrame) -> DataFrame:
    return with_calendar(rows.join(zone_lookup(locations), SERIES, "left"))


def current_table(spark: SparkSession, root: str, locations: DataFrame) -> DataFrame:
    """Latest committed delivery per key with zone and UTC calendar fields."""
    return _zoned(latest_delivery(_stored(spark, root), KEY).drop("n_deliveries"), locations).select(*UPSERT_COLUMNS)


def changes_by(spark: SparkSession, root: str, locations: DataFrame, origin: str) -> DataFrame:
    """The current table, and in ``change`` what the deliveries of ``origin`` did to each row.

    'added': no other table has the key. 'changed': the value differs from the one without them (null differs from
    a number). 'same': any other row.
    """
    rows = _stored(spark, root)
    before = latest_delivery(rows.filter(F.col("origin") != origin), KEY)
    late = latest_delivery(rows.filter(F.col("origin") == origin), KEY)
    both = before.alias("b").join(late.alias("l"), KEY, "full")
    old, new = F.col("b.value"), F.col("l.value")
    wins = F.col("b.loaded_at").isNull() | (F.col("l.loaded_at") > F.col("b.loaded_at")) | (
        (F.col("l.loaded_at") == F.col("b.loaded_at")) & (old.isNull() | (new > old)))
    wins = F.coalesce(wins, F.lit(False))
    change = F.when(F.col("b.loaded_at").isNull(), "added").when(wins & ~new.eqNullSafe(old), "changed").otherwise("same")
    merged = both.select(*KEY, F.when(wins, new).otherwise(old).alias("value"),
                         F.when(wins, F.col("l.loaded_at")).otherwise(F.col("b.loaded_at")).alias("loaded_at"), change.alias("change"))
    return _zoned(merged, locations).select(*UPSERT_COLUMNS, "change")


def incremental_hourly_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                              batches_per_commit: int = 64) -> DataFrame:
    """Apply every pending delivery batch to the table at ``table_dir`` and return the table."""
    root = table_dir or new_output_dir(spark, "profile_upsert")
    apply_batches(table(spark, tables_dir, "hourly_series"), root, batches_per_commit)
    return current_table(spark, root, table(spark, tables_dir, "locations"))


def upsert_late_files(spark: SparkSession, tables_dir: str, table_dir: str | None = None, batches_per_commit: int = 64) -> DataFrame:
    """Take late deliveries, whose dates were applied before, into the incremental table, and show what they changed."""
    root = table_dir or new_output_dir(spark, "profile_upsert")
    for origin in ("hourly_series", "hourly_late"):
        apply_batches(table(spark, tables_dir, origin), root, batches_per_commit, origin=origin)
    return changes_by(spark, root, table(spark, tables_dir, "locations"), "hourly_late")


# DuckDB statement of the final table: the clean profile with the winning delivery time.
UPSERTED_PROFILE_SQL = f"""WITH {CLEAN_PROFILE_CTE}
SELECT dataset, tech, latitude, longitude, ts, zone, year, season, day, hour, value, loaded_at FROM clean"""

# The same over both tables, compared with the first one alone.
LATE_FILES_SQL = """WITH rows AS (
    SELECT dataset, tech, latitude, longitude, ts, loaded_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, late
    FROM (SELECT *, false AS late FROM hourly_series UNION ALL BY NAME SELECT *, true AS late FROM hourly_late)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, tech, latitude, longitude, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) AS n
    FROM rows
),
before AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, tech, latitude, longitude, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) AS n
    FROM rows WHERE NOT late
),
zones AS (SELECT dataset, tech, latitude, longitude, min(zone) AS zone FROM locations GROUP BY dataset, tech, latitude, longitude)
SELECT r.dataset, r.tech, r.latitude, r.longitude, r.ts, z.zone, CAST(year(r.ts) AS INTEGER) AS year, CAST(month(r.ts) AS INTEGER) AS season,
       CAST(day(r.ts) AS INTEGER) AS day, CAST(hour(r.ts) AS INTEGER) AS hour, r.value, r.loaded_at,
       CASE WHEN b.ts IS NULL THEN 'added' WHEN r.value IS DISTINCT FROM b.value THEN 'changed' ELSE 'same' END AS change
FROM ranked r
LEFT JOIN before b ON b.n = 1 AND b.dataset = r.dataset AND b.tech = r.tech AND b.latitude = r.latitude AND b.longitude = r.longitude AND b.ts = r.ts
LEFT JOIN zones z ON z.dataset = r.dataset AND z.tech = r.tech AND z.latitude = r.latitude AND z.longitude = r.longitude
WHERE r.n = 1"""

REFERENCE_SQL = {"incremental_hourly_upsert": UPSERTED_PROFILE_SQL, "upsert_late_files": LATE_FILES_SQL}
