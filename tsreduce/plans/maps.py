"""Points behind the plant and gauging-station maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsreduce.sources.tables import table

WHOLE_GLOBE = (-180.0, 180.0, -90.0, 90.0)


def short_name(col: str = "full_name"):
    """Name cut before the first ' (' and then before the first ' +', trimmed."""
    return F.trim(F.substring_index(F.substring_index(F.col(col), " (", 1), " +", 1))


def map_points_feed(spark: SparkSession, tables_dir: str, extent=WHOLE_GLOBE) -> DataFrame:
    """Plants and stations inside ``extent`` (lon_min, lon_max, lat_min, lat_max), bounds inclusive."""
    lon_min, lon_max, lat_min, lat_max = extent
    inside = F.col("longitude").between(lon_min, lon_max) & F.col("latitude").between(lat_min, lat_max)
    plants = table(spark, tables_dir, "plants").filter(inside)
    # Size range over the plants in the extent: one partial aggregation, attached as one row.
    size_range = plants.agg(F.min("size").alias("lo"), F.max("size").alias("hi"))
    plants = plants.crossJoin(F.broadcast(size_range))
    lo, hi = F.col("lo"), F.col("hi")
    marker = F.when(hi == lo, F.lit(13.0)).otherwise(6 + (F.col("size") - lo) / (hi - lo) * 14)
    p = plants.select(F.lit("plant").alias("kind"), F.col("plant_id").alias("id"), short_name().alias("short_name"),
                      F.when(F.col("attribute") == "Existing", "existing").otherwise("planned").alias("class"),
                      "latitude", "longitude", marker.alias("marker"))
    s = (table(spark, tables_dir, "stations").filter(inside)
         .select(F.lit("station").alias("kind"), F.col("station_id").alias("id"), short_name("name").alias("short_name"),
                 F.lit(None).cast("string").alias("class"), "latitude", "longitude", F.lit(6.0).alias("marker")))
    pts = p.unionByName(s)
    w = Window.partitionBy("kind").orderBy("class", "short_name", "id")
    return pts.withColumn("number", F.row_number().over(w).cast("int"))



# DuckDB statement of what the job returns with the default extent (used to test the job).
MAP_POINTS_SQL = """
WITH plant_points AS (
    SELECT 'plant' AS kind, plant_id AS id,
           trim(split_part(split_part(full_name, ' (', 1), ' +', 1)) AS short_name,
           CASE WHEN attribute = 'Existing' THEN 'existing' ELSE 'planned' END AS class,
           latitude, longitude,
           CASE WHEN max(size) OVER () = min(size) OVER () THEN 13.0
                ELSE 6 + (size - min(size) OVER ()) / (max(size) OVER () - min(size) OVER ()) * 14 END AS marker
    FROM plants WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
points AS (
    SELECT * FROM plant_points
    UNION ALL
    SELECT 'station', station_id, trim(split_part(split_part(name, ' (', 1), ' +', 1)), NULL, latitude, longitude, 6.0
    FROM stations WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
)
SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY class, short_name, id) AS INTEGER) AS number
FROM points"""

REFERENCE_SQL = {"map_points_feed": MAP_POINTS_SQL}
