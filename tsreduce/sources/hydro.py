"""Monthly hydro plant output as landed from one CSV file per plant.

The plant key is the file name without folder and ``.csv`` ending, trimmed; it is matched to the
plant register within the basin ignoring case and surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsreduce.operators.joins import lookup_join
from tsreduce.sources.tables import table

PLANT = ["basin", "plant_key"]


def plant_key(file_name: str = "file_name"):
    return F.trim(F.regexp_extract(F.col(file_name), r"([^/]*)\.csv$", 1))


def register_lookup(plants: DataFrame) -> DataFrame:
    return plants.select("basin", F.lower(F.trim("plant_name")).alias("_match"), "plant_id",
                         F.col("plant_name").alias("register_name"), "capacity_mw", "attribute")


def plant_monthly_long(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per (basin, plant_key, year, month); exact repeats once, several rows averaged."""
    rows = (monthly.select("basin", "file_name", "year", "month", "value_mw").distinct()
            .withColumn("plant_key", plant_key()))
    cells = (rows.groupBy(*PLANT, "year", "month").agg(F.avg("value_mw").alias("value_mw")))
    matched = lookup_join(cells.withColumn("_match", F.lower(F.col("plant_key"))),
                          register_lookup(plants), on=["basin", "_match"], how="left")
    return matched.select("basin", "plant_key", "plant_id",
                          F.coalesce("register_name", "plant_key").alias("plant_name"),
                          "year", "month", "value_mw", "capacity_mw", "attribute")


def hydro_input(spark: SparkSession, tables_dir: str, from_year: int = 1980) -> DataFrame:
    """Clean plant-month rows from ``from_year`` on, with register fields attached."""
    monthly = table(spark, tables_dir, "plant_monthly").filter(F.col("year") >= from_year)
    return plant_monthly_long(monthly, table(spark, tables_dir, "plants"))


def unmatched_plant_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant files whose name matches no register entry of their basin."""
    files = (table(spark, tables_dir, "plant_monthly").select("basin", "file_name").distinct()
             .withColumn("plant_key", plant_key()).withColumn("_match", F.lower(F.col("plant_key"))))
    reg = register_lookup(table(spark, tables_dir, "plants")).select("basin", "_match")
    return files.join(reg, ["basin", "_match"], "left_anti").select("basin", "file_name", "plant_key")
