"""Readers of the wide CSV layouts that the exports write and that users keep by hand.

* multi-year hourly files: key columns plus one column per year (``2019``, ``2020``, ...);
* planning-model files: key columns plus ``t1`` .. ``t24``;
* plant files: one file per plant, month rows and one column per year.

Each reader returns a long table, so new years, hours or plants are rows. Only the header line
is read to learn the year columns; the data is then read with an explicit schema.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = re.compile(r"^\d{4}$")

# Key columns of the multi-year hourly file and their types.
MULTI_YEAR_KEYS = [("zone", T.StringType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
                   ("time_only", T.StringType()), ("season", T.IntegerType()), ("day", T.IntegerType()),
                   ("hour", T.IntegerType())]


def by_header(spark: SparkSession, path: str, column: str) -> list[tuple[list[str], DataFrame | None]]:
    """The distinct header lines below ``path``, each with its files (None: all files).

    A header is a line that names ``column``. Only the few distinct lines come to the driver; which
    file has which stays a table.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    headers = lines.filter(F.array_contains(F.transform(F.split("value", ","), F.trim), column))
    found = sorted(row.value for row in headers.select("value").distinct().collect())
    return [([name.strip() for name in line.split(",")],
             headers.filter(F.col("value") == line).select("file") if len(found) > 1 else None) for line in found]


def read_files(spark: SparkSession, path: str, schema: T.StructType, files: DataFrame | None) -> DataFrame:
    """Files with one header, with the ``file`` that each row comes from."""
    rows = spark.read.option("header", True).schema(schema).csv(path).select("*", F.col("_metadata.file_path").alias("file"))
    return rows if files is None else rows.join(files, "file", "left_semi")


def read_multi_year_csv(spark: SparkSession, path: str) -> DataFrame:
    """Multi-year hourly files (one per dataset and tech folder) -> rows per series, cell and year.

    Folder names ``dataset=<d>/tech=<t>`` become columns; an empty cell is a missing value. Files may
    have different years, in any order.
    """
    types, parts = dict(MULTI_YEAR_KEYS), []
    for cols, files in by_header(spark, path, "hour"):
        years = [c for c in cols if YEAR.match(c)]
        schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType() if c in years else T.StringType())) for c in cols])
        wide = read_files(spark, path, schema, files).drop("file")
        extra = [c for c in wide.columns if c not in cols]
        parts.append(wide.unpivot([*extra, *[n for n in types if n in cols]], years, "year", "value"))
    if not parts:
        raise ValueError(f"no file below {path} has a header with the column hour")
    long = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return long.withColumn("year", F.col("year").cast("int"))


def read_hour_columns_csv(spark: SparkSession, path: str, keys: list[str], prefix: str = "t",
                          value_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Planning-model files with columns ``t1`` .. ``t24`` -> rows ``(*keys, hour 0..23, value)``."""
    hours = [f"{prefix}{i}" for i in range(1, 25)]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys]
                          + [T.StructField(h, value_type) for h in hours])
    wide = spark.read.option("header", True).schema(schema).csv(path)
    extra = [c for c in wide.columns if c not in schema.fieldNames()]
    long = wide.unpivot([*extra, *keys], hours, "slot", "value")
    return long.select(*extra, *keys, (F.regexp_extract("slot", r"(\d+)$", 1).cast("int") - 1).alias("hour"),
                       "value")


def read_plant_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Folder of plant files (``<plant>.csv``: a ``month`` column and one column per year) ->
    rows ``(plant, year, month, value_mw)``; the plant is the file name without ``.csv``, trimmed.

    Files may carry different years.
    """
    parts = []
    for cols, files in by_header(spark, path, "month"):
        years = [c for c in cols if YEAR.match(c)]
        schema = T.StructType([T.StructField(c, T.DoubleType() if c in years else T.IntegerType()) for c in cols])
        wide = read_files(spark, path, schema, files).withColumn("file_name", F.regexp_extract("file", r"([^/]+)$", 1))
        parts.append(wide.unpivot(["file_name", "month"], years, "year", "value_mw"))
    if not parts:
        return spark.createDataFrame([], "plant string, year int, month int, value_mw double")
    long = reduce(DataFrame.unionByName, parts)
    # File names come URI-encoded; a literal '+' is kept as it is.
    name = F.url_decode(F.regexp_replace("file_name", r"\+", "%2B"))
    return long.select(F.trim(F.regexp_extract(name, r"^(.*)\.csv$", 1)).alias("plant"),
                       F.col("year").cast("int").alias("year"), "month", "value_mw")
