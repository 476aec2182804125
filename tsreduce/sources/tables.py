"""Access to the landed Parquet tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the types of the DataFrame that was written there.

    Without them, partition folders such as ``dataset=007`` would come back as numbers.
    """
    return written.sparkSession.read.schema(written.schema).parquet(path)
