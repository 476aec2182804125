"""Joins against lookup tables derived from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``df`` to a lookup table derived from the data.

    No hint is given: the planner broadcasts the lookup only when its measured size is below
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks it with the real
    shuffle statistics at run time) and falls back to a shuffled join beyond it.
    """
    return df.join(dim, on=on, how=how)
