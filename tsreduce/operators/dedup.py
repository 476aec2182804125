"""Latest-delivery-wins reduction of repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsreduce.functions.columns import nan_to_null


def spread(df: DataFrame, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows out by ``keys``, whose hash is added as ``dealt``.

    Windows that are partitioned by ``dealt`` and any columns then need no other shuffle, which coordinates alone would cause:
    they are compared in a normal form. The number of partitions grows with the table ``landed``. Deliveries compress
    well, so partitions put together by their compressed size would need gigabytes for one sort.
    """
    return df.withColumn("dealt", F.xxhash64(*keys)).repartition(8 * landed.rdd.getNumPartitions(), "dealt")


def latest_delivery(df: DataFrame, keys: Sequence[str], value: str = "value",
                    loaded_at: str = "loaded_at") -> DataFrame:
    """One row per key: the latest ``loaded_at``; on equal ``loaded_at`` the larger value, with
    null and NaN losing. NaN becomes null. Adds ``n_deliveries`` (input rows of the key).

    One shuffle on the full key and a sort within it (a ranking window). A key holds only the
    deliveries of one series-hour, so no key can be hot whatever the dataset sizes; a struct
    ``max`` would need a sort-based aggregation with a second sort before the shuffle.
    """
    v = nan_to_null(F.col(value))
    by_key = Window.partitionBy(*keys)
    order = by_key.orderBy(F.col(loaded_at).desc(), v.isNotNull().desc(), v.desc())
    ranked = df.select(*keys, v.alias(value), F.col(loaded_at).alias(loaded_at),
                       F.row_number().over(order).alias("_rank"),
                       F.count(F.lit(1)).over(by_key).alias("n_deliveries"))
    return ranked.filter(F.col("_rank") == 1).select(*keys, value, loaded_at, "n_deliveries")
