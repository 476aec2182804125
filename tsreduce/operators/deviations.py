"""How far each year of a dataset is from the mean of all its years, hour by hour.

All deliveries of one series in one ``cell`` of the calendar (month, day and hour) must be in the same partition. Each task
then sorts its deliveries as numbers: a window would sort and compare whole rows, which takes several times as long.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to the Python workers by value, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def numbered(columns: Sequence[pa.ChunkedArray]) -> np.ndarray:
    """One number for each row, equal where all ``columns`` are; null counts as a value."""
    number, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        if pa.types.is_floating(column.type):
            column = pa.chunked_array([pa.array(column.to_numpy() + 0.0)])  # -0.0 is 0.0
        own = column.combine_chunks().dictionary_encode(null_encoding="encode")
        both = pa.array(number * len(own.dictionary) + own.indices.to_numpy()).dictionary_encode()
        number, size = both.indices.to_numpy().astype(np.int64), len(both.dictionary)
    return number


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()


def year_deviations(deliveries: DataFrame, series: Sequence[str]) -> DataFrame:
    """Per (dataset, year): summed absolute deviation from the mean of the years, over all series and cells.

    Only the latest delivery of an hour counts; on equal ``loaded_at`` the larger value, with null and NaN losing.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(batch.num_rows for batch in rows):
            return
        table = pa.Table.from_batches(rows)
        value = table["value"].to_numpy().astype(float)  # null is NaN here
        place = numbered([table[name] for name in (*series, "cell")])
        ts, loaded = _whole(table["ts"]), _whole(table["loaded_at"])
        order = np.lexsort((np.where(np.isnan(value), -np.inf, value), ~np.isnan(value), loaded, ts, place))
        order = order[np.append((np.diff(place[order]) != 0) | (np.diff(ts[order]) != 0), True)]
        place, value = place[order], value[order]
        year = ts[order].astype("datetime64[us]").astype("datetime64[Y]").astype(np.int32) + 1970
        there = ~np.isnan(value)
        with np.errstate(invalid="ignore"):  # cells without any value, and infinite ones
            mean = np.bincount(place[there], value[there], place[-1] + 1) / np.bincount(place[there], minlength=place[-1] + 1)
            apart = np.where(there, np.abs(value - mean[place]), 0.0)
        dataset = table["dataset"].take(pa.array(order)).combine_chunks()
        of, first, back = np.unique(numbered([pa.chunked_array([dataset]), pa.chunked_array([pa.array(year)])]), return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays([dataset.take(pa.array(first)), pa.array(year[first].astype(np.int32)), pa.array(np.bincount(back, apart, len(of)))],
                                         names=["dataset", "year", "deviation"])

    return (deliveries.select(*series, "cell", "ts", "loaded_at", "value").mapInArrow(measure, "dataset string, year int, deviation double")
            .groupBy("dataset", "year").agg(F.sum("deviation").alias("deviation")))
