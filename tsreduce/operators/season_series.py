"""The hourly series of a season in few rows: every feature, and the centred product of every two.

Products number half the square of the features. As one row for each pair and hour they would be by far
the largest table of a job, so a season's features come together as arrays and each task makes the
products that it needs itself. Seasons of many features are dealt out in blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsreduce.operators.deviations import numbered

# Ship this module's functions to the Python workers by value, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_OF_SEASON = ["dataset", "season", "feature"]
HOURS = 31 * 24  # places of a season's array: day by day, hour by hour
TOGETHER = 1_000_000  # hourly rows that a task holds at a time


def place():
    return (F.col("day") - 1) * 24 + F.col("hour")


def season_arrays(hourly: DataFrame, value: str = "value") -> DataFrame:
    """One row per (dataset, season, feature): the ``places`` in the season that have a value, and the ``values``.

    Tasks put the rows of a series together by number before they are shuffled: ``collect_list`` would sort whole hourly rows.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            found, size = [*found, batch], size + batch.num_rows
            if size >= TOGETHER:
                yield together(found)
                found, size = [], 0
        if size:
            yield together(found)

    def together(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        of = numbered([rows[name] for name in SERIES_OF_SEASON])
        order = np.argsort(of, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(of[order]) != 0))
        size = np.diff(np.append(first, len(of)))
        keys = [rows[name].take(pa.array(order[first])).combine_chunks() for name in SERIES_OF_SEASON]
        return pa.RecordBatch.from_arrays([*keys, *(lists(pa.array(rows[name].to_numpy()[order]), size) for name in ("at", "x"))],
                                          names=[*SERIES_OF_SEASON, "places", "values"])

    parts = (hourly.filter(F.col(value).isNotNull()).select(*SERIES_OF_SEASON, place().cast("int").alias("at"), F.col(value).cast("double").alias("x"))
             .mapInArrow(gather, "dataset string, season int, feature string, places array<int>, values array<double>"))
    return (parts.groupBy(*SERIES_OF_SEASON).agg(F.collect_list(F.struct("places", "values")).alias("parts"))
            .select(*SERIES_OF_SEASON, F.flatten("parts.places").alias("places"), F.flatten("parts.values").alias("values")))


def in_blocks(arrays: DataFrame, largest: int) -> DataFrame:
    """Repeat the features of a season for each ``block``; about ``largest`` series are made by those at ``home`` in one."""
    n = F.col("n").cast("double")
    blocks = arrays.groupBy("dataset", "season").agg(F.count("*").alias("n")).select(
        "dataset", "season", F.ceil(n * (n + 1) / 2 / largest).cast("int").alias("blocks"))
    return (arrays.join(blocks, ["dataset", "season"]).withColumn("home", F.pmod(F.hash("feature"), "blocks"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))


def matrix_of(rows: pa.Table) -> np.ndarray:
    """Values of each row by place; NaN where there is none."""
    x, places = np.full((rows.num_rows, HOURS), np.nan), rows["places"].combine_chunks()
    of = np.repeat(np.arange(rows.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
    x[of, places.flatten().to_numpy()] = rows["values"].combine_chunks().flatten().to_numpy()
    return x


def series_from(names: list[str], x: np.ndarray, means: np.ndarray | None, own: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """For each of the ``own`` features its series and its products with all later ones; only the series without ``means``."""
    if means is None:
        for i in own:
            yield [names[i]], x[i:i + 1]
        return
    centred = x - means[:, None]
    for i in own:
        yield [names[i], *(f"{names[i]}_{b}_corr" for b in names[i + 1:])], np.concatenate([x[i:i + 1], centred[i] * centred[i + 1:]])


def _sorted_block(rows: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray | None, np.ndarray]:
    rows = rows.sort_by("feature")
    own = np.flatnonzero(rows["home"].to_numpy() == rows["block"].to_numpy())
    return rows["feature"].to_pylist(), matrix_of(rows), rows["mean"].to_numpy() if "mean" in rows.column_names else None, own


def curves_of(arrays: DataFrame, n_bins: int, largest: int = 10_000) -> DataFrame:
    """Duration curves of all series of ``arrays``; with a ``mean`` of each feature, also those of the products.

    One row per (dataset, feature, season): the range ``lo`` to ``hi``, the season's hours ``above`` each
    threshold, and for each of its ``days`` the hours ``n`` above them.
    """

    def count(rows: pa.Table) -> pa.Table:
        names, x, means, own = _sorted_block(rows)
        found: dict[str, list] = {name: [] for name in ("feature", "lo", "hi", "above", "day", "n", "per")}
        for made, values in series_from(names, x, means, own):
            there = ~np.isnan(values)
            some = there.any(1)
            values, there = values[some], there[some]
            lo, hi = np.nanmin(values, 1, initial=np.inf), np.nanmax(values, 1, initial=-np.inf)
            n = np.empty((len(values), HOURS // 24, n_bins), np.int8)
            for b in range(1, n_bins + 1):  # no comparison holds for NaN
                n[:, :, b - 1] = (values > (lo + (hi - lo) / float(n_bins + 1) * b)[:, None]).reshape(len(values), -1, 24).sum(2, dtype=np.int8)
            days = there.reshape(len(values), -1, 24).any(2)
            found["feature"] += [name for name, has in zip(made, some, strict=True) if has]
            for name, part in (("lo", lo), ("hi", hi), ("above", n.sum(1, dtype=np.int32)), ("day", np.nonzero(days)[1] + 1), ("n", n[days]), ("per", days.sum(1))):
                found[name].append(part)
        lo, hi, above, day, n, per = (np.concatenate(found[name]) if found[name] else np.zeros(0) for name in ("lo", "hi", "above", "day", "n", "per"))
        days = pa.StructArray.from_arrays([pa.array(day, pa.int32()), lists(pa.array(n.reshape(-1), pa.int8()), np.full(len(day), n_bins))], names=["day", "n"])
        size = len(found["feature"])
        return pa.table({"dataset": pa.repeat(rows["dataset"][0], size), "feature": pa.array(found["feature"], pa.string()), "season": pa.repeat(rows["season"][0], size),
                         "lo": pa.array(lo, pa.float64()), "hi": pa.array(hi, pa.float64()), "above": lists(pa.array(above.reshape(-1), pa.int32()), np.full(size, n_bins)),
                         "days": lists(days, per)})

    return in_blocks(arrays, largest).groupBy("dataset", "season", "block").applyInArrow(
        count, "dataset string, feature string, season int, lo double, hi double, above array<int>, days array<struct<day: int, n: array<tinyint>>>")


def hours_of(arrays: DataFrame, kept: DataFrame) -> DataFrame:
    """Hourly rows of the ``kept`` (dataset, feature), base features of ``arrays`` (with a ``mean``) or products of two.

    Products are made season by season in tasks, so no hourly rows are shuffled.
    """

    def write(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        rows, wanted = rows.sort_by("feature"), set(wanted["feature"].to_pylist())
        names, x = rows["feature"].to_pylist(), matrix_of(rows)
        centred = x - rows["mean"].to_numpy()[:, None]
        made = [(name, x[i]) for i, name in enumerate(names) if name in wanted]
        made += [(name, centred[i] * centred[j]) for i, a in enumerate(names) for j, b in enumerate(names[i + 1:], i + 1) if (name := f"{a}_{b}_corr") in wanted]
        values = np.array([values for _, values in made]).reshape(-1, HOURS)
        of, at = np.nonzero(~np.isnan(values))
        size = len(of)
        return pa.table({"dataset": pa.repeat(rows["dataset"][0], size) if size else pa.array([], pa.string()),
                         "feature": pa.array([name for name, _ in made], pa.string()).take(pa.array(of)),
                         "season": pa.repeat(rows["season"][0], size) if size else pa.array([], pa.int32()),
                         "day": pa.array(at // 24 + 1, pa.int32()), "hour": pa.array(at % 24, pa.int32()), "value": pa.array(values[of, at])})

    wanted = kept.join(arrays.select(F.col("dataset"), F.col("season").alias("season")).distinct(), "dataset")
    return arrays.groupBy("dataset", "season").cogroup(wanted.groupBy("dataset", "season")).applyInArrow(
        write, "dataset string, feature string, season int, day int, hour int, value double")


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def hour_scale(names: list[str], x: np.ndarray, means: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each hour over all series; an infinite deviation where all values are equal."""
    every = np.arange(len(names))
    n, total, low, high, squares = np.zeros(HOURS), np.zeros(HOURS), np.full(HOURS, np.inf), np.full(HOURS, -np.inf), np.zeros(HOURS)
    for _, values in series_from(names, x, means, every):
        n += (~np.isnan(values)).sum(0)
        total += np.nansum(values, 0)
        np.fmin(low, np.fmin.reduce(values, 0), out=low)
        np.fmax(high, np.fmax.reduce(values, 0), out=high)
    mean = total / np.maximum(n, 1)
    for _, values in series_from(names, x, means, every):
        squares += np.nansum((values - mean) ** 2, 0)
    # Where all values are equal, rounding of their mean must not count as a deviation.
    return mean, np.where(high > low, np.sqrt(squares / np.maximum(n, 1)), np.inf)


def scaled_vectors_of(arrays: DataFrame, largest: int = 10_000) -> DataFrame:
    """Every hour's values scaled across all series of the dataset, products included: (value - mean) / population deviation.

    One row per (dataset, feature, season) with ``x``, one value for each place of the season; 0 where the
    series has none and where all are equal.
    """

    def scale(rows: pa.Table) -> pa.Table:
        names, x, means, own = _sorted_block(rows)
        mean, deviation = hour_scale(names, x, means)
        made, scaled = [], []
        for own_names, values in series_from(names, x, means, own):
            some = ~np.isnan(values).all(1)
            made += [name for name, has in zip(own_names, some, strict=True) if has]
            scaled.append(np.nan_to_num((values[some] - mean) / deviation))
        flat = np.concatenate(scaled).reshape(-1) if scaled else np.zeros(0)
        return pa.table({"dataset": pa.repeat(rows["dataset"][0], len(made)), "feature": pa.array(made, pa.string()), "season": pa.repeat(rows["season"][0], len(made)),
                         "x": lists(pa.array(flat), np.full(len(made), HOURS))})

    return in_blocks(arrays, largest).groupBy("dataset", "season", "block").applyInArrow(scale, "dataset string, feature string, season int, x array<double>")


def vectors_of(hourly: DataFrame, value: str) -> DataFrame:
    """``value`` of hourly rows as one array ``x`` for each (dataset, feature, season); 0 where there is none."""

    def fill(rows: pa.Table) -> pa.Table:
        x = np.nan_to_num(matrix_of(rows))
        return rows.select(["dataset", "feature", "season"]).append_column("x", lists(pa.array(x.reshape(-1)), np.full(len(x), HOURS)))

    return season_arrays(hourly, value).groupBy("dataset", "season").applyInArrow(fill, "dataset string, feature string, season int, x array<double>")


def in_all_seasons(vectors: DataFrame, names: DataFrame) -> DataFrame:
    """Adds arrays of zeros for the (dataset, feature) of ``names`` in seasons of the dataset in which they have no values."""
    seasons = vectors.select("dataset", "season").distinct()
    absent = names.join(seasons, "dataset").join(vectors.select("dataset", "feature", "season"), ["dataset", "feature", "season"], "left_anti")
    return vectors.unionByName(absent.withColumn("x", F.array_repeat(F.lit(0.0), HOURS)))
