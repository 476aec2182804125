"""The flattest hourly release of a reservoir over one year.

Summed releases must stay in a tube: above what overfills the storage, below what empties it. The
tube is first narrowed to places from which the year can still end as it began with releases
between their hourly floor and the capacity; if it is empty anywhere, no schedule exists. A linear
program then finds the best storage at the start and at the end of each block of the year. Between
these, a level is held for as long as the tube allows, raised to the floor in peak hours, and
changed only where the tube forces it, like a string pulled taut.
"""

from __future__ import annotations

import sys

import numpy as np

from pyspark import cloudpickle

from tsreduce.operators.least_rough import block_ends, least_rough_levels

# Ship this module's functions to the Python workers by value, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tube(inflow: np.ndarray, floor: np.ndarray, capacity: float, least: float, most: float, levels: np.ndarray | None = None):
    """Lower and upper bound of (released so far - storage at the start) after each hour, and its
    value at the start; None if no schedule exists. ``levels``, storage after each hour, sets the
    storage at the start and at block ends; without it the middle of the possible starts is taken."""
    total, water = inflow.sum(), np.cumsum(inflow)
    low, high = water - most, water - least
    if levels is not None:
        ends = block_ends(len(inflow))
        low[ends] = high[ends] = water[ends] - np.clip(levels[ends], least, most)
    down, up = np.cumsum(floor), capacity * np.arange(1, len(inflow) + 1)
    slack = 1e-9 * max(1.0, abs(total), abs(most))
    reach_high = up + np.minimum.accumulate(high - up)
    reach_low = down + np.maximum.accumulate(low - down)
    first = max(-most, (reach_low - up).max(), reach_low[-1] - total)
    last = min(-least, (reach_high - down).min(), reach_high[-1] - total)
    if (reach_low > reach_high + slack).any() or first > last + slack or not down[-1] - slack <= total <= up[-1] + slack or (floor > capacity).any():
        return None
    start = (first + last) / 2 if levels is None else float(np.clip(-levels[-1], first, last))
    high, low = np.minimum(reach_high, start + up), np.maximum(reach_low, start + down)
    high[-1] = low[-1] = start + total
    high = np.minimum(high, down + np.minimum.accumulate((high - down)[::-1])[::-1])
    low = np.maximum(low, up + np.maximum.accumulate((low - up)[::-1])[::-1])
    return None if (low > high + slack).any() else (low, np.maximum(low, high), start)


def roughness(values: np.ndarray) -> float:
    """Changes from hour to hour, and between the sums of four equal blocks."""
    blocks = np.bincount(np.arange(len(values)) // -(-len(values) // 4), values)
    return float(np.abs(np.diff(values)).sum() + np.abs(np.diff(blocks)).sum())


def flattest_release(inflow: np.ndarray, floor: np.ndarray, capacity: float, least: float, most: float):
    """Hourly releases and the storage after each hour; None if no schedule exists.

    The storage at the start is free. No schedule is smoother by more than 1 %.
    """
    found = tube(inflow, floor, capacity, least, most)
    if found is None:
        return None
    if len(inflow) < 2:
        return inflow, np.full(len(inflow), float(least))
    even = np.full(len(inflow), inflow.mean())
    drift = np.cumsum(inflow - even)
    if len(even) % 4 == 0 and (even >= floor).all() and even[0] <= capacity and np.ptp(drift) <= most - least:
        return even, drift + least - drift.min()
    with np.errstate(all="ignore"):  # limits without room end the search by a division by zero
        levels, bound = least_rough_levels(inflow, floor, capacity, least, most)
    taut = _pulled(inflow, floor, capacity, tube(inflow, floor, capacity, least, most, levels) or found)
    if roughness(taut[0]) <= 1.005 * bound:
        return taut
    # Between the fixed points a bend may be worth it for the floors: take the program's own releases.
    release = np.clip(inflow + np.roll(levels, 1) - levels, floor, capacity)
    missing = inflow.sum() - release.sum()
    room = capacity - release if missing > 0 else release - floor
    release = release + missing * room / max(room.sum(), 1e-300)
    return min(taut, (release, levels[-1] + np.cumsum(inflow - release)), key=lambda x: roughness(x[0]))


def _pulled(inflow: np.ndarray, floor: np.ndarray, capacity: float, found: tuple[np.ndarray, np.ndarray, float]):
    low, high, now = found
    start, n, at, release = now, len(inflow), 0, np.empty(len(inflow))
    slack = 4e-15 * float(np.abs(high).max()) + 1e-9  # rounding of the running sums
    while at < n:
        below, above = 0.0, capacity
        ends = [n, n]  # hours after which the level just below and just above leaves the tube
        reach = min(n, at + 256)
        for _ in range(60):
            level = (below + above) / 2
            while True:
                path = now + np.cumsum(np.clip(level, floor[at:reach], capacity))
                out = np.flatnonzero((path > high[at:reach] + slack) | (path < low[at:reach] - slack))
                if len(out) or reach == n:
                    break
                reach = min(n, at + 4 * (reach - at))
            if not len(out):
                ends = [n, n]
                break
            hour = at + int(out[0])
            if path[out[0]] > high[hour]:
                above, ends[1] = level, hour
            else:
                below, ends[0] = level, hour
        stop = min(min(ends) + 1, n)
        release[at:stop] = np.clip(level, floor[at:stop], capacity)
        reached = now + release[at:stop].sum()
        now = float(np.clip(reached, low[stop - 1], high[stop - 1]))
        at = stop
    return release, np.cumsum(inflow - release) - start
