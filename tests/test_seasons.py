"""Derived seasons against every grouping of the months, costed with plain loops."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from conftest import tables

from tsreduce.plans.features import features
from tsreduce.plans.seasons import derive_season_map, groupings


def test_groupings_are_all_unbroken_cuts():
    for k, n in ((1, 1), (2, 66), (4, 495), (12, 1)):
        made = groupings(k)
        assert len(made) == n
        for seasons in made:
            assert seasons[0] == 1 and set(seasons) == set(range(1, k + 1))
            assert sum(a != b for a, b in pairwise([*seasons, seasons[0]])) == (k if k > 1 else 0)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_no_grouping_is_better(spark, size):
    folder, months = tables(size), defaultdict(lambda: defaultdict(list))
    for r in features(spark, folder).filter("value IS NOT NULL").collect():
        months[r.dataset, r.feature][r.season].append(r.value)
    z = defaultdict(list)
    for (dataset, _), own in months.items():
        if len(own) == 12:
            m = np.array([np.mean(own[i]) for i in range(1, 13)])
            z[dataset].append(np.zeros(12) if np.ptp(m) <= 1e-9 * np.abs(m).max() else (m - m.mean()) / m.std())
    got = defaultdict(dict)
    for r in derive_season_map(spark, folder).collect():
        got[r.dataset][r.month] = (r.season, r.cost)
    assert set(got) == set(z) and z
    for dataset, rows in z.items():
        x = np.array(rows)
        cost = {s: sum(((part - part.mean(1, keepdims=True)) ** 2).sum() for i in set(s) if (part := x[:, np.array(s) == i]).size)
                for s in groupings(4)}
        least = min(cost.values())
        want = min(s for s, c in cost.items() if c <= least + 1e-9)
        assert tuple(got[dataset][m][0] for m in range(1, 13)) == want
        assert got[dataset][1][1] == pytest.approx(least)
