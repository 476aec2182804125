"""Storage levels of the least rough release of a reservoir over one year, with a proof.

The roughness is a sum of absolute values and all limits are linear, so this is a linear program.
An interior point method solves it: each of its steps needs one system whose matrix couples only
hours next to each other, apart from a few rows (year end and block sums). Such a matrix is solved
by eliminating every second pair of hours at once, again and again, in whole-array operations.
The multipliers of the limits give a lower bound of the roughness of any schedule.
"""

from __future__ import annotations

import sys

import numpy as np

from pyspark import cloudpickle

# Ship this module's functions to the Python workers by value, so the package need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def block_ends(n: int) -> np.ndarray:
    """Last hours of the blocks whose sums are compared: four equal ones, the last may be shorter."""
    size = -(-n // 4)
    return np.append(np.arange(size - 1, n - 1, size), n - 1)


class _Chain:
    """Solves symmetric systems whose entries reach at most two places from the diagonal."""

    def __init__(self, main: np.ndarray, next_: np.ndarray, second: np.ndarray):
        n, pairs = len(main), -(-len(main) // 2)
        main, next_, second = (np.append(x, np.full(2 * pairs - len(x), fill)) for x, fill in ((main, 1.0), (next_, 0.0), (second, 0.0)))
        own = np.empty((pairs, 2, 2))
        own[:, 0, 0], own[:, 1, 1], own[:, 0, 1], own[:, 1, 0] = main[::2], main[1::2], next_[::2], next_[::2]
        right = np.zeros((pairs, 2, 2))  # from a pair to the one after it
        right[:, 0, 0], right[:, 1, 1], right[:, 1, 0] = second[::2], second[1::2], next_[1::2]
        self.n, self.levels = n, []
        while len(own) > 1:
            inverse = _inverse(own[1::2])
            before = right[0::2][:len(inverse)]                # even pair -> odd pair after it
            after = right[1::2]                                # odd pair -> even pair after it
            kept = own[0::2].copy()
            down = before @ inverse
            kept[:len(inverse)] -= down @ before.transpose(0, 2, 1)
            up = after.transpose(0, 2, 1) @ inverse            # of the even pair after the odd one
            follow = len(kept) - 1
            kept[1:] -= (up @ after)[:follow]
            link = np.zeros_like(kept)
            link[:follow] = -(down @ after)[:follow]
            self.levels.append((inverse, before, after, down, up))
            own, right = kept, link
        self.last = _inverse(own)

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Solutions for the columns of ``right``."""
        pairs = -(-self.n // 2)
        x = np.zeros((2 * pairs, right.shape[1]))
        x[:self.n] = right
        x, odd = x.reshape(pairs, 2, -1), []
        for inverse, _, _, down, up in self.levels:
            even, out = x[0::2].copy(), x[1::2]
            even[:len(inverse)] -= down @ out
            even[1:] -= (up @ out)[:len(even) - 1]
            odd.append(out)
            x = even
        x = self.last @ x
        for (inverse, before, after, _, _), out in zip(reversed(self.levels), reversed(odd), strict=True):
            known = out - before.transpose(0, 2, 1) @ x[:len(inverse)]
            known[:len(x) - 1] -= after[:len(x) - 1] @ x[1:]
            both = np.empty((len(x) + len(out), 2, x.shape[2]))
            both[0::2], both[1::2] = x, inverse @ known
            x = both
        return x.reshape(2 * pairs, -1)[:self.n]


def _inverse(m: np.ndarray) -> np.ndarray:
    out = np.empty_like(m)
    out[:, 0, 0], out[:, 1, 1], out[:, 0, 1], out[:, 1, 0] = m[:, 1, 1], m[:, 0, 0], -m[:, 0, 1], -m[:, 1, 0]
    return out / (m[:, 0, 0] * m[:, 1, 1] - m[:, 0, 1] * m[:, 1, 0])[:, None, None]


def least_rough_levels(inflow: np.ndarray, floor: np.ndarray, capacity: float, least: float, most: float,
                       gap: float = 1e-3, steps: int = 80) -> tuple[np.ndarray, float]:
    """Storage after each hour (the year starts where it ends) and a lower bound of the roughness.

    Stops when the roughness is within ``gap`` of the bound. Needs a year for which a schedule
    exists; its levels may miss limits by rounding.
    """
    n, ends = len(inflow), block_ends(len(inflow))
    unit = max(float(np.abs(inflow).max()), 1e-9)
    inflow, floor, capacity, least, most = inflow / unit, floor / unit, capacity / unit, least / unit, most / unit
    most, capacity = most + 1e-8, capacity + 1e-8  # room where limits leave none
    blocks = len(ends)

    def release(x):  # linear part of the releases
        return np.roll(x, 1) - x

    def changes(d):  # between hours, then between blocks
        sums = np.diff(np.concatenate([[0.0], np.cumsum(d)[ends]]))
        return np.concatenate([np.diff(d), np.diff(sums)])

    def release_t(y):
        return np.roll(y, -1) - y

    def changes_t(y):
        hours, jumps = y[:n - 1], y[n - 1:]
        sums = np.concatenate([[0.0], jumps]) - np.concatenate([jumps, [0.0]])
        return np.concatenate([[0.0], hours]) - np.concatenate([hours, [0.0]]) + np.repeat(sums, np.diff(np.concatenate([[-1], ends])))

    # Rows that reach over the end of the year or join block ends: kept apart from the chain.
    far = np.zeros((n, blocks + 1))
    far[n - 1, 0] += 1
    far[0, 0] -= 1
    if n > 1:
        for column, place, sign in ((1, 0, 2), (1, 1, -1), (1, n - 1, -1)):
            far[place, column] += sign
    for j in range(blocks - 1):
        for place, sign in ((ends[j], 2), (ends[j + 1], -1), (ends[j - 1] if j else n - 1, -1)):
            far[place, 2 + j] += sign

    def matrix(of_level, of_release, of_change):
        main, next_, second = of_level.copy(), np.zeros(n), np.zeros(n)
        w = of_release[1:]
        main[:-1] += w
        main[1:] += w
        next_[:n - 1] -= w
        w = of_change[1:n - 1]
        main[:n - 2] += w
        main[1:n - 1] += 4 * w
        main[2:] += w
        next_[:n - 2] -= 2 * w
        next_[1:n - 1] -= 2 * w
        second[:n - 2] += w
        chain = _Chain(main, next_, second)
        weights = np.concatenate([of_release[:1], of_change[:1], of_change[n - 1:]])
        rows = far * np.sqrt(weights)
        apart = chain.solve(rows)
        small = np.eye(len(weights)) + rows.T @ apart

        def solve(b):
            near = chain.solve(b[:, None])[:, 0]
            return near - apart @ np.linalg.solve(small, rows.T @ near)
        return solve

    x = np.full(n, (least + most) / 2)
    q0 = changes(inflow)
    u = np.abs(q0 + changes(release(x))) + 1.0

    def rooms(x, u):  # what is left of each limit; all must stay positive
        d = inflow + release(x)
        q = changes(d)
        return np.concatenate([x - least, most - x, d - floor, capacity - d, u - q, u + q])

    cut = np.cumsum([n, n, n, n, n - 1 + blocks - 1])
    def pull(y):  # transposed rows of the levels
        a, b, c, d, e, f = np.split(y, cut)
        return a - b + release_t(c - d + changes_t(f - e))

    z = np.maximum(rooms(x, u), 1.0)
    y = np.concatenate([np.full(4 * n, 0.1), np.full(2 * len(q0), 0.5)])
    best, levels, closest = 0.0, x, np.inf
    for _ in range(steps):  # predictor and corrector after Mehrotra
        short = rooms(x, u) - z
        mean = float(z @ y) / len(z)
        if not mean < 10 * closest:  # rounding has taken over
            break
        closest = min(closest, mean)
        w = y / z
        a, b, c, d, e, f = np.split(w, cut)
        solve = matrix(a + b, c + d, 4 * e * f / (e + f))

        def step(target):
            g = target / z - w * short
            ge, gf = np.split(g, cut)[4:]
            y1, y2 = np.split(y, cut)[4:]
            miss = 1 - y1 - y2
            inner = g.copy()
            inner[cut[3]:] = 0
            both = (gf - ge) + (e - f) * (ge + gf - miss) / (e + f)
            dx = solve(pull(inner) + release_t(changes_t(both)) + pull(y))
            aq = changes(release(dx))
            du = (ge + gf - miss + (e - f) * aq) / (e + f)
            rd = release(dx)
            dz = np.concatenate([dx, -dx, rd, -rd, du - aq, du + aq]) + short
            return dx, du, dz, target / z - w * dz

        def longest(v, dv):
            falling = dv < 0
            return min(1.0, 0.9995 * float((-v[falling] / dv[falling]).min())) if falling.any() else 1.0

        dx, _, dz, dy = step(-z * y)
        if not np.isfinite(dx).all():
            break
        after = float((z + longest(z, dz) * dz) @ (y + longest(y, dy) * dy)) / len(z)
        dx, du, dz, dy = step((after / mean) ** 3 * mean - z * y - dz * dy)
        if not np.isfinite(dx).all():
            break
        along, back = longest(z, dz), longest(y, dy)
        x, u, z, y = x + along * dx, u + along * du, z + along * dz, y + back * dy
        if mean <= closest:
            levels = x
        # Any multipliers prove a bound once the levels' own limits take up what they leave open.
        m = np.split(y, cut)
        share = np.clip(m[4] - m[5], -1, 1)
        cost = changes_t(share)  # roughness >= share @ changes(d) = cost @ d
        reduced = release_t(cost - m[2] + m[3])
        bound = float(cost @ inflow + m[2] @ (floor - inflow) + m[3] @ (inflow - capacity)
                      + np.where(reduced > 0, reduced * least, reduced * most).sum())
        best = max(best, bound)
        value = float(np.abs(changes(inflow + release(x))).sum())
        if value - best <= gap * value + 1e-6 and np.abs(short).max() <= 1e-6:
            break
    return levels * unit, best * unit
