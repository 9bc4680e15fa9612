"""The single-pass resampler against a plain-Python statement of the rules.

Random series with NULL and NaN prices, repeated tick times, NULL times,
long outages and small blocks are resampled together in one Spark job and
compared with a direct loop over each series' grid.
"""

import datetime as dt
import math
import random

import pytest

from tests.helpers import ticks_frame
from tickspark.operators.resample import prepare_ticks
from tickspark.plans.refresh import new_hourly_rows, resample_hourly

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 1, 5)


def floor_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def brute_force(ticks, grid, fill, block):
    """ticks: list of (datetime or None, price or None or NaN) for one series."""
    timed = [(t, None if (p is None or (isinstance(p, float) and math.isnan(p))) else p)
             for t, p in ticks if t is not None]
    if not timed:
        return []
    lo, hi = min(t for t, _ in timed), max(t for t, _ in timed)
    if grid == "stepped":
        n = int((hi - lo) // HOUR) + 1
        hours = [floor_hour(lo + k * HOUR) for k in range(n)]
    else:
        start, stop = floor_hour(lo), floor_hour(hi)
        hours = [start + k * HOUR for k in range(int((stop - start) // HOUR) + 1)]
    sums = {}
    for t, p in timed:
        if p is not None:
            s = sums.setdefault(floor_hour(t), [0.0, 0])
            s[0] += p
            s[1] += 1
    means = [sums[h][0] / sums[h][1] if h in sums else None for h in hours]
    if fill == "none":
        return means
    if fill == "zero":
        return [0.0 if m is None else m for m in means]
    out = []
    for i, m in enumerate(means):
        rkn = i + 1
        if m is not None:
            out.append(m)
            continue
        blk = (rkn - 1) // block if block else 0
        same = (lambda k: ((k - 1) // block if block else 0) == blk)
        prev = next((j + 1 for j in range(i - 1, -1, -1) if means[j] is not None), None)
        nxt = next((j + 1 for j in range(i + 1, len(means)) if means[j] is not None), None)
        prev = prev if prev is not None and same(prev) else None
        nxt = nxt if nxt is not None and same(nxt) else None
        if prev is None:
            out.append(None)
        elif nxt is None:
            out.append(means[prev - 1])
        else:
            pv, nv = means[prev - 1], means[nxt - 1]
            out.append(pv + (nv - pv) * (rkn - prev) / (nxt - prev))
    return out


def random_series(rng):
    ticks = []
    t = T0 + dt.timedelta(minutes=rng.randrange(0, 60), seconds=rng.randrange(60))
    for _ in range(rng.randrange(1, 25)):
        gap = rng.choice([0, 0, 5, 30, 60, 90, 240, 600, 3000])
        t = t + dt.timedelta(minutes=gap, seconds=rng.randrange(60))
        r = rng.random()
        price = None if r < 0.2 else float("nan") if r < 0.3 else round(rng.uniform(1, 100), 3)
        ticks.append((t, price))
        if rng.random() < 0.15:
            ticks.append((t, price))  # a repeated tick counts again
    if rng.random() < 0.2:
        ticks.append((None, 5.0))
    rng.shuffle(ticks)
    return ticks


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("grid, fill, block", [
    ("stepped", "linear", 7), ("stepped", "linear", None), ("full", "linear", None),
    ("stepped", "zero", 1000), ("stepped", "none", 1000), ("full", "linear", 3),
])
def test_against_brute_force(spark, grid, fill, block):
    rng = random.Random(f"{grid}-{fill}-{block}")
    series = {f"S{i}": random_series(rng) for i in range(300)}
    rows = [("binance", s, t, p, p, p) for s, ticks in series.items() for t, p in ticks]
    out = resample_hourly(prepare_ticks(ticks_frame(spark, rows)), fill=fill, grid=grid, block_hours=block)
    got = {}
    for r in out.collect():
        got.setdefault(r.symbol, []).append((r.rkn, r.lastprice, r.askprice))
    for s, ticks in series.items():
        want = brute_force(ticks, grid, fill, block)
        have = sorted(got.get(s, []))
        assert [k for k, _, _ in have] == list(range(1, len(want) + 1)), s
        for (k, last, ask), w in zip(have, want):
            assert close(last, w) and close(ask, w), (s, k, last, w)


def test_refresh_rows_follow_exchange_policy(spark):
    rng = random.Random(11)
    series = {f"S{i}": random_series(rng) for i in range(100)}
    rows = [(ex, s, t, p, p, p) for s, ticks in series.items() for ex in ("binance", "bitmex") for t, p in ticks]
    out = new_hourly_rows(prepare_ticks(ticks_frame(spark, rows)), 9, block_hours=5)
    got = {}
    for r in out.collect():
        got.setdefault((r.exchange, r.symbol), []).append((r.rkn, r.lastprice, r.run_id))
    for s, ticks in series.items():
        for ex, fill in (("binance", "linear"), ("bitmex", "zero")):
            want = brute_force(ticks, "stepped", fill, 5)
            have = sorted(got[(ex, s)])
            assert all(run == 9 for _, _, run in have)
            assert all(close(v, w) for (_, v, _), w in zip(have, want)) and len(have) == len(want)
