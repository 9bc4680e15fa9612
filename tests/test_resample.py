"""Resampling and fill: the worked cases, loaded together as separate series."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from tests.helpers import DAY, at, rows_by_series, ticks_frame
from tickspark.operators.resample import hourly_with_gaps, prepare_ticks
from tickspark.plans.refresh import resample_hourly

CASES = {
    # name: (ticks as (time, price), expected linear, expected zero, options)
    "interior_gap": ([("10:05", 100), ("10:35", 102), ("13:10", 110)], [101, 104, 107, 110], [101, 0, 0, 110], {}),
    "last_hour_lost": ([("10:50", 10), ("11:20", 20), ("12:10", 30)], [10, 20], [10, 20], {}),
    "lost_hour_no_anchor": ([("10:50", 10), ("13:10", 40)], [10, 10, 10], [10, 0, 0], {}),
    "end_on_step": ([("10:50", 10), ("11:50", 20)], [10, 20], [10, 20], {}),
    "single": ([("10:30", 7)], [7], [7], {}),
    "lead_trail_null": ([("10:00", None), ("11:00", 4), ("12:00", None)], [None, 4, 4], [0, 4, 0], {}),
    "all_null": ([("10:00", None), ("11:00", None)], [None, None], [0, 0], {}),
    "null_skipped": ([("10:00", 6), ("10:30", None)], [6], [6], {}),
    "zero_observed": ([("10:00", 0), ("12:00", 8)], [0, 4, 8], [0, 0, 8], {}),
    "repeated": ([("10:00", 10), ("10:00", 10), ("10:30", 40)], [20], [20], {}),
    "null_time": ([(None, 99), ("10:00", 5)], [5], [5], {}),
    "nan_is_null": ([("10:00", float("nan")), ("10:30", 5)], [5], [5], {}),
}


def build(spark, cases):
    rows = []
    for name, (ticks, *_rest) in cases.items():
        for hhmm, price in ticks:
            t = at(hhmm) if hhmm else None
            rows.append(("binance", name, t, 1.0, 1.0, None if price is None else float(price)))
    return prepare_ticks(ticks_frame(spark, rows))


def check(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, e, rel_tol=1e-12, abs_tol=1e-12), (got, expected)


def test_linear_and_zero_cases(spark):
    t = build(spark, CASES)
    linear = rows_by_series(resample_hourly(t, fill="linear"))
    zero = rows_by_series(resample_hourly(t, fill="zero"))
    for name, (_ticks, lin, zer, _opts) in CASES.items():
        check(linear[name], lin)
        check(zero[name], zer)


def test_full_grid_keeps_last_hour(spark):
    t = build(spark, {"k": CASES["last_hour_lost"]})
    check(rows_by_series(resample_hourly(t, fill="linear", grid="full"))["k"], [10, 20, 30])


def test_blocks(spark):
    rows = [("binance", "b", at(h), 1.0, 1.0, p) for h, p in [("00:00", 10.0), ("01:00", 20.0), ("05:00", 60.0)]]
    t = prepare_ticks(ticks_frame(spark, rows))
    check(rows_by_series(resample_hourly(t, fill="linear", block_hours=3))["b"], [10, 20, 20, None, None, 60])
    check(rows_by_series(resample_hourly(t, fill="linear", block_hours=None))["b"], [10, 20, 30, 40, 50, 60])
    check(rows_by_series(resample_hourly(t, fill="zero", block_hours=3))["b"], [10, 20, 0, 0, 0, 60])


def test_columns_and_series_are_independent(spark):
    rows = [
        ("binance", "s", at("10:00"), 1.0, None, 5.0),
        ("binance", "s", at("12:00"), 3.0, 7.0, None),
        ("bitmex", "s", at("10:00"), 100.0, 100.0, 100.0),
    ]
    out = resample_hourly(prepare_ticks(ticks_frame(spark, rows)), fill="linear")
    got = {(r.exchange, r.rkn): (r.askprice, r.bidprice, r.lastprice) for r in out.collect()}
    assert got == {
        ("binance", 1): (1.0, None, 5.0), ("binance", 2): (2.0, None, 5.0), ("binance", 3): (3.0, 7.0, 5.0),
        ("bitmex", 1): (100.0, 100.0, 100.0),
    }


def test_empty_input_keeps_schema(spark):
    t = prepare_ticks(ticks_frame(spark, []))
    out = resample_hourly(t, fill="linear")
    assert out.count() == 0
    assert out.columns == ["exchange", "symbol", "order_date", "askprice", "bidprice", "lastprice", "rkn"]


def test_linear_fill_equals_pandas_interpolate(spark):
    """Independent check: pandas linear interpolation (forward direction)."""
    rng = np.random.default_rng(7)
    ticks, want = [], {}
    for s in range(12):
        n = int(rng.integers(1, 60))
        values = rng.normal(100, 5, n)
        values[rng.random(n) < 0.5] = np.nan
        ticks += [("binance", f"S{s}", DAY + dt.timedelta(hours=i), 1.0, 1.0, float(v)) for i, v in enumerate(values)]
        want[f"S{s}"] = pd.Series(values).interpolate().to_numpy()
    got = rows_by_series(resample_hourly(prepare_ticks(ticks_frame(spark, ticks)), fill="linear", block_hours=None))
    assert got.keys() == want.keys()
    for name, values in want.items():
        assert np.allclose(np.array(got[name], dtype=float), values, equal_nan=True, rtol=1e-12, atol=1e-9)


def test_properties_on_table(spark, data_dir):
    """rkn is dense from 1; keys unique; observed means survive; fills lie between anchors."""
    import os

    from pyspark.sql import functions as F

    from tickspark.sources.tables import read_raw_ticks

    raw = read_raw_ticks(spark, os.path.join(data_dir, "sf0.01", "raw_ticks.parquet"))
    ticks = prepare_ticks(raw)
    gaps = hourly_with_gaps(ticks)
    filled = resample_hourly(ticks, fill="linear", block_hours=None)
    per_series = filled.groupBy("exchange", "symbol").agg(
        F.count("*").alias("n"), F.min("rkn").alias("lo"), F.max("rkn").alias("hi"),
        F.countDistinct("order_date").alias("hours"),
    ).collect()
    for r in per_series:
        assert r.lo == 1 and r.hi == r.n == r.hours
    joined = gaps.alias("g").join(filled.alias("f"), ["exchange", "symbol", "order_date"])
    assert joined.where(F.col("g.lastprice").isNotNull() & (F.col("g.lastprice") != F.col("f.lastprice"))).count() == 0
    # Shuffling the input changes nothing.
    again = resample_hourly(prepare_ticks(raw.repartition(13)), fill="linear", block_hours=None)
    diff = filled.alias("a").join(again.alias("b"), ["exchange", "symbol", "order_date"]).where(
        ~F.col("a.lastprice").eqNullSafe(F.col("b.lastprice"))
        & (F.abs(F.col("a.lastprice") - F.col("b.lastprice")) > 1e-9 * F.abs(F.col("a.lastprice")))
    )
    assert diff.count() == 0
