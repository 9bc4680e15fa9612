"""Validation, profiling, freshness and lateness on built rows."""

import datetime as dt

from tests.helpers import at, ticks_frame
from tickspark.operators import quality

NAN = float("nan")
L1, L2 = dt.datetime(2021, 12, 14, 20), dt.datetime(2021, 12, 20)


def test_validation_reasons(spark):
    rows = [
        ("binance", "S", None, 1.0, 1.0, 1.0, L1),
        ("binance", "S", dt.datetime(1970, 1, 1), 1.0, 1.0, 1.0, L1),
        ("binance", "S", at("10:00"), NAN, None, NAN, L1),
        ("binance", "S", at("10:00"), NAN, 2.0, None, L1),
        ("binance", "S", at("10:00"), NAN, 2.0, None, L1),
    ]
    out = quality.validate_ticks(ticks_frame(spark, rows), at("00:00"), at("23:00")).collect()
    assert [r.reason for r in out] == ["null_time", "out_of_range", "no_price", None, None]
    assert out[3].askPrice is None and out[3].bidPrice == 2.0


def test_tick_quality_counts(spark):
    rows = [
        ("binance", "S", at("10:00"), NAN, 1.0, 1.0, L1),
        ("binance", "S", at("10:00"), NAN, 1.0, 1.0, L1),
        ("binance", "S", at("10:00"), 2.0, None, 1.0, L1),
        ("binance", "S", None, 2.0, 1.0, None, L1),
        ("binance", "S", None, 2.0, 1.0, None, L1),
    ]
    r = quality.tick_quality(ticks_frame(spark, rows)).first()
    assert tuple(r)[2:] == (5, 2, 2, 2, 2, 1, 2)


def test_stale_and_late(spark):
    rows = [
        ("binance", "S", at("10:00"), 1.0, 1.0, 1.0, L1),
        ("binance", "S", at("12:00"), 1.0, 1.0, 1.0, L2),
        ("binance", "S", at("09:00"), 1.0, 1.0, 1.0, L2),
        ("bitmex", "X", at("11:00"), 1.0, 1.0, 1.0, L1),
    ]
    t = ticks_frame(spark, rows)
    stale = {r.symbol: (r.last_tick.hour, r.age_hours, r.stale) for r in quality.stale_series(t, at("13:00"), 1).collect()}
    assert stale == {"S": (12, 1.0, False), "X": (11, 2.0, True)}
    late = [tuple(r) for r in quality.late_tick_impact(t, dt.datetime(2021, 12, 15)).collect()]
    assert late == [("binance", "S", 2, 2, at("09:00"), True)]


def test_watchlist_coverage(spark):
    inst = spark.createDataFrame(
        [(1, "binance", "S", "S", "USDT", True, at("00:00"), None), (2, "bitmex", "Q", "Q", "USD", False, at("00:00"), None)],
        "instrument_id bigint, exchange string, symbol string, base_asset string, quote_asset string, "
        "on_watchlist boolean, listed_at timestamp_ntz, delisted_at timestamp_ntz")
    t = ticks_frame(spark, [("binance", "S", at("10:00"), 1.0, 1.0, 1.0, L1), ("bitmex", "X", None, 1.0, 1.0, 1.0, L1)])
    got = {(r.exchange, r.symbol): tuple(r)[2:] for r in quality.watchlist_coverage(t, inst).collect()}
    assert got == {
        ("binance", "S"): (True, True, 1, at("10:00"), at("10:00")),
        ("bitmex", "Q"): (True, False, 0, None, None),
        ("bitmex", "X"): (False, False, 0, None, None),
    }
