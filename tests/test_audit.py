"""Audits and lookups on small tables; all rows are made up for the tests."""

from tests.helpers import at, ticks_frame
from tickspark.operators.audit import gap_report, stored_vs_new
from tickspark.operators.resample import count_off_grid, hourly_stats, prepare_ticks
from tickspark.operators.stored import series_lookup
from tickspark.plans.refresh import filled_rows
from tickspark.schemas import STORED_HOURLY


def test_gap_report(spark):
    ticks = ticks_frame(spark, [
        # Two empty hours between observations; the last tick's hour is on the grid.
        ("binance", "GAP", at("10:05"), 1.0, 1.0, 1.0), ("binance", "GAP", at("13:10"), 1.0, 1.0, 4.0),
        # The grid steps 10:50, 11:50 and ends there: both ticks of hour 12 are off it.
        ("binance", "LOST", at("10:50"), 1.0, 1.0, 1.0), ("binance", "LOST", at("12:10"), 1.0, 1.0, 2.0),
        ("binance", "LOST", at("12:20"), 1.0, 1.0, 2.0),
        # An hour with a tick but no price counts as empty; nothing comes before it to fill from.
        ("binance", "LATE", at("10:00"), 1.0, 1.0, None), ("binance", "LATE", at("11:00"), 1.0, 1.0, 5.0),
        ("bitmex", "ZERO", at("10:00"), 1.0, 1.0, None), ("bitmex", "ZERO", at("12:00"), 1.0, 1.0, 5.0),
    ])
    hours = count_off_grid(hourly_stats(prepare_ticks(ticks)))
    report = gap_report(filled_rows(hours, unfilled={"observed_lastprice": "lastprice", "ticks_off_grid": "ticks_off_grid"}))
    assert report.columns[2:] == ["grid_hours", "empty_hours", "null_after_fill", "lost_last_hour", "ticks_off_grid"]
    assert {r.symbol: tuple(r)[2:] for r in report.collect()} == {
        "GAP": (4, 2, 0, False, 0), "LOST": (2, 1, 0, True, 2), "LATE": (2, 1, 1, False, 0), "ZERO": (3, 2, 0, False, 0),
    }


def test_stored_and_new_hours_are_compared(spark):
    schema = "exchange string, symbol string, order_date timestamp_ntz, askprice double, bidprice double, lastprice double"
    row = lambda hour, last, ask=1.0: ("binance", "S", at(hour), ask, None, last)
    stored = spark.createDataFrame([row("01:00", 5.0), row("02:00", 5.0), row("03:00", 5.0), row("04:00", None), row("05:00", 0.0)], schema)
    new = spark.createDataFrame(
        [row("02:00", 5.0 + 1e-12), row("03:00", 5.0, ask=2.0), row("04:00", 1.0), row("05:00", 0.0), row("06:00", 7.0)], schema)
    got = {r.order_date.hour: (r.status, r.old_lastprice, r.new_lastprice) for r in stored_vs_new(stored, new).collect()}
    assert got == {
        1: ("only_stored", 5.0, None), 2: ("same", 5.0, 5.0 + 1e-12), 3: ("changed", 5.0, 5.0),
        4: ("changed", None, 1.0), 5: ("same", 0.0, 0.0), 6: ("only_new", None, 7.0),
    }


def test_series_lookup_takes_whole_keys_and_a_half_open_range(spark):
    rows = [(exchange, symbol, at(hour), 1.0, 1.0, 1.0, 1, 1)
            for exchange in ("binance", "bitmex") for symbol in ("A", "B") for hour in ("09:00", "10:00", "11:00")]
    wanted = spark.createDataFrame([("binance", "A"), ("bitmex", "B"), ("bitmex", "B")], "exchange string, symbol string")
    got = series_lookup(spark.createDataFrame(rows, STORED_HOURLY), wanted, at("09:00"), at("11:00")).collect()
    assert sorted((r.exchange, r.symbol, r.order_date.hour) for r in got) == [
        ("binance", "A", 9), ("binance", "A", 10), ("bitmex", "B", 9), ("bitmex", "B", 10)]
