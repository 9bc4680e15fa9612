"""Stored-table operators on built rows, copies and revisions included."""

from tests.helpers import at
from tickspark.operators import stored
from tickspark.schemas import STORED_HOURLY


def frame(spark, rows):
    return spark.createDataFrame(rows, STORED_HOURLY)


ROWS = [
    # (exchange, symbol, order_date, ask, bid, last, rkn, run_id); values made up for the test.
    ("binance", "S", at("10:00"), 1.0, 1.0, 1.0, 1, 1),
    ("binance", "S", at("10:00"), 2.0, 2.0, 2.0, 3, 3),
    ("binance", "S", at("10:00"), 2.0, 2.0, 2.0, 3, 3),
    ("binance", "S", at("10:00"), 5.0, 5.0, 5.0, 2, 2),
    ("binance", "S", at("11:00"), None, None, None, 1, 1),
    ("binance", "S", at("11:00"), None, None, None, 2, 2),
    ("bitmex", "X", at("11:00"), 0.0, 0.0, 0.0, 1, 1),
]


def test_keep_last_takes_newest_run(spark):
    got = {(r.symbol, r.order_date.hour): (r.lastprice, r.rkn, r.run_id) for r in stored.keep_last(frame(spark, ROWS)).collect()}
    assert got == {("S", 10): (2.0, 3, 3), ("S", 11): (None, 2, 2), ("X", 11): (0.0, 1, 1)}


def test_latest_stored_hour(spark):
    got = {r.symbol: (r.order_date.hour, r.run_id) for r in stored.latest_stored_hour(frame(spark, ROWS)).collect()}
    assert got == {"S": (11, 2), "X": (11, 1)}


def test_duplicate_counts(spark):
    got = {r.symbol: tuple(r)[2:] for r in stored.stored_duplicate_hours(frame(spark, ROWS)).collect()}
    # stored_rows, distinct_hours, runs, multi_run_hours, copy_rows
    assert got == {"S": (6, 2, 3, 2, 1), "X": (1, 1, 1, 0, 0)}


def test_revisions(spark):
    got = {(r.symbol, r.order_date.hour): (r.new_run, r.old_run, r.new_lastprice, r.old_lastprice, r.changed)
           for r in stored.stored_hour_revisions(frame(spark, ROWS)).collect()}
    assert got == {("S", 10): (3, 2, 2.0, 5.0, True), ("S", 11): (2, 1, None, None, False)}


def test_daily_means_count_zeros(spark):
    rows = [("bitmex", "X", at("10:00"), 0.0, 0.0, 0.0, 1, 1), ("bitmex", "X", at("11:00"), 4.0, None, 4.0, 2, 1)]
    got = [tuple(r)[2:] for r in stored.daily_means(frame(spark, rows)).collect()]
    assert [(g[1], g[2], g[3], g[4]) for g in got] == [(2, 2.0, 0.0, 2.0)]
