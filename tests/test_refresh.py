"""Refresh of the stored table: the worked refresh cases, idempotence, partition scope."""

import datetime as dt
import os
import shutil

import pytest

from tests.helpers import at, ticks_frame
from tickspark.jobs import refresh as jobs
from tickspark.operators.resample import prepare_ticks
from tickspark.plans import replacement
from tickspark.plans.refresh import HourlyStore, refresh_hourly
from tickspark.schemas import STORED_HOURLY

BASE = [("10:05", 100.0), ("10:35", 102.0), ("13:10", 110.0)]


def stored_rows(spark):
    rows = [("binance", "S", at(f"{h}:00"), p, p, p, k, 1)
            for k, (h, p) in enumerate([(10, 101.0), (11, 104.0), (12, 107.0), (13, 110.0)], start=1)]
    # A series without ticks, stored twice by two runs (made up for the test).
    rows += [("bitmex", "OTHER", at("09:00"), 5.0, 5.0, 5.0, 1, 1), ("bitmex", "OTHER", at("09:00"), 6.0, 6.0, 6.0, 1, 3)]
    return spark.createDataFrame(rows, STORED_HOURLY)


def run(spark, workdir, extra):
    store = HourlyStore(spark, os.path.join(workdir, "store"))
    store.start_from(stored_rows(spark))
    ticks = [("binance", "S", at(h), p, p, p) for h, p in BASE + extra]
    refresh_hourly(store, prepare_ticks(ticks_frame(spark, ticks)), 4)
    got = {(r.symbol, r.order_date.hour): (round(r.lastprice, 9), r.rkn, r.run_id)
           for r in store.read().collect()}
    return store, got


@pytest.mark.parametrize("extra, expected", [
    ([], {10: (101, 1), 11: (104, 2), 12: (107, 3), 13: (110, 4)}),
    ([("13:40", 116.0)], {10: (101, 1), 11: (105, 2), 12: (109, 3), 13: (113, 4)}),
    ([("11:30", 120.0)], {10: (101, 1), 11: (120, 2), 12: (115, 3), 13: (110, 4)}),
    ([("08:40", 81.0)], {8: (81, 1), 9: (91, 2), 10: (101, 3), 11: (101, 4), 12: (101, 5), 13: (110, 4)}),
])
def test_refresh_cases(spark, workdir, extra, expected):
    _store, got = run(spark, workdir, extra)
    series = {h: (p, k) for (s, h), (p, k, _r) in got.items() if s == "S"}
    assert series == expected
    # The series without ticks keeps its newest stored row only.
    assert got[("OTHER", 9)] == (6.0, 1, 3)


def test_new_earliest_tick_keeps_old_hour_run(spark, workdir):
    _store, got = run(spark, workdir, [("08:40", 81.0)])
    assert got[("S", 13)][2] == 1 and got[("S", 12)][2] == 4


def test_rerun_is_idempotent_and_scoped(spark, workdir):
    store, first = run(spark, workdir, [("13:40", 116.0)])
    other = os.path.join(store.path, "exchange=bitmex", "symbol=OTHER")
    before = sorted((f, os.path.getmtime(os.path.join(other, f))) for f in os.listdir(other))
    ticks = [("binance", "S", at(h), p, p, p) for h, p in BASE + [("13:40", 116.0)]]
    # The same run started again, and a later run over the same ticks.
    refresh_hourly(store, prepare_ticks(ticks_frame(spark, ticks)), 4)
    again = {(r.symbol, r.order_date.hour): (round(r.lastprice, 9), r.rkn, r.run_id) for r in store.read().collect()}
    assert again == first
    refresh_hourly(store, prepare_ticks(ticks_frame(spark, ticks)), 5)
    later = {(r.symbol, r.order_date.hour): (round(r.lastprice, 9), r.rkn) for r in store.read().collect()}
    assert later == {k: (p, rk) for k, (p, rk, _r) in first.items()}
    after = sorted((f, os.path.getmtime(os.path.join(other, f))) for f in os.listdir(other))
    assert before == after
    keys = [(r.symbol, r.order_date) for r in store.read().collect()]
    assert len(keys) == len(set(keys))


def test_stored_table_is_partitioned(spark, workdir):
    store, _ = run(spark, workdir, [])
    folders = sorted(f for f in os.listdir(store.path) if not f.startswith(("_", ".")))
    assert folders == ["exchange=binance", "exchange=bitmex"]
    assert os.listdir(os.path.join(store.path, "exchange=binance")) == ["symbol=S"]


def test_hour_timestamps_are_naive_utc(spark, workdir):
    _store, got = run(spark, workdir, [])
    assert all(isinstance(k[1], int) for k in got)
    assert dt.datetime(2021, 12, 14, 10) == at("10:00")


def test_listed_series_only(spark, workdir):
    """A refresh restricted to a key list leaves other series' partitions alone."""
    store = HourlyStore(spark, os.path.join(workdir, "store"))
    store.start_from(stored_rows(spark))
    ticks = [("binance", "S", at(h), p, p, p) for h, p in BASE] + [("bitmex", "OTHER", at("09:10"), 1.0, 1.0, 1.0)]
    other = os.path.join(store.path, "exchange=bitmex", "symbol=OTHER")
    before = sorted((f, os.path.getmtime(os.path.join(other, f))) for f in os.listdir(other))
    listed = spark.createDataFrame([("binance", "S"), ("binance", "S"), ("binance", "NONE")],
                                   "exchange string, symbol string")
    refresh_hourly(store, prepare_ticks(ticks_frame(spark, ticks)), 4, only_series=listed)
    after = sorted((f, os.path.getmtime(os.path.join(other, f))) for f in os.listdir(other))
    assert before == after
    got = {(r.symbol, r.order_date.hour): (r.lastprice, r.run_id) for r in store.read().collect()}
    assert got[("OTHER", 9)] == (6.0, 3)
    assert got[("S", 11)] == (104.0, 4)


def test_stopped_refresh_loses_nothing(spark, workdir, monkeypatch):
    """A refresh that stops after a series' old folder is gone is completed by the next run."""
    extra = [("08:40", 81.0)]  # the stored hour 13:00 is on no new grid: only the store has it
    _store, want = run(spark, os.path.join(workdir, "whole"), extra)
    store = HourlyStore(spark, os.path.join(workdir, "stopped", "store"))
    store.start_from(stored_rows(spark))
    ticks = prepare_ticks(ticks_frame(spark, [("binance", "S", at(h), p, p, p) for h, p in BASE + extra]))

    def stop(rows, table, *_):
        shutil.rmtree(os.path.join(table, "exchange=binance", "symbol=S"))
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(replacement, "_overwrite", stop)
        with pytest.raises(InterruptedError):
            refresh_hourly(store, ticks, 4)
    assert store.read().where("symbol = 'S'").count() == 0
    refresh_hourly(store, ticks, 4)
    got = {(r.symbol, r.order_date.hour): (round(r.lastprice, 9), r.rkn, r.run_id) for r in store.read().collect()}
    assert got == want
    # What was completed once is not applied again over later rows.
    refresh_hourly(store, ticks, 5)
    assert {r.run_id for r in store.read().where("symbol = 'S' and rkn = 1").collect()} == {5}


def test_compaction_in_place(spark, workdir):
    store = HourlyStore(spark, os.path.join(workdir, "store"))
    stored_rows(spark).write.partitionBy("exchange", "symbol").parquet(store.path)
    assert store.read().where("symbol = 'OTHER'").count() == 2
    store.compact()
    assert [(r.lastprice, r.run_id) for r in store.read().where("symbol = 'OTHER'").collect()] == [(6.0, 3)]
    assert store.read().count() == 5


def test_runs_build_on_a_named_table(spark, workdir, data_dir):
    root, path = os.path.join(data_dir, "sf0.001"), os.path.join(workdir, "hourly")
    first = {r.run_id for r in jobs.hourly_refresh(spark, root, store=path).select("run_id").distinct().collect()}
    rows = jobs.hourly_refresh(spark, root, store=path)
    second = {r.run_id for r in rows.select("run_id").distinct().collect()}
    assert max(second) == max(first) + 1
    assert rows.count() == rows.select("exchange", "symbol", "order_date").distinct().count()
