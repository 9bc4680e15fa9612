"""Runs stopped at any write leave the same tables as runs that were not, once started again."""

import datetime as dt
import os
import shutil

import pytest

from tests.helpers import at, ticks_frame
from tests.oracle import diff, duck_frame
from tickspark.jobs import refresh as jobs
from tickspark.plans import replacement
from tickspark.plans.refresh import HourlyStore, refresh_hourly
from tickspark.operators.resample import prepare_ticks
from tickspark.schemas import STORED_HOURLY

KEY = ["exchange", "symbol", "order_date"]
#: Made-up symbols that folder names cannot hold as they are.
SYMBOLS = ["", "~", "~x", "007", "a/b=c", " s ", "É", "É", "100%25", "__HIVE_DEFAULT_PARTITION__", "x:y", "s"]


class Stop(Exception):
    """Ends a run as a lost driver would."""


def stop_at(monkeypatch, module, name, call, halfway=None):
    """Let the ``call``-th call of a function stop the run, after ``halfway`` if given."""
    whole, calls = getattr(module, name), []

    def replaced(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            if halfway:
                halfway(*args)
            raise Stop
        return whole(*args, **kwargs)

    monkeypatch.setattr(module, name, replaced)


def lose_a_series(rows, table, *_):
    """What a stop between removal and arrival leaves: one folder gone, the others old."""
    for exchange in sorted(os.listdir(table)):
        if exchange.startswith("exchange="):
            series = os.path.join(table, exchange)
            shutil.rmtree(os.path.join(series, sorted(os.listdir(series))[0]))
            return


def write_a_part(rows, table, partition_columns, arrange):
    """What a stop during a first import leaves: the folders of some series."""
    rows.where("symbol < 'Q'").write.partitionBy(*partition_columns).mode("append").parquet(table)


def leftovers(path):
    return [f for f in os.listdir(path) if f.startswith("_") and f != "_SUCCESS"]


@pytest.mark.parametrize("call, halfway", [(1, None), (1, write_a_part), (2, None), (2, lose_a_series)])
def test_first_refresh_stopped_and_started_again(spark, workdir, data_dir, monkeypatch, call, halfway):
    """The first overwrite imports the stored hours, the second one puts the refreshed series in place."""
    root, path = os.path.join(data_dir, "sf0.001"), os.path.join(workdir, "hourly")
    with monkeypatch.context() as patched:
        stop_at(patched, replacement, "_overwrite", call, halfway)
        with pytest.raises(Stop):
            jobs.hourly_refresh(spark, root, store=path)
    got = jobs.hourly_refresh(spark, root, store=path).toPandas()
    want = duck_frame(root, jobs.HOURLY_REFRESH_SQL)
    if call == 2:  # the stopped run's rows were completed first, and the next run has a greater id
        got, want = got.drop(columns="run_id"), want.drop(columns="run_id")
    assert not diff(got, want, key=KEY)
    assert not leftovers(path)


def test_symbols_of_any_text_come_back(spark, workdir):
    rows = [(e, s, at("10:00"), float(i), None, 1.0, i, 1) for e in ("binance", "") for i, s in enumerate(SYMBOLS)]
    store = HourlyStore(spark, os.path.join(workdir, "store"))
    store.start_from(spark.createDataFrame(rows, STORED_HOURLY))
    assert sorted(map(tuple, store.read().collect())) == sorted(rows)
    ticks = [(r[0], r[1], at("10:20"), 2.0, 2.0, 2.0) for r in rows]
    refresh_hourly(store, prepare_ticks(ticks_frame(spark, ticks)), 2)
    assert sorted((r.exchange, r.symbol, r.lastprice, r.run_id) for r in store.read().collect()) == sorted(
        (r[0], r[1], 2.0, 2) for r in rows)


CUTOFFS = (dt.datetime(2026, 2, 20), dt.datetime(2026, 7, 1))
