"""Approximate and modelled results, checked against brute force."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import at, ticks_frame
from tickspark.jobs.refresh import next_hour_lastprice_forecast
from tickspark.operators import analytics
from tickspark.operators.forecast import next_hour_forecast
from tickspark.sources.tables import read_raw_ticks


def raw(spark, data_dir):
    return read_raw_ticks(spark, os.path.join(data_dir, "sf0.01", "raw_ticks.parquet"))


def test_quantiles_within_rank_error(spark, data_dir):
    r = raw(spark, data_dir)
    got = analytics.daily_price_quantiles(r).toPandas()
    pdf = r.where(F.col("datetime").isNotNull()).select(
        "exchange", "symbol", F.col("datetime").cast("date").alias("day"), "lastPrice").toPandas()
    pdf = pdf[pdf.lastPrice.notna()]
    groups = {k: np.sort(g.lastPrice.to_numpy()) for k, g in pdf.groupby(["exchange", "symbol", "day"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.exchange, row.symbol, row.day)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_series_per_day_within_five_percent(spark, data_dir):
    r = raw(spark, data_dir)
    got = {row.day: row.series for row in analytics.distinct_series_per_day(r).collect()}
    exact = {row.day: row.n for row in r.where(F.col("datetime").isNotNull()).groupBy(
        F.col("datetime").cast("date").alias("day")).agg(F.countDistinct("exchange", "symbol").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def test_forecast_equals_weighted_least_squares(spark):
    rows = []
    rng = np.random.default_rng(3)
    for s in range(4):
        for h in range(30):
            price = 100 + s + 0.5 * h + rng.normal(0, 0.1)
            rows.append(("binance", f"S{s}", at(f"{h % 24:02d}:00").replace(day=14 + h // 24), price))
    rows.append(("bitmex", "ONE", at("10:00"), 7.0))
    rows.append(("bitmex", "ONE", at("11:00"), 0.0))  # a zero-filled gap is not an observation
    hourly = spark.createDataFrame(rows, "exchange string, symbol string, order_date timestamp_ntz, lastprice double")
    got = {r.symbol: r for r in next_hour_forecast(hourly, half_life_hours=8).collect()}
    pdf = pd.DataFrame(rows, columns=["exchange", "symbol", "order_date", "lastprice"])
    for s in range(4):
        g = pdf[pdf.symbol == f"S{s}"].sort_values("order_date")
        x = (g.order_date - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy() / 3600
        slope, intercept = np.polyfit(x, g.lastprice.to_numpy(), 1, w=np.sqrt(0.5 ** ((x[-1] - x) / 8)))
        want = intercept + slope * (x[-1] + 1)
        assert math.isclose(got[f"S{s}"].forecast_lastprice, want, rel_tol=1e-9)
        assert got[f"S{s}"].n_hours == 30
    assert got["ONE"].forecast_lastprice == 7.0 and got["ONE"].n_hours == 1


def test_forecast_beats_last_value_on_held_out_hour(spark):
    """Held-out check on a trending series: the fitted line is closer than repeating the last price."""
    rows = [("binance", "T", at(f"{h:02d}:00"), 50.0 + 2.0 * h + (0.3 if h % 2 else -0.3)) for h in range(23)]
    train = spark.createDataFrame(rows[:-1], "exchange string, symbol string, order_date timestamp_ntz, lastprice double")
    f = next_hour_forecast(train).first()
    actual = rows[-1][3]
    assert abs(f.forecast_lastprice - actual) < abs(f.last_lastprice - actual)


def test_basis_pairs_by_asset(spark):
    inst = spark.createDataFrame(
        [(1, "binance", "AUSDT", "A", "USDT", True, at("00:00"), None),
         (2, "bitmex", "AUSD", "A", "USD", True, at("00:00"), None),
         (3, "bitmex", "A2USD", "A", "USD", True, at("00:00"), None),
         (4, "binance", "BUSDT", None, None, True, at("00:00"), None)],
        "instrument_id bigint, exchange string, symbol string, base_asset string, quote_asset string, "
        "on_watchlist boolean, listed_at timestamp_ntz, delisted_at timestamp_ntz")
    hourly = spark.createDataFrame(
        [("binance", "AUSDT", at("10:00"), 10.0), ("bitmex", "AUSD", at("10:00"), 9.0),
         ("bitmex", "A2USD", at("10:00"), None), ("binance", "BUSDT", at("10:00"), 1.0)],
        "exchange string, symbol string, order_date timestamp_ntz, lastprice double")
    got = [tuple(r) for r in analytics.cross_exchange_basis(hourly, inst).collect()]
    assert got == [("A", "AUSDT", "AUSD", at("10:00"), 10.0, 9.0, 1.0)]


def test_mid_spread_skips_one_sided_quotes(spark):
    r = ticks_frame(spark, [
        ("binance", "S", at("10:00"), 3.0, 1.0, 2.0), ("binance", "S", at("10:10"), float("nan"), 1.0, 2.0),
        ("binance", "S", at("10:20"), 5.0, None, 2.0), ("binance", "S", at("10:30"), 4.0, 5.0, 2.0),
    ])
    got = analytics.hourly_mid_spread(r).collect()
    assert [(g.quotes, g.mid, g.spread) for g in got] == [(2, 3.25, 0.5)]


def test_forecast_follows_the_newest_observed_hour(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    newest = {(r.exchange, r.symbol): r.hour for r in raw(spark, data_dir).where(
        "datetime is not null and lastPrice is not null and not isnan(lastPrice)").groupBy("exchange", "symbol").agg(
        F.date_trunc("hour", F.max("datetime")).cast("timestamp_ntz").alias("hour")).collect()}
    got = {(r.exchange, r.symbol): r for r in next_hour_lastprice_forecast(spark, root).collect()}
    assert newest.keys() <= got.keys()
    for series, hour in newest.items():
        assert got[series].last_hour == hour
        assert got[series].forecast_hour == hour + dt.timedelta(hours=1)
