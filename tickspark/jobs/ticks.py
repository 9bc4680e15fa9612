"""Jobs over the raw tick table: selection, validation, profiling and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.jobs import common
from tickspark.operators import analytics, candles, crossings, quality
from tickspark.operators.backtest import backtest_forecast
from tickspark.operators.joins import semi_join_keys, series_frame
from tickspark.operators.resample import hourly_means
from tickspark.plans.ingest import import_raw_ticks, read_tick_table
from tickspark.schemas import RAW_TICKS, VALIDATED_TICKS
from tickspark.session import KEYS, shared_dir

# Time range every tick of the collector falls in; earlier or later times are
# clock errors (such as 1970 values).
VALID_FROM = dt.datetime(2026, 1, 5)
VALID_UNTIL = dt.datetime(2026, 6, 4)
# Freshness check: the end of the collection period, one day allowed.
STALE_AS_OF = dt.datetime(2026, 6, 4)
STALE_MAX_AGE_HOURS = 24
# Cut-off of the previous refresh for the late-tick report.
LATE_CUTOFF = dt.datetime(2026, 6, 1)
# Series and range read by the ticks_in_time_range job.
RANGE_SERIES = [("binance", "QRNUSDT"), ("bitmex", "QRNUSD")]
RANGE_START = dt.datetime(2026, 2, 1)
RANGE_END = dt.datetime(2026, 3, 1)


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """Every (exchange, symbol) present in the raw tick table."""
    return common.raw_ticks(spark, root).select(*KEYS).distinct()


def watchlist_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticks of the series on the watchlist, unchanged, every copy."""
    watch = common.instruments(spark, root).where(F.col("on_watchlist"))
    return semi_join_keys(common.raw_ticks(spark, root), watch)


def ticks_by_key_list(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticks whose series is in a key list (all instruments), each tick once."""
    return semi_join_keys(common.raw_ticks(spark, root), common.instruments(spark, root))


def ticks_in_time_range(spark: SparkSession, root: str, series=None,
                        start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Raw ticks of chosen series with ``start <= datetime < end``."""
    pairs = RANGE_SERIES if series is None else series
    raw = common.raw_ticks(spark, root)
    if not isinstance(pairs, DataFrame):
        # Pushed to the scan (and to partition pruning on a partitioned table).
        raw = raw.where(F.col("symbol").isin(sorted({s for _, s in pairs})))
    raw = raw.where((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end)))
    return semi_join_keys(raw, series_frame(spark, pairs))


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Listed series without ticks and ticking series that are not listed."""
    return quality.watchlist_coverage(common.raw_ticks(spark, root), common.instruments(spark, root))


def tick_quality_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-series counts of missing times, copies, repeated times and missing prices."""
    return quality.tick_quality(common.raw_ticks(spark, root))


def validated_ticks(spark: SparkSession, root: str, min_time=VALID_FROM, max_time=VALID_UNTIL) -> DataFrame:
    """Every raw tick with its validation reason (NULL when valid)."""
    return quality.validate_ticks(common.raw_ticks(spark, root), min_time, max_time)


def tick_validation_quarantine(spark: SparkSession, root: str, min_time=VALID_FROM,
                               max_time=VALID_UNTIL) -> DataFrame:
    """Split raw ticks into a clean table and a quarantine table with reasons.

    Times before ``min_time`` or from ``max_time`` on are out of range.

    Both tables are written under the shared folder; the result is their
    union as read back, every input row once.
    """
    checked = validated_ticks(spark, root, min_time, max_time)
    base = shared_dir(spark, "tick-validation")
    clean_path, quarantine_path = f"{base}/clean", f"{base}/quarantine"
    write_validated(checked, clean_path, quarantine_path)
    reader = spark.read.schema(VALIDATED_TICKS)
    columns = VALIDATED_TICKS.fieldNames()
    return reader.parquet(clean_path).select(*columns).unionByName(reader.parquet(quarantine_path).select(*columns))


def write_validated(checked: DataFrame, clean_path: str, quarantine_path: str,
                    mode: str = "append") -> None:
    """Write valid rows to the clean table and the others to quarantine, by series."""
    from tickspark.plans.ingest import spread_by_series

    valid = F.col("reason").isNull()
    spread_by_series(checked.where(valid)).write.mode(mode).partitionBy(*KEYS).parquet(clean_path)
    spread_by_series(checked.where(~valid)).write.mode(mode).partitionBy(*KEYS).parquet(quarantine_path)


def stale_series(spark: SparkSession, root: str, as_of=STALE_AS_OF,
                 max_age_hours: int = STALE_MAX_AGE_HOURS) -> DataFrame:
    """Series whose newest tick is older than the allowed age at ``as_of``."""
    return quality.stale_series(common.ticks(spark, root), as_of, max_age_hours)


def late_tick_impact(spark: SparkSession, root: str, cutoff=LATE_CUTOFF) -> DataFrame:
    """Series that ticks loaded after ``cutoff`` will change, and whether their first tick moves."""
    return quality.late_tick_impact(common.raw_ticks(spark, root), cutoff)


def hourly_mid_spread(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean mid price and spread per series from two-sided quotes."""
    return analytics.hourly_mid_spread(common.raw_ticks(spark, root))


def cross_exchange_hourly_basis(spark: SparkSession, root: str) -> DataFrame:
    """Same-asset hourly last price on binance and bitmex, and their difference."""
    means = hourly_means(common.ticks(spark, root)).select(*KEYS, "order_date", "lastprice")
    return analytics.cross_exchange_basis(means, common.instruments(spark, root))


def approx_daily_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p01, p50, p99 of the last price per series and day, with exact counts."""
    return analytics.daily_price_quantiles(common.raw_ticks(spark, root))


def approx_distinct_series_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of series that ticked on each day."""
    return analytics.distinct_series_per_day(common.raw_ticks(spark, root))


_CLEAN = """
clean AS (
  SELECT exchange, symbol, datetime,
         CASE WHEN isnan(askPrice) THEN NULL ELSE askPrice END AS askPrice,
         CASE WHEN isnan(bidPrice) THEN NULL ELSE bidPrice END AS bidPrice,
         CASE WHEN isnan(lastPrice) THEN NULL ELSE lastPrice END AS lastPrice, loaded_at
  FROM raw_ticks
)"""

DISTINCT_SERIES_SQL = "SELECT DISTINCT exchange, symbol FROM raw_ticks"

WATCHLIST_TICKS_SQL = """
SELECT * FROM raw_ticks r
WHERE EXISTS (SELECT 1 FROM instruments i WHERE i.on_watchlist
              AND i.exchange = r.exchange AND i.symbol = r.symbol)"""

TICKS_BY_KEY_LIST_SQL = """
SELECT * FROM raw_ticks r
WHERE EXISTS (SELECT 1 FROM instruments i WHERE i.exchange = r.exchange AND i.symbol = r.symbol)"""

TICKS_IN_TIME_RANGE_SQL = """
SELECT * FROM raw_ticks
WHERE ((exchange = 'binance' AND symbol = 'QRNUSDT') OR (exchange = 'bitmex' AND symbol = 'QRNUSD'))
  AND datetime >= TIMESTAMP '2026-02-01 00:00:00' AND datetime < TIMESTAMP '2026-03-01 00:00:00'"""

WATCHLIST_COVERAGE_SQL = """
WITH seen AS (SELECT exchange, symbol, count(datetime) AS n_ticks, min(datetime) AS first_tick,
                     max(datetime) AS last_tick FROM raw_ticks GROUP BY ALL),
listed AS (SELECT exchange, symbol, bool_or(on_watchlist) AS on_watchlist FROM instruments GROUP BY ALL)
SELECT coalesce(l.exchange, s.exchange) AS exchange, coalesce(l.symbol, s.symbol) AS symbol,
       l.exchange IS NOT NULL AS listed, coalesce(l.on_watchlist, false) AS on_watchlist,
       coalesce(s.n_ticks, 0) AS n_ticks, s.first_tick, s.last_tick
FROM listed l FULL OUTER JOIN seen s ON l.exchange = s.exchange AND l.symbol = s.symbol"""

TICK_QUALITY_BY_SERIES_SQL = """
WITH d AS (SELECT exchange, symbol, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM raw_ticks) GROUP BY ALL),
t AS (SELECT exchange, symbol, count(DISTINCT datetime) AS distinct_times FROM raw_ticks GROUP BY ALL)
SELECT r.exchange, r.symbol, count(*) AS rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_time,
       count(*) - any_value(d.distinct_rows) AS exact_copies,
       count(datetime) - any_value(t.distinct_times) AS repeated_times,
       count(*) FILTER (WHERE askPrice IS NULL OR isnan(askPrice)) AS null_ask,
       count(*) FILTER (WHERE bidPrice IS NULL OR isnan(bidPrice)) AS null_bid,
       count(*) FILTER (WHERE lastPrice IS NULL OR isnan(lastPrice)) AS null_last
FROM raw_ticks r JOIN d USING (exchange, symbol) JOIN t USING (exchange, symbol)
GROUP BY r.exchange, r.symbol"""

_REASON = """
CASE WHEN datetime IS NULL THEN 'null_time'
     WHEN datetime < TIMESTAMP '2026-01-05 00:00:00' OR datetime >= TIMESTAMP '2026-06-04 00:00:00'
       THEN 'out_of_range'
     WHEN askPrice IS NULL AND bidPrice IS NULL AND lastPrice IS NULL THEN 'no_price' END"""

VALIDATED_TICKS_SQL = "WITH" + _CLEAN + f"\nSELECT *, {_REASON} AS reason FROM clean"
TICK_VALIDATION_QUARANTINE_SQL = VALIDATED_TICKS_SQL

STALE_SERIES_SQL = """
SELECT exchange, symbol, max(datetime) AS last_tick,
       (epoch_us(TIMESTAMP '2026-06-04 00:00:00') - epoch_us(max(datetime))) / 3600000000.0 AS age_hours,
       (epoch_us(TIMESTAMP '2026-06-04 00:00:00') - epoch_us(max(datetime))) / 3600000000.0 > 24 AS stale
FROM raw_ticks WHERE datetime IS NOT NULL AND datetime <= TIMESTAMP '2026-06-04 00:00:00'
GROUP BY ALL"""

LATE_TICK_IMPACT_SQL = """
WITH t AS (SELECT *, loaded_at > TIMESTAMP '2026-06-01 00:00:00' AS late
           FROM raw_ticks WHERE datetime IS NOT NULL),
s AS (SELECT exchange, symbol, count(*) FILTER (WHERE late) AS late_ticks,
             count(DISTINCT date_trunc('hour', datetime)) FILTER (WHERE late) AS late_hours,
             min(datetime) FILTER (WHERE late) AS earliest_late,
             min(datetime) FILTER (WHERE NOT late) AS earliest_earlier
      FROM t GROUP BY ALL)
SELECT exchange, symbol, late_ticks, late_hours, earliest_late,
       earliest_earlier IS NULL OR earliest_late < earliest_earlier AS moves_first
FROM s WHERE late_ticks > 0"""

HOURLY_MID_SPREAD_SQL = """
SELECT exchange, symbol, date_trunc('hour', datetime) AS order_date, count(*) AS quotes,
       avg((askPrice + bidPrice) / 2) AS mid, avg(askPrice - bidPrice) AS spread
FROM raw_ticks
WHERE datetime IS NOT NULL AND askPrice IS NOT NULL AND NOT isnan(askPrice)
  AND bidPrice IS NOT NULL AND NOT isnan(bidPrice)
GROUP BY ALL"""

CROSS_EXCHANGE_HOURLY_BASIS_SQL = """
WITH m AS (SELECT exchange, symbol, date_trunc('hour', datetime) AS order_date,
                  avg(CASE WHEN isnan(lastPrice) THEN NULL ELSE lastPrice END) AS last
           FROM raw_ticks WHERE datetime IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.base_asset, a.symbol AS binance_symbol, b.symbol AS bitmex_symbol
          FROM instruments a JOIN instruments b ON a.base_asset = b.base_asset
          WHERE a.exchange = 'binance' AND b.exchange = 'bitmex')
SELECT p.base_asset, p.binance_symbol, p.bitmex_symbol, x.order_date,
       x.last AS binance_last, y.last AS bitmex_last, x.last - y.last AS basis
FROM pairs p
JOIN m x ON x.exchange = 'binance' AND x.symbol = p.binance_symbol
JOIN m y ON y.exchange = 'bitmex' AND y.symbol = p.bitmex_symbol AND y.order_date = x.order_date
WHERE x.last IS NOT NULL AND y.last IS NOT NULL"""


def tick_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Import raw ticks into the partitioned tick table and read them back.

    Every tick, copies included, must come back unchanged through the
    ``exchange``/``symbol`` partition folders.
    """
    table = shared_dir(spark, "tick-table")
    import_raw_ticks(common.raw_ticks(spark, root), table)
    return read_tick_table(spark, table).select(*RAW_TICKS.fieldNames())


TICK_TABLE_ROUNDTRIP_SQL = "SELECT * FROM raw_ticks"


def price_candles(spark: SparkSession, root: str, lengths=(5, 60, 1440)) -> DataFrame:
    """Open, high, low and close per series for periods of each length in minutes."""
    return candles.price_candles(common.raw_ticks(spark, root), lengths)


PRICE_CANDLES_SQL = """
WITH t AS (SELECT exchange, symbol, datetime, loaded_at, lastPrice AS p FROM raw_ticks
           WHERE datetime IS NOT NULL AND lastPrice IS NOT NULL AND NOT isnan(lastPrice)),
lengths AS (SELECT CAST(unnest([5, 60, 1440]) AS INTEGER) AS minutes)
SELECT exchange, symbol, minutes, time_bucket(to_minutes(minutes), datetime, TIMESTAMP '1970-01-01') AS period_start,
       first(p ORDER BY datetime, loaded_at, p) AS open, max(p) AS high, min(p) AS low,
       last(p ORDER BY datetime, loaded_at, p) AS close, count(*) AS n_ticks
FROM t, lengths GROUP BY ALL"""


def cross_exchange_quote_crossings(spark: SparkSession, root: str, max_age=dt.timedelta(minutes=10)) -> DataFrame:
    """Moments when an asset cost less on one exchange than the other one bid."""
    return crossings.quote_crossings(common.raw_ticks(spark, root), common.instruments(spark, root), max_age)


CROSS_EXCHANGE_QUOTE_CROSSINGS_SQL = """
WITH q AS (SELECT exchange, symbol, datetime, askPrice AS ask, bidPrice AS bid FROM raw_ticks
           WHERE datetime IS NOT NULL AND askPrice > 0 AND bidPrice > 0 AND NOT isnan(askPrice) AND NOT isnan(bidPrice)
           QUALIFY row_number() OVER (PARTITION BY exchange, symbol, datetime
                                      ORDER BY loaded_at DESC NULLS LAST, bidPrice DESC, askPrice) = 1),
pairs AS (SELECT DISTINCT a.base_asset, a.symbol AS binance_symbol, b.symbol AS bitmex_symbol
          FROM instruments a JOIN instruments b ON a.base_asset = b.base_asset
          WHERE a.exchange = 'binance' AND b.exchange = 'bitmex'),
moments AS (SELECT DISTINCT p.*, q.datetime FROM pairs p JOIN q
            ON (q.exchange = 'binance' AND q.symbol = p.binance_symbol) OR (q.exchange = 'bitmex' AND q.symbol = p.bitmex_symbol)),
a AS (SELECT * FROM q WHERE exchange = 'binance'), b AS (SELECT * FROM q WHERE exchange = 'bitmex'),
both_sides AS (
  SELECT m.*, a.ask AS a_ask, a.bid AS a_bid, b.ask AS b_ask, b.bid AS b_bid FROM moments m
  ASOF JOIN a ON a.symbol = m.binance_symbol AND a.datetime <= m.datetime
  ASOF JOIN b ON b.symbol = m.bitmex_symbol AND b.datetime <= m.datetime
  WHERE m.datetime - a.datetime <= INTERVAL 10 MINUTE AND m.datetime - b.datetime <= INTERVAL 10 MINUTE)
SELECT base_asset, binance_symbol, bitmex_symbol, datetime, 'binance' AS buy_on, a_ask AS ask, b_bid AS bid, b_bid - a_ask AS margin
FROM both_sides WHERE a_ask < b_bid
UNION ALL
SELECT base_asset, binance_symbol, bitmex_symbol, datetime, 'bitmex', b_ask, a_bid, a_bid - b_ask FROM both_sides WHERE b_ask < a_bid"""


def hourly_forecast_backtest(spark: SparkSession, root: str, half_lives=(24, 72, 168)) -> DataFrame:
    """Error of the next-hour forecast for each half-life, and of repeating the last price."""
    return backtest_forecast(hourly_means(common.ticks(spark, root)), half_lives)


HOURLY_FORECAST_BACKTEST_SQL = """
WITH p AS (SELECT exchange, symbol, date_trunc('hour', datetime) AS t,
                  avg(CASE WHEN isnan(lastPrice) THEN NULL ELSE lastPrice END) AS y
           FROM raw_ticks WHERE datetime IS NOT NULL GROUP BY ALL HAVING y IS NOT NULL),
h AS (SELECT CAST(unnest([24, 72, 168]) AS INTEGER) AS half_life),
pairs AS (SELECT exchange, symbol, half_life, n.t, n.y, b.y AS naive, o.y AS oy,
                 date_diff('hour', n.t, o.t) AS x, greatest(power(0.5, -date_diff('hour', n.t, o.t) / half_life), 1e-100) AS w
          FROM p n JOIN p b USING (exchange, symbol) JOIN p o USING (exchange, symbol), h
          WHERE b.t = n.t - INTERVAL 1 HOUR AND o.t < n.t),
centred AS (SELECT *, sum(w * x) OVER s / sum(w) OVER s AS mx, sum(w * oy) OVER s / sum(w) OVER s AS my
            FROM pairs WINDOW s AS (PARTITION BY exchange, symbol, half_life, t)),
forecasts AS (SELECT exchange, symbol, half_life, t, any_value(y) AS y, any_value(naive) AS naive,
                     any_value(my) - CASE WHEN count(*) = 1 THEN 0 ELSE
                       sum(w * (x - mx) * (oy - my)) / sum(w * (x - mx) * (x - mx)) * any_value(mx) END AS f
              FROM centred GROUP BY ALL)
SELECT exchange, symbol, half_life, count(*) AS n, avg(abs(f - y)) AS mae, avg(abs(naive - y)) AS naive_mae
FROM forecasts GROUP BY ALL"""
