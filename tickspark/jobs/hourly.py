"""Hourly resampling jobs over the raw tick table.

Ticks are raw ticks with a non-NULL time, every copy counted, NaN prices read
as NULL. The grid of a series steps one hour at a time from its unfloored
first tick (``grid='stepped'``, as the refresh does) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.jobs import common
from tickspark.operators.resample import (
    grid_hours,
    hour_grid as build_grid,
    hourly_means as means_of,
    hourly_with_gaps as gaps_of,
    series_bounds,
)
from tickspark.plans.refresh import resample_hourly
from tickspark.session import KEYS

# Page bounds of the hourly_page job: the second 1,000-position page.
PAGE_FIRST = 1001
PAGE_LAST = 2000


def hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean ask, bid and last per series and clock hour with ticks, and the tick count."""
    return means_of(common.ticks(spark, root))


def series_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last tick, tick count and grid length of each series."""
    bounds = series_bounds(common.ticks(spark, root))
    return bounds.select(
        *KEYS, "first_tick", "last_tick", "n_ticks",
        grid_hours(F.col("first_tick"), F.col("last_tick")).alias("grid_hours"),
    )


def hour_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each series' grid stepped from its unfloored first tick, with rkn."""
    return build_grid(series_bounds(common.ticks(spark, root)), "stepped")


def hour_grid_full(spark: SparkSession, root: str) -> DataFrame:
    """Each series' grid from its first tick's hour to its last tick's hour."""
    return build_grid(series_bounds(common.ticks(spark, root)), "full")


def hourly_with_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means on each series' grid, empty hours NULL."""
    return gaps_of(common.ticks(spark, root))


def bitmex_hourly_zero_filled(spark: SparkSession, root: str) -> DataFrame:
    """Bitmex series on their grids, hours without data set to 0."""
    t = common.ticks(spark, root).where(F.col("exchange") == "bitmex")
    return resample_hourly(t, fill="zero")


def binance_hourly_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Binance series on their grids, gaps filled linearly in blocks of 1,000 positions."""
    t = common.ticks(spark, root).where(F.col("exchange") == "binance")
    return resample_hourly(t, fill="linear", block_hours=1000)


def hourly_interpolated_whole(spark: SparkSession, root: str) -> DataFrame:
    """All series, linear fill over each whole series (no blocks)."""
    return resample_hourly(common.ticks(spark, root), fill="linear", block_hours=None)


def hourly_interpolated_intended(spark: SparkSession, root: str) -> DataFrame:
    """All series on the full grid (last tick's hour included), linear fill over the whole series."""
    return resample_hourly(common.ticks(spark, root), fill="linear", grid="full", block_hours=None)


def hourly_page(spark: SparkSession, root: str, first: int = PAGE_FIRST,
                last: int = PAGE_LAST) -> DataFrame:
    """Grid positions ``first..last`` (inclusive) of each series, means unfilled."""
    return gaps_of(common.ticks(spark, root)).where(F.col("rkn").between(first, last))


def series_span_check(spark: SparkSession, root: str, max_hours: int = 4000) -> DataFrame:
    """Series bounds with the grid length and whether it exceeds ``max_hours``."""
    bounds = series_bounds(common.ticks(spark, root))
    n = grid_hours(F.col("first_tick"), F.col("last_tick"))
    return bounds.select(
        *KEYS, "first_tick", "last_tick", n.alias("grid_hours"),
        (n > F.lit(max_hours)).alias("too_long"),
    )


# The same results as DuckDB SQL, an independent check. Shared pieces are composed into one constant per job.
_TICKS = """
ticks AS (
  SELECT exchange, symbol, datetime,
         CASE WHEN isnan(askPrice) THEN NULL ELSE askPrice END AS a,
         CASE WHEN isnan(bidPrice) THEN NULL ELSE bidPrice END AS b,
         CASE WHEN isnan(lastPrice) THEN NULL ELSE lastPrice END AS l
  FROM raw_ticks WHERE datetime IS NOT NULL {where}
)"""
_MEANS = """
means AS (
  SELECT exchange, symbol, date_trunc('hour', datetime) AS order_date,
         avg(a) AS askprice, avg(b) AS bidprice, avg(l) AS lastprice, count(*) AS n_ticks
  FROM ticks GROUP BY exchange, symbol, date_trunc('hour', datetime)
)"""
_BOUNDS = """
bounds AS (
  SELECT exchange, symbol, min(datetime) AS lo, max(datetime) AS hi, count(*) AS n_ticks
  FROM ticks GROUP BY exchange, symbol
)"""
_STEPPED = """
grid AS (
  SELECT exchange, symbol, date_trunc('hour', lo + to_hours(k)) AS order_date, k + 1 AS rkn
  FROM (SELECT exchange, symbol, lo,
               unnest(range(0, (epoch_us(hi) - epoch_us(lo)) // 3600000000 + 1)) AS k
        FROM bounds)
)"""
_FULL = """
grid AS (
  SELECT exchange, symbol, date_trunc('hour', lo) + to_hours(k) AS order_date, k + 1 AS rkn
  FROM (SELECT exchange, symbol, lo,
               unnest(range(0, (epoch_us(date_trunc('hour', hi)) - epoch_us(date_trunc('hour', lo)))
                               // 3600000000 + 1)) AS k
        FROM bounds)
)"""
_GAPS = """
gaps AS (
  SELECT g.exchange, g.symbol, g.order_date, m.askprice, m.bidprice, m.lastprice, g.rkn
  FROM grid g LEFT JOIN means m
    ON m.exchange IS NOT DISTINCT FROM g.exchange AND m.symbol IS NOT DISTINCT FROM g.symbol
   AND m.order_date = g.order_date
)"""


def _linear_sql(block: str) -> str:
    """Linear fill of the gaps CTE: anchors found by running max/min of observed rkn."""
    cols = []
    anchors = []
    for c in ("askprice", "bidprice", "lastprice"):
        anchors.append(
            f"max(CASE WHEN {c} IS NOT NULL THEN rkn END) OVER (PARTITION BY exchange, symbol, blk "
            f"ORDER BY rkn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}_pk, "
            f"min(CASE WHEN {c} IS NOT NULL THEN rkn END) OVER (PARTITION BY exchange, symbol, blk "
            f"ORDER BY rkn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {c}_nk"
        )
        cols.append(
            f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {c}_pk IS NULL THEN NULL "
            f"WHEN {c}_nk IS NULL THEN {c}_pv "
            f"ELSE {c}_pv + ({c}_nv - {c}_pv) * (rkn - {c}_pk) / ({c}_nk - {c}_pk) END AS {c}"
        )
    values = []
    for c in ("askprice", "bidprice", "lastprice"):
        values.append(
            f"first_value({c}) OVER (PARTITION BY exchange, symbol, blk, {c}_pk ORDER BY rkn) AS {c}_pv, "
            f"last_value({c}) OVER (PARTITION BY exchange, symbol, blk, {c}_nk ORDER BY rkn "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {c}_nv"
        )
    return f"""
blocked AS (SELECT *, {block} AS blk FROM gaps),
anchored AS (SELECT *, {', '.join(anchors)} FROM blocked),
valued AS (SELECT *, {', '.join(values)} FROM anchored),
filled AS (SELECT exchange, symbol, order_date, {', '.join(cols)}, rkn FROM valued)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


HOURLY_MEANS_SQL = _with(_TICKS.format(where=""), _MEANS) + "SELECT * FROM means"

SERIES_TIME_BOUNDS_SQL = _with(_TICKS.format(where=""), _BOUNDS) + """
SELECT exchange, symbol, lo AS first_tick, hi AS last_tick, n_ticks,
       (epoch_us(hi) - epoch_us(lo)) // 3600000000 + 1 AS grid_hours
FROM bounds"""

SERIES_SPAN_CHECK_SQL = _with(_TICKS.format(where=""), _BOUNDS) + """
SELECT exchange, symbol, lo AS first_tick, hi AS last_tick,
       (epoch_us(hi) - epoch_us(lo)) // 3600000000 + 1 AS grid_hours,
       (epoch_us(hi) - epoch_us(lo)) // 3600000000 + 1 > 4000 AS too_long
FROM bounds"""

HOUR_GRID_SQL = _with(_TICKS.format(where=""), _BOUNDS, _STEPPED) + "SELECT * FROM grid"

HOUR_GRID_FULL_SQL = _with(_TICKS.format(where=""), _BOUNDS, _FULL) + "SELECT * FROM grid"

HOURLY_WITH_GAPS_SQL = (
    _with(_TICKS.format(where=""), _MEANS, _BOUNDS, _STEPPED, _GAPS) + "SELECT * FROM gaps"
)

HOURLY_PAGE_SQL = (
    _with(_TICKS.format(where=""), _MEANS, _BOUNDS, _STEPPED, _GAPS)
    + f"SELECT * FROM gaps WHERE rkn BETWEEN {PAGE_FIRST} AND {PAGE_LAST}"
)

BITMEX_HOURLY_ZERO_FILLED_SQL = _with(
    _TICKS.format(where="AND exchange = 'bitmex'"), _MEANS, _BOUNDS, _STEPPED, _GAPS
) + """
SELECT exchange, symbol, order_date, coalesce(askprice, 0) AS askprice,
       coalesce(bidprice, 0) AS bidprice, coalesce(lastprice, 0) AS lastprice, rkn
FROM gaps"""

BINANCE_HOURLY_INTERPOLATED_SQL = _with(
    _TICKS.format(where="AND exchange = 'binance'"), _MEANS, _BOUNDS, _STEPPED, _GAPS,
    _linear_sql("(rkn - 1) // 1000"),
) + "SELECT * FROM filled"

HOURLY_INTERPOLATED_WHOLE_SQL = _with(
    _TICKS.format(where=""), _MEANS, _BOUNDS, _STEPPED, _GAPS, _linear_sql("0")
) + "SELECT * FROM filled"

HOURLY_INTERPOLATED_INTENDED_SQL = _with(
    _TICKS.format(where=""), _MEANS, _BOUNDS, _FULL, _GAPS, _linear_sql("0")
) + "SELECT * FROM filled"
