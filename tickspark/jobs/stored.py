"""Jobs over the stored hourly table: compaction, current rows, roll-ups, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.jobs import common
from tickspark.operators import stored as ops
from tickspark.operators.joins import series_frame
from tickspark.plans.refresh import HourlyStore
from tickspark.session import shared_dir

# Series and time range served by the hourly_series_lookup job: the two hot
# series over the whole collection period.
LOOKUP_SERIES = [("binance", "QRNUSDT"), ("bitmex", "QRNUSD")]
LOOKUP_START = dt.datetime(2026, 1, 5)
LOOKUP_END = dt.datetime(2026, 6, 4)


def hourly_keep_last(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compact the stored table to one row per hour, the newest run's row.

    The partitioned table ``store`` is rewritten in place. Without it, or if it
    is new, the rows of ``hourly_prices`` are written there compacted.
    """
    table = HourlyStore(spark, store or shared_dir(spark, "hourly-store"))
    if table.exists():
        table.compact()
    else:
        table.start_from(common.hourly_prices(spark, root))
    return table.read()


def latest_stored_hour(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored hour of every series with that hour's current row."""
    return ops.latest_stored_hour(common.hourly_prices(spark, root))


def daily_means_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Daily means per series over the current stored hourly rows."""
    return ops.daily_means(ops.keep_last(common.hourly_prices(spark, root)))


def stored_duplicate_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per series: stored rows, distinct hours, runs, multi-run hours and copies."""
    return ops.stored_duplicate_hours(common.hourly_prices(spark, root))


def stored_hour_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored hours revised by a later run, with the previous and current last price."""
    return ops.stored_hour_revisions(common.hourly_prices(spark, root))


def hourly_series_lookup(spark: SparkSession, root: str, series=None,
                         start=LOOKUP_START, end=LOOKUP_END) -> DataFrame:
    """Current stored rows of chosen series within ``[start, end)``."""
    wanted = series_frame(spark, LOOKUP_SERIES if series is None else series)
    stored = common.hourly_prices(spark, root)
    if series is None or not isinstance(series, DataFrame):
        pairs = LOOKUP_SERIES if series is None else series
        stored = stored.where(F.col("symbol").isin(sorted({s for _, s in pairs})))
    rows = stored.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return ops.series_lookup(ops.keep_last(rows), wanted, F.lit(start), F.lit(end))


_CURRENT = """
current AS (
  SELECT exchange, symbol, order_date, askprice, bidprice, lastprice, rkn, run_id
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, order_date
                                     ORDER BY run_id DESC) AS rn
        FROM hourly_prices)
  WHERE rn = 1
)"""

HOURLY_KEEP_LAST_SQL = "WITH" + _CURRENT + "\nSELECT * FROM current"

LATEST_STORED_HOUR_SQL = "WITH" + _CURRENT + """,
newest AS (SELECT exchange, symbol, max(order_date) AS order_date FROM hourly_prices GROUP BY ALL)
SELECT c.* FROM current c JOIN newest n USING (exchange, symbol, order_date)"""

DAILY_MEANS_FROM_HOURLY_SQL = "WITH" + _CURRENT + """
SELECT exchange, symbol, CAST(order_date AS DATE) AS day, count(*) AS hours,
       avg(askprice) AS askprice, avg(bidprice) AS bidprice, avg(lastprice) AS lastprice
FROM current GROUP BY exchange, symbol, CAST(order_date AS DATE)"""

STORED_DUPLICATE_HOURS_SQL = """
WITH d AS (SELECT DISTINCT * FROM hourly_prices),
hours AS (SELECT exchange, symbol, order_date, count(DISTINCT run_id) AS runs
          FROM hourly_prices GROUP BY ALL)
SELECT s.exchange, s.symbol, s.stored_rows, s.distinct_hours, s.runs,
       (SELECT count(*) FROM hours h WHERE h.exchange = s.exchange AND h.symbol = s.symbol
          AND h.runs >= 2) AS multi_run_hours,
       s.stored_rows - (SELECT count(*) FROM d WHERE d.exchange = s.exchange
          AND d.symbol = s.symbol) AS copy_rows
FROM (SELECT exchange, symbol, count(*) AS stored_rows, count(DISTINCT order_date) AS distinct_hours,
             count(DISTINCT run_id) AS runs
      FROM hourly_prices GROUP BY ALL) s"""

STORED_HOUR_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT exchange, symbol, order_date, run_id, lastprice FROM hourly_prices),
ranked AS (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, order_date
                                        ORDER BY run_id DESC) AS rn FROM r)
SELECT n.exchange, n.symbol, n.order_date, n.run_id AS new_run, o.run_id AS old_run,
       n.lastprice AS new_lastprice, o.lastprice AS old_lastprice,
       n.lastprice IS DISTINCT FROM o.lastprice AS changed
FROM ranked n JOIN ranked o
  ON n.exchange = o.exchange AND n.symbol = o.symbol AND n.order_date = o.order_date
WHERE n.rn = 1 AND o.rn = 2"""

HOURLY_SERIES_LOOKUP_SQL = "WITH" + _CURRENT + """
SELECT * FROM current
WHERE ((exchange = 'binance' AND symbol = 'QRNUSDT') OR (exchange = 'bitmex' AND symbol = 'QRNUSD'))
  AND order_date >= TIMESTAMP '2026-01-05 00:00:00' AND order_date < TIMESTAMP '2026-06-04 00:00:00'"""
