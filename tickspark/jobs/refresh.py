"""Refresh jobs: recompute hourly series and merge them into the stored table.

``store`` names the partitioned hourly table that a job maintains: each run
builds on the one before. A table that does not exist yet starts from the rows
of ``hourly_prices`` (one per hour). Without ``store`` the job works on a new
table in the shared folder. Every job returns the table it leaves; new rows get
a run id above every stored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.jobs import common
from tickspark.jobs import hourly as hourly_jobs
from tickspark.jobs import polls as poll_jobs
from tickspark.operators.audit import gap_report, stored_vs_new
from tickspark.operators.compare import unmatched_rows
from tickspark.operators.forecast import next_hour_forecast
from tickspark.operators.resample import count_off_grid, hourly_means, hourly_stats, prepare_ticks
from tickspark.operators.stored import keep_last
from tickspark.plans.collect import CollectedPrices
from tickspark.plans.ingest import ingest_polls, read_tick_table
from tickspark.plans.refresh import HourlyStore, filled_rows, merge_hourly, new_hourly_rows, next_run_id, refresh_hourly
from tickspark.schemas import RAW_TICKS
from tickspark.session import KEYS, shared_dir

# Cut-off of the previous run for the incremental refresh.
INCREMENTAL_CUTOFF = dt.datetime(2026, 6, 1)
# Landing times up to which the scheduled runs take polls.
COLLECT_CUTOFFS = (dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1), dt.datetime(2026, 7, 1))


def open_store(spark: SparkSession, root: str, path: str | None) -> tuple[HourlyStore, int]:
    """The hourly table at ``path``, filled from ``hourly_prices`` if new, and the next run id."""
    store = HourlyStore(spark, path or shared_dir(spark, "hourly-store"))
    store.start_from(common.hourly_prices(spark, root))
    store.recover()
    return store, next_run_id(store.read())


def hourly_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Recompute every series with ticks and merge into the stored table."""
    table, run = open_store(spark, root, store)
    refresh_hourly(table, common.ticks(spark, root), run)
    return table.read()


def hourly_refresh_watchlist(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh only the watchlist's series; other stored series stay as they are."""
    table, run = open_store(spark, root, store)
    watch = common.instruments(spark, root).where(F.col("on_watchlist"))
    refresh_hourly(table, common.ticks(spark, root), run, only_series=watch)
    return table.read()


def incremental_hourly_refresh(spark: SparkSession, root: str, cutoff=INCREMENTAL_CUTOFF,
                               store: str | None = None) -> DataFrame:
    """Refresh only series with ticks loaded after ``cutoff``, from all their ticks."""
    table, run = open_store(spark, root, store)
    raw = common.raw_ticks(spark, root)
    touched = raw.where(F.col("loaded_at") > F.lit(cutoff).cast("timestamp_ntz")).select(*KEYS).distinct()
    refresh_hourly(table, prepare_ticks(raw), run, only_series=touched)
    return table.read()


def landed_to_hourly(spark: SparkSession, root: str, store: str | None = None,
                     tick_table: str | None = None) -> DataFrame:
    """Ingest landed polls, then refresh the stored table over old and new ticks.

    The polls' ticks are appended to ``tick_table`` (a new one in the shared
    folder by default). The refresh reads that table and the ticks of
    ``raw_ticks``, so no tick is copied to make room for new ones.
    """
    appended = tick_table or shared_dir(spark, "tick-table")
    ingest_polls(spark, common.landed_polls(spark, root), appended)
    ticks = common.raw_ticks(spark, root).unionByName(read_tick_table(spark, appended).select(*RAW_TICKS.fieldNames()))
    table, run = open_store(spark, root, store)
    refresh_hourly(table, prepare_ticks(ticks), run)
    return table.read()


def scheduled_collect_and_refresh(spark: SparkSession, root: str, cutoffs=COLLECT_CUTOFFS,
                                  state: str | None = None) -> DataFrame:
    """One collect-and-refresh run for each cut-off, on the same kept tables.

    ``state`` names the folder of the tick table, the hourly table and the ledger
    of polls taken; they start from ``raw_ticks`` and ``hourly_prices``. Called
    again with the same folder, the job completes a run that was stopped and goes
    on with the cut-offs that no run has reached. Returns the hourly table.
    """
    kept = CollectedPrices(spark, state or shared_dir(spark, "collected-prices"))
    kept.start_from(common.raw_ticks(spark, root), common.hourly_prices(spark, root))
    for cutoff in cutoffs:
        kept.run(common.poll_landings(spark, root), common.landed_polls(spark, root), cutoff)
    return kept.hourly.read()


def hourly_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Per series, whether the partitioned store gives back exactly the rows written to it."""
    stored = common.hourly_prices(spark, root)
    merged = merge_hourly(stored, new_hourly_rows(common.ticks(spark, root), next_run_id(stored)))
    written = shared_dir(spark, "merged-hours")
    merged.write.parquet(written)  # means can differ in their last bits when they are computed twice
    merged = spark.read.schema(merged.schema).parquet(written)
    store = HourlyStore(spark, shared_dir(spark, "hourly-store"))
    store.start_from(merged)
    return unmatched_rows(merged, store.read(), KEYS).select(
        *KEYS, F.col("left_rows").alias("merged_rows"), F.col("right_rows").alias("stored_rows"),
        F.col("left_only").alias("missing_rows"), F.col("right_only").alias("extra_rows"))


def stored_vs_recomputed_diff(spark: SparkSession, root: str) -> DataFrame:
    """Compare current stored rows with freshly recomputed ones, hour by hour."""
    current = keep_last(common.hourly_prices(spark, root))
    return stored_vs_new(current, new_hourly_rows(common.ticks(spark, root)))


def hourly_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: empty grid hours, NULLs after filling, and the lost last hour."""
    hours = count_off_grid(hourly_stats(common.ticks(spark, root)))
    shown = {"observed_lastprice": "lastprice", "ticks_off_grid": "ticks_off_grid"}
    return gap_report(filled_rows(hours, unfilled=shown))


_NEW_ROWS = (
    "SELECT * FROM (" + hourly_jobs.BITMEX_HOURLY_ZERO_FILLED_SQL + ") UNION ALL SELECT * FROM ("
    + hourly_jobs.BINANCE_HOURLY_INTERPOLATED_SQL + ")"
)


def _merge_sql(new_rows: str, new_filter: str = "") -> str:
    return f"""
WITH new AS (SELECT n.*, (SELECT max(run_id) + 1 FROM hourly_prices) AS run_id
             FROM ({new_rows}) n {new_filter}),
rows AS (SELECT exchange, symbol, order_date, askprice, bidprice, lastprice, rkn, run_id FROM hourly_prices
         UNION ALL
         SELECT exchange, symbol, order_date, askprice, bidprice, lastprice, rkn, run_id FROM new)
SELECT * FROM rows
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, order_date ORDER BY run_id DESC) = 1"""


HOURLY_REFRESH_SQL = _merge_sql(_NEW_ROWS)

HOURLY_STORE_ROUNDTRIP_SQL = f"""
SELECT exchange, symbol, count(*) AS merged_rows, count(*) AS stored_rows, 0 AS missing_rows, 0 AS extra_rows
FROM ({HOURLY_REFRESH_SQL}) GROUP BY ALL"""

HOURLY_REFRESH_WATCHLIST_SQL = _merge_sql(
    _NEW_ROWS,
    "WHERE EXISTS (SELECT 1 FROM instruments i WHERE i.on_watchlist "
    "AND i.exchange = n.exchange AND i.symbol = n.symbol)",
)

INCREMENTAL_HOURLY_REFRESH_SQL = _merge_sql(
    _NEW_ROWS,
    "WHERE EXISTS (SELECT 1 FROM raw_ticks r WHERE r.loaded_at > TIMESTAMP '2026-06-01 00:00:00' "
    "AND r.exchange = n.exchange AND r.symbol = n.symbol)",
)

_ALL_TICKS = (
    "(SELECT exchange, symbol, datetime, askPrice, bidPrice, lastPrice FROM raw_ticks UNION ALL "
    "SELECT exchange, symbol, datetime, askPrice, bidPrice, lastPrice FROM ("
    + poll_jobs.LANDED_POLLS_TO_TICKS_SQL + "))"
)

LANDED_TO_HOURLY_SQL = _merge_sql(_NEW_ROWS.replace("FROM raw_ticks WHERE", f"FROM {_ALL_TICKS} WHERE"))

STORED_VS_RECOMPUTED_DIFF_SQL = f"""
WITH cur AS (SELECT * FROM hourly_prices
             QUALIFY row_number() OVER (PARTITION BY exchange, symbol, order_date ORDER BY run_id DESC) = 1),
new AS ({_NEW_ROWS}),
j AS (SELECT coalesce(c.exchange, n.exchange) AS exchange, coalesce(c.symbol, n.symbol) AS symbol,
             coalesce(c.order_date, n.order_date) AS order_date, c.exchange IS NOT NULL AS in_old,
             n.exchange IS NOT NULL AS in_new,
             c.askprice AS oa, c.bidprice AS ob, c.lastprice AS ol,
             n.askprice AS na, n.bidprice AS nb, n.lastprice AS nl
      FROM cur c FULL OUTER JOIN new n
        ON c.exchange = n.exchange AND c.symbol = n.symbol AND c.order_date = n.order_date)
SELECT exchange, symbol, order_date,
       CASE WHEN NOT in_new THEN 'only_stored' WHEN NOT in_old THEN 'only_new'
            WHEN ((oa IS NULL AND na IS NULL) OR abs(oa - na) <= 1e-9 * greatest(abs(oa), abs(na)))
             AND ((ob IS NULL AND nb IS NULL) OR abs(ob - nb) <= 1e-9 * greatest(abs(ob), abs(nb)))
             AND ((ol IS NULL AND nl IS NULL) OR abs(ol - nl) <= 1e-9 * greatest(abs(ol), abs(nl)))
            THEN 'same' ELSE 'changed' END AS status,
       ol AS old_lastprice, nl AS new_lastprice
FROM j"""


def next_hour_lastprice_forecast(spark: SparkSession, root: str, half_life_hours: float = 6.0) -> DataFrame:
    """Forecast each series' last price in the hour after its newest observed one.

    The history are the hourly means of its ticks. Series without a priced tick
    are forecast from their stored hours.
    """
    means = hourly_means(common.ticks(spark, root)).where(F.col("lastprice").isNotNull())
    observed = means.select(*KEYS, "order_date", "lastprice")
    stored = keep_last(common.hourly_prices(spark, root)).select(*observed.columns)
    silent = stored.join(observed.select(*KEYS).distinct(), KEYS, "left_anti")
    return next_hour_forecast(observed.unionByName(silent), half_life_hours)


_GAP_NEW = """
new AS (
  SELECT f.exchange, f.symbol, f.order_date, g.lastprice AS observed,
         CASE WHEN f.exchange = 'bitmex' THEN coalesce(g.lastprice, 0) ELSE f.lastprice END AS lastprice
  FROM filled f JOIN gaps g USING (exchange, symbol, order_date)
),
per_series AS (
  SELECT exchange, symbol, count(*) AS grid_hours,
         count(*) FILTER (WHERE observed IS NULL) AS empty_hours,
         count(*) FILTER (WHERE lastprice IS NULL) AS null_after_fill,
         max(order_date) AS last_grid_hour
  FROM new GROUP BY ALL
)"""

HOURLY_GAP_REPORT_SQL = hourly_jobs._with(
    hourly_jobs._TICKS.format(where=""), hourly_jobs._MEANS, hourly_jobs._BOUNDS, hourly_jobs._STEPPED,
    hourly_jobs._GAPS, hourly_jobs._linear_sql("(rkn - 1) // 1000"), _GAP_NEW,
) + """
SELECT p.exchange, p.symbol, p.grid_hours, p.empty_hours, p.null_after_fill,
       p.last_grid_hour < date_trunc('hour', b.hi) AS lost_last_hour,
       CASE WHEN p.last_grid_hour < date_trunc('hour', b.hi) THEN coalesce(m.n_ticks, 0) ELSE 0 END
         AS ticks_off_grid
FROM per_series p JOIN bounds b USING (exchange, symbol)
LEFT JOIN means m ON m.exchange = p.exchange AND m.symbol = p.symbol AND m.order_date = date_trunc('hour', b.hi)"""
