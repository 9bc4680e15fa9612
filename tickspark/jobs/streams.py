"""Streaming jobs run once over everything available (``availableNow``).

Each job drains its input stream and returns the table it maintains. ``state``
names the folder of its tables and checkpoint: a later run with the same folder
resumes where the last one ended. Without it the job starts afresh in the shared
folder. To keep tables current without an end, start the streams of
:mod:`tickspark.streaming.jobs` with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.jobs import common
from tickspark.jobs import hourly as hourly_jobs
from tickspark.jobs import polls as poll_jobs
from tickspark.jobs import refresh as refresh_jobs
from tickspark.jobs import ticks as tick_jobs
from tickspark.plans.ingest import read_tick_table
from tickspark.plans.partitions import read_partitioned
from tickspark.plans.refresh import HourlyStore
from tickspark.schemas import HOURLY, HOURLY_MEANS, RAW_TICKS, VALIDATED_TICKS
from tickspark.session import prepare_session, shared_dir, table_path
from tickspark.streaming import jobs as streams

VALIDATED_COLUMNS = [*RAW_TICKS.fieldNames(), "reason"]


def _run(query) -> None:
    query.awaitTermination()


def tick_ingest_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Landed polls streamed into one raw tick table; returns the table's ticks."""
    prepare_session(spark)
    base = state or shared_dir(spark, "tick-ingest-stream")
    _run(streams.ingest_stream(spark, table_path(root, "landed_polls"), f"{base}/ticks", f"{base}/checkpoint"))
    return read_tick_table(spark, f"{base}/ticks").select(*poll_jobs.POLL_TICK_COLUMNS)


def stream_tick_ingest_redelivery_report(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per landing batch, how many polls were new and how many had landed before."""
    base = state or shared_dir(spark, "landing-stream")
    _run(streams.landing_stream(spark, table_path(root, "poll_landings"), common.landed_polls(spark, root), f"{base}/ticks",
                                f"{base}/log", f"{base}/checkpoint"))
    return streams.landing_report(spark, f"{base}/log", f"{base}/ticks")


def stream_tick_validation(spark: SparkSession, root: str, state: str | None = None,
                           min_time=tick_jobs.VALID_FROM, max_time=tick_jobs.VALID_UNTIL) -> DataFrame:
    """Raw ticks streamed into clean and quarantine tables; returns both, with reasons."""
    prepare_session(spark)
    base = state or shared_dir(spark, "tick-validation-stream")
    clean, quarantine = f"{base}/clean", f"{base}/quarantine"
    _run(streams.validation_stream(spark, table_path(root, "raw_ticks"), clean, quarantine,
                                   f"{base}/checkpoint", min_time, max_time))
    read = spark.read.schema(VALIDATED_TICKS)
    return read.parquet(clean).unionByName(read.parquet(quarantine)).select(*VALIDATED_COLUMNS)


def stream_latest_tick(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The latest tick of every series, maintained from the tick stream."""
    prepare_session(spark)
    base = state or shared_dir(spark, "latest-tick-stream")
    _run(streams.latest_tick_stream(spark, table_path(root, "raw_ticks"), f"{base}/latest",
                                    f"{base}/checkpoint"))
    return read_partitioned(spark, f"{base}/latest", RAW_TICKS, ["exchange"]).select(*streams.LATEST_COLUMNS)


def stream_hourly_means(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Hourly means per series maintained from the tick stream, late ticks included."""
    prepare_session(spark)
    base = state or shared_dir(spark, "hourly-means-stream")
    _run(streams.hourly_means_stream(spark, table_path(root, "raw_ticks"), f"{base}/means",
                                     f"{base}/checkpoint"))
    return spark.read.schema(HOURLY_MEANS).parquet(f"{base}/means").select(*streams.HOURLY_MEANS_COLUMNS)


def hourly_refresh_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The stored hourly table kept current from the tick stream, starting from hourly_prices."""
    prepare_session(spark)
    base = state or shared_dir(spark, "hourly-refresh-stream")
    store = HourlyStore(spark, f"{base}/store")
    store.start_from(common.hourly_prices(spark, root))
    _run(streams.hourly_refresh_stream(spark, table_path(root, "raw_ticks"), store.path,
                                       f"{base}/hours", f"{base}/checkpoint"))
    return store.read().select(*HOURLY.fieldNames())


def landed_to_hourly_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Landed polls streamed into ticks and refreshed hourly prices; returns the hourly table."""
    prepare_session(spark)
    base = state or shared_dir(spark, "landed-to-hourly-stream")
    _run(streams.landed_to_hourly_stream(spark, table_path(root, "landed_polls"), f"{base}/ticks", f"{base}/store",
                                         f"{base}/hours", f"{base}/checkpoint"))
    return HourlyStore(spark, f"{base}/store").read().select(*HOURLY.fieldNames())


TICK_INGEST_STREAM_SQL = poll_jobs.LANDED_POLLS_TO_TICKS_SQL
STREAM_TICK_VALIDATION_SQL = tick_jobs.VALIDATED_TICKS_SQL
STREAM_HOURLY_MEANS_SQL = hourly_jobs.HOURLY_MEANS_SQL
HOURLY_REFRESH_STREAM_SQL = (
    "SELECT exchange, symbol, order_date, askprice, bidprice, lastprice, rkn FROM ("
    + refresh_jobs.HOURLY_REFRESH_SQL + ")"
)
# All polls land in one batch of the given table, so no earlier grid leaves a row.
LANDED_TO_HOURLY_STREAM_SQL = refresh_jobs._NEW_ROWS.replace(
    "FROM raw_ticks WHERE", f"FROM ({poll_jobs.LANDED_POLLS_TO_TICKS_SQL}) WHERE")
STREAM_TICK_INGEST_REDELIVERY_REPORT_SQL = f"""
WITH l AS (SELECT batch_no, poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY landing_id) = 1 AS first FROM poll_landings),
t AS (SELECT poll_id, count(*) AS ticks FROM ({poll_jobs.LANDED_POLLS_TO_TICKS_SQL}) GROUP BY ALL)
SELECT batch_no, count(*) AS records, count(*) FILTER (first) AS ingested, count(*) FILTER (NOT first) AS skipped,
       CAST(coalesce(sum(ticks) FILTER (first), 0) AS BIGINT) AS ticks
FROM l LEFT JOIN t USING (poll_id) GROUP BY ALL"""
STREAM_LATEST_TICK_SQL = """
WITH t AS (SELECT exchange, symbol, datetime, loaded_at,
                  CASE WHEN isnan(askPrice) THEN NULL ELSE askPrice END AS askPrice,
                  CASE WHEN isnan(bidPrice) THEN NULL ELSE bidPrice END AS bidPrice,
                  CASE WHEN isnan(lastPrice) THEN NULL ELSE lastPrice END AS lastPrice
           FROM raw_ticks WHERE datetime IS NOT NULL)
SELECT exchange, symbol, datetime, askPrice, bidPrice, lastPrice, loaded_at FROM t
QUALIFY row_number() OVER (PARTITION BY exchange, symbol
  ORDER BY datetime DESC, loaded_at DESC NULLS LAST, lastPrice DESC NULLS LAST,
           askPrice DESC NULLS LAST, bidPrice DESC NULLS LAST) = 1"""
