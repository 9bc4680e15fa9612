"""Continuous versions of ingestion, validation, latest tick, hourly means and refresh.

State lives in Spark's checkpoint (for streaming aggregates) or in the output
tables themselves. No stream uses a watermark: late ticks of any age must
still update their hour, so the hourly aggregate keeps one state row per
series and hour, a size bounded by the grid rather than by the tick count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions import clean_price, floor_hour
from tickspark.operators.joins import semi_join_keys
from tickspark.operators.quality import validate_ticks
from tickspark.operators.resample import hourly_stats, prepare_ticks
from tickspark.plans.ingest import ingest_polls, ingest_ticks, read_tick_table
from tickspark.plans.refresh import HourlyStore, filled_rows, next_run_id
from tickspark.plans.partitions import read_partitioned
from tickspark.plans.replacement import by_range, finish_replacements, is_filled, replace_partitions
from tickspark.schemas import HOURLY_PRICE_COLUMNS, LANDED_POLLS, POLL_LANDINGS, PRICE_COLUMNS, RAW_TICKS
from tickspark.session import KEYS, prepare_session, staged
from tickspark.sources.landed import poll_ticks
from tickspark.streaming.sources import read_stream, start

HOURLY_MEANS_COLUMNS = [*KEYS, "order_date", *HOURLY_PRICE_COLUMNS, "n_ticks"]
LATEST_COLUMNS = RAW_TICKS.fieldNames()


def ingest_stream(spark: SparkSession, polls_path: str, tick_table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, **trigger):
    """Landed polls of both exchanges → one raw tick table, one streaming query.

    Each micro-batch is parsed and appended with :func:`ingest_polls`, which
    skips ``(poll_id, item)`` keys already stored: a poll redelivered in a
    later batch, or a batch replayed after a restart, is written once.
    """
    prepare_session(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_polls(batch.sparkSession, batch, tick_table)

    return start(read_stream(spark, polls_path, LANDED_POLLS, max_files_per_trigger), handle, checkpoint,
                 **trigger)


def landing_stream(spark: SparkSession, landings_path: str, polls: DataFrame, tick_table: str, log: str,
                   checkpoint: str, max_files_per_trigger: int | None = None, **trigger):
    """Landing records → ticks of the polls that landed, and a log of all records.

    The log keeps every record, also those of polls that landed before, in one
    folder for each micro-batch: a replayed batch replaces its own. Which record
    of a poll was the first is decided by :func:`landing_report` from the log, so
    the order in which records are read does not matter.
    """
    prepare_session(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s, path = batch.sparkSession, f"{log}/micro_batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        landed = s.read.schema(POLL_LANDINGS).parquet(path)
        lo, hi = landed.agg(F.min("poll_id"), F.max("poll_id")).first()
        if lo is not None:
            near = poll_ticks(polls.where(F.col("poll_id").between(lo, hi)))
            ingest_ticks(s, semi_join_keys(near, landed, ["poll_id"]), tick_table)

    return start(read_stream(spark, landings_path, POLL_LANDINGS, max_files_per_trigger), handle, checkpoint, **trigger)


def landing_report(spark: SparkSession, log: str, tick_table: str) -> DataFrame:
    """Per landing batch: its records, polls ingested and skipped, and ticks of the ingested ones.

    A record is skipped if its poll has a record with a smaller ``landing_id``.
    """
    landed = spark.read.schema(POLL_LANDINGS).parquet(log)
    first = landed.groupBy("poll_id").agg(F.min(F.struct("landing_id", "batch_no")).alias("first"))
    ticks = read_tick_table(spark, tick_table).groupBy("poll_id").agg(F.count("*").alias("ticks"))
    ingested = first.join(ticks, "poll_id", "left").groupBy(F.col("first.batch_no").alias("batch_no")).agg(
        F.count("*").alias("ingested"), F.coalesce(F.sum("ticks"), F.lit(0)).alias("ticks"))
    records = landed.groupBy("batch_no").agg(F.count("*").alias("records"))
    taken = F.coalesce("ingested", F.lit(0))
    return records.join(ingested, "batch_no", "left").select(
        "batch_no", "records", taken.alias("ingested"), (F.col("records") - taken).alias("skipped"),
        F.coalesce("ticks", F.lit(0)).alias("ticks"))


def validation_stream(spark: SparkSession, ticks_path: str, clean_table: str, quarantine_table: str,
                      checkpoint: str, min_time, max_time,
                      max_files_per_trigger: int | None = None, **trigger):
    """Raw ticks → clean table and quarantine table (with reason), continuously.

    Each micro-batch is written to its own ``batch_id=<n>`` folder of both
    tables with overwrite, so a replayed batch replaces its own output.
    """
    prepare_session(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_ticks(batch, min_time, max_time).persist()
        valid = F.col("reason").isNull()
        checked.where(valid).write.mode("overwrite").parquet(f"{clean_table}/batch_id={batch_id}")
        checked.where(~valid).write.mode("overwrite").parquet(f"{quarantine_table}/batch_id={batch_id}")
        checked.unpersist()

    return start(read_stream(spark, ticks_path, RAW_TICKS, max_files_per_trigger), handle, checkpoint, **trigger)


def _upsert(table: str, updates: DataFrame, key_columns, partition_columns=KEYS) -> None:
    """Replace the rows of ``updates``' keys in a table partitioned by ``partition_columns``.

    Only the partitions present in ``updates`` are read and rewritten; rows of
    other keys in them are kept. A stopped batch is completed first.
    """
    spark, parts = updates.sparkSession, list(partition_columns)
    layout = by_range(list(dict.fromkeys([*parts, *key_columns])))
    finish_replacements(spark, table, parts, layout)
    rows = updates
    if is_filled(spark, table):
        current = read_partitioned(spark, table, updates.schema, parts)
        current = semi_join_keys(current, updates.select(*parts), parts)
        rows = current.join(updates.select(*key_columns), list(key_columns), "left_anti").unionByName(updates)
    replace_partitions(spark, table, rows, parts, layout)


def latest_tick_stream(spark: SparkSession, ticks_path: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, **trigger):
    """Keep the latest tick of every series: greatest datetime, then loaded_at,
    lastPrice, askPrice, bidPrice (NULL and NaN lowest).

    The table holds one row per series, partitioned by exchange only: a batch
    rewrites the exchanges it touched, never one folder per series.
    """
    prepare_session(spark)
    ticks = read_stream(spark, ticks_path, RAW_TICKS, max_files_per_trigger).where(F.col("datetime").isNotNull())
    ranked = ticks.select(
        *KEYS,
        F.struct("datetime", "loaded_at", *[clean_price(c).alias(c) for c in ("lastPrice", "askPrice", "bidPrice")])
        .alias("t"),
    )
    latest = ranked.groupBy(*KEYS).agg(F.max("t").alias("t")).select(
        *KEYS, "t.datetime", "t.askPrice", "t.bidPrice", "t.lastPrice", "t.loaded_at"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        with staged(batch.select(*LATEST_COLUMNS), "latest-ticks") as changed:
            _upsert(table, changed, KEYS, partition_columns=["exchange"])

    return start(latest, handle, checkpoint, output_mode="update", **trigger)


def hourly_means_stream(spark: SparkSession, ticks_path: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, **trigger):
    """Hourly means per series, revised whenever a tick of that hour arrives.

    A streaming aggregate in update mode emits the hours each batch changed
    with their exact new means; they replace the stored rows of those hours.
    The table is partitioned by UTC day, with rows sorted by series inside
    each day: a batch rewrites only the days it touched (usually the current
    one, plus the days of late ticks), and a series' rows stay together for
    row-group skipping.
    """
    prepare_session(spark)
    ticks = prepare_ticks(read_stream(spark, ticks_path, RAW_TICKS, max_files_per_trigger))
    means = ticks.groupBy(*KEYS, floor_hour("datetime").alias("order_date")).agg(
        *[F.avg(s).alias(d) for s, d in zip(PRICE_COLUMNS, HOURLY_PRICE_COLUMNS)],
        F.count(F.lit(1)).alias("n_ticks"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select(*HOURLY_MEANS_COLUMNS, F.col("order_date").cast("date").alias("day"))
        with staged(dated, "hourly-means") as changed:
            _upsert(table, changed, [*KEYS, "order_date"], partition_columns=["day"])

    return start(means, handle, checkpoint, output_mode="update", **trigger)


def hourly_refresh_stream(spark: SparkSession, ticks_path: str, store_path: str, hours: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, **trigger):
    """Keep the stored hourly table current, recomputing only series in each batch.

    A streaming aggregate keeps the means and the first and last tick of every
    series and hour; the hours that a batch changed replace their rows in the
    table ``hours``. The series they belong to are filled anew from that table,
    never from their ticks, and merged into the store with a run id above all
    earlier ones. A replayed batch writes the same rows again.
    """
    prepare_session(spark)
    store = HourlyStore(spark, store_path)
    store.recover()
    base_run = next_run_id(store.read())
    stats = hourly_stats(prepare_ticks(read_stream(spark, ticks_path, RAW_TICKS, max_files_per_trigger)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        with staged(batch, "changed-hours") as changed:
            _upsert(hours, changed, [*KEYS, "order_date"])
            observed = read_partitioned(s, hours, changed.schema, KEYS)
            touched = semi_join_keys(observed, changed.select(*KEYS))
            HourlyStore(s, store_path).merge(filled_rows(touched, base_run + batch_id))

    return start(stats, handle, checkpoint, output_mode="update", **trigger)


def landed_to_hourly_stream(spark: SparkSession, polls_path: str, tick_table: str, store_path: str, hours: str,
                            checkpoint: str, max_files_per_trigger: int | None = None, **trigger):
    """Landed polls → tick table and stored hourly table, in one streaming query.

    Each micro-batch appends its new ticks and then works out the hours they lie
    in from all kept ticks of those hours. These rows replace their predecessors
    in the table ``hours``, from which the touched series are filled anew and
    merged into the store. So a batch reads the ticks of its own hours, never a
    series' whole history. Every step gives the same tables when a batch is
    replayed after a stop, whichever of them were done.
    """
    prepare_session(spark)
    store = HourlyStore(spark, store_path)
    store.recover()
    base_run = next_run_id(store.read())

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        with staged(poll_ticks(batch), "landed-ticks") as landed:
            ingest_ticks(s, landed, tick_table)
            landed_hours = landed.where(F.col("datetime").isNotNull()).select(
                *KEYS, floor_hour("datetime").alias("order_date")).distinct()
            with staged(landed_hours, "landed-hours") as touched:
                lo, hi = touched.agg(F.min("order_date"), F.max("order_date")).first()
                if lo is None:
                    return
                ticks = semi_join_keys(prepare_ticks(read_tick_table(s, tick_table)), touched).where(
                    (F.col("datetime") >= F.lit(lo)) & (F.col("datetime") < F.lit(hi) + F.expr("INTERVAL 1 HOUR")))
                changed = hourly_stats(ticks).join(touched, [*KEYS, "order_date"], "left_semi")
                _upsert(hours, changed, [*KEYS, "order_date"])
                observed = semi_join_keys(read_partitioned(s, hours, changed.schema, KEYS), touched)
                HourlyStore(s, store_path).merge(filled_rows(observed, base_run + batch_id))

    return start(read_stream(spark, polls_path, LANDED_POLLS, max_files_per_trigger), handle, checkpoint, **trigger)
