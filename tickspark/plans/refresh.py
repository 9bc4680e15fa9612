"""Refresh of the stored hourly table.

New rows are recomputed from all ticks of the series being refreshed, each
exchange with its own fill (bitmex: empty hours 0; binance: linear in blocks
of 1,000 positions), stamped with the run's ``run_id`` and merged with the
stored rows by keep-last per hour. Stored hours the new grid lacks survive
with their old values and ``rkn``.

The stored table is Parquet partitioned by ``exchange`` and ``symbol``. A
refresh replaces only the partitions of the refreshed series, each whole, so
that no hour has two rows. A run that stops midway can simply be run again:
the next one first completes what was left (see
:mod:`tickspark.plans.replacement`), and the merge is idempotent for a given
``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators.joins import semi_join_keys
from tickspark.operators.resample import FILLS, fill_hours, hourly_series, hourly_stats
from tickspark.operators.stored import STORED_COLUMNS, keep_last
from tickspark.plans.partitions import read_partitioned
from tickspark.plans.replacement import by_range, fill_table, finish_replacements, is_filled, replace_partitions
from tickspark.schemas import HOURLY_PRICE_COLUMNS, STORED_HOURLY
from tickspark.session import KEYS, staged

# How each exchange's stored series fill empty hours.
EXCHANGE_FILLS = {"bitmex": "zero", "binance": "linear"}
DEFAULT_BLOCK_HOURS = 1000
STORE_LAYOUT = by_range([*KEYS, "order_date"])


def resample_hourly(ticks: DataFrame, *, fill: str = "linear", grid: str = "stepped",
                    block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Hourly series from prepared ticks: grid, means and one fill policy."""
    if fill not in FILLS:
        raise ValueError(f"fill must be one of {FILLS}, not {fill!r}")
    fills = {c: (c, fill) for c in HOURLY_PRICE_COLUMNS}
    return hourly_series(ticks, grid, fills, block_hours)


def new_hourly_rows(ticks: DataFrame, run_id=None, fills=None,
                    block_hours: int | None = DEFAULT_BLOCK_HOURS,
                    default_fill: str = "linear") -> DataFrame:
    """Refreshed hourly rows for every series in ``ticks``; see :func:`filled_rows`."""
    return filled_rows(hourly_stats(ticks), run_id, fills, block_hours, default_fill)


def filled_rows(hours: DataFrame, run_id=None, fills=None,
                block_hours: int | None = DEFAULT_BLOCK_HOURS,
                default_fill: str = "linear", unfilled: dict[str, str] | None = None) -> DataFrame:
    """Refreshed hourly rows from rows of ``hourly_stats``, filled per exchange.

    One plan serves all exchanges: every fill variant is expressed and each
    row takes the one of its exchange's policy. ``unfilled`` names further
    output columns and the columns of ``hours`` they show, NULL in empty hours.
    """
    policies = dict(EXCHANGE_FILLS if fills is None else fills)
    variants = {}
    for c in HOURLY_PRICE_COLUMNS:
        for policy in FILLS:
            variants[f"_{policy}_{c}"] = (c, policy)
    unfilled = unfilled or {}
    variants |= {name: (c, "none") for name, c in unfilled.items()}
    rows = fill_hours(hours, "stepped", variants, block_hours,
                      columns=list(dict.fromkeys([*HOURLY_PRICE_COLUMNS, *unfilled.values()])))

    def by_policy(c):
        expr = None
        for policy in FILLS:
            exchanges = [e for e, f in policies.items() if f == policy]
            if not exchanges:
                continue
            cond = F.col("exchange").isin(exchanges)
            expr = F.when(cond, F.col(f"_{policy}_{c}")) if expr is None else expr.when(cond, F.col(f"_{policy}_{c}"))
        fallback = F.col(f"_{default_fill}_{c}")
        return fallback if expr is None else expr.otherwise(fallback)

    out = rows.select(*KEYS, "order_date", *[by_policy(c).alias(c) for c in HOURLY_PRICE_COLUMNS], "rkn",
                      *unfilled)
    if run_id is not None:
        out = out.withColumn("run_id", F.lit(run_id).cast("bigint"))
    return out


def merge_hourly(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows and new rows merged: one row per hour, newest run first."""
    both = stored.select(*STORED_COLUMNS).unionByName(new_rows.select(*STORED_COLUMNS))
    return keep_last(both)


def next_run_id(stored: DataFrame) -> int:
    """A run id above every stored one (1 for an empty table)."""
    top = stored.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


class HourlyStore:
    """The stored hourly table: Parquet partitioned by exchange and symbol."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Whether the table has its first rows; see :meth:`start_from`."""
        return is_filled(self.spark, self.path)

    def start_from(self, source: DataFrame) -> None:
        """Fill a table that does not exist yet with one row per hour of ``source``.

        If that was stopped, the table still counts as missing, and the next
        call writes its rows again.
        """
        if not self.exists():
            fill_table(self.spark, self.path, keep_last(source), KEYS, STORE_LAYOUT)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], STORED_HOURLY)
        return read_partitioned(self.spark, self.path, STORED_HOURLY, KEYS)

    def recover(self) -> None:
        """Complete a replacement that an earlier run left unfinished."""
        finish_replacements(self.spark, self.path, KEYS, STORE_LAYOUT)

    def replace_series(self, rows: DataFrame) -> None:
        """Overwrite the partitions of the series present in ``rows``, nothing else."""
        replace_partitions(self.spark, self.path, rows.select(*STORED_COLUMNS), KEYS, STORE_LAYOUT)

    def merge(self, new_rows: DataFrame) -> None:
        """Merge new rows into their series; all other series keep their files."""
        self.recover()
        with staged(new_rows.select(*STORED_COLUMNS), "hourly-rows") as rows:
            stored = semi_join_keys(self.read(), rows.select(*KEYS))
            self.replace_series(merge_hourly(stored, rows))

    def compact(self) -> None:
        """Rewrite the table with one row per hour."""
        self.recover()
        self.replace_series(keep_last(self.read()))


def refresh_hourly(store: HourlyStore, ticks: DataFrame, run_id: int,
                   only_series: DataFrame | None = None, fills=None,
                   block_hours: int | None = DEFAULT_BLOCK_HOURS) -> None:
    """Recompute the series with ticks (or the listed ones) and merge them in.

    ``ticks`` are prepared ticks (see :func:`tickspark.operators.resample.prepare_ticks`).
    ``only_series`` restricts the refresh to a key list; series outside it keep
    their stored partitions untouched.
    """
    if only_series is not None:
        ticks = semi_join_keys(ticks, only_series)
    store.merge(new_hourly_rows(ticks, run_id, fills, block_hours))


def refreshed_table(stored: DataFrame, ticks: DataFrame, run_id: int,
                    only_series: DataFrame | None = None, fills=None,
                    block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """The table a refresh would leave, as a DataFrame, without writing.

    Every series ends with one row per hour; refreshed series merge their new
    rows, the others keep their newest stored rows.
    """
    if only_series is not None:
        ticks = semi_join_keys(ticks, only_series)
    return merge_hourly(stored, new_hourly_rows(ticks, run_id, fills, block_hours))
