"""Hourly resampling of ticks: means per clock hour, series bounds and the grid.

A series is one ``(exchange, symbol)``. The plan is written so that the tick
table is scanned once and reduced early:

1. ticks are grouped by series and clock hour with a partial (map-side)
   aggregate, which also keeps each hour's first and last tick time;
2. the series bounds come from those hourly rows, not from a second scan;
3. each observed hour expands to itself and the empty hours after it, so the
   grid needs no join.

A hot series holding a large share of ticks only makes its own hours busy,
and the partial aggregate collapses them before the shuffle. Everything after
step 1 handles one row per series and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import clean_price, floor_hour, hours_between
from tickspark.schemas import HOURLY_PRICE_COLUMNS, PRICE_COLUMNS
from tickspark.session import KEYS

GRIDS = ("stepped", "full")
FILLS = ("none", "zero", "linear")
# Grid positions that one row stands for while they are dealt to tasks.
GRID_BLOCK = 1000


def prepare_ticks(raw: DataFrame) -> DataFrame:
    """Ticks fit for resampling: non-NULL time, NaN prices read as NULL.

    Every copy of a tick is kept; repeated ticks weigh each time they occur.
    """
    return raw.where(F.col("datetime").isNotNull()).select(
        *KEYS, "datetime", *[clean_price(c).alias(c) for c in PRICE_COLUMNS]
    )


def hourly_stats(ticks: DataFrame) -> DataFrame:
    """Per series and clock hour: means, tick count, first and last tick time."""
    return ticks.groupBy(*KEYS, floor_hour("datetime").alias("order_date")).agg(
        *[F.avg(src).alias(dst) for src, dst in zip(PRICE_COLUMNS, HOURLY_PRICE_COLUMNS)],
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("datetime").alias("first_tick"),
        F.max("datetime").alias("last_tick"),
    )


def hourly_means(ticks: DataFrame) -> DataFrame:
    """Mean ask, bid and last price per series and hour that has ticks."""
    return hourly_stats(ticks).select(
        *KEYS, "order_date", *HOURLY_PRICE_COLUMNS, "n_ticks"
    )


def series_bounds(ticks: DataFrame) -> DataFrame:
    """First and last tick time and tick count of each series."""
    return ticks.groupBy(*KEYS).agg(
        F.min("datetime").alias("first_tick"),
        F.max("datetime").alias("last_tick"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def grid_hours(first_tick, last_tick, grid: str = "stepped"):
    """Number of grid rows of a series with the given bounds."""
    if grid == "stepped":
        return hours_between(last_tick, first_tick) + F.lit(1)
    if grid == "full":
        return hours_between(floor_hour(last_tick), floor_hour(first_tick)) + F.lit(1)
    raise ValueError(f"grid must be one of {GRIDS}, not {grid!r}")


def hour_grid(bounds: DataFrame, grid: str = "stepped") -> DataFrame:
    """Hourly grid rows ``(exchange, symbol, order_date, rkn)`` from series bounds.

    ``grid='stepped'`` steps one hour at a time from the unfloored first tick
    while the step does not pass the last tick, then floors each step: a series
    gets ``floor((last - first) / 1h) + 1`` hours, and loses its last tick's
    hour when that tick lies earlier in its hour than the first tick did.
    ``grid='full'`` covers every hour from the first tick's hour to the last
    tick's hour. ``rkn`` is the 1-based position.

    Bounds are few, so Spark would expand them all in one task. Each series is
    first cut into blocks of positions, which are dealt over all tasks.
    """
    length = grid_hours(F.col("first_tick"), F.col("last_tick"), grid)
    start = F.col("first_tick") if grid == "stepped" else floor_hour("first_tick")
    blocks = bounds.select(*KEYS, start.alias("start"), (length - F.lit(1)).cast("bigint").alias("last")).select(
        *KEYS, "start", "last",
        F.explode(F.sequence(F.lit(0).cast("bigint"), "last", F.lit(GRID_BLOCK).cast("bigint"))).alias("first"),
    )
    tasks = int(bounds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stop = F.least(F.col("first") + F.lit(GRID_BLOCK - 1), F.col("last"))
    steps = blocks.repartition(tasks, *KEYS, "first").select(
        *KEYS, "start", F.explode(F.sequence(F.col("first"), stop)).alias("pos")
    )
    return steps.select(
        *KEYS,
        floor_hour(F.timestamp_add("HOUR", F.col("pos"), F.col("start"))).alias("order_date"),
        (F.col("pos") + F.lit(1)).alias("rkn"),
    )


def _end_hour(first_tick, last_tick, grid: str):
    """Last hour of a series' grid."""
    if grid == "stepped":
        steps = grid_hours(first_tick, last_tick, "stepped") - F.lit(1)
        return floor_hour(F.timestamp_add("HOUR", steps, first_tick))
    if grid == "full":
        return floor_hour(last_tick)
    raise ValueError(f"grid must be one of {GRIDS}, not {grid!r}")


def count_off_grid(stats: DataFrame, grid: str = "stepped") -> DataFrame:
    """Rows of :func:`hourly_stats` with ``ticks_off_grid``: the ticks of their series past its grid's end."""
    series = Window.partitionBy(*KEYS)
    end_hour = _end_hour(F.min("first_tick").over(series), F.max("last_tick").over(series), grid)
    off = F.when(F.col("order_date") > F.col("_end"), F.col("n_ticks")).otherwise(F.lit(0))
    return stats.withColumn("_end", end_hour).withColumn("ticks_off_grid", F.sum(off).over(series)).drop("_end")


def hourly_series(ticks: DataFrame, grid: str = "stepped", fills=None,
                  block_hours: int | None = 1000) -> DataFrame:
    """Hourly grid rows per series from its ticks; see :func:`fill_hours`."""
    return fill_hours(hourly_stats(ticks), grid, fills, block_hours)


def fill_hours(stats: DataFrame, grid: str = "stepped", fills=None,
               block_hours: int | None = 1000, columns=HOURLY_PRICE_COLUMNS) -> DataFrame:
    """Hourly grid rows per series with means filled by policy, in one windowed pass.

    ``stats`` are rows of :func:`hourly_stats`.

    ``fills`` maps an output column name to ``(column, policy)``, the policy
    being ``'none'`` (the hour's mean, NULL when empty), ``'zero'`` (empty
    means become 0) or ``'linear'`` (interpolation by grid position within
    blocks of ``block_hours``; ``None`` for the whole series). By default
    each price column is returned unfilled.

    The plan makes one window pass per series over the observed hours only:

    1. the series' first and last tick give its grid's first and last hour;
       observed hours past the last grid hour count nowhere and are dropped;
    2. each observed hour gets, per column, its nearest non-NULL anchor at
       or before it and strictly after it;
    3. each observed hour expands to itself plus the empty hours up to the
       next observed hour (or the grid's end), and every row's value comes
       from the two anchors by formula.

    Empty hours thus never take part in a sort or a join, and a series'
    rows are bounded by its time span, not by its tick count.
    """
    fills = {c: (c, "none") for c in columns} if fills is None else dict(fills)
    series = Window.partitionBy(*KEYS)
    with_bounds = stats.select(
        *KEYS, "order_date", *columns,
        F.min("first_tick").over(series).alias("lo"),
        F.max("last_tick").over(series).alias("hi"),
    )
    bounded = with_bounds.select(
        *KEYS, "order_date", *columns,
        floor_hour("lo").alias("start_hour"),
        _end_hour(F.col("lo"), F.col("hi"), grid).alias("end_hour"),
    ).where(F.col("order_date") <= F.col("end_hour"))

    ordered = Window.partitionBy(*KEYS).orderBy("order_date")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*KEYS).orderBy(F.col("order_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    anchored_cols = sorted({src for src, policy in fills.values() if policy == "linear"})
    step = F.expr("INTERVAL 1 HOUR")
    position = hours_between(F.col("order_date"), F.col("start_hour")) + F.lit(1)
    positioned = bounded.withColumn("obs_rkn", position.cast("bigint"))
    anchors = []
    for c in anchored_cols:
        a = F.when(F.col(c).isNotNull(), F.struct(F.col("obs_rkn").alias("k"), F.col(c).alias("v")))
        anchors += [F.last(a, ignorenulls=True).over(upto).alias(f"_prev_{c}"),
                    F.last(a, ignorenulls=True).over(after).alias(f"_next_{c}")]
    # Windows first, on observed hours only; the expansion to empty hours follows.
    observed_rows = positioned.select(
        *KEYS, "order_date", "end_hour", "obs_rkn", *columns, *anchors,
        F.lead("order_date").over(ordered).alias("next_hour"),
    )

    def block(k):
        return F.floor((k - F.lit(1)) / F.lit(block_hours)) if block_hours is not None else F.lit(0)

    # Per observed hour and column: anchor positions, blocks and the rise between anchors.
    per_anchor = []
    for c in anchored_cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        per_anchor += [
            prev["k"].alias(f"_pk_{c}"), prev["v"].alias(f"_pv_{c}"), block(prev["k"]).alias(f"_pb_{c}"),
            nxt["k"].alias(f"_nk_{c}"), block(nxt["k"]).alias(f"_nb_{c}"),
            (nxt["v"] - prev["v"]).alias(f"_rise_{c}"), (nxt["k"] - prev["k"]).alias(f"_run_{c}"),
        ]
    stop = F.least(F.coalesce(F.col("next_hour") - step, F.col("end_hour")), F.col("end_hour"))
    spans = observed_rows.select(
        *KEYS, "obs_rkn", *columns, *per_anchor,
        F.posexplode(F.sequence(F.col("order_date"), stop, step)).alias("offset", "order_date"),
    ).withColumn("rkn", F.col("obs_rkn") + F.col("offset")).withColumn("_blk", block(F.col("rkn")))

    own = F.col("offset") == 0

    def observed(c):
        return F.when(own, F.col(c))

    def linear(c):
        prev_ok = F.col(f"_pk_{c}").isNotNull() & (F.col(f"_pb_{c}") == F.col("_blk"))
        next_ok = F.col(f"_nk_{c}").isNotNull() & (F.col(f"_nb_{c}") == F.col("_blk"))
        value = F.col(f"_pv_{c}") + F.col(f"_rise_{c}") * (F.col("rkn") - F.col(f"_pk_{c}")) / F.col(f"_run_{c}")
        return (F.when(own & F.col(c).isNotNull(), F.col(c))
                .when(~prev_ok, F.lit(None).cast("double"))
                .when(~next_ok, F.col(f"_pv_{c}"))
                .otherwise(value))

    def filled(src, policy):
        if policy == "none":
            return observed(src)
        if policy == "zero":
            return F.coalesce(observed(src), F.lit(0.0))
        if policy == "linear":
            return linear(src)
        raise ValueError(f"unknown fill policy {policy!r}")

    return spans.select(
        *KEYS, "order_date",
        *[filled(src, policy).alias(name) for name, (src, policy) in fills.items()],
        F.col("rkn").cast("bigint").alias("rkn"),
    )


def hourly_with_gaps(ticks: DataFrame, grid: str = "stepped") -> DataFrame:
    """Hourly means laid on each series' grid; empty hours keep NULL means.

    Ticks whose hour is not on the grid count nowhere.
    """
    return hourly_series(ticks, grid).select(*KEYS, "order_date", *HOURLY_PRICE_COLUMNS, "rkn")
