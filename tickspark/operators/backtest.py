"""The next-hour forecast replayed over each series' history.

The forecast of an hour is a weighted least-squares line through all earlier
prices, read at that hour; a price's weight halves with every half-life of age.
The line depends only on five sums, and those of an hour follow from those of
the price before it: they fade, and one price is added. So a series is passed
over once, whatever its length, and a forecast can only know earlier prices.

The sums are kept about the weighted mean. Sums of squares about the current
hour would lose all digits after a long gap, when old prices weigh next to
nothing but still decide the slope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import hours_between
from tickspark.session import KEYS

#: What a series' older prices weigh at least, after however long a gap.
LEAST_SHARE = 1e-100


def _step(state: Column, hour: Column, half_life: Column) -> Column:
    """Score the forecast of an hour, then add its price to the sums."""
    gap = (hour["at"] - state["at"]).cast("double")
    share = F.greatest(F.pow(F.lit(0.5), gap / half_life), F.lit(LEAST_SHARE))
    weight, xx, xy = state["weight"] * share, state["xx"] * share, state["xy"] * share
    x = state["x"] - gap  # mean time, counted from this hour
    forecast = state["y"] - F.when(state["xx"] > 0, state["xy"] / state["xx"] * x).otherwise(0.0)
    scored = (state["n"] >= 0) & (gap == 1)
    total = weight + 1
    dx, dy = -x, hour["price"] - state["y"]
    first = state["n"] < 0
    zero = F.lit(0.0)
    return F.struct(
        hour["at"].alias("at"), hour["price"].alias("last"),
        F.when(first, 1.0).otherwise(total).alias("weight"),
        F.when(first, zero).otherwise(x + dx / total).alias("x"),
        F.when(first, hour["price"]).otherwise(state["y"] + dy / total).alias("y"),
        F.when(first, zero).otherwise(xx + dx * dx * weight / total).alias("xx"),
        F.when(first, zero).otherwise(xy + dx * dy * weight / total).alias("xy"),
        (F.greatest(state["n"], F.lit(0).cast("long")) + F.when(scored, 1).otherwise(0)).cast("long").alias("n"),
        (state["error"] + F.when(scored, F.abs(forecast - hour["price"])).otherwise(zero)).alias("error"),
        (state["naive"] + F.when(scored, F.abs(state["last"] - hour["price"])).otherwise(zero)).alias("naive"),
    )


def backtest_forecast(hourly: DataFrame, half_lives) -> DataFrame:
    """exchange, symbol, half_life, n, mae, naive_mae; from one row for each observed hour.

    An hour is scored if it and the hour before it have a ``lastprice``. ``mae``
    is the mean absolute error of the forecasts, ``naive_mae`` that of repeating
    the price of the hour before. Series without a scored hour are left out.
    ``half_lives`` are different positive numbers of hours.

    The prices of a series come together in one row: its length is bounded by the
    hours it spans, not by its ticks.
    """
    half_lives = list(half_lives)
    if not half_lives or len(set(half_lives)) < len(half_lives) or min(half_lives) <= 0:
        raise ValueError("half_lives must be different positive numbers of hours")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour = F.struct(hours_between(F.col("order_date"), epoch).alias("at"), F.col("lastprice").alias("price"))
    series = hourly.where("lastprice is not null").groupBy(*KEYS).agg(F.array_sort(F.collect_list(hour)).alias("hours"))
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(0.0).alias("last"), *[F.lit(0.0).alias(c) for c in ("weight", "x", "y", "xx", "xy")],
        F.lit(-1).cast("long").alias("n"), F.lit(0.0).alias("error"), F.lit(0.0).alias("naive"))
    # Dealt out by series and half-life: each is a task's work of its own.
    dealt = series.select(*KEYS, "hours", F.explode(F.array(*[F.lit(int(h)) for h in half_lives])).alias("half_life")).repartition(
        *KEYS, "half_life")
    folded = dealt.select(*KEYS, "half_life", F.aggregate("hours", start, lambda s, h: _step(s, h, F.col("half_life"))).alias("s"))
    return folded.where("s.n > 0").select(
        *KEYS, "half_life", F.col("s.n").alias("n"), (F.col("s.error") / F.col("s.n")).alias("mae"),
        (F.col("s.naive") / F.col("s.n")).alias("naive_mae"))
