"""Moments when one exchange asks less for an asset than the other one bids.

At any time each series has a quote: its newest tick with both prices, if that
is not too old. A pair of series is compared whenever either of them gets a new
quote, so both sides drive the comparison.

A window over a whole pair would put the ticks of a much-traded asset into one
task. Time is therefore cut into ranges that are compared on their own. A quote
also enters the ranges that begin while it is still valid, which gives each
range the quotes it inherits. Ranges are several times as long as a quote is
valid, so few quotes are copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import clean_price
from tickspark.operators.joins import bounded_broadcast
from tickspark.session import KEYS

PAIR = ["base_asset", "binance_symbol", "bitmex_symbol"]
#: Length of a time range, in times that a quote is valid; and the shortest range.
RANGE_AGES, SHORTEST_RANGE = 16, dt.timedelta(hours=1)


def exchange_pairs(instruments: DataFrame) -> DataFrame:
    """Each binance and bitmex series of the same base asset, once."""
    listed = instruments.where(F.col("base_asset").isNotNull() & F.col("symbol").isNotNull())
    side = lambda exchange: listed.where(F.col("exchange") == exchange).select(
        "base_asset", F.col("symbol").alias(f"{exchange}_symbol")).distinct()
    return side("binance").join(side("bitmex"), "base_asset")


def quotes(raw: DataFrame) -> DataFrame:
    """One quote for each series and time: exchange, symbol, datetime, ask, bid.

    Only ticks with both prices above 0 count. Of several at one time, the one
    loaded last is taken, then the one with the highest bid, then the lowest ask.
    """
    ask, bid = clean_price("askPrice"), clean_price("bidPrice")
    both = raw.where(F.col("datetime").isNotNull() & (ask > 0) & (bid > 0))
    best = both.groupBy(*KEYS, "datetime").agg(F.max(F.struct("loaded_at", bid.alias("bid"), (-ask).alias("less"))).alias("q"))
    return best.select(*KEYS, "datetime", (-F.col("q.less")).alias("ask"), "q.bid")


def quote_crossings(raw: DataFrame, instruments: DataFrame, max_age: dt.timedelta) -> DataFrame:
    """base_asset, binance_symbol, bitmex_symbol, datetime, buy_on, ask, bid, margin.

    ``ask`` is the price on the exchange ``buy_on`` and ``bid`` the higher one
    on the other exchange. A quote counts while it is at most ``max_age`` old.
    """
    if max_age < dt.timedelta(0):
        raise ValueError("max_age must not be negative")
    age = max_age // dt.timedelta(microseconds=1)
    span = max(RANGE_AGES * age, SHORTEST_RANGE // dt.timedelta(microseconds=1))
    pairs = exchange_pairs(instruments)
    sides = [pairs.select(*PAIR, F.lit(e).alias("exchange"), F.col(f"{e}_symbol").alias("symbol")) for e in ("binance", "bitmex")]
    of_pairs = quotes(raw).join(bounded_broadcast(sides[0].unionByName(sides[1])), KEYS)

    at = F.unix_micros(F.col("datetime").cast("timestamp"))
    first, last = F.floor(at / span), F.floor((at + age) / span)
    ranged = of_pairs.withColumn("at", at).withColumn("own", first).withColumn("range", F.explode(F.sequence(first, last)))
    # Quotes of equal time are peers: a row sees both sides' quotes of its own time.
    upto = Window.partitionBy(*PAIR, "range").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    quote = F.struct("at", "ask", "bid")
    newest = {e: F.last(F.when(F.col("exchange") == e, quote), ignorenulls=True).over(upto) for e in ("binance", "bitmex")}
    seen = ranged.withColumns(newest).where(F.col("range") == F.col("own"))
    valid = [F.col("at") - F.col(f"{e}.at") <= age for e in newest]
    once = (F.col("exchange") == "binance") | (F.col("binance.at") < F.col("at"))  # both quoted: one comparison
    offers = F.array(*[
        F.struct(F.lit(a).alias("buy_on"), F.col(f"{a}.ask").alias("ask"), F.col(f"{b}.bid").alias("bid"))
        for a, b in (("binance", "bitmex"), ("bitmex", "binance"))
    ])
    crossed = seen.where(valid[0] & valid[1] & once).select(*PAIR, "datetime", F.inline(offers)).where("ask < bid")
    return crossed.withColumn("margin", F.col("bid") - F.col("ask"))
