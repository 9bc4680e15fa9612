"""Fixed schemas of every table the library reads or writes; nothing is inferred."""

from pyspark.sql import types as T

PRICE_COLUMNS = ["askPrice", "bidPrice", "lastPrice"]
HOURLY_PRICE_COLUMNS = ["askprice", "bidprice", "lastprice"]

RAW_TICKS = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("askPrice", T.DoubleType()),
        T.StructField("bidPrice", T.DoubleType()),
        T.StructField("lastPrice", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LANDED_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("trades_body", T.StringType()),
    ]
)

POLL_LANDINGS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("askprice", T.DoubleType()),
        T.StructField("bidprice", T.DoubleType()),
        T.StructField("lastprice", T.DoubleType()),
        T.StructField("rkn", T.LongType()),
    ]
)

STORED_HOURLY = T.StructType(HOURLY.fields + [T.StructField("run_id", T.LongType())])

INSTRUMENTS = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("on_watchlist", T.BooleanType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("delisted_at", T.TimestampNTZType()),
    ]
)

# Ticks produced from landed polls, keyed by (poll_id, item).
POLL_TICKS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("askPrice", T.DoubleType()),
        T.StructField("bidPrice", T.DoubleType()),
        T.StructField("lastPrice", T.DoubleType()),
    ]
)

# Payload shapes. Every leaf is read as text: a JSON number keeps its literal
# text, so quoted and bare numbers are handled alike and validated afterwards.
BINANCE_QUOTE = "struct<askPrice:string,bidPrice:string>"
BINANCE_TRADE = "struct<price:string,time:string>"
BITMEX_INSTRUMENT = "struct<askPrice:string,bidPrice:string,lastPrice:string,timestamp:string>"

# Raw ticks with their validation reason (NULL for a valid tick).
VALIDATED_TICKS = T.StructType(RAW_TICKS.fields + [T.StructField("reason", T.StringType())])

# Hourly means per series and hour with ticks, and the hour's tick count.
HOURLY_MEANS = T.StructType(
    [f for f in HOURLY.fields if f.name != "rkn"] + [T.StructField("n_ticks", T.LongType())]
)
