"""Scalar column functions for prices and times.

All of them compile to JVM expressions (whole-stage codegen); none is a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Rejects NaN, Infinity, empty text, "-",
# thousands separators and surrounding blanks.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(c) -> Column:
    """A double price with NaN turned into NULL (a NaN would poison a mean)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


#: The start of a text that names a day, an hour and a minute.
FULL_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def parse_price(text) -> Column:
    """Price from payload text: a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_integer(text) -> Column:
    """Integer from payload text (no fraction, no exponent), else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


#: Epoch milliseconds of the years 1 to 9999.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def is_epoch_millis(millis) -> Column:
    """Whether a number is a time in milliseconds within the years 1 to 9999."""
    return F.coalesce(_col(millis).between(*MILLIS_RANGE), F.lit(False))


def parse_epoch_millis(millis) -> Column:
    """Epoch milliseconds (UTC) as a TIMESTAMP_NTZ holding UTC wall time.

    NULL outside the years 1 to 9999, such as for a time in nanoseconds. Added to the epoch as wall-time arithmetic, so the session zone plays no part.
    """
    within = F.when(is_epoch_millis(millis), _col(millis))
    return F.timestamp_add("MILLISECOND", within, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_utc_timestamp(text) -> Column:
    """ISO-8601 text to UTC wall time as TIMESTAMP_NTZ.

    A trailing ``Z`` or numeric offset is applied; text without a zone is taken
    as UTC already. Unparseable text gives NULL, and so does text without a full
    date, hour and minute, which a cast would complete. Needs a UTC session (see
    :func:`tickspark.session.prepare_session`).
    """
    t = _col(text)
    return F.when(t.rlike(FULL_TIME), t.try_cast("timestamp")).cast("timestamp_ntz")


def floor_hour(ts) -> Column:
    """Start of the clock hour of a TIMESTAMP_NTZ, independent of the session zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_of(ts) -> Column:
    """UTC day of a TIMESTAMP_NTZ as a DATE."""
    return _col(ts).cast("date")


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` for TIMESTAMP_NTZ values."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    return F.floor(micros_between(later, earlier) / F.lit(3_600_000_000)).cast("bigint")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double."""
    return micros_between(later, earlier) / F.lit(1_000_000.0)
