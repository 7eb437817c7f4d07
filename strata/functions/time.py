"""Time expressions that read timestamps as wall-clock values.

Trip times are stored without a time zone (``timestamp_ntz``). Spark's
``date_trunc`` converts through the session time zone, which moves hours that
fall in a daylight-saving gap, so the buckets here are rebuilt from their
calendar parts instead. The results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.util import as_column

GRAINS = ("month", "day", "hour")


def time_bucket(ts: Column | str, grain: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its month, day or hour.

    NULL stays NULL. The result keeps the ``timestamp_ntz`` type.
    """
    c = as_column(ts)
    g = grain.lower()
    if g == "day":
        return c.cast("date").cast("timestamp_ntz")
    zero = F.lit(0)
    if g == "month":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), zero, zero, zero)
    if g == "hour":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), zero, zero)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Integer YEAR, MONTH, DAY (of month) and HOUR of a timestamp or date.

    A date has no time of day; its HOUR is NULL.
    """
    c = as_column(ts)
    return {
        "YEAR": F.year(c).cast("int"),
        "MONTH": F.month(c).cast("int"),
        "DAY": F.dayofmonth(c).cast("int"),
        "HOUR": F.hour(c).cast("int"),
    }


def calendar_hash_key(year: Column | str, month: Column | str, day: Column | str,
                      hour: Column | str) -> Column:
    """Hashed hourly calendar key: the absolute value, as bigint, of Spark's 32-bit
    Murmur3 hash (seed 42) of the ints year, month, day and hour, each hash seeding
    the next.

    The value is widened to bigint before ``abs`` so the minimum int does not
    overflow. The key has 31 bits and collides across long spans; prefer
    :func:`calendar_ordinal_key` for new tables.
    """
    parts = [as_column(p).cast("int") for p in (year, month, day, hour)]
    key = F.abs(F.hash(*parts).cast("long"))
    any_null = parts[0].isNull() | parts[1].isNull() | parts[2].isNull() | parts[3].isNull()
    return F.when(any_null, F.lit(None).cast("long")).otherwise(key)


def calendar_ordinal_key(year: Column | str, month: Column | str, day: Column | str,
                         hour: Column | str) -> Column:
    """Collision-free hourly key ``yyyyMMddHH`` as bigint (2023-01-01 hour 0 is
    2023010100)."""
    y, m, d, h = (as_column(p).cast("long") for p in (year, month, day, hour))
    return y * 1000000 + m * 10000 + d * 100 + h


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as the UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", as_column(ms).cast("long"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_epoch_ms(ms: Column | str, fmt: str = "yyyyMMddHHmmss") -> Column:
    """Render epoch milliseconds in UTC with a datetime pattern; sub-second digits
    not in the pattern are truncated."""
    return F.date_format(epoch_ms_to_ntz(ms), fmt)
