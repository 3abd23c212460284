"""Time bucketing for decades and 15-second batches. Timestamps are UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 15
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def batch_of(timestamp: Column, batch_seconds: int = BATCH_SECONDS) -> Column:
    """Return a timestamp's batch ID: the number of full ``batch_seconds`` intervals since the Unix epoch."""
    epoch_seconds = F.floor(seconds_between(timestamp_literal(_EPOCH), timestamp)).cast(
        "long"
    )
    return F.floor(epoch_seconds / batch_seconds)


def decade_of(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - F.pmod(year, F.lit(10))


def bin_floor(year: Column, origin: Column, width: int) -> Column:
    """Return the lower edge of a year's ``(low, low + width]`` bin, counted from ``origin``; null up to ``origin``."""
    return F.when(
        year > origin, year - 1 - F.pmod(year.cast("long") - 1 - origin, F.lit(width))
    ).cast("int")
