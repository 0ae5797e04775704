"""Time expressions. For timestamps without a zone, none of them depends on the session's time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from strata.columns import quote_identifier
from strata.functions.parsing import parse_timestamp

# Sentinel for the end time of an active version and the delete time of a non-deleted row.
OPEN_END = datetime(9999, 12, 1)
# Inclusive upper bound for actual delete timestamps.
BEFORE_OPEN_END = OPEN_END - timedelta(microseconds=1)
# Gap between the end of one version and the start of the next.
VERSION_GAP = timedelta(minutes=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which allows Parquet predicate pushdown for both timestamp types."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Expected a time without a zone, on the clock that the tables use, not {value}."
        )
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(value: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def column_as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert column ``name`` to a timestamp. Invalid strings become null and numbers are read as epoch seconds."""
    column = F.col(quote_identifier(name))
    data_type = df.schema[name].dataType
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return column
    if isinstance(data_type, StringType):
        return parse_timestamp(column)
    if isinstance(data_type, NumericType):
        return (
            timestamp_literal(_EPOCH) + interval_literal(timedelta(seconds=1)) * column
        )
    return column.cast("timestamp_ntz")


def null_if_after(timestamp: Column, cutoff: datetime) -> Column:
    """Return ``timestamp`` if it is at or before ``cutoff``, otherwise null."""
    return F.when(timestamp <= timestamp_literal(cutoff), timestamp)


def null_if_open_ended(timestamp: Column) -> Column:
    """Return ``timestamp``, or null if it falls on the ``OPEN_END`` sentinel date."""
    return F.when(
        timestamp.cast("date") != timestamp_literal(OPEN_END).cast("date"), timestamp
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "month")


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` for clients whose nanosecond timestamps cannot represent year 9999."""
    # Unlike ``date_format``, a cast avoids session time zone conversion. It drops trailing zeros, so pad them back.
    formatted = F.overlay(F.rpad(timestamp.cast("string"), 26, "0"), F.lit("."), 20)
    # Formatting is slow and most values are OPEN_END, so use a constant for those.
    return F.when(
        timestamp == timestamp_literal(OPEN_END),
        OPEN_END.isoformat(" ", "microseconds"),
    ).otherwise(formatted)
