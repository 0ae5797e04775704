"""Helpers for grouping and ordering run log entries. Exact duplicates are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import OrderedRows, order_by_key

SINK_KEY_COLUMNS = ("sink_schema", "sink_table")


def has_status(*statuses: str) -> Column:
    """Return a predicate matching entries with any of the given statuses."""
    return F.col("status").isin(*statuses)


def count_or_zero(name: str) -> Column:
    """Cast a count column to bigint so that sums cannot overflow, and replace nulls with 0."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0))


def order_log_entries(log: DataFrame) -> OrderedRows:
    """Deduplicate entries and order them per sink by date, breaking ties on the remaining columns."""
    return order_by_key(
        log, SINK_KEY_COLUMNS, ["log_date", *log.columns], collapse=DataFrame.distinct
    )
