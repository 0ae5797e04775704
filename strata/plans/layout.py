"""Partition layout of history tables.

Closed versions are immutable. Storing them separately from active versions lets a load rewrite only the
active partition and append to the closed one, so its cost does not grow with the length of the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, VALIDITY_COLUMNS, quote_identifiers, without
from strata.functions.rows import is_active
from strata.sources.tables import TableVersion

ACTIVE_PART = "active"
CLOSED_PART = "closed"
# Holds rows closed by a delete-only load until a merge has processed the pending rows for their keys.
DELETED_PART = "deleted"
# Followed by the year and month in which the partition's versions ended.
ARCHIVE_PREFIX = "archive-"
# The key in a table version's metadata (``note``) under which a load stores the history's watermarks.
WATERMARKS_METADATA_KEY = "marks"
# The table property that holds the run time of the last load.
LAST_RUN = "last_run"


def history_part() -> Column:
    """Return an expression for the partition that a history row belongs in."""
    return F.when(is_active(), ACTIVE_PART).otherwise(CLOSED_PART)


def move_load_time_last(history: DataFrame) -> DataFrame:
    """Move the load time and validity columns to the end, the order used by merged tables with a composite key."""
    trailing_columns = [LOADED_AT, *VALIDITY_COLUMNS]
    return history.selectExpr(
        *quote_identifiers(
            [*without(history.columns, trailing_columns), *trailing_columns]
        )
    )


def get_archive_parts(version: TableVersion) -> list[str]:
    """Return the monthly archive partitions of closed rows."""
    return [
        partition
        for partition in version.row_parts
        if partition.startswith(ARCHIVE_PREFIX)
    ]


def get_settled_parts(version: TableVersion) -> list[str]:
    """Return the partitions that a load retains without rewriting."""
    return [CLOSED_PART, *get_archive_parts(version), *version.state_parts]


def get_open_parts(version: TableVersion) -> list[str]:
    """Return the partitions that may contain active rows; an externally written table has all its rows in one."""
    return [
        partition
        for partition in version.row_parts
        if partition not in get_settled_parts(version)
    ]
