"""Row-level expressions over multiple columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.columns import IS_ACTIVE, quote_identifiers


def packed(columns: Iterable[str]) -> Column:
    """Pack the columns into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return F.expr(f"struct({', '.join(quote_identifiers(columns))})")


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the values and null positions, for statistics that do not need the actual values."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in quote_identifiers(columns))})"
    )


def is_active() -> Column:
    """Return whether a history row is the current version of its key. Any flag other than 1 means closed."""
    return F.expr(f"{IS_ACTIVE} <=> 1")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(columns))
    )
