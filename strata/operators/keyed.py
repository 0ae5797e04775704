"""Null-safe per-key operations, which treat null as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import quote_identifier, quote_identifiers, without
from strata.functions.rows import packed


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's highest row by ``order_by``, breaking ties on the other columns in order; nulls sort lowest.

    Uses an aggregate instead of a window so that each task emits one row per key, even for skewed keys.
    """
    sort_key = packed(without([*order_by, *df.columns], keys))
    top_rows = df.groupBy(*quote_identifiers(keys)).agg(
        F.max(sort_key).alias("_winner")
    )
    return top_rows.selectExpr(
        *[
            (
                quote_identifier(name)
                if name in keys
                else f"_winner.{quote_identifier(name)}"
            )
            for name in df.columns
        ]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality, keeping the left side's key columns."""
    aliases = {name: f"_right_key_{position}" for position, name in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *others = dfs
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
