"""Current-state (SCD Type 1) tables, which hold one row per key and no history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    LOADED_AT,
    SOFT_DELETE_FLAG,
    EFFECTIVE_FROM,
    quote_identifier,
    quote_identifiers,
    without,
)
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import null_if_after
from strata.operators.keyed import get_top_row_per_key, stack
from strata.operators.spec import HistorySpec

# Column of a current-state table that holds each key's latest known hard delete time.
LAST_DELETE = "__last_delete_at"


def get_current_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's latest active version, unless soft-deleted, with ``EFFECTIVE_FROM`` as ``valid_since``."""
    latest = get_top_row_per_key(
        history.where(is_active() & all_not_null(spec.keys)),
        spec.keys,
        [EFFECTIVE_FROM, LOADED_AT],
    )
    if SOFT_DELETE_FLAG in history.columns:
        latest = latest.where(~F.col(SOFT_DELETE_FLAG).eqNullSafe(1))
    return latest.select(
        *quote_identifiers(spec.tracked(history.columns)),
        F.col(EFFECTIVE_FROM).alias("valid_since"),
    )


def prepare_changes(
    source: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Project source rows to the ``upsert`` input schema: tracked columns, load time and delete time, if due."""
    delete_time = null_if_after(spec.delete_time(source), run_time)
    return source.select(
        *quote_identifiers(spec.tracked(source.columns)),
        LOADED_AT,
        delete_time.alias(LAST_DELETE),
    )


def prepare_deletes(
    source: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Select the deletes due by ``run_time`` for ``upsert``, reading only the key and delete time columns."""
    return (
        prepare_changes(source, spec, run_time)
        .select(*quote_identifiers(spec.keys), LAST_DELETE)
        .dropna(subset=LAST_DELETE)
    )


def upsert(spec: HistorySpec, *changes: DataFrame) -> DataFrame:
    """Merge a current-state table with its changes, keeping each key's latest row and latest delete time.

    The merge is order-independent and idempotent. Deleted keys are kept as tombstones so that
    a redelivered old row cannot restore them; use ``is_live`` to filter them out.
    """
    combined = stack(*changes).where(all_not_null(spec.keys))
    value_columns = without(combined.columns, [*spec.keys, LAST_DELETE])
    sort_key = packed(without(["_changed_at", LOADED_AT, *value_columns], spec.keys))
    return (
        combined.withColumn("_changed_at", spec.change_time(combined))
        .groupBy(*quote_identifiers(spec.keys))
        .agg(F.max(sort_key).alias("_newest"), F.max(LAST_DELETE).alias(LAST_DELETE))
        .selectExpr(
            *[
                (
                    f"_newest.{quote_identifier(name)}"
                    if name in value_columns
                    else quote_identifier(name)
                )
                for name in combined.columns
            ]
        )
    )


def is_live(df: DataFrame, spec: HistorySpec) -> Column:
    """Return a predicate matching ``upsert`` rows that were never deleted or were changed after their last delete."""
    return F.coalesce(
        spec.change_time(df) > F.col(LAST_DELETE), F.col(LAST_DELETE).isNull()
    )


def label_actions(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from ``after`` and add an ``action`` of ``inserted``, ``updated`` or ``unchanged``."""
    old_rows = before.select(*quote_identifiers(keys), packed(columns).alias("_old"))
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old") == packed(columns), "unchanged")
        .otherwise("updated")
    )
    return after.join(old_rows, list(keys), "left").select(
        *quote_identifiers(columns), action.alias("action")
    )
