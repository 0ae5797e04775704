"""Standalone hard delete operators: propagate deletes, apply them and find permanently deleted keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import IS_ACTIVE, EFFECTIVE_TO, EFFECTIVE_FROM, quote_identifiers
from strata.functions.rows import is_active
from strata.functions.times import timestamp_literal, null_if_open_ended
from strata.operators.keyed import null_safe_join
from strata.operators.marks import DELETE_TIME, Feed
from strata.operators.scd2 import CLOSED_BY_DELETE
from strata.operators.skew import measure_skew
from strata.operators.spec import HistorySpec


def get_due_deletes(
    feed: Feed, history: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Return each key's latest pending delete due by ``run_time``, and whether the key still has an active row."""
    keys = quote_identifiers(spec.keys)
    deletes = _get_latest_delete_per_key(feed.deletes(spec, run_time), spec)
    active_keys = (
        history.where(is_active())
        .select(*keys)
        .distinct()
        .withColumn("_is_active_key", F.lit(True))
    )
    return null_safe_join(deletes, active_keys, spec.keys, "left").select(
        *keys,
        F.col(DELETE_TIME).alias(spec.delete_column),
        "feed_rows",
        F.col("_is_active_key").isNotNull().alias("has_active_row"),
    )


def close_deleted_rows(
    active: DataFrame,
    deletes: DataFrame,
    spec: HistorySpec,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Close every active row of the keys in ``Feed.deletes``, and flag it ``CLOSED_BY_DELETE``.

    ``max_rows_per_key`` is an upper bound on the number of active rows per key, if known.
    """
    joined = measure_skew(active, spec.keys, max_rows_per_key).lookup(
        active, _get_latest_delete_per_key(deletes, spec).drop("feed_rows")
    )
    is_deleted = F.col(DELETE_TIME).isNotNull()
    updates = {
        EFFECTIVE_TO: F.when(
            is_deleted, F.greatest(EFFECTIVE_FROM, DELETE_TIME)
        ).otherwise(F.col(EFFECTIVE_TO)),
        IS_ACTIVE: F.when(is_deleted, 0).otherwise(F.col(IS_ACTIVE)),
        CLOSED_BY_DELETE: is_deleted,
    }
    return (
        spec.with_delete_time(joined, F.col(DELETE_TIME))
        .withColumns(updates)
        .drop(DELETE_TIME)
    )


def find_keys_deleted_before(
    history: DataFrame, source: DataFrame, spec: HistorySpec, cutoff: datetime
) -> DataFrame:
    """Find non-null keys with no active row, last deleted before ``cutoff`` and unchanged in the source since."""
    keys = quote_identifiers(spec.keys)
    deleted_keys = (
        history.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.max(null_if_open_ended(spec.delete_time(history))).alias("_deleted"),
            F.max(is_active()).alias("_is_live"),
        )
        .where(~F.col("_is_live") & (F.col("_deleted") < timestamp_literal(cutoff)))
    )
    last_changes = source.groupBy(*keys).agg(
        F.max(spec.change_time(source)).alias("_changed")
    )
    changed_after_delete = F.coalesce(
        F.col("_changed") > F.col("_deleted"), F.lit(False)
    )
    return (
        deleted_keys.join(last_changes, list(spec.keys), "left")
        .where(~changed_after_delete)
        .select(*keys)
    )


def _get_latest_delete_per_key(deletes: DataFrame, spec: HistorySpec) -> DataFrame:
    grouped = deletes.groupBy(*quote_identifiers(spec.keys))
    return grouped.agg(
        F.max(DELETE_TIME).alias(DELETE_TIME), F.count("*").alias("feed_rows")
    )
