"""History table checks: SCD Type 2 invariants, source reconciliation and referential integrity."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    EFFECTIVE_TO,
    LOADED_AT,
    SOFT_DELETE_FLAG,
    SOFT_DELETE_TIME,
    EFFECTIVE_FROM,
    quote_identifiers,
)
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import (
    OPEN_END,
    interval_literal,
    null_if_after,
    timestamp_literal,
)
from strata.operators.keyed import get_top_row_per_key, null_safe_join, stack
from strata.operators.marks import Feed
from strata.operators.ordering import order_by_key, lag_value
from strata.operators.spec import HistorySpec


def find_version_violations(
    history_df: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Return the keys whose versions violate an SCD Type 2 invariant, with a count per violation type."""
    keys = quote_identifiers(spec.keys)

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*quote_identifiers(history_df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return distinct_df.select(
            *keys,
            EFFECTIVE_FROM,
            EFFECTIVE_TO,
            "_copies",
            spec.delete_time(history_df).alias("_deleted"),
            is_active().alias("_is_active"),
            all_not_null([EFFECTIVE_FROM, EFFECTIVE_TO]).alias("_is_dated"),
        )

    ordered = order_by_key(
        history_df,
        spec.keys,
        ["_is_dated", EFFECTIVE_FROM, EFFECTIVE_TO, "_deleted"],
        deduplicate_with_counts,
    )
    versions_df = ordered.annotate(
        _before=lag_value(
            F.when(F.col("_is_dated"), packed([EFFECTIVE_TO, "_deleted"]))
        )
    ).rows()

    start = F.col(EFFECTIVE_FROM)
    end = F.col(EFFECTIVE_TO)
    deleted_at = F.col("_deleted")
    active = F.col("_is_active")
    previous_end = F.col("_before")[EFFECTIVE_TO]
    closed_by_delete = previous_end.eqNullSafe(F.col("_before._deleted"))
    violations = {
        "extra_active": F.greatest(
            F.sum(F.when(active, F.col("_copies"))) - 1, F.lit(0)
        ),
        "repeated_rows": F.sum(F.col("_copies") - 1),
        "null_dates": F.count_if(~F.col("_is_dated")),
        "inverted": F.count_if(end < start),
        "wrong_flag": F.count_if(active != end.eqNullSafe(timestamp_literal(OPEN_END))),
        "active_deleted": F.count_if(
            active & (deleted_at <= timestamp_literal(run_time))
        ),
        "overlap_count": F.count_if(start < previous_end),
        "gap_count": F.count_if(
            (start > previous_end + interval_literal(spec.gap)) & ~closed_by_delete
        ),
    }
    counts_df = versions_df.groupBy(*keys).agg(
        *[count.alias(name) for name, count in violations.items()]
    )
    return counts_df.where(F.greatest(*violations) > 0)


def reconcile(feed: Feed, history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compare each key's active version with its latest source record as of the last load and assign a ``verdict``."""
    source_df, watermarks = feed.rows, feed.marks
    keys = quote_identifiers(spec.keys)
    tracked_values = packed(spec.tracked(history_df.columns))
    processed_df = feed.delivered.where(all_not_null(spec.keys)).withColumn(
        "_changed", spec.change_time(source_df)
    )
    is_deleted = null_if_after(
        spec.delete_time(source_df), watermarks.loaded_at or datetime.min
    ).isNotNull()
    expected_df = get_top_row_per_key(
        processed_df, spec.keys, ["_changed", LOADED_AT]
    ).select(*keys, tracked_values.alias("_expected"), is_deleted.alias("_is_deleted"))
    actual_df = (
        history_df.where(is_active() & all_not_null(spec.keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("active_rows"), F.max(tracked_values).alias("_stored"))
    )
    is_missing = F.col("active_rows").isNull()
    status = (
        F.when(F.col("active_rows") > 1, "several_active")
        .when(F.col("_expected").isNull(), "not_in_source")
        .when(
            F.col("_is_deleted"),
            F.when(is_missing, "deleted").otherwise("delete_missed"),
        )
        .when(is_missing, "not_in_sink")
        .when(F.col("_expected") != F.col("_stored"), "differs")
        .otherwise("agrees")
    )
    return expected_df.join(actual_df, list(spec.keys), "full").select(
        *keys,
        F.coalesce("active_rows", F.lit(0)).alias("active_rows"),
        status.alias("verdict"),
    )


def find_missed_rows(feed: Feed, history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return tracked source values that are missing from the history and that future loads will not pick up."""
    tracked_columns = quote_identifiers(spec.tracked(history_df.columns))
    processed_df = feed.delivered.select(*tracked_columns, LOADED_AT)
    return (
        stack(processed_df, history_df.select(*tracked_columns))
        .groupBy(*tracked_columns)
        .agg(
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.count(LOADED_AT).alias("copies"),
            F.count("*").alias("_rows"),
        )
        .where("copies = _rows")
        .drop("_rows")
    )


def find_missed_deletes(
    feed: Feed, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return keys still active despite a delete between their latest start time and the delete watermark, inclusive.

    Future loads will not reprocess these deletes.
    """
    keys = quote_identifiers(spec.keys)
    delete_time = spec.delete_time(feed.rows)
    deletes_df = (
        feed.rows.where(delete_time <= timestamp_literal(feed.marks.deleted_at))
        .groupBy(*keys)
        .agg(F.max(delete_time).alias("missed_delete_at"))
    )
    active_df = (
        history_df.where(is_active())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("active_rows"),
            F.max(EFFECTIVE_FROM).alias("active_since"),
        )
    )
    still_active_df = null_safe_join(deletes_df, active_df, spec.keys, "inner")
    return still_active_df.where(
        "active_since IS NULL OR active_since <= missed_delete_at"
    )


def find_missed_soft_deletes(
    source_df: DataFrame, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the tracked values of unflagged active versions whose latest matching source record is soft-deleted.

    Change detection ignores soft-delete flags, so these records never produce a new version.
    """
    tracked_columns = spec.tracked(history_df.columns)
    is_soft_deleted = F.col(SOFT_DELETE_FLAG).eqNullSafe(1)
    records_df = source_df.select(
        *quote_identifiers(tracked_columns),
        LOADED_AT,
        SOFT_DELETE_FLAG,
        SOFT_DELETE_TIME,
    )
    deleted_df = (
        get_top_row_per_key(records_df, tracked_columns, [LOADED_AT])
        .where(is_soft_deleted)
        .drop(SOFT_DELETE_FLAG)
    )
    active_df = (
        history_df.where(is_active() & ~is_soft_deleted)
        .select(*quote_identifiers(tracked_columns))
        .distinct()
    )
    return null_safe_join(deleted_df, active_df, tracked_columns, "inner")


def find_orphan_keys(
    child_tables: Mapping[str, DataFrame],
    feed: Feed,
    history_df: DataFrame,
    spec: HistorySpec,
) -> DataFrame:
    """Return foreign keys in the raw ``child_tables`` that have no match in the history.

    The ``finding`` is ``waiting`` if the key is pending for the next load, ``missed`` if an earlier load
    should have inserted it, and ``unknown`` if it never appeared in the source.
    """
    keys = quote_identifiers(spec.keys)
    join_keys = list(spec.keys)
    references_df = stack(
        *[
            df.select(F.lit(name).alias("referring_table"), *keys, LOADED_AT)
            for name, df in child_tables.items()
        ]
    )
    pending_keys_df = feed.pending.select(*keys, F.lit(True).alias("_is_waiting"))
    source_keys_df = pending_keys_df.union(feed.delivered.select(*keys, F.lit(False)))
    key_status_df = source_keys_df.groupBy(*keys).agg(
        F.max("_is_waiting").alias("_is_waiting")
    )
    finding = (
        F.when(F.col("_is_waiting"), "waiting")
        .when(~F.col("_is_waiting"), "missed")
        .otherwise("unknown")
    )
    return (
        references_df.where(all_not_null(spec.keys))
        .groupBy("referring_table", *keys)
        .agg(
            F.count("*").alias("referring_rows"),
            F.min(LOADED_AT).alias("first_loaded_at"),
        )
        .join(history_df.select(*keys).distinct(), join_keys, "left_anti")
        .join(key_status_df, join_keys, "left")
        .select(
            "referring_table",
            *keys,
            "referring_rows",
            "first_loaded_at",
            finding.alias("finding"),
        )
    )
