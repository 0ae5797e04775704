"""SCD Type 2 history: the initial load of a table and incremental merges of later batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    INGEST_COLUMNS,
    LOADED_AT,
    EFFECTIVE_FROM,
    VALIDITY_COLUMNS,
    merge_column_order,
    quote_identifier,
    quote_identifiers,
    unique,
    without,
)
from strata.functions.rows import row_fingerprint, is_active, packed
from strata.functions.times import (
    OPEN_END,
    interval_literal,
    null_if_after,
    timestamp_literal,
)
from strata.operators.keyed import get_top_row_per_key, stack
from strata.operators.marks import DELETE_TIME
from strata.operators.ordering import (
    OrderedRows,
    lead_value,
    key_max,
    order_by_key,
    lag_value,
    running_count,
    running_max,
)
from strata.operators.skew import measure_skew
from strata.operators.spec import HistorySpec

# The merge action for a row: "new" or "updated" for an inserted version, null for a stored one.
ADDED_AS = "_added_as"
CLOSED_BY_DELETE = "_closed_by_delete"

# The kinds of merge input rows, in their sort order within a key.
_STORED, _ARRIVED, _DELETE = 0, 1, 2


def close_versions(
    versions_df: DataFrame, end: Column, is_closed: Column | None = None
) -> DataFrame:
    """Close versions at ``end``, never before their own start. By default, versions with a null end stay active."""
    is_closed = end.isNotNull() if is_closed is None else is_closed
    return versions_df.withColumns(
        {
            EFFECTIVE_TO: F.when(is_closed, F.greatest(EFFECTIVE_FROM, end)).otherwise(
                timestamp_literal(OPEN_END)
            ),
            IS_ACTIVE: (~is_closed).cast("int"),
        }
    )


def build_initial_versions(
    source_df: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Build a new history from the latest row per key, or every row if there is no key, with validity columns.

    Rows with a hard delete at or before ``run_time`` are loaded as closed versions.
    """
    versions_df = source_df.withColumn(EFFECTIVE_FROM, spec.start_time(source_df))
    if spec.keys:
        versions_df = get_top_row_per_key(
            versions_df, spec.keys, [EFFECTIVE_FROM, LOADED_AT]
        )
    return close_versions(
        versions_df, null_if_after(spec.delete_time(source_df), run_time)
    )


def deduplicate_batch(
    batch_df: DataFrame, spec: HistorySpec, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate a batch on its tracked columns, computing any ``extra_aggs`` over each group of duplicates.

    The ingest columns come from the latest duplicate; delete times and flags take their maximum value.
    """
    return _deduplicate(
        batch_df, unique([*spec.tracked(batch_df.columns), *spec.keys]), *extra_aggs
    )


def classify_batch(
    batch_df: DataFrame, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Label each distinct set of tracked values in the batch as ``new``, ``updated`` or ``unchanged``.

    Equal values are matched in one aggregation, avoiding a many-to-many join of batch and active rows.
    """
    tracked_columns = quote_identifiers(spec.tracked(batch_df.columns))
    active_df = history_df.where(is_active())
    distinct_df = (
        stack(
            batch_df.select(*tracked_columns, LOADED_AT),
            active_df.select(*tracked_columns, F.lit(True).alias("_is_stored")),
        )
        .groupBy(*tracked_columns)
        .agg(
            F.count_if(F.col("_is_stored").isNull()).alias("copies"),
            F.max(LOADED_AT).alias(LOADED_AT),
            F.max("_is_stored").alias("_is_stored"),
        )
        .where("copies > 0")
    )
    active_keys_df = (
        active_df.select(*quote_identifiers(spec.keys))
        .distinct()
        .withColumn("_is_known", F.lit(True))
    )
    change_type = (
        F.when(F.col("_is_stored"), "unchanged")
        .when(F.col("_is_known"), "updated")
        .otherwise("new")
    )
    joined_df = measure_skew(batch_df, spec.keys).lookup(distinct_df, active_keys_df)
    return joined_df.select(
        *tracked_columns, "copies", LOADED_AT, change_type.alias("change")
    )


def merge_versions(
    active_df: DataFrame,
    batch_df: DataFrame,
    deletes_df: DataFrame,
    spec: HistorySpec,
    run_time: datetime,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Merge a batch of source rows and its ``Feed.deletes`` into a history's active rows, with one shuffle.

    Each key's active rows, ordered by start time, are followed by its deduplicated batch rows, ordered
    by load time. A batch row equal to its predecessor is dropped, each remaining row closes its
    predecessor, and start times never decrease. This leaves at most one active row per key, regardless
    of the number of changes. Columns missing from either side are filled with nulls.

    Returns the rows that replace ``active_df``, with ``ADDED_AS`` and ``CLOSED_BY_DELETE`` for metrics.
    ``max_rows_per_key`` is an upper bound on the input rows of any one key, if known.
    """
    columns = [
        *merge_column_order(
            without(active_df.columns, VALIDITY_COLUMNS), batch_df.columns
        ),
        *VALIDITY_COLUMNS,
    ]
    tie_breakers = [] if spec.incremental_column == LOADED_AT else ["_changed_at"]
    ordered = order_by_key(
        _union_merge_inputs(active_df, batch_df, deletes_df, spec, run_time),
        spec.keys,
        ["_kind", "_arrived_at", *tie_breakers, *columns],
        collapse=lambda df: _deduplicate_merge_inputs(
            df, spec.tracked(batch_df.columns), spec
        ),
        skew=measure_skew(
            stack(active_df, batch_df, deletes_df), spec.keys, max_rows_per_key
        ),
    )
    versions_df = _resolve_version_bounds(
        _drop_unchanged_rows(ordered, packed(spec.tracked(batch_df.columns)))
    )

    # A stored version ends one gap before the next change time, so subtract the start offset as well.
    gap = F.when(
        F.col("_kind") == _STORED, interval_literal(spec.gap + spec.start_offset)
    ).otherwise(interval_literal(spec.gap))
    deleted_at = F.when(F.col(CLOSED_BY_DELETE), F.col("_key_delete"))
    versions_df = close_versions(
        spec.with_delete_time(versions_df, deleted_at),
        end=F.coalesce(deleted_at, F.col("_next_start") - gap),
        is_closed=F.col(CLOSED_BY_DELETE) | F.col("_next").isNotNull(),
    )
    added_as = F.when(
        F.col("_kind") == _ARRIVED,
        F.when(F.col("_is_known_key"), "updated").otherwise("new"),
    )
    return versions_df.withColumn(ADDED_AS, added_as).selectExpr(
        *quote_identifiers(columns), ADDED_AS, CLOSED_BY_DELETE
    )


def _union_merge_inputs(
    active_df: DataFrame,
    batch_df: DataFrame,
    deletes_df: DataFrame,
    spec: HistorySpec,
    run_time: datetime,
) -> DataFrame:
    """Union the stored rows, incoming rows and deletes so that one shuffle co-locates them by key."""
    stored_exprs = {
        "_kind": F.lit(_STORED),
        "_arrived_at": F.col(EFFECTIVE_FROM),
        "_copy": F.monotonically_increasing_id(),
    }
    incoming_exprs = {
        "_kind": F.lit(_ARRIVED),
        "_arrived_at": F.col(LOADED_AT),
        EFFECTIVE_FROM: spec.start_time(batch_df),
        "_sent_delete": null_if_after(spec.delete_time(batch_df), run_time),
    }
    return stack(
        active_df.withColumns(stored_exprs),
        batch_df.withColumns(incoming_exprs),
        deletes_df.select(
            *quote_identifiers(spec.keys), DELETE_TIME, F.lit(_DELETE).alias("_kind")
        ),
    )


def _deduplicate_merge_inputs(
    df: DataFrame, tracked_columns: list[str], spec: HistorySpec
) -> DataFrame:
    """Deduplicate incoming rows and each key's deletes. Stored rows have a unique ``_copy``, so all are kept.

    The first grouping column is a hash, because the underlying sort is fast only when the 8-byte prefixes differ.
    """
    dedup_keys = unique([*tracked_columns, *spec.keys, "_kind", "_copy"])
    deduplicated_df = _deduplicate(
        df.withColumn("_hash", row_fingerprint(dedup_keys)), ["_hash", *dedup_keys]
    )
    return deduplicated_df.drop("_hash", "_copy").withColumn(
        "_changed_at", spec.change_time(df)
    )


def _deduplicate(
    df: DataFrame, dedup_keys: list[str], *extra_aggs: Column
) -> DataFrame:
    ingest_columns = [
        name for name in without(INGEST_COLUMNS, dedup_keys) if name in df.columns
    ]
    max_aggs = [
        F.max(quote_identifier(name)).alias(name)
        for name in without(df.columns, [*dedup_keys, *ingest_columns])
    ]
    deduplicated_df = df.groupBy(*quote_identifiers(dedup_keys)).agg(
        F.max(packed(ingest_columns)).alias("_last_copy"), *max_aggs, *extra_aggs
    )
    return deduplicated_df.select("*", "_last_copy.*").drop("_last_copy")


def _drop_unchanged_rows(ordered: OrderedRows, tracked_values: Column) -> OrderedRows:
    """Keep stored rows and changed incoming rows, and annotate each with its key's delete time.

    Incoming rows are already deduplicated, so only the first can equal its predecessor, a stored row.
    """
    is_stored = F.col("_kind") == _STORED
    ordered = ordered.annotate(
        _stored_before=lag_value(F.when(is_stored, tracked_values)),
        _is_known_key=running_max(is_stored),
        _position=running_count(),
        _key_delete=key_max(F.col(DELETE_TIME)),
    )
    is_change = (F.col("_kind") == _ARRIVED) & ~tracked_values.eqNullSafe(
        F.col("_stored_before")
    )
    return ordered.where(is_stored | is_change)


def _resolve_version_bounds(ordered: OrderedRows) -> DataFrame:
    """Compute each version's start, the next version's start, and whether the key's delete closes it.

    The delete closes the last version that precedes it: one that is already stored, starts at or before
    the delete time, or arrived with that delete time. Any later version reactivates the key.
    """

    def precedes_delete(kind: str, start: str, position: str) -> str:
        starts_by_delete_time = f"{start} IS NULL OR {start} <= _key_delete"
        return f"({kind} = {_STORED} OR {starts_by_delete_time} OR {position} <= coalesce(_last_carrier, 0))"

    ordered = ordered.annotate(
        _start=running_max(F.col(EFFECTIVE_FROM)),
        _next=lead_value(packed(["_kind", EFFECTIVE_FROM])),
        _last_carrier=key_max(
            F.expr("if(_sent_delete = _key_delete, _position, NULL)")
        ),
    )
    next_start = f"greatest(_start, _next.{EFFECTIVE_FROM})"
    current_precedes_delete = precedes_delete("_kind", "_start", "_position")
    next_precedes_delete = precedes_delete("_next._kind", next_start, "_position + 1")
    is_closed_by_delete = f"_key_delete IS NOT NULL AND {current_precedes_delete} AND (_next IS NULL OR NOT {next_precedes_delete})"
    return ordered.rows().withColumns(
        {
            EFFECTIVE_FROM: F.col("_start"),
            "_next_start": F.expr(next_start),
            CLOSED_BY_DELETE: F.expr(is_closed_by_delete),
        }
    )
