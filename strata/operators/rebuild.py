"""Build a full history from source data, or repair, restate, roll back or compact an existing one."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    VALIDITY_COLUMNS,
    quote_identifiers,
    unique,
    without,
)
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import (
    OPEN_END,
    interval_literal,
    null_if_after,
    timestamp_literal,
)
from strata.operators.keyed import get_top_row_per_key, stack
from strata.operators.marks import Feed
from strata.operators.ordering import (
    Transform,
    next_time_after_run,
    lead_value,
    order_by_key,
    lag_value,
    running_sum,
)
from strata.operators.scd2 import close_versions
from strata.operators.skew import measure_skew, split_by_changed_keys
from strata.operators.spec import HistorySpec
from strata.session import materialize

# Flags the late-arriving versions inserted by ``restate_late_rows``.
IS_LATE = "__is_late"


def backfill(
    source_df: DataFrame, spec: HistorySpec, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return a full history built in change-time order, and the source rows with a null key or change time.

    Redelivered rows are deduplicated, and late-arriving rows are sequenced by their change time.
    """
    is_valid = all_not_null(spec.keys) & spec.change_time(source_df).isNotNull()
    deleted_at = F.max(null_if_after(spec.delete_time(source_df), run_time))
    delete_aggs = [deleted_at.alias(spec.delete_column)] if spec.delete_column else []

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*quote_identifiers(spec.tracked(source_df.columns)))
        return grouped.agg(*delete_aggs, F.min(LOADED_AT).alias(LOADED_AT)).withColumn(
            EFFECTIVE_FROM, spec.start_time(source_df)
        )

    return _build_version_chain(
        source_df.where(is_valid), deduplicate, spec, run_time
    ), source_df.where(~is_valid)


def repair(
    history_df: DataFrame, spec: HistorySpec, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a history and recompute its end times and active flags.

    Returns the repaired history and the rows with a null key or start time.
    """
    is_valid = all_not_null([*spec.keys, EFFECTIVE_FROM])
    repaired_df = _build_version_chain(
        history_df.where(is_valid).drop(EFFECTIVE_TO, IS_ACTIVE),
        DataFrame.distinct,
        spec,
        run_time,
    )
    return repaired_df.select(*quote_identifiers(history_df.columns)), history_df.where(
        ~is_valid
    )


def restate_late_rows(
    history_df: DataFrame, feed: Feed, spec: HistorySpec
) -> DataFrame:
    """Insert the late-arriving changes that earlier incremental loads skipped.

    End times are recomputed only for the late versions and their immediate predecessors. If there are
    few late versions, the rows of all other keys are not shuffled.
    """
    marks = feed.marks
    columns = without(history_df.columns, [IS_LATE])
    late_df = materialize(
        _find_late_versions(feed.delivered, history_df, spec), "late-versions"
    )
    stored_df = (
        history_df
        if IS_LATE in history_df.columns
        else history_df.withColumn(IS_LATE, F.lit(False))
    )
    stored_count = marks.active_rows + marks.closed_rows
    late_count = late_df.count()
    candidate_df, unchanged_df = split_by_changed_keys(
        stored_df, stored_count, late_df, late_count, spec.keys
    )
    df = stack(
        candidate_df.withColumn("_spliced", F.lit(False)),
        late_df.withColumns({IS_LATE: F.lit(True), "_spliced": F.lit(True)}),
    )

    skew = measure_skew(df, spec.keys, at_most=stored_count + late_count)
    ordered = order_by_key(
        df,
        spec.keys,
        [EFFECTIVE_FROM, "_spliced", LOADED_AT, EFFECTIVE_TO, *columns],
        skew=skew,
    )
    df = ordered.annotate(_next=lead_value(packed([EFFECTIVE_FROM, "_spliced"]))).rows()

    is_affected = F.col("_spliced") | (
        F.col(EFFECTIVE_FROM).isNotNull() & F.col("_next._spliced")
    )
    deleted_at = null_if_after(spec.delete_time(df), marks.loaded_at or datetime.min)
    end = F.least(
        deleted_at, F.col("_next")[EFFECTIVE_FROM] - interval_literal(spec.gap)
    )
    df = close_versions(
        df.withColumn("_before", packed([EFFECTIVE_TO, IS_ACTIVE])), end
    )
    validity_exprs = {
        name: F.when(is_affected, F.col(name)).otherwise(F.col("_before")[name])
        for name in (EFFECTIVE_TO, IS_ACTIVE)
    }
    return stack(
        df.withColumns(validity_exprs).select(*quote_identifiers(columns), IS_LATE),
        unchanged_df,
    )


def roll_back(history_df: DataFrame, spec: HistorySpec, cutoff: datetime) -> DataFrame:
    """Remove the loads after ``cutoff`` and reopen the versions they closed."""
    retained_df = history_df.where(F.col(LOADED_AT) <= timestamp_literal(cutoff))
    ordered = order_by_key(
        retained_df,
        spec.keys,
        [LOADED_AT, EFFECTIVE_FROM, *history_df.columns],
        collapse=DataFrame.distinct,
    )
    df = ordered.annotate(_has_next=lead_value(F.lit(True))).rows()

    delete_time = spec.delete_time(history_df)
    df = df.withColumn(
        "_reopen",
        F.col("_has_next").isNull()
        & ~is_active()
        & null_if_after(delete_time, cutoff).isNull(),
    )
    should_reopen = F.col("_reopen")
    open_end = timestamp_literal(OPEN_END)
    df = spec.with_delete_time(
        df, F.when(should_reopen & delete_time.isNotNull(), open_end)
    )
    validity_exprs = {
        EFFECTIVE_TO: F.when(should_reopen, open_end).otherwise(F.col(EFFECTIVE_TO)),
        IS_ACTIVE: F.when(should_reopen, 1).otherwise(F.col(IS_ACTIVE)),
    }
    return df.withColumns(validity_exprs).select(*quote_identifiers(history_df.columns))


def compact_history(
    history_df: DataFrame, spec: HistorySpec, tracked: Sequence[str]
) -> DataFrame:
    """Project a history to the ``tracked`` columns and merge contiguous versions with equal values.

    Periods are numbered per key in ``period_no``. Gaps in the history are preserved.
    """
    valid_df = history_df.where(
        all_not_null([*spec.keys, EFFECTIVE_FROM, EFFECTIVE_TO])
    )
    columns = [*spec.keys, EFFECTIVE_FROM, EFFECTIVE_TO, *tracked, IS_ACTIVE]
    is_contiguous = F.col(EFFECTIVE_FROM) <= F.col("_end_before") + interval_literal(
        spec.gap
    )
    is_same_period = is_contiguous & packed(tracked).eqNullSafe(F.col("_values_before"))
    return (
        order_by_key(
            valid_df,
            spec.keys,
            columns,
            collapse=lambda df: df.distinct().select(*quote_identifiers(columns)),
        )
        .annotate(
            _values_before=lag_value(packed(tracked)),
            _end_before=lag_value(F.col(EFFECTIVE_TO)),
        )
        .annotate(period_no=running_sum((~is_same_period).cast("int")))
        .rows()
        .groupBy(*quote_identifiers([*spec.keys, "period_no", *tracked]))
        .agg(
            F.count("*").alias("versions"),
            F.min(EFFECTIVE_FROM).alias(EFFECTIVE_FROM),
            F.max(EFFECTIVE_TO).alias(EFFECTIVE_TO),
            F.max(is_active()).cast("int").alias(IS_ACTIVE),
        )
    )


def build_versions_from_events(
    events_df: DataFrame,
    spec: HistorySpec,
    tracked: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Build one version for each run of a key's consecutive events with equal ``tracked`` values.

    Events are ordered by change time, with ``ties`` as tie-breakers. Those with a null key or time are dropped.
    """
    columns = unique([*spec.keys, EFFECTIVE_FROM, *ties, *tracked])
    valid_df = events_df.withColumn(EFFECTIVE_FROM, spec.start_time(events_df)).where(
        all_not_null([*spec.keys, EFFECTIVE_FROM])
    )
    is_new_version = ~packed(tracked).eqNullSafe(F.col("_values_before"))
    group_columns = quote_identifiers([*spec.keys, "version_no", *tracked])
    versions_df = (
        order_by_key(valid_df.select(*quote_identifiers(columns)), spec.keys, columns)
        .annotate(
            _values_before=lag_value(packed(tracked)),
            _next_start=lead_value(F.col(EFFECTIVE_FROM)),
        )
        .annotate(version_no=running_sum(is_new_version.cast("int")))
        .rows()
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("event_count"),
            F.min(EFFECTIVE_FROM).alias(EFFECTIVE_FROM),
            next_time_after_run("_next_start").alias("_next_start"),
        )
    )
    return close_versions(
        versions_df, F.col("_next_start") - interval_literal(spec.gap)
    ).select(*group_columns, "event_count", *VALIDITY_COLUMNS)


def _find_late_versions(
    delivered_df: DataFrame, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return delivered changes missing from the history, keeping the last loaded row per key and change time."""
    join_keys = [*spec.keys, spec.incremental_column]
    valid_df = delivered_df.where(
        all_not_null(spec.keys) & spec.change_time(delivered_df).isNotNull()
    )
    return (
        get_top_row_per_key(
            valid_df.drop(*without(delivered_df.columns, history_df.columns)),
            join_keys,
            [LOADED_AT],
        )
        .join(
            history_df.select(*quote_identifiers(join_keys)).distinct(),
            join_keys,
            "left_anti",
        )
        .withColumn(EFFECTIVE_FROM, spec.start_time(delivered_df))
    )


def _build_version_chain(
    df: DataFrame, deduplicate: Transform, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Deduplicate rows into versions and compute their end times.

    A version ends at its delete time, if due by ``run_time``, or one gap before the next start, whichever is earlier.
    """
    columns = deduplicate(df).columns
    ordered = order_by_key(
        df, spec.keys, [EFFECTIVE_FROM, LOADED_AT, *columns], deduplicate
    )
    versions_df = ordered.annotate(_next_start=lead_value(F.col(EFFECTIVE_FROM))).rows()
    end = F.least(
        null_if_after(spec.delete_time(versions_df), run_time),
        F.col("_next_start") - interval_literal(spec.gap),
    )
    return close_versions(versions_df, end).select(
        *quote_identifiers(columns), EFFECTIVE_TO, IS_ACTIVE
    )
