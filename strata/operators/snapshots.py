"""Point-in-time snapshots and daily or monthly aggregates of a history.

A version is *valid* from its start (inclusive) to its end plus the gap (exclusive), so the minute between
two versions belongs to the earlier one. A version with a null start or end is never valid.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.columns import (
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    quote_identifier,
    quote_identifiers,
    columns_through_last,
    without,
)
from strata.functions.rows import all_not_null, packed
from strata.functions.times import (
    interval_literal,
    timestamp_literal,
    truncate_to_month,
    seconds_between,
)
from strata.operators.keyed import get_top_row_per_key
from strata.operators.spec import HistorySpec

_TIME_RESOLUTION = timedelta(microseconds=1)


def valid_until_exclusive(spec: HistorySpec) -> Column:
    """Return the exclusive upper bound of a version's validity interval."""
    return F.col(EFFECTIVE_TO) + interval_literal(spec.gap)


def is_valid_at(spec: HistorySpec, timestamp: datetime) -> Column:
    """Return a predicate for versions valid at ``timestamp``, written so both bounds push down to the Parquet scan."""
    return (F.col(EFFECTIVE_FROM) <= timestamp_literal(timestamp)) & (
        F.col(EFFECTIVE_TO) > timestamp_literal(timestamp - spec.gap)
    )


def as_of(history_df: DataFrame, spec: HistorySpec, timestamp: datetime) -> DataFrame:
    """Return each non-null key's version at ``timestamp``. If versions overlap, use the one that started last."""
    valid_df = history_df.where(is_valid_at(spec, timestamp) & all_not_null(spec.keys))
    return get_top_row_per_key(valid_df, spec.keys, [EFFECTIVE_FROM, LOADED_AT])


def diff_snapshots(
    history_df: DataFrame, spec: HistorySpec, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between two timestamps, with their old and new values.

    Both snapshots come from one scan and one aggregation, with no join.
    """
    value_columns = without(spec.tracked(history_df.columns), spec.keys)
    ranking_struct = packed(
        columns_through_last(
            without([EFFECTIVE_FROM, LOADED_AT, *history_df.columns], spec.keys),
            [EFFECTIVE_FROM, *value_columns],
        )
    )
    snapshot_filters = {
        "old": is_valid_at(spec, old_time),
        "new": is_valid_at(spec, new_time),
    }
    field_exprs = [
        f"_{side}.{quote_identifier(name)} AS {quote_identifier(f'{side}_{name}')}"
        for name in value_columns
        for side in snapshot_filters
    ]
    old_values, new_values = (
        packed(f"{side}_{name}" for name in value_columns) for side in snapshot_filters
    )
    change_type = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(old_values != new_values, "changed")
    )
    return (
        history_df.where(snapshot_filters["old"] | snapshot_filters["new"])
        .groupBy(*quote_identifiers(spec.keys))
        .agg(
            *[
                F.max(F.when(is_valid, ranking_struct)).alias(f"_{side}")
                for side, is_valid in snapshot_filters.items()
            ]
        )
        .selectExpr("*", *field_exprs)
        .withColumn("change", change_type)
        .where(F.col("change").isNotNull())
        .select(
            *quote_identifiers(
                [
                    *spec.keys,
                    "change",
                    *[
                        f"{side}_{name}"
                        for name in value_columns
                        for side in snapshot_filters
                    ],
                ]
            )
        )
    )


def count_keys_per_day(
    history_df: DataFrame,
    spec: HistorySpec,
    group_by: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the distinct ``keys`` valid at midnight for each ``day`` and value of ``group_by``.

    Versions are not exploded into days. Each contributes +1 on its first day and -1 after its last,
    and a running sum gives the counts. Both windows see at most one row per calendar day in each partition.
    """
    key_columns = quote_identifiers(without(spec.keys, group_by))
    group_columns = quote_identifiers(group_by)
    first_day = F.greatest(_ceil_to_day(F.col(EFFECTIVE_FROM)), F.lit(start_date))
    stop_day = F.least(
        _ceil_to_day(valid_until_exclusive(spec)), F.lit(end_date + timedelta(days=1))
    )
    intervals_df = (
        history_df.where(
            all_not_null([*spec.keys, EFFECTIVE_FROM, EFFECTIVE_TO])
            & (first_day < stop_day)
        )
        .groupBy(*key_columns, *group_columns, first_day.alias("_first"))
        .agg(F.max(stop_day).alias("_stop"))
    )

    # Trim overlaps with earlier intervals of the same key to avoid double counting.
    preceding_window = (
        Window.partitionBy(*key_columns, *group_columns)
        .orderBy("_first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = intervals_df.withColumn(
        "_first", F.greatest("_first", F.max("_stop").over(preceding_window))
    ).where("_first < _stop")
    deltas_df = (
        intervals_df.selectExpr(
            *group_columns, "stack(2, _first, 1, _stop, -1) AS (_day, _step)"
        )
        .groupBy(*group_columns, "_day")
        .agg(F.sum("_step").alias("_step"))
    )

    day_window = Window.partitionBy(*group_columns).orderBy("_day")
    counts_df = deltas_df.select(
        *group_columns,
        "_day",
        F.sum("_step").over(day_window).alias("keys"),
        F.lead("_day").over(day_window).alias("_next_day"),
    )
    return counts_df.where("keys > 0").select(
        F.explode(F.sequence("_day", F.date_sub("_next_day", 1))).alias("day"),
        *group_columns,
        "keys",
    )


def compute_monthly_average(
    history_df: DataFrame,
    spec: HistorySpec,
    quantity_column: str,
    group_by: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute the time-weighted ``average`` of each group's total quantity, per month from ``start_date`` to ``end_date``.

    Quantities are weighted and summed as decimals, so the result does not depend on row order.
    """
    month_bounds = _get_month_bounds(start_date, end_date)
    clipped_start = F.greatest(EFFECTIVE_FROM, timestamp_literal(month_bounds[0]))
    clipped_end = F.least(
        valid_until_exclusive(spec), timestamp_literal(month_bounds[-1])
    )
    versions_df = (
        history_df.where(
            all_not_null([quantity_column, EFFECTIVE_FROM, EFFECTIVE_TO])
            & (clipped_start < clipped_end)
        )
        .distinct()
        .select(
            *quote_identifiers([*group_by, quantity_column]),
            clipped_start.alias("_since"),
            clipped_end.alias("_until"),
        )
    )
    first_month = truncate_to_month(F.col("_since"))
    last_month = truncate_to_month(F.col("_until") - interval_literal(_TIME_RESOLUTION))
    overlapping_months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    overlap_seconds = seconds_between(
        F.greatest("_since", month_start), F.least("_until", month_end)
    )
    return (
        versions_df.select("*", F.explode(overlapping_months).alias("month"))
        .groupBy(*quote_identifiers(group_by), "month")
        .agg(
            F.count("*").alias("versions"),
            F.sum(overlap_seconds * F.col(quote_identifier(quantity_column))).alias(
                "_weighted"
            ),
        )
        .withColumn(
            "average",
            F.col("_weighted").cast("double") / seconds_between(month_start, month_end),
        )
        .drop("_weighted")
    )


def _ceil_to_day(timestamp: Column) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return F.date_add((timestamp - interval_literal(_TIME_RESOLUTION)).cast("date"), 1)


def _get_month_bounds(start_date: date, end_date: date) -> tuple[datetime, datetime]:
    """Return the start of the month containing ``start_date`` and the start of the month after ``end_date``."""
    next_month_start = (end_date.replace(day=1) + timedelta(days=31)).replace(day=1)
    return datetime.combine(start_date.replace(day=1), time()), datetime.combine(
        next_month_start, time()
    )
