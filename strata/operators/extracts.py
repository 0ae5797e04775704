"""Build history tables from full extracts (snapshots), where deletes are inferred from missing keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    VALIDITY_COLUMNS,
    merge_column_order,
    quote_identifiers,
    without,
)
from strata.functions.rows import packed
from strata.functions.times import OPEN_END, interval_literal, timestamp_literal
from strata.operators.keyed import stack
from strata.operators.ordering import (
    lead_value,
    key_max,
    last_non_null,
    order_by_key,
    lag_value,
)
from strata.operators.scd2 import ADDED_AS, CLOSED_BY_DELETE
from strata.operators.skew import measure_skew
from strata.operators.spec import HistorySpec
from strata.session import materialize


def merge_extracts(
    active: DataFrame, extracts: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Merge one or more full extracts, one per load time, into a history's active rows in a single shuffle.

    Each extract is deduplicated to the highest-sorting row per key. A version stays open while consecutive extracts
    contain its values. It closes ``spec.gap`` before the first extract with different values, or exactly at the first
    extract missing its key. Among a key's active rows, the highest-sorting one that matches the first extract is
    carried forward, and that extract closes the rest.

    Returns the rows that replace ``active``, with ``ADDED_AS`` and ``CLOSED_BY_DELETE`` for load metrics.
    """
    columns = [
        *merge_column_order(
            without(active.columns, VALIDITY_COLUMNS), extracts.columns
        ),
        *VALIDITY_COLUMNS,
    ]
    tracked = spec.tracked(extracts.columns)
    timeline = _build_extract_timeline(extracts)
    first_load_time = timestamp_literal(
        timeline.agg(F.min(LOADED_AT).cast("timestamp_ntz")).first()[0] or OPEN_END
    )
    incoming = extracts.join(timeline, LOADED_AT).withColumn(
        EFFECTIVE_FROM, F.col(LOADED_AT)
    )

    # Order each key's rows newest extract first and stored rows last, so end times can be filled from preceding rows.
    combined = stack(incoming, active.withColumn("_age", F.lit(0)))
    skew = measure_skew(stack(extracts, active), spec.keys)
    age = F.col("_age")
    values = packed(tracked)
    is_stored = F.col("_age") == 0
    row_state = F.struct(age.alias("age"), values.alias("values"))
    ordered = order_by_key(
        combined, spec.keys, ["_age", *tracked, EFFECTIVE_FROM, *columns], skew=skew
    )
    ordered = ordered.annotate(_next_age=lead_value(age)).where(
        is_stored | ~age.eqNullSafe(F.col("_next_age"))
    )
    ordered = ordered.annotate(
        _later=lag_value(row_state),
        _earlier=lead_value(row_state),
        _is_known=key_max(is_stored),
    )

    in_next_extract = F.col("_later.age").eqNullSafe(age - 1)
    ends_version = ~is_stored & ~(in_next_extract & (F.col("_later.values") == values))
    end_event = F.struct(
        F.col("_next_time").alias("time"), (~in_next_extract).alias("is_delete")
    )
    ordered = ordered.annotate(
        _ending=last_non_null(F.when(ends_version, end_event)),
        _first=last_non_null(F.when(age == -1, values)),
    )

    same_as_earlier = values.eqNullSafe(F.col("_earlier.values"))
    is_carried_forward = (
        is_stored & values.eqNullSafe(F.col("_first")) & ~same_as_earlier
    )
    matches_previous_extract = same_as_earlier & (F.col("_earlier.age") == age + 1)
    extends_version = F.when(age == -1, F.col("_has_stored_run")).otherwise(
        matches_previous_extract
    )
    versions = (
        ordered.annotate(_has_stored_run=key_max(is_carried_forward))
        .where(is_stored | ~extends_version)
        .rows()
    )

    first_end_event = F.struct(
        first_load_time.alias("time"), F.col("_first").isNull().alias("is_delete")
    )
    versions = versions.withColumn(
        "_ending",
        F.when(is_stored & ~is_carried_forward, first_end_event).otherwise(
            F.col("_ending")
        ),
    )
    event_time = F.col("_ending.time")
    is_open = F.col("_ending.time").isNull()
    effective_to = F.greatest(
        EFFECTIVE_FROM,
        F.when(F.col("_ending.is_delete"), event_time).otherwise(
            event_time - interval_literal(spec.gap)
        ),
    )
    updates = {
        EFFECTIVE_TO: F.when(~is_open, effective_to)
        .when(is_stored, F.col(EFFECTIVE_TO))
        .otherwise(timestamp_literal(OPEN_END)),
        IS_ACTIVE: is_open.cast("int"),
        ADDED_AS: F.when(
            ~is_stored, F.when(F.col("_is_known"), "updated").otherwise("new")
        ),
        CLOSED_BY_DELETE: ~is_open & F.col("_ending.is_delete"),
    }
    return versions.withColumns(updates).selectExpr(
        *quote_identifiers(columns), ADDED_AS, CLOSED_BY_DELETE
    )


def _build_extract_timeline(extracts: DataFrame) -> DataFrame:
    """Return one row per extract with its load time, the next load time and ``_age`` (-1, -2, ... in load order)."""
    window = Window.partitionBy(F.lit(0)).orderBy(LOADED_AT)
    timeline_columns = {
        "_age": -F.row_number().over(window),
        "_next_time": F.lead(LOADED_AT).over(window),
    }
    return materialize(
        extracts.select(LOADED_AT).distinct().withColumns(timeline_columns), "extracts"
    )
