"""Derive column-level changes and change data capture (CDC) events from a history table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    LOADED_AT,
    EFFECTIVE_FROM,
    quote_identifier,
    quote_identifiers,
    without,
)
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import null_if_after
from strata.operators.ordering import (
    OrderedRows,
    order_by_key,
    lag_value,
    running_count,
    running_sum,
)
from strata.operators.spec import HistorySpec
from strata.session import create_local_df


def get_column_changes(
    history: DataFrame, spec: HistorySpec, columns: Sequence[str]
) -> DataFrame:
    """Compare ``columns`` across consecutive versions; return a row per change, with old and new values as strings."""
    versions = _order_versions(history, spec).annotate(
        version_no=running_count(), _before=lag_value(packed(columns))
    )
    new_values = F.array(
        *[F.col(quote_identifier(name)).cast("string") for name in columns]
    )
    old_values = F.array(*[F.col("_before")[name].cast("string") for name in columns])
    value_pairs = F.arrays_zip(
        F.lit(list(columns)).alias("column_name"),
        old_values.alias("old_value"),
        new_values.alias("new_value"),
    )
    return (
        versions.rows()
        .where("version_no > 1")
        .select(
            *quote_identifiers(spec.keys),
            "version_no",
            F.inline(value_pairs),
            F.col(EFFECTIVE_FROM).alias("changed_at"),
        )
        .where("NOT old_value <=> new_value")
    )


def summarise_column_changes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the ``changes``, affected ``keys`` and ``sole_changes`` for each tracked non-key column.

    ``sole_changes`` counts the versions in which no other tracked column changed, which would not exist if the
    column were untracked.
    """
    columns = without(spec.tracked(history.columns), spec.keys)
    placeholder_rows = create_local_df(
        history.sparkSession, [(name,) for name in columns], "column_name string"
    )
    changed_names = [
        F.when(~F.col(quote_identifier(name)).eqNullSafe(F.col("_before")[name]), name)
        for name in columns
    ]
    return (
        _order_versions(history, spec)
        .annotate(_before=lag_value(packed(columns)))
        .rows()
        .where("_before IS NOT NULL")
        .select(
            *quote_identifiers(spec.keys),
            F.array_compact(F.array(*changed_names)).alias("_changed"),
        )
        .withColumn("column_name", F.explode("_changed"))
        .groupBy(*quote_identifiers(spec.keys), "column_name")
        .agg(
            F.count("*").alias("_changes"),
            F.count_if(F.size("_changed") == 1).alias("_sole"),
        )
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("_changes").alias("changes"),
            F.count("_sole").alias("keys"),
            F.sum("_sole").alias("sole_changes"),
        )
        .fillna(0)
    )


def build_change_feed(
    history: DataFrame, spec: HistorySpec, columns: Sequence[str], run_time: datetime
) -> DataFrame:
    """Convert a history to ``insert``, ``update`` and ``delete`` events, numbered per key in ``seq`` for replay."""
    deleted_at = F.when(
        ~is_active(), null_if_after(spec.delete_time(history), run_time)
    )
    delete_count = deleted_at.isNotNull().cast("int")
    versions = _order_versions(history, spec).annotate(
        _was_live=lag_value(deleted_at.isNull()),
        _last_seq=running_sum(delete_count + 1),
    )

    # Step 0 is the version's insert or update event; step 1 is the delete event that closed it.
    events = versions.rows().select(
        "*", F.explode(F.sequence(F.lit(0), delete_count)).alias("_step")
    )
    is_delete = F.col("_step") == 1
    return events.select(
        *quote_identifiers(spec.keys),
        (F.col("_last_seq") - delete_count + F.col("_step")).alias("seq"),
        F.when(is_delete, "delete")
        .when(F.col("_was_live"), "update")
        .otherwise("insert")
        .alias("operation"),
        F.when(is_delete, deleted_at)
        .otherwise(F.col(EFFECTIVE_FROM))
        .alias("changed_at"),
        *[
            F.when(~is_delete, F.col(quote_identifier(name))).alias(name)
            for name in columns
        ],
    )


def _order_versions(history: DataFrame, spec: HistorySpec) -> OrderedRows:
    """Deduplicate and order each key's versions, dropping rows with a null key or ``EFFECTIVE_FROM``."""
    valid_rows = history.where(all_not_null([*spec.keys, EFFECTIVE_FROM]))
    return order_by_key(
        valid_rows,
        spec.keys,
        [EFFECTIVE_FROM, LOADED_AT, *history.columns],
        collapse=DataFrame.distinct,
    )
