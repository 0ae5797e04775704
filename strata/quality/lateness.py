"""Checks for the impact of late-arriving data on the next load and on previously reported figures."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, quote_identifier, quote_identifiers, without
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import timestamp_literal
from strata.operators.keyed import stack
from strata.operators.marks import Feed
from strata.operators.spec import HistorySpec


def find_out_of_order_arrivals(
    feed: Feed, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return keys whose last pending row is not their latest change, with both change timestamps.

    A load applies rows in arrival order, so the stale values would supersede the newer ones.
    """
    keys = quote_identifiers(spec.keys)
    pending_df = feed.pending
    changes_df = stack(
        pending_df.select(
            *keys, spec.change_time(pending_df).alias("_changed"), LOADED_AT
        ),
        history_df.where(is_active()).select(
            *keys, spec.change_time(history_df).alias("_changed")
        ),
    )
    return (
        changes_df.groupBy(*keys)
        .agg(
            F.max(LOADED_AT).alias("arrived_at"),
            F.max(packed([LOADED_AT, "_changed"]))["_changed"].alias("stale_change_at"),
            F.max("_changed").alias("newest_change_at"),
        )
        .where("arrived_at IS NOT NULL AND NOT stale_change_at <=> newest_change_at")
    )


def find_revised_keys(
    source_df: DataFrame,
    spec: HistorySpec,
    columns: Sequence[str],
    moment: datetime,
    reported_at: datetime,
) -> DataFrame:
    """Return keys whose ``columns`` as of ``moment`` were revised by rows loaded after ``reported_at``.

    Each column is returned twice, prefixed with ``reported_`` and ``revised_``. ``was_reported`` is false
    for keys that were unknown at ``reported_at``.
    """
    changes_df = source_df.withColumn("_changed", spec.change_time(source_df))
    row_struct = packed(without(["_changed", LOADED_AT, *columns], spec.keys))
    structs_by_prefix = {
        "reported": F.when(
            F.col(LOADED_AT) <= timestamp_literal(reported_at), row_struct
        ),
        "revised": row_struct,
    }
    unchanged_sql = " AND ".join(
        f"_reported.{name} <=> _revised.{name}" for name in quote_identifiers(columns)
    )
    return (
        changes_df.where(
            all_not_null(spec.keys) & (F.col("_changed") <= timestamp_literal(moment))
        )
        .groupBy(*quote_identifiers(spec.keys))
        .agg(
            *[
                F.max(value).alias(f"_{prefix}")
                for prefix, value in structs_by_prefix.items()
            ]
        )
        .where(f"_reported IS NULL OR NOT ({unchanged_sql})")
        .selectExpr(
            *quote_identifiers(spec.keys),
            "_reported IS NOT NULL AS was_reported",
            *[
                f"_{prefix}.{quote_identifier(name)} AS {quote_identifier(f'{prefix}_{name}')}"
                for name in columns
                for prefix in structs_by_prefix
            ],
            f"_revised.{LOADED_AT} AS revised_at",
        )
    )
