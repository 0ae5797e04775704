"""Maintain an SCD Type 2 history table from a stream, recording every change as a separate version.

Rows must arrive in load-time order, but rows with the same load time may span micro-batches. Rows at
the latest load time, the *watermark*, can therefore still be reordered by the next batch. The table has
four partitions:

* ``closed``: versions whose successor starts before the watermark. These are final and append-only.
* ``active``: the latest version of each key that has no row at the watermark.
* ``provisional``: all other versions.
* ``_tail``: the input needed to recompute the provisional versions: the rows at the watermark, plus one
  row for each of their keys representing the version in effect before it.

A small batch is written as a patch containing only the rows for its own keys.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    quote_identifiers,
    without,
)
from strata.functions.rows import packed
from strata.functions.times import (
    BEFORE_OPEN_END,
    interval_literal,
    null_if_after,
    timestamp_literal,
)
from strata.operators.keyed import stack
from strata.operators.ordering import lead_value, order_by_key, lag_value, running_max
from strata.operators.scd2 import close_versions
from strata.operators.skew import SkewProfile, measure_skew
from strata.operators.spec import HistorySpec
from strata.plans.layout import ACTIVE_PART, CLOSED_PART
from strata.sources.patches import split_by_change
from strata.sources.tables import PART_COLUMN, Table, TableVersion
from strata.streaming.batches import BatchResult, Progress, merge_batches

_TAIL_PART = "_tail"
_PROVISIONAL_PART = "provisional"
_OPEN_PARTS = (ACTIVE_PART, _PROVISIONAL_PART, _TAIL_PART)
_WATERMARK_PROPERTY = "frontier"


def start_history_stream(
    stream: DataFrame,
    history: Table,
    spec: HistorySpec,
    progress: Progress,
    delete_cutoff: datetime = BEFORE_OPEN_END,
) -> StreamingQuery:
    """Start a stream that collapses consecutive rows with equal tracked values into one SCD2 version.

    Each version is effective from its first load time. It is treated as deleted if its last row has a
    delete timestamp at or before ``delete_cutoff``.
    """

    def merge_batch(
        batch_df: DataFrame, base_version: TableVersion | None
    ) -> BatchResult | None:
        columns = without([*spec.tracked(batch_df.columns), spec.delete_column], [None])
        input_df = batch_df.selectExpr(
            *quote_identifiers(columns), f"{LOADED_AT} AS {EFFECTIVE_FROM}"
        )
        stats_df = input_df.selectExpr(
            f"string(min({EFFECTIVE_FROM}))",
            f"string(max({EFFECTIVE_FROM}))",
            "count(*)",
        )
        min_loaded_at, watermark, row_count = stats_df.first()
        if not row_count:
            return (
                None
                if base_version
                else BatchResult(
                    history.stage(close_versions(input_df, F.lit(None)), ACTIVE_PART)
                )
            )
        unchanged_dfs, patch = [], None
        if previous_watermark := base_version and base_version.properties.get(
            _WATERMARK_PROPERTY
        ):
            if min_loaded_at < previous_watermark:
                raise ValueError(
                    f"Rows loaded at {min_loaded_at} came after rows loaded at {previous_watermark}."
                )
            stored_count = history.stored_rows(base_version, _OPEN_PARTS)
            split = split_by_change(
                history,
                base_version,
                _OPEN_PARTS,
                stored_count,
                input_df,
                row_count,
                spec.keys,
            )
            previous_df = split.touched.where(F.col(PART_COLUMN) != _PROVISIONAL_PART)
            input_df = previous_df.drop(
                EFFECTIVE_TO, IS_ACTIVE, PART_COLUMN
            ).unionByName(input_df)
            unchanged_dfs = [split.carried]
            patch = split.stage_patch()
            row_count = row_count + stored_count
        skew = measure_skew(input_df, spec.keys, at_most=row_count)
        merged_df = stack(
            _compute_history_parts(
                input_df, skew, spec, datetime.fromisoformat(watermark), delete_cutoff
            ),
            *unchanged_dfs,
        )
        return BatchResult(
            history.stage(merged_df, F.col(PART_COLUMN)),
            patch,
            [CLOSED_PART],
            {_WATERMARK_PROPERTY: watermark},
        )

    return merge_batches(stream, history, progress, merge_batch)


def _compute_history_parts(
    df: DataFrame,
    skew: SkewProfile,
    spec: HistorySpec,
    watermark: datetime,
    delete_cutoff: datetime,
) -> DataFrame:
    """Compute the versions and the next tail from the previous input plus a batch, labelling each row with its partition."""
    tracked_values = packed(spec.tracked(df.columns))
    loaded_at = F.col("_at")
    next_loaded_at = F.col("_next_at")
    order_columns = ["_at", *without(df.columns, [EFFECTIVE_FROM])]
    windowed_df = (
        order_by_key(
            df.withColumnRenamed(EFFECTIVE_FROM, "_at"),
            spec.keys,
            order_columns,
            skew=skew,
        )
        .annotate(
            _before=lag_value(tracked_values),
            _after=lead_value(tracked_values),
            _next_at=lead_value(loaded_at),
        )
        .annotate(
            _run_start=running_max(
                F.when(~tracked_values.eqNullSafe(F.col("_before")), loaded_at)
            )
        )
        .rows()
    )

    is_final = F.coalesce(next_loaded_at < timestamp_literal(watermark), F.lit(False))
    is_last_before_watermark = next_loaded_at.isNull() & (
        loaded_at < timestamp_literal(watermark)
    )
    part = (
        F.when(is_final, CLOSED_PART)
        .when(is_last_before_watermark, ACTIVE_PART)
        .otherwise(_PROVISIONAL_PART)
    )
    version_part = F.when(~tracked_values.eqNullSafe(F.col("_after")), part)
    parts = F.array_compact(
        F.array(version_part, F.when(part == _PROVISIONAL_PART, _TAIL_PART))
    )
    is_watermark_row = (F.col(PART_COLUMN) == _TAIL_PART) & (
        loaded_at == timestamp_literal(watermark)
    )
    labelled_df = windowed_df.withColumn(PART_COLUMN, F.explode(parts)).withColumn(
        EFFECTIVE_FROM,
        F.when(is_watermark_row, loaded_at).otherwise(F.col("_run_start")),
    )
    effective_to = F.least(
        null_if_after(spec.delete_time(df), delete_cutoff),
        next_loaded_at - interval_literal(spec.gap),
    )
    return close_versions(labelled_df, effective_to).selectExpr(
        *quote_identifiers([*df.columns, EFFECTIVE_TO, IS_ACTIVE, PART_COLUMN])
    )
