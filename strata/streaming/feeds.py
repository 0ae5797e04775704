"""Streaming queries that populate raw, current and metrics tables. Late-arriving rows are never dropped."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.columns import (
    LOADED_AT,
    SOURCE_NAME,
    quote_identifier,
    quote_identifiers,
    without,
)
from strata.functions.rows import all_not_null
from strata.functions.times import BEFORE_OPEN_END, interval_literal
from strata.operators.current import prepare_changes
from strata.operators.spec import HistorySpec
from strata.plans.current import stage_upsert
from strata.plans.ingest import LandingZone, append_new_files
from strata.sources.files import file_metadata_columns, create_listing_session
from strata.sources.tables import Table, TableVersion, all_parts
from strata.streaming.batches import BatchResult, Progress, merge_batches

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# By default, Spark ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def watch_landing(
    landing_zone: LandingZone, raw_table: Table, stream_config: Progress
) -> StreamingQuery:
    """Start a stream that appends each new file in the landing zone to ``raw_table`` exactly once.

    The stream handles only file discovery. The raw table tracks which files have been ingested, so a
    batch replayed after a restart adds no duplicates.
    """
    files_df = create_listing_session(raw_table.spark).readStream.load(
        landing_zone.folder,
        format="binaryFile",
        schema=_FILE_SCHEMA,
        recursiveFileLookup=True,
        **ANY_FILE_AGE,
    )
    writer = stream_config.writer(files_df.select(*file_metadata_columns()))
    return writer.foreachBatch(
        lambda batch_df, _: append_new_files(landing_zone, raw_table, batch_df)
    ).start()


def start_upsert_stream(
    stream_df: DataFrame,
    target: Table,
    spec: HistorySpec,
    stream_config: Progress,
    delete_cutoff: datetime = BEFORE_OPEN_END,
) -> StreamingQuery:
    """Start a stream that upserts the latest non-deleted row per key into ``target``, regardless of arrival order.

    Deletes take effect on arrival unless their timestamp is after ``delete_cutoff``.
    """

    def upsert_batch(batch_df: DataFrame, base: TableVersion | None) -> BatchResult:
        return BatchResult(
            *stage_upsert(
                target, base, spec, prepare_changes(batch_df, spec, delete_cutoff)
            )
        )

    return merge_batches(stream_df, target, stream_config, upsert_batch)


def start_dedup_stream(
    stream_df: DataFrame,
    target: Table,
    dedup_keys: Sequence[str],
    stream_config: Progress,
) -> StreamingQuery:
    """Start a stream that deduplicates on ``dedup_keys``, appending one row to ``target`` when a key first appears.

    Each non-key column takes its minimum value among the duplicates in that batch. Duplicates can arrive
    arbitrarily late, so there is no watermark and state grows with the number of distinct keys.
    """
    # Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle.
    # In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    deduplicated_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*quote_identifiers(dedup_keys))
        .agg(
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
            *[
                F.min(quote_identifier(name)).alias(name)
                for name in without(stream_df.columns, dedup_keys)
            ],
        )
    )

    def append_new_rows(batch_df: DataFrame, base: TableVersion | None) -> BatchResult:
        return BatchResult(
            target.stage(
                batch_df.where("_is_new").select(*quote_identifiers(stream_df.columns))
            ),
            keep=all_parts(base),
        )

    return merge_batches(deduplicated_df, target, stream_config, append_new_rows)


def start_change_metrics_stream(
    stream_df: DataFrame,
    metrics_table: Table,
    spec: HistorySpec,
    stream_config: Progress,
    late_threshold: timedelta,
) -> StreamingQuery:
    """Start a stream that maintains row counts per source system and ``change_day`` in ``metrics_table``.

    The counts are additive, so the table is the only state, and a late row simply increments its day's counts.
    """
    change_time = spec.change_time(stream_df)
    is_late = F.coalesce(
        F.col(LOADED_AT) > change_time + interval_literal(late_threshold), F.lit(False)
    )
    count_exprs = {
        "row_count": F.lit(1),
        "late_rows": is_late,
        "null_key_rows": ~all_not_null(spec.keys),
    }
    increments_df = stream_df.select(
        SOURCE_NAME,
        change_time.cast("date").alias("change_day"),
        *[expr.cast("bigint").alias(name) for name, expr in count_exprs.items()],
        F.col(LOADED_AT).alias("last_loaded_at"),
    )

    def update_totals(batch_df: DataFrame, base: TableVersion | None) -> BatchResult:
        combined_df = (
            metrics_table.read(base).unionByName(batch_df) if base else batch_df
        )
        totals_df = combined_df.groupBy(SOURCE_NAME, "change_day").agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        return BatchResult(metrics_table.stage(totals_df))

    return merge_batches(increments_df, metrics_table, stream_config, update_totals)
