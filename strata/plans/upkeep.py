"""History table maintenance: backfill, repair, restatement, rollback, archiving, compaction and purging."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import EFFECTIVE_TO, quote_identifiers, without
from strata.functions.rows import is_active
from strata.functions.times import timestamp_literal
from strata.operators.marks import Marks, max_load_time, read_watermarks
from strata.operators.rebuild import backfill, repair, restate_late_rows, roll_back
from strata.operators.skew import measure_skew, split_by_changed_keys
from strata.operators.spec import HistorySpec
from strata.plans.layout import (
    ACTIVE_PART,
    ARCHIVE_PREFIX,
    CLOSED_PART,
    DELETED_PART,
    WATERMARKS_METADATA_KEY,
    get_archive_parts,
    history_part,
)
from strata.plans.receipts import (
    Source,
    build_checkpoint,
    rewind_checkpoint,
    get_sink_feed,
)
from strata.session import run_in_parallel, create_local_df, materialize
from strata.sources.tables import (
    PART_COLUMN,
    COMPACTION_NOTE,
    Table,
    TableVersion,
    retry_on_conflict,
)

SMALL_FOLDER_BYTES = 2**30

_PURGE_SCHEMA = (
    "table_name string, rows_removed bigint, rows_kept bigint, keys_removed bigint"
)


def backfill_table(
    source_df: DataFrame,
    history: Table,
    quarantine: Table,
    spec: HistorySpec,
    run_time: datetime,
) -> None:
    """Overwrite ``history`` with the result of ``backfill``, and ``quarantine`` with the rejected source rows."""
    versions_df, rejected_df = backfill(source_df, spec, run_time)
    quarantine.write(rejected_df, "overwrite")
    source_watermarks = Marks.parse(source_df.agg(max_load_time()).first().asDict())
    staged = history.stage(versions_df, history_part())
    checkpoint = build_checkpoint(
        read_watermarks(history.read_staged(staged), spec, run_time).raised_to(
            source_watermarks
        ),
        spec,
        commit=None,
    )
    retry_on_conflict(
        lambda: history.publish(history.latest(), staged, properties=checkpoint)
    )


def repair_table(
    history: Table, quarantine: Table, spec: HistorySpec, run_time: datetime
) -> None:
    """Apply ``repair`` to a history table. Rejected rows are quarantined first, so an interruption cannot lose them."""

    def repair_and_quarantine(df: DataFrame) -> DataFrame:
        versions_df, rejected_df = repair(df, spec, run_time)
        quarantine.write(rejected_df, "append")
        return versions_df

    history.rewrite(repair_and_quarantine, history_part())


def restate_table(
    history: Table, source: Source | Table | DataFrame, spec: HistorySpec
) -> None:
    """Merge late-arriving changes that incremental loads would skip into the history. This is idempotent."""

    def try_commit() -> None:
        base = history.current()
        restated_df = restate_late_rows(
            history.read(base),
            get_sink_feed(Source.of(source), history, base, spec),
            spec,
        )
        history.publish(
            base, history.stage(restated_df, history_part()), keep=base.state_parts
        )

    retry_on_conflict(try_commit)


def roll_back_table(history: Table, spec: HistorySpec, cutoff: datetime) -> None:
    """Roll back loads after ``cutoff`` and rewind the watermarks, so the next load reprocesses those rows."""

    def try_commit() -> None:
        base = history.current()
        staged = history.stage(
            roll_back(history.read(base), spec, cutoff), history_part()
        )
        history.publish(
            base,
            staged,
            keep=base.state_parts,
            properties=rewind_checkpoint(base, cutoff),
        )

    retry_on_conflict(try_commit)


def archive(history: Table, cutoff: datetime) -> None:
    """Move closed rows that ended before ``cutoff`` into monthly partitions, separate from active and recent rows.

    Previously archived rows are not read or rewritten.
    """
    archive_partition = F.concat(
        F.lit(ARCHIVE_PREFIX), F.substring(F.col(EFFECTIVE_TO).cast("string"), 1, 7)
    )
    partition = F.when(
        ~is_active() & (F.col(EFFECTIVE_TO) < timestamp_literal(cutoff)),
        archive_partition,
    ).otherwise(history_part())

    def try_commit() -> None:
        base = history.current()
        retained_partitions = [
            *get_archive_parts(base),
            DELETED_PART,
            *base.state_parts,
        ]
        staged = history.stage(
            history.read(base, without(base.row_parts, retained_partitions)), partition
        )
        history.publish(
            base,
            staged,
            keep=retained_partitions,
            note=_inherit_watermark_metadata(base),
        )

    retry_on_conflict(try_commit)


def consolidate(table: Table, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
    """Compact the small folders that repeated loads or appends leave in each partition; large folders are not read."""

    def compact_partition(partition: str) -> None:
        base = table.current()
        small_folders = [
            folder
            for folder in base.folders([partition])
            if table.size_of(folder) < small_bytes
        ]
        if len(small_folders) < 2:
            return
        to_compact = replace(base, parts={partition: small_folders})
        df = (
            table.read(to_compact)
            if partition in base.row_parts
            else table.read_state(to_compact, partition)
        )
        compacted = replace(
            table.stage(df.hint("rebalance"), partition), schema=base.schema
        )
        retained = replace(
            base,
            parts=base.parts
            | {partition: without(base.parts[partition], small_folders)},
        )
        table.publish(
            retained,
            compacted,
            keep=retained.parts,
            note=_inherit_watermark_metadata(base),
        )

    for partition in table.current().parts:
        retry_on_conflict(partial(compact_partition, partition))


def read_storage_tiers(history: Table) -> dict[str, DataFrame]:
    """Read the ``active``, ``recent`` and ``archive`` storage tiers of a history table."""
    version = history.current()
    partitions_by_tier = {
        "active": [ACTIVE_PART],
        "recent": [CLOSED_PART],
        "archive": get_archive_parts(version),
    }
    return {
        tier: history.read(version, partitions)
        for tier, partitions in partitions_by_tier.items()
    }


def purge(tables: Mapping[str, Table], keys_df: DataFrame) -> DataFrame:
    """Delete the rows matching ``keys_df`` from each table and return removed and retained counts per table.

    Rows with a null key are retained. The keys are also removed from a table's streaming and upsert state, but remain
    in the data files of earlier versions: see ``Table.vacuum``.
    """
    spark = keys_df.sparkSession
    key_columns = keys_df.columns
    keys_df = materialize(keys_df.dropna().distinct(), "purged-keys")
    key_count = keys_df.count()

    def drop_keys(df: DataFrame) -> DataFrame:
        row_count = df.count()
        affected_df, unaffected_df = split_by_changed_keys(
            df, row_count, keys_df, key_count, key_columns
        )
        return (
            measure_skew(affected_df, key_columns, at_most=row_count)
            .lookup(affected_df, keys_df, "left_anti")
            .union(unaffected_df)
        )

    def rewrite(table: Table) -> None:
        base = table.current()
        staged = table.stage(
            drop_keys(table.read_labelled(base, base.row_parts)), F.col(PART_COLUMN)
        )
        state_partitions = {}
        for name in base.state_parts:
            if set(key_columns) <= set(
                (state_df := table.read_state(base, name)).columns
            ):
                state_partitions |= table.stage(drop_keys(state_df), name).parts
        table.publish(
            base,
            replace(staged, parts=staged.parts | state_partitions),
            keep=without(base.state_parts, state_partitions),
        )

    def purge_table(name: str) -> tuple:
        table = tables[name]
        original_df = table.read()
        retry_on_conflict(partial(rewrite, table))
        removed_df = (
            original_df.groupBy(*quote_identifiers(key_columns))
            .count()
            .join(keys_df, key_columns, "left_semi")
        )
        rows_removed, keys_removed = removed_df.agg(
            F.sum("count"), F.count("*")
        ).first()
        return name, rows_removed or 0, table.read().count(), keys_removed

    return create_local_df(
        spark, run_in_parallel(spark, purge_table, tables), _PURGE_SCHEMA
    )


def _inherit_watermark_metadata(base: TableVersion) -> dict:
    """Build commit metadata for a compaction. The rows are unchanged, so the watermarks of ``base`` still apply."""
    return {
        COMPACTION_NOTE: True,
        WATERMARKS_METADATA_KEY: base.note.get(WATERMARKS_METADATA_KEY),
    }
