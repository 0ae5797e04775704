"""Current-state tables. Tombstones are kept in a hidden partition, so that stale rows cannot reinsert deleted keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, quote_identifiers
from strata.functions.rows import is_active
from strata.operators.current import (
    LAST_DELETE,
    prepare_changes,
    prepare_deletes,
    is_live,
    upsert,
)
from strata.operators.keyed import stack
from strata.operators.marks import Marks
from strata.operators.spec import HistorySpec
from strata.sources.patches import Split, split_by_change
from strata.sources.tables import (
    DEFAULT_PART,
    PART_COLUMN,
    Patch,
    StagedWrite,
    Table,
    TableVersion,
    retry_on_conflict,
)

_TOMBSTONES = "_deleted"


def init_current_table(table: Table, history: DataFrame, spec: HistorySpec) -> None:
    """Initialize a current-state table with the latest active row for each key in ``history``."""
    null_delete_time = F.lit(None).cast("timestamp_ntz").alias(LAST_DELETE)
    active_rows = history.where(is_active()).select(
        *quote_identifiers(spec.tracked(history.columns)), LOADED_AT, null_delete_time
    )
    table.write(upsert(spec, active_rows), "overwrite")


def apply_batch(
    table: Table,
    source: DataFrame,
    spec: HistorySpec,
    watermarks: Marks,
    run_time: datetime,
) -> None:
    """Apply source rows above the load watermark and all deletes due by ``run_time``. This is idempotent."""
    changes = [
        prepare_changes(source.where(watermarks.is_pending()), spec, run_time),
        prepare_deletes(source, spec, run_time),
    ]

    def try_upsert() -> None:
        base = table.latest()
        staged, patch = stage_upsert(table, base, spec, *changes)
        table.publish(base, staged, patch=patch)

    retry_on_conflict(try_upsert)


def stage_upsert(
    table: Table, base: TableVersion | None, spec: HistorySpec, *changes: DataFrame
) -> tuple[StagedWrite, Patch | None]:
    """Upsert ``changes`` into ``base`` and stage the rows and tombstones. Small batches rewrite only affected keys."""
    incoming = stack(*changes)
    split = Split(incoming.limit(0), incoming.limit(0))
    if base:
        partitions = [*base.row_parts, _TOMBSTONES]
        stored_count = table.stored_rows(base, partitions)
        split = split_by_change(
            table, base, partitions, stored_count, incoming, incoming.count(), spec.keys
        )
    merged = stack(
        upsert(spec, split.touched.drop(PART_COLUMN), incoming), split.carried
    )
    return (
        table.stage(
            merged, F.when(is_live(merged, spec), DEFAULT_PART).otherwise(_TOMBSTONES)
        ),
        split.stage_patch(),
    )
