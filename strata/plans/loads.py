"""Load strategies for a history table: full, incremental, full-extract and delete-only.

Each writes its rows once and collects its counts and new watermarks in the same pass. The result is
returned uncommitted, so that the caller can commit it together with its log entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.columns import EFFECTIVE_TO, EFFECTIVE_FROM, quote_identifiers, without
from strata.functions.rows import is_active
from strata.functions.times import OPEN_END, null_if_after, timestamp_literal
from strata.operators.deletes import close_deleted_rows
from strata.operators.extracts import merge_extracts
from strata.operators.keyed import stack
from strata.operators.marks import (
    DELETE_TIME,
    Feed,
    Marks,
    watermark_aggregates,
    max_load_time,
)
from strata.operators.scd2 import (
    ADDED_AS,
    CLOSED_BY_DELETE,
    build_initial_versions,
    merge_versions,
)
from strata.operators.skew import should_split_by_changes
from strata.operators.spec import HistorySpec
from strata.plans.dispatch import HARD_DELETE, Flavour
from strata.plans.layout import (
    DELETED_PART,
    history_part,
    move_load_time_last,
    get_open_parts,
    get_settled_parts,
)
from strata.plans.receipts import is_known_consistent
from strata.plans.run_log import SKIPPED, SUCCESS
from strata.session import run_in_parallel, materialize
from strata.sources.patches import Split, can_patch, split_by_change
from strata.sources.tables import (
    PART_COLUMN,
    Patch,
    StagedWrite,
    Table,
    TableVersion,
    merge_schemas,
)

# Whether a stored row was active before the load; null for inserted rows.
_WAS_ACTIVE = "_was_active"
_HELPER_COLUMNS = (ADDED_AS, CLOSED_BY_DELETE, _WAS_ACTIVE)


@dataclass(frozen=True)
class Load:
    """The result of a load: its row counts and the staged changes to commit.

    Attributes:
        staged: the staged rows; None if there was nothing to change.
        keep, patch: the existing sink data to retain, as passed to ``Table.publish``.
        marks: the watermarks of the sink's rows after the load.
        read: the source watermarks, which are ahead of ``marks`` if the latest source rows produced no version.
        sound: whether every key is guaranteed to have at most one active row after the load.
    """

    counts: dict[str, int]
    staged: StagedWrite | None = None
    keep: Sequence[str] = ()
    patch: Patch | None = None
    marks: Marks = Marks()
    read: Marks = Marks()
    sound: bool = True


@dataclass(frozen=True)
class _PendingChanges:
    """Pending rows and deletes. ``has_news`` is false if there are only deletes already reflected in the sink."""

    batch: DataFrame
    deletes: DataFrame
    count: int
    has_news: bool
    newest: Marks = Marks()


def full_load(
    source: DataFrame, sink: Table, spec: HistorySpec, run_time: datetime
) -> Load:
    """Rebuild the sink from the latest source row for each key."""
    source_observation = Observation()
    versions = build_initial_versions(
        source.observe(source_observation, max_load_time()), spec, run_time
    )
    staged, metrics = _stage_history(versions, sink, spec, run_time, history_part())
    watermarks = Marks.parse(metrics)
    row_count = watermarks.active_rows + watermarks.closed_rows
    counts = {"row_count": row_count, "new": row_count}
    return Load(
        counts,
        staged,
        marks=watermarks,
        read=watermarks.raised_to(Marks.parse(source_observation.get)),
    )


@dataclass(frozen=True)
class IncrementalMerge:
    """Merges the changes pending in ``feed`` at ``run_time`` into sink version ``base``, or previews the result.

    Once a load has left the sink consistent, later loads process only the changed keys. If there are few of
    them, no other keys are rewritten.
    """

    feed: Feed
    sink: Table
    base: TableVersion
    spec: HistorySpec
    run_time: datetime
    flavour: Flavour = HARD_DELETE

    def load_changes(self) -> Load:
        """Merge the pending rows and deletes."""
        pending = self._backlog()
        if not pending.has_news:
            return self._nothing()
        load = self._write(*self._chain(pending), history_part())
        is_consistent = self.flavour.mend_all_keys or is_known_consistent(
            self.base, self.spec
        )
        return replace(
            load,
            read=load.read.raised_to(load.marks).raised_to(pending.newest),
            sound=is_consistent,
        )

    def load_deletes(self) -> Load:
        """Close the active rows of keys with a pending delete, and defer new source rows to a later load.

        Some deferred rows may precede the delete, so the watermarks do not advance, and the closed rows are
        written to a separate partition for the next merge to reprocess.
        """
        pending = self._waiting_deletes()
        active_count = self.feed.marks.active_rows
        if not pending.count:
            return self._nothing()
        split = self._split(
            without(get_open_parts(self.base), [DELETED_PART]),
            pending.deletes,
            pending.count,
        )
        closed = close_deleted_rows(
            split.touched.where(is_active()), pending.deletes, self.spec, active_count
        )
        closed = closed.withColumn(ADDED_AS, F.lit(None).cast("string"))
        partition = F.when(F.col(CLOSED_BY_DELETE), DELETED_PART).otherwise(
            history_part()
        )
        load = self._write(
            stack(closed, split.touched.where(~is_active())), split, partition
        )
        return replace(
            load,
            keep=[*load.keep, DELETED_PART],
            sound=is_known_consistent(self.base, self.spec),
        )

    def preview_counts(self) -> DataFrame:
        """Return one row with the counts and status that ``load_changes`` would log; no table is written."""
        watermarks = self.feed.marks
        added_count = F.col("new") + F.col("updated")
        counts = self._dry_run().agg(*_change_counters())
        return counts.select(
            (added_count + watermarks.active_rows + watermarks.closed_rows).alias(
                "row_count"
            ),
            "*",
            F.lit(watermarks.closed_rows).cast("bigint").alias("inactive"),
            F.when(added_count + F.col("hard_delete") > 0, SUCCESS)
            .otherwise(SKIPPED)
            .alias("status"),
        )

    def preview_rows(self) -> DataFrame:
        """Return the versions that ``load_changes`` would add or close; no table is written.

        ``added_as`` is ``new``, ``updated`` or null; ``closed_as`` is ``superseded``, ``deleted`` or null.
        """
        closed_as = F.when(_is_newly_deleted(), "deleted").when(
            ~is_active() & ~F.col(CLOSED_BY_DELETE), "superseded"
        )
        versions = self._dry_run().select(
            *quote_identifiers(
                [
                    *self.spec.tracked(self.feed.rows.columns),
                    EFFECTIVE_FROM,
                    EFFECTIVE_TO,
                ]
            ),
            F.col(ADDED_AS).alias("added_as"),
            closed_as.alias("closed_as"),
        )
        return versions.where("added_as IS NOT NULL OR closed_as IS NOT NULL")

    def _nothing(self) -> Load:
        return Load(_build_load_counts(self.feed.marks, {}))

    def _dry_run(self) -> DataFrame:
        pending = self._backlog()
        return self._chain(pending)[0].where(F.lit(pending.has_news))

    def _backlog(self) -> _PendingChanges:
        """Return the pending changes. Later arrivals are deferred to the next load, so all jobs see the same batch."""
        # Select extracts by load time only, or an extract's late-arriving rows would be mistaken for a full extract.
        pending_rows = (
            Feed.at(self.feed.rows, self.feed.marks).pending
            if self.flavour.full_extracts
            else self.feed.pending
        )
        tasks = [
            pending_rows.agg(F.count("*").alias("rows"), max_load_time()).first,
            self._waiting_deletes,
        ]
        batch_stats, pending_deletes = run_in_parallel(
            self.sink.spark, lambda task: task(), tasks
        )
        batch_watermarks = Marks.parse(batch_stats.asDict())
        batch = pending_rows.where(~batch_watermarks.is_pending())
        has_changes = batch_stats.rows > 0 or pending_deletes.has_news
        return _PendingChanges(
            batch,
            pending_deletes.deletes,
            batch_stats.rows + pending_deletes.count,
            has_changes,
            batch_watermarks,
        )

    def _waiting_deletes(self) -> _PendingChanges:
        """Find pending deletes in one full scan of the source, since a row of any age may be marked as deleted."""
        deletes = self.feed.deletes(self.spec, self.run_time)
        empty_batch = self.feed.rows.limit(0)
        if self.spec.delete_column is None or self.flavour.full_extracts:
            return _PendingChanges(empty_batch, deletes, 0, False)
        observation = Observation()
        is_new = F.col(DELETE_TIME) > timestamp_literal(
            self.feed.stored_marks.deleted_at
        )
        observed = deletes.observe(
            observation, F.count("*").alias("all"), F.count_if(is_new).alias("news")
        )
        deletes = materialize(observed, "deletes")
        return _PendingChanges(
            empty_batch,
            deletes,
            observation.get.get("all", 0),
            observation.get.get("news", 0) > 0,
        )

    def _chain(self, pending: _PendingChanges) -> tuple[DataFrame, Split]:
        """Merge the pending changes, and return the replacements for the affected rows along with the split."""
        spec = self.spec
        partitions = get_open_parts(self.base)
        batch = pending.batch
        if self.flavour.full_extracts:
            split = self._split(partitions, batch, change_count=None)
            merged = merge_extracts(split.touched.where(is_active()), batch, spec)
            return stack(merged, split.touched.where(~is_active())), split

        is_consistent = is_known_consistent(self.base, spec)
        stored_count = self.feed.marks.active_rows
        change_count = (
            pending.count if is_consistent or not self.flavour.mend_all_keys else None
        )
        if change_count is not None and (
            can_patch(self.base, partitions, spec.keys, stored_count, change_count)
            or should_split_by_changes(self.sink.spark, stored_count, change_count)
        ):
            # Materialize a small batch: it is used several times, and each rescan would open every source file.
            batch = materialize(batch.hint("rebalance"), "changes")
        skip_repair = not (is_consistent or self.flavour.mend_all_keys)
        split = self._split(
            partitions, stack(batch, pending.deletes), change_count, exact=skip_repair
        )

        is_reopened = (
            F.col(PART_COLUMN) == DELETED_PART if spec.delete_column else F.lit(False)
        )
        active = split.touched.where(is_active())
        deletes = pending.deletes
        if DELETED_PART in partitions:
            # Recover deletes from the reopened rows, so none stays open if the source no longer has its delete.
            reopened = split.touched.where(is_reopened)
            deletes = deletes.union(
                reopened.select(
                    *quote_identifiers(spec.keys), spec.delete_time(reopened)
                )
            )
            active = active.union(
                spec.with_delete_time(reopened, timestamp_literal(OPEN_END))
            )
        max_rows_per_key = pending.count + (1 if is_consistent else stored_count)
        merged = merge_versions(
            active.drop(PART_COLUMN),
            batch,
            deletes,
            spec,
            self.run_time,
            max_rows_per_key,
        )
        rows = stack(merged, split.touched.where(~is_active() & ~is_reopened))
        return move_load_time_last(rows) if len(spec.keys) > 1 else rows, split

    def _split(
        self,
        partitions: Sequence[str],
        changes: DataFrame,
        change_count: int | None,
        exact: bool = False,
    ) -> Split:
        """Return the stored rows to rewrite, with ``_WAS_ACTIVE``. If ``change_count`` is None, all are affected."""
        stored_count = self.feed.marks.active_rows
        change_count = stored_count + 1 if change_count is None else change_count
        split = split_by_change(
            self.sink,
            self.base,
            partitions,
            stored_count,
            changes,
            change_count,
            self.spec.keys,
            exact,
        )
        affected, unaffected = (
            df.withColumn(_WAS_ACTIVE, is_active())
            for df in (split.touched, split.carried)
        )
        return replace(split, touched=affected, carried=unaffected)

    def _write(self, changed_rows: DataFrame, split: Split, partition: Column) -> Load:
        """Stage ``changed_rows`` and the carried-over rows. Advancing the source watermarks is left to the caller."""
        base = self.base
        previous_watermarks = self.feed.stored_marks
        retained_partitions = get_settled_parts(self.base)
        rows = stack(changed_rows, split.carried)
        rows = rows.withColumns(
            {
                name: F.col(name).cast(base.schema[name].dataType)
                for name in (EFFECTIVE_FROM, EFFECTIVE_TO)
            }
        )
        if base.folders(retained_partitions):
            # Fail on incompatible column types before writing any rows.
            merge_schemas(base.schema, rows.schema)
        counters = [*_change_counters(), F.count_if(_WAS_ACTIVE).alias("were_active")]
        staged, metrics = _stage_history(
            rows, self.sink, self.spec, self.run_time, partition, *counters
        )
        counts = _build_load_counts(previous_watermarks, metrics)
        if not (
            counts["new"]
            or counts["updated"]
            or counts["hard_delete"]
            or self.flavour.full_extracts
        ):
            self.sink.discard(staged)
            return Load(counts)
        staged_watermarks = Marks.parse(metrics)
        active_count = (
            previous_watermarks.active_rows
            - metrics.get("were_active", 0)
            + staged_watermarks.active_rows
        )
        closed_count = counts["row_count"] - active_count
        watermarks = replace(
            staged_watermarks.raised_to(previous_watermarks),
            active_rows=active_count,
            closed_rows=closed_count,
        )
        return Load(
            counts,
            staged,
            retained_partitions,
            split.stage_patch(),
            watermarks,
            self.feed.marks,
        )


def _stage_history(
    history: DataFrame,
    sink: Table,
    spec: HistorySpec,
    run_time: datetime,
    partition: Column,
    *counters: Column
) -> tuple[StagedWrite, dict]:
    """Stage history rows, collecting their watermarks and ``counters`` in the Spark stage that writes them.

    Future-dated deletes are excluded from the watermark; otherwise all earlier deletes would be skipped.
    """
    observation = Observation()
    observed = history.observe(
        observation,
        *watermark_aggregates(null_if_after(spec.delete_time(history), run_time)),
        *counters,
    )
    return (
        sink.stage(
            observed.withColumn(PART_COLUMN, partition).drop(*_HELPER_COLUMNS),
            F.col(PART_COLUMN),
        ),
        observation.get,
    )


def _is_newly_deleted() -> Column:
    return F.col(CLOSED_BY_DELETE) & ~F.col(_WAS_ACTIVE).eqNullSafe(False)


def _change_counters() -> list[Column]:
    added_counters = [
        F.count_if(F.col(ADDED_AS) == change_type).alias(change_type)
        for change_type in ("new", "updated")
    ]
    return [*added_counters, F.count_if(_is_newly_deleted()).alias("hard_delete")]


def _build_load_counts(previous_watermarks: Marks, metrics: dict) -> dict[str, int]:
    counts = {name: metrics.get(name, 0) for name in ("new", "updated", "hard_delete")}
    row_count = (
        previous_watermarks.active_rows
        + previous_watermarks.closed_rows
        + counts["new"]
        + counts["updated"]
    )
    return counts | {
        "row_count": row_count,
        "inactive": previous_watermarks.closed_rows,
    }
