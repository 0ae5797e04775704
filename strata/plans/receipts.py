"""Checkpoints of how far a sink has read its source. Loads, previews, audits and restatement use ``get_sink_feed``.

Progress cannot be derived from the sink's rows alone: the latest source rows may have produced no version, and
reprocessing them could reinsert a deleted key. Each load therefore stores a *checkpoint* in the sink's properties,
which table maintenance preserves. It holds the latest load time read, the delete watermark, and the last source
commit read. A row is pending if

* it was loaded after that time, or
* a later commit added it, and it is no older than the sink's latest row. This covers the remainder of a partially
  appended load time, and late rows timestamped just before a series of duplicates. Their deletes are compared
  with the delete watermark from the start of the last load.

An externally written sink has no checkpoint, so both watermarks are derived from its rows.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import LOADED_AT
from strata.functions.times import timestamp_literal
from strata.operators.marks import Feed, Marks, read_watermarks
from strata.operators.spec import HistorySpec
from strata.plans.layout import LAST_RUN, WATERMARKS_METADATA_KEY
from strata.sources.tables import Table, TableVersion

CHECKPOINT_PROPERTY = "receipt"


@dataclass(frozen=True)
class Source:
    """A snapshot of a source's rows, with its table and version if the table is managed by the lake."""

    rows: DataFrame
    table: Table | None = None
    version: TableVersion | None = None

    @classmethod
    def of(cls, source: "Source | Table | DataFrame") -> "Source | None":
        """Return the current snapshot of ``source``, or None if the table does not exist."""
        if not isinstance(source, Table):
            return source if isinstance(source, cls) else cls(source)
        if version := source.latest():
            return cls(source.read(version), source, version)
        rows = source.find_rows()
        return None if rows is None else cls(rows)

    @property
    def commit(self) -> list | None:
        """The table ID and version number that identify this snapshot in a checkpoint."""
        return [self.version.table_id, self.version.number] if self.version else None

    def split_at(self, commit: list | None) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows as of an earlier ``commit`` and those added since; None unless changes were append-only."""
        if not (commit and self.version and commit[0] == self.version.table_id):
            return None
        return self.table.split_appended(self.table.version(commit[1]), self.version)


def get_sink_feed(
    source: Source, sink: Table, version: TableVersion, spec: HistorySpec
) -> Feed:
    """Return the source split into processed and pending rows, as of the sink's ``version``."""
    stored_watermarks = _get_stored_watermarks(sink, version, spec)
    checkpoint = version.properties.get(CHECKPOINT_PROPERTY) or {}
    source_watermarks = Marks.parse(checkpoint)
    has_delete_watermark = (
        checkpoint.get("deleted_at")
        and checkpoint["delete_column"] == spec.delete_column
    )
    watermarks = replace(
        stored_watermarks.raised_to(source_watermarks),
        deleted_at=(
            source_watermarks.deleted_at
            if has_delete_watermark
            else stored_watermarks.deleted_at
        ),
    )
    commit_split = source.split_at(checkpoint.get("commit"))
    if commit_split is None:
        return replace(Feed.at(source.rows, watermarks), stored_marks=stored_watermarks)

    checkpointed_feed = Feed.at(commit_split[0], watermarks)
    appended = commit_split[1]
    is_current = (
        F.col(LOADED_AT) >= timestamp_literal(stored_watermarks.loaded_at)
        if stored_watermarks.loaded_at
        else F.lit(True)
    )
    processed = checkpointed_feed.delivered.union(appended.where(~is_current))
    pending = checkpointed_feed.pending.union(appended.where(is_current))
    previous_watermarks = Marks.parse({"deleted_at": checkpoint["deleted_before"]})
    is_late_delete = ~watermarks.is_pending() & previous_watermarks.is_pending_delete(
        spec.delete_time(appended), watermarks.deleted_at
    )
    return Feed(
        source.rows,
        processed,
        pending,
        watermarks,
        stored_watermarks,
        appended.where(is_current & is_late_delete),
    )


def build_checkpoint(
    source_watermarks: Marks,
    spec: HistorySpec,
    commit: list | None = None,
    previous_watermarks: Marks = Marks(),
) -> dict:
    """Build the checkpoint properties for a load that read from ``previous_watermarks`` up to ``source_watermarks``."""
    timestamps = {
        name: source_watermarks.as_json()[name] for name in ("loaded_at", "deleted_at")
    }
    source_metadata = {"delete_column": spec.delete_column, "commit": commit}
    return {
        CHECKPOINT_PROPERTY: timestamps
        | source_metadata
        | {"deleted_before": str(previous_watermarks.deleted_at)}
    }


def pin_checkpoint(
    version: TableVersion, source_watermarks: Marks, spec: HistorySpec
) -> dict:
    """Return properties that pin the checkpoint at ``source_watermarks``, even though the sink will contain later deletes."""
    checkpoint = version.properties.get(CHECKPOINT_PROPERTY) or {}
    return build_checkpoint(
        source_watermarks,
        spec,
        checkpoint.get("commit"),
        Marks.parse({"deleted_at": checkpoint.get("deleted_before")}),
    )


def rewind_checkpoint(version: TableVersion, cutoff: datetime) -> dict:
    """Return properties that rewind the checkpoint to ``cutoff``; the delete watermark falls back to the sink's rows."""
    load_watermark = Marks.parse(
        version.properties.get(CHECKPOINT_PROPERTY) or {}
    ).loaded_at
    return {
        CHECKPOINT_PROPERTY: load_watermark
        and {"loaded_at": str(min(load_watermark, cutoff))}
    }


def build_watermark_metadata(
    watermarks: Marks, spec: HistorySpec, is_consistent: bool
) -> dict:
    """Build metadata that caches the watermarks of a table version's rows, saving the next load a scan."""
    return {
        WATERMARKS_METADATA_KEY: watermarks.as_json()
        | {"settings": [spec.delete_column, *spec.keys], "sound": is_consistent}
    }


def is_known_consistent(version: TableVersion, spec: HistorySpec) -> bool:
    """Return whether a load left the sink with at most one active row per key, and nothing has changed it since."""
    metadata = _get_watermark_metadata(version, spec)
    return bool(metadata) and metadata.get("sound", True)


def _get_stored_watermarks(
    sink: Table, version: TableVersion, spec: HistorySpec
) -> Marks:
    """Return the watermarks of the sink's rows, which may have been written before its delete column was configured."""
    if metadata := _get_watermark_metadata(version, spec):
        return Marks.parse(metadata)
    stored_spec = (
        spec
        if spec.delete_column in version.schema.names
        else replace(spec, delete_column=None)
    )
    last_run = (
        datetime.fromisoformat(version.properties[LAST_RUN])
        if LAST_RUN in version.properties
        else None
    )
    return read_watermarks(sink.read(version), stored_spec, last_run)


def _get_watermark_metadata(version: TableVersion, spec: HistorySpec) -> dict | None:
    metadata = version.note.get(WATERMARKS_METADATA_KEY)
    return (
        metadata
        if metadata and metadata["settings"] == [spec.delete_column, *spec.keys]
        else None
    )
