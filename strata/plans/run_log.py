"""The run log: one entry for every attempt to load a table."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import asdict, astuple, dataclass, field
from datetime import UTC, datetime

from strata.session import create_local_df
from strata.sources.tables import Table, TableVersion, all_parts, retry_on_conflict

# The values of ``process_type``.
FULL_LOAD = "FL"
INCREMENTAL_LOAD = "SCD"

# The values of ``status``.
SUCCESS = "Success"
SKIPPED = "Skipped"
FAIL = "Fail"

COUNT_COLUMNS = ("row_count", "new", "updated", "hard_delete", "inactive")
# Counts are bigint because large tables would overflow an int. Int columns in an existing log are widened.
LOG_SCHEMA = (
    "process_type string, source_schema string, source_table string, sink_schema string, sink_table string, "
    "row_count bigint, new bigint, updated bigint, hard_delete bigint, inactive bigint, "
    "status string, status_message string, log_date timestamp_ntz"
)

# Key in a sink's commit metadata that holds the load's log entry.
ENTRY_METADATA_KEY = "log_entry"
# Key in the log's commit metadata that identifies the run that made the commit.
_RUN_METADATA_KEY = "run"


def utc_now() -> datetime:
    """The current time in UTC, without a zone."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class LogEntry:
    """The outcome of one load.

    Attributes:
        row_count: rows in the sink after the load.
        new: versions inserted for keys without an active row.
        updated: versions inserted for keys with an active row.
        hard_delete: versions closed by a hard delete.
        inactive: rows that were already closed before the load.
    """

    process_type: str
    source_schema: str | None
    source_table: str | None
    sink_schema: str | None
    sink_table: str | None
    row_count: int | None = None
    new: int | None = None
    updated: int | None = None
    hard_delete: int | None = None
    inactive: int | None = None
    status: str = SUCCESS
    status_message: str = ""
    log_date: datetime = field(default_factory=utc_now)

    def as_json(self) -> dict:
        """Return the entry as a JSON-serializable dict, with ``log_date`` in ISO format."""
        return asdict(self) | {"log_date": self.log_date.isoformat()}

    @classmethod
    def parse(cls, values: dict) -> "LogEntry":
        """Deserialize an entry from the output of ``as_json``."""
        return cls(**values | {"log_date": datetime.fromisoformat(values["log_date"])})


class RunLog:
    """Appends entries to the log table exactly once, even with interrupted runs or concurrent writers.

    A load that changes a sink stores its entry in the sink's commit metadata, so both are committed atomically.
    The log checkpoints the last version of each sink whose entry it has copied.
    """

    def __init__(self, table: Table):
        self.table = table

    def append(
        self,
        entries: Sequence[LogEntry],
        sinks: Iterable[Table],
        run_id: str | None = None,
    ) -> None:
        """Append a run's skipped and failed entries, plus all unlogged loads of ``sinks``, in a single commit.

        This is a no-op if ``run_id`` has already been logged.
        """
        sink_versions = {
            version.table_id: (sink, version)
            for sink in sinks
            if (version := sink.latest())
        }

        def try_commit() -> None:
            base = self.table.latest()
            checkpoints = base.properties if base else {}
            if run_id and self._has_run(run_id, base):
                return
            rows = [entry for entry in entries if entry.status != SUCCESS]
            new_checkpoints = {}
            for table_id, (sink, latest) in sink_versions.items():
                for version_number in range(
                    checkpoints.get(table_id, 0) + 1, latest.number + 1
                ):
                    new_checkpoints[table_id] = version_number
                    if entry_json := sink.version(version_number).note.get(
                        ENTRY_METADATA_KEY
                    ):
                        rows.append(LogEntry.parse(entry_json))
            if rows or run_id:
                staged = self.table.stage(
                    create_local_df(
                        self.table.spark, map(astuple, rows), LOG_SCHEMA
                    ).coalesce(1)
                )
                metadata = {_RUN_METADATA_KEY: run_id}
                self.table.publish(
                    base,
                    staged,
                    keep=all_parts(base),
                    properties=new_checkpoints,
                    note=metadata,
                )

        retry_on_conflict(try_commit)

    def _has_run(self, run_id: str, base: TableVersion | None) -> bool:
        """Return whether the run has already been logged.

        Records the log version at the run's first append attempt, so only later versions need to be searched.
        """
        marker_path = f"{get_journal_path(run_id)}/first-append"
        latest_version = base.number if base else 0
        self.table.folder.create_record(marker_path, {"after": latest_version})
        version_numbers = range(
            self.table.folder.read_record(marker_path)["after"] + 1, latest_version + 1
        )
        return any(
            self.table.version(number).note.get(_RUN_METADATA_KEY) == run_id
            for number in version_numbers
        )


def get_journal_path(run_id: str, *steps: str) -> str:
    """Return the path of the recovery state for a run or one of its steps, relative to the log's folder."""
    return "/".join(
        [
            "runs",
            *(
                hashlib.sha256(name.encode()).hexdigest()[:32]
                for name in (run_id, *steps)
            ),
        ]
    )
