"""Validate a configuration row against its source and sink tables, and choose the load strategy."""

from dataclasses import dataclass, replace
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame

from strata.columns import (
    INGEST_COLUMNS,
    is_metadata_column,
    parse_column_list,
    unique,
    without,
)
from strata.operators.spec import HistorySpec
from strata.plans.run_log import FULL_LOAD, INCREMENTAL_LOAD
from strata.sources.config import LoadConfig


@dataclass(frozen=True)
class Flavour:
    """Load options that apply to every table in a run.

    Attributes:
        hard_deletes: close versions using the configured delete column. If false, that setting is
            ignored, and the source's own ``__`` columns, such as delete flags, are passed through.
        evolve: preserve the history when columns are added or dropped; if false, reload the table in full.
        skip_absent_sources: log a missing source as skipped instead of failed.
        start_offset: the offset from a change's timestamp to the start of its version.
        reread_dropped_rows: derive the load watermark from the sink's rows alone, as stateless tools
            do. A newer row that produced no version is then reprocessed, and may reinsert a deleted key.
        mend_all_keys: on the first load of an externally written sink, repair all keys with multiple active rows.
            If false, unchanged keys keep their rows, even if inconsistent, and are not rewritten.
        full_extracts: treat each source load time as a full extract, and keys missing from it as deleted.
    """

    hard_deletes: bool = True
    evolve: bool = False
    skip_absent_sources: bool = False
    start_offset: timedelta = timedelta(0)
    reread_dropped_rows: bool = False
    mend_all_keys: bool = True
    full_extracts: bool = False

    def spec(self, config: LoadConfig) -> HistorySpec:
        """Build the ``HistorySpec`` that defines how the configured table is versioned."""
        delete_column = config.hard_delete_column if self.hard_deletes else None
        return HistorySpec(
            config.keys, config.incremental_column, delete_column, self.start_offset
        )

    def selection(self, config: LoadConfig, source_columns: list[str]) -> list[str]:
        """Return the configured columns, plus the metadata and delete columns that every load needs."""
        configured = (
            source_columns
            if config.selected_columns is None
            else parse_column_list(config.selected_columns)
        )
        if not self.hard_deletes:
            return unique(
                [
                    *configured,
                    *filter(is_metadata_column, source_columns),
                    *INGEST_COLUMNS,
                ]
            )
        return without(
            [*configured, config.hard_delete_column, *INGEST_COLUMNS], [None]
        )


HARD_DELETE = Flavour()
SOFT_DELETE = Flavour(
    hard_deletes=False,
    evolve=True,
    skip_absent_sources=True,
    start_offset=timedelta(seconds=1),
)
FULL_EXTRACTS = Flavour(full_extracts=True)


class Action(StrEnum):
    """The action that a run takes for a table."""

    NO_SOURCE = "no_source"
    BAD_SINK = "bad_sink"
    BAD_COLUMNS = "bad_columns"
    EMPTY_SOURCE = "empty_source"
    FULL_NO_KEY = "full_no_key"
    FULL_NO_SINK = "full_no_sink"
    FULL_DRIFT = "full_drift"
    BAD_KEY = "bad_key"
    INCREMENTAL = "incremental"

    @property
    def is_full_load(self) -> bool:
        """Whether the sink is rebuilt from scratch."""
        return self in (Action.FULL_NO_KEY, Action.FULL_NO_SINK, Action.FULL_DRIFT)


@dataclass(frozen=True)
class LoadDecision:
    """An action, its reason, the columns to load, and the load type to log even if the load cannot run."""

    action: Action
    reason: str
    columns: tuple[str, ...] = ()
    process_type: str = INCREMENTAL_LOAD


def decide_action(
    config: LoadConfig,
    flavour: Flavour,
    source: DataFrame | None,
    sink_columns: list[str] | None,
    sink_error: str | None = None,
) -> LoadDecision:
    """Choose the action for one table. ``source`` and ``sink_columns`` are None for missing tables."""
    if source is None:
        return LoadDecision(
            Action.NO_SOURCE, f"The source {config.source_table_name} does not exist"
        )
    spec = flavour.spec(config)
    columns = flavour.selection(config, source.columns)
    decision = _choose_load(spec, flavour, columns, sink_columns)
    failure = _check_preconditions(config, columns, source.columns, sink_error)
    if source.select().isEmpty():
        empty_decision = LoadDecision(Action.EMPTY_SOURCE, "The source has no rows")
        return (
            empty_decision if flavour.skip_absent_sources else failure or empty_decision
        )
    process_type = FULL_LOAD if decision.action.is_full_load else INCREMENTAL_LOAD
    return replace(
        failure or decision, columns=tuple(columns), process_type=process_type
    )


def _check_preconditions(
    config: LoadConfig,
    columns: list[str],
    source_columns: list[str],
    sink_error: str | None,
) -> LoadDecision | None:
    if sink_error:
        return LoadDecision(Action.BAD_SINK, sink_error)
    if missing := without(columns, source_columns):
        return LoadDecision(
            Action.BAD_COLUMNS, f"The source lacks the columns {missing}"
        )
    if config.incremental_column not in columns:
        return LoadDecision(
            Action.BAD_COLUMNS,
            f"The incremental column {config.incremental_column} is not selected",
        )
    return None


def _choose_load(
    spec: HistorySpec,
    flavour: Flavour,
    columns: list[str],
    sink_columns: list[str] | None,
) -> LoadDecision:
    if not spec.keys:
        return LoadDecision(
            Action.FULL_NO_KEY, "Loaded in full because the table has no key"
        )
    if sink_columns is None:
        return LoadDecision(
            Action.FULL_NO_SINK, "Loaded in full because the sink did not exist"
        )
    if not flavour.evolve and (
        drifted := set(spec.tracked(columns)) ^ set(spec.tracked(sink_columns))
    ):
        return LoadDecision(
            Action.FULL_DRIFT,
            f"Loaded in full because columns were added or removed: {sorted(drifted)}",
        )
    if missing_keys := without(spec.keys, columns):
        return LoadDecision(
            Action.BAD_KEY, f"The key columns {missing_keys} are not selected"
        )
    return LoadDecision(Action.INCREMENTAL, "Merged the waiting changes")
