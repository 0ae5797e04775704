"""Staging orchestration: load the configured tables in parallel, fully or incrementally, and log each outcome."""

import logging
import traceback
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from strata.columns import quote_identifiers, without
from strata.operators.marks import Feed, source_as_of
from strata.plans.dispatch import (
    HARD_DELETE,
    Action,
    LoadDecision,
    Flavour,
    decide_action,
)
from strata.plans.layout import LAST_RUN
from strata.plans.loads import Load, IncrementalMerge, full_load
from strata.plans.receipts import (
    CHECKPOINT_PROPERTY,
    Source,
    build_watermark_metadata,
    build_checkpoint,
    pin_checkpoint,
    get_sink_feed,
)
from strata.plans.run_log import (
    ENTRY_METADATA_KEY,
    FAIL,
    INCREMENTAL_LOAD,
    SKIPPED,
    SUCCESS,
    LogEntry,
    RunLog,
    get_journal_path,
)
from strata.session import PARALLEL_TABLES, run_in_parallel, create_local_df
from strata.sources.config import ConfigError, LoadConfig
from strata.sources.lake import Lake, is_valid_name
from strata.sources.tables import (
    Table,
    TableVersion,
    WriteConflictError,
    retry_on_conflict,
)

MONITOR_SCHEMA = "monitor"
LOG_TABLE = "staging_log"
PLAN_SCHEMA = "source_table string, sink_table string, action string, tracked_columns string, pending_rows bigint"

# Key in a sink's commit metadata that identifies the run and step that made the commit.
_STEP_METADATA_KEY = "run_step"

_logger = logging.getLogger(__name__)


class LoadFailedError(RuntimeError):
    """At least one table could not be loaded."""


@dataclass(frozen=True)
class _RunOptions:
    """Options for a single staging run."""

    time: datetime
    run_id: str | None = None
    deletes_only: bool = False
    hide_later_rows: bool = False


@dataclass(frozen=True)
class Staging:
    """The staging layer of a lake.

    Attributes:
        source_lakehouse, sink_lakehouse, schema: defaults for values left blank in the config.
            The run log is the ``monitor.staging_log`` table in ``sink_lakehouse``.
        parallel_tables: maximum number of tables to load concurrently.
        sources_in_catalog: resolve sources in Spark catalogs instead of the lake, using the lakehouse as catalog name.
        unique_sink_names: reject duplicate sink table names, even across different schemas or lakehouses.
    """

    lake: Lake
    source_lakehouse: str
    sink_lakehouse: str
    schema: str = "dbo"
    flavour: Flavour = HARD_DELETE
    parallel_tables: int = PARALLEL_TABLES
    sources_in_catalog: bool = False
    unique_sink_names: bool = False

    @property
    def log(self) -> RunLog:
        """The run log."""
        return RunLog(self.lake.table(self.sink_lakehouse, MONITOR_SCHEMA, LOG_TABLE))

    def source(self, config: LoadConfig) -> Table:
        """Return the raw table that ``config`` reads from."""
        return self.lake.table(*self._source_address(config))

    def find_source(self, config: LoadConfig) -> Source | None:
        """Return the current state of the configured source, or None if it does not exist."""
        name_parts = self._source_address(config)
        if not all(map(is_valid_name, name_parts)):
            return None
        if not self.sources_in_catalog:
            return Source.of(self.source(config))
        spark = self.lake.spark
        qualified_name = ".".join(quote_identifiers(name_parts))
        return (
            Source(spark.read.table(qualified_name))
            if spark.catalog.tableExists(qualified_name)
            else None
        )

    def existing_source(self, config: LoadConfig) -> Source:
        """Like ``find_source``, but raise ``ConfigError`` if the source does not exist."""
        if source := self.find_source(config):
            return source
        raise ConfigError(f"The source {config.source_table_name} does not exist.")

    def sink(self, config: LoadConfig) -> Table:
        """Return the history table that ``config`` writes to."""
        return self.lake.table(*self._sink_address(config))

    def feed(self, config: LoadConfig) -> Feed:
        """Return a feed of the selected source columns, split into already processed and pending rows."""
        source = self.existing_source(config)
        sink = self.sink(config)
        columns = quote_identifiers(self.flavour.selection(config, source.rows.columns))
        feed = get_sink_feed(source, sink, sink.current(), self.flavour.spec(config))
        return feed.transform(lambda df: df.selectExpr(*columns))

    def next_merge(self, config: LoadConfig, run_time: datetime) -> IncrementalMerge:
        """Build the merge that ``run`` would execute next, so it can be previewed."""
        sink = self.sink(config)
        spec = self.flavour.spec(config)
        return IncrementalMerge(
            self.feed(config), sink, sink.current(), spec, run_time, self.flavour
        )

    def run(
        self,
        configs: Sequence[LoadConfig],
        run_time: datetime,
        run_id: str | None = None,
    ) -> list[LogEntry]:
        """Load the tables and log one entry for each. A failed table is left unchanged and does not block the others.

        Hard deletes are applied if they are effective by ``run_time``. Passing a ``run_id`` makes the run resumable:
        rerunning with the same ID loads only the unfinished tables.
        """
        return self._execute(configs, _RunOptions(run_time, run_id))

    def apply_deletes(
        self, configs: Sequence[LoadConfig], run_time: datetime
    ) -> list[LogEntry]:
        """Like ``run``, but only close the versions of hard-deleted keys; tables that need a full load are skipped."""
        return self._execute(configs, _RunOptions(run_time, deletes_only=True))

    def catch_up(
        self,
        configs: Sequence[LoadConfig],
        run_times: Iterable[datetime],
        series_id: str,
    ) -> list[LogEntry]:
        """Process a backlog by replaying a run at each of ``run_times``, preserving intermediate changes.

        Rerunning with the same ``series_id`` resumes after the last completed run.
        """
        runs = (
            _RunOptions(time, f"{series_id}@{time.isoformat()}", hide_later_rows=True)
            for time in sorted(run_times)
        )
        return [entry for options in runs for entry in self._execute(configs, options)]

    def plan(self, configs: Sequence[LoadConfig]) -> DataFrame:
        """Perform a dry run, returning each table's planned action, tracked columns and pending source row count."""
        duplicate_sinks = self._shared_sinks(configs)

        def plan_table(config: LoadConfig) -> tuple:
            source = self.find_source(config)
            base = self._sink_version(config)
            decision = self._decide(config, source, base, duplicate_sinks)
            row = (
                config.source_table_name,
                config.sink_table_name,
                decision.action.value,
            )
            spec = self.flavour.spec(config)
            if decision.action is Action.INCREMENTAL:
                pending_df = get_sink_feed(
                    source, self.sink(config), base, spec
                ).pending
            elif decision.action.is_full_load:
                pending_df = source.rows
            else:
                return *row, None, None
            return *row, ",".join(spec.tracked(decision.columns)), pending_df.count()

        spark = self.lake.spark
        return create_local_df(
            spark,
            run_in_parallel(spark, plan_table, configs, self.parallel_tables),
            PLAN_SCHEMA,
        )

    def _execute(
        self, configs: Sequence[LoadConfig], options: _RunOptions
    ) -> list[LogEntry]:
        spark = self.lake.spark
        log = self.log
        duplicate_sinks = self._shared_sinks(configs)
        journal = log.table.folder

        def load_once(config: LoadConfig) -> LogEntry:
            step = get_journal_path(options.run_id, repr(config))
            if not journal.has_record(step):
                journal.create_record(
                    step, self._load(config, options, duplicate_sinks, step).as_json()
                )
            return LogEntry.parse(journal.read_record(step))

        def process_table(config: LoadConfig) -> LogEntry:
            spark.sparkContext.setLocalProperty(
                "spark.scheduler.pool", f"strata-{config.sink_table_name}"
            )
            spark.sparkContext.setJobDescription(f"Load {config.sink_table_name}")
            entry = (
                load_once(config)
                if options.run_id
                else self._load(config, options, duplicate_sinks, step=None)
            )
            _logger.info(
                "%s: %s (%s)",
                entry.sink_table,
                entry.status,
                entry.status_message.partition("\n")[0],
            )
            return entry

        entries = run_in_parallel(spark, process_table, configs, self.parallel_tables)
        # Include unchanged sinks, since an earlier run may have been interrupted before logging its load.
        sinks = [
            self.sink(config)
            for config, entry in zip(configs, entries)
            if entry.row_count is not None
        ]
        log.append(entries, sinks, options.run_id)
        return entries

    def _load(
        self,
        config: LoadConfig,
        options: _RunOptions,
        duplicate_sinks: set[tuple],
        step: str | None,
    ) -> LogEntry:
        """Load one table, retrying on write conflicts. Exceptions are returned as failed log entries."""
        process_type = INCREMENTAL_LOAD

        def try_load() -> LogEntry:
            nonlocal process_type
            base, source = self._sink_version(config), self.find_source(config)
            if step and base and base.note.get(_STEP_METADATA_KEY) == step:
                return LogEntry.parse(base.note[ENTRY_METADATA_KEY])
            decision = self._decide(config, source, base, duplicate_sinks)
            process_type = decision.process_type
            return self._carry_out(decision, config, source, base, options, step)

        try:
            return retry_on_conflict(try_load)
        except Exception as error:
            stack_trace = "".join(traceback.format_exception(error))
            return _entry(
                config,
                process_type,
                FAIL,
                f"{type(error).__name__}: {error}\n\n{stack_trace}",
            )

    def _carry_out(
        self,
        decision: LoadDecision,
        config: LoadConfig,
        source: Source | None,
        base: TableVersion | None,
        options: _RunOptions,
        step: str | None,
    ) -> LogEntry:
        action = decision.action
        process_type = decision.process_type
        if action is Action.EMPTY_SOURCE or (
            action is Action.NO_SOURCE and self.flavour.skip_absent_sources
        ):
            return _entry(config, process_type, SKIPPED, decision.reason)
        if action is not Action.INCREMENTAL and not action.is_full_load:
            return _entry(config, process_type, FAIL, f"ConfigError: {decision.reason}")
        if action.is_full_load and options.deletes_only:
            return _entry(
                config, process_type, SKIPPED, "The table needs a full load first"
            )

        sink, spec, reason = (
            self.sink(config),
            self.flavour.spec(config),
            decision.reason,
        )

        def prepare_source(df: DataFrame) -> DataFrame:
            selected_df = df.selectExpr(*quote_identifiers(decision.columns))
            return (
                source_as_of(selected_df, spec, options.time)
                if options.hide_later_rows
                else selected_df
            )

        if action.is_full_load:
            if missing_keys := without(spec.keys, decision.columns):
                spec, reason = (
                    replace(spec, keys=()),
                    f"{reason}, and without a key as {missing_keys} are not selected",
                )
            load = full_load(prepare_source(source.rows), sink, spec, options.time)
            checkpoint = build_checkpoint(load.read, spec, source.commit)
        else:
            feed = get_sink_feed(source, sink, base, spec).transform(prepare_source)
            merge = IncrementalMerge(feed, sink, base, spec, options.time, self.flavour)
            if options.deletes_only:
                load = merge.load_deletes()
                checkpoint = pin_checkpoint(base, feed.marks, spec)
            else:
                load = merge.load_changes()
                checkpoint = build_checkpoint(
                    load.read, spec, source.commit, feed.marks
                )
        if load.staged is None:
            return _entry(
                config, process_type, SKIPPED, "Nothing has changed", **load.counts
            )

        entry = _entry(config, process_type, SUCCESS, reason, **load.counts)
        metadata = build_watermark_metadata(load.marks, spec, load.sound) | {
            ENTRY_METADATA_KEY: entry.as_json(),
            _STEP_METADATA_KEY: step,
        }
        _publish(
            sink,
            base,
            load,
            options.time,
            (
                {CHECKPOINT_PROPERTY: None}
                if self.flavour.reread_dropped_rows
                else checkpoint
            ),
            metadata,
        )
        return entry

    def _decide(
        self,
        config: LoadConfig,
        source: Source | None,
        base: TableVersion | None,
        duplicate_sinks: set[tuple],
    ) -> LoadDecision:
        sink_columns = base.schema.names if base else None
        return decide_action(
            config,
            self.flavour,
            source and source.rows,
            sink_columns,
            self._sink_problem(config, duplicate_sinks),
        )

    def _sink_problem(
        self, config: LoadConfig, duplicate_sinks: set[tuple]
    ) -> str | None:
        if config.sink_table_name is None:
            return "The sink has no name"
        if invalid_names := [
            name for name in self._sink_address(config) if not is_valid_name(name)
        ]:
            return f"{invalid_names[0]!r} cannot name a lakehouse, schema or table"
        if self._sink_identity(config) in duplicate_sinks:
            return f"Several rows of the configuration write {config.sink_table_name}"
        return None

    def _sink_version(self, config: LoadConfig) -> TableVersion | None:
        return (
            self.sink(config).latest()
            if all(map(is_valid_name, self._sink_address(config)))
            else None
        )

    def _source_address(self, config: LoadConfig) -> tuple[str, str, str]:
        return (
            config.source_lh or self.source_lakehouse,
            config.source_schema or self.schema,
            config.source_table_name,
        )

    def _sink_address(self, config: LoadConfig) -> tuple[str, str, str]:
        return (
            config.sink_lh or self.sink_lakehouse,
            config.sink_schema or self.schema,
            config.sink_table_name,
        )

    def _sink_identity(self, config: LoadConfig) -> tuple:
        return (
            (config.sink_table_name,)
            if self.unique_sink_names
            else self._sink_address(config)
        )

    def _shared_sinks(self, configs: Sequence[LoadConfig]) -> set[tuple]:
        return {
            sink_id
            for sink_id, count in Counter(map(self._sink_identity, configs)).items()
            if count > 1
        }


def raise_on_failure(entries: Sequence[LogEntry]) -> None:
    """Raise ``LoadFailedError`` if any load failed, for callers that require every table."""
    if failures := [
        f"{entry.sink_table}: {entry.status_message}"
        for entry in entries
        if entry.status == FAIL
    ]:
        raise LoadFailedError("\n".join(failures))


def _publish(
    sink: Table,
    base: TableVersion | None,
    load: Load,
    run_time: datetime,
    checkpoint: dict,
    metadata: dict,
) -> None:
    """Commit a load's staged data as the sink's next version. On a write conflict, discard the data and re-raise."""
    last_run = max(
        run_time.isoformat(), base.properties.get(LAST_RUN, "") if base else ""
    )
    properties = checkpoint | {LAST_RUN: last_run}
    try:
        sink.publish(
            base,
            load.staged,
            keep=load.keep,
            patch=load.patch,
            properties=properties,
            note=metadata,
        )
    except WriteConflictError:
        sink.discard(load.staged)
        raise


def _entry(
    config: LoadConfig, process_type: str, status: str, message: str, **counts: int
) -> LogEntry:
    names = (
        config.source_schema,
        config.source_table_name,
        config.sink_schema,
        config.sink_table_name,
    )
    return LogEntry(
        process_type, *names, status=status, status_message=message, **counts
    )
