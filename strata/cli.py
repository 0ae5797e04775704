"""Load and maintain history tables in a data lake. Table identifiers have the form lakehouse.schema.table."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from strata.columns import quote_identifiers
from strata.monitoring.reports import report_freshness
from strata.operators.spec import HistorySpec
from strata.plans import upkeep
from strata.plans.dispatch import FULL_EXTRACTS, HARD_DELETE, SOFT_DELETE
from strata.plans.ingest import (
    LandingZone,
    append_new_files,
    make_sender_describer,
    load_csv_folder,
)
from strata.plans.run_log import COUNT_COLUMNS, LogEntry, utc_now
from strata.plans.staging import LoadFailedError, Staging, raise_on_failure
from strata.quality.history import find_version_violations, find_missed_rows
from strata.session import PARALLEL_TABLES, build_session
from strata.sources.config import ConfigError, LoadConfig, read_config
from strata.sources.lake import Lake
from strata.sources.tables import Table, TableError
from strata.streaming.batches import Progress
from strata.streaming.feeds import watch_landing


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the command or any table load fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strata").setLevel(logging.INFO)
    try:
        args.command(
            Lake(build_session(settings=dict(args.conf)), args.lake, args.publish), args
        )
    except (ConfigError, LoadFailedError, TableError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_ingest(lake: Lake, args: Namespace) -> None:
    """Append each new CSV file in a directory to a raw table exactly once, adding ingestion metadata columns."""
    landing_zone = LandingZone(
        args.folder, make_sender_describer(args.source_name, args.entity_name)
    )
    raw_table = lake.table(*args.table)
    if args.watch_every:
        watch_landing(
            landing_zone, raw_table, Progress.beside(raw_table, args.watch_every)
        ).awaitTermination()
    else:
        append_new_files(landing_zone, raw_table)


def _run_load_csv(lake: Lake, args: Namespace) -> None:
    """Overwrite a table with all CSV files in a directory, reading every column as a string."""
    load_csv_folder(lake.spark, args.folder, lake.path(*args.table))


def _run_import(lake: Lake, args: Namespace) -> None:
    """Import a table written by another tool, such as an existing history table, into the lake."""
    lake.write(
        lake.spark.read.load(args.path, format=args.format), *args.table, mode="error"
    )


def _run_export(lake: Lake, args: Namespace) -> None:
    """Export a table to a new directory that other tools can read."""
    lake.read(*args.table).write.save(args.path, format=args.format)


def _run_sql(lake: Lake, args: Namespace) -> None:
    """Run a SQL statement with each given table registered as a temp view under its unqualified name."""
    for identifier in args.tables:
        lake.read(*identifier).createOrReplaceTempView(identifier[-1])
    _show_or_save(lake.spark.sql(args.statement), lake, args)


def _run_plan(lake: Lake, args: Namespace) -> None:
    """Validate the configuration and show the load plan without loading any data."""
    _show_or_save(
        _build_staging(lake, args).plan(read_config(lake.spark, args.config)),
        lake,
        args,
    )


def _run(lake: Lake, args: Namespace) -> None:
    """Run a full or incremental load, as needed, for each configured table and log the results."""
    _report_run_results(
        _build_staging(lake, args).run(
            read_config(lake.spark, args.config), args.run_time, args.run_id
        )
    )


def _run_apply_deletes(lake: Lake, args: Namespace) -> None:
    """Close the versions of hard-deleted keys in every configured table, without merging new rows."""
    _report_run_results(
        _build_staging(lake, args).apply_deletes(
            read_config(lake.spark, args.config), args.run_time
        )
    )


def _run_catch_up(lake: Lake, args: Namespace) -> None:
    """Process a backlog as a series of runs, resuming after the last completed run on restart."""
    interval = timedelta(days=args.every_days)
    run_times = {
        args.first_run + i * interval
        for i in range((args.run_time - args.first_run) // interval + 1)
    }
    configs = read_config(lake.spark, args.config)
    _report_run_results(
        _build_staging(lake, args).catch_up(
            configs, run_times | {args.run_time}, args.series_id
        )
    )


def _run_health(lake: Lake, args: Namespace) -> None:
    """Show each sink's latest status from the run log, stale sinks first."""
    freshness_df = report_freshness(
        lake.read(*args.table), timedelta(hours=args.stale_after_hours)
    )
    _show_or_save(freshness_df.orderBy("last_good_at"), lake, args)


def _run_audit(lake: Lake, args: Namespace) -> None:
    """Find keys in a history table whose versions violate SCD2 integrity rules."""
    history, spec = _get_history_table_and_spec(lake, args)
    _show_or_save(
        find_version_violations(history.read(), spec, args.run_time), lake, args
    )


def _run_preview(lake: Lake, args: Namespace) -> None:
    """List the versions that the next incremental load of a history table will insert, supersede or delete."""
    _show_or_save(
        _build_staging(lake, args)
        .next_merge(_get_load_config(lake, args), args.run_time)
        .preview_rows(),
        lake,
        args,
    )


def _run_missed(lake: Lake, args: Namespace) -> None:
    """Find source rows that are missing from a history table and that no future load will pick up."""
    history, spec = _get_history_table_and_spec(lake, args)
    _show_or_save(
        find_missed_rows(
            _build_staging(lake, args).feed(_get_load_config(lake, args)),
            history.read(),
            spec,
        ),
        lake,
        args,
    )


def _run_repair(lake: Lake, args: Namespace) -> None:
    """Rebuild a consistent version history for each key, quarantining rows with no key or start time."""
    history, spec = _get_history_table_and_spec(lake, args)
    upkeep.repair_table(history, lake.table(*args.quarantine), spec, args.run_time)


def _run_backfill(lake: Lake, args: Namespace) -> None:
    """Rebuild a history table from every change in its source, quarantining invalid rows."""
    history, spec = _get_history_table_and_spec(lake, args)
    upkeep.backfill_table(
        _read_source(lake, args),
        history,
        lake.table(*args.quarantine),
        spec,
        args.run_time,
    )


def _run_restate(lake: Lake, args: Namespace) -> None:
    """Merge late-arriving changes that fell below the load watermark into a history table."""
    history, spec = _get_history_table_and_spec(lake, args)
    upkeep.restate_table(
        history,
        _build_staging(lake, args).existing_source(_get_load_config(lake, args)),
        spec,
    )


def _run_rollback(lake: Lake, args: Namespace) -> None:
    """Roll back a history table to a given load time so that the next run reprocesses later rows."""
    upkeep.roll_back_table(*_get_history_table_and_spec(lake, args), args.to)


def _run_archive(lake: Lake, args: Namespace) -> None:
    """Archive a history table's old closed versions into one directory per month."""
    upkeep.archive(lake.table(*args.table), args.before)


def _run_consolidate(lake: Lake, args: Namespace) -> None:
    """Compact a table's small data directories and list the directories it no longer references."""
    table = lake.table(*args.table)
    upkeep.consolidate(table)
    for folder in table.unused_folders():
        print(folder)


def _build_staging(lake: Lake, args: Namespace) -> Staging:
    flavour = replace(
        args.flavour or HARD_DELETE, mend_all_keys=not args.changed_keys_only
    )
    defaults = (args.source_lakehouse, args.sink_lakehouse, args.schema)
    return Staging(
        lake, *defaults, flavour, args.parallel_tables, args.sources_in_catalog
    )


def _get_load_config(lake: Lake, args: Namespace) -> LoadConfig:
    """Return the load config for the sink named on the command line."""
    configs = [
        config
        for config in read_config(lake.spark, args.config)
        if config.sink_table_name == args.sink
    ]
    if len(configs) != 1:
        raise ConfigError(
            f"{len(configs)} rows of {args.config} name the sink {args.sink}; exactly one must."
        )
    if not configs[0].keys:
        raise ConfigError(f"{args.sink} has no key, and so no chains of versions.")
    return configs[0]


def _get_history_table_and_spec(
    lake: Lake, args: Namespace
) -> tuple[Table, HistorySpec]:
    staging = _build_staging(lake, args)
    config = _get_load_config(lake, args)
    return staging.sink(config), staging.flavour.spec(config)


def _read_source(lake: Lake, args: Namespace) -> DataFrame:
    staging = _build_staging(lake, args)
    config = _get_load_config(lake, args)
    rows = staging.existing_source(config).rows
    return rows.select(
        *quote_identifiers(staging.flavour.selection(config, rows.columns))
    )


def _show_or_save(rows: DataFrame, lake: Lake, args: Namespace) -> None:
    if args.save_as:
        lake.write(rows, *args.save_as, mode="overwrite")
    else:
        rows.show(args.rows, truncate=False)


def _report_run_results(entries: Sequence[LogEntry]) -> None:
    for entry in entries:
        counts = [
            f"{name}={count}"
            for name in COUNT_COLUMNS
            if (count := getattr(entry, name)) is not None
        ]
        print(entry.sink_table, entry.process_type, entry.status, *counts)
    raise_on_failure(entries)


def _parse_table_identifier(text: str) -> list[str]:
    if len(parts := text.split(".")) != 3:
        raise ArgumentTypeError(f"{text!r} is not of the form lakehouse.schema.table")
    return parts


def _parse_key_value(text: str) -> list[str]:
    if "=" not in text:
        raise ArgumentTypeError(f"{text!r} is not of the form name=value")
    return text.split("=", 1)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="strata", description=__doc__)
    parser.add_argument("--lake", required=True, help="the root folder of the lake")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    parser.add_argument(
        "--publish",
        metavar="LAKEHOUSE",
        help="keep its tables readable in SQL as schema.table",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    table_parser, config_parser, sink_parser, output_parser = _build_parent_parsers()
    ingest_parser = add_command("ingest", _run_ingest, table_parser)
    ingest_parser.add_argument("folder", help="where the files land")
    ingest_parser.add_argument(
        "--source-name", required=True, help="the system that sends the files"
    )
    ingest_parser.add_argument(
        "--entity-name", required=True, help="what their records describe"
    )
    ingest_parser.add_argument(
        "--watch-every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    add_command("load-csv", _run_load_csv, table_parser).add_argument(
        "folder", help="a CSV file, or a folder of them"
    )
    for copy_parser in (
        add_command("import", _run_import, table_parser),
        add_command("export", _run_export, table_parser),
    ):
        copy_parser.add_argument("path", help="the table outside the lake")
        copy_parser.add_argument(
            "--format",
            default="parquet",
            help="its Spark format (default: %(default)s)",
        )
    sql_parser = add_command("sql", _run_sql, output_parser)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("tables", type=_parse_table_identifier, nargs="+")

    add_command("plan", _run_plan, config_parser, output_parser)
    add_command("run", _run, config_parser).add_argument(
        "--run-id", help="a name under which a stopped run can be resumed"
    )
    add_command("apply-deletes", _run_apply_deletes, config_parser)
    catch_up_parser = add_command("catch-up", _run_catch_up, config_parser)
    catch_up_parser.add_argument(
        "--series-id",
        required=True,
        help="a name under which a stopped series can be resumed",
    )
    catch_up_parser.add_argument(
        "--first-run",
        type=datetime.fromisoformat,
        required=True,
        help="the first run's time",
    )
    catch_up_parser.add_argument(
        "--every-days",
        type=float,
        default=1,
        help="the time between runs (default: %(default)s)",
    )

    add_command("health", _run_health, table_parser, output_parser).add_argument(
        "--stale-after-hours", type=float, default=48
    )
    add_command("audit", _run_audit, config_parser, sink_parser, output_parser)
    add_command("preview", _run_preview, config_parser, sink_parser, output_parser)
    add_command("missed", _run_missed, config_parser, sink_parser, output_parser)
    add_command("repair", _run_repair, config_parser, sink_parser).add_argument(
        "--quarantine", type=_parse_table_identifier, required=True
    )
    add_command("backfill", _run_backfill, config_parser, sink_parser).add_argument(
        "--quarantine", type=_parse_table_identifier, required=True
    )
    add_command("restate", _run_restate, config_parser, sink_parser)
    add_command("roll-back", _run_rollback, config_parser, sink_parser).add_argument(
        "--to", type=datetime.fromisoformat, required=True
    )
    add_command("archive", _run_archive, table_parser).add_argument(
        "--before", type=datetime.fromisoformat, required=True
    )
    add_command("consolidate", _run_consolidate, table_parser)
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    """Build the parent parsers for the shared table, config, sink and output arguments."""
    parsers = table_parser, config_parser, sink_parser, output_parser = [
        ArgumentParser(add_help=False) for _ in range(4)
    ]
    table_parser.add_argument(
        "table", type=_parse_table_identifier, help="as lakehouse.schema.table"
    )

    config_parser.add_argument(
        "config", help="the CSV file with one row per history table"
    )
    config_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )
    flavour_group = config_parser.add_mutually_exclusive_group()
    for option, flavour, help_text in (
        ("--soft-delete", SOFT_DELETE, "carry delete flags and widen drifted sinks"),
        (
            "--full-extracts",
            FULL_EXTRACTS,
            "take each load time as a complete extract, and close the keys it lacks",
        ),
    ):
        flavour_group.add_argument(
            option, action="store_const", const=flavour, dest="flavour", help=help_text
        )
    config_parser.add_argument(
        "--changed-keys-only",
        action="store_true",
        help="leave the faults of all other keys",
    )
    config_parser.add_argument(
        "--sources-in-catalog",
        action="store_true",
        help="read sources from Spark's catalogs",
    )
    config_parser.add_argument(
        "--parallel-tables",
        type=int,
        default=PARALLEL_TABLES,
        help="default: %(default)s",
    )
    for option, default in (
        ("--source-lakehouse", "raw"),
        ("--sink-lakehouse", "staging"),
        ("--schema", "dbo"),
    ):
        config_parser.add_argument(
            option,
            default=default,
            help="where the file leaves it blank (default: %(default)s)",
        )

    sink_parser.add_argument(
        "sink", help="the history's sink_table_name in the configuration"
    )

    output_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )
    output_parser.add_argument(
        "--save-as",
        type=_parse_table_identifier,
        help="write all rows to this table and print none",
    )
    return parsers
