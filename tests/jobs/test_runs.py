"""Check config-driven and multi-load jobs against the pure-Python reference model."""

from dataclasses import dataclass
from datetime import timedelta

from strata.columns import INGEST_COLUMNS, LOADED_AT
from strata.jobs.audits.jobs import key_order_check
from strata.jobs.firm import HISTORY_TABLES, RAW_TABLES, RUN_TIME, STOCK_SPEC
from strata.jobs.loads.jobs import CATCH_UP_MONDAYS, scd2_catch_up_loads
from strata.operators.spec import HistorySpec
from strata.plans.run_log import COUNT_COLUMNS
from tests import model
from tests.compare import (
    assert_same_rows,
    read_input_columns,
    read_input_rows,
    stringify_history_dates,
)


@dataclass
class LoadCase:
    """A load config row with its resolved tables and settings."""

    row: dict
    spec: HistorySpec
    selected: list[str]
    source: list[dict] | None
    sink: list[dict] | None
    sink_columns: list[str]
    is_sink_usable: bool
    are_columns_usable: bool

    def action(self, reload_on_drift: bool = True) -> str:
        error_conditions = {
            "no_source": self.source is None,
            "bad_sink": not self.is_sink_usable,
            "bad_columns": not self.are_columns_usable,
            "empty_source": not self.source,
        }
        return next(
            (name for name, applies in error_conditions.items() if applies),
            self.load(reload_on_drift),
        )

    def load(self, reload_on_drift: bool) -> str:
        has_schema_drift = set(self.spec.tracked(self.selected)) != set(
            self.spec.tracked(self.sink_columns)
        )
        load_conditions = {
            "full_no_key": not self.spec.keys,
            "full_no_sink": self.sink is None,
            "full_drift": reload_on_drift and has_schema_drift,
            "bad_key": not set(self.spec.keys) <= set(self.selected),
        }
        return next(
            (name for name, applies in load_conditions.items() if applies),
            "incremental",
        )

    def entry(self, soft_delete: bool = False) -> dict:
        action, counts, status = self.action(not soft_delete), {}, "Fail"
        if action == "empty_source" or (soft_delete and not self.source):
            status = "Skipped"
        elif action.startswith("full"):
            has_key = self.spec.keys and set(self.spec.keys) <= set(self.selected)
            row_count = len(
                model.group_rows(self.source, self.spec.keys)
                if has_key
                else self.source
            )
            counts, status = {"row_count": row_count, "new": row_count}, "Success"
        elif action == "incremental":
            source = [
                {name: row[name] for name in row if name in self.selected}
                for row in self.source
            ]
            _, counts = model.apply_incremental_load(
                self.sink, source, self.spec, RUN_TIME
            )
            status = (
                "Success"
                if counts["new"] or counts["updated"] or counts["hard_delete"]
                else "Skipped"
            )
        return {
            "process_type": (
                "FL"
                if self.source and self.load(not soft_delete).startswith("full")
                else "SCD"
            ),
            "source_schema": self.row["source_schema"],
            "source_table": self.row["source_table_name"],
            "sink_schema": self.row["sink_schema"],
            "sink_table": self.row["sink_table_name"],
            "status": status,
        } | {name: counts.get(name) for name in COUNT_COLUMNS}


def build_load_cases(
    data_dir: str, soft_delete: bool = False, with_sinks: bool = True
) -> list[LoadCase]:
    config = read_input_rows(data_dir, "load_config")
    cases = []
    for row in config:
        source = row["source_table_name"]
        sink = row["sink_table_name"]
        columns = read_input_columns(data_dir, source) if source in RAW_TABLES else []
        keys = tuple(row["primary_key"].split("|")) if row["primary_key"] else ()
        delete_column = None if soft_delete else row["hard_delete_column"]
        spec = HistorySpec(
            keys,
            row["incremental_column"],
            delete_column,
            timedelta(seconds=soft_delete),
        )
        selected = columns
        if row["selected_columns"]:
            metadata_columns = (
                [name for name in columns if name.startswith("__")]
                if soft_delete
                else [*INGEST_COLUMNS, delete_column]
            )
            selected = [name.strip() for name in row["selected_columns"].split(",")] + [
                name for name in metadata_columns if name
            ]
        has_sink = with_sinks and sink in HISTORY_TABLES
        cases.append(
            LoadCase(
                row,
                spec,
                selected,
                source=read_input_rows(data_dir, source) if columns else None,
                sink=read_input_rows(data_dir, sink) if has_sink else None,
                sink_columns=read_input_columns(data_dir, sink) if has_sink else [],
                is_sink_usable=sink is not None
                and [other["sink_table_name"] for other in config].count(sink) == 1,
                are_columns_usable=set(selected) <= set(columns)
                and spec.incremental_column in selected,
            )
        )
    return cases


def assert_entries(result, entries: list[dict]) -> None:
    assert_same_rows(
        result, [{name: entry[name] for name in result.columns} for entry in entries]
    )


def test_key_order_check_matches_reference_counts(spark, data_dir):
    expected = {}
    for case in build_load_cases(data_dir):
        incremental_column = case.spec.incremental_column
        if not (
            case.source
            and case.spec.keys
            and {*case.spec.keys, incremental_column} <= set(case.source[0])
        ):
            continue
        business_columns = [
            name
            for name in case.source[0]
            if not name.startswith("__") and name != "deleted_at"
        ]
        rows_by_key = model.group_rows(case.source, case.spec.keys)
        latest_rows_per_key = [
            model.group_rows(rows, [incremental_column])[
                (model.max_non_null(row[incremental_column] for row in rows),)
            ]
            for rows in rows_by_key.values()
        ]
        key_config = {
            name: case.row[name]
            for name in ("source_table_name", "primary_key", "incremental_column")
        }
        expected[tuple(key_config.values())] = key_config | {
            "row_count": len(case.source),
            "key_count": len(rows_by_key),
            "null_key_rows": sum(
                len(rows) for key, rows in rows_by_key.items() if None in key
            ),
            "null_time_rows": sum(
                row[incremental_column] is None for row in case.source
            ),
            "largest_key_rows": max(map(len, rows_by_key.values())),
            "tied_keys": sum(
                len(model.group_rows(rows, business_columns)) > 1
                for rows in latest_rows_per_key
            ),
        }
    assert_same_rows(key_order_check(spark, data_dir), expected.values())


def test_catch_up_matches_nine_weekly_incremental_loads(spark, data_dir):
    source = read_input_rows(data_dir, "raw_stock")
    history = read_input_rows(data_dir, "stg_stock")
    for run_time in CATCH_UP_MONDAYS:
        source_snapshot = [
            (
                row | {"deleted_at": model.OPEN_END_DATE}
                if row["deleted_at"] and row["deleted_at"] > run_time
                else row
            )
            for row in source
            if row[LOADED_AT] <= run_time
        ]
        history, _ = model.apply_incremental_load(
            history, source_snapshot, STOCK_SPEC, run_time
        )
    assert_same_rows(
        scd2_catch_up_loads(spark, data_dir), stringify_history_dates(history)
    )
