"""Tests for multi-table staging runs: failure handling, run logging, resuming and conflicts."""

from dataclasses import replace

import pytest

from strata import SOFT_DELETE
from strata.plans.staging import LoadFailedError, raise_on_failure
from tests.model import OPEN_END_DATE
from tests.people import (
    CONFIG,
    before,
    day,
    collect_sorted,
    load,
    make_source_row,
    make_source_df,
    versions,
)

SECOND_CONFIG = replace(CONFIG, sink_table_name="second")


def read_log_entries(staging) -> list[tuple]:
    return collect_sorted(
        staging.log.table.read().select("sink_table", "process_type", "status")
    )


def append(staging, *rows: tuple) -> None:
    staging.source(CONFIG).write(make_source_df(staging.lake.spark, *rows), "append")


def test_skips_empty_source(staging):
    assert load(staging).status == "Skipped"
    assert not staging.sink(CONFIG).exists()


def test_missing_source_fails_unless_flavour_skips_it(staging):
    for layer in (staging, replace(staging, flavour=SOFT_DELETE)):
        layer.run([CONFIG], day(31))
    assert read_log_entries(staging) == [
        ("person_history", "SCD", "Fail"),
        ("person_history", "SCD", "Skipped"),
    ]


def test_reads_source_from_plain_parquet_directory(spark, staging):
    make_source_df(spark, make_source_row(1, "A", day(1))).write.parquet(
        staging.source(CONFIG).path
    )
    assert staging.run([CONFIG], day(31))[0].row_count == 1


def test_resolves_sources_from_catalog(spark, staging):
    spark.sql("CREATE SCHEMA dbo")
    make_source_df(spark, make_source_row(1, "A", day(1))).write.saveAsTable(
        "dbo.person"
    )
    catalog_staging = replace(
        staging, source_lakehouse="spark_catalog", sources_in_catalog=True
    )
    found_entry, missing_entry = catalog_staging.run(
        [CONFIG, replace(SECOND_CONFIG, source_table_name="nobody")], day(31)
    )
    assert (found_entry.row_count, missing_entry.status_message) == (
        1,
        "ConfigError: The source nobody does not exist",
    )


def test_failed_load_preserves_rows_and_does_not_block_other_tables(spark, staging):
    load(staging, make_source_row(1, "7", day(1)))
    incompatible_df = make_source_df(spark, make_source_row(1, "B", day(2))).selectExpr(
        "id", "true AS name", "* EXCEPT (id, name)"
    )
    staging.source(CONFIG).write(incompatible_df, "overwrite")
    entries = staging.run(
        [CONFIG, replace(CONFIG, sink_table_name="../outside"), SECOND_CONFIG], day(31)
    )
    assert [entry.status for entry in entries] == ["Fail", "Fail", "Success"]
    assert entries[1].status_message.startswith("ConfigError: '../outside' cannot name")
    assert versions(staging.sink(CONFIG).read()) == [(1, "7", day(1), OPEN_END_DATE, 1)]
    assert len(read_log_entries(staging)) == 4
    with pytest.raises(LoadFailedError, match="person_history"):
        raise_on_failure(entries)


def test_planning_writes_nothing(staging):
    append(staging, make_source_row(1, "A", day(1)))
    assert collect_sorted(staging.plan([CONFIG])) == [
        ("person", "person_history", "full_no_sink", "id,name,changed", 1)
    ]
    assert not staging.sink(CONFIG).exists() and not staging.log.table.exists()


def test_catch_up_can_start_before_first_source_row(staging):
    append(staging, make_source_row(1, "A", day(2)))
    assert [
        entry.row_count
        for entry in staging.catch_up([CONFIG], [day(1), day(2)], "backlog")
    ] == [0, 1]


def test_catch_up_resumes_after_last_completed_run(staging):
    append(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(1, "B", day(2), deleted=day(3)),
    )
    staging.catch_up([CONFIG], [day(1), day(2)], "backlog")
    assert versions(staging.sink(CONFIG).read())[-1] == (
        1,
        "B",
        day(2),
        OPEN_END_DATE,
        1,
    )
    staging.catch_up([CONFIG], [day(1), day(2), day(3)], "backlog")
    assert versions(staging.sink(CONFIG).read()) == [
        (1, "A", day(1), before(2), 0),
        (1, "B", day(2), day(3), 0),
    ]
    assert len(read_log_entries(staging)) == 3


def test_invalid_name_affects_only_its_own_plan_row(staging):
    append(staging, make_source_row(1, "A", day(1)))
    configs = [
        CONFIG,
        replace(SECOND_CONFIG, source_table_name="raw/person"),
        replace(CONFIG, sink_schema=".."),
    ]
    assert [row.action for row in staging.plan(configs).collect()] == [
        "full_no_sink",
        "no_source",
        "bad_sink",
    ]


@pytest.mark.parametrize(
    ("unique_names", "action"), [(False, "full_no_sink"), (True, "bad_sink")]
)
def test_detects_sink_conflicts_by_path_and_optionally_by_name(
    staging, unique_names, action
):
    append(staging, make_source_row(1, "A", day(1)))
    configs = [
        SECOND_CONFIG,
        replace(SECOND_CONFIG, sink_schema="dbo"),
        CONFIG,
        replace(CONFIG, sink_schema="other"),
    ]
    plan_df = replace(staging, unique_sink_names=unique_names).plan(configs)
    assert [row.action for row in plan_df.collect()] == [
        "bad_sink",
        "bad_sink",
        action,
        action,
    ]


def test_widens_history_decimal_type_to_match_source(spark, staging):
    for day_number, dtype in (
        (1, "decimal(9,2)"),
        (2, "decimal(9,2)"),
        (3, "decimal(20,3)"),
    ):
        source_df = make_source_df(
            spark, make_source_row(1, f"{day_number}.5", day(day_number))
        )
        staging.source(CONFIG).write(
            source_df.withColumn("name", source_df.name.cast(dtype)), "append"
        )
        raise_on_failure(staging.run([CONFIG], day(31)))
    assert [str(row[1]) for row in versions(staging.sink(CONFIG).read())] == [
        "1.500",
        "2.500",
        "3.500",
    ]


def test_run_ids_do_not_accumulate_in_log_table_properties(staging):
    for run_id in ("monday", "tuesday", "monday"):
        staging.run([CONFIG], day(31), run_id)
    assert (len(read_log_entries(staging)), staging.log.table.current().properties) == (
        2,
        {},
    )
