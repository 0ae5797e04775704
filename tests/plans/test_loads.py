"""Tests for how full and incremental loads handle each change type, using handwritten rows."""

import random
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from strata import SOFT_DELETE
from strata.columns import (
    IS_ACTIVE,
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    VALIDITY_COLUMNS,
)
from strata.plans.layout import CLOSED_PART
from strata.plans.loads import full_load
from strata.plans.run_log import COUNT_COLUMNS
from tests import model
from tests.compare import assert_same_rows, collect_rows
from tests.model import OPEN_END_DATE
from tests.people import (
    CONFIG,
    SPEC,
    before,
    day,
    make_history_df,
    collect_sorted,
    load,
    make_source_row,
    make_source_df,
    stored,
    versions,
)


@pytest.fixture
def sink(staging):
    return staging.sink(CONFIG)


@pytest.fixture
def with_ann(spark, sink):
    """Seed the history table with one active record."""
    sink.write(make_history_df(spark, stored(1, "Ann", day(1))), "error")


def test_initial_load_keeps_latest_row_per_key_and_closes_deleted_keys(staging, sink):
    entry = load(
        staging,
        make_source_row(1, "new", day(3)),
        make_source_row(1, "old, but sent last", day(1), loaded=day(9)),
        make_source_row(2, "deleted", day(1), deleted=day(4)),
        make_source_row(3, "to be deleted", day(1), deleted=day(31, seconds=1)),
        make_source_row(4, "no delete time", day(1), deleted=None),
        make_source_row(None, "a", None, loaded=day(1)),
        make_source_row(None, "b", None, loaded=day(1)),
    )
    assert versions(sink.read()) == [
        (None, "b", None, OPEN_END_DATE, 1),
        (1, "new", day(3), OPEN_END_DATE, 1),
        (2, "deleted", day(1), day(4), 0),
        (3, "to be deleted", day(1), OPEN_END_DATE, 1),
        (4, "no delete time", day(1), OPEN_END_DATE, 1),
    ]
    assert (entry.process_type, entry.row_count, entry.new, entry.updated) == (
        "FL",
        5,
        5,
        None,
    )


def test_multiple_changes_in_one_batch_create_consecutive_versions(
    staging, sink, with_ann
):
    entry = load(
        staging,
        make_source_row(1, "B", day(2)),
        make_source_row(1, "C", day(3)),
        make_source_row(2, "X", day(2)),
        make_source_row(2, "Y", day(4)),
    )
    assert versions(sink.read()) == [
        (1, "Ann", day(1), before(2), 0),
        (1, "B", day(2), before(3), 0),
        (1, "C", day(3), OPEN_END_DATE, 1),
        (2, "X", day(2), before(4), 0),
        (2, "Y", day(4), OPEN_END_DATE, 1),
    ]
    assert (entry.process_type, *[getattr(entry, name) for name in COUNT_COLUMNS]) == (
        "SCD",
        5,
        2,
        2,
        0,
        0,
    )


def test_skips_redelivered_row_without_modifying_sink(staging, sink, with_ann):
    assert (
        load(staging, make_source_row(1, "Ann", day(1), loaded=day(5))).status
        == "Skipped"
    )
    assert (sink.current().number, sink.unused_folders()) == (1, [])


def test_reverted_value_creates_new_version(staging, sink, with_ann):
    load(
        staging,
        make_source_row(1, "B", day(2)),
        make_source_row(1, "Ann", day(1), loaded=day(3)),
    )
    assert versions(sink.read()) == [
        (1, "Ann", day(1), before(2), 0),
        (1, "Ann", day(2), OPEN_END_DATE, 1),
        (1, "B", day(2), day(2), 0),
    ]


@pytest.mark.parametrize("changed", [day(1), day(1, seconds=30), None])
def test_near_simultaneous_change_does_not_invert_validity_interval(
    staging, sink, with_ann, changed
):
    load(staging, make_source_row(1, "B", changed, loaded=day(2)))
    assert versions(sink.read()) == [
        (1, "Ann", day(1), day(1), 0),
        (1, "B", changed or day(1), OPEN_END_DATE, 1),
    ]


def test_applies_delete_once_without_new_rows(staging, sink, with_ann):
    entry = load(
        staging,
        make_source_row(1, "Ann", day(1), deleted=day(4)),
        make_source_row(1, "Ann", day(1), deleted=day(5)),
    )
    assert versions(sink.read()) == [(1, "Ann", day(1), day(5), 0)]
    assert (entry.hard_delete, load(staging).status) == (1, "Skipped")


def test_delete_record_does_not_reactivate_key_on_next_run(staging, sink, with_ann):
    load(staging, make_source_row(1, "Ann", day(1), loaded=day(4), deleted=day(4)))
    assert load(staging).status == "Skipped"
    assert versions(sink.read()) == [(1, "Ann", day(1), day(4), 0)]


def test_stale_row_dropped_by_full_load_is_not_merged_on_next_run(staging, sink):
    load(
        staging,
        make_source_row(1, "new", day(3)),
        make_source_row(1, "old, but sent last", day(1), loaded=day(9)),
    )
    assert load(staging).status == "Skipped"
    assert versions(sink.read()) == [(1, "new", day(3), OPEN_END_DATE, 1)]


def test_deleted_key_can_be_reinserted(staging, sink, with_ann):
    load(
        staging,
        make_source_row(1, "Ann", day(1), loaded=day(4), deleted=day(4)),
        make_source_row(1, "Back", day(6)),
    )
    assert versions(sink.read()) == [
        (1, "Ann", day(1), day(4), 0),
        (1, "Back", day(6), OPEN_END_DATE, 1),
    ]


def test_future_dated_delete_is_deferred_without_masking_earlier_deletes(staging, sink):
    load(
        staging,
        make_source_row(1, "A", day(1), deleted=day(20)),
        make_source_row(2, "B", day(1)),
        at=day(2),
    )
    load(staging, make_source_row(2, "B", day(1), deleted=day(5)), at=day(10))
    assert versions(sink.read()) == [
        (1, "A", day(1), OPEN_END_DATE, 1),
        (2, "B", day(1), day(5), 0),
    ]
    load(staging, at=day(20))
    assert versions(sink.read())[0] == (1, "A", day(1), day(20), 0)


def test_delete_only_run_defers_new_rows_to_next_load(spark, staging, sink, with_ann):
    source_df = make_source_df(
        spark,
        make_source_row(1, "Ann", day(1), deleted=day(4)),
        make_source_row(2, "New", day(5)),
    )
    staging.source(CONFIG).write(source_df, "error")
    assert staging.apply_deletes([CONFIG], day(31))[0].hard_delete == 1
    assert versions(sink.read()) == [(1, "Ann", day(1), day(4), 0)]
    assert load(staging).new == 1


def test_delete_column_can_be_configured_after_initial_load(staging, sink):
    config = replace(CONFIG, selected_columns="id, name, changed")
    load(
        staging,
        make_source_row(1, "A", day(1), deleted=day(4)),
        config=replace(config, hard_delete_column=None),
    )
    assert load(staging, config=config).hard_delete == 1
    assert versions(sink.read()) == [(1, "A", day(1), day(4), 0)]


def test_merges_all_source_rows_into_empty_sink(spark, staging, sink):
    sink.write(make_history_df(spark), "error")
    assert (
        load(
            staging,
            make_source_row(1, "A", day(1), deleted=None),
            make_source_row(1, "B", day(2)),
        ).process_type
        == "SCD"
    )
    assert versions(sink.read()) == [
        (1, "A", day(1), before(2), 0),
        (1, "B", day(2), OPEN_END_DATE, 1),
    ]


def test_matches_composite_keys_column_by_column(staging, sink):
    config = replace(CONFIG, primary_key="id|name")
    load(
        staging,
        make_source_row(1, "23", day(1)),
        make_source_row(12, "3", day(1)),
        make_source_row(1, None, day(1)),
        config=config,
    )
    load(
        staging,
        make_source_row(12, "3", day(1), deleted=day(2)),
        make_source_row(1, None, day(3)),
        config=config,
    )
    assert versions(sink.read()) == [
        (1, None, day(1), before(3), 0),
        (1, None, day(3), OPEN_END_DATE, 1),
        (1, "23", day(1), OPEN_END_DATE, 1),
        (12, "3", day(1), day(2), 0),
    ]
    assert sink.read().columns[-4:] == [LOADED_AT, *VALIDITY_COLUMNS]


def test_table_without_primary_key_is_overwritten_on_each_run(staging, sink):
    config = replace(CONFIG, primary_key=None)
    load(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(1, "A", day(1)),
        config=config,
    )
    assert load(staging, config=config).process_type == "FL"
    assert versions(sink.read()) == [(1, "A", day(1), OPEN_END_DATE, 1)] * 2


def test_unselected_primary_key_is_ignored_and_logged(staging):
    config = replace(CONFIG, selected_columns="name, changed")
    entry = load(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(1, "B", day(2)),
        config=config,
    )
    assert entry.row_count == 2 and "without a key" in entry.status_message


@pytest.mark.parametrize(
    "selections",
    [("id, changed", None), (None, "id, changed")],
    ids=["added", "removed"],
)
def test_schema_change_triggers_full_load(staging, sink, selections):
    old_config, new_config = (
        replace(CONFIG, selected_columns=selection) for selection in selections
    )
    load(staging, make_source_row(1, "A", day(1)), config=old_config)
    entry = load(staging, make_source_row(1, "B", day(2)), config=new_config)
    assert (entry.process_type, entry.row_count, "name" in entry.status_message) == (
        "FL",
        1,
        True,
    )
    assert ("name" in sink.read().columns) == (new_config.selected_columns is None)


def test_soft_delete_flavour_preserves_history_and_dropped_columns(staging, sink):
    soft_delete_staging = replace(staging, flavour=SOFT_DELETE)
    load(
        soft_delete_staging,
        make_source_row(1, "A", day(1)),
        config=replace(CONFIG, selected_columns="id, name, changed"),
    )
    load(
        soft_delete_staging,
        make_source_row(1, "B", day(2), deleted=day(3)),
        config=replace(CONFIG, selected_columns="id, changed, deleted_at"),
    )
    assert collect_sorted(
        sink.read().select(
            EFFECTIVE_FROM, EFFECTIVE_TO, IS_ACTIVE, "name", "deleted_at"
        )
    ) == [
        (day(1, seconds=1), before(2), 0, "A", None),
        (day(2, seconds=1), OPEN_END_DATE, 1, None, day(3)),
    ]


def test_supports_timezone_aware_timestamps_and_special_characters_in_column_names(
    spark, staging
):
    config = replace(CONFIG, primary_key="the.id", incremental_column="changed at")
    for day_number, name in ((1, "A"), (2, "B")):
        source_df = make_source_df(spark, make_source_row(1, name, day(day_number)))
        timestamp_casts = {
            column: F.col(column).cast("timestamp")
            for column, dtype in source_df.dtypes
            if dtype == "timestamp_ntz"
        }
        renamed_df = source_df.withColumns(timestamp_casts).withColumnsRenamed(
            {"id": "the.id", "changed": "changed at"}
        )
        staging.source(config).write(renamed_df, "append")
        assert staging.run([config], day(31))[0].status == "Success"
    assert staging.run([config], day(31))[0].status == "Skipped"
    history_df = staging.sink(config).read()
    assert dict(history_df.dtypes)[EFFECTIVE_TO] == "timestamp"
    assert collect_sorted(
        history_df.select("name", F.col(EFFECTIVE_TO).cast("timestamp_ntz"))
    ) == [("A", before(2)), ("B", OPEN_END_DATE)]


def test_small_loads_into_large_table_do_not_rewrite_closed_rows(
    staging, sink, tiny_slices
):
    rng = random.Random(5)
    load(
        staging,
        *[make_source_row(key, "first", day(1)) for key in [None, *range(400)]],
        at=day(1),
    )
    expected_history = collect_rows(sink.read())
    closed_folders = []
    for day_number in range(2, 6):
        batch = [
            make_source_row(
                key,
                rng.choice("ab"),
                day(rng.randint(1, day_number)),
                day(day_number),
                rng.choice([OPEN_END_DATE, day(day_number)]),
            )
            for key in rng.choices([None, 1, 2, 3, 400, 401], k=7)
        ]
        entry = load(staging, *batch, at=day(day_number))
        expected_history, expected_counts = model.apply_incremental_load(
            expected_history,
            collect_rows(staging.source(CONFIG).read()),
            SPEC,
            day(day_number),
        )
        assert {name: getattr(entry, name) for name in COUNT_COLUMNS} == expected_counts
        assert sink.current().parts[CLOSED_PART][:-1] == closed_folders
        closed_folders = sink.current().parts[CLOSED_PART]
    assert_same_rows(sink.read(), expected_history)


def test_small_load_does_not_require_delete_column(staging, sink, tiny_slices):
    config = replace(CONFIG, hard_delete_column=None)
    load(
        staging,
        *[make_source_row(key, "A", day(1)) for key in range(20)],
        config=config,
    )
    assert (
        load(staging, make_source_row(0, "B", day(2)), config=config).row_count
        == sink.read().count()
        == 21
    )
    assert versions(sink.read())[:2] == [
        (0, "A", day(1), before(2), 0),
        (0, "B", day(2), OPEN_END_DATE, 1),
    ]


def test_task_retries_do_not_double_count_rows(spark, sink):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    source_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "id AS changed", f"localtimestamp() AS {LOADED_AT}"
    )
    result = full_load(
        source_df.mapInArrow(fail_first_attempt, source_df.schema),
        sink,
        replace(SPEC, keys=(), delete_column=None),
        day(1),
    )
    assert (
        result.counts["row_count"] == sink.read_staged(result.staged).count() == 50_000
    )
