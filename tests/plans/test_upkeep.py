"""Tests that table maintenance is idempotent and that subsequent loads remain correct."""

import pytest

from strata.operators.marks import Marks
from strata.plans import upkeep
from strata.plans.current import apply_batch, init_current_table
from strata.plans.layout import CLOSED_PART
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
def quarantine(lake):
    return lake.table("staging", "dbo", "rejected")


def test_backfill_orders_by_change_time_and_quarantines_invalid_rows(
    spark, sink, quarantine
):
    rows = [
        make_source_row(1, "B", day(3)),
        make_source_row(1, "B", day(3), day(8)),
        make_source_row(1, "A", day(1), day(9)),
        make_source_row(None, "?", day(1)),
    ]
    upkeep.backfill_table(
        make_source_df(spark, *rows, make_source_row(2, "?", None, day(1))),
        sink,
        quarantine,
        SPEC,
        day(31),
    )
    assert versions(sink.read()) == [
        (1, "A", day(1), before(3), 0),
        (1, "B", day(3), OPEN_END_DATE, 1),
    ]
    assert collect_sorted(quarantine.read().select("id")) == [(None,), (2,)]


def test_repair_is_idempotent(spark, sink, quarantine):
    corrupt_rows = [
        stored(1, "A", day(1)),
        stored(1, "A", day(1), day(9)),
        stored(1, "B", day(3), deleted=day(4)),
    ]
    sink.write(
        make_history_df(
            spark, *corrupt_rows, stored(None, "?", day(1)), stored(2, "?", None)
        ),
        "error",
    )
    for _ in range(2):
        upkeep.repair_table(sink, quarantine, SPEC, day(31))
        assert versions(sink.read()) == [
            (1, "A", day(1), before(3), 0),
            (1, "B", day(3), day(4), 0),
        ]
        assert quarantine.read().count() == 2


def test_future_dated_delete_does_not_mask_other_deletes_after_repair(
    staging, sink, quarantine
):
    load(
        staging,
        make_source_row(1, "A", day(1), deleted=day(20)),
        make_source_row(2, "B", day(1)),
        at=day(2),
    )
    upkeep.repair_table(sink, quarantine, SPEC, day(3))
    assert (
        load(
            staging, make_source_row(2, "B", day(1), deleted=day(5)), at=day(10)
        ).hard_delete
        == 1
    )


def test_restate_inserts_missed_change_once(spark, sink):
    sink.write(
        make_history_df(
            spark, stored(1, "A", day(1), before(5)), stored(1, "C", day(5))
        ),
        "error",
    )
    source_df = make_source_df(
        spark,
        make_source_row(1, "B", day(3)),
        make_source_row(1, "C", day(5)),
        make_source_row(1, "still waiting", day(6)),
    )
    for _ in range(2):
        upkeep.restate_table(sink, source_df, SPEC)
        assert versions(sink.read()) == [
            (1, "A", day(1), before(3), 0),
            (1, "B", day(3), before(5), 0),
            (1, "C", day(5), OPEN_END_DATE, 1),
        ]


def test_reload_after_rollback_restores_history(staging, sink):
    load(staging, make_source_row(1, "A", day(1)), make_source_row(2, "X", day(1)))
    first_snapshot = collect_sorted(sink.read())
    load(
        staging,
        make_source_row(1, "B", day(5)),
        make_source_row(2, "X", day(1), deleted=day(6)),
        make_source_row(3, "N", day(7)),
    )
    second_snapshot = collect_sorted(sink.read())
    upkeep.roll_back_table(sink, SPEC, day(2))
    assert collect_sorted(sink.read()) == first_snapshot
    load(staging)
    assert collect_sorted(sink.read()) == second_snapshot


def test_archived_rows_are_written_once_and_preserved_by_later_loads(staging, sink):
    load(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(2, "announced", day(1), deleted=day(30)),
        at=day(1),
    )
    load(
        staging,
        make_source_row(1, "B", day(2)),
        make_source_row(1, "C", day(9)),
        at=day(9),
    )
    upkeep.archive(sink, day(5))
    archive_folders = sink.current().parts["archive-2024-01"]
    upkeep.archive(sink, day(5))
    assert (
        load(
            staging, make_source_row(1, "C", day(9), deleted=day(10)), at=day(10)
        ).hard_delete
        == 1
    )
    assert sink.current().parts["archive-2024-01"] == archive_folders
    names_by_tier = {
        tier: [row[1] for row in versions(df)]
        for tier, df in upkeep.read_storage_tiers(sink).items()
    }
    assert names_by_tier == {
        "active": ["announced"],
        "recent": ["B", "C"],
        "archive": ["A"],
    }


def test_consolidate_compacts_small_folders_and_preserves_rows(staging, sink):
    for day_number, name in enumerate("ABCD", start=1):
        load(staging, make_source_row(1, name, day(day_number)))
    expected_rows = collect_sorted(sink.read())
    upkeep.consolidate(sink, small_bytes=1)
    assert len(sink.current().parts[CLOSED_PART]) == 3
    upkeep.consolidate(sink)
    assert (len(sink.current().parts[CLOSED_PART]), collect_sorted(sink.read())) == (
        1,
        expected_rows,
    )
    assert (
        load(staging, make_source_row(1, "E", day(5))).row_count
        == staging.log.table.read().count()
        == 5
    )


def test_compacted_rows_do_not_count_as_added(spark, sink):
    for row_id in range(3):
        sink.write(spark.range(row_id, row_id + 1), "append")
        upkeep.consolidate(sink)
    assert collect_sorted(sink.read_added(since=sink.version(1))) == [(1,), (2,)]


def test_purge_preserves_null_keys_and_reports_row_counts(spark, sink, either_slicing):
    sink.write(
        make_source_df(
            spark,
            *[make_source_row(key, "A", day(1)) for key in [None, 1] * 6 + [2, 3]]
        ),
        "error",
    )
    keys_df = spark.createDataFrame([(None,), (1,), (1,), (2,), (9,)], "id bigint")
    assert collect_sorted(upkeep.purge({"people": sink}, keys_df)) == [
        ("people", 7, 7, 2)
    ]
    assert collect_sorted(sink.read().select("id").distinct()) == [(None,), (3,)]


def test_apply_batch_to_current_table_is_idempotent(spark, sink):
    init_current_table(
        sink,
        make_history_df(spark, *[stored(key, "old", day(2)) for key in (1, 2, 3)]),
        SPEC,
    )
    batch = [
        make_source_row(1, "new", day(3)),
        make_source_row(2, "older", day(1), day(4)),
        make_source_row(3, "old", day(2), deleted=day(5)),
    ]
    for _ in range(2):
        apply_batch(
            sink,
            make_source_df(spark, *batch, make_source_row(3, "old", day(2), day(9))),
            SPEC,
            Marks(day(2)),
            day(31),
        )
        assert collect_sorted(sink.read().select("id", "name")) == [
            (1, "new"),
            (2, "old"),
        ]
