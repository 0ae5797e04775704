"""Check the reports against hand-computed results for a small history table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata import HistorySpec
from strata.columns import LOADED_AT, SOFT_DELETE_FLAG
from strata.operators import changes, snapshots
from strata.operators.current import get_current_rows
from strata.operators.deletes import get_due_deletes
from strata.operators.marks import Feed, Marks, read_watermarks
from strata.operators.rebuild import compact_history, build_versions_from_events
from strata.operators.scd2 import classify_batch, deduplicate_batch
from strata.sources.lake import preview
from tests.model import OPEN_END_DATE
from tests.people import (
    SPEC,
    before,
    day,
    make_history_df,
    collect_sorted,
    make_source_row,
    make_source_df,
    stored,
)


@pytest.fixture(scope="module")
def history(spark):
    """Person 1 has a timestamp-only update and then a name change, 2 is deleted, and 3 is deleted and reinserted."""
    return make_history_df(
        spark,
        *[stored(1, "A", day(1), before(3))] * 2,
        stored(1, "A", day(3), before(5)),
        stored(1, "B", day(5)),
        stored(2, "A", day(1), day(4, hours=12), deleted=day(4, hours=12)),
        stored(3, "B", day(2), day(2, hours=12), deleted=day(2, hours=12)),
        stored(3, "B", day(6)),
    )


def test_watermarks_are_latest_load_and_latest_non_sentinel_delete(history):
    assert read_watermarks(history, SPEC) == Marks(
        day(6), day(4, hours=12), active_rows=2, closed_rows=5
    )


def test_timestamp_only_update_counts_as_sole_cause_of_version(history):
    summary_df = changes.summarise_column_changes(
        history.withColumn("city", F.lit("Ulm")), SPEC
    )
    assert collect_sorted(summary_df) == [
        ("changed", 3, 2, 2),
        ("city", 0, 0, 0),
        ("name", 1, 1, 0),
    ]


def test_change_log_has_old_and_new_values(history):
    assert collect_sorted(changes.get_column_changes(history, SPEC, ["name"])) == [
        (1, 3, "name", "A", "B", day(5))
    ]


def test_change_feed_emits_insert_when_deleted_key_reappears(history):
    feed = collect_sorted(changes.build_change_feed(history, SPEC, ["name"], day(31)))
    assert [row[2] for row in feed[:5]] == [
        "insert",
        "update",
        "update",
        "insert",
        "delete",
    ]
    assert feed[5:] == [
        (3, 1, "insert", day(2), "B"),
        (3, 2, "delete", day(2, hours=12), None),
        (3, 3, "insert", day(6), "B"),
    ]


def test_current_rows_are_active_and_not_soft_deleted(history):
    flagged_df = history.withColumn(SOFT_DELETE_FLAG, F.when(F.col("id") == 3, 1))
    assert collect_sorted(get_current_rows(flagged_df, SPEC)) == [
        (1, "B", day(5), day(5))
    ]


def test_snapshot_diff_reports_added_removed_and_changed_keys(history):
    diff_df = snapshots.diff_snapshots(history, SPEC, day(1), day(6)).select(
        "id", "change", "old_name", "new_name"
    )
    assert collect_sorted(diff_df) == [
        (1, "changed", "A", "B"),
        (2, "removed", "A", None),
        (3, "added", None, "B"),
    ]


def test_daily_counts_include_keys_effective_at_midnight(history):
    counts = collect_sorted(
        snapshots.count_keys_per_day(
            history, SPEC, ["name"], date(2024, 1, 2), date(2024, 1, 6)
        )
    )
    assert [
        (snapshot_date.day, name, key_count)
        for snapshot_date, name, key_count in counts
    ] == [
        *((2, "A", 2), (2, "B", 1), (3, "A", 2), (4, "A", 2), (5, "B", 1), (6, "B", 2))
    ]


def test_monthly_average_weights_versions_by_effective_days(history):
    amounts_df = history.where("id = 1").withColumn(
        "amount", F.when(F.col("name") == "A", 31).otherwise(62)
    )
    averages_df = snapshots.compute_monthly_average(
        amounts_df, SPEC, "amount", ["id"], date(2024, 1, 1), date(2024, 2, 1)
    )
    assert collect_sorted(averages_df) == [
        (1, date(2024, 1, 1), 3, 4 + 2 * 27),
        (1, date(2024, 2, 1), 1, 62),
    ]


def test_compaction_merges_adjacent_versions_and_preserves_gaps(history):
    assert collect_sorted(
        compact_history(history.where("id != 2"), SPEC, ["name"])
    ) == [
        (1, 1, "A", 2, day(1), before(5), 0),
        (1, 2, "B", 1, day(5), OPEN_END_DATE, 1),
        (3, 1, "B", 1, day(2), day(2, hours=12), 0),
        (3, 2, "B", 1, day(6), OPEN_END_DATE, 1),
    ]


def test_consecutive_events_with_equal_values_form_one_version(spark):
    events_df = make_source_df(
        spark,
        *[
            make_source_row(1, name, day(day_of_month))
            for day_of_month, name in enumerate("AABA", start=1)
        ],
    )
    assert collect_sorted(
        build_versions_from_events(events_df, HistorySpec(("id",), "changed"), ["name"])
    ) == [
        (1, 1, "A", 2, day(1), before(3), 0),
        (1, 2, "B", 1, day(3), before(4), 0),
        (1, 3, "A", 1, day(4), OPEN_END_DATE, 1),
    ]


def test_batch_is_deduplicated_and_classified(spark, history):
    duplicates = [
        make_source_row(1, "B", day(5), day(7), deleted=day(9)),
        make_source_row(1, "B", day(5), day(8), deleted=None),
    ]
    batch_df = make_source_df(
        spark,
        *duplicates,
        make_source_row(1, "C", day(7)),
        make_source_row(2, "A", day(1), day(7)),
    )
    deduplicated_df = deduplicate_batch(
        batch_df.where("name = 'B'"), SPEC, F.count("*").alias("copies")
    )
    assert collect_sorted(
        deduplicated_df.select("deleted_at", LOADED_AT, "copies")
    ) == [(day(9), day(8), 2)]
    classified_df = classify_batch(batch_df, history, SPEC).select(
        "id", "name", "copies", "change"
    )
    assert collect_sorted(classified_df) == [
        (1, "B", 2, "unchanged"),
        (1, "C", 1, "updated"),
        (2, "A", 1, "new"),
    ]


def test_delete_feed_contains_due_deletes_above_watermark(spark, history):
    deletes = [
        (1, day(7)),
        (1, day(8)),
        (1, day(11)),
        (2, day(4, hours=12)),
        (9, day(10)),
    ]
    source_df = make_source_df(
        spark,
        *[
            make_source_row(key, "A", day(1), deleted=deleted_at)
            for key, deleted_at in deletes
        ],
    )
    due_deletes_df = get_due_deletes(
        Feed.at(source_df, read_watermarks(history, SPEC)), history, SPEC, day(10)
    )
    assert collect_sorted(due_deletes_df) == [
        (1, day(8), 2, True),
        (9, day(10), 1, False),
    ]


def test_preview_returns_latest_rows_and_breaks_ties_ascending(spark):
    df = make_source_df(
        spark,
        make_source_row(1, "old", day(1)),
        *[make_source_row(key, "new", day(2)) for key in (5, 3, None)],
    )
    assert [
        row.id for row in preview(df, "people", newest_by=LOADED_AT, count=2).collect()
    ] == [None, 3]
