"""Tests for data quality audits, using small handwritten datasets."""

from pyspark.sql import functions as F

from strata import HistorySpec
from strata.columns import SOFT_DELETE_FLAG, SOFT_DELETE_TIME
from strata.operators.marks import Feed, read_watermarks
from strata.quality import history as audits
from strata.quality import keys, lateness
from strata.quality.drift import detect_schema_drift
from strata.quality.profiles import profile_columns
from strata.session import create_local_df
from tests.people import (
    SPEC,
    day,
    make_history_df,
    collect_sorted,
    make_source_row,
    make_source_df,
    stored,
)


def make_feed_and_history(
    spark, source_rows: list[tuple], history_rows: list[tuple]
) -> tuple:
    history_df = make_history_df(spark, *history_rows)
    return (
        Feed.at(make_source_df(spark, *source_rows), read_watermarks(history_df, SPEC)),
        history_df,
    )


def test_reconcile_reports_each_status(spark):
    source_rows = [make_source_row(key, "A", day(5)) for key in (1, 2, 3, 4)] + [
        make_source_row(1, "still waiting", day(9))
    ]
    source_rows += [make_source_row(key, "A", day(1), deleted=day(2)) for key in (5, 6)]
    history_rows = [
        stored(1, "A", day(5)),
        stored(2, "B", day(5)),
        *[stored(3, "A", day(5))] * 2,
        stored(5, "A", day(1)),
    ]
    reconciliation_df = audits.reconcile(
        *make_feed_and_history(
            spark, source_rows, [*history_rows, stored(7, "A", day(1))]
        ),
        SPEC
    )
    assert [row[-1] for row in collect_sorted(reconciliation_df)] == [
        *(
            "agrees",
            "differs",
            "several_active",
            "not_in_sink",
            "delete_missed",
            "deleted",
            "not_in_source",
        )
    ]


def test_reports_row_as_missed_when_neither_loaded_nor_pending(spark):
    source_rows = [
        make_source_row(1, "A", day(5)),
        *[make_source_row(1, "lost", day(2), day(n)) for n in (2, 5)],
        make_source_row(1, "waiting", day(6)),
    ]
    missed_df = audits.find_missed_rows(
        *make_feed_and_history(spark, source_rows, [stored(1, "A", day(5))]), SPEC
    )
    assert collect_sorted(missed_df) == [(1, "lost", day(2), day(2), 2)]


def test_reports_missed_delete_below_watermark_unless_key_was_reinserted(spark):
    source_rows = [
        make_source_row(key, "A", day(1), deleted=day(day_number))
        for key, day_number in ((1, 3), (2, 3), (3, 6), (4, 5))
    ]
    history_rows = [
        stored(1, "A", day(1)),
        stored(2, "back", day(4)),
        stored(3, "A", day(1)),
    ]
    feed, history_df = make_feed_and_history(
        spark,
        source_rows,
        [*history_rows, stored(4, "A", day(1), day(5), deleted=day(5))],
    )
    assert collect_sorted(audits.find_missed_deletes(feed, history_df, SPEC)) == [
        (1, day(3), 1, day(1))
    ]


def test_reports_missed_soft_delete_when_only_latest_source_row_is_flagged(spark):
    def add_soft_delete_columns(df):
        is_deleted = F.year("deleted_at") < 9999
        soft_delete_columns = {
            SOFT_DELETE_FLAG: is_deleted.cast("int"),
            SOFT_DELETE_TIME: F.when(is_deleted, F.col("deleted_at")),
        }
        return df.withColumns(soft_delete_columns)

    source_rows = [
        make_source_row(key, "A", day(1), day(2), deleted=day(2)) for key in (1, 2, 3)
    ] + [make_source_row(2, "A", day(1), day(3))]
    history_rows = [
        stored(1, "A", day(1)),
        stored(2, "A", day(1)),
        stored(3, "A", day(1), deleted=day(2)),
    ]
    missed_df = audits.find_missed_soft_deletes(
        add_soft_delete_columns(make_source_df(spark, *source_rows)),
        add_soft_delete_columns(make_history_df(spark, *history_rows)),
        SPEC,
    )
    assert collect_sorted(missed_df.select("id", SOFT_DELETE_TIME)) == [(1, day(2))]


def test_classifies_orphan_keys_as_waiting_missed_or_unknown(spark):
    source_rows = [
        make_source_row(1, "A", day(5)),
        make_source_row(2, "A", day(1)),
        make_source_row(2, "A", day(6)),
        make_source_row(3, "A", day(4)),
    ]
    orders_df = make_source_df(
        spark, *[make_source_row(key, "order", day(7)) for key in (None, 1, 2, 3, 4, 4)]
    )
    orphans_df = audits.find_orphan_keys(
        {"orders": orders_df},
        *make_feed_and_history(spark, source_rows, [stored(1, "A", day(5))]),
        SPEC
    )
    expected = [(2, 1, "waiting"), (3, 1, "missed"), (4, 2, "unknown")]
    assert (
        collect_sorted(orphans_df.select("id", "referring_rows", "finding")) == expected
    )


def test_detects_out_of_order_changes_that_would_overwrite_newer_data(spark):
    source_rows = [
        make_source_row(1, "new", day(6)),
        make_source_row(1, "old", day(2), day(7)),
        make_source_row(2, "old", day(2), day(7)),
    ]
    source_rows += [
        make_source_row(3, "old", day(2), day(6)),
        make_source_row(3, "new", day(7)),
    ]
    stale_df = lateness.find_out_of_order_arrivals(
        *make_feed_and_history(spark, source_rows, [stored(2, "new", day(5))]), SPEC
    )
    assert collect_sorted(stale_df) == [
        (1, day(7), day(2), day(6)),
        (2, day(7), day(2), day(5)),
    ]


def test_only_late_changes_effective_before_period_end_revise_report(spark):
    reported_rows = [make_source_row(key, "A", day(2)) for key in (1, 2, 3, 4)]
    late_changes = [
        (1, "revised", 4),
        (2, "A", 4),
        (3, "after the period", 6),
        (4, "older", 1),
        (5, "unknown then", 3),
    ]
    source_df = make_source_df(
        spark,
        *reported_rows,
        *[
            make_source_row(key, name, day(day_number), day(9))
            for key, name, day_number in late_changes
        ]
    )
    revised_df = lateness.find_revised_keys(
        source_df, SPEC, ["name"], moment=day(5), reported_at=day(7)
    )
    assert collect_sorted(revised_df) == [
        (1, True, "A", "revised", day(9)),
        (5, False, None, "unknown then", day(9)),
    ]


def test_detects_composite_keys_that_collide_when_concatenated(spark):
    source_df = create_local_df(
        spark,
        [("W1", "23"), ("W1", "23"), ("W1", "24"), ("W123", None)],
        "site string, bin string",
    )
    collisions_df = keys.find_key_collisions(
        source_df, create_local_df(spark, [("W12", "3")], source_df.schema), "site|bin"
    )
    assert collect_sorted(collisions_df.drop("primary_key")) == [
        ("W1", "23", 2, 2, 0),
        ("W12", "3", 2, 0, 1),
    ]


def test_detects_checksum_collision_when_null_moves_between_columns(spark):
    source_df = create_local_df(
        spark, [(1, 5, None), (1, 5, 5), (2, None, 5)], "id int, a int, b int"
    )
    history_df = create_local_df(spark, [(1, None, 5)], source_df.schema)
    collisions_df = keys.find_checksum_collisions(
        source_df, history_df, HistorySpec(("id",), "a")
    )
    assert collect_sorted(collisions_df.drop("row_check_sum")) == [
        (1, None, 5, 2),
        (1, 5, None, 2),
    ]


def test_profile_counts_nulls_blanks_and_most_frequent_value(spark):
    df = create_local_df(
        spark,
        [(1, "Zoë"), (1, " "), (1, ""), (None, "Zoë"), (None, None)],
        "id int, name string",
    )
    assert collect_sorted(profile_columns(df, df.columns)) == [
        ("id", 5, 2, 1, 3, None, None),
        ("name", 5, 1, 3, 2, 2, 3),
    ]


def test_schema_drift_is_case_sensitive_and_ignores_order_and_metadata_columns(spark):
    config_rows = [("s", "listed", " b,a ,C,gone", "gone")] * 2 + [
        ("s", "all", None, None),
        ("s", "absent", None, None),
    ]
    config_schema = "source_table_name string, sink_table_name string, selected_columns string, hard_delete_column string"
    sources_df = create_local_df(
        spark, [("s", ["a", "__own"])], "name string, columns array<string>"
    )
    sinks_df = create_local_df(
        spark,
        [("listed", ["a", "b", "c", "__is_active"]), ("all", ["a", "gone"])],
        sources_df.schema,
    )
    assert [
        row[1:]
        for row in collect_sorted(
            detect_schema_drift(
                create_local_df(spark, config_rows, config_schema), sources_df, sinks_df
            )
        )
    ] == [
        ("all", "a", "kept"),
        ("all", "gone", "removed"),
        ("listed", "C", "added"),
        ("listed", "a", "kept"),
        ("listed", "b", "kept"),
        ("listed", "c", "removed"),
    ]
