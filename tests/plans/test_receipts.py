"""Tests that loads, previews and audits agree on which source rows were processed, across runs and maintenance."""

from dataclasses import replace

import pytest

from strata.columns import EFFECTIVE_TO, EFFECTIVE_FROM
from strata.plans import upkeep
from strata.plans.run_log import COUNT_COLUMNS
from strata.quality.history import find_missed_rows
from tests.model import OPEN_END_DATE
from tests.people import (
    CONFIG,
    SPEC,
    before,
    day,
    collect_sorted,
    load,
    make_source_row,
    make_source_df,
    versions,
)

MAINTENANCE_OPERATIONS = {
    "repair": lambda staging, sink: upkeep.repair_table(
        sink, staging.lake.table("a", "b", "c"), SPEC, day(31)
    ),
    "restate": lambda staging, sink: upkeep.restate_table(
        sink, staging.source(CONFIG), SPEC
    ),
    "purge": lambda staging, sink: upkeep.purge(
        {"people": sink}, staging.lake.spark.range(7, 8)
    ),
    "backfill": lambda staging, sink: upkeep.backfill_table(
        staging.source(CONFIG).read(),
        sink,
        staging.lake.table("a", "b", "c"),
        SPEC,
        day(31),
    ),
}


@pytest.fixture
def sink(staging):
    return staging.sink(CONFIG)


def append(staging, *rows: tuple) -> None:
    staging.source(CONFIG).write(make_source_df(staging.lake.spark, *rows), "append")


def test_preview_matches_load_results(staging, sink):
    load(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(2, "announced", day(1), deleted=day(20)),
        at=day(1),
    )
    batches_by_day = {
        10: [
            make_source_row(1, "B", day(2)),
            make_source_row(2, "announced", day(1), day(9), deleted=day(20)),
        ],
        11: [],
        12: [make_source_row(3, "just below the repeat", day(5))],
        21: [],
    }
    for day_number, rows in batches_by_day.items():
        append(staging, *rows)
        merge, existing_versions = staging.next_merge(
            CONFIG, day(day_number)
        ), versions(sink.read())
        preview_rows = collect_sorted(
            merge.preview_rows().select("id", "name", EFFECTIVE_FROM, EFFECTIVE_TO)
        )
        preview_counts = merge.preview_counts().first()
        entry = staging.run([CONFIG], day(day_number))[0]
        assert preview_rows == [
            row[:4] for row in versions(sink.read()) if row not in existing_versions
        ]
        assert preview_counts.asDict() == {
            name: getattr(entry, name) for name in (*COUNT_COLUMNS, "status")
        }
        assert bool(preview_rows) == (day_number != 11)


def test_late_rows_are_loaded_above_sink_watermark_and_reported_below_it(staging, sink):
    load(staging, make_source_row(1, "A", day(1)), make_source_row(2, "X", day(1)))
    load(
        staging,
        make_source_row(1, "B", day(3)),
        make_source_row(2, "X", day(1), loaded=day(9)),
    )
    assert (
        load(
            staging,
            make_source_row(3, "above the sink", day(5)),
            make_source_row(4, "below the sink", day(2)),
        ).new
        == 1
    )
    assert collect_sorted(
        find_missed_rows(staging.feed(CONFIG), sink.read(), SPEC).select("id")
    ) == [(4,)]
    upkeep.restate_table(sink, staging.source(CONFIG), SPEC)
    assert (load(staging).status, sink.read().count()) == ("Skipped", 5)


def test_late_row_is_reported_as_missed_after_source_rewrite(spark, staging, sink):
    load(staging, make_source_row(1, "A", day(1)), make_source_row(2, "X", day(1)))
    load(
        staging,
        make_source_row(1, "B", day(2)),
        make_source_row(2, "X", day(1), loaded=day(9)),
    )
    staging.source(CONFIG).rewrite(
        lambda df: df.union(make_source_df(spark, make_source_row(3, "C", day(5))))
    )
    assert load(staging).status == "Skipped"
    assert collect_sorted(
        find_missed_rows(staging.feed(CONFIG), sink.read(), SPEC).select("id")
    ) == [(3,)]
    upkeep.restate_table(sink, staging.source(CONFIG).read(), SPEC)
    assert versions(sink.read())[-1] == (3, "C", day(5), OPEN_END_DATE, 1)


def test_rows_sharing_load_timestamp_across_appends_are_processed_once(staging, sink):
    load(
        staging,
        make_source_row(1, "A", day(1)),
        make_source_row(2, "X", day(1)),
        make_source_row(3, "Y", day(1)),
    )
    load(
        staging,
        make_source_row(1, "B", day(2), day(4)),
        make_source_row(2, "X", day(1), day(4), deleted=day(4)),
    )
    load(
        staging,
        make_source_row(1, "C", day(3), day(4)),
        make_source_row(3, "Y", day(1), day(4), deleted=day(3)),
    )
    assert load(staging).status == "Skipped"
    assert versions(sink.read()) == [
        (1, "A", day(1), before(2), 0),
        (1, "B", day(2), before(3), 0),
        (1, "C", day(3), OPEN_END_DATE, 1),
        (2, "X", day(1), day(4), 0),
        (3, "Y", day(1), day(3), 0),
    ]


@pytest.mark.parametrize("task", MAINTENANCE_OPERATIONS)
def test_load_after_maintenance_does_not_reactivate_deleted_key(staging, sink, task):
    load(staging, make_source_row(1, "Ann", day(1)))
    load(staging, make_source_row(1, "Ann", day(1), loaded=day(4), deleted=day(4)))
    MAINTENANCE_OPERATIONS[task](staging, sink)
    assert load(staging).status == "Skipped"
    assert versions(sink.read()) == [(1, "Ann", day(1), day(4), 0)]


def test_applying_deletes_first_produces_same_history_as_single_run(staging, sink):
    baseline_config = replace(CONFIG, sink_table_name="alone")
    append(staging, *[make_source_row(key, "A", day(1)) for key in range(1, 6)])
    staging.run([CONFIG, baseline_config], day(1))
    append(
        staging,
        make_source_row(1, "changed, then deleted", day(2), deleted=day(5)),
        *[
            make_source_row(key, "A", day(1), day(4), deleted=day(4))
            for key in (2, 3, 4)
        ],
        make_source_row(3, "back", day(6)),
        make_source_row(4, "A", day(1), loaded=day(8)),
        make_source_row(6, "new, then deleted", day(2), deleted=day(3)),
    )
    assert [
        staging.apply_deletes([CONFIG], day(31))[0].hard_delete for _ in range(2)
    ] == [4, 0]
    entry, baseline_entry = staging.run([CONFIG, baseline_config], day(31))
    assert collect_sorted(sink.read()) == collect_sorted(
        staging.sink(baseline_config).read()
    )
    assert (entry.row_count, entry.hard_delete, baseline_entry.hard_delete) == (
        sink.read().count(),
        2,
        5,
    )
    assert [row[0] for row in versions(sink.read()) if row[-1]] == [3, 5]


def test_applied_delete_persists_after_removal_from_source(spark, staging, sink):
    load(staging, make_source_row(1, "A", day(1)))
    append(staging, make_source_row(1, "A", day(1), deleted=day(4)))
    staging.apply_deletes([CONFIG], day(31))
    staging.source(CONFIG).write(make_source_df(spark), "overwrite")
    assert load(staging, make_source_row(2, "B", day(5))).hard_delete == 0
    assert versions(sink.read()) == [
        (1, "A", day(1), day(4), 0),
        (2, "B", day(5), OPEN_END_DATE, 1),
    ]


def test_overwriting_sink_resets_load_progress(staging, sink):
    load(staging, make_source_row(1, "A", day(1)))
    backup_df = sink.read()
    load(staging, make_source_row(1, "B", day(2)))
    sink.write(backup_df, "overwrite")
    assert load(staging).updated == 1
