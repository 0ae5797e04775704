"""Tests that small loads write few rows while reads by path or catalog name still return the full table."""

from dataclasses import replace

import pytest

from strata import HARD_DELETE, Lake, Staging
from strata.plans import upkeep
from strata.session import create_local_df
from strata.sources import folders
from tests.model import OPEN_END_DATE
from tests.people import (
    CONFIG,
    before,
    day,
    make_history_df,
    collect_sorted,
    load,
    make_source_row,
    stored,
    versions,
)

KEYS = [None, *range(39)]


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(
        Lake(spark, str(tmp_path / "the lake"), published="staging"),
        "raw",
        "staging",
        "people",
    )


@pytest.fixture
def sink(staging):
    return staging.sink(CONFIG)


def read_history_from_catalog(spark):
    return spark.newSession().sql("SELECT * FROM people.person_history")


def test_small_loads_write_patches_until_rewrite_threshold(spark, staging, sink):
    load(staging, *[make_source_row(key, "1", day(1)) for key in KEYS])
    patch_flags = []
    for load_day, key in enumerate([None, 3, None, 50, 3], start=2):
        log_entry = load(staging, make_source_row(key, str(load_day), day(load_day)))
        patch_flags.append(sink.current().patch is not None)
        assert collect_sorted(read_history_from_catalog(spark)) == collect_sorted(
            sink.read()
        )
        assert (log_entry.row_count, log_entry.inactive) == (
            read_history_from_catalog(spark).count(),
            min(load_day - 2, 3),
        )
    assert patch_flags == [True, True, True, True, False]
    active_names_by_key = {row[0]: row[1] for row in versions(sink.read()) if row[-1]}
    assert active_names_by_key == dict.fromkeys(KEYS, "1") | {
        None: "4",
        3: "6",
        50: "5",
    }


def test_unchanged_keys_can_skip_repair_and_rewrite(spark, staging, sink, tmp_path):
    invalid_rows = [stored(key, name, day(1)) for key in KEYS for name in "AB"]
    make_history_df(
        spark, *invalid_rows, stored(1, "old", day(1), day(1))
    ).write.parquet(str(tmp_path / "old"))
    sink.adopt(str(tmp_path / "old"))
    load(
        replace(staging, flavour=replace(HARD_DELETE, mend_all_keys=False)),
        make_source_row(1, "C", day(2)),
    )
    assert collect_sorted(read_history_from_catalog(spark).where("NOT id <=> 1")) == [
        row for row in invalid_rows if row[0] != 1
    ]
    assert [
        row[1:] for row in versions(read_history_from_catalog(spark).where("id = 1"))
    ] == [
        ("A", day(1), day(1), 0),
        ("B", day(1), before(2), 0),
        ("C", day(2), OPEN_END_DATE, 1),
        ("old", day(1), day(1), 0),
    ]
    assert sink.read_all_files().count() == 5


def test_vacuum_and_consolidate_preserve_patched_table_contents(spark, staging, sink):
    load(staging, *[make_source_row(key, "A", day(1)) for key in KEYS])
    load(staging, make_source_row(1, "B", day(2)))
    expected = collect_sorted(sink.read())
    for task in (sink.vacuum, lambda: upkeep.consolidate(sink), sink.vacuum):
        task()
        assert collect_sorted(read_history_from_catalog(spark)) == expected
    assert (
        sink.current().patch is None
        and collect_sorted(sink.read_all_files()) == expected
    )


def test_catalog_read_supports_added_and_widened_columns(spark, sink):
    sink.write(create_local_df(spark, [(1, "a")], "id int, `the old` string"), "append")
    sink.write(
        create_local_df(spark, [(True, 2**40)], "new boolean, id bigint"), "append"
    )
    assert (
        read_history_from_catalog(spark).dtypes,
        collect_sorted(read_history_from_catalog(spark)),
    ) == (sink.read().dtypes, collect_sorted(sink.read()))


def test_catalog_name_conflict_raises_and_preserves_existing_view(spark, staging):
    spark.sql("CREATE VIEW default.taken AS SELECT 'theirs'")
    with pytest.raises(Exception, match="already exists"):
        staging.lake.write(spark.range(1), "staging", "default", "taken", "error")
    assert collect_sorted(spark.table("default.taken")) == [("theirs",)]


def test_vacuum_skips_folders_written_by_another_process(spark, sink, monkeypatch):
    for _ in range(2):
        sink.write(spark.range(1), "overwrite")
    monkeypatch.setattr(folders, "_made_here", set())
    assert (sink.vacuum(), len(sink.unused_folders())) == ([], 1)
