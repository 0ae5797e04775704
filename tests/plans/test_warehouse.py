"""Tests for loading a star schema from small synthetic history tables."""

import random
import uuid

from strata import session
from strata.operators.skew import TASK_ROWS_SETTING
from strata.plans.warehouse import update_dimension, update_facts
from strata.session import create_local_df, create_tuned_session
from strata.sources.lake import Lake
from tests.people import SPEC, before, day, make_history_df, collect_sorted, stored


def feed(lake: Lake, history_rows: list[tuple], fact_rows: list[tuple]) -> list[tuple]:
    """Update the dimension and fact tables, then return each fact's ID, timestamp and dimension member name."""
    dimension = lake.table("mart", "star", "person")
    facts = lake.table("mart", "star", "visit")
    history_df = make_history_df(lake.spark, *history_rows)
    visits_df = create_local_df(lake.spark, fact_rows, "id bigint, at timestamp_ntz")
    update_dimension(dimension, history_df, SPEC, "person_key")
    update_facts(facts, visits_df, dimension, history_df, SPEC, "at", "person_key")
    return collect_sorted(
        facts.read()
        .join(dimension.read().drop("id"), "person_key")
        .select("id", "at", "name")
    )


def test_detects_new_members_and_assigns_surrogate_keys_in_one_shuffle(
    spark, lake, monkeypatch, capsys
):
    dimension = lake.table("mart", "star", "person")
    first_version = stored(1, "A", day(1))
    update_dimension(
        dimension, make_history_df(spark, first_version), SPEC, "person_key"
    )
    initial_rows = collect_sorted(dimension.read())
    original_stage = dimension.stage
    monkeypatch.setattr(
        dimension, "stage", lambda df: df.explain() or original_stage(df)
    )
    update_dimension(
        dimension,
        make_history_df(spark, first_version, *[stored(1, None, day(1))] * 2),
        SPEC,
        "person_key",
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    *existing_rows, new_row = collect_sorted(dimension.read())
    assert existing_rows == initial_rows and new_row[1:3] == (1, None)


def test_materializes_attributes_only_for_versions_with_tied_start_times(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        session, "scratch_folder", lambda *_: str(scratch_dir / uuid.uuid4().hex)
    )
    lake = Lake(
        create_tuned_session(spark, {TASK_ROWS_SETTING: "50"}), str(tmp_path / "lake")
    )
    names = [random.Random(key).randbytes(10_000).hex() for key in range(200)]
    history_rows = [
        stored(0, "z", day(1)),
        *[stored(key, name, day(1)) for key, name in enumerate(names)],
    ]
    assert feed(lake, history_rows, [(0, day(2)), (1, day(2))]) == [
        (0, day(2), "z"),
        (1, day(2), names[1]),
    ]
    assert (
        sum(path.stat().st_size for path in scratch_dir.rglob("*.parquet"))
        < sum(map(len, names)) / 10
    )


def test_dimension_lookup_handles_ties_duplicates_and_late_arriving_versions(
    lake, either_slicing
):
    history_rows = [
        *[stored(key, "plain", day(1)) for key in range(10, 40)],
        *[stored(1, "A", day(1)), stored(1, "B", day(1), before(5))],
        *[stored(2, "A", day(1), loaded=day(2)), stored(2, "B", day(1))],
        *[
            stored(4, "endless", day(1), None),
            stored(4, "startless", None),
            stored(None, "keyless", day(1)),
        ],
    ]
    visits = [
        (None, day(3)),
        (1, day(3)),
        (1, day(7)),
        (2, day(3)),
        (3, day(7)),
        (4, day(3)),
        (10, day(7)),
    ]
    expected_names = [None, "B", "A", "A", "twice", None, "plain"]
    actual = feed(lake, [*history_rows, *[stored(3, "twice", day(1))] * 2], visits)
    assert actual == [(*visit, name) for visit, name in zip(visits, expected_names)]

    late_versions = [
        *[stored(3, "twice", day(1), before(5))] * 2,
        stored(10, "tied", day(1)),
    ]
    expected_names = [None, "B", "A", "A", None, None, "tied"]
    assert feed(lake, [*history_rows, *late_versions], []) == [
        (*visit, name) for visit, name in zip(visits, expected_names)
    ]
