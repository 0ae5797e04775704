"""Check physical plan properties that matter at scale, such as shuffle counts and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrame

from strata.columns import EFFECTIVE_TO, LOADED_AT, EFFECTIVE_FROM
from strata.operators import rebuild, snapshots
from strata.operators.marks import Feed, Marks
from strata.operators.scd2 import build_initial_versions, merge_versions
from strata.quality.history import find_version_violations
from strata.session import materialize
from tests.people import (
    SPEC,
    day,
    make_history_df,
    make_source_row,
    make_source_df,
    stored,
)

WATERMARKS = Marks(loaded_at=day(2), deleted_at=day(1))


@pytest.fixture(scope="module")
def source(spark) -> DataFrame:
    return materialize(make_source_df(spark, make_source_row(1, "A", day(3))), "source")


@pytest.fixture(scope="module")
def history(spark) -> DataFrame:
    return materialize(make_history_df(spark, stored(1, "A", day(1))), "history")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_merge_pushes_down_watermarks_with_one_shuffle_and_no_join(
    source, history, plan_of
):
    deletes = Feed.at(source, WATERMARKS).deletes(SPEC, day(31))
    plan = plan_of(
        merge_versions(
            history, source.where(WATERMARKS.is_pending()), deletes, SPEC, day(31)
        )
    )
    assert f"GreaterThan({LOADED_AT},2024-01-02T00:00)" in plan
    assert "GreaterThan(deleted_at,2024-01-01T00:00)" in plan
    assert "ReadSchema: struct<id:bigint,deleted_at:timestamp_ntz>" in plan
    assert not [
        name
        for name in parse_plan_operators(plan)
        if "Join" in name or "Python" in name
    ]
    assert parse_plan_operators(plan).count("Exchange") == 1


def test_initial_load_partially_aggregates_before_single_shuffle(source, plan_of):
    plan = plan_of(build_initial_versions(source, SPEC, day(31)))
    assert "partial_max" in plan and parse_plan_operators(plan).count("Exchange") == 1


def test_deduplication_and_versioning_share_one_shuffle(source, history, plan_of):
    results = [
        rebuild.backfill(source, SPEC, day(31))[0],
        rebuild.repair(history, SPEC, day(31))[0],
        rebuild.roll_back(history, SPEC, day(9)),
        rebuild.compact_history(history, SPEC, ["name"]),
        find_version_violations(history, SPEC, day(31)),
    ]
    assert [parse_plan_operators(plan_of(df)).count("Exchange") for df in results] == [
        1
    ] * len(results)


def test_snapshot_pushes_down_both_effective_date_filters(history, plan_of):
    plan = plan_of(snapshots.as_of(history, SPEC, day(5)))
    assert f"LessThanOrEqual({EFFECTIVE_FROM},2024-01-05T00:00)" in plan
    assert f"GreaterThan({EFFECTIVE_TO},2024-01-04T23:59)" in plan
