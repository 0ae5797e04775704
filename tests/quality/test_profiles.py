"""Tests for profiling estimates and suggested settings on generated data whose cardinality makes sketches inexact."""

import pytest

from strata.columns import LOADED_AT, SOURCE_NAME
from strata.quality import profiles
from strata.quality.suggestion import suggest_settings
from strata.session import create_local_df
from tests.people import SPEC, day, collect_sorted

ROW_COUNT = 600_000
START_TIMESTAMP_SQL = "TIMESTAMP_NTZ '2024-01-30'"


def test_finds_frequent_values_in_long_tail_distribution(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 300 IN (1, 2, 4) THEN -1 WHEN id % 300 = 5 THEN -2 ELSE id END"
    df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(f"{value_expr} AS id")
    assert collect_sorted(profiles.find_frequent_values(df, ["id"], 0.01)) == [
        ("id", "-1", pytest.approx(ROW_COUNT / 100, abs=ROW_COUNT / 1000))
    ]


def test_recurring_keys_are_counted_once_per_period(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        f"'a' AS {SOURCE_NAME}",
        f"{START_TIMESTAMP_SQL} + INTERVAL 1 DAY * (id % 4) AS {LOADED_AT}",
        "if(id % 4 = 3, NULL, id DIV 4) AS id",
    )
    estimates = [
        row[-1] for row in collect_sorted(profiles.estimate_keys_per_period(df, SPEC))
    ]
    overall = [ROW_COUNT / 4]
    daily = [ROW_COUNT / 4] * 3 + [0]
    monthly = [ROW_COUNT / 4] * 2
    assert estimates == pytest.approx(overall + daily + monthly, rel=0.03)


def test_lag_percentiles_include_negative_lags(spark):
    df = spark.range(-1_000, ROW_COUNT - 1_000).selectExpr(
        f"{START_TIMESTAMP_SQL} - INTERVAL 1 SECOND * id AS changed",
        f"{START_TIMESTAMP_SQL} AS {LOADED_AT}",
        f"'a' AS {SOURCE_NAME}",
    )
    expected = [quantile * ROW_COUNT - 1_000 for quantile in (0.5, 0.9, 0.99)]
    assert list(profiles.estimate_ingest_lag(df, SPEC).first()[-3:]) == pytest.approx(
        expected, abs=ROW_COUNT / 1000
    )


def test_suggests_composite_key_despite_key_skew(spark):
    records_df = spark.range(6_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 1500) AS record",
        "if(id < 1500, 0, id DIV 100) AS load",
    )
    df = records_df.selectExpr(
        "string(pmod(hash(id), 7)) AS colour",
        "record DIV 40 AS shop",
        "if(id % 97 = 0, NULL, string(record % 40)) AS shelf",
        "pmod(hash(id, 1), 100000) AS amount",
        "DATE '1980-01-01' + int(record) AS opened_on",
        f"if(id % 50 = 0, 'n/a', string({START_TIMESTAMP_SQL} + INTERVAL 1 DAY * load - INTERVAL 1 HOUR)) AS touched",
        f"if(id % 41 = 0, {START_TIMESTAMP_SQL}, TIMESTAMP_NTZ '9999-12-01') AS gone",
        f"{START_TIMESTAMP_SQL} + INTERVAL 1 DAY * load AS {LOADED_AT}",
    )
    suggestion = suggest_settings(df)
    assert (
        suggestion.primary_key,
        suggestion.incremental_column,
        suggestion.hard_delete_column,
    ) == ("shop|shelf", "touched", "gone")


def make_extracts_df(spark, n_records: int, *column_exprs: str):
    """Build a DataFrame of six full extracts with a unique payload in each row."""
    df = spark.range(6 * n_records).selectExpr(
        "id", f"id % {n_records} AS record", f"id DIV {n_records} AS load"
    )
    return df.selectExpr(
        *column_exprs,
        "double(id) AS payload",
        f"{START_TIMESTAMP_SQL} + INTERVAL 1 DAY * load AS {LOADED_AT}",
    )


def test_finds_low_cardinality_key_column_among_many_columns(spark):
    noise_exprs = [f"pmod(hash(id, {i}), {20 * i}) AS noise_{i}" for i in range(1, 11)]
    df = make_extracts_df(
        spark, 600, *noise_exprs, "record % 2 AS site", "record DIV 2 AS item"
    )
    assert suggest_settings(df).primary_key == "site|item"


def test_finds_four_column_composite_key(spark):
    key_exprs = [f"record DIV {5**i} % 5 AS {name}" for i, name in enumerate("abcd")]
    assert (
        suggest_settings(
            make_extracts_df(spark, 625, "pmod(hash(id), 50) AS noise", *key_exprs)
        ).primary_key
        == "a|b|c|d"
    )


def test_finds_key_column_that_is_constant_in_largest_load(spark):
    multi_site_df = make_extracts_df(
        spark, 1_000, "record % 2 AS site", "record DIV 2 AS item"
    )
    single_site_df = spark.range(1_001).selectExpr(
        "0L", "id", "-double(id)", f"{START_TIMESTAMP_SQL} - INTERVAL 1 DAY"
    )
    assert (
        suggest_settings(multi_site_df.union(single_site_df)).primary_key == "site|item"
    )


def test_key_uniqueness_penalizes_conflicts_but_not_exact_duplicates(
    spark, either_slicing
):
    clean_rows = [(key, 1.0, day(load_day)) for key in range(20) for load_day in (1, 2)]
    duplicate_rows = [(0, 1.0, day(2))] * 5 + [(None, 1.0, day(2))] * 2
    conflicting_rows = [
        (1, 1.0, day(2)),
        (1, 2.0, day(2)),
        (1, 2.0, day(2)),
        (2, None, day(1)),
    ]
    df = create_local_df(
        spark,
        clean_rows + duplicate_rows + conflicting_rows,
        f"id bigint, payload double, {LOADED_AT} timestamp_ntz",
    )
    suggestion = suggest_settings(df)
    assert (suggestion.primary_key, suggestion.key_recurrence) == ("id", 1.0)
    assert suggestion.key_uniqueness == pytest.approx(
        (18 + 1 / 5 + 1 / 3) / 20, rel=1e-12
    )


def test_candidate_key_values_are_shuffled_once(spark, monkeypatch, capsys):
    extracts_df = make_extracts_df(spark, 100, "record")
    original_collect = type(extracts_df).collect
    monkeypatch.setattr(
        type(extracts_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    assert suggest_settings(extracts_df).primary_key == "record"
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "_value" in line
    ]
    assert len(shuffles) == 1
