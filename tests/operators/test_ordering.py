"""Check that slicing a skewed key spreads its rows across tasks without changing window function results."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import ordering, skew
from strata.operators.ordering import order_by_key
from strata.operators.skew import measure_skew, split_by_changed_keys
from strata.session import create_local_df
from tests import model
from tests.compare import assert_same_rows, collect_rows
from tests.people import collect_sorted


def max_group_fraction(df: DataFrame, group_column: str) -> float:
    sizes = [row["count"] for row in df.groupBy(group_column).count().collect()]
    return max(sizes) / sum(sizes)


def test_window_functions_match_python_reference(spark, either_slicing):
    rng = random.Random(3)
    keys = [None] * 20 + [1] * 20 + list(range(2, 60))
    values = [None] * 20 + list(range(5))
    rows = [
        (rng.choice(keys), sort_value, rng.choice(values))
        for sort_value in [None, *range(200)]
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key int, at int, value int"
    )
    value_col = F.col("value")

    expected = []
    for group in model.group_rows(collect_rows(df), ["key"]).values():
        group.sort(key=lambda row: model.nulls_first_key(row["at"]))
        padded = [None, *[row["value"] for row in group], None]
        for row_number, row in enumerate(group, start=1):
            non_null = [
                value for value in padded[: row_number + 1] if value is not None
            ]
            running_values = {
                "last": non_null[-1] if non_null else None,
                "sum": sum(non_null),
                "max": model.max_non_null(non_null),
            }
            window_values = {
                "before": padded[row_number - 1],
                "after": padded[row_number + 1],
                "top": model.max_non_null(padded),
            }
            expected.append(
                row | running_values | window_values | {"place": row_number}
            )

    ordered = order_by_key(df, ["key"], ["at"]).annotate(
        before=ordering.lag_value(value_col),
        after=ordering.lead_value(value_col),
        last=ordering.last_non_null(value_col),
        sum=ordering.running_sum(F.coalesce(value_col, F.lit(0))),
        max=ordering.running_max(value_col),
        top=ordering.key_max(value_col),
        place=ordering.running_count(),
    )
    assert_same_rows(ordered.rows(), expected)


def test_lag_and_lead_skip_slices_emptied_by_filter(spark, either_slicing):
    ordered = order_by_key(
        spark.range(100).withColumn("key", F.lit("a")), ["key"], ["id"]
    )
    first_and_last = ordered.annotate(place=ordering.running_count()).where(
        F.col("place").isin(1, 100)
    )
    with_lag_lead = first_and_last.annotate(
        before=ordering.lag_value(F.col("id")), after=ordering.lead_value(F.col("id"))
    )
    assert collect_sorted(with_lag_lead.rows().select("id", "before", "after")) == [
        (0, None, 99),
        (99, 0, None),
    ]


@pytest.mark.parametrize("at", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_is_spread_across_tasks(spark, at):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(6 * skew.DEFAULT_TASK_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", f"{at} AS at"
    )
    ordered = order_by_key(df, ["key"], ["at"])
    assert ordered.whole.where("key IS NULL").isEmpty()
    assert ordered.sliced.count() == 2 * skew.DEFAULT_TASK_ROWS
    assert max_group_fraction(ordered.sliced, "_slice") < 0.3


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not measure_skew(
        spark.range(2_000_000).selectExpr("id % 1000 AS key"), ["key"]
    ).hot


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        (
            "left",
            [(None, "n")] * 9
            + [(1, "a")] * 9
            + [(2, None)] * 9
            + [(3, "c"), (4, None)],
        ),
        ("inner", [(None, "n")] * 9 + [(1, "a")] * 9 + [(3, "c")]),
        ("left_anti", [(2,)] * 9 + [(4,)]),
    ],
)
def test_lookup_matches_null_keys_and_mixed_integer_types(
    spark, either_slicing, how, expected
):
    df = create_local_df(
        spark, [(key,) for key in [None, 1, 2] * 9 + [3, 4]], "key int"
    )
    lookup_df = create_local_df(
        spark,
        [(None, "n"), (1, "a"), (3, "c"), (2**40, "far")],
        "key bigint, label string",
    )
    assert (
        collect_sorted(measure_skew(df, ["key"]).lookup(df, lookup_df, how)) == expected
    )


def test_small_change_set_affects_only_matching_rows(spark, tiny_slices):
    affected_df, unaffected_df = split_by_changed_keys(
        spark.range(100), 100, spark.range(98, 103), 5, ["id"]
    )
    assert (collect_sorted(affected_df), unaffected_df.count()) == ([(98,), (99,)], 98)


def test_undersized_filter_has_no_false_negatives(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_WORDS", 64)
    affected_df, unaffected_df = split_by_changed_keys(
        spark.range(10_000), 10_000, spark.range(1_000), 1_000, ["id"]
    )
    assert unaffected_df.where("id < 1000").isEmpty()
    assert affected_df.count() == 10_000 - unaffected_df.count() < 3_000


def test_all_rows_are_affected_when_changes_exceed_filter_capacity(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    affected_df, unaffected_df = split_by_changed_keys(
        spark.range(100), 100, spark.range(40), 40, ["id"]
    )
    assert (affected_df.count(), unaffected_df.count()) == (100, 0)
