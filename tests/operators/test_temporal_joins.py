"""Check temporal joins against brute-force results, including keys with many overlapping versions."""

import random

from strata.operators.snapshots import as_of
from strata.operators.temporal_joins import join_version_as_of, join_overlapping_periods
from strata.session import create_local_df
from tests.people import SPEC, before, day, make_history_df, collect_sorted, stored


def generate_irregular_versions(seed: int, count: int) -> list[tuple]:
    """Generate (name, start, end) tuples for versions that nest, overlap, leave gaps or end before they start."""
    rng = random.Random(seed)
    intervals = [
        (start, start + rng.choice([-3, 0, 2, 9, 150]))
        for start in rng.sample(range(900), count)
    ]
    return [
        (f"v{start}", day(1, minutes=start), day(1, minutes=end))
        for start, end in intervals
    ]


def test_as_of_assigns_one_minute_gap_to_earlier_version(spark):
    history_df = make_history_df(
        spark,
        stored(1, "A", day(1), before(2)),
        stored(1, "B", day(2)),
        stored(2, "undated", None),
    )
    timestamps = [day(1, microseconds=-1), day(1), day(2, microseconds=-1), day(2)]
    assert [
        [row.name for row in as_of(history_df, SPEC, timestamp).collect()]
        for timestamp in timestamps
    ] == [[], ["A"], ["A"], ["B"]]


def test_as_of_join_selects_effective_version_with_latest_start(spark, either_slicing):
    versions = generate_irregular_versions(1, 60)
    timestamps = [day(1, minutes=minute) for minute in range(0, 1100, 3)]
    history_df = make_history_df(
        spark, *[stored(1, *version) for version in versions * 2]
    )
    facts_df = create_local_df(
        spark,
        [(1, timestamp) for timestamp in timestamps],
        "id bigint, at timestamp_ntz",
    )

    def get_name_as_of(timestamp) -> str | None:
        candidates = [
            (start, name)
            for name, start, end in versions
            if start <= timestamp < end + SPEC.gap
        ]
        return max(candidates)[1] if candidates else None

    result_df = join_version_as_of(facts_df, history_df, SPEC, "at", {"name": "name"})
    assert collect_sorted(result_df) == [
        (1, timestamp, get_name_as_of(timestamp)) for timestamp in timestamps
    ]


def test_overlap_join_avoids_cross_product_of_equal_open_versions(spark):
    starts = [day(1, minutes=minute) for minute in range(60_000)]
    left_df, right_df = (
        make_history_df(spark, *[stored(1, "A", start) for start in starts[side::2]])
        for side in (0, 1)
    )
    result_df = join_overlapping_periods(
        left_df, right_df.withColumnRenamed("name", "other"), SPEC, ["name"], ["other"]
    )
    assert collect_sorted(result_df) == [
        (1, "A", "A", start, None) for start in starts[1:]
    ]


def test_overlap_join_matches_brute_force_for_key_with_many_versions(
    spark, either_slicing
):
    left_versions = generate_irregular_versions(2, 120)
    right_versions = generate_irregular_versions(3, 300)
    left_df, right_df = (
        make_history_df(spark, *[stored(1, *version) for version in side])
        for side in (left_versions, right_versions)
    )
    pairs = [
        (1, a[0], b[0], max(a[1], b[1]), min(a[2], b[2]) + SPEC.gap)
        for a in left_versions
        for b in right_versions
    ]
    result_df = join_overlapping_periods(
        left_df, right_df.withColumnRenamed("name", "other"), SPEC, ["name"], ["other"]
    )
    assert collect_sorted(result_df) == sorted(
        pair for pair in pairs if pair[3] < pair[4]
    )
