from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from strata.functions.hashing import concat_key_hash, row_checksum, safe_key
from strata.functions.parsing import parse_amount, parse_id, parse_timestamp
from strata.functions.rows import row_fingerprint
from strata.functions.times import (
    OPEN_END,
    timestamp_literal,
    format_timestamp,
    column_as_timestamp,
)
from strata.session import create_local_df

COLLISION_PRONE_KEYS = [
    ("W1", "23"),
    ("W12", "3"),
    ("a", None),
    (None, "a"),
    ("a", ""),
    ("a|", "b"),
    ("a", "|b"),
    (None, None),
]


def evaluate(spark, expression, values, schema="value string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


# The malformed strings are synthetic test inputs.
@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parse_id,
            {"007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "1.0", " 1", "1\n", "٣", "9" * 19, None],
        ),
        (
            parse_amount,
            {"-0.5": Decimal("-0.50"), "12": Decimal(12)},
            ["1,5", ".5", "1.", "1.234", "1e3", "1" * 11],
        ),
        (
            parse_timestamp,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "9999-12-01 00:00:00": OPEN_END,
            },
            [
                "2023-02-29 00:00:00",
                "2024-1-1 00:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parses_strictly_and_returns_null_for_malformed_input(spark, parse, good, bad):
    assert evaluate(spark, parse(F.col("value")), [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_checksum_skips_nulls_but_not_empty_strings(spark):
    rows = [("é", -5), ("", 1), (None, 1), (None, None)]
    expected = [md5(text.encode()).hexdigest() for text in ("é|-5", "|1", "1", "")]
    assert (
        evaluate(spark, row_checksum(["a", "b"]), rows, "a string, b int") == expected
    )


def test_concat_key_hash_concatenates_without_delimiter(spark):
    digest = md5(b"W123").hexdigest()
    assert evaluate(
        spark, concat_key_hash("a|b"), COLLISION_PRONE_KEYS[:3], "a string, b string"
    ) == [digest, digest, None]


def test_safe_hashes_distinguish_collision_prone_keys(spark):
    for expression in (safe_key("a|b"), row_fingerprint(["a", "b"])):
        assert len(
            set(evaluate(spark, expression, COLLISION_PRONE_KEYS, "a string, b string"))
            - {None}
        ) == len(COLLISION_PRONE_KEYS)


@pytest.mark.parametrize("key", [concat_key_hash, safe_key])
def test_single_column_key_is_not_hashed(spark, key):
    assert evaluate(spark, key("value"), [5, None], "value int") == [5, None]


def test_converts_string_date_and_numeric_columns_to_timestamps(spark):
    row = ("1970-01-02 00:00:00", date(1970, 1, 2), 86_400)
    df = create_local_df(spark, [row], "text string, day date, seconds bigint")
    assert set(
        df.select(*[column_as_timestamp(df, name) for name in df.columns]).first()
    ) == {datetime(1970, 1, 2)}


def test_formats_timestamps_with_microseconds_regardless_of_time_zone(spark):
    timestamps = [
        OPEN_END,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 120_000),
        datetime(9999, 12, 1, 1),
    ]
    formatted = evaluate(
        spark,
        format_timestamp(F.col("value")),
        [*timestamps, None],
        "value timestamp_ntz",
    )
    assert formatted == [
        *[timestamp.isoformat(" ", "microseconds") for timestamp in timestamps],
        None,
    ]


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_literal(datetime(2024, 1, 1, tzinfo=UTC))
