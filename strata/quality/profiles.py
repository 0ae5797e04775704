"""Exact and approximate profiling of raw tables. Each profile scans its table once."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.columns import LOADED_AT, SOURCE_NAME, quote_identifier, quote_identifiers
from strata.functions.rows import all_not_null, row_fingerprint
from strata.functions.times import truncate_to_month, seconds_between
from strata.operators.keyed import stack
from strata.operators.spec import HistorySpec
from strata.session import create_local_df

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_LAG_PERCENTILES = (50, 90, 99)
# A frequent-items sketch has an error below 3 / counters of the row count: here, 4% of the requested share.
_COUNTERS_PER_SHARE = 75
# Pre-merge sketches in this many groups so that no single task has to merge one from every partition.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, exact distinct count and top value frequency of each column.

    String columns also get a blank count and a maximum length.
    """
    value, count = F.col("value"), F.col("count")
    value_counts_df = (
        _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    )
    # Ensure every column appears in the result, even if the table is empty.
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    is_string = F.col("column_name").isin(
        [name for name in columns if isinstance(df.schema[name].dataType, StringType)]
    )
    return (
        stack(value_counts_df, zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.when(
                is_string, F.sum(F.when(F.trim(value) == "", count).otherwise(0))
            ).alias("blank_count"),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def estimate_keys_per_period(source_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return row counts and approximate distinct key counts per source system, by day, by month and overall.

    Only the daily HLL sketches are built from the rows; monthly and overall estimates are unions of those.
    """
    key_hash = F.when(all_not_null(spec.keys), row_fingerprint(spec.keys))
    daily_df = source_df.groupBy(
        SOURCE_NAME, F.col(LOADED_AT).cast("date").alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key_hash, HLL_PRECISION).alias("sketch"),
    )
    periods_sql = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)) AS (grain, period_start)"
    return (
        daily_df.selectExpr("*", periods_sql)
        .groupBy(SOURCE_NAME, "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_estimate"),
        )
    )


def estimate_ingest_lag(source_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return approximate percentiles of the change-to-load lag in seconds, per source system and load month."""
    lag = seconds_between(spec.change_time(source_df), F.col(LOADED_AT)).cast("double")
    percentiles = F.percentile_approx(
        lag, [p / 100 for p in _LAG_PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        source_df.where(spec.change_time(source_df).isNotNull())
        .groupBy(SOURCE_NAME, truncate_to_month(F.col(LOADED_AT)).alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                percentiles[i].alias(f"lag_p{p}")
                for i, p in enumerate(_LAG_PERCENTILES)
            ],
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of the rows, with estimated counts.

    Values down to 75% of that share may also be returned. Only sketches are shuffled, not raw values.
    """
    num_counters = math.ceil(_COUNTERS_PER_SHARE / min_share)
    threshold = 0.75 * min_share
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / min_share)})"
    return (
        _unpivot_columns(df, columns)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), F.expr(top_k_sql).alias("top"))
        .selectExpr("column_name", "rows", "inline(top) AS (key_value, rows_estimate)")
        .where(
            F.col("key_value").isNotNull()
            & (F.col("rows_estimate") >= F.col("rows") * threshold)
        )
        .drop("rows")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one (``column_name``, ``value``) row per cell, with values cast to string."""
    strings_df = df.select(
        *[F.col(quote_identifier(name)).cast("string") for name in columns]
    )
    return strings_df.unpivot([], quote_identifiers(columns), "column_name", "value")
