"""Data quality checks for primary keys, key hashes and row checksums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.columns import quote_identifier, quote_identifiers, parse_key_columns
from strata.functions.hashing import concat_key_hash, row_checksum
from strata.functions.rows import all_not_null, row_fingerprint
from strata.operators.spec import HistorySpec


def compute_key_statistics(source_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row of statistics on key uniqueness and how well the incremental column orders the rows.

    ``tied_keys`` counts keys whose latest rows conflict, which makes a full load ambiguous. Conflicts are
    detected by comparing the max and min fingerprint of those rows, so only one narrow row per key is shuffled.
    """
    incremental_col = F.col(quote_identifier(spec.incremental_column))
    fingerprint = F.col("_state")
    per_key_df = (
        source_df.withColumn("_state", row_fingerprint(spec.tracked(source_df.columns)))
        .groupBy(*quote_identifiers(spec.keys))
        .agg(
            F.count("*").alias("_rows"),
            F.count_if(incremental_col.isNull()).alias("_untimed_rows"),
            F.max(F.struct(incremental_col, fingerprint))["_state"].alias("_greatest"),
            F.bitwise_not(
                F.max(
                    F.struct(
                        incremental_col, F.bitwise_not(fingerprint).alias("_state")
                    )
                )["_state"]
            ).alias("_least"),
        )
    )
    return per_key_df.agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.sum(F.when(~all_not_null(spec.keys), F.col("_rows"))).alias("null_key_rows"),
        F.sum("_untimed_rows").alias("null_time_rows"),
        F.max("_rows").alias("largest_key_rows"),
        F.count_if(F.col("_greatest") != F.col("_least")).alias("tied_keys"),
    ).fillna(0)


def find_key_collisions(
    source_df: DataFrame, history_df: DataFrame, primary_key: str
) -> DataFrame:
    """Return distinct composite keys that share a ``concat_key_hash``, with their row counts in both tables."""
    keys = parse_key_columns(primary_key)
    keys_df = source_df.select(
        *quote_identifiers(keys), F.lit(True).alias("_is_raw")
    ).union(history_df.select(*quote_identifiers(keys), F.lit(False)))
    key_counts_df = (
        keys_df.where(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.count_if("_is_raw").alias("raw_rows"),
            F.count_if(~F.col("_is_raw")).alias("stored_rows"),
        )
    )
    collisions_df = _find_collisions(
        key_counts_df,
        concat_key_hash(primary_key).alias("primary_key"),
        ["primary_key"],
        "sharing_keys",
    )
    return collisions_df.select(
        *quote_identifiers(keys),
        "primary_key",
        "sharing_keys",
        "raw_rows",
        "stored_rows"
    )


def find_checksum_collisions(
    source_df: DataFrame, history_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return distinct versions of a key that share a ``row_checksum``, which would hide the change between them."""
    tracked_columns = spec.tracked(history_df.columns)
    versions_df = (
        source_df.select(*quote_identifiers(tracked_columns))
        .union(history_df.select(*quote_identifiers(tracked_columns)))
        .distinct()
    )
    checksum = row_checksum(tracked_columns).alias("row_check_sum")
    return _find_collisions(
        versions_df, checksum, [*spec.keys, "row_check_sum"], "sharing_states"
    )


def _find_collisions(
    df: DataFrame, hash_col: Column, group_columns: Sequence[str], size_column: str
) -> DataFrame:
    """Add ``hash_col`` and return the rows whose group has more than one row, along with the group size.

    The input rows are distinct, so group size is bounded by the number of ways to split one string into columns.
    """
    group_size = F.count("*").over(
        Window.partitionBy(*quote_identifiers(group_columns))
    )
    return (
        df.select("*", hash_col)
        .withColumn(size_column, group_size)
        .where(F.col(size_column) > 1)
    )
