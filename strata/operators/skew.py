"""Reduce shuffle skew and size by detecting hot keys and separating out rows that need no shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strata.columns import quote_identifier
from strata.operators.keyed import null_safe_join

# The row count up to which a single task is faster than running extra jobs to split the work. A key is
# hot if it exceeds this and, unless the setting is configured, would also fill two average shuffle partitions.
TASK_ROWS_SETTING = "spark.strata.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Caps the number of hot keys and slices, and therefore the size of the broadcasts derived from them.
MAX_SLICES = 32_768
# The maximum size of the broadcast Bloom filter in 64-bit words, regardless of how many keys change.
FILTER_WORDS = 2**21

_SAMPLES_PER_HOT_KEY = 50
_SLICES_OF_SMALLEST_HOT_KEY = 8
_MAX_SLICES_PER_PARTITION = 8
# With more keys per word than this, the Bloom filter's false positive rate would exceed 40%.
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class SkewProfile:
    """The hot keys for a set of key columns. They affect only how rows are partitioned, never the result.

    Attributes:
        key_hash: the SQL expression that hashes a row's key.
        hot: the hashes of the hot keys.
        slices: the number of tasks needed for the rows of all hot keys.
    """

    keys: tuple[str, ...]
    key_hash: str
    hot: tuple[int, ...] = ()
    slices: int = 0

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into regular-key and hot-key rows. The latter is ``None`` if there are no hot keys."""
        if not self.hot:
            return rows, None
        # Use one SQL expression, since ``Column.isin`` would call the JVM once for each value.
        is_hot = F.expr(
            f"{self.key_hash} IN ({', '.join(f'{value:d}L' for value in self.hot)})"
        )
        return rows.where(~is_hot), rows.where(is_hot)

    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Run a skew-aware ``null_safe_join`` against a lookup ``table`` that has at most one row per key.

        The lookup rows for hot keys, one per key, are broadcast to avoid shuffling the hot-key rows.
        """
        regular_df, hot_df = self.split(rows)
        joined_df = null_safe_join(regular_df, table, self.keys, how)
        if hot_df is None:
            return joined_df
        _, hot_lookup_df = self.split(table)
        return joined_df.union(
            null_safe_join(hot_df, F.broadcast(hot_lookup_df), self.keys, how)
        )


def measure_skew(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> SkewProfile:
    """Detect hot keys by sampling the key columns. A null key can be hot like any other.

    ``at_most`` is a known upper bound on the rows per key. Sampling is skipped if it rules out hot keys.
    """
    key_hash = _key_hash(rows, keys)
    configured_task_rows = _get_configured_task_rows(rows.sparkSession)
    task_rows = configured_task_rows or DEFAULT_TASK_ROWS
    if at_most is not None and at_most <= task_rows:
        return SkewProfile(tuple(keys), key_hash)

    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / task_rows)
    # The rollup adds the total sample count under a null hash.
    sample_counts = dict(
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
        .where(f"count > {task_rows * fraction}")
        .orderBy(F.desc("count"))
        .take(MAX_SLICES)
    )
    sample_size = sample_counts.pop(None, 0)
    num_partitions = _get_shuffle_partitions(rows.sparkSession)
    # Fewer than MAX_SLICES keys can exceed this share, so the collected top counts include all of them.
    min_share = max(1 / MAX_SLICES, 0 if configured_task_rows else 2 / num_partitions)
    threshold = max(task_rows * fraction, sample_size * min_share)
    hot_counts = {
        key: count for key, count in sample_counts.items() if count > threshold
    }
    num_slices = math.ceil(
        _SLICES_OF_SMALLEST_HOT_KEY * sum(hot_counts.values()) / threshold
    )
    return SkewProfile(
        tuple(keys),
        key_hash,
        tuple(hot_counts),
        min(num_slices, _MAX_SLICES_PER_PARTITION * num_partitions, MAX_SLICES),
    )


def should_split_by_changes(
    spark: SparkSession, stored_count: int, change_count: int
) -> bool:
    """Return whether the changes fit the Bloom filter and leave enough stored rows unchanged to justify a second scan."""
    min_unchanged_rows = max(
        stored_count / 2, _get_configured_task_rows(spark) or DEFAULT_TASK_ROWS
    )
    return change_count <= min(
        stored_count - min_unchanged_rows, FILTER_WORDS * _MAX_KEYS_PER_WORD
    )


def split_by_changed_keys(
    stored_df: DataFrame,
    stored_count: int,
    changes_df: DataFrame,
    change_count: int,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those whose key may be in ``changes_df`` and the rest, which need no shuffle.

    The changed keys go into a Bloom filter: a table of 64-bit words, where each key sets two bits in one word.
    If ``should_split_by_changes`` is false, all rows are treated as possibly changed.
    """
    if not should_split_by_changes(stored_df.sparkSession, stored_count, change_count):
        return stored_df, stored_df.where("false")
    key_hash = _key_hash(stored_df, keys)
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bit_mask = f"(1L << int({key_hash} >>> 58)) | (1L << int(({key_hash} >>> 52) & 63))"
    bloom_filter_df = F.broadcast(
        changes_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    matches_filter = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return stored_df.join(bloom_filter_df, matches_filter, "left_semi"), stored_df.join(
        bloom_filter_df, matches_filter, "left_anti"
    )


def _get_configured_task_rows(spark: SparkSession) -> int | None:
    configured = spark.conf.get(TASK_ROWS_SETTING, None)
    return int(configured) if configured else None


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes the key consistently across DataFrames with different key types.

    The keys are cast first, since equal int and bigint values would otherwise hash differently.
    """
    data_types = [rows.schema[name].dataType for name in keys]
    cast_types = [
        "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()
        for data_type in data_types
    ]
    return f"xxhash64({', '.join(f'try_cast({quote_identifier(name)} AS {cast_type})' for name, cast_type in zip(keys, cast_types))})"
