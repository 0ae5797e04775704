"""Suggest load settings for a raw table by profiling its data."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from strata.columns import (
    LOADED_AT,
    SOFT_DELETE_FLAG,
    get_business_columns,
    quote_identifiers,
    without,
)
from strata.functions.rows import all_not_null, row_fingerprint
from strata.functions.times import OPEN_END, timestamp_literal, column_as_timestamp
from strata.operators.keyed import stack
from strata.operators.skew import measure_skew, split_by_changed_keys
from strata.session import materialize

SUGGESTION_SCHEMA = (
    "primary_key string, incremental_column string, hard_delete_column string, has_soft_deletes boolean, "
    "key_uniqueness double, key_recurrence double"
)

_TIME_TYPES = (TimestampType, TimestampNTZType, DateType, StringType)
_KEY_TYPES = (IntegralType, StringType, DateType)
# Raw data is dirty, so a condition only has to hold for this fraction of the rows.
_MAJORITY_THRESHOLD = 0.8
_MIN_UNIQUENESS = 0.9
# If most rows have a key value that never recurs, the table is an append-only fact table with no key.
_MIN_RECURRENCE = 0.5
# A keyed source is expected to have delivered at least this fraction of its keys in a single load.
_MIN_COVERAGE = 0.2
# Prefer a single-column key despite some dirty data: a composite key must score clearly higher,
# while a longer composite key only has to score slightly higher than a shorter one.
_COMPOSITE_DISCOUNT = 0.95
_PART_DISCOUNT = 0.999
# Limits the query plan size; remaining candidate keys are evaluated in additional passes.
_KEYS_PER_PASS = 128
# Each row explodes into one entry per candidate key in a pass. A task can aggregate this many in memory.
_ENTRIES_PER_TASK = 1_000_000
# Above this many tasks, Spark sorts shuffle output and may spill; remaining keys go into additional passes.
_TASKS_PER_PASS = 200


@dataclass(frozen=True)
class SuggestedSettings:
    """Suggested load settings, with the metrics that support the key.

    Attributes:
        key_uniqueness: the fraction of a key value's rows with no conflicting row in the same load, averaged over
            all key values. A hot key therefore counts once, regardless of its row count.
        key_recurrence: the fraction of key values in loads other than the largest that also occur in another load.
    """

    primary_key: str | None
    incremental_column: str
    hard_delete_column: str | None
    has_soft_deletes: bool
    key_uniqueness: float | None
    key_recurrence: float | None


CandidateKey = tuple[str, ...]


@dataclass(frozen=True)
class _KeyMetrics:
    """Metrics for a candidate key across all loads.

    ``values`` counts distinct key values and ``sightings`` counts distinct (value, load) pairs. The rest are ratios.
    """

    values: int
    sightings: int
    uniqueness: float
    recurrence: float
    coverage: float

    @property
    def is_credible(self) -> bool:
        is_stable = (
            self.recurrence >= _MIN_RECURRENCE and self.coverage >= _MIN_COVERAGE
        )
        return is_stable and self.uniqueness >= _MIN_UNIQUENESS


def suggest_settings(source_df: DataFrame) -> SuggestedSettings:
    """Suggest the primary key, incremental column and delete column of a raw table, for manual review.

    * The delete column is a timestamp that is mostly null or far-future, with at least one far-future value.
    * The incremental column is the timestamp that most closely precedes the load time, or else the load time itself.
    * The key is unique within a load and stable across loads.
    """
    columns = get_business_columns(source_df.columns)
    stats = _compute_column_stats(source_df, columns)
    delete_column = next(
        (name for name in columns if _is_delete_time(stats[name])), None
    )
    time_columns = [
        name
        for name in without(columns, [delete_column])
        if stats[name].past >= _MAJORITY_THRESHOLD
    ]
    incremental_column = min(
        time_columns, key=lambda name: stats[name].lag, default=LOADED_AT
    )

    candidate_columns = [
        name
        for name in without(columns, [delete_column, *time_columns])
        if isinstance(source_df.schema[name].dataType, _KEY_TYPES)
        and stats[name].filled >= _MAJORITY_THRESHOLD
    ]
    key, *key_metrics = _find_best_key(
        source_df, candidate_columns, without(columns, [delete_column])
    )
    return SuggestedSettings(
        key,
        incremental_column,
        delete_column,
        SOFT_DELETE_FLAG in source_df.columns,
        *key_metrics,
    )


def _compute_column_stats(source_df: DataFrame, columns: Sequence[str]) -> Row:
    """Return a row with one struct of statistics per column.

    ``filled``, ``never`` and ``past`` are the fractions of values that are non-null, at or after ``OPEN_END``,
    and at or before the load time. ``lag`` is the mean absolute difference from the load time.
    """

    def build_stats_struct(name: str) -> Column:
        is_time_type = isinstance(source_df.schema[name].dataType, _TIME_TYPES)
        timestamp = (
            column_as_timestamp(source_df, name)
            if is_time_type
            else F.lit(None).cast("timestamp_ntz")
        )
        conditions = {
            "filled": all_not_null([name]),
            "never": timestamp >= timestamp_literal(OPEN_END),
            "past": timestamp <= F.col(LOADED_AT),
        }
        ratios = [
            (F.count_if(condition) / F.greatest(F.count("*"), F.lit(1))).alias(stat)
            for stat, condition in conditions.items()
        ]
        return F.struct(
            *ratios,
            F.avg(F.abs(F.col(LOADED_AT) - timestamp).cast("bigint")).alias("lag"),
        ).alias(name)

    return source_df.agg(*map(build_stats_struct, columns)).first()


def _is_delete_time(stats: Row) -> bool:
    return stats.never > 0 and stats.never + 1 - stats.filled >= _MAJORITY_THRESHOLD


def _find_best_key(
    source_df: DataFrame,
    candidate_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> tuple:
    """Return the best key's ``primary_key`` setting, uniqueness and recurrence, or all ``None`` if no key qualifies.

    A missing key column merges distinct records, which lowers uniqueness. An extra attribute column creates a new
    key value whenever it changes, which lowers recurrence. The level-wise search extends candidates by one column
    at a time and evaluates them on all loads, until another column no longer improves on the best qualifying key.
    """
    loads_df = source_df.groupBy(
        F.col(LOADED_AT).cast("timestamp_ntz").alias("time")
    ).agg(F.count("*").alias("rows"))
    largest_load = loads_df.orderBy(F.desc("rows"), "time").first()
    if largest_load is None or not candidate_columns:
        return None, None, None
    in_largest_load = F.col(LOADED_AT) == timestamp_literal(largest_load.time)
    row_count = source_df.count()
    combined_df = stack(
        source_df.select(*quote_identifiers(candidate_columns), LOADED_AT),
        _count_duplicate_rows(source_df, row_count, candidate_columns, tracked_columns),
    )
    keys_per_pass = max(
        1, min(_KEYS_PER_PASS, _TASKS_PER_PASS * _ENTRIES_PER_TASK // row_count)
    )

    metrics_by_key: dict[CandidateKey, _KeyMetrics] = {}
    best_key, candidates = None, [(name,) for name in candidate_columns]

    def score_key(key: CandidateKey) -> float:
        """Score a key, squaring uniqueness because merging distinct records is worse than splitting one."""
        return (
            metrics_by_key[key].uniqueness ** 2
            * metrics_by_key[key].recurrence
            * _max_key_score(key)
        )

    def can_extend(key: CandidateKey) -> bool:
        """Return whether the key can still meet the minimum coverage and has no redundant column.

        Adding columns only increases cardinality, and a redundant column stays redundant in any longer key.
        """
        metrics = metrics_by_key[key]
        has_redundant_column = any(
            metrics_by_key[subkey].sightings == metrics.sightings
            for subkey in _get_subkeys(key)
            if subkey
        )
        return (
            metrics.values * _MIN_COVERAGE <= largest_load.rows
            and not has_redundant_column
        )

    while candidates and not (
        best_key and score_key(best_key) >= _max_key_score(candidates[0])
    ):
        for keys in batched(candidates, keys_per_pass):
            metrics_by_key |= _evaluate_keys(
                combined_df, row_count, keys, in_largest_load
            )
        candidates = [key for key in candidates if key in metrics_by_key]
        best_in_level = max(
            (key for key in candidates if metrics_by_key[key].is_credible),
            key=score_key,
            default=None,
        )
        if best_key and not (
            best_in_level and score_key(best_in_level) > score_key(best_key)
        ):
            break
        best_key, candidates = best_in_level, _generate_next_candidates(
            filter(can_extend, candidates), candidate_columns
        )
    return (
        (
            "|".join(best_key),
            metrics_by_key[best_key].uniqueness,
            metrics_by_key[best_key].recurrence,
        )
        if best_key
        else (None, None, None)
    )


def _max_key_score(key: CandidateKey) -> float:
    """Return the highest possible score for a key of this length."""
    return 1.0 if len(key) == 1 else _COMPOSITE_DISCOUNT * _PART_DISCOUNT ** len(key)


def _get_subkeys(key: CandidateKey) -> Iterable[CandidateKey]:
    return combinations(key, len(key) - 1)


def _generate_next_candidates(
    extendable_keys: Iterable[CandidateKey], candidate_columns: Sequence[str]
) -> list[CandidateKey]:
    """Return the keys with one more column whose subkeys are all extendable (Apriori candidate generation)."""
    base_keys = dict.fromkeys(extendable_keys)
    extended_keys = (
        (*key, name)
        for key in base_keys
        for name in candidate_columns[candidate_columns.index(key[-1]) + 1 :]
    )
    return [
        key
        for key in extended_keys
        if all(subkey in base_keys for subkey in _get_subkeys(key))
    ]


def _count_duplicate_rows(
    source_df: DataFrame,
    row_count: int,
    candidate_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the candidate columns, load time and extra copy count (``_surplus``) of rows duplicated within a load.

    A group of rows is identical if only one remains after subtracting the extra copies. Conflicts can therefore
    be detected from counts alone, without carrying row hashes for every candidate key.
    """
    hashed_df = source_df.select(
        *quote_identifiers(candidate_columns),
        LOADED_AT,
        row_fingerprint([*tracked_columns, LOADED_AT]).alias("_row"),
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_row").count().where("count > 1").select("_row"), "repeated"
    )
    possible_duplicates_df, _ = split_by_changed_keys(
        hashed_df, row_count, duplicate_hashes_df, duplicate_hashes_df.count(), ["_row"]
    )
    duplicate_counts_df = possible_duplicates_df.groupBy(
        *quote_identifiers(hashed_df.columns)
    ).agg((F.count("*") - 1).alias("_surplus"))
    return materialize(duplicate_counts_df.where("_surplus > 0").drop("_row"), "copies")


def _evaluate_keys(
    df: DataFrame, row_count: int, keys: Sequence[CandidateKey], in_largest_load: Column
) -> dict[CandidateKey, _KeyMetrics]:
    """Compute metrics for several candidate keys in a single pass.

    ``df`` holds ``row_count`` source rows plus the output of ``_count_duplicate_rows``. Rows with a null key column
    are ignored for that key. A single shuffle co-locates each value's entries from all loads; hot values that are
    too frequent for one task are aggregated per load instead.
    """
    key_hashes_sql = ", ".join(map(_key_hash_sql, keys))
    entries_df = (
        df.selectExpr(
            LOADED_AT,
            "_surplus",
            f"posexplode(array({key_hashes_sql})) AS (_key, _value)",
        )
        .where("_value IS NOT NULL")
        .select(LOADED_AT, "_surplus", "_value", "_key")
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count * len(keys) / _ENTRIES_PER_TASK),
    )
    unskewed_df, skewed_df = measure_skew(
        entries_df, ["_key", "_value"], at_most=row_count
    ).split(entries_df)
    value_stats_df = _aggregate_key_values(
        unskewed_df.repartition(num_partitions, "_key", "_value"), in_largest_load
    )
    if skewed_df is not None:
        value_stats_df = value_stats_df.union(
            _aggregate_key_values(skewed_df, in_largest_load)
        )
    recurrence = F.expr(
        "coalesce(try_divide(sum(_loads - 1), sum(_loads - _in_largest)), 1)"
    )
    metrics_df = value_stats_df.groupBy("_key").agg(
        F.count("*"),
        F.sum("_loads"),
        F.avg("_uniqueness"),
        recurrence,
        F.avg("_in_largest"),
    )
    return {
        keys[key_index]: _KeyMetrics(*metrics)
        for key_index, *metrics in metrics_df.collect()
    }


def _aggregate_key_values(entries_df: DataFrame, in_largest_load: Column) -> DataFrame:
    """Return each key value's load count, presence in the largest load, and fraction of conflict-free rows."""
    per_load_df = entries_df.groupBy("_key", "_value", LOADED_AT).agg(
        F.expr("count_if(_surplus IS NULL) AS _rows"),
        F.expr("coalesce(sum(_surplus), 0) AS _surplus"),
    )
    return per_load_df.groupBy("_key", "_value").agg(
        F.count("*").alias("_loads"),
        F.count_if(in_largest_load).alias("_in_largest"),
        F.expr("sum(if(_rows - _surplus = 1, _rows, 0)) / sum(_rows)").alias(
            "_uniqueness"
        ),
    )


def _key_hash_sql(key: CandidateKey) -> str:
    """Return a SQL expression that hashes the key columns, or evaluates to null if any of them is null."""
    quoted_columns = quote_identifiers(key)
    return f"if({' OR '.join(f'{name} IS NULL' for name in quoted_columns)}, NULL, xxhash64({', '.join(quoted_columns)}))"
