"""Temporal joins.

A key join with a range condition compares every row of a key with every version of that key, which
is quadratic for hot keys. These joins sort each key's timeline instead, so their cost scales with
the size of their input and output.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.columns import (
    LOADED_AT,
    EFFECTIVE_FROM,
    quote_identifier,
    quote_identifiers,
    unique,
    columns_through_last,
)
from strata.functions.rows import all_not_null, is_active, packed
from strata.functions.times import OPEN_END, timestamp_literal
from strata.operators.keyed import get_top_row_per_key, stack
from strata.operators.ordering import (
    lead_value,
    key_max,
    last_non_null,
    order_by_key,
    running_count,
    running_sum,
)
from strata.operators.skew import measure_skew
from strata.operators.snapshots import valid_until_exclusive
from strata.operators.spec import HistorySpec
from strata.session import materialize

# Matches are collected and looked up in buckets of at most this size, to limit non-matching candidates per version.
_MATCHES_PER_RUN = 32
# Spark estimates an exploded DataFrame's size from its input, and might otherwise broadcast a very large one.
_SORT_MERGE_HINT = "merge"


def join_version_as_of(
    facts: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    time_column: str,
    attributes: Mapping[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Enrich each fact with the ``attributes`` (output name to history column) of the version valid at its timestamp.

    Key columns must have the same names in both inputs. If several versions are valid, the one with
    the latest start is used. If none is, the attributes are null. No fact is dropped or duplicated.
    ``sized_by`` is an optional DataFrame with roughly the same keys as the facts that is cheaper to sample.
    """
    keys = quote_identifiers(spec.keys)
    observation = Observation()
    versions = _rank_versions(history, spec, unique(attributes.values()))
    versions = versions.observe(
        observation, F.count_if("_outlasts_next").alias("enclosing")
    )
    versions = materialize(versions, "versions")
    enclosing = versions.where("_outlasts_next")
    enclosing_count = observation.get.get("enclosing", 0)
    timeline = stack(
        versions.where("_is_visible").selectExpr(*keys, "_start AS _at", "_version"),
        _resolve_versions_at_boundaries(
            enclosing.where(F.lit(enclosing_count > 0)), spec, enclosing_count
        ),
        facts.select(
            *keys,
            F.col(quote_identifier(time_column)).alias("_at"),
            packed(facts.columns).alias("_fact"),
        ),
    ).selectExpr("*", "_fact IS NOT NULL AS _is_fact")

    fact_keys = (facts if sized_by is None else sized_by).select(*keys)
    skew = measure_skew(fact_keys.union(versions.select(*keys)), spec.keys)
    matched_version = F.expr("if(_at < _last._until, _last, _around._version)")
    return (
        order_by_key(timeline, spec.keys, ["_at", "_is_fact"], skew=skew)
        .annotate(
            _last=last_non_null(F.col("_version")),
            _around=last_non_null(F.col("_best")),
        )
        .rows()
        .where("_is_fact")
        .select(
            "_fact.*",
            *[
                matched_version[source].alias(name)
                for name, source in attributes.items()
            ],
        )
    )


def join_current_version(
    facts: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    attributes: Mapping[str, str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_version_as_of``, but with the ``attributes`` of each key's active version."""
    ranking_columns = _get_ranking_columns(history, spec, attributes.values())
    active = history.where(is_active() & all_not_null(spec.keys)).select(
        *quote_identifiers(ranking_columns)
    )
    current = get_top_row_per_key(active, spec.keys, ranking_columns)
    attribute_columns = [
        F.col(quote_identifier(source)).alias(name)
        for name, source in attributes.items()
    ]
    skew = measure_skew(facts if sized_by is None else sized_by, spec.keys)
    return skew.lookup(
        facts, current.select(*quote_identifiers(spec.keys), *attribute_columns)
    )


def join_overlapping_periods(
    left: DataFrame,
    right: DataFrame,
    spec: HistorySpec,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
) -> DataFrame:
    """Return the distinct periods in which versions of ``left`` and ``right`` overlap for the same ``spec.keys``.

    The result has the keys, both sides' columns, ``period_start`` and ``period_until`` (null if open-ended).

    Two versions overlap if and only if one starts while the other is valid. With each side's starts
    indexed along the key's timeline, a version's matches are therefore an index range on the other side.
    Versions that differ only in their start produce the same period for a later match, so they share one lookup.
    """
    keys = quote_identifiers(spec.keys)
    intervals = stack(
        _pack_intervals(left, spec, left_columns, "_left"),
        _pack_intervals(right, spec, right_columns, "_right"),
    )
    indexed = materialize(_index_interval_starts(intervals, spec), "spans")

    def bucket_id(index_column: str) -> Column:
        return F.floor(F.col(index_column) / _MATCHES_PER_RUN)

    is_left = F.col("_left").isNotNull()
    version = packed(indexed.columns)
    buckets = indexed.groupBy(
        *keys, is_left.alias("_side"), bucket_id("_number").alias("_run")
    )
    grouped = indexed.where("_first_partner <= _last_partner").groupBy(
        *keys, "_left", "_right", "_until"
    )
    match_ranges = grouped.agg(
        F.min("_first_partner").alias("_first_partner"),
        F.max("_last_partner").alias("_last_partner"),
    )
    probe_rows = match_ranges.select(
        *keys,
        (~is_left).alias("_side"),
        F.explode(
            F.sequence(bucket_id("_first_partner"), bucket_id("_last_partner"))
        ).alias("_run"),
        packed(match_ranges.columns).alias("_holding"),
    )
    period_end = F.least("_holding._until", "_starting._until")
    return (
        measure_skew(probe_rows, [*spec.keys, "_side", "_run"])
        .lookup(
            probe_rows,
            buckets.agg(F.collect_list(version).alias("_members")).hint(
                _SORT_MERGE_HINT
            ),
            "inner",
        )
        .withColumn("_starting", F.explode("_members"))
        .where(
            "_starting._number BETWEEN _holding._first_partner AND _holding._last_partner"
        )
        .select(
            *keys,
            *[
                F.coalesce("_holding._left", "_starting._left")[name].alias(name)
                for name in left_columns
            ],
            *[
                F.coalesce("_holding._right", "_starting._right")[name].alias(name)
                for name in right_columns
            ],
            F.col("_starting._start").alias("period_start"),
            F.when(
                period_end != timestamp_literal(OPEN_END + spec.gap), period_end
            ).alias("period_until"),
        )
        .distinct()
    )


def _get_ranking_columns(
    history: DataFrame, spec: HistorySpec, attributes: Iterable[str]
) -> list[str]:
    """Return the key columns and the sort columns that determine which version supplies the ``attributes``."""
    return columns_through_last(
        [*spec.keys, EFFECTIVE_FROM, LOADED_AT, *history.columns],
        [EFFECTIVE_FROM, *attributes],
    )


def _get_validity_intervals(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return rows with non-null keys and a non-empty validity interval ``[_start, _until)``."""
    intervals = history.withColumns(
        {"_start": F.col(EFFECTIVE_FROM), "_until": valid_until_exclusive(spec)}
    )
    return intervals.where(
        all_not_null(spec.keys) & (F.col("_start") < F.col("_until"))
    )


def _rank_versions(
    history: DataFrame, spec: HistorySpec, attributes: Sequence[str]
) -> DataFrame:
    """Project each version to a struct whose first field is its rank, and compare it with the next-ranked version.

    Once the version with the latest start has ended, an earlier one can only be valid if it is flagged
    ``_outlasts_next``. A consistent history has no such versions.
    """
    ordered = order_by_key(
        _get_validity_intervals(history, spec),
        spec.keys,
        _get_ranking_columns(history, spec, attributes),
    )
    versions = ordered.annotate(
        _rank=running_count(), _next=lead_value(packed(["_start", "_until"]))
    ).rows()
    return versions.withColumn(
        "_version", packed(["_rank", "_until", *attributes])
    ).selectExpr(
        *quote_identifiers(spec.keys),
        "_start",
        "_version",
        "_next IS NULL OR _next._start > _start AS _is_visible",
        "_until > _next._until AS _outlasts_next",
    )


def _resolve_versions_at_boundaries(
    versions: DataFrame, spec: HistorySpec, version_count: int
) -> DataFrame:
    """At each version start or end, return the highest-ranked version valid from that point as ``_best``.

    Each key's boundaries are indexed, so a version covers a range of indexes. As in a segment tree, each
    range is split into aligned blocks of size 1, 2, 4, ..., and a boundary looks up the one block of each
    size that contains it. This avoids pairwise comparisons, even if all versions of a key overlap.
    """
    keys = quote_identifiers(spec.keys)
    skew = measure_skew(versions, spec.keys, at_most=version_count)
    boundaries = versions.selectExpr(
        *keys, "_version", "explode(array(_start, _version._until)) AS _at"
    )
    boundaries = (
        order_by_key(boundaries, spec.keys, ["_at", "_version"], skew=skew)
        .annotate(_edge=running_count())
        .rows()
    )
    boundaries = materialize(boundaries, "edges") if version_count else boundaries
    top_version_per_block = (
        boundaries.groupBy(*keys, "_version")
        .agg(F.min("_edge").alias("_from"), F.max("_edge").alias("_to"))
        .selectExpr("*", _explode_levels_sql("_to - _from"))
        .selectExpr(
            "*",
            "-shiftright(-_from, _level) AS _first",
            "shiftright(_to, _level) - 1 AS _last",
        )
        .where("_first <= _last")
        .selectExpr("*", "explode(array(_first, _last)) AS _block")
        # A block whose sibling is also in the range is covered at the next level.
        .where("(_block ^ 1) NOT BETWEEN _first AND _last")
        .groupBy(*keys, "_level", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    boundary_blocks = (
        boundaries.groupBy(*keys, "_at")
        .agg(F.max("_edge").alias("_edge"))
        .selectExpr("*", _explode_levels_sql("_edge"))
        .selectExpr(*keys, "_at", "_level", "shiftright(_edge, _level) AS _block")
    )
    return (
        measure_skew(
            boundary_blocks, [*spec.keys, "_level", "_block"], at_most=version_count
        )
        .lookup(boundary_blocks, top_version_per_block.hint(_SORT_MERGE_HINT))
        .groupBy(*keys, "_at")
        .agg(F.struct(F.max("_version").alias("_version")).alias("_best"))
    )


def _explode_levels_sql(size: str) -> str:
    """Return SQL that generates one row per ``_level`` whose block size, ``2 ** _level``, is at most ``size``."""
    return f"explode(sequence(0, length(bin({size})) - 1)) AS _level"


def _pack_intervals(
    history: DataFrame, spec: HistorySpec, columns: Sequence[str], side: str
) -> DataFrame:
    return _get_validity_intervals(history, spec).select(
        *quote_identifiers(spec.keys), "_start", "_until", packed(columns).alias(side)
    )


def _index_interval_starts(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each distinct interval with its start index on its own side (``_number``) and its matches' index range.

    Keys that appear on only one side are dropped.
    """

    def get_distinct_boundaries(df: DataFrame) -> DataFrame:
        return df.distinct().selectExpr(
            "*", "stack(2, _start, true, _until, false) AS (_at, _is_start)"
        )

    is_start = F.col("_is_start")
    is_left = F.col("_left").isNotNull()
    boundaries = order_by_key(
        intervals,
        spec.keys,
        ["_at", "_is_start", *intervals.columns],
        get_distinct_boundaries,
    ).annotate(
        _lefts=running_sum((is_start & is_left).cast("int")),
        _rights=running_sum((is_start & ~is_left).cast("int")),
        _has_left=key_max(is_left),
        _has_right=key_max(~is_left),
    )
    own_side_starts = F.when(is_left, F.col("_lefts")).otherwise(F.col("_rights"))
    other_side_starts = F.when(is_left, F.col("_rights")).otherwise(F.col("_lefts"))
    by_interval = (
        boundaries.rows()
        .where("_has_left AND _has_right")
        .groupBy(*quote_identifiers(intervals.columns))
    )
    return by_interval.agg(
        F.min(own_side_starts).alias("_number"),
        (F.min(other_side_starts) + 1).alias("_first_partner"),
        F.max(other_side_starts).alias("_last_partner"),
    )
