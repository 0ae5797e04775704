"""Incremental loading of star schema dimensions and facts from a history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import (
    EFFECTIVE_TO,
    LOADED_AT,
    EFFECTIVE_FROM,
    quote_identifier,
    quote_identifiers,
    without,
)
from strata.functions.rows import all_not_null, row_fingerprint
from strata.operators.keyed import null_safe_join, stack
from strata.operators.ordering import (
    last_non_null,
    order_by_key,
    lag_value,
    running_count,
)
from strata.operators.skew import should_split_by_changes, split_by_changed_keys
from strata.operators.spec import HistorySpec
from strata.operators.temporal_joins import join_version_as_of
from strata.session import materialize
from strata.sources.patches import Split, split_by_change
from strata.sources.tables import PART_COLUMN, Table, all_parts, retry_on_conflict

UNKNOWN_MEMBER = 0

# Surrogate keys are generated in this many independent sequences, so no single task processes all new members.
_KEY_SERIES = 1 << 16
# The fact table's state partition, which stores a hash of each business key's versions as of the last update.
_TIMELINES = "_timelines"


def update_dimension(
    dimension: Table, history_df: DataFrame, spec: HistorySpec, surrogate_key: str
) -> None:
    """Append the history versions missing from the dimension, assigning each a new positive surrogate key.

    A version is identified by its tracked values, load time and effective start, so closing it does not change its
    key. A new dimension also gets the ``UNKNOWN_MEMBER`` row, whose other columns are null.
    """
    match_columns = [*spec.tracked(history_df.columns), LOADED_AT, EFFECTIVE_FROM]

    def find_new_versions(versions_df: DataFrame) -> DataFrame:
        distinct_df = versions_df.groupBy(
            "_series", *quote_identifiers(match_columns)
        ).agg(F.max("_is_member").alias("_is_member"))
        return distinct_df.where("NOT _is_member")

    def try_commit() -> None:
        base, max_key = dimension.latest(), UNKNOWN_MEMBER
        versions_df = history_df.select(
            *quote_identifiers(match_columns), F.lit(False).alias("_is_member")
        )
        if base:
            members_df = _get_known_members(dimension.read(base), surrogate_key)
            max_key = (
                members_df.agg(F.max(quote_identifier(surrogate_key))).first()[0]
                or UNKNOWN_MEMBER
            )
            versions_df = versions_df.union(
                members_df.select(*quote_identifiers(match_columns), F.lit(True))
            )
        # Equal versions hash to the same bucket, so one shuffle deduplicates, drops existing members and assigns keys.
        versions_df = versions_df.withColumn(
            "_series", F.pmod(row_fingerprint(match_columns), F.lit(_KEY_SERIES))
        )
        numbered_df = (
            order_by_key(versions_df, ["_series"], match_columns, find_new_versions)
            .annotate(_place=running_count())
            .rows()
        )
        new_key = (F.col("_place") - 1) * _KEY_SERIES + F.col("_series") + max_key + 1
        new_members_df = numbered_df.select(
            new_key.alias(surrogate_key), *quote_identifiers(match_columns)
        )
        unknown_df = dimension.spark.range(0 if base else 1).select(
            F.lit(UNKNOWN_MEMBER).cast("bigint").alias(surrogate_key)
        )
        dimension.publish(
            base,
            dimension.stage(stack(new_members_df, unknown_df)),
            keep=all_parts(base),
        )

    retry_on_conflict(try_commit)


def update_facts(
    facts: Table,
    incoming_df: DataFrame,
    dimension: Table,
    history_df: DataFrame,
    spec: HistorySpec,
    time_column: str,
    surrogate_key: str,
) -> None:
    """Add deduplicated incoming facts and resolve each fact's surrogate key with a point-in-time join.

    The dimension must be up to date with ``history_df``. Existing facts are reprocessed only if their business key has
    new facts or its versions changed since the last run. Facts within the validity period of a late-arriving version
    are reassigned to it.
    """
    matched_by_start, matched_by_values = _match_members(
        history_df,
        _get_known_members(dimension.read(), surrogate_key),
        spec,
        surrogate_key,
    )
    versions_df = stack(matched_by_values, matched_by_start)
    periods_df = matched_by_start.union(
        matched_by_values.select(
            *quote_identifiers(matched_by_start.columns)
        ).distinct()
    )
    hashes_df = periods_df.groupBy(*quote_identifiers(spec.keys)).agg(
        F.bit_xor(row_fingerprint([surrogate_key, EFFECTIVE_TO])).alias("_digest")
    )

    def try_commit() -> None:
        base = facts.latest()
        staged_hashes = facts.stage(hashes_df, _TIMELINES)
        split = Split(incoming_df.limit(0), incoming_df.limit(0))
        if base:
            all_hashes_df = facts.read_staged(staged_hashes).union(
                facts.read_state(base, _TIMELINES)
            )
            changed_hashes_df = (
                all_hashes_df.groupBy(*quote_identifiers(all_hashes_df.columns))
                .agg(F.count("*").alias("_runs"))
                .where("_runs = 1")
            )
            changed_keys_df = materialize(
                stack(changed_hashes_df, incoming_df)
                .select(*quote_identifiers(spec.keys))
                .distinct(),
                "changed-keys",
            )
            existing_count = facts.read(base).count()
            split = split_by_change(
                facts,
                base,
                base.row_parts,
                existing_count,
                changed_keys_df,
                changed_keys_df.count(),
                spec.keys,
            )
        unresolved_df = stack(split.touched, incoming_df).select(
            *quote_identifiers(incoming_df.columns)
        )
        resolved_df = join_version_as_of(
            unresolved_df.distinct(),
            versions_df,
            spec,
            time_column,
            {surrogate_key: surrogate_key},
            unresolved_df,
        )
        output_df = stack(
            resolved_df.fillna(UNKNOWN_MEMBER, quote_identifier(surrogate_key)),
            split.carried,
        ).drop(PART_COLUMN)
        facts.publish(
            base, facts.stage(output_df), state=staged_hashes, patch=split.stage_patch()
        )

    retry_on_conflict(try_commit)


def _match_members(
    history_df: DataFrame, members_df: DataFrame, spec: HistorySpec, surrogate_key: str
) -> tuple[DataFrame, DataFrame]:
    """Look up surrogate keys, returning distinct periods matched by start time and full rows matched by value.

    A business key rarely has two members with the same start time. A version's values are needed only to match and
    rank such ties, which avoids shuffling the values of all other versions.
    """
    join_keys = [*spec.keys, EFFECTIVE_FROM]
    row_count = history_df.count()
    is_member = F.col(EFFECTIVE_TO).isNull()
    combined_df = stack(
        history_df.where(all_not_null([EFFECTIVE_TO])), members_df
    ).where(all_not_null(join_keys))
    matched_by_start = combined_df.select(
        *quote_identifiers([*join_keys, EFFECTIVE_TO, surrogate_key])
    ).limit(0)
    if should_split_by_changes(history_df.sparkSession, row_count, 0):
        periods_df = materialize(
            _get_member_periods(combined_df, spec, surrogate_key), "periods"
        )
        tied_df = periods_df.where(~all_not_null([surrogate_key]))
        tied_count = tied_df.count()
        combined_df, _ = split_by_changed_keys(
            combined_df, row_count, tied_df, tied_count, join_keys
        )
        _, matched_by_start = split_by_changed_keys(
            periods_df, row_count, tied_df, tied_count, join_keys
        )
    versions_df = combined_df.where(~is_member).select(
        *quote_identifiers(history_df.columns)
    )
    members_df = combined_df.where(is_member).select(
        *quote_identifiers(members_df.columns)
    )
    matched_by_values = null_safe_join(
        versions_df, members_df, without(members_df.columns, [surrogate_key]), "inner"
    )
    return matched_by_start, materialize(matched_by_values, "members")


def _get_member_periods(
    combined_df: DataFrame, spec: HistorySpec, surrogate_key: str
) -> DataFrame:
    """Return each key's distinct periods with the surrogate key matched by start time, or null if ambiguous.

    ``combined_df`` holds both history versions and dimension members. Members have a null end time, so they sort
    immediately before the periods with the same start time.
    """
    period_columns = quote_identifiers([*spec.keys, EFFECTIVE_FROM, EFFECTIVE_TO])
    timeline_df = combined_df.select(
        *period_columns, F.col(quote_identifier(surrogate_key)).alias("_member")
    )
    member = F.expr(
        f"struct({EFFECTIVE_FROM} AS start, if(_start_before = {EFFECTIVE_FROM}, NULL, _member) AS key)"
    )
    return (
        order_by_key(
            timeline_df,
            spec.keys,
            [EFFECTIVE_FROM, EFFECTIVE_TO, "_member"],
            lambda df: df.distinct(),
        )
        .annotate(_start_before=lag_value(F.col(EFFECTIVE_FROM)))
        .annotate(_last=last_non_null(F.when(F.col(EFFECTIVE_TO).isNull(), member)))
        .rows()
        .where(f"{EFFECTIVE_TO} IS NOT NULL AND _last.start = {EFFECTIVE_FROM}")
        .select(*period_columns, F.col("_last.key").alias(surrogate_key))
    )


def _get_known_members(dimension_df: DataFrame, surrogate_key: str) -> DataFrame:
    return dimension_df.where(F.col(quote_identifier(surrogate_key)) != UNKNOWN_MEMBER)
