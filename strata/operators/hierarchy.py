"""Flatten a dimension's parent-child hierarchy."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.columns import LOADED_AT, EFFECTIVE_FROM, quote_identifier
from strata.functions.rows import all_not_null, is_active
from strata.operators.keyed import get_top_row_per_key, stack
from strata.operators.skew import measure_skew
from strata.session import materialize


def find_root_ancestors(history: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each active member's ``root_id`` and ``depth``, or flag it ``in_cycle`` if no root is reachable.

    A root is a member whose parent is null or not a member. Uses pointer jumping: each iteration extends
    a member's path with the entire path of its next ancestor, so depth d needs only log2(d) joins.
    Resolved members are not materialized again.
    """
    paths = _init_paths(history, key, parent_key)
    resolved = []
    previous_count = None
    while True:
        observation = Observation()
        paths = materialize(
            paths.observe(observation, F.count("ahead").alias("walking")), "hierarchy"
        )
        resolved.append(paths.where("ahead IS NULL"))
        unresolved = paths.where("ahead IS NOT NULL")
        unresolved_count = observation.get.get("walking", 0)
        all_paths = stack(*resolved, unresolved)
        # Depths are contiguous, so if this iteration resolved no members, later ones will not either.
        if unresolved_count in (0, previous_count):
            break
        paths = _extend_paths(unresolved, all_paths, unresolved_count)
        previous_count = unresolved_count

    return all_paths.selectExpr(
        f"member AS {quote_identifier(key)}",
        "if(ahead IS NULL, reached, NULL) AS root_id",
        "if(ahead IS NULL, int(links), NULL) AS depth",
        "ahead IS NOT NULL AS in_cycle",
    )


def _init_paths(history: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Create a path per active member, with ``reached`` set to itself, ``links`` to 0 and ``ahead`` to its parent."""
    active = history.where(is_active() & all_not_null([key])).selectExpr(
        f"{quote_identifier(key)} AS member",
        f"{quote_identifier(parent_key)} AS ahead",
        EFFECTIVE_FROM,
        LOADED_AT,
    )
    latest = get_top_row_per_key(active, ["member"], [EFFECTIVE_FROM, LOADED_AT])
    return latest.selectExpr("member", "member AS reached", "0L AS links", "ahead")


def _extend_paths(paths: DataFrame, all_paths: DataFrame, path_count: int) -> DataFrame:
    """Extend each of ``path_count`` paths with its next ancestor's path; a path ends if ``ahead`` is not a member."""
    ancestor_paths = all_paths.selectExpr(
        "member AS ahead", "struct(reached, links, ahead) AS onward"
    )
    joined = measure_skew(paths, ["ahead"], at_most=path_count).lookup(
        paths, ancestor_paths
    )
    return joined.selectExpr(
        "member",
        "coalesce(onward.reached, reached) AS reached",
        "coalesce(links + 1 + onward.links, links) AS links",
        "onward.ahead",
    )
