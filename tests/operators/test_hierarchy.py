from pyspark.sql import functions as F

from strata.columns import IS_ACTIVE, LOADED_AT, EFFECTIVE_FROM
from strata.operators.hierarchy import find_root_ancestors
from strata.session import create_local_df
from tests.people import collect_sorted


def test_finds_roots_at_any_depth_and_flags_cycles(spark, either_slicing):
    chain = [(node, node - 1) for node in range(1, 71)]
    star = [(node, 70) for node in range(100, 120)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201)]
    nodes_df = create_local_df(
        spark,
        [*chain, *star, *cycles, (300, None), (None, 1)],
        "id bigint, parent bigint",
    )
    history_df = nodes_df.withColumns(
        {EFFECTIVE_FROM: F.lit(0), LOADED_AT: F.lit(0), IS_ACTIVE: F.lit(1)}
    )
    assert collect_sorted(find_root_ancestors(history_df, "id", "parent")) == [
        *[(node, 1, node - 1, False) for node, _ in chain],
        *[(node, 1, 70, False) for node, _ in star],
        *[(node, None, None, True) for node, _ in cycles],
        (300, 300, 0, False),
    ]
