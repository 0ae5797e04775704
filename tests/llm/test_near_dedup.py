"""Test near-duplicate clustering against an all-pairs comparison. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from strata.llm.arrays import splitmix64
from strata.llm.components import connected_components
from strata.llm.frames import ScratchStorage
from strata.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from strata.llm.weighted_sampling import compute_weighted_minhash
from strata.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    Doc,
    make_doc_rows,
    make_docs_df,
    make_edge_case_docs,
    plain_words,
    generate_text,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def expected_duplicate_classes(docs: list[Doc]) -> list[dict]:
    shingle_counts = {}
    for text in {text or "" for _, text in docs}:
        words = plain_words(text)
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(len(shingle_counts) / n, len(shingle_counts))
        for shingle, n in doc_freqs.items()
    }
    weights = {
        text: Counter({s: n * idf[s] for s, n in counts.items()})
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for left, right in combinations(shingle_counts, 2):
        intersection = sum(
            min(weights[left][s], weights[right][s])
            for s in weights[left].keys() & weights[right].keys()
        )
        if (
            intersection
            and intersection >= 0.8 * (weights[left] | weights[right]).total()
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )

    def get_cluster_id(text: str | None) -> int | None:
        return min(
            (
                i
                for i, other in docs
                if i is not None and (other or "") in clusters[text or ""]
            ),
            default=None,
        )

    return [
        {"doc_id": doc_id, "class_id": get_cluster_id(text)} for doc_id, text in docs
    ]


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    left = np.random.default_rng(1).uniform(0.5, 20, 60)
    right = left * np.where(np.arange(60) % 2, scale, 1)
    signatures = compute_weighted_minhash(
        np.tile(splitmix64(np.arange(60)), 2),
        np.append(left, right),
        np.array([0, 60, 120]),
        4_000,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        right.sum() / left.sum(), abs=0.025
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_bytes=9_000, tile_shingles=2_000)],
    ids=["whole", "split"],
)
def test_clusters_match_all_pairs_comparison(spark, small_batches, similarity):
    variants = [
        apply_random_edits(generate_text(seed % 4, 150), seed, seed % 7)
        for seed in range(80)
    ]
    edit_chain = [generate_text(10, 150)]
    for seed in range(25):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], seed, 6 if seed == 12 else 2)
        )
    short_texts = [
        "One, two!",
        "one two",
        "two one",
        "...",
        "!!!",
        "go " * 100,
        "go " * 90,
        "go " * 40,
    ]
    texts = [*variants, *edit_chain, *short_texts, *[variants[5]] * 20]
    random.Random(1).shuffle(texts)
    docs = [
        *enumerate(texts),
        *make_edge_case_docs(),
        (9100, apply_random_edits(make_edge_case_docs()[-1][1], 1, 50)),
    ]
    expected = expected_duplicate_classes(docs)
    assert 20 < len({row["class_id"] for row in expected}) < 100
    assert_same_rows(
        cluster_near_duplicates(make_docs_df(spark, docs), similarity).drop(
            "is_representative"
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    original = generate_text(1, 200)
    expected_docs = [
        (3, apply_random_edits(original, 1, 1)),
        (5, generate_text(2, 50)),
        (5, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (8, None),
    ]
    docs = [*expected_docs, *expected_docs, (4, original), (None, original), (9, "")]
    assert_same_rows(
        drop_near_duplicates(make_docs_df(spark, docs)), make_doc_rows(expected_docs)
    )


def test_dominant_cluster_is_not_split_when_pivot_is_not_a_member(spark):
    docs = [
        (
            seed,
            (
                apply_random_edits(generate_text(0, 200), seed, 1)
                if seed < 400
                else generate_text(seed, 50)
            ),
        )
        for seed in range(500)
    ]
    excerpt = (500, generate_text(0, 150))
    clusters_df = cluster_near_duplicates(
        make_docs_df(spark, [*docs, excerpt]), SimilarityConfig(tile_shingles=20_000)
    )
    assert sorted(
        row.doc_id for row in clusters_df.where("is_representative").collect()
    ) == [0, *range(400, 501)]


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(2).sample(range(1, 100), 40)
    edges = [*zip(nodes, nodes[1:]), (200, 201), (202, 201), (201, 200), (300, 300)]
    roots_df = connected_components(
        create_local_df(spark, edges, "a long, b long"),
        ScratchStorage(spark, "test"),
        task_links=16,
    )
    assert sorted(roots_df.collect()) == [
        *((node, min(nodes)) for node in sorted(nodes)[1:]),
        (201, 200),
        (202, 200),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).collect() == []
