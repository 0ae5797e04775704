"""Test that the classifiers generalize to unseen documents. All texts and toxic words are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.quality_model import QualityModel, fit_quality_model
from strata.llm.texts import Texts
from strata.llm.toxicity_model import fit_toxicity_model, hash_subwords
from strata.llm.training import SparseRows, TrainingConfig, sample_labelled_docs
from strata.session import create_local_df
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ["zwopflehead", "quaxpüffy"]


def insert_word(text: str, word: str, rng: random.Random) -> str:
    words = text.split()
    words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(30, 1))
    vectors = rng.normal(size=(30, 4))
    features = rng.choice(30, 12, replace=False)
    values = rng.normal(size=12)
    entries = list(zip(features, values))
    interaction_sum = sum(
        x * y * vectors[i] @ vectors[j] for (i, x), (j, y) in combinations(entries, 2)
    )
    model = QualityModel((), np.empty(0), np.empty(0), weights, vectors)
    logits, _ = model.logits(SparseRows(features, values, np.array([0, 0, 12])))
    assert logits == pytest.approx([0, values @ weights[features, 0] + interaction_sum])


def test_quality_model_learns_word_metadata_interactions(spark):
    rows = [
        (doc_id, ["sale now", "news now"][doc_id % 2], [None, "shop"][doc_id // 2 % 2])
        for doc_id in range(400)
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, site string")
    labels = {doc_id: int(doc_id % 4 in (0, 3)) for doc_id in range(400)}
    model = fit_quality_model(
        docs_df,
        create_local_df(spark, list(labels.items())[:300], LABELS_SCHEMA),
        metadata=["site"],
    )
    scores = dict(model.score(docs_df.where("doc_id >= 300")).collect())
    assert scores == pytest.approx(
        {doc_id: labels[doc_id] for doc_id in range(300, 400)}, abs=0.1
    )


def test_quality_model_uses_structural_features_when_words_are_unseen(spark):
    styles = [str, str, str.upper, lambda text: text.replace(" ", "### ")]
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, styles[doc_id % 4](generate_text(doc_id, 20 + doc_id % 90)))
            for doc_id in range(400)
        ],
    )
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(300)], LABELS_SCHEMA
    )
    scores_df = fit_quality_model(docs_df, labels_df).score(
        docs_df.where("doc_id >= 300")
    )
    assert all(
        (score >= 0.7) == (doc_id % 4 < 2) for doc_id, score in scores_df.collect()
    )


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(1)
    train_docs = [
        (
            n,
            (
                generate_text(n, 31)
                if n % 5
                else insert_word(generate_text(n, 30), rng.choice(TOXIC_WORDS), rng)
            ),
        )
        for n in range(400)
    ]
    misspellings = [
        "zwopfleheed",
        "ZWOPFLEHEADS",
        "zwopflehhead",
        "quaxpüffi",
        "qquaxpüffy",
    ]
    test_docs = [
        (-1 - n, insert_word(generate_text(1_000 + n, 15), word, rng))
        for n, word in enumerate(misspellings)
    ]
    test_docs += [(n, generate_text(n, 30)) for n in range(400, 500)]
    labels_df = create_local_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    scores_df = fit_toxicity_model(make_docs_df(spark, train_docs), labels_df).score(
        make_docs_df(spark, test_docs)
    )
    assert all((score >= 0.3) == (doc_id < 0) for doc_id, score in scores_df.collect())


def test_subwords_use_characters_not_bytes():
    buckets, offsets = hash_subwords(Texts.of(["é", "東京", "abcd", "xabc"]), 1 << 30)
    assert np.diff(offsets).tolist() == [1, 3, 10, 10]
    assert len(set(buckets)) == len(buckets) - 1


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    docs = [
        (doc_id, generate_text(doc_id, 5_000 if doc_id == 7 else 10))
        for doc_id in range(50)
    ]
    labels_df = create_local_df(
        spark,
        [*((n, 0) for n in range(40)), (3, 1), (45, None), (46, 2), (None, 1)],
        LABELS_SCHEMA,
    )
    config = TrainingConfig(max_rows=45, max_bytes=10_000)
    first = sample_labelled_docs(
        make_docs_df(spark, docs, partitions=1), labels_df, config
    )
    second = sample_labelled_docs(
        make_docs_df(spark, docs[::-1] * 2, partitions=5), labels_df, config
    )
    assert first == second
    expected = [
        {"doc_id": n, "text": text, "label": int(n == 3)}
        for n, text in docs[:40]
        if n != 7
    ]
    assert first.select(["doc_id", "text", "label"]).to_pylist() == expected
    assert (
        len(
            sample_labelled_docs(
                make_docs_df(spark, docs), labels_df, TrainingConfig(max_rows=5)
            )
        )
        == 5
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_cases_get_valid_scores_independent_of_doc_id(spark, fit):
    docs_df = make_docs_df(spark, make_edge_case_docs(long_words=200_000))
    model = fit(
        docs_df,
        create_local_df(
            spark, [(9001, 0), (9002, 1), (9005, 1), (-7, 0)], LABELS_SCHEMA
        ),
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert len(scores) == len(make_edge_case_docs()) and all(
        0 <= score <= 1 for score in scores
    )
    rescored_df = model.score(docs_df.coalesce(1).withColumn("doc_id", F.lit(1)))
    assert sorted(row.score for row in rescored_df.collect()) == pytest.approx(
        sorted(scores)
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_default_to_one_half_without_labels(spark, fit):
    model = fit(make_docs_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert dict(
        model.score(make_docs_df(spark, [(1, "a b"), (2, None)])).collect()
    ) == {1: 0.5, 2: 0.5}
