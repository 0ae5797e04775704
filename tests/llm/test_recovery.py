"""Test that multi-step operators return the same results after task retries. All documents are synthetic."""

from functools import partial

import pytest
from pyspark import TaskContext

from strata.llm import (
    components,
    near_dedup,
    shingles,
    substring_dedup,
    token_counts,
    verification,
)
from strata.llm.tasks import map_batches
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text


def map_batches_failing_once(rows, work, returns):
    """Run ``map_batches``, failing the first attempt on partition 0 after it has yielded all its output."""

    def fail_first_attempt(batches):
        yield from work(batches)
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return map_batches(rows, fail_first_attempt, returns)


@pytest.mark.parametrize(
    "name", ["near duplicates", "repeated substrings", "token counts"]
)
def test_task_retries_do_not_change_results(spark, monkeypatch, byte_tokenizer, name):
    operator = {
        "near duplicates": near_dedup.cluster_near_duplicates,
        "repeated substrings": substring_dedup.remove_repeated_substrings,
        "token counts": partial(
            token_counts.count_tokens, tokenizer=byte_tokenizer, chunk_bytes=500
        ),
    }[name]
    near_duplicates = [
        (doc_id, f"{generate_text(doc_id % 3, 200)} {generate_text(100 + doc_id, 2)}")
        for doc_id in range(12)
    ]
    docs_df = make_docs_df(
        spark, [*near_duplicates, *make_edge_case_docs(long_words=500)]
    )
    expected = collect_rows(operator(docs_df))
    for module in (
        components,
        near_dedup,
        shingles,
        substring_dedup,
        token_counts,
        verification,
    ):
        monkeypatch.setattr(module, "map_batches", map_batches_failing_once)
    assert_same_rows(operator(docs_df), expected)
