"""Check suffix arrays and duplicate spans against brute-force implementations. All texts are synthetic."""

import os
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.anchors import split_into_chunks
from strata.llm.arrays import concat_ranges
from strata.llm.induced_sorting import build_plcp_array, build_suffix_array
from strata.llm.substring_dedup import (
    ShardingConfig,
    find_repeated_substrings,
    remove_repeated_substrings,
)
from strata.llm.texts import Texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    Doc,
    make_doc_rows,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)


def expected_duplicate_spans(docs: list[Doc], window: int) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        }
    return [results[doc] for doc in docs]


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"aab", b"abaab", b"\0", b"\xff"]), max_size=150
    ).map(b"".join)
)
def test_suffix_and_plcp_arrays_match_brute_force(data):
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected = [
        len(commonprefix([data[left:], data[right:]]))
        for left, right in pairwise([len(data), *suffix_array])
    ]
    assert build_plcp_array(array, suffix_array)[suffix_array].tolist() == expected


def test_each_window_is_in_one_chunk_with_content_defined_anchor():
    texts = Texts.of([generate_text(1, 12_000) * 2, "ab" * 500, generate_text(1, 30)])
    chunks = split_into_chunks(texts, window=100, anchor_bytes=33)
    data = texts.data.tobytes()
    starts = concat_ranges(chunks.starts, chunks.windows)
    assert (
        starts.tolist() == concat_ranges(texts.offsets[:-1], texts.sizes - 99).tolist()
    )
    window_anchor_pairs = set(
        zip(
            (data[start : start + 100] for start in starts),
            chunks.anchors.repeat(chunks.windows),
        )
    )
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize(
    ("window", "sharding"),
    [(12, ShardingConfig(300, 2)), (30, ShardingConfig())],
    ids=["split", "whole"],
)
def test_duplicate_spans_match_brute_force_on_small_alphabet(
    spark, small_batches, window, sharding
):
    rng = random.Random(window)
    docs = [
        (n, "".join(rng.choices(["a", "aaaaaaaaab", "é", "ab"], k=rng.randrange(40))))
        for n in range(60)
    ]
    assert_same_rows(
        find_repeated_substrings(make_docs_df(spark, docs), window, sharding),
        expected_duplicate_spans(docs, window),
    )


def test_keeps_first_occurrence_of_shared_passages_duplicates_and_runs(spark):
    passage = generate_text(0, 60)
    docs = [
        (doc_id, f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id, 20)}")
        for doc_id in range(1, 60)
    ]
    docs += [
        *((doc_id, docs[3][1]) for doc_id in range(100, 130)),
        (200, "x" * 5_000),
        (201, "to " * 900),
        *make_edge_case_docs(),
    ]
    docs += [
        (300, f"<{passage[:99]}>"),
        (301, f"[{passage[:100]}]"),
        (9100, make_edge_case_docs()[-1][1][70_000:]),
    ]
    assert_same_rows(
        find_repeated_substrings(
            make_docs_df(spark, docs), sharding=ShardingConfig(20_000, 10)
        ),
        expected_duplicate_spans(docs, 100),
    )


def test_duplicate_spans_match_brute_force_on_sample_documents(spark):
    docs_df = spark.read.parquet(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet"
    ).select("doc_id", "text")
    assert_same_rows(
        find_repeated_substrings(docs_df),
        expected_duplicate_spans(list(map(tuple, docs_df.collect())), 100),
    )


def test_removal_preserves_other_columns_and_character_boundaries(spark):
    passage = generate_text(0, 30)
    unchanged_docs = [(1, f"é{passage}é"), *make_edge_case_docs(100)]
    docs = [*unchanged_docs, (2, f"start ©{passage}è end"), (3, passage)]
    assert_same_rows(
        remove_repeated_substrings(make_docs_df(spark, docs)),
        make_doc_rows([*unchanged_docs, (2, "start  end")]),
    )


def test_shared_passage_is_kept_once_for_duplicate_doc_id(spark):
    docs = [(1, f"a{generate_text(0, 30)}"), (1, f"b{generate_text(0, 30)}")]
    assert sorted(
        len(row.spans)
        for row in find_repeated_substrings(make_docs_df(spark, docs)).collect()
    ) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_substrings(make_docs_df(spark, [])).collect() == []
