"""Check that chunked tokenization is exact for text without whitespace. All texts are synthetic."""

import base64
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.token_counts import count_tokens
from strata.llm.word_ends import find_next_word_end
from tests.llm.corpus import make_docs_df

SPECIAL_TOKENS = ("<|endoftext|>",)
TEXT_FRAGMENTS = [*"ast'r e1²,|<>\ń é東。😀", "'re", "'ll", *SPECIAL_TOKENS]
TEXTS_WITHOUT_SPACES = [
    json.dumps(
        [{"key": i, "it's": [None, 1.5]} for i in range(60)], separators=(",", ":")
    ),
    base64.b64encode(random.Random(1).randbytes(1_500)).decode(),
    "今天下雨，明天放晴。" * 70,
    SPECIAL_TOKENS[0].join(["a1"] * 100),
]


@pytest.fixture(scope="module")
def library(byte_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_split_at_word_end_found_from_any_offset_preserves_tokens(library, text):
    data = text.encode()
    for boundary in {
        start + find_next_word_end(data[start:], SPECIAL_TOKENS)
        for start in range(len(data))
    }:
        left_ids, right_ids = (
            library.encode(part.decode()).ids
            for part in (data[:boundary], data[boundary:])
        )
        assert left_ids + right_ids == library.encode(text).ids


def test_character_class_boundaries_match_pre_tokenizer(library):
    characters = (
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    for pair in (
        pair for char in characters for pair in (f"a{char}", f"1{char}", f"{char},")
    ):
        if find_next_word_end(pair.encode(), SPECIAL_TOKENS) < len(pair.encode()):
            assert len(library.pre_tokenizer.pre_tokenize_str(pair)) == 2, pair


@pytest.mark.parametrize(
    "text", TEXTS_WITHOUT_SPACES, ids=["json", "base64", "chinese", "special tokens"]
)
def test_short_overlap_without_whitespace_contains_word_end(text):
    data = text.encode()
    assert all(
        find_next_word_end(data[start : start + 64], SPECIAL_TOKENS) < 64
        for start in range(len(data) - 64)
    )


@pytest.mark.parametrize(("chunk_bytes", "overlap_bytes"), [(1, 1), (5, 6), (101, 32)])
def test_token_counts_match_reference_for_text_without_whitespace(
    spark, byte_tokenizer, library, chunk_bytes, overlap_bytes
):
    texts = [
        *TEXTS_WITHOUT_SPACES,
        *(
            "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=200))
            for seed in range(20)
        ),
    ]
    counts_df = count_tokens(
        make_docs_df(spark, enumerate(texts)),
        byte_tokenizer,
        chunk_bytes,
        overlap_bytes,
    )
    expected = {
        doc_id: len(library.encode(text).ids) for doc_id, text in enumerate(texts)
    }
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected
