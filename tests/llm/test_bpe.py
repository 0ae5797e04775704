"""Test BPE encoding, decoding and token counts against the tokenizers library, using synthetic fuzz inputs."""

import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import bpe
from strata.llm.texts import Texts
from strata.llm.token_counts import count_tokens
from strata.llm.vocabulary import Vocabulary
from strata.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text

TEXT_FRAGMENTS = [
    *("a", "aa", "the", "THE", "'s", "'", "ll", "12", "!"),
    *("<", "|", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        *map(chr, (0x180E, 0x2003, 0x200B, 0x3000)),
    ),
    *(
        "é",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "東京",
        "。",
        "😀",
        "٣",
        "“",
    ),
]


def generate_fuzz_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=n_fragments))


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def vocabulary(tokenizer) -> Vocabulary:
    return Vocabulary(Path(tokenizer).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(
    vocabulary, library, texts
):
    ids = vocabulary.encode(Texts.of(texts))
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == library.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_merges_match_reference_across_short_word_threshold(vocabulary, library):
    long_words = ("a" * 50_000, generate_text(1, 10_000).replace(" ", ""))
    words = [word[:size] for size in (63, 64, 65, 50_000) for word in long_words]
    assert vocabulary.encode(Texts.of(words)).to_pylist() == [
        reference_token_ids(library, word) for word in words
    ]


def test_documents_are_encoded_and_decoded(spark, tokenizer, library):
    docs = [
        *((seed, generate_fuzz_text(seed, 50)) for seed in range(30)),
        *make_edge_case_docs(),
    ]
    expected = [
        {"doc_id": doc_id, "ids": reference_token_ids(library, text)}
        for doc_id, text in docs
    ]
    expected = [
        row | {"decoded": library.decode(row["ids"], skip_special_tokens=False)}
        for row in expected
    ]
    assert_same_rows(
        bpe.encode(make_docs_df(spark, docs), tokenizer, with_decoded=True), expected
    )
    decoded_df = bpe.decode(bpe.encode(make_docs_df(spark, docs), tokenizer), tokenizer)
    assert_same_rows(
        decoded_df,
        [{"doc_id": row["doc_id"], "text": row["decoded"]} for row in expected],
    )


def test_decode_skips_null_and_unknown_ids(spark, byte_tokenizer):
    encoded_df = create_local_df(
        spark,
        [(1, None), (2, [None, 64, -1, 10**9]), (3, [])],
        "doc_id long, ids array<int>",
    )
    assert dict(bpe.decode(encoded_df, byte_tokenizer).collect()) == {
        1: "",
        2: "a",
        3: "",
    }


def test_rejects_tokenizers_with_unsupported_preprocessing(
    spark, byte_tokenizer, word_tokenizer, tmp_path
):
    nfkc_config = json.loads(Path(byte_tokenizer).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(nfkc_config))
    with pytest.raises(ValueError, match="NFKC"):
        bpe.encode(make_docs_df(spark, []), str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_docs_df(spark, []), word_tokenizer)


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(7, 3), (64, 16), (32_768, 256)]
)
def test_token_counts_are_independent_of_chunk_size_and_overlap(
    spark, byte_tokenizer, chunk_bytes, overlap_bytes
):
    library = Tokenizer.from_file(byte_tokenizer)
    unspliceable_docs = [
        (100, "x " + "東京" * 150 + " y z"),
        (101, " " * 700 + "end"),
        (102, "a" * 300),
    ]
    docs = [
        *((seed, generate_fuzz_text(seed, 80)) for seed in range(40)),
        *unspliceable_docs,
        *make_edge_case_docs(long_words=10_000),
    ]
    counts_df = count_tokens(
        make_docs_df(spark, docs), byte_tokenizer, chunk_bytes, overlap_bytes
    )
    sizes = [len((text or "").encode()) for _, text in docs]
    expected = [
        dict(
            zip(
                counts_df.columns,
                (
                    doc_id,
                    size,
                    len(reference_token_ids(library, text)),
                    -(-size // chunk_bytes) or 1,
                ),
            )
        )
        for (doc_id, text), size in zip(docs, sizes)
    ]
    assert_same_rows(counts_df, expected)


def test_empty_input_produces_no_tokens(spark, byte_tokenizer):
    empty_df = make_docs_df(spark, [])
    assert (
        bpe.decode(bpe.encode(empty_df, byte_tokenizer), byte_tokenizer).collect() == []
    )
    assert count_tokens(empty_df, byte_tokenizer).collect() == []
