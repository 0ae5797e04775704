"""Test decontamination against brute-force n-gram matching. All texts and benchmark items are synthetic."""

import random
from os.path import commonprefix

import pytest

from strata.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from strata.session import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    make_doc_rows,
    make_docs_df,
    make_edge_case_docs,
    plain_words,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def generate_small_vocab_text(rng: random.Random, word_limit: int) -> str:
    return " ".join(
        rng.choices(["Ab", "ab,", "É", "é", "7"], k=rng.randrange(word_limit))
    )


def expected_contamination(doc: Doc, items: list[Doc], window: int) -> dict:
    words = plain_words(doc[1])
    matched_positions = set()
    matched_ids = set()
    for item_id, text in items:
        size = min(window, len(item_words := plain_words(text)))
        ngrams = (
            {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            if size
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(matched_ids, key=lambda item_id: (item_id is None, item_id))
    return {
        "doc_id": doc[0],
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "item_ids": item_ids,
    }


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(5),
        ContaminationConfig(5, shard_bytes=200, benchmark_block_bytes=150),
    ],
    ids=["whole", "split"],
)
def test_contamination_matches_brute_force(spark, search):
    rng = random.Random(3)
    items = [(i % 9, generate_small_vocab_text(rng, 14)) for i in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "7 7 7"),
        (22, generate_text(9005, 6)),
        (23, generate_text(9008, 20_000)[-50:]),
    ]
    docs = [
        *((doc_id, generate_small_vocab_text(rng, 60)) for doc_id in range(80)),
        *make_edge_case_docs(),
    ]
    contamination_df = find_contamination(
        make_docs_df(spark, docs),
        create_local_df(spark, items + items[:2], ITEMS_SCHEMA),
        search,
    )
    assert_same_rows(
        contamination_df.drop("spans"),
        [expected_contamination(doc, items, search.window) for doc in docs],
    )


def test_ten_word_overlap_is_located_and_dropped_but_nine_is_kept(spark):
    words = generate_text(1, 30).split()
    benchmark_df = create_local_df(
        spark, [("quiz", " ".join(words))], "item_id string, text string"
    )
    clean_docs = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[9:18])),
        *make_edge_case_docs(),
    ]
    docs_df = make_docs_df(
        spark,
        [*clean_docs, (3, f"so then: {'-'.join(words[5:15]).upper()}!")],
        partitions=1,
    )
    spans = collect_rows(
        find_contamination(docs_df, benchmark_df)
        .where("n_hit > 0")
        .select("doc_id", "spans")
    )
    assert spans == [
        {"doc_id": 3, "spans": [{"start_word": 2, "end_word": 12, "item_id": "quiz"}]}
    ]
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), make_doc_rows(clean_docs)
    )


def test_finds_longest_match_across_shards(spark):
    rng = random.Random(4)
    items, docs = (
        [(i, generate_small_vocab_text(rng, 25)) for i in range(count)]
        for count in (8, 40)
    )
    expected = []
    for item_id, item_words in (
        (item_id, plain_words(text)) for item_id, text in items if text
    ):
        neg_length, item_offset, doc_id, doc_offset = min(
            (
                -len(commonprefix([item_words[item_offset:], doc_words[doc_offset:]])),
                item_offset,
                doc_id,
                doc_offset,
            )
            for doc_id, doc_words in (
                (doc_id, plain_words(text)) for doc_id, text in docs
            )
            for item_offset in range(len(item_words))
            for doc_offset in range(len(doc_words))
        )
        location = {"item_word": item_offset, "doc_id": doc_id, "doc_word": doc_offset}
        expected.append({"item_id": item_id, "match_words": -neg_length} | location)
    benchmark_df = create_local_df(spark, [*items, (99, "unheard")], ITEMS_SCHEMA)
    assert_same_rows(
        longest_matches(
            make_docs_df(spark, docs),
            benchmark_df,
            ContaminationConfig(shard_bytes=150),
        ),
        expected,
    )


def test_empty_inputs_produce_no_matches(spark):
    empty_items_df = create_local_df(spark, [], ITEMS_SCHEMA)
    single_item_df = create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(make_docs_df(spark, []), single_item_df).collect() == []
    assert_same_rows(
        drop_contaminated(make_docs_df(spark, make_edge_case_docs()), empty_items_df),
        make_doc_rows(make_edge_case_docs()),
    )
