"""Test that packing into prefix trees preserves each conversation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.chat_template import TURN_START
from strata.llm.chat_trees import (
    PackingConfig,
    build_prefix_trees,
    decode_conversations,
)
from strata.session import create_local_df, create_tuned_session
from tests.compare import collect_rows
from tests.llm.corpus import generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM, HELLO, ("assistant", "Hi")],
    2: [SYSTEM, HELLO, ("assistant", "Good day"), ("user", "Bye")],
    3: [SYSTEM, HELLO],
    4: [SYSTEM, ("user", "Help"), ("assistant", "Hi")],
    5: [SYSTEM, HELLO, ("assistant", "Hi")],
    6: [HELLO],
}


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    return create_local_df(
        spark, random.Random(1).sample(rows, len(rows)), TURNS_SCHEMA
    )


def get_attended_tokens(trees: list[dict]) -> dict[int, list[tuple]]:
    """Map each conversation to the (ID, position, loss mask) of every token its last turn attends to."""
    attended_tokens = {}
    for tree in trees:
        tokens = list(
            zip(tree["input_ids"], tree["position_ids"], tree["loss_mask"], strict=True)
        )
        for conv_id, last_node in zip(tree["conv_ids"], tree["last_nodes"]):
            spans = [*tree["nodes"][last_node]["ancestors"], tree["nodes"][last_node]]
            attended_tokens[conv_id] = [
                token for span in spans for token in tokens[span["start"] : span["end"]]
            ]
    return attended_tokens


@pytest.fixture
def one_task(spark):
    return create_tuned_session(spark, {"spark.sql.shuffle.partitions": "1"})


def test_shared_prefixes_are_deduplicated_without_changing_conversations(
    one_task, byte_tokenizer
):
    turns_df = make_turns_df(one_task, BRANCHING_CONVERSATIONS)
    packed = collect_rows(build_prefix_trees(turns_df, byte_tokenizer))
    unpacked = collect_rows(
        build_prefix_trees(turns_df, byte_tokenizer, PackingConfig(max_conversations=1))
    )
    assert sorted(
        (sorted(tree["conv_ids"]), len(tree["nodes"])) for tree in packed
    ) == [([1, 2, 3, 4, 5], 7), ([6], 1)]
    assert len(unpacked) == 6 and all(
        tree["position_ids"] == list(range(len(tree["input_ids"]))) for tree in unpacked
    )
    assert get_attended_tokens(packed) == get_attended_tokens(unpacked)


def test_trees_respect_max_tokens_when_all_conversations_share_a_prompt(
    spark, byte_tokenizer, small_batches
):
    conversations = {
        conv_id: [SYSTEM, ("user", generate_text(conv_id % 150, 5))]
        for conv_id in range(300)
    }
    trees = collect_rows(
        build_prefix_trees(
            make_turns_df(spark, conversations),
            byte_tokenizer,
            PackingConfig(max_tokens=200),
        )
    )
    assert max(len(tree["input_ids"]) for tree in trees) <= 200 and len(trees) < 40
    assert sorted(conv_id for tree in trees for conv_id in tree["conv_ids"]) == list(
        range(300)
    )


def test_special_token_strings_round_trip_without_injecting_turns(
    spark, byte_tokenizer
):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<|endoftext|>",
        "\\n\\",
        "<\\|",
        "<",
        "|",
        "\n ",
        "東京😀",
        "",
    ]
    conversations = {
        1: [("assistant", text) for text in texts],
        2: [(text, "hi") for text in texts],
    }
    decoded_df = decode_conversations(
        build_prefix_trees(make_turns_df(spark, conversations), byte_tokenizer),
        byte_tokenizer,
    )
    for row in decoded_df.collect():
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert row.loss_text == ("".join(texts) if row.conv_id == 1 else "")
        assert (
            row.formatted.count("<|")
            == 2 * row.formatted.count(TURN_START)
            == 2 * len(texts)
        )


def test_learn_turn_end_includes_end_token_in_loss(spark, byte_tokenizer):
    trees_df = build_prefix_trees(
        make_turns_df(spark, {1: BRANCHING_CONVERSATIONS[1]}),
        byte_tokenizer,
        PackingConfig(learn_turn_end=True),
    )
    assert (
        decode_conversations(trees_df, byte_tokenizer).first().loss_text
        == "Hi<|im_end|>"
    )


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_text(
    spark, byte_tokenizer
):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns_df = create_local_df(
        spark,
        [*rows, (None, 0, "assistant", long_text), (None, 1, "user", "so")],
        TURNS_SCHEMA,
    )
    turns_df = turns_df.withColumns(
        {name: F.lit(name) for name in ("turns", "size", "path", "unnumbered")}
    )
    decoded_df = decode_conversations(
        build_prefix_trees(turns_df, byte_tokenizer), byte_tokenizer
    )
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in decoded_df.collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", long_text), ("user", "so")],
    }


def test_empty_input_produces_no_trees(spark, byte_tokenizer):
    assert (
        decode_conversations(
            build_prefix_trees(make_turns_df(spark, {}), byte_tokenizer), byte_tokenizer
        ).collect()
        == []
    )
