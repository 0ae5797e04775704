"""Pack conversations into prefix trees so that shared leading turns are computed only once.

Sorting conversations by their turns gives the depth-first order of the global prefix tree. Each task scans one
range partition and adds only the turns after the prefix shared with the previous conversation. This avoids skew:
conversations with a common system prompt are spread across many tasks and trees rather than grouped into one.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import bounded_slices, sizes_to_offsets
from strata.llm.bpe import broadcast_tokenizer_definition
from strata.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    header,
    parse_turns,
    unescape,
)
from strata.llm.tasks import BLOCK_BYTES, Columns, list_array, map_batches
from strata.llm.texts import Texts
from strata.llm.vocabulary import Vocabulary, load_vocabulary

Item = TypeVar("Item")

_TOKENS_PER_BATCH = 1 << 18
_TREES_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conv_ids array<long>, last_nodes array<int>
"""
_CONVERSATIONS_SCHEMA = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string"


@dataclass(frozen=True)
class PackingConfig:
    """Tree size limits and loss mask settings: the role to train on and whether to include the end-of-turn token."""

    max_tokens: int = 16_384
    max_conversations: int = 1_024
    loss_role: str = "assistant"
    learn_turn_end: bool = False


def build_prefix_trees(
    turns_df: DataFrame, tokenizer: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Build training sequences, one row per prefix tree, from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    ``input_ids`` contains each turn once, in depth-first order, encoded with the byte-level ``tokenizer``. The two
    turn markers use the first ids after its vocabulary. ``position_ids`` are relative to each conversation's start,
    and ``loss_mask`` marks the text of ``packing.loss_role`` turns. Each entry in ``nodes`` is a turn whose tokens,
    ``start`` to ``end``, attend causally to each other and to the half-open intervals in ``ancestors``.
    ``conv_ids`` and ``last_nodes`` map each conversation to its final node. Tree boundaries depend on the
    partitioning, but the tokens each conversation attends to do not.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), role and text, and are not
    deduplicated. Rows with a null ``conv_id`` form one conversation, and other columns are ignored. As with
    documents, each conversation must fit in memory. One that exceeds ``max_tokens`` gets its own tree, untruncated.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
        )
    )
    size_bytes = F.sum(
        F.octet_length(role) + F.octet_length(text) + len(TURN_START + TURN_END)
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        sorted_turns.alias("turns"), size_bytes.alias("size")
    )
    paths_df = conversations_df.withColumn(
        "path",
        F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"])),
    )
    sorted_df = paths_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    definition = broadcast_tokenizer_definition(
        turns_df.sparkSession, tokenizer, lossless=True
    )
    return map_batches(
        sorted_df.drop("path"),
        partial(_build_tree_batches, definition=definition, packing=packing),
        _TREES_SCHEMA,
    )


def decode_conversations(trees_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the original ``turns``, and the unescaped ``loss_text`` selected
    by the loss mask.
    """
    definition = broadcast_tokenizer_definition(
        trees_df.sparkSession, tokenizer, lossless=True
    )
    selected_df = trees_df.select(
        "input_ids", "loss_mask", "nodes", "conv_ids", "last_nodes"
    )
    return map_batches(
        selected_df,
        partial(_decode_conversation_batches, definition=definition),
        _CONVERSATIONS_SCHEMA,
    )


@dataclass(frozen=True)
class _Turn:
    role: str
    text: str
    ids: np.ndarray = field(compare=False)
    loss: np.ndarray = field(compare=False)


@dataclass(frozen=True)
class _Node:
    turn: _Turn
    start: int
    position: int
    ancestors: list[dict[str, int]]

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def child(self, turn: _Turn, start: int) -> "_Node":
        """Create a child node. Adjacent ancestor intervals are merged, so a linear chain needs only one."""
        if self.ancestors and self.ancestors[-1]["end"] == self.start:
            ancestors = [*self.ancestors[:-1], self.ancestors[-1] | {"end": self.end}]
        else:
            ancestors = [*self.ancestors, {"start": self.start, "end": self.end}]
        return _Node(turn, start, self.position + len(self.turn.ids), ancestors)


class _PrefixTree:
    """A prefix tree built in depth-first order. ``_path`` holds the node indices of the last conversation added."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.conv_ids: list[int | None] = []
        self.last_nodes: list[int] = []
        self._path: list[int] = []

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def accepts(self, turns: list[_Turn], packing: PackingConfig) -> bool:
        prefix_length = self._shared_turns(turns)
        within_token_limit = (
            self.n_tokens + sum(len(turn.ids) for turn in turns[prefix_length:])
            <= packing.max_tokens
        )
        return (
            prefix_length > 0
            and within_token_limit
            and len(self.conv_ids) < packing.max_conversations
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._path[self._shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            node = (
                self.nodes[self._path[-1]].child(turn, self.n_tokens)
                if self._path
                else _Node(turn, 0, 0, [])
            )
            self._path.append(len(self.nodes))
            self.nodes.append(node)
        self.conv_ids.append(conv_id)
        self.last_nodes.append(self._path[-1])

    def _shared_turns(self, turns: list[_Turn]) -> int:
        matches = [
            self.nodes[node_index].turn == turn
            for node_index, turn in zip(self._path, turns)
        ]
        return [*matches, False].index(False)


def _batch_by_tokens(
    items: Iterable[Item], size_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Batch items by token count rather than row count, since long conversations tend to cluster."""
    batch, n_tokens = [], 0
    for item in items:
        batch.append(item)
        n_tokens += size_fn(item)
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, packing: PackingConfig
) -> Iterator[Columns]:
    conversations = (
        conversation
        for batch in batches
        for row_slice in bounded_slices(batch["size"].to_numpy(), BLOCK_BYTES)
        for conversation in _tokenise(
            batch[row_slice], load_vocabulary(definition.value), packing
        )
    )
    for trees in _batch_by_tokens(
        _pack_into_trees(conversations, packing),
        lambda tree: tree.n_tokens + len(tree.conv_ids),
    ):
        nodes = [node for tree in trees for node in tree.nodes]
        offsets = sizes_to_offsets(np.array([tree.n_tokens for tree in trees]))
        positions = [
            node.position + np.arange(len(node.turn.ids), dtype=np.int32)
            for node in nodes
        ]
        yield {
            "input_ids": list_array(
                offsets, np.concatenate([node.turn.ids for node in nodes])
            ),
            "position_ids": list_array(offsets, np.concatenate(positions)),
            "loss_mask": list_array(
                offsets, np.concatenate([node.turn.loss for node in nodes])
            ),
            "nodes": [
                [
                    {"start": node.start, "end": node.end, "ancestors": node.ancestors}
                    for node in tree.nodes
                ]
                for tree in trees
            ],
            "conv_ids": [tree.conv_ids for tree in trees],
            "last_nodes": [tree.last_nodes for tree in trees],
        }


def _tokenise(
    batch: pa.RecordBatch, vocabulary: Vocabulary, packing: PackingConfig
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize conversations, encoding headers and texts separately so no token crosses a loss mask boundary."""
    conversations = [
        [(turn["role"], turn["text"]) for turn in turns]
        for turns in batch["turns"].to_pylist()
    ]
    distinct_turns = list(
        dict.fromkeys(turn for turns in conversations for turn in turns)
    )
    escaped = [
        part for role, text in distinct_turns for part in (header(role), escape(text))
    ]
    encoded = vocabulary.encode(Texts.of(["\n", *escaped]))
    newline_ids, *parts = np.split(
        encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:-1]
    )
    encoded_turns = {}
    for (role, text), header_ids, text_ids in zip(
        distinct_turns, parts[::2], parts[1::2]
    ):
        ids = np.concatenate(
            [
                [vocabulary.size],
                header_ids,
                text_ids,
                [vocabulary.size + 1],
                newline_ids,
            ],
            dtype=np.int32,
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[
            1
            + len(header_ids) : 1
            + len(header_ids)
            + len(text_ids)
            + packing.learn_turn_end
        ] = (role == packing.loss_role)
        encoded_turns[role, text] = _Turn(role, text, ids, loss_mask)
    return zip(
        batch["conv_id"].to_pylist(),
        ([encoded_turns[turn] for turn in turns] for turns in conversations),
    )


def _pack_into_trees(
    conversations: Iterable[tuple[int | None, list[_Turn]]], packing: PackingConfig
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        if tree.nodes and not tree.accepts(turns, packing):
            yield tree
            tree = _PrefixTree()
        tree.add(conv_id, turns)
    if tree.nodes:
        yield tree


def _decode_conversation_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[Columns]:
    for conversations in _batch_by_tokens(
        _iter_attended_tokens(batches), lambda conversation: len(conversation[1])
    ):
        conv_ids, attended_ids, loss_ids = zip(*conversations)
        decode = partial(
            load_vocabulary(definition.value).decode,
            added_tokens=(TURN_START, TURN_END),
        )
        formatted = decode(pa.array(attended_ids, pa.list_(pa.int32())))
        yield {
            "conv_id": list(conv_ids),
            "formatted": formatted,
            "turns": [parse_turns(text) for text in formatted.to_pylist()],
            "loss_text": [
                unescape(text)
                for text in decode(pa.array(loss_ids, pa.list_(pa.int32()))).to_pylist()
            ],
        }


def _iter_attended_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Yield each conversation's id, its token ids, and the subset selected by the loss mask."""
    for batch in batches:
        layouts = zip(
            *(batch[name].to_pylist() for name in ("nodes", "conv_ids", "last_nodes"))
        )
        for input_ids, loss_mask, (nodes, conv_ids, last_nodes) in zip(
            batch["input_ids"], batch["loss_mask"], layouts
        ):
            ids = input_ids.values.to_numpy()
            mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for conv_id, last_node in zip(conv_ids, last_nodes):
                spans = [*nodes[last_node]["ancestors"], nodes[last_node]]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                yield conv_id, ids[indices], ids[indices[mask[indices]]]
