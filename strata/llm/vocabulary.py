"""Batch byte-pair encoding (BPE) with a vocabulary in the JSON format of the ``tokenizers`` library.

The library is used only for normalisation and pre-tokenization, so that its Unicode tables apply. Merging and
decoding are implemented here, and each distinct segment between two ``stable_boundaries`` is merged only once.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strata.llm.arrays import sizes_to_offsets
from strata.llm.rank_merging import ABSORBED, MergeRanks
from strata.llm.tasks import list_array
from strata.llm.texts import WHITESPACE, Texts

_MAX_CACHE_BYTES = 16 << 20
# Special tokens pass through merging as single-character placeholders, using code points above the byte alphabet.
_FIRST_SPECIAL_LETTER = 0x200
# The first two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PREFIXES = (
    b"\xc2\x85",
    b"\xc2\xa0",
    b"\xe1\x9a",
    b"\xe1\xa0",
    b"\xe2\x80",
    b"\xe2\x81",
    b"\xe3\x80",
)
# Split pattern for vocabularies that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The two preprocessing pipelines for which ``stable_boundaries`` is valid, with each step's required settings.
_LOSSLESS_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    unused_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self.is_lossless = check_definition(config)
        special_token_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id: dict[str, int] = model["vocab"] | special_token_ids
        self.size = max(token_to_id.values()) + 1
        self.special_tokens = tuple(special_token_ids)

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = MergeRanks(np.array(merges, np.int64).reshape(-1, 3))

        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._special_letters = {
            token: chr(_FIRST_SPECIAL_LETTER + index)
            for index, token in enumerate(special_token_ids)
        }
        self._inner_ids = np.array(
            [0] * _FIRST_SPECIAL_LETTER + list(special_token_ids.values()), np.int32
        )
        self._final_ids = self._inner_ids.copy()
        for char in alphabet:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                token_to_id[char],
                token_to_id[char + word_suffix],
            )
        longest_first = sorted(special_token_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._begins_word = np.arange(1 << 16) >= 0x2100
        for prefix in (
            *_MULTIBYTE_SPACE_PREFIXES,
            *(token.encode()[:2] for token in special_token_ids),
        ):
            self._begins_word[int.from_bytes(prefix)] = False

        splitter_config = config | {
            "added_tokens": [],
            "post_processor": None,
            "model": model | {"vocab": {}, "merges": []},
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_config))
        self._normalise = (
            splitter.normalizer.normalize_str
            if splitter.normalizer is not None
            else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * self.size
        for token, token_id in token_to_id.items():
            is_byte_level = config["decoder"] and token not in special_token_ids
            token_bytes[token_id] = (
                token.translate(char_to_byte).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
        self.spellings = Texts.of(token_bytes)
        self._separator = pa.scalar(
            b"" if config["decoder"] else b" ", pa.large_binary()
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def stable_boundaries(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets at which a text can be split without changing its tokenization.

        A boundary precedes an ASCII whitespace character that is followed by neither whitespace nor a special
        token. The split patterns never join that character to the preceding text, match any earlier whitespace
        as they would at the end of a text, and use no lookbehind. Normalisation does not cross the boundary
        either, and merges stay within words. Detecting a boundary requires two bytes of lookahead.
        """
        space_offsets = np.flatnonzero(WHITESPACE[texts.data])
        space_offsets = space_offsets[
            space_offsets + 2
            < np.repeat(
                texts.offsets[1:],
                np.diff(np.searchsorted(space_offsets, texts.offsets)),
            )
        ]
        return space_offsets[
            self._begins_word[
                texts.data[space_offsets + 1].astype(np.int32) << 8
                | texts.data[space_offsets + 2]
            ]
        ]

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text. Each invalid UTF-8 byte is treated as a question mark."""
        split_offsets = np.sort(
            np.concatenate([texts.offsets, self.stable_boundaries(texts)]),
            kind="stable",
        )
        segments = Texts(texts.data, split_offsets).to_arrow().dictionary_encode()
        ids = self._recall_or_encode(segments.dictionary).take(segments.indices)
        return list_array(
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, texts.offsets)],
            ids.values,
        )

    def decode(
        self, ids: pa.ListArray, added_tokens: Sequence[str] = ()
    ) -> pa.StringArray:
        """Decode each list of ids, skipping null and unknown ids. Ids for ``added_tokens`` start at ``size``."""
        token_bytes = pa.concat_arrays(
            [self.spellings.to_arrow(), pa.array(added_tokens, pa.large_binary())]
        )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(token_bytes))
        offsets = sizes_to_offsets(is_valid)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            list_array(offsets, token_bytes.take(flat_ids[is_valid])), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _recall_or_encode(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode distinct segments using a cache. Entries are never evicted, since common segments appear early."""
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[pc.index_in(self._known, segments).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_segments = segments.take(cache_misses)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_stretches(new_segments.to_pylist())]
        )
        if ids.nbytes + self._known.nbytes + new_segments.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_segments]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_stretches(self, segments: list[bytes]) -> pa.ListArray:
        words, segment_offsets = [], [0]
        for segment in segments:
            for piece in self._specials.split(_decode_lossy(segment)):
                if piece in self._special_letters:
                    words.append(self._special_letters[piece])
                else:
                    words += [word for word, _ in self._split(self._normalise(piece))]
            segment_offsets.append(len(words))
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[word_offsets[1:] - 1] = self._final_ids[
            code_points[word_offsets[1:] - 1]
        ]
        tokens = self._merges.merge(symbols, word_offsets)
        token_starts = np.flatnonzero(tokens != ABSORBED)
        return list_array(
            np.searchsorted(token_starts, word_offsets[segment_offsets]),
            tokens[token_starts],
        )


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Build a vocabulary from its JSON definition, cached across the tasks of a worker process."""
    return Vocabulary(definition)


def check_definition(config: dict) -> bool:
    """Return whether a parsed tokenizer definition is byte-for-byte lossless. Raise ValueError if it is unsupported."""
    model = config["model"]
    steps = [
        *_get_pipeline_steps(config["normalizer"], "normalizers"),
        *_get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"),
    ]

    def matches_pipeline(expected_steps: list[dict]) -> bool:
        return len(steps) == len(expected_steps) and all(
            step | expected == step for step, expected in zip(steps, expected_steps)
        )

    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain byte-pair models are supported.")
    if not matches_pipeline(_LOSSLESS_STEPS) and not matches_pipeline(_WORD_STEPS):
        raise ValueError(
            f"Text preparation by {[step['type'] for step in steps]} is not supported."
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"The decoder {config['decoder']['type']} is not supported.")
    for token in config["added_tokens"]:
        needs_context = any(map(token.get, ("single_word", "lstrip", "rstrip")))
        is_normalised = token["normalized"] and config["normalizer"]
        if (
            needs_context
            or is_normalised
            or not re.fullmatch(r"\S\S+", token["content"])
        ):
            raise ValueError(
                f"The added token {token['content']!r} is not matched literally within a word."
            )
    return (
        matches_pipeline(_LOSSLESS_STEPS)
        and bool(config["decoder"])
        and not model.get("end_of_word_suffix")
    )


def _get_pipeline_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _decode_lossy(segment: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a question mark to preserve the byte length."""
    try:
        return segment.decode()
    except UnicodeDecodeError:
        return (
            segment.decode(errors="surrogateescape").encode(errors="replace").decode()
        )
