"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Words are split on ASCII whitespace, and lines on line feeds. Each text is evaluated independently, so no
shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import splitmix64, sizes_to_offsets, run_offsets, segment_sums
from strata.llm.frames import unique_column_name
from strata.llm.tasks import apply_text_udf, struct_array
from strata.llm.texts import WHITESPACE, Texts, Words, build_byte_mask

_SYMBOLS = build_byte_mask(b"#*$%&|<>")
_LINE_FEED = build_byte_mask(b"\n")
_ROLLING_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum character fractions by n-gram length, from Rae et al. (2021), table A1.
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting short or repetitive texts.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in
    repeated windows of ``repeat_window`` words. The coverage rules limit the fraction of word characters in
    *later* occurrences of the most frequent n-gram, of any n-gram, and of any line. First occurrences are not
    redundant, so they are not counted.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    top_gram_limits: Mapping[int, float] = field(default_factory=TOP_NGRAM_LIMITS.copy)
    duplicate_gram_limits: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )
    duplicate_line_limit: float = 0.20

    @property
    def share_limits(self) -> dict[str, float]:
        """The limit for each coverage rule, keyed by metric name."""
        return {
            "dup_line_share": self.duplicate_line_limit,
            **{
                f"top_{length}gram_share": limit
                for length, limit in self.top_gram_limits.items()
            },
            **{
                f"dup_{length}gram_share": limit
                for length, limit in self.duplicate_gram_limits.items()
            },
        }

    def base_failed(self, metrics: Column) -> Column:
        """Return whether a text fails the base rule."""
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | too_repetitive

    def kept(self, metrics: Column) -> Column:
        """Return whether a text passes all rules."""
        within_limits = (
            metrics[name] <= limit for name, limit in self.share_limits.items()
        )
        return reduce(and_, within_limits, ~self.base_failed(metrics))


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, counts, the ``base_failed`` and ``kept`` flags, and coverage fractions for each row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. Null or empty text
    has all-zero metrics and is not kept. Ids are passed through unchanged, including nulls and duplicates, and
    other columns are ignored. Long texts are not truncated, so memory usage is proportional to their length.
    Ties for the most frequent n-gram go to the one covering the most characters.
    """
    with_metrics = docs.select("doc_id", _repetition_metrics(rules).alias("measures"))
    metrics = F.col("measures")
    return with_metrics.select(
        "doc_id",
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in rules.share_limits),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``measure_repetition`` marks as ``kept``, leaving all columns unchanged."""
    metrics_col = unique_column_name(docs, "measures")
    return (
        docs.withColumn(metrics_col, _repetition_metrics(rules))
        .where(rules.kept(F.col(metrics_col)))
        .drop(metrics_col)
    )


def _repetition_metrics(rules: RepetitionRules) -> Column:
    fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in rules.share_limits),
    ]
    return apply_text_udf(
        partial(_measure_block, rules=rules), ", ".join(fields), F.col("text")
    )


def _measure_block(texts: Texts, rules: RepetitionRules) -> pa.StructArray:
    words = texts.runs_of(~WHITESPACE)
    char_offsets = sizes_to_offsets(words.vocabulary.code_points()[words.codes])
    word_chars = np.diff(char_offsets[words.offsets])
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, char_offsets)
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": n_dup_lines,
    }
    covered_chars = {"dup_line_share": dup_line_chars}

    def sum_per_text(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, np.searchsorted(starts, words.offsets))

    max_length = max(
        [rules.repeat_window, *rules.top_gram_limits, *rules.duplicate_gram_limits]
    )
    for length, starts, first_starts in _find_repeated_ngrams(words, max_length):
        is_duplicate = starts != first_starts
        dup_starts = starts[is_duplicate]
        if length == rules.repeat_window:
            counts["n_repeat_words"] = sum_per_text(
                starts, _non_overlapping_ends(starts, length) - starts
            )
        if length in rules.duplicate_gram_limits:
            char_counts = (
                char_offsets[_non_overlapping_ends(dup_starts, length)]
                - char_offsets[dup_starts]
            )
            covered_chars[f"dup_{length}gram_share"] = sum_per_text(
                dup_starts, char_counts
            )
        if length in rules.top_gram_limits:
            covered_chars[f"top_{length}gram_share"] = _count_top_ngram_chars(
                words, char_offsets, dup_starts, first_starts[is_duplicate], length
            )
    return struct_array(
        counts
        | {
            name: covered_chars[name] / np.maximum(word_chars, 1)
            for name in rules.share_limits
        }
    )


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, start positions, first-occurrence positions)`` for n-grams repeated within a text.

    A rolling hash is extended by one word for each length. A repeated n-gram must have a repeated prefix, so
    unique n-grams are pruned at each step.
    """
    word_hashes = splitmix64(words.owners << 32 | words.codes)
    text_ends = words.offsets[1:][words.owners]
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_MULTIPLIER
            + word_hashes[starts + length - 1]
        )
        order = np.argsort(hashes)
        group_offsets = run_offsets(hashes[order])
        sizes = np.diff(group_offsets)
        is_repeated = np.empty(len(starts), bool)
        first_starts = np.empty_like(starts)
        is_repeated[order] = np.repeat(sizes > 1, sizes)
        first_starts[order] = np.repeat(
            np.minimum.reduceat(starts[order], group_offsets[:-1]), sizes
        )
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts, first_starts[is_repeated]


def _non_overlapping_ends(starts: np.ndarray, length: int) -> np.ndarray:
    """Return n-gram ends for sorted ``starts``, clipped to the next start so that no word is counted twice."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _count_top_ngram_chars(
    words: Words,
    char_offsets: np.ndarray,
    dup_starts: np.ndarray,
    first_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Count the characters covered by each text's most frequent n-gram, excluding its first occurrence."""
    packed_keys = np.sort(first_starts << 32 | dup_starts)
    starts = packed_keys & 0xFFFFFFFF
    group_offsets = run_offsets(packed_keys >> 32)
    char_counts = segment_sums(
        char_offsets[_non_overlapping_ends(packed_keys, length) & 0xFFFFFFFF]
        - char_offsets[starts],
        group_offsets,
    )
    packed_max = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        packed_max,
        words.owners[starts[group_offsets[:-1]]],
        np.diff(group_offsets) << 32 | char_counts,
    )
    return packed_max & 0xFFFFFFFF


def _count_duplicate_lines(
    texts: Texts, words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and the word characters in them."""
    lines = texts.runs_of(~_LINE_FEED)
    first_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    char_counts = char_offsets[end_word] - char_offsets[first_word]
    char_counts[np.unique(lines.owners << 32 | lines.codes, return_index=True)[1]] = 0
    return segment_sums(char_counts > 0, lines.offsets), segment_sums(
        char_counts, lines.offsets
    )
