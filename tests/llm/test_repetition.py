"""Test repetition metrics against a pure-Python reference implementation. All texts are synthetic."""

import random
import re
from collections import defaultdict

from strata.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_doc_rows,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

RULES = RepetitionRules()
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_repetition_metrics(doc_id: int | None, text: str | None) -> dict:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]

    def find_repeated_ngram_starts(length: int) -> list[list[int]]:
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - length + 1):
            starts_by_ngram[tuple(words[start : start + length])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_words(starts: list[int], length: int) -> list[str]:
        return [
            words[index]
            for index in {
                start + offset for start in starts for offset in range(length)
            }
        ]

    def compute_char_share(matched_words: list[str]) -> float:
        return sum(map(len, matched_words)) / max(sum(map(len, words)), 1)

    shares = {
        "dup_line_share": compute_char_share(
            WORD_PATTERN.findall("\n".join(duplicate_lines))
        )
    }
    for length in RULES.top_gram_limits:
        ngram_stats = [
            (len(starts), compute_char_share(get_covered_words(starts[1:], length)))
            for starts in find_repeated_ngram_starts(length)
        ]
        shares[f"top_{length}gram_share"] = max(ngram_stats, default=(0, 0.0))[1]
    for length in RULES.duplicate_gram_limits:
        duplicate_starts = [
            start
            for starts in find_repeated_ngram_starts(length)
            for start in starts[1:]
        ]
        shares[f"dup_{length}gram_share"] = compute_char_share(
            get_covered_words(duplicate_starts, length)
        )
    n_repeat_words = len(
        get_covered_words(
            [start for starts in find_repeated_ngram_starts(5) for start in starts], 5
        )
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return shares | {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and all(shares[name] <= limit for name, limit in RULES.share_limits.items()),
    }


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "bé ",
        "#|",
        "\n",
        "\r\n",
        "\xa0",
        "\x1c",
        "😀\t",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(120))))
        for doc_id in range(300)
    ]
    docs += make_edge_case_docs(long_words=200_000)
    assert_same_rows(
        measure_repetition(make_docs_df(spark, docs)),
        [expected_repetition_metrics(*doc) for doc in docs],
    )


def test_base_rule_allows_at_most_20_percent_repeated_words(spark):
    docs = [
        (n_filler, f"a b c d e {generate_text(n_filler, n_filler)} a b c d e")
        for n_filler in (39, 40)
    ]
    result_df = measure_repetition(make_docs_df(spark, docs)).select(
        "doc_id", "base_failed"
    )
    assert dict(result_df.collect()) == {39: True, 40: False}


def test_drops_docs_with_short_repeats_missed_by_base_rule(spark):
    boilerplate = "\n".join(
        f"Subscribe now\n{generate_text(seed, 3)}" for seed in range(20)
    )
    docs = [(1, generate_text(1, 50)), (2, boilerplate), *make_edge_case_docs()]
    assert not expected_repetition_metrics(2, boilerplate)["base_failed"]
    assert_same_rows(
        drop_repetitive(make_docs_df(spark, docs)),
        make_doc_rows(doc for doc in docs if expected_repetition_metrics(*doc)["kept"]),
    )
    assert not expected_repetition_metrics(2, boilerplate)["kept"]


def test_handles_empty_input_and_null_text(spark):
    assert (
        measure_repetition(make_docs_df(spark, [])).collect()
        == drop_repetitive(make_docs_df(spark, [])).collect()
        == []
    )
    assert_same_rows(
        measure_repetition(make_docs_df(spark, [(1, None)])),
        [expected_repetition_metrics(1, None)],
    )
