"""Find stable token boundaries in text without whitespace, such as minified code, Base64 or Chinese.

The byte-level split pattern extends a word after a letter only with a letter, and after a digit only with a digit.
It has no lookbehind and uses lookahead only after whitespace. A letter or digit followed by a character of another
class therefore ends a word regardless of context, unless the pair is part of a special token. BPE merges never cross
word boundaries, so the tokens on either side are also independent.
"""

import re
import unicodedata
from collections import defaultdict
from functools import lru_cache
from itertools import groupby, pairwise

# Detecting a word boundary requires two characters of at most three bytes each.
CONTEXT_BYTES = 6
_CODE_POINTS = range(0x10000)


def find_next_word_end(data: bytes, special_tokens: tuple[str, ...]) -> int:
    """Return the offset of the first guaranteed word end, or ``len(data)``. Input may start or end mid-character."""
    text = data.decode(errors="surrogateescape")
    match = _compile_word_end_pattern(special_tokens).search(text)
    return (
        len(text[: match.end()].encode(errors="surrogateescape"))
        if match
        else len(data)
    )


@lru_cache(maxsize=1)
def _compile_word_end_pattern(special_tokens: tuple[str, ...]) -> re.Pattern:
    ranges_by_class = defaultdict(str)
    for char_class, run in groupby(map(chr, _CODE_POINTS), _get_stable_char_class):
        characters = list(run)
        ranges_by_class[
            char_class
        ] += f"{re.escape(characters[0])}-{re.escape(characters[-1])}"
    letters = ranges_by_class["letter"]
    digits = ranges_by_class["digit"]
    others = ranges_by_class["other"]
    special_pairs = {
        left + right for token in special_tokens for left, right in pairwise(token)
    }
    negative_lookaheads = "".join(f"(?!{re.escape(pair)})" for pair in special_pairs)
    return re.compile(
        f"(?=[{letters}][{digits}{others}]|[{digits}][{letters}{others}]){negative_lookaheads}."
    )


def _get_stable_char_class(character: str) -> str | None:
    """Return the character's class if Unicode 3.2 and the current version agree, as the tokenizer has its own tables."""
    category = unicodedata.category(character)
    if category in ("Cn", "Cs") or category != unicodedata.ucd_3_2_0.category(
        character
    ):
        return None
    return {"L": "letter", "N": "digit"}.get(category[0], "other")
