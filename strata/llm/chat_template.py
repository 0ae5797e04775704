r"""Chat template that formats each turn as ``<|im_start|>role\ntext<|im_end|>\n``.

Roles and texts are backslash-escaped so they never contain ``<|``. This prevents injection of turn markers
or other special tokens, and is fully reversible.
"""

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and the special token prefix ``<|``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def header(role: str) -> str:
    """Format a turn's header line, which contains the escaped role."""
    return escape(role).replace("\n", "\\n") + "\n"


def unescape(text: str) -> str:
    """Unescape a role, a text, or a concatenation of them."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
