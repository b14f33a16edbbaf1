"""Chat template rendering and parsing, with escaping to prevent control token injection."""

import re

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# This template's delimiters, plus special tokens used by common chat models.
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "<unk>", "[INST]", "[/INST]")

# Matches a control string with zero or more backslashes after its first character.
_CONTROL_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in CONTROL_STRINGS
    )
)


def escape(text: str) -> str:
    """Insert a backslash into each control string, including those that are already escaped."""
    return _CONTROL_PATTERN.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    return _CONTROL_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def header(role: str) -> str:
    return TURN + escape(role) + TEXT


def render(role: str, text: str) -> str:
    return header(role) + escape(text) + END


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse concatenated :func:`render` output into (role, text) pairs."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]
