"""Cutting texts at white space."""

from __future__ import annotations

import re

# Unicode white space, as the inside of a regular expression's character class.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

find_words = re.compile(f"[^{SPACE}]+").findall

_ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space (space, tab to carriage return), A to Z in lower case."""
    # bytes.split() cuts at exactly these six characters; other bytes of UTF-8 are never below 128.
    return (text or "").encode().translate(_ASCII_LOWER).split()
