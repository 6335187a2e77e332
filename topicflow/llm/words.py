"""Words of a text, split fast and in parts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

CHARS_AT_ONCE = 1_000_000
WHITE_SPACE = re.compile(r"\s")
BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8; ASCII white space and punctuation separate them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(BLANK).split()


def parts_of(text: str | None) -> Iterator[str]:
    """A text in parts of about CHARS_AT_ONCE characters, cut before white space; nothing for null."""
    at = 0
    while text and at < len(text):
        stop = WHITE_SPACE.search(text, at + CHARS_AT_ONCE)
        end = stop.start() if stop else len(text)
        yield text[at:end] if at or stop else text
        at = end
