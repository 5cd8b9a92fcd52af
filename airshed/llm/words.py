"""Words of a text as bytes, for the operators that run in Python tasks.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. ``bytes.split`` breaks at exactly these.
"""

from __future__ import annotations

_LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text, in order; no words for a null text."""
    return text.encode("utf-8", "replace").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case and other letters as they are."""
    return text.encode("utf-8", "replace").translate(_LOWER_ASCII).split() if text else []
