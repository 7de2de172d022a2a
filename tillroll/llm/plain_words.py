"""Texts reduced to their words: A to Z in lower case, and one space for every run of
characters between words. A word is a run of ASCII digits and letters and of characters
beyond ASCII."""

from __future__ import annotations

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""A word in a text whose letters still have their case."""

_BETWEEN = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SPACED = bytes.maketrans(_BETWEEN, b" " * len(_BETWEEN))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return (text or b"").translate(_SPACED).lower().split()
