"""Splitting texts of any length into words with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20


def word_lists(raw: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The words of ``raw``, separated by ASCII white space, about ``piece`` bytes at a time."""
    rest = b""
    for start in range(0, len(raw), piece):
        part = rest + raw[start:start + piece]
        words = part.split()
        rest = words.pop() if words and start + piece < len(raw) and not part[-1:].isspace() else b""
        yield words


def encoded(text: str | None) -> bytes:
    """A text as UTF-8; null is empty."""
    return (text or "").encode("utf-8", "replace")
