"""Cutting UTF-8 texts into folded words without holding a very long text's words at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np

#: Maps A-Z to a-z, keeps a-z, 0-9 and every byte of a non-ASCII character, and blanks the rest.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Maps A-Z to a-z and ASCII white space to a blank, and keeps the rest.
LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
#: Maps ASCII white space to a blank, and keeps the rest.
SPACED = bytes(32 if 9 <= c <= 13 else c for c in range(256))
PIECE = 1 << 21


def folded_pieces(text: bytes, fold: bytes = FOLD, size: int = PIECE) -> Iterator[bytes]:
    """The folded text in pieces of about ``size`` bytes, cut at blanks (a word longer than a piece
    is kept whole)."""
    at = 0
    while at < len(text):
        end = min(len(text), at + size)
        piece = text[at:end].translate(fold)
        while end < len(text) and piece.rfind(b" ") <= 0:
            more = text[end:end + size].translate(fold)
            end += len(more)
            piece += more
        if end < len(text):
            piece = piece[:piece.rfind(b" ")]
        at += len(piece)
        yield piece


def word_codes(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The text's words, which ASCII white space parts, as numbers, and the word that each number stands for."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = [np.zeros(0, np.int64)]
    for piece in folded_pieces(text, SPACED):
        words = piece.split()
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return np.concatenate(codes), list(numbers)
