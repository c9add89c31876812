"""Cutting a text where byte-level BPE never joins it, so that frequent pieces are encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable

#: Longest piece of text that a worker remembers, and how many of each generation.
REMEMBERED_CHARS, REMEMBERED_PIECES = 48, 500_000
_SPACE_RUN = re.compile(r" \s|\s |\x00")


def pieces(text: str) -> list[str] | None:
    """The text cut before every space, or None if it has longer runs of white space with spaces.

    Byte-level BPE starts a pre-token at each single space between two other characters, so the
    ids of the pieces, one after the other, are the ids of the text.
    """
    return None if _SPACE_RUN.search(text) else text.replace(" ", "\0 ").split("\0")


class Recent(dict):
    """Values of a function of a piece, kept for the pieces used lately.

    When a generation is full, the one before it is forgotten; what is used again moves on.
    """

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, piece: str) -> bytes:
        value = self.older.get(piece)
        if value is None:
            value = self.function(piece)
        if len(piece) <= REMEMBERED_CHARS:
            self.turn()
            self[piece] = value
        return value

    def turn(self) -> None:
        """Start a new generation if this one is full."""
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
