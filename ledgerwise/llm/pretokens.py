"""Cutting a text where byte-level BPE tokenizers always cut it.

The split pattern of these tokenizers lets a piece begin, but never go on,
with a space.  So a single space between two visible characters starts a new
piece, and the stretches between such spaces can be encoded on their own.
They repeat far more often than texts do, which makes them worth remembering.
"""

from __future__ import annotations

import re
from collections.abc import Callable

CUT = re.compile(r"(?<=\S) (?=\S)")


class Remembered(dict):
    """Results of ``make`` by stretch of text, forgotten all at once when full.

    Long stretches hardly come again and are not remembered, so the number of
    results bounds the memory too.
    """

    LONGEST = 100

    def __init__(self, make: Callable, most: int = 250_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, stretch: str):
        value = self.make(stretch)
        if len(stretch) <= self.LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[stretch] = value
        return value


class NotACut(Exception):
    """A space beside other white space, where a piece may go on."""


def after_space(make: Callable) -> Callable:
    """``make`` for a stretch that follows a single space, given without that space."""

    def of(stretch: str):
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            raise NotACut
        return make(" " + stretch)

    return of
