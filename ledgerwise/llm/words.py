"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes of a text's UTF-8 form between separators, which are
ASCII characters; A-Z count as a-z.  Two different words share a hash with a
chance of about one in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1_000_000  # bytes of text worked on at once, which take about 40 times their size; but at least one text
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def separators(characters: str) -> np.ndarray:
    """A value per byte: 0 for the given ASCII separators, else a fixed random odd number."""
    values = np.random.Generator(np.random.PCG64(20)).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[ord(c) for c in characters]] = 0
    return values


WHITE_SPACE = separators(" \t\n\v\f\r")
ALL_BUT_ALPHANUMERIC = separators("".join(c for c in map(chr, range(128)) if not c.isalnum()))


class Words(NamedTuple):
    hashes: np.ndarray
    counts: np.ndarray  # words of each text


def mixed(x: np.ndarray) -> np.ndarray:
    """Each bit of the result depends on all bits of the input; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``BLOCK`` bytes; NULL becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    total = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))))
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(total, total[first] + BLOCK, side="right")) - 1)
        yield texts.slice(first, after - first)
        first = after


def words_of(texts: pa.Array, values: np.ndarray = WHITE_SPACE) -> Words:
    """Hashes of all words of a slice that ``blocks`` gave, text after text."""
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    value = values[data]
    inside = value > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = edges[:-1][np.diff(edges) > 0]
    begins[opening] = inside[opening]  # a text's first word never goes on from the text before
    number = np.cumsum(begins)
    counts = np.diff(np.concatenate(([0], number))[edges])
    if not len(number) or not number[-1]:
        return Words(np.zeros(0, np.uint64), counts)
    number, value = number[inside], value[inside]
    start = np.flatnonzero(np.diff(number, prepend=0))
    place = np.arange(len(value)) - start[number - 1]
    powers = np.multiply.accumulate(np.full(place.max() + 1, FACTOR))
    return Words(mixed(np.add.reduceat(value * powers[place], start)), counts)
