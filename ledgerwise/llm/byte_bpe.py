"""Byte-level BPE encoding and decoding.

A byte-pair encoding is the only way to write a text in tokens of which each
adjacent pair would come out unchanged if its bytes were encoded alone.  So
encoding needs no merging of the whole text: an Aho-Corasick automaton finds
the longest tokens, and where two neighbours are not compatible, shorter ones
are tried; a dead end goes back one token.  Every position is given up at most once,
which keeps the time linear in the length of the text.

Odd input: a NULL text counts as empty and gives no ids; a lone piece of any
length is encoded as one piece.  Added columns replace columns of their name.

Workers answer a batch in slices, since the results of a whole one take as much
memory as its texts, and again in each process that passes them on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .pretokens import CUT, NotACut, Remembered, after_space
from .workers import built, read_bytes, share

# The split pattern that belongs to the published byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE = 500  # values answered at once


def sliced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            yield batch.slice(first, SLICE)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the text of a rank file."""
    fields = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in fields}


def merge_by_rank(ranks: dict[bytes, int], piece: bytes) -> list[bytes]:
    """Plain BPE of a short piece: merge the lowest-ranked pair until none is left."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], 1 << 32), i) for i in range(len(parts) - 1))
        if rank == 1 << 32:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, rank_lines: bytes, split: str = SPLIT):
        self.ranks = read_ranks(rank_lines)
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.halves = Remembered(self._halves)
        self.compatible = Remembered(self._compatible)
        self.packed_pieces = Remembered(
            lambda piece: b"".join(map(self.packed.__getitem__, self.piece(piece.encode()))), 150_000)
        self.after_space = Remembered(after_space(self._stretch), 300_000)

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes this one; a single byte has none."""
        earlier = {t: r for i in range(len(token)) for j in range(i + 1, len(token) + 1)
                   if (r := self.ranks.get(t := token[i:j])) is not None and t != token}
        return merge_by_rank(earlier, token) if len(token) > 1 else []

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Tokens that stand at one edge while this one is built, each with the rank of the merge that ends it."""
        edge, ended = [], 1 << 32
        while token:
            edge.append((token, ended))
            ended = self.ranks[token]
            token = self.halves[token][side] if len(token) > 1 else b""
        return edge

    def _compatible(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether no merge reaches across the border before both tokens are whole.

        Of merges with equal rank the leftmost comes first.
        """
        right_edge = self._edge(pair[1], 0)
        return not any((rank := self.ranks.get(left + right)) is not None and rank < left_ended and rank <= right_ended
                       for left, left_ended in self._edge(pair[0], -1) for right, right_ended in right_edge)

    def piece(self, piece: bytes) -> list[bytes]:
        """Tokens of one match of the split pattern."""
        if piece in self.ranks:
            return [piece]
        latin = piece.decode("latin-1")
        longest = [token for _, token in self.automaton.iter_long(latin)]
        if all(map(self.compatible.__getitem__, pairwise(longest))):
            return longest
        starting: list[list[bytes]] = [[] for _ in piece]
        for end, token in self.automaton.iter(latin):
            starting[end + 1 - len(token)].append(token)
        taken: list[bytes] = []
        given_up = set()
        at = 0
        while at < len(piece):
            choices = starting[at]  # shortest first
            while choices:
                token = choices.pop()
                if at + len(token) not in given_up and (not taken or self.compatible[taken[-1], token]):
                    taken.append(token)
                    at += len(token)
                    break
            else:
                if not taken:
                    raise ValueError("the ranks do not cover every byte")
                given_up.add(at)
                at -= len(taken.pop())
        return taken

    def _stretch(self, text: str) -> bytes:
        return b"".join(map(self.packed_pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        stretches = text.split(" ")
        try:
            if stretches[0][-1:].isspace():
                raise NotACut
            return self._stretch(stretches[0]) + b"".join(map(self.after_space.__getitem__, stretches[1:]))
        except NotACut:
            stretches = CUT.split(text)
            return self._stretch(stretches[0]) + b"".join(self._stretch(" " + s) for s in stretches[1:])

    def forget(self) -> None:
        """Give back the memory of what was remembered of texts."""
        self.packed_pieces.clear()
        self.after_space.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: each text's token ids, packed as little-endian 32-bit integers."""
    shared = share(df.sparkSession, read_bytes(rank_file))

    @F.arrow_udf(BinaryType())
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = built(shared, ByteBpe)
        for texts in sliced(batches):
            yield pa.array((bpe.encode(text.as_py()) for text in texts), pa.binary())
        bpe.forget()  # the worker may idle beside tasks that need the memory

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that the packed ids stand for."""
    shared = share(df.sparkSession, read_bytes(rank_file))

    @F.arrow_udf(BinaryType())
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = built(shared, lambda lines: {rank: token for token, rank in read_ranks(lines).items()})
        for packed in sliced(batches):
            yield pa.array((b"".join(map(token.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist()))
                            for x in packed), pa.binary())

    return df.withColumn(decoded, bytes_of(F.col(ids)))
