"""Finding benchmark passages in training documents with an FM-index.

Every shard of documents (the words of a few megabytes of text) gets an index:
the Burrows-Wheeler transform of its words in a wavelet matrix, with every
``SAMPLE``-th suffix position kept.  All windows of the benchmark are searched
backward at once; occurrences are located through the kept positions, and the
words they cover are merged to spans.  Only runs of words that the benchmark
knows enter the index, as no window can occur elsewhere.

A window is ``WINDOW`` words in a row; an item with fewer words is one window.
The benchmark is sent to the workers in parts of at most ``PART`` characters;
if there is more than one part, results so far are kept in the checkpoint
folder between passes.

Odd input: a NULL text has no words and no hits; an item without words has no
window; an item without id marks words but is not listed; repeated items
count once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .suffixes import suffix_array
from .words import ALL_BUT_ALPHANUMERIC, blocks, words_of
from .workers import share

WINDOW, SAMPLE, PART = 10, 8, 20_000_000
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


class WaveletMatrix:
    """Rank of any symbol at any position of a sequence, for many at once."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (sequence >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, before, len(sequence) - before[-1]))
            sequence = np.concatenate((sequence[ones == 0], sequence[ones == 1]))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        low = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - low


class FmIndex:
    """Index of a sequence of symbols from 1 up; 0 is its end."""

    def __init__(self, symbols: np.ndarray, most: int):
        sequence = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(sequence, len(sequence))
        self.last = sequence[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=most + 1))))
        self.ranks = WaveletMatrix(self.last, int(most).bit_length())
        kept = order % SAMPLE == 0
        self.kept_before = np.concatenate(([0], np.cumsum(kept)))
        self.positions = order[kept]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each pattern (all of one length); empty if none does."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        alive = np.arange(len(patterns))
        for symbols in patterns.T[::-1]:
            symbol = symbols[alive]
            low[alive] = self.smaller[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.smaller[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Position of each suffix: step back through the text to one that was kept."""
        found, steps, at = np.empty(len(suffixes), np.int64), 0, suffixes
        open_ = np.arange(len(suffixes))
        while len(open_):
            kept = self.kept_before[at + 1] > self.kept_before[at]
            found[open_[kept]] = self.positions[self.kept_before[at[kept]]] + steps
            open_, at = open_[~kept], at[~kept]
            at = self.smaller[self.last[at]] + self.ranks.rank(self.last[at], at)
            steps += 1
        return found


def windows_of(items: list[tuple[str | None, str | None]]) -> dict:
    """Known words and distinct windows by length, from (id, text) pairs; plain arrays and lists."""
    texts = pa.array([text for _, text in items], pa.string())
    parts = [words_of(block, ALL_BUT_ALPHANUMERIC) for block in blocks(texts)]
    words = np.concatenate([p.hashes for p in parts]) if parts else np.zeros(0, np.uint64)
    known, codes = np.unique(words, return_inverse=True)
    ends = np.cumsum(np.concatenate([p.counts for p in parts])) if parts else []
    owners: dict[tuple[int, ...], set[str]] = {}
    begin = 0
    for (item, _), end in zip(items, ends, strict=True):
        for at in range(begin, max(begin + 1, end - WINDOW + 1) if end > begin else begin):
            owners.setdefault(tuple((codes[at:min(end, at + WINDOW)] + 2).tolist()), set()).update({item} - {None})
        begin = end
    by_length = {}
    for window, ids in owners.items():
        by_length.setdefault(len(window), ([], []))
        by_length[len(window)][0].append(window)
        by_length[len(window)][1].append(sorted(ids))
    return {"known": known, "windows": {n: (np.array(w), ids) for n, (w, ids) in by_length.items()}}


def occurrences(words: np.ndarray, counts: np.ndarray, benchmark: dict) -> list[tuple[int, np.ndarray, list[str]]]:
    """Window length, first words, and item ids of every window that occurs within one text."""
    known, windows = benchmark["known"], benchmark["windows"]
    if not len(words) or not windows:
        return []
    code = np.searchsorted(known, words)
    code[code == len(known)] = 0
    symbols = np.where(known[code] == words, code + 2, 1)
    # A run ends at an unknown word and at the end of a text.
    run = np.cumsum((symbols == 1) | np.isin(np.arange(len(words)), np.cumsum(counts)))
    usable = (symbols > 1) & (np.bincount(run)[run] >= min(windows))
    place = np.flatnonzero(usable)
    if not len(place):
        return []
    gap = np.flatnonzero(np.diff(run[place])) + 1  # symbol 1, which no window has, keeps runs apart
    index = FmIndex(np.insert(symbols[place], gap, 1), len(known) + 1)
    place = np.insert(place, gap, -1)
    found = []
    for length, (patterns, ids) in windows.items():
        low, high = index.search(patterns)
        hit, times = np.flatnonzero(low < high), (high - low)[low < high]
        ends = np.cumsum(times)
        suffixes = np.arange(times.sum()) + np.repeat(low[hit] - (ends - times), times)
        starts = place[index.locate(suffixes)]
        found += [(length, at, ids[w]) for w, at in zip(hit, np.split(starts, ends[:-1]), strict=bool(len(hit)))]
    return found


def search_block(block: pa.Array, benchmark: dict, earlier: list[dict | None]) -> list[dict]:
    """Per text: number of words, merged spans of hit words, and ids of the items that occur."""
    words, counts = words_of(block, ALL_BUT_ALPHANUMERIC)
    first = np.cumsum(counts) - counts
    change, items = np.zeros(len(words) + 1, np.int64), [set() for _ in counts]
    of_text = np.repeat(np.arange(len(counts)), counts)
    for length, starts, ids in occurrences(words, counts, benchmark):
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        for text in set(of_text[starts].tolist()):
            items[text].update(ids)
    for text, before in enumerate(earlier):
        if before:
            items[text].update(before["items"])
            for span in before["spans"]:
                change[first[text] + span["start"]] += 1
                change[first[text] + span["end"]] -= 1
    hit = np.cumsum(change)[:-1] > 0
    out = []
    for at, n, ids in zip(first, counts, items, strict=True):
        edges = np.flatnonzero(np.diff(hit[at:at + n].astype(np.int8), prepend=0, append=0)) if ids or hit[at:at + n].any() else []
        out.append({"n_words": int(n), "spans": [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)],
                    "items": sorted(ids)})
    return out


def searcher(shared: Broadcast) -> Callable[[Column, Column], Column]:
    """Column function that searches texts for one part of the benchmark and adds to earlier findings."""
    output = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array, before: pa.Array) -> pa.Array:
        out, at = [], 0
        for block in blocks(texts):
            out += search_block(block, shared.value["data"], before.slice(at, len(block)).to_pylist())
            at += len(block)
        return pa.array(out, output)

    return searched


def find_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "found") -> DataFrame:
    """Add ``found``: ``n_words``, ``spans`` of hit words (numbers of words, end exclusive) and ``items`` (ids)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART))
    df = df.withColumn(found, F.lit(None).cast(f"struct<{FOUND.replace(' long', ': long').replace(' array', ': array')}>"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = share(df.sparkSession, windows_of([(r["item_id"], r["text"]) for r in rows]))

        df = df.withColumn(found, searcher(shared)(F.col(text), F.col(found)))
        if part < parts - 1:
            df = df.checkpoint()
            shared.unpersist()
    return df


def without_words(text: str | None, spans: list[dict]) -> str | None:
    """The text without the words in the spans and what stands between them."""
    if text is None or not spans:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    out, at = [], 0
    for span in spans:
        out.append(data[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*out, data[at:]]).decode()


def cut_words(text: Column, spans: Column) -> Column:
    """``without_words`` for a column; only texts with spans are sent to Python."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array([without_words(t, s or []) for t, s in zip(texts.to_pylist(), all_spans.to_pylist(), strict=True)], pa.string())

    hit = F.size(spans) > 0
    return F.when(hit, cut(F.when(hit, text), F.when(hit, spans))).otherwise(text)
