"""Toxicity scores by compression distance.

Two zstandard dictionaries are made from labelled texts.  Both hold common
ordinary text; one also holds what toxic texts repeat and ordinary ones do
not.  A window (one word) that the second dictionary compresses further is
closer to toxic text.  How telling each pair of compressed lengths is, and from
which sum on a text counts as toxic, is calibrated on the labelled texts.

Learning takes at most ``LABELLED_ROWS`` labelled rows, each of at most
``LONGEST`` characters; scoring takes every whole text.

Odd input: NULL and empty texts get the score of a text without any telling
window; without toxic or without ordinary examples every score is the share of
toxic labels (0 if there are no labels at all).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .pretokens import Remembered
from .workers import built, share

LABELLED_ROWS = 4_000
LONGEST = 100_000
SHORTEST_STEM, LONGEST_STEM = 4, 12
CARRIER = b"0123456789abcdefghijklmnopqrstuvwxyz"  # zstandard finds no match in a block's last bytes
EDGE = re.compile(r"^\W+|\W+$")


def words(text: str | None) -> set[str]:
    return {EDGE.sub("", word) for word in set((text or "").lower().split())} - {""}


def stems(text: str) -> set[str]:
    """Beginnings of words, and whole words, with the spaces around them."""
    found = set()
    for word in words(text):
        found.update(f" {word[:k]}" for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM)))
        found.add(f" {word} ")
    return found


def telling_stems(toxic: list[str], ordinary: list[str], least: float = 7.0, times: float = 8.0) -> list[str]:
    """Stems that toxic texts hold ``times`` as often, beyond chance, the strongest first."""
    n, m = len(toxic), len(ordinary)
    a, b = Counter(), Counter()
    for text in toxic:
        a.update(stems(text))
    for text in ordinary:
        b.update(stems(text) & a.keys())

    strength = {}
    for stem, count in a.items():
        p, q = count / n, b[stem] / m
        spread = math.sqrt((count + b[stem] + 1) / (n + m) * (1 / n + 1 / m))
        if count > 3 and (p - q) / spread >= least and p >= times * (b[stem] + 0.5) / m:
            strength[stem] = (p - q) / spread
    kept: list[str] = []
    for stem in sorted(strength, key=lambda s: (-strength[s], -len(s), s)):
        if not any(stem in k or k in stem for k in kept):
            kept.append(stem)
    return kept[:500]


def ordinary_content(ordinary: list[str], size: int = 4096) -> bytes:
    samples = [text[i:i + 200].lower().encode() for text in ordinary[:2000] for i in range(0, len(text), 200)][:20_000]
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8, steps=4).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(samples)[:size]


class Distance:
    """Compressed lengths of a window under the two dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary = self._compressor(b"\n" * len(toxic) + ordinary)
        self.toxic = self._compressor(toxic + ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=14, hash_log=14, search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=held)

    def __call__(self, word: str) -> tuple[int, int] | None:
        """Bytes saved by the toxic dictionary, and bytes still needed; None if it saves nothing."""
        window = f" {word} ".encode() + CARRIER
        needed = len(self.toxic.compress(window))
        saved = len(self.ordinary.compress(window)) - needed
        return (saved, needed) if saved > 0 else None


class Toxicity:
    """Scores texts with what ``learn`` found."""

    def __init__(self, learned: dict):
        self.weights, self.bounds, self.shares = learned["weights"], learned["bounds"], learned["shares"]
        self.distance = Remembered(Distance(learned["ordinary"], learned["toxic"]))

    def evidence(self, text: str | None) -> float:
        found = Counter(d for w in words(text) if (d := self.distance[w]))
        return sum(self.weights.get(d, 0.0) * min(n, 3) for d, n in found.items())

    def score(self, text: str | None) -> float:
        return self.shares[bisect_right(self.bounds, self.evidence(text))]


def rising_shares(evidence: list[float], labels: list[int]) -> tuple[list[float], list[float]]:
    """Share of label 1 as a rising step function of the evidence (pool adjacent violators)."""
    by_value: dict[float, list[int]] = {}
    for value, label in zip(evidence, labels, strict=True):
        by_value.setdefault(value, []).append(label)
    steps: list[list[float]] = []  # lowest value, ones, rows
    for value in sorted(by_value):
        steps.append([value, sum(by_value[value]), len(by_value[value])])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, ones, rows = steps.pop()
            steps[-1][1] += ones
            steps[-1][2] += rows
    return [s[0] for s in steps[1:]], [(s[1] + 0.01) / (s[2] + 0.02) for s in steps]


def learn(texts: list[str], labels: list[int]) -> dict:
    """Dictionaries, weights and calibration from labelled texts; plain values only."""
    toxic = [t for t, label in zip(texts, labels, strict=True) if label]
    ordinary = [t for t, label in zip(texts, labels, strict=True) if not label]
    learned = {"ordinary": b"", "toxic": b"", "weights": {}, "bounds": [], "shares": [len(toxic) / max(1, len(texts))]}
    if not toxic or not ordinary:
        return learned
    learned["ordinary"] = ordinary_content(ordinary)
    learned["toxic"] = " ".join(reversed(telling_stems(toxic, ordinary))).encode()

    distance = Remembered(Distance(learned["ordinary"], learned["toxic"]))
    seen = {1: Counter(), 0: Counter()}
    for text, label in zip(texts, labels, strict=True):
        seen[bool(label)].update({d for w in words(text) if (d := distance[w])})
    n, m = len(toxic), len(ordinary)
    weights = {d: math.log((seen[1][d] + 0.5) / (n + 1) * (m + 1) / (seen[0][d] + 0.5)) for d in seen[1]}
    learned["weights"] = {d: w for d, w in weights.items() if w > 0.7}
    scorer = Toxicity(learned)
    learned["bounds"], learned["shares"] = rising_shares([scorer.evidence(t) for t in texts], labels)
    return learned


def learn_from(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> dict:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (documents.select("doc_id", "text").where(F.length("text") <= LONGEST)
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return learn([row["text"] for row in sample], [int(row["toxic"] > 0) for row in sample])


def score_toxicity(df: DataFrame, learned: dict, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``: how likely each whole text would be labelled toxic, from 0 to 1."""
    shared = share(df.sparkSession, learned)

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        toxicity = built(shared, Toxicity)
        return pa.array([toxicity.score(t.as_py()) for t in texts], pa.float64())

    return df.withColumn(score, scored(F.col(text)))
