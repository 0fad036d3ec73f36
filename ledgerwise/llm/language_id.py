"""Language identification by cross-parsing.

Each language is known by a stretch of labelled text, held as a suffix
automaton that follows any substring of it.  A document is cut into the longest
phrases that occur in a language's text; the language that needs the fewest
bits to name its phrases wins.  All languages and many stretches of documents
are parsed side by side, one character at a time.

A language's text is put together from at most ``DOCUMENTS`` labelled documents
and ``TEXT`` characters, less where there are so many languages that all
automata together would pass ``STATES`` characters.  Documents of more than
``LONG`` characters are taken first, shorter ones where those are too few.

Odd input: ``und`` with score 0 for a NULL text, one without a letter, or when
no labelled text was given; of languages that tie, the first by name wins.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workers import built, share

DOCUMENTS, TEXT, STATES = 64, 16_000, 400_000
LONG = 40
WIDTH = 64  # symbols with a column in the table; steps by rarer letters are held in a sorted list
STRETCH = 512  # characters of a document parsed in one lane
TOGETHER = 2_000_000  # characters parsed side by side


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the start, and every path spells a substring."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in symbols:
        new, at = len(steps), last
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            there = steps[at][symbol]
            if longest[there] > longest[at] + 1:  # only the shorter strings of that state end here as well
                shorter = len(steps)
                steps.append(dict(steps[there]))
                longest.append(longest[at] + 1)
                link.append(link[there])
                link[there] = shorter
                while at >= 0 and steps[at].get(symbol) == there:
                    steps[at][symbol] = shorter
                    at = link[at]
                there = shorter
            link[new] = there
        last = new
    return steps


class Alphabet:
    """Characters to symbols: 0 for a run of anything but letters, 1 for letters not in ``letters``, then one for each."""

    def __init__(self, letters: str):
        self.table = np.zeros(0x110000, np.int32)
        alphabetic = [c for c in range(0x110000) if chr(c).isalpha()]
        self.table[alphabetic] = 1
        self.table[[ord(c) for c in letters]] = np.arange(2, 2 + len(letters))

    def __call__(self, text: str) -> np.ndarray:
        symbols = self.table[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
        kept = symbols > 0
        kept[1:] |= symbols[:-1] > 0
        return symbols[kept]


def learn(texts: dict[str, list[str]]) -> dict:
    """Automata of all languages in one table, from each language's texts; plain values only."""
    languages = sorted(texts)
    most = min(TEXT, STATES // max(1, len(languages)))
    joined = {}
    for language in languages:
        share_of_text = max(1, most // max(1, len(texts[language])))
        joined[language] = " ".join(t[:share_of_text] for t in texts[language]).lower()
    counts: dict[str, int] = {}
    for text in joined.values():
        for letter in filter(str.isalpha, text):
            counts[letter] = counts.get(letter, 0) + 1
    letters = "".join(sorted(sorted(counts), key=lambda c: -counts[c]))
    alphabet = Alphabet(letters)
    tables, starts, ends, bits, rare = [], [], [], [], {}
    for language in languages:
        symbols = alphabet(joined[language])
        steps = suffix_automaton(symbols.tolist())
        start = sum(map(len, tables))
        table = np.full((len(steps), WIDTH), -1, np.int32)
        for state, ways in enumerate(steps):
            if max(ways, default=0) >= WIDTH:
                rare |= {(start + state) * (len(letters) + 2) + s: start + to for s, to in ways.items() if s >= WIDTH}
                ways = {s: to for s, to in ways.items() if s < WIDTH}
            table[state, list(ways)] = list(ways.values())
        end = next(state for state, ways in enumerate(steps) if not ways)  # the whole text: nothing goes on from here
        again = start + np.where(table[0] >= 0, table[0], end)  # the next phrase begins with this symbol, or is only it
        tables.append(np.where(table >= 0, start + table, ~again).astype(np.int32))
        starts.append(start)
        ends.append(start + end)
        # A phrase names a place in the text or one symbol, so a language of little text is not cheap by itself.
        bits.append(float(np.log2(len(symbols) + len(letters) + 2)))
    return {"languages": languages, "letters": letters, "starts": starts, "ends": ends, "bits": bits,
            "rare": np.array(sorted(rare.items()), np.int64).reshape(-1, 2),
            "table": np.concatenate(tables) if tables else np.zeros((0, WIDTH), np.int32)}


class Languages:
    def __init__(self, learned: dict):
        self.names, self.bits = learned["languages"], np.array(learned["bits"])
        self.table, self.starts = learned["table"].reshape(-1), np.array(learned["starts"], np.int32)
        self.ends = np.array(learned["ends"], np.int32)
        self.alphabet, self.symbols = Alphabet(learned["letters"]), len(learned["letters"]) + 2
        self.rare, self.to = np.append(learned["rare"], [[np.iinfo(np.int64).max, -1]], axis=0).T.copy()

    def rare_steps(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """What the table would hold for symbols that have no column in it."""
        def found(states: np.ndarray) -> np.ndarray:
            steps = states.astype(np.int64) * self.symbols + symbols
            at = np.searchsorted(self.rare, steps)
            return np.where(self.rare[at] == steps, self.to[at], -1)

        after, first = found(states), found(self.starts[:, None])
        return np.where(after >= 0, after, ~np.where(first >= 0, first, self.ends[:, None]))

    def phrases(self, documents: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each document in each language."""
        sizes = np.array([len(d) for d in documents])
        lanes_of = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(documents)), lanes_of)
        text = np.concatenate([*documents, np.zeros(STRETCH, np.int32)])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes_of) - lanes_of, lanes_of)
        begin = np.repeat(np.cumsum(sizes) - sizes, lanes_of) + nth * STRETCH
        length = np.minimum(sizes[owner] - nth * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        owner, begin, length = owner[order], begin[order], length[order]
        symbols = text[begin[:, None] + np.arange(STRETCH)].T.astype(np.int32, order="C")
        active = len(length) - np.searchsorted(length[::-1], np.arange(STRETCH), side="right")
        state = np.repeat(self.ends[:, None], len(owner), axis=1)
        count = np.zeros(state.shape, np.int32)
        for at in range(STRETCH):
            if not (n := active[at]):
                break
            now = symbols[at, :n]
            after = self.table[state[:, :n] * WIDTH + np.minimum(now, WIDTH - 1)]
            if len(rare := np.flatnonzero(now >= WIDTH)):
                after[:, rare] = self.rare_steps(state[:, rare], now[rare])
            count[:, :n] += after < 0
            state[:, :n] = after ^ (after >> 31)
        return np.stack([np.bincount(owner, c, len(documents)) for c in count], axis=1)

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        out, documents, where, waiting = [("und", 0.0)] * len(texts), [], [], 0

        def settle() -> None:
            bits = self.phrases(documents) * self.bits
            sure = 1 / np.exp2((bits.min(axis=1, keepdims=True) - bits) / 4).sum(axis=1)
            for place, language, score in zip(where, bits.argmin(axis=1), sure, strict=True):
                out[place] = (self.names[language], float(score))

        for i, text in enumerate(texts):
            symbols = self.alphabet(text or "")
            if self.names and symbols.any():
                documents.append(symbols)
                where.append(i)
                waiting += len(symbols)
            if waiting > TOGETHER:
                settle()
                documents, where, waiting = [], [], 0
        if documents:
            settle()
        return out


def learn_from(documents: DataFrame, may_learn: Column) -> dict:
    """Learn from the rows of ``documents`` (doc_id, text, lang) that ``may_learn`` allows."""
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    within = Window.partitionBy("lang").orderBy("short", F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang", (F.length("text") <= LONG).alias("short"))
              .select("doc_id", "lang", F.row_number().over(within).alias("nth"))
              .where(F.col("nth") <= DOCUMENTS).select("doc_id", "lang").distinct())
    rows = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("doc_id", "lang", F.substring("text", 1, TEXT).alias("text")).distinct()
            .orderBy("lang", "doc_id", "text").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return learn(texts)


def identify_language(df: DataFrame, learned: dict, text: str = "text", language: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add ``language`` and ``score`` (0 to 1: how clearly it beats the others) for each whole text."""
    shared = share(df.sparkSession, learned)

    @F.arrow_udf("language string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        found = built(shared, Languages).identify(texts.to_pylist())
        return pa.array([{"language": name, "score": sure} for name, sure in found],
                        pa.struct([("language", pa.string()), ("score", pa.float64())]))

    kept = [F.col(f"`{c}`") for c in df.columns if c not in (language, score)]
    return (df.withColumn("_identified", identified(F.col(text)))
            .select(*kept, F.col("_identified.language").alias(language), F.col("_identified.score").alias(score)))
