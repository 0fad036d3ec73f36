"""Joining texts whose sets of word n-grams are nearly the same.

Each text's set of n-grams is hashed into cells, and a cell holds the XOR of
its members.  One differing n-gram changes one cell, so the number of differing
cells never exceeds the symmetric difference of two sets.  For sets of a band
of sizes with a Jaccard similarity of at least the threshold that difference is
bounded by some ``d``; with more than ``d`` cells at least one is equal, and an
equality join on cells finds every such pair.  Candidates are then verified on
the texts themselves.

A cell without members is equal by chance.  Each text therefore draws new cells
until few enough are empty that another one must agree, and it keeps all draws
made before, so the text of a pair that needed fewer still meets the other.

Groups are not multiplied out.  In each group of texts with an equal cell the
one that shares most cells with others is compared with the rest, which mostly
connects the group.  The members of groups that stay in several parts are dealt
into blocks of bounded size, and each two blocks that meet in a group are
compared at once, which gives one link per connected text and not one per pair.
The result is the connected components.  Texts with equal sets count as one
throughout.

Odd input: a text of fewer than ``n`` words is one n-gram; a text without words
(or NULL) has none and is its own component; a NULL id never names a component
unless all its ids are NULL.  Sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

from .words import FACTOR, WHITE_SPACE, blocks, mixed, words_of

GROWTH = 1.4  # from one band of sizes to the next
BLOCK_GRAMS = 1 << 16  # n-grams of the texts of a block
LEAST_GRAMS = 128  # what a shorter text counts as, which bounds the texts of a block
COLUMNS = 1 << 12  # n-grams counted at once


class Band:
    """Cells for pairs whose larger set has from ``low`` to ``high`` n-grams."""

    def __init__(self, low: int, percent: int):
        self.low, self.high = low, max(low, math.ceil(low * GROWTH) - 1)
        smallest = max(1, math.ceil(low * percent / 100))
        self.differing = 2 * self.high * (100 - percent) // (100 + percent)
        self.agreeing = 1 + self.differing // 8  # equal cells with members that every pair has
        self.empty = 0  # empty cells that a draw may have
        while True:
            self.cells = self.differing + self.agreeing + self.empty
            expected = self.cells * math.exp(-smallest / self.cells) if self.cells > 1 else 0.0
            if self.empty >= math.floor(expected + math.sqrt(expected)):
                break
            self.empty += 1


class Bands:
    """All bands for one threshold, made as sizes ask for them."""

    def __init__(self, percent: int):
        self.percent, self.made = percent, [Band(1, percent)]

    def __getitem__(self, number: int) -> Band:
        while len(self.made) <= number:
            self.made.append(Band(self.made[-1].high + 1, self.percent))
        return self.made[number]

    def of(self, size: int) -> list[int]:
        """The band of a size, and the next ones in which a similar larger set may lie."""
        first = 0
        while self[first].high < size:
            first += 1
        out = [first]
        while size * 100 >= self.percent * self[out[-1] + 1].low:
            out.append(out[-1] + 1)
        return out


def ngram_sets(block: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text of a block."""
    words, counts = words_of(block, WHITE_SPACE)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = grams * FACTOR + words[k:k + len(grams)]
    grams = mixed(grams)
    out, at = [], 0
    for count in counts.tolist():
        if count >= n:
            out.append(np.unique(grams[at:at + count - n + 1]))
        elif count:
            short = np.array([count], np.uint64)
            for word in words[at:at + count]:
                short = short * FACTOR + word
            out.append(mixed(short))
        else:
            out.append(np.zeros(0, np.uint64))
        at += count
    return out


def fingerprint(grams: np.ndarray) -> int:
    """One number per distinct set; 0 only for the empty one."""
    return int(mixed(grams + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64)) if len(grams) else 0


def cell_keys(grams: np.ndarray, bands: Bands) -> np.ndarray:
    """Join keys of a set: one per cell with members, in each band and draw."""
    keys = []
    for number in bands.of(len(grams)):
        b, draw = bands[number], 0
        while True:
            salt = np.uint64(number * 1_000_003 + draw * 7_919 + 1)
            cell = (mixed(grams ^ mixed(np.array([salt]))) >> np.uint64(20)) % np.uint64(b.cells)
            parity = np.zeros(b.cells, np.uint64)
            np.bitwise_xor.at(parity, cell.astype(np.int64), grams)
            filled = np.bincount(cell.astype(np.int64), minlength=b.cells) > 0
            place = np.flatnonzero(filled).astype(np.uint64) + salt * np.uint64(1 << 32)
            keys.append(mixed(parity[filled] + mixed(place)))
            if b.cells - len(place) <= b.empty:
                break
            draw += 1
    return np.concatenate(keys).view(np.int64)


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The table written to the shared folder and read again, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def described(df: DataFrame, text: str, n: int) -> DataFrame:
    """Add ``grams``: the fingerprint and size of each text's set."""

    @F.arrow_udf("set long, size long")
    def sets(texts: pa.Array) -> pa.Array:
        found = [(fingerprint(g), len(g)) for block in blocks(texts) for g in ngram_sets(block, n)]
        return pa.array([{"set": s, "size": k} for s, k in found], pa.struct([("set", pa.int64()), ("size", pa.int64())]))

    return df.withColumn("grams", sets(F.col(text)))


def shared_cells(df: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """Rows (key, set, least) of all cells that two different sets have in common."""
    output = pa.schema([("key", pa.int64()), ("set", pa.int64()), ("least", pa.int8())])

    def keys(batches):
        bands = Bands(percent)
        for batch in batches:
            seen = set()  # copies within a batch are sent on once
            for block in blocks(batch.column(0)):
                rows = []
                for grams in ngram_sets(block, n):
                    if len(grams) and (name := fingerprint(grams)) not in seen:
                        seen.add(name)
                        least = min(100, bands[bands.of(len(grams))[0]].agreeing)
                        rows.append((cell_keys(grams, bands), name, least))
                if rows:
                    sizes = [len(k) for k, _, _ in rows]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([k for k, _, _ in rows])),
                        pa.array(np.repeat(np.array([s for _, s, _ in rows], np.int64), sizes)),
                        pa.array(np.repeat(np.array([x for _, _, x in rows], np.int8), sizes))], schema=output)

    group = Window.partitionBy("key")
    common = (df.select(text).mapInArrow(keys, "key long, set long, least byte")
              .withColumn("first", F.min("set").over(group)).withColumn("last", F.max("set").over(group))
              .where("first < last").select("key", "set", "least").distinct())
    return common


def weighted_members(cells: DataFrame) -> DataFrame:
    """Members of each group with ``weight``, which is higher for those that share more cells with others.

    A set with fewer shared cells than every pair has cannot have a partner.
    """
    size = cells.groupBy("key").agg(F.count("*").alias("members"))
    weight = (cells.join(size, "key").groupBy("set")
              .agg(F.sum("members").alias("weight"), F.count("*").alias("cells"), F.max("least").alias("least"))
              .where("cells >= least").select("set", "weight"))
    return cells.select("key", "set").join(weight, "set")


def verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose similarity reaches the threshold."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out: list[bool] = []
        known: dict[str, np.ndarray] = {}
        for a, b in zip(left, right, strict=True):
            sets = []
            for text in (a.as_py(), b.as_py()):
                if text not in known:
                    if len(known) > 64:
                        known.clear()
                    known[text] = ngram_sets(next(blocks(pa.array([text], pa.string()))), n)[0]
                sets.append(known[text])
            common = len(np.intersect1d(*sets, assume_unique=True))
            out.append(100 * common >= percent * (len(sets[0]) + len(sets[1]) - common))
        return pa.array(out, pa.bool_())

    right = pairs.join(texts.withColumnsRenamed({"set": "b", "text": "text_b"}), "b")
    both = right.join(texts.withColumnsRenamed({"set": "a", "text": "text_a"}), "a")
    return both.where(similar("text_a", "text_b")).select("a", "b")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``set`` and ``component`` (its smallest member) of every linked set.

    Each turn ties all larger, then all smaller neighbours of a set to the
    smallest one, until every edge leads to a component's smallest member.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = saved(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), folder, f"edges-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("set"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("set"), F.col("v").alias("component")).distinct())
        before, turn = state, turn + 1


def unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of groups that hold several components and pairs not compared yet."""
    component = F.coalesce("component", "set")
    mixed_groups = (members.join(found, "set", "left").groupBy("key")
                    .agg(F.min(component).alias("low"), F.max(component).alias("high"), F.count("*").alias("size"))
                    .where("low < high and size > 2").select("key"))
    return members.join(mixed_groups, "key", "left_semi").select("key", "set")


def dealt(members: DataFrame, leading: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    """``block`` of each set, and ``whole``: the component that all sets of the block belong to, if it is a large one.

    Sets that share a cell with the same leading set lie in the same blocks, so
    that few blocks meet in a group.
    """
    home = members.join(leading, "key").groupBy("set").agg(F.max(F.struct("weight", "a"))["a"].alias("home"))
    sized = (home.join(texts.select("set", F.greatest("size", F.lit(LEAST_GRAMS)).alias("size")), "set")
             .join(found, "set", "left"))
    large = (sized.where("component is not null").groupBy("component").agg(F.sum("size").alias("total"))
             .where(F.col("total") > BLOCK_GRAMS).select("component", F.col("component").alias("whole")))
    sized = sized.join(large, "component", "left").withColumn("place", F.xxhash64("home", F.coalesce("whole", F.lit(0))))
    totals = sized.groupBy("place").agg(F.sum("size").alias("total"))
    part = F.pmod(F.xxhash64("set"), F.ceil(F.col("total") / BLOCK_GRAMS))
    return sized.join(totals, "place").select("set", "whole", F.xxhash64("place", part).alias("block"))


def common_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each left set has in common with each right one."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(both), COLUMNS):
        grams = both[first:first + COLUMNS]
        held = []
        for sets in (left, right):
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            every = np.concatenate(sets)
            place = np.minimum(np.searchsorted(grams, every), len(grams) - 1)
            equal = grams[place] == every
            table = np.zeros((len(sets), len(grams)), np.float32)
            table[owner[equal], place[equal]] = 1
            held.append(table)
        counts += held[0] @ held[1].T
    return counts


def linked_in_blocks(pairs: DataFrame, contents: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar between the ``pairs`` (left, right) of blocks.

    ``contents`` has the sets of each block with their texts.
    """

    def compare(found: pa.Table) -> pa.Table:
        grams = [g for block in blocks(found["text"].combine_chunks()) for g in ngram_sets(block, n)]
        name, block = found["set"].to_numpy(), found["block"].to_numpy()
        sides = [np.flatnonzero(block == found[side][0].as_py()) for side in ("left", "right")]
        common = common_grams(*([grams[i] for i in side] for side in sides))
        sizes = [np.array([len(grams[i]) for i in side]) for side in sides]
        similar = 100 * common.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - common.astype(np.int64))
        least = [name[side] for side in sides]  # the smallest set known to be connected with each one
        while True:
            highest = np.iinfo(np.int64).max
            right = np.minimum(least[1], np.where(similar, least[0][:, None], highest).min(axis=0))
            left = np.minimum(least[0], np.where(similar, right, highest).min(axis=1))
            if np.array_equal(left, least[0]) and np.array_equal(right, least[1]):
                break
            least = [left, right]
        a, b = np.concatenate(least), np.concatenate([name[side] for side in sides])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return sides.join(contents, "block").groupBy("left", "right").applyInArrow(compare, "a long, b long")


def met_blocks(members: DataFrame, blocks_of: DataFrame) -> DataFrame:
    """Pairs (left, right) of blocks that meet in a group and are not connected as a whole."""
    met = members.join(blocks_of, "set").groupBy("key", "block", "whole").agg(F.count("*").alias("sets"))
    other = met.select("key", F.col("block").alias("right"), F.col("whole").alias("whole_right"))
    return (met.withColumnRenamed("block", "left").join(other, "key")
            .where("(left < right or left = right and sets > 1) and not coalesce(whole = whole_right, false)")
            .select("left", "right").distinct())


def similar_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` hundredths or more.

    Returns one row per row of ``df``: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id in the component) and ``set`` (fingerprint).
    """
    folder = fresh_work_dir(df.sparkSession, "ngram-join")
    rows = saved(described(df.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text", n)
                 .select("id", "text", "grams.*"), folder, "rows")
    members = saved(weighted_members(saved(shared_cells(rows, "text", n, percent), folder, "cells")), folder, "members")
    needed = members.select("set").distinct()
    texts = saved(rows.join(needed, "set", "left_semi").groupBy("set")
                  .agg(F.first("size").alias("size"), F.first("text").alias("text")), folder, "texts")

    top = F.max(F.struct("weight", "set"))
    leading = saved(members.groupBy("key").agg(top.alias("top")).select("key", "top.weight", F.col("top.set").alias("a")),
                    folder, "leading")
    pairs = (members.join(leading.select("key", "a"), "key").where("set <> a")
             .select(F.least("a", "set").alias("a"), F.greatest("a", "set").alias("b")))
    links = saved(verified(pairs.distinct(), texts.select("set", "text"), n, percent), folder, "links")
    found = components(links, f"{folder}/first-components")
    members = saved(unsettled(members, found), folder, "unsettled")
    blocks_of = saved(dealt(members, leading, texts, found), folder, "blocks")
    contents = blocks_of.select("block", "set").join(texts.select("set", "text"), "set")
    more = saved(linked_in_blocks(met_blocks(members, blocks_of), contents, n, percent), folder, "more-links")
    found = components(links.unionByName(more), f"{folder}/components")

    grouped = rows.drop("text").join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = grouped.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(names, "component", "left")
    return named.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "set")


def one_of_each_group(df: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` less near duplicates: of each component one row with the smallest id.

    Texts without words are no duplicates of each other, and all stay.
    """
    folder = fresh_work_dir(df.sparkSession, "one-of-each")
    groups = saved(similar_groups(df, id_column, text, n, percent), folder, "groups")
    several = groups.where("n_shingles > 0").groupBy("component_id").agg(F.count("*").alias("rows"), F.min_by("set", id_column).alias("best"))
    # Only rows of groups with several rows have to be found again in the table.
    several = several.where("rows > 1")
    dropped = (groups.where("n_shingles > 0").join(several, "component_id").select("set", "best").distinct()
               .groupBy("set").agg(F.max(F.col("set") == F.col("best")).alias("stays")))
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")
    marked = (described(df.select(row, F.col(id_column).alias("id"), F.col(text).alias("text")), "text", n)
              .select("row", "id", F.col("grams.set").alias("set")).join(dropped, "set", "left"))
    single = marked.where("stays is null").select("row.*")
    first = marked.where("stays").groupBy("set").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"))
    return single.unionByName(first.select("row.*"))
