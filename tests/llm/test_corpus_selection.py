"""Drawing by resemblance, exact copies and filter interactions, against plain Python over small tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from ledgerwise.llm import exact_copies, filter_audit, queries, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "A", "a", "ÀB", "Àb", "àb", "a\x1cb c\x85d", "x" * 70_000, "w " * 30_000, "#", "Ab cd " * 60, "ab CD " * 60, "日本語 é ñ"]


def documents():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Casa", "É", "R$", "<b>", "50%"]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.choice([3, 25, 150, 250, 400]))) for _ in range(150)]
    texts += rng.choices(texts, k=60)
    return [(3 * i, text, "en", rng.choice(["a", "b", None, ""]), 0) for i, text in enumerate(texts)]


def write_tables(spark, folder, rows, labels=(), benchmark=()):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_drawn_documents_equal_plain_python(spark, scratch):
    rows, benchmark = documents(), [("1", "w1 w2 w3 W3"), ("2", None), ("3", "casa é w200")]
    write_tables(spark, scratch, rows, benchmark=benchmark)

    def buckets(text):
        return [crc32(word.encode()) % 10_000 for word in plain_words(text)]

    have, want = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], [r[1] for r in benchmark]))
    s, t = sum(have.values()), sum(want.values())
    expected = {}
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((-expected[d][2], d) for d in expected if expected[d][0] >= 20)
    for rank, (_, doc_id) in enumerate(long_enough[:10 * len(long_enough) // 100], 1):
        expected[doc_id][3] = rank
    got = {r.doc_id: list(r)[1:] for r in queries.benchmark_like_sample(spark, scratch).collect()}
    assert got == expected


def test_runs_of_words_stay_within_their_text():
    texts = ["A b c", "", "d", "e f"]
    found = resampling.features([t.encode() for t in texts], 3, 1 << 40)
    runs = [(i, " ".join(words[at:at + n])) for n in (1, 2, 3) for i, words in enumerate(map(plain_words, texts)) for at in range(len(words) - n + 1)]
    assert sorted(zip(found.documents.tolist(), found.buckets.tolist(), strict=True)) == sorted((i, crc32(run.encode())) for i, run in runs)
    assert found.words.tolist() == [3, 0, 1, 2]


def test_ranks_go_on_over_many_tasks_and_ties_go_to_the_smaller_id(spark):
    rows = [(i, 50, i // 7 % 40, "x") for i in range(2_000)] + [(-1, 3, 99, "x"), (None, None, None, "x")]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long, rank string").repartition(7)
    got = {r.rank: r.doc_id for r in resampling.rank_highest(scored, 30, 20).collect() if r.rank}
    assert [got[i + 1] for i in range(600)] == [i for _, i in sorted((-(i // 7 % 40), i) for i in range(2_000))[:600]]


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(doc_id)
    return sorted((d, max(ids), len(ids), d == max(ids), digest) for digest, ids in groups.items() for d in ids)


@pytest.mark.parametrize("counters", [3, 10_000])
def test_copies_equal_plain_python_however_few_are_counted(spark, counters):
    rows = documents() + [(100_000 + i, "Common text", "en", "a", 0) for i in range(300)]
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, exact_copies.mark_copies(df, counters=counters).collect())) == plain_copies(rows)
    digests = df.selectExpr("unhex(sha2(lower(coalesce(text, '')), 256)) as _digest")
    assert 1 <= exact_copies.frequent_digests(digests, 3).count() <= 3


def test_summaries_miss_no_frequent_digest():
    rng = np.random.default_rng(1)
    values = np.minimum(rng.geometric(0.05, 5_000), 200)
    batches = [np.array([b"%d" % v for v in part], exact_copies.DIGEST) for part in np.array_split(values, 40)]
    held, counts = exact_copies.summarised(iter(batches), 20)
    estimate = dict(zip(held.tolist(), counts.tolist(), strict=True))
    assert len(held) <= 20
    for value, n in Counter(values.tolist()).items():
        assert n - 5_000 / 20 <= estimate.get(b"%d" % value, 0) <= n


def test_of_rows_with_one_id_one_stays(spark):
    df = spark.createDataFrame([(1, "a", "k"), (1, "A", "k"), (None, "a", "k"), (None, None, "k")], "doc_id long, text string, kept string")
    marked = exact_copies.mark_copies(df).collect()
    assert sorted((r.group_size, r.kept, r.keep_id or 0) for r in marked) == [(1, True, 0), (3, False, 1), (3, False, 1), (3, True, 1)]


def plain_audit(rows, labels):
    """Every order walked through filter by filter, document by document."""
    quality, toxic = ({d for d, *values in labels if values[k] == 1} for k in (0, 1))
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails[doc_id] = {name for name, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or ""),
            bool(re.search("[#$%&*|]", text or "")), first[text or ""] < doc_id), strict=True) if failed}
    out, shapley = [], Counter()
    for part in {r[3] or "" for r in rows}:
        for order in permutations("ABCDE"):
            left = {r[0] for r in rows if (r[3] or "") == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                removed = {d for d in left if name in fails[d]}
                left -= removed
                failing = {d for d in everyone if name in fails[d]}
                shapley[part, name] += len(removed)
                out.append((part, "".join(order), step, len(left), len(removed), len(failing - removed),
                            sum(fails[d] == {name} for d in everyone), len(removed & quality), len(removed & toxic)))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in out)


def test_filter_interactions_equal_a_walk_through_every_order(spark, scratch):
    rows = documents()
    rng = random.Random(9)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for r in rows if rng.random() < 0.7]
    write_tables(spark, scratch, rows, labels)
    assert sorted(map(tuple, queries.filter_interactions(spark, scratch).collect())) == plain_audit(rows, labels)


def test_empty_tables_and_clashing_columns(spark, scratch):
    write_tables(spark, scratch, [])
    for query in (queries.benchmark_like_sample, queries.exact_copy_groups, queries.filter_interactions):
        assert query(spark, scratch).collect() == []
    clashing = spark.createDataFrame([(1, "a b", "x", "y", "z", "u")], "doc_id long, text string, weight string, part string, digest string, rank string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int")
    gains = resampling.learn_gains(clashing, clashing)
    ranked = resampling.rank_highest(resampling.score(clashing, gains, "s"), 100, 1).first()
    assert (ranked.text, ranked.part, ranked.weight, ranked["rank"]) == ("a b", "y", 0, 1)
    assert exact_copies.mark_copies(clashing).first().digest == "z"
    audited = filter_audit.audit(clashing, labels, part="part").collect()
    assert len(audited) == 600 and {r.part for r in audited} == {"y"} and max(r.toxic_lost for r in audited) == 1
