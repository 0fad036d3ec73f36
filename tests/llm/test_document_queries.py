"""The queries over whole document tables, against plain Python on the same rows."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import tiktoken
from tokenizers import Tokenizer
from ledgerwise.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SECRETS = {  # pattern, group that counts, its least length
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}


def by_id(df, documents):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    return [(r, documents[r.doc_id]) for r in rows]


def test_token_digests_and_counts(spark, folder, documents):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row, text in by_id(queries.bpe_round_trip(spark, folder), documents):
        ids = encoding.encode_ordinary(text)
        assert row.n_tokens == len(ids) and row.decoded_sha256 == sha(text)
        assert row.ids_sha256 == sha(b"".join(i.to_bytes(4, "little") for i in ids))
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for row, text in by_id(queries.document_token_counts(spark, folder), documents):
        count = len(library.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 512)


def test_secret_digests(spark, folder, documents):
    for row, text in by_id(queries.secret_spans(spark, folder), documents):
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert row.base_sha256 == sha(",".join(base)) and set(base) <= set(row.spans.split(",")) | {""}
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[3] == kind for f in found) for kind in SECRETS]


def test_secrets_are_counted_by_kind_wherever_they_stand(spark, scratch):
    # Secrets made up for the test.
    assign, access, hexadecimal = "token = abcdefgh", "AKIA" + "B7" * 8, "0123456789ab" * 2
    texts = [f"{access} {access} {access}", f"{hexadecimal} {assign} {hexadecimal}", f"{assign} {assign} {access}"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    counts = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secret_spans(spark, scratch).collect()}
    assert counts == {0: (0, 3, 0), 1: (1, 0, 2), 2: (2, 1, 0)}


def test_benchmark_leaks(spark, folder, documents):
    windows: dict[tuple, set] = {}
    for item in queries.table(spark, folder, "benchmark").collect():
        words = LETTERS.findall((item.text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item.item_id))
    lengths = {len(w) for w in windows}
    for row, text in by_id(queries.benchmark_leaks(spark, folder), documents):
        words, hit, items = LETTERS.findall(text.translate(LOWER)), set(), set()
        for size in lengths:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert row.items_sha256 == sha(",".join(sorted(items)))


def shingles(text: str, n: int) -> set:
    words = WORD.findall(text.translate(LOWER))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def smallest_linked(texts: dict, n: int, percent: int) -> dict:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicate_groups(spark, folder, documents):
    root = smallest_linked(documents, 4, 85)
    for row, text in by_id(queries.near_duplicate_groups(spark, folder), documents):
        assert (row.n_shingles, row.component_id) == (len(shingles(text, 4)), root[row.doc_id])
