"""The operators applied to whole tables of a folder.

Each function takes ``(spark, folder)``; the folder holds the tables as
``<name>.parquet``.  Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.session import fresh_work_dir

from . import (byte_bpe, decontamination, exact_copies, filter_audit, language_id, ngram_join, quality_rules,
               resampling, secret_scan, token_counts, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 hundredths or more of common 4-word shingles, with the smallest id they reach."""
    groups = ngram_join.similar_groups(table(spark, folder, "documents"), n=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to, to compare tokenizer builds."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded.drop("text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labelled ids is held out for measuring."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = toxicity.learn_from(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), learned).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the learned rules keep it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_from(documents, table(spark, folder, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(documents, rules).select("doc_id", *(f"counts.{n}" for n in names), "base_failed", "kept")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and which exceed a context of 512; counts are cached for this run only."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    cache = fresh_work_dir(spark, "token-counts")
    counted = token_counts.count_tokens(documents.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")),
                                        tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the ids."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = language_id.learn_from(documents, ~held_out)
    return language_id.identify_language(documents.select("doc_id", "text"), learned).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(documents, table(spark, folder, "benchmark")).drop("text")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the certain ones, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    certain = F.filter("secrets", lambda s: s["rank"] < 3)
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [F.size(F.filter(ranks, lambda rank: rank == k)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.described(certain), 256).alias("base_sha256"),
                        secret_scan.described(F.col("secrets")).alias("spans"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    gains = resampling.learn_gains(documents, table(spark, folder, "benchmark"))
    scored = resampling.score(documents, gains, seed="2024").drop("text")
    return resampling.rank_highest(scored, percent=10, least_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return exact_copies.mark_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, for all orders of the filters."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
