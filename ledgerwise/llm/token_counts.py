"""Token counts through a cache keyed by content and tokenizer.

The cache is a Parquet table with one row per counted content:
``content_digest`` (SHA-256 of the text), ``tokenizer_digest`` (SHA-256 of
the tokenizer's file) and ``n_tokens``.  A run encodes each distinct text that
the cache lacks once, appends the counts, and joins them to the rows.  After a
failed run the same call goes on from what was appended.

Odd input: a NULL text counts as empty; copies of a text are encoded once and
each row keeps its count; a new tokenizer file never meets old counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .pretokens import CUT
from .workers import built, read_bytes, share

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"


def cuts_at_spaces(tokenizer: dict) -> bool:
    """Whether the tokenizer's file promises a cut before each single space."""
    pre, added = tokenizer.get("pre_tokenizer") or {}, tokenizer.get("added_tokens") or []
    plain = all(not (a["lstrip"] or a["rstrip"] or a["single_word"] or a["content"].split() != [a["content"]])
                for a in added)
    return (plain and not tokenizer.get("normalizer") and not tokenizer.get("truncation")
            and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space"))


class Counter:
    """Counts tokens as the library for the tokenizer's file gives them."""

    def __init__(self, held: tuple[str, bytes]):
        kind, data = held
        self.by_stretch = False
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=data)
            self.counts = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        elif kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.by_stretch = cuts_at_spaces(json.loads(data))
            tokenizer = Tokenizer.from_str(data.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.counts = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            raise ValueError(f"no library for a tokenizer file of kind {kind!r}")
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> list[int]:
        if not self.by_stretch:
            return self.counts(texts)
        out = []
        for text in texts:
            stretches = CUT.split(text)
            stretches[1:] = [" " + s for s in islice(stretches, 1, None)]
            if new := list(set(stretches).difference(self.known)):
                if len(self.known) + len(new) > 500_000:
                    self.known.clear()
                    new = list(set(stretches))
                self.known.update(zip(new, self.counts(new), strict=True))
            out.append(sum(map(self.known.__getitem__, stretches)))
        return out


def read_cache(spark: SparkSession, path: str, tokenizer_digest: str) -> DataFrame:
    """Stored counts of one tokenizer, one row per content; an empty cache is made if there is none."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    of_this = stored.where(F.col("tokenizer_digest") == tokenizer_digest)
    return of_this.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(df: DataFrame, tokenizer_file: str, cache: str, text: str = "text",
                 n_tokens: str = "n_tokens") -> DataFrame:
    """Add ``n_tokens``: the number of tokens of each whole text.

    ``cache`` is the folder of the cache table, in storage that all executors
    share; it is made by the first run.  The missing counts are computed and
    appended when this function is called.
    """
    spark, data = df.sparkSession, read_bytes(tokenizer_file)
    tokenizer_digest = hashlib.sha256(data).hexdigest()
    shared = share(spark, (os.path.splitext(tokenizer_file)[1], data))

    @F.arrow_udf(LongType())
    def counted(texts: pa.Array) -> pa.Array:
        counter = built(shared, Counter)
        return pa.array(counter.of(texts.to_pylist()), pa.int64())

    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    missing = (df.select(digest.alias("content_digest"), content.alias("content"))
               .join(read_cache(spark, cache, tokenizer_digest), "content_digest", "left_anti")
               .groupBy("content_digest").agg(F.first("content").alias("content")))
    (missing.select("content_digest", F.lit(tokenizer_digest).alias("tokenizer_digest"),
                    counted("content").alias("n_tokens"))
     .write.mode("append").parquet(cache))

    counts = read_cache(spark, cache, tokenizer_digest).select(
        F.col("content_digest").alias("_content_digest"), F.col("n_tokens").alias("_n_tokens"))
    kept = [F.col(f"`{c}`") for c in df.columns if c != n_tokens]
    return (df.withColumn("_digest_of_row", digest)
            .join(counts, F.col("_digest_of_row") == F.col("_content_digest"), "left")
            .select(*kept, F.col("_n_tokens").alias(n_tokens)))
