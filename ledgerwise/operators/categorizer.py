"""A learned expense categoriser: description text -> category key.

Trained on the clean expense ledger (description as text, category key as
label): accent-folding, tokenisation, words and word pairs hashed into a
fixed number of terms, weighted by how rare they are, then multinomial naive
Bayes.  Users invent categories without end, so the model is no matrix of
categories and terms but three tables with a row for each term, each category,
and each term that a category's texts have.  Phrases are scored in blocks,
some hundred different ones against some hundred categories at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.labels import label_key
from ledgerwise.sources.storage import write_new

NUM_FEATURES = 1 << 14  # of words, and as many of word pairs
SMOOTHING = 0.1
BLOCK = 500  # categories, and different phrases, that are compared at once
COLUMNS = 1 << 12  # terms compared at once


@dataclass(frozen=True)
class Categorizer:
    """What was learned, as tables."""
    terms: DataFrame       # term, rarity
    categories: DataFrame  # label_key, prior, spread (log of the weight of all its terms)
    weights: DataFrame     # label_key, term, weight (by how much the term speaks for the category)


def _folded(col: str):
    """Text key of a phrase: NFKD, marks dropped, trimmed, lower-cased."""
    return F.coalesce(label_key(col), F.lit(""))


def training_rows(expenses: DataFrame) -> DataFrame:
    """Labelled texts: ledger rows with a category key and a description."""
    return expenses.filter(F.col("category_key").isNotNull() & F.col("description").isNotNull()) \
        .select(_folded("description").alias("text"), F.col("category_key").alias("label_key"))


def with_words(rows: DataFrame) -> DataFrame:
    """The rows with ``words`` in place of their ``text``."""
    return RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z]+", minTokenLength=2).transform(rows).drop("text")


def with_terms(rows: DataFrame) -> DataFrame:
    """The rows with ``terms``, the numbers of their different words and word pairs, in place of their ``words``."""
    size = NUM_FEATURES

    @F.udf("array<int>")
    def numbers(words, pairs):
        return [*words.indices.tolist(), *(pairs.indices + size).tolist()]

    hashed = PipelineModel(stages=[NGram(n=2, inputCol="words", outputCol="pairs"),
                                   HashingTF(inputCol="words", outputCol="tf_words", numFeatures=size, binary=True),
                                   HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=size, binary=True)])
    return hashed.transform(rows).withColumn("terms", numbers("tf_words", "tf_pairs")).drop("words", "pairs", "tf_words", "tf_pairs")


def counted_texts(rows: DataFrame) -> DataFrame:
    """How many training rows (``texts``) each category has with the same ``terms``; far fewer than there are rows."""
    same_text = rows.groupBy("label_key", "text").agg(F.count("*").alias("texts"))
    return with_terms(with_words(same_text).groupBy("label_key", "words").agg(F.sum("texts").alias("texts")))


def learned_from(texts: DataFrame) -> Categorizer:
    """Learn from :func:`counted_texts`, which each table of the model reads again."""
    counted = (texts.select("label_key", "texts", F.explode("terms").alias("term"))
               .groupBy("label_key", "term").agg(F.sum("texts").alias("texts")))
    n_texts, n_categories = texts.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.count_distinct("label_key")).first()
    terms = counted.groupBy("term").agg(F.log((n_texts + 1) / (F.sum("texts") + 1)).alias("rarity"))
    summed = counted.join(terms, "term").withColumn("sum", F.col("texts") * F.col("rarity"))
    spread = summed.groupBy("label_key").agg(F.sum("sum").alias("sum"))
    categories = texts.groupBy("label_key").agg(F.sum("texts").alias("texts")).join(spread, "label_key", "left").select(
        "label_key", F.log((F.col("texts") + SMOOTHING) / (n_texts + SMOOTHING * n_categories)).alias("prior"),
        F.log(F.coalesce("sum", F.lit(0.0)) + SMOOTHING * 2 * NUM_FEATURES).alias("spread"))
    return Categorizer(terms, categories, summed.select("label_key", "term", F.log(F.col("sum") / SMOOTHING + 1).alias("weight")))


def train_categorizer(rows: DataFrame) -> Categorizer:
    """Learn from training rows."""
    return learned_from(counted_texts(rows))


def predict_categories(model: Categorizer, phrases: DataFrame) -> DataFrame:
    """One prediction per expense phrase: the most likely training key and its probability."""
    expense_phrases = with_words(phrases.filter(F.col("kind") == "expense")
                                 .select("phrase_id", "account_id", _folded("phrase").alias("text")))
    different = with_terms(expense_phrases.select("words").distinct().withColumn("text", F.col("words")))
    # Terms never seen in training count for nothing, so words of the phrase that
    # no description used cannot favour the smallest categories.
    known = (different.select("text", F.explode_outer("terms").alias("term")).join(model.terms, "term", "left")
             .groupBy("text").agg(F.collect_list(F.when(F.col("rarity").isNotNull(), F.struct("term", "rarity"))).alias("known"))
             .select("text", F.col("known.term").alias("term"), F.col("known.rarity").alias("value")))
    learned = (model.categories.join(model.weights, "label_key", "left").groupBy("label_key", "prior", "spread")
               .agg(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "weight"))).alias("has"))
               .select("label_key", "prior", "spread", F.col("has.term").alias("term"), F.col("has.weight").alias("value")))
    n_left, n_right = (-(-rows.count() // BLOCK) or 1 for rows in (different, model.categories))

    def in_blocks(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    smallest, columns = float(np.log(SMOOTHING)), COLUMNS

    def best(texts: pd.DataFrame, categories: pd.DataFrame) -> pd.DataFrame:
        """Of each text the likeliest category of the block, and the sum of all likelihoods as a multiple of the highest."""
        if texts.empty or categories.empty:
            return pd.DataFrame({"text": [], "label_key": [], "rounded": [], "top": [], "total": []})
        categories = categories.sort_values("label_key")
        weight = np.array([np.sum(v) for v in texts["value"]], float)
        scores = categories["prior"].to_numpy() + weight[:, None] * (smallest - categories["spread"].to_numpy())
        every = np.unique(np.concatenate(texts["term"].to_list())).astype(np.int64)
        for first in range(0, len(every), columns):
            terms, held = every[first:first + columns], []
            for side in (texts, categories):
                owner = np.repeat(np.arange(len(side)), side["term"].map(len))
                term, value = (np.concatenate(side[c].to_list()) for c in ("term", "value"))
                place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                equal = terms[place] == term
                table = np.zeros((len(side), len(terms)))
                table[owner[equal], place[equal]] = value[equal]
                held.append(table)
            scores += held[0] @ held[1].T
        top, rounded = scores.max(axis=1), scores.round(9)  # equal likelihoods may differ in their last digits
        return pd.DataFrame({"text": texts["text"], "label_key": categories["label_key"].to_numpy()[rounded.argmax(axis=1)],
                             "rounded": rounded.max(axis=1), "top": top, "total": np.exp(scores - top[:, None]).sum(axis=1)})

    left = in_blocks(known, "text", "left", n_left, "right", n_right)
    right = in_blocks(learned, "label_key", "right", n_right, "left", n_left)
    scored = (left.groupBy("left", "right").cogroup(right.groupBy("left", "right"))
              .applyInPandas(best, "text array<string>, label_key string, rounded double, top double, total double"))
    highest = scored.groupBy("text").agg(F.min(F.struct(-F.col("rounded"), "label_key"))["label_key"].alias("predicted_key"),
                                         F.max("top").alias("top"), F.collect_list(F.struct("top", "total")).alias("blocks"))
    total = F.aggregate("blocks", F.lit(0.0), lambda sum_, block: sum_ + F.exp(block["top"] - F.col("top")) * block["total"])
    found = highest.select(F.col("text").alias("words"), "predicted_key", F.round(1 / total, 12).alias("score"))
    return expense_phrases.join(found, "words").select("phrase_id", "account_id", "predicted_key", "score")


def save_model(model: Categorizer, path: str) -> None:
    for name, table in vars(model).items():
        write_new(table, f"{path}/{name}")


def load_model(path: str) -> Categorizer:
    spark = SparkSession.active()
    return Categorizer(*(spark.read.parquet(f"{path}/{name}") for name in Categorizer.__dataclass_fields__))


def categorizer_job(expenses: DataFrame, phrases: DataFrame, out_folder: str) -> DataFrame:
    """Write training rows, their counts, model and predictions below ``out_folder``; return the stored predictions."""
    spark = expenses.sparkSession
    write_new(training_rows(expenses), f"{out_folder}/training_rows")
    write_new(counted_texts(spark.read.parquet(f"{out_folder}/training_rows")), f"{out_folder}/counted_texts")
    save_model(learned_from(spark.read.parquet(f"{out_folder}/counted_texts")), f"{out_folder}/model")
    write_new(predict_categories(load_model(f"{out_folder}/model"), phrases), f"{out_folder}/predictions")
    return spark.read.parquet(f"{out_folder}/predictions")
