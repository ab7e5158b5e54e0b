"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one column per language and one row per n-gram
bucket, small enough to broadcast. Scoring a batch of texts looks up the rows of all its
n-grams and adds them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.characters import hashed, portions
from pvsweep.llm.tables import held_out, read_table, uniform

SIZES = (2, 3)
BUCKETS = 1 << 15
TEXTS_PER_LANGUAGE = 3000  # bound of the sample that the model is fitted on
SMOOTHING = 0.1
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, their log-priors, and per language the log-probability of every bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray  # languages x (buckets + 1); the last bucket takes what is no n-gram and weighs nothing


def _grams(letters: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Bucket at each position; the spare last bucket where no letter starts an n-gram."""
    grams = np.full(len(letters), BUCKETS, dtype=np.int64)
    found = hashed(letters, size, BUCKETS)
    own = letters[: len(found)] > 0
    for k in range(1, max(SIZES)):  # positions that only serve the n-grams before them
        own[starts[1:] - k] = False
    grams[: len(found)][own] = found[own]
    return grams


def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of n-gram counts per language from frames of ``lang, text``."""
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for frame in frames:
        for lang, part in frame.groupby("lang"):
            own = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
            texts[lang] = texts.get(lang, 0) + len(part)
            for letters, _, starts in portions(part["text"], max(SIZES) - 1):
                for size in SIZES:
                    own += np.bincount(_grams(letters, starts, size), minlength=BUCKETS + 1)
    if counts:
        yield pd.DataFrame({"lang": list(counts), "texts": list(texts.values()), "counts": [c[:-1] for c in counts.values()]})


def fit(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a sample of about ``texts_per_language`` documents of each language.

    Uses ``doc_id`` only to draw the sample. Rows without text or language teach nothing. The
    driver receives a fixed number of count rows per language.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    known = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not known:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1)))
    size = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("lang")]
    drawn = labelled.where(uniform(F.col("doc_id")) * size < texts_per_language)
    rows = drawn.repartition(8, "doc_id").select("lang", "text").mapInPandas(
        count_grams, "lang string, texts long, counts array<long>"
    ).toPandas()
    total = rows.groupby("lang")["counts"].apply(lambda c: np.sum(np.stack(c.to_list()), axis=0)).sort_index()
    priors = np.array([known[x] for x in total.index], dtype=float)
    smooth = np.stack(total.to_list()) + SMOOTHING
    weights = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return LanguageModel(list(total.index), np.log(priors / priors.sum()), np.hstack([weights, np.zeros((len(total), 1))]))


def identify(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """Most probable language of each text and its probability."""
    sums = np.tile(model.priors, (len(texts), 1))
    lettered = np.zeros(len(texts), dtype=bool)
    for letters, numbers, starts in portions(texts, max(SIZES) - 1):
        np.logical_or.at(lettered, numbers, np.maximum.reduceat(letters, starts) > 0)
        for size in SIZES:
            grams = _grams(letters, starts, size)
            for k, weights in enumerate(model.weights):
                np.add.at(sums[:, k], numbers, np.add.reduceat(weights[grams], starts))
    if not model.languages:
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = np.where(lettered, np.array(model.languages, dtype=object)[sums.argmax(axis=1)], UNKNOWN)
    return pd.DataFrame({"lang_pred": best, "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0)})


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; only the text decides.

    Texts that are null or have no letter are ``und`` with score 0. Other columns are ignored,
    repeated rows are scored alike and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield identify(texts, shared.value)

    found = F.pandas_udf(score, "lang_pred string, score double")("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
