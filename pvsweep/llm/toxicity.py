"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every word is the bag of its character n-grams, with the word's edges marked. A text is the mean
of the embeddings of all its n-grams, and a linear softmax on that mean gives the score. The
embeddings and the softmax are trained together, so a misspelt or new word is judged by the
n-grams it shares with known ones.

The model is linear in the embeddings, so after training each n-gram has one number: its
embedding's part of the score. Scoring a text adds up these numbers.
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

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
WIDTH = 4
TEXTS_PER_LABEL = 3000  # bound of the sample that the model is trained on
NEUTRAL = 50  # n-grams without any weight that every text holds besides its own, so that a few rare ones decide nothing
EPOCHS = 6
STEPS = 450  # at least, so that a small sample is seen more often
BATCH = 64
RATE = 3.0
SEED = 11


@dataclass
class ToxicityModel:
    """Per n-gram bucket its part of the log-odds, and the log-odds of a text without n-grams."""

    parts: np.ndarray
    base: float


def subwords(letters: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where an n-gram of one word starts, and its bucket.

    Only the first and the last character may be a word's edge (0).
    """
    found = hashed(letters, size, BUCKETS)
    own = np.ones(len(found), dtype=bool)
    for k in range(1, size - 1):
        own &= letters[k : len(found) + k] > 0
    for k in range(1, max(SIZES)):  # positions that only serve the n-grams before them
        after = starts[1:] - k
        own[after[after < len(own)]] = False
    at = np.flatnonzero(own)
    return at, found[at]


def _bags(texts: pd.Series) -> pd.DataFrame:
    """The n-gram buckets of each text and their shares in it, as bytes of 32-bit numbers."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for letters, numbers, starts in portions(" " + texts.fillna(""), max(SIZES) - 1):
        for size in SIZES:
            at, grams = subwords(letters, starts, size)
            for number, part in zip(numbers, np.split(grams, np.searchsorted(at, starts[1:]))):
                found[number].append(part)
    bags = [np.unique(np.concatenate(f), return_counts=True) for f in found]
    return pd.DataFrame(
        {"grams": [b.astype("<i4").tobytes() for b, _ in bags], "shares": [(n / (n.sum() + NEUTRAL)).astype("<f4").tobytes() for _, n in bags]}
    )


def train(bags: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, softmax weights and biases from ``toxic, grams, shares``, by Adagrad in small batches."""
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH
    softmax, bias = rng.uniform(-1, 1, (WIDTH, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    seen = [np.full(x, 1e-8, dtype=np.float32) for x in ((BUCKETS, 1), softmax.shape, bias.shape)]
    bags = bags[bags["grams"].map(len) > 0]
    grams, shares = ([np.frombuffer(b, dtype=kind) for b in bags[name]] for name, kind in (("grams", "<i4"), ("shares", "<f4")))
    toxic = bags["toxic"].to_numpy()
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // max(len(grams), 1)))):
        order = rng.permutation(len(grams))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            g, s = np.concatenate([grams[i] for i in batch]), np.concatenate([shares[i] for i in batch])
            lengths = np.array([len(grams[i]) for i in batch])
            text = np.repeat(np.arange(len(batch)), lengths)
            mean = np.add.reduceat(vectors[g] * s[:, None], np.concatenate(([0], np.cumsum(lengths)[:-1])))
            logits = mean @ softmax + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(batch)), toxic[batch]] -= 1
            back = wrong @ softmax.T
            slope = np.stack([np.bincount(g, back[text, k] * s, BUCKETS) for k in range(WIDTH)], axis=1).astype(np.float32)
            seen[0] += (slope**2).mean(axis=1, keepdims=True)
            vectors -= RATE * slope / np.sqrt(seen[0])
            for value, grad, sums in ((softmax, mean.T @ wrong, seen[1]), (bias, wrong.sum(axis=0), seen[2])):
                sums += grad**2
                value -= RATE / 5 * grad / np.sqrt(sums)
    return vectors, softmax, bias


def fit(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on about ``texts_per_label`` documents of each label in ``labels`` (``doc_id, toxic``).

    The sample is drawn from the labels, so only its few thousand ids meet the texts. ``doc_id``
    serves for nothing else. Null labels and texts teach nothing. If a
    label is missing, every text gets the share of toxic labels, or 0 without any label.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"))
    numbers = {r["toxic"]: r["n"] for r in sizes.collect()}
    if len(numbers) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 40.0 if 1 in numbers else -40.0)
    drawn = known.where(uniform(F.col("doc_id")) * F.when(F.col("toxic") == 1, numbers[1]).otherwise(numbers[0]) < texts_per_label)

    def bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _bags(frame["text"]).assign(toxic=frame["toxic"].to_numpy(), doc_id=frame["doc_id"].to_numpy())

    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # twice texts_per_label rows
    sample = texts.repartition(8, "doc_id").mapInPandas(bags, "grams binary, shares binary, toxic int, doc_id long").toPandas()
    sample = sample.sort_values("doc_id", ignore_index=True)
    vectors, softmax, bias = train(sample)
    toward = softmax[:, 1] - softmax[:, 0]
    # The sample holds more toxic texts than the labels do; the base corrects the odds for that.
    drawn_odds = max(sample["toxic"].sum(), 1) / max((sample["toxic"] == 0).sum(), 1)
    base = float(bias[1] - bias[0]) + np.log(numbers[1] / numbers[0]) - np.log(drawn_odds)
    return ToxicityModel((vectors @ toward).astype(np.float64), float(base))


def score_texts(texts: pd.Series, model: ToxicityModel) -> np.ndarray:
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for letters, numbers, starts in portions((" " + (text or "") for text in texts), max(SIZES) - 1):
        total, number = np.zeros(len(letters)), np.zeros(len(letters))
        for size in SIZES:
            at, grams = subwords(letters, starts, size)
            total[at] += model.parts[grams]
            number[at] += 1
        np.add.at(sums, numbers, np.add.reduceat(total, starts))
        np.add.at(counts, numbers, np.add.reduceat(number, starts))
    return 1 / (1 + np.exp(-np.clip(sums / (counts + NEUTRAL) + model.base, -40, 40)))


def predict(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that each whole text is toxic; only the text decides.

    Null and empty texts, and those without letters, get the score of no evidence. Repeated rows
    are scored alike. A column of that name is replaced. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(texts, shared.value))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def fit_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents of a corpus that are not held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it is judged toxic."""
    scored = predict(read_table(spark, data_dir, "documents").select("doc_id", "text"), fit_corpus(spark, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
