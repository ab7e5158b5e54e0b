"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept. All but
the last return the columns of ``documents``; each result is stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm import bpe, mixing, passages, simhash, toxicity
from pvsweep.llm.tables import read_table
from pvsweep.sources.storage import stage

LEAST_WORDS = 51  # words of a repeated passage that is removed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model learned from the corpus's labels."""
    scored = toxicity.predict(docs, toxicity.fit_corpus(spark, data_dir))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Different texts under one ``doc_id`` are documents of their own; rows that repeat both are one.
    """
    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MOST_BITS)
    kept = groups.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_kept"))
    marked = docs.withColumn("_text", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_kept"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of more than 50 words that occur elsewhere too."""
    stripped = passages.remove_word_runs(docs, LEAST_WORDS)
    return stripped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it: not at all, once or twice."""
    copies = mixing.mix(docs).where("copies > 0").select("doc_id", F.array_repeat(F.lit(0), F.col("copies")).alias("_copies"))
    taken = docs.join(copies.dropDuplicates(["doc_id"]), "doc_id")
    return taken.withColumn("_copy", F.explode("_copies")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: the token ids of every text, as little-endian 32-bit numbers."""
    encoded = bpe.encode_documents(docs, bpe.read_ranks(os.environ["TOKENIZER_DIR"]))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
