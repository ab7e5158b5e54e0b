"""Phrases of two or three words that stand together more often than their words would suggest.

Counting follows the SON scheme. A shard is a bounded run of texts of one language that one task
holds in memory and mines completely. Its local support is the asked support times its share of
the language's words: a phrase that reaches the support in the whole corpus reaches the local one
in at least one shard, so the phrases that do so somewhere are the only candidates. Each shard
reports its counts along with the mark "locally frequent", and one aggregation both unites the
candidates and counts them exactly. A shard with less than ``1 / support`` of the words has a local
support of one.

Pairs come first. A triple can only be frequent if both pairs in it are, so the shards then report
only such triples, by a bit table of fixed size that may let a few others through.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table
from pvsweep.sources.storage import stage

SUPPORT = 10
INSIDE = 50  # a phrase goes if a longer one has this percentage of its occurrences
BEST = 2000
BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
KIND = np.array([2 if b in BREAKS else 1 if b in BLANKS else 0 for b in range(256)], dtype=np.uint8)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHARD_BYTES = 1 << 21  # so few bytes hold fewer than 2**21 different words
WORD_BITS = 21
SLOTS = 1 << 26  # bits of the table of frequent pairs
LANG, FIRST = 961, 31  # factors of the hash of a pair


def portions(texts: Iterable[bytes], most: int) -> Iterator[list[bytes]]:
    """The texts in portions of about ``most`` bytes; a longer text is cut where one of its pieces ends."""
    held, size = [], 0
    for text in texts:
        while text:
            room = most - size
            if len(text) <= room:
                part, text = text, b""
            elif size:
                part = b""
            else:
                cut = max(text.rfind(b, 0, room) for b in (bytes([b]) for b in BREAKS)) + 1
                if not cut:
                    later = re.compile(b"[" + BREAKS + b"]").search(text, room)
                    cut = later.end() if later else len(text)
                part, text = text[:cut], text[cut:]
            if part:
                held.append(part)
                size += len(part) + 1
            if text:
                yield held
                held, size = [], 0
    if held:
        yield held


def read_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, the number of each word in the order of the texts, and its piece."""
    data = np.frombuffer(b"\n".join(texts).translate(LOWER), dtype=np.uint8)
    kind = KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    letters = data[inside]
    starts = np.flatnonzero(begins[inside])
    ends = np.append(starts, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.cumsum(kind == 2, dtype=np.int32)[begins]


def mine(texts: list[bytes], lang: str, all_words: int, support: int, lengths: tuple[int, ...], pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of the given lengths in one shard; triples only if ``pairs`` marks both their pairs."""
    words, ids, pieces = read_words(texts)
    for length in lengths:
        last = len(ids) - length + 1
        if last < 1:
            break
        at = pieces[:last] == pieces[length - 1 :]
        if length == 3:
            hashes = np.array([zlib.crc32(w) for w in words.cast(pa.binary()).to_pylist()], dtype=np.int64)[ids]
            slots = (zlib.crc32(lang.encode()) * LANG + hashes[:-1] * FIRST + hashes[1:]) % SLOTS
            known = (pairs[slots >> 6] >> (slots & 63)) & 1 == 1
            at &= known[:-1] & known[1:]
        codes = ids[:last]
        for k in range(1, length):
            codes = codes << WORD_BITS | ids[k : last + k]
        codes, times = np.unique(codes[at], return_counts=True)
        parts = [words.take(pa.array(codes >> WORD_BITS * k & (1 << WORD_BITS) - 1)) for k in reversed(range(length))]
        phrases = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
        often = times * all_words >= support * len(ids)
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(codes)), phrases, pa.array(times), pa.array(often)], names=["lang", "phrase", "times", "often"])


def count_phrases(texts: DataFrame, support: int, lengths: tuple[int, ...], pairs: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, times`` of every phrase that occurs at least ``support`` times in its language.

    ``texts`` has ``lang``, ``text`` and ``all_words``, the number of words of the language.
    """
    marked = texts.sparkSession.sparkContext.broadcast(pairs)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                some = batch.filter(pc.equal(batch["lang"], lang))
                texts = (text.as_py() for text in some["text"].cast(pa.binary()))
                for shard in portions(texts, SHARD_BYTES):
                    yield from mine(shard, lang.as_py(), some["all_words"][0].as_py(), support, lengths, marked.value)

    counts = texts.mapInArrow(run, "lang string, phrase string, times long, often boolean")
    found = counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"), F.bool_or("often").alias("often"))
    return found.where(F.col("often") & (F.col("times") >= support)).drop("often")


def pair_table(pairs: DataFrame) -> np.ndarray:
    """A table of ``SLOTS`` bits with one set for each pair."""
    first, second = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    slots = pairs.select(((F.crc32("lang") * LANG + F.crc32(first) * FIRST + F.crc32(second)) % SLOTS).alias("slot"))
    bits = slots.selectExpr("shiftright(slot, 6) at", "shiftleft(1L, cast(slot & 63 as int)) bit")
    rows = bits.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
    table = np.zeros(SLOTS >> 6, dtype=np.int64)
    table[rows["at"].to_numpy()] = rows["bit"].to_numpy()
    return table


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """Words per language, and the count of every word, pair and triple that reaches ``support``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    languages = stage(texts.groupBy("lang").agg(F.sum(words).alias("all_words")), "languages")
    texts = texts.join(languages, "lang")
    short = stage(count_phrases(texts, support, (1, 2)), "words_and_pairs")
    triples = stage(count_phrases(texts, support, (3,), pair_table(short.where("phrase like '% %'"))), "triples")
    return languages, short.unionByName(triples)


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of every phrase of several words, by the cut that scores lowest.

    A cut parts the phrase in two; ``l`` and ``r`` count its parts, and the score is a million
    times ``a * a / (l * r)``, rounded down. The smallest first part wins ties.
    """
    cut = "transform(sequence(1, size(w) - 1), k -> struct(k, array_join(slice(w, 1, k), ' ') first, array_join(slice(w, k + 1, size(w)), ' ') rest))"
    several = phrases.select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")
    parts = several.select("lang", "phrase", "a", F.inline(F.expr(cut)))
    parts = parts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
    parts = parts.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    a, l, r = (f"cast({c} as decimal(16, 0))" for c in "alr")  # products of four pass 64 bits
    scored = parts.withColumn("score", F.expr(f"({a} * {a} * 1000000) div ({l} * {r})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, support: int = SUPPORT, inside: int = INSIDE, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z only) and cut into pieces at punctuation and line ends; phrases
    stay within pieces. ``a`` counts the phrase, ``n`` all words of the language. A phrase goes if
    a longer one that holds it has ``inside`` percent of its occurrences or more. Equal scores are
    ordered by count, then phrase. Null text is empty, null ``lang`` is ``und``, repeated rows
    count again, other columns are ignored and an empty table gives an empty result.
    """
    languages, phrases = frequent_phrases(docs, support)
    scored = weakest_cuts(phrases)
    pairs = "array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))"
    longer = phrases.where("phrase like '% % %'").select("lang", "times", F.explode(F.expr(pairs)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
