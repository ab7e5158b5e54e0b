"""Removing every byte of a passage that also occurs elsewhere in the corpus.

A byte goes if some 400-byte string that covers it starts at another place too. Comparing all
strings of 400 bytes would shuffle many times the corpus, so they are settled in groups:

1. Every such string contains an anchor: the 48-byte gram with the smallest hash in it. Strings
   with equal content have equal anchors, so the neighbouring strings that share one anchor form
   a stretch, and only stretches with the same anchor can hold equal strings.
2. A stretch whose whole content occurs twice is settled: all its strings repeat. This covers
   the inside of every repeated passage, and equal stretches are counted before the shuffle.
3. What is left are stretches at the edges of repeated passages. Their strings are hashed one by
   one, together with one copy of each settled stretch of the same anchor, and counted.

Passages can be measured in words instead: each word is written as a code of four bytes, and the
same search runs over the codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table, slices, whole_groups
from pvsweep.sources.storage import stage

LENGTH = 400
GRAM = 48
PORTION = 1 << 18  # strings of one text handled at once
FACTOR = 0x9E3779B97F4A7C15
LARGEST_GROUP = 20_000  # stretches of one anchor that one task compares
ROWS = 1000  # texts or stretches handled at once, so that a task needs little memory beside its batch
# A text is known by its document and its hash, so rows that repeat a doc_id stay apart.
KEY = ["doc_id", "text_id"]
CODE = 4  # bytes that stand for a word
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# First bytes of the characters U+3000 to U+9FFF: Chinese and Japanese have no blanks between words.
ALONE = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xE9)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of a factor and of its inverse modulo 2**64."""
    n = PORTION + LENGTH
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = [np.multiply.accumulate(np.full(n, f, dtype=np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64))]
    return values, *powers


def stretches(raw: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """``(first, last, anchor, content)`` of each stretch: where its strings start, and two hashes."""
    values, up, down = _tables()
    span = length - GRAM + 1
    place = np.uint64((1 << 24) - 1)
    for start in range(0, len(raw) - length + 1, PORTION):
        part = np.frombuffer(raw[start : start + PORTION + length - 1], dtype=np.uint8)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values[part] * up[: len(part)])))
        grams = (sums[GRAM:] - sums[:-GRAM]) * down[: len(part) - GRAM + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # The smallest gram of each string, the leftmost of equal ones: a running minimum over blocks.
        keys = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        n = len(keys) - span + 1
        blocks = np.pad(keys, (0, -len(keys) % span), constant_values=np.uint64(2**64 - 1)).reshape(-1, span)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        at = (np.minimum(after[:n], before[span - 1 : span - 1 + n]) & place).astype(np.int64)
        edges = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1], [True])))
        names = grams[at[edges[:-1]]].view(np.int64)
        for first, end, name in zip((edges[:-1] + start).tolist(), (edges[1:] + start).tolist(), names.tolist()):
            content = xxhash.xxh3_64_intdigest(raw[first : end + length - 1])
            yield first, end - 1, name, content - (1 << 63)


def find_stretches(texts: DataFrame, length: int = LENGTH, encode: Callable[[str], bytes] = str.encode) -> DataFrame:
    """Every stretch of every text: ``doc_id, text_id, first, last, anchor, content``."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, ROWS):
            rows = [(*key, *s) for *key, text in zip(frame["doc_id"], frame["text_id"], frame["text"]) for s in stretches(encode(text), length)]
            yield pd.DataFrame(rows, columns=[*KEY, "first", "last", "anchor", "content"])

    return texts.mapInPandas(find, "doc_id long, text_id long, first long, last long, anchor long, content long")


def _string_hashes(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``length`` bytes inside each part, and the part that each comes from."""
    counts = [len(part) - length + 1 for part in parts]
    hashes, numbers = np.empty(sum(counts), dtype=np.uint64), np.repeat(np.arange(len(parts), dtype=np.int32), counts)
    values, up, down = _tables()
    end = 0
    for part, count in zip(parts, counts):
        raw = np.frombuffer(part, dtype=np.uint8)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values[raw] * up[: len(raw)])))
        hashes[end : end + count] = (sums[length:] - sums[:-length]) * down[:count]
        end += count
    return hashes, numbers


def _runs(frame: pd.DataFrame, repeated: np.ndarray, numbers: np.ndarray) -> pd.DataFrame:
    """The ranges of starts of repeated strings, as rows of ``doc_id, text_id, first, last``."""
    inside = np.arange(len(numbers)) - np.searchsorted(numbers, numbers)
    at = np.flatnonzero(repeated)
    new = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(numbers[at]) > 0))) if len(at) else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at)) - 1 if len(at) else starts
    row = numbers[at[starts]]
    found = frame.iloc[row][KEY].reset_index(drop=True)
    begin = frame["first"].to_numpy()[row]
    return found.assign(first=begin + inside[at[starts]], last=begin + inside[at[ends]])


def repeated_strings(docs: DataFrame, length: int = LENGTH, encode: Callable[[str], bytes] = str.encode) -> DataFrame:
    """``doc_id, text_id, first, last``: ranges of places where a string starts that also starts elsewhere.

    The ranges may touch or overlap. Places are those in the bytes that ``encode`` makes of a text.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    every = stage(find_stretches(texts, length, encode), "stretches")
    contents = every.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*KEY, "first", "last")).alias("one")
    )
    anchors = contents.groupBy("anchor").agg(F.sum("times").alias("all"), F.count(F.lit(1)).alias("contents")).where("`all` > 1").drop("all")
    shared = stage(contents.join(anchors, "anchor"), "shared_anchors")
    settled = every.join(shared.where("times > 1").select("anchor", "content"), ["anchor", "content"]).select(*KEY, "first", "last")

    left = shared.where("contents > 1").select("anchor", "contents", "one.*")
    asked = left.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "contents", "first", "last")).alias("asked"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, ROWS):
            rows = [
                (*key, a["anchor"], a["contents"], a["first"], raw[a["first"] : a["last"] + length])
                for *key, raw, asked in zip(frame["doc_id"], frame["text_id"], map(encode, frame["text"]), frame["asked"])
                for a in asked
            ]
            yield pd.DataFrame(rows, columns=[*KEY, "anchor", "contents", "first", "part"])

    parts = texts.join(asked, KEY).mapInPandas(cut, "doc_id long, text_id long, anchor long, contents long, first long, part binary")
    parts = stage(parts, "open_stretches")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["anchor"], ROWS):
            frame = frame.drop_duplicates([*KEY, "first"], ignore_index=True)  # repeated rows give equal parts
            hashes, numbers = _string_hashes(frame["part"].to_list(), length)
            order = np.argsort(hashes)
            hashes = hashes[order]
            equal = hashes[1:] == hashes[:-1]
            repeated = np.zeros(len(hashes), dtype=bool)
            repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
            yield _runs(frame, repeated, numbers)

    def spell_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, ROWS):
            hashes, numbers = _string_hashes(frame["part"].to_list(), length)
            inside = np.arange(len(numbers)) - np.searchsorted(numbers, numbers)
            at = frame.iloc[numbers].reset_index(drop=True)
            yield at[KEY].assign(first=at["first"] + inside, string=hashes.view(np.int64))

    found = (
        parts.where(F.col("contents") <= LARGEST_GROUP).repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(compare, "doc_id long, text_id long, first long, last long")
    )
    # An anchor with more stretches than one task should hold: its strings are counted one by one.
    strings = parts.where(F.col("contents") > LARGEST_GROUP).mapInPandas(spell_out, "doc_id long, text_id long, first long, string long").distinct()
    again = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(again, "string").select(*KEY, "first", F.col("first").alias("last"))
    return settled.unionByName(found).unionByName(single)


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is binary: the UTF-8 bytes of the text without those covered by a string of
    ``length`` bytes that starts anywhere else as well, in the same text too. Strings are judged
    on the input, never across texts. With ``whole_characters`` a character that was cut in two
    is left out of ``kept``, so that it reads as text again. ``n_spans`` counts the maximal
    removed runs. Null text is empty; shorter texts stay whole; repeated rows remove each other's
    text; other columns stay, but those named like the results are replaced. An empty table gives
    an empty result.
    """
    ranges = repeated_strings(docs, length).groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_ranges"))

    def strip_text(text: str | None, spans: np.ndarray | None) -> tuple[bytes, int, int, int]:
        raw, kept, end, n_spans = (text or "").encode(), [], 0, 0
        for span in spans if spans is not None else ():
            if span["first"] > end or not n_spans:
                kept.append(raw[end : span["first"]])
                n_spans += 1
            end = max(end, span["last"] + length)
        left = b"".join([*kept, raw[end:]])
        return left.decode("utf-8", "ignore").encode() if whole_characters else left, len(raw), len(raw) - len(left), n_spans

    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            for at in range(0, len(texts), ROWS):
                rows = [strip_text(*row) for row in zip(texts.iloc[at : at + ROWS], found.iloc[at : at + ROWS])]
                yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    rest = docs.drop(*names, "text_id").withColumn("text_id", F.xxhash64("text")).join(ranges, KEY, "left")
    stripped = rest.withColumn("_found", F.pandas_udf(strip, "kept binary, n_bytes long, n_removed long, n_spans long")("text", "_ranges"))
    return stripped.select(*[c for c in docs.columns if c not in (*names, "text_id")], "_found.*")


def find_words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends. Words stand between white space; a Chinese or Japanese character is one too."""
    data = np.frombuffer(raw, dtype=np.uint8)
    blank, alone = BLANK[data], np.flatnonzero(ALONE[data])
    edge = np.ones(len(raw) + 1, dtype=bool)
    edge[1:-1] = blank[1:] != blank[:-1]
    edge[alone] = edge[alone + 3] = True
    at = np.flatnonzero(edge)
    words = ~blank[at[:-1]]
    return at[:-1][words], at[1:][words]


def word_codes(text: str) -> bytes:
    """``CODE`` bytes for each word of a text: equal words, equal bytes."""
    raw = text.encode()
    values, up, down = _tables()
    data = np.frombuffer(raw, dtype=np.uint8)
    begin, end = find_words(raw)
    codes = np.empty(len(begin), dtype=np.uint64)
    for start in range(0, len(raw), PORTION):
        part = data[start : start + PORTION + LENGTH]
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values[part] * up[: len(part)])))
        some = slice(*np.searchsorted(begin, (start, start + PORTION)))
        first = begin[some] - start
        codes[some] = (sums[np.minimum(end[some] - start, first + LENGTH)] - sums[first]) * down[first]
    for i in np.flatnonzero(end - begin > LENGTH):
        codes[i] = xxhash.xxh3_64_intdigest(raw[begin[i] : end[i]])
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    return (codes >> np.uint64(32) & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()


def _cut_words(text: str, spans: np.ndarray, least: int) -> str:
    """``text`` without the words that the ranges of repeated code strings cover; the white space around them stays."""
    raw, kept, done = text.encode(), [], 0
    begin, end = find_words(raw)
    for span in spans:
        # A string of codes may start inside a code; only whole words count.
        first, last = -(-span["first"] // CODE), span["last"] // CODE
        if first <= last:
            kept.append(raw[done : begin[first]])
            done = max(done, int(end[last + least - 1]))
    return b"".join([*kept, raw[done:]]).decode()


def remove_word_runs(docs: DataFrame, least: int) -> DataFrame:
    """``docs`` with ``text`` lacking every run of ``least`` or more words that occurs at another place too.

    Only words count, not the white space between them. Runs are judged on the input, never across
    texts, and all their copies go. Null text stays null, and other columns stay.
    """
    ranges = repeated_strings(docs, least * CODE, word_codes).groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_ranges"))

    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([text if spans is None else _cut_words(text, spans, least) for text, spans in zip(texts, found)], dtype=object)

    marked = docs.withColumn("text_id", F.xxhash64("text"))
    stripped = marked.join(ranges, KEY, "left").withColumn("text", F.pandas_udf(strip, "string")("text", "_ranges"))
    return stripped.select(*docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what remains."""
    stripped = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
