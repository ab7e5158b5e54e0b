"""Byte-level BPE encoding and decoding.

A text is cut into words by the split pattern. A word starts as its single bytes, and the
neighbouring pair of lowest rank is merged until no pair is in the vocabulary. What is left are
tokens, whose ranks are their ids. Decoding concatenates the bytes of the tokens.

Most words of a corpus are repeats of fewer distinct ones, so every Python process remembers the
ids of the words it met last. No result depends on that memory, whose size is fixed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 1 << 16  # per Python process
LONGEST_REMEMBERED = 64  # characters; longer words seldom repeat and would fill the memory
LONG_WORD = 400  # bytes
ROWS_AT_ONCE = 256  # texts whose results are held in memory together


def read_ranks(folder: str, name: str = RANKS_FILE) -> tuple[bytes, ...]:
    """The tokens of a rank file in the order of their ranks, which are also their ids.

    The file has a line per token: its bytes in base64 and its rank.
    """
    with open(os.path.join(folder, name), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks[i] for i in range(len(ranks)))


def merge(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of one word.

    The lists are searched anew for every merge, which is the fastest way for the few bytes of an
    ordinary word; :func:`merge_long` gives the same tokens of long ones.
    """
    if word in ranks:
        return [word]
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    none = len(ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while pairs:
        low = min(pairs)
        if low == none:
            break
        at = pairs.index(low)
        del pairs[at]
        parts[at] += parts.pop(at + 1)
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return parts


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of one word, in time that grows with its length times the logarithm of it.

    A heap holds the known pairs by rank, then place. A part is known by the place it starts at;
    ``ends[start]`` is where it ends, or 0 once it was merged into the part before it.
    """
    n = len(word)
    ends = list(range(1, n + 1))
    before = list(range(-1, n))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        before[end] = start
        if start:
            left = before[start]
            rank = ranks.get(word[left:end])
            if rank is not None:
                heappush(pairs, (rank, left, end))
        if end < n:
            rank = ranks.get(word[start : ends[end]])
            if rank is not None:
                heappush(pairs, (rank, start, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


@lru_cache(1)  # the tasks of a Python process share one memory
def text_encoder(tokens: tuple[bytes, ...]) -> Callable[[str | None], bytes]:
    """A function that gives the ids of a text as little-endian 32-bit numbers."""
    ranks = {token: i for i, token in enumerate(tokens)}
    ids = {token: i.to_bytes(4, "little") for i, token in enumerate(tokens)}
    split = regex.compile(SPLIT)

    def fresh(word: str) -> bytes:
        return b"".join([ids[token] for token in merge(word.encode(), ranks)])

    remembered = lru_cache(REMEMBERED_WORDS)(fresh)

    def encode(text: str | None) -> bytes:
        return b"".join([remembered(w) if len(w) <= LONGEST_REMEMBERED else fresh(w) for w in split.findall(text or "")])

    return encode


def decode(ids: bytes, tokens: tuple[bytes, ...]) -> bytes:
    """The bytes that ids stand for, given as little-endian 32-bit numbers."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every whole text, and the bytes they decode to.

    ``ids`` is binary, four bytes per id, little-endian. No string in a text is special. Null text
    is empty and gives no ids. Repeated rows are encoded alike, other columns are ignored, and an
    empty table gives an empty result.
    """

    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # of fixed size; read once in a Python process

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = shared.value
        encode = text_encoder(tokens)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                ids = [encode(text) for text in texts.iloc[at : at + ROWS_AT_ONCE]]
                yield pd.DataFrame({"ids": ids, "decoded": [decode(i, tokens) for i in ids]})

    return docs.select("doc_id", F.pandas_udf(run, "ids binary, decoded binary")("text").alias("found")).select("doc_id", "found.*")


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Number and digest of the ids of every text, and the digest of what they decode to."""
    encoded = encode_documents(docs, read_ranks(folder or os.environ["TOKENIZER_DIR"]))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(read_table(spark, data_dir, "documents"))
