"""SimHash near-duplicates: 64-bit text fingerprints joined within a Hamming distance.

The join walks a binary trie against itself. It starts with pairs of equal nodes, follows both
children of both nodes, counts the bits in which the two paths differ and drops a pair of nodes
once the count exceeds the error budget.

Two fingerprints that differ in at most ``budget`` bits agree on at least one of ``budget + 1``
blocks of bits. So each fingerprint enters one trie per block, with that block rotated to the
top, and only fingerprints that agree on the block meet. That bounds the part of a trie that one
task walks, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.components import connected_components
from pvsweep.llm.tables import read_table, whole_groups
from pvsweep.sources.storage import stage

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 18
LARGEST_BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``; zero if it has no word."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[len(words) - n :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, HASHES_AT_ONCE):
        part = zip(first[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the signed 64-bit fingerprint, of every whole text."""

    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series(np.array([fingerprint(x, shingle_words) for x in t], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.pandas_udf(digest, "long")("text").alias("bits"))


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of every pair ``a[i], b[i]``; ``roots`` keeps each element's smallest member."""
    while len(a):
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        a, b = a[apart], b[apart]
        if not len(a):
            return
        np.minimum.at(roots, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def trie_self_join(keys: np.ndarray, shared: int, budget: int) -> np.ndarray:
    """Sets of ``keys`` linked by at most ``budget`` differing bits, among keys equal in the top ``shared`` bits.

    ``keys`` are distinct and ascending, so a trie node is a range of them. Returns each key's
    smallest linked position. Small budgets go first: what they unite need not be compared
    again, which keeps a dense cloud of near-equal keys from costing the square of its size.
    """
    n = len(keys)
    roots = np.arange(n)
    top = keys >> np.uint64(64 - shared)
    edges = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True])))
    zeros = {}
    for allowed in range(1, budget + 1):
        uniform = np.concatenate(([0], np.cumsum(roots[1:] != roots[:-1])))
        start = edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, dtype=np.int8)
        todo = [(shared, tuple(x[edges[1:] - edges[:-1] > 1] for x in start))]
        while todo:
            depth, nodes = todo.pop()
            if len(nodes[0]) > NODE_PAIRS_AT_ONCE:
                half = len(nodes[0]) // 2
                todo += [(depth, tuple(x[:half] for x in nodes)), (depth, tuple(x[half:] for x in nodes))]
                continue
            a0, a1, b0, b1, errors = nodes
            united = (uniform[a1 - 1] == uniform[a0]) & (uniform[b1 - 1] == uniform[b0]) & (roots[a0] == roots[b0])
            leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
            found = leaves & ~united
            i, j = a0[found], b0[found]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= allowed
            unite(roots, i[near], j[near])
            go = ~(leaves | united)
            if depth == 64 or not go.any():
                continue
            a0, a1, b0, b1, errors = (x[go] for x in nodes)
            if depth not in zeros:
                bit = (keys >> np.uint64(63 - depth)) & np.uint64(1)
                zeros[depth] = np.concatenate(([0], np.cumsum(bit == 0)))
            z = zeros[depth]
            am, bm = a0 + z[a1] - z[a0], b0 + z[b1] - z[b0]
            same = a0 == b0
            children = [
                np.concatenate(x)
                for x in (
                    (a0, am, a0, am[~same]),
                    (am, a1, am, a1[~same]),
                    (b0, bm, bm, b0[~same]),
                    (bm, b1, b1, bm[~same]),
                    (errors, errors, errors + 1, errors[~same] + 1),
                )
            ]
            some = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= allowed)
            todo.append((depth + 1, tuple(x[some] for x in children)))
    return roots


def near_links(distinct: DataFrame, budget: int = MOST_BITS) -> DataFrame:
    """Links that join all fingerprints within ``budget`` bits of each other, directly or by steps.

    ``distinct`` has ``bits`` and ``node``, a number for each distinct fingerprint. At most one
    link per fingerprint and block comes out, not one per pair.
    """
    edges = [round(i * 64 / (budget + 1)) for i in range(budget + 2)]
    shared = min(b - a for a, b in zip(edges, edges[1:]))
    turned = F.array(*[F.struct(F.lit(i).alias("block"), F.expr(f"shiftleft(bits, {a}) | shiftrightunsigned(bits, {64 - a})" if a else "bits").alias("key")) for i, a in enumerate(edges[:-1])])
    keys = distinct.select("node", F.inline(turned)).withColumn("top", F.shiftrightunsigned("key", 64 - shared))
    # A block that very many fingerprints share is cut into pieces, and every two pieces meet.
    large = keys.groupBy("block", "top").count().where(F.col("count") > LARGEST_BLOCK)
    pieces = F.coalesce(F.ceil(F.col("count") * 2 / LARGEST_BLOCK), F.lit(1)).cast("int")
    piece = F.pmod(F.hash("node"), F.col("pieces"))
    partners = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.least(piece, j) * F.col("pieces") + F.greatest(piece, j))
    dealt = keys.join(large, ["block", "top"], "left").withColumn("pieces", pieces).select("block", "top", "key", "node", F.explode(partners).alias("pair"))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["block", "top", "pair"]):
            for _, part in frame.groupby(["block", "pair"], sort=False):
                order = np.argsort(part["key"].to_numpy().view(np.uint64))
                nodes = part["node"].to_numpy()[order]
                roots = trie_self_join(part["key"].to_numpy().view(np.uint64)[order], shared, budget)
                linked = roots != np.arange(len(roots))
                yield pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    group = ["block", "top", "pair"]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, budget: int = MOST_BITS) -> DataFrame:
    """``doc_id, text_id, bits, component_id, kept`` of every document.

    Documents whose fingerprints differ in at most ``budget`` bits are linked; the component is
    the smallest ``doc_id`` reachable by links, the document's own included. ``kept`` marks one
    text of each group, that of the component's ``doc_id``; ``text_id`` is a hash of the text and
    tells texts apart that share a ``doc_id``. Null, empty and blank texts have fingerprint zero
    and are linked like any other. A text with fewer words than a shingle is one shingle. Equal
    fingerprints are joined once, whatever their number. Repeated rows stay. An empty table gives
    an empty result.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    distinct = marked.groupBy("bits").agg(F.min(first).alias("first"))
    found = connected_components(near_links(distinct.select("bits", F.col("bits").alias("node")), budget))
    sets = distinct.join(found, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    firsts = sets.groupBy("component").agg(F.min("first").alias("best"))
    group = sets.join(firsts, "component").select("bits", "best")
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_id") == F.col("best.text_id"))
    return marked.join(group, "bits").select("doc_id", "text_id", "bits", F.col("best.doc_id").alias("component_id"), kept.alias("kept"))


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
