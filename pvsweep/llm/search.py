"""Ranked search of many items at once, by pipelined term partitioning.

The index is parted by terms: rare terms belong to the first owner, frequent ones to the last. All
items whose terms are looked up together form a bundle. It travels from owner to owner and carries,
for each item, the documents found so far with the sum of their scores (the accumulators). Every
owner adds what its terms contribute, and the best documents are chosen at the end. Scores are
integers, so their order of addition does not matter.

Documents are dealt into blocks, and a bundle visits each block on its own, so no task holds a whole
posting list or all accumulators of an item. An accumulator is dropped once its document can no
longer reach the best of its block, whatever the later owners add; rare terms come first because
they settle this early.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table
from pvsweep.sources.storage import new_path, stage

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What a byte of a text becomes before it is split at blanks: A to Z in lower case, all that is in no term a blank.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BEST = 10
OWNER_WEIGHTS = (5000, 3000, 1000)  # the least weight of a term of each owner but the last
BLOCK = 8192  # documents
BUNDLE = 256  # items
SLOTS = 1 << 20


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times``. Rows with the same ``item_id`` and different texts are one item."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    texts = items.select("item_id", "text").where("item_id is not null").distinct()
    terms = texts.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def asked_slots(terms: DataFrame) -> bytes:
    """A table of fixed size that marks the hashes of the items' terms."""
    marks = bytearray(SLOTS)
    for row in terms.select((F.crc32("term") % SLOTS).cast("int").alias("slot")).distinct().collect():
        marks[row["slot"]] = 1
    return bytes(marks)


def count_terms(docs: DataFrame, asked: bytes) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of each text, and how often it has those that ``asked`` marks."""
    marks = docs.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = marks.value
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = Counter((text or b"").translate(TERM_BYTES).split())
                sizes.append(found.total())
                some = [t for t in found if asked[zlib.crc32(t) % SLOTS]]
                terms += some
                counts += [found[t] for t in some]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), v) for v in (pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<string>, counts array<long>"
    )


def postings(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``term, row, doc_id, part``: what one occurrence of a term in an item adds to a document, before its weight."""
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L")
    rows = counted.where("n > 0").select("doc_id", F.monotonically_increasing_id().alias("row"), m.alias("m"), F.arrays_zip("terms", "counts").alias("found"))
    rows = rows.withColumn("t", F.explode("found"))  # numbered before they are exploded
    return rows.select(F.col("t.terms").alias("term"), "row", "doc_id", F.expr("(1000000000L * t.counts) div (1000 * t.counts + 8 * m)").alias("part"))


def add_scores(owner: int, best: int, bundle: pa.Table, found: pa.Table) -> pa.Table:
    """The bundle of one block after ``owner`` has added the scores of its postings ``found``."""
    names = found["term_id"].to_numpy()
    order = np.argsort(names, kind="stable")
    names, first = np.unique(names[order], return_index=True)
    ends = np.append(first[1:], found.num_rows)
    held = bundle["rows"].combine_chunks()
    every = np.concatenate((found["row"].to_numpy(), held.flatten().to_numpy()))
    rows, at, back = np.unique(every, return_index=True, return_inverse=True)
    docs = np.concatenate((found["doc_id"].to_numpy(), bundle["docs"].combine_chunks().flatten().to_numpy()))[at]
    places, parts = back[: found.num_rows][order], found["part"].to_numpy()[order]
    back, before = back[found.num_rows :], bundle["scores"].combine_chunks().flatten().to_numpy()

    kept, sums, end = [], [], 0
    for terms, n in zip(bundle["terms"].to_pylist(), held.value_lengths().to_numpy()):
        scores = np.zeros(len(rows), dtype=np.int64)
        scores[back[end : end + n]] = before[end : end + n]
        end += n
        rest = 0
        for term in terms:
            k = np.searchsorted(names, term["term_id"])
            if term["owner"] == owner and k < len(names) and names[k] == term["term_id"]:
                scores[places[first[k] : ends[k]]] += parts[first[k] : ends[k]] * term["weight"]
            elif term["owner"] > owner:
                rest += term["weight"] * term["most"]
        some = np.flatnonzero(scores)
        if len(some) > best:
            least = np.partition(scores[some], -best)[-best]
            some = some[scores[some] + rest >= least]
        kept.append(some)
        sums.append(scores[some])
    ends = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
    kept, sums = (np.concatenate(x).astype(np.int64) for x in (kept, sums))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (rows[kept], docs[kept], sums)]
    return pa.table([*(bundle[c] for c in ("bundle", "block", "item_id", "terms")), *lists], names=bundle.column_names)


def owner_stage(owner: int, best: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda bundle, found: add_scores(owner, best, bundle, found)


def search(items: DataFrame, docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item: ``item_id, rank, doc_id, score``.

    Only documents with a score above 0 are returned; equal scores are ordered by ``doc_id``. Terms
    are runs of letters, digits and all characters beyond ASCII. Null texts have no terms, rows
    without ``doc_id`` or ``item_id`` are left out, rows that repeat a ``doc_id`` are documents of
    their own, other columns are ignored, and an empty table on either side gives an empty result.
    """
    asked = stage(item_terms(items), "item_terms")
    counted = stage(count_terms(docs, asked_slots(asked)), "document_terms")
    n_docs, n_terms, n_rows = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    found = postings(counted, n_docs, max(1, n_terms))

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    owner = reduce(lambda a, b: a + b, [(F.col("weight") < least).cast("int") for least in OWNER_WEIGHTS])
    known = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("part").alias("most")).withColumn("weight", weight)
    known = known.join(asked.select("term").distinct(), "term").select("term", F.monotonically_increasing_id().alias("term_id"), owner.alias("owner"), "weight", "most")
    known = stage(known, "known_terms")

    bundles = math.ceil(asked.select("item_id").distinct().count() / BUNDLE)
    blocks = math.ceil(n_rows / BLOCK)
    of_item = F.pmod(F.hash("item_id"), F.lit(max(1, bundles))).alias("bundle")
    wanted = asked.join(known, "term").select(of_item, "item_id", "term", "term_id", "owner", (F.col("weight") * F.col("times")).alias("weight"), "most")
    wanted = stage(wanted, "wanted_terms")
    lookups = wanted.select("bundle", "term", "term_id", "owner").distinct()
    index = new_path(items.sparkSession, "index")
    block = F.pmod(F.xxhash64("row"), F.lit(max(1, blocks))).cast("int").alias("block")
    found.join(lookups, "term").select("owner", "bundle", block, "term_id", "row", "doc_id", "part").write.partitionBy("owner").parquet(index)
    read = items.sparkSession.read.schema("owner int, bundle int, block int, term_id long, row long, doc_id long, part long")

    none = F.array().cast("array<long>")
    going = wanted.groupBy("bundle", "item_id").agg(F.collect_list(F.struct("term_id", "owner", "weight", "most")).alias("terms"))
    going = going.select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("block"), "item_id", "terms",
        none.alias("rows"), none.alias("docs"), none.alias("scores"),
    )
    for number in range(len(OWNER_WEIGHTS) + 1):
        owned = read.parquet(index).where(F.col("owner") == number).drop("owner")
        both = going.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
        going = both.applyInArrow(owner_stage(number, best), going.schema)
    scored = going.select("item_id", F.explode(F.arrays_zip("docs", "scores", "rows")).alias("d")).select("item_id", "d.*")
    order = Window.partitionBy("item_id").orderBy(F.desc("scores"), "docs", "rows")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.col("docs").alias("doc_id"), F.col("scores").alias("score"))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
