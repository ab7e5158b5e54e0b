"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same fractional number of times, for example 1.37.
The whole part is taken as is. The fractional parts are rounded in pairs: word mass moves at
random from one document of a pair to the other until one of them is a whole copy or none, and
the other carries the rest into the next pair. The words taken from a source stay constant all
the way, so they miss the target by half a document at most, while each document keeps its own
chance of being taken. Only in a source of few documents do repeated draws shift these chances a little.

Pairs are formed inside leaves of a few thousand documents of one source. Each leaf leaves at
most one unfinished document; these form the leaves of the next level of a reduction tree.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.llm.tables import WORD, read_table, uniform
from pvsweep.sources.storage import stage

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
LEAF = 4096
DRAWS = 16  # of a leaf, at most
NEAR = 0.001  # share of a leaf's words that may stay open without another draw
TURN = 0.6180339887498949  # shifts the random numbers of one draw to those of the next, evenly spread
ITEM = "doc_id long, source string, size long, rest double, copies int"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Per source its documents, words and target words.

    Sources in code-point order, null last, get ``weights`` in turn and split ``share`` times
    all words by them. No target exceeds ``most`` times its source's words; the excess goes to
    the other sources by weight, until none is above. In order of limit per weight, the level
    that the remaining sources could share rises while sources are full and falls afterwards,
    so its maximum is the level at which everything is handed out.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    # One row per source: the window sorts source names, not documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = (
        order.rowsBetween(Window.unboundedPreceding, -1),
        order.rowsBetween(0, Window.unboundedFollowing),
        Window.partitionBy(F.lit(1)),
    )
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    return level.withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight"))).select(
        "source", "source_size", "n_docs", "target"
    )


def _round_pairs(rest: list, size: list, copies: list, luck: list) -> int | None:
    """Settle all ``rest`` but one as a whole copy or none; returns the place of the open one, if any."""
    open_ = None
    for i in range(len(rest)):
        if open_ is None:
            open_ = i
            continue
        a, b, ratio = rest[open_], rest[i], size[i] / size[open_]
        up = min(1 - a, b * ratio)  # what the open document can gain from this one
        down = min(a, (1 - b) * ratio)
        if luck[i] * (up + down) < down:
            full, done = up == 1 - a, up == b * ratio
            a, b = (1.0 if full else a + up), (0.0 if done else b - up / ratio)
        else:
            empty, full = down == a, down == (1 - b) * ratio
            a, b = (0.0 if empty else a - down), (1.0 if full else b + down / ratio)
        rest[open_], rest[i] = a, b
        finished = [k for k in (open_, i) if rest[k] <= 0.0 or rest[k] >= 1.0]
        for k in finished:
            copies[k] += int(rest[k] >= 1.0)
            rest[k] = 0.0
        left = [k for k in (open_, i) if k not in finished]
        open_ = left[0] if left else None
    return open_


def _round_leaf(items: pd.DataFrame) -> pd.DataFrame:
    """Round one leaf: all but at most one ``rest`` end as 0, their copies counted.

    Long documents come first, so that the short ones after them settle their rests. If a long one
    is left over all the same, the leaf is drawn anew, and the draw with the fewest open words counts.
    """
    items = items.sort_values(["size", "doc_id", "u"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size, least, best = items["size"].to_list(), math.inf, None
    for draw in range(DRAWS):
        rest, copies = items["rest"].to_list(), items["copies"].to_list()
        luck = ((items["u"] + draw * TURN) % 1).to_list()
        open_ = _round_pairs(rest, size, copies, luck)
        missed = 0.0 if open_ is None else min(rest[open_], 1 - rest[open_]) * size[open_]
        if missed < least:
            least, best = missed, (rest, copies)
        if least <= NEAR * sum(size):
            break
    items["rest"], items["copies"] = best
    return items[["doc_id", "source", "size", "rest", "copies"]]


def _round_leaves(items: DataFrame, leaves: Column, level: int) -> DataFrame:
    leaf = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.greatest(F.lit(1), leaves).cast("long"))
    keyed = items.withColumn("leaf", leaf).withColumn("u", uniform(F.col("doc_id"), F.lit(level), F.lit("luck")))
    return keyed.groupBy("source", "leaf").applyInPandas(_round_leaf, ITEM)


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Takes ``doc_id``, ``source`` and ``text``; returns ``doc_id, source, size, source_size,
    target, copies``. Reruns agree, whatever the partitions. Null text has no words; documents
    without words are taken by the whole part of their source's rate. A null source is a source
    of its own. Repeated rows are documents of their own. An empty table gives an empty result.
    """
    sizes = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stage(source_targets(sizes, weights, share, most), "targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rated = sizes.join(targets, same).select(sizes["doc_id"], sizes["source"], "size", "n_docs", rate.alias("rate"))
    whole = F.floor("rate").cast("int")
    items = rated.select("doc_id", "source", "size", "n_docs", F.when(F.col("size") > 0, F.col("rate") - whole).otherwise(0.0).alias("rest"), whole.alias("copies"))
    done = [items.where("rest = 0").drop("n_docs")]
    rounded = stage(_round_leaves(items.where("rest > 0"), F.ceil(F.col("n_docs") / LEAF), 0), "rounded")
    done.append(rounded.where("rest = 0"))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    leaves = math.ceil(largest / LEAF)  # of the largest source: each leaves one document at most
    level = 1
    while leaves > 1:
        leaves = math.ceil(leaves / LEAF)
        rounded = stage(_round_leaves(rounded.where("rest > 0"), F.lit(leaves), level), "rounded")
        done.append(rounded.where("rest = 0"))
        level += 1
    last = F.col("copies") + (F.col("rest") >= 0.5).cast("int")  # one document of each source, to the nearer side
    out = rounded.where("rest > 0").withColumn("copies", last)
    for part in done:
        out = out.unionByName(part)
    return out.join(targets, out["source"].eqNullSafe(targets["source"])).select(
        "doc_id", out["source"], "size", "source_size", "target", "copies"
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the standard mix takes of every document: ``taken`` counts words, repeats included."""
    mixed = mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
