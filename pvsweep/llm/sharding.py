"""Cutting a corpus into shards of equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together and any other order of
the corpus is broken up. A sample in which large records are likelier gives quantile boundaries
for many narrow ranges. Texts that overfill a range, by their length or their many copies, are taken
out of it and subdivided. Shards first take these whole, and then neighbouring ranges in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table, uniform
from pvsweep.sources.storage import stage

SHARDS = 24
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 16
RECORD_BYTES = 8  # counted for every record besides its text


def range_boundaries(keyed: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Keys at the size-weighted quantiles of a sample of about 16 records per range.

    A record is drawn with a chance in proportion to its size, by a hash of its key and id, so
    reruns draw the same records. The driver holds the sample, which does not grow with the data.
    """
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = keyed.where(uniform(F.col("key"), F.col("doc_id"), F.lit("draw")) < chance)
    # A record larger than the sampling step stands for as many draws as steps it covers.
    sample = drawn.select("key", F.greatest(F.lit(1.0), chance).alias("weight")).toPandas().sort_values("key")
    if sample.empty:
        return np.array([], dtype=np.int64)
    reach = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(reach, np.arange(1, ranges) * reach[-1] / ranges)
    return np.unique(sample["key"].to_numpy()[np.minimum(at, len(sample) - 1)])


def fill_shards(blocks: pd.DataFrame, shards: int) -> pd.DataFrame:
    """``blocks`` with the ``shard`` of each and the ``first_slot`` of its rows there.

    A block is a piece of a range of texts or, if ``large``, of all copies of one text. Largest
    first, the copies of one text go together to the shard with the most room; only if there is none
    that holds them are their pieces dealt out. Then neighbouring blocks fill what room is left.
    """
    blocks = blocks.sort_values(["large", "block", "piece"], ignore_index=True)
    sizes = blocks["bytes"].to_numpy()
    room = np.full(shards, sizes.sum() / shards)
    shard = np.full(len(blocks), -1)
    texts = [at for (large, _), at in blocks.groupby(["large", "block"]).indices.items() if large]
    for at in sorted(texts, key=lambda at: -sizes[at].sum()):
        most = room.argmax()
        if sizes[at].sum() <= room[most]:
            shard[at] = most
            room[most] -= sizes[at].sum()
    rest = np.flatnonzero(shard < 0)
    middle = sizes[rest].cumsum() - sizes[rest] / 2
    shard[rest] = np.minimum(np.searchsorted(room.cumsum(), middle), shards - 1)
    blocks["shard"] = shard.astype(np.int32)
    blocks["first_slot"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
    return blocks


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: the shard of every record and its place there.

    Sizes are UTF-8 bytes of the text plus eight. Shards are numbered from 0 and near equal in
    bytes; slots run from 0 without gaps. Null text counts as no bytes. Equal texts share a shard
    unless all their copies together are too large for the room in any. Repeated rows keep a slot
    each. Fewer records than shards leave some shards empty, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "keys",
    )
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    bounds = range_boundaries(keyed, ranges, total)

    def place(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(np.searchsorted(bounds, k.to_numpy(), side="left"))

    # Texts whose copies overfill a range: at most half as many as there are ranges.
    even = max(total / ranges, 1.0)
    overfull = keyed.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * even)
    overfull = stage(overfull.select("key", F.ceil(F.col("bytes") / even).alias("pieces")), "large_texts")
    placed = keyed.withColumn("range", F.pandas_udf(place, "long")("key")).join(F.broadcast(overfull), "key", "left")
    large = F.col("pieces").isNotNull()
    piece = F.when(large, F.floor(uniform(F.col("doc_id"), F.lit("piece")) * F.col("pieces"))).otherwise(0).cast("int")
    dealt = placed.select(
        "doc_id", "size", "text_crc32", "key", large.alias("large"), F.when(large, F.col("key")).otherwise(F.col("range")).alias("block"), piece.alias("piece")
    )
    dealt = stage(dealt, "blocks")
    names = ["large", "block", "piece"]
    # A row per block: a few thousand, whatever the size of the corpus.
    sums = dealt.groupBy(*names).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas()
    if sums.empty:
        return dealt.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cut = docs.sparkSession.createDataFrame(fill_shards(sums, shards)[[*names, "shard", "first_slot"]], "large boolean, block long, piece int, shard int, first_slot long")
    within = Window.partitionBy(*names).orderBy("key", "doc_id")
    return dealt.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(cut), names).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document under the law of equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
