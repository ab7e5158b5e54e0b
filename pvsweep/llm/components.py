"""Connected components of a link graph, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.sources.storage import stage


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (two columns of integer nodes) touch.

    The component is its smallest node. Each round hangs every node's larger neighbours, then
    its smaller ones, on the smallest node known to it; the links settle into one star per
    component after about log(n) rounds. A round is two grouped minima and two joins on links,
    so no component is ever gathered in one place. Links of a node to itself and repeated links
    change nothing; without links the result is empty.
    """
    a, b = links.columns
    stars = stage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
        "links",
    )
    seen = _checksum(stars)
    while seen[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        small = large.join(large.groupBy("hi").agg(F.min("lo").alias("m")), "hi")
        pairs = F.inline(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
        stars = stage(small.select(pairs).where("hi != lo").distinct(), "links")
        now = _checksum(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        stars.select("lo", "lo").distinct()
    )
