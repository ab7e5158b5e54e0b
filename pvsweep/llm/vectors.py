"""Near-duplicate vectors by p-stable hashing of Euclidean distance, checked by exact cosine.

On unit vectors a cosine bound is a distance bound. Random projections keep distances, so the
projection of a vector, shifted and cut into steps, is a bucket that near vectors mostly share.
Several projections form the bucket of one table, and several tables make up for near vectors
that a cut separates. Vectors that share a bucket are compared exactly, a block at a time; what
leaves a block are counts and one link per vector, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.components import connected_components
from pvsweep.llm.simhash import unite
from pvsweep.llm.tables import read_table, whole_groups
from pvsweep.sources.storage import stage

LEAST_COSINE = 0.95
STEP = 2.0
MISSED = 0.003  # chance that no table joins a pair right at the cosine bound
SEED = 7
LARGEST_BUCKET = 4096
SMALL_BUCKET = 64  # buckets up to this size are compared together
ROWS_AT_ONCE = 256


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that one projection puts two points at ``distance`` into the same step."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(n: int, least_cosine: float) -> tuple[int, int]:
    """Projections per table and tables for ``n`` vectors.

    Unrelated vectors share a bucket about once each, whatever ``n``; pairs at the cosine bound
    are missed with chance ``MISSED``.
    """
    projections = max(2, math.ceil(math.log(max(n, 2)) / -math.log(same_step(math.sqrt(2)))))
    joined = same_step(math.sqrt(2 - 2 * least_cosine)) ** projections
    return projections, math.ceil(math.log(MISSED) / math.log(1 - joined))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def bucket_numbers(unit: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of each unit vector in every table, as 32-bit hashes of its steps."""
    rng = np.random.default_rng([SEED, unit.shape[1]])
    lines = rng.standard_normal((unit.shape[1], tables * projections))
    shift = rng.uniform(0, STEP, tables * projections)
    steps = np.floor((unit @ lines + shift) / STEP).astype(np.int64).reshape(len(unit), tables, projections)
    mixed = (steps.view(np.uint64) * rng.integers(1, 1 << 63, projections, dtype=np.uint64)).sum(axis=2)
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _candidates(unit: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same bucket whose cosine is at least ``least``, in bounded portions."""
    small = ends - starts <= SMALL_BUCKET
    rows = np.repeat(ends, ends - starts)[np.repeat(small, ends - starts)]
    i = np.flatnonzero(np.repeat(small, ends - starts))
    for apart in range(1, SMALL_BUCKET):
        within = i + apart < rows
        i, rows = i[within], rows[within]
        if not len(i):
            break
        near = np.einsum("ij,ij->i", unit[i], unit[i + apart]) >= least
        yield i[near], i[near] + apart
    for start, end in zip(starts[~small], ends[~small]):
        for at in range(start, end, ROWS_AT_ONCE):
            i, j = np.nonzero(unit[at : min(at + ROWS_AT_ONCE, end)] @ unit[at:end].T >= least)
            yield i[i < j] + at, j[i < j] + at


def _compare(frame: pd.DataFrame, group: list[str], least: float) -> pd.DataFrame:
    """Links inside the buckets of ``frame`` that no earlier table has counted: per vector their number and a link."""
    starts = np.flatnonzero(np.concatenate(([True], (frame[group].iloc[1:].to_numpy() != frame[group].iloc[:-1].to_numpy()).any(axis=1))))
    ends = np.append(starts[1:], len(frame))
    shared, table = np.stack(frame["buckets"].to_list()), frame["table"].to_numpy()
    copies, piece, node = (frame[c].to_numpy() for c in ("copies", "piece", "node"))
    # Where two pieces of a bucket meet, the links inside each piece are left to the piece alone.
    mixed = np.repeat(np.maximum.reduceat(piece, starts) != np.minimum.reduceat(piece, starts), ends - starts)
    n_links, roots = np.zeros(len(frame), dtype=np.int64), np.arange(len(frame))
    unit = _unit(frame["vector"])
    for i, j in _candidates(unit, starts, ends, least):
        new = ~mixed[i] | (piece[i] != piece[j])
        i, j = i[new], j[new]
        for earlier in range(shared.shape[1]):
            new = (table[i] <= earlier) | (shared[i, earlier] != shared[j, earlier])
            i, j = i[new], j[new]
        np.add.at(n_links, i, copies[j])
        np.add.at(n_links, j, copies[i])
        unite(roots, i, j)
    found = n_links > 0
    return pd.DataFrame({"node": node[found], "n_links": n_links[found], "root": node[roots[found]]})


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine, in double precision, is at least ``least_cosine``.
    ``n_links`` counts the linked others, ``component_id`` is the smallest ``vec_id`` reachable.
    Equal vectors are compared once and counted as often as they occur. Null vectors, zero
    vectors and those with null or non-finite components link with nothing; so do vectors of
    different lengths. An empty table gives an empty result.
    """
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")).alias("vector"))
    distinct = stage(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct_vectors",
    )
    projections, tables = table_plan(distinct.count(), least_cosine)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame["vector"].map(len)):
                yield part.assign(length=length, buckets=list(bucket_numbers(_unit(part["vector"]), projections, tables)))

    kept = stage(distinct.mapInPandas(hashed, "vector array<double>, node long, copies long, length int, buckets array<int>"), "buckets")
    keys = kept.select("node", "length", F.posexplode("buckets").alias("table", "bucket"))
    bucket = ["table", "bucket", "length"]
    crowded = keys.groupBy(*bucket).count().where("count > 1")
    # A bucket that very many vectors share is cut into pieces, and every two pieces meet.
    pieces = F.ceil(F.col("count") * 2 / LARGEST_BUCKET).cast("int")
    met = keys.join(crowded, bucket).withColumn("pieces", F.when(F.col("count") > LARGEST_BUCKET, pieces).otherwise(1))
    met = met.withColumn("piece", F.pmod(F.hash("node"), F.col("pieces")))
    partners = F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda k: F.least(F.col("piece"), k) * F.col("pieces") + F.greatest(F.col("piece"), k),
    )
    dealt = met.select("node", *bucket, "piece", F.explode(partners).alias("pair")).join(kept.drop("length"), "node")
    group = [*bucket, "pair"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, group, 20_000):
            for _, part in frame.groupby("length"):
                yield _compare(part.reset_index(drop=True), group, least_cosine)

    links = stage(
        dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "node long, n_links long, root long"), "links"
    )
    counts = links.groupBy("node").agg(F.sum("n_links").alias("found"))
    groups = distinct.join(counts, "node", "left").join(connected_components(links.select("node", "root")), "node", "left")
    known = rows.join(groups, "vector", "left")
    return known.select(
        "vec_id",
        F.coalesce(F.col("found") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, and whether it is the one kept of its group."""
    groups = near_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
