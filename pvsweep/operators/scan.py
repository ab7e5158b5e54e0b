"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task; a
plant or input holding a third of the fleet's readings would then run on one core. These
scans split each key's series into chunks (a day of readings, a block of upload rows),
scan every chunk on its own, and carry the value across chunk boundaries with a second
window over one summary row per chunk. The per-chunk rows are bounded by the logging
resolution, and the summary windows hold one row per chunk, never the raw series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvsweep.functions.timecol import MICROS_PER_DAY, epoch_micros

_CHUNK = "_chunk"


def day_chunk(ts: Column) -> Column:
    """Chunk id of a wall-clock time: its day number since 1970-01-01."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def fill_gaps(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], chunk: Column | None = None, once: bool = False
) -> DataFrame:
    """Replace each null of ``columns`` with the latest earlier non-null value of its key, or, failing
    that, the earliest later one.

    Rows and their order are unchanged; a column null for a whole key stays null. A row without an
    earlier value comes before the key's first value, so that one value fills it and no scan runs backwards.

    ``df`` is read twice. ``once`` is for one that is not stored and has no other columns: it is then
    worked out and shuffled once for both.
    """
    keys = list(keys)
    part = keys + [_CHUNK]
    d = df.withColumn(_CHUNK, chunk if chunk is not None else day_chunk(F.col(order)))
    if once:
        d = d.repartition(*part)
    so_far = Window.partitionBy(*part).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)

    # One summary row per (key, chunk): its last and first non-null value of every column.
    aggs = []
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col(order))
        aggs += [F.max_by(c, at).alias(f"_last_{c}"), F.min_by(c, at).alias(f"_first_{c}")]
    chunks = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).asc())
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    whole = chunks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = [
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before), F.first(f"_first_{c}", ignorenulls=True).over(whole)).alias(f"_carried_{c}")
        for c in columns
    ]
    summary = d.groupBy(*part).agg(*aggs).select(*part, *carried)

    d = d.withColumns({f"_local_{c}": F.last(c, ignorenulls=True).over(so_far) for c in columns}).join(summary, part, "left")
    return d.withColumns({c: F.coalesce(f"_local_{c}", f"_carried_{c}") for c in columns}).select(*df.columns)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for every ``v`` in ``values``: the value of the key's previous row by ``order``."""
    keys = list(keys)
    chunk = chunk if chunk is not None else day_chunk(F.col(order))
    d = df.withColumn(_CHUNK, chunk)
    part = keys + [_CHUNK]
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    w = Window.partitionBy(*part).orderBy(F.col(order).asc())
    d = d.withColumn("_prev_local", F.lag(packed).over(w))
    summary = d.groupBy(*part).agg(*[F.max_by(v, F.col(order)).alias(f"_last_{v}") for v in values])
    w_chunks = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).asc())
    summary = summary.select(*part, F.lag(F.struct(*[F.col(f"_last_{v}").alias(v) for v in values])).over(w_chunks).alias("_prev_chunk"))
    d = d.join(summary, part, "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_chunk"))
    d = d.withColumns({f"{prefix}{v}": prev.getField(v) for v in values})
    return d.select(*df.columns, *[f"{prefix}{v}" for v in values])


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over the key's rows strictly earlier by ``order``."""
    keys = list(keys)
    d = df.withColumn(_CHUNK, chunk)
    part = keys + [_CHUNK]
    w = Window.partitionBy(*part).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_local", F.max(value).over(w))
    summary = d.groupBy(*part).agg(F.max(value).alias("_chunk_max"))
    w_chunks = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, F.max("_chunk_max").over(w_chunks).alias("_max_chunks"))
    d = d.join(summary, part, "left")
    d = d.withColumn(out, F.greatest(F.col("_max_local"), F.col("_max_chunks")))
    return d.select(*df.columns, out)


def place_in_series(df: DataFrame, keys: Sequence[str], order: str, chunk: Column | None = None, out: str = "place") -> DataFrame:
    """Add ``out``: how many of the key's rows come earlier by ``order``, so places run from 0."""
    keys = list(keys)
    part = keys + [_CHUNK]
    d = df.withColumn(_CHUNK, chunk if chunk is not None else day_chunk(F.col(order)))
    before = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    shifts = sizes.select(*part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    local = F.row_number().over(Window.partitionBy(*part).orderBy(F.col(order).asc())) - 1
    d = d.withColumn("_local", local).join(shifts, part)
    return d.select(*df.columns, (F.col("_shift") + F.col("_local")).alias(out))
