"""Reading the corpus tables, and the small column rules that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of bytes other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder ``data_dir``, which may be in any store Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends only on ``keys``: the same in every run and on every machine."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def slices(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows`` rows; empty frames give nothing."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at : at + rows].reset_index(drop=True)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup a sorted stream of frames so that no key's rows are split between two frames.

    Frames hold about ``rows`` rows, or one key's rows if those are more. Empty input gives nothing.
    """
    held: list[pd.DataFrame] = []
    n = 0
    for frame in slices(frames, rows):
        held.append(frame)
        n += len(frame)
        if n < rows:
            continue
        both = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
        last = (both[keys] == both[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(both) - int(last.sum())
        if cut:
            yield both.iloc[:cut].reset_index(drop=True)
        held = [both.iloc[cut:]]
        n = len(both) - cut if cut else 0
    if held:
        yield pd.concat(held, ignore_index=True)
