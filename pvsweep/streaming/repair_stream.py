"""Continuously maintained de-duplicated, snapped readings.

Every micro-batch keeps its first-filed reading per input and snapped time and is merged into a
stored table that keeps, per key, the reading with the smallest ``row_seq``. Because
"smallest row_seq" is associative, the result does not depend on arrival order or on how
rows fall into micro-batches, and a reading arriving any number of days late still wins
if it was filed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.sources.keyed_table import KeyedTable
from pvsweep.sources.tables import null_nan
from pvsweep.streaming.arrivals import run_batches

OUTPUT = INPUT_KEY + ["ts", "row_seq", "i", "v", "p"]
OUTPUT_TYPES = "site_id long, inverter string, mppt string, ts timestamp_ntz, row_seq long, i double, v double, p double"


def first_filed(readings_with_step: DataFrame) -> DataFrame:
    """Per input and snapped time the reading with the smallest ``row_seq`` (stray clocks dropped)."""
    r = readings_with_step.where(F.col("ts") >= timecol.stray_before()).select(
        *INPUT_KEY,
        timecol.snap(F.col("ts"), F.col("inv_step_min")).alias("ts"),
        "row_seq",
        null_nan("i"),
        null_nan("v"),
        null_nan("p"),
    )
    return first_by(r, INPUT_KEY + ["ts"], "row_seq", ["i", "v", "p"]).select(*OUTPUT)


def repaired_table(spark: SparkSession, path: str) -> KeyedTable:
    """The maintained table: one row per input and snapped time."""
    return KeyedTable(spark, path, OUTPUT_TYPES, INPUT_KEY + ["ts"])


def stream_repair(stream: DataFrame, sites: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Merge the readings of ``stream`` into ``table``, batch by batch, each exactly once."""
    steps = sites.select("site_id", "inv_step_min")

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = f"stream {batch_id}"
        if name not in table.applied():
            table.merge(first_filed(batch.join(steps, "site_id")), [name])

    run_batches(stream, merge, checkpoint)
