"""Replay of an upload as an arrival stream, and exactly-once incremental sinks.

``stage_arrivals`` lays the readings out as one folder per UTC arrival day, sorted by
arrival time inside; a file stream over that folder then delivers them day by day, as a
live logger feed would. Incremental jobs write each micro-batch's partial result to its
own ``batch_id`` folder with ``foreachBatch``: a batch replayed after a restart overwrites
its own folder, so nothing is lost or doubled, and the source offsets live in the query's
checkpoint. Results are combined in storage, which keeps any lateness exact without holding
per-key state in executor memory.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.sources.storage import list_names

FILES_PER_TRIGGER = 32


def stage_arrivals(readings: DataFrame, path: str) -> None:
    """Write readings as ``arrival_day=<UTC date>`` folders whose files follow each other in ``received_at``.

    A file stream takes files by modification time, and parallel tasks finish in any order. So the
    files are stamped afterwards, one second apart, in the order in which their rows arrived.
    """
    staged = readings.withColumn("arrival_day", F.to_date(timecol.instant_to_utc_ntz(F.col("received_at"))))
    (
        staged.repartitionByRange("received_at")
        .sortWithinPartitions("received_at", "site_id", "row_seq")
        .write.mode("overwrite")
        .partitionBy("arrival_day")
        .parquet(path)
    )
    jvm = readings.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(readings.sparkSession.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for day in fs.listStatus(folder) if day.isDirectory() for f in fs.listStatus(day.getPath())]
    # Names order them: the day's folder, then the number of the task that wrote the range.
    start = int(time.time() * 1000) - 1000 * len(files)
    for place, file in enumerate(sorted(files, key=lambda f: f.toString())):
        fs.setTimes(file, start + 1000 * place, -1)


def arrival_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream of the staged readings, a few arrival days per micro-batch."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def stage_new_arrivals(readings: DataFrame, path: str) -> None:
    """Add to the arrivals at ``path`` those ``readings`` that are not there yet, however late they come."""
    if list_names(readings.sparkSession, path):
        known = readings.sparkSession.read.parquet(path).select("site_id", "row_seq")
        readings = readings.join(known, ["site_id", "row_seq"], "left_anti").select(*readings.columns)
    if not readings.isEmpty():
        stage_arrivals(readings, f"{path}/upload={uuid.uuid4().hex}")


def run_incremental(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
) -> None:
    """Apply ``partial`` to every micro-batch and store its result under ``batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    run_batches(stream, write_batch, checkpoint)


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass every micro-batch and its number to ``write_batch``.

    Runs until all currently available input is processed (``availableNow``); a later call
    with the same checkpoint resumes after the last committed batch. A batch that was cut off is
    passed again under its number.
    """
    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
