"""Keyed tables merged from batches, and the jobs that maintain them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvsweep.plans import jobs

SCHEMA = "id long, ts timestamp_ntz, row_seq long, v double"


def batch(spark, rows):
    return spark.createDataFrame([(i, day, seq, v) for i, day, seq, v in rows], "id long, ts string, row_seq long, v double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )


def content(table):
    return sorted((r.id, r.ts.day, r.row_seq, r.v) for r in table.read().collect())


@pytest.mark.parametrize("job", [jobs.stream_repair_readings, jobs.hourly_quality_stream])
def test_jobs_go_on_where_they_stopped(spark, sf_small, tmp_path, job):
    """A fleet whose readings come in two parts gives the same table as one that has them all."""
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    readings = spark.read.parquet(f"{sf_small}/inverter_readings.parquet")
    plants = spark.read.parquet(f"{sf_small}/plants.parquet")
    for folder in (whole, parts):
        plants.write.parquet(f"{folder}/plants.parquet")
        for name in ("array_inputs", "weather_log", "tmy_lines", "zone_polygons"):
            spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    readings.write.parquet(f"{whole}/inverter_readings.parquet")
    late = F.xxhash64("site_id", "row_seq") % 3 == 0
    readings.where(~late).write.parquet(f"{parts}/inverter_readings.parquet")
    job(spark, parts)
    readings.where(late).write.mode("append").parquet(f"{parts}/inverter_readings.parquet")
    expected = sorted(map(str, job(spark, whole).collect()))
    assert sorted(map(str, job(spark, parts).collect())) == expected
    assert sorted(map(str, job(spark, parts).collect())) == expected
