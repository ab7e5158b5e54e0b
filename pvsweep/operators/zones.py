"""Time zones of plants: polygon lookup and conversions between wall-clock time and UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.functions.geometry import polygon_contains, ring_bounds
from pvsweep.sources.storage import stage


def site_timezone(plants: DataFrame, zone_polygons: DataFrame) -> DataFrame:
    """IANA zone whose polygon contains each plant's (longitude, latitude); null if none.

    A spatial join: candidate polygons are found by bounding box, then confirmed with an
    exact ray-crossing test; the smallest ``polygon_id`` wins. The polygon table is a fixed
    world map (hundreds of rows at most), so it is broadcast and the plant side never shuffles.
    """
    polys = zone_polygons.select("tz", "polygon_id", "rings").withColumns(ring_bounds(F.col("rings")))
    p = plants.select("site_id", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    cand = p.join(
        F.broadcast(polys),
        (F.col("x") >= F.col("min_lon"))
        & (F.col("x") <= F.col("max_lon"))
        & (F.col("y") >= F.col("min_lat"))
        & (F.col("y") <= F.col("max_lat")),
        "inner",
    ).where(polygon_contains(F.col("rings"), F.col("x"), F.col("y")))
    best = cand.groupBy("site_id").agg(F.min_by("tz", "polygon_id").alias("tz"))
    return plants.select("site_id").join(best, "site_id", "left")


def plant_zones(sites: DataFrame, zone_polygons: DataFrame) -> DataFrame:
    """Per plant the zone used for conversions: its own tz name, else the polygon lookup, else the fixed offset."""
    looked_up = site_timezone(sites.select("site_id", "latitude", "longitude"), zone_polygons)
    return sites.select("site_id", "tz", "utc_offset_h").join(looked_up.withColumnRenamed("tz", "tz_lookup"), "site_id", "left").select(
        "site_id", timecol.zone_id(F.coalesce(F.col("tz"), F.col("tz_lookup")), F.col("utc_offset_h")).alias("zone")
    )


def local_to_utc(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """UTC time of every reading's local wall-clock ``ts``."""
    return readings.join(zones, "site_id").select(
        "site_id", "row_seq", timecol.local_to_utc(F.col("ts"), F.col("zone")).alias("ts_utc")
    )


def utc_to_local(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Each reading's arrival instant as naive local wall-clock time of its plant."""
    utc = timecol.instant_to_utc_ntz(F.col("received_at"))
    return readings.join(zones, "site_id").select(
        "site_id", "row_seq", timecol.utc_to_local(utc, F.col("zone")).alias("received_local")
    )


def shift_by_max_offset(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Legacy clock shift: read ``ts`` as UTC, take its wall time in the zone, subtract twice
    the plant's offset of largest magnitude (positive on a tie).

    The per-plant offset is a partial/final hash aggregate, so a plant with billions of rows
    costs one small shuffle row per map task.
    """
    with_local = readings.join(zones, "site_id").select(
        "site_id",
        "row_seq",
        timecol.utc_to_local(F.col("ts"), F.col("zone")).alias("local"),
        F.col("ts"),
    )
    with_local = with_local.withColumn(
        "offset_s", F.timestamp_diff("SECOND", F.col("ts"), F.col("local"))
    )
    # Rank offsets by magnitude, positive first on a tie: key = 2|o| + (o > 0).
    per_site = with_local.groupBy("site_id").agg(
        F.max_by("offset_s", F.abs("offset_s") * 2 + F.when(F.col("offset_s") > 0, 1).otherwise(0)).alias("o")
    )
    # Stored, the offsets are known to be small, so the readings are neither shuffled nor sorted by plant.
    return with_local.join(stage(per_site, "largest_offsets"), "site_id").select(
        "site_id",
        "row_seq",
        F.timestamp_add("SECOND", F.col("o") * -2, F.col("local")).alias("ts_shifted"),
    )
