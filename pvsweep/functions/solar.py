"""Solar geometry and irradiance models as native Spark column expressions.

All angles are in degrees; azimuth runs clockwise from north. Every function takes and
returns ``Column`` objects so the whole computation stays inside whole-stage codegen.

Models: the almanac sun-position algorithm (Michalsky 1988), Spencer's extraterrestrial
irradiance, the Erbs et al. (1982) diffuse-fraction decomposition, Liu-Jordan isotropic
transposition and the simplified Solis clear-sky model (Ineichen 2008) at aerosol depth 0.1
and 1 cm precipitable water.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALBEDO = 0.25
AIR_TEMPERATURE_C = 12.0
STANDARD_PRESSURE_PA = 101325.0


def _sin(deg: Column) -> Column:
    return F.sin(F.radians(deg))


def _cos(deg: Column) -> Column:
    return F.cos(F.radians(deg))


@dataclass(frozen=True)
class SunPosition:
    zenith: Column
    apparent_zenith: Column
    azimuth: Column
    elevation: Column


def pressure_from_altitude(altitude_m: Column) -> Column:
    """Standard-atmosphere air pressure in Pa at ``altitude_m`` metres."""
    return F.lit(100.0) * F.pow((F.lit(44331.514) - altitude_m) / F.lit(11880.516), F.lit(1.0 / 0.1902632))


def sun_position(utc_seconds: Column, latitude: Column, longitude: Column, altitude: Column) -> SunPosition:
    """Sun zenith, refraction-corrected apparent zenith and azimuth at a UTC instant."""
    n = utc_seconds / F.lit(86400.0) - F.lit(10957.5)
    m = F.lit(357.528) + F.lit(0.9856003) * n
    eps = F.lit(23.439) - F.lit(4e-7) * n
    lam = F.lit(280.460) + F.lit(0.9856474) * n + F.lit(1.915) * _sin(m) + F.lit(0.020) * _sin(F.lit(2.0) * m)
    ra = F.degrees(F.atan2(_cos(eps) * _sin(lam), _cos(lam)))
    dec = F.degrees(F.asin(_sin(eps) * _sin(lam)))
    h = F.lit(280.46061837) + F.lit(360.98564736629) * n + longitude - ra
    el = F.degrees(F.asin(_sin(latitude) * _sin(dec) + _cos(latitude) * _cos(dec) * _cos(h)))
    zenith = F.lit(90.0) - el
    az = F.degrees(F.atan2(_sin(h), _cos(h) * _sin(latitude) - F.tan(F.radians(dec)) * _cos(latitude)))
    azimuth = F.pmod(az + F.lit(180.0), F.lit(360.0))
    p = pressure_from_altitude(altitude)
    refr = F.when(
        el >= F.lit(-0.83337),
        (p / F.lit(101000.0))
        * F.lit(283.0 / (273.0 + AIR_TEMPERATURE_C))
        * F.lit(1.02)
        / (F.lit(60.0) * F.tan(F.radians(el + F.lit(10.3) / (el + F.lit(5.11))))),
    ).otherwise(F.lit(0.0))
    return SunPosition(zenith=zenith, apparent_zenith=zenith - refr, azimuth=azimuth, elevation=el)


def add_sun_position(df: DataFrame, utc_seconds: Column, latitude: Column, longitude: Column, altitude: Column) -> DataFrame:
    """Add ``zenith``, ``apparent_zenith``, ``azimuth`` and ``elevation`` columns.

    The same algorithm as :func:`sun_position`, with every intermediate quantity its own
    column: each is evaluated once per row, and the generated code stays linear in the
    number of steps instead of repeating shared sub-expressions.
    """
    d = df.withColumn("_n", utc_seconds / F.lit(86400.0) - F.lit(10957.5))
    d = d.withColumns({"_m": F.lit(357.528) + F.lit(0.9856003) * F.col("_n"), "_eps": F.lit(23.439) - F.lit(4e-7) * F.col("_n")})
    d = d.withColumn(
        "_lam",
        F.lit(280.460) + F.lit(0.9856474) * F.col("_n") + F.lit(1.915) * _sin(F.col("_m")) + F.lit(0.020) * _sin(F.lit(2.0) * F.col("_m")),
    )
    d = d.withColumns(
        {
            "_ra": F.degrees(F.atan2(_cos(F.col("_eps")) * _sin(F.col("_lam")), _cos(F.col("_lam")))),
            "_dec": F.degrees(F.asin(_sin(F.col("_eps")) * _sin(F.col("_lam")))),
        }
    )
    d = d.withColumns({"_h": F.lit(280.46061837) + F.lit(360.98564736629) * F.col("_n") + longitude - F.col("_ra"), "_lat": latitude})
    d = d.withColumn(
        "elevation",
        F.degrees(F.asin(_sin(F.col("_lat")) * _sin(F.col("_dec")) + _cos(F.col("_lat")) * _cos(F.col("_dec")) * _cos(F.col("_h")))),
    )
    az = F.degrees(F.atan2(_sin(F.col("_h")), _cos(F.col("_h")) * _sin(F.col("_lat")) - F.tan(F.radians(F.col("_dec"))) * _cos(F.col("_lat"))))
    el = F.col("elevation")
    d = d.withColumns(
        {
            "zenith": F.lit(90.0) - el,
            "azimuth": F.pmod(az + F.lit(180.0), F.lit(360.0)),
            "_p": pressure_from_altitude(altitude),
            "_tan": F.tan(F.radians(el + F.lit(10.3) / (el + F.lit(5.11)))),
        }
    )
    refr = F.when(
        el >= F.lit(-0.83337),
        (F.col("_p") / F.lit(101000.0)) * F.lit(283.0 / (273.0 + AIR_TEMPERATURE_C)) * F.lit(1.02) / (F.lit(60.0) * F.col("_tan")),
    ).otherwise(F.lit(0.0))
    d = d.withColumn("apparent_zenith", F.col("zenith") - refr)
    return d.drop("_n", "_m", "_eps", "_lam", "_ra", "_dec", "_h", "_lat", "_p", "_tan")


def extraterrestrial_irradiance(day_of_year: Column) -> Column:
    """Spencer's extraterrestrial normal irradiance (W/m²) for a day of the year."""
    b = F.radians(F.lit(360.0) * (day_of_year - F.lit(1)) / F.lit(365.0))
    return F.lit(1366.1) * (
        F.lit(1.00011)
        + F.lit(0.034221) * F.cos(b)
        + F.lit(0.00128) * F.sin(b)
        + F.lit(0.000719) * F.cos(F.lit(2.0) * b)
        + F.lit(0.000077) * F.sin(F.lit(2.0) * b)
    )


def solis_clearsky(
    apparent_zenith: Column, pressure_pa: Column, e0: Column, q: Column | None = None, s: Column | None = None, i0: Column | None = None
) -> tuple[Column, Column, Column]:
    """Simplified Solis clear-sky ``(ghi, dni, dhi)``; ``q``, ``s`` and ``i0`` may be given precomputed."""
    q = q if q is not None else F.log(pressure_pa / F.lit(STANDARD_PRESSURE_PA))
    s = s if s is not None else F.greatest(_cos(apparent_zenith), F.lit(1e-30))
    i0 = i0 if i0 is not None else e0 * (F.lit(1.1782) + F.lit(0.071) * q)
    dni = i0 * F.exp(-(F.lit(0.512) + F.lit(0.1389) * q) / F.pow(s, F.lit(0.498705)))
    ghi = i0 * F.exp(-(F.lit(0.394) + F.lit(0.1079) * q) / F.pow(s, F.lit(0.405181))) * s
    dhi = i0 * F.exp(-(F.lit(2.514609) - F.lit(0.169968355) * q) / F.pow(s, F.lit(0.17563) + q / F.lit(33.2)))
    return ghi, dni, dhi


def _clearness(ghi: Column, zenith: Column, e0: Column) -> Column:
    kt_raw = ghi / (e0 * F.greatest(_cos(zenith), F.lit(0.065)))
    return F.when(kt_raw < 0, F.lit(0.0)).when(kt_raw > 1, F.lit(1.0)).otherwise(kt_raw)


def _diffuse_fraction(kt: Column) -> Column:
    return (
        F.when(kt <= F.lit(0.22), F.lit(1.0) - F.lit(0.09) * kt)
        .when(
            kt <= F.lit(0.8),
            F.lit(0.9511)
            - F.lit(0.1604) * kt
            + F.lit(4.388) * F.pow(kt, 2)
            - F.lit(16.638) * F.pow(kt, 3)
            + F.lit(12.336) * F.pow(kt, 4),
        )
        .otherwise(F.lit(0.165))
    )


def _erbs_edges(ghi: Column, zenith: Column, dni: Column, dhi: Column) -> tuple[Column, Column]:
    degenerate = (zenith > F.lit(87.0)) | (ghi < 0) | (dni < 0)
    dni_out = F.when(ghi.isNull(), F.lit(None)).when(degenerate, F.lit(0.0)).otherwise(dni)
    dhi_out = F.when(ghi.isNull(), F.lit(None)).when(degenerate, ghi).otherwise(dhi)
    return dni_out.cast("double"), dhi_out.cast("double")


def erbs(ghi: Column, zenith: Column, e0: Column) -> tuple[Column, Column]:
    """Erbs decomposition of measured GHI into ``(dni, dhi)``; null GHI gives nulls."""
    dhi = _diffuse_fraction(_clearness(ghi, zenith, e0)) * ghi
    dni = (ghi - dhi) / _cos(zenith)
    return _erbs_edges(ghi, zenith, dni, dhi)


def add_solis_clearsky(df: DataFrame, apparent_zenith: Column, pressure_pa: Column, e0: Column) -> DataFrame:
    """Add ``cs_ghi``, ``cs_dni``, ``cs_dhi`` (:func:`solis_clearsky`) with shared terms staged as columns."""
    d = df.withColumns({"_q": F.log(pressure_pa / F.lit(STANDARD_PRESSURE_PA)), "_s": F.greatest(_cos(apparent_zenith), F.lit(1e-30)), "_e0": e0})
    d = d.withColumn("_i0", F.col("_e0") * (F.lit(1.1782) + F.lit(0.071) * F.col("_q")))
    ghi, dni, dhi = solis_clearsky(apparent_zenith, pressure_pa, e0, q=F.col("_q"), s=F.col("_s"), i0=F.col("_i0"))
    return d.withColumns({"cs_ghi": ghi, "cs_dni": dni, "cs_dhi": dhi}).drop("_q", "_s", "_e0", "_i0")


def add_erbs(df: DataFrame, ghi: Column, zenith: Column, e0: Column) -> DataFrame:
    """Add ``dni`` and ``dhi`` (:func:`erbs`) with the clearness index staged as a column."""
    d = df.withColumns({"_kt": _clearness(ghi, zenith, e0), "_cosz": _cos(zenith)})
    d = d.withColumn("_dhi", _diffuse_fraction(F.col("_kt")) * ghi)
    d = d.withColumn("_dni", (ghi - F.col("_dhi")) / F.col("_cosz"))
    dni, dhi = _erbs_edges(ghi, zenith, F.col("_dni"), F.col("_dhi"))
    return d.withColumns({"dni": dni, "dhi": dhi}).drop("_kt", "_cosz", "_dhi", "_dni")


def isotropic_poa(
    ghi: Column,
    dni: Column,
    dhi: Column,
    apparent_zenith: Column,
    sun_azimuth: Column,
    tilt: Column,
    surface_azimuth: Column,
    albedo: float = ALBEDO,
) -> Column:
    """Plane-of-array irradiance by isotropic transposition with ground reflection."""
    cos_aoi = _cos(tilt) * _cos(apparent_zenith) + _sin(tilt) * _sin(apparent_zenith) * _cos(
        sun_azimuth - surface_azimuth
    )
    beam = dni * cos_aoi
    beam = F.when(beam.isNull(), F.lit(None)).when(beam < 0, F.lit(0.0)).otherwise(beam)
    sky = dhi * (F.lit(1.0) + _cos(tilt)) / F.lit(2.0)
    ground = F.lit(albedo) * ghi * (F.lit(1.0) - _cos(tilt)) / F.lit(2.0)
    return (beam + sky + ground).cast("double")


def sapm_module_temperature(poa: Column, ambient: Column) -> Column:
    """Sandia open-rack module temperature without wind: ``poa·exp(−3.56) + ambient``."""
    return poa * F.exp(F.lit(-3.56)) + ambient
