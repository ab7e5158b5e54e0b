"""Planar point-in-polygon test as a native higher-order-function expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd ray-crossing test of point ``(x, y)`` against one closed ring of ``{lon, lat}`` vertices."""

    def crossing(acc: Column, k: Column) -> Column:
        a = F.element_at(ring, k)
        b = F.element_at(ring, k + 1)
        ay, by_ = a.getField("lat"), b.getField("lat")
        ax, bx = a.getField("lon"), b.getField("lon")
        straddles = (ay > y) != (by_ > y)
        x_cross = (bx - ax) * (y - ay) / (by_ - ay) + ax
        return acc + F.when(straddles & (x < x_cross), 1).otherwise(0)

    n_edges = F.size(ring) - 1
    crossings = F.aggregate(F.sequence(F.lit(1), F.greatest(n_edges, F.lit(1))), F.lit(0), crossing)
    return (n_edges >= 1) & (crossings % 2 == 1)


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """True if ``(x, y)`` lies inside the first ring and inside none of the further rings (holes)."""
    outer = _ring_contains(F.element_at(rings, 1), x, y)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(1)))
    in_hole = F.when(F.size(rings) > 1, F.exists(holes, lambda r: _ring_contains(r, x, y))).otherwise(F.lit(False))
    return outer & ~in_hole


def ring_bounds(rings: Column) -> dict[str, Column]:
    """Bounding box of the outer ring, used to prune candidate polygons before the exact test."""
    outer = F.element_at(rings, 1)
    lons = F.transform(outer, lambda p: p.getField("lon"))
    lats = F.transform(outer, lambda p: p.getField("lat"))
    return {
        "min_lon": F.array_min(lons),
        "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }
