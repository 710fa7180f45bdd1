"""Joins of points on the globe that lie close together, through tiles.

The globe is cut into bands of latitude some times as high as the search distance, and
each band into tiles at least as wide.  Most points have all their neighbours in their
own tile, and only points near a border look into others, so an equality join on tiles
finds every neighbour with few copies of each point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
# How many times the search distance a tile is high; wider tiles need fewer copies of points but compare more pairs.
TILE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres between two points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon2) - F.radians(lon1))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _band_height(metres: float) -> float:
    # A little more than the distance, so that rounding never moves a neighbour two bands away.
    return math.degrees(metres / EARTH_RADIUS) * 1.001


def _tiles_in_band(band: Column, height: float) -> Column:
    """How many tiles a band has: each covers the distance also at the edge of the next band towards the pole."""
    widest = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * height + height, F.lit(90.0))
    width = F.lit(height) / F.greatest(F.cos(F.radians(widest)), F.lit(1e-9))
    return F.greatest(F.floor(F.lit(360.0) / width), F.lit(1))


def _tile(lat: Column, lon: Column, height: float) -> Column:
    """The number of the tile that holds a point: its band in the high bits, its place in the band in the low ones."""
    band = F.floor(lat / height)
    number = _tiles_in_band(band, height)
    at = F.pmod(F.floor((lon + 180) / (F.lit(360.0) / number)), number)
    return F.shiftleft(band.cast("long"), 32) + at.cast("long")


def tile_of(lat: Column | str, lon: Column | str, metres: float) -> Column:
    """The tile of a point, for a search distance."""
    return _tile(_col(lat), _col(lon), TILE * _band_height(metres))


def tiles_within(lat: Column | str, lon: Column | str, metres: float) -> Column:
    """The tiles that can hold points within the distance of a point: one to four, some of them maybe repeated.

    They hold the corners of the box around the search circle, which is narrower than a tile.
    """
    lat, lon, reach = _col(lat), _col(lon), _band_height(metres)
    east = F.lit(reach) / F.greatest(F.cos(F.radians(F.least(F.abs(lat) + reach, F.lit(90.0)))), F.lit(1e-9))
    return F.array(*[_tile(lat + up * reach, lon + side * F.least(east, F.lit(180.0)), TILE * reach)
                     for up in (-1, 1) for side in (-1, 1)])
