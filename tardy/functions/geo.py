"""Coordinates from registry text and web-map grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square web-map projection.
MAX_MAP_LATITUDE = 85.05112878
# Grid cells are 16 pixels wide on 256-pixel tiles.
CELL_PIXELS = 16
TILE_PIXELS = 256

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def plain_decimal(text: Column) -> Column:
    """Text read as a number only when it is a plain decimal ("59.91", "-3").

    Empty text, NULL, a decimal comma or anything else gives NULL.
    """
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def on_map(lat: Column, lon: Column) -> Column:
    """True when the point can be drawn on the web map."""
    return ((F.abs(lat) <= F.lit(MAX_MAP_LATITUDE))
            & (lon >= F.lit(-180.0)) & (lon <= F.lit(180.0)))


def cells_per_side(zoom: int | Column) -> Column:
    """Number of grid cells across the world at a zoom level."""
    if isinstance(zoom, int):
        return F.lit(float(TILE_PIXELS * 2 ** zoom // CELL_PIXELS))
    return F.lit(float(TILE_PIXELS) / CELL_PIXELS) * F.pow(F.lit(2.0), zoom.cast("double"))


def cell_x(lon: Column, n: Column) -> Column:
    return F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n).cast("int")


def cell_y(lat: Column, n: Column) -> Column:
    r = F.radians(lat)
    merc = F.log(F.tan(r) + F.lit(1.0) / F.cos(r))
    return F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * n).cast("int")
