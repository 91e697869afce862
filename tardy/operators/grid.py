"""Weighted map points and the heat grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.geo import CELL_PIXELS, TILE_PIXELS, cell_x, cell_y, cells_per_side, on_map, plain_decimal
from tardy.functions.labels import capped_intensity, heat_weight
from tardy.session import staged

DEFAULT_ZOOM = 6
DEFAULT_MAX_INTENSITY = 1000.0
HOTSPOT_ZOOM = 8
HOT_WEIGHT = 100.0


def heat_points(latest: DataFrame) -> DataFrame:
    """One weighted point per stop: coordinates from text, weight delay + 1."""
    return latest.select(
        "stopId",
        plain_decimal(F.col("stop_lat")).alias("lat"),
        plain_decimal(F.col("stop_lon")).alias("lon"),
        heat_weight(F.col("avg_arrival_delay")).alias("weight"))


def placeable(points: DataFrame) -> DataFrame:
    """Points with parsed, on-map coordinates."""
    return points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & on_map(F.col("lat"), F.col("lon")))


def heat_grid(points: DataFrame, zoom: int = DEFAULT_ZOOM,
              max_intensity: float = DEFAULT_MAX_INTENSITY) -> DataFrame:
    """Stops and summed weight per occupied grid cell, with capped intensity."""
    n = cells_per_side(zoom)
    cells = placeable(points).select(
        cell_x(F.col("lon"), n).alias("cell_x"), cell_y(F.col("lat"), n).alias("cell_y"), "weight")
    return (cells.groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_stops"), F.sum("weight").alias("weight"))
            .withColumn("intensity", capped_intensity(F.col("weight"), max_intensity)))


def heat_surface(points: DataFrame, zoom: int = DEFAULT_ZOOM, radius: int = 2,
                 max_intensity: float = DEFAULT_MAX_INTENSITY) -> DataFrame:
    """The heat grid smoothed over neighbouring cells, as a heat map draws it.

    Every stop adds its weight to the cells around its own, less with the
    distance, down to nothing beyond ``radius`` cells.  Stops are summed by cell
    first, so each occupied cell is spread once.  The map goes round the world
    from east to west and ends in the north and south.
    """
    n = TILE_PIXELS * 2 ** zoom // CELL_PIXELS
    steps = range(-radius, radius + 1)
    kernel = [(dx, dy, 1 - math.hypot(dx, dy) / (radius + 1)) for dx in steps for dy in steps]
    spread = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(share).alias("share"))
                                 for dx, dy, share in kernel if share > 0])).alias("k")
    return (heat_grid(points, zoom).select("cell_x", "cell_y", "weight", spread)
            .select(F.pmod(F.col("cell_x") + F.col("k.dx"), F.lit(n)).alias("cell_x"),
                    (F.col("cell_y") + F.col("k.dy")).alias("cell_y"), (F.col("weight") * F.col("k.share")).alias("weight"))
            .where(F.col("cell_y").between(0, n - 1))
            .groupBy("cell_x", "cell_y").agg(F.sum("weight").alias("weight"))
            .withColumn("intensity", capped_intensity(F.col("weight"), max_intensity)))


def hotspots(cells: DataFrame, least_weight: float = HOT_WEIGHT) -> DataFrame:
    """Connected areas of hot cells in a heat grid: those that touch, also at a corner.

    Each is named by its heaviest cell.  Every cell takes the least name among
    itself and its neighbours, then the name that this cell has by now, until
    none changes; the steps so double from round to round.  Each round is
    written before the next.
    """
    hot = staged(cells.where(F.col("weight") >= least_weight).withColumn("cell", F.struct("cell_x", "cell_y")), "hot_cells")
    around = F.explode(F.array(*[F.struct((F.col("cell_x") + dx).alias("cell_x"), (F.col("cell_y") + dy).alias("cell_y"))
                                 for dx in (-1, 0, 1) for dy in (-1, 0, 1)])).alias("other")
    touching = staged(hot.select("cell", around).join(hot.select(F.col("cell").alias("other")), "other"), "touching_cells")
    names = hot.select("cell", F.col("cell").alias("name"))
    while True:
        least = touching.join(names.select(F.col("cell").alias("other"), "name"), "other").groupBy("cell").agg(
            F.min("name").alias("name"))
        least = staged(least, "cell_names")
        ahead = least.select(F.col("cell").alias("via"), F.col("name").alias("further"))
        renamed = least.join(ahead, least["name"] == ahead["via"]).select("cell", F.col("further").alias("name"))
        before = names.select("cell", F.col("name").alias("old"))
        names = staged(renamed.join(before, "cell").withColumn("moved", F.col("name") != F.col("old")).drop("old"), "cell_names")
        if names.where("moved").isEmpty():
            break
        names = names.drop("moved")
    heaviest = F.min(F.struct((-F.col("weight")).alias("minus"), "cell_x", "cell_y"))
    return hot.join(names, "cell").groupBy("name").agg(
        heaviest.alias("top"), F.count("*").alias("n_cells"), F.sum("n_stops").alias("n_stops"),
        F.sum("weight").alias("weight")).select("top.cell_x", "top.cell_y", "n_cells", "n_stops", "weight")


def heat_grid_zooms(points: DataFrame, zooms: range | list[int] = range(4, 11)) -> DataFrame:
    """The heat grid at several zoom levels from one scan and one shuffle."""
    z = F.explode(F.array(*[F.lit(int(x)) for x in zooms])).alias("zoom")
    per_zoom = placeable(points).select(z, "lat", "lon", "weight")
    n = cells_per_side(F.col("zoom"))
    cells = per_zoom.select("zoom", cell_x(F.col("lon"), n).alias("cell_x"),
                            cell_y(F.col("lat"), n).alias("cell_y"), "weight")
    return (cells.groupBy("zoom", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_stops"), F.sum("weight").alias("weight")))
