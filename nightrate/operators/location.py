"""Which neighbourhood boundary a point falls in.

Boundaries and points meet in the cells of a grid, so each point is tested only
against polygons whose bounding box touches its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.operators.spatial import clean_ring, polygons, unique_dimension, usable_features

CELL_DEGREES = 0.05


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL_DEGREES)


def _position(ring: Column, x: Column, y: Column) -> Column:
    """Struct (on, inside) of a point and a closed ring: on an edge, and inside by the even-odd rule."""
    def step(found, i):
        a, b = F.get(ring, i), F.get(ring, i + 1)
        x1, y1, x2, y2 = a[0], a[1], b[0], b[1]
        side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on = (side == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))
        crossed = ((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))
        return F.struct((found["on"] | on).alias("on"), (found["inside"] != crossed).alias("inside"))

    edges = F.when(F.size(ring) > 1, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(edges, F.struct(F.lit(False).alias("on"), F.lit(False).alias("inside")), step)


def locate(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """(id, located_neighbourhood) of points (id, latitude, longitude) within a boundary.

    A polygon holds what lies within its first ring and in no later one; points
    on a ring count as held. Of several names the first in code-point order is taken.
    """
    rings = polygons(usable_features(shapes)).select("neighbourhood", F.transform("poly", clean_ring).alias("rings"))
    outer = F.get("rings", 0)

    def span(axis: int) -> Column:
        values = F.transform(outer, lambda v: F.get(v, axis))
        return F.sequence(_cell(F.array_min(values)), _cell(F.array_max(values)))

    areas = rings.withColumn("cell_x", F.explode(span(0))).withColumn("cell_y", F.explode(span(1)))
    placed = points.select("id", F.col("longitude").alias("x"), F.col("latitude").alias("y"),
                           _cell(F.col("longitude")).alias("cell_x"), _cell(F.col("latitude")).alias("cell_y"))
    tested = placed.join(areas, ["cell_x", "cell_y"]).select(
        "id", "neighbourhood", F.transform("rings", lambda r: _position(r, F.col("x"), F.col("y"))).alias("found"))
    in_hole = F.exists(F.slice("found", 2, F.size("found")), lambda f: f["inside"])
    held = F.exists("found", lambda f: f["on"]) | (F.get("found", 0)["inside"] & ~in_hole)
    return tested.where(held).groupBy("id").agg(F.min("neighbourhood").alias("located_neighbourhood"))


def repair_neighbourhoods(listings: DataFrame, neighbourhoods: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each listing's neighbourhood: its own name if the dimension has it, else the one it lies in."""
    known = unique_dimension(neighbourhoods).select(F.col("neighbourhood").alias("known_name"))
    rows = listings.select("id", "neighbourhood_cleansed", "latitude", "longitude")
    return (rows.join(locate(rows, shapes), "id", "left")
            .join(known, F.col("neighbourhood_cleansed") == F.col("known_name"), "left")
            .select("id", "neighbourhood_cleansed", "located_neighbourhood",
                    F.coalesce("known_name", "located_neighbourhood", "neighbourhood_cleansed").alias("neighbourhood")))
