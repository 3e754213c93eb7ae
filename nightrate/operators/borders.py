"""Which neighbourhoods border each other, and along what length.

Boundary edges meet in cells of a fine grid, so only edges near each other are
compared, and a long edge lies in many cells instead of making cells large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.columns import haversine_km
from nightrate.operators.spatial import all_rings, usable_features
from nightrate.session import ship_package

#: Degrees that count as no difference, and the width of a cell.
SAME = 1e-9
CELL = 0.01
EDGE = ["x1", "y1", "x2", "y2"]
CELLS = ["cell_x", "cell_y"]
PAIR = ["neighbourhood_a", "neighbourhood_b"]


def _edges(shapes: DataFrame) -> DataFrame:
    """neighbourhood and the ends of every boundary edge of some length, each once, holes included."""
    ring = F.col("ring")
    steps = F.transform(F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))), lambda point, k: F.struct(
        point[0].alias("x1"), point[1].alias("y1"), F.get(ring, k + 1)[0].alias("x2"), F.get(ring, k + 1)[1].alias("y2")))
    rows = all_rings(usable_features(shapes)).select("neighbourhood", F.inline(steps))
    return rows.where("x1 is not null and y1 is not null and x2 is not null and y2 is not null and (x1 != x2 or y1 != y2)").distinct()


def _cells(start: Column, end: Column) -> Column:
    """All cells between two coordinates, with those that rounding might put them in."""
    return F.sequence(F.floor((F.least(start, end) - SAME) / CELL), F.floor((F.greatest(start, end) + SAME) / CELL))


def _in_cells(edges: DataFrame) -> DataFrame:
    """Each edge once for every cell that it runs through."""
    x1, y1, x2, y2 = map(F.col, EDGE)
    # Step along the axis on which the edge is longer; in each step, it then crosses two cells of the other at most, or three if rounding matters.
    flat = F.abs(x2 - x1) >= F.abs(y2 - y1)
    a1, b1, a2, b2 = (F.when(flat, p).otherwise(q) for p, q in ((x1, y1), (y1, x1), (x2, y2), (y2, x2)))
    steps = edges.select("*", flat.alias("flat"), a1.alias("a1"), b1.alias("b1"), a2.alias("a2"), b2.alias("b2"), F.explode(_cells(a1, a2)).alias("along"))
    low, high = F.least("a1", "a2"), F.greatest("a1", "a2")

    def at(place: Column) -> Column:
        inside = F.least(F.greatest(place, low), high)
        return F.col("b1") + (F.col("b2") - F.col("b1")) * (inside - F.col("a1")) / (F.col("a2") - F.col("a1"))

    across = F.explode(_cells(at(F.col("along") * CELL - SAME), at((F.col("along") + 1) * CELL + SAME))).alias("across")
    cells = steps.select("neighbourhood", *EDGE, "flat", "along", across)
    return cells.select("neighbourhood", *EDGE, *[F.when(F.col("flat"), F.col(p)).otherwise(F.col(q)).alias(cell)
                          for cell, p, q in zip(CELLS, ("along", "across"), ("across", "along"))])


def _common(edges: DataFrame) -> DataFrame:
    """The stretches that edges of two neighbourhoods have in common."""
    rows = _in_cells(edges)
    other = rows.select(*CELLS, F.col("neighbourhood").alias(PAIR[1]), F.col("x1").alias("u1"), F.col("y1").alias("v1"), F.col("x2").alias("u2"), F.col("y2").alias("v2"))
    near = rows.withColumnRenamed("neighbourhood", PAIR[0]).join(other, CELLS).where("neighbourhood_a < neighbourhood_b").drop(*CELLS).distinct()
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    near = near.withColumn("length", length).withColumns({"dx": (F.col("x2") - F.col("x1")) / F.col("length"), "dy": (F.col("y2") - F.col("y1")) / F.col("length")})
    # Where the other edge's ends lie along the first edge, and how far beside it.
    for k in "12":
        u, v = F.col(f"u{k}") - F.col("x1"), F.col(f"v{k}") - F.col("y1")
        near = near.withColumns({f"along{k}": u * F.col("dx") + v * F.col("dy"), f"beside{k}": v * F.col("dx") - u * F.col("dy")})
    near = near.withColumns({"start": F.greatest(F.lit(0.0), F.least("along1", "along2")), "end": F.least("length", F.greatest("along1", "along2"))})
    near = near.where(F.col("end") - F.col("start") > SAME)
    beside = lambda place: F.abs(F.col("beside1") + (F.col("beside2") - F.col("beside1")) * (F.col(place) - F.col("along1")) / (F.col("along2") - F.col("along1")))
    point = lambda place, axis: F.col(f"{axis}1") + F.col(f"d{axis}") * F.col(place)
    return near.where((beside("start") <= SAME) & (beside("end") <= SAME)).select(
        *PAIR, point("start", "x").alias("x1"), point("start", "y").alias("y1"), point("end", "x").alias("x2"), point("end", "y").alias("y2"))


def straight_parts(pieces: np.ndarray) -> np.ndarray:
    """Unite pieces (x1, y1, x2, y2) of one line that overlap or touch."""
    pieces = pieces[np.argsort(-np.hypot(pieces[:, 2] - pieces[:, 0], pieces[:, 3] - pieces[:, 1]), kind="stable")]
    parts = []
    while len(pieces):
        part, pieces = pieces[0], pieces[1:]
        while len(pieces):  # from the longest piece on, take in what continues it
            start, step = part[:2], part[2:] - part[:2]
            length = np.hypot(*step)
            ends = pieces.reshape(-1, 2, 2) - start
            along = ends @ step / length
            beside = np.abs(ends @ np.array([-step[1], step[0]]) / length)
            joined = (beside <= 2 * SAME).all(axis=1) & (along.min(axis=1) <= length + 2 * SAME) & (along.max(axis=1) >= -2 * SAME)
            if not joined.any():
                break
            low, high = min(0.0, along[joined].min()), max(length, along[joined].max())
            part, pieces = np.concatenate((start + step * (low / length), start + step * (high / length))), pieces[~joined]
        parts.append(part)
    return np.array(parts).reshape(-1, 4)


def neighbourhood_borders(shapes: DataFrame) -> DataFrame:
    """neighbourhood_a, neighbourhood_b (later in code-point order) and border_km of all that border each other.

    Boundaries border where they run along the same line; common points don't count. Each part counts once,
    however many rings run along it, and is measured between its ends. The parts of one pair of neighbourhoods
    are put together by one task.
    """
    def parts(key, frame):
        found = straight_parts(frame[EDGE].to_numpy())
        return pd.DataFrame({PAIR[0]: key[0], PAIR[1]: key[1], **dict(zip(EDGE, found.T))})

    ship_package(shapes.sparkSession)
    joined = _common(_edges(shapes)).groupBy(*PAIR).applyInPandas(parts, f"{', '.join(f'{c} string' for c in PAIR)}, {', '.join(f'{c} double' for c in EDGE)}")
    return joined.groupBy(*PAIR).agg(F.sum(haversine_km("y1", "x1", "y2", "x2")).alias("border_km"))
