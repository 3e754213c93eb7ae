"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., 2014): each step
points the neighbours of a node to the smallest one, until every node points
to the smallest of its component. A node's neighbours are never gathered in
one task; only their minimum is, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    return (both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (two columns of one orderable type) but the smallest of each
    component: ``node`` and ``component``, the smallest node that links lead to.

    Direction, repeats, self-links and nulls in links don't matter.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
