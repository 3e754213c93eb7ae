"""Neighbourhood geometry and the spatial listing features.

Boundaries arrive as GeoJSON coordinate text per feature. They are parsed with
``from_json`` and exploded into a table of rings; area and centroid are planar
shoelace sums computed with array functions, one row per ring, then summed
per neighbourhood. Geometry and the district dimension are joined to listings by
plain joins: Spark broadcasts them if they turn out to be small.

Area convention of the listing features: a Polygon counts its outer ring
only; a MultiPolygon counts every ring of every polygon as a solid polygon
(holes add area), and square degrees become km² by × 111 × 111 without a
latitude correction. ``true_geometry`` gives the exact variant (holes
subtracted, cos(latitude) applied).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.functions.columns import haversine_km

KM_PER_DEGREE = 111.0
POLYGON_TYPES = ["Polygon", "MultiPolygon"]

_RING = "array<array<double>>"


def usable_features(shapes: DataFrame) -> DataFrame:
    """One feature per neighbourhood name: polygons only, named, last feature wins."""
    named = shapes.where(F.col("geom_type").isin(POLYGON_TYPES) & F.col("neighbourhood").isNotNull())
    best = named.groupBy("neighbourhood").agg(
        F.max_by(F.struct("feature_idx", "geom_type", "coordinates"), F.col("feature_idx")).alias("f"))
    return best.select("neighbourhood", "f.feature_idx", "f.geom_type", "f.coordinates")


def clean_ring(raw: Column) -> Column:
    """[lon, lat] pairs with extra coordinates dropped, closed if open."""
    xy = F.transform(raw, lambda v: F.array(F.get(v, 0), F.get(v, 1)))
    closed = F.when((F.size(xy) > 0) & (F.get(xy, 0) != F.get(xy, F.size(xy) - 1)),
                    F.concat(xy, F.array(F.get(xy, 0)))).otherwise(xy)
    return closed


def polygons(features: DataFrame) -> DataFrame:
    """One row per polygon: ``poly`` is its list of raw rings, the outer one first."""
    polys = F.when(F.col("geom_type") == "Polygon",
                   F.array(F.from_json("coordinates", f"array<{_RING}>")))\
        .otherwise(F.from_json("coordinates", f"array<array<{_RING}>>"))
    return features.select("neighbourhood", "geom_type", F.posexplode(polys).alias("polygon_idx", "poly"))


def all_rings(features: DataFrame) -> DataFrame:
    """Every ring of every polygon, holes included, with its position.

    Adds ``is_outer`` (ring 0 of its polygon) and keeps ``geom_type``.
    """
    exploded = polygons(features).select("neighbourhood", "geom_type", "polygon_idx",
                                         F.posexplode("poly").alias("ring_idx", "raw"))
    return exploded.select(
        "neighbourhood", "geom_type",
        F.col("polygon_idx").cast("int").alias("polygon_idx"),
        F.col("ring_idx").cast("int").alias("ring_idx"),
        clean_ring(F.col("raw")).alias("ring"),
        (F.col("ring_idx") == 0).alias("is_outer"),
    )


def polygon_rings(features: DataFrame) -> DataFrame:
    """The rings the area features use: a Polygon's outer ring, all MultiPolygon rings."""
    rings = all_rings(features).where((F.col("geom_type") == "MultiPolygon") | (F.col("ring_idx") == 0))
    return rings.select("neighbourhood", "geom_type", "polygon_idx", "ring_idx", "ring",
                        (F.size("ring") - 1).cast("int").alias("n_vertices"))


def ring_moments(ring: Column) -> Column:
    """Struct (a, cx, cy): signed shoelace area and centroid of a closed ring.

    Coordinates are shifted to the first vertex before summing, which keeps
    the cross products small and the sums accurate far from the origin.
    """
    x0, y0 = F.get(ring, 0)[0], F.get(ring, 0)[1]
    n = F.size(ring)
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def step(acc, i):
        xi = F.get(ring, i)[0] - x0
        yi = F.get(ring, i)[1] - y0
        xj = F.get(ring, i + 1)[0] - x0
        yj = F.get(ring, i + 1)[1] - y0
        c = xi * yj - xj * yi
        return F.struct((acc["s"] + c).alias("s"), (acc["sx"] + (xi + xj) * c).alias("sx"),
                        (acc["sy"] + (yi + yj) * c).alias("sy"))

    sums = F.aggregate(F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>")),
                       init, step)
    a = sums["s"] / 2
    return F.struct(
        a.alias("a"),
        (F.try_divide(sums["sx"], a * 6) + x0).alias("cx"),
        (F.try_divide(sums["sy"], a * 6) + y0).alias("cy"),
    )


def neighbourhood_geometry(shapes: DataFrame) -> DataFrame:
    """Area (km², uncorrected) and area-weighted centroid per neighbourhood."""
    rings = polygon_rings(usable_features(shapes)).select(
        "neighbourhood", ring_moments(F.col("ring")).alias("m"))
    w = F.abs(F.col("m.a"))
    return rings.groupBy("neighbourhood").agg(
        (F.sum(w) * KM_PER_DEGREE * KM_PER_DEGREE).alias("area_km2"),
        F.try_divide(F.sum(w * F.col("m.cy")), F.sum(F.when(F.col("m.cy").isNotNull(), w)))
        .alias("centroid_lat"),
        F.try_divide(F.sum(w * F.col("m.cx")), F.sum(F.when(F.col("m.cx").isNotNull(), w)))
        .alias("centroid_lon"),
    )


def true_geometry(shapes: DataFrame) -> DataFrame:
    """Area with holes subtracted and cos(latitude) applied, and the matching centroid."""
    rings = all_rings(usable_features(shapes)).select(
        "neighbourhood", "is_outer", ring_moments(F.col("ring")).alias("m"))
    w = F.when(F.col("is_outer"), F.abs(F.col("m.a"))).otherwise(-F.abs(F.col("m.a")))
    per = rings.groupBy("neighbourhood").agg(
        F.sum(w).alias("sq_deg"),
        F.try_divide(F.sum(w * F.col("m.cy")), F.sum(F.when(F.col("m.cy").isNotNull(), w))).alias("centroid_lat"),
        F.try_divide(F.sum(w * F.col("m.cx")), F.sum(F.when(F.col("m.cx").isNotNull(), w))).alias("centroid_lon"),
    )
    return per.select(
        "neighbourhood",
        (F.col("sq_deg") * KM_PER_DEGREE * KM_PER_DEGREE * F.cos(F.radians("centroid_lat"))).alias("area_km2"),
        "centroid_lat", "centroid_lon",
    )


def unique_dimension(neighbourhoods: DataFrame) -> DataFrame:
    """The district dimension with one row per name, so lookups never multiply rows."""
    return (neighbourhoods.where(F.col("neighbourhood").isNotNull())
            .groupBy("neighbourhood").agg(F.min("neighbourhood_group").alias("neighbourhood_group")))


def attach_district(listings: DataFrame, neighbourhoods: DataFrame | None) -> DataFrame:
    """Add ``neighbourhood_group`` by exact lookup of ``neighbourhood_cleansed``.

    Without a dimension the district falls back to the neighbourhood name.
    """
    if neighbourhoods is None:
        return listings.withColumn("neighbourhood_group", F.col("neighbourhood_cleansed"))
    dim = unique_dimension(neighbourhoods).withColumnRenamed("neighbourhood", "__dim_name")
    return (listings.join(dim, listings["neighbourhood_cleansed"] == dim["__dim_name"], "left")
            .drop("__dim_name"))


def listings_per_neighbourhood(kept: DataFrame) -> DataFrame:
    """Kept listings per exact, non-null neighbourhood name."""
    return (kept.where(F.col("neighbourhood_cleansed").isNotNull())
            .groupBy("neighbourhood_cleansed").agg(F.count("*").alias("listing_count")))


def attach_geometry(kept: DataFrame, geometry: DataFrame) -> DataFrame:
    """Add raw ``area_km2``, ``centroid_lat``, ``centroid_lon`` and ``matched`` by exact name."""
    geo = geometry.select(F.col("neighbourhood").alias("__geo_name"), "area_km2", "centroid_lat", "centroid_lon")
    joined = kept.join(geo, kept["neighbourhood_cleansed"] == geo["__geo_name"], "left")
    return joined.withColumn("matched", F.col("__geo_name").isNotNull()).drop("__geo_name")


def coverage_counts(kept: DataFrame, neighbourhoods: DataFrame, shapes: DataFrame) -> DataFrame:
    """How many names each source has, and how many listing names it covers."""
    names = (kept.where(F.col("neighbourhood_cleansed").isNotNull())
             .select(F.col("neighbourhood_cleansed").alias("name")).distinct()
             .withColumn("in_listings", F.lit(True)))
    dim = neighbourhoods.where(F.col("neighbourhood").isNotNull())
    dim_names = dim.select(F.col("neighbourhood").alias("name")).distinct()
    geo_names = (shapes.where(F.col("geom_type").isin(POLYGON_TYPES) & F.col("neighbourhood").isNotNull())
                 .select(F.col("neighbourhood").alias("name")).distinct())

    def source_row(other: DataFrame, source: str, n_groups: Column) -> DataFrame:
        joined = names.join(other.withColumn("in_other", F.lit(True)), "name", "full")
        return joined.agg(
            F.lit(source).alias("source"),
            F.count_if(F.col("in_other")).cast("long").alias("n_names"),
            F.count_if(F.col("in_other") & F.col("in_listings")).cast("long")
            .alias("n_listing_names_covered"),
            n_groups.alias("n_groups"),
        )

    no_groups = F.lit(None).cast("long")
    listing_row = names.agg(F.lit("listings").alias("source"), F.count("*").alias("n_names"),
                            F.count("*").alias("n_listing_names_covered"), no_groups.alias("n_groups"))
    dim_row = (source_row(dim_names, "dimension", no_groups).drop("n_groups")
               .join(dim.agg(F.count_distinct("neighbourhood_group").alias("n_groups"))))
    return (listing_row
            .unionByName(dim_row)
            .unionByName(source_row(geo_names, "geometries", no_groups)))
