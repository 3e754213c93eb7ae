"""The nearest other listings of the same kind, exactly, without comparing all pairs.

Listings of one kind (``room_type``) at one place are equally far from anywhere,
so only the k + 1 smallest ids of a place can be among anyone's nearest k. This
keeps the work small where many listings share a place.

Places are points on the unit sphere, dealt to cubes of halving edge lengths,
which need no care at the poles or the 180th meridian. For each place:

1. The smallest cube around it that holds more than k listings bounds how far
   the nearest k can be: no farther than its diagonal.
2. Cubes at least as long as that diagonal are then searched: all places within
   reach lie in the place's own cube or one that touches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.columns import EARTH_RADIUS_KM, haversine_km

# Cubes have edges of 4 / 2^level earth radii; those of the last level are 1.5 m long.
LEVELS = 24
POINT = ["x", "y", "z"]
PLACE = ["room_type", "latitude", "longitude"]


def _cube(level: Column, axis: str, step: Column | int = 0) -> Column:
    return (F.floor((F.col(axis) + 2) * F.pow(F.lit(2.0), level) / 4) + step).cast("long")


def nearest_listings(kept: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` nearest other listings of the same room type: (id, rank, comparable_id, distance_km, comparable_price).

    ``kept`` has id, room_type, latitude, longitude and price_value; rows without coordinates take no
    part. Distances that are equal to 6 decimals of a kilometre are ordered by id.
    """
    rows = (kept.select("id", "price_value", *PLACE)
            .where("room_type is not null and latitude is not null and longitude is not null"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    smallest = F.row_number().over(Window.partitionBy(*PLACE).orderBy("id"))
    few = (rows.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy(*PLACE)
           .agg(F.collect_list(F.struct("id", "price_value")).alias("listings"))
           .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cubes = [_cube(F.col("level"), axis).alias(f"cube_{axis}") for axis in POINT]
    keys = ["room_type", "level"] + [f"cube_{axis}" for axis in POINT]
    full = (few.select("*", levels).select("room_type", "level", *cubes, F.size("listings").alias("n"))
            .groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") > k).drop("n"))
    enough = (few.select("*", levels).select(*PLACE, "level", *cubes).join(full, keys)
              .groupBy(*PLACE).agg(F.max("level").alias("enough")))
    # A cube's diagonal is less than two edges, so the cubes one level up are long enough.
    # Places of kinds with too few listings search the one cube of level 0.
    places = few.join(enough, PLACE, "left").withColumn("level", F.greatest(F.coalesce("enough", F.lit(0)) - 1, F.lit(0)))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = places.select(*PLACE, "level", *POINT)
    for axis in POINT:
        around = around.withColumn("step", F.explode(steps)).withColumn(f"cube_{axis}", _cube(F.col("level"), axis, F.col("step")))
    used = places.select("room_type", "level").distinct()
    searched = few.join(used, "room_type").select(
        "room_type", "level", *cubes, F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "listings")
    distance = haversine_km("latitude", "longitude", "to_latitude", "to_longitude")
    # The diagonal of the cube that holds more than k listings, one level down, also says how far to look. A centimetre
    # more covers distances that are equal when rounded. Places of level 0 may have no such cube and look everywhere.
    diagonal = 2 * 3 ** 0.5 / F.pow(F.lit(2.0), F.col("level"))
    near = (F.col("level") == 0) | (F.col("distance_km") <= 2 * EARTH_RADIUS_KM * F.asin(F.least(diagonal / 2, F.lit(1.0))) + 1e-5)
    pairs = around.join(searched, keys).withColumn("distance_km", distance).where(near).select(*PLACE, "distance_km", F.inline("listings"))
    first = Window.partitionBy(*PLACE).orderBy(F.round("distance_km", 6), "id")
    nearest = (pairs.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy(*PLACE)
               .agg(F.sort_array(F.collect_list(F.struct("n", "id", "distance_km", "price_value"))).alias("nearest")))

    # The k + 1 nearest of a place may include the listing itself, which then gives way.
    others = F.slice(F.filter("nearest", lambda other: other["id"] != F.col("id")), 1, k)
    return (rows.join(nearest, PLACE).select("id", F.posexplode(others).alias("place", "other"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("comparable_id"),
                    "other.distance_km", F.col("other.price_value").alias("comparable_price")))
