"""The listing feature table.

Listings are parsed and cut at the price cap first, so every statistic below
(medians, neighbourhood counts, category levels) is over kept listings only.
Then come the distance to the centre, the district lookup, the neighbourhood
geometry features, median fills and category indicators.

The fitted statistics (a handful of medians, each category's first level and
the listings per neighbourhood name, which stay a table) make a
``ListingStats`` that can be saved with a model, so that new listings are
scored with the statistics of training.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.columns import CITY_CENTER, haversine_km, parse_money
from nightrate.operators import spatial

PRICE_CAP = 200.0

# Columns whose gaps take the median over kept listings.
MEDIAN_FILL_COLUMNS = ["review_scores_rating", "review_scores_cleanliness", "review_scores_value",
                       "bedrooms", "beds", "bathrooms", "host_total_listings_count"]
# Categorical columns turned into indicators.
CATEGORY_COLUMNS = ["room_type", "property_type", "neighbourhood_cleansed", "neighbourhood_group"]
# Numeric source columns that keep their gaps.
COPIED_COLUMNS = ["latitude", "longitude", "minimum_nights", "maximum_nights", "availability_30",
                  "availability_365", "number_of_reviews"]
# Output column order of the listing feature table.
LISTING_FEATURE_COLUMNS = [
    "id", "price", "bedrooms", "bathrooms", "beds", "latitude", "longitude",
    "distance_to_center_km", "neighborhood_area_km2", "distance_to_neighborhood_center_km",
    "neighborhood_density", "minimum_nights", "maximum_nights", "availability_30",
    "availability_365", "number_of_reviews", "reviews_per_month", "review_scores_rating",
    "review_scores_cleanliness", "review_scores_value", "host_is_superhost",
    "host_total_listings_count", "indicators",
]


def listing_price_parse(listings: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Parsed price per listing and whether it survives the cap (``price < cap``)."""
    pv = parse_money("price")
    return listings.select("id", pv.alias("price_value"),
                           (pv.isNotNull() & (pv < F.lit(float(cap)))).alias("kept"))


def keep_under_cap(listings: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Listings with a parsed price below ``cap``; adds ``price_value``."""
    return (listings.withColumn("price_value", parse_money("price"))
            .where(F.col("price_value") < F.lit(float(cap))))


def with_center_distance(df: DataFrame, center: tuple[float, float] = CITY_CENTER) -> DataFrame:
    return df.withColumn("distance_to_center_km",
                         haversine_km("latitude", "longitude", center[0], center[1]))


@dataclass
class ListingStats:
    """Statistics fitted on kept listings and reused when scoring."""
    medians: dict[str, float | None] = field(default_factory=dict)
    area_median: float | None = None
    density_median: float | None = None
    #: Smallest level of each category column, the one without an indicator.
    first_levels: dict[str, str | None] = field(default_factory=dict)
    #: Listings per neighbourhood name: neighbourhood_cleansed, listing_count.
    neighbourhood_counts: DataFrame | None = None

    def save(self, path: str) -> None:
        numbers = {k: v for k, v in vars(self).items() if k != "neighbourhood_counts"}
        counts = self.neighbourhood_counts
        counts.write.parquet(f"{path}/neighbourhood_counts")
        counts.sparkSession.createDataFrame([(json.dumps(numbers, ensure_ascii=False),)], "value string") \
            .coalesce(1).write.text(f"{path}/numbers")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ListingStats":
        return ListingStats(**json.loads(spark.read.text(f"{path}/numbers").first()["value"]),
                            neighbourhood_counts=spark.read.parquet(f"{path}/neighbourhood_counts"))


def spatial_base(listings: DataFrame, neighbourhoods: DataFrame | None, shapes: DataFrame | None,
                 cap: float = PRICE_CAP, center: tuple[float, float] = CITY_CENTER) -> DataFrame:
    """Kept listings with centre distance, district and raw geometry columns."""
    kept = with_center_distance(keep_under_cap(listings, cap), center)
    kept = spatial.attach_district(kept, neighbourhoods)
    if shapes is not None:
        kept = spatial.attach_geometry(kept, spatial.neighbourhood_geometry(shapes))
    else:
        kept = (kept.withColumn("area_km2", F.lit(None).cast("double"))
                .withColumn("centroid_lat", F.lit(None).cast("double"))
                .withColumn("centroid_lon", F.lit(None).cast("double"))
                .withColumn("matched", F.lit(False)))
    return kept


def _raw_density(count_col, area_col):
    return F.when(F.col("neighbourhood_cleansed").isNotNull() & (area_col != 0),
                  F.try_divide(count_col.cast("double"), area_col))


def fit_levels(base: DataFrame) -> dict[str, list[str]]:
    """Kept levels per category: distinct non-null values in code-point order, minus the first."""
    values = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("level")) for c in CATEGORY_COLUMNS])
    rows = base.select(F.inline(values)).where("level is not null").distinct().collect()
    return {c: sorted(r.level for r in rows if r.c == c)[1:] for c in CATEGORY_COLUMNS}


def fit_listing_stats(base: DataFrame) -> ListingStats:
    """Fit medians, first levels and neighbourhood counts on ``spatial_base`` rows, in two passes.

    The median-filled columns and the per-row areas hold few distinct values
    (counts, scores, one area per neighbourhood), so Spark's exact ``median``,
    whose buffer holds one entry per distinct value, stays small.
    """
    row = base.agg(*[F.median(F.col(c).cast("double")).alias(f"m_{c}") for c in MEDIAN_FILL_COLUMNS],
                   *[F.min(c).alias(f"first_{c}") for c in CATEGORY_COLUMNS],
                   F.median(F.when(F.col("matched"), F.col("area_km2"))).alias("area_median")).first()
    stats = ListingStats(
        medians={c: row[f"m_{c}"] for c in MEDIAN_FILL_COLUMNS},
        area_median=row["area_median"], first_levels={c: row[f"first_{c}"] for c in CATEGORY_COLUMNS},
        neighbourhood_counts=spatial.listings_per_neighbourhood(base))
    # All listings of a neighbourhood have one density, so it counts as often as there are listings.
    names = base.groupBy("neighbourhood_cleansed", "matched", "area_km2").agg(F.count("*").alias("listing_count"))
    stats.density_median = names.agg(F.percentile(
        _raw_density(F.col("listing_count"), _area(stats)), 0.5, F.col("listing_count"))).first()[0]
    return stats


def _area(stats: ListingStats) -> Column:
    return F.when(F.col("matched"), F.col("area_km2")).otherwise(F.lit(stats.area_median).cast("double"))


def indicators_column(stats: ListingStats) -> Column:
    """Ascending array of '<column>_<level>' names, one for each value but the column's first level."""
    names = [F.when(F.col(c) != F.lit(stats.first_levels.get(c)), F.concat(F.lit(f"{c}_"), F.col(c)))
             for c in CATEGORY_COLUMNS]
    return F.array_sort(F.array_compact(F.array(*names)))


def apply_listing_stats(base: DataFrame, stats: ListingStats) -> DataFrame:
    """The listing feature table from ``spatial_base`` rows and fitted statistics."""
    df = (base.join(stats.neighbourhood_counts, "neighbourhood_cleansed", "left")
          .withColumn("neighborhood_area_km2", _area(stats)))
    raw_density = _raw_density(F.col("listing_count"), F.col("neighborhood_area_km2"))
    cols = {
        "id": F.col("id"),
        "price": F.col("price_value"),
        "distance_to_center_km": F.col("distance_to_center_km"),
        "neighborhood_area_km2": F.col("neighborhood_area_km2"),
        "distance_to_neighborhood_center_km": F.when(
            F.col("matched"), haversine_km("latitude", "longitude", "centroid_lat", "centroid_lon"))
        .otherwise(F.lit(0.0)),
        "neighborhood_density": F.coalesce(raw_density, F.lit(stats.density_median).cast("double")),
        "reviews_per_month": F.coalesce(F.col("reviews_per_month"), F.lit(0.0)),
        "host_is_superhost": F.when(F.col("host_is_superhost") == "t", F.lit(1)).otherwise(F.lit(0)),
        "indicators": indicators_column(stats),
    }
    for c in MEDIAN_FILL_COLUMNS:
        cols[c] = F.coalesce(F.col(c).cast("double"), F.lit(stats.medians.get(c)).cast("double"))
    for c in COPIED_COLUMNS:
        cols[c] = F.col(c)
    return df.select(*[cols[c].alias(c) for c in LISTING_FEATURE_COLUMNS])


def listing_features(listings: DataFrame, neighbourhoods: DataFrame | None,
                     shapes: DataFrame | None, cap: float = PRICE_CAP,
                     center: tuple[float, float] = CITY_CENTER,
                     stats: ListingStats | None = None) -> tuple[DataFrame, ListingStats]:
    """Build the listing feature table; fit the statistics unless given."""
    base = spatial_base(listings, neighbourhoods, shapes, cap, center)
    if stats is None:
        stats = fit_listing_stats(base)
    return apply_listing_stats(base, stats), stats


def median_fill_values(listings: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Exact median and gap count of each median-filled column over kept listings."""
    kept = keep_under_cap(listings, cap)
    stacked = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in MEDIAN_FILL_COLUMNS])).alias("s")).select("s.*")
    return stacked.groupBy("column_name").agg(
        F.median("v").alias("median"),
        F.count_if(F.col("v").isNull()).cast("long").alias("n_missing"))


# Numeric source columns whose approximate medians can fill gaps at scale.
APPROX_MEDIAN_COLUMNS = ["bedrooms", "bathrooms", "beds", "latitude", "longitude", "minimum_nights",
                         "maximum_nights", "availability_30", "availability_365", "number_of_reviews",
                         "reviews_per_month", "review_scores_rating", "review_scores_cleanliness",
                         "review_scores_value", "host_total_listings_count"]


def approx_median_fill(listings: DataFrame, cap: float = PRICE_CAP,
                       relative_error: float = 0.001) -> DataFrame:
    """Approximate medians (fixed-size sketches, rank error ≤ relative_error·n)."""
    kept = keep_under_cap(listings, cap)
    accuracy = max(int(round(1.0 / relative_error)), 1)
    stacked = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in APPROX_MEDIAN_COLUMNS])).alias("s")).select("s.*")
    return stacked.groupBy("column_name").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))


def host_summary(listings: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Per host: listings, listings kept by the cap, their mean price, superhost flag, areas.

    Hosts with very many listings are a skewed key; the aggregation is
    combined map-side, so the shuffle carries one partial row per host and task.
    """
    pv = parse_money("price")
    kept = pv < F.lit(float(cap))
    return listings.groupBy("host_id").agg(
        F.count("*").alias("n_listings"),
        F.count_if(kept).cast("long").alias("n_kept"),
        F.avg(F.when(kept, pv)).alias("mean_kept_price"),
        F.max(F.when(F.col("host_is_superhost") == "t", 1).otherwise(0)).cast("boolean").alias("is_superhost"),
        F.count_distinct("neighbourhood_cleansed").alias("n_neighbourhoods"))
