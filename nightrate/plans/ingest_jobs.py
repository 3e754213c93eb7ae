"""Ingestion jobs: validate raw tables, write typed tables, keep rejected rows.

Each job reads its source by column name with declared types, writes a typed
snapshot table (and, where rows can fail, a quarantine or report table next
to it) and returns the typed table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.functions.columns import (flag_to_int, money_is_malformed, parse_date, parse_money)
from nightrate.operators import spatial
from nightrate.sources.tables import read_table

LISTING_COLUMNS = [
    "id", "name", "host_id", "last_scraped", "accommodates", "price", "host_is_superhost",
    "room_type", "property_type", "neighbourhood_cleansed", "latitude", "longitude", "bedrooms",
    "bathrooms", "beds", "minimum_nights", "maximum_nights", "availability_30", "availability_365",
    "number_of_reviews", "reviews_per_month", "review_scores_rating", "review_scores_cleanliness",
    "review_scores_value", "host_total_listings_count", "description",
]


def validate_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, rejected rows with a reason)."""
    reason = (F.when(F.col("id").isNull(), F.lit("missing id"))
              .when(money_is_malformed("price"), F.lit("unparseable price")))
    checked = listings.withColumn("__reason", reason)
    valid = checked.where(F.col("__reason").isNull()).withColumn("price", parse_money("price")) \
        .withColumn("host_is_superhost", flag_to_int("host_is_superhost")).select(*LISTING_COLUMNS)
    rejected = checked.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, rejected


def ingest_listings_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed listings table; rows without id or with unparseable price quarantined."""
    valid, rejected = validate_listings(read_table(spark, data_dir, "listings"))
    storage.write_snapshot(rejected, "listings_quarantine", output_dir)
    return spark.read.parquet(storage.write_snapshot(valid, "listings_typed", output_dir))


def typed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.dropDuplicates(["id"]).select(
        "id", "listing_id", parse_date("date").alias("review_date"), "reviewer_id", "comments")


def ingest_reviews_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed reviews, one row per review id."""
    out = typed_reviews(read_table(spark, data_dir, "reviews"))
    return spark.read.parquet(storage.write_snapshot(out, "reviews_typed", output_dir))


def typed_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        "listing_id", "date", flag_to_int("available").alias("available"),
        parse_money("price").alias("price"), parse_money("adjusted_price").alias("adjusted_price"),
        "minimum_nights", "maximum_nights")


def calendar_report(calendar: DataFrame) -> DataFrame:
    """Rows, and counts of unparseable price and adjusted-price texts."""
    return calendar.agg(
        F.count("*").alias("rows"),
        F.count_if(money_is_malformed("price")).cast("long").alias("unparseable_price"),
        F.count_if(money_is_malformed("adjusted_price")).cast("long").alias("unparseable_adjusted_price"))


def ingest_calendar_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed calendar keeping every row; unparseable prices counted in a report table."""
    cal = read_table(spark, data_dir, "calendar_days")
    storage.write_snapshot(calendar_report(cal), "calendar_ingest_report", output_dir)
    return spark.read.parquet(storage.write_snapshot(typed_calendar(cal), "calendar_typed", output_dir))


class DuplicateKeyError(ValueError):
    pass


def checked_dimension(neighbourhoods: DataFrame) -> DataFrame:
    """The dimension without null names; raises if a name occurs twice."""
    named = neighbourhoods.where(F.col("neighbourhood").isNotNull()).select(
        "neighbourhood", "neighbourhood_group")
    dups = (named.groupBy("neighbourhood").count().where(F.col("count") > 1)
            .select("neighbourhood").orderBy("neighbourhood").collect())
    if dups:
        names = ", ".join(repr(r["neighbourhood"]) for r in dups)
        raise DuplicateKeyError(f"duplicate neighbourhood names in the dimension: {names}")
    return named


def ingest_neighbourhoods_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The neighbourhood → district dimension; fails on duplicate names."""
    dim = checked_dimension(read_table(spark, data_dir, "neighbourhoods"))
    return spark.read.parquet(storage.write_snapshot(dim, "neighbourhoods", output_dir))


def geometry_table(shapes: DataFrame) -> DataFrame:
    feats = spatial.usable_features(shapes)
    rings = spatial.polygon_rings(feats).groupBy("neighbourhood").agg(F.count("*").cast("int").alias("n_rings"))
    return feats.join(rings, "neighbourhood", "left").select(
        "neighbourhood", "feature_idx", "geom_type", "coordinates",
        F.coalesce("n_rings", F.lit(0)).alias("n_rings"))


def ingest_neighbourhood_shapes_job(spark: SparkSession, data_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """One polygon geometry per neighbourhood name, the later feature winning."""
    out = geometry_table(read_table(spark, data_dir, "neighbourhood_shapes"))
    return spark.read.parquet(storage.write_snapshot(out, "neighbourhood_geometries", output_dir))
