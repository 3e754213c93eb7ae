"""Jobs over time: free nights, price seasons, and what was known about a listing when it was scraped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.operators import calendar, seasons
from nightrate.operators.listings import keep_under_cap
from nightrate.operators.reviews import review_features_on
from nightrate.sources.tables import read_table


def free_stretches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's unbroken runs of free nights; those too short for any stay can be opened up by a lower minimum."""
    return calendar.free_stretches(read_table(spark, data_dir, "calendar_days"))


def price_change_points_job(spark: SparkSession, data_dir: str, strength: float = 3.0, min_days: int = 7) -> DataFrame:
    """The stretches of one price level in each listing's calendar."""
    return seasons.price_seasons(read_table(spark, data_dir, "calendar_days"), strength, min_days)


def _utc_midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def scraped_prices(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Every scrape of a listing with a price under the cap: the listings as they stand and their later re-scrapes.

    Repeated re-scrapes count once; deletions and re-scrapes of unknown listings don't count.
    """
    seen = ["price", "availability_30", "availability_365", "number_of_reviews", "host_is_superhost"]
    first = listings.select(F.col("id").alias("listing_id"), _utc_midnight(F.col("last_scraped")).alias("observed_at"), F.lit("listing").alias("source"), *seen)
    later = (updates.where("change_type = 'update'").dropDuplicates(["listing_id", "scraped_at"])
             .join(listings.select(F.col("id").alias("listing_id")).distinct(), "listing_id", "left_semi")
             .select("listing_id", F.col("scraped_at").alias("observed_at"), F.lit("update").alias("source"), *seen))
    return keep_under_cap(first.union(later)).withColumn("price", F.col("price_value")).drop("price_value")


def price_history_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training row for every scraped price, with the reviews that the listing had on that day (UTC).

    Nothing dated later is used, so a model trained on these rows learns from what it will know when it predicts.
    """
    listings, updates, reviews, lexicon = (read_table(spark, data_dir, name) for name in ("listings", "listing_updates", "reviews", "sentiment_lexicon"))
    day = F.to_date(F.to_utc_timestamp("observed_at", F.current_timezone()))
    scrapes = scraped_prices(listings, updates).withColumn("day", day)
    known = review_features_on(scrapes, reviews, lexicon)
    return scrapes.join(known, ["listing_id", "day"], "left").select(
        "listing_id", "observed_at", "source", "price", "availability_30", "availability_365", "number_of_reviews", "host_is_superhost",
        F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"), F.coalesce("avg_review_length", F.lit(0.0)).alias("avg_review_length"),
        F.coalesce("days_since_last_review", F.lit(365)).alias("days_since_last_review"), F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"))
