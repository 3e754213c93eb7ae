"""Per-listing review features: count, comment length, recency, sentiment.

Reviews arrive with exact repeated rows (same id, same values); every feature
counts each review id once. The per-review work (date parsing, length,
sentiment) is row-wise and runs before any shuffle. Repeats are then folded
by an aggregation keyed on (listing_id, id): hashing on both keys spreads a
listing with a huge share of the reviews over every task. The per-listing
aggregation that follows is combined map-side, so its shuffle carries one
partial row per listing and task, however skewed the listings are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.columns import days_since, parse_date, text_length
from nightrate.operators.partitioning import spread
from nightrate.operators.sentiment import score_reviews

REVIEW_FEATURE_COLUMNS = ["review_count", "avg_review_length", "days_since_last_review",
                          "avg_sentiment"]
# Values a listing without reviews gets.
REVIEW_DEFAULTS = {"review_count": 0, "avg_review_length": 0.0,
                   "days_since_last_review": 365, "avg_sentiment": 0.0}


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (repeated rows with one id are identical)."""
    return reviews.dropDuplicates(["id"])


def review_dates(reviews: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per review: parsed date, days before ``as_of`` and comment length."""
    rd = parse_date("date")
    return distinct_reviews(reviews.select(
        "id", "listing_id", rd.alias("review_date"),
        days_since(rd, as_of).alias("days_since"),
        text_length("comments").alias("comment_length"),
    ))


def _per_review(reviews: DataFrame, lexicon: DataFrame | None, as_of: str | None) -> DataFrame:
    base = spread(reviews.select("id", "listing_id", "date", "comments"))
    if lexicon is not None:
        base = score_reviews(base, lexicon)
    else:
        base = base.withColumn("sentiment", F.lit(None).cast("double"))
    return base.select(
        "id", "listing_id",
        parse_date("date").alias("review_date"),
        text_length("comments").alias("comment_length"),
        F.when(F.col("comments").isNull() | (F.trim(F.col("comments")) == ""), F.lit(0.0))
        .otherwise(F.col("sentiment")).alias("sentiment"),
    )


def _once(per_review: DataFrame) -> DataFrame:
    """Fold repeated rows of one review; hashed on both keys, a hot listing spreads over all tasks."""
    return per_review.groupBy("listing_id", "id").agg(
        F.first("review_date").alias("review_date"),
        F.first("comment_length").alias("comment_length"),
        F.first("sentiment").alias("sentiment"),
    )


def review_stats(reviews: DataFrame, lexicon: DataFrame | None = None,
                 as_of: str | None = None) -> DataFrame:
    """Raw per-listing statistics; nulls where a listing has no usable value."""
    return _once(_per_review(reviews, lexicon, as_of)).groupBy("listing_id").agg(
        F.count("*").alias("review_count"),
        F.avg("comment_length").alias("avg_review_length"),
        days_since(F.max("review_date"), as_of).alias("days_since_last_review"),
        F.avg("sentiment").alias("avg_sentiment"),
    )


def review_count(reviews: DataFrame) -> DataFrame:
    return review_stats(reviews).select("listing_id", "review_count")


def avg_review_length(reviews: DataFrame) -> DataFrame:
    return review_stats(reviews).select("listing_id", "avg_review_length")


def review_recency(reviews: DataFrame, as_of: str | None = None) -> DataFrame:
    return review_stats(reviews, as_of=as_of).select("listing_id", "days_since_last_review")


def avg_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    return review_stats(reviews, lexicon).select("listing_id", "avg_sentiment")


def fill_review_features(stats: DataFrame, *keys: str) -> DataFrame:
    return stats.select(
        "listing_id", *keys,
        F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"),
        F.coalesce("avg_review_length", F.lit(0.0)).alias("avg_review_length"),
        F.coalesce("days_since_last_review", F.lit(365)).alias("days_since_last_review"),
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
    )


def review_features(reviews: DataFrame, lexicon: DataFrame, as_of: str | None = None) -> DataFrame:
    """All four review features per listing, with defaults for missing values."""
    return fill_review_features(review_stats(reviews, lexicon, as_of))


def review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of every distinct review; repeats are dropped from the narrow scored rows."""
    scored = score_reviews(spread(reviews.select("id", "listing_id", "comments")), lexicon)
    return distinct_reviews(scored.select("id", "listing_id", "sentiment"))


def review_features_on(days: DataFrame, reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The four review features of each listing as they were known on given days.

    ``days`` has listing_id and day; the result has one row for each pair of them. Only reviews dated on or
    before the day count; those without a readable date never do. Reviews are added up per listing and date
    before their running totals are taken, so a listing comes to its task with no more rows than there are dates.
    """
    totals = {"reviews": F.count("*"), "commented": F.count("comment_length"), "length": F.sum("comment_length"),
              "scored": F.count("sentiment"), "sentiment": F.sum("sentiment")}
    dated = _once(_per_review(reviews, lexicon, None).where("review_date is not null"))
    daily = dated.groupBy("listing_id", F.col("review_date").alias("day")).agg(*[total.alias(name) for name, total in totals.items()])
    asked = days.select("listing_id", "day").distinct().withColumn("asked", F.lit(True))
    known = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = asked.join(daily, ["listing_id", "day"], "full").select(
        "listing_id", "day", "asked", *[F.sum(name).over(known).alias(name) for name in totals],
        F.max(F.when(F.col("reviews") > 0, F.col("day"))).over(known).alias("latest"))
    return fill_review_features(running.where("asked").select(
        "listing_id", "day", F.col("reviews").alias("review_count"), F.try_divide("length", "commented").alias("avg_review_length"),
        F.datediff("day", "latest").alias("days_since_last_review"), F.try_divide("sentiment", "scored").alias("avg_sentiment")), "day")
