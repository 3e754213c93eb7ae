"""Listing re-scrapes: reduce the feed to the latest change and apply it to the listings.

What is stored between runs is the latest change of every listing in any feed
so far, those of unknown listings included. Merging a feed keeps the newer
change, so it is order-independent and idempotent. The published table is the
listings as they are now with those changes applied: new or corrected listings
show at once, and a change that came before its listing applies as soon as the
listing is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATED_COLUMNS = ["price", "availability_30", "availability_365", "number_of_reviews",
                   "host_is_superhost"]


CHANGE_COLUMNS = ["listing_id", "scraped_at", "change_type", *UPDATED_COLUMNS]


def latest_updates(updates: DataFrame) -> DataFrame:
    """The newest change per listing; ``n_updates`` counts distinct scrape times.

    Repeated rows share (listing_id, scraped_at) and are identical, so they are
    folded first. Both steps combine before the shuffle, so a listing with many
    re-scrapes does not gather its rows in one task.
    """
    change = F.struct("change_type", *UPDATED_COLUMNS)
    once = updates.groupBy("listing_id", "scraped_at").agg(F.first(change).alias("change"))
    latest = once.groupBy("listing_id").agg(
        F.max_by(F.struct("scraped_at", "change.*"), F.col("scraped_at")).alias("u"), F.count("*").alias("n_updates"))
    return latest.select("listing_id", *[f"u.{c}" for c in CHANGE_COLUMNS[1:]], "n_updates")


def merge_changes(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """The latest change per listing of the stored ones and the feed."""
    feed = feed.select(*CHANGE_COLUMNS)
    return latest_updates(feed if stored is None else stored.select(*CHANGE_COLUMNS).union(feed)).select(*CHANGE_COLUMNS)


def unknown_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose listing isn't in the listings table."""
    return changes.join(listings, changes["listing_id"] == listings["id"], "left_anti") \
        .select("listing_id", "scraped_at", "change_type")


def published(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The listings with their latest change applied, nulls included; deleted ones are removed."""
    changed = F.col("listing_id").isNotNull()
    joined = listings.join(changes, listings["id"] == changes["listing_id"], "left")
    return joined.where(~changed | (F.col("change_type") != "delete")).select(
        "id", *[F.when(changed, changes[c]).otherwise(listings[c]).alias(c) for c in UPDATED_COLUMNS],
        F.col("scraped_at").alias("last_update_at"))
