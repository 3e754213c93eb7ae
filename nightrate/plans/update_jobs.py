"""Jobs over the listing re-scrape feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from nightrate import storage
from nightrate.operators import updates
from nightrate.sources.tables import read_table


def latest_listing_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest re-scrape per listing with the number of distinct scrapes."""
    return updates.latest_updates(read_table(spark, data_dir, "listing_updates"))


def changes_table_name(data_dir: str) -> str:
    """Name of the stored latest changes that belong to the tables in ``data_dir``."""
    return "listing_changes_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def merge_into_store(spark: SparkSession, listings: DataFrame, feed: DataFrame, table: str,
                     output_dir: str | None = None) -> DataFrame:
    """Merge ``feed`` into the stored latest changes and return the published listings.

    Writes the changes as the next snapshot of ``table``, and a report of those
    naming unknown listings.
    """
    merged = updates.merge_changes(storage.read_latest(spark, table, output_dir), feed)
    changes = spark.read.parquet(storage.write_snapshot(merged, table, output_dir))
    storage.write_snapshot(updates.unknown_changes(listings, changes), f"{table}_unknown", output_dir)
    return updates.published(listings, changes)


def merge_listing_updates_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the re-scrape feed into the stored listings table and publish it."""
    return merge_into_store(spark, read_table(spark, data_dir, "listings"),
                            read_table(spark, data_dir, "listing_updates"),
                            changes_table_name(data_dir), output_dir)
