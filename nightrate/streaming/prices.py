"""Changes of listings' prices, reported while re-scrapes arrive.

Each listing's scraped prices are kept as streaming state. Whenever some arrive, all
changes of that listing are worked out again and take the place of those reported
before, so a late re-scrape corrects them. State grows with the re-scrapes of a listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightrate.functions.columns import parse_money
from nightrate.sources.tables import read_stream, read_table
from nightrate.streaming.features import _changes, _locations, _newest, _start


def start_price_changes(updates: DataFrame, listings: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start reporting price changes over the streaming DataFrame ``updates``; ``listings`` holds the first known prices."""
    price = parse_money("price")
    scraped = updates.where("change_type = 'update'").select("listing_id", F.struct("scraped_at", price.alias("price")).alias("seen")).where("seen.price is not null")
    state = scraped.groupBy("listing_id").agg(F.collect_set("seen").alias("seen"))
    first = listings.select(F.col("id").alias("listing_id"), price.alias("first")).where("first is not null")

    def with_changes(batch: DataFrame) -> DataFrame:
        known = F.concat(F.when(F.col("first").isNotNull(), F.array(F.struct(F.lit(None).cast("timestamp").alias("scraped_at"), F.col("first").alias("price"))))
                         .otherwise(F.array().cast("array<struct<scraped_at:timestamp,price:double>>")), F.array_sort("seen"))
        steps = F.transform("known", lambda new, k: F.struct(new["scraped_at"].alias("scraped_at"), F.get("known", k - 1)["price"].alias("old_price"), new["price"].alias("new_price")))
        return batch.join(first, "listing_id", "left").withColumn("known", known).select(
            "listing_id", F.filter(steps, lambda step: step["old_price"] != step["new_price"]).alias("changes"))

    return _start(state, "update", table_dir, checkpoint, available_now, with_changes, _newest)


def price_changes_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """listing_id, scraped_at, old_price and new_price of all changes known so far."""
    changes = _changes(spark, table_dir)
    return None if changes is None else _newest(changes).select("listing_id", F.inline("changes"))


def price_changes_stream_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run (or resume) the price change stream over all re-scrapes that have arrived; return the table."""
    table, checkpoint = _locations(spark, "price_changes_stream", data_dir, output_dir)
    start_price_changes(read_stream(spark, data_dir, "listing_updates"), read_table(spark, data_dir, "listings"), table, checkpoint).awaitTermination()
    return price_changes_table(spark, table)
