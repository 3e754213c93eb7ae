"""Continuously maintained feature tables over arriving reviews and calendar rows.

* Reviews: review ids are deduplicated in streaming state (a review delivered
  twice counts once, in one micro-batch or across several). Each micro-batch is
  scored as in the batch job, whatever the size of the lexicon. The sentiment
  table keeps the scores; the feature table keeps sums per listing (count,
  comment length, latest date, sentiment). Lateness never drops a row: no
  feature is windowed in time, so there is no watermark.
* Calendar features: every row counts; mean, exact median (value → count
  state per listing), sample deviation and availability are aggregation state.

Each micro-batch writes its rows to a new folder ``changes/<batch id>-…``;
nothing is ever overwritten. Readers take one complete folder per batch, so a
batch replayed after a restart counts once. The feature tables are merged into
one folder every ``MERGE_EVERY`` batches, from which readers then start.
Progress and state live in the checkpoint, so a stopped job restarts where it
left off without losing or double counting rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightrate import storage
from nightrate.functions.columns import DEFAULT_AS_OF, days_since, flag_to_int, parse_date, parse_money
from nightrate.operators.calendar import CALENDAR_FEATURE_COLUMNS
from nightrate.operators.sentiment import score_reviews
from nightrate.session import shared_dir
from nightrate.sources.tables import read_stream, read_table


def _suffix(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


# Batches after which the rows so far are merged into one folder.
MERGE_EVERY = 50


def _changes(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows of all batches (below ``before``), beginning with the newest merged folder."""
    folders = {}
    for folder in storage.complete_folders(spark, f"{table_dir}/changes"):
        batch, kind, _ = folder.rsplit("/", 1)[-1].split("-")
        if before is None or int(batch) < before:
            folders[int(batch)] = (kind, folder)
    start = max((batch for batch, (kind, _) in folders.items() if kind == "merged"), default=0)
    paths = [folder for batch, (_, folder) in sorted(folders.items()) if batch >= start]
    return spark.read.parquet(*paths) if paths else None


def _start(rows: DataFrame, mode: str, table_dir: str, checkpoint: str, available_now: bool,
           prepare: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame] | None) -> StreamingQuery:
    """Write ``prepare`` of each micro-batch; ``merge`` turns rows of several batches into one row per key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new, kind = prepare(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), "batch"
        if merge and batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            earlier = _changes(batch.sparkSession, table_dir, batch_id)
            new, kind = merge(new if earlier is None else earlier.unionByName(new)), "merged"
        new.write.parquet(f"{table_dir}/changes/{batch_id:012d}-{kind}-{uuid.uuid4().hex[:12]}")
        batch.unpersist()

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _newest(changes: DataFrame) -> DataFrame:
    """Per listing, its row of the newest batch."""
    return (changes.groupBy("listing_id").agg(F.max_by(F.struct(*changes.columns), "batch_id").alias("r"))
            .select("r.*"))


def _summed(changes: DataFrame) -> DataFrame:
    """Per listing, the sums over all batches."""
    sums = [F.sum(c).alias(c) for c in ("n_reviews", "length_sum", "length_n", "sentiment_sum")]
    return changes.groupBy("listing_id").agg(*sums, F.max("last_review_date").alias("last_review_date"),
                                             F.max("batch_id").alias("batch_id"))


def start_review_features(reviews: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the review feature stream over the streaming DataFrame ``reviews``."""
    def per_listing(batch: DataFrame) -> DataFrame:
        return score_reviews(batch, lexicon).groupBy("listing_id").agg(
            F.count("*").alias("n_reviews"),
            F.sum(F.length("comments")).alias("length_sum"),
            F.count("comments").alias("length_n"),
            F.max(parse_date("date")).alias("last_review_date"),
            F.sum("sentiment").alias("sentiment_sum"))

    rows = reviews.select("id", "listing_id", "date", "comments").dropDuplicates(["id"])
    return _start(rows, "append", table_dir, checkpoint, available_now, per_listing, _summed)


def review_features_table(spark: SparkSession, table_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame | None:
    changes = _changes(spark, table_dir)
    if changes is None:
        return None
    return _summed(changes).select(
        "listing_id",
        F.col("n_reviews").cast("long").alias("review_count"),
        F.coalesce(F.try_divide(F.col("length_sum").cast("double"), F.col("length_n")), F.lit(0.0))
        .alias("avg_review_length"),
        F.coalesce(days_since("last_review_date", as_of), F.lit(365)).alias("days_since_last_review"),
        (F.col("sentiment_sum") / F.col("n_reviews")).alias("avg_sentiment"))


def start_calendar_features(calendar: DataFrame, table_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the calendar feature stream over the streaming DataFrame ``calendar``."""
    values = calendar.select("listing_id", parse_money("price").alias("p"),
                             flag_to_int("available").alias("a"))
    state = values.groupBy("listing_id").agg(
        F.avg("p").alias("mean_price"), F.median("p").alias("median_price"),
        F.stddev_samp("p").alias("price_std_dev"), F.avg("a").cast("double").alias("avg_availability"))
    return _start(state, "update", table_dir, checkpoint, available_now, lambda batch: batch, _newest)


def calendar_features_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    changes = _changes(spark, table_dir)
    if changes is None:
        return None
    return _newest(changes).select("listing_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                      for c in CALENDAR_FEATURE_COLUMNS])


def start_review_sentiment(reviews: DataFrame, lexicon: DataFrame, table_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append each new review id's sentiment to a table, exactly once."""
    rows = reviews.select("id", "listing_id", "comments").dropDuplicates(["id"])
    return _start(rows, "append", table_dir, checkpoint, available_now,
                  lambda batch: score_reviews(batch, lexicon).select("id", "listing_id", "sentiment"), None)


def review_sentiment_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    changes = _changes(spark, table_dir)
    return None if changes is None else changes.drop("batch_id")


def _locations(spark, name, data_dir, output_dir):
    sfx = _suffix(data_dir)
    table = storage.table_dir(spark, f"{name}_{sfx}", output_dir)
    ckpt = f"{shared_dir(spark)}/streams/{name}_{sfx}"
    return table, ckpt


def review_features_stream_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                               output_dir: str | None = None) -> DataFrame:
    """Run (or resume) the review feature stream over all arrived files; return the table."""
    table, ckpt = _locations(spark, "review_features_stream", data_dir, output_dir)
    q = start_review_features(read_stream(spark, data_dir, "reviews"),
                              read_table(spark, data_dir, "sentiment_lexicon"), table, ckpt)
    q.awaitTermination()
    return review_features_table(spark, table, as_of)


def calendar_features_stream_job(spark: SparkSession, data_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Run (or resume) the calendar feature stream; return the table."""
    table, ckpt = _locations(spark, "calendar_features_stream", data_dir, output_dir)
    q = start_calendar_features(read_stream(spark, data_dir, "calendar_days"), table, ckpt)
    q.awaitTermination()
    return calendar_features_table(spark, table)


def review_sentiment_stream_job(spark: SparkSession, data_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Run (or resume) the sentiment stream; return the appended table."""
    table, ckpt = _locations(spark, "review_sentiment_stream", data_dir, output_dir)
    q = start_review_sentiment(read_stream(spark, data_dir, "reviews"),
                               read_table(spark, data_dir, "sentiment_lexicon"), table, ckpt)
    q.awaitTermination()
    return review_sentiment_table(spark, table)
