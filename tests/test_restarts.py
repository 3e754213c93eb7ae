"""Jobs that keep state go on where an earlier session stopped."""

import os
import shutil
import subprocess
import sys

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import sf_dir
from nightrate.operators import calendar, reviews
from nightrate.sources.tables import read_table

SESSION = """
import sys
from pyspark.sql import SparkSession
from nightrate.plans import update_jobs
from nightrate.streaming import features
data, shared, out = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", shared).getOrCreate())
features.review_sentiment_stream_job(spark, data).write.parquet(out + "/sentiment")
features.review_features_stream_job(spark, data).write.parquet(out + "/reviews")
features.calendar_features_stream_job(spark, data).write.parquet(out + "/calendar")
update_jobs.merge_listing_updates_job(spark, data).write.parquet(out + "/merged")
spark.stop()
"""


def test_streams_and_merge_continue_in_a_new_session(spark, scratch_dir):
    source, data = sf_dir("sf0.001"), f"{scratch_dir}/data"
    for name in ("sentiment_lexicon", "listing_updates"):
        os.makedirs(data, exist_ok=True)
        shutil.copyfile(f"{source}/{name}.parquet", f"{data}/{name}.parquet")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    for part in range(2):
        for name in ("reviews", "calendar_days", "listings"):
            table = pq.read_table(f"{source}/{name}.parquet")
            half = table.num_rows // 2
            os.makedirs(f"{data}/{name}.parquet", exist_ok=True)
            pq.write_table(table.slice(half) if part else table.slice(0, half), f"{data}/{name}.parquet/part-{part}.parquet")
        subprocess.run([sys.executable, "-c", SESSION, data, f"{scratch_dir}/shared", f"{scratch_dir}/out{part}"], env=env, check=True)
    read = lambda name: spark.read.parquet(f"{scratch_dir}/out1/{name}")
    all_reviews, lexicon = read_table(spark, source, "reviews"), read_table(spark, source, "sentiment_lexicon")
    assert read("sentiment").count() == all_reviews.select("id").distinct().count()
    counts = lambda df: {r[0]: r[1] for r in df.select("listing_id", "review_count").collect()}
    assert counts(read("reviews")) == counts(reviews.review_features(all_reviews, lexicon))
    days = calendar.calendar_features(read_table(spark, source, "calendar_days"))
    off = read("calendar").join(days.select("listing_id", F.col("median_price").alias("wanted")), "listing_id", "full") \
        .where("not median_price <=> wanted")
    assert off.count() == 0
    deleted = read_table(spark, source, "listing_updates").groupBy("listing_id").agg(F.max_by("change_type", "scraped_at").alias("last")) \
        .where("last = 'delete'")
    listings = read_table(spark, source, "listings").join(deleted, F.col("id") == F.col("listing_id"), "left_anti")
    assert {r.id for r in read("merged").collect()} == {r.id for r in listings.select("id").collect()}
