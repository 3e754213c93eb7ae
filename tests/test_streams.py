"""Streams equal their batch jobs after arriving in pieces, with a restart between."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from nightrate.operators import calendar, reviews
from nightrate.sources.tables import read_stream, read_table
from nightrate.streaming import features as streams


def _split_table(src_dir, name, dst_dir, parts):
    """Copy table ``name`` into ``dst_dir/<name>.parquet/`` as ``parts`` files."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return folder, [(f"{folder}/part-{i}.parquet", table.slice(bounds[i], bounds[i + 1] - bounds[i]))
                    for i in range(parts)]


def _close_rows(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(sorted(a), sorted(b)):
        for x, y in zip(ra, rb):
            assert (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) else x == y)


@pytest.mark.parametrize("merge_every, more_words", [(50, 0), (2, 0), (50, 2500)])
def test_review_features_stream_survives_restart(spark, scratch_dir, monkeypatch, merge_every, more_words):
    monkeypatch.setattr(streams, "MERGE_EVERY", merge_every)
    src = sf_dir("sf0.001")
    data = f"{scratch_dir}/data"
    _, pieces = _split_table(src, "reviews", data, 3)
    # The last piece repeats rows of the first, as a redelivery would.
    pq.write_table(pieces[0][1], pieces[0][0])
    pq.write_table(pieces[1][1], pieces[1][0])
    lexicon = read_table(spark, src, "sentiment_lexicon")
    # Made-up words that no review holds: a large lexicon must not change the features.
    lexicon = lexicon.unionByName(spark.range(more_words).selectExpr(
        "concat('zzz', id) word", "0.5D polarity", "1.0D intensity", "'word' kind"))
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    streams.start_review_features(read_stream(spark, data, "reviews", 1), lexicon, table, ckpt).awaitTermination()
    import pyarrow as pa
    pq.write_table(pa.concat_tables([pieces[2][1], pieces[0][1].slice(0, 5)]), pieces[2][0])
    streams.start_review_features(read_stream(spark, data, "reviews", 1), lexicon, table, ckpt).awaitTermination()
    got = [tuple(r) for r in streams.review_features_table(spark, table).collect()]
    want = [tuple(r) for r in reviews.review_features(read_table(spark, src, "reviews"), lexicon).collect()]
    _close_rows(got, want)


def test_calendar_features_stream_equals_batch(spark, scratch_dir):
    src = sf_dir("sf0.001")
    data = f"{scratch_dir}/data"
    _, pieces = _split_table(src, "calendar_days", data, 2)
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    pq.write_table(pieces[0][1], pieces[0][0])
    streams.start_calendar_features(read_stream(spark, data, "calendar_days"), table, ckpt).awaitTermination()
    pq.write_table(pieces[1][1], pieces[1][0])
    streams.start_calendar_features(read_stream(spark, data, "calendar_days"), table, ckpt).awaitTermination()
    got = [tuple(r) for r in streams.calendar_features_table(spark, table).collect()]
    want = [tuple(r) for r in calendar.calendar_features(read_table(spark, src, "calendar_days")).collect()]
    _close_rows(got, want)


def test_sentiment_stream_appends_each_review_once(spark, scratch_dir):
    src = sf_dir("sf0.001")
    data = f"{scratch_dir}/data"
    _, pieces = _split_table(src, "reviews", data, 2)
    lexicon = read_table(spark, src, "sentiment_lexicon")
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    pq.write_table(pieces[0][1], pieces[0][0])
    streams.start_review_sentiment(read_stream(spark, data, "reviews"), lexicon, sink, ckpt).awaitTermination()
    pq.write_table(pieces[1][1], pieces[1][0])
    streams.start_review_sentiment(read_stream(spark, data, "reviews"), lexicon, sink, ckpt).awaitTermination()
    got = streams.review_sentiment_table(spark, sink)
    assert got.count() == got.select("id").distinct().count()
    want = reviews.review_sentiment(read_table(spark, src, "reviews"), lexicon)
    assert got.count() == want.count()
    diff = got.join(want.withColumnRenamed("sentiment", "s2"), ["id", "listing_id"]) \
        .where(F.abs(F.col("sentiment") - F.col("s2")) > 1e-12).count()
    assert diff == 0
