"""Description text jobs over listings kept by the price cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate import storage
from nightrate.operators import listings, text
from nightrate.plans.pipeline import BuildSettings, FeatureBuild
from nightrate.sources.tables import read_table

# Largest vocabulary inlined into the dense feature job.
MAX_VOCABULARY = 10_000


def _fit(spark, data_dir, top_k, output_dir):
    kept = listings.keep_under_cap(read_table(spark, data_dir, "listings")).select("id", "description")
    n = kept.count()
    tf = text.term_counts(kept)
    vocab = spark.read.parquet(storage.write_snapshot(text.fit_vocabulary(tf, n, top_k),
                                                      "description_vocabulary", output_dir))
    return kept, tf, vocab


def description_tfidf_job(spark: SparkSession, data_dir: str, top_k: int = 100,
                          output_dir: str | None = None) -> DataFrame:
    """Non-zero TF-IDF weights of the top description terms per kept listing."""
    _, tf, vocab = _fit(spark, data_dir, top_k, output_dir)
    return text.tfidf(tf, vocab)


def description_text_features_job(spark: SparkSession, data_dir: str, top_k: int = 100,
                                  output_dir: str | None = None) -> DataFrame:
    """Dense TF-IDF features ('tfidf_<term>') for every kept listing; vocabulary kept."""
    if top_k > MAX_VOCABULARY:
        raise ValueError(f"top_k above {MAX_VOCABULARY}")
    kept, tf, vocab = _fit(spark, data_dir, top_k, output_dir)
    terms = sorted(r["term"] for r in vocab.select("term").collect())
    return text.dense_features(kept, text.tfidf(tf, vocab), terms)


def listing_text_features_job(spark: SparkSession, data_dir: str, top_k: int = 100,
                              output_dir: str | None = None) -> DataFrame:
    """Listing feature table with one TF-IDF column per vocabulary term joined on id."""
    if top_k > MAX_VOCABULARY:
        raise ValueError(f"top_k above {MAX_VOCABULARY}")
    _, tf, vocab = _fit(spark, data_dir, top_k, output_dir)
    terms = sorted(r["term"] for r in vocab.select("term").collect())
    feats = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir)).listing_features()
    return text.attach_text_features(feats, text.tfidf(tf, vocab), terms)
