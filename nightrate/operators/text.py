"""TF-IDF weights of listing descriptions over a fitted vocabulary.

Descriptions are normalised by ``clean_text`` and cut into tokens of two or
more Unicode word characters. The vocabulary is the ``top_k`` terms by total
count over the corpus (ties by term); it is a top-k report computed by
per-partition top-k and a merge, and it is kept (term, df) so new listings
are weighted with the fitted idf. Weights are ``tf · (ln((1+n)/(1+df)) + 1)``,
L2-normalised per listing; the per-listing normalisation is a group of at most
``top_k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.columns import clean_text

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def term_counts(docs: DataFrame, text_col: str = "description") -> DataFrame:
    """(id, term, tf) for every term of every document."""
    toks = docs.select("id", F.explode(F.regexp_extract_all(clean_text(text_col), F.lit(TERM_PATTERN), 0))
                       .alias("term"))
    return toks.groupBy("id", "term").agg(F.count("*").alias("tf"))


def fit_vocabulary(tf: DataFrame, n_docs: int, top_k: int = 100) -> DataFrame:
    """(term, df, idf) of the ``top_k`` most frequent terms."""
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count("*").alias("df"))
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(top_k)
    return top.select("term", "df", (F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1)) + 1).alias("idf"))


def tfidf(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, term, weight) for vocabulary terms present in a document, L2-normalised."""
    raw = tf.join(F.broadcast(vocab.select("term", "idf")), "term").select(
        "id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("w") / norm).alias("weight"))


def dense_features(ids: DataFrame, weights: DataFrame, vocab_terms: list[str]) -> DataFrame:
    """One row per document and vocabulary term, 0 where the term is absent."""
    per_doc = weights.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight")))
                                        .alias("m"))
    docs = ids.select("id").join(per_doc, "id", "left")
    terms = F.array(*[F.lit(t) for t in vocab_terms]) if vocab_terms else F.array().cast("array<string>")
    pairs = F.transform(terms, lambda t: F.struct(
        F.concat(F.lit("tfidf_"), t).alias("feature"),
        F.coalesce(F.try_element_at(F.coalesce("m", F.create_map().cast("map<string,double>")), t),
                   F.lit(0.0)).alias("weight")))
    return docs.select("id", F.explode(pairs).alias("p")).select("id", "p.feature", "p.weight")


def attach_text_features(listing_feats: DataFrame, weights: DataFrame, vocab_terms: list[str]) -> DataFrame:
    """Listing rows with one ``tfidf_<term>`` column per vocabulary term, 0 where absent.

    The pivot lists its values explicitly (the fitted vocabulary), so Spark
    does not scan for them and the column set is fixed for scoring; the
    prefix keeps a term such as ``price`` from clashing with a listing column.
    """
    wide = (weights.withColumn("feature", F.concat(F.lit("tfidf_"), F.col("term")))
            .groupBy("id").pivot("feature", [f"tfidf_{t}" for t in vocab_terms]).agg(F.first("weight")))
    joined = listing_feats.join(wide, "id", "left")
    return joined.fillna(0.0, subset=[f"tfidf_{t}" for t in vocab_terms])
