"""Lexicon-driven sentiment polarity of review comments.

Scoring rule: comments are cut into tokens (maximal runs of Unicode letters or
digits, lower-cased). Every token whose lexicon kind is ``word`` scores its
polarity, multiplied by the intensity of the token right before it when that
one is an ``intensifier``, clamped to [-1, 1], and multiplied by -0.5 when the
token right before that phrase is a ``negator``. A comment scores the mean over
its word tokens, or 0 when it has none (null, empty or blank text included).

Two physical plans compute the same score:

* ``map`` (default while the lexicon is small): the lexicon rides along in the
  plan as a literal map and each comment is scored by array functions in one
  pass, with no shuffle, join or Python. Spark map lookups scan their keys, so
  this plan is used up to ``MAX_INLINE_LEXICON`` words.
* ``join`` (any lexicon size): tokens are exploded with their two predecessors,
  joined to the lexicon, and averaged per review. This shuffles the tokens, so
  it is only chosen when the lexicon is too big to inline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lexicon that is inlined into the plan as literal maps.
MAX_INLINE_LEXICON = 2_000

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens of a text: maximal runs of Unicode letters or digits."""
    c = F.col(c) if isinstance(c, str) else c
    raw = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


# Lexicon kinds as small codes in the per-token lookup.
WORD, INTENSIFIER, NEGATOR = 1, 2, 3


def _lexicon_map(words, intensifiers, negators) -> Column:
    """Literal map word → (code, value): polarity for words, intensity for intensifiers."""
    entries = ([(w, WORD, p) for w, p in words] + [(w, INTENSIFIER, i) for w, i in intensifiers]
               + [(w, NEGATOR, 0.0) for w, _ in negators])
    if not entries:
        return F.create_map().cast("map<string,struct<code:int,value:double>>")
    keys = F.array(*[F.lit(w) for w, _, _ in entries])
    vals = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(float(v)).alias("value"))
                     for _, c, v in entries])
    return F.map_from_arrays(keys, vals)


def inline_lexicon(lexicon: DataFrame):
    """(words, intensifiers, negators) as Python lists, or None when too large to inline."""
    lex = lexicon.select("word", "polarity", "intensity", "kind").where(F.col("word").isNotNull())
    rows = lex.limit(MAX_INLINE_LEXICON + 1).collect()
    if len(rows) > MAX_INLINE_LEXICON:
        return None
    words = [(r.word, r.polarity) for r in rows if r.kind == "word"]
    intens = [(r.word, r.intensity) for r in rows if r.kind == "intensifier"]
    negs = [(r.word, 1.0) for r in rows if r.kind == "negator"]
    return words, intens, negs


def sentiment_of(text: Column | str, words, intensifiers, negators) -> Column:
    """Sentiment of ``text`` for an inlined lexicon, as one column expression.

    Most tokens of a comment aren't in the lexicon. Their part is one look into a set of its words; only
    the others are looked up in the map (which scans its keys), and only words of sentiment are scored, with
    the codes of the two tokens before them. A comment costs time linear in its length.
    """
    lex = _lexicon_map(words, intensifiers, negators)
    known = [w for w, _ in [*words, *intensifiers, *negators]]
    coded = F.transform(tokens(text), lambda t: F.when(t.isin(known), F.try_element_at(lex, t)))

    def mean_score(codes):
        def score(e, i):
            last, second_last = F.get(codes, i - 1), F.get(codes, i - 2)
            boosted = last["code"] == INTENSIFIER
            factor = F.when(boosted, last["value"]).otherwise(F.lit(1.0))
            clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), e["value"] * factor))
            before = F.when(boosted, second_last["code"]).otherwise(last["code"])
            return F.when(before == NEGATOR, clamped * F.lit(-0.5)).otherwise(clamped)

        scores = F.filter(F.transform(codes, lambda e, i: F.when(e["code"] == WORD, score(e, i))), lambda s: s.isNotNull())
        return F.aggregate(
            scores, F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")),
            lambda acc, s: F.struct((acc["total"] + s).alias("total"), (acc["n"] + F.lit(1)).alias("n")),
            lambda acc: F.when(acc["n"] > 0, acc["total"] / acc["n"]).otherwise(F.lit(0.0)))

    # As the element of an array, the codes are worked out once and not again for each score.
    return F.get(F.transform(F.array(coded), mean_score), F.lit(0))


def with_sentiment(df: DataFrame, text_col: str, words, intensifiers, negators,
                   out_col: str = "sentiment") -> DataFrame:
    """Add the sentiment of ``text_col`` for an inlined lexicon."""
    return df.withColumn(out_col, sentiment_of(text_col, words, intensifiers, negators))


def _sentiment_by_join(reviews: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    """Same score as the inlined plan, for lexicons too large to inline."""
    lex = lexicon.select("word", "polarity", "intensity", "kind")
    words = lex.where(F.col("kind") == "word").select(F.col("word").alias("tok"), "polarity")
    intens = lex.where(F.col("kind") == "intensifier").select(
        F.col("word").alias("prev1"), F.col("intensity").alias("boost"))
    negs = lex.where(F.col("kind") == "negator").select(
        F.col("word").alias("neg_word"), F.lit(True).alias("is_neg"))
    toks = reviews.select("id", tokens(text_col).alias("toks"))
    n = F.size("toks")
    none = F.array(F.lit(None).cast("string"))
    prev1 = F.when(n > 1, F.concat(none, F.slice("toks", 1, n - 1))).otherwise(none)
    prev2 = F.when(n > 2, F.concat(none, none, F.slice("toks", 1, n - 2))) \
        .otherwise(F.concat(none, none))
    # Each token travels with its two predecessors only, so a long comment
    # costs rows linear in its length.
    exploded = toks.select("id", F.explode(F.arrays_zip(
        F.col("toks").alias("tok"), prev1.alias("prev1"), prev2.alias("prev2"))).alias("t")) \
        .select("id", "t.tok", "t.prev1", "t.prev2").where(F.col("tok").isNotNull())
    scored = (exploded.join(words, "tok")
              .join(intens, "prev1", "left")
              .withColumn("before", F.when(F.col("boost").isNotNull(), F.col("prev2"))
                          .otherwise(F.col("prev1")))
              .join(negs, F.col("before") == F.col("neg_word"), "left"))
    raw = F.col("polarity") * F.coalesce(F.col("boost"), F.lit(1.0))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    per_review = (scored.select("id", F.when(F.col("is_neg"), clamped * -0.5).otherwise(clamped)
                                .alias("s"))
                  .groupBy("id").agg(F.avg("s").alias("sentiment")))
    return per_review


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text_col: str = "comments",
                  strategy: str = "auto") -> DataFrame:
    """Add a ``sentiment`` column to ``reviews`` (which must have a unique ``id``)."""
    inline = None if strategy == "join" else inline_lexicon(lexicon)
    if inline is not None:
        return with_sentiment(reviews, text_col, *inline)
    if strategy == "map":
        raise ValueError(f"lexicon has more than {MAX_INLINE_LEXICON} words; use the join plan")
    scores = _sentiment_by_join(reviews, lexicon, text_col)
    return (reviews.join(scores, "id", "left")
            .withColumn("sentiment", F.coalesce(F.col("sentiment"), F.lit(0.0))))
