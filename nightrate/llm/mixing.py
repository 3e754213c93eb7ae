"""Mixing sources to target weights, by a budget of tokens that runs down a tree.

Documents hang on a tree of domains, languages and sources. Each node passes its
budget on to its children by their weights. A child that has too few tokens
takes what it can; what it leaves goes to its siblings first, and only what a
whole subtree can't take goes to the subtree's siblings. A leaf takes its
documents in a random order that depends on the seed and the epoch, whole epochs
first, and then the beginning of one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightrate.llm.tables import read_documents, stored

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"
#: Equal parts of an epoch's random order; only the part in which a budget ends is put in order.
PARTS = 1024

CRAWL = "src0"
#: Relative weights of siblings; the others weigh 1.
WEIGHTS = {"crawl": 2.0, "curated": 3.0, "crawl/en": 2.0, "curated/en": 2.0}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, weights: dict[str, float], budget: float, max_epochs: int) -> DataFrame:
    """Add each leaf's ``budget`` to the columns of ``LEVELS`` and tokens.

    Among siblings, child i gets min(room_i, weight_i * rate), where room is what
    its subtree can take and the rate uses up the parent's budget. In order of
    room / weight, a child is full if the rate that it and all later ones would
    get reaches that quotient.
    """
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map(F.lit(""), F.lit(1.0))
    result = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(LEVELS) + 1):
        parent, node = LEVELS[:depth - 1], LEVELS[:depth]
        children = result.groupBy(*node).agg((F.sum("tokens") * float(max_epochs)).alias("room"), F.first("budget").alias("budget")) \
            .withColumn("weight", F.coalesce(F.try_element_at(given, F.concat_ws("/", *node)), F.lit(1.0))) \
            .withColumn("fill", F.col("room") / F.greatest("weight", F.lit(1e-12)))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy("fill", *node)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("rate", (F.col("budget") - before) / F.greatest(after, F.lit(1e-12))) \
            .withColumn("rate", F.max(F.when(F.col("fill") > F.col("rate"), F.col("rate"))).over(siblings)) \
            .withColumn("budget", F.least("room", F.coalesce(F.col("weight") * F.col("rate"), F.col("room"))))
        result = result.drop("budget").join(children.select(*node, "budget"), node)
    return result


def mix_sources(docs: DataFrame, weights: dict[str, float], budget_share: float, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that the tokens of each source follow the weights.

    ``docs`` has doc_id, text and the columns of ``LEVELS``; null levels count as
    ``UNKNOWN``. ``weights`` maps paths such as ``web/en`` to a weight among
    siblings. The budget is ``budget_share`` of all tokens (words).

    Returns doc_id, the levels, n_tokens and epochs (how often the document is
    taken, 1 at least); other documents have no row. A leaf never exceeds its
    budget, so it can fall short by less than one document. Documents without
    words are taken when they stand before the end. Rows without a doc_id are
    left out. Repeated rows are taken each or not at all, up to the one in which
    the budget ends.
    """
    levels = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in LEVELS]
    rows = stored(docs.where("doc_id is not null").select("doc_id", *levels, word_count(F.col("text")).alias("n_tokens")), "mixing-tokens")
    leaves = stored(rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), "mixing-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = stored(
        leaf_budgets(leaves, weights, total * budget_share, max_epochs)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, "tokens")), F.lit(max_epochs)).cast("int"))
        .withColumn("rest", F.floor(F.col("budget") + 1e-6 - F.col("whole") * F.col("tokens"))), "mixing-budgets")

    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    placed = rows.join(budgets.drop("tokens", "budget"), LEVELS).withColumn("place", place) \
        .withColumn("part", F.pmod("place", F.lit(PARTS)).cast("int"))
    parts = placed.groupBy(*LEVELS, "part", "rest").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("part"))
    parts = parts.withColumn("upto", upto).select(*LEVELS, "part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"),
                                                  (F.col("upto") <= F.col("rest")).alias("inside"))
    placed = placed.join(stored(parts.where("left >= 0"), "mixing-parts"), [*LEVELS, "part"], "left")
    last = placed.where("not inside").withColumn(
        "inside", F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("place", "doc_id")) <= F.col("left"))
    chosen = placed.where("inside is null or inside").unionByName(last)
    epochs = F.col("whole") + F.coalesce(F.col("inside"), F.lit(False)).cast("int") * (F.col("whole") < max_epochs).cast("int")
    return chosen.select("doc_id", *LEVELS, "n_tokens", epochs.alias("epochs")).where("epochs > 0")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain: the large crawl, or the curated sources."""
    return docs.withColumn("domain", F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"))


def mix_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to ``WEIGHTS``, with as many tokens as there are and two epochs at most."""
    return mix_sources(with_domain(read_documents(spark, sf_dir)), WEIGHTS, budget_share=1.0, max_epochs=2)
