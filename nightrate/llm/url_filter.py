"""Filtering pages by their address: fixed rules first, then a ratio of character models.

One model is learned from accepted addresses, one from rejected ones. Both
predict each character from up to ``ORDER`` characters before it; a context's
estimate is smoothed with that of the context one character shorter (Witten and
Bell, 1991). An address scores the mean, over its characters, of the logarithm
of the two models' ratio, and is allowed above a threshold that is calibrated on
addresses neither model has learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import stored

ORDER = 3
START, END = "\x02", "\x03"
CHARACTERS = 256
#: (verdict, host, path): a rule fits the host and its subdomains where the path begins so.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    cases = [F.when(F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(rule_path),
                    F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*cases)


def _grams(url: Column) -> Column:
    """Each character of an address and its end, behind the ``ORDER`` characters before it; all digits are one character."""
    text = F.concat(F.lit(START * ORDER), F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "0" * 9), F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda at: F.substring(text, at, F.lit(ORDER + 1)))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """Each gram's log ratio, from counts (gram, accepted, rejected) of the longest grams."""
    shorter = None
    for size in range(1, ORDER + 2):
        nodes = counts.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        nodes = nodes.withColumn("context", F.expr(f"left(gram, {size - 1})")).withColumn("tail", F.expr(f"right(gram, {size - 1})"))
        contexts = nodes.groupBy("context").agg(*[
            expression for c in ("accepted", "rejected")
            for expression in (F.sum(c).alias(f"{c}_seen"), F.count_if(F.col(c) > 0).alias(f"{c}_different"))])
        nodes = nodes.join(contexts, "context")
        if shorter is None:
            nodes = nodes.withColumns({f"{c}_below": F.lit(1 / CHARACTERS) for c in ("accepted", "rejected")})
        else:
            nodes = nodes.join(shorter, "tail")
        chance = {c: F.when(F.col(f"{c}_seen") == 0, F.col(f"{c}_below")).otherwise(
            (F.col(c) + F.col(f"{c}_different") * F.col(f"{c}_below")) / (F.col(f"{c}_seen") + F.col(f"{c}_different")))
            for c in ("accepted", "rejected")}
        shorter = stored(nodes.select(F.col("gram").alias("tail"), *[x.alias(f"{c}_below") for c, x in chance.items()]), "url-model")
    return shorter.select(F.col("tail").alias("gram"), F.log(F.col("accepted_below") / F.col("rejected_below")).alias("log_ratio"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every page by its url.

    Returns page_id, host, path, rule (the longest that fits, or null), verdict
    (the rule's, or else the models') and score (the mean log ratio less the
    threshold). The models learn from four fifths of the addresses that rules
    decide; the rest calibrates the threshold, which lies about midway between
    the means of both kinds, nearer to the one that varies less. If only one kind or none is
    there, the threshold is 0. Null urls count as empty. Rows without a page_id are left
    out; repeated rows are judged each and count each.
    """
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = pages.where("page_id is not null").select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("decided", rule).withColumn("learn", F.pmod(F.xxhash64("page_id"), F.lit(5)) > 0)
    verdict = F.col("decided.verdict")
    grams = rows.select("url", verdict.alias("verdict"), "learn", F.explode(_grams(F.col("url"))).alias("gram"))
    counts = stored(grams.groupBy("gram").agg(
        F.count_if(F.col("learn") & (F.col("verdict") == "allow")).alias("accepted"),
        F.count_if(F.col("learn") & (F.col("verdict") == "block")).alias("rejected")), "url-grams")

    rows = rows.withColumn("address", F.xxhash64("url"))
    means = (rows.select("page_id", "address", F.explode(_grams(F.col("url"))).alias("gram")).join(_log_ratios(counts), "gram")
             .groupBy("page_id", "address").agg(F.avg("log_ratio").alias("mean")))
    scored = stored(rows.drop("url").join(means, ["page_id", "address"]), "url-scores")
    kinds = {r.verdict: r for r in scored.where(~F.col("learn") & verdict.isNotNull()).groupBy(verdict.alias("verdict"))
             .agg(F.avg("mean").alias("mean"), F.coalesce(F.stddev_pop("mean"), F.lit(0.0)).alias("spread")).collect()}
    threshold = 0.0
    if len(kinds) == 2:
        allow, block = kinds["allow"], kinds["block"]
        gap = abs(allow.mean - block.mean) + 1e-9
        share = (block.spread + gap) / (allow.spread + block.spread + 2 * gap)
        threshold = block.mean + share * (allow.mean - block.mean)
    score = F.col("mean") - threshold
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"),
                         F.coalesce(verdict, F.when(score >= 0, "allow").otherwise("block")).alias("verdict"), score.alias("score"))


def filter_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
