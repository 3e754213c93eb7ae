"""Language identification by fusing evidence from text, markup, address and host.

By Bayes' rule, the chance of a language is in proportion to the product of

* the likelihood of the text under the language's byte sequences,
* the likelihood of the declared language (markup) and of the address suffix,
  estimated from how often each goes with texts of each language,
* the prior of the host: what its other texts are in, smoothed with the site's,
  which is smoothed with that of all texts.

``UNKNOWN`` stands beside the known languages, with all byte sequences equally
likely. Text that fits no known language better than that is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, read_documents, stored
from nightrate.llm.url_filter import host_of, path_of
from nightrate.llm.words import SPACE, chunks, mix, words_of

UNKNOWN = "unknown"
BUCKETS = 1 << 13
MAX_TRAINING_DOCS = 20_000
#: Documents that a rare language is learned from, if it has so many.
MIN_TRAINING_DOCS = 200
#: A text's evidence counts like that of so many independent byte sequences at most.
MAX_EVIDENCE = 40
#: Texts that a prior weighs like, and the share of agreement with declarations assumed beforehand.
PRIOR_TEXTS = 5.0
AGREEMENT = 0.9
UNKNOWN_PRIOR = 0.01

#: What a reader doesn't see of a page.
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)"


@dataclass
class TextModel:
    languages: list[str]   # UNKNOWN last
    log_chances: np.ndarray  # languages x BUCKETS


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all sequences of three bytes that aren't mere spaces, digits or signs, and their texts."""
    words = words_of(texts)
    letters = (words.data >= 0x61) & (words.data <= 0x7A) | (words.data >= 0x80)
    data = np.where(letters, words.data, SPACE).astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sequences = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    at = np.flatnonzero(letters[1:-1])
    return (mix(sequences[at]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(words.stop, at + 1)


def fit_text_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> TextModel:
    """Count byte sequences by the documents' own lang, over about ``max_docs`` of them, chosen by doc_id.

    Every language that occurs is known: from rare ones, about ``MIN_TRAINING_DOCS``
    documents are taken, or all. Documents without lang or text aren't used.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counted = labelled.groupBy("lang").count()
    sizes = counted.orderBy(F.desc("count"), "lang").collect()
    languages = [r.lang for r in sizes]
    share = min(1.0, max_docs / max(1, sum(r["count"] for r in sizes)))

    def run(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        place = {x: k for k, x in enumerate(languages)}
        for batch in batches:
            lang = np.array([place.get(x, -1) for x in batch.column("lang").to_pylist()])
            for at, part in chunks(batch.column("text")):
                bucket, doc = _buckets(part)
                own = lang[at + doc]
                flat = own[own >= 0] * BUCKETS + bucket[own >= 0]
                counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        k, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(bucket), pa.array(counts[k, bucket])], ["k", "bucket", "n"])

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.greatest(F.lit(share), MIN_TRAINING_DOCS / F.col("count")) * 1_000_000
    sample = labelled.join(F.broadcast(counted), "lang").where(chosen).select("doc_id", "text", "lang")
    totals = map_batches(sample, run, "k long, bucket long, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    counts[totals["k"], totals["bucket"]] += totals["n"]
    return TextModel([*languages, UNKNOWN], np.log(counts / counts.sum(axis=1, keepdims=True)))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The lists as rows; zeros for null."""
    rows = np.zeros((len(lists), width))
    rows[lists.is_valid().to_numpy(zero_copy_only=False)] = lists.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return rows


def _normalised(scores: np.ndarray) -> np.ndarray:
    """Chances in proportion to the exponentials of each row's scores."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _text_evidence(model: TextModel, markup: bool):
    count = len(model.languages)
    level = np.log([UNKNOWN_PRIOR if x == UNKNOWN else (1 - UNKNOWN_PRIOR) / (count - 1) for x in model.languages])

    def run(batches):
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                if markup:
                    part = pa.array([MARKUP.sub(" ", x or "") for x in part.to_pylist()], pa.string())
                bucket, doc = _buckets(part)
                n = np.bincount(doc, minlength=len(part))
                evidence = np.stack([np.bincount(doc, row[bucket], len(part)) for row in model.log_chances], axis=1)
                evidence = evidence * (np.minimum(n, MAX_EVIDENCE) / np.maximum(n, 1))[:, None]
                rest = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(at, len(part)) for c in rest), _lists(evidence), _lists(_normalised(evidence + level))],
                                                 [*rest, "evidence", "chances"])
    return run


def _sums(chances: str, count: int) -> Column:
    return F.expr(f"array({', '.join(f'sum({chances}[{k}])' for k in range(count))})")


def _smoothed(own: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Shares of summed chances, as if ``PRIOR_TEXTS`` more texts had followed the prior."""
    return (own + PRIOR_TEXTS * prior) / (own.sum(axis=1, keepdims=True) + PRIOR_TEXTS)


def _declaration_likelihood(values: list[str | None], sums: np.ndarray, chances: np.ndarray, totals: np.ndarray, place: dict[str, int]) -> np.ndarray:
    """log P(declared value | language) for each row and language, from how often they go together; 0 where nothing is declared.

    ``sums`` holds the summed chances of the rows that declare the same, and
    ``totals`` those of all rows whose value names no known language, and of the
    others. A value that names a language is assumed to agree with it beforehand;
    any other, such as most country suffixes, to say nothing. For the latter, the
    likelihood is up to a factor that is the same for all languages.
    """
    at = np.array([place.get(v, -1) for v in values], np.int64)
    known = np.flatnonzero(at >= 0)
    assumed = np.full((len(known), totals.shape[1]), (1 - AGREEMENT) / max(1, len(place) - 1))
    assumed[np.arange(len(known)), at[known]] = AGREEMENT
    assumed[:, -1] = 1 / len(place)
    shares = _smoothed(totals[:1], np.full((1, totals.shape[1]), 1 / totals.shape[1]))
    result = np.log(_smoothed(np.maximum(sums - chances, 0), shares) / shares)  # without the row itself
    result[[not v for v in values]] = 0
    result[known] = np.log((sums[known] + PRIOR_TEXTS * assumed) / (totals[1] + PRIOR_TEXTS))
    return result


def _decide(languages: list[str], shares: np.ndarray, totals: dict[str, np.ndarray]):
    place = {x: k for k, x in enumerate(languages[:-1])}
    names = np.array(languages, object)

    def run(batches):
        """The most likely language of each row, by all evidence and by the text alone."""
        for batch in batches:
            if not batch.num_rows:
                continue
            get = lambda c: _matrix(batch.column(c), len(languages))
            evidence, chances = get("evidence"), get("chances")
            less = lambda sums: np.maximum(get(sums) - chances, 0)  # without the row itself
            scores = evidence + np.log(_smoothed(less("host_sums"), _smoothed(less("site_sums"), shares)) + 1e-9)
            for column in totals:
                scores += _declaration_likelihood(batch.column(column).to_pylist(), get(f"{column}_sums"), chances, totals[column], place)
            posterior = _normalised(scores)
            by_text = pa.array(names[chances.argmax(axis=1)], pa.string(), mask=evidence.min(axis=1) >= 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[posterior.argmax(axis=1)], pa.string()), pa.array(posterior.max(axis=1)), by_text],
                                             ["id", "language", "confidence", "text_language"])
    return run


def identify_languages(rows: DataFrame, model: TextModel, markup: bool = False) -> DataFrame:
    """The most likely language of each row, from columns id, text, declared, suffix, host and site.

    Returns id, language (``UNKNOWN`` if the text fits none), confidence (its
    chance) and text_language (by the text alone; null for a text without
    letters). ``markup`` says that texts are web pages. Null or empty
    declarations and suffixes are no evidence. Null hosts and sites count as one
    host and one site. Rows with no evidence at all get the most frequent
    language. Repeated ids are judged each.
    """
    count = len(model.languages)
    if count == 1:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(1.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"))
    rows = rows.select("id", "text", "declared", "suffix", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("site", F.lit("")).alias("site"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = stored(map_batches(rows, _text_evidence(model, markup), f"id {kind}, declared string, suffix string, host string, site string, "
                              "evidence array<double>, chances array<double>"), "language-evidence")

    everywhere = rows.agg(_sums("chances", count)).first()[0]
    if everywhere[0] is None:
        everywhere = [0.0] * count
    shares = (np.array(everywhere) + PRIOR_TEXTS / count) / (sum(everywhere) + PRIOR_TEXTS)
    hosts = rows.groupBy("site", "host").agg(_sums("chances", count).alias("host_sums"))
    sites = hosts.groupBy("site").agg(_sums("host_sums", count).alias("site_sums"))
    sums = stored(hosts.join(sites, "site"), "language-hosts")
    joined, totals = rows.join(sums, ["site", "host"]), {}
    for column in ("declared", "suffix"):
        values = stored(rows.where(F.col(column) != "").groupBy(column).agg(_sums("chances", count).alias(f"{column}_sums")), f"language-{column}")
        totals[column] = np.zeros((2, count))
        for known, total in values.groupBy(F.col(column).isin(model.languages[:-1])).agg(_sums(f"{column}_sums", count)).collect():
            totals[column][int(known)] = total
        joined = joined.join(values, column, "left")
    return map_batches(joined, _decide(model.languages, shares, totals), f"id {kind}, language string, confidence double, text_language string")


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents that declare one in lang and come from a source, which stands for the host."""
    none = F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"),
                       F.col("source").alias("host"), none.alias("site"))
    return identify_languages(rows, fit_text_model(docs)).withColumnRenamed("id", "doc_id")


def page_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all web pages; the text model is learned from the documents' languages."""
    url = F.col("url")
    suffix = F.coalesce(F.nullif(F.regexp_extract(path_of(url), r"^/([a-z]{2})(?:/|$)", 1), F.lit("")),
                        F.regexp_extract(host_of(url), r"\.([a-z]+)$", 1))
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        F.col("page_id").alias("id"), F.col("html").alias("text"), F.lower(F.regexp_extract("html", DECLARED, 1)).alias("declared"),
        suffix.alias("suffix"), host_of(url).alias("host"), F.regexp_extract(host_of(url), r"([^.]+\.[^.]+)$", 1).alias("site"))
    model = fit_text_model(read_documents(spark, sf_dir))
    return identify_languages(pages, model, markup=True).withColumnRenamed("id", "page_id")
