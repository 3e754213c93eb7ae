"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so the chances of its sentences
are combined by noisy-or: 1 minus the product of (1 - chance). Training fits the
sentence model through this combination to document labels alone. The sentence
model then tells which sentences offend.

A sentence ends with a word that ends in a full stop, exclamation or question
mark. It is described by its words and by their first few bytes, which stand
for the stems of inflected words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, read_documents, stored
from nightrate.llm.training import in_test_third, labelled_sample, minimise
from nightrate.llm.words import Words, chunks, span_hash, words_of

STEMS = (4, 5, 6)
MAX_TRAINING_DOCS = 12_000
MAX_FEATURES = 3_000
MIN_DOCS = 3
MIN_ODDS_RATIO = 3.0
OFFENDS = 0.5


@dataclass
class SentenceModel:
    """Weights of known features (sorted hashes) and of the empty sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the hashes and which words have them."""
    yield words.hash, np.arange(len(words.hash))
    for size in STEMS:
        long = np.flatnonzero(words.end - words.start >= size)
        yield span_hash(words.sums, words.start[long], words.start[long] + size) + np.uint64(size), long


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's sentence, and the first word of each sentence."""
    ends = np.isin(words.data[words.end - 1], np.frombuffer(b".!?", np.uint8))
    begins = np.concatenate(([True], ends[:-1])) if len(ends) else ends
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.cumsum(begins) - 1, np.flatnonzero(begins)


def _known(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and the place of one of its features among the known ones."""
    found = []
    for hashes, word in _features(words) if len(features) else ():
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        hit = np.flatnonzero(features[at] == hashes)
        found.append((word[hit], at[hit]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int), np.zeros(0, int))


def _count_features(batches):
    for batch in batches:
        label = batch.column("label").to_numpy()
        for at, part in chunks(batch.column("text")):
            words, pairs = words_of(part), []
            for hashes, word in _features(words):
                order = np.lexsort((words.doc[word], hashes))
                hashes, doc = hashes[order], words.doc[word][order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))) if len(doc) else []
                pairs.append((hashes[new], label[at + doc[new]]))
            hashes, toxic = map(np.concatenate, zip(*pairs))
            distinct, place = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(place, minlength=len(distinct))),
                 pa.array(np.bincount(place, toxic, len(distinct)).astype(np.int64))], ["feature", "docs", "toxic"])


def _choose_features(sample: DataFrame) -> np.ndarray:
    """Hashes of the features that speak most clearly for a toxic document."""
    toxic_share = float(sample.agg(F.avg("label")).first()[0] or 0.0)
    expected = F.col("docs") * F.lit(toxic_share)
    counts = map_batches(sample, _count_features, "feature long, docs long, toxic long") \
        .groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    odds = toxic_share / max(1 - toxic_share, 1e-9)
    best = counts.where((F.col("toxic") >= MIN_DOCS) & (F.col("toxic") > MIN_ODDS_RATIO * odds * (F.col("docs") - F.col("toxic") + 0.5))) \
        .orderBy(((F.col("toxic") - expected) / F.sqrt(expected + 0.5)).desc(), "feature").limit(MAX_FEATURES)
    return np.sort(np.array([row.feature for row in best.select("feature").collect()], np.int64).view(np.uint64))


def _describe(features: np.ndarray):
    """Each document's known features by sentence, and its number of sentences."""
    def run(batches):
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                words = words_of(part)
                sentence, begins = _sentences(words)
                word, feature = _known(words, features)
                order = np.argsort(words.doc[word], kind="stable")
                word, feature = word[order], feature[order]
                cuts = np.searchsorted(words.doc[word], np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(at, len(part)), pa.array(np.bincount(words.doc[begins], minlength=len(part))),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(sentence[word], pa.int64())),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature, pa.int64()))],
                    ["label", "sentences", "sentence", "feature"])
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SentenceModel:
    """Fit the sentence model to document labels (column toxic of ``labels``).

    About ``max_docs`` labelled documents are used. Without toxic ones among
    them, the model finds nothing toxic.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", max_docs), "toxicity-sample")
    features = _choose_features(sample)
    rows = map_batches(sample, _describe(features), "label int, sentences long, sentence array<long>, feature array<long>").collect()
    if not len(features):
        return SentenceModel(features, np.zeros(0), -20.0)
    toxic = np.array([r.label > 0 for r in rows])
    pairs = np.array([(d, s, f) for d, r in enumerate(rows) for s, f in zip(r.sentence, r.feature)], np.int64).reshape(-1, 3)
    place, sentence = np.unique(pairs[:, :2], axis=0, return_inverse=True)
    sentence, feature, doc = sentence.ravel(), pairs[:, 2], place[:, 0]
    plain = np.array([r.sentences for r in rows]) - np.bincount(doc, minlength=len(rows))

    def slope(x: np.ndarray) -> np.ndarray:
        weights, bias = x[:-1], x[-1]
        z = bias + np.bincount(sentence, weights[feature], len(doc))
        # The sum of -log(1 - chance) over a document's sentences; the document's chance is 1 - exp(-total).
        total = np.bincount(doc, np.logaddexp(0, z), len(rows)) + plain * np.logaddexp(0, bias)
        by_total = np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        by_z = by_total[doc] / (1 + np.exp(-z))
        by_bias = by_z.sum() + (by_total * plain).sum() / (1 + np.exp(-bias))
        return np.append(np.bincount(feature, by_z[sentence], len(weights)) + 0.05 * weights, by_bias)

    x = minimise(slope, np.append(np.ones(len(features)), -6.0))
    return SentenceModel(features, x[:-1], float(x[-1]))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Each document's chance of being toxic, and the sentences that offend.

    Returns doc_id, score (0 to 1) and offending (the sentences with a chance of
    ``OFFENDS`` or more, in order). Null and empty texts have no sentence and
    score 0. Rows without a doc_id are scored like others.
    """
    def run(batches):
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                words = words_of(part)
                sentence, begins = _sentences(words)
                word, feature = _known(words, model.features)
                z = model.bias + np.bincount(sentence[word], model.weights[feature], len(begins))
                doc = words.doc[begins]
                score = -np.expm1(-np.bincount(doc, np.logaddexp(0, z), len(part)))
                offending = [[] for _ in range(len(part))]
                last = np.append(begins[1:], len(words.end)) - 1
                for s in np.flatnonzero(z >= np.log(OFFENDS / (1 - OFFENDS))):
                    offending[doc[s]].append(words.raw[words.start[begins[s]]:words.end[last[s]]].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(score), pa.array(offending, pa.list_(pa.string()))],
                    ["doc_id", "score", "offending"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {doc_id}, score double, offending array<string>")


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, with the sentences that offend; a third of the labels is held out."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", in_test_third().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")
