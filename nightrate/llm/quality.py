"""Document quality from good and bad lines, labelled by a linear-chain conditional random field.

A line's label depends on its own features, on those of the lines before and
after it, and on its neighbours' labels. Only documents have known labels, so
those of the lines are hidden: training takes turns between working out the
line labels, such that all of a good document is good and most of a bad one is
bad (posterior regularisation; Ganchev et al., 2010), and fitting the field to
them. Scoring runs the forward-backward algorithm over all lines of a document.
The marginal chances of good lines, weighted by line length, add up to the
document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, read_documents
from nightrate.llm.training import in_test_third, labelled_sample, minimise
from nightrate.llm.words import chunks, words_of

MAX_TRAINING_DOCS = 4_000
#: Training cuts longer documents into chains of so many lines; scoring doesn't.
TRAINING_CHAIN = 32
#: Share of a bad training document's length that is bad, at least.
MAJORITY = 0.9
#: How often line labels are worked out anew.
ROUNDS = 4
NEWLINE = 0x0A

#: Bytes whose share in a line is a feature.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small letters": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789",
    "sentence marks": b".,;:'\"", "shouts": b"!?", "dividers": b"|/\\<>{}[]()_=", "symbols": b"#$%&*+@^~`-",
}


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length in bytes, and where each text's lines begin (one more at the end).

    Besides the shares of ``KINDS``: a constant, the logarithm of the length, the
    mean word length, and the shares of words that repeat the one before or any
    earlier one of the line. An empty text has one empty line.
    """
    words = words_of(texts)
    breaks = words.raw == NEWLINE
    breaks[words.stop] = True
    stops = np.flatnonzero(breaks)
    starts = np.concatenate(([0], stops[:-1] + 1)) if len(stops) else stops
    size = (stops - starts).astype(float)

    def per_line(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (sums[stops] - sums[starts]).astype(float)

    line = np.searchsorted(stops, words.start)
    n_words = np.bincount(line, minlength=len(stops))
    order = np.lexsort((words.hash, line))
    again = (line[order][1:] == line[order][:-1]) & (words.hash[order][1:] == words.hash[order][:-1])
    repeats = np.bincount(line[order][1:][again], minlength=len(stops))
    stutters = np.bincount(line[1:][(line[1:] == line[:-1]) & (words.hash[1:] == words.hash[:-1])], minlength=len(stops))
    columns = [np.ones(len(stops)), np.log1p(size) / 5, size / np.maximum(n_words, 1) / 10,
               repeats / np.maximum(n_words, 1), stutters / np.maximum(n_words, 1)]
    kinds = np.zeros(256, np.uint8)
    for k, members in enumerate(KINDS.values(), 1):
        kinds[list(members)] = k
    kind = kinds[words.raw]
    columns += [per_line(kind == k) / np.maximum(size, 1) for k in range(1, len(KINDS) + 1)]
    first = np.concatenate(([0], np.searchsorted(stops, words.stop) + 1))
    return np.minimum(np.stack(columns, axis=1), 3), size, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, zeros at a text's ends."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack((features, before, after))


def chain_marginals(node: np.ndarray, transition: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once, longest first.

    ``node`` is each line's score for being good (bad has 0), ``transition`` the
    2 x 2 scores of neighbouring labels (bad, good). Returns each line's chance
    to be good, and the expected number of each transition.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), side="left")  # chains with more than t lines
    score = np.stack((np.zeros(len(node)), node), axis=1)
    score -= score.max(axis=1, keepdims=True)
    potential, weight = np.exp(score), np.exp(transition - transition.max())
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    for t in range(steps):
        at = start[:active[t]] + t
        now = potential[at] * (forward[at - 1] @ weight) if t else potential[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = start[:active[t]] + t
        next_ = potential[at] * backward[at]
        back = next_ @ weight.T
        both = forward[at - 1][:, :, None] * weight * next_[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


@dataclass
class LineModel:
    weights: np.ndarray      # of a line's features and its neighbours'
    transition: np.ndarray   # 2 x 2


@dataclass
class TrainingLines:
    """All lines of the training documents with one label, in chains."""
    good: bool
    features: np.ndarray
    first: np.ndarray    # where chains begin, one more at the end
    doc: np.ndarray      # of each line, from 0
    share: np.ndarray    # of each line in its document's length
    weight: float        # of a line in the fit

    def hidden_labels(self, node: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``chain_marginals`` closest to the given scores under which enough of each document has its label."""
        if self.good:
            return np.ones(len(node)), np.array([[0, 0], [0, len(node) - len(self.first) + 1]])
        push = self.share * np.bincount(self.doc)[self.doc]

        def pushed(strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return chain_marginals(node - strength[self.doc] * push, transition, self.first)

        def holds(strength: np.ndarray) -> np.ndarray:
            return np.bincount(self.doc, self.share * (1 - pushed(strength)[0])) >= MAJORITY

        low, high = np.zeros(self.doc[-1] + 1), np.full(self.doc[-1] + 1, 64.0)
        high[holds(low)] = 0
        for _ in range(14):
            middle = (low + high) / 2
            enough = holds(middle)
            low, high = np.where(enough, low, middle), np.where(enough, middle, high)
        return pushed(high)


def fit_lines(groups: list[TrainingLines]) -> LineModel:
    width = groups[0].features.shape[1]

    def fitted(start: np.ndarray, targets: list[tuple[np.ndarray, np.ndarray]], free: np.ndarray, steps: int) -> np.ndarray:
        def slope(w: np.ndarray) -> np.ndarray:
            out = 1e-4 * w
            for group, (wanted, pairs) in zip(groups, targets):
                chance, expected = chain_marginals(group.features @ w[:width], w[width:].reshape(2, 2), group.first)
                out += group.weight * np.append((chance - wanted) @ group.features, (expected - pairs).ravel())
            return out * free
        return minimise(slope, start, steps)

    # Each line by its own features first: with its neighbours', a good line in a bad document would pass for bad.
    everything = np.ones(width + 4)
    w = fitted(np.zeros(width + 4), [(np.full(len(g.doc), float(g.good)), np.zeros((2, 2))) for g in groups],
               everything * (np.arange(width + 4) < width // 3), 150)
    for _ in range(ROUNDS):
        w = fitted(w, [g.hidden_labels(g.features @ w[:width], w[width:].reshape(2, 2)) for g in groups], everything, 60)
    return LineModel(w[:width], w[width:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LineModel:
    """Fit the field to the labels (column quality of ``labels``) of about ``max_docs`` documents.

    Both labels weigh the same. Without any labels, every line is as likely good as bad. Repeated rows count
    as often as they occur.
    """
    def run(batches):
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                features, size, first = line_features(part)
                rows = np.column_stack((features, size + 1)).astype(np.float32)
                lines = [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(part)), pa.array(lines, pa.binary())], ["label", "lines"])

    rows = map_batches(labelled_sample(docs, labels, "quality", max_docs), run, "label int, lines binary").collect()
    width = 5 + len(KINDS)
    groups = []
    for good in (False, True):
        lines = [np.frombuffer(r.lines, np.float32).reshape(-1, width + 1) for r in rows if (r.label > 0) == good]
        if lines:
            table = np.concatenate(lines).astype(float)
            first = np.concatenate(([0], np.cumsum([len(x) for x in lines])))
            doc = np.repeat(np.arange(len(lines)), np.diff(first))
            chains = np.concatenate([np.arange(a, b, TRAINING_CHAIN) for a, b in zip(first[:-1], first[1:])] + [first[-1:]])
            size = table[:, -1]
            groups.append(TrainingLines(good, with_neighbours(table[:, :-1], first), chains, doc,
                                        size / np.bincount(doc, size)[doc], 1 / len(table)))
    return fit_lines(groups) if groups else LineModel(np.zeros(3 * width), np.zeros((2, 2)))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Each document's quality and its lines' labels.

    Returns doc_id, score (0 to 1, higher is better) and bad_lines (numbers of
    the lines that are rather bad than good, from 0). A null text counts as
    empty; an empty text is one empty line. Repeated rows are scored alike.
    """
    def run(batches):
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                features, size, first = line_features(part)
                chance, _ = chain_marginals(with_neighbours(features, first) @ model.weights, model.transition, first)
                total = np.add.reduceat(size + 1, first[:-1])
                score = np.add.reduceat((size + 1) * chance, first[:-1]) / total
                bad = np.flatnonzero(chance < 0.5)
                cuts = np.searchsorted(bad, first)
                doc = np.searchsorted(first, bad, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array(np.clip(score, 0, 1)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bad - first[doc], pa.int64()))],
                    ["doc_id", "score", "bad_lines"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {doc_id}, score double, bad_lines array<long>")


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, with their bad lines; a third of the labels is held out."""
    docs = read_documents(spark, sf_dir)
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", in_test_third().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "bad_lines")
