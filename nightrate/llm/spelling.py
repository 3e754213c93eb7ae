"""Spelling variants grouped under their most frequent form.

Two words are near if they differ by one inserted, deleted or replaced letter.
Of a word cut in two, one half is then unchanged in the other word. So words meet
in cells by their halves, and each cell answers its words' searches from a
bidirectional FM-index: it matches one half exactly, from the middle to the
word's edge, and goes on across the other half with one error.

Cells hold about as many words as ``CELL_ROWS``. A half that more words share is
dealt to several cells, all of which its words search.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, sorted_groups, stored

#: Runs of A-Z, a-z and U+00C0 to U+00FF in lower-cased UTF-8, and a byte that is in none.
RUN, BREAK = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+"), re.compile(rb"[\x00-@]")
SLICE_BYTES = 1_000_000
COUNTED_AT_ONCE = 100_000

CELL_ROWS = 20_000
MOST_PARTITIONS = 10_000
SEARCHED_AT_ONCE = 1024
DELIMITER = "\0"
LEFT, RIGHT = 0, 1
#: What a search keeps: its word, the next character to match, edits left, and its intervals in the two suffix orders.
WORD, AT, EDITS, HERE, SIZE, THERE = range(6)


def runs_of(text: bytes) -> Iterator[list[bytes]]:
    """The runs of letters in UTF-8 text, A-Z lower-cased, some at a time."""
    text, at = text.lower(), 0
    while at < len(text):
        cut = BREAK.search(text, at + SLICE_BYTES)
        upto = cut.start() if cut else len(text)
        yield RUN.findall(text, at, upto)
        at = upto


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n: how often each run of letters occurs in the column text.

    Letters are A-Z, which are lower-cased, a-z and U+00C0 to U+00FF. Words with
    fewer than ``min_length`` letters or ``min_count`` occurrences are left out.
    Null texts have no words; repeated rows count each.
    """
    def run(batches):
        def counted():
            words = [(w, n) for w, n in ((w.decode(), n) for w, n in counts.items()) if len(w) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch.column("text").drop_null().cast(pa.binary()):
                for words in runs_of(text.as_py()):
                    counts.update(words)
                    if len(counts) > COUNTED_AT_ONCE:
                        yield counted()
        yield counted()

    return map_batches(docs.select("text"), run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places ordered by the ``depth`` characters from each on, round the end; each step doubles the characters looked at."""
    rank, width = codes.astype(np.int64), 1
    while width < depth:
        _, rank = np.unique(rank * (len(rank) + 1) + np.roll(rank, -width), return_inverse=True)
        width *= 2
    return np.argsort(rank, kind="stable")


class WordIndex:
    """A bidirectional FM-index of words with a delimiter around each.

    Memory is about eight bytes for each letter of the text and of the alphabet.
    """

    def __init__(self, words: list[str], other_letters: str = ""):
        text = DELIMITER + DELIMITER.join(words) + DELIMITER
        self.alphabet = np.unique(self._points(text + other_letters))
        codes = self.codes(text)
        depth = max(map(len, words), default=0) + 3
        self.order = _suffix_order(codes, depth)
        self.starts = np.flatnonzero(codes == 0)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(self.alphabet)))[:-1]))
        # For each direction and place in the suffix order: how often each letter stands before the suffixes up to there.
        self.before = [self._occurrences(codes, self.order), self._occurrences(codes[::-1], _suffix_order(codes[::-1], depth))]

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), "<u4")

    def codes(self, text: str) -> np.ndarray:
        return np.searchsorted(self.alphabet, self._points(text))

    def _occurrences(self, codes: np.ndarray, order: np.ndarray) -> np.ndarray:
        table = np.zeros((len(codes) + 1, len(self.alphabet)), np.int32)
        table[np.arange(1, len(codes) + 1), codes[order - 1]] = 1
        return np.cumsum(table, axis=0, out=table)

    def _extend(self, states: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that stands next to a state's match, and the states that include it."""
        table = self.before[side]
        passed = table[states[:, HERE]]
        counts = table[states[:, HERE] + states[:, SIZE]] - passed
        source, letter = np.nonzero(counts)
        longer = states[source]
        longer[:, HERE] = self.first[letter] + passed[source, letter]
        longer[:, SIZE] = counts[source, letter]
        longer[:, THERE] += (np.cumsum(counts, axis=1) - counts)[source, letter]
        return longer, letter

    def _match(self, states: np.ndarray, side: int, pattern: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Extend states to one side by their patterns, up to the delimiter each ends with, using up to the edits they have left."""
        done = []
        while len(states):
            over = states[:, AT] == ends[states[:, WORD]]
            done.append(states[over])
            states = states[~over]
            expected = pattern[states[:, AT]]
            # Of equal letters in a row, the last one is deleted; an inserted letter stands before another one.
            shorter = states[(states[:, EDITS] > 0) & (expected != 0) & (expected != pattern[np.minimum(states[:, AT] + 1, len(pattern) - 1)])]
            longer, letter = self._extend(states, side)
            expected = pattern[longer[:, AT]]
            edited = (letter != expected) & (letter != 0) & (longer[:, EDITS] > 0)
            matched, replaced, inserted = longer[letter == expected], longer[edited & (expected != 0)], longer[edited]
            for changed in (shorter, replaced, inserted):
                changed[:, EDITS] -= 1
            for passed in (matched, replaced, shorter):
                passed[:, AT] += 1
            states = np.concatenate((matched, replaced, inserted, shorter))
        return np.concatenate(done) if done else states

    def near(self, words: list[str], halves: list[int], side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``words`` and in the index that differ by one edit outside the word's first
        (``side`` LEFT) or last (RIGHT) letters, whose numbers are in ``halves``."""
        if side == RIGHT:
            words = [w[::-1] for w in words]
        exact = [w[:half][::-1] + DELIMITER for w, half in zip(words, halves)]
        rest = [w[half:] + DELIMITER for w, half in zip(words, halves)]
        states = np.zeros((len(words), 6), np.int64)
        states[:, WORD], states[:, SIZE] = np.arange(len(words)), len(self.order)
        for direction, parts, edits in ((side, exact, 0), (1 - side, rest, 1)):
            ends = np.cumsum([len(x) for x in parts])
            states[:, AT], states[:, EDITS] = (ends - [len(x) for x in parts])[states[:, WORD]], edits
            states = self._match(states, direction, self.codes("".join(parts)), ends)
            states[:, [HERE, THERE]] = states[:, [THERE, HERE]]
        states = states[states[:, EDITS] == 0]
        # The last step went to the other side and the columns were swapped after it.
        near = np.searchsorted(self.starts, self.order[states[:, THERE if side == RIGHT else HERE]])
        words = near < len(self.starts) - 1  # between the last delimiter and the first, there is none
        return states[words, WORD], near[words]


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cell, the near words of those that ask, with the near words' counts."""
    for cell in sorted_groups(batches, "cell"):
        known = cell.filter(cell.column("known")).group_by("word").aggregate([("n", "max")])
        index = WordIndex(known.column("word").to_pylist(), "".join(set("".join(cell.column("word").to_pylist()))))
        for side in (LEFT, RIGHT):
            asking = cell.filter(pa.compute.and_(cell.column("asks"), pa.compute.equal(cell.column("side"), side)))
            for at in range(0, len(asking), SEARCHED_AT_ONCE):
                some = asking.slice(at, SEARCHED_AT_ONCE)
                word, near = index.near(some.column("word").to_pylist(), some.column("half").to_pylist(), side)
                found = known.take(pa.array(near))
                yield from pa.table([some.column("word").take(pa.array(word)), found.column("word"), found.column("n_max"), pa.array(np.full(len(word), side, np.int32))],
                                    ["word", "near", "near_n", "side"]).combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of ``words`` (word, n; each word once) that differ by one letter."""
    size = F.length("word")
    # A near word is one letter longer or shorter at most, which moves its middle.
    halves = [F.struct(F.lit(side).alias("side"), length.cast("int").alias("half"), (length == own).alias("asks"))
              for side, own, lengths in ((LEFT, F.floor(size / 2), (F.floor((size - 1) / 2), F.floor((size + 1) / 2))),
                                         (RIGHT, F.ceil(size / 2), (F.ceil((size - 1) / 2), F.ceil((size + 1) / 2))))
              for length in lengths]
    part = F.when(F.col("side") == LEFT, F.substring("word", F.lit(1), F.col("half"))).otherwise(F.substring("word", size - F.col("half") + 1, F.col("half")))
    rows = words.select("word", "n", F.inline(F.array(*halves))).withColumn("key", F.xxhash64("side", part))
    cells = max(1, -(-4 * words.count() // CELL_ROWS))
    shared = rows.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > CELL_ROWS).select("key", F.ceil(F.col("rows") / CELL_ROWS).alias("blocks"))
    dealt = (rows.join(shared, "key", "left").withColumn("own", F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))))
             .withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).otherwise(F.array("own"))))
             .select(F.when(F.col("blocks").isNull(), F.pmod("key", F.lit(cells))).otherwise(F.xxhash64("key", "block")).alias("cell"),
                     "word", "n", "side", "half", "asks", (F.col("block") == F.col("own")).alias("known")))
    dealt = dealt.repartition(min(cells, MOST_PARTITIONS), "cell").sortWithinPartitions("cell")
    pairs = map_batches(dealt, _search_cells, "word string, near string, near_n long, side int")
    # A letter inserted or deleted at the middle leaves both halves; such pairs count where the first half is matched.
    both = (F.col("side") == RIGHT) & F.startswith("near", F.substring("word", F.lit(1), F.floor(size / 2).cast("int")))
    return pairs.where(~both).drop("side")


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following form from word to word ends; each step doubles the distance covered."""
    roots = stored(forms.select("word", F.coalesce("form", "word").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        onward = roots.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")),
                       "spelling-roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """The more frequent spelling that each word is probably a variant of.

    ``words`` has word and n, each word once. A word's form is its most frequent
    near word (of equal ones, the first in code-point order), if that is at least
    ``dominance`` times as frequent. Returns word, form (null if there is none),
    root (where following forms ends; the word itself if it has none), n, n_near
    (its near words) and form_n. Null words are left out; ``dominance`` must be
    more than 1.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long")), "spelling-words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    dominant = -F.col("best.rank") >= F.col("n") * dominance
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return forms.join(_last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
