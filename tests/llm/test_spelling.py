import random
import re
from collections import Counter

import pytest

from nightrate.llm import spelling
from nightrate.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def brute(words):
    result = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        result[w] = (best if best and words[best] >= 2 * n else None, len(near))
    return result


@pytest.mark.parametrize("cell_rows", [50, 20_000])
def test_variants_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(spelling, "CELL_ROWS", cell_rows)  # few rows a cell: shared halves are dealt to several
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): rng.choice([1, 2, 3, 4, 6, 9, 20, 50]) for _ in range(900)}
    words |= {"aaaaaa": 3, "aaaaaaa": 9, "aaaaaaaa": 30, "b" * 3000: 5, "b" * 2999: 40, "ж🙂words": 3, "ж🙂word": 7}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([*words.items(), (None, 5)], "word string, n int")).collect()}
    wanted = brute(words)
    assert got.keys() == words.keys() and sum(form is not None for form, _ in wanted.values()) > 100
    for w, (form, n_near) in wanted.items():
        root = w
        while wanted[root][0]:
            root = wanted[root][0]
        assert got[w] == (w, form, root, words[w], n_near, words.get(form)), w


def test_words_are_counted_like_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_BYTES", 40)
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 3)
    # Made-up texts: letters beyond U+00FF and signs end words, only A-Z are lower-cased.
    texts = ["Straße STRASSE straße, Éclair éclair x×y÷z", "naïveĀnaïve 🙂naïve", None, "", "abcdefgh" * 30 + " end", "abc " * 50, "Naïve\0naïve"] * 2
    wanted = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), 2, 2).collect()}
    assert got == {w: n for w, n in wanted.items() if len(w) >= 2 and n >= 2}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string, word string")
    assert word_counts(empty).count() == 0 and spelling_variants(word_counts(empty)).count() == 0
