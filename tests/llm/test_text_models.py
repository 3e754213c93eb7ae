import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightrate.llm import bpe, language, lm_scoring, ppm, quality, toxicity
from rows import SCHEMA, documents, words_of


def test_token_ids_and_decoded_text_equal_the_librarys():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    theirs, ours = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer(bpe.tokenizer_definition(path))
    rng = random.Random(2)
    letters = "aaabcdeéÉΣσςİı̀e'stllvemd 019٣½\t\n\x1c\x85\xa0!?<|endoftext|>😀日한​\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", " ", "a" * 5000, "<|endoftext|>x<|startoftext|>", "I'LL we'Ve ΣΑΣ"] + [r[1] or "" for r in documents()]
    for text, wanted in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids
        assert ours.decode(ids).decode() == theirs.decode(wanted.ids, skip_special_tokens=False)


def test_encoded_texts_keep_other_columns(spark):
    rows = [(1, "Hello", "x"), (2, None, None), (None, "", "y")]
    got = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), bpe.tokenizer_definition()).collect()
    assert [r.n_tokens for r in got] == [1, 0, 0] and got[0].decoded == "hello</w>" and got[1].decoded == ""


def test_byte_chances_add_up_to_one():
    data = b"abracadabra abracadabra"
    nodes = np.array([int.from_bytes(data[k:k + 5], "big") for k in range(len(data) - 4)])
    full = ppm.totals(nodes, np.ones(len(nodes), np.int64))
    levels = ppm.build_levels([ppm.totals(ppm.tail(full[0], k), full[1]) for k in range(ppm.ORDER + 1)])
    for context in (b"abra", b"zzra", b"zzzz", b"dabr"):
        wanted = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)])
        assert (10 ** ppm.log10_chances(levels, wanted)).sum() == pytest.approx(1)


def test_word_model_matches_brute_force(spark):
    rows = documents()
    got = lm_scoring.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 == 2).collect()
    rows = [r for r in rows if r[0] is not None]
    counts = Counter(w for r in rows if r[0] % 7 != 2 for w in [*words_of(r[1]), None])
    total = sum(counts.values())
    texts = {r[0]: [*words_of(r[1]), None] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def labelled(spark, good, bad, n=300):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["stone", "river", "walks", "light", "under", "morning"]) for _ in range(8)) + "."
    rows = [(k, "\n".join([plain(), bad(plain()) if k % 3 == 0 else good(plain()), plain()]), k % 3 == 0) for k in range(n)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(n, None), (n + 1, "")], "doc_id long, text string")
    return docs, {k: b for k, _, b in rows}


def test_toxicity_finds_documents_and_sentences(spark):
    docs, toxic = labelled(spark, str, lambda s: "you grumblish " + s)  # an invented insult
    labels = spark.createDataFrame([(k, int(v)) for k, v in toxic.items()] + [(999, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((got[k].score >= 0.7) == v for k, v in toxic.items()) and got[300].score == got[301].score == 0
    assert all(len(got[k].offending) == 1 and "grumblish" in got[k].offending[0] for k, v in toxic.items() if v)


def test_quality_finds_bad_documents(spark):
    docs, bad = labelled(spark, str, lambda s: "\n".join([s.upper().replace(" ", "!! ")] * 8))
    labels = spark.createDataFrame([(k, int(not v)) for k, v in bad.items()], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(got) == 302 and np.mean([(got[k].score < 0.5) == v for k, v in bad.items()]) > 0.98
    # The plain lines around a bad passage are good ones.
    assert np.mean([got[k].bad_lines == list(range(1, 9)) for k, v in bad.items() if v]) > 0.95


def test_only_the_bad_half_of_a_document_is_bad(spark):
    """Made-up documents; the first or last half of some is shouted."""
    docs, bad = labelled(spark, str, lambda s: "\n".join([s.upper().replace(" ", "!! ")] * 8))
    model = quality.fit_quality(docs, spark.createDataFrame([(k, int(not v)) for k, v in bad.items()], "doc_id long, quality int"))
    plain, loud = ["stone river walks under light."] * 6, ["STONE!! RIVER!! WALKS!! UNDER!! LIGHT."] * 6
    halves = spark.createDataFrame([(1, "\n".join(plain + loud), "a"), (2, "\n".join(loud + plain), "b")] * 2, "doc_id long, text string, score string")
    assert [(r.doc_id, r.bad_lines) for r in quality.score_quality(halves, model).collect()] == [(1, [*range(6, 12)]), (2, [*range(6)])] * 2


def test_line_chances_match_all_labellings():
    node, transition = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.4, -0.2], [0.1, 0.9]])
    got, _ = quality.chain_marginals(node, transition, np.array([0, 3, 4]))
    weight = {}
    for code in range(8):
        y = [code >> k & 1 for k in range(3)]
        weight[code] = math.exp(sum(node[k] * y[k] for k in range(3)) + sum(transition[a, b] for a, b in zip(y, y[1:])))
    for k in range(3):
        assert got[k] == pytest.approx(sum(w for c, w in weight.items() if c >> k & 1) / sum(weight.values()))
    assert got[3] == pytest.approx(1 / (1 + math.exp(-0.3)))


def test_languages(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    got = {r.doc_id: r.language for r in language.document_languages(docs).collect()}
    known = [(r[0], r[2]) for r in documents() if r[0] is not None and r[1] and len(r[1]) > 50 and r[2] and r[1][0] != "x"]
    assert np.mean([got[i] == lang for i, lang in known]) > 0.95
    assert language.document_languages(docs.limit(0)).count() == 0


def test_any_suffix_is_evidence(spark):
    """Made-up pages: .at goes with the first language and .br with the second; two pages hold no text to tell by."""
    docs = spark.createDataFrame([(k, "abab baba abba " * 9 if k % 2 else "zyzy yzyz zyyz " * 9, "aa" if k % 2 else "zz") for k in range(40)],
                                 "doc_id long, text string, lang string")
    pages = docs.selectExpr("doc_id as id", "text", "if(lang = 'aa', 'at', 'br') as suffix").union(
        spark.createDataFrame([(100, "", "at"), (101, "", "br")], "id long, text string, suffix string"))
    rows = pages.selectExpr("id", "text", "cast(null as string) as declared", "suffix", "concat('host', id) as host", "concat('site', id) as site")
    got = {r.id: r.language for r in language.identify_languages(rows, language.fit_text_model(docs)).collect()}
    assert (got[100], got[101]) == ("aa", "zz")


def test_every_language_is_known(spark):
    """Made-up languages, each in letters of its own; the last ones are rare."""
    rng = np.random.default_rng(4)
    rows = []
    for k in range(230):
        letters = [chr(0x4E00 + 12 * k + j) for j in range(12)]
        for _ in range(3 if k < 200 else 2):
            rows.append((len(rows), " ".join("".join(rng.choice(letters, 4)) for _ in range(60)), f"l{k:03}", "src0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.language for r in language.document_languages(docs).collect()}
    assert [got[r[0]] for r in rows] == [r[2] for r in rows]
