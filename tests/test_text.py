"""TF-IDF against a direct Python computation over the raw listings."""

import math
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from conftest import sf_dir
from nightrate.plans import text_jobs

MISSING = {"NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null"}


def _price(text):
    if text is None:
        return None
    t = re.sub(r"[$,€]", "", text).strip()
    if t == "" or t in MISSING or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _clean(text):
    t = (text or "").lower()
    t = "".join(ch for ch in t if ch == "_" or ch.isspace() or unicodedata.category(ch)[0] in "LN")
    return "".join(ch for ch in t if unicodedata.category(ch) != "Nd")


def brute_force_tfidf(data_dir, top_k=100):
    rows = pq.read_table(f"{data_dir}/listings.parquet", columns=["id", "price", "description"]).to_pylist()
    docs = {r["id"]: re.findall(r"[^\W]{2,}", _clean(r["description"]))
            for r in rows if (_price(r["price"]) is not None and _price(r["price"]) < 200)}
    total = Counter(t for toks in docs.values() for t in toks)
    vocab = sorted(total, key=lambda t: (-total[t], t))[:top_k]
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    out = {}
    for i, toks in docs.items():
        tf = Counter(t for t in toks if t in vocab)
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            out[(i, t)] = v / norm
    return out


def test_tfidf_matches_direct_computation(spark):
    data = sf_dir("sf0.001")
    want = brute_force_tfidf(data)
    got = {(r.id, r.term): r.weight for r in text_jobs.description_tfidf_job(spark, data).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_dense_features_have_unit_norm(spark):
    data = sf_dir("sf0.001")
    rows = text_jobs.description_text_features_job(spark, data).collect()
    norms = Counter()
    for r in rows:
        norms[r.id] += r.weight * r.weight
    assert all(abs(v - 1) < 1e-9 or v == 0 for v in norms.values())
    wide = text_jobs.listing_text_features_job(spark, data)
    assert wide.count() == len(norms)
