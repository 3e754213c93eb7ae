import hashlib
import re

import numpy as np
import pytest

from nightrate.llm import setsketch
from nightrate.llm.exact_copies import exact_copies, merge_runs
from nightrate.llm.near_copies import near_copies
from nightrate.llm.near_vectors import MISS, hash_plan, near_vectors
from rows import SCHEMA, documents, smallest_reachable, words_of


def test_exact_copies_match_brute_force(spark):
    rows = documents()
    normal = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows if r[0] is not None}
    got = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(20)).collect()
    assert len(got) == len(rows) - 1
    for r in got:
        same = [i for i, text in normal.items() if text == normal[r.doc_id]]
        assert r.keep_id == min(same) and r.kept == (r.doc_id == min(same))
        assert r.group_size == sum(1 for x in rows if x[0] in same)
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_runs_merge_in_order(spark):
    """Many runs with shared digests come out as one entry each, and Spark keeps the sort that merging needs."""
    runs = spark.range(0, 6000, 1, 30).selectExpr(
        "cast(id % 30 as int) as run", "sha2(cast(id % 700 as string), 256) as text_sha256", "id % 7 as second_hash", "id as keep_id", "1L as group_size")
    merged = merge_runs(runs, 30, fan_in=3)
    assert "Sort [" in merged._jdf.queryExecution().optimizedPlan().toString()
    got = {r.text_sha256: (r.keep_id, r.group_size) for r in merged.collect()}
    assert merged.count() == 700 and got == {
        hashlib.sha256(str(k).encode()).hexdigest(): (k, len(range(k, 6000, 700))) for k in range(700)}


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies_match_brute_force(spark, width):
    rows = documents()
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    sets.pop(None)
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = smallest_reachable(ids, links)
    got = near_copies(spark.createDataFrame(rows, SCHEMA), width).collect()
    assert len(got) == len(rows) - 1 and len(links) > 20
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), wanted[r.doc_id], wanted[r.doc_id] == r.doc_id)


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = x[:2000], x[1000:]
    sketches = setsketch.sketch(a), setsketch.sketch(b)
    assert (setsketch.merge(*sketches) == setsketch.sketch(x)).all()
    sizes = np.array([2000]), np.array([2000])
    assert setsketch.at_least(sketches[0], sketches[1][None], *sizes, 0.2).all()      # the similarity is a third
    assert not setsketch.at_least(sketches[0], sketches[1][None], *sizes, 0.5).any()


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    x = np.repeat(centres, 8, axis=0) + 0.1 * rng.standard_normal((320, 16))
    x[10] = x[11]
    rows = [(5 * k, v.tolist(), "label") for k, v in enumerate(x)]
    odd = [(1, None, None), (2, [0.0] * 16, None), (3, [float("nan")] * 16, None), (4, [1.0], None), (6, [None] * 16, None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    wanted = smallest_reachable(range(320), [(a, b) for a, b in zip(*np.nonzero(close)) if a < b])
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string")).collect()}
    assert len(got) == 325 and all(got[i].n_links == 0 and got[i].component_id == i for i in (1, 2, 3, 4, 6))
    for k in range(320):
        assert (got[5 * k].n_links, got[5 * k].component_id) == (close[k].sum() - 1, 5 * wanted[k])


@pytest.mark.parametrize("all_pairs", [True, False])
def test_links_in_a_dense_group_are_found(spark, monkeypatch, all_pairs):
    """Made-up vectors: a third of all rows are at about 0.8 to each other, and pairs at just over 0.95 hide among them."""
    if not all_pairs:
        monkeypatch.setattr("nightrate.llm.near_vectors.hash_plan", lambda count, similarity: hash_plan(1_000_000, similarity))
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    centre = unit(rng.standard_normal(64))
    dense = unit(centre * 2 + unit(rng.standard_normal((6000, 64))))
    side = rng.standard_normal((300, 64))
    side = unit(side - (side * dense[:300]).sum(axis=1, keepdims=True) * dense[:300])
    dense[300:600] = 0.951 * dense[:300] + np.sqrt(1 - 0.951**2) * side
    x = np.concatenate([dense, unit(rng.standard_normal((12000, 64)))])
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()}
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    assert close[np.arange(300), np.arange(300, 600)].all()
    assert [got[k].n_links for k in range(len(x))] == close.sum(axis=1).tolist()
    wanted = smallest_reachable(range(len(x)), [(int(a), int(b)) for a, b in zip(*np.nonzero(close)) if a < b])
    assert all(got[k].component_id == wanted[k] for k in range(len(x)))


@pytest.mark.parametrize("all_pairs", [True, False])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, all_pairs):
    if not all_pairs:
        monkeypatch.setattr("nightrate.llm.near_vectors.hash_plan", lambda count, similarity: (3, 30))
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [1.0, 0.0, 0.0]), (7, [1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (3, 3), 4: (3, 3), 5: (3, 3), 6: (3, 3), 7: (0, 7)}


def test_passes_keep_the_chance_of_a_lost_link_at_any_size():
    agree = 1 - np.arccos(0.95) / np.pi
    assert hash_plan(50_000, 0.95) == (0, 1)
    for count in (10**6, 10**8, 10**10):
        bits, passes = hash_plan(count, 0.95)
        assert bits > 0 and (1 - agree**bits) ** passes <= MISS


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies(empty).count() == 0 and near_copies(empty).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
