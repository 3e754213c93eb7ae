import numpy as np
import pytest

from nightrate.llm import whitening
from nightrate.llm.whitening import rank_one_update, whiten

SCHEMA = "vec_id long, embedding array<float>, label string, x string"


def test_updates_equal_full_decompositions():
    rng = np.random.default_rng(1)
    for width in (1, 2, 9):
        whole, values, vectors = np.zeros((width, width)), np.zeros(width), np.eye(width)
        # Equal eigenvalues, repeated directions and single axes make the update skip or turn eigenvectors.
        steps = [*rng.standard_normal((12, width)), *np.eye(width), *np.eye(width), np.ones(width), np.ones(width), 1e-9 * np.ones(width)]
        for v in steps:
            whole += np.outer(v, v)
            values, vectors = rank_one_update(values, vectors, v)
            assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-12 * values[-1])
            assert np.allclose(vectors.T @ vectors, np.eye(width), atol=1e-12) and (np.diff(values) >= 0).all()


@pytest.mark.parametrize("fan_in", [2, 16])
def test_whitening_equals_one_decomposition(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(2)
    v = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1] @ np.linalg.qr(rng.standard_normal((6, 6)))[0]).astype(np.float32)
    rows = [(k, x.tolist(), "clash", "clash") for k, x in enumerate(v)]
    odd = [(900, None, None, None), (901, [None] * 6, None, None), (902, [float("nan")] * 6, None, None), (903, [float("inf")] * 6, None, None)]
    repeated = [(904, rows[0][1], None, None), rows[1], (None, rows[2][1], None, None)]
    got = whiten(spark.createDataFrame(rows + odd + repeated, SCHEMA).repartition(7)).collect()
    assert len(got) == 303
    x = np.unique(np.floor(v.astype(float) * 256).astype(int), axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    best = vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = {r.vec_id: r for r in got}
    white = np.array([own[k].whitened for k in range(300)])
    wanted = (np.floor(v.astype(float) * 256) - x.mean(axis=0)) @ best
    assert np.allclose(white * np.sign((white * wanted).sum(axis=0)), wanted, atol=1e-9)  # either sign, the same for all rows
    for k in (0, 7):
        mine = [int(c) for c in np.floor(v[k].astype(float) * 256)]
        assert own[k].deviation == sum((len(x) * c - int(s)) ** 2 for c, s in zip(mine, x.sum(axis=0)))
    assert own[0].n == len(x) and own[904].whitened == own[0].whitened
    assert np.allclose(own[0].explained, values[::-1][:4] / values.sum(), rtol=1e-10) and own[0].identity_error < 1e-9


def test_few_vectors_huge_entries_and_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [1e30, 1.0, 2.0]), (4, [-1e30, 1.0, 2.0]), (5, []), (6, [2.0])]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got.keys() == {1, 2, 3, 4, 6}
    assert got[1].whitened[1] is None and abs(abs(got[1].whitened[0]) - 1) < 1e-12 and got[1].whitened[0] == -got[2].whitened[0]
    assert got[1].deviation == 512**2 and got[3].deviation is None and got[6].whitened == [None]


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
