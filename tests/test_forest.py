import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nightrate.operators import forest, models
from nightrate.operators.models import ForestSettings


def _rows(spark, n=600):
    """Made-up rows: two numbers, a rare indicator, and a third of the rows all alike."""
    a, b = (F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.abs(F.hash("id", F.lit(k))) % 1000 / 1000.0) for k in (1, 2))
    rare = (F.col("id") == 7).cast("double")
    return spark.range(0, n, numPartitions=3).select("id", array_to_vector(F.array(a, b, rare)).alias("features"), (100 + 20 * a * b + 5 * rare).alias("label"))


def test_trees_are_the_same_however_few_rows_a_task_may_have(spark, monkeypatch):
    rows = _rows(spark)
    whole = models.fit_forest(rows, ForestSettings(n_trees=4))
    monkeypatch.setattr(forest, "ROWS_PER_PART", 50)
    parts = models.fit_forest(rows, ForestSettings(n_trees=4))
    # Only the upper nodes are kept outside the table of parts, however deep the trees are.
    assert len(whole.model.top.child) == 4 < len(parts.model.top.child) < 600
    assert (parts.model.top.child < 0).any()  # the rows that are all alike
    want = {r.id: r.prediction for r in whole.predict(rows).collect()}
    got = {r.id: r.prediction for r in parts.predict(rows).collect()}
    assert len(got) == 600 and all(math.isclose(got[i], p, abs_tol=1e-9) for i, p in want.items())
    assert np.allclose(whole.model.featureImportances.toArray(), parts.model.featureImportances.toArray())


def test_forest_of_one_row_predicts_it(spark):
    row = _rows(spark, 1)
    model = models.fit_forest(row, ForestSettings(n_trees=5))
    assert math.isclose(model.predict(row).first().prediction, row.first().label)


def test_splits_of_few_rows_gain_as_much_as_those_from_sums(spark):
    random = np.random.default_rng(4)
    bins = forest.Bins([np.arange(1.0, 6.0), np.array([0.5]), np.arange(1.0, 4.0)])
    rows = np.stack([random.integers(0, size, (40, 5)) for size in bins.sizes], axis=2).astype(np.uint8)
    times, labels = random.integers(1, 4, (40, 5)).astype(float), random.normal(size=(40, 5))
    sums = bins.sums(bins.codes(rows.reshape(-1, 3)), np.repeat(np.arange(40), 5), [times.ravel(), (times * labels).ravel()], 40)
    feature, last_left, gain = forest.best_splits_of_few(rows, times, times * labels)
    assert np.allclose(gain, bins.best_splits(sums)[2])
    for node in range(40):
        left = rows[node, :, feature[node]] <= last_left[node]
        error = sum(t @ (y - t @ y / t.sum()) ** 2 for t, y in ((times[node, side], labels[node, side]) for side in (left, ~left)))
        all_of_it = times[node] @ (labels[node] - times[node] @ labels[node] / times[node].sum()) ** 2
        assert math.isclose(all_of_it - error, gain[node])


def test_trees_fit_their_rows_when_grown_to_full_depth():
    random = np.random.default_rng(5)
    bins = forest.Bins([np.arange(0.5, 31.0)] * 3)
    rows = np.unique(random.integers(0, 32, (500, 3)), axis=0).astype(np.uint8)
    labels = random.normal(size=len(rows))
    tree, _ = forest.grow(bins, rows, labels, np.ones(len(rows), np.uint8), 30)
    assert np.allclose(tree.value[tree.leaf_of(rows)], labels)
