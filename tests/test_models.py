"""Model checks on small made-up matrices."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T
from pyspark.sql import functions as F

from nightrate.operators import models
from nightrate.operators.models import BoostingSettings, ForestSettings, PriceModel


def _matrix(spark, n=120, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 1)
        level = i % 3
        ind = [1.0 if level == k else 0.0 for k in range(3)]
        # The three indicators sum to 1 (collinear with the intercept) and
        # the last column duplicates the first.
        x = [a, b] + ind + [a]
        y = 3 * a - 2 * b + 5 * ind[1] + rnd.gauss(0, 0.1) + 50
        rows.append((i, "test" if i % 5 == 0 else "train", y, Vectors.dense(x)))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("split", T.StringType()),
                           T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema)


def test_least_squares_matches_numpy(spark):
    df = _matrix(spark)
    train = df.where("split = 'train'")
    model = models.fit_linear(train)
    got = {r.id: r.prediction for r in model.predict(df).collect()}
    rows = df.collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    tr = np.array([r.split == "train" for r in rows])
    mx, my = x[tr].mean(0), y[tr].mean()
    beta = np.linalg.lstsq(x[tr] - mx, y[tr] - my, rcond=None)[0]
    want = (x - mx) @ beta + my
    assert max(abs(got[r.id] - w) for r, w in zip(rows, want)) < 1e-9
    resid = [got[r.id] - r.label for r in rows if r.split == "train"]
    assert abs(sum(resid)) < 1e-8


def test_saved_models_score_the_same(spark, scratch_dir):
    df = _matrix(spark)
    train = df.where("split = 'train'")
    for model in (models.fit_linear(train),
                  models.fit_forest(train, ForestSettings(n_trees=5, max_depth=4))):
        path = f"{scratch_dir}/{model.kind}"
        model.save(spark, path)
        again = PriceModel.load(spark, path)
        a = sorted((r.id, r.prediction) for r in model.predict(df).collect())
        b = sorted((r.id, r.prediction) for r in again.predict(df).collect())
        assert a == b


def test_boosting_curve_ends_at_final_mae(spark):
    df = _matrix(spark)
    train = df.where("split = 'train'")
    model = models.fit_boosting(train, BoostingSettings(n_trees=12))
    curve = models.staged_mae(model, train)
    pred = model.predict(train)
    mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert len(curve) == 12 and math.isclose(curve[-1], mae, abs_tol=1e-9)
    assert curve[-1] < curve[0]


def test_forest_predictions_within_label_range(spark):
    df = _matrix(spark)
    train = df.where("split = 'train'")
    model = models.fit_forest(train, ForestSettings(n_trees=10))
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    preds = [r.prediction for r in model.predict(df).collect()]
    assert all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)
    imp = model.model.featureImportances.toArray()
    assert math.isclose(imp.sum(), 1.0) and (imp >= 0).all()


@pytest.mark.parametrize("fit, estimator", [(models.fit_forest, "RandomForestRegressor"), (models.fit_boosting, "GBTRegressor")])
def test_rows_of_one_file_are_fitted_by_several_tasks(spark, monkeypatch, fit, estimator):
    number = F.col("id").cast("double")
    rows = spark.range(0, 25_000, numPartitions=1).select(array_to_vector(F.array(number)).alias("features"), number.alias("label"))
    tasks = []
    monkeypatch.setattr(getattr(models, estimator), "fit", lambda self, train: tasks.append(train.rdd.getNumPartitions()))
    fit(rows)
    fit(rows.limit(100).coalesce(1))
    assert tasks == [2, 1]


def test_least_squares_over_many_partitions(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((400, 3)) + [1, 20, -3]
    tall = spark.createDataFrame([(row.tolist(),) for row in x], "row array<double>").repartition(150)
    r = models._tsqr(tall, x.mean(axis=0))
    assert np.allclose(r.T @ r, (x - x.mean(axis=0)).T @ (x - x.mean(axis=0)))
