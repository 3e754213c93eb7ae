import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nightrate.operators import boosting, models
from nightrate.operators.models import BoostingSettings


def _rows(spark, n=900):
    """Made-up rows: two numbers and a rare indicator."""
    a, b = (F.abs(F.hash("id", F.lit(k))) % 1000 / 1000.0 for k in (1, 2))
    rare = (F.col("id") % 50 == 7).cast("double")
    return spark.range(0, n, numPartitions=3).select("id", array_to_vector(F.array(a, b, rare)).alias("features"), (100 + 20 * a * b + 5 * rare).alias("label"))


def test_trees_are_the_same_however_few_rows_a_task_may_have(spark, monkeypatch):
    rows, settings = _rows(spark), BoostingSettings(n_trees=5, max_depth=3)
    monkeypatch.setattr(boosting, "ROUNDS_IN_A_ROW", 2)
    whole = models.fit_boosting(rows, settings).model
    monkeypatch.setattr(boosting, "ROWS_PER_PART", 300)
    parts = models.fit_boosting(rows, settings).model
    assert whole.toDebugString.split("\n")[1:] == parts.toDebugString.split("\n")[1:]
    assert whole.getNumTrees == 5 and np.isclose(whole.featureImportances.toArray().sum(), 1)


def test_more_rounds_need_no_more_jobs_if_one_task_has_all_rows(spark):
    rows, jobs = _rows(spark), []
    for n_trees in (2, 12):
        group = f"boosting with {n_trees} trees"
        spark.sparkContext.setJobGroup(group, group)
        models.fit_boosting(rows, BoostingSettings(n_trees=n_trees))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_a_tree_of_full_rate_predicts_the_mean_of_its_leaves(spark):
    rows = _rows(spark).withColumn("label", F.when(F.col("id") % 50 == 7, 8.0).otherwise(2.0))
    model = models.fit_boosting(rows, BoostingSettings(n_trees=1, max_depth=1, subsample=1.0))
    assert model.predict(rows).agg(F.max(F.abs(F.col("prediction") - F.col("label")))).first()[0] < 1e-5
