"""Feature-set comparisons, rankings and diagnostics of the price models, with few trees."""

from conftest import sf_dir

from nightrate import storage
from nightrate.operators.evaluation import best_feature_set, rank_features
from nightrate.operators.matrix import FEATURE_SETS
from nightrate.operators.models import BoostingSettings, ForestSettings
from nightrate.plans import model_jobs

BOOSTING, FOREST = BoostingSettings(n_trees=3, max_depth=3), ForestSettings(n_trees=3, max_depth=3)


def test_boosting_ablation_and_its_tables(spark, scratch_dir):
    rows = model_jobs.ablation_gradient_boosting_job(spark, sf_dir("sf0.001"), scratch_dir, BOOSTING).collect()
    assert sorted((r.set_order, r.feature_set, r.split) for r in rows) == [
        (i, name, split) for i, name in enumerate(FEATURE_SETS, 1) for split in ("test", "train")]
    mae = {(r.feature_set, r.split): r.mae for r in rows}
    side = lambda name: storage.read_latest(spark, f"ablation_gradient_boosting_{name}", scratch_dir).collect()
    best = side("best_set")[0]
    assert mae[best.feature_set, "test"] == min(v for (_, split), v in mae.items() if split == "test")
    curves = {(r.feature_set, r.split): r.mae for r in side("staged_mae") if r.round == 3}
    assert curves.keys() == mae.keys() and all(abs(curves[key] - mae[key]) < 1e-9 for key in mae)
    shares = [r.importance for r in sorted(side("importances"), key=lambda r: r["rank"])]
    assert shares == sorted(shares, reverse=True) and 0 < sum(shares) <= 1 + 1e-9


def test_first_set_wins_a_tie(spark):
    rows = [("A", 1, "test", 5, 3.0), ("B", 2, "test", 5, 2.0), ("C", 3, "test", 5, 2.0), ("A", 1, "train", 5, 0.0)]
    result = spark.createDataFrame(rows, "feature_set string, set_order int, split string, n long, mae double")
    assert best_feature_set(result, "any").first()["feature_set"] == "B"


def test_coefficients_rank_by_size(spark):
    ranked = rank_features([("a", 1.0), ("b", -3.0), ("c", 2.0)], 2, True, "coefficient", spark).collect()
    assert [(r.feature, r.coefficient) for r in sorted(ranked, key=lambda r: r["rank"])] == [("b", -3.0), ("c", 2.0)]


def test_diagnostics_of_three_models(spark, scratch_dir):
    rows = model_jobs.model_diagnostics_job(spark, sf_dir("sf0.001"), scratch_dir, BOOSTING, FOREST).collect()
    assert len({(r.model, r.split) for r in rows}) == len(rows) == 6
    assert all(r.lo <= r.hi and r.residual_std >= 0 for r in rows)
    # Least squares with an intercept has no mean error on the rows it was fitted on.
    assert all(abs(r.residual_mean) < 1e-6 for r in rows if (r.model, r.split) == ("linear_regression", "train"))
    bins = storage.read_latest(spark, "model_error_histograms", scratch_dir)
    assert {r.model for r in bins.select("model").distinct().collect()} == {r.model for r in rows}
