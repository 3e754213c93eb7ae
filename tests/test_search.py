"""The search of boosting settings goes on where it was stopped."""

import glob

import pytest
from conftest import sf_dir

from nightrate.operators import models
from nightrate.operators.models import BoostingSettings
from nightrate.plans.model_jobs import draw_settings, hyperparameter_search_job


def test_stopped_search_goes_on(spark, scratch_dir, monkeypatch):
    fit, fitted, allowed = models.fit_boosting, [], 3
    draws = [BoostingSettings(n_trees=n, learning_rate=0.1, max_depth=2, subsample=1.0) for n in (1, 4, 4)]

    def counted(train, settings):
        if len(fitted) >= allowed:
            raise RuntimeError("stopped")
        fitted.append(settings)
        return fit(train, settings)

    monkeypatch.setattr(models, "fit_boosting", counted)
    run = lambda folder: hyperparameter_search_job(spark, sf_dir("sf0.01"), draws=draws, n_folds=2, output_dir=f"{scratch_dir}/{folder}", parallel_fits=1)
    with pytest.raises(RuntimeError):
        run("stopped")
    allowed = 100
    rows = run("stopped").collect()
    assert len(fitted) == 3 * 2 + 1  # each fold once, and the best settings on all rows
    assert rows == run("whole").collect()
    assert [r.is_best for r in rows] == [False, True, False] and rows[1].cv_mae == rows[2].cv_mae < rows[0].cv_mae
    saved, = glob.glob(f"{scratch_dir}/stopped/models/hyperparameter_search_best/*")
    assert models.PriceModel.load(spark, saved).model.getNumTrees == 4


def test_draws_stay_in_their_ranges():
    draws = draw_settings(30, 7)
    assert len(draws) == 30 and draws == draw_settings(30, 7)
    for s in draws:
        assert 100 <= s.n_trees <= 299 and 0.01 <= s.learning_rate <= 0.11 and 3 <= s.max_depth <= 5 and 0.7 <= s.subsample <= 1
