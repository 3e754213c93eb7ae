"""Planted expensive places are found and shuffled ones aren't; ranges hold as many prices as they say."""

import numpy as np
import pytest
from conftest import sf_dir

from nightrate.operators import evaluation
from nightrate.operators.hotspots import hot_spots, random_means
from nightrate.operators.models import BoostingSettings
from nightrate.plans import market_jobs

PLACES = "id long, latitude double, longitude double, excess double"


def test_planted_places_are_found(spark):
    rng = np.random.default_rng(1)
    lat, lon, excess = 40 + rng.random(2000) / 10, -3 + rng.random(2000) / 10, rng.normal(0, 10, 2000)
    planted = {"hot": (lat - 40.02) ** 2 + (lon + 2.98) ** 2 < 1e-4, "cold": (lat - 40.08) ** 2 + (lon + 2.92) ** 2 < 1e-4}
    shuffled = hot_spots(spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(lat, lon, excess))], PLACES)).collect()
    for kind in planted:
        # One in a hundred is expected; neighbours share most of their group, so spots come in clusters.
        assert np.mean([r.spot == kind for r in shuffled]) < 0.05
    excess = excess + 30 * planted["hot"] - 30 * planted["cold"]
    got = hot_spots(spark.createDataFrame([(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(lat, lon, excess))], PLACES)).collect()
    for kind, inside in planted.items():
        assert np.mean([r.spot == kind for r in got if inside[r.id]]) > 0.9
    # The mean around one listing, and its chance among groups drawn one by one.
    far = 2 * np.arcsin(np.sqrt(np.sin(np.radians(lat - lat[5]) / 2) ** 2 + np.cos(np.radians(lat)) * np.cos(np.radians(lat[5])) * np.sin(np.radians(lon - lon[5]) / 2) ** 2))
    own = next(r for r in got if r.id == 5)
    assert own.local_excess == pytest.approx(excess[np.argsort(far)[:21]].mean())
    drawn = np.array([rng.choice(excess, 21, replace=False).mean() for _ in range(20_000)])
    for r in got[:200]:
        assert abs(r.p_high - (drawn >= r.local_excess).mean()) < 0.015 and abs(r.p_low - (drawn <= r.local_excess).mean()) < 0.015


def test_random_groups_of_few_and_of_many_rows(spark):
    values = spark.range(0, 5000).selectExpr("id", "cast(id as double) as excess")
    for groups in (50, 20_000):
        means = random_means(values, 2, 1, groups)
        assert groups * 0.99 <= len(means) <= groups * 1.2 + 2500 and abs(means.mean() - 2499.5) < 6 * 1021 / len(means) ** 0.5
        assert abs(means.std() / 1020.6 - 1) < 0.25
    few = spark.createDataFrame([(1, 1.0, 1.0, 4.0), (2, 1.0, 1.0, 8.0)], PLACES)
    assert {(r.local_excess, r.p_high, r.p_low, r.spot) for r in hot_spots(few).collect()} == {(6.0, 1.0, 1.0, None)}


def test_ranges_hold_the_stated_share(spark):
    rng = np.random.default_rng(2)
    fair = rng.uniform(40, 180, 4000)
    price = fair + rng.normal(0, 1, 4000) * fair / 8  # dearer listings are harder to predict
    rows = spark.createDataFrame([(i, i % 5 + 1, float(p), float(f)) for i, (p, f) in enumerate(zip(price, fair))], "id long, fold int, price double, fair_price double")
    wide, narrow = ({r.id: r for r in evaluation.prediction_intervals(rows, c).collect()} for c in (0.9, 0.6))
    for rows_of in (fair < 90, (fair >= 90) & (fair < 135), fair >= 135):
        held = [wide[i].lower <= wide[i].price <= wide[i].upper for i in np.flatnonzero(rows_of)]
        assert 0.87 < np.mean(held) < 0.93
    assert all(wide[i].lower <= narrow[i].lower <= narrow[i].upper <= wide[i].upper for i in wide)
    assert np.mean([r.upper - r.lower for r in wide.values() if r.fair_price > 150]) > 2 * np.mean([r.upper - r.lower for r in wide.values() if r.fair_price < 70])
    # A listing's own fold doesn't shape its range.
    changed = rows.selectExpr("id", "fold", "if(fold = 1, 10000.0, price) as price", "fair_price")
    assert all((r.lower, r.upper) == (wide[r.id].lower, wide[r.id].upper) for r in evaluation.prediction_intervals(changed).collect() if r.fold == 1)


def test_jobs_cover_every_listing(spark, scratch_dir):
    small = BoostingSettings(n_trees=3)
    ranges = market_jobs.price_intervals_job(spark, sf_dir("sf0.001"), boosting=small, output_dir=scratch_dir).collect()
    assert ranges and all(r.lower <= r.upper for r in ranges)
    spots = market_jobs.price_hot_spots_job(spark, sf_dir("sf0.001"), boosting=small, output_dir=scratch_dir).collect()
    assert 0 < len(spots) <= len(ranges) and all(0 <= r.p_high <= 1 and 0 <= r.p_low <= 1 for r in spots)
