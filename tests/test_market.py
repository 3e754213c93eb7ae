"""Boundaries, ranks, fair prices, drift and model comparisons."""

import os

from conftest import sf_dir
from pyspark.sql import functions as F

from nightrate.operators.location import repair_neighbourhoods
from nightrate.operators.models import BoostingSettings, ForestSettings
from nightrate.operators.ranking import ranked
from nightrate.plans import market_jobs, model_jobs

SMALL = BoostingSettings(n_trees=5)


def only(tables, scratch_dir):
    """A folder that holds no other tables."""
    for name in tables:
        os.symlink(f"{sf_dir('sf0.001')}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_points_in_boundaries(spark):
    # Made-up boundaries: a square with a square hole, run clockwise and left open, and an overlapping one.
    shapes = spark.createDataFrame([
        (0, "B", "Polygon", "[[[0,0,9],[0,4],[4,4],[4,0]],[[1,1],[2,1],[2,2],[1,2],[1,1]]]"),
        (1, "A", "MultiPolygon", "[[[[3.5,3.5],[6,3.5],[6,6],[3.5,6],[3.5,3.5]]],[[[8,8],[9,8],[9,9],[8,8]]]]"),
        (2, "P", "Point", "[3,3]")], "feature_idx long, neighbourhood string, geom_type string, coordinates string")
    cases = {1: (3.0, 3.0, "B"), 2: (1.5, 1.5, None), 3: (1.0, 1.5, "B"), 4: (0.0, 2.0, "B"), 5: (3.75, 3.75, "A"),
             6: (8.9, 8.5, "A"), 7: (8.1, 8.9, None), 8: (None, None, None), 9: (4.0, 0.0, "B"), 10: (50.0, 3.0, None)}
    points = spark.createDataFrame([(i, None, y, x) for i, (x, y, _) in cases.items()] + [(11, "known", 3.0, 3.0), (12, "KNOWN", 3.0, 3.0), (13, "lost", 70.0, 3.0)],
                                   "id long, neighbourhood_cleansed string, latitude double, longitude double")
    known = spark.createDataFrame([("known", "x")], "neighbourhood string, neighbourhood_group string")
    got = {r.id: r for r in repair_neighbourhoods(points, known, shapes).collect()}
    assert {i: got[i].located_neighbourhood for i in cases} == {i: want for i, (_, _, want) in cases.items()}
    assert [got[i].neighbourhood for i in (11, 12, 13)] == ["known", "B", "lost"]


def test_ranks_of_groups_over_many_partitions(spark, scratch_dir):
    rows = [(i, None if i % 3 == 0 else "hot" if i % 7 else "small", float(i * 37 % 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = ranked(df, "g", [F.col("v").desc(), F.col("id").asc()], "r", "ranks", scratch_dir).collect()
    for group in (None, "hot", "small"):
        want = [i for i, g, v in sorted(rows, key=lambda row: (-row[2], row[0])) if g == group]
        assert [r.id for r in sorted((r for r in got if r.g == group), key=lambda r: r.r)] == want


def test_fair_prices_and_drift(spark, scratch_dir):
    data = sf_dir("sf0.001")
    fair = market_jobs.fair_price_report_job(spark, data, SMALL, scratch_dir).collect()
    assert len({r.id for r in fair}) == len(fair) > 0 and all(r.fair_price is not None for r in fair)
    drift = market_jobs.price_model_drift_job(spark, data, SMALL, scratch_dir).collect()
    assert drift and all(abs(r.bias) <= r.mae + 1e-9 and r.month.day == 1 for r in drift)


def test_listing_models_need_only_listing_tables(spark, scratch_dir):
    data = only(["listings", "neighbourhoods", "neighbourhood_shapes"], scratch_dir)
    rows = model_jobs.price_models_listings_only_job(spark, data, SMALL, ForestSettings(n_trees=3, max_depth=4)).collect()
    assert sorted((r.model, r.split) for r in rows) == [
        (m, s) for m in ("gradient_boosting", "linear_regression", "random_forest") for s in ("test", "train")]


def test_saved_model_scores_the_same_listings_alike(spark, scratch_dir):
    data = sf_dir("sf0.001")
    predicted, bundle = model_jobs.predict_and_save(spark, data, "lr", scratch_dir)
    again = {r.id: r.prediction for r in model_jobs.score_listings(spark, data, bundle, scratch_dir).collect()}
    rows = predicted.collect()
    assert len(rows) == len(again) and all(abs(again[r.id] - r.prediction) < 1e-9 for r in rows)
