"""Shapley shares equal brute force over all feature orders; recommended prices follow the market, not the host."""

from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nightrate.operators import explanations
from nightrate.operators.models import BoostingSettings, date_effects, fit_boosting
from nightrate.plans import market_jobs
from nightrate.session import ship_package


def output_with_known(nodes, node, x, known):
    """A tree's output for ``x`` when only the ``known`` features are."""
    if node.leftChild < 0:
        return node.prediction
    left, right = nodes[node.leftChild], nodes[node.rightChild]
    if node.split.featureIndex in known:
        return output_with_known(nodes, left if x[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0] else right, x, known)
    return sum(output_with_known(nodes, child, x, known) * child.rawCount / node.rawCount for child in (left, right))


def test_shares_equal_brute_force(spark, scratch_dir):
    rows = spark.range(0, 300).select("id", *[F.rand(k).alias(f"x{k}") for k in range(4)]).withColumn(
        "label", F.expr("10 * x0 * x1 + if(x2 > 0.5, 3, x0)")).withColumn("features", array_to_vector(F.array("x0", "x1", "x2", "x3"))).persist()
    model = fit_boosting(rows, BoostingSettings(n_trees=3, max_depth=4))
    groups = {"a": [0], "b": [1], "c and d": [2, 3], "unused": []}
    got = explanations.explain(model, rows.select("id", "features"), list(groups), groups, scratch_dir)
    trees = {}
    for r in spark.read.parquet(f"{scratch_dir}/models/explained/*/data").collect():
        trees.setdefault(r.treeID, {})[r.nodeData.id] = r.nodeData
    features = {r.id: r.features for r in rows.where("id < 20").collect()}
    by_id = {}
    for r in got.where("id < 20").collect():
        by_id.setdefault(r.id, {})[r.feature] = r
    for i, x in features.items():
        def output(known):
            return model.offset + sum(w * output_with_known(trees[t], trees[t][0], x, known) for t, w in enumerate(model.model.treeWeights))
        shares = np.zeros(4)
        for order in permutations(range(4)):
            for k, f in enumerate(order):
                shares[f] += (output(order[:k + 1]) - output(order[:k])) / 24
        own = by_id[i]
        assert [own[g].contribution for g in groups] == pytest.approx([shares[0], shares[1], shares[2] + shares[3], 0])
        assert own["a"].base_price == pytest.approx(output(()))
        assert own["a"].base_price + sum(r.contribution for r in own.values()) == pytest.approx(own["a"].prediction)


def test_every_listing_is_explained(spark, scratch_dir):
    got = market_jobs.price_explanations_job(spark, sf_dir("sf0.001"), BoostingSettings(n_trees=3), scratch_dir).toPandas()
    assert not got.isna().any().any() and not got.duplicated(["id", "feature"]).any()
    assert (got.groupby("fold").base_price.nunique() == 1).all() and (got.groupby("id").size() == got.feature.nunique()).all()
    one = got.groupby("id").agg({"contribution": "sum", "base_price": "first", "fair_price": "first"})
    assert np.allclose(one.contribution + one.base_price, one.fair_price, rtol=1e-6)


def test_the_package_is_shipped_once(spark):
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: ship_package(spark), range(16)))
    assert sum(path.endswith("/nightrate.zip") for path in spark.sparkContext.listFiles) == 1


def test_dates_with_higher_prices_are_found(spark):
    days = spark.range(0, 365).select(F.expr("date_add(date'2025-01-01', cast(id as int))").alias("date"))
    changes = days.where("month(date) != 6").select("date", F.expr("if(weekday(date) >= 4, 4.0, -3.0)").alias("change"), F.lit(10).alias("nights"))
    got = date_effects(changes, days).collect()
    assert len(got) == 365 and all(r.effect == pytest.approx(0.4 if r.date.weekday() >= 4 else -0.3) for r in got)
    assert {r.effect for r in date_effects(changes.limit(0), days).collect()} == {0.0}


def test_recommended_prices_follow_the_market(spark, scratch_dir):
    small = BoostingSettings(n_trees=20)
    got = market_jobs.nightly_price_recommendations_job(spark, sf_dir("sf0.01"), small, scratch_dir).toPandas()
    assert not got.duplicated(["listing_id", "date"]).any() and got.recommended_price.notna().all()
    asked = got[got.asked_price.notna()]
    error = (asked.recommended_price - asked.asked_price).abs().mean()
    usual = got.groupby("listing_id").recommended_price.mean()
    assert error < (asked.asked_price - asked.asked_price.mean()).abs().mean()
    assert error < (asked.listing_id.map(usual) - asked.asked_price).abs().mean()
