"""Shapley shares of boosted-tree predictions.

A prediction is a sum over leaves: each adds its value if the row meets every
condition on the way there. With only some features known, a known feature's
conditions hold or don't, and any other's hold with the share of fitted rows
that went that way. So a leaf's part in the prediction is a product of one
factor per feature, and its Shapley shares depend only on which features'
conditions the row meets. They are worked out once per leaf for all
combinations (at most 2 to the power of the tree's depth) and looked up per row.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.models import PriceModel
from nightrate.session import new_run_dir, ship_package


@dataclass
class Leaf:
    """Where a leaf's features must lie (above ``low``, up to ``high``), and what it adds to a prediction."""
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray  # of fitted rows that met each feature's conditions
    value: float


def leaves_of(nodes: list, weight: float = 1.0) -> list[Leaf]:
    """The leaves of one saved tree, whose values count ``weight`` times."""
    by_id = {n.id: n for n in nodes}
    found, open_ = [], [(by_id[0], {})]
    while open_:
        node, bounds = open_.pop()
        if node.leftChild < 0:
            low, high, shares = (np.array([b[k] for b in bounds.values()], float) for k in range(3))
            found.append(Leaf(np.array(list(bounds), int), low, high, shares, weight * node.prediction))
            continue
        feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        low, high, share = bounds.get(feature, (-np.inf, np.inf, 1.0))
        for child, interval in ((by_id[node.leftChild], (low, min(high, cut))), (by_id[node.rightChild], (max(low, cut), high))):
            open_.append((child, bounds | {feature: (*interval, share * child.rawCount / node.rawCount)}))
    return found


def share_table(leaf: Leaf) -> np.ndarray:
    """Each feature's Shapley share in the leaf's part of a prediction, for every combination of met conditions.

    Bit k of a row's number says whether the conditions on feature k are met.
    """
    d = len(leaf.features)
    bits = (np.arange(2**d)[:, None] >> np.arange(d) & 1).astype(bool)
    known = bits.sum(axis=1)
    order = np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])
    joins = np.where(bits, order[known - 1][:, None], -order[np.minimum(known, d - 1)][:, None]) if d else np.zeros((1, 0))
    output = np.where(bits[None, :, :], bits[:, None, :], leaf.shares).prod(axis=2)
    return leaf.value * output @ joins


def saved_leaves(model: PriceModel, rows: DataFrame, output_dir: str | None = None) -> list[Leaf]:
    """All leaves of a boosted model; their number depends on its settings only."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "models/explained", output_dir)
    model.model.write().save(path)
    trees = defaultdict(list)
    for r in spark.read.parquet(f"{path}/data").collect():
        trees[r.treeID].append(r.nodeData)
    return [leaf for tree, weight in enumerate(model.model.treeWeights) for leaf in leaves_of(trees[tree], weight)]


def explain(model: PriceModel, rows: DataFrame, names: list[str], groups: dict[str, list[int]],
            output_dir: str | None = None) -> DataFrame:
    """What each group of features adds to or takes from every prediction of a boosted model.

    ``groups`` gives the positions in ``features`` that count as one feature; their shares are added up.
    Returns the columns of ``rows`` but ``features``, with feature (one row for each of ``names``), contribution,
    base_price (the prediction with no feature known) and prediction.
    """
    leaves = saved_leaves(model, rows, output_dir)
    base = model.offset + sum(leaf.value * leaf.shares.prod() for leaf in leaves)
    used = sorted({int(f) for leaf in leaves for f in leaf.features})
    place = {f: k for k, f in enumerate(used)}
    tables = [(np.array([place[f] for f in leaf.features], int), leaf.low, leaf.high, share_table(leaf))
              for leaf in leaves if len(leaf.features)]
    column = {f: k for k, name in enumerate(names) for f in groups[name]}
    member = np.zeros((len(used), len(names)))
    member[np.arange(len(used)), [column[f] for f in used]] = 1

    def contributions(batches):
        for batch in batches:
            x = np.array(batch["used"].tolist(), float).reshape(len(batch), len(used))
            shares = np.zeros_like(x)
            for at, low, high, table in tables:
                met = (x[:, at] > low) & (x[:, at] <= high)
                shares[:, at] += table[met @ (1 << np.arange(len(at)))]
            yield pd.DataFrame(batch.drop(columns="used")).assign(contributions=list(shares @ member))

    predicted = model.predict(rows)
    kept = [c for c in predicted.columns if c != "features"]
    if used:
        predicted = VectorSlicer(inputCol="features", outputCol="used", indices=used).transform(predicted)
        predicted = predicted.withColumn("used", vector_to_array("used"))
    else:
        predicted = predicted.withColumn("used", F.array().cast("array<double>"))
    ship_package(rows.sparkSession)
    schema = predicted.select(*kept, F.col("used").alias("contributions")).schema
    explained = predicted.select(*kept, "used").mapInPandas(contributions, schema)
    pairs = F.explode(F.arrays_zip(F.lit(names).alias("feature"), F.col("contributions").alias("contribution")))
    return explained.withColumn("pair", pairs).select(
        *kept, "pair.feature", "pair.contribution", F.lit(float(base)).alias("base_price"))
