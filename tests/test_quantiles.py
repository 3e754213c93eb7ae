"""Distributed exact quantiles against NumPy's linear interpolation."""

import random

import numpy as np
from pyspark.sql import functions as F

from nightrate.operators.quantiles import exact_medians, exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    groups = {"a": [rnd.gauss(0, 1) for _ in range(5000)],
              "b": [float(rnd.randint(0, 5)) for _ in range(3001)],
              "c": [7.0], "d": [1.0, 2.0, 3.0, 10.0]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("a", None), ("e", None)]
    df = spark.createDataFrame(rows, "key string, x double").repartition(7)
    probs = [0.25, 0.5, 0.75]
    # A coarse grid and a small fetch take many narrowing passes.
    for settings in ({}, {"steps": 20, "max_values": 10}):
        got = exact_quantiles(df, probs, **settings)
        for k, vs in groups.items():
            for q in probs:
                assert abs(got[(k, q)] - float(np.quantile(vs, q))) < 1e-12, (k, q)
        assert got[("d", 0.5)] == 2.5


def test_exact_medians_of_expressions(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, 1.0), (10.0, 2.0), (None, 9.0)], "u double, v double")
    got = exact_medians(df, {"u": F.col("u"), "v2": F.col("v") * 2})
    assert got == {"u": 2.5, "v2": 7.0}


def test_small_even_counts(spark):
    rows = [("k", float(v)) for v in [5, 1, 9, 3, 7, 2, 8, 4]] + [("j", float(v)) for v in range(272)]
    got = exact_quantiles(spark.createDataFrame(rows, "key string, x double"), [0.25, 0.5, 0.75])
    assert got[("k", 0.5)] == 4.5 and got[("j", 0.5)] == 135.5 and got[("j", 0.25)] == 67.75
