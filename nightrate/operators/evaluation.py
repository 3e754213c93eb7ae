"""Prediction diagnostics as result tables.

Every function takes a table of ``(label, prediction)`` pairs, with optional
group columns such as ``model`` or ``split``, and returns a small DataFrame.
Group statistics are single aggregations (moments, min/max), so they are
combined map-side and the work grows with the pairs, not with one task.
With ``e = prediction − label``:
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.quantiles import exact_quantiles

def _e():
    return F.col("prediction") - F.col("label")


def metrics(pairs: DataFrame, groups: list[str]) -> DataFrame:
    """n, MAE, RMSE and R² = 1 − mean(e²)/var_pop(label) per group (null for constant label)."""
    return pairs.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(_e())).alias("mae"),
        F.sqrt(F.avg(_e() * _e())).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(_e() * _e()), F.nullif(F.var_pop("label"), F.lit(0.0)))).alias("r2"),
    )


def residuals(pairs: DataFrame, keep: list[str]) -> DataFrame:
    return pairs.select(*keep, "label", "prediction", _e().alias("residual"))


def residual_stats(pairs: DataFrame, groups: list[str]) -> DataFrame:
    return pairs.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.avg(_e()).alias("residual_mean"),
        F.stddev_pop(_e()).alias("residual_std"),
    )


def calibration_line(pairs: DataFrame, groups: list[str]) -> DataFrame:
    """Least-squares line of prediction on label, joint range and R² per group."""
    constant = F.var_pop("label") == 0
    return pairs.groupBy(*groups).agg(
        F.when(~constant, F.regr_slope("prediction", "label")).alias("slope"),
        F.when(~constant, F.regr_intercept("prediction", "label")).alias("intercept"),
        F.least(F.min("label"), F.min("prediction")).alias("lo"),
        F.greatest(F.max("label"), F.max("prediction")).alias("hi"),
        (F.lit(1.0) - F.try_divide(F.avg(_e() * _e()), F.nullif(F.var_pop("label"), F.lit(0.0)))).alias("r2"),
    )


def _error_summary(errors: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: n, min, max, quartiles (linear interpolation), sample deviation, bins.

    The quartiles are exact and computed by distributed selection, so no
    group's errors are gathered in one task.
    """
    key = F.to_json(F.struct(*groups))
    s = errors.groupBy(*groups).agg(
        F.count("e").alias("n"), F.min("e").alias("e_min"), F.max("e").alias("e_max"),
        F.stddev_samp("e").alias("s"))
    quart = exact_quantiles(errors.select(key.alias("key"), F.col("e").alias("x")), [0.25, 0.75])
    keys = sorted({k for k, _ in quart})
    qdf = errors.sparkSession.createDataFrame(
        [(k, quart[(k, 0.25)], quart[(k, 0.75)]) for k in keys], "__key string, q25 double, q75 double")
    s = s.join(F.broadcast(qdf), key == F.col("__key"), "left").drop("__key")
    r = F.col("e_max") - F.col("e_min")
    n = F.col("n").cast("double")
    iqr = F.col("q75") - F.col("q25")
    sturges = r / (F.log2(n) + 1)
    fd = F.greatest(2 * iqr * F.pow(n, -1.0 / 3), r / (2 * F.sqrt(n)))
    width = F.least(sturges, fd)
    k = F.when(r <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(r / width).cast("int")))
    return s.withColumn("k", k.cast("int")).withColumn("r", r)


def _grouped(pairs: DataFrame, groups: list[str] | None):
    """Errors with their group columns; a constant group when none is given."""
    if groups:
        return pairs.select(*groups, _e().alias("e")), list(groups), False
    return pairs.select(F.lit(0).alias("__all"), _e().alias("e")), ["__all"], True


def error_histogram(pairs: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of e with the automatic bin count, empty bins included.

    Bin b of k covers [min + (b−1)·r/k, min + b·r/k); the last bin also holds
    the maximum, and a zero range gives one bin.
    """
    errors, keys, synthetic = _grouped(pairs, groups)
    summary = _error_summary(errors, keys).select(*keys, "e_min", "r", "k")
    edges = summary.select(*keys, "e_min", "r", "k",
                           F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin")).select(
        *keys, "bin",
        (F.col("e_min") + (F.col("bin") - 1) * F.col("r") / F.col("k")).alias("lo"),
        (F.col("e_min") + F.col("bin") * F.col("r") / F.col("k")).alias("hi"))
    pos = F.floor((F.col("e") - F.col("e_min")) / F.col("r") * F.col("k")).cast("int") + 1
    binned = errors.join(F.broadcast(summary), keys).select(
        *keys,
        F.when(F.col("r") <= 0, F.lit(1)).otherwise(F.least(F.col("k"), F.greatest(F.lit(1), pos)))
        .alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count("*").alias("count"))
    out = (edges.join(counts, keys + ["bin"], "left")
           .select(*keys, F.col("bin").cast("int"), "lo", "hi",
                   F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    return out.drop("__all") if synthetic else out


#: Grid points that one row sums the kernels of.
GRID_BLOCK = 20


def error_kde(pairs: DataFrame, groups: list[str] | None = None, points: int = 200) -> DataFrame:
    """Gaussian density of e on ``points`` grid points, scaled to histogram counts.

    Bandwidth ``h = s·n^(−1/5)`` (s the sample deviation); grid from min e to
    max e inclusive. Kernels are summed before the shuffle, which carries
    ``points`` sums per group and task.
    Groups with fewer than two errors or no spread have no curve.
    """
    errors, keys, synthetic = _grouped(pairs, groups)
    summary = (_error_summary(errors, keys)
               .where((F.col("n") >= 2) & (F.col("s") > 0))
               .select(*keys, "n", "e_min", "e_max", "r", "k",
                       (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")))
    step = (F.col("e_max") - F.col("e_min")) / (points - 1)

    def kernel(j):
        distance = F.col("e_min") + j * step - F.col("e")
        return F.exp(-distance * distance / (2 * F.col("h") * F.col("h")))

    # One aggregation with a sum for every grid point is too large for Spark to compile, so the grid is dealt in blocks.
    blocks = F.explode(F.sequence(F.lit(0), F.lit(points - 1), F.lit(GRID_BLOCK))).alias("first")
    totals = errors.join(F.broadcast(summary), keys).select("*", blocks).groupBy(*keys, "first").agg(
        *[F.sum(kernel(F.col("first") + i)).alias(f"at{i}") for i in range(GRID_BLOCK)])
    sums = totals.select(*keys, "first", F.posexplode(F.array(*[f"at{i}" for i in range(GRID_BLOCK)])).alias("i", "ksum")) \
        .withColumn("j", F.col("first") + F.col("i")).where(F.col("j") < points).drop("first", "i")
    joined = sums.join(F.broadcast(summary), keys)
    density = F.col("ksum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    out = joined.select(
        *keys, (F.col("j") + 1).cast("int").alias("point"),
        (F.col("e_min") + F.col("j") * step).alias("x"),
        density.alias("density"),
        (density * F.col("n") * F.col("r") / F.col("k")).alias("count_density"))
    return out.drop("__all") if synthetic else out


def rank_features(weights: list[tuple[str, float]], k: int, by_abs: bool, value_name: str,
                  spark) -> DataFrame:
    """Rank (feature, value) pairs descending (by |value| if asked), ties by name."""
    ordered = sorted(weights, key=lambda p: (-(abs(p[1]) if by_abs else p[1]), p[0]))
    if k:
        ordered = ordered[:k]
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, f"rank int, feature string, {value_name} double")


def best_feature_set(ablation: DataFrame, model: str) -> DataFrame:
    """The set with the lowest test MAE; the smaller set_order wins a tie."""
    test = ablation.where(F.col("split") == "test")
    best = test.orderBy(F.col("mae").asc(), F.col("set_order").asc()).limit(1)
    return best.select(F.lit(model).alias("model"), "feature_set", "mae")


#: Listings that the errors of one price band are learned from, at least, and the most bands.
BAND_ROWS = 200
BANDS = 10
#: The rank error of a quantile is one in this many.
QUANTILE_ACCURACY = 10_000


def prediction_intervals(fair: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Add ``lower`` and ``upper`` to out-of-fold predictions (id, fold, price, fair_price).

    The range runs between two quantiles of the errors that predictions of about the same height had in all other
    folds, so it is wider where prices are harder to predict, and a listing's own error never counts. Quantiles
    are merged from sketches of bounded size. Where no other fold has such a prediction, errors of all heights
    count; if there are none at all, the range is the prediction itself.
    """
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    bands = min(BANDS, max(1, fair.count() // BAND_ROWS))
    shares = [k / bands for k in range(1, bands)]
    edges = (fair.agg(F.percentile_approx("fair_price", shares, QUANTILE_ACCURACY)).first()[0] or []) if shares else []
    band = sum((F.when(F.col("fair_price") >= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    rows = fair.withColumn("band", band)
    folds = sorted(r.fold for r in rows.select("fold").distinct().collect())
    # Each error counts for all folds but its own.
    errors = rows.select("band", (F.col("price") - F.col("fair_price")).alias("error"), "fold", F.explode(F.lit(folds or [0])).alias("for_fold")).where("fold != for_fold")

    def quantiles(keys: list[str], name: str) -> DataFrame:
        return errors.groupBy(*keys).agg(F.percentile_approx("error", tails, QUANTILE_ACCURACY).alias(name)).withColumnRenamed("for_fold", "fold")

    known = rows.join(quantiles(["for_fold", "band"], "own"), ["fold", "band"], "left").join(quantiles(["for_fold"], "any"), "fold", "left")
    bounds = [F.col("fair_price") + F.coalesce(F.get("own", F.lit(k)), F.get("any", F.lit(k)), F.lit(0.0)) for k in (0, 1)]
    return known.select("id", "fold", "price", "fair_price", bounds[0].alias("lower"), bounds[1].alias("upper"))
