"""Price models on the design matrix: least squares, random forest, boosting.

All three read a ``features`` vector and a ``label``:

* Least squares: a tall-skinny QR. ``Summarizer`` gives the column means;
  each partition QR-factors its centred block of (features, label) with NumPy
  inside ``mapInPandas`` and emits only its (p+1) × (p+1) R factor; R factors
  are reduced by a second QR stage, and the driver solves the small triangular
  system by SVD with the usual rank cutoff. This works on X itself (not on
  XᵀX, which would square the condition number) and category indicators are
  collinear, so the minimum-norm solution is used; its predictions are the
  exact least-squares projection. MLlib's normal-equation solver falls back to
  an approximate iterative fit on such singular systems.
* Random forest: 100 bootstrap trees, every feature considered at each split,
  grown to 30 levels. ``operators.forest`` grows them, since MLlib takes too
  long for trees of that depth.
* Gradient boosting: squared loss, 201 rounds, depth 5, 0.7922 row subsample.
  The model starts from the training-label mean (labels are centred before
  fitting and the mean is added back); each round moves predictions by
  ``learning_rate × fitted residual``. ``operators.boosting`` grows the trees,
  since MLlib starts several Spark jobs for each of them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.boosting import GBTRegressor
from nightrate.operators.forest import RandomForestRegressionModel, RandomForestRegressor
from nightrate.operators.partitioning import spread
from nightrate.session import shared_dir

#: Rows that a task should have at least when trees are fitted: with fewer, starting the task takes longer than its work.
ROWS_PER_TASK = 10_000
MODEL_NAMES = {"gb": "gradient_boosting", "rf": "random_forest", "lr": "linear_regression"}


@dataclass
class BoostingSettings:
    n_trees: int = 201
    learning_rate: float = 0.0912
    max_depth: int = 5
    subsample: float = 0.7922
    seed: int = 42


@dataclass
class ForestSettings:
    n_trees: int = 100
    max_depth: int = 30
    seed: int = 42
    max_bins: int = 32


def model_kind(model_type: str) -> str:
    """'gb' and 'rf' pick boosting and forest; anything else is least squares."""
    return model_type if model_type in ("gb", "rf") else "lr"


@dataclass
class LeastSquaresModel:
    """Linear model ``prediction = intercept + features · coefficients``."""
    coefficient_list: list[float] = field(default_factory=list)
    intercept: float = 0.0

    def coefficient_array(self) -> np.ndarray:
        return np.asarray(self.coefficient_list, dtype=float)

    def transform(self, df: DataFrame) -> DataFrame:
        coef = (F.array(*[F.lit(float(c)) for c in self.coefficient_list])
                if self.coefficient_list else F.array().cast("array<double>"))
        dot = F.aggregate(F.zip_with(vector_to_array("features"), coef, lambda a, b: a * b),
                          F.lit(0.0), lambda acc, x: acc + x)
        return df.withColumn("prediction", dot + F.lit(float(self.intercept)))

    def to_json(self) -> str:
        return json.dumps({"coefficients": self.coefficient_list, "intercept": self.intercept})

    @staticmethod
    def from_json(text: str) -> "LeastSquaresModel":
        d = json.loads(text)
        return LeastSquaresModel(d["coefficients"], d["intercept"])


@dataclass
class PriceModel:
    """A fitted regressor plus the label offset it was trained around."""
    kind: str
    model: object
    offset: float = 0.0

    @property
    def name(self) -> str:
        return MODEL_NAMES[self.kind]

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        if self.offset:
            out = out.withColumn("prediction", F.col("prediction") + F.lit(self.offset))
        return out

    def save(self, spark, path: str) -> None:
        meta = {"kind": self.kind, "offset": self.offset}
        if self.kind == "lr":
            meta["linear"] = self.model.to_json()
        else:
            self.model.save(f"{path}/mllib")
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")

    @staticmethod
    def load(spark, path: str) -> "PriceModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        if meta["kind"] == "lr":
            return PriceModel("lr", LeastSquaresModel.from_json(meta["linear"]), meta["offset"])
        loader = {"gb": GBTRegressionModel, "rf": RandomForestRegressionModel}[meta["kind"]]
        return PriceModel(meta["kind"], loader.load(f"{path}/mllib"), meta["offset"])


def _tsqr(rows: DataFrame, mean: np.ndarray, fan_in: int = 64) -> np.ndarray:
    """R of the tall matrix held in ``rows`` (one array column, row) less ``mean``, by a two-level TSQR.

    The per-partition step is a closure that imports only NumPy and pandas,
    so it ships to Python workers by value and needs no library installed there.
    """
    width = len(mean)

    def r_factor(centre):
        def run(batches):
            import numpy
            import pandas
            r = numpy.zeros((0, width))
            for batch in batches:
                if len(batch):
                    r = numpy.linalg.qr(numpy.vstack([r, numpy.vstack(batch["row"].to_numpy()) - centre]), mode="r")
            if len(r):
                yield pandas.DataFrame({"row": list(r)})
        return run

    stage = rows.mapInPandas(r_factor(mean), "row array<double>")
    n_parts = stage.rdd.getNumPartitions()
    while n_parts > fan_in:
        n_parts = max(1, n_parts // fan_in)
        # Only R factors are shuffled; coalescing would shrink the first step to as few tasks.
        stage = stage.repartition(n_parts).mapInPandas(r_factor(np.zeros(width)), "row array<double>")
    stacked = np.array([r.row for r in stage.collect()], dtype=float).reshape(-1, width)
    return np.linalg.qr(stacked, mode="r") if len(stacked) else np.zeros((0, width))


def fit_linear(train: DataFrame, reg_param: float = 0.0) -> PriceModel:
    """Least squares with intercept; ``reg_param`` > 0 adds a ridge penalty λ‖β‖².

    The ridge penalty is applied by appending √λ·I rows to the triangular
    system, so ``λ = 0`` is ordinary least squares.
    """
    v = train.select(array_to_vector(F.concat(
        vector_to_array("features"), F.array(F.col("label").cast("double")))).alias("v"))
    stats = v.select(Summarizer.metrics("mean", "count").summary(F.col("v")).alias("s")).first()["s"]
    mean = stats["mean"].toArray()
    n = int(stats["count"])
    p = len(mean) - 1
    r = _tsqr(v.select(vector_to_array("v").alias("row")), mean)
    rxx, rxy = r[:, :p], r[:, p]
    if reg_param:
        rxx = np.vstack([rxx, np.sqrt(reg_param * n) * np.eye(p)])
        rxy = np.concatenate([rxy, np.zeros(p)])
    if p:
        beta = np.linalg.lstsq(rxx, rxy, rcond=np.finfo(float).eps * max(n, p))[0]
    else:
        beta = np.zeros(0)
    intercept = float(mean[p] - mean[:p] @ beta) if p else float(mean[p])
    return PriceModel("lr", LeastSquaresModel([float(b) for b in beta], intercept))


def over_cores(train: DataFrame, rows: int) -> DataFrame:
    """``train`` over as many cores as its number of rows can keep busy.

    Trees are grown in many passes over the rows. A feature table is often a single small file, which one core
    would read in every pass while the others wait.
    """
    return spread(train, max(1, min(train.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)))


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PriceModel:
    shared_dir(train.sparkSession)
    rf = RandomForestRegressor(numTrees=settings.n_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins, seed=settings.seed)
    return PriceModel("rf", rf.fit(over_cores(train, train.count())))


def fit_boosting(train: DataFrame, settings: BoostingSettings = BoostingSettings()) -> PriceModel:
    shared_dir(train.sparkSession)
    mean, rows = train.agg(F.avg("label"), F.count("*")).first()
    mean = mean or 0.0
    centred = over_cores(train, rows).withColumn("label", F.col("label") - F.lit(mean))
    gbt = GBTRegressor(maxIter=settings.n_trees, stepSize=settings.learning_rate, maxDepth=settings.max_depth,
                       subsamplingRate=settings.subsample, seed=settings.seed)
    return PriceModel("gb", gbt.fit(centred), float(mean))


def date_effects(changes: DataFrame, dates: DataFrame, depth: int = 5) -> DataFrame:
    """How far prices of a date are above or below a listing's usual ones, for all ``dates``.

    ``changes`` has any number of rows (date, change, nights): the sum of changes seen over so many nights. A
    regression tree over the weekday and the day of the year evens out dates with few nights; it also covers
    dates without any. Without any changes, all effects are 0.
    """
    def with_features(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(F.weekday("date").cast("double"), F.dayofyear("date").cast("double"))))

    daily = with_features(changes.groupBy("date").agg((F.sum("change") / F.sum("nights")).alias("label"), F.sum("nights").cast("double").alias("nights")))
    if daily.isEmpty():
        return dates.select("date", F.lit(0.0).alias("effect"))
    tree = DecisionTreeRegressor(maxDepth=depth, minWeightFractionPerNode=0.02, weightCol="nights", predictionCol="effect").fit(daily)
    return tree.transform(with_features(dates)).select("date", "effect")


def fit_model(kind: str, train: DataFrame, boosting: BoostingSettings | None = None,
              forest: ForestSettings | None = None) -> PriceModel:
    kind = model_kind(kind)
    if kind == "gb":
        return fit_boosting(train, boosting or BoostingSettings())
    if kind == "rf":
        return fit_forest(train, forest or ForestSettings())
    return fit_linear(train)


def staged_mae(model: PriceModel, df: DataFrame) -> list[float]:
    """MAE after each boosting round (the first k trees), on ``df``'s rows."""
    centred = df.withColumn("label", F.col("label") - F.lit(model.offset))
    return list(model.model.evaluateEachIteration(centred, "absolute"))


def importances(model: PriceModel, names: list[str]) -> list[tuple[str, float]]:
    """Normalised tree importances by feature name."""
    imp = model.model.featureImportances.toArray()
    return list(zip(names, [float(v) for v in imp]))


def coefficients(model: PriceModel, names: list[str]) -> list[tuple[str, float]]:
    return list(zip(names, [float(v) for v in model.model.coefficient_array()]))
