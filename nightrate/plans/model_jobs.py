"""Model jobs: fit, score, compare and diagnose the price models.

Every job builds the features from the raw tables under ``data_dir`` (through
one ``FeatureBuild``, so the wide table is written once and reused by every
fit), fits on the training split and returns a result DataFrame. Independent
fits (three models, four feature sets) are submitted from a small thread
pool, the way ``CrossValidator(parallelism=…)`` does, so Spark runs their jobs
side by side.
"""

from __future__ import annotations

import hashlib
import json
import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.operators import evaluation, matrix, models
from nightrate.operators.listings import ListingStats
from nightrate.operators.matrix import MatrixPrep
from nightrate.operators.models import BoostingSettings, ForestSettings, PriceModel
from nightrate.plans.pipeline import BuildSettings, FeatureBuild, training_rows
from nightrate.session import new_run_dir

KIND_OF = {"gradient_boosting": "gb", "random_forest": "rf", "linear_regression": "lr"}


def _parallel(fn, items, workers: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


@dataclass
class FittedSet:
    feature_set: str
    model: PriceModel
    names: list[str]
    assembled: DataFrame

    def predictions(self) -> DataFrame:
        return self.model.predict(self.assembled).select("id", "split", "label", "prediction")


def fit_on(build: FeatureBuild, kind: str, feature_set: str = "All Features",
           boosting: BoostingSettings | None = None, forest: ForestSettings | None = None) -> FittedSet:
    asm = build.assembled(feature_set)
    model = models.fit_model(kind, training_rows(asm), boosting, forest)
    return FittedSet(feature_set, model, build.prep(feature_set).feature_names, asm)


# --- single fits ----------------------------------------------------------------

def _fit_job(spark, data_dir, kind, output_dir=None, save: bool = False) -> DataFrame:
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    fitted = fit_on(build, kind)
    if save:
        save_bundle(spark, fitted, build, output_dir)
    build.release()
    return fitted.predictions()


def linear_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the training rows of the full design matrix; every listing predicted."""
    return _fit_job(spark, data_dir, "lr")


def random_forest_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random-forest price model; every listing predicted."""
    return _fit_job(spark, data_dir, "rf")


def gradient_boosting_fit_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The boosted price model (saved for scoring); every listing predicted."""
    return _fit_job(spark, data_dir, "gb", output_dir, save=True)


# --- saved models -----------------------------------------------------------------

def save_bundle(spark: SparkSession, fitted: FittedSet, build: FeatureBuild,
                output_dir: str | None = None) -> str:
    """Save the model with every statistic its preprocessing needs; return the folder."""
    path = new_run_dir(spark, f"models/{fitted.model.name}", output_dir)
    fitted.model.save(spark, f"{path}/model")
    meta = {"feature_set": fitted.feature_set,
            "prep": build.prep(fitted.feature_set).to_json(),
            "settings": {"cap": build.settings.cap, "center": list(build.settings.center),
                         "as_of": build.settings.as_of, "seed": build.settings.seed,
                         "test_share": build.settings.test_share}}
    build.listing_stats.save(f"{path}/listing_stats")
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/preprocessing")
    return path


def load_bundle(spark: SparkSession, path: str):
    meta = json.loads(spark.read.text(f"{path}/preprocessing").first()["value"])
    model = PriceModel.load(spark, f"{path}/model")
    return model, ListingStats.load(spark, f"{path}/listing_stats"), MatrixPrep.from_json(meta["prep"]), meta


def predict_and_save(spark: SparkSession, data_dir: str, model_type: str = "gb",
                     output_dir: str | None = None) -> tuple[DataFrame, str]:
    """Fit the chosen model, save it with its preprocessing; (predictions, bundle folder)."""
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    fitted = fit_on(build, models.model_kind(model_type))
    bundle = save_bundle(spark, fitted, build, output_dir)
    preds = fitted.predictions().select("id", F.lit(fitted.model.name).alias("model"),
                                        "split", "label", "prediction")
    path = storage.write_snapshot(preds, "listing_price_predictions", output_dir)
    build.release()
    return spark.read.parquet(path), bundle


def listing_price_predictions_job(spark: SparkSession, data_dir: str, model_type: str = "gb",
                                  output_dir: str | None = None) -> DataFrame:
    """Fit the chosen model on training rows, save it with its preprocessing, predict all."""
    return predict_and_save(spark, data_dir, model_type, output_dir)[0]


def score_listings(spark: SparkSession, data_dir: str, bundle_path: str,
                   output_dir: str | None = None) -> DataFrame:
    """Score every kept listing of the current tables with a saved bundle."""
    model, stats, prep, meta = load_bundle(spark, bundle_path)
    s = meta["settings"]
    settings = BuildSettings(cap=s["cap"], center=tuple(s["center"]), as_of=s["as_of"], seed=s["seed"],
                             test_share=s["test_share"], output_dir=output_dir)
    build = FeatureBuild(spark, data_dir, settings, listing_stats=stats)
    scored = model.predict(prep.transform(build.wide(), keep=("id",)))
    out = scored.select("id", F.lit(model.name).alias("model"), "prediction")
    return spark.read.parquet(storage.write_snapshot(out, "scored_listings", output_dir))


def score_new_listings_job(spark: SparkSession, data_dir: str, model_type: str = "gb",
                           bundle_path: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Score listings with a saved model and its saved preprocessing.

    Without ``bundle_path`` a model is first fitted and saved by the prediction job.
    """
    if bundle_path is None:
        bundle_path = predict_and_save(spark, data_dir, model_type, output_dir)[1]
    return score_listings(spark, data_dir, bundle_path, output_dir)


# --- comparisons -------------------------------------------------------------------

def _price_models(spark, data_dir, feature_set, boosting=None, forest=None) -> DataFrame:
    build = FeatureBuild(spark, data_dir, BuildSettings(feature_set=feature_set))
    build.assembled(feature_set)
    fits = _parallel(lambda kind: fit_on(build, kind, feature_set, boosting, forest), ["gb", "lr", "rf"])
    build.release()
    frames = [evaluation.metrics(f.predictions().withColumn("model", F.lit(f.model.name)),
                                 ["model", "split"]) for f in fits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "split", "n", "mae", "rmse", "r2")


def price_models_listings_only_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                                   forest: ForestSettings | None = None) -> DataFrame:
    """All three models on listing features only: MAE, RMSE, R² per model and split."""
    return _price_models(spark, data_dir, "Listings Only", boosting, forest)


def price_models_with_reviews_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                                  forest: ForestSettings | None = None) -> DataFrame:
    """All three models on listing plus review features."""
    return _price_models(spark, data_dir, "With Reviews", boosting, forest)


def price_models_all_features_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                                  forest: ForestSettings | None = None) -> DataFrame:
    """All three models on the full wide table."""
    return _price_models(spark, data_dir, "All Features", boosting, forest)


def _ablation(spark, data_dir, kind, output_dir=None, boosting=None, forest=None):
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    for fs in matrix.FEATURE_SETS:
        build.assembled(fs)
    fits = _parallel(lambda fs: fit_on(build, kind, fs, boosting, forest), matrix.FEATURE_SETS)
    rows = []
    for order, f in enumerate(fits, start=1):
        for r in evaluation.metrics(f.predictions(), ["split"]).collect():
            rows.append((f.feature_set, order, r["split"], r["n"], r["mae"]))
    result = spark.createDataFrame(
        rows, "feature_set string, set_order int, split string, n long, mae double")
    model_name = models.MODEL_NAMES[kind]
    best = evaluation.best_feature_set(result, model_name)
    best_set = best.first()["feature_set"]
    best_fit = fits[matrix.FEATURE_SETS.index(best_set)]
    return build, fits, result, best, best_fit


def ablation_gradient_boosting_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                   boosting: BoostingSettings | None = None) -> DataFrame:
    """Boosting on each feature set: train/test MAE; curves, best set, importances written."""
    build, fits, result, best, best_fit = _ablation(spark, data_dir, "gb", output_dir, boosting=boosting)
    storage.write_snapshot(_staged_frame(spark, fits), "ablation_gradient_boosting_staged_mae", output_dir)
    storage.write_snapshot(best, "ablation_gradient_boosting_best_set", output_dir)
    storage.write_snapshot(evaluation.rank_features(models.importances(best_fit.model, best_fit.names),
                                                    20, False, "importance", spark),
                           "ablation_gradient_boosting_importances", output_dir)
    build.release()
    return result


def ablation_random_forest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               forest: ForestSettings | None = None) -> DataFrame:
    """Forest on each feature set: train/test MAE; best set and importances written."""
    build, fits, result, best, best_fit = _ablation(spark, data_dir, "rf", output_dir, forest=forest)
    storage.write_snapshot(best, "ablation_random_forest_best_set", output_dir)
    storage.write_snapshot(evaluation.rank_features(models.importances(best_fit.model, best_fit.names),
                                                    20, False, "importance", spark),
                           "ablation_random_forest_importances", output_dir)
    build.release()
    return result


def ablation_linear_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Least squares on each feature set: train/test MAE; best set and coefficients written."""
    build, fits, result, best, best_fit = _ablation(spark, data_dir, "lr", output_dir)
    storage.write_snapshot(best, "ablation_linear_best_set", output_dir)
    ridge = models.fit_linear(training_rows(best_fit.assembled), reg_param=RIDGE_FOR_RANKING)
    storage.write_snapshot(evaluation.rank_features(models.coefficients(ridge, best_fit.names), 20, True,
                                                    "coefficient", spark),
                           "ablation_linear_coefficients", output_dir)
    build.release()
    return result


def best_feature_set_job(spark: SparkSession, data_dir: str, model: str = "linear_regression") -> DataFrame:
    """The feature set with the lowest test MAE for the chosen model family."""
    kind = KIND_OF.get(model, models.model_kind(model))
    build, _, _, best, _ = _ablation(spark, data_dir, kind)
    build.release()
    return best


def _staged_frame(spark, fits: list[FittedSet]) -> DataFrame:
    rows = []
    for f in fits:
        for split in ("train", "test"):
            curve = models.staged_mae(f.model, f.assembled.where(F.col("split") == split))
            rows += [(f.feature_set, split, i + 1, float(v)) for i, v in enumerate(curve)]
    return spark.createDataFrame(rows, "feature_set string, split string, round int, mae double")


def staged_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test MAE after each boosting round, per feature set."""
    build = FeatureBuild(spark, data_dir)
    for fs in matrix.FEATURE_SETS:
        build.assembled(fs)
    fits = _parallel(lambda fs: fit_on(build, "gb", fs), matrix.FEATURE_SETS)
    frame = _staged_frame(spark, fits)
    build.release()
    return frame


# Ridge penalty used only to make coefficient rankings stable under collinearity.
RIDGE_FOR_RANKING = 1e-3


def top_importances_job(spark: SparkSession, data_dir: str, model: str = "random_forest",
                        k: int = 20, boosting: BoostingSettings | None = None,
                        forest: ForestSettings | None = None) -> DataFrame:
    """The k most important features of the fitted tree model."""
    kind = "gb" if model in ("gb", "gradient_boosting") else "rf"
    build = FeatureBuild(spark, data_dir)
    fitted = fit_on(build, kind, boosting=boosting, forest=forest)
    build.release()
    return evaluation.rank_features(models.importances(fitted.model, fitted.names), k, False,
                                    "importance", spark)


def top_coefficients_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest least-squares coefficients by magnitude, with sign (small ridge)."""
    build = FeatureBuild(spark, data_dir)
    asm = build.assembled()
    ridge = models.fit_linear(training_rows(asm), reg_param=RIDGE_FOR_RANKING)
    build.release()
    return evaluation.rank_features(models.coefficients(ridge, build.prep().feature_names), k, True,
                                    "coefficient", spark)


def model_diagnostics_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          boosting: BoostingSettings | None = None, forest: ForestSettings | None = None) -> DataFrame:
    """Calibration line and residual spread of the three models; error curves written."""
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    build.assembled()
    fits = _parallel(lambda kind: fit_on(build, kind, boosting=boosting, forest=forest), ["gb", "lr", "rf"])
    preds = None
    for f in fits:
        p = f.predictions().withColumn("model", F.lit(f.model.name))
        preds = p if preds is None else preds.unionByName(p)
    preds = spark.read.parquet(storage.write_snapshot(preds, "model_predictions", output_dir))
    test = preds.where(F.col("split") == "test")
    storage.write_snapshot(evaluation.error_histogram(test, ["model"]), "model_error_histograms", output_dir)
    storage.write_snapshot(evaluation.error_kde(test, ["model"]), "model_error_kde", output_dir)
    build.release()
    cal = evaluation.calibration_line(preds, ["model", "split"])
    res = evaluation.residual_stats(preds, ["model", "split"]).drop("n")
    return cal.join(res, ["model", "split"]).select(
        "model", "split", "slope", "intercept", "lo", "hi", "r2", "residual_mean", "residual_std")


# --- tuning -------------------------------------------------------------------------

def draw_settings(n_draws: int, seed: int) -> list[BoostingSettings]:
    """Random boosting settings: trees 100–299, rate 0.01–0.11, depth 3–5, subsample 0.7–1.0."""
    rng = random.Random(seed)
    return [BoostingSettings(n_trees=rng.randint(100, 299), learning_rate=rng.uniform(0.01, 0.11),
                             max_depth=rng.randint(3, 5), subsample=rng.uniform(0.7, 1.0), seed=seed)
            for _ in range(n_draws)]


def hyperparameter_search_job(spark: SparkSession, data_dir: str, seed: int = 42, draws: list[BoostingSettings] | None = None,
                              n_folds: int = 5, output_dir: str | None = None, parallel_fits: int = 16) -> DataFrame:
    """Random search of boosting settings by k-fold MAE on the training split; the best are refitted on all of it and saved.

    ``draws`` defaults to 30 random settings. Each fit's error is written as soon as it is known. A search that
    was stopped, in this session or another, goes on from there when it is started again with the same draws,
    folds and training rows and the same output folder. Folds come from the MD5 of '<seed>:fold:<id>', so they
    are fixed by the seed and independent of partitioning.
    """
    draws = draws or draw_settings(30, seed)
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col("id").cast("string")))
    fold = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_folds).cast("int")
    train = training_rows(build.assembled()).withColumn("fold", fold).persist()
    rows = train.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "label", vector_to_array("features")))).first()
    search = hashlib.sha256(repr((draws, seed, n_folds, *rows)).encode()).hexdigest()[:16]
    folder = storage.table_dir(spark, f"hyperparameter_search/{search}", output_dir)
    schema = "draw int, fold int, mae double"

    def known() -> list:
        """Errors of all finished fits."""
        done = storage.complete_folders(spark, folder)
        return spark.read.schema(schema).parquet(*done).collect() if done else []

    def score(task: tuple[int, int]) -> None:
        draw, k = task
        model = models.fit_boosting(train.where(F.col("fold") != k), draws[draw])
        held = model.predict(train.where(F.col("fold") == k))
        error = held.agg(F.lit(draw).alias("draw"), F.lit(k).alias("fold"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"))
        error.write.parquet(f"{folder}/{draw}-{k}-{uuid.uuid4().hex[:12]}")

    done = {(r.draw, r.fold) for r in known()}
    filled = [r.fold for r in train.select("fold").distinct().collect()]  # few rows can leave a fold empty
    _parallel(score, [(d, k) for d in range(len(draws)) for k in sorted(filled) if (d, k) not in done], parallel_fits)
    errors = {(r.draw, r.fold): r.mae for r in known()}
    cv_mae = [sum(errors[d, k] for k in sorted(filled)) / len(filled) for d in range(len(draws))]
    best = min(range(len(draws)), key=lambda d: (cv_mae[d], d))
    models.fit_boosting(train, draws[best]).save(spark, new_run_dir(spark, "models/hyperparameter_search_best", output_dir))
    train.unpersist()
    build.release()
    return spark.createDataFrame(
        [(d + 1, s.n_trees, s.learning_rate, s.max_depth, s.subsample, cv_mae[d], d == best) for d, s in enumerate(draws)],
        "draw int, n_trees int, learning_rate double, max_depth int, subsample double, cv_mae double, is_best boolean")
