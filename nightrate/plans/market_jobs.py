"""Jobs that use the price model on the market: fair prices, how sure they are, where they are off, and model drift."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.functions.columns import parse_money
from nightrate.operators import calendar, evaluation, hotspots, listings, location, matrix, models, neighbours, spatial
from nightrate.operators.borders import neighbourhood_borders
from nightrate.operators.explanations import explain
from nightrate.operators.matrix import MatrixPrep
from nightrate.operators.models import BoostingSettings, PriceModel
from nightrate.operators.ranking import ranked
from nightrate.plans.model_jobs import _parallel, fit_on, save_bundle
from nightrate.plans.pipeline import BuildSettings, FeatureBuild
from nightrate.sources.tables import read_table

FOLDS = 5


def listing_neighbourhood_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood of every listing, taken from its coordinates where its name is missing or unknown."""
    return location.repair_neighbourhoods(*[read_table(spark, data_dir, name) for name in (
        "listings", "neighbourhoods", "neighbourhood_shapes")])


def neighbourhood_borders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods that border each other, the border's length and the median prices on both sides."""
    kept = listings.keep_under_cap(read_table(spark, data_dir, "listings"))
    borders = neighbourhood_borders(read_table(spark, data_dir, "neighbourhood_shapes"))
    for side in "ab":
        prices = kept.groupBy(F.col("neighbourhood_cleansed").alias(f"neighbourhood_{side}")).agg(F.median("price_value").alias(f"median_price_{side}"))
        borders = borders.join(prices, f"neighbourhood_{side}", "left")
    return borders.select("neighbourhood_a", "neighbourhood_b", "border_km", "median_price_a", "median_price_b")


def comparable_listings_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest listings of the same room type for every listing under the price cap, with their prices."""
    return neighbours.nearest_listings(listings.keep_under_cap(read_table(spark, data_dir, "listings")), k)


def _fold_of(column: str) -> Column:
    """The fold (from 1) that a listing belongs to, by a digest of its id."""
    digest = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col(column).cast("string"))), 1, 8), 16, 10).cast("long")
    return (digest % FOLDS + 1).cast("int")


def _by_fold(rows: DataFrame, indicators: list[str], boosting: BoostingSettings | None,
             outcome: Callable[[PriceModel, MatrixPrep, DataFrame], DataFrame]) -> DataFrame:
    """``outcome`` of each fold of ``rows`` under a boosted model that never saw it.

    The model's scaling, fills and trees come from the other folds. It predicts the column label, or else
    price. Calendar features would repeat the listing's own price and are left out.
    """
    def priced(k: int) -> DataFrame:
        others = rows.where(F.col("fold") != k)
        prep = matrix.fit_matrix_prep(others, matrix.feature_set_numeric("With Reviews"), indicators, "all")
        train = prep.transform(others).persist()
        model = models.fit_boosting(train, boosting or BoostingSettings())
        train.unpersist()
        return outcome(model, prep, rows.where(F.col("fold") == k))

    return reduce(DataFrame.union, _parallel(priced, range(1, FOLDS + 1), FOLDS))


def _fair_prices(build: FeatureBuild, boosting: BoostingSettings | None) -> DataFrame:
    """id, fold, price and fair_price of every listing, by a model that never saw it."""
    fair = _by_fold(build.wide().withColumn("fold", _fold_of("id")), build.indicators(), boosting,
                    lambda model, prep, own: model.predict(prep.transform(own, keep=("id", "fold", "price"))))
    return fair.select("id", "fold", "price", F.col("prediction").alias("fair_price"))


def fair_price_report_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Every listing's price under a model that never saw it, underpriced ones first in each district."""
    build = FeatureBuild(spark, data_dir, BuildSettings(feature_set="With Reviews", output_dir=output_dir))
    districts = spatial.attach_district(build.table("listings").select("id", "neighbourhood_cleansed"),
                                        build.table("neighbourhoods")).select("id", "neighbourhood_group")
    report = _fair_prices(build, boosting).join(districts, "id").select(
        "id", "neighbourhood_group", "fold", "price", "fair_price", (F.col("fair_price") - F.col("price")).alias("gap"))
    return ranked(report, "neighbourhood_group", [F.col("gap").desc(), F.col("id").asc()], "district_rank",
                  "fair_price_report", output_dir)


def _stored_fair_prices(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None, output_dir: str | None) -> DataFrame:
    build = FeatureBuild(spark, data_dir, BuildSettings(feature_set="With Reviews", output_dir=output_dir))
    return spark.read.parquet(storage.write_snapshot(_fair_prices(build, boosting), "fair_prices", output_dir))


def price_intervals_job(spark: SparkSession, data_dir: str, coverage: float = 0.9, boosting: BoostingSettings | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Every listing's fair price with the range that should hold its real price with the given chance."""
    return evaluation.prediction_intervals(_stored_fair_prices(spark, data_dir, boosting, output_dir), coverage)


def price_hot_spots_job(spark: SparkSession, data_dir: str, seed: int = 42, boosting: BoostingSettings | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Places where listings cost more or less than their features explain, beyond what chance would give."""
    places = read_table(spark, data_dir, "listings").where("latitude is not null and longitude is not null").select("id", "latitude", "longitude")
    excess = _stored_fair_prices(spark, data_dir, boosting, output_dir).join(places, "id").select(
        "id", "latitude", "longitude", (F.col("price") - F.col("fair_price")).alias("excess"))
    return hotspots.hot_spots(excess, seed=seed)


def price_explanations_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """How much each feature adds to or takes from a listing's fair price, as Shapley shares.

    A category counts as one feature. base_price plus a listing's contributions is its fair price.
    """
    build = FeatureBuild(spark, data_dir, BuildSettings(feature_set="With Reviews", output_dir=output_dir))

    def outcome(model: PriceModel, prep: MatrixPrep, own: DataFrame) -> DataFrame:
        groups = {name: [k] for k, name in enumerate(prep.numeric)} | {
            c: [k for k, name in enumerate(prep.feature_names) if k >= len(prep.numeric) and name.startswith(f"{c}_")]
            for c in listings.CATEGORY_COLUMNS}
        return explain(model, prep.transform(own, keep=("id", "fold")), list(groups), groups, output_dir)

    explained = _by_fold(build.wide().withColumn("fold", _fold_of("id")), build.indicators(), boosting, outcome)
    return explained.select("id", "feature", "fold", "contribution", "base_price", F.col("prediction").alias("fair_price"))


def nightly_price_recommendations_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                                      output_dir: str | None = None) -> DataFrame:
    """What the market would charge for each listing on each night of its calendar, beside what the host asks.

    A listing's price level comes from a boosted model of the other folds' mean log prices, and the night's
    rise or fall from those folds' calendars, so no host's own prices shape the recommendation.
    """
    build = FeatureBuild(spark, data_dir, BuildSettings(feature_set="With Reviews", output_dir=output_dir))
    wide = build.wide().withColumn("fold", _fold_of("id"))
    nights = calendar.nightly_prices(build.table("calendar_days")).join(
        wide.select(F.col("id").alias("listing_id"), "fold"), "listing_id")
    nights = spark.read.parquet(storage.write_snapshot(nights, "nightly_prices", output_dir))
    levels = nights.groupBy(F.col("listing_id").alias("id")).agg(F.avg(F.log1p("asked_price")).alias("level"))
    rows = wide.join(levels, "id", "left").withColumn("label", F.coalesce("level", F.log1p("price"))).drop("level")
    rows = spark.read.parquet(storage.write_snapshot(rows, "price_levels", output_dir))
    level = _by_fold(rows, build.indicators(), boosting,
                     lambda model, prep, own: model.predict(prep.transform(own, keep=("id",)))).select(
        F.col("id").alias("listing_id"), F.col("prediction").alias("level"))
    changes = nights.where("asked_price is not null").join(rows.select(F.col("id").alias("listing_id"), "label"), "listing_id").groupBy("fold", "date").agg(
        F.sum(F.log1p("asked_price") - F.col("label")).alias("change"), F.count("*").alias("nights"))
    changes = spark.read.parquet(storage.write_snapshot(changes, "price_changes_by_date", output_dir))
    dates = nights.select("date").distinct()
    season = reduce(DataFrame.union, _parallel(lambda k: models.date_effects(
        changes.where(F.col("fold") != k), dates).withColumn("fold", F.lit(k)), range(1, FOLDS + 1), FOLDS))
    return nights.join(level, "listing_id").join(season, ["fold", "date"]).select(
        "listing_id", "date", "fold", "asked_price", F.greatest(F.expm1(F.col("level") + F.col("effect")), F.lit(0.0)).alias("recommended_price"))


def price_model_drift_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Monthly error of the boosted model on prices seen in later re-scrapes, per split of the listing.

    The model is fitted on the listings as they stand. Each re-scrape is scored with the
    listing's features, in which the values that it carries itself take the place of older ones.
    """
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    fitted = fit_on(build, "gb", boosting=boosting)
    save_bundle(spark, fitted, build, output_dir)
    newer = ["availability_30", "availability_365", "number_of_reviews", "host_is_superhost"]
    utc = F.to_utc_timestamp("scraped_at", F.current_timezone())
    seen = (read_table(spark, data_dir, "listing_updates").where("change_type = 'update'")
            .dropDuplicates(["listing_id", "scraped_at"])
            .withColumn("label", parse_money("price")).where(F.col("label") < build.settings.cap)
            .withColumn("host_is_superhost", F.when(F.col("host_is_superhost") == "t", 1).otherwise(0))
            .select(F.col("listing_id").alias("id"), F.trunc(F.to_date(utc), "month").alias("month"), "label", *newer))
    rows = build.prep().transform(seen.join(build.wide().drop(*newer), "id"), keep=("month", "split", "label"))
    build.release()
    error = F.col("prediction") - F.col("label")
    return fitted.model.predict(rows).groupBy("month", "split").agg(
        F.count("*").alias("n"), F.avg("label").alias("mean_price"),
        F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))
