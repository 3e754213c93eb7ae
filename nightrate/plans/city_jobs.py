"""Price models for many cities: each has its own centre, districts, fill values and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.functions.columns import haversine_km
from nightrate.operators import evaluation, matrix, models
from nightrate.operators.listings import CATEGORY_COLUMNS, keep_under_cap
from nightrate.operators.models import BoostingSettings
from nightrate.plans.model_jobs import _parallel
from nightrate.sources.tables import read_table

NUMERIC = ["latitude", "longitude", "distance_to_center_km", "bathrooms", "bedrooms", "beds", "minimum_nights",
           "availability_365", "number_of_reviews", "review_scores_rating", "superhost"]


def city_features(listings: DataFrame, cities: DataFrame, lookup: DataFrame) -> DataFrame:
    """Kept listings with their split, the distance to their own city's centre and their district.

    Districts come from ``lookup`` by city and neighbourhood; in a city without any lookup
    row the neighbourhood itself serves as district.
    """
    districts = lookup.groupBy("city", F.col("neighbourhood").alias("neighbourhood_cleansed")).agg(
        F.min("neighbourhood_group").alias("found"))
    covered = lookup.select("city", F.lit(True).alias("covered")).distinct()
    joined = (keep_under_cap(listings).join(cities, "city", "left").join(covered, "city", "left")
              .join(districts, ["city", "neighbourhood_cleansed"], "left"))
    levels = F.array(*[F.concat(F.lit(f"{c}_"), F.col(c)) for c in CATEGORY_COLUMNS])
    return (matrix.with_split(joined).withColumns({
        "price": F.col("price_value"),
        "distance_to_center_km": haversine_km("latitude", "longitude", "center_latitude", "center_longitude"),
        "neighbourhood_group": F.when(F.col("covered"), F.col("found")).otherwise(F.col("neighbourhood_cleansed")),
        "superhost": F.when(F.col("host_is_superhost") == "t", 1).otherwise(0)})
        .withColumn("indicators", F.array_compact(levels))
        .select("id", "city", "price", "neighbourhood_group", "split", "indicators", *NUMERIC))


def predict_city(rows: DataFrame, boosting: BoostingSettings) -> DataFrame:
    """One city's rows with the ``prediction`` of a model fitted on its training rows; null without any."""
    train = rows.where("split = 'train'")
    names = sorted(r.name for r in train.select(F.explode("indicators").alias("name")).distinct().collect())
    if train.isEmpty():
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    prep = matrix.fit_matrix_prep(rows, NUMERIC, names)
    fitted_on = prep.transform(train).persist()
    model = models.fit_boosting(fitted_on, boosting)
    fitted_on.unpersist()
    return model.predict(prep.transform(rows, keep=tuple(rows.columns)))


def city_price_predictions_job(spark: SparkSession, data_dir: str, boosting: BoostingSettings | None = None,
                               output_dir: str | None = None) -> DataFrame:
    """Every kept listing's price by its own city's boosted model; errors per city and split are written.

    The features are written by city, so that each fit reads its own city only. Several cities are fitted at a time.
    """
    features = city_features(*[read_table(spark, data_dir, t) for t in ("city_listings", "cities", "city_neighbourhoods")])
    path = storage.write_snapshot(features, "city_features", output_dir, partition_by=["city"])
    stored = spark.read.schema(features.schema).parquet(path)
    cities = [r.city for r in stored.select("city").distinct().orderBy("city").collect()]

    def predicted(city: str) -> str:
        out = predict_city(stored.where(F.col("city") == city), boosting or BoostingSettings()).select(
            "id", "city", "price", "distance_to_center_km", "neighbourhood_group", "split", "prediction")
        return storage.write_snapshot(out, "city_price_parts", output_dir)

    if not cities:
        return stored.select("id", "city", "price", "distance_to_center_km", "neighbourhood_group", "split",
                             F.lit(None).cast("double").alias("prediction"))
    result = spark.read.parquet(*_parallel(predicted, cities))
    storage.write_snapshot(evaluation.metrics(result.withColumnRenamed("price", "label").where("prediction is not null"),
                                              ["city", "split"]), "city_price_metrics", output_dir)
    return result
