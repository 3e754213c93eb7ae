"""Prices of several cities, each by its own model."""

from conftest import sf_dir

from nightrate import storage
from nightrate.functions.columns import parse_money
from nightrate.operators.models import BoostingSettings
from nightrate.plans import city_jobs
from nightrate.sources.tables import read_table


def test_districts_and_distances_of_cities(spark):
    # Made-up cities: A has a lookup with a repeated row, B has none, C has no centre.
    listings = spark.createDataFrame(
        [(1, "A", "n1", 0.0, 1.0, "$10"), (2, "A", "n2", None, None, "$20"), (3, "B", "n1", 0.0, 179.0, "$30"),
         (4, "C", None, 1.0, 1.0, "$40"), (5, "A", "n1", 0.0, 0.0, "$900")],
        "id long, city string, neighbourhood_cleansed string, latitude double, longitude double, price string")
    for name in ("property_type", "room_type", "host_is_superhost"):
        listings = listings.selectExpr("*", f"cast(null as string) {name}")
    for name in ("bathrooms", "bedrooms", "beds", "minimum_nights", "availability_365", "number_of_reviews", "review_scores_rating"):
        listings = listings.selectExpr("*", f"1D {name}")
    cities = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, -179.0)], "city string, center_latitude double, center_longitude double")
    lookup = spark.createDataFrame([("A", "n1", "west")] * 2, "city string, neighbourhood string, neighbourhood_group string")
    got = {r.id: r for r in city_jobs.city_features(listings, cities, lookup).collect()}
    assert {i: r.neighbourhood_group for i, r in got.items()} == {1: "west", 2: None, 3: "n1", 4: None}
    assert abs(got[1].distance_to_center_km - 111.194927) < 1e-6 and abs(got[3].distance_to_center_km - 222.389853) < 1e-5
    assert got[2].distance_to_center_km is None and got[4].distance_to_center_km is None


def test_every_kept_listing_is_priced_by_its_city(spark, scratch_dir):
    data = sf_dir("sf0.001")
    rows = city_jobs.city_price_predictions_job(spark, data, BoostingSettings(n_trees=2), scratch_dir).collect()
    kept = read_table(spark, data, "city_listings").where(parse_money("price") < 200)
    assert sorted(r.id for r in rows) == sorted(r.id for r in kept.collect())
    trained = {r.city for r in rows if r.split == "train"}
    assert all((r.prediction is not None) == (r.city in trained) for r in rows)
    errors = storage.read_latest(spark, "city_price_metrics", scratch_dir).collect()
    assert {(r.city, r.split) for r in errors} == {(r.city, r.split) for r in rows if r.city in trained}
