"""Physical plan properties: no Python in the feature plans, broadcast dimensions, pruned scans."""

from conftest import sf_dir
from nightrate.operators import calendar, listings, reviews
from nightrate.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_features_plan(spark):
    data = sf_dir("sf0.001")
    feats, _ = listings.listing_features(read_table(spark, data, "listings"),
                                         read_table(spark, data, "neighbourhoods"),
                                         read_table(spark, data, "neighbourhood_shapes"))
    plan = _plan(feats)
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("BroadcastHashJoin") >= 3


def test_review_features_plan_has_no_python(spark):
    data = sf_dir("sf0.001")
    plan = _plan(reviews.review_features(read_table(spark, data, "reviews"),
                                         read_table(spark, data, "sentiment_lexicon")))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "reviewer_name" not in plan


def test_calendar_scan_reads_only_needed_columns(spark):
    plan = _plan(calendar.calendar_features(read_table(spark, sf_dir("sf0.001"), "calendar_days")))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scan and all("adjusted_price" not in line and "minimum_nights" not in line for line in scan)
