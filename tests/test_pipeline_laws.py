"""Row-count and scaling laws of the feature pipeline on the smallest tables."""

import math

from pyspark.sql import functions as F

from conftest import sf_dir
from nightrate.operators import listings
from nightrate.plans import feature_jobs, ingest_jobs
from nightrate.plans.pipeline import FeatureBuild
from nightrate.sources.tables import read_table


def test_one_row_per_kept_listing(spark):
    for sf in ("sf0.001", "odd"):
        data = sf_dir(sf)
        kept = listings.keep_under_cap(read_table(spark, data, "listings")).count()
        build = FeatureBuild(spark, data)
        lf, wide = build.listing_features(), build.wide()
        assert lf.count() == kept == wide.count() == wide.select("id").distinct().count()
        assert feature_jobs.listings_with_reviews_job(spark, data).count() == kept
        assert feature_jobs.listings_with_calendar_job(spark, data).count() == kept


def test_training_rows_are_standardised(spark):
    build = FeatureBuild(spark, sf_dir("sf0.001"))
    prep = build.prep()
    train = build.wide().where(F.col("split") == "train")
    for c in prep.numeric:
        if not prep.stds[c]:
            continue
        mean, std = train.agg(F.avg(prep.scaled(c)), F.stddev_pop(prep.scaled(c))).first()
        assert abs(mean) < 1e-9 and math.isclose(std, 1.0, rel_tol=1e-9), c


def test_ingest_listings_keeps_every_row(spark):
    data = sf_dir("odd")
    src = read_table(spark, data, "listings")
    valid, rejected = ingest_jobs.validate_listings(src)
    assert valid.count() + rejected.count() == src.count()


def test_design_matrix_is_one_row_per_listing_and_feature(spark):
    data = sf_dir("sf0.001")
    dm = feature_jobs.design_matrix_job(spark, data)
    widths = {r.feature_set: r for r in feature_jobs.feature_set_widths_job(spark, data).collect()}
    full = widths["All Features"]
    assert dm.count() == full.n_rows * full.n_features
    assert dm.select("id", "feature").distinct().count() == dm.count()
    assert widths["Listings Only"].n_features + 8 == full.n_features
