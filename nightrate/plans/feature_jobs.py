"""Feature jobs: each reads the raw tables under ``data_dir`` and returns a DataFrame.

Every job has the signature ``(spark, data_dir, **settings)``; settings
default to the pipeline's standard values (price cap 200, centre Puerta del
Sol, as-of 2025-07-01, seed 42).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.columns import (CITY_CENTER, DEFAULT_AS_OF, clean_text, haversine_km,
                                         assign_split)
from nightrate import storage
from nightrate.operators import calendar, evaluation, listings, matrix, reviews, spatial
from nightrate.plans.pipeline import BuildSettings, FeatureBuild
from nightrate.sources.tables import read_table


def _kept(spark, data_dir, cap=listings.PRICE_CAP) -> DataFrame:
    return listings.keep_under_cap(read_table(spark, data_dir, "listings"), cap)


# --- calendar -----------------------------------------------------------------

def calendar_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation of calendar prices per listing."""
    return calendar.calendar_price_stats(read_table(spark, data_dir, "calendar_days"))


def availability_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listing's calendar days flagged available."""
    return calendar.availability_ratio(read_table(spark, data_dir, "calendar_days"))


def calendar_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Calendar features per listing (gaps as 0), written as a table."""
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    return build.calendar_features()


def calendar_day_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar row's price and availability as numbers."""
    return calendar.calendar_day_values(read_table(spark, data_dir, "calendar_days"))


def calendar_median_price_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median calendar price per listing with bounded rank error."""
    return calendar.calendar_median_price_approx(read_table(spark, data_dir, "calendar_days"))


# --- reviews ------------------------------------------------------------------

def review_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per listing, comment-less ones included."""
    return reviews.review_count(read_table(spark, data_dir, "reviews"))


def avg_review_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comment length per listing, ignoring reviews without comments."""
    return reviews.avg_review_length(read_table(spark, data_dir, "reviews"))


def review_recency_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days from each listing's latest review to ``as_of``."""
    return reviews.review_recency(read_table(spark, data_dir, "reviews"), as_of)


def avg_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review sentiment per listing, comment-less reviews counting 0."""
    return reviews.avg_sentiment(read_table(spark, data_dir, "reviews"),
                                 read_table(spark, data_dir, "sentiment_lexicon"))


def review_features_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """All review features per listing with defaults, written as a table."""
    build = FeatureBuild(spark, data_dir, BuildSettings(as_of=as_of, output_dir=output_dir))
    return build.review_features()


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of each distinct review."""
    return reviews.review_sentiment(read_table(spark, data_dir, "reviews"),
                                    read_table(spark, data_dir, "sentiment_lexicon"))


def review_dates_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Parsed date, days before ``as_of`` and comment length per review."""
    return reviews.review_dates(read_table(spark, data_dir, "reviews"), as_of)


# --- listings -----------------------------------------------------------------

def listing_price_parse_job(spark: SparkSession, data_dir: str,
                            cap: float = listings.PRICE_CAP) -> DataFrame:
    """Parsed price and price-cap flag per listing."""
    return listings.listing_price_parse(read_table(spark, data_dir, "listings"), cap)


def listing_center_distance_job(spark: SparkSession, data_dir: str,
                                center: tuple[float, float] = CITY_CENTER) -> DataFrame:
    """Great-circle distance from each listing to the city centre."""
    lst = read_table(spark, data_dir, "listings")
    return lst.select("id", haversine_km("latitude", "longitude", center[0], center[1])
                      .alias("distance_to_center_km"))


def listing_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's district by exact neighbourhood lookup."""
    lst = read_table(spark, data_dir, "listings").select("id", "neighbourhood_cleansed")
    return spatial.attach_district(lst, read_table(spark, data_dir, "neighbourhoods")) \
        .select("id", "neighbourhood_cleansed", "neighbourhood_group")


def listings_per_neighbourhood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings per exact neighbourhood name."""
    return spatial.listings_per_neighbourhood(_kept(spark, data_dir))


def coverage_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood names per source and how many listing names each covers."""
    return spatial.coverage_counts(_kept(spark, data_dir), read_table(spark, data_dir, "neighbourhoods"),
                                   read_table(spark, data_dir, "neighbourhood_shapes"))


def median_fill_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians and gap counts of the median-filled listing columns."""
    return listings.median_fill_values(read_table(spark, data_dir, "listings"))


def approx_median_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the numeric listing columns."""
    return listings.approx_median_fill(read_table(spark, data_dir, "listings"))


def listing_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The listing feature table, written as a table."""
    return FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir)).listing_features()


def listings_with_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with their review features, defaults for unreviewed ones."""
    kept = _kept(spark, data_dir).select("id")
    rv = reviews.review_features(read_table(spark, data_dir, "reviews"),
                                 read_table(spark, data_dir, "sentiment_lexicon"))
    rv = rv.withColumnRenamed("listing_id", "__rid")
    joined = kept.join(rv, kept["id"] == rv["__rid"], "left")
    return joined.select(
        "id",
        F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"),
        F.coalesce("avg_review_length", F.lit(0.0)).alias("avg_review_length"),
        F.coalesce("days_since_last_review", F.lit(365)).alias("days_since_last_review"),
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"))


def listings_with_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with their calendar features, zeros without calendar rows."""
    kept = _kept(spark, data_dir).select("id")
    cf = calendar.calendar_features(read_table(spark, data_dir, "calendar_days"))
    cf = cf.withColumnRenamed("listing_id", "__cid")
    joined = kept.join(cf, kept["id"] == cf["__cid"], "left")
    return joined.select("id", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                 for c in calendar.CALENDAR_FEATURE_COLUMNS])


def all_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The wide per-listing table, written as a table."""
    wide = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir)).wide()
    return wide.select(*matrix.WIDE_COLUMNS)


def train_test_split_job(spark: SparkSession, data_dir: str, seed: int = 42,
                         test_share: float = 0.2) -> DataFrame:
    """Stable 80/20 split of the kept listings."""
    return _kept(spark, data_dir).select("id", assign_split("id", seed, test_share).alias("split"))


def neighbourhood_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: kept listings, mean and median price, mean calendar availability."""
    kept = spatial.attach_district(_kept(spark, data_dir), read_table(spark, data_dir, "neighbourhoods"))
    cf = calendar.calendar_features(read_table(spark, data_dir, "calendar_days")) \
        .select(F.col("listing_id").alias("__cid"), "avg_availability")
    joined = kept.join(cf, kept["id"] == cf["__cid"], "left")
    return joined.groupBy("neighbourhood_group").agg(
        F.count("*").alias("n_listings"),
        F.avg("price_value").alias("mean_price"),
        F.median("price_value").alias("median_price"),
        F.avg("avg_availability").alias("mean_availability"))


# --- spatial ------------------------------------------------------------------

def neighbourhood_geometry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and area-weighted centroid per neighbourhood boundary."""
    return spatial.neighbourhood_geometry(read_table(spark, data_dir, "neighbourhood_shapes"))


def neighbourhood_true_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with holes subtracted and the latitude correction applied."""
    return spatial.true_geometry(read_table(spark, data_dir, "neighbourhood_shapes"))


def polygon_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rings the area features use, one row per ring."""
    return spatial.polygon_rings(spatial.usable_features(
        read_table(spark, data_dir, "neighbourhood_shapes")))


def _spatial_listing(spark, data_dir) -> tuple[DataFrame, listings.ListingStats]:
    base = listings.spatial_base(read_table(spark, data_dir, "listings"), None,
                                 read_table(spark, data_dir, "neighbourhood_shapes"))
    return base, listings.fit_listing_stats(base)


def listing_neighbourhood_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept listing's neighbourhood area, misses filled with the listing-row median."""
    base, stats = _spatial_listing(spark, data_dir)
    return base.select("id", F.when(F.col("matched"), F.col("area_km2"))
                       .otherwise(F.lit(stats.area_median).cast("double")).alias("neighborhood_area_km2"),
                       "matched")


def listing_centroid_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the own neighbourhood's centroid, 0 without geometry."""
    base, _ = _spatial_listing(spark, data_dir)
    return base.select("id", F.when(F.col("matched"), haversine_km(
        "latitude", "longitude", "centroid_lat", "centroid_lon")).otherwise(F.lit(0.0))
        .alias("distance_to_neighborhood_center_km"))


def neighbourhood_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per km² of each kept listing's neighbourhood, gaps median-filled."""
    base, stats = _spatial_listing(spark, data_dir)
    return listings.apply_listing_stats(base, stats).select("id", "neighborhood_density")


# --- categories and scaling -----------------------------------------------------

def one_hot_encoding_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Indicator features of the listing categories in long form; level lists written."""
    kept = spatial.attach_district(_kept(spark, data_dir), read_table(spark, data_dir, "neighbourhoods"))
    levels = listings.fit_levels(kept)
    storage.write_snapshot(spark.createDataFrame(
        [(c, i + 1, lv) for c in listings.CATEGORY_COLUMNS for i, lv in enumerate(levels[c])],
        "column_name string, position int, level string"), "category_levels", output_dir)

    def flags(c: str):
        return F.transform(F.lit(levels[c]).cast("array<string>"), lambda level: F.struct(
            F.concat(F.lit(f"{c}_"), level).alias("feature"),
            F.coalesce(F.col(c) == level, F.lit(False)).alias("value")))

    return kept.select("id", F.inline(F.concat(*[flags(c) for c in listings.CATEGORY_COLUMNS])))


def standard_scaling_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every numeric wide-table feature standardised over all rows, long form; statistics written."""
    build = FeatureBuild(spark, data_dir, BuildSettings(output_dir=output_dir))
    wide = build.wide()
    prep = matrix.fit_matrix_prep(wide, matrix.WIDE_NUMERIC, [], fit_rows="all", fills=False)
    storage.write_snapshot(spark.createDataFrame(
        [(c, prep.means[c], prep.stds[c]) for c in prep.numeric],
        "feature string, mean double, std double"), "scaling_statistics", output_dir)
    pairs = F.arrays_zip(F.array(*[F.lit(c) for c in prep.numeric]).alias("feature"),
                         F.array(*[prep.scaled(c) for c in prep.numeric]).alias("scaled"))
    return wide.select("id", F.explode(pairs).alias("p")).select("id", "p.feature", "p.scaled")


def impute_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features with remaining gaps filled by each feature's exact median."""
    build = FeatureBuild(spark, data_dir)
    wide = build.wide()
    prep = matrix.fit_matrix_prep(wide, matrix.WIDE_NUMERIC, [], fit_rows="all")
    pairs = F.arrays_zip(F.array(*[F.lit(c) for c in prep.numeric]).alias("feature"),
                         F.array(*[prep.filled(c) for c in prep.numeric]).alias("value"))
    return wide.select("id", F.explode(pairs).alias("p")).select("id", "p.feature", "p.value")


def design_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready matrix in long form, statistics fitted on training rows."""
    build = FeatureBuild(spark, data_dir)
    return build.prep("All Features").long_form(build.wide())


def feature_set_widths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four compared feature sets with widths and row counts."""
    build = FeatureBuild(spark, data_dir)
    counts = build.wide().agg(F.count("*").alias("n_rows"),
                              F.count_if(F.col("split") == "test").cast("long").alias("n_test")).first()
    n_ind = len(build.indicators())
    return spark.createDataFrame(
        [(name, i + 1, len(matrix.feature_set_numeric(name)) + n_ind, counts["n_rows"], counts["n_test"])
         for i, name in enumerate(matrix.FEATURE_SETS)],
        "feature_set string, set_order int, n_features long, n_rows long, n_test long")


# --- text ---------------------------------------------------------------------

def clean_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions lower-cased without punctuation or digits."""
    return read_table(spark, data_dir, "listings").select("id", clean_text("description").alias("clean_text"))


# --- calendar baseline ----------------------------------------------------------

def baseline_pairs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """(id, split, label, prediction): listing price against its calendar median price."""
    kept = _kept(spark, data_dir).select("id", "price_value")
    stats = calendar.calendar_price_stats(read_table(spark, data_dir, "calendar_days")) \
        .where(F.col("median_price").isNotNull()).select(F.col("listing_id").alias("__cid"), "median_price")
    joined = kept.join(stats, kept["id"] == stats["__cid"])
    return joined.select("id", assign_split("id", seed).alias("split"),
                         F.col("price_value").alias("label"), F.col("median_price").alias("prediction"))


def calendar_price_baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of predicting price by calendar median, per split and overall."""
    return baseline_metrics(baseline_pairs(spark, data_dir))


def baseline_metrics(pairs: DataFrame) -> DataFrame:
    """One row for each of train, test and all; a split without pairs has n 0 and null metrics."""
    found = evaluation.metrics(pairs.select(F.explode(F.array("split", F.lit("all"))).alias("split"), "label", "prediction"), ["split"])
    splits = pairs.sparkSession.createDataFrame([("train",), ("test",), ("all",)], "split string")
    return splits.join(found, "split", "left").fillna(0, ["n"])


def residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed error per calendar-baseline prediction."""
    return evaluation.residuals(baseline_pairs(spark, data_dir), ["id", "split"])


def residual_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of baseline errors per split."""
    return evaluation.residual_stats(baseline_pairs(spark, data_dir), ["split"])


def calibration_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration line, joint range and R² of the baseline per split."""
    return evaluation.calibration_line(baseline_pairs(spark, data_dir), ["split"])


def error_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of test-split baseline errors."""
    return evaluation.error_histogram(baseline_pairs(spark, data_dir).where(F.col("split") == "test"))


def error_kde_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curve of test-split baseline errors."""
    return evaluation.error_kde(baseline_pairs(spark, data_dir).where(F.col("split") == "test"))



# --- added reports ----------------------------------------------------------------

def calendar_monthly_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality per listing and month: days offered, share available, mean and max price."""
    return calendar.monthly_availability(read_table(spark, data_dir, "calendar_days"))


def host_listing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listing count, listings under the cap, their mean price, superhost, areas."""
    return listings.host_summary(read_table(spark, data_dir, "listings"))
