"""Per-listing calendar features: price statistics and availability.

The calendar is a bag of day rows: every row counts, repeats included. All
statistics of one listing come out of a single ``groupBy().agg()``, so the
table is scanned and shuffled once. The exact median is Spark's ``median``,
whose partial buffer is a value → count map: map-side partial aggregation
folds a hot listing (one multi-unit listing can hold a tenth of all rows)
down to its distinct prices before the shuffle, so no task ever holds that
listing's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrate.functions.columns import flag_to_int, parse_money

PRICE_STAT_COLUMNS = ["mean_price", "median_price", "price_std_dev"]
CALENDAR_FEATURE_COLUMNS = PRICE_STAT_COLUMNS + ["avg_availability"]


def calendar_day_values(calendar: DataFrame) -> DataFrame:
    """Each calendar row with its price and availability flag as numbers."""
    return calendar.select(
        "listing_id", "date",
        parse_money("price").alias("price_value"),
        flag_to_int("available").alias("available_flag"),
    )


def _stat_columns(with_prices: bool = True, with_availability: bool = True):
    aggs = []
    if with_prices:
        aggs += [
            F.avg("price_value").alias("mean_price"),
            F.median("price_value").alias("median_price"),
            F.stddev_samp("price_value").alias("price_std_dev"),
        ]
    if with_availability:
        aggs.append(F.avg("available_flag").cast("double").alias("avg_availability"))
    return aggs


def calendar_price_stats(calendar: DataFrame) -> DataFrame:
    """Mean, exact median and sample deviation of price per listing (nulls skipped)."""
    return (calendar_day_values(calendar).groupBy("listing_id")
            .agg(*_stat_columns(with_availability=False)))


def availability_ratio(calendar: DataFrame) -> DataFrame:
    """Share of a listing's days flagged available; unknown flags leave the ratio."""
    return (calendar_day_values(calendar).groupBy("listing_id")
            .agg(*_stat_columns(with_prices=False)))


def fill_calendar_features(stats: DataFrame) -> DataFrame:
    """Missing statistics become 0 (one priced day has deviation 0)."""
    return stats.select("listing_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                        for c in CALENDAR_FEATURE_COLUMNS])


def calendar_features(calendar: DataFrame) -> DataFrame:
    """All four calendar features per listing from one aggregation, nulls as 0."""
    stats = calendar_day_values(calendar).groupBy("listing_id").agg(*_stat_columns())
    return fill_calendar_features(stats)


def calendar_median_price_approx(calendar: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate median price per listing with bounded rank error.

    ``percentile_approx`` keeps a fixed-size quantile sketch per listing and
    merges sketches map-side, so memory per listing stays constant however
    many days a listing has. ``accuracy = 1/relative_error`` bounds the rank
    error by ``relative_error · n``.
    """
    accuracy = max(int(round(1.0 / relative_error)), 1)
    return (calendar_day_values(calendar).where(F.col("price_value").isNotNull())
            .groupBy("listing_id")
            .agg(F.count("price_value").alias("n_prices"),
                 F.percentile_approx("price_value", 0.5, accuracy).alias("approx_median_price")))


def monthly_availability(calendar: DataFrame) -> DataFrame:
    """Per listing and calendar month: days offered, share available, mean and max price.

    Every row counts (repeats included, as in the other calendar features).
    The month is the first day of the row's month. A listing holding a large
    share of the calendar is combined map-side per (listing, month) before the
    shuffle, so its rows never meet in one task.
    """
    v = calendar_day_values(calendar).withColumn("month", F.trunc("date", "month"))
    return v.groupBy("listing_id", "month").agg(
        F.count("*").alias("days"),
        F.avg("available_flag").cast("double").alias("share_available"),
        F.avg("price_value").alias("mean_price"),
        F.max("price_value").alias("max_price"))


def nightly_prices(calendar: DataFrame) -> DataFrame:
    """The exact median price of each listing's nights; null for nights without a price."""
    return (calendar_day_values(calendar).where("date is not null").groupBy("listing_id", "date")
            .agg(F.median("price_value").alias("asked_price")))


def free_stretches(calendar: DataFrame) -> DataFrame:
    """Each listing's longest runs of free nights on consecutive dates, and whether some stay fits into them.

    A night is free if any of its rows is available; its minimum stay is the smallest among those rows. A stay
    fits if some night's minimum is no more than the nights from there to the end. Rows are folded to one per
    night before the shuffle, so a listing comes to its task with no more rows than there are dates.
    """
    nights = calendar.where((F.col("available") == "t") & F.col("date").isNotNull()).groupBy("listing_id", "date").agg(
        F.min("minimum_nights").alias("minimum"))
    # Within a run, the date and the row number grow together.
    place = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    earliest_end = F.datediff("date", F.lit("1970-01-01").cast("date")) + F.col("minimum") - 1
    runs = nights.withColumn("run", F.date_sub("date", place)).groupBy("listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").cast("int").alias("nights"),
        F.min(earliest_end).alias("earliest_end"))
    fits = F.col("earliest_end") <= F.datediff("last_night", F.lit("1970-01-01").cast("date"))
    return runs.select("listing_id", "first_night", "last_night", "nights", F.coalesce(fits, F.lit(False)).alias("bookable"))
