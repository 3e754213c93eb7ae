"""The feature table straight from scraped files: CSV, gzip-compressed or not, and GeoJSON."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from nightrate.operators import listings, matrix
from nightrate.plans.pipeline import BuildSettings, FeatureBuild
from nightrate.sources.files import read_csv_table, read_geojson_shapes

# Columns that the features are made from.
NEEDED = {
    "listings": ["id", "price", "host_is_superhost", "reviews_per_month", "room_type", "property_type",
                 "neighbourhood_cleansed", *listings.MEDIAN_FILL_COLUMNS, *listings.COPIED_COLUMNS],
    "reviews": ["id", "listing_id", "date", "comments"],
    "calendar_days": ["listing_id", "available", "price"],
}


def read_districts(spark: SparkSession, path: str) -> DataFrame | None:
    """The district lookup, or None when the file is missing, unreadable or has no districts."""
    try:
        districts = read_csv_table(spark, path, "neighbourhoods")
        districts.count()
        return districts
    except (PySparkException, ValueError):
        return None


def features_from_files(spark: SparkSession, files: dict[str, str], lexicon: DataFrame,
                        output_dir: str | None = None) -> DataFrame:
    """The wide per-listing table from raw files.

    ``files`` gives the paths of listings, reviews, calendar_days and neighbourhoods (CSV) and of
    neighbourhood_shapes (GeoJSON). Without a usable neighbourhoods file, a listing's district is
    its neighbourhood. Any other file that is missing or lacks a column fails the job by name.
    """
    tables: dict[str, DataFrame | None] = {"sentiment_lexicon": lexicon,
                                           "neighbourhoods": read_districts(spark, files["neighbourhoods"])}
    for name in [*NEEDED, "neighbourhood_shapes"]:
        try:
            tables[name] = (read_geojson_shapes(spark, files[name]) if name == "neighbourhood_shapes"
                            else read_csv_table(spark, files[name], name, required=NEEDED[name]))
        except PySparkException as error:
            raise ValueError(f"cannot read {name} from {files[name]}") from error
    build = FeatureBuild(spark, "", BuildSettings(output_dir=output_dir), tables=tables)
    return build.wide().select(*matrix.WIDE_COLUMNS)
