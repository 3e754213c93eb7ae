"""Readers for the raw scrape files: CSV (optionally gzip) and GeoJSON boundaries.

CSV files are read as text by header name and then cast, so extra or
reordered columns never shift values; quoted fields may hold commas, doubled
quotes and newlines. A gzip file cannot be split, so a folder of several
files is the scalable layout. GeoJSON boundaries become the shapes table
(feature_idx, neighbourhood, geom_type, coordinates as JSON text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.columns import MISSING_TOKENS
from nightrate.sources.tables import SCHEMAS, typed


def read_csv_table(spark: SparkSession, path: str, name: str, multiline: bool = True,
                   required: list[str] | None = None) -> DataFrame:
    """Read a scraped CSV as table ``name``: strings by header, then declared types.

    Missing-value tokens (``NA``, ``N/A``, …) become null in typed columns;
    text columns keep them, so price parsing can still see them.
    """
    # Spark reads text equal to nullValue as null; a character that no text holds keeps quoted empty text.
    raw = (spark.read.option("header", True).option("multiLine", multiline).option("nullValue", "\u0000")
           .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE")
           .csv(path))
    declared = dict(SCHEMAS[name])
    cols = []
    for c in raw.columns:
        if c in declared and declared[c].simpleString() != "string":
            v = F.when(F.col(c).isin(MISSING_TOKENS), None).otherwise(F.col(c))
            cols.append(v.try_cast(declared[c]).alias(c))
        else:
            cols.append(F.col(c))
    return typed(raw.select(*cols), name, required)


def read_geojson_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection into the shapes table, in file order.

    A file that holds no list of features makes the reading job fail with its path.
    """
    schema = ("type string, features array<struct<type: string, "
              "properties: struct<neighbourhood: string>, "
              "geometry: struct<type: string, coordinates: string>>>")
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    listed = F.coalesce("features", F.raise_error(F.lit(f"no GeoJSON features in {path}")).cast(doc.schema["features"].dataType))
    feats = doc.select(F.posexplode(listed).alias("feature_idx", "f"))
    return feats.select(
        F.col("feature_idx").cast("long").alias("feature_idx"),
        F.col("f.properties.neighbourhood").alias("neighbourhood"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
