"""Readers for the rental tables, bound by column name with declared types.

Each table is one Parquet file or folder ``<data_dir>/<name>.parquet``. Columns
are selected by name and cast to the declared type, so extra or reordered
columns in the files never shift values, and Spark prunes every column a job
does not use straight at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, DT, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.DateType(),
                   T.TimestampType())

# Declared column types of every table the jobs read.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "listings": [
        ("id", L), ("name", S), ("description", S), ("host_id", L),
        ("host_is_superhost", S), ("host_total_listings_count", D),
        ("neighbourhood_cleansed", S), ("latitude", D), ("longitude", D),
        ("property_type", S), ("room_type", S), ("accommodates", L),
        ("bathrooms", D), ("bedrooms", D), ("beds", D), ("price", S),
        ("minimum_nights", L), ("maximum_nights", L), ("availability_30", L),
        ("availability_365", L), ("number_of_reviews", L),
        ("review_scores_rating", D), ("review_scores_cleanliness", D),
        ("review_scores_value", D), ("reviews_per_month", D), ("last_scraped", DT),
    ],
    "reviews": [
        ("id", L), ("listing_id", L), ("date", S), ("reviewer_id", L),
        ("reviewer_name", S), ("comments", S),
    ],
    "calendar_days": [
        ("listing_id", L), ("date", DT), ("available", S), ("price", S),
        ("adjusted_price", S), ("minimum_nights", L), ("maximum_nights", L),
    ],
    "listing_updates": [
        ("listing_id", L), ("scraped_at", TS), ("change_type", S), ("price", S),
        ("availability_30", L), ("availability_365", L), ("number_of_reviews", L),
        ("host_is_superhost", S),
    ],
    "neighbourhoods": [("neighbourhood", S), ("neighbourhood_group", S)],
    "neighbourhood_shapes": [
        ("feature_idx", L), ("neighbourhood", S), ("geom_type", S), ("coordinates", S),
    ],
    "sentiment_lexicon": [("word", S), ("polarity", D), ("intensity", D), ("kind", S)],
    "city_listings": [
        ("id", L), ("city", S), ("neighbourhood_cleansed", S), ("latitude", D), ("longitude", D),
        ("property_type", S), ("room_type", S), ("bathrooms", D), ("bedrooms", D), ("beds", D),
        ("price", S), ("minimum_nights", L), ("availability_365", L), ("number_of_reviews", L),
        ("review_scores_rating", D), ("host_is_superhost", S),
    ],
    "cities": [("city", S), ("center_latitude", D), ("center_longitude", D)],
    "city_neighbourhoods": [("city", S), ("neighbourhood", S), ("neighbourhood_group", S)],
}

# Columns without which a table means nothing; other missing columns read as null.
REQUIRED: dict[str, list[str]] = {
    "listings": ["id", "price"],
    "reviews": ["id", "listing_id"],
    "calendar_days": ["listing_id", "available", "price"],
    "listing_updates": ["listing_id", "scraped_at", "change_type"],
    "neighbourhoods": ["neighbourhood", "neighbourhood_group"],
    "neighbourhood_shapes": ["feature_idx", "neighbourhood", "geom_type", "coordinates"],
    "sentiment_lexicon": ["word", "polarity", "intensity", "kind"],
    "city_listings": ["id", "city", "price"],
    "cities": ["city", "center_latitude", "center_longitude"],
    "city_neighbourhoods": ["city", "neighbourhood", "neighbourhood_group"],
}


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    # One NaN would turn every mean and deviation into NaN; treat it as missing.
    if isinstance(dtype, T.DoubleType):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def typed(df: DataFrame, name: str, required: list[str] | None = None) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` by name, cast.

    Raises ValueError when a column of ``required`` (by default ``REQUIRED``) is absent.
    """
    present = set(df.columns)
    absent = [c for c in (REQUIRED[name] if required is None else required) if c not in present]
    if absent:
        raise ValueError(f"{name} has no column {', '.join(absent)}")
    cols = []
    for col_name, dtype in SCHEMAS[name]:
        if col_name in present:
            c = F.col(col_name).cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        cols.append(_nan_to_null(c, dtype).alias(col_name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared types."""
    return typed(spark.read.parquet(table_path(data_dir, name)), name)


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files, typed as in batch.

    A table stored as a folder is streamed file by file as files land in it;
    a table stored as a single file is streamed from its parent folder with a
    file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return typed(reader.parquet(path), name)
    return typed(reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir), name)
