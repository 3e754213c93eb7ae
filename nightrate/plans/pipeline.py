"""Raw tables → listing, review, calendar and wide feature tables → design matrix.

``FeatureBuild`` is the one place that wires the operators together. Each
feature table is built at most once per build and, when written, read back
from its snapshot so later stages (three model fits, diagnostics) reuse the
stored table instead of recomputing its lineage; this also means a lost
executor only costs the stage that was running.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.functions.columns import CITY_CENTER, DEFAULT_AS_OF
from nightrate.operators import calendar, listings, matrix, reviews
from nightrate.operators.listings import ListingStats
from nightrate.operators.matrix import MatrixPrep
from nightrate.sources.tables import read_table


@dataclass
class BuildSettings:
    cap: float = listings.PRICE_CAP
    center: tuple[float, float] = CITY_CENTER
    as_of: str = DEFAULT_AS_OF
    seed: int = 42
    test_share: float = 0.2
    output_dir: str | None = None
    write_tables: bool = True
    #: The largest feature set that will be asked for; tables that only others need aren't read.
    feature_set: str = "All Features"


@dataclass
class FeatureBuild:
    spark: SparkSession
    data_dir: str
    settings: BuildSettings = field(default_factory=BuildSettings)
    listing_stats: ListingStats | None = None
    #: Tables to use instead of those in ``data_dir``; None stands for a table that there isn't.
    tables: dict[str, DataFrame | None] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame | None:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if not self.settings.write_tables:
            return df
        return self.spark.read.parquet(storage.write_snapshot(df, name, self.settings.output_dir))

    def listing_features(self) -> DataFrame:
        if "listing" not in self._cache:
            df, stats = listings.listing_features(
                self.table("listings"), self.table("neighbourhoods"),
                self.table("neighbourhood_shapes"), self.settings.cap, self.settings.center,
                self.listing_stats)
            self.listing_stats = stats
            self._cache["listing"] = self._stored("listing_features", df)
        return self._cache["listing"]

    def review_features(self) -> DataFrame:
        if "review" not in self._cache:
            df = reviews.review_features(self.table("reviews"), self.table("sentiment_lexicon"),
                                         self.settings.as_of)
            self._cache["review"] = self._stored("review_features", df)
        return self._cache["review"]

    def calendar_features(self) -> DataFrame:
        if "calendar" not in self._cache:
            df = calendar.calendar_features(self.table("calendar_days"))
            self._cache["calendar"] = self._stored("calendar_features", df)
        return self._cache["calendar"]

    def wide(self) -> DataFrame:
        """The wide table with its ``split`` column."""
        if "wide" not in self._cache:
            wanted = matrix.feature_set_numeric(self.settings.feature_set)
            df = matrix.all_features(
                self.listing_features(),
                self.review_features() if "review_count" in wanted else None,
                self.calendar_features() if "median_price" in wanted else None)
            df = matrix.with_split(df, self.settings.seed, self.settings.test_share)
            self._cache["wide"] = self._stored("all_features", df)
        return self._cache["wide"]

    def indicators(self) -> list[str]:
        """Names of the category indicators, which set the width of the models."""
        if "indicators" not in self._cache:
            names = self.listing_features().select(F.explode("indicators").alias("name")).distinct()
            self._cache["indicators"] = sorted(r.name for r in names.collect())
        return self._cache["indicators"]

    def prep(self, feature_set: str = "All Features", fit_rows: str = "train") -> MatrixPrep:
        key = f"prep:{feature_set}:{fit_rows}"
        if key not in self._cache:
            self._cache[key] = matrix.fit_matrix_prep(
                self.wide(), matrix.feature_set_numeric(feature_set), self.indicators(), fit_rows)
        return self._cache[key]

    def assembled(self, feature_set: str = "All Features") -> DataFrame:
        """id, split, label, features — cached, since every fit passes over it many times."""
        key = f"assembled:{feature_set}"
        if key not in self._cache:
            df = self.prep(feature_set).transform(self.wide()).persist()
            self._cache[key] = df
        return self._cache[key]

    def release(self) -> None:
        """Unpersist the cached matrices of this build."""
        for key, value in list(self._cache.items()):
            if key.startswith("assembled:"):
                value.unpersist()
                del self._cache[key]


def training_rows(assembled: DataFrame) -> DataFrame:
    return assembled.where(F.col("split") == "train")
