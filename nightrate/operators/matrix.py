"""The wide per-listing table and the model-ready design matrix.

The wide table is the listing feature table left-joined to the per-listing
review and calendar aggregates. Those aggregates have one row per listing, so
however skewed the raw reviews and calendar are, the joins are one-to-one and
the row count is the listing count.

The design matrix standardises every numeric feature with the mean and
population deviation of training rows, fills remaining gaps with the median
of the scaled feature over training rows, and appends the 0/1 category
indicators unscaled. The fitted numbers live in a ``MatrixPrep`` that is saved
with a model, so scoring never looks at statistics of the scored rows, and a
category level that wasn't there in training sets no indicator. The matrix is
kept as one MLlib vector per listing, in which absent levels take no room.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.columns import assign_split
from nightrate.operators.calendar import CALENDAR_FEATURE_COLUMNS
from nightrate.operators.listings import LISTING_FEATURE_COLUMNS
from nightrate.operators.quantiles import exact_medians
from nightrate.operators.reviews import REVIEW_DEFAULTS, REVIEW_FEATURE_COLUMNS

# Numeric listing features (everything of the listing table but id, price, indicators).
LISTING_NUMERIC = [c for c in LISTING_FEATURE_COLUMNS if c not in ("id", "price", "indicators")]
WIDE_COLUMNS = LISTING_FEATURE_COLUMNS + REVIEW_FEATURE_COLUMNS + CALENDAR_FEATURE_COLUMNS
WIDE_NUMERIC = LISTING_NUMERIC + REVIEW_FEATURE_COLUMNS + CALENDAR_FEATURE_COLUMNS

# The feature sets compared by the experiments, in their reporting order.
FEATURE_SETS = ["Listings Only", "With Reviews", "With Calendar", "All Features"]


def feature_set_numeric(name: str) -> list[str]:
    extra = {"Listings Only": [], "With Reviews": REVIEW_FEATURE_COLUMNS,
             "With Calendar": CALENDAR_FEATURE_COLUMNS,
             "All Features": REVIEW_FEATURE_COLUMNS + CALENDAR_FEATURE_COLUMNS}[name]
    return LISTING_NUMERIC + list(extra)


def all_features(listing_feats: DataFrame, review_feats: DataFrame | None,
                 calendar_feats: DataFrame | None) -> DataFrame:
    """Listing features with the given review and calendar features attached, defaults filled."""
    joined = listing_feats
    cols = [F.col(c) for c in LISTING_FEATURE_COLUMNS]
    if review_feats is not None:
        joined = joined.join(review_feats.withColumnRenamed("listing_id", "__rv_id"), F.col("id") == F.col("__rv_id"), "left")
        cols += [F.coalesce(F.col(c), F.lit(REVIEW_DEFAULTS[c])).cast(
            "long" if c == "review_count" else "int" if c == "days_since_last_review" else "double").alias(c)
            for c in REVIEW_FEATURE_COLUMNS]
    if calendar_feats is not None:
        joined = joined.join(calendar_feats.withColumnRenamed("listing_id", "__cl_id"), F.col("id") == F.col("__cl_id"), "left")
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CALENDAR_FEATURE_COLUMNS]
    return joined.select(*cols)


def with_split(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return df.withColumn("split", assign_split("id", seed, test_share))


@dataclass
class MatrixPrep:
    """Fitted scaling and fill statistics of the design matrix."""
    numeric: list[str]
    indicators: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric) + list(self.indicators)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "MatrixPrep":
        return MatrixPrep(**json.loads(text))

    def scaled(self, c: str):
        mean, std = self.means.get(c), self.stds.get(c)
        x = F.col(c).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not std:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)

    def filled(self, c: str):
        med = self.medians.get(c)
        return F.coalesce(self.scaled(c), F.lit(med).cast("double"))

    def _with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the sparse 0/1 vector ``present`` of the fitted indicators; others set nothing."""
        names = self.indicators or [""]
        return CountVectorizerModel.from_vocabulary(
            names, inputCol="indicators", outputCol="present", binary=True).transform(df)

    def transform(self, df: DataFrame, keep: tuple[str, ...] = ("id", "split", "label")) -> DataFrame:
        """Rows with ``features`` (vector in ``feature_names`` order, sparse where that is shorter)."""
        base = df.withColumn("label", F.col("price")) if "label" in keep and "label" not in df.columns else df
        values = [f"value_{c}" for c in self.numeric]
        rows = self._with_indicators(base).select(
            *[c for c in keep if c in base.columns], "present",
            *[F.coalesce(self.filled(c), F.lit(0.0)).alias(v) for c, v in zip(self.numeric, values)])
        inputs = values + (["present"] if self.indicators else [])
        return VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).drop("present", *values)

    def long_form(self, df: DataFrame) -> DataFrame:
        """(id, split, label, feature, value) rows; gaps that survive the fill stay null."""
        values = F.array(*[self.filled(c) for c in self.numeric])
        if self.indicators:
            df = self._with_indicators(df)
            values = F.concat(values, vector_to_array("present"))
        pairs = F.arrays_zip(F.lit(self.feature_names).alias("feature"), values.alias("value"))
        return df.select("id", "split", F.col("price").alias("label"),
                         F.explode(pairs).alias("p")).select("id", "split", "label", "p.feature", "p.value")


def fit_matrix_prep(wide: DataFrame, numeric: list[str], indicators: list[str],
                    fit_rows: str = "train", fills: bool = True) -> MatrixPrep:
    """Fit means, population deviations and, for ``fills``, scaled medians on the chosen rows."""
    rows = wide.where(F.col("split") == fit_rows) if fit_rows != "all" else wide
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"std_{c}")]
    r = rows.agg(*aggs).first()
    prep = MatrixPrep(numeric=list(numeric), indicators=list(indicators),
                      means={c: r[f"mean_{c}"] for c in numeric},
                      stds={c: r[f"std_{c}"] for c in numeric})
    if fills:
        prep.medians = exact_medians(rows, {c: prep.scaled(c) for c in numeric})
    return prep
