"""Bounded samples of labelled documents, and a small optimiser for models fitted on them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_test_third(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, chosen by doc_id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """doc_id, text and label (int) of about ``max_docs`` labelled documents outside the test third.

    Hashes of doc_id choose the documents, so the sample is the same on each run.
    Documents whose label is null aren't used.
    """
    labels = labels.where(F.col(label).isNotNull() & ~in_test_third()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, max_docs / max(1, labels.count()))
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < F.lit(share * 2**53)
    return docs.where(chosen & ~in_test_third()).select("doc_id", "text").join(labels.where(chosen), "doc_id")


def minimise(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 400, rate: float = 0.1) -> np.ndarray:
    """Adam (Kingma and Ba, 2015) with a falling rate."""
    x, mean, square = start.astype(float), np.zeros(start.shape), np.zeros(start.shape)
    for step in range(1, steps + 1):
        g = slope(x)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        x -= rate * (1 - step / (steps + 1)) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x
