"""Partition helpers.

A table stored as one small file with one Parquet row group is read by a
single task, even though tokenising or parsing its rows is CPU-heavy. Such
inputs are spread round-robin over the cluster's cores first. Large inputs
already arrive in at least as many partitions as there are cores, and are left
as they are, so this never adds a shuffle at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` repartitioned round-robin when it has fewer partitions than cores."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
