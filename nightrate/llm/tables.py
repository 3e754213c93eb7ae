"""Intermediate tables of corpus jobs.

A long job writes what later steps read more than once as Parquet in the shared
folder and reads it back. That cuts the lineage: when an executor is lost, Spark
repeats tasks from the stored table on, not from the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightrate.session import shared_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with a function of this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same integer ``key`` from batches sorted by it, one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for at, upto in zip(cuts[:-1], cuts[1:]):
            if at:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, upto - at))
    if held:
        yield pa.Table.from_batches(held)
