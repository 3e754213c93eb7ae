"""Exact copies of documents by a tree merge of sorted digest runs.

Every input partition makes one sorted run: its distinct digests, each with the
smallest doc_id and the number of rows. Runs then merge in binomial rounds. In
each round, ``FAN_IN`` neighbouring runs swap parts, so that each of them ends
with all their entries for its own range of digests. Its task reads these in
order and folds neighbouring entries of one digest, so it holds one batch at a
time. The number of parts stays the same from round to round, so no partition
ever holds more than its share, and a text with very many copies is one entry
in each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, read_documents, stored

FAN_IN = 8
SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of space characters replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _folded(entries: pa.RecordBatch) -> pa.RecordBatch:
    """One entry for each stretch of neighbouring entries with the same run and digest."""
    new = np.zeros(len(entries), bool)
    new[0] = True
    for key in ("run", "text_sha256", "second_hash"):
        column = entries.column(key)
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(new)
    columns = {name: entries.column(name).take(pa.array(at)) for name in entries.schema.names}
    for name, fold in (("keep_id", np.minimum), ("group_size", np.add)):
        values = entries.column(name)
        columns[name] = pa.array(fold.reduceat(values.to_numpy(), at), values.type)
    return pa.RecordBatch.from_pydict(columns)


def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the entries of a sorted stream; the last of each batch waits, since the next may go on with it."""
    held = None
    for batch in batches:
        if len(batch):
            batch = _folded(batch if held is None else pa.concat_batches([held, batch.select(held.schema.names).cast(held.schema)]))
            held = batch.slice(len(batch) - 1)
            yield batch.slice(0, len(batch) - 1)
    if held is not None:
        yield held


def _merged(entries: DataFrame) -> DataFrame:
    """Sort the entries within their partitions and fold those of one digest."""
    ordered = entries.sortWithinPartitions("run", "text_sha256", "second_hash")
    return map_batches(ordered, fold_sorted, entries.schema)


def merge_runs(runs: DataFrame, count: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge ``count`` sorted runs (column run, from 0) to one entry per digest, in rounds."""
    ranges, merging = 1, True
    while merging:
        count, ranges = -(-count // fan_in), ranges * fan_in
        # The digest's first 28 bits say which of the merged run's ranges it is in.
        part = F.floor(F.conv(F.substring("text_sha256", 1, 7), 16, 10).cast("long") * min(ranges, 2**28) / 2**28)
        runs = _merged(runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", part))
        merging = count > 1
    return runs.drop("run")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of equal texts, one row per document.

    Texts are equal when they are identical after ``normalised``; a null text
    counts as empty. Returns doc_id, keep_id (the smallest doc_id of the group),
    group_size, kept and text_sha256, the digest of the normalised text. Texts
    with one SHA-256 digest count as equal only if a second hash agrees. Repeated
    rows count as copies of each other, and all rows with the smallest doc_id are
    kept. Rows without a doc_id are left out.
    """
    text = normalised(F.col("text"))
    digests = stored(docs.where("doc_id is not null").select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("second_hash"),
        F.spark_partition_id().alias("run")), "digests")
    runs = _merged(digests.select("run", "text_sha256", "second_hash", F.col("doc_id").alias("keep_id"),
                                  F.lit(1).cast("long").alias("group_size")))
    last = digests.agg(F.max("run")).first()[0]
    groups = merge_runs(runs, 1 + (last or 0))
    return digests.join(groups, ["text_sha256", "second_hash"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read_documents(spark, sf_dir))
