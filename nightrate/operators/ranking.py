"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate import storage


def ranked(df: DataFrame, group: str, order: list[Column], rank: str, table: str,
           output_dir: str | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, 3 …) within ``group``, nulls being one group; written as ``table`` on the way.

    Rows are dealt to partitions by range, so a large group is sorted by many
    tasks. Each counts from where the partitions before it end.
    """
    dealt = df.repartitionByRange(F.col(group), *order).withColumn("part", F.spark_partition_id())
    dealt = df.sparkSession.read.parquet(storage.write_snapshot(dealt, table, output_dir))
    before = Window.partitionBy("in_group").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("in_group"), F.col("part").alias("in_part")).agg(F.count("*").alias("n"))
              .select("in_group", "in_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    own = F.row_number().over(Window.partitionBy("part", group).orderBy(*order))
    return (dealt.withColumn(rank, own.cast("long"))
            .join(starts, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("in_group")))
            .withColumn(rank, F.col(rank) + F.col("start")).drop("part", "in_group", "in_part", "start"))
