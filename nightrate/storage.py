"""Writing result tables as immutable snapshot folders.

Every run writes a fresh ``run=v<version>-<id>`` folder under
``<root>/<table>/`` and never deletes or overwrites older runs, so a failed or
concurrent run cannot corrupt what readers see. The newest complete snapshot
(the one whose ``_SUCCESS`` marker exists and whose name sorts last) is the
table's current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.session import new_run_dir, output_root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def write_snapshot(df: DataFrame, name: str, root: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name``; return its folder."""
    spark = df.sparkSession
    path = new_run_dir(spark, name, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Completely written table folders in ``path``, by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(f.toString() for f in folders
                  if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def latest_snapshot(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest complete snapshot of ``name``, or None."""
    runs = [f for f in complete_folders(spark, table_dir(spark, name, root)) if f.rsplit("/", 1)[-1].startswith("run=")]
    return runs[-1] if runs else None


def read_latest(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    path = latest_snapshot(spark, name, root)
    return spark.read.parquet(path) if path else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))
