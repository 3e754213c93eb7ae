"""Spark session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster: checkpoints and written
tables live under the shared folder named by ``spark.checkpoint.dir`` (or the
one the SparkContext already uses). Only a local-mode session that has no such
folder gets a fresh temporary one, which is what tests and laptops need.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.nightrate.output.dir"
_shipping = threading.Lock()


def build_session(app_name: str = "nightrate", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    AQE coalesces the small per-listing shuffles and splits skewed join
    partitions; the session time zone is pinned so dates and timestamps mean
    the same thing on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return re.match(r"local(\[|$)", spark.sparkContext.master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, the same in every session.

    This is ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir`` (Spark appends a random name per context,
    which is taken off again). Only a local-mode session with neither gets a
    fresh temporary folder; a cluster session without one is a configuration
    error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightrate-shared-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def ship_package(spark: SparkSession) -> None:
    """Send this package to Spark's Python workers, once for each SparkContext.

    Functions that run in tasks can then import it on machines where it isn't
    installed. A package that already came as an archive is on the workers.
    """
    package = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping:  # jobs in several threads may ask at once, and Spark refuses a second file of that name
        if package.is_dir() and not any(path.endswith(f"/{package.name}.zip") for path in sc.listFiles):
            sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='nightrate-package-')}/{package.name}", "zip",
                                             package.parent, package.name))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.nightrate.output.dir`` wins; otherwise a ``tables`` folder beside
    the session's checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/tables"


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, never-before-used folder path for one run's output of ``name``.

    Jobs never overwrite or delete earlier output; each run writes a new
    snapshot folder. Its name begins with the next free version number, so the
    newest sorts last even when runs follow each other within a moment.
    """
    base = f"{(root or output_root(spark)).rstrip('/')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
    versions = [int(m[1]) for m in (re.match(r"run=v(\d+)-", x) for x in names) if m]
    return f"{base}/run=v{max(versions, default=0) + 1:010d}-{uuid.uuid4().hex[:12]}"
