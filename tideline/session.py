"""Session helpers: shared work folders, time zone and size checks.

Jobs that write intermediate or final outputs (quarantine folders, sink tables,
streaming checkpoints) put them under the folder the session names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder). A local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would lose data when an executor goes away.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
            )
        folder = tempfile.mkdtemp(prefix="tideline-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts at most limit + 1
    rows on the executors and brings only the number to the driver."""
    return df.limit(limit + 1).count() <= limit


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python tasks of the session.

    Jobs that run Python on executors (``mapInPandas``, stateful streaming)
    call this first. The package is zipped once per session into a temporary
    folder of the driver's machine and handed to Spark, which serves it to
    every executor; shared storage is not needed.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tideline-"), "tideline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def task_partitions(spark: SparkSession) -> int:
    """Partitions for an explicit repartition that adaptive execution will
    not merge: the number of cores on a local master, else the session's
    ``spark.sql.shuffle.partitions``."""
    if spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
