"""Session helpers: where jobs may write, and how they size their work.

Jobs write side outputs (audit tables, graph tables, flow trees) and cut lineage with
reliable checkpoints. Both go below the shared folder that the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh folder of
its own; a cluster session without it is an error, since a machine-local folder is not
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.sandflow.outputDir"
HOT_GROUP_CONF = "spark.sandflow.hotGroupRows"
BROADCAST_ROWS_CONF = "spark.sandflow.maxBroadcastRows"
RELEASE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_HOT_GROUP_ROWS = 4_000_000
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    Taken from ``spark.checkpoint.dir``, else from the folder set on the context with
    ``setCheckpointDir``; only a local session with neither gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sandflow-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs: ``spark.sandflow.outputDir`` or a folder below the checkpoints."""
    root = _conf(spark, OUTPUT_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/sandflow-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def hot_group_rows(spark: SparkSession) -> int:
    """Groups with more rows than this are split across tasks by range partitioning."""
    value = _conf(spark, HOT_GROUP_CONF)
    return int(value) if value else DEFAULT_HOT_GROUP_ROWS


def max_broadcast_rows(spark: SparkSession) -> int:
    value = _conf(spark, BROADCAST_ROWS_CONF)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def target_partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, shuffle files are deleted when the action that wrote them ends.

    Otherwise they stay until the driver happens to collect its garbage, so a job of many checkpointed steps keeps the
    files of all of them. Only for steps that run once: a DataFrame that is used in two actions shuffles anew.
    """
    before = spark.conf.get(RELEASE_CONF, None)
    spark.conf.set(RELEASE_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(RELEASE_CONF)
        else:
            spark.conf.set(RELEASE_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the outputs and return the written table."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sandflow`` importable in the Python workers of this application.

    Executor-side Python (Arrow batch functions) refers to this package by name. On a
    cluster the package is shipped at submit time (``--py-files sandflow.zip`` or an
    installed wheel). A local session has no submit step, so the package is zipped once
    per application and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="sandflow-pyfiles-")
    archive = os.path.join(folder, "sandflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
