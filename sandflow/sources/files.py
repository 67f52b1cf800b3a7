"""Files below a folder, wherever Spark's default or named file system keeps them.

Tasks open files through ``pyarrow.fs``. A path is first completed by ``qualified``, on Spark's driver, where the
session's default file system is known; a task could only guess and would take its own disk.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.session import ship_package, target_partitions

URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)
#: Names under which Hadoop and Arrow know the same store.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system; one without a scheme is in the session's default one."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(system.makeQualified(found).toString()).rstrip("/")


def filesystem_for(uri: str):
    """The Arrow file system of a qualified path, and the path within it. Characters in names stand for themselves."""
    from pyarrow import fs

    parts = URI.fullmatch(uri)
    if parts is None or parts[1] == "file":
        return fs.LocalFileSystem(), "/" + parts[3].lstrip("/") if parts else uri
    system, base = fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(parts[1], parts[1])}://{parts[2] or ''}/")
    return system, base.rstrip("/") + parts[3]


def nested_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """``(path, folder, name, size)`` of the files exactly one folder below ``root`` whose names end in ``suffix``.

    Every name counts, also one that starts with ``_`` or a dot, which Spark's own readers pass over. The driver lists
    the folders; tasks list the files in them.
    """
    from pyarrow import fs

    ship_package(spark)
    root = qualified(spark, root)
    system, base = filesystem_for(root)
    folders = [(f.base_name,) for f in system.get_file_info(fs.FileSelector(base)) if f.type == fs.FileType.Directory]

    def list_files(batches):
        system, base = filesystem_for(root)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                files = [f for f in system.get_file_info(fs.FileSelector(f"{base}/{folder}")) if f.type == fs.FileType.File and f.base_name.endswith(suffix)]
                names = [f.base_name for f in files]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{root}/{folder}/{n}" for n in names], pa.string()), pa.array([folder] * len(files), pa.string()), pa.array(names, pa.string()),
                     pa.array([f.size for f in files], pa.int64())], names=["path", "folder", "name", "size"])

    listed = spark.createDataFrame(folders, "folder string").repartition(target_partitions(spark), F.col("folder"))
    return listed.mapInArrow(list_files, "path string, folder string, name string, size long")


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, size)`` of one file, or of the files in a folder but for those whose names start with ``_`` or a dot."""
    from pyarrow import fs

    path = qualified(spark, path)
    system, local = filesystem_for(path)
    info = system.get_file_info(local)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type == fs.FileType.File:
        return spark.createDataFrame([(path, info.size)], "path string, size long")
    files = [(f"{path}/{f.base_name}", f.size) for f in system.get_file_info(fs.FileSelector(local)) if f.type == fs.FileType.File and f.base_name[0] not in "_."]
    return spark.createDataFrame(files, "path string, size long")
