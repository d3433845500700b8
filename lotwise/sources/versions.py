"""Tables that are replaced as a whole while others still read them.

Each run writes its tables into a new folder and then publishes the folder by
creating one empty marker file, which every file system does in a single step.
Readers take the newest marker.  So a set of tables appears together or not at
all, a failed run changes nothing, and results built on an older version stay
readable.  Old versions are kept; removing them is up to whoever owns the storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwise.sources import sinks


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def state_of(spark: SparkSession, location: str) -> str:
    """A short text that changes when files below ``location`` are added or replaced."""
    files, path = _hadoop(spark, location)
    summary = files.getContentSummary(path)
    return f"{summary.getLength()}-{summary.getFileCount()}-{files.getFileStatus(path).getModificationTime()}"


def _markers(spark: SparkSession, root: str) -> list[str]:
    files, path = _hadoop(spark, f"{root}/published")
    return sorted(str(status.getPath().getName()) for status in files.listStatus(path)) if files.exists(path) else []


def latest(spark: SparkSession, root: str, made_from: str | None = None) -> str | None:
    """Folder of the newest version below ``root``, or None.

    With ``made_from``, only if that version was published with the same text.
    """
    markers = _markers(spark, root)
    if not markers:
        return None
    _, folder, source = markers[-1].split("_", 2)
    return f"{root}/versions/{folder}" if made_from in (None, source) else None


def new_version(root: str) -> str:
    """A folder below ``root`` for a version to be written and then published."""
    return f"{root}/versions/{uuid4().hex}"


def write_version(tables: Mapping[str, DataFrame], root: str, partition_by: Mapping[str, Sequence[str]] | None = None) -> str:
    """Write ``tables`` into a new folder below ``root``, not yet published; returns the folder."""
    folder = new_version(root)
    for name, table in tables.items():
        sinks.write_table(table, f"{folder}/{name}", (partition_by or {}).get(name, ()))
    return folder


def publish(spark: SparkSession, folder: str, made_from: str = "") -> None:
    """Make a written version the one that :func:`latest` finds."""
    root, name = folder.rsplit("/versions/", 1)
    markers = _markers(spark, root)
    number = int(markers[-1].split("_")[0]) + 1 if markers else 1
    files, path = _hadoop(spark, f"{root}/published/{number:012d}_{name}_{made_from}")
    files.mkdirs(path.getParent())
    files.createNewFile(path)


def replace_table(table: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``table`` as the newest version below ``root`` and return it as stored."""
    folder = write_version({"table": table}, root, {"table": partition_by})
    publish(table.sparkSession, folder)
    return sinks.read_written(table.sparkSession, f"{folder}/table", table.schema)


def current_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`replace_table` published last below ``root``; empty if none."""
    folder = latest(spark, root)
    return spark.createDataFrame([], schema) if folder is None else sinks.read_written(spark, f"{folder}/table", schema)
