"""Writing result tables: Parquet tables, partitioned snapshots and JSON lines.

Every writer needs a new folder and refuses one that exists, so nothing stored is
ever lost; :mod:`lotwise.sources.versions` gives each run its own.  The readers
return the rows exactly as stored, so a job's result is the table it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet into the new folder ``path``."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_table`, columns in ``schema`` order.

    Partition columns come back from the folder names under the declared
    types; a null partition value comes back as null.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def json_records(df: DataFrame, record: str = "record") -> DataFrame:
    """One JSON object per row with every column as a key; nulls written as null.

    Timestamps are ISO 8601 text with their UTC offset, so each denotes the
    same instant in any reader's zone.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias(record))


def write_json_lines(records: DataFrame, path: str, record: str = "record") -> None:
    """Write one record per line (JSON lines) into the new folder ``path``."""
    records.select(record).write.text(path)
