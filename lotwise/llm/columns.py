"""Small helpers shared by the operators: inputs as bytes, and safe column names."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.session import output_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a reread and not
    a recomputation, and Spark removes the files once nothing refers to them.
    """
    output_root(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """``frame`` as a new Parquet table in the shared folder, which takes less room than a checkpoint.

    The table stays there until the folder is cleared.
    """
    path = f"{output_root(frame.sparkSession)}/intermediate/{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def set_aside(frame: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``frame`` with columns called ``names`` renamed, and the columns that select it as it was."""
    aside = {name: f"{name}_{uuid4().hex}" if name.lower() in names else name for name in frame.columns}
    return frame.toDF(*aside.values()), [F.col(f"`{now}`").alias(name) for name, now in aside.items()]


def computed(frame: DataFrame, drop: list[str], added: str, compute) -> DataFrame:
    """``frame`` without the columns ``drop`` and with ``added`` (a schema) from ``compute``.

    ``compute`` takes an Arrow record batch and returns one array per added
    column.  Columns that share an added name are replaced.
    """
    fields = StructType.fromDDL(added).fields
    names = [field.name for field in fields]
    kept = [name for name in frame.columns if name not in {*drop, *names}]

    def run(batches):
        for batch in batches:
            yield pa.record_batch([*(batch.column(name) for name in kept), *compute(batch)], names=[*kept, *names])

    return frame.mapInArrow(run, StructType(frame.select(*kept).schema.fields + fields))
