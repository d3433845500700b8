"""A corpus as flat files of token ids that training jobs memory-map.

A corpus folder holds, for each part ``N``:

* ``tokens-N.bin``: the ids of all its documents, one after another, as
  little-endian unsigned integers of 2 bytes (4 for vocabularies over 65,536).
* ``index-N.bin``: for n documents, n + 1 unsigned 64-bit offsets into the
  tokens, counted in ids, then n signed 64-bit document ids.

The Parquet table ``parts`` lists every part with its document count, token
count and ``base``, the number of ids in all parts before it.  A document's
place in the corpus is its part's base plus its offset.  Documents are in
ascending id order across parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import utf8
from lotwise.llm.tokens import encoder

#: Stands for a null document id in an index file.
NO_ID = np.iinfo(np.int64).min


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _write_part(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = "<u2" if encode.vocabulary <= 1 << 16 else "<u4"
        task = TaskContext.get()
        files, path = _file_system(folder)
        name, attempt = f"{task.partitionId():06d}.bin", f".{task.taskAttemptId()}"
        end = np.array([end_id], dtype=width).tobytes()
        lengths, ids = [], []
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/tokens-{name}{attempt}") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                    tokens = np.frombuffer(encode.encode(text), dtype="<u4").astype(width).tobytes() + end
                    out.write(tokens)
                    lengths.append(len(tokens) // len(end))
                    ids.append(NO_ID if doc_id is None else doc_id)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        with files.open_output_stream(f"{path}/index-{name}{attempt}") as out:
            out.write(offsets.tobytes() + np.array(ids, dtype="<i8").tobytes())
        # A finished file appears under its name at once, whichever attempt wins.
        for kind in ("tokens", "index"):
            files.move(f"{path}/{kind}-{name}{attempt}", f"{path}/{kind}-{name}")
        yield pa.record_batch(
            [pa.array([task.partitionId()], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([int(offsets[-1])], pa.int64()), pa.array([width])],
            names=["part", "documents", "tokens", "width"],
        )

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> str:
    """Encode every whole text and write the corpus below ``folder``; returns its path.

    Needs ``doc_id`` (integer) and ``text``; a null text counts as empty, a null
    ``doc_id`` sorts first and rows that repeat an id are all written.  Every
    document ends with ``end_id``.  ``folder`` must be storage that all workers
    share; each call writes a new folder in it.
    """
    corpus = f"{folder.rstrip('/')}/tokens-{uuid4().hex}"
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(_write_part(corpus, tokenizer, end_id), "part int, documents long, tokens long, width string")
    parts.write.parquet(f"{corpus}/counts")
    # One row per part, however large the parts are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = documents.sparkSession.read.parquet(f"{corpus}/counts")
    counts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{corpus}/parts")
    return corpus


def _open(files: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with files.open_input_file(path) as stream:
        return np.frombuffer(stream.read_buffer(), dtype=kind)


def _read_parts(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if not row["documents"]:
                    continue
                index = _open(files, f"{path}/index-{row['part']:06d}.bin", "<u8")
                tokens = _open(files, f"{path}/tokens-{row['part']:06d}.bin", row["width"])
                offsets, ids = index[: row["documents"] + 1], index[row["documents"] + 1 :].view("<i8")
                for first in range(0, len(ids), 1000):
                    cut = offsets[first : first + 1001].astype(np.int64)
                    named = ids[first : first + 1000]
                    yield pa.record_batch(
                        [
                            pa.array(named, pa.int64(), mask=named == NO_ID),
                            pa.array(cut[:-1] + row["base"], pa.int64()),
                            pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    return run


def read_token_files(spark: SparkSession, corpus: str) -> DataFrame:
    """Rows (doc_id, start, ids) of a corpus; ``ids`` as little-endian unsigned 32-bit bytes."""
    parts = spark.read.parquet(f"{corpus}/parts")
    count = max(1, parts.count())
    return parts.repartition(count, "part").mapInArrow(_read_parts(corpus), "doc_id long, start long, ids binary")


