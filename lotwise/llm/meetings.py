"""Whole-number vectors, and a join that holds one side of a cell while the other passes by.

Search operators compare a stated set of seekers with all rows.  Both sides are
dealt to cells; Spark sorts the held rows of a cell before those that pass, so a
task keeps the held side of one cell in memory, at a bounded size, and reads the
passing side batch by batch, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x), so scores are whole numbers and ties are exact.
SCALE = 256


def whole_vectors(embeddings: DataFrame, *columns: Column) -> DataFrame:
    """Rows (id, vector, and ``columns``) of ``embeddings`` with whole-number components.

    Needs ``vec_id`` and ``embedding``, an array of numbers.  Rows whose id or
    vector is null, or with a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), *columns
    )


def first_copies(rows: DataFrame, keep: int, *equal: str) -> DataFrame:
    """Of rows that are equal in ``equal``, the ``keep`` with the smallest ids, each once.

    Equal vectors have equal scores, so of any number of copies only these can be
    among the first ``keep`` results.  Spark cuts each task's rows before the
    shuffle, so a large group of copies stays small.
    """
    place = F.dense_rank().over(Window.partitionBy(*equal).orderBy("id"))
    return rows.withColumn("_place", place).where(F.col("_place") <= keep).drop("_place").distinct()


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of whole numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices.

    Floating point holds whole numbers up to 2**53 exactly and multiplies faster;
    larger products use 64-bit integers, which a score must fit in.
    """
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def best_of_each(group: np.ndarray, score: np.ndarray, ident: np.ndarray, keep: int) -> np.ndarray:
    """Indices of each group's ``keep`` highest scores, ties to the smaller id, in that order."""
    order = np.lexsort((ident, ~score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < keep]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The batches cut where the cell or the side changes."""
    for batch in batches:
        cell, turn = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "turn"))
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (turn[1:] != turn[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(cell)]):
            if end > start:
                yield cell[start], turn[start], batch.slice(start, end - start)


def met(held: DataFrame, passing: DataFrame, meet: Callable, schema: str) -> DataFrame:
    """Rows that ``meet`` yields for each ``cell`` that occurs on both sides.

    ``meet`` gets the cell's held rows as one Arrow table and an iterator of
    record batches of the passing ones.  A column that one side lacks is null there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(_pieces(batches), key=lambda piece: piece[0]):
            kept, first = [], None
            for _, turn, piece in pieces:
                if turn:
                    first = piece
                    break
                kept.append(piece)
            if kept and first is not None:
                yield from meet(pa.Table.from_batches(kept), chain([first], (piece for _, _, piece in pieces)))

    both = held.withColumn("turn", F.lit(0)).unionByName(passing.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    return both.repartition("cell").sortWithinPartitions("cell", "turn").mapInArrow(run, schema)
