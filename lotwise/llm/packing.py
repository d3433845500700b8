"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence.  Only the histogram of
piece lengths decides how they are packed: lengths are placed longest first,
each into the shortest pack that there is, which gives a small set of patterns
with a count each.  Pieces then find their place in a pattern by their rank
among pieces of equal length, so no piece is ever compared with another.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import stored, utf8
from lotwise.llm.tokens import encoder

SEQUENCE_TOKENS = 2048


def pack_histogram(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Patterns for ``counts`` pieces by length, as one row per slot of a pattern.

    A slot row (length, first_rank, repeats, copies, first_sequence, offset)
    says: the pieces of this length with ranks from ``first_rank`` on go to
    ``copies`` sequences from ``first_sequence`` on, ``repeats`` to each, the
    first of them at ``offset``.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # filled, tie-breaker, copies, runs (length, repeats) newest first
    closed: list[tuple[int, tuple]] = []
    serial = 0
    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, _, copies, runs = heapq.heappop(packs)
            else:
                filled, copies, runs = 0, left, ()
            # Packs of the next fill level wait; level this one with them in one step.
            level = packs[0][0] if packs and runs else capacity
            each = max(1, min((capacity - filled) // length, left // copies, -(-(level - filled) // length)))
            used = min(copies, left)
            if not runs:
                each, used = 1, left
            if used < copies:
                serial += 1
                heapq.heappush(packs, (filled, serial, copies - used, runs))
            if runs and runs[0][0] == length:
                grown = ((length, runs[0][1] + each), runs[1])
            else:
                grown = ((length, each), runs)
            left -= used * each
            serial += 1
            if filled + each * length == capacity:
                closed.append((used, grown))
            else:
                heapq.heappush(packs, (filled + each * length, serial, used, grown))
    closed += [(copies, runs) for _, _, copies, runs in packs]
    rows, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for copies, runs in closed:
        ordered = []
        while runs:
            ordered.append(runs[0])
            runs = runs[1]
        offset = 0
        for length, repeats in reversed(ordered):
            rows.append((length, ranks[length], repeats, copies, sequence, offset))
            ranks[length] += repeats * copies
            offset += repeats * length
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first_rank", "repeats", "copies", "first_sequence", "offset"])


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = encode.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank"])

    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every whole text into sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` (integer) and ``text``; a null text counts as empty and each
    document ends with ``end_id``, so every row has at least one piece.  Returns
    one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    within the sequence.  Rows that repeat a ``doc_id`` are packed each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, rank long"
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, end_id, capacity), schema))
    counts = stored(pieces.groupBy("length", "task").count())
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = pack_histogram(histogram, capacity).sort_values(["length", "first_rank"], ignore_index=True)
    shared = documents.sparkSession.sparkContext.broadcast({name: slots[name].to_numpy() for name in slots})

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        order = table["length"] * (1 << 44) + table["first_rank"]
        for frame in frames:
            at = np.searchsorted(order, frame["length"] * (1 << 44) + frame["rank"], side="right") - 1
            rank = frame.pop("rank").to_numpy() - table["first_rank"][at]
            frame["sequence_id"] = table["first_sequence"][at] + rank // table["repeats"][at]
            frame["offset"] = table["offset"][at] + rank % table["repeats"][at] * frame["length"]
            yield frame

    # A piece's rank in its task, plus the pieces of that length in earlier tasks.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("base")).alias("rank")
    )
    return ranked.mapInPandas(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
