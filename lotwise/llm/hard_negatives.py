"""Hard negatives for contrastive training, mined by a secondary-sort shuffle.

An anchor's positives are the rows of its label that score highest against it.
A hard negative has another label and scores nearly as high as the positive, but
not so high that it may be a positive itself: its score lies in a window below
the positive's.

Pairs travel with a key packed from anchor, descending score and id, and the
shuffle sorts by it.  A single pass over the sorted keys then opens a window at
each positive and gives it the first negatives that fall into it.  Only the open
windows are in memory, never an anchor's pairs.

Before that shuffle, seekers and rows meet in cells, and each cell sends only the
pairs that can be among the first of a window or of the positives.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import stored
from lotwise.llm.meetings import best_of_each, first_copies, inner_products, matrix, met, whole_vectors

#: Numbers in the vectors of the anchors that a task holds, on average at most.
HELD_VALUES = 1 << 23
#: Scores computed at once, and the anchors among them.
_SCORES, _TILE = 1 << 20, 1 << 8
_KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63


def packed_key(anchor: int, score: int, negative: int, ident: int) -> bytes:
    """Bytes that sort by anchor, then highest score, positives first, then smallest id."""
    return _KEY.pack(anchor + _SIGN, _SIGN - 1 - score, negative, ident + _SIGN)


def window(positive: int, lowest: int, highest: int) -> tuple[int, int]:
    """Smallest and largest score from ``lowest`` to ``highest`` percent of a positive's."""
    return -(-lowest * positive // 100), highest * positive // 100


def _best_pairs(keep: int, lowest: int, highest: int):
    """Each anchor's ``keep`` best rows in every window, among rows unlike it."""

    def meet(anchors: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, unlike = (anchors.column(x).to_numpy() for x in ("id", "unlike"))
        vectors = matrix(anchors.column("vector"))
        opened = anchors.column("positives").to_pylist()
        count = max(1, *(len(x or ()) for x in opened))
        # An anchor without positives yet has one window, open to every score.
        ends = np.full((count, 2, len(names)), [[[-_SIGN], [_SIGN - 1]]], dtype=np.int64)
        for at, scores in enumerate(opened):
            for number in range(count if scores is not None else 0):
                ends[number, :, at] = window(scores[number], lowest, highest) if number < len(scores) else (0, -1)
        tiles = range(0, len(names), _TILE)
        best = {first: [np.zeros(0, dtype=np.int64)] * 3 for first in tiles}
        for batch in batches:
            for start in range(0, len(batch), _SCORES // _TILE):
                some = batch.slice(start, _SCORES // _TILE)
                ids, labels, rows = some.column("id").to_numpy(), some.column("unlike").to_numpy(), matrix(some.column("vector"))
                for first in tiles:
                    part = slice(first, first + _TILE)
                    scores = inner_products(vectors[part], rows)
                    other = unlike[part, None] != labels[None, :]
                    found = [best[first]]
                    for number, (low, high) in enumerate(ends[:, :, part]):
                        inside = other & (scores >= low[:, None]) & (scores <= high[:, None])
                        if inside.shape[1] > keep:
                            # The lowest number marks what is outside.
                            seen = np.where(inside, scores, -_SIGN)
                            inside &= seen >= np.partition(seen, -keep, axis=1)[:, -keep, None]
                        a, b = np.nonzero(inside)
                        found.append([(a + first) * count + number, scores[a, b], ids[b]])
                    merged = [np.concatenate(x) for x in zip(*found)]
                    chosen = best_of_each(*merged, keep)
                    best[first] = [x[chosen] for x in merged]
        best = [np.concatenate(x) for x in zip(*best.values())]
        pairs = np.unique(np.stack([names[best[0] // count], best[1], best[2]], 1), axis=0)
        yield pa.record_batch([pa.array(x) for x in pairs.T], names=["anchor", "score", "id"])

    return meet


def _pairs(anchors: DataFrame, rows: DataFrame, within: list[str], meet, blocks: int) -> DataFrame:
    """Rows (anchor, score, id) of ``meet`` over cells in which every anchor meets every row.

    Rows are dealt over parts and anchors over blocks; both go to each cell they
    are needed in.  Only rows equal in ``within`` meet.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = F.concat_ws("/", F.size("vector"), *within, "part", "block")
    held = anchors.withColumn("block", dealt(blocks)).withColumn("part", each(parts)).withColumn("cell", cell)
    passing = rows.withColumn("part", dealt(parts)).withColumn("block", each(blocks)).withColumn("cell", cell)
    return met(
        held.select("cell", "id", "unlike", "vector", "positives"), passing.select("cell", "id", "unlike", "vector"),
        meet, "anchor long, score long, id long",
    )


def emitted(keys: Iterator[tuple[bytes, None]], negatives: int, lowest: int, highest: int) -> Iterator[tuple]:
    """Negatives of every positive, from keys in sorted order; only open windows are kept."""
    current, opened = None, []
    for key, _ in keys:
        anchor, below, negative, ident = _KEY.unpack(key)
        anchor, score, ident = anchor - _SIGN, _SIGN - 1 - below, ident - _SIGN
        if anchor != current:
            current, opened = anchor, []
        if not negative:
            opened.append([ident, score, *window(score, lowest, highest), 0])
            continue
        # Scores only fall, so a window that this one is below stays closed.
        opened = [x for x in opened if score >= x[2] and x[4] < negatives]
        for place in opened:
            if score <= place[3]:
                place[4] += 1
                yield anchor, place[0], place[4], ident, place[1], score


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """The first ``negatives`` hard negatives for each of an anchor's ``positives``.

    Needs ``vec_id``, ``embedding`` and an integer ``label``; other columns are
    ignored.  ``anchors`` says which rows are anchors.  Scores are inner products
    of whole-number vectors, ties go to the smaller id, and a negative scores
    ``lowest`` to ``highest`` percent of its positive.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part, and vectors of different lengths never meet.  Rows that repeat an id
    count each, but never as their own anchor's positive.  An empty table, or an
    anchor without positives or negatives, gives no rows.
    """
    label = F.col("label").cast("long")
    chosen = F.coalesce(anchors, F.lit(False))
    whole = stored(whole_vectors(embeddings.where("label is not null"), label.alias("label"), chosen.alias("chosen")))
    rows = stored(first_copies(whole, max(positives + 1, negatives), "label", "vector").select("id", "label", "vector"))
    seekers = whole.where("chosen").select("id", "label", "vector")
    values = seekers.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    blocks = int(values // HELD_VALUES) + 1

    # First the positives: rows of the anchor's label other than itself.
    open_to_all = F.lit(None).cast("array<long>").alias("positives")
    near = _pairs(
        seekers.select("id", "label", "vector", F.col("id").alias("unlike"), open_to_all), rows.withColumn("unlike", F.col("id")),
        ["label"], _best_pairs(positives, lowest, highest), blocks,
    )
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = stored(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"))

    # Then the rows of other labels that may fill a positive's window.
    opened = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("positives"))
    far = _pairs(
        seekers.join(opened, "id").withColumn("unlike", F.col("label")), rows.withColumn("unlike", F.col("label")),
        [], _best_pairs(negatives, lowest, highest), blocks,
    )
    pairs = near.withColumn("negative", F.lit(0)).union(far.withColumn("negative", F.lit(1)))
    ordered = pairs.rdd.map(lambda row: (packed_key(row["anchor"], row["score"], row["negative"], row["id"]), None)).repartitionAndSortWithinPartitions(
        int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8])
    )
    return embeddings.sparkSession.createDataFrame(
        ordered.mapPartitions(lambda keys: emitted(keys, negatives, lowest, highest)),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
