"""Cutting a corpus into shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text, then by id.  A sample in which a
record's chance grows with its size gives splitters at equal shares of the
bytes, and records are dealt to ranges by them.  Exact sums per range then fix
each record's place in the whole order, and a range that holds more than is
left of a shard is divided at the record where the shard is full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import stored

#: Sampled keys per range, on average; their number bounds what the driver holds.
KEYS_PER_RANGE = 50
#: Records that one range should hold at most, on average.
RANGE_RECORDS = 500_000
#: Copies of a text stay together while they are below this share of a shard.
TOGETHER = 0.01


def _order(key: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """Pairs of signed 64-bit integers as byte strings that sort alike."""
    flipped = np.stack([key, tie], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return flipped.astype(">u8").view("S16").ravel()


def shard_by_bytes(documents: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near-equal bytes.

    Needs ``doc_id`` and ``text``.  A document's size is its UTF-8 length plus
    ``overhead``; a null text has none.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0 without
    gaps.  Copies of a text share a shard unless they would make it uneven.
    Repeated rows are all placed.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(documents.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64(F.col("doc_id"), F.monotonically_increasing_id()).alias("tie"),
    ))
    total, count = records.agg(F.sum("size"), F.count("*")).first()
    total = total or 1
    ranges = max(4 * shards, -(-count // RANGE_RECORDS))
    chance = F.col("size") * (ranges * KEYS_PER_RANGE / total)
    sample = records.where(F.pmod(F.xxhash64("tie", F.lit(1)), F.lit(1 << 40)) < chance * (1 << 40)).select("key", "tie").toPandas()
    keys = np.sort(_order(sample["key"].to_numpy(), sample["tie"].to_numpy()))
    splitters = keys[np.linspace(0, len(keys), ranges + 1).astype(int)[1:-1]] if len(keys) else keys

    @F.pandas_udf("int")
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _order(key.to_numpy(), tie.to_numpy()), side="right").astype(np.int32))

    dealt = records.withColumn("range", range_of("key", "tie"))
    running = Window.partitionBy("range").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, -1)
    copies = Window.partitionBy("range", "key")
    placed = stored(
        dealt.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .withColumn("row", F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1)
        .withColumn("first", F.min("before").over(copies))
        .withColumn("together", F.sum("size").over(copies))
    )
    # One row per range.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    bases = sums.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("byte_base"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("row_base"))
    whole = F.col("together") <= TOGETHER * total / shards
    middle = F.col("byte_base") + F.when(whole, F.col("first") + F.col("together") / 2).otherwise(F.col("before") + F.col("size") / 2)
    assigned = placed.join(F.broadcast(bases), "range").select(
        "doc_id", "size", "text_crc32", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"), (F.col("row") + F.col("row_base")).alias("row")
    )
    starts = assigned.groupBy("shard").agg(F.min("row").alias("start"))
    return assigned.join(F.broadcast(starts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("start")).alias("slot"))
