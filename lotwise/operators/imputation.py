"""Filling missing attributes of an advert from other adverts of the same model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes that a vehicle model largely determines.
IMPUTED_COLUMNS = ("manufacturer", "cylinders", "fuel", "transmission", "drive", "size", "type")


def usual_values(listings: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """One row per model with its most frequent value of each column, the smallest text on a tie.

    Every present value becomes a (model, column, value) row that is counted with
    a partial step per task, so a model with a large share of the adverts sends
    few rows.  A column that no advert of the model fills is null.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    present = listings.where(F.col("model").isNotNull()).select("model", values.alias("held")).select("model", "held.*")
    counts = present.where(F.col("value").isNotNull()).groupBy("model", "column", "value").agg(F.count(F.lit(1)).alias("times"))
    most = lambda i: F.min(F.when(F.col("column") == i, F.struct(-F.col("times"), F.col("value"))))["value"]
    return counts.groupBy("model").agg(*[most(i).alias(c) for i, c in enumerate(columns)])


def impute_listings(listings: DataFrame, usual: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """``listings`` with missing ``columns`` filled from :func:`usual_values`, and ``filled_count``.

    Present values never change.  Adverts without a model, or whose model has no
    value for a column, keep the null.  Spark broadcasts ``usual`` only while it is
    small; beyond that it joins by model and splits a model with very many adverts.
    """
    filled = usual.select(F.col("model").alias("_model"), *[F.col(c).alias(f"_{c}") for c in columns])
    joined = listings.join(filled, F.col("model") == F.col("_model"), "left")
    count = sum(((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in columns), F.lit(0))
    kept = [F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in listings.columns]
    return joined.select(*kept, count.alias("filled_count"))
