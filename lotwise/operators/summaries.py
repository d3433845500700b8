"""Frequencies, grouped aggregates, top-k with a remainder, and shares.

Every summary is one grouped aggregate: Spark computes a partial aggregate in
each task before the shuffle, so a key holding a large share of the rows (one
state or one model) costs no more than any other.  Rankings never sort all
distinct values in one task: a top-k uses ``orderBy().limit()`` (a per-task
top-k merged at the end), and windows run only over results whose size is
bounded by ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.buckets import (
    PRICE_BUCKETS,
    YEAR_BUCKETS,
    BucketSpec,
    bucket_labels,
    bucket_position,
)

AGGREGATES = ("count", "mean", "sum")
COUNT = "listing_count"
OTHER_LABEL = "other"


def _require_columns(df: DataFrame, *names: str | None) -> None:
    missing = [n for n in names if n is not None and n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")


def value_counts(df: DataFrame, key: str, count_name: str = COUNT) -> DataFrame:
    """Rows per non-null value of ``key``, repeats included."""
    _require_columns(df, key)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def grouped_summary(
    df: DataFrame,
    key: str,
    measure: str | None = None,
    agg: str = "count",
    num_vals: int | None = None,
) -> DataFrame:
    """Aggregate ``measure`` per non-null ``key``; the result keeps the measure's name.

    Rows with a null measure are dropped first, so a group whose measure is
    all null disappears.  ``agg`` is ``count``, ``mean`` or ``sum``.  With no
    measure the rows are counted into ``listing_count``.  ``num_vals`` keeps the
    groups with the highest value, ties by key, ranked from 1.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES}")
    _require_columns(df, key, measure)
    rows = df.where(F.col(key).isNotNull())
    if measure is None:
        if agg != "count":
            raise ValueError("mean and sum need a measure column")
        name, value = COUNT, F.count(F.lit(1))
    else:
        rows = rows.where(F.col(measure).isNotNull())
        name = measure
        value = {
            "count": F.count(F.col(measure)),
            "mean": F.avg(F.col(measure)),
            "sum": F.sum(F.col(measure)),
        }[agg]
    result = rows.groupBy(key).agg(value.alias(name))
    if num_vals is None:
        return result
    return rank_top(result, [F.desc(name), F.asc(key)], num_vals)


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank as the first column.

    The limit runs first (a per-task top-k), so the window that numbers the
    rows sees at most ``k`` of them.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in df.columns])


def top_k_values(df: DataFrame, key: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key``, ties by value, ranked."""
    counts = value_counts(df, key)
    return rank_top(counts, [F.desc(COUNT), F.asc(key)], k)


def top_k_with_other(
    df: DataFrame, key: str, k: int = 15, other_label: str | None = OTHER_LABEL
) -> DataFrame:
    """Top ``k`` values of ``key`` by count plus an ``other`` row for the rest.

    The ``other`` row exists only when there are more than ``k`` values and
    carries the summed count of every value not kept.  It is flagged by
    ``is_other``, so a real value spelled like the label keeps its own row.
    Output: ``key, is_other, listing_count, rank`` (rank null on ``other``); the
    key is text, so that a numeric column can carry the label too.
    """
    counts = value_counts(df, key)
    top = rank_top(counts, [F.desc(COUNT), F.asc(key)], k)
    # The remainder is everything minus the kept rows: one global aggregate
    # over the counts and the negated top-k, with no join and no second scan
    # (the counts' shuffle is reused by both branches).
    tail = (
        counts.select(F.col(COUNT).alias("c"), F.lit(1).alias("v"))
        .unionByName(top.select((-F.col(COUNT)).alias("c"), F.lit(-1).alias("v")))
        .agg(F.sum("c").alias(COUNT), F.sum("v").alias("tail_values"))
        .where(F.col("tail_values") > 0)
    )
    other = tail.select(
        F.lit(other_label).cast("string").alias(key),
        F.lit(True).alias("is_other"),
        F.col(COUNT).cast("long").alias(COUNT),
        F.lit(None).cast("int").alias("rank"),
    )
    # Ranked by value first: as text, 9 would come after 10.
    kept = top.select(F.col(key).cast("string").alias(key), F.lit(False).alias("is_other"), COUNT, "rank")
    return kept.unionByName(other)


def with_share(df: DataFrame, count_col: str = COUNT, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each count over the total of its partition (all rows if none).

    Meant for small results (top-k slices, bucket counts): the window gathers a
    partition's rows in one task.
    """
    window = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(window))


def pie_slices(df: DataFrame, key: str, k: int = 15) -> DataFrame:
    """Pie data: top-k slices plus ``other``, each with its share of the pie."""
    slices = top_k_with_other(df, key, k)
    return with_share(slices).select(key, "is_other", COUNT, "share")


def count_bars(df: DataFrame, key: str, k: int = 15) -> DataFrame:
    """Bar data in display order: ``other`` first, then kept values by count ascending.

    Among equal counts the value ranked later in the pie comes first, i.e. the
    bars are the pie's rows in reverse rank order.
    """
    slices = top_k_with_other(df, key, k)
    order = Window.orderBy(F.desc("is_other"), F.desc("rank"))
    return slices.select(
        F.row_number().over(order).cast("int").alias("position"),
        key,
        "is_other",
        COUNT,
    )


def bucket_summary(df: DataFrame, spec: BucketSpec = PRICE_BUCKETS, measure: str = "price") -> DataFrame:
    """Count, sum and mean of ``measure`` per bucket, empty buckets included.

    Empty buckets get count 0, sum 0 and a null mean.  The aggregate is joined
    to the fixed label table (one row per bucket).
    """
    spark: SparkSession = df.sparkSession
    label = spec.name
    agg = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.sum(measure).alias(f"{measure}_sum"),
            F.avg(measure).alias(f"{measure}_mean"),
        )
    )
    labels = bucket_labels(spark, spec)
    return labels.join(agg, label, "left").select(
        "position",
        label,
        F.coalesce(F.col(COUNT), F.lit(0)).cast("long").alias(COUNT),
        F.coalesce(F.col(f"{measure}_sum"), F.lit(0.0)).alias(f"{measure}_sum"),
        F.col(f"{measure}_mean"),
    )


def bucket_counts(df: DataFrame, spec: BucketSpec = YEAR_BUCKETS) -> DataFrame:
    """Rows per non-null bucket label, with the label's position in bucket order."""
    counts = value_counts(df, spec.name)
    return counts.select(
        bucket_position(F.col(spec.name), spec).alias("position"), spec.name, COUNT
    )


def sort_by_bucket(df: DataFrame, spec: BucketSpec) -> DataFrame:
    """Order a per-bucket summary by bucket position rather than by label text."""
    return df.orderBy(bucket_position(F.col(spec.name), spec))


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Order a summary by ``measure``, largest first, nulls last and ties by ``keys``."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(key) for key in keys])


def bucket_shares(df: DataFrame, specs: Sequence[BucketSpec] = (PRICE_BUCKETS, YEAR_BUCKETS)) -> DataFrame:
    """Counts and shares per bucket for several bucketings in one scan.

    Each row is expanded into one ``(pie, bucket)`` pair per bucketing before
    the partial aggregate, so the table is read once for all pies.
    """
    pairs = F.array(
        *[F.struct(F.lit(s.name).alias("pie"), F.col(s.name).alias("bucket")) for s in specs]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("bucket").isNotNull())
        .groupBy("pie", "bucket")
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    return with_share(counts, by=["pie"])


def state_average_price(df: DataFrame) -> DataFrame:
    """Mean price and advert count per non-null state: the data of the map."""
    return (
        df.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias(COUNT))
    )


def market_overview(
    df: DataFrame,
    year_window: tuple[int, int] = (2000, 2021),
) -> DataFrame:
    """The overview tab in one table: four panels from one scan.

    Panels ``price_range`` and ``year_range`` list every bucket (empty ones
    with count 0), ``state`` every state, and ``year`` every model year in the
    window.  Each row is expanded to its four panel keys, then one grouped
    aggregate computes count, mean and population standard deviation.
    """
    spark = df.sparkSession
    lo, hi = year_window
    in_window = F.col("year").between(lo, hi)
    panels = F.array(
        F.struct(F.lit("price_range").alias("panel"), F.col("price_range").alias("key")),
        F.struct(F.lit("year_range").alias("panel"), F.col("year_range").alias("key")),
        F.struct(F.lit("state").alias("panel"), F.col("state").alias("key")),
        F.struct(
            F.lit("year").alias("panel"),
            F.when(in_window, F.col("year").cast("string")).alias("key"),
        ),
    )
    cells = df.select(F.col("price"), F.inline(panels), F.lit(1).alias("_weight")).where(
        F.col("key").isNotNull()
    )
    # Every bucket label enters the aggregate once with weight 0, so empty
    # buckets come out with count 0 and null statistics, from the same scan.
    labels = spark.createDataFrame(
        [(s.name, label) for s in (PRICE_BUCKETS, YEAR_BUCKETS) for label in s.labels],
        "panel string, key string",
    ).select(F.lit(None).cast("double").alias("price"), "panel", "key", F.lit(0).alias("_weight"))
    return (
        cells.unionByName(labels)
        .groupBy("panel", "key")
        .agg(
            F.sum("_weight").cast("long").alias(COUNT),
            F.avg("price").alias("price"),
            F.stddev_pop("price").alias("price_std"),
        )
    )


def heavy_hitters(
    df: DataFrame,
    key: str,
    support: float = 0.005,
    error: float = 0.001,
    count_name: str = "approx_count",
) -> DataFrame:
    """Values of ``key`` holding at least ``support`` of the non-null rows.

    The counts come from a grouped aggregate with map-side partial
    aggregation, so they are exact and the shuffle carries one row per
    distinct value per task.  The report threshold is ``support - error``:
    every value at or above ``support`` is reported, none below ``error``.
    The total is a scalar subquery over the counts, not a join.
    """
    if not 0.0 < error < support <= 1.0:
        raise ValueError("need 0 < error < support <= 1")
    counts = value_counts(df, key, count_name)
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= F.lit(support - error) * total)
