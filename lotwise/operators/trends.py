"""Price trends and per-dimension summaries of the trend view.

The all-dimension jobs expand each row into one ``(dimension, key)`` pair per
dimension inside the scan's pipeline and aggregate once.  Map-side partial
aggregation collapses the expansion before the shuffle, so the shuffle carries
one row per distinct key per task, not sixteen rows per advert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.browse import with_position
from lotwise.operators.cleaning import DIMENSIONS
from lotwise.operators.summaries import COUNT

# Model years shown by the trend charts, both ends included.
YEAR_WINDOW = (2000, 2021)

# Dimensions holding numbers; the others hold text.
NUMERIC_DIMENSIONS = ("year", "odometer")


def _spread(ddof: int) -> Column:
    if ddof == 0:
        return F.stddev_pop("price")
    if ddof == 1:
        return F.stddev_samp("price")
    raise ValueError("ddof must be 0 (population) or 1 (sample)")


def in_year_window(year: Column, window: tuple[int, int] = YEAR_WINDOW) -> Column:
    """Model year inside the window, both ends included; null years fail."""
    return year.between(window[0], window[1])


def price_trend(
    df: DataFrame,
    key: str = "year",
    ddof: int = 0,
    year_window: tuple[int, int] = YEAR_WINDOW,
) -> DataFrame:
    """Mean and standard deviation of price per non-null value of ``key``.

    The year window applies only when the key is the model year.  ``ddof=0``
    gives the population deviation (0 for a single row).
    """
    rows = df.where(F.col(key).isNotNull())
    if key == "year":
        rows = rows.where(in_year_window(F.col("year"), year_window))
    return rows.groupBy(key).agg(
        F.avg("price").alias("price"),
        _spread(ddof).alias("price_std"),
        F.count(F.lit(1)).alias(COUNT),
    )


def price_error_band(trend: DataFrame, key: str = "year") -> DataFrame:
    """Mean price plus and minus one standard deviation; not clipped at 0."""
    return trend.select(
        key,
        "price",
        (F.col("price") - F.col("price_std")).alias("price_low"),
        (F.col("price") + F.col("price_std")).alias("price_high"),
    )


def price_trend_given(
    view: DataFrame, key: str, year_window: tuple[int, int] = YEAR_WINDOW
) -> DataFrame:
    """Mean price and count per (model year, ``key``) inside the year window."""
    return (
        view.where(in_year_window(F.col("year"), year_window) & F.col(key).isNotNull())
        .groupBy("year", key)
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias(COUNT))
    )


def price_series(trend_given: DataFrame, key: str) -> DataFrame:
    """One year-ordered list of (year, price) points per value of ``key``.

    A list holds at most one point per model year of the window (22), so the
    per-key collection is bounded whatever the data size.
    """
    return trend_given.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("year"), F.col("price")))).alias("points")
    )


def price_series_all_dimensions(
    view: DataFrame,
    dimensions: Sequence[str] = tuple(d for d in DIMENSIONS if d != "year"),
    year_window: tuple[int, int] = YEAR_WINDOW,
) -> DataFrame:
    """One year-ordered price curve per value of every dimension, in one job.

    Each advert inside the year window becomes one ``(dimension, key, year)``
    cell per dimension; the first aggregate (partial per task) gives the mean
    price per cell, the second folds a key's cells into its curve.  A curve
    holds at most one point per model year of the window, so no key gathers
    more than that, however many adverts it has.
    """
    rows = view.where(in_year_window(F.col("year"), year_window))
    cells = dimension_keys(rows, dimensions, measure=("price", "year"))
    points = cells.groupBy("dimension", "key_text", "key_num", "year").agg(
        F.avg("price").alias("price"), F.count(F.lit(1)).alias(COUNT)
    )
    return points.groupBy("dimension", "key_text", "key_num").agg(
        F.sort_array(F.collect_list(F.struct("year", "price", COUNT))).alias("points")
    )


def group_cardinality(view: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Exact number of distinct non-null values per dimension, one row each."""
    counts = view.agg(*[F.count_distinct(F.col(d)).alias(d) for d in dimensions])
    return _one_row_per_dimension(counts, dimensions, "distinct_count")


def approx_group_cardinality(
    view: DataFrame, dimensions: Sequence[str] = DIMENSIONS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per dimension.

    The view is turned into ``(dimension, key)`` cells and one sketch is kept
    per dimension, so each task holds sixteen fixed-size sketches whatever the
    data size, and only sketches cross the shuffle.  ``rsd`` is the relative
    standard deviation of an estimate.
    """
    spark = view.sparkSession
    cells = dimension_keys(view, dimensions, measure=None).select(
        "dimension",
        F.coalesce(F.col("key_text"), F.col("key_num").cast("string")).alias("key"),
    )
    # One null cell per dimension keeps a dimension whose values are all null.
    every = spark.createDataFrame([(d,) for d in dimensions], "dimension string").select(
        "dimension", F.lit(None).cast("string").alias("key")
    )
    return cells.unionByName(every).groupBy("dimension").agg(
        F.approx_count_distinct("key", rsd).cast("long").alias("distinct_count")
    )


def _one_row_per_dimension(wide: DataFrame, dimensions: Sequence[str], value: str) -> DataFrame:
    cells = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("long").alias(value)) for d in dimensions]
    )
    return wide.select(F.inline(cells))


def dimension_keys(
    view: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    year_window: tuple[int, int] | None = None,
    measure: str | Sequence[str] | None = "price",
) -> DataFrame:
    """Long form of the trend view: one ``(dimension, key_text, key_num)`` per cell.

    Numeric dimensions put their value in ``key_num``, text dimensions in
    ``key_text``.  Null cells are dropped; with a ``year_window`` the model
    years outside it are dropped too.  ``measure`` names the column (or
    columns) carried beside each cell.
    """
    cells = []
    for d in dimensions:
        value = F.col(d)
        if d == "year" and year_window is not None:
            value = F.when(in_year_window(value, year_window), value)
        if d in NUMERIC_DIMENSIONS:
            text, num = F.lit(None).cast("string"), value.cast("double")
        else:
            text, num = value.cast("string"), F.lit(None).cast("double")
        cells.append(
            F.struct(F.lit(d).alias("dimension"), text.alias("key_text"), num.alias("key_num"))
        )
    measures = [measure] if isinstance(measure, str) else list(measure or ())
    extra = [F.col(m) for m in measures]
    return (
        view.select(*extra, F.inline(F.array(*cells)))
        .where(F.col("key_text").isNotNull() | F.col("key_num").isNotNull())
    )


def ranked_summaries(view: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Count, mean and total price per value of every dimension, largest first.

    ``position`` runs from 1 within each dimension and aggregate, ties by key.
    All summaries are sorted at once over many tasks, not one dimension a task.
    """
    groups = dimension_keys(view, dimensions).groupBy("dimension", "key_text", "key_num")
    values = {"count": F.count(F.lit(1)).cast("double"), "mean": F.avg("price"), "sum": F.sum("price")}
    rows = groups.agg(*[value.alias(name) for name, value in values.items()]).select(
        "dimension", "key_text", "key_num",
        F.inline(F.array(*[F.struct(F.lit(name).alias("aggregate"), F.col(name).alias("value")) for name in values])),
    )
    order = [F.asc("dimension"), F.asc("aggregate"), F.desc("value"), F.asc("key_text"), F.asc("key_num")]
    ranked = with_position(rows, order)
    # One row per dimension and aggregate.
    starts = ranked.groupBy("dimension", "aggregate").agg(F.min("position").alias("start"))
    return ranked.join(F.broadcast(starts), ["dimension", "aggregate"]).select(
        "dimension", "aggregate", (F.col("position") - F.col("start") + 1).alias("position"), "key_text", "key_num", "value"
    )


def trend_all_dimensions(
    view: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    year_window: tuple[int, int] = YEAR_WINDOW,
) -> DataFrame:
    """Count, mean and population deviation of price per value of every dimension."""
    return (
        dimension_keys(view, dimensions, year_window)
        .groupBy("dimension", "key_text", "key_num")
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.avg("price").alias("price"),
            F.stddev_pop("price").alias("price_std"),
        )
    )


def count_bars_all_dimensions(
    view: DataFrame, dimensions: Sequence[str] = DIMENSIONS, k: int = 15
) -> DataFrame:
    """Bar data for every dimension: top ``k`` values plus ``other``, in display order.

    The per-dimension top-k is a ``row_number`` filter, which Spark evaluates
    with a partial per-task limit before the shuffle, so no task ever sorts
    all distinct values of a dimension.  The remainder per dimension is its
    total minus the kept counts, aggregated from the counts and the negated
    kept rows, so there is no join and the counts are computed once.
    """
    counts = (
        dimension_keys(view, dimensions, None, measure=None)
        .groupBy("dimension", "key_text", "key_num")
        .agg(F.count(F.lit(1)).alias(COUNT))
    )
    order = Window.partitionBy("dimension").orderBy(
        F.desc(COUNT), F.asc("key_num"), F.asc("key_text")
    )
    kept = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    keys = ["dimension", "key_text", "key_num"]
    tail = (
        counts.select("dimension", F.col(COUNT).alias("c"), F.lit(1).alias("v"))
        .unionByName(kept.select("dimension", (-F.col(COUNT)).alias("c"), F.lit(-1).alias("v")))
        .groupBy("dimension")
        .agg(F.sum("c").alias(COUNT), F.sum("v").alias("tail_values"))
        .where(F.col("tail_values") > 0)
    )
    bars = kept.select(*keys, F.lit(False).alias("is_other"), COUNT, "rank").unionByName(
        tail.select(
            "dimension",
            F.lit(None).cast("string").alias("key_text"),
            F.lit(None).cast("double").alias("key_num"),
            F.lit(True).alias("is_other"),
            F.col(COUNT).cast("long").alias(COUNT),
            F.lit(None).cast("int").alias("rank"),
        )
    )
    display = Window.partitionBy("dimension").orderBy(F.desc("is_other"), F.desc("rank"))
    return bars.select(
        "dimension",
        F.row_number().over(display).cast("int").alias("position"),
        "key_text",
        "key_num",
        "is_other",
        COUNT,
    )


def monthly_listing_volume(cleaned: DataFrame) -> DataFrame:
    """Adverts and mean price per UTC posting month; undated adverts left out."""
    return (
        cleaned.where(F.col("posting_date").isNotNull())
        .groupBy("posting_year", "posting_month")
        .agg(F.count(F.lit(1)).alias(COUNT), F.avg("price").alias("price"))
    )
