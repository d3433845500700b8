"""Cleaning adverts: the price rule, derived time parts and range buckets.

All of it is row-local (filters and projections), so cleaning adds no shuffle
and runs unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.buckets import (
    ODOMETER_BUCKETS,
    PRICE_BUCKETS,
    YEAR_BUCKETS,
    bucket_label,
)
from lotwise.functions.timeparse import parse_utc_instant, utc_month, utc_year

# Columns the cleaned table leaves out: links, the VIN and the free-text condition.
UNUSED_COLUMNS = ("url", "region_url", "condition", "VIN")

# Prices at or above this many dollars are treated as placeholders.
PRICE_CAP = 300000.0

# The sixteen dimensions a trend or bar chart can be drawn over.
DIMENSIONS = (
    "year",
    "state",
    "manufacturer",
    "model",
    "condition",
    "odometer",
    "fuel",
    "size",
    "type",
    "cylinders",
    "drive",
    "transmission",
    "paint_color",
    "price_range",
    "year_range",
    "odometer_range",
)

REJECT_MISSING = "price_missing"
REJECT_CAP = "price_cap"


def price_rule(price: Column, cap: float = PRICE_CAP) -> Column:
    """True for a usable price: present, not 0 and below the cap.

    Negative prices pass.  NaN fails, because Spark orders NaN above every
    number, so the rule is safe on raw input too and can be pushed to the scan.
    """
    return price.isNotNull() & (price != F.lit(0.0)) & (price < F.lit(cap))


def drop_columns(df: DataFrame, drops: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error rather than ignored."""
    unknown = [c for c in drops if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}")
    return df.drop(*drops)


def clean_listings(
    df: DataFrame,
    drops: Sequence[str] = UNUSED_COLUMNS,
    cap: float = PRICE_CAP,
) -> DataFrame:
    """Cleaned adverts from adverts that had the missing-value rules applied.

    Keeps rows passing :func:`price_rule`, drops ``drops``, upper-cases the
    state, parses ``posting_date`` to a UTC instant and appends
    ``posting_year``, ``posting_month``, ``price_range``, ``year_range`` and
    ``odometer_range``.  Other columns pass through unchanged and in order.
    """
    kept = drop_columns(df.where(price_rule(F.col("price"), cap)), drops)
    exprs = []
    for name in kept.columns:
        if name == "state":
            exprs.append(F.upper(F.col("state")).alias("state"))
        elif name == "posting_date":
            exprs.append(parse_utc_instant(F.col("posting_date")).alias("posting_date"))
        else:
            exprs.append(F.col(name))
    parsed = kept.select(*exprs)
    return parsed.select(
        "*",
        utc_year(F.col("posting_date")).alias("posting_year"),
        utc_month(F.col("posting_date")).alias("posting_month"),
        bucket_label(F.col("price"), PRICE_BUCKETS).alias("price_range"),
        bucket_label(F.col("year"), YEAR_BUCKETS).alias("year_range"),
        bucket_label(F.col("odometer"), ODOMETER_BUCKETS).alias("odometer_range"),
    )


def cleaning_rejects(df: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """The rows :func:`clean_listings` drops, each with the rule that dropped it.

    ``price_missing`` for a null, NaN or zero price, otherwise ``price_cap``.
    Together with the cleaned rows every input row appears exactly once.
    """
    price = F.col("price")
    missing = price.isNull() | F.isnan(price) | (price == F.lit(0.0))
    return df.where(~price_rule(price, cap)).select(
        "listing_id",
        F.when(F.isnan(price), F.lit(None).cast("double")).otherwise(price).alias("price"),
        F.when(missing, F.lit(REJECT_MISSING)).otherwise(F.lit(REJECT_CAP)).alias("reason"),
    )


def dedupe_listings(df: DataFrame) -> DataFrame:
    """One row per ``listing_id``; repeated exports of an advert are identical.

    Spark plans this as an aggregate keyed on the id alone, with a map-side
    partial step, so copies collapse before the shuffle.
    """
    return df.dropDuplicates(["listing_id"])


def dimension_measure_view(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The trend view: the dimensions followed by ``price`` as the measure.

    ``df`` must be cleaned with ``condition`` kept.  Fails without ``price``.
    """
    missing = [c for c in (*dimensions, "price") if c not in df.columns]
    if missing:
        raise ValueError(f"the trend view needs columns {missing}")
    return df.select(*dimensions, "price")


def trend_prefilter(view: DataFrame, after_year: int = 2000) -> DataFrame:
    """Trend rows with a model year strictly after ``after_year`` and a non-zero price."""
    return view.where((F.col("year") > F.lit(after_year)) & (F.col("price") != F.lit(0.0)))


def column_role(data_type: T.DataType) -> str:
    """'categorical' for text, 'numeric' for numbers, 'other' for the rest."""
    if isinstance(data_type, T.StringType):
        return "categorical"
    if isinstance(data_type, T.NumericType):
        return "numeric"
    return "other"


def column_roles(schema: T.StructType) -> list[tuple[str, str]]:
    """(column, role) for every column of a schema, in order."""
    return [(f.name, column_role(f.dataType)) for f in schema.fields]
