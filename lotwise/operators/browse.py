"""The data grid: projection, structured filters, multi-column sort and paging.

Numbering a whole sorted table must not funnel it through one task, so
:func:`with_position` sorts with range partitioning, materialises the sorted
partitions once (a reliable checkpoint), counts rows per partition, and adds
each partition's offset to the row's index inside its partition.  A page near
the start needs none of that: it is a per-task top-k of ``(page + 1) * size``
rows.  To read pages at any depth, store :func:`table_sort` once and take
:func:`stored_page` from it.

Every sort ends with a unique key, so rows that tie have one order and pages
never repeat or lose a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.predicates import all_of
from lotwise.session import output_root

SORT_DIRECTIONS = ("asc", "desc")


def select_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Keep columns in the given order; a ``(column, display_name)`` pair renames."""
    exprs = []
    for item in columns:
        name, alias = (item, item) if isinstance(item, str) else item
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
        exprs.append(F.col(name).alias(alias))
    return df.select(*exprs)


def table_filter(df: DataFrame, filters: Iterable[Sequence[object]]) -> DataFrame:
    """Rows passing every ``(column, op, value)`` filter.

    Operators: ``= != < <= > >=``, ``contains`` (case-sensitive substring),
    ``date_prefix`` (the UTC date as YYYY-MM-DD starts with the text),
    ``blank`` (null or empty) and ``not_blank``.  A null cell fails all but
    ``blank``.
    """
    return df.where(all_of(filters))


def sort_order(spec: Sequence[tuple[str, str]], unique_key: str | None = None) -> list[Column]:
    """Sort columns from ``(column, 'asc'|'desc')`` pairs; nulls always last.

    ``unique_key`` is appended, ascending, unless ``spec`` sorts by it already.
    """
    order = []
    for name, direction in spec:
        if direction not in SORT_DIRECTIONS:
            raise ValueError(f"sort direction must be one of {SORT_DIRECTIONS}")
        order.append(F.asc_nulls_last(name) if direction == "asc" else F.desc_nulls_last(name))
    if unique_key is not None and unique_key not in [name for name, _ in spec]:
        order.append(F.asc_nulls_last(unique_key))
    return order


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, 3, ... in ``order`` without a single-task window.

    The sort is materialised once so that both passes (per-partition counts,
    then numbering) see the same partitions in the same order.
    """
    output_root(df.sparkSession)  # makes sure a checkpoint folder is configured
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a small, bounded table.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = indexed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local_index + F.lit(1)).cast("long")
    )
    return numbered.select(name, *df.columns)


def table_sort(df: DataFrame, spec: Sequence[tuple[str, str]], unique_key: str) -> DataFrame:
    """The whole table sorted by ``spec``, then by ``unique_key``, with its 1-based ``position``."""
    return with_position(df, sort_order(spec, unique_key))


def table_page(
    df: DataFrame,
    spec: Sequence[tuple[str, str]],
    unique_key: str,
    page: int,
    size: int = 250,
) -> DataFrame:
    """Page ``page`` (zero-based) of ``size`` rows of the sorted table.

    ``position`` keeps the numbering of the whole sorted table, so consecutive
    pages cover it exactly once.
    """
    first = _first_row(page, size)
    order = sort_order(spec, unique_key)
    rows = df.orderBy(*order).limit(first + size)
    numbered = rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    return numbered.where(F.col("position") > first).select("position", *df.columns)


def stored_page(sorted_table: DataFrame, page: int, size: int = 250) -> DataFrame:
    """The same page, read from a stored :func:`table_sort` result by ``position``."""
    first = _first_row(page, size)
    return sorted_table.where(F.col("position").between(first + 1, first + size))


def _first_row(page: int, size: int) -> int:
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    return page * size
