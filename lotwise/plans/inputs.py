"""Shared inputs of the jobs: cleaned adverts, the trend view, the saved fit.

Also the reference SQL (DuckDB dialect) for the same inputs, over views named
after the tables.  Each job's reference SQL starts from these common table
expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.missing import MISSING_TOKENS, apply_missing_rules
from lotwise.functions.predicates import all_of, before_cleaning
from lotwise.operators.cleaning import (
    UNUSED_COLUMNS,
    clean_listings,
    dimension_measure_view,
    price_rule,
)
from lotwise.operators.trends import YEAR_WINDOW
from lotwise.sources.tables import RAW_LISTING_SCHEMA, read_raw_listings

# Columns in which cleaning only turns missing values into nulls.
UNCHANGED_COLUMNS = tuple(name for name in RAW_LISTING_SCHEMA.fieldNames() if name not in ("state", "posting_date"))


def cleaned_adverts(
    spark: SparkSession, data_dir: str, keep_condition: bool = False, filters: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Cleaned adverts of ``data_dir`` that pass the ``filters`` (see :func:`all_of`).

    The price rule is applied to the raw column first, where Parquet can use
    it to skip data (it rejects NaN as well), then the missing-value rules and
    the cleaning run as one projection.  Filters on stored columns go the same way
    before they are applied to the cleaned rows.
    """
    filters = list(filters)
    raw = read_raw_listings(spark, data_dir).where(price_rule(F.col("price"))).where(before_cleaning(filters, UNCHANGED_COLUMNS))
    drops = tuple(c for c in UNUSED_COLUMNS if not (keep_condition and c == "condition"))
    return clean_listings(apply_missing_rules(raw), drops=drops).where(all_of(filters))


def trend_view(spark: SparkSession, data_dir: str, filters: Iterable[Sequence[object]] = ()) -> DataFrame:
    """The sixteen dashboard dimensions and the price of every cleaned advert that passes ``filters``."""
    return dimension_measure_view(cleaned_adverts(spark, data_dir, True, filters))


def model_years(first: int = YEAR_WINDOW[0], last: int = YEAR_WINDOW[1]) -> list[tuple[str, str, int]]:
    """Filters for the model years of the yearly trends, both ends included."""
    return [("year", ">=", first), ("year", "<=", last)]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  The tables are views named vehicle_listings,
# listing_revisions, market_regions and campaign_contacts.

_TOKEN_LIST_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def _ingest_column_sql(name: str, kind: str) -> str:
    quoted = f'"{name}"'
    if kind == "string":
        return f"CASE WHEN {quoted} IN {_TOKEN_LIST_SQL} THEN NULL ELSE {quoted} END AS {quoted}"
    if kind == "double" and name == "year":
        return f"CAST(CASE WHEN isnan({quoted}) THEN NULL ELSE {quoted} END AS INTEGER) AS {quoted}"
    if kind == "double":
        return f"CASE WHEN isnan({quoted}) THEN NULL ELSE {quoted} END AS {quoted}"
    if kind == "timestamp":
        return f"CAST({quoted} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS {quoted}"
    return quoted


# Adverts after the missing-value rules: a CTE named ``ingested``.
INGESTED_LISTINGS_CTE_SQL = (
    "ingested AS (SELECT "
    + ", ".join(_ingest_column_sql(f.name, f.dataType.simpleString()) for f in RAW_LISTING_SCHEMA.fields)
    + " FROM vehicle_listings)"
)

_POSTED_AT_SQL = """CAST(CASE
      WHEN regexp_matches(trim(posting_date), '^\\d{4}-\\d{2}-\\d{2}$') THEN trim(posting_date) || 'T00:00:00Z'
      WHEN regexp_matches(trim(posting_date), '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?$') THEN trim(posting_date) || 'Z'
      ELSE trim(posting_date) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"""


def _bucket_sql(column: str, edges: tuple[float, ...], labels: tuple[str, ...]) -> str:
    parts = [f"WHEN {column} <= {e} THEN '{label}'" for e, label in zip(edges, labels)]
    parts.append(f"WHEN {column} > {edges[-1]} THEN '{labels[-1]}'")
    return "CASE " + " ".join(parts) + " END"


def _cleaned_cte_sql(name: str, keep_condition: bool) -> str:
    from lotwise.functions.buckets import ODOMETER_BUCKETS, PRICE_BUCKETS, YEAR_BUCKETS

    drops = set(UNUSED_COLUMNS) - ({"condition"} if keep_condition else set())
    cols = []
    for f in RAW_LISTING_SCHEMA.fields:
        if f.name in drops:
            continue
        if f.name == "state":
            cols.append("upper(state) AS state")
        elif f.name == "posting_date":
            cols.append("posted_at AS posting_date")
        else:
            cols.append(f'"{f.name}"')
    cols += [
        "year(posted_at) AS posting_year",
        "month(posted_at) AS posting_month",
        _bucket_sql("price", PRICE_BUCKETS.edges, PRICE_BUCKETS.labels) + " AS price_range",
        _bucket_sql("year", YEAR_BUCKETS.edges, YEAR_BUCKETS.labels) + " AS year_range",
        _bucket_sql("odometer", ODOMETER_BUCKETS.edges, ODOMETER_BUCKETS.labels) + " AS odometer_range",
    ]
    return (
        f"{name} AS (SELECT {', '.join(cols)} FROM (SELECT *, {_POSTED_AT_SQL} AS posted_at "
        "FROM ingested WHERE price IS NOT NULL AND price <> 0 AND price < 300000))"
    )


# Cleaned adverts: CTEs ``ingested`` and ``cleaned`` (``cleaned_c`` keeps condition).
CLEANED_LISTINGS_WITH_SQL = (
    "WITH "
    + INGESTED_LISTINGS_CTE_SQL
    + ", "
    + _cleaned_cte_sql("cleaned", False)
    + ", "
    + _cleaned_cte_sql("cleaned_c", True)
    + " "
)
