"""Jobs over single adverts: ingest, cleaning, snapshots, exports and the grid.

Each job takes the session and the folder holding the input tables and
returns a DataFrame.  Jobs that persist a table write it below the session's
output root (see :mod:`lotwise.session`) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.encoding import SIZE_LEVELS, TITLE_STATUS_LEVELS, ordinal_code
from lotwise.operators import browse, cleaning
from lotwise.plans.inputs import CLEANED_LISTINGS_WITH_SQL, cleaned_adverts, model_years, trend_view
from lotwise.session import table_path
from lotwise.sources import delimited, sinks, versions
from lotwise.sources.tables import read_listings, read_raw_listings

GRID_COLUMNS = ("listing_id", "manufacturer", "model", "price", "year", "state", "posting_date")

# The grid's sort: price high to low, then model year, then advert id.
GRID_SORT = (("price", "desc"), ("year", "asc"), ("listing_id", "asc"))

# The grid's sample filter: a price range, a model text, a posting year, no size.
GRID_FILTER = (
    ("price", ">=", 5000.0),
    ("price", "<=", 20000.0),
    ("model", "contains", "o"),
    ("posting_date", "date_prefix", "2024"),
    ("size", "blank", None),
)


def ingested_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listings table: missing-value tokens and NaN as nulls, year as int.

    Written as a table (a rerun replaces it) and returned as stored.
    """
    return versions.replace_table(read_listings(spark, data_dir), table_path(spark, data_dir, "listings"))


LISTINGS_INGEST_SQL = CLEANED_LISTINGS_WITH_SQL + "SELECT * FROM ingested"


def csv_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert export written as a CSV interchange copy and read back as adverts.

    The copy is what CSV consumers of the scraper's data receive; reading it
    through the CSV source gives exactly the ingested adverts.
    """
    folder = versions.new_version(table_path(spark, data_dir, "vehicle_listings_csv"))
    delimited.write_csv_table(read_raw_listings(spark, data_dir), f"{folder}/csv")
    versions.publish(spark, folder)
    return delimited.read_listings_csv(spark, f"{folder}/csv")


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts: the input of every summary, trend and the recommender."""
    return cleaned_adverts(spark, data_dir)


CLEANED_LISTINGS_SQL = CLEANED_LISTINGS_WITH_SQL + "SELECT * FROM cleaned"


def year_window_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts of model years 2000 to 2021, both ends included.

    The window the yearly trends apply; a null model year is outside it.
    """
    return cleaned_adverts(spark, data_dir, filters=model_years())


YEAR_WINDOW_FILTER_SQL = CLEANED_LISTINGS_WITH_SQL + "SELECT * FROM cleaned WHERE year BETWEEN 2000 AND 2021"


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adverts cleaning drops, with the reason, written as a quarantine table."""
    rejects = cleaning.cleaning_rejects(read_listings(spark, data_dir))
    return versions.replace_table(rejects, table_path(spark, data_dir, "cleaning_rejects"))


CLEANING_REJECTS_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT listing_id, price,
       CASE WHEN price IS NULL OR price = 0 THEN 'price_missing' ELSE 'price_cap' END AS reason
FROM ingested WHERE NOT (price IS NOT NULL AND price <> 0 AND price < 300000)"""
)


def processed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned adverts written as a snapshot partitioned by posting year.

    Adverts with no posting year land in their own (null) partition.  The
    returned rows are the snapshot read back.
    """
    # Few files a year; a year with many adverts is still split over tasks.
    cleaned = cleaned_adverts(spark, data_dir).hint("rebalance", F.col("posting_year"))
    return versions.replace_table(
        cleaned, table_path(spark, data_dir, "processed_snapshot"), partition_by=["posting_year"]
    )


def deduplicated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advert id, written as a table that a rerun replaces."""
    unique = cleaning.dedupe_listings(read_listings(spark, data_dir))
    return versions.replace_table(unique, table_path(spark, data_dir, "unique_listings"))


DEDUPE_LISTINGS_SQL = CLEANED_LISTINGS_WITH_SQL + "SELECT DISTINCT ON (listing_id) * FROM ingested"


def exported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts as JSON records (nulls kept), also written as JSON lines.

    The returned records are the written lines read back, each with its
    advert id taken from the record itself.
    """
    records = sinks.json_records(cleaned_adverts(spark, data_dir))
    folder = versions.new_version(table_path(spark, data_dir, "records_json"))
    sinks.write_json_lines(records, f"{folder}/json")
    versions.publish(spark, folder)
    lines = spark.read.text(f"{folder}/json")
    return lines.select(
        F.get_json_object("value", "$.listing_id").cast("bigint").alias("listing_id"),
        F.col("value").alias("record"),
    )


def cleaned_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each cleaned column: categorical text, numeric, or other."""
    schema = cleaned_adverts(spark, data_dir).schema
    return spark.createDataFrame(cleaning.column_roles(schema), "column_name string, role string")


def trend_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend view: sixteen dimensions and the price, condition kept."""
    return trend_view(spark, data_dir)


TREND_VIEW_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT year, state, manufacturer, model, condition, odometer, fuel, size, type, cylinders,
       drive, transmission, paint_color, price_range, year_range, odometer_range, price
FROM cleaned_c"""
)


def prefiltered_trend_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend view restricted to model years after 2000 and non-zero prices."""
    return cleaning.trend_prefilter(trend_view(spark, data_dir, [("year", ">", 2000)]))


TREND_PREFILTER_SQL = TREND_VIEW_SQL + " WHERE year > 2000 AND price <> 0"


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-status and size codes of every cleaned advert."""
    cleaned = cleaned_adverts(spark, data_dir)
    return cleaned.select(
        "listing_id",
        "title_status",
        ordinal_code(F.col("title_status"), TITLE_STATUS_LEVELS).alias("title_code"),
        "size",
        ordinal_code(F.col("size"), SIZE_LEVELS).alias("size_code"),
    )


ORDINAL_ENCODE_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT listing_id, title_status,
       CASE title_status WHEN 'missing' THEN 0 WHEN 'parts only' THEN 1 WHEN 'salvage' THEN 2
            WHEN 'lien' THEN 3 WHEN 'rebuilt' THEN 4 WHEN 'clean' THEN 5 END AS title_code,
       size,
       CASE size WHEN 'sub-compact' THEN 0 WHEN 'compact' THEN 1 WHEN 'mid-size' THEN 2
            WHEN 'full-size' THEN 3 END AS size_code
FROM cleaned"""
)


def grid_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned adverts projected to the grid's columns in the grid's order."""
    return browse.select_columns(cleaned_adverts(spark, data_dir), GRID_COLUMNS)


SELECT_COLUMNS_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + "SELECT listing_id, manufacturer, model, price, year, state, posting_date FROM cleaned"
)


def grid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid's sample column filters, combined with AND."""
    return cleaned_adverts(spark, data_dir, filters=GRID_FILTER).select("listing_id", "model", "price", "posting_date", "size")


TABLE_FILTER_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT listing_id, model, price, posting_date, size FROM cleaned
WHERE price >= 5000 AND price <= 20000 AND contains(model, 'o')
  AND starts_with(strftime(posting_date, '%Y-%m-%d'), '2024') AND (size IS NULL OR size = '')"""
)


def grid_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned advert numbered in the grid's sort order."""
    cleaned = cleaned_adverts(spark, data_dir).select("listing_id", "price", "year")
    return browse.table_sort(cleaned, GRID_SORT, "listing_id")


TABLE_SORT_SQL = (
    CLEANED_LISTINGS_WITH_SQL
    + """SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, year ASC NULLS LAST,
                                  listing_id ASC NULLS LAST) AS position,
       listing_id, price, year FROM cleaned"""
)


def grid_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 100) -> DataFrame:
    """One page of the sorted grid (zero-based page number)."""
    cleaned = cleaned_adverts(spark, data_dir).select("listing_id", "price", "year")
    return browse.table_page(cleaned, GRID_SORT, "listing_id", page, size)


TABLE_PAGE_SQL = (
    "SELECT * FROM (" + TABLE_SORT_SQL + ") WHERE position BETWEEN 101 AND 200"
)
