"""Declared schemas and readers for the input tables.

Every table is read under a declared schema; nothing is inferred.  A table is
either ``<folder>/<name>.parquet`` (one file or a folder of part files) or
``<folder>/<name>``.  Streams read the same location as a file source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwise.functions.missing import apply_missing_rules
from lotwise.session import path_exists

# The scraper's advert export, as stored.  ``year`` arrives as a double.
RAW_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("region_url", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("year", T.DoubleType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("cylinders", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("odometer", T.DoubleType()),
        T.StructField("title_status", T.StringType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("VIN", T.StringType()),
        T.StructField("drive", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("paint_color", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("posting_date", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

# The typed listings table: as the export, with an integer model year.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.IntegerType() if f.name == "year" else f.dataType)
        for f in RAW_LISTING_SCHEMA.fields
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("odometer_delta", T.DoubleType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("region_url", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)

CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("contacted_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job_transformed", T.StringType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("emp_var_rate", T.DoubleType()),
        T.StructField("cons_conf_idx", T.DoubleType()),
        T.StructField("euribor3m", T.DoubleType()),
        T.StructField("nr_employed", T.DoubleType()),
        T.StructField("is_called", T.StringType()),
    ]
)


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``, a path or a URI: ``name.parquet`` or else ``name``."""
    plain = f"{data_dir.rstrip('/')}/{name}"
    return f"{plain}.parquet" if path_exists(spark, f"{plain}.parquet") else plain


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType
) -> DataFrame:
    """Batch read of one table under its declared schema."""
    return spark.read.schema(schema).parquet(table_location(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every new file under it is a new input.

    A file source watches a folder.  When the table is a single file, the
    stream watches its folder and admits only that file name.
    """
    location = table_location(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in location and os.path.isfile(location):
        reader = reader.option("pathGlobFilter", os.path.basename(location))
        location = os.path.dirname(location)
    return reader.parquet(location)


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert export exactly as stored."""
    return read_table(spark, data_dir, "vehicle_listings", RAW_LISTING_SCHEMA)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts with missing-value tokens and NaN turned into nulls, year as int."""
    return apply_missing_rules(read_raw_listings(spark, data_dir))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert change feed."""
    return read_table(spark, data_dir, "listing_revisions", REVISION_SCHEMA)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market regions (a small dimension table)."""
    return read_table(spark, data_dir, "market_regions", REGION_SCHEMA)


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing contacts shown on the dashboard's grid."""
    return read_table(spark, data_dir, "campaign_contacts", CONTACT_SCHEMA)
