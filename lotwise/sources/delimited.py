"""CSV interchange: write the advert export as CSV and read CSV exports back.

Scraped adverts arrive as CSV files with a header row and quoted free text
that may span lines (descriptions hold newlines, commas and quotes).  The
reader applies the declared schema by position, so the first column is the
advert id whatever its header says (an unnamed index column included), and
then applies the same missing-value rules as the Parquet reader.

Quoted text may hold line breaks, so each CSV file is read whole by one task:
parallelism comes from the number of files.  Writers therefore emit one part
file per task, and producers of large exports should do the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotwise.functions.missing import apply_missing_rules
from lotwise.sources.tables import RAW_LISTING_SCHEMA

# Timestamps carry their UTC offset so the text names one instant in any zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quotes inside a quoted field are doubled, as spreadsheet tools write them.
_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` under ``schema``, fields matched by position.

    Malformed rows raise an error instead of being dropped or nulled.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Adverts from a CSV export, with missing-value tokens and NaN as nulls."""
    return apply_missing_rules(read_csv_table(spark, path, RAW_LISTING_SCHEMA))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``.

    Whitespace around values is kept, so text reads back unchanged.
    """
    (
        df.write
        .options(**_COMMON_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
