"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.tables import RAW_LISTING_SCHEMA, REVISION_SCHEMA

UTC = datetime.timezone.utc
T0 = datetime.datetime(2024, 1, 1, tzinfo=UTC)


def raw_listings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Adverts as exported; unspecified columns are null, ids and scrape times filled in."""
    full = []
    for i, row in enumerate(rows):
        values = {f.name: None for f in RAW_LISTING_SCHEMA.fields}
        values["listing_id"] = 1000 + i
        values["url"] = f"https://example.org/a/{1000 + i}"
        values["region"] = "testville"
        values["region_url"] = "https://testville.example.org"
        values["scraped_at"] = T0
        values.update(row)
        full.append(tuple(values[f.name] for f in RAW_LISTING_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_LISTING_SCHEMA)


def revisions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Change-feed rows ``(revision_id, listing_id, minutes after T0, status, price)``."""
    data = [
        (rid, lid, T0 + datetime.timedelta(minutes=m), status, price, None)
        for rid, lid, m, status, price in rows
    ]
    return spark.createDataFrame(data, REVISION_SCHEMA)
