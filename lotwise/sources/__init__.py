"""Readers and writers for the listing, revision, region and contact tables."""

from lotwise.sources.tables import (
    CONTACT_SCHEMA,
    LISTING_SCHEMA,
    RAW_LISTING_SCHEMA,
    REGION_SCHEMA,
    REVISION_SCHEMA,
    read_contacts,
    read_listings,
    read_raw_listings,
    read_regions,
    read_revisions,
    read_table,
    stream_table,
)

__all__ = [
    "CONTACT_SCHEMA",
    "LISTING_SCHEMA",
    "RAW_LISTING_SCHEMA",
    "REGION_SCHEMA",
    "REVISION_SCHEMA",
    "read_contacts",
    "read_listings",
    "read_raw_listings",
    "read_regions",
    "read_revisions",
    "read_table",
    "stream_table",
]
