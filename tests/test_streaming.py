"""Streaming jobs: input arriving in several files and runs, restarts, replays.

The advert table is split by scrape time into files that arrive in two
waves; the stream runs after each wave and once more with nothing new.  The
final result must equal the batch job over the whole table, with no row lost
or written twice.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lotwise.plans import listing_jobs, revision_jobs
from lotwise.streaming import listing_streams, revision_stream
from tests.conftest import assert_same_rows


def _write_parts(table, folder: str, parts: int, first: int, last: int) -> None:
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + parts - 1) // parts
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _stage(src_dir: str, dst_dir: str, parts: int, first: int, last: int) -> None:
    listings = pq.read_table(os.path.join(src_dir, "vehicle_listings.parquet")).sort_by("scraped_at")
    _write_parts(listings, os.path.join(dst_dir, "vehicle_listings"), parts, first, last)
    feed = pq.read_table(os.path.join(src_dir, "listing_revisions.parquet"))
    _write_parts(feed, os.path.join(dst_dir, "listing_revisions"), parts, first, last)


def test_stream_rejects_are_quarantined(spark, small_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    _stage(small_dir, data_dir, 4, 0, 4)
    listing_streams.stream_cleaned_listings(spark, data_dir, max_files_per_trigger=1)
    rejects = listing_streams.stream_rejected_listings(spark, data_dir).toPandas()
    batch = listing_jobs.rejected_listings(spark, data_dir).toPandas()
    assert_same_rows(rejects, batch)


def test_stream_quarantine_resumes_without_repeats(spark, small_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    parts = 4
    _stage(small_dir, data_dir, parts, 0, 2)
    listing_streams.stream_quarantined_listings(spark, data_dir, max_files_per_trigger=1)
    _stage(small_dir, data_dir, parts, 2, parts)
    listing_streams.stream_quarantined_listings(spark, data_dir)
    again = listing_streams.stream_quarantined_listings(spark, data_dir).toPandas()
    batch = listing_jobs.rejected_listings(spark, data_dir).toPandas()
    assert_same_rows(again, batch)


def test_cleaning_stream_does_not_hold_its_batch_in_memory(spark, small_dir, tmp_path, monkeypatch):
    levels, rejects = [], listing_streams.cleaning.cleaning_rejects

    def watched(batch):
        levels.append(batch.storageLevel)
        return rejects(batch)

    monkeypatch.setattr(listing_streams.cleaning, "cleaning_rejects", watched)
    data_dir = str(tmp_path / "data")
    _stage(small_dir, data_dir, 2, 0, 2)
    listing_streams.stream_quarantined_listings(spark, data_dir)
    assert [level.useMemory or level.useDisk for level in levels] == [False]


def test_revision_stream_equals_batch_merge(spark, small_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    parts = 5
    _stage(small_dir, data_dir, parts, 0, 2)
    revision_stream.stream_revision_upsert(spark, data_dir, max_files_per_trigger=1)
    # adverts of later waves are not in the snapshot yet; only the feed grows here
    feed = pq.read_table(os.path.join(small_dir, "listing_revisions.parquet"))
    _write_parts(feed, os.path.join(data_dir, "listing_revisions"), parts, 2, parts)
    final = revision_stream.stream_revision_upsert(spark, data_dir, max_files_per_trigger=2).toPandas()
    batch_dir = str(tmp_path / "batch")
    _stage(small_dir, batch_dir, parts, 0, 2)
    _write_parts(feed, os.path.join(batch_dir, "listing_revisions"), parts, 2, parts)
    batch = revision_jobs.upserted_snapshot(spark, batch_dir).toPandas()
    assert_same_rows(final, batch)
