"""Change feed: latest state, the merge's order independence and idempotence."""

from __future__ import annotations

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from lotwise.functions.missing import apply_missing_rules
from lotwise.operators import cleaning, revisions
from lotwise.plans.inputs import cleaned_adverts
from lotwise.plans.revision_jobs import (
    create_snapshot,
    merge_changes,
    snapshot_bucket_count,
    snapshot_buckets,
    snapshot_exists,
    touched_buckets,
    upserted_snapshot,
)
from lotwise.streaming.revision_stream import stream_revision_upsert
from tests.helpers import raw_listings
from tests.helpers import revisions as feed


def test_latest_state_ties_repeats_and_null_prices(spark):
    rows = [
        (1, 10, 0, "active", 5000.0),
        (2, 10, 5, "active", None),
        (2, 10, 5, "active", None),  # a repeated change
        (4, 10, 5, "sold", None),  # ties on time with revision 2, wins on id
        (3, 11, 1, "active", 0.0),
        (9, 99, 1, "deleted", None),  # an orphan
    ]
    out = {r.listing_id: r for r in revisions.current_listing_state(feed(spark, rows)).collect()}
    assert (out[10].revision_id, out[10].status, out[10].last_price, out[10].revision_count) == (4, "sold", 5000.0, 3)
    assert (out[11].last_price, out[11].revision_count) == (0.0, 1)
    assert out[99].status == "deleted" and out[99].last_price is None


def _cleaned(spark):
    rows = [{"price": 1000.0 * (i + 1), "model": "m"} for i in range(6)]
    raw = apply_missing_rules(raw_listings(spark, rows))
    return cleaning.clean_listings(raw.unionByName(raw))  # every advert exported twice


CHANGES = [
    (1, 1000, 10, "active", 20000.0),  # new price moves the bucket
    (2, 1001, 10, "sold", None),  # removed
    (3, 1002, 10, "active", 0.0),  # price 0: removed by the price rule
    (4, 1003, 10, "active", 400000.0),  # capped: removed
    (5, 1003, 20, "active", 7000.0),  # a later change brings it back
    (6, 1004, 30, "active", None),  # status only
    (7, 5555, 10, "active", 10.0),  # unknown advert: ignored
    (8, 1000, 5, "active", 3.0),  # older than revision 1: never wins
]


def test_batch_merge(spark):
    out = {r.listing_id: r for r in revisions.apply_revisions(cleaning.dedupe_listings(_cleaned(spark)),
                                                              feed(spark, CHANGES)).collect()}
    assert set(out) == {1000, 1003, 1004, 1005}
    assert (out[1000].price, out[1000].price_range, out[1000].status) == (20000.0, "$15000-25000", "active")
    assert out[1003].price == 7000.0
    assert out[1004].price == 5000.0 and out[1004].revised_at is not None
    assert out[1005].status == "active" and out[1005].revised_at is None


def test_in_place_merge_is_order_independent_and_idempotent(spark, tmp_path):
    expected = sorted(
        tuple(r) for r in revisions.apply_revisions(cleaning.dedupe_listings(_cleaned(spark)),
                                                    feed(spark, CHANGES)).collect()
    )
    shuffled = CHANGES[:]
    random.Random(3).shuffle(shuffled)
    path = str(tmp_path / "snapshot")
    create_snapshot(spark, _cleaned(spark), path, buckets=4)
    for i in range(0, len(shuffled), 3):  # changes arrive in small out-of-order batches
        merge_changes(spark, path, revisions.revision_state(feed(spark, shuffled[i:i + 3])))
    merge_changes(spark, path, revisions.revision_state(feed(spark, CHANGES)))  # replayed
    got = sorted(tuple(r) for r in revisions.snapshot_view(spark.read.parquet(path)).collect())
    assert got == expected


def test_adverts_that_arrive_later_join_the_snapshot(spark, tmp_path):
    cleaned = cleaning.dedupe_listings(_cleaned(spark))
    expected = sorted(map(tuple, revisions.apply_revisions(cleaned, feed(spark, CHANGES)).collect()))
    path = str(tmp_path / "snapshot")
    create_snapshot(spark, cleaned.where("listing_id < 1002"), path, buckets=4)
    merge_changes(spark, path, revisions.revision_state(feed(spark, CHANGES)))
    early = {row["listing_id"] for row in revisions.snapshot_view(spark.read.parquet(path)).collect()}
    assert early == {1000}  # changes of other adverts wait
    merge_changes(spark, path, revisions.snapshot_base(cleaned))
    assert sorted(map(tuple, revisions.snapshot_view(spark.read.parquet(path)).collect())) == expected
    # One file a bucket, and nothing is written when nothing is new.
    files = sorted(spark.read.parquet(path).inputFiles())
    assert len(files) == len({name.rsplit("/", 1)[0] for name in files})
    merge_changes(spark, path, revisions.revision_state(feed(spark, CHANGES)))
    merge_changes(spark, path, revisions.snapshot_base(cleaned))
    assert sorted(spark.read.parquet(path).inputFiles()) == files


@pytest.mark.parametrize("job", [upserted_snapshot, stream_revision_upsert])
def test_jobs_pick_up_new_adverts_between_runs(spark, small_dir, tmp_path, job):
    adverts, changes = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("vehicle_listings", "listing_revisions"))
    changes.write.parquet(str(tmp_path / "listing_revisions.parquet"))
    half = F.pmod(F.xxhash64("listing_id"), F.lit(2)) == 0
    adverts.where(half).write.parquet(str(tmp_path / "vehicle_listings.parquet"))
    first = job(spark, str(tmp_path)).count()
    adverts.where(~half).write.mode("append").parquet(str(tmp_path / "vehicle_listings.parquet"))
    expected = revisions.apply_revisions(cleaning.dedupe_listings(cleaned_adverts(spark, small_dir)), changes)
    found = sorted(map(tuple, job(spark, str(tmp_path)).collect()))
    assert first < len(found) and found == sorted(map(tuple, expected.collect()))


def test_snapshot_bucket_count_grows_with_the_adverts():
    assert snapshot_bucket_count(0) == 16
    assert snapshot_bucket_count(64_000_000) == 16
    assert snapshot_bucket_count(64_000_001) == 17
    assert snapshot_bucket_count(10_000, rows_per_bucket=100) == 100


def test_snapshot_records_its_layout_and_merge_uses_it(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    assert not snapshot_exists(spark, path)
    create_snapshot(spark, _cleaned(spark), path)
    assert snapshot_exists(spark, path) and snapshot_buckets(spark, path) == 16
    merge_changes(spark, path, revisions.revision_state(feed(spark, CHANGES)))
    got = sorted(tuple(r) for r in revisions.snapshot_view(spark.read.parquet(path)).collect())
    expected = sorted(
        tuple(r) for r in revisions.apply_revisions(cleaning.dedupe_listings(_cleaned(spark)),
                                                    feed(spark, CHANGES)).collect()
    )
    assert got == expected
    # Every advert sits in the bucket its id hashes to under the stored count.
    stored = spark.read.parquet(path)
    assert stored.where(F.pmod(F.xxhash64("listing_id"), F.lit(16)) != F.col("bucket")).count() == 0


def test_time_to_sale_against_brute_force(spark):
    # Adverts 1000-1005: models m, m, m, n, n and one without a model; all
    # posted at T0 except 1002, whose posting time is unknown.
    rows = [
        {"price": 5000.0, "model": "m", "posting_date": "2024-01-01T00:00:00Z"},
        {"price": 5000.0, "model": "m", "posting_date": "2024-01-01T00:00:00Z"},
        {"price": 5000.0, "model": "m", "posting_date": None},
        {"price": 5000.0, "model": "n", "posting_date": "2024-01-01T00:00:00Z"},
        {"price": 5000.0, "model": "n", "posting_date": "2024-01-01T00:00:00Z"},
        {"price": 5000.0, "model": None, "posting_date": "2024-01-01T00:00:00Z"},
    ]
    raw = apply_missing_rules(raw_listings(spark, rows))
    unique = cleaning.dedupe_listings(cleaning.clean_listings(raw.unionByName(raw)))
    changes = [
        (1, 1000, 90, "sold", None),
        (2, 1000, 30, "sold", None),  # the earliest sale counts
        (2, 1000, 30, "sold", None),  # a repeated change
        (3, 1001, 10, "active", 4000.0),  # never sold
        (4, 1002, 50, "sold", None),  # sold, posting time unknown
        (5, 1003, 120, "expired", None),
        (6, 1004, 45, "sold", None),
        (7, 1005, 5, "sold", None),  # no model: not reported
        (8, 7777, 5, "sold", None),  # unknown advert
    ]
    out = {r.model: r for r in revisions.time_to_sale(unique, feed(spark, changes)).collect()}
    assert set(out) == {"m", "n"}
    m, n = out["m"], out["n"]
    assert (m.listing_count, m.sold_count, m.mean_minutes_to_sale, m.min_minutes_to_sale) == (3, 2, 30.0, 30)
    assert m.sold_share == 2 / 3
    assert (n.listing_count, n.sold_count, n.mean_minutes_to_sale, n.max_minutes_to_sale) == (2, 1, 45.0, 45)


def test_merge_reads_only_the_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    create_snapshot(spark, _cleaned(spark), path, buckets=8)
    one = revisions.revision_state(feed(spark, [c for c in CHANGES if c[1] == 1000]))
    keyed = one.withColumn("bucket", F.pmod(F.xxhash64("listing_id"), F.lit(8)).cast("int"))
    stored = touched_buckets(spark, path, keyed)
    bucket = keyed.first()["bucket"]
    assert {r["bucket"] for r in stored.select("bucket").distinct().collect()} <= {bucket}
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        stored.explain("formatted")
    assert re.search(rf"PartitionFilters: \[.*bucket#\d+ (= {bucket}|IN \({bucket}\))", shown.getvalue())
    assert touched_buckets(spark, path, keyed.limit(0)) is None
