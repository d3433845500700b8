"""Cleaning: price rule, buckets on their edges, UTC parsing, missing values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from lotwise.functions.missing import MISSING_TOKENS, apply_missing_rules
from lotwise.operators import cleaning
from tests.helpers import UTC, raw_listings


def clean(spark, rows):
    return cleaning.clean_listings(apply_missing_rules(raw_listings(spark, rows)))


def test_price_rule_drops_missing_zero_nan_and_capped(spark):
    prices = [0.0, None, float("nan"), 300000.0, 350000.0, -1.0, 1.0, 299999.0]
    out = clean(spark, [{"price": p} for p in prices]).select("price").collect()
    assert sorted(r.price for r in out) == [-1.0, 1.0, 299999.0]


@pytest.mark.parametrize(
    "price,label",
    [(-1.0, "<$5000"), (5000.0, "<$5000"), (5000.01, "$5000-15000"), (15000.0, "$5000-15000"),
     (25000.0, "$15000-25000"), (25000.5, ">$25000"), (299999.0, ">$25000")],
)
def test_price_buckets_closed_on_the_right(spark, price, label):
    row = clean(spark, [{"price": price}]).first()
    assert row.price_range == label


@pytest.mark.parametrize(
    "year,label",
    [(2005.0, "<2005"), (2010.0, "2005-2010"), (2015.0, "2010-2015"), (2016.0, ">2015"), (None, None)],
)
def test_year_buckets(spark, year, label):
    assert clean(spark, [{"price": 10.0, "year": year}]).first().year_range == label


@pytest.mark.parametrize(
    "odometer,label",
    [(40000.0, "<40000"), (80000.0, "40000-80000"), (120000.0, "80000-120000"),
     (120001.0, ">120000"), (None, None)],
)
def test_odometer_buckets(spark, odometer, label):
    assert clean(spark, [{"price": 10.0, "odometer": odometer}]).first().odometer_range == label


def test_posting_time_offsets_and_utc_parts(spark):
    rows = [
        {"price": 10.0, "posting_date": "2020-12-31T22:30:00-0500"},
        {"price": 10.0, "posting_date": "2023-05-04T13:02:11+00:00"},
        {"price": 10.0, "posting_date": "2023-05-04T13:02:11Z"},
        {"price": 10.0, "posting_date": "2023-05-04 18:02:11"},
        {"price": 10.0, "posting_date": "2023-05-04"},
        {"price": 10.0, "posting_date": None},
    ]
    out = clean(spark, rows).orderBy("listing_id").collect()
    instants = [r.posting_date.astimezone(UTC) if r.posting_date else None for r in out]
    assert instants[0] == datetime.datetime(2021, 1, 1, 3, 30, tzinfo=UTC)
    assert (out[0].posting_year, out[0].posting_month) == (2021, 1)
    assert instants[1] == instants[2] == datetime.datetime(2023, 5, 4, 13, 2, 11, tzinfo=UTC)
    assert instants[3] == datetime.datetime(2023, 5, 4, 18, 2, 11, tzinfo=UTC)
    assert instants[4] == datetime.datetime(2023, 5, 4, tzinfo=UTC)
    assert instants[5] is None and out[5].posting_year is None and out[5].posting_month is None


def test_posting_parts_ignore_session_time_zone(spark):
    rows = [{"price": 10.0, "posting_date": "2020-12-31T22:30:00-0500"}]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = clean(spark, rows).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.posting_year, row.posting_month) == (2021, 1)


def test_junk_posting_date_is_an_error(spark):
    with pytest.raises(Exception):
        clean(spark, [{"price": 10.0, "posting_date": "junk"}]).collect()


def test_state_upper_cased_not_trimmed(spark):
    out = clean(spark, [{"price": 1.0, "state": "ca"}, {"price": 1.0, "state": " tx"}, {"price": 1.0}])
    assert [r.state for r in out.orderBy("listing_id").collect()] == ["CA", " TX", None]


def test_missing_tokens_become_null_other_text_unchanged(spark):
    rows = [{"price": 1.0, "model": t} for t in MISSING_TOKENS]
    rows += [{"price": 1.0, "model": v} for v in ["na", " NA", "Nan ", "Škoda", "other"]]
    out = clean(spark, rows).orderBy("listing_id").select("model").collect()
    models = [r.model for r in out]
    assert models[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert models[len(MISSING_TOKENS):] == ["na", " NA", "Nan ", "Škoda", "other"]


def test_dropped_columns_and_order(spark):
    out = clean(spark, [{"price": 1.0}])
    for gone in cleaning.UNUSED_COLUMNS:
        assert gone not in out.columns
    assert out.columns[-5:] == ["posting_year", "posting_month", "price_range", "year_range", "odometer_range"]


def test_unknown_drop_is_an_error(spark):
    with pytest.raises(ValueError):
        cleaning.drop_columns(raw_listings(spark, [{}]), ["no_such_column"])


def test_rejects_and_cleaned_cover_every_row_once(spark):
    prices = [0.0, None, float("nan"), 300000.0, 5.0, 5.0, -3.0, 3e9]
    raw = apply_missing_rules(raw_listings(spark, [{"price": p} for p in prices]))
    kept = {r.listing_id for r in cleaning.clean_listings(raw).collect()}
    rejects = {r.listing_id: r.reason for r in cleaning.cleaning_rejects(raw).collect()}
    assert kept.isdisjoint(rejects)
    assert len(kept) + len(rejects) == len(prices)
    assert [rejects[1000 + i] for i in (0, 1, 2)] == ["price_missing"] * 3
    assert rejects[1003] == rejects[1007] == "price_cap"


def test_dedupe_keeps_one_row_per_id(spark):
    raw = raw_listings(spark, [{"price": 1.0}, {"price": 2.0}])
    doubled = raw.unionByName(raw).unionByName(raw.where(F.col("listing_id") == 1000))
    out = cleaning.dedupe_listings(doubled)
    assert sorted(r.listing_id for r in out.collect()) == [1000, 1001]


def test_column_roles(spark):
    roles = dict(cleaning.column_roles(clean(spark, [{"price": 1.0}]).schema))
    assert roles["price_range"] == "categorical" and roles["model"] == "categorical"
    assert all(roles[c] == "numeric" for c in ("listing_id", "price", "year", "odometer", "lat", "long",
                                                  "posting_year", "posting_month"))
    assert roles["posting_date"] == roles["scraped_at"] == "other"
