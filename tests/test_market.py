"""Imputation, price comparisons, discounts and the dashboard refresh."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lotwise.functions.missing import apply_missing_rules
from lotwise.operators import history, imputation, prices, summaries
from lotwise.operators.cleaning import clean_listings
from lotwise.plans import listing_jobs, market_jobs, summary_jobs
from lotwise.plans.inputs import cleaned_adverts
from lotwise.sources import sinks, versions
from tests.conftest import assert_same_rows
from tests.helpers import raw_listings


def test_missing_attributes_come_from_the_same_model(spark):
    rows = [
        {"model": "a", "fuel": "gas", "drive": "4wd"}, {"model": "a", "fuel": "gas", "drive": "fwd"}, {"model": "a", "fuel": "diesel"},
        {"model": "a", "fuel": None}, {"model": "A", "fuel": None}, {"model": None, "fuel": None}, {"model": None, "fuel": "hybrid"},
        {"model": "b", "fuel": "NA", "size": "full"}, {"model": "b", "fuel": "electric"},
    ]
    listings = apply_missing_rules(raw_listings(spark, [*rows, rows[2], rows[2]]))
    filled = imputation.impute_listings(listings, imputation.usual_values(listings))
    found = [(r["model"], r["fuel"], r["drive"], r["size"], r["filled_count"]) for r in filled.orderBy("listing_id").collect()]
    # Repeated rows count, so diesel wins; 4wd and fwd tie.
    assert found == [
        ("a", "gas", "4wd", None, 0), ("a", "gas", "fwd", None, 0), ("a", "diesel", "4wd", None, 1), ("a", "diesel", "4wd", None, 2),
        ("A", None, None, None, 0), (None, None, None, None, 0), (None, "hybrid", None, None, 0),
        ("b", "electric", None, "full", 1), ("b", "electric", None, "full", 1), ("a", "diesel", "4wd", None, 1), ("a", "diesel", "4wd", None, 1),
    ]


def test_equal_prices_of_like_vehicles_give_equal_levels(spark, small_dir):
    cleaned = cleaned_adverts(spark, small_dir)
    equal = cleaned.withColumn("price", F.lit(1000.0) + F.coalesce("year", F.lit(0)))
    levels = [row["price_level"] for row in prices.like_for_like_state_prices(equal).collect()]
    assert levels and levels == pytest.approx([1.0] * len(levels))


@pytest.mark.parametrize("folder, limit", [("sf0.001", 0.75), ("sf0.01", 0.55)])
def test_estimates_are_close_and_ignore_the_own_price(spark, data_root, folder, limit):
    found = market_jobs.estimated_prices(spark, f"{data_root}/{folder}").toPandas().set_index("listing_id")
    assert found.index.is_unique and (found.estimated_price > 0).all()
    spread = (found.price - found.price.median()).abs().median()
    assert found.price_gap.abs().median() <= limit * spread
    unique = cleaned_adverts(spark, f"{data_root}/{folder}").dropDuplicates(["listing_id"])
    chosen = int(found.index[3])
    changed = unique.withColumn("price", F.when(F.col("listing_id") == chosen, 123456.0).otherwise(F.col("price")))
    again = prices.price_estimates(changed).where(F.col("listing_id") == chosen).first()
    assert again["estimated_price"] == pytest.approx(found.estimated_price[chosen], rel=1e-12)


def test_a_lone_advert_has_an_estimate(spark):
    one = clean_listings(apply_missing_rules(raw_listings(spark, [{"price": 5000.0}])))
    assert prices.price_estimates(one).first()["estimated_price"] > 0


def test_discounts_end_with_the_first_sale(spark):
    steps = [
        (1, 1, "active", 100.0), (1, 2, "active", 80.0), (1, 3, "sold", 60.0), (1, 4, "active", 10.0), (1, 5, "sold", 5.0),
        (2, 1, "active", 100.0), (2, 2, "sold", 110.0), (3, 1, "active", 0.0), (3, 2, "active", 50.0), (3, 3, "sold", 50.0),
        (4, 1, "active", 100.0), (5, 1, "sold", 100.0), (6, 1, "active", None), (6, 2, "sold", None), (7, 1, "active", 200.0), (7, 2, "sold", 100.0),
    ]
    versions_of = spark.createDataFrame(steps, "listing_id long, version int, status string, price double")
    adverts = spark.createDataFrame([(1, "m"), (1, "m"), (2, "m"), (3, "m"), (4, "m"), (6, "m"), (7, "m"), (5, None)], "listing_id long, model string")
    found = history.sale_discounts(versions_of, adverts).collect()
    # Discounts of m: 0.4, -0.1, 0 and 0.5.
    assert [tuple(row) for row in found] == [("m", 4, 2, pytest.approx(0.2))]


def test_refresh_publishes_all_tables_together(spark, small_dir, monkeypatch):
    totals = {row["table_name"]: row for row in market_jobs.refreshed_dashboard(spark, small_dir).collect()}
    cleaned = cleaned_adverts(spark, small_dir)
    assert totals["processed_snapshot"]["row_count"] == totals["processed_snapshot"]["listing_total"] == cleaned.count()
    assert totals["processed_snapshot"]["price_total"] == pytest.approx(cleaned.agg(F.sum("price")).first()[0])
    assert totals["overview_pies"]["price_total"] is None and len(totals) == 5
    states = market_jobs.dashboard_table(spark, small_dir, "state_average_price")
    assert_same_rows(states.toPandas(), summary_jobs.state_price_map(spark, small_dir).toPandas())

    def broken(*arguments):
        raise OSError("made up for the test")

    monkeypatch.setattr(versions, "publish", broken)
    with pytest.raises(OSError):
        market_jobs.refreshed_dashboard(spark, small_dir)
    assert market_jobs.dashboard_table(spark, small_dir, "state_average_price").inputFiles() == states.inputFiles()
    assert states.count() == totals["state_average_price"]["row_count"]


def test_exported_records_hold_every_value(spark, small_dir):
    rows = [{"price": 5000.0, "model": 'say "hi"\n', "state": "ca", "posting_date": "2024-01-02T03:04:05-0500"}, {"price": 7.5, "model": None}]
    cleaned = clean_listings(apply_missing_rules(raw_listings(spark, rows))).orderBy("listing_id")
    first, second = (json.loads(row["record"]) for row in sinks.json_records(cleaned).collect())
    assert list(first) == list(second) == cleaned.columns
    assert (first["listing_id"], first["price"], first["model"], first["state"]) == (1000, 5000.0, 'say "hi"\n', "CA")
    assert first["posting_date"].startswith("2024-01-02T08:04:05") and first["size"] is None
    assert second["model"] is None and second["posting_date"] is None and second["price_range"] == "<$5000"
    exported = listing_jobs.exported_records(spark, small_dir).collect()
    assert all(json.loads(row["record"])["listing_id"] == row["listing_id"] for row in exported)
    assert len(exported) == cleaned_adverts(spark, small_dir).count()


def test_approximate_cardinality_is_near_the_exact_one(spark, small_dir):
    exact = {row["dimension"]: row["distinct_count"] for row in summary_jobs.dimension_cardinality(spark, small_dir).collect()}
    found = {row[0]: row[1] for row in summary_jobs.approx_dimension_cardinality(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[name] - count) <= 0.05 * count + 1 for name, count in exact.items())
