"""Physical plans: pushdown, no Python in the hot path, no needless shuffles."""

from __future__ import annotations

import pytest

from lotwise.plans import listing_jobs, revision_jobs, summary_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_the_price_rule_and_does_not_shuffle(spark, small_dir):
    text = plan(listing_jobs.cleaned_listings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price), Not(EqualTo(price,0.0)), LessThan(price,300000.0)]" in text
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_summaries_prune_columns(spark, small_dir):
    text = plan(summary_jobs.state_price_map(spark, small_dir))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in read_schema and "url" not in read_schema
    assert "state" in read_schema and "price" in read_schema


def test_overview_reads_the_adverts_once(spark, small_dir):
    text = plan(summary_jobs.market_overview_panels(spark, small_dir))
    assert text.count("FileScan parquet") == 1


def test_per_dimension_top_k_limits_before_the_shuffle(spark, small_dir):
    df = summary_jobs.count_bars_by_every_dimension(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_time_to_sale_join_reuses_the_key_partitioning(spark, small_dir):
    from lotwise.plans import revision_jobs

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(revision_jobs.model_time_to_sale(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle per side keyed by listing_id (their aggregates), one per model.
    assert "SortMergeJoin" in text
    assert text.count("Exchange hashpartitioning(listing_id") == 2
    assert text.count("Exchange hashpartitioning(model") == 1
    assert "partial_count" in text


@pytest.mark.parametrize("job, bounds", [
    (listing_jobs.year_window_adverts, ["GreaterThanOrEqual(year,2000.0)", "LessThanOrEqual(year,2021.0)"]),
    (listing_jobs.grid_filter, ["GreaterThanOrEqual(price,5000.0)", "LessThanOrEqual(price,20000.0)", "StringContains(model,o)"]),
    (listing_jobs.prefiltered_trend_view, ["GreaterThan(year,2000.0)"]),
    (summary_jobs.price_bucket_summary, ["LessThanOrEqual(price,15000.0)"]),
    (summary_jobs.yearly_price_trend, ["GreaterThanOrEqual(year,2000.0)", "LessThanOrEqual(year,2021.0)"]),
    (summary_jobs.yearly_price_error_band, ["GreaterThanOrEqual(year,2000.0)"]),
    (summary_jobs.price_by_year_and_manufacturer, ["GreaterThanOrEqual(year,2000.0)"]),
    (summary_jobs.manufacturer_price_series, ["GreaterThanOrEqual(year,2000.0)"]),
    (summary_jobs.price_series_by_every_dimension, ["GreaterThanOrEqual(year,2000.0)"]),
    (revision_jobs.region_prices, ["LessThan(price,300000.0)"]),
])
def test_filters_reach_the_scan(spark, small_dir, job, bounds):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        scans = [part.split("ReadSchema")[0] for part in plan(job(spark, small_dir)).split("PushedFilters: ")[1:]]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert any(all(bound in scan for bound in bounds) for scan in scans)
