"""Frequencies, top-k with ``other``, bars, grouped aggregates and trends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotwise.functions.buckets import PRICE_BUCKETS
from lotwise.operators import summaries, trends


@pytest.fixture
def letters(spark):
    values = ["a"] * 3 + ["b"] * 2 + ["c"] * 2 + ["d"] + [None] * 4
    return spark.createDataFrame([(v,) for v in values], "k string")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_k_values(letters):
    out = summaries.top_k_values(letters, "k", 2).orderBy("rank")
    assert rows(out, "rank", "k", "listing_count") == [(1, "a", 3), (2, "b", 2)]


def test_top_k_with_other(letters):
    out = summaries.top_k_with_other(letters, "k", 2)
    got = sorted(rows(out, "k", "is_other", "listing_count"))
    assert got == [("a", False, 3), ("b", False, 2), ("other", True, 3)]


def test_no_other_row_when_all_values_fit(letters):
    out = summaries.top_k_with_other(letters, "k", 4)
    assert out.count() == 4 and out.where("is_other").count() == 0


def test_count_bars_put_other_first_then_ascending(letters):
    out = summaries.count_bars(letters, "k", 2).orderBy("position")
    assert rows(out, "position", "k", "listing_count") == [(1, "other", 3), (2, "b", 2), (3, "a", 3)]


def test_real_value_named_other_keeps_its_row(spark):
    df = spark.createDataFrame([("other",)] * 5 + [("a",)] * 3 + [("b",)], "k string")
    got = sorted(rows(summaries.top_k_with_other(df, "k", 2), "k", "is_other", "listing_count"))
    assert got == [("a", False, 3), ("other", False, 5), ("other", True, 1)]


def test_pie_shares_sum_to_one_and_keep_the_total(letters):
    out = summaries.pie_slices(letters, "k", 2)
    assert abs(sum(r.share for r in out.collect()) - 1.0) < 1e-12
    assert sum(r.listing_count for r in out.collect()) == 8


def test_grouped_aggregates_drop_null_keys_and_measures(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", None), (None, 9.0)], "k string, v double")
    assert rows(summaries.grouped_summary(df, "k", "v", "count"), "k", "v") == [("x", 2)]
    assert rows(summaries.grouped_summary(df, "k", "v", "mean"), "k", "v") == [("x", 2.0)]
    assert rows(summaries.grouped_summary(df, "k", "v", "sum"), "k", "v") == [("x", 4.0)]


def test_grouped_summary_rejects_bad_arguments(spark):
    df = spark.createDataFrame([("x", 1.0)], "k string, v double")
    with pytest.raises(ValueError):
        summaries.grouped_summary(df, "k", "v", "median")
    with pytest.raises(ValueError):
        summaries.grouped_summary(df, "nope", "v", "count")


def test_group_top_n(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", 5.0), ("d", 2.0)], "k string, v double")
    out = summaries.grouped_summary(df, "k", "v", "mean", num_vals=2).orderBy("rank")
    assert rows(out, "rank", "k") == [(1, "b"), (2, "c")]


def test_price_series_all_dimensions_matches_per_dimension_series(spark):
    rows = [
        (2001, "ford", None, 10.0),
        (2001, "ford", "red", 30.0),
        (2003, "ford", "red", 50.0),
        (1999, "ford", "red", 70.0),  # outside the year window
        (2003, None, "blue", 5.0),
        (None, "bmw", "blue", 9.0),  # no model year
        (2001, "other", "red", 1.0),
    ]
    df = spark.createDataFrame(rows, "year int, manufacturer string, paint_color string, price double")
    dims = ("manufacturer", "paint_color")
    got = {
        (r.dimension, r.key_text): [(p.year, p.price) for p in r.points]
        for r in trends.price_series_all_dimensions(df, dims).collect()
    }
    want = {}
    for d in dims:
        series = trends.price_series(trends.price_trend_given(df, d), d)
        for r in series.collect():
            want[(d, r[d])] = [(p.year, p.price) for p in r.points]
    assert got == want
    assert got[("manufacturer", "ford")] == [(2001, 20.0), (2003, 50.0)]


def test_population_trend(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", 5.0)], "k string, price double")
    got = {r.k: (r.price, r.price_std) for r in trends.price_trend(df, "k").collect()}
    assert got == {"x": (2.0, 1.0), "y": (5.0, 0.0)}


def test_year_window_and_cardinality(spark):
    df = spark.createDataFrame([(y, 1.0) for y in (1999, 2000, 2021, 2022)], "year int, price double")
    assert sorted(r.year for r in trends.price_trend(df, "year").collect()) == [2000, 2021]
    card = trends.group_cardinality(df, ["year"]).first()
    assert card.distinct_count == 4


def test_bucket_summary_returns_empty_buckets(spark):
    df = spark.createDataFrame([("<$5000", 10.0), ("<$5000", 20.0)], "price_range string, price double")
    out = {r.price_range: r for r in summaries.bucket_summary(df, PRICE_BUCKETS).collect()}
    assert set(out) == set(PRICE_BUCKETS.labels)
    assert (out["<$5000"].listing_count, out["<$5000"].price_sum, out["<$5000"].price_mean) == (2, 30.0, 15.0)
    empty = out[">$25000"]
    assert (empty.position, empty.listing_count, empty.price_sum, empty.price_mean) == (4, 0, 0.0, None)


def test_count_bars_all_dimensions_matches_single_dimension(spark):
    values = [("a", 1)] * 3 + [("b", 2)] * 2 + [("c", 3)] * 2 + [("d", 4), (None, None)]
    df = spark.createDataFrame(values, "fuel string, year int")
    out = trends.count_bars_all_dimensions(df, ["fuel", "year"], k=2)
    fuel = rows(out.where(F.col("dimension") == "fuel").orderBy("position"), "position", "key_text", "is_other", "listing_count")
    assert fuel == [(1, None, True, 3), (2, "b", False, 2), (3, "a", False, 3)]
    year = rows(out.where(F.col("dimension") == "year").orderBy("position"), "key_num", "listing_count")
    assert year == [(None, 3), (2.0, 2), (1.0, 3)]


def test_heavy_hitters_against_exact_counts(spark):
    values = ["hot"] * 600 + ["warm"] * 6 + ["cold"] * 1 + [f"rare{i}" for i in range(393)]
    df = spark.createDataFrame([(v,) for v in values], "model string")
    got = {r.model: r.approx_count for r in summaries.heavy_hitters(df, "model").collect()}
    assert got == {"hot": 600, "warm": 6}


def test_repartitioning_changes_nothing(spark, letters):
    a = sorted(rows(summaries.pie_slices(letters, "k", 2), "k", "is_other", "listing_count"))
    b = sorted(rows(summaries.pie_slices(letters.repartition(7), "k", 2), "k", "is_other", "listing_count"))
    assert a == b


def test_count_bars_of_a_numeric_column_rank_ties_by_number(spark):
    years = [float(year) for year in [9, 9, 10, 10, 8, 7]]
    df = spark.createDataFrame([(year,) for year in years], "year double")
    out = summaries.count_bars(df, "year", 3).orderBy("position").collect()
    assert [(r.year, r.listing_count) for r in out] == [("other", 1), ("7.0", 1), ("10.0", 2), ("9.0", 2)]


def test_summary_sorted_by_measure(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", None), ("d", 5)], "k string, n int")
    assert [r.k for r in summaries.sort_by_measure(df, "n", ["k"]).collect()] == ["d", "a", "b", "c"]
