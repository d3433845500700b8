"""Grid: structured filters, global numbering and paging."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lotwise.operators import browse


@pytest.fixture
def table(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1, 400):
        price = None if i % 37 == 0 else float(rng.choice([100, 250, 500, 1000, 5000]))
        year = None if i % 41 == 0 else rng.choice([2001, 2005, 2010])
        rows.append((i, price, year))
    return spark.createDataFrame(rows, "listing_id bigint, price double, year int").repartition(5)


SPEC = [("price", "desc"), ("year", "asc"), ("listing_id", "asc")]


def brute_force_order(rows):
    def key(r):
        return (r.price is None, -(r.price or 0), r.year is None, r.year or 0, r.listing_id)

    return [r.listing_id for r in sorted(rows, key=key)]


def test_positions_follow_the_sort_exactly(table):
    numbered = browse.table_sort(table, SPEC, "listing_id").collect()
    by_position = [r.listing_id for r in sorted(numbered, key=lambda r: r.position)]
    assert sorted(r.position for r in numbered) == list(range(1, len(numbered) + 1))
    assert by_position == brute_force_order(table.collect())


@pytest.mark.parametrize("spec", [SPEC, [("year", "asc")]])
def test_pages_cover_the_table_once(table, spec):
    n, size = table.count(), 70
    stored = browse.table_sort(table, spec, "listing_id").cache()
    seen = []
    for page in range((n + size - 1) // size + 1):
        rows = browse.table_page(table, spec, "listing_id", page, size).orderBy("position").collect()
        assert rows == browse.stored_page(stored, page, size).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(page * size + 1, min(n, (page + 1) * size) + 1))
        seen += [r.listing_id for r in rows]
    assert sorted(seen) == sorted(r.listing_id for r in table.collect())
    if spec == SPEC:
        assert seen == brute_force_order(table.collect())


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, 6000.0, "polo", "", "2024-02-01T00:00:00Z"), (2, 6000.0, "POLO", None, "2024-02-01T00:00:00Z"),
         (3, 30000.0, "polo", None, "2024-02-01T00:00:00Z"), (4, 6000.0, "polo", "compact", "2024-02-01T00:00:00Z"),
         (5, 6000.0, None, None, "2024-02-01T00:00:00Z"), (6, 6000.0, "polo", None, "2023-12-31T23:00:00-0500")],
        "id int, price double, model string, size string, posted string",
    ).withColumn("posted", F.to_timestamp("posted"))
    filters = [("price", ">=", 5000.0), ("price", "<=", 20000.0), ("model", "contains", "o"),
               ("posted", "date_prefix", "2024"), ("size", "blank")]
    assert sorted(r.id for r in browse.table_filter(df, filters).collect()) == [1, 6]
    with pytest.raises(ValueError):
        browse.table_filter(df, [("price", "~", 1)]).collect()


def test_select_columns_renames_and_orders(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert browse.select_columns(df, [("b", "Model"), "a"]).columns == ["Model", "a"]
    with pytest.raises(ValueError):
        browse.select_columns(df, ["c"])
