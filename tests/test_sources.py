"""CSV interchange: awkward text survives a write and a read unchanged."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

from pyspark.sql import types as T

from lotwise.functions.missing import apply_missing_rules
from lotwise.sources import delimited, versions
from lotwise.sources.tables import RAW_LISTING_SCHEMA


def _advert(listing_id, description, price, posting_date, scraped_at):
    row = {f.name: None for f in RAW_LISTING_SCHEMA.fields}
    row.update(
        listing_id=listing_id,
        description=description,
        price=price,
        posting_date=posting_date,
        scraped_at=scraped_at,
        model="  civic ",
        year=2011.0,
    )
    return tuple(row[f.name] for f in RAW_LISTING_SCHEMA.fields)


def test_csv_round_trip_keeps_awkward_text(spark):
    stamp = datetime.datetime(2024, 3, 1, 12, 30, 15, 123456)
    # Made-up adverts with line breaks, quotes, commas, tokens and NaN.
    rows = [
        _advert(1, 'line one\nline "two", with comma', 5000.0, "2024-03-01T09:00:00-0500", stamp),
        _advert(2, "NA", float("nan"), None, None),
        _advert(3, "", -1.5, "2024-03-02", stamp),
        _advert(4, "plain", 1e-7, "2024-03-03T00:00:00+00:00", stamp),
    ]
    frame = spark.createDataFrame(rows, RAW_LISTING_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "adverts")
    delimited.write_csv_table(frame, path)
    back = delimited.read_listings_csv(spark, path).orderBy("listing_id").collect()
    want = apply_missing_rules(frame).orderBy("listing_id").collect()
    assert len(back) == len(want) == 4
    for got, exp in zip(back, want):
        for name in RAW_LISTING_SCHEMA.fieldNames():
            a, b = got[name], exp[name]
            if isinstance(b, float) and math.isnan(b):
                assert isinstance(a, float) and math.isnan(a)
            else:
                assert a == b, (name, a, b)
    assert back[0].description == 'line one\nline "two", with comma'
    assert back[1].description is None and back[1].price is None
    assert back[0].model == "  civic "


def test_csv_first_column_is_the_id_whatever_its_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "," + ",".join(RAW_LISTING_SCHEMA.fieldNames()[1:])
    blank = "," * (len(RAW_LISTING_SCHEMA.fields) - 1)
    with open(os.path.join(folder, "export.csv"), "w") as out:
        out.write(header + "\n" + "42" + blank + "\n")
    schema = T.StructType(RAW_LISTING_SCHEMA.fields)
    rows = delimited.read_csv_table(spark, folder, schema).collect()
    assert [r.listing_id for r in rows] == [42]
    assert rows[0].price is None


def test_replacing_a_table_keeps_results_built_on_the_old_one(spark, tmp_path):
    root = str(tmp_path / "table")
    table = lambda *rows: spark.createDataFrame(list(rows), "id int, year int")
    schema = table().schema
    assert versions.current_table(spark, root, schema).count() == 0
    old = versions.replace_table(table((1, 2020), (2, None)), root, ["year"])
    new = versions.replace_table(table((3, 2021)), root, ["year"])
    assert sorted(map(tuple, old.collect())) == [(1, 2020), (2, None)]
    assert [tuple(row) for row in new.collect()] == [(3, 2021)]
    assert versions.current_table(spark, root, schema).collect() == new.collect()
