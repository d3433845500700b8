"""Hard negatives and exact search against plain comparisons of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import metric_tree
from lotwise.llm.hard_negatives import hard_negatives
from lotwise.llm.metric_tree import top_matches

SCHEMA = "vec_id long, embedding array<double>, label int, id string, cell string"


def vectors(seed: int = 5) -> list[tuple]:
    """Vectors around a few centres, many copies of one, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        centre = centres[rng.randrange(4)]
        vector = centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.1) for x in centre]
        rows.append((i, vector, rng.randrange(3)))
    # Made up: nulls, non-finite numbers, zeros, another length, a repeated row.
    rows += [(300, None, 1), (301, [None] + [1.0] * 5, 1), (302, [math.nan] * 6, 1), (303, [math.inf] + [0.0] * 5, 1)]
    rows += [(304, [0.0] * 6, 0), (305, [0.0] * 6, 1), (310, [0.5, 0.5], 1), (320, [0.5, 0.4], 2), (330, [0.1] * 6, None), (None, [0.1] * 6, 1), rows[7]]
    return [(*row, "extra", "clash") for row in rows]


def whole(rows: list[tuple]) -> list[tuple]:
    usable = [row for row in rows if row[0] is not None and row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])]
    return sorted({(i, tuple(math.floor(256 * x) for x in vector), label) for i, vector, label, *_ in usable}, key=str)


def ranked(query: tuple, rows: list[tuple]) -> list[tuple[int, int, int]]:
    """(score, id, label) of every other row of the same length, best first."""
    scores = [(sum(a * b for a, b in zip(query[1], row[1])), row[0], row[2]) for row in rows if row[0] != query[0] and len(row[1]) == len(query[1])]
    return sorted(scores, key=lambda x: (-x[0], x[1]))


def expected_negatives(rows: list[tuple], step: int) -> set[tuple]:
    result = set()
    rows = [row for row in whole(rows) if row[2] is not None]
    for anchor in (row for row in rows if row[0] % step == 0):
        order = ranked(anchor, rows)
        for positive in [x for x in order if x[2] == anchor[2]][:5]:
            fit = [x for x in order if x[2] != anchor[2] and 50 * positive[0] <= 100 * x[0] <= 95 * positive[0]]
            result |= {(anchor[0], positive[1], rank, x[1], positive[0], x[0]) for rank, x in enumerate(fit[:3], 1)}
    return result


def test_hard_negatives_are_those_of_all_pairs(spark):
    rows = vectors()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_negatives(rows, 10)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []


def expected_matches(rows: list[tuple], step: int, keep: int) -> set[tuple]:
    rows = whole(rows)
    return {
        (query[0], rank, ident, score)
        for query in rows if query[0] % step == 0
        for rank, (score, ident, _) in enumerate(ranked(query, rows)[:keep], 1)
    }


@pytest.mark.parametrize("page", [4, 256])
def test_top_matches_are_those_of_all_rows(spark, monkeypatch, page):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    rows = vectors(6)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = top_matches(frame.where("vec_id % 10 = 0"), frame, 5).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_matches(rows, 10, 5)


def test_top_matches_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_matches(empty, empty).collect() == []


def test_a_tree_spares_most_distances_between_clusters():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 200, (40, 8))
    rows = np.floor(centres[rng.integers(0, 40, 8000)] + rng.normal(0, 4, (8000, 8))).astype(np.int64)
    length = float(np.sqrt(np.square(rows).sum(axis=1).max()))
    table = metric_tree.pa.Table.from_pylist(list(metric_tree.pages_of(np.arange(8000), rows, length)))
    tree = metric_tree.Tree(table, length)
    query = rows[int(np.argmax(np.square(rows).sum(axis=1)))]
    scores, ids = tree.search(-1, query, 5, None)
    order = np.lexsort((np.arange(8000), -(rows @ query)))[:5]
    assert ids.tolist() == order.tolist() and scores.tolist() == (rows @ query)[order].tolist()
    assert tree.computed < 4000
