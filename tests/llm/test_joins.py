"""Similarity joins against all-pairs comparisons of small built tables."""

from __future__ import annotations

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import shingle_join, vector_join
from lotwise.llm.components import connected_components
from lotwise.llm.shingle_join import SLOTS, index_keys, near_duplicate_groups
from lotwise.llm.vector_join import near_vectors
from lotwise.llm.words import shingle_sets


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if len(words) >= 5 else {tuple(words)}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    changed = list(words)
    for _ in range(edits):
        changed[rng.randrange(len(changed))] = f"w{rng.randrange(10**6)}"
    return " ".join(changed)


def test_documents_group_as_all_pairs_say(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "a b c d e", "A B C D E", "a b c d e f"]
    passage = [f"p{i}" for i in range(60)]
    for size in (12, 40, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [edited(rng, base, rng.choice([0, 1, 1, 2, size // 30])) for _ in range(40)]
        texts += [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(size)]) for _ in range(10)]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, set_key string")
    found = {row["doc_id"]: row for row in near_duplicate_groups(frame).collect()}

    sets = [shingles_of(text) for text in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    expected = smallest_reachable(list(range(len(texts))), links)
    assert len(links) > 200
    assert {i: row["n_shingles"] for i, row in found.items()} == {i: len(x) for i, x in enumerate(sets)}
    assert {i: row["component_id"] for i, row in found.items()} == expected


def test_close_sets_share_an_index_key_however_frequent_their_shingles_are():
    rng = np.random.default_rng(5)
    for _ in range(300):
        size = int(rng.integers(1, 400))
        counts = rng.integers(0, 100, SLOTS).astype(np.uint32)
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        away = int(len(base) * rng.uniform(0, 0.25))
        other = base[away:]
        if 100 * len(other) < 75 * len(base):
            continue
        frequent = int(rng.choice([1, 50, 101]))
        keys = [set(index_keys(x, counts, frequent, 75)[0].tolist()) for x in (base, other)]
        assert keys[0] & keys[1]


def test_index_entries_take_little_more_than_their_keys():
    rng = random.Random(6)
    texts = pa.array([" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(200)])
    slices = SimpleNamespace(value=[shingle_join.pack(np.zeros(SLOTS, dtype=np.uint8))])
    batches = list(shingle_join._index(slices, 132, 75, 50)(iter([pa.record_batch([texts], names=["text"])])))
    keys = sum(len(index_keys(x, np.zeros(SLOTS, dtype=np.uint8), 132, 75)[0]) for x in shingle_sets([t.encode() for t in texts.to_pylist()]))
    assert keys > 19_000
    assert sum(batch.nbytes for batch in batches) < 18 * keys


def test_sets_of_unlike_size_do_not_meet_under_a_key(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [passage, passage + " end", " ".join([passage] + [f"w{i}" for i in range(400)])]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    slices = SimpleNamespace(value=[shingle_join.pack(np.zeros(SLOTS, dtype=np.uint8))])
    entries = pa.Table.from_batches(shingle_join._index(slices, 132, 1, 1)(iter([batch])))
    nodes = lambda percent: set(shingle_join._shared_keys(percent)(entries)["node"].to_pylist())
    assert (len(nodes(1)), len(nodes(75))) == (3, 2)


def test_a_large_group_is_not_copied_for_every_small_one_it_meets(spark):
    rows = [(i, 0, 10) for i in range(300)] + [(1000 + i, 1000 + i, 10) for i in range(100)]
    nodes = shingle_join._parts(spark.createDataFrame(rows, "node long, pivot long, size int"))
    pivots = spark.createDataFrame([(0, 1000 + i) for i in range(100)], "host long, guest long")
    blocks = shingle_join._blocks_across(nodes, pivots).collect()
    assert len(blocks) == 400
    places = {side: {(row["node"], row["block"]) for row in blocks if row["side"] == side} for side in (0, 1)}
    met = {(a, b) for a, at in places[0] for b, to in places[1] if at == to}
    assert met == {(a, 1000 + b) for a in range(300) for b in range(100)}


def test_levels_of_shingle_slots_are_sent_compressed():
    rng = np.random.default_rng(7)
    counts = rng.poisson(2, SLOTS // shingle_join._SLICES).astype(np.uint32)
    counts[5] = 70_000
    assert (shingle_join.unpack(shingle_join.pack(counts), np.uint32) == counts).all()
    table = pa.table({"slice": [3], "counts": pa.array([shingle_join.pack(counts)], pa.binary())})
    levels = shingle_join._add_counts(2.0)((pa.scalar(3),), table)["counts"][0].as_py()
    assert len(levels) < 0.6 * len(counts)
    assert shingle_join.unpack(levels, np.uint8)[5] == 255


def test_empty_table_of_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_missing_ids_stay(spark):
    text = "the same seven words are in here"
    frame = spark.createDataFrame([(4, text), (4, text), (2, text), (None, text), (9, None)], "doc_id long, text string")
    rows = sorted((row["doc_id"] or 0, row["component_id"]) for row in near_duplicate_groups(frame).collect())
    assert rows == [(0, 2), (2, 2), (4, 2), (4, 2), (9, 9)]


def test_shingles_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"a b c d e f", b"", b"x", b"a b c d e f g"]
    together = [x.tolist() for x in shingle_sets(texts)]
    assert together == [next(shingle_sets([text])).tolist() for text in texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(frame).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("part_values", [vector_join.PART_VALUES, 24 * 20])
def test_vectors_group_as_all_pairs_say(spark, monkeypatch, part_values):
    monkeypatch.setattr(vector_join, "PART_VALUES", part_values)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    rows = []
    for i in range(400):
        vector = centres[i % 12] + rng.standard_normal(24) * rng.choice([0.0, 0.08, 0.16, 0.3])
        rows.append((i, [float(x) for x in vector * rng.uniform(0.1, 9)], int(i % 24 // 12)))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    rows += [(400 + i, vector, 0) for i, vector in enumerate(odd)] + [(500, rows[0][1], None), (501, rows[0][1], 0), (502, rows[0][1][:8], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row["vec_id"]: row for row in near_vectors(frame).collect()}

    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i not in range(400, 406) and label is not None]
    links = [(a, b) for a, x, la in good for b, y, lb in good if a < b and la == lb and len(x) == len(y) and x @ y >= 0.98]
    expected = smallest_reachable([row[0] for row in rows], links)
    assert len(links) > 100
    for i, _, _ in rows:
        assert found[i]["n_links"] == sum(i in link for link in links)
        assert found[i]["component_id"] == expected[i]
        assert found[i]["kept"] == (expected[i] == i)


def test_near_copies_in_one_cell_are_counted_in_bounded_memory():
    count, length = 1_000, 16
    vectors = 1 + np.random.default_rng(2).standard_normal((count, length)) * 1e-4
    rows = pa.table({
        "search": [False] * count + [True] * count,
        "node": [*range(count)] * 2,
        "copies": [1] * (2 * count),
        "vector": pa.array([x.tobytes() for x in vectors] * 2, pa.binary()),
    })
    key = tuple(pa.scalar(x) for x in (0, length, 0, 0))
    tracemalloc.start()
    found = vector_join._links(0.98)(key, rows).to_pydict()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [n for n, b in zip(found["links"], found["b"]) if b is None] == [count - 1] * count
    assert sum(b is not None for b in found["b"]) == count - 1
    assert peak < 60e6
