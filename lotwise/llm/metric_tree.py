"""Exact search for the highest inner products with M-trees.

Lifting vectors by one coordinate to a common length M turns the search into one
for nearest neighbours: the squared distance between a query q and a row with
inner product s is |q|**2 + M**2 - 2 * s.  Rows are dealt to groups around sampled
rows, and each group becomes a tree of pages.  An entry of a page is a row or a
lower page with its covering radius, and stores its distance to the page's own
routing row.

A query opens the pages of a tree in the order of the least distance that they may
hold.  The triangle inequality, applied to the stored distances, rules out entries
before any distance to them is computed.  A query starts with the tree whose root is
nearest; the scores found there rule out whole other trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import stored
from lotwise.llm.meetings import best_of_each, first_copies, inner_products, matrix, met, whole_vectors

#: Numbers in the vectors of one tree, on average at most.
TREE_VALUES = 1 << 22
#: Most entries of a page.
PAGE = 256
_PAGES = "cell string, page long, leaf boolean, ids array<long>, apart array<double>, radii array<double>, entries binary, root array<long>, radius double"


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with the coordinate that brings each to the common ``length``."""
    wide = vectors.astype(np.float64)
    left = np.maximum(length**2 - np.square(wide).sum(axis=1), 0)
    return np.column_stack([wide, np.sqrt(left)])


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - to).sum(axis=1))


def pages_of(ids: np.ndarray, vectors: np.ndarray, length: float) -> Iterator[dict]:
    """The pages of one tree over the rows; page 0 is its root and names its routing row."""
    points = lifted(vectors, length)
    rng = np.random.default_rng(len(ids))
    middle = int(np.argmin(_distances(points, points.mean(axis=0))))
    waiting, made = [(0, middle, np.arange(len(ids)))], 1
    while waiting:
        page, routing, rows = waiting.pop()
        leaf = len(rows) <= PAGE
        entries, radii = rows, np.zeros(len(rows))
        numbers = ids[rows]
        if not leaf:
            fan = min(PAGE, -(-2 * len(rows) // PAGE))
            entries = rows[np.sort(rng.choice(len(rows), fan, replace=False))]
            squares = np.square(points[entries]).sum(axis=1)
            nearest = np.concatenate([
                np.argmin(squares - 2 * points[rows[at : at + 4096]] @ points[entries].T, axis=1) for at in range(0, len(rows), 4096)
            ])
            if np.bincount(nearest).max() == len(rows):
                # Rows at one point cannot be told apart by distance.
                nearest = np.arange(len(rows)) % fan
            filled = np.unique(nearest)
            entries, radii, numbers = entries[filled], np.zeros(len(filled)), made + np.arange(len(filled))
            for at, number in enumerate(filled):
                below = rows[nearest == number]
                radii[at] = _distances(points[below], points[entries[at]]).max()
                waiting.append((made + at, entries[at], below))
            made += len(filled)
        yield {
            "page": page, "leaf": leaf, "ids": numbers, "apart": _distances(points[entries], points[routing]), "radii": radii,
            "entries": vectors[entries].tobytes(), "root": None if page else vectors[middle],
            "radius": None if page else _distances(points, points[middle]).max(),
        }


class Tree:
    """One tree's pages, as searched by a task."""

    def __init__(self, pages: pa.Table, length: float) -> None:
        columns = [pages.column(name).to_pylist() for name in ("page", "leaf", "ids", "apart", "radii", "entries")]
        self._pages = {
            page: (leaf, np.array(ids), np.array(apart), np.array(radii), np.frombuffer(entries, np.int64).reshape(len(ids), -1))
            for page, leaf, ids, apart, radii, entries in zip(*columns)
        }
        self._root = np.array(next(x for x in pages.column("root").to_pylist() if x is not None))
        self._length = length
        self.computed = 0

    def search(self, own: int, query: np.ndarray, keep: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``keep`` best rows other than ``own``, none below ``least``."""
        norm = float(np.square(query.astype(np.float64)).sum()) + self._length**2
        slack = 1e-6 * (1 + norm**0.5)
        distance = lambda scores: np.sqrt(np.maximum(norm - 2.0 * scores, 0))
        limit = float("inf") if least is None else float(distance(least)) + slack
        best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        start = float(distance(inner_products(query[None], self._root[None])[0, 0]))
        waiting = [(0.0, 0, start)]
        while waiting and waiting[0][0] <= limit:
            _, page, to_routing = heappop(waiting)
            leaf, ids, apart, radii, entries = self._pages[page]
            possible = np.flatnonzero(np.abs(to_routing - apart) - radii <= limit)
            self.computed += len(possible)
            scores = inner_products(entries[possible], query[None])[:, 0]
            away = distance(scores)
            if not leaf:
                for at, lower in zip(range(len(possible)), np.maximum(away - radii[possible], 0)):
                    if lower <= limit:
                        heappush(waiting, (float(lower), int(ids[possible[at]]), float(away[at])))
                continue
            fits = (away <= limit) & (ids[possible] != own)
            if fits.any():
                scores, found = np.append(best[0], scores[fits]), np.append(best[1], ids[possible[fits]])
                chosen = best_of_each(np.zeros(len(scores), np.int64), scores, found, keep)
                best = scores[chosen], found[chosen]
                if len(chosen) == keep:
                    limit = min(limit, float(distance(best[0][-1])) + slack)
        return best


def _searched(keep: int, length: float):
    """Map a tree's pages and the queries that visit it to the best rows of each query."""

    def meet(pages: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(pages, length)
        for batch in batches:
            own = batch.column("id").to_pylist()
            found = [tree.search(*row, keep, least) for *row, least in zip(own, matrix(batch.column("vector")), batch.column("least").to_pylist())]
            yield pa.record_batch(
                [pa.array(np.repeat(own, [len(x) for x, _ in found]), pa.int64()), *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*found))],
                names=["query", "score", "id"],
            )

    return meet


def _grouped(centres: list[np.ndarray]):
    """Map rows to the nearest of the ``centres`` of their length, by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.array([len(x) for x in vectors])
            group = np.full(len(lengths), -1)
            for length in np.unique(lengths):
                near = [number for number, centre in enumerate(centres) if len(centre) == length]
                if near:
                    at = np.flatnonzero(lengths == length)
                    rows, to = matrix(vectors.take(pa.array(at))).astype(np.float64), np.array([centres[x] for x in near], dtype=np.float64)
                    group[at] = np.array(near)[np.argmin(np.square(to).sum(axis=1) - 2 * rows @ to.T, axis=1)]
            yield pa.record_batch([batch.column("id"), vectors, pa.array(group)], names=["id", "vector", "group"])

    return run


def _visits(roots: list[tuple], length: float, first: bool):
    """Map queries to the trees that they visit: the nearest, or all others that may hold more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, least = batch.column("vector"), batch.column("least").to_pylist()
            sizes = np.array([len(x) for x in vectors])
            for size in np.unique(sizes):
                trees = [tree for tree in roots if len(tree[1]) == size]
                at = np.flatnonzero(sizes == size)
                if not trees:
                    continue
                rows = matrix(vectors.take(pa.array(at)))
                norm = np.square(rows.astype(np.float64)).sum(axis=1) + length**2
                away = np.sqrt(np.maximum(norm[:, None] - 2.0 * inner_products(rows, np.array([tree[1] for tree in trees])), 0))
                home = np.zeros(away.shape, dtype=bool)
                home[np.arange(len(at)), np.argmin(away, axis=1)] = True
                if not first:
                    limit = np.array([np.inf if least[x] is None else max(n - 2.0 * least[x], 0) ** 0.5 for x, n in zip(at, norm)])
                    home = ~home & (away - [tree[2] for tree in trees] <= (limit + 1e-6 * (1 + np.sqrt(norm)))[:, None])
                query, tree = np.nonzero(home)
                here = batch.take(pa.array(at[query]))
                yield pa.record_batch(
                    [pa.array([trees[x][0] for x in tree], pa.string()), *(here.column(x) for x in ("id", "vector", "least"))],
                    names=["cell", "id", "vector", "least"],
                )

    return run


def top_matches(queries: DataFrame, candidates: DataFrame, keep: int = 5) -> DataFrame:
    """The ``keep`` rows of ``candidates`` with the highest inner product, for each query.

    Both need ``vec_id`` and ``embedding``; other columns are ignored.  Scores are
    inner products of whole-number vectors, ties go to the smaller id, and a row
    is no match for a query of its own id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.

    Rows with a null id or vector, or a null or non-finite component, take no
    part, and vectors of different lengths never match.  A repeated id counts as one
    match per distinct vector, and as one
    query that takes the best matches of its vectors.  Empty tables give no rows.
    """
    spark = candidates.sparkSession
    rows = stored(first_copies(whole_vectors(candidates), keep + 1, "vector"))
    asked = stored(whole_vectors(queries).distinct())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, values = rows.agg(F.max(square), F.sum(F.size("vector").cast("long"))).first()
    length = (longest or 0.0) ** 0.5

    # One centre for each tree: what the driver holds grows with the trees, not with the rows.
    trees = int(spark.conf.get("spark.sql.shuffle.partitions")) + int((values or 0) // TREE_VALUES)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(trees).select("vector").collect()
    groups = stored(rows.mapInArrow(_grouped([np.array(row["vector"]) for row in sample]), "id long, vector array<long>, group long"))
    # A group of many near copies becomes several trees.
    parts = groups.groupBy("group", F.size("vector").alias("size")).agg(F.ceil(F.count("*") * F.first(F.size("vector")) / (2 * TREE_VALUES)).cast("int").alias("parts"))
    dealt = groups.withColumn("size", F.size("vector")).join(F.broadcast(parts), ["group", "size"])
    cells = dealt.select(F.concat_ws("/", "size", "group", F.pmod(F.xxhash64("id"), F.greatest("parts", F.lit(1)))).alias("cell"), "id", "vector")

    def grown(key: tuple, table: pa.Table) -> pa.Table:
        made = [{"cell": key[0].as_py(), **page} for page in pages_of(table.column("id").to_numpy(), matrix(table.column("vector")), length)]
        return pa.Table.from_pylist(made, schema=_page_schema())

    pages = stored(cells.groupBy("cell").applyInArrow(grown, _PAGES))
    roots = [(row["cell"], np.array(row["root"]), row["radius"]) for row in pages.where("page = 0").select("cell", "root", "radius").collect()]

    def visited(asking: DataFrame, first: bool) -> DataFrame:
        visits = asking.mapInArrow(_visits(roots, length, first), "cell string, id long, vector array<long>, least long")
        return met(pages, visits, _searched(keep, length), "query long, score long, id long")

    near = stored(visited(asked.withColumn("least", F.lit(None).cast("long")), True))
    found = near.groupBy(F.col("query").alias("id")).agg(F.when(F.count("*") >= keep, F.min("score")).alias("least"))
    far = visited(asked.join(found, "id", "left"), False)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = near.union(far).distinct().withColumn("rank", place.cast("int")).where(F.col("rank") <= keep)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def _page_schema() -> pa.Schema:
    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    return pa.schema({
        "cell": pa.string(), "page": pa.int64(), "leaf": pa.bool_(), "ids": longs, "apart": doubles, "radii": doubles,
        "entries": pa.binary(), "root": longs, "radius": pa.float64(),
    })
