"""Exact near-duplicate search over embeddings by a subspace pigeonhole join.

Unit vectors a and b with cosine c are sqrt(2 - 2c) apart.  Rotated vectors are
split into low-dimensional blocks, and the squared distance is shared out among
blocks in proportion to their dimensions: a pair within the whole distance is
within its share in at least one block.  So each block runs a range join on a
grid of cells, and the union of its candidates is verified exactly.  A pair
counts in the first block whose share it keeps, hence once.

Near copies share their cells however fine the grid is.  A cell with many
vectors is therefore compared in parts of bounded size, each a task's work by
itself, and a part returns link counts and a spanning forest, not its pairs.
"""

from __future__ import annotations

from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import stored
from lotwise.llm.components import connected_components

BLOCKS = 8
#: Vectors of one label that a grid cell should hold at most, on average.
CELL_VECTORS = 20_000
#: Numbers in the vectors of one side of a comparison, on average at most; 8 bytes each.
PART_VALUES = 1 << 20
#: Pairs whose distance in one block, and whose whole vectors, are held at once.
_PAIRS, _WHOLE_PAIRS = 1 << 20, 1 << 14
_CELL = ("label", "length", "block", "cell")


def blocks_of(dimensions: int) -> list[slice]:
    """Near-equal blocks of the rotated coordinates."""
    cuts = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def _budgets(dimensions: int, cosine: float) -> list[float]:
    # The slack outweighs rounding; exact verification removes what it admits.
    whole = (2 - 2 * cosine) * (1 + 1e-6) + 1e-9
    return [whole * (part.stop - part.start) / dimensions for part in blocks_of(dimensions)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _cells(cosine: float, grid: int):
    """Map nodes to rows of every cell that they lie in or have to search."""

    def run(batches):
        for batch in batches:
            nodes, copies, labels = (np.array(batch.column(x).to_pylist(), dtype=np.int64) for x in ("node", "copies", "label"))
            vectors = batch.column("vector").to_pylist()
            lengths = np.array([len(x) for x in vectors])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                raw = np.array([vectors[i] for i in rows], dtype=np.float64)
                turned = _unit(raw) @ rotation(length)
                for number, (part, budget) in enumerate(zip(blocks_of(length), _budgets(length, cosine))):
                    radius = budget**0.5
                    axes = turned[:, part][:, :grid]
                    ends = [np.floor((axes + step * radius) / (2 * radius)).astype(np.int64) for step in (0, -1, 1)]
                    name = lambda cell: (cell * (1_000_003 ** np.arange(cell.shape[1]))).sum(axis=1)
                    found = [np.stack([np.arange(len(rows)), name(ends[0]), np.zeros(len(rows), np.int64)], 1)]
                    for corner in product((1, 2), repeat=axes.shape[1]):
                        cell = np.stack([ends[end][:, axis] for axis, end in enumerate(corner)], 1)
                        found.append(np.stack([np.arange(len(rows)), name(cell), np.ones(len(rows), np.int64)], 1))
                    at, cell, search = np.unique(np.concatenate(found), axis=0).T
                    texts = [x.tobytes() for x in raw]
                    yield pa.record_batch(
                        [
                            pa.array(labels[rows][at]), pa.array(np.full(len(at), length, np.int64)), pa.array(np.full(len(at), number, np.int64)),
                            pa.array(cell), pa.array(search.astype(bool)), pa.array(nodes[rows][at]), pa.array(copies[rows][at]),
                            pa.array([texts[i] for i in at], pa.binary()),
                        ],
                        names=["label", "length", "block", "cell", "search", "node", "copies", "vector"],
                    )

    return run


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest member of everyone's group, after linking ``a`` with ``b``."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return group
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        towards = np.arange(len(group))
        np.minimum.at(towards, np.maximum(left, right), np.minimum(left, right))
        while (towards[towards] != towards).any():
            towards = towards[towards]
        group = towards[group]


def _links(cosine: float):
    """Map one part of a cell to its searchers' link counts and a spanning forest of the links."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        length, block = key[1].as_py(), key[2].as_py()
        search = table.column("search").to_numpy()
        copies = table.column("copies").to_numpy()
        names, node = np.unique(table.column("node").to_numpy(), return_inverse=True)
        unit = _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), dtype=np.float64).reshape(-1, length))
        turned = unit @ rotation(length)
        parts, budgets = blocks_of(length), _budgets(length, cosine)
        squares = np.square(turned[:, parts[block]]).sum(axis=1)
        here = np.flatnonzero(~search)
        seekers = np.flatnonzero(search)
        total = np.zeros(len(names), dtype=np.int64)
        group = np.arange(len(names))
        step = max(1, _PAIRS // max(1, len(here)))
        for start in range(0, len(seekers), step):
            some = seekers[start : start + step]
            apart = squares[some][:, None] + squares[here][None, :] - 2 * turned[some][:, parts[block]] @ turned[here][:, parts[block]].T
            left, right = np.nonzero(apart <= budgets[block] + 1e-12)
            left, right = some[left], here[right]
            keep = node[left] != node[right]
            left, right = left[keep], right[keep]
            for cut in range(0, len(left), _WHOLE_PAIRS):
                a, b = left[cut : cut + _WHOLE_PAIRS], right[cut : cut + _WHOLE_PAIRS]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
                a, b = a[near], b[near]
                gap = np.square(turned[a] - turned[b])
                first = np.ones(len(a), dtype=bool)
                for part, budget in zip(parts[:block], budgets):
                    first &= gap[:, part].sum(axis=1) > budget
                a, b = a[first], b[first]
                np.add.at(total, node[a], copies[b])
                group = _merged(group, node[a], node[b])
        counted, joined = np.flatnonzero(total), np.flatnonzero(group != np.arange(len(names)))
        return pa.table({
            "a": pa.array(np.concatenate([names[counted], names[joined]]), pa.int64()),
            "b": pa.array([*[None] * len(counted), *names[group[joined]].tolist()], pa.int64()),
            "links": pa.array(np.concatenate([total[counted], np.zeros(len(joined), np.int64)]), pa.int64()),
        })

    return run


def _in_parts(cells: DataFrame) -> DataFrame:
    """``cells`` with columns ``home`` and ``seeker``: every searcher of a cell meets all its vectors in one such part."""
    parts = lambda rows: F.greatest(F.lit(1), F.ceil(F.count_if(rows) * F.col("length") / PART_VALUES)).cast("int")
    full = cells.groupBy(*_CELL).agg(parts(~F.col("search")).alias("homes"), parts(F.col("search")).alias("seekers")).where("homes > 1 or seekers > 1")
    # A full cell stands for thousands of rows, so their list is short.
    rows = cells.join(F.broadcast(full), [*_CELL], "left").fillna(1, ["homes", "seekers"])
    own, others = (F.when(F.col("search"), F.col(a)).otherwise(F.col(b)) for a, b in (("seekers", "homes"), ("homes", "seekers")))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    home, seeker = (F.when(F.col("search"), F.col(a)).otherwise(F.col(b)) for a, b in (("other", "own"), ("own", "other")))
    return rows.select(*cells.columns, home.alias("home"), seeker.alias("seeker"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Needs ``vec_id``, ``embedding`` (an array of numbers) and ``label`` (integer).
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (the row
    names its component) for every row.  Vectors without a label or an id, null,
    empty or zero vectors and those with a null or non-finite component link
    with nothing; vectors of different lengths never link.  Equal vectors are
    compared once.
    """
    limit = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(limit)) & ~F.isnan(x))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("same", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    nodes = stored(
        rows.where("usable").groupBy("label", "same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector"))
    )
    by_label = nodes.groupBy("label").agg(F.count("*").alias("vectors"), F.sum(F.size("vector")).alias("values"))
    largest, values = (number or 1 for number in by_label.agg(F.max("vectors"), F.max("values")).first())
    # Cells halve the vectors per axis, roughly.
    grid = max(1, ceil(log(max(1, largest / CELL_VECTORS), 2)))
    cells = nodes.mapInArrow(
        _cells(cosine, grid), "label long, length long, block long, cell long, search boolean, node long, copies long, vector binary"
    )
    # No cell is full if a whole label fits in a part.
    cells = _in_parts(cells) if values > PART_VALUES else cells.withColumns({"home": F.lit(0), "seeker": F.lit(0)})
    found = stored(cells.groupBy(*_CELL, "home", "seeker").applyInArrow(_links(cosine), "a long, b long, links long"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    classes = nodes.join(counts, F.col("node") == F.col("a"), "left").join(groups, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
