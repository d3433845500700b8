"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
five-word shingles reaches a threshold.  The join indexes token combinations:

1. One pass counts shingles in a table of fixed size.  It gives every shingle a
   place in one global order, rare ones first, and splits shingles into a rare
   and a frequent class.
2. A document is indexed under the first shingles of that order only.  A rare
   shingle is a key by itself.  Frequent shingles are keys in pairs, formed
   within small groups, and the prefix is extended to make up for the shingles
   that stay unpaired.  Any two documents over the threshold share a key.
3. The keys that two documents share bound their overlap, which rules out most
   pairs that have only a passage in common.
4. What is left is verified on whole sets.  Both steps compare documents in
   blocks of bounded size.  The first says which documents have a partner in a
   block, and only these go there whole; the second returns a spanning forest of
   a block's links rather than all its pairs.

Documents with equal shingle sets are one node throughout, so exact copies cost
nothing beyond the first pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import stored, utf8
from lotwise.llm.components import connected_components
from lotwise.llm.words import chunks, mix, shingle_sets

WIDTH = 5
THRESHOLD_PERCENT = 75
#: Slots of the shingle count table, which is broadcast and takes 1 byte a slot.
#: More slots tell a passage that some documents share from unique wording better.
SLOTS = 1 << 24
_SLICES = 16
_ENTRY = ["bucket", "keys", "sets", "times", "sizes", "prefixes"]
#: Level of a slot from which its shingles are of the frequent class.
FREQUENT = 132
#: Documents, and shingles in their sets, of one side of a verification block, on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 19
#: Rows of (document, block) up to which they are sent to where the texts are;
#: beyond that, texts and rows meet in a shuffle.
SENT_ROWS = 1_000_000
#: Columns of the 0/1 matrix that a verification block holds at once.
_MATRIX_COLUMNS = 1 << 13


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit identity of a shingle set, as a signed integer; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ mix(np.array([len(shingles)], np.uint64))[0]]))[0].astype(np.int64))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, most of them small or alike, as compressed bytes.

    Bytes of one place follow each other, so high ones, mostly zero, take hardly any room.
    """
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes()) + packer.flush()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The values of type ``kind`` that :func:`pack` was given."""
    places = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its text's key, set key and size; last, the shingle counts of the task."""
    counts = np.zeros(SLOTS, dtype=np.uint32)
    for batch in batches:
        keys, sizes = [], []
        for shingles in shingle_sets(utf8(batch.column("text")), WIDTH):
            keys.append(set_key(shingles))
            sizes.append(len(shingles))
            # No slot repeats within a set often enough to matter for the order.
            counts[(shingles & np.uint64(SLOTS - 1)).astype(np.int64)] += 1
        yield pa.record_batch(
            [
                batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary()),
            ],
            names=["doc_id", "text_key", "set_key", "n_shingles", "slice", "counts"],
        )
    if counts.any():
        parts = [pack(part) for part in np.split(counts, _SLICES)]
        none = pa.nulls(_SLICES, pa.int64())
        yield pa.record_batch(
            [none, none, none, none, pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())],
            names=["doc_id", "text_key", "set_key", "n_shingles", "slice", "counts"],
        )


def _add_counts(average: float):
    """Map the tasks' counts of a slice to its slots' levels.

    Shingles share slots, so a slot's level is how far its count exceeds the
    ``average``, in quarters of the spread that sharing alone gives it.  Levels thus keep
    their meaning however many shingles the corpus has.  An average slot has level 32.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // _SLICES, dtype=np.float64)
        for part in table.column("counts"):
            total += unpack(part.as_buffer(), np.uint32)
        levels = np.clip(32 + 4 * (total - average) / max(1.0, average**0.5), 0, 255).astype(np.uint8)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([pack(levels)], pa.binary())})

    return run


def index_keys(shingles: np.ndarray, counts: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, int]:
    """The keys under which one document is indexed, and its shingles without a key.

    Keys of single shingles are even, keys of pairs are odd.

    ``counts`` holds a level of frequency by shingle slot; a shingle whose
    slot holds ``frequent`` or more is of the frequent class.

    With n shingles, at most ``n - ceil(n * percent / 100)`` of them are absent
    from a partner.  The prefix is the shortest that must contain a common key
    even if all those absences fall into it: each rare shingle counts one, and
    a group of g frequent shingles counts g - 1, as a single common one makes
    no pair.  Groups are dealt by hash; their number follows a power of two
    below the smaller partner's size, so a document is indexed for each power
    that a partner may have.
    """
    size = len(shingles)
    if not size:
        return shingles, 0
    least = -(-size * percent // 100)
    need = size - least + 1
    seen = counts[(shingles & np.uint64(SLOTS - 1)).astype(np.int64)]
    # The order: count first, then hash. Its value also stands for the shingle.
    place = (seen.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
    place &= ~np.uint64(1)
    rare = place[seen < frequent]
    if len(rare) >= need:
        return np.partition(rare, need - 1)[:need], size - need
    common = np.sort(place[seen >= frequent])
    keys = [rare]
    for level in range(int(least).bit_length() - 1, int(size).bit_length()):
        if level < 3:
            keys.append(common[: need - len(rare)] | np.uint64(1))
            continue
        group = (mix(common) % np.uint64(1 << (level - 2))).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        first = np.ones(len(common), dtype=bool)
        first[by_group[1:]] = group[by_group[1:]] != group[by_group[:-1]]
        length = int(np.searchsorted(np.cumsum(~first), need - len(rare))) + 1
        by_group = by_group[by_group < length]
        run, tokens = group[by_group], common[by_group]
        for step in range(1, len(run)):
            same = run[step:] == run[:-step]
            if not same.any():
                break
            pairs = mix(tokens[:-step][same] * np.uint64(0x9E3779B97F4A7C15) + tokens[step:][same] + np.uint64(level))
            keys.append(pairs | np.uint64(1))
    return np.unique(np.concatenate(keys)), size - len(rare)


def _index(counts, frequent: int, percent: int, buckets: int):
    """Map texts to blocks of index entries, one row per bucket of keys.

    A row lists its sets once each, with the number of their keys, and then all keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.concatenate([unpack(part, np.uint8) for part in counts.value]) if counts.value else np.zeros(SLOTS, np.uint8)
        done: set[int] = set()
        for batch in batches:
            keys, sets = [], []
            for shingles in shingle_sets(utf8(batch.column("text")), WIDTH):
                own = set_key(shingles)
                if own in done or not len(shingles):
                    continue
                if len(done) > 1_000_000:
                    done.clear()
                done.add(own)
                found, rest = index_keys(shingles, table, frequent, percent)
                keys.append(found)
                sets.append((own, len(shingles), rest))
            if not keys:
                continue
            owner = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
            key = np.concatenate(keys)
            bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            key, owner, bucket = key[order], owner[order], bucket[order]
            ident, size, rest = (np.array([x[i] for x in sets], dtype=kind) for i, kind in enumerate((np.int64, np.int32, np.int32)))
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = []
            for at in np.flatnonzero(cuts[1:] > cuts[:-1]):
                here = slice(cuts[at], cuts[at + 1])
                own, times = np.unique(owner[here], return_counts=True)
                rows.append((at, pack(key[here]), ident[own].tobytes(), pack(times.astype(np.int32)), pack(size[own]), pack(size[own] - rest[own])))
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 5))], names=_ENTRY)

    return run


def _shared_keys(percent: int):
    """Map one bucket's index entries to those whose key has two or more sets that may link.

    Sets link only if the smaller has ``percent`` of the larger one's size.  Where
    the sizes under a key leave a wider gap, it becomes two keys.
    """

    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [unpack(x.as_buffer(), kind) for x in table.column(name)]
        times = np.concatenate(column("times", np.int32))
        key = np.concatenate(column("keys", np.uint64))
        owner = np.repeat(np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("sets")]), times)
        size, prefix = (np.repeat(np.concatenate(column(name, np.int32)), times) for name in ("sizes", "prefixes"))
        order = np.argsort(key, kind="stable")
        repeated = key[order][1:] == key[order][:-1]
        order = order[np.append(repeated, False) | np.append(False, repeated)]
        order = order[np.lexsort((owner[order], size[order], key[order]))]
        key, owner, size, prefix = key[order], owner[order], size[order], prefix[order]
        fresh = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)]
        key, owner, size, prefix = key[fresh], owner[fresh], size[fresh], prefix[fresh]
        gap = 100 * size[:-1].astype(np.int64) < percent * size[1:].astype(np.int64)
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | gap)[: len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        many = np.repeat(sizes > 1, sizes)
        pivot = np.repeat(np.minimum.reduceat(owner, starts) if len(starts) else owner, sizes)
        # The smallest size tells the keys apart that were one; the last bit, their kind, stays.
        key = (mix(key ^ (np.repeat(size[starts], sizes).astype(np.uint64) << np.uint64(1))) & ~np.uint64(1)) | (key & np.uint64(1))
        return pa.table({"key": key.view(np.int64)[many], "node": owner[many], "pivot": pivot[many], "size": size[many], "rest": (size - prefix)[many]})

    return run


def common_counts(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``rows``, arrays of distinct values, have in common."""
    tokens, owners = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    column = np.cumsum(np.append(False, tokens[1:] != tokens[:-1]))[: len(tokens)]
    keep = np.bincount(column)[column] > 1
    column, owners = column[keep], owners[keep]
    column = np.cumsum(np.append(False, column[1:] != column[:-1]))[: len(column)]
    common = np.zeros((len(rows), len(rows)))
    width = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, width, _MATRIX_COLUMNS):
        start, end = np.searchsorted(column, [first, first + _MATRIX_COLUMNS])
        matrix = np.zeros((len(rows), min(_MATRIX_COLUMNS, width - first)), dtype=np.float32)
        matrix[owners[start:end], column[start:end] - first] = 1
        common += matrix @ matrix.T
    return common


def may_link(rows: list[np.ndarray], sizes: np.ndarray, rests: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs can still reach the threshold, given the keys that they share.

    Of two documents, the one whose prefix ends first has all its common prefix
    shingles among the shared single keys, so their overlap is at most that many plus
    its shingles beyond the prefix.  A document with keys of frequent pairs has
    all its rare shingles in the prefix, so it never ends before one without.
    """
    single = common_counts([x[x & np.uint64(1) == 0] for x in rows])
    paired = common_counts([x[x & np.uint64(1) == 1] for x in rows])
    whole = np.array([bool((x & np.uint64(1)).any()) for x in rows])
    left, right = np.broadcast_arrays(rests[:, None], rests[None, :])
    beyond = np.where(whole[:, None] & whole[None, :], np.minimum(left, right), np.maximum(left, right))
    beyond = np.where(whole[:, None] & ~whole[None, :], right, np.where(~whole[:, None] & whole[None, :], left, beyond))
    overlap = np.minimum(single + beyond, np.minimum(sizes[:, None], sizes[None, :]))
    return (single + paired > 0) & ((100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :]))


def similar(rows: list[np.ndarray], sizes: np.ndarray, rests: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold."""
    common = common_counts(rows)
    return (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def _tokens(value: bytes | list[int]) -> np.ndarray:
    return np.frombuffer(value, np.uint64) if isinstance(value, bytes) else np.array(value, dtype=np.int64).view(np.uint64)


def _by_block(test, percent: int, names: list[str], found):
    """Map rows (block, side, node, size, rest, tokens), sorted by block, to what ``found`` makes of each.

    ``test`` says which pairs of a block link.  If a block has two sides, only
    pairs across them count.  ``found`` gets the block's rows and these pairs as a
    symmetric matrix, and returns rows of integers called ``names``.
    """

    def tested(rows: list[tuple]) -> list[tuple]:
        rows = list({row[2]: row for row in rows}.values())
        if len(rows) < 2:
            return []
        side = np.array([row[1] for row in rows])
        sizes, rests = (np.array([row[i] for row in rows], dtype=np.float64) for i in (3, 4))
        linked = test([_tokens(row[5]) for row in rows], sizes, rests, percent)
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        return found(rows, linked)

    def batch_of(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x[i] for x in results], pa.int64()) for i in range(len(names))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            results: list[tuple] = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("block", "side", "node", "size", "rest", "tokens"))):
                if rows and rows[0][0] != row[0]:
                    results += tested(rows)
                    rows = []
                rows.append(row)
            yield batch_of(results)
        if rows:
            yield batch_of(tested(rows))

    return run


def _with_partner(rows: list[tuple], linked: np.ndarray) -> list[tuple]:
    """The rows (block, side, node) that link with another one of their block."""
    return [rows[i][:3] for i in np.flatnonzero(linked.any(axis=1))]


def _forest(rows: list[tuple], linked: np.ndarray) -> list[tuple]:
    """A spanning forest (a, b) of a block's links."""
    new, kept = np.ones(len(rows), dtype=bool), []
    for start in range(len(rows)):
        waiting = [start] if new[start] else []
        new[start] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(linked[at] & new)
            new[reached] = False
            kept += [(rows[at][2], rows[x][2]) for x in reached]
            waiting += reached.tolist()
    return kept


def _tested(rows: DataFrame, test, percent: int, names: list[str], found) -> DataFrame:
    """The results of :func:`_by_block` over all blocks, computed once."""
    schema = ", ".join(f"{name} long" for name in names)
    return stored(rows.repartition("block").sortWithinPartitions("block").mapInArrow(_by_block(test, percent, names, found), schema))


def _parts(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, pivot, size) with the even ``part`` of their pivot that each is in, and its ``nodes`` in all."""
    full = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)
    sizes = nodes.groupBy("pivot").agg(F.ceil(full).cast("int").alias("parts"), F.count("*").alias("nodes"))
    return stored(nodes.join(sizes, "pivot").select("node", "pivot", "size", "nodes", "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")))


def _each(parts: str):
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1)).alias("other")


def _blocks_within(nodes: DataFrame) -> DataFrame:
    """Rows (node, block, side): every two nodes of one pivot meet in one block."""
    return nodes.select("node", "pivot", "part", _each("parts")).select(
        "node",
        F.xxhash64("pivot", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
    )


def _blocks_across(nodes: DataFrame, pivots: DataFrame) -> DataFrame:
    """The same for every two nodes of two pivots listed in ``pivots`` (host, guest).

    All guests of a host are dealt to blocks together.  So a large pivot that
    meets many small ones is not copied for each of them.
    """
    guests = _parts(pivots.join(nodes.withColumnRenamed("pivot", "guest"), "guest").select("node", F.col("host").alias("pivot"), "size"))
    name = lambda host_part, guest_part: F.xxhash64("pivot", host_part, guest_part, F.lit("across")).alias("block")
    hosts = nodes.join(guests.select("pivot", F.col("parts").alias("guest_parts")).distinct(), "pivot")
    visits = guests.join(nodes.select("pivot", F.col("parts").alias("host_parts")).distinct(), "pivot")
    return hosts.select("node", "pivot", "part", _each("guest_parts")).select("node", name("part", "other"), F.lit(0).alias("side")).union(
        visits.select("node", "pivot", "part", _each("host_parts")).select("node", name("other", "part"), F.lit(1).alias("side"))
    )


def _sets_of_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set of each node's text, a few hundred kilobytes of text at a time."""
    for batch in batches:
        nodes = batch.column("node").to_pylist()
        for start, part in chunks(utf8(batch.column("text"))):
            # An id with several texts brings them all; only the node's own counts.
            sets = [s if set_key(s) == n else None for n, s in zip(nodes[start:], shingle_sets(part, WIDTH))]
            sizes = pa.array([None if s is None else len(s) for s in sets], pa.int32())
            tokens = pa.array([None if s is None else s.tobytes() for s in sets], pa.binary())
            here = batch.slice(start, len(part))
            yield pa.record_batch([here.column("blocks"), here.column("node"), sizes, tokens], names=["blocks", "node", "size", "tokens"])


def near_duplicate_groups(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents by links of shingle similarity ``percent`` / 100 or more.

    Needs columns ``doc_id`` (integer) and ``text``; others are ignored.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, for every row.  A text without words has no shingles and
    links with nothing; a null text counts as empty.  Rows that repeat a
    ``doc_id`` are each returned; a row with a null ``doc_id`` joins the group of
    its exact copies only.  No pair over the threshold is missed.
    """
    return _grouped(documents, percent).select("doc_id", "n_shingles", "component_id")


def first_of_each_group(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The ``doc_id`` and ``text_key``, which is ``xxhash64(text)``, of one text of each group.

    It is a text with the smallest ``doc_id`` of its group.  Texts that share an
    id but are not similar are in different groups, and each group has its own.
    """
    first = _grouped(documents, percent).where("doc_id = component_id")
    return first.groupBy("component", "doc_id").agg(F.min("text_key").alias("text_key")).select("doc_id", "text_key").distinct()


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    """The rows of :func:`near_duplicate_groups`, with a key of their text and of their group."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    scanned = stored(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_scan, "doc_id long, text_key long, set_key long, n_shingles long, slice int, counts binary"))
    rows = scanned.where("slice is null").select("doc_id", "text_key", "set_key", "n_shingles")
    average = (rows.agg(F.sum("n_shingles")).first()[0] or 0) / SLOTS
    counted = scanned.where("slice is not null").select("slice", "counts").groupBy("slice")
    parts = counted.applyInArrow(_add_counts(average), "slice int, counts binary").collect()
    # The table passes through here in compressed slices; the tasks unpack it.
    counts = spark.sparkContext.broadcast([bytes(part["counts"]) for part in sorted(parts, key=lambda part: part["slice"])])
    del parts

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = texts.select("text").mapInArrow(_index(counts, FREQUENT, percent, buckets), "bucket int, keys binary, sets binary, times binary, sizes binary, prefixes binary")
    shared = stored(entries.groupBy("bucket").applyInArrow(_shared_keys(percent), "key long, node long, pivot long, size int, rest int"))

    # A document joins the smallest pivot that it meets. The keys of a pivot's
    # documents, and of pivots that share a key, show which pairs can still link.
    keys = shared.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.first("size").alias("size"), F.first("rest").alias("rest"), F.collect_list("key").alias("keys")
    )
    keys = stored(keys)
    nodes = _parts(keys.select("node", "pivot", "size"))
    met = shared.select("key", "node").join(nodes, "node").select("key", F.struct("nodes", "pivot").alias("at")).distinct()
    pairs = met.join(met.select("key", F.col("at").alias("other")), "key").where("at > other")
    pivots = pairs.select(F.col("at.pivot").alias("host"), F.col("other.pivot").alias("guest")).distinct()
    members = _blocks_within(nodes).union(_blocks_across(nodes, pivots))
    rows_of_keys = members.join(keys, "node").select("block", "side", "node", "size", "rest", F.col("keys").alias("tokens"))
    hopeful = _tested(rows_of_keys, may_link, percent, ["block", "side", "node"], _with_partner)

    # Documents are verified on their whole sets, in the blocks where they can still link.
    keepers = rows.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    wanted = keepers.join(hopeful, F.col("set_key") == F.col("node")).groupBy("doc_id", "node").agg(F.collect_list(F.struct("block", "side")).alias("blocks"))
    wanted = stored(wanted)
    few = wanted.agg(F.sum(F.size("blocks"))).first()[0] or 0
    # A text is hashed once, however many blocks its set goes to.
    sets = texts.join(F.broadcast(wanted) if few <= SENT_ROWS else wanted, "doc_id").select("blocks", "node", "text")
    sets = sets.mapInArrow(_sets_of_nodes, "blocks array<struct<block:long,side:long>>, node long, size int, tokens binary").where("tokens is not null")
    sets = sets.select(F.inline("blocks"), "node", "size", F.col("size").alias("rest"), "tokens")
    links = _tested(sets, similar, percent, ["a", "b"], _forest)

    group = connected_components(links).withColumnRenamed("node", "set_key")
    named = keepers.join(group, "set_key", "left").select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "component").select("set_key", "component", "component_id")
    return rows.join(classes, "set_key").select(
        "doc_id", "text_key", "n_shingles", "component",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
