"""Collocations: word sequences that occur together far more often than apart.

Counting starts from a prefix-free parsing of the corpus.  A window of three words
whose hash is a multiple of a period ends one chunk and starts the next, so chunks
overlap by that window, and a passage yields the same chunks wherever it occurs.
The distinct chunks and their frequencies stand for the whole corpus: sequences are
counted once in each distinct chunk and weighted by its frequency.  A sequence in an
overlap belongs to the later chunk only.

A frequent phrase holds frequent pairs of words only.  Pairs are counted first, by
hash, and a filter of fixed size says which may be frequent.  Each word then starts
one sequence, which ends after four words or before a rare pair, and the counts of
all phrases are sums over the sequences that they begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import stored, utf8, written
from lotwise.llm.words import CHUNK_BYTES, hash_runs, mix, windows

#: Most words of a phrase; chunks overlap by one word less.
LONGEST = 4
#: Rows that a task sums before it sends them, at least.
SUMMED_ROWS = 1 << 20
#: Size of the filter of frequent pairs, 16 MB. Ten million pairs still leave it
#: sparse; with more, longer sequences travel, and the counts stay the same.
FILTER_BITS = 1 << 27
#: One window in this many ends a chunk, on average.
PERIOD = 16
#: A to Z in lower case; a tab is a space, and a mark that ends a piece is a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def segments(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Lower-case texts as lines of words, some hundred kilobytes at a time.

    Only a line longer than ``limit`` makes a longer segment.
    """
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        for start in range(0, len(text), limit):
            part = text[start : start + limit].translate(_PLAIN)
            cut = part.rfind(b"\n") + 1
            if size + len(part) > limit and cut:
                yield b"".join([*waiting, part[:cut]])
                waiting, size, part = [], 0, part[cut:]
            waiting.append(part)
            size += len(part)
        waiting.append(b"\n")
        if size > limit:
            yield b"".join(waiting)
            waiting, size = [], 0
    yield b"".join(waiting)


def words_of(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """``text`` with single spaces, the start and end of each word, and its line."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = data == 0x20
    data = data[~(space & np.append(False, space[:-1]))] if len(data) else data
    word = (data != 0x20) & (data != 0x0A)
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    return data.tobytes(), edges[::2], edges[1::2], np.cumsum(data == 0x0A)[edges[::2]]


def chunks_of(text: bytes, period: int = PERIOD) -> tuple[list[bytes], np.ndarray]:
    """The overlapping chunks of every line of ``text``, and which of them end their line."""
    text, starts, ends, line = words_of(text)
    if not len(starts):
        return [], np.zeros(0, dtype=bool)
    overlap = LONGEST - 1
    hashes, _ = windows(hash_runs(np.frombuffer(text, dtype=np.uint8), starts, ends), line, overlap)
    whole = np.flatnonzero(line[: len(line) - overlap + 1] == line[overlap - 1 :]) if len(line) >= overlap else line[:0]
    begins = np.union1d(np.flatnonzero(np.append(True, line[1:] != line[:-1])), whole[hashes % np.uint64(period) == 0])
    following = np.append(begins[1:], len(line))
    last = np.append(line[begins[1:]] != line[begins[:-1]], True)
    finish = np.where(last, following - 1, following + overlap - 1)
    return [text[a:b] for a, b in zip(starts[begins].tolist(), ends[finish].tolist())], last


def _summed(columns: dict[str, str], tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Equal rows of ``tables`` as one row with the sum of their ``times``.

    Some hundred thousand rows are summed at once.  They leave in order, since
    neighbours with a common beginning take less room in the shuffle.
    """
    waiting: list[pa.Table] = []

    def merged() -> list[pa.RecordBatch]:
        table = pa.concat_tables(waiting).group_by(list(columns)).aggregate([("times", "sum")]).rename_columns([*columns, "times"])
        table = table.sort_by([(name, "ascending") for name in columns])
        for at, (name, kind) in enumerate(columns.items()):
            table = table.set_column(at, name, table.column(name).cast(kind))
        return table.to_batches(max_chunksize=20_000)

    for table in tables:
        waiting.append(table)
        if sum(map(len, waiting)) > SUMMED_ROWS:
            yield from merged()
            waiting = []
    if waiting:
        yield from merged()


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct chunks of texts by language, with their frequencies."""

    def tables() -> Iterator[pa.Table]:
        for batch in batches:
            languages, texts = np.array(batch.column("lang").to_pylist()), utf8(batch.column("text"))
            for language in np.unique(languages):
                for segment in segments([texts[i] for i in np.flatnonzero(languages == language)]):
                    chunks, last = chunks_of(segment)
                    yield pa.table({
                        "lang": pa.array([str(language)] * len(chunks), pa.string()), "chunk": pa.array(chunks, pa.binary()),
                        "last": pa.array(last, pa.bool_()), "times": np.ones(len(chunks), np.int64),
                    })

    yield from _summed({"lang": "string", "chunk": "string", "last": "bool"}, tables())


def _pairs(text: bytes, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, languages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of every word that another follows in its chunk, and a hash of both and their language."""
    words = hash_runs(np.frombuffer(text, dtype=np.uint8), starts, ends)
    at = np.flatnonzero(row[1:] == row[:-1])
    codes = languages.dictionary_encode()
    names = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in codes.dictionary.to_pylist()], dtype=np.uint64)
    return at, mix(words[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + 1] + names[codes.indices.to_numpy()][row[at]])


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the pairs that start in each chunk, with their frequencies."""

    def tables() -> Iterator[pa.Table]:
        for batch in batches:
            text, starts, ends, row = words_of(b"\n".join(utf8(batch.column("chunk"))))
            at, pairs = _pairs(text, starts, ends, row, batch.column("lang"))
            own = _own(batch, row)[at]
            yield pa.table({"pair": pairs[own].view(np.int64), "times": batch.column("times").take(pa.array(row[at[own]]))})

    yield from _summed({"pair": "int64"}, tables())


def _own(batch: pa.RecordBatch, row: np.ndarray) -> np.ndarray:
    """Which words start their sequences in this chunk; the last ones do so in the next chunk."""
    final = np.searchsorted(row, row, side="right") - 1
    return batch.column("last").to_numpy(zero_copy_only=False)[row] | (np.arange(len(row)) + LONGEST - 1 <= final)


def _sequences(frequent):
    """Map distinct chunks to the sequence that each word starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, dtype=np.uint8)

        def tables() -> Iterator[pa.Table]:
            for batch in batches:
                text, starts, ends, row = words_of(b"\n".join(utf8(batch.column("chunk"))))
                at, pairs = _pairs(text, starts, ends, row, batch.column("lang"))
                follows = np.zeros(len(row) + LONGEST, dtype=bool)
                follows[at] = np.logical_and(*((bits[place >> 3] >> (place & 7)) & 1 for place in _places(pairs)))
                # How many words may follow each one, up to the longest phrase.
                runs = np.cumprod([follows[step : step + len(row)] for step in range(LONGEST - 1)], axis=0)
                reach = runs.sum(axis=0, dtype=np.int64)
                own = np.flatnonzero(_own(batch, row))
                finish, of = own + reach[own], pa.array(row[own])
                yield pa.table({
                    "lang": batch.column("lang").take(of), "phrase": pa.array([text[a:b] for a, b in zip(starts[own].tolist(), ends[finish].tolist())], pa.binary()),
                    "words": (reach[own] + 1).astype(np.int32), "times": batch.column("times").take(of),
                })

        yield from _summed({"lang": "string", "phrase": "string", "words": "int32"}, tables())

    return run


def _places(pairs: np.ndarray) -> list[np.ndarray]:
    """The two bits of the filter that stand for each pair."""
    return [(pairs >> np.uint64(shift)).astype(np.int64) & (FILTER_BITS - 1) for shift in (0, 32)]


def frequent_pairs(dictionary: DataFrame, fewest: int) -> bytes:
    """A filter of ``FILTER_BITS`` bits that holds every pair of ``fewest`` occurrences or more."""
    counts = dictionary.mapInArrow(_counted_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    places = [F.shiftrightunsigned("pair", shift).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1 for shift in (0, 32)]
    set_bits = counts.where(F.col("times") >= fewest).select(F.explode(F.array(*places)).alias("place"))
    pages = set_bits.groupBy(F.bitmap_bucket_number("place").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = bytearray(FILTER_BITS // 8)
    for page, bits in pages.collect():
        found[(page - 1) * len(bits) : page * len(bits)] = bits
    return bytes(found)


def phrase_counts(documents: DataFrame, fewest: int) -> DataFrame:
    """Rows (lang, phrase, words, times) for single words and for phrases of ``fewest`` occurrences or more."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = texts.mapInArrow(_parsed, "lang string, chunk string, last boolean, times long")
    dictionary = written(parsed.groupBy("lang", "chunk", "last").agg(F.sum("times").alias("times")))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_pairs(dictionary, fewest))
    started = dictionary.mapInArrow(_sequences(frequent), "lang string, phrase string, words int, times long")
    begun = [F.when(F.col("words") >= n, F.struct(F.substring_index("phrase", " ", n).alias("phrase"), F.lit(n).alias("words"))) for n in range(1, LONGEST + 1)]
    counts = started.select("lang", "times", F.explode(F.array(*begun)).alias("begun")).where("begun is not null")
    counts = counts.groupBy("lang", "begun.phrase", "begun.words").agg(F.sum("times").alias("times"))
    return counts.where((F.col("words") == 1) | (F.col("times") >= fewest))


def collocations(documents: DataFrame, fewest: int = 30, covered: int = 80, keep: int = 2000) -> DataFrame:
    """The ``keep`` strongest phrases of two to four words of each language.

    Needs ``lang`` and ``text``; other columns are ignored.  Texts are lower-cased
    (A to Z) and split into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
    spaces and tabs.  A phrase that occurs ``a`` times is cut where its parts, with ``l``
    and ``r`` occurrences, explain it best: its score is the smallest
    2,000,000 * a / (l + r), rounded down, at the earliest such cut.  A phrase is
    left out if a longer one that holds it occurs at least ``covered`` percent as
    often.  ``n`` is the number of words of the language.

    A null language is ``und`` and a null text is empty.  Repeated rows count each
    time.  Ties go to the more frequent phrase, then to the smaller text.  An empty
    table, or a language without such phrases, gives no rows.
    """
    counts = stored(phrase_counts(documents, fewest))
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("times").alias("n"))
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    part = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(10, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "explode(flatten(transform(sequence(2, words - 1), size -> transform(sequence(size, words), "
        "end -> substring_index(substring_index(phrase, ' ', end), ' ', -size)))))"
    )
    longer = found.where("words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = lambda name, times: F.col(name).cast("decimal(19,0)") * F.lit(times)
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide("longer", 100) < wide("a", covered)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("int")
    best = alone.withColumn("rank", rank).where(F.col("rank") <= keep)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
