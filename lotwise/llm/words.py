"""Vectorised word and shingle hashing of UTF-8 texts.

A word is a run of bytes other than the six ASCII white-space characters
(space and 0x09 to 0x0D), compared after lower-casing ``A`` to ``Z``.  Hashes
are 64-bit, equal on every machine and in every process, so they can be
shuffled and joined.  Texts are hashed a few hundred kilobytes at a time with
NumPy, which keeps memory flat however long the batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 19
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("base", ())) < length:
        for name, factor in (("base", _BASE), ("inverse", _BASE_INVERSE)):
            steps = np.full(max(length, CHUNK_BYTES + 1024), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["base"][:length], _powers["inverse"][:length]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split ``texts`` into runs of about ``limit`` bytes, each with its first index."""
    start, size = 0, 0
    for index, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, texts[start:index]
            start, size = index, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, texts[start:]


def hash_words(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and the index of the text it is in."""
    joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    if fold_case:
        joined = _LOWER[joined]
    edges = np.flatnonzero(np.diff(~SPACES[joined], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([len(text) + 1 for text in texts])
    return hash_runs(joined, starts, ends), np.searchsorted(bounds, starts, side="right")


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run ``data[start:end]`` of bytes, whatever its place."""
    base, inverse = _power_table(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * base, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of every run of ``width`` words that lies within one text."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=owners.dtype)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(width):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[step : step + count]
    whole = owners[:count] == owners[width - 1 :]
    return mix(total[whole]), owners[:count][whole]


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order.

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    for _, part in chunks(texts):
        hashes, owners = hash_words(part)
        shingles, of = windows(hashes, owners, width)
        order = np.lexsort((shingles, of))
        shingles, of = shingles[order], of[order]
        fresh = np.ones(len(shingles), dtype=bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (of[1:] != of[:-1])
        shingles, of = shingles[fresh], of[fresh]
        cuts = np.searchsorted(of, np.arange(len(part) + 1))
        words = np.searchsorted(owners, np.arange(len(part) + 1))
        for index in range(len(part)):
            if cuts[index] == cuts[index + 1] and words[index] < words[index + 1]:
                run = hashes[words[index] : words[index + 1]]
                yield windows(run, np.zeros(len(run), dtype=np.int64), len(run))[0]
            else:
                yield shingles[cuts[index] : cuts[index + 1]]
