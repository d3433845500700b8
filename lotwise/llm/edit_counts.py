"""Token counts that follow edits without encoding a document again.

A document's text is cut into segments between an ASCII mark or letter and the
white space after it, where no token can cross: a run of spaces stays whole.  Their byte lengths and token counts are the leaves of a segment tree,
which is kept.  An edit re-encodes the segments that it touches, together with
a neighbour if the edit changed the border between them, and updates the sums on the way to the root.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import computed, stored, utf8
from lotwise.llm.tokens import TextEncoder, encoder

#: Bytes after which a segment ends at the next run of white space.
SEGMENT_BYTES = 256
_SEGMENT = re.compile(rb"(?s).{1,%d}(?:.*?[!-~](?=[\x20\x09-\x0D])|.*)" % SEGMENT_BYTES)
_SPACE = b" \t\n\v\f\r"


def _is_border(text: bytes, at: int) -> bool:
    """True where no token can cross: at either end, and before the first space of a run."""
    return at in (0, len(text)) or (text[at] in _SPACE and b"!" <= text[at - 1 : at] <= b"~")


class CountTree:
    """Sums of (bytes, tokens) over the segments of one text; node 1 is the root."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def of(cls, text: bytes, encode: TextEncoder) -> CountTree:
        segments = _SEGMENT.findall(text) or [b""]
        width = 1 << (len(segments) - 1).bit_length()
        sums = np.zeros((2 * width, 2), dtype=np.int32)
        sums[width : width + len(segments)] = [(len(x), len(encode.encode(x)) // 4) for x in segments]
        level = width
        while level > 1:
            sums[level // 2 : level] = sums[level : 2 * level : 2] + sums[level + 1 : 2 * level : 2]
            level //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, offset: int) -> tuple[int, int]:
        """The segment that holds byte ``offset`` (the last for the end), and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def _next(self, segment: int) -> tuple[int, int]:
        """The next segment that holds text, and its bytes."""
        segment += 1
        while not self.sums[segment + self.width, 0]:
            segment += 1
        return segment, int(self.sums[segment + self.width, 0])

    def set(self, segment: int, size: int, tokens: int) -> None:
        node = segment + self.width
        change = np.array([size, tokens], dtype=np.int32) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: bytes, start: int, end: int, new: bytes, encode: TextEncoder) -> tuple[bytes, int]:
        """Replace ``text[start:end]``; returns the new text and the bytes encoded."""
        first, left = self.find(start)
        last, right = self.find(max(start, end - 1))
        right += int(self.sums[last + self.width, 0])
        text = text[:start] + new + text[end:]
        right += len(new) - (end - start)
        while not _is_border(text, left):
            first, left = self.find(left - 1)
        while not _is_border(text, right):
            last, size = self._next(last)
            right += size
        for segment in range(first + 1, last + 1):
            self.set(segment, 0, 0)
        self.set(first, right - left, len(encode.encode(text[left:right])) // 4)
        return text, right - left


def count_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``tokens`` and ``tree``, its segment tree, in place of ``text``.

    A null text counts as empty and has no tokens.
    """

    def trees(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = encoder(tokenizer)
        built = [CountTree.of(text, encode) for text in utf8(batch.column("text"))]
        return [pa.array([x.tokens for x in built], pa.int64()), pa.array([x.sums.tobytes() for x in built], pa.binary())]

    return computed(documents, ["text"], "tokens long, tree binary", trees)


def edited_counts(edited: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts after edits, from the trees.

    ``edited`` has ``text`` as it was, ``tree`` and ``edits``: an array of (start,
    end, new), with UTF-8 byte offsets into ``text``, ascending and not
    overlapping.  These make way for ``tokens`` and ``tree`` after the edits,
    ``n_edits`` and ``encoded_bytes``, the amount of text that was encoded.
    """

    def follow(batch: pa.RecordBatch) -> list[pa.Array]:
        encode, rows = encoder(tokenizer), []
        for text, sums, edits in zip(utf8(batch.column("text")), batch.column("tree").to_pylist(), batch.column("edits").to_pylist()):
            tree, encoded = CountTree(np.frombuffer(sums, dtype=np.int32).reshape(-1, 2).copy()), 0
            for edit in reversed(edits or []):
                text, size = tree.edit(text, edit["start"], edit["end"], (edit["new"] or "").encode(), encode)
                encoded += size
            rows.append((tree.tokens, tree.sums.tobytes(), len(edits or []), encoded))
        columns = zip(*rows) if rows else [()] * 4
        return [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))]

    return computed(edited, ["text", "edits"], "tokens long, tree binary, n_edits long, encoded_bytes long", follow)


#: What redaction replaces: e-mail addresses and telephone numbers.
PERSONAL = {
    "[email]": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "[phone]": r"\+[0-9]{1,3}[ (-]{1,2}[0-9]{2,4}[) -]{1,2}[0-9]{3}[ -]?[0-9]{4}",
}


def redactions(documents: DataFrame) -> DataFrame:
    """The documents that hold personal data, with the ``edits`` that replace it."""
    either = re.compile("|".join(f"({x})" for x in PERSONAL.values()).encode())
    names = list(PERSONAL)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [[{"start": m.start(), "end": m.end(), "new": names[m.lastindex - 1]} for m in either.finditer(x)] for x in utf8(batch.column("text"))]
        return [pa.array(found, kind)]

    rows = documents.where(F.col("text").rlike("|".join(PERSONAL.values())))
    return computed(rows, [], "edits array<struct<start:int,end:int,new:string>>", find)


def redacted_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every document before and after personal data is replaced.

    Needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``tokens``,
    ``redacted_tokens``, ``n_edits`` and ``encoded_bytes``.  Trees are built once
    for all documents, and only texts with edits are read again.  Repeated rows
    are each returned, and a repeated id with another text has its own counts.
    """
    # A 64-bit name for (id, text), under which trees and edits meet.
    named = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("name"), "text")
    trees = stored(count_trees(named, tokenizer))
    edited = redactions(named.select("name", "text")).join(trees.select("name", "tree").dropDuplicates(["name"]), "name")
    after = edited_counts(edited, tokenizer).select("name", F.col("tokens").alias("redacted_tokens"), "n_edits", "encoded_bytes").dropDuplicates(["name"])
    return trees.join(after, "name", "left").select(
        "doc_id", "tokens", F.coalesce("redacted_tokens", "tokens").alias("redacted_tokens"),
        F.coalesce("n_edits", F.lit(0)).alias("n_edits"), F.coalesce("encoded_bytes", F.lit(0)).alias("encoded_bytes"),
    )
