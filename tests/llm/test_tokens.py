"""Encoding, token files, packing and edit-aware counts, each against plain encoding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm.edit_counts import CountTree, redacted_counts
from lotwise.llm.packing import pack_documents, pack_histogram
from lotwise.llm.token_files import read_token_files, write_token_files
from lotwise.llm.tokens import TextEncoder

TEXTS = [
    "The quick brown fox, the lazy dog.",
    "don't I'll we've ÉTÉ Straße ẞ İ ǅ ΑΣ <|endoftext|>",
    "H̱ é combining marks and\x1codd\x85spaces",
    "日本語 \U0001f600 ²½ª 12,345 a1b2 !!! ... (x)",
    "",
    None,
    " \n\t ",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(tokenizer):
    encoder = Tokenizer.from_file(tokenizer)
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(len(TEXTS) - i, text, "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string")


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_ids_of_whole_texts(name, special_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, cached = Tokenizer.from_file(path), TextEncoder(path, special_as_text)
    whole.encode_special_tokens = special_as_text
    for text in TEXTS:
        ids = np.frombuffer(cached.encode((text or "").encode()), dtype="<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_return_every_document_in_order(spark, documents, tokenizer, plain, tmp_path):
    corpus = write_token_files(documents, str(tmp_path), tokenizer, end_id=2)
    rows = sorted(read_token_files(spark, corpus).collect(), key=lambda row: row["doc_id"])
    start = 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert (row["start"], ids) == (start, plain(text) + [2])
        start += len(ids)


def test_token_files_of_an_empty_table(spark, tokenizer, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(empty, f"file://{tmp_path}", tokenizer, end_id=2)).count() == 0


def test_token_files_keep_repeated_and_missing_ids(spark, tokenizer, tmp_path):
    frame = spark.createDataFrame([(7, "a"), (7, "a"), (None, "b")], "doc_id long, text string")
    rows = read_token_files(spark, write_token_files(frame, str(tmp_path), tokenizer, end_id=2)).collect()
    assert sorted((row["doc_id"] or -1, row["start"]) for row in rows) == [(-1, 0), (7, 2), (7, 4)]


def sequences_of(slots) -> tuple[dict[int, list[tuple[int, int]]], Counter]:
    sequences: dict[int, list[tuple[int, int]]] = {}
    seen: Counter = Counter()
    for slot in slots.itertuples():
        for i in range(slot.repeats * slot.copies):
            place = (slot.offset + i % slot.repeats * slot.length, slot.length)
            sequences.setdefault(slot.first_sequence + i // slot.repeats, []).append(place)
            seen[slot.length] += 1
    return sequences, seen


def test_patterns_hold_every_piece_once_without_gaps():
    rng = random.Random(2)
    for _ in range(100):
        capacity = rng.choice([8, 100, 2048])
        counts = Counter(min(capacity, 1 + int(rng.expovariate(6 / capacity))) for _ in range(rng.randrange(2000)))
        sequences, seen = sequences_of(pack_histogram(dict(counts), capacity))
        assert seen == counts
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_many_pieces_leave_little_padding():
    counts = {length: 400_000 // length for length in range(1, 2049)}
    slots = pack_histogram(counts)
    tokens = sum(length * count for length, count in counts.items())
    assert tokens / (2048 * (slots["first_sequence"] + slots["copies"]).max()) > 0.97


def test_packed_pieces_make_up_every_document(documents, tokenizer, plain):
    rows = pack_documents(documents, tokenizer, end_id=1, capacity=64).collect()
    for doc_id, text in zip(range(len(TEXTS), 0, -1), TEXTS):
        ids, start = plain(text) + [1], 0
        for row in sorted((row for row in rows if row["doc_id"] == doc_id), key=lambda row: row["start"]):
            piece = np.array(ids[start : start + row["length"]], dtype="<u4").tobytes()
            assert (row["start"], row["ids_crc32"], row["doc_tokens"]) == (start, zlib.crc32(piece), len(ids))
            start += row["length"]
        assert start == len(ids)
    places = Counter((row["sequence_id"], row["offset"] + i) for row in rows for i in range(row["length"]))
    assert max(places.values()) == 1 and max(offset for _, offset in places) < 64


def test_packing_an_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer, end_id=1).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_follow_random_edits(name):
    encode, rng = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(4)
    pieces = ["the", "thon", "né", " ", "\n", "   ", "\u00a0", "don't", ".", "a" * 300, "x y"]
    for _ in range(300):
        text = "".join(rng.choice(pieces) + rng.choice([" ", ""]) for _ in range(rng.randrange(300)))
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 8) // 2 * 2))
        data = text.encode()
        tree = CountTree.of(data, encode)
        for start, end in reversed(list(zip(cuts[::2], cuts[1::2]))):
            start, end = (len(text[:x].encode()) for x in (start, end))
            data, _ = tree.edit(data, start, end, rng.choice([*pieces, ""]).encode(), encode)
        assert tree.tokens == len(encode.encode(data)) // 4


def test_redaction_recounts_only_what_it_touches(spark, tokenizer, plain):
    # Addresses and numbers are made up for this test.
    long = "Some words that stay as they are. " * 200
    texts = [long + "Write to jo.doe@mail.example.org or +1 (456) 555-2186 today. " + long, "no data", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row["doc_id"]: row for row in redacted_counts(frame, tokenizer).collect()}
    redacted = texts[0].replace("jo.doe@mail.example.org", "[email]").replace("+1 (456) 555-2186", "[phone]")
    assert (rows[0]["tokens"], rows[0]["redacted_tokens"], rows[0]["n_edits"]) == (len(plain(texts[0])), len(plain(redacted)), 2)
    assert 0 < rows[0]["encoded_bytes"] < 2000
    assert (rows[1]["redacted_tokens"], rows[1]["n_edits"], rows[2]["tokens"]) == (len(plain("no data")), 0, 0)
