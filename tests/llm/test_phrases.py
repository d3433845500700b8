"""Collocations against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lotwise.llm import phrases
from lotwise.llm.phrases import collocations


def expected(rows: list[tuple], fewest: int, covered: int = 80, keep: int = 2000) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for language, text in rows:
        of = counts.setdefault(language or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    result = set()
    for language, of in counts.items():
        total = sum(times for phrase, times in of.items() if len(phrase) == 1)
        found = {phrase: times for phrase, times in of.items() if len(phrase) > 1 and times >= fewest}
        dropped = {
            phrase[i:j]
            for phrase, times in found.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
            if j - i < len(phrase) and 100 * times >= covered * of[phrase[i:j]]
        }
        scored = []
        for phrase, times in found.items():
            cuts = [(2_000_000 * times // (of[phrase[:k]] + of[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in dropped:
                scored.append((score, times, " ".join(phrase), of[phrase[:k]], of[phrase[k:]]))
        scored.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        result |= {(language, rank, text, a, l, r, total, score) for rank, (score, a, text, l, r) in enumerate(scored[:keep], 1)}
    return result


def corpus() -> list[tuple]:
    rng = random.Random(11)
    words = ["the", "The", "old", "red", "new", "york", "city", "été", "naïve", "a-b", " x", "zum", "𝔘", "it's"]
    fixed = "one passage of many words that is found again and again in the same order, with a mark"
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", " "]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "de", None]), text + (fixed if rng.random() < 0.3 else "")))
    rows += [("en", None), ("en", ""), ("en", " \t\n"), ("fr", "seul"), (None, "x " * 3000), ("de", "again and " * 500)]
    return rows


@pytest.mark.parametrize("limit", [64, phrases.CHUNK_BYTES])
def test_segments_hold_whole_lines(limit):
    texts = [(text or "").encode() for _, text in corpus()]
    lines = lambda parts: [line.split() for part in parts for line in part.split(b"\n") if line.strip()]
    assert lines(phrases.segments(texts, limit)) == lines(text.translate(phrases._PLAIN) for text in texts)


@pytest.mark.parametrize("fewest, keep", [(5, 2000), (30, 3)])
def test_collocations_are_those_of_a_plain_count(spark, fewest, keep):
    rows = corpus()
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, times int").repartition(5)
    found = collocations(frame, fewest, keep=keep).collect()
    assert len(found) == len(set(found)) > 5
    assert set(map(tuple, found)) == expected(rows, fewest, keep=keep)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
