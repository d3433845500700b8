"""Quality rules as a short-circuit cascade.

Every rule can reject a document.  A sample gives each rule's cost and how many
documents it rejects; rules then run in order of rejections per second, each on
the documents that are left.  The order changes the time taken and never the
verdict, which is that no rule rejects.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import utf8
from lotwise.llm.words import SPACES, chunks, hash_runs, mix, windows

#: Documents on which costs and selectivities are estimated, on average.
SAMPLE_DOCUMENTS = 2_000
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_LETTERS = np.isin(np.arange(256) | 32, range(ord("a"), ord("z") + 1))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


class Texts:
    """Some texts side by side, with their words located once for all rules."""

    def __init__(self, texts: list[bytes]) -> None:
        self.count = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        self.ends = np.cumsum([len(text) + 1 for text in texts])
        edges = np.flatnonzero(np.diff(~SPACES[self.data], prepend=False))
        self.word_starts, self.word_ends = edges[::2], edges[1::2]
        self.owner = np.searchsorted(self.ends, self.word_starts, side="right")
        self.n_words = np.bincount(self.owner, minlength=self.count)
        self._word_hashes: np.ndarray | None = None

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are ``marked``."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(sums[np.concatenate([[0], self.ends])])

    def word_hashes(self) -> np.ndarray:
        if self._word_hashes is None:
            self._word_hashes = hash_runs(self.data, self.word_starts, self.word_ends)
        return self._word_hashes

    def word_chars(self) -> np.ndarray:
        return self.per_text(_STARTS_CHARACTER[self.data] & ~SPACES[self.data])

    def symbols(self) -> np.ndarray:
        return self.per_text(_SYMBOLS[self.data])

    def duplicate_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        words = np.searchsorted(self.word_starts, starts) < np.searchsorted(self.word_starts, ends)
        starts, ends = starts[words], ends[words]
        owner = np.searchsorted(self.ends, starts, side="right")
        return self._repeats(hash_runs(self.data, starts, ends), owner)[1]

    def repeated_words(self) -> np.ndarray:
        """Words within three-word windows that their text holds twice or more."""
        hashes, owner = self.word_hashes(), self.owner
        shingles, of = windows(hashes, owner, 3)
        covered = np.zeros(len(hashes), dtype=bool)
        if len(shingles):
            at = np.flatnonzero(owner[:-2] == owner[2:])[self._repeats(shingles, of)[0]]
            for step in range(3):
                covered[at + step] = True
        return np.bincount(owner[covered], minlength=self.count)

    def _repeats(self, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values occur twice in their text; how many per text follow an equal one."""
        own = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        twice = np.zeros(len(own), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        return twice, np.bincount(owner[order[1:][same]], minlength=self.count)


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps texts to one truth value each."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _few_words(texts: Texts) -> np.ndarray:
    return texts.n_words < 50


def _repetitive(texts: Texts) -> np.ndarray:
    return 100 * texts.repeated_words() > 50 * texts.n_words


def _symbol_heavy(texts: Texts) -> np.ndarray:
    return 10 * texts.symbols() > 3 * texts.n_words


def _shouting(texts: Texts) -> np.ndarray:
    return 2 * texts.per_text(_UPPER[texts.data]) > texts.per_text(_LETTERS[texts.data])


def _repeated_lines(texts: Texts) -> np.ndarray:
    return 3 * texts.duplicate_lines() > np.maximum(texts.per_text(texts.data == 10), 1)


def _odd_word_length(texts: Texts) -> np.ndarray:
    return (texts.word_chars() < 2 * texts.n_words) | (texts.word_chars() > 20 * texts.n_words)


#: A document fails outright when it has too few words or mostly repeats itself.
BASE_RULES = (Rule("few_words", _few_words), Rule("repetitive", _repetitive))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", _symbol_heavy),
    Rule("shouting", _shouting),
    Rule("repeated_lines", _repeated_lines),
    Rule("odd_word_length", _odd_word_length),
)


def rule_order(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE_DOCUMENTS) -> tuple[Rule, ...]:
    """``rules`` by documents rejected per second of work, as a sample shows.

    About ``sample`` documents are drawn; only the rules' order depends on them.
    """
    texts = documents.select("text")
    share = min(1.0, sample / max(1, texts.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(utf8(batch.column("text"))):
                rows = []
                for number, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule.rejects(Texts(part)).sum())
                    rows.append((number, rejected, time.perf_counter() - began))
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["rule", "rejected", "seconds"])

    measured = texts.sample(share, seed=11).mapInArrow(measure, "rule long, rejected long, seconds double")
    gain = {row["rule"]: row["gain"] for row in measured.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def verdicts(texts: list[bytes], rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what earlier ones left."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        left = left[~rule.rejects(Texts([texts[i] for i in left]))]
    kept = np.zeros(len(texts), dtype=bool)
    kept[left] = True
    return kept


def passing_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` whose ``text`` no rule rejects, all columns kept.

    A null or empty text has no words and is rejected by the rule on their number.
    """
    ordered = rule_order(documents, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            kept = np.concatenate([verdicts(part, ordered) for _, part in chunks(texts)] or [np.zeros(0, bool)])
            yield batch.filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)


def quality_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Word statistics of every document and the cascade's verdict.

    Needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too few words, or mostly repetition) and ``kept``.  Documents
    that fail the base rules, whose statistics are reported anyway, do not enter
    the cascade of the other rules.  A null text counts as empty.
    """
    ordered = tuple(rule for rule in rule_order(documents, rules) if rule not in BASE_RULES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in chunks(utf8(batch.column("text"))):
                texts = Texts(part)
                repeated = texts.repeated_words()
                failed = (texts.n_words < 50) | (100 * repeated > 50 * texts.n_words)
                kept = ~failed
                left = np.flatnonzero(kept)
                kept[left] = verdicts([part[i] for i in left], ordered)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(start, len(part)),
                        *(pa.array(x, pa.int64()) for x in (texts.n_words, texts.word_chars(), texts.symbols(), texts.duplicate_lines(), repeated)),
                        pa.array(failed), pa.array(kept),
                    ],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    )
