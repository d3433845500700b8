"""Toxicity scores from class-conditional Kneser-Ney language models.

Two letter models, one of toxic and one of ordinary labelled text, share their
lower orders: a five-letter sequence that a class has seen is discounted and
interpolated with continuation counts taken over both classes.  A rare
expression thus costs both models the same, and only wording that one class
favours tells them apart.  A document is compared by the difference of the two
log-likelihoods per letter, and by the part of it that comes from words far
likelier in toxic text, per word.  A logistic fit on labelled documents that
the models have not seen yet turns both into a probability.

Letters are 32 symbols, so at most 2**25 sequences exist.  Tasks, the driver and the
workers hold those that occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import computed, utf8
from lotwise.llm.words import chunks

ORDER = 5
DISCOUNT = 0.75
#: A word speaks for toxicity by the log-likelihood ratio that exceeds this, up to a limit.
WORD_MARGIN, WORD_LIMIT = 3.0, 8.0
#: Words added to every text's length, so that one odd word does not convict a short one.
EXTRA_WORDS = 20
#: Labelled documents that the final probability is fitted on, at most on average.
CALIBRATION_DOCUMENTS = 20_000
#: Sequences that a task gathers before it adds up their counts.
WAITING_ROWS = 1 << 20
_CONTEXTS = 32 ** (ORDER - 1)

#: 0: anything between words; 1 to 26: a to z; 27 to 31: bytes beyond ASCII.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 5


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all five-letter sequences, and the index of the text each is in.

    Every text starts after four gaps, so its codes do not depend on the text
    before it; other runs of symbols between words count as one gap.
    """
    lead = ORDER - 1
    data = np.frombuffer(b"".join(b" " * lead + text + b" " for text in texts), dtype=np.uint8)
    sizes = np.array([len(text) + lead + 1 for text in texts], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    letters = _SYMBOL[data]
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    starts = np.cumsum(sizes) - sizes
    keep[(starts[:, None] + np.arange(lead)).ravel()] = True
    # The first gaps only keep texts apart; the last is what a first word follows.
    scored = np.ones(len(letters), dtype=bool)
    scored[(starts[:, None] + np.arange(lead - 1)).ravel()] = False
    letters, owner, scored = letters[keep], owner[keep], scored[keep]
    codes = letters.copy()
    for back in range(1, ORDER):
        codes[back:] |= letters[:-back] << (5 * back)
    return codes[scored], owner[scored]


def _discounted(grid: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Each letter's discounted share of its row; the rest goes to ``backoff``."""
    total = np.maximum(grid.sum(axis=-1, keepdims=True), 1)
    seen = (grid > 0).sum(axis=-1, keepdims=True)
    left = np.where(seen > 0, DISCOUNT * seen / total, 1)
    return np.maximum(grid - DISCOUNT, 0) / total + left * backoff


def log_ratios(codes: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(letter | context, toxic) - log P(letter | context, ordinary).

    ``codes`` are the distinct sequences seen, with their counts by class.
    Returns the contexts seen (four-letter codes) and a row of 32 ratios each;
    after any other context the models agree.
    """
    shared = np.full(32, 1 / 32)
    for order in range(1, ORDER):
        # Continuation counts: distinct one-letter-longer sequences of either class.
        longer = np.unique(codes & ((1 << (5 * (order + 1))) - 1))
        counts = np.bincount(longer & ((1 << (5 * order)) - 1), minlength=32**order).reshape(-1, 32)
        shared = _discounted(counts, np.tile(shared.reshape(-1, 32), (32 if order > 1 else 1, 1))).ravel()
    contexts, row = np.unique(codes >> 5, return_inverse=True)
    backoff = shared.reshape(-1, 32)[contexts & (_CONTEXTS // 32 - 1)]
    ratios = np.zeros((len(contexts), 32))
    for counts, sign in ((toxic, 1), (ordinary, -1)):
        grid = np.zeros((len(contexts), 32))
        grid[row, codes & 31] = counts
        ratios += sign * np.log(_discounted(grid, backoff))
    return contexts, ratios.astype(np.float32)


def evidence(texts: list[bytes], table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Two numbers per text: the ratio per letter, and its telling part per word."""
    found = np.zeros((len(texts), 2))
    place, ratios = table
    for start, part in chunks(texts):
        codes, owner = sequences(part)
        ratio = ratios[place[codes >> 5], codes & 31]
        count = np.bincount(owner, minlength=len(part))
        found[start : start + len(part), 0] = np.bincount(owner, ratio, len(part)) / count
        # A word's letters, and the gap after it, whose ratio tells how it ends.
        gaps = np.flatnonzero(codes & 31 == 0)
        sums = np.concatenate([[0], np.cumsum(ratio, dtype=np.float64)])
        words = np.append(owner[gaps[1:]] == owner[gaps[:-1]], False)[: len(gaps)]
        first, last = gaps[words] + 1, gaps[1:][words[:-1]]
        telling = np.clip(sums[last + 1] - sums[first] - WORD_MARGIN, 0, WORD_LIMIT)
        length = np.bincount(owner[first], minlength=len(part)) + EXTRA_WORDS
        found[start : start + len(part), 1] = np.bincount(owner[first], telling, len(part)) / length
    return found


def _added(parts: list[np.ndarray]) -> np.ndarray:
    """Rows (code, toxic, ordinary) with distinct codes in order and their counts summed."""
    rows = np.concatenate(parts)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])[: len(rows)])
    sums = np.add.reduceat(rows, starts, axis=0) if len(rows) else rows
    sums[:, 0] = rows[starts, 0]
    return sums


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by class of the sequences that a task's texts hold."""
    total, waiting = np.zeros((0, 3), dtype=np.int64), []
    for batch in batches:
        toxic = np.array(batch.column("toxic").to_pylist(), dtype=np.int64)
        texts = utf8(batch.column("text"))
        for label in (0, 1):
            for _, part in chunks([texts[i] for i in np.flatnonzero(toxic == label)]):
                codes, times = np.unique(sequences(part)[0], return_counts=True)
                waiting.append(np.stack([codes, times * label, times * (1 - label)], axis=1))
                if sum(map(len, waiting)) > max(len(total), WAITING_ROWS):
                    total, waiting = _added([total, *waiting]), []
    total = _added([total, *waiting])
    for start in range(0, len(total), 10_000):
        yield pa.record_batch([pa.array(x) for x in total[start : start + 10_000].T], names=["code", "toxic", "ordinary"])


@dataclass
class ToxicityModel:
    """Ratios by context, sent to every worker once, and the final logistic fit."""

    ratios: object
    weights: tuple[float, float, float] = (-4.0, 10.0, 60.0)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of each context, and ratios by row and letter; built once per worker."""
        contexts, rows = self.ratios.value
        if _tables.get("of") != id(contexts):
            _tables.clear()
            place = np.zeros(_CONTEXTS, dtype=np.int32)
            place[contexts] = np.arange(1, len(contexts) + 1)
            # The models agree on what follows an unseen context: row 0.
            _tables.update(of=id(contexts), held=contexts, table=(place, np.concatenate([np.zeros((1, 32), np.float32), rows])))
        return _tables["table"]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        bias, letter, word = self.weights
        found = evidence(texts, self.table())
        return 1 / (1 + np.exp(-np.clip(bias + letter * found[:, 0] + word * found[:, 1], -500, 500)))


_tables: dict = {}


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Bias and weights by Newton's method on standardised features."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(features)), (features - centre) / spread])
    weights = np.zeros(rows.shape[1])
    damp = penalty * len(rows) * np.eye(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + damp, rows.T @ (labels - chance) - damp @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    scaled = weights[1:] / spread
    return np.concatenate([[weights[0] - scaled @ centre], scaled])


def train(documents: DataFrame, labels: DataFrame, sample: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Fit the models on the ``documents`` (doc_id, text) that ``labels`` marks.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a document with several
    labels is toxic if one says so, and rows with a null are ignored.  The final
    probability is fitted on about ``sample`` documents, a third of all at most,
    with models of the others; then these documents are counted as well.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1 / 3, sample / max(1, marks.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))
    join = lambda rows, marked: rows.select("doc_id", "text").join(marked, "doc_id").select("text", F.col("toxic").cast("int"))
    # About ``sample`` rows, so their texts need no shuffle.
    few = F.broadcast(marks.where(drawn))
    # The other texts meet their labels in a shuffle at every size of the table.
    many = marks.where(~drawn).hint("merge")

    def counts(chosen: Column, marked: DataFrame) -> pd.DataFrame:
        counted = join(documents.where(chosen), marked).mapInArrow(_count, "code long, toxic long, ordinary long")
        # At most one row per five-letter code, of which there are 2**25.
        return counted.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas().set_index("code")

    def model_of(counted: pd.DataFrame) -> ToxicityModel:
        ratios = log_ratios(*(x.to_numpy(dtype=np.int64) for x in (counted.index, counted["toxic"], counted["ordinary"])))
        return ToxicityModel(documents.sparkSession.sparkContext.broadcast(ratios))

    others, rest = counts(~drawn, many), counts(drawn, few)
    model = model_of(others)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = evidence(utf8(batch.column("text")), model.table())
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("toxic")], names=["letter", "word", "toxic"])

    rows = join(documents.where(drawn), few).mapInArrow(measure, "letter double, word double, toxic int").toPandas()
    whole = model_of(others.add(rest, fill_value=0))
    if rows["toxic"].nunique() == 2:
        whole.weights = tuple(logistic_fit(rows[["letter", "word"]].to_numpy(), rows["toxic"].to_numpy()).tolist())
    return whole


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a ``toxicity`` column: the probability from its whole ``text``.

    Only the text decides; a null text counts as empty, and repeated rows score
    alike.  An existing column of that name is replaced.  An empty table stays empty.
    """
    score = lambda batch: [pa.array(model.probabilities(utf8(batch.column("text"))), pa.float64())]
    return computed(documents, [], "toxicity double", score)
