"""Mixing a corpus to target weights when documents belong to domains softly.

A classifier trained on a labelled table gives every document a probability for
each domain.  Rates, the number of times a document is to be used, are then
fitted so that the expected tokens of each domain meet their targets, by
projected gradient descent on the squared misses.  A step changes a
document's rate by a weighted sum of its probabilities, so all that a step needs
from the corpus is one total per domain, and all that it hands back is one
number per domain: rates are an expression over the steps taken.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import stored

#: Labelled documents that the classifier is trained on, at most on average.
TRAINING_DOCUMENTS = 20_000
#: A fit has met its targets when no domain misses by more than this share of all tokens.
TOLERANCE = 1e-4
#: A fit is as close as it gets when a step lowers the squared misses by less than this share.
LEAST_GAIN = 0.02
#: Steps tried at once, from bold to sure: the share of the largest overlap added to each domain's own.
CARE = (0.0, 0.001, 0.01, 0.1, 1.0)
#: Frequent words and word endings, which tell languages apart, and marks of junk.
_CUES = (" the ", " of ", " and ", " to ", " der ", " und ", " die ", " den ", " de ", " la ", " que ", " el ", " los ", " le ", " les ", " des ", " et ", "ñ", "ó", "é", "è", "ç", "ä", "ö", "ü", "ß", " | ", "!!", "***", "%%%")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; the token count used here.

    Plain replacements are several times faster here than a regular expression.
    """
    spaced = F.concat(F.lit(" "), text, F.lit(" "))
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    # Each space becomes a pair of marks; a run of pairs shrinks to one pair.
    runs = F.replace(F.replace(spaced, F.lit(" "), F.lit("\t\n")), F.lit("\n\t"), F.lit(""))
    return (F.octet_length(runs) - F.octet_length(F.replace(runs, F.lit("\n"), F.lit(""))) - 1).cast("long")


def _features(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length("_text") + 50
    share = lambda cue: 100 * (F.octet_length("_text") - F.octet_length(F.replace("_text", F.lit(cue)))) / size
    cues = [share(cue).alias(f"_cue{i}") for i, cue in enumerate(_CUES)]
    upper = (100 * (F.octet_length("_text") - F.octet_length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) / size).alias("_upper")
    rows = documents.withColumn("_text", text).select("*", *cues, upper, word_count(F.col("_text")).alias("_tokens")).drop("_text")
    return VectorAssembler(inputCols=[*(f"_cue{i}" for i in range(len(_CUES))), "_upper"], outputCol="_features").transform(rows)


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str], sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``documents`` with ``tokens`` and ``posterior``, one probability per domain, for ``text``.

    ``labelled`` has ``text`` and ``domain``; about ``sample`` of its rows train
    the classifier.  A domain without labelled rows gets probability 0.
    """
    rows = labelled.where(F.col("domain").isin(domains)).withColumn("_class", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1)
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", "_class")
    training = stored(_features(chosen).select("_features", "_class"))
    # The caller's columns travel in a struct, so their names cannot clash.
    others = [name for name in documents.columns if name not in ("text", "tokens", "posterior")]
    scored = _features(documents.select(F.struct("*").alias("_row"), "text"))
    columns = [F.col("_row")[name].alias(name) for name in others]
    if training.select("_class").distinct().count() < 2:
        even = F.array(*[F.lit(1 / len(domains))] * len(domains))
        return scored.select(*columns, F.col("_tokens").alias("tokens"), even.alias("posterior"))
    model = LogisticRegression(featuresCol="_features", labelCol="_class", probabilityCol="_chance", regParam=1e-3, maxIter=50, family="multinomial").fit(training)
    chance = vector_to_array("_chance")
    posterior = F.array(*[F.coalesce(F.get(chance, F.lit(i)), F.lit(0.0)) for i in range(len(domains))])
    return model.transform(scored).select(*columns, F.col("_tokens").alias("tokens"), posterior.alias("posterior"))


def rate_after(steps: list[list[float]]) -> Column:
    """The rate of a row with a ``posterior``: from 1 on, each step moves it, never below 0."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    move = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
    return F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), r + move(step)))


def fit_rates(rows: DataFrame, targets: list[float]) -> list[list[float]]:
    """The steps to rates at which expected domain tokens meet ``targets``.

    ``rows`` has ``tokens`` and ``posterior`` and is read once per step, so it
    should be stored; null tokens or posteriors weigh nothing.  ``targets`` are
    shares of all tokens, one per domain; the whole keeps its size.  Documents of
    equal posterior get equal rates.  Where no rates meet the targets, as for a
    domain that no document may belong to, the fit ends once steps hardly lower the
    squared misses, and logs a warning with what is missing.  An empty table takes
    no steps.

    Each step divides the gradient by the overlap of the domains in the documents
    still in use, which meets the targets at once unless rates reach 0.  Some more
    careful steps are measured in the same pass, and the best one is taken.
    """
    width = len(targets)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    part = [F.col("tokens") * F.col("posterior")[i] for i in range(width)]

    def measure(trials: list[list[list[float]]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each trial, expected tokens per domain and the overlap of domains in use."""
        sums = []
        for k in range(len(trials)):
            rate = F.col("_rates")[k]
            sums += [F.sum(x * rate) for x in part]
            sums += [F.sum(F.when(rate > 0, part[i] * F.col("posterior")[j])) for i, j in pairs]
        rated = rows.select("tokens", "posterior", F.array(*map(rate_after, trials)).alias("_rates"))
        values = np.array([x or 0.0 for x in rated.agg(*sums).first()]).reshape(len(trials), -1)
        measured = []
        for found in values:
            overlap = np.zeros((width, width))
            for (i, j), value in zip(pairs, found[width:]):
                overlap[i, j] = overlap[j, i] = value
            measured.append((found[:width], overlap))
        return measured

    steps: list[list[float]] = []
    [(reached, overlap)] = measure([steps])
    total = reached.sum()
    goals = total * np.array(targets) / sum(targets)
    miss = goals - reached
    care = np.linalg.eigvalsh(overlap)[-1] * np.eye(width)
    while np.abs(miss).max() > TOLERANCE * total:
        inverses = [np.linalg.pinv(overlap + share * care, rcond=1e-9, hermitian=True) for share in CARE]
        trials = [[*steps, (inverse @ miss).tolist()] for inverse in inverses]
        found = measure(trials)
        best = min(range(len(trials)), key=lambda k: np.square(goals - found[k][0]).sum())
        left = goals - found[best][0]
        if np.square(left).sum() > (1 - LEAST_GAIN) * np.square(miss).sum():
            logging.getLogger(__name__).warning("no rates meet the targets; shares missing: %s", (miss / total).round(4).tolist())
            break
        steps, overlap, miss = trials[best], found[best][1], left
    return steps


def copies(rate: Column, key: Column) -> Column:
    """Whole copies of a document: its rate rounded up or down at random, fixed by ``key``."""
    chance = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 20)) / F.lit(1 << 20)
    return F.floor(rate + chance).cast("int")
