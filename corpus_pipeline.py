"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents it keeps,
with all their columns, whatever their names; the last returns the packed pieces.
A null text counts as empty, rows that repeat are judged alike, and an empty table
stays empty.  :func:`run` writes every stage's result as Parquet and reads it back
for the next.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import cascade, jobs, mixing, packing, shingle_join, toxicity
from lotwise.llm.columns import read_table, set_aside, stored
from lotwise.session import output_root

#: A short document is no worse for it, so its number of words is no reason to drop it.
QUALITY_RULES = tuple(rule for rule in cascade.RULES if rule.name != "few_words")


#: Shares of tokens by language in the training mixture.
LANGUAGE_SHARES = {"en": 0.51, "de": 0.18, "fr": 0.17, "es": 0.14}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below the threshold."""
    plain, columns = set_aside(docs, "toxicity")
    scored = toxicity.score_documents(plain, jobs.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < jobs.TOXIC_FROM).select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return cascade.passing_documents(docs, QUALITY_RULES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: one with the smallest id."""
    kept = shingle_join.first_of_each_group(docs).toDF("kept_id", "kept_text")
    same = (F.col("doc_id") == F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text"))
    plain, columns = set_aside(docs, "kept_id", "kept_text")
    first = plain.join(kept, same).dropDuplicates(["kept_id", "kept_text"])
    return first.select(*columns).unionByName(docs.where("doc_id is null"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that languages meet their token shares.

    Every document is used once, and the mixture is reached by repeating scarce
    languages.  The whole grows until the most frequent language, measured by its
    target, needs no repeats: at most by one over the smallest target.
    """
    domains, targets = list(LANGUAGE_SHARES), list(LANGUAGE_SHARES.values())
    labelled = jobs.labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    rows = stored(mixing.domain_posteriors(docs.select("text"), labelled, domains))
    held = [x or 0.0 for x in rows.agg(*[F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(len(domains))]).first()]
    shares = [x / (sum(held) or 1.0) for x in held]
    growth = max(share / target for share, target in zip(shares, targets))
    missing = [max(0.0, growth * target - share) for share, target in zip(shares, targets)]
    repeats = mixing.rate_after(mixing.fit_rates(rows, missing)) * sum(missing) if sum(missing) > 0 else F.lit(0.0)
    whole = docs.select("text", F.struct("*").alias("row"))
    scored = mixing.domain_posteriors(whole, labelled, domains)
    times = mixing.copies(1 + repeats, F.xxhash64("row"))
    return scored.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing to target weights", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = f"{output_root(spark)}/pipeline-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
