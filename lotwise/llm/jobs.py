"""Corpus preparation jobs of (spark, data folder) over whole tables.

Jobs that need a tokenizer read ``word_bpe_49k.json`` in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import cascade, edit_counts, metric_tree, mixing, packing, phrases, shards, shingle_join, token_files, toxicity, vector_join
from lotwise.llm.columns import computed, read_table, stored
from lotwise.session import output_root

#: A document is called toxic from this probability on.
TOXIC_FROM = 0.3
#: Domains of the training mixture and the share of tokens that each is to have.
DOMAIN_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.16, "es": 0.14, "low_quality": 0.02}


def tokenizer_file() -> str:
    """Path of the tokenizer that the jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by id, whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").where(~_held_out())
    return toxicity.train(documents, read_table(spark, data_dir, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    scored = toxicity.score_documents(documents, toxicity_model(spark, data_dir))
    predicted = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_join.near_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; where each is, and a checksum, as read back."""
    folder = f"{output_root(spark)}/corpora"
    corpus = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)

    def digest(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column("ids").to_pylist()
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]

    return computed(token_files.read_token_files(spark, corpus), ["ids"], "n_tokens long, ids_crc32 long", digest)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = shards.shard_by_bytes(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents with their domain: low quality, or else their language."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    domain = F.when(F.col("quality") == 0, F.lit("low_quality")).otherwise(F.col("lang"))
    return documents.select("doc_id", "text", "lang").join(marks, "doc_id").select("text", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that domains meet ``DOMAIN_SHARES``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labelled = labelled_domains(documents, read_table(spark, data_dir, "labels"))
    rows = stored(mixing.domain_posteriors(documents.select("doc_id", "text"), labelled, list(DOMAIN_SHARES)))
    steps = mixing.fit_rates(rows, list(DOMAIN_SHARES.values()))
    return rows.withColumn("rate", mixing.rate_after(steps)).withColumn("copies", mixing.copies(F.col("rate"), F.col("doc_id")))


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data is replaced."""
    return edit_counts.redacted_counts(read_table(spark, data_dir, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and the verdict of the quality rules."""
    return cascade.quality_report(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=1)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language, from all documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return metric_tree.top_matches(embeddings.where("vec_id % 50 = 0"), embeddings)
