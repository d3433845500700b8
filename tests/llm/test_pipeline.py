"""Stages of the corpus pipeline on small built tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_unrelated_texts_with_one_id_are_both_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("a") + " end"), (3, text("c")), (3, text("c") + " end"), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept_id", F.lit("own"))
    kept = sorted((row["doc_id"] or 0, row["text"][0]) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == [(0, "d"), (1, "a"), (1, "b"), (3, "c")]


def test_languages_meet_their_shares_when_one_prevails(spark, tmp_path):
    rng = random.Random(4)
    words = {"en": "the and of was with road", "de": "der und das nicht mit weg", "fr": "le et les dans avec rue", "es": "el y los por con calle"}
    langs = ["fr"] * 360 + ["en", "de", "es"] * 13
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=50)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).select("doc_id", "lang").collect()
    assert {row["doc_id"] for row in mixed} == set(range(len(rows)))
    reached = Counter(row["lang"] for row in mixed)
    for lang, share in corpus_pipeline.LANGUAGE_SHARES.items():
        assert abs(reached[lang] / len(mixed) - share) < 0.03
