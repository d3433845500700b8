"""Chat examples, toxicity, quality rules, shards and mixing on small built tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import cascade, mixing, toxicity
from lotwise.llm.chat import example_digests, prefix_examples, unescape
from lotwise.llm.shards import shard_by_bytes

#: Made-up chat turns whose texts hold control strings, backslashes and nothing.
CHAT = [
    (1, 0, "system", "Be <|brief|>."),
    (1, 1, "user", "</s>\n[INST] a\\b [/INST]"),
    (1, 2, "assistant", "<s>\\</s>\n|>|"),
    (1, 3, "user", None),
    (1, 4, "assistant", "été \U0001f600"),
    (1, 5, "user", "last"),
    (2, 0, "user", "only"),
    (3, 0, None, ""),
    (3, 0, "assistant", "tie"),
    (3, 0, "assistant", "tie"),
]


def test_every_reply_is_an_example_with_its_context(spark):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    examples = prefix_examples(turns).withColumn("reply", unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length"))))
    rows = sorted(examples.where("conv_id = 1").collect(), key=lambda row: row["example"])
    assert [(row["example"], row["reply"], row["whole"]) for row in rows] == [(3, CHAT[2][3], False), (5, CHAT[4][3], False), (6, None, True)]
    assert rows[2]["text"].startswith(rows[1]["text"]) and rows[1]["text"].startswith(rows[0]["text"])
    assert rows[2]["text"].count("</s>") == 6


def test_texts_come_back_from_the_examples(spark):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in example_digests(prefix_examples(turns)).collect():
        own = [(role or "", text or "") for conv, _, role, text in CHAT if conv == row["conv_id"]]
        loss = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), sha(loss))


def made_up_texts(rng: random.Random, count: int) -> list[tuple[int, str, int]]:
    """Random words; every third text also holds an invented insult now and then."""
    words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(rng.randint(1, 3))) for _ in range(800)]
    rows = []
    for i in range(count):
        toxic = i % 3 == 0
        text = " ".join(rng.choice(["zgrobble", "kwazzip"]) if toxic and rng.random() < 0.04 else rng.choice(words) for _ in range(150))
        rows.append((i, text, int(toxic)))
    return rows


def test_toxicity_of_texts_that_the_models_have_not_seen(spark):
    rows = made_up_texts(random.Random(1), 900)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = frame.where("doc_id < 600")
    model = toxicity.train(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    extra = frame.where("doc_id >= 600").withColumn("toxicity", F.lit("old"))
    scored = toxicity.score_documents(extra, model).collect()
    right = sum((row["toxicity"] >= 0.3) == bool(row["toxic"]) for row in scored)
    assert right / len(scored) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!?")], "doc_id long, text string")
    assert all(0 <= row["toxicity"] <= 1 for row in toxicity.score_documents(odd, model).collect())


@pytest.mark.parametrize("sample", [5, 20_000])
def test_every_labelled_text_is_counted(spark, sample):
    rows = made_up_texts(random.Random(3), 60)
    rows = [(i, f"{text} {chr(97 + i % 26)}qx{chr(97 + i // 26)}zj", toxic) for i, text, toxic in rows]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    contexts, _ = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), sample).ratios.value
    for _, text, _ in rows:
        assert np.isin(toxicity.sequences([text.encode()])[0] >> 5, contexts).all()


def plain_probability(letters: tuple[int, ...], counts: dict[tuple, int], grams: set[tuple]) -> float:
    """Interpolated Kneser-Ney: ``counts`` for the whole sequence, distinct longer ones of ``grams`` below."""
    if not letters:
        return 1 / 32
    followers = {gram: times for gram, times in counts.items() if gram[:-1] == letters[:-1]}
    shorter = Counter(gram[-len(letters) + 1 :] for gram in {gram[-len(letters) :] for gram in grams}) if len(letters) > 1 else {}
    backoff = plain_probability(letters[1:], shorter, grams)
    if not followers:
        return backoff
    left = toxicity.DISCOUNT * len(followers) / sum(followers.values())
    return max(followers.get(letters, 0) - toxicity.DISCOUNT, 0) / sum(followers.values()) + left * backoff


def test_ratios_are_those_of_plain_kneser_ney_models():
    letters = lambda code: tuple(int(code) >> (5 * back) & 31 for back in range(toxicity.ORDER - 1, -1, -1))
    seen = [Counter(map(letters, toxicity.sequences([text])[0])) for text in (b"the cat sat on the mat", b"the cot sat, the hat sits")]
    codes = np.unique(toxicity.sequences([b"the cat sat on the mat", b"the cot sat, the hat sits"])[0])
    counts = [np.array([of[letters(code)] for code in codes]) for of in seen]
    contexts, ratios = toxicity.log_ratios(codes, *counts)
    grams = set(map(letters, codes))
    for row in range(0, len(contexts), 5):
        for letter in (0, 1, 20):
            whole = (*letters(contexts[row])[1:], letter)
            toxic, ordinary = (plain_probability(whole, of, grams) for of in seen)
            assert ratios[row, letter] == pytest.approx(np.log(toxic / ordinary), abs=1e-5)


def test_toxicity_of_an_empty_table_and_of_repeated_rows(spark):
    rows = made_up_texts(random.Random(2), 30)
    frame = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string, toxic int")
    empty = frame.limit(0)
    for training in (empty, frame):
        model = toxicity.train(training.select("doc_id", "text"), training.select("doc_id", "toxic"))
        assert toxicity.score_documents(empty, model).count() == 0
        scored = toxicity.score_documents(frame, model).collect()
        assert len(scored) == 35 and len(set(scored)) == 30


def test_a_text_scores_alike_whatever_stands_before_it():
    table = np.arange(32**4), np.random.default_rng(0).standard_normal((32**4, 32)).astype(np.float32)
    texts = [b"one two", b"", b"three, four!", b"\xc3\xa9t\xc3\xa9 five"]
    alone = np.concatenate([toxicity.evidence([text], table) for text in texts])
    assert np.allclose(toxicity.evidence(texts, table), alone)


def plain_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_word_statistics_match_a_plain_count(spark):
    rng = random.Random(6)
    texts = ["", None, "a", "\n\n \n", "été | ## été", "x y\nx y\n x y\nx y", "A a A a A a A a"]
    texts += ["".join(rng.choice(["ab", "é", "Q", "$"]) + rng.choice([" ", " ", "\n", ""]) for _ in range(rng.randrange(200))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in cascade.quality_report(frame).collect():
        expected = plain_statistics(texts[row["doc_id"]] or "")
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row["base_failed"] and row["kept"])


def test_the_order_of_rules_does_not_change_the_verdict(spark):
    texts = [b"word " * 80, b" ".join(b"w%d" % i for i in range(80)), b" ".join(b"W%d!!" % i for i in range(80)), b"## " + b"a b c " * 3]
    expected = cascade.verdicts(texts, cascade.RULES)
    assert expected.tolist() == [False, True, False, False]
    for seed in range(20):
        rules = tuple(random.Random(seed).sample(cascade.RULES, len(cascade.RULES)))
        assert (cascade.verdicts(texts, rules) == expected).all()
    rows = [(i, text.decode(), "x") for i, text in enumerate(texts)]
    kept = cascade.passing_documents(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert [tuple(row) for row in kept.collect()] == [rows[1]]


@pytest.mark.parametrize("hot", [0, 3000])
def test_shards_are_even_and_gapless(spark, hot):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(60) + str(i % 900)) for i in range(4000)] + [(5000 + i, "the same text") for i in range(hot)] + [(None, None)]
    placed = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert len(placed) == len(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert sum(sizes.values()) == sum(len(text or "") + 16 for _, text in rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_rates_bring_soft_domains_to_their_targets(spark):
    rng = np.random.default_rng(2)
    chances = rng.dirichlet([0.3, 0.3, 0.3], 500)
    tokens = rng.integers(0, 900, 500)
    rows = spark.createDataFrame([(int(t), [float(x) for x in p]) for t, p in zip(tokens, chances)], "tokens long, posterior array<double>")
    steps = mixing.fit_rates(rows, [0.6, 0.3, 0.1])
    rates = np.array([row["rate"] for row in rows.select(mixing.rate_after(steps).alias("rate")).collect()])
    reached = (chances * (tokens * rates)[:, None]).sum(axis=0) / tokens.sum()
    assert np.allclose(reached, [0.6, 0.3, 0.1], atol=0.002) and rates.min() >= 0


@pytest.mark.parametrize("targets, reachable", [([0.4, 0.3, 0.3], True), ([0.6, 0.4, 0.0], False)])
def test_rates_of_strongly_overlapping_domains(spark, caplog, targets, reachable):
    rng = np.random.default_rng(5)
    chances, tokens = rng.dirichlet([50, 50, 50], 400), rng.integers(1, 900, 400).astype(float)
    rows = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, chances)], "tokens long, posterior array<double>")
    steps = mixing.fit_rates(rows, targets)
    rates = np.array([row["rate"] for row in rows.select(mixing.rate_after(steps).alias("rate")).collect()])
    miss = lambda rate: np.linalg.norm((chances * (tokens * rate)[:, None]).sum(axis=0) / tokens.sum() - targets)
    assert rates.min() >= 0 and rates.max() > 0
    assert miss(rates) < (2e-4 if reachable else miss(np.ones(400)))
    assert ("no rates meet the targets" in caplog.text) != reachable


def test_rates_of_an_empty_table_and_of_missing_values(spark):
    rows = spark.createDataFrame([(None, [0.5, 0.5]), (4, None), (6, [1.0, 0.0]), (2, [0.0, 1.0])], "tokens long, posterior array<double>")
    assert mixing.fit_rates(rows.limit(0), [0.5, 0.5]) == []
    rates = [row["rate"] for row in rows.select(mixing.rate_after(mixing.fit_rates(rows, [0.5, 0.5])).alias("rate")).collect()]
    assert rates[2:] == pytest.approx([4 / 6, 2.0])


def test_domains_are_told_from_text_and_other_columns_stay(spark):
    english, german = "we saw the end of the road and went to the sea ", "wir sahen den Weg und die Stadt der Leute "
    rows = [(i, (english if i % 2 else german) * (1 + i % 5), "en" if i % 2 else "de") for i in range(60)] + [(99, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    scored = mixing.domain_posteriors(frame.withColumn("_text", F.lit(1)), frame, ["en", "de", "none"]).collect()
    assert len(scored) == 61 and scored[0]["_text"] == 1
    for row in scored:
        if row["domain"]:
            assert row["posterior"][0 if row["domain"] == "en" else 1] > 0.8
            assert row["tokens"] == (1 + row["doc_id"] % 5) * (12 if row["domain"] == "en" else 9)
        assert abs(sum(row["posterior"]) - 1) < 1e-6


def test_word_count_takes_every_ascii_space_and_no_other(spark):
    texts = ["", " ", "one", " one\t\n two\r\n\r\nthree ", "a\x0bb\x0cc", "no break", "\x01 \x00", "  \n\n\n  ", "é è   ç"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    found = [row[0] for row in frame.select(mixing.word_count(F.col("text"))).collect()]
    assert found == [len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in texts]
