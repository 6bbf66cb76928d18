"""Texts in their own order score above the same words shuffled."""

import math
import random

from pyspark.sql import functions as F

from pingwise.llm import jobs, lm_scoring


def test_word_order_matters(spark):
    """Invented sentences with a fixed order of word kinds."""
    draw = random.Random(4)
    kinds = [["the", "a"], ["red", "old", "big"], ["cat", "dog", "cow"], ["sees", "eats"], ["the", "a"], ["fish", "bone"], ["."]]
    texts = [[draw.choice(k) for _ in range(8) for k in kinds] for _ in range(600)]
    mixed = [draw.sample(t, len(t)) for t in texts[:100]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string").repartition(2)
    words = lm_scoring.count_words(docs)
    assert set(words) == {w for k in kinds for w in k}
    weights = lm_scoring.train_network(lm_scoring.classify_words(docs, words))
    both = docs.filter("id < 100").union(spark.createDataFrame([(1000 + i, " ".join(t)) for i, t in enumerate(mixed)], docs.schema))
    got = {r["id"]: r for r in lm_scoring.score_documents(lm_scoring.classify_words(both, words), weights).collect()}
    assert sum(got[i]["log_likelihood"] > got[1000 + i]["log_likelihood"] for i in range(100)) >= 99
    assert all(r["n_tokens"] == 56 for r in got.values())


def test_rare_words_have_probabilities_of_their_own(spark):
    """Invented words, more than have a class of their own; two rare ones share an ending, and one is ten times as frequent."""
    common = " ".join(f"w{i}" for i in range(lm_scoring.WORDS)) + " "
    texts = [common * 20, "often " * 10, "soften"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    classed = lm_scoring.classify_words(docs)
    got = {r["id"]: r for r in classed.collect()}
    assert got[1]["word_classes"][:2] == got[2]["word_classes"]
    assert [round(got[i]["log_shares"], 9) for i in range(3)] == [0, round(10 * math.log(10 / 11), 9), round(math.log(1 / 11), 9)]
    weights = lm_scoring.WindowNetwork().weights
    pair = spark.createDataFrame([(0, common * 20), (1, "often"), (2, "soften"), (3, "often " * 9)], docs.schema)
    scores = {r["id"]: r["log_likelihood"] for r in lm_scoring.score_documents(lm_scoring.classify_words(pair), weights).collect()}
    assert math.isclose(scores[1] - scores[2], math.log(10), rel_tol=1e-6)


def test_odd_documents(odd_docs, no_docs):
    classed = lm_scoring.classify_words(odd_docs, lm_scoring.count_words(odd_docs))
    rows = lm_scoring.score_documents(classed, lm_scoring.train_network(classed)).collect()
    assert len(rows) == odd_docs.count()
    assert all((r["n_tokens"] == 0) == (r["per_token"] is None) and r["log_likelihood"] <= 0 for r in rows)
    nothing = lm_scoring.classify_words(no_docs, [])
    assert lm_scoring.score_documents(nothing, lm_scoring.train_network(nothing)).count() == 0
