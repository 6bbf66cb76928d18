"""Removed bytes equal a full comparison of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pingwise.llm import jobs
from pingwise.llm import suffix_dedup as s


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, np.int8)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def test_suffix_order_sorts():
    draw = random.Random(2)
    for size in (1, 2, 9, 400):
        for letters in ("a", "ab", "abcdef"):
            data = "".join(draw.choices(letters, k=size)).encode()
            order = s.suffix_order(data, 50).tolist()
            assert sorted(order) == list(range(size))
            assert [data[i:i + 50] for i in order] == sorted(data[i:i + 50] for i in range(size))


def test_equals_brute_force(spark):
    draw = random.Random(3)
    text = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared = [text(n) for n in (39, 50, 64, 150, 400)]
    texts = [text(draw.randint(0, 90)) + draw.choice(shared)[draw.randint(0, 20):] + text(draw.randint(0, 90)) for _ in range(150)]
    texts += [None, "", "x" * 700, "xyz" * 90, "pq" * 20, texts[0], texts[0], shared[4], shared[4][:-1] + "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = s.remove_repeats(docs, length=40).orderBy("doc_id").select(
        "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert [tuple(r) for r in got] == brute(texts, 40)


def test_stored_and_odd_documents(spark, sf0001, odd_docs, no_docs):
    docs = jobs._documents(spark, sf0001, "doc_id", "text").orderBy("doc_id").collect()
    got = jobs.without_repeated_passages(spark, sf0001).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute([d["text"] for d in docs], 400)
    assert s.remove_repeats(odd_docs).count() == odd_docs.count()
    assert s.remove_repeats(no_docs).count() == 0
