import os
import random
import re
import tracemalloc
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pingwise.llm import source_audit
from tests.compare import assert_same_rows


def reference_sql() -> str:
    with open(os.path.join(os.path.dirname(source_audit.__file__), "source_audit.sql"), encoding="utf-8") as f:
        return f.read()


def test_packed_counts_equal_counting_one_by_one():
    rng = random.Random(1)
    # texts invented for the test: terms of every length around the packed words' borders
    terms = ["A", "ab", "seventh", "eightabc", "ninecafés", "ß" * 4, "x" * 15, "y" * 16, "Z" * 17, "é" * 12, "w" * 33, "w" * 300, "漢字"]
    texts = ["".join(rng.choice(terms) + rng.choice(" 1_\n@[`{\x7f") for _ in range(rng.randrange(9))) for _ in range(400)] + ["", "end", "Start"]
    group = np.sort(np.array([rng.randrange(3) for _ in texts]))
    want, want_docs = Counter(), Counter()
    for g, t in zip(group.tolist(), texts):
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), t))
        want.update((g, w) for w in found)
        want_docs.update((g, w) for w in set(found))
    groups, words, n, docs = source_audit.count_terms(pa.array(texts), group)
    keys = list(zip(groups.tolist(), words.to_pylist()))
    assert dict(zip(keys, n.tolist())) == want and dict(zip(keys, docs.tolist())) == want_docs and len(keys) == len(want)


@pytest.mark.parametrize("block_rows", [source_audit.BLOCK_ROWS, 50])
def test_equals_reference_sql(spark, sf0001, monkeypatch, block_rows):
    monkeypatch.setattr(source_audit, "BLOCK_ROWS", block_rows)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    con = duckdb.connect()
    documents = docs.select("lang", "source", "text").toPandas()
    odd = [(None, None, None), ("en", "only digits", "1 2 3"), ("xx", "a", "few words"), ("xx", "b", ""), ("en", None, "the " * 500)]
    odd += [("de", "same", "Straße " + "z" * 40)] * 12
    documents = pd.concat([documents, pd.DataFrame(odd, columns=documents.columns)])
    con.register("documents", documents)
    extra = spark.createDataFrame(odd, "lang string, source string, text string")
    got = source_audit.audit_sources(docs.select("lang", "source", "text").union(extra).repartition(5))
    assert_same_rows(got.collect(), con.execute(reference_sql()).fetchall())


def test_counting_a_large_batch_takes_little_memory(no_docs, monkeypatch):
    steps, kind = [], type(no_docs)
    send = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda self, run, schema: steps.append(run) or send(self, run, schema))
    source_audit.term_counts(no_docs, source="extra")
    # 16 MB of words invented for the test
    texts = ["".join(f"w{chr(97 + k % 26)}{chr(97 + j % 26)} " for j in range(500)) for k in range(8000)]
    batch = pa.RecordBatch.from_arrays([pa.array([v] * len(texts)) for v in ("en", "web")] + [pa.array(texts)], names=["lang", "source", "text"])
    tracemalloc.start()
    total = sum(sum(found.column(3).to_pylist()) for found in steps[0](iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 500 * len(texts) and most < 200e6


def test_odd_documents_and_an_empty_table(odd_docs, no_docs):
    got = source_audit.audit_sources(odd_docs, source="extra", min_documents=1).collect()
    assert {r["lang"] for r in got} == {"", "en"}
    assert source_audit.audit_sources(no_docs, source="extra").count() == 0
