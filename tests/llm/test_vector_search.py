"""Results equal a full comparison, with ties, copies and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from pingwise.llm.vector_search import exact_top_k, quantize


def brute(rows, queries, k):
    want = []
    for q in queries:
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return want


def test_equals_brute_force_over_several_blocks(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(700, 6)), np.tile(rng.normal(size=6), (300, 1)), np.zeros((20, 6))])
    df = quantize(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, e array<double>"), "vec_id", "e")
    rows = dict(enumerate(np.floor(x * 1024).astype(int)))
    got = exact_top_k(df.filter(F.col("id") % 100 == 0), df, 10, block_rows=300).collect()
    assert sorted(map(tuple, got)) == brute(rows, range(0, len(x), 100), 10)


def test_unusable_vectors_take_no_part(spark):
    bad = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [bad[0], 1.0]), (4, [bad[1], 1.0]), (5, [1.0]), (6, [-0.1, 0.5]), (100, [])]
    df = quantize(spark.createDataFrame(rows, "vec_id long, e array<double>"), "vec_id", "e")
    got = exact_top_k(df.filter(F.col("id") % 100 == 0), df).collect()
    assert [tuple(r) for r in got] == [(0, 1, 6, -103 * 1024 + 512 * 2048)]
    assert exact_top_k(df.limit(0), df).count() == 0 and exact_top_k(df, df.limit(0)).count() == 0
