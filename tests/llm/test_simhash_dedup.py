"""Fingerprints follow their definition, and groups equal a full comparison."""

import numpy as np
import xxhash

from pingwise.llm import simhash_dedup as s
from pingwise.operators.components import connected_components


def groups_by_brute_force(codes, distance):
    group = {c: c for c in codes}
    todo = list(codes)
    for c in sorted(codes):
        if group[c] != c:
            continue
        stack = [c]
        while stack:
            x = stack.pop()
            for y in todo:
                if group[y] > c and (x ^ y).bit_count() <= distance:
                    group[y] = c
                    stack.append(y)
    return group


def near_codes(n):
    rng = np.random.default_rng(8)
    codes = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, n, dtype=np.uint64)
    noisy = codes[rng.integers(0, n // 20, 3 * n)]
    for _ in range(5):
        noisy = noisy ^ (np.uint64(1) << rng.integers(0, 64, len(noisy), dtype=np.uint64))
    return np.unique(np.concatenate([codes, noisy]))


def test_groups_equal_brute_force(spark):
    codes = near_codes(400)
    want = groups_by_brute_force([int(c) for c in codes], 4)
    df = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    stars = {r["node"]: r["root"] for r in connected_components(s.link_fingerprints(df, 4)).collect()}
    got = {}
    for c in codes.view(np.int64).tolist():
        got.setdefault(stars.get(c, c), set()).add(c % (1 << 64))
    expected = {}
    for c, g in want.items():
        expected.setdefault(g, set()).add(c)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id * 7 % 301 as a", "(id + 1) * 7 % 301 as b")
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_odd_documents(odd_docs, no_docs):
    rows = s.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    codes = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert codes[0] == codes[1] == codes[2] == 0 and codes[5] == codes[6]
    h = [xxhash.xxh64_intdigest(x, 42) for x in (b"the cat sat on", b"cat sat on the", b"sat on the mat")]
    assert codes[5] % (1 << 64) == sum(1 << k for k in range(64) if sum(x >> k & 1 for x in h) > 1.5)
    assert codes[4] % (1 << 64) == xxhash.xxh64_intdigest(b"one", 42)
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2, 3)} == {0}
    assert s.near_duplicates(no_docs).count() == 0
