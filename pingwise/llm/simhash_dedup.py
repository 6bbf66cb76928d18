"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``d`` differing bits agree in at least one of ``d + 1`` blocks of bits. Each
block value is one upper node of the index and one unit of work. Inside it fingerprints
are sorted by Gray rank, so neighbours share many bits, and runs of neighbours form nodes that
hold the bits all their members share. Two nodes whose shared bits differ in more than ``d`` places
hold no near pair, so whole groups are left out at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwise.llm.batches import add_columns
from pingwise.operators.components import connected_components
from pingwise.session import store_rows

#: Members of a node; a node pair opens into the square of it.
FAN_OUT = 8
#: Node pairs opened at a time.
_PAIRS = 1 << 15
_STRIDE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64 bits, each set where over half of the shingles' hashes (XXH64, seed 42) have it set.

    Words are split at ASCII white space and A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _STRIDE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:at + _STRIDE], ends[at:at + _STRIDE])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while not np.array_equal(up, at):
        at, up = up, parent[up]
    return at


def _link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair; a parent never comes after its child."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)


def near_groups(codes: np.ndarray, block: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``codes`` in Gray order, and for each the position of its group's first member.

    Two codes fall in one group if a chain of codes leads from one to the other, each equal to the next in the bits of
    the mask ``block`` and within ``distance`` bits of it.
    """
    block = np.uint64(block)
    first = np.lexsort((gray_rank(codes & ~block), codes & block))
    codes = codes[first]
    levels = [(codes, codes)]  # bits set in all members, and in any
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], at), np.bitwise_or.reduceat(levels[-1][1], at)))
    parent = np.arange(len(codes))

    def near(all_bits, any_bits, a, b):
        apart = (all_bits[a] & ~any_bits[b]) | (all_bits[b] & ~any_bits[a])  # shared within each node, different between them
        return (np.bitwise_count(apart) <= distance) & (apart & block == 0)

    # Gray neighbours first: most groups are found here, and their inner pairs need no visit
    at = np.arange(len(codes) - 1)
    at = at[near(codes, codes, at, at + 1)]
    _link(parent, at, at + 1)
    group = _roots(parent, np.arange(len(codes)))
    spans = [(group, group)]
    for _ in levels[1:]:
        at = np.arange(0, len(spans[-1][0]), FAN_OUT)
        spans.append((np.minimum.reduceat(spans[-1][0], at), np.maximum.reduceat(spans[-1][1], at)))
    top = len(levels) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))] if top else []
    inner = np.arange(FAN_OUT)
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _PAIRS:
            waiting.append((level, a[_PAIRS:], b[_PAIRS:]))
            a, b = a[:_PAIRS], b[:_PAIRS]
        level -= 1
        size = len(levels[level][0])
        a = np.broadcast_to((a[:, None] * FAN_OUT + inner)[:, :, None], (len(a), FAN_OUT, FAN_OUT)).ravel()
        b = np.broadcast_to((b[:, None] * FAN_OUT + inner)[:, None, :], (len(b), FAN_OUT, FAN_OUT)).ravel()
        fits = (a <= b) & (b < size) if level else (a < b) & (b < size)
        a, b = a[fits], b[fits]
        low, high = spans[level]
        open_ = near(*levels[level], a, b) & ~((low[a] == high[b]) & (high[a] == low[b]))
        a, b = a[open_], b[open_]
        if level and len(a):
            waiting.append((level, a, b))
        elif len(a):
            _link(parent, a, b)
    return codes, _roots(parent, np.arange(len(codes)))


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Put ``fingerprint``, 64 bits as a signed long, in place of the text; an existing column of the name is replaced."""
    def make(texts):
        return [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64).tolist()]
    return add_columns(docs, text, "fingerprint long", make, keep=False)


def link_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that join all fingerprints of ``codes`` within ``distance`` bits, directly or in a chain."""
    edges = np.linspace(0, 64, distance + 2).round().astype(int).tolist()
    masks = [(1 << stop) - (1 << start) for start, stop in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def run(batches):
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not held:
            return
        blocks, values = (np.concatenate(x) for x in zip(*held))
        for k, mask in enumerate(masks):
            ordered, group = near_groups(values[blocks == k].astype(np.int64).view(np.uint64), mask, distance)
            at = np.flatnonzero(group != np.arange(len(group)))
            ordered = ordered.view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": ordered[at], "b": ordered[group[at]]})

    block = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(m).alias("key"))
                                for k, m in enumerate(signed))))
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = codes.select("fingerprint", block.alias("u")).select("u.k", "u.key", "fingerprint").repartition(parts, "k", "key")
    return spread.select("k", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    distance: int = 4) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every document.

    Documents link if their fingerprints differ in at most ``distance`` bits. ``component_id`` is the
    smallest id that links lead to. Null and wordless texts have fingerprint 0 and link like any other; null
    ids are never a component's id, unless it has no other. Copies share a fingerprint and are one node of the graph.
    """
    marked = store_rows(add_fingerprints(docs.select(id_col, text), text, shingle_words).select(id_col, "fingerprint"), "fingerprints")
    codes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    stars = connected_components(link_fingerprints(codes, distance))
    rooted = (codes.join(stars, codes["fingerprint"] == stars["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
