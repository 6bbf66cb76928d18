"""Removing passages that occur more than once in a corpus, exactly to the byte.

Texts are cut into runs of window starts at places that their content chooses, so equal windows fall in runs of equal
hash. A run whose hash occurs once in the corpus holds no repeated window. The others travel with their
bytes to one task per hash. There a suffix array brings equal windows together: suffixes smaller than their
successors are sorted directly, the order of all others follows from a scan over the buckets
of first bytes, and neighbours that share a window's length are repeats.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.llm.batches import without
from pingwise.session import store_rows

#: Bytes of one suffix array, unless a single hash has more.
BLOCK_BYTES = 1 << 20

#: Bytes hashed at each place; a power of two.
GRAM = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes at each position, built by doubling."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _FACTOR
    size, factor = 1, np.array([_FACTOR])
    while size < GRAM:
        h = h[:-size] * factor + h[size:]
        h ^= h >> np.uint64(29)
        size, factor = 2 * size, factor * factor * _FACTOR
    return h


def _sliding(f, x: np.ndarray, width: int) -> np.ndarray:
    """``f`` (a minimum or maximum) of each run of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = f(x[:-size], x[size:])
        size *= 2
    return f(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def runs_of_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hash, start, stop, places``: runs of neighbouring window starts whose windows have the same smallest gram hash.

    ``places`` says how often that hash is the smallest somewhere in the text, noted at its first run and 0 at others.
    """
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    h = gram_hashes(data)
    width = length - GRAM + 1
    least = _sliding(np.minimum, h, width)
    change = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    edge = np.zeros(width - 1, np.uint64)
    smallest = h[h == _sliding(np.maximum, np.concatenate([edge, least, edge]), width)]
    hashes, counts = np.unique(smallest, return_counts=True)
    places = np.zeros(len(change), np.int64)
    _, first = np.unique(least[change], return_index=True)
    places[first] = counts[np.searchsorted(hashes, least[change][first])]
    return least[change], change, np.append(change[1:], len(least)), places


def suffix_order(data: bytes, length: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``length`` bytes; equal ones in any order."""
    x = np.frombuffer(data, np.uint8)
    n = len(x)
    run_end = np.append(np.flatnonzero(x[1:] != x[:-1]), n - 1)
    run = np.searchsorted(run_end, np.arange(n))
    follower = np.append(x[run_end[:-1] + 1], np.uint8(0))[run]
    smaller = np.flatnonzero((follower > x) & (run_end[run] < n - 1))  # than its successor
    # first stage: these are sorted directly, one bucket of two first bytes at a time
    pair = x[smaller].astype(np.int64) << 8 | x[smaller + 1]
    by_pair = smaller[np.argsort(pair, kind="stable")]
    borders = np.cumsum(np.bincount(pair, minlength=1 << 16))
    direct: dict[int, list] = defaultdict(list)
    for p in np.unique(pair).tolist():
        bucket = by_pair[borders[p - 1] if p else 0:borders[p]].tolist()
        bucket.sort(key=lambda i: data[i:i + length])
        direct[p >> 8].append(bucket)
    # second stage: a suffix larger than its successor follows it, in the order of the successors
    induced: dict[int, list] = defaultdict(list)
    induced[int(x[-1])].append(np.array([n - 1]))
    order = []
    for c in np.unique(x).tolist():
        layer, found = np.concatenate(induced.pop(c, [np.empty(0, np.int64)])), []
        while len(layer):  # within a run of one byte each suffix follows the next
            found.append(layer)
            layer = layer[layer > 0] - 1
            layer = layer[x[layer] == c]
        bucket = np.concatenate([*found, *(np.array(b, np.int64) for b in direct.pop(c, []))] or [np.empty(0, np.int64)])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[x[before] > c]
        before = before[np.argsort(x[before], kind="stable")]
        kinds, at = np.unique(x[before], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(before, at[1:])):
            induced[kind].append(part)
    return np.concatenate(order)


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the window at each start occurs again, in any piece."""
    data = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    whole = np.ones(len(data), bool)  # starts whose window lies inside one piece
    for end in ends.tolist():
        whole[max(0, end - length + 1):end] = False
    order = suffix_order(data, length)
    order = order[whole[order]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    same = np.zeros(len(order) + 1, bool)
    for at in range(1, len(order), 4096):
        a, b = order[at - 1:at + 4095], order[at:at + 4096]
        same[at:at + len(b)] = (windows[a[:len(b)]] == windows[b]).all(axis=1)
    found = np.zeros(len(data), bool)
    found[order] = same[:-1] | same[1:]
    return [found[end - size:end - length + 1] for end, size in zip(ends.tolist(), sizes.tolist())]


def _spans(found: np.ndarray) -> list[tuple[int, int]]:
    """First and last start of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


class _Pieces:
    """Pieces by content: equal ones are held once, with every place where they begin."""

    def __init__(self):
        self.places: dict[tuple[int, bytes], dict] = {}
        self.again: set = set()

    def add(self, hash_: int, piece: bytes, key, start: int, again: bool) -> None:
        places = self.places.setdefault((hash_, piece), {})
        if again or places:  # also where a copy of the same text comes again
            self.again.add((hash_, piece))
        places[key, start] = None


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key, spans``: the byte ranges of each text that repeated windows of ``length`` bytes cover, unmerged.

    ``texts`` has the columns ``key`` (a value per text) and ``text``, a row per document.
    """
    def mark(batches):
        for batch in batches:
            keys, hashes, counts = [], [], []
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                h, _, _, places = runs_of_windows(np.frombuffer(text.encode(), np.uint8), length)
                h, places = h[places > 0].view(np.int64), places[places > 0]
                keys += [key] * len(h)
                hashes.append(h)
                counts.append(places)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "hash": np.concatenate([np.empty(0, np.int64), *hashes]),
                                              "n": np.concatenate([np.empty(0, np.int64), *counts])})

    def cut(batches):
        held, size = _Pieces(), 0

        def out():
            rows = defaultdict(list)
            for (h, piece), places in held.places.items():
                again = (h, piece) in held.again
                for k, (key, start) in enumerate(places):  # one copy speaks for all; the others are known to be repeated
                    for name, value in zip(("hash", "piece", "key", "start", "windows", "again"),
                                           (h, None if k else piece, key, start, len(piece) - length + 1, again)):
                        rows[name].append(value)
            if rows:
                yield from pa.Table.from_pydict(dict(rows), schema=pa.schema(
                    [("hash", pa.int64()), ("piece", pa.binary()), ("key", pa.binary()), ("start", pa.int64()), ("windows", pa.int64()),
                     ("again", pa.bool_())])).to_batches(max_chunksize=10_000)

        for batch in batches:
            for key, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                h, start, stop, _ = runs_of_windows(np.frombuffer(data, np.uint8), length)
                h = h.view(np.int64)
                for i in np.flatnonzero(np.isin(h, wanted)).tolist():
                    held.add(int(h[i]), data[start[i]:stop[i] + length - 1], key, int(start[i]), False)
                    size += int(stop[i] - start[i]) + length
            if size > 64 * BLOCK_BYTES:
                yield from out()
                held, size = _Pieces(), 0
        yield from out()

    def compare(batches):
        groups: dict[int, _Pieces] = defaultdict(_Pieces)
        for batch in batches:
            for h, piece, key, start, again in zip(*(c.to_pylist() for c in batch.columns)):
                groups[h].add(h, piece, key, start, again)
        block: list = []
        size = 0

        def out():
            keys, first, last = [], [], []
            pieces = [p for g in block for _, p in g.places]
            for (name, places, again), found in zip(((n, p, n in g.again) for g in block for n, p in g.places.items()),
                                                    repeated_windows(pieces, length) if pieces else []):
                for a, b in [(0, len(found) - 1)] if again else _spans(found):
                    for key, start in places:
                        keys.append(key)
                        first.append(start + a)
                        last.append(start + b + length)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "first": pa.array(first, pa.int64()), "last": pa.array(last, pa.int64())})

        while groups:
            _, group = groups.popitem()
            block.append(group)
            size += sum(len(p) for _, p in group.places)
            if size > BLOCK_BYTES:
                yield from out()
                block.clear()
                size = 0
        yield from out()

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = store_rows(texts.select("key", "text").mapInArrow(mark, "key binary, hash long, n long"), "marks")
    often = marks.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1").select("hash")
    wanted = marks.join(often, "hash").groupBy("key").agg(F.collect_set("hash").alias("wanted"))  # at most a text's own runs
    cuts = store_rows(texts.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        cut, "hash long, piece binary, key binary, start long, windows long, again boolean"), "pieces")
    known = cuts.filter("piece is null").select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + length).alias("last"))
    found = (cuts.filter("piece is not null").select("hash", "piece", "key", "start", "again").repartition(parts, "hash")
             .mapInArrow(compare, "key binary, first long, last long"))
    return known.union(found).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))  # at most a text's own


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """The other columns of ``docs`` with ``kept`` (the bytes that remain), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere in the corpus, in the same text or another;
    no copy is spared. A null text counts as empty. A cut can fall inside a character. Existing columns of the
    new names are replaced.
    """
    new = "kept binary, n_bytes long, n_removed long, n_spans long"
    others = without(docs, [text, "kept", "n_bytes", "n_removed", "n_spans"]).columns
    texts = docs.select(text_key(text).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.struct(*(docs[f"`{c}`"] for c in others)).alias("others"))
    schema = T.StructType([texts.schema["others"], *T.StructType.fromDDL(new).fields])

    def clean(batches):
        for batch in batches:
            out = []
            for text_, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text_.encode()
                kept, at, runs = [], 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in spans or []):
                    if first > at or not runs:
                        kept.append(data[at:first])
                        runs += 1
                    at = max(at, last)
                kept.append(data[at:])
                kept = b"".join(kept)
                out.append((kept, len(data), len(data) - len(kept), runs))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    spanned = texts.join(repeated_spans(texts, length), "key", "left").select("others", "text", "spans")
    return spanned.mapInArrow(clean, schema).select("others.*", *schema.names[1:])


def text_key(text: str = "text"):
    """A digest that tells texts apart; null is like empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
