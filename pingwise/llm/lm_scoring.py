"""Scoring documents by masked pseudo-likelihood.

A small network predicts each word's class from the two words on either side. A word's probability is that of
its class times the word's share of the class in the whole corpus. A document's score is the sum of the
log-probabilities of every word in turn. Tasks train copies of the network on their own documents, and the
copies are averaged after each round.

Word counts grow with the corpus, so they stay in stored tables. Documents are taken in blocks that number their own words,
and each block meets the classes and shares of just those words.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.llm.batches import add_columns, without
from pingwise.session import store_rows

#: Most frequent words with a class of their own; other words share classes by their ending.
WORDS, ENDINGS = 448, 64
CLASSES = WORDS + ENDINGS
#: Neighbouring classes form a group. The network predicts a word's group, then its class within the group.
GROUP = 32
GROUPS = CLASSES // GROUP
#: Words seen on either side.
SIDE = 2
_INNER, _HIDDEN = 16, 32
_SHAPES = {"embed": (CLASSES + 1, _INNER), "inner": (2 * SIDE * _INNER, _HIDDEN), "inner_bias": (_HIDDEN,),
           "groups": (_HIDDEN, GROUPS), "groups_bias": (GROUPS,), "members": (GROUPS, _HIDDEN, GROUP), "members_bias": (GROUPS, GROUP)}
#: Each round's training targets are every ``ROUNDS``-th word from its own offset, so each word is a target once.
ROUNDS = 2
_BATCH, _RATE = 2048, 0.05
#: Words scored at a time.
_SCORED = 8192
#: Words after which a block of documents ends.
_BLOCK = 1 << 21
_NEAR = [k for k in range(-SIDE, SIDE + 1) if k]
_word = re.compile(r"\w+|[^\w\s]+")


def _number_words(docs: DataFrame, text: str) -> DataFrame:
    """``others`` (the other columns), ``block`` and ``numbers``, 32 bits for each word; stored.

    A number is a place in the block's ``words``, which its first row holds together with their ``counts``. All lower halves of a
    text's numbers come first, then all upper halves, which are mostly 0 and take little room.
    """
    def make(texts):
        blocks, numbers, words, counts = [], [], [], []
        while len(blocks) < len(texts):
            places, held, size = defaultdict(itertools.count().__next__), [], 0
            for t in itertools.islice(texts, len(blocks), None):
                held.append(np.fromiter(map(places.__getitem__, _word.findall((t or "").lower())), np.uint32))
                size += len(held[-1])
                if size >= _BLOCK:
                    break
            rest = [None] * (len(held) - 1)
            blocks += [uuid.uuid4().int >> 65] * len(held)
            numbers += [h.astype(np.uint16).tobytes() + (h >> 16).astype(np.uint16).tobytes() for h in held]
            words += [list(places), *rest]
            counts += [np.bincount(np.concatenate(held), minlength=len(places)), *rest]
        return [blocks, numbers, words, counts]

    others = F.struct(*(docs[f"`{c}`"] for c in without(docs, [text, "word_classes", "log_shares"]).columns))
    return store_rows(add_columns(docs.select(others.alias("others"), F.col(f"`{text}`").alias("text")), "text",
                                  "block long, numbers binary, words array<string>, counts array<long>", make).drop("text"), "numbered")


def _block_words(numbered: DataFrame) -> DataFrame:
    """``block, number, word, n``: each block's words."""
    return (numbered.filter("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "of"))
            .select("block", "number", F.col("of.words").alias("word"), F.col("of.counts").alias("n")))


def _sum_counts(numbered: DataFrame) -> DataFrame:
    return store_rows(_block_words(numbered).groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def _most_frequent(counts: DataFrame) -> list[str]:
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()]


def count_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The ``WORDS`` most frequent words of all documents; ties go to the smaller word."""
    return _most_frequent(_sum_counts(_number_words(docs, text)))


def _class_of_each(counts: DataFrame, words: list[str]) -> DataFrame:
    """``counts`` with ``class``."""
    own = counts.sparkSession.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, own int")
    ending = WORDS + F.crc32(F.right("word", F.lit(2))) % ENDINGS
    return counts.join(F.broadcast(own), "word", "left").select("word", "n", F.coalesce("own", ending).cast("int").alias("class"))


def classify_words(docs: DataFrame, words: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``word_classes``, 16 bits for each word, and ``log_shares`` in place of the text. A null text has no words.

    ``words`` have classes of their own, by default the most frequent ones of ``docs``. Any other word's class comes from its
    last two characters. ``log_shares`` sums the logarithms of the words' shares of their classes, counted over all of ``docs``.
    """
    numbered = _number_words(docs, text)
    counts = _sum_counts(numbered)
    classed = _class_of_each(counts, _most_frequent(counts) if words is None else words)
    sizes = np.ones(CLASSES)
    for row in classed.groupBy("class").agg(F.sum("n").alias("size")).collect():
        sizes[row["class"]] = row["size"]
    schema = T.StructType([numbered.schema["others"], *T.StructType.fromDDL("word_classes binary, log_shares double").fields])

    def look_up(rows, known):
        places = known["number"].to_numpy()
        classes, logs = np.empty(len(places), np.uint16), np.empty(len(places))
        classes[places] = known["class"].to_numpy()
        logs[places] = known["n"].to_numpy()
        logs = np.log(logs / sizes[classes])
        halves = (np.frombuffer(n, np.uint16).reshape(2, -1) for n in rows["numbers"].to_pylist())
        numbers = [low + (high.astype(np.uint32) << 16) for low, high in halves]
        return pa.table({"others": rows["others"], "word_classes": pa.array([classes[n].tobytes() for n in numbers], pa.binary()),
                         "log_shares": pa.array([logs[n].sum() for n in numbers], pa.float64())})

    known = _block_words(numbered).select("block", "number", "word").join(classed, "word").select(F.col("block").alias("of"), "number", "class", "n")
    found = numbered.select("block", "others", "numbers").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(look_up, schema)
    return found.select("others.*", "word_classes", "log_shares")


def _line_up(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' classes in one array with gaps between texts; each text's first position and size."""
    gap = np.full(SIDE, CLASSES, np.uint16).tobytes()
    sizes = np.array([len(t) // 2 for t in texts], np.int64)
    return np.frombuffer(gap + gap.join(texts) + gap, np.uint16), SIDE + np.cumsum(sizes + SIDE) - sizes - SIDE, sizes


def _softmax(z: np.ndarray) -> np.ndarray:
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


def _log_softmax_at(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of each row's softmax at one column."""
    z -= z.max(axis=1, keepdims=True)
    own = z[np.arange(len(z)), chosen]
    return own - np.log(np.exp(z, out=z).sum(axis=1))


def _by_group(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts positions by their word's group, and where each group that occurs then lies."""
    groups = ids[at] // GROUP
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return np.argsort(groups, kind="stable"), [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


class WindowNetwork:
    """Two layers over the neighbours' embeddings, in single precision."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            rng = np.random.default_rng(1)
            weights = np.concatenate([rng.normal(0, 0.1, s).ravel() * (not n.endswith("bias")) for n, s in _SHAPES.items()])
        self.weights = weights.astype(np.float32)
        self.parts, at = {}, 0
        for name, shape in _SHAPES.items():
            self.parts[name] = self.weights[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        self.squares = np.full(len(self.weights), 1e-6, np.float32)

    def log_probabilities(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the word at each position, given its neighbours."""
        p, logs = self.parts, np.empty(len(at), np.float32)
        adds = [p["embed"] @ part for part in np.split(p["inner"], 2 * SIDE)]  # what a class adds to the inner layer from each place
        for k in range(0, len(at), _SCORED):
            here = at[k:k + _SCORED]
            order, groups = _by_group(ids, here)
            here = here[order]
            h = np.tanh(sum((add.take(ids[here + step], axis=0) for add, step in zip(adds, _NEAR)), p["inner_bias"]))
            own = ids[here]
            found = _log_softmax_at(h @ p["groups"] + p["groups_bias"], own // GROUP)
            for g, rows in groups:
                found[rows] += _log_softmax_at(h[rows] @ p["members"][g] + p["members_bias"][g], own[rows] % GROUP)
            logs[k + order] = found
        return logs

    def train(self, ids: np.ndarray, at: np.ndarray) -> None:
        """One step downhill, each weight by its own pace."""
        p = self.parts
        order, groups = _by_group(ids, at)
        at = at[order]
        around = ids[at[:, None] + _NEAR]
        x = p["embed"].take(around, axis=0).reshape(len(at), -1)
        h = np.tanh(x @ p["inner"] + p["inner_bias"])
        own = ids[at]
        z = _softmax(h @ p["groups"] + p["groups_bias"])
        z[np.arange(len(at)), own // GROUP] -= 1
        z /= len(at)
        back = z @ p["groups"].T
        members, members_bias = np.zeros_like(p["members"]), np.zeros_like(p["members_bias"])
        for g, rows in groups:
            y = _softmax(h[rows] @ p["members"][g] + p["members_bias"][g])
            y[np.arange(len(y)), own[rows] % GROUP] -= 1
            y /= len(at)
            back[rows] += y @ p["members"][g].T
            members[g], members_bias[g] = h[rows].T @ y, y.sum(axis=0)
        back *= 1 - h * h
        embed = np.zeros_like(p["embed"])
        order = np.argsort(around, axis=None, kind="stable")
        sorted_ = around.ravel()[order]
        first = np.flatnonzero(np.append(True, sorted_[1:] != sorted_[:-1]))
        embed[sorted_[first]] = np.add.reduceat((back @ p["inner"].T).reshape(-1, _INNER).take(order, axis=0), first)
        slope = np.concatenate([g.ravel() for g in (embed, x.T @ back, back.sum(axis=0), h.T @ z, z.sum(axis=0), members, members_bias)])
        self.squares += slope * slope
        self.weights -= _RATE * slope / np.sqrt(self.squares)


def train_network(classed: DataFrame) -> np.ndarray:
    """Weights trained on every word of ``classify_words``. The driver sees only the average, whose size is fixed."""
    weights = WindowNetwork().weights
    for round_ in range(ROUNDS):
        def run(batches, start=weights, shift=round_):
            network, seen = WindowNetwork(start), 0
            for batch in batches:
                ids, _, _ = _line_up(batch.column(0).to_pylist())
                at = np.flatnonzero(ids != CLASSES)[shift::ROUNDS]
                at = np.random.default_rng(2).permutation(at)
                for k in range(0, len(at), _BATCH):
                    network.train(ids, at[k:k + _BATCH])
                seen += len(at)
            if seen:
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(start)), "w": network.weights * np.float64(seen), "n": np.full(len(start), seen)})

        sums = classed.select("word_classes").mapInArrow(run, "i long, w double, n long").groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w"))
        rows = sums.toPandas()
        if len(rows):
            weights = rows.sort_values("i")["w"].to_numpy(np.float32)
    return weights


def score_documents(classed: DataFrame, weights: np.ndarray) -> DataFrame:
    """The other columns of ``classify_words`` with ``n_tokens``, ``log_likelihood`` (summed over all words) and ``per_token``.

    Without words these are 0, 0 and null.
    """
    def make(texts):
        ids, starts, sizes = _line_up(texts)
        at, logs = np.flatnonzero(ids != CLASSES), np.zeros(len(ids) + 1)
        logs[at] = WindowNetwork(weights).log_probabilities(ids, at)
        sums = np.add.reduceat(logs, starts) if len(starts) else logs[:0]
        return [sizes.tolist(), sums.tolist()]
    scored = add_columns(classed, "word_classes", "n_tokens long, log_likelihood double", make)
    scored = scored.withColumn("log_likelihood", F.col("log_likelihood") + F.col("log_shares")).drop("word_classes", "log_shares", "per_token")
    return scored.withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
