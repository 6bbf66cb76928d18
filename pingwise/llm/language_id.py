"""Language identification by rank-order profiles of character n-grams.

Each language's profile lists its most frequent n-grams in order. A text's own list is
compared with every profile: an n-gram costs the number of places between its two
ranks, or the most possible where the profile lacks it. The language with the smallest
sum wins.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.llm.batches import add_columns

#: N-grams in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Characters of a text whose n-grams are counted at a time.
_STRIDE = 1 << 20
_BLANK = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=np.bool_)


def _merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(grams, return_inverse=True)
    return grams, np.bincount(at, counts, len(grams)).astype(np.int64)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a text's lower-cased words and their counts.

    An n-gram is one integer, 21 bits a character. Words are runs of letters, with a blank
    before and after that belongs to their n-grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.concatenate([[_BLANK], np.where(_letters()[codes], codes, _BLANK), [_BLANK]]).astype(np.int64)
    codes = codes[np.append(True, (codes[1:] != _BLANK) | (codes[:-1] != _BLANK))]
    found = []
    for start in range(0, len(codes), _STRIDE):
        c = codes[start:start + _STRIDE + 2]
        one, two = c[:_STRIDE], c[:-1][:_STRIDE] << 21 | c[1:][:_STRIDE]
        three = (two[:len(c) - 2] << 21 | c[2:])[c[1:-1] != _BLANK]
        found.append(np.unique(np.concatenate([one[one != _BLANK], two[:len(c) - 1], three]), return_counts=True))
    if len(found) == 1:
        return found[0]
    return _merge(np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found]))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, from every row with a text and a language.

    Tasks add up counts before they are exchanged. What reaches the driver is
    ``PROFILE_SIZE`` numbers per language.
    """
    def counted(batches):
        sums: dict[str, list] = {}
        for batch in batches:
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = sums.setdefault(name, [[], [], 0])
                grams, counts = count_ngrams(t)
                held[0].append(grams)
                held[1].append(counts)
                held[2] += len(grams)
                if held[2] > 2_000_000:
                    grams, counts = _merge(np.concatenate(held[0]), np.concatenate(held[1]))
                    held[:] = [[grams], [counts], 0]
        for name, (grams, counts, _) in sums.items():
            grams, counts = _merge(np.concatenate(grams), np.concatenate(counts))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": counts})

    usable = docs.select(F.col(text).alias("t"), F.col(lang).alias("l")).filter("t is not null and l is not null")
    sums = usable.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = sums.withColumn("place", place).filter(F.col("place") <= PROFILE_SIZE).select("lang", "place", "gram")
    profiles: dict[str, list] = {}
    for row in sorted(top.collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(grams, np.int64) for name, grams in profiles.items()}


class Identifier:
    """Compares texts with a fixed set of profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]]).astype(np.int64))
        self.places = np.full((len(self.grams), len(self.names)), np.iinfo(np.int32).max, np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language, equal distances going to the first name, and the share of the
        largest possible distance that it stays below. ``("und", 0)`` without letters or profiles."""
        grams, counts = count_ngrams(text)
        if not self.names or not len(grams):
            return UNKNOWN, 0.0
        grams = grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]
        at = np.searchsorted(self.grams, grams)
        places = np.where((self.grams[at] == grams)[:, None], self.places[at], np.iinfo(np.int32).max)
        moved = np.abs(places - np.arange(len(grams))[:, None])
        distance = np.minimum(moved, PROFILE_SIZE).sum(axis=0)
        best = int(distance.argmin())
        return self.names[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(grams))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A null text, or one without a letter, is ``und`` with score 0. Existing columns of these names are replaced.
    """
    def make(texts):
        identify = Identifier(profiles)
        found = [identify(t) for t in texts]
        return [[name for name, _ in found], [score for _, score in found]]
    return add_columns(docs, text, "lang_pred string, score double", make)
