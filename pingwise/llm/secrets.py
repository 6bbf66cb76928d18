"""Finding credentials in texts: fixed patterns, and probabilistic automata inferred from what those patterns find.

Credentials that the patterns label are the examples. Their prefix tree is folded into an automaton: states
whose continuations are statistically alike become one. Other automata describe ordinary strings of the same
alphabet, with and without digits: names, paths and numbers, whose form no random key has. A string that the
first explains far better than these looks like a credential, even where no pattern applies.
"""

from __future__ import annotations

import math
import re
import string
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.llm.batches import add_columns

KINDS = ("assign", "access", "hex")
#: Ordinary strings without digits and with them; the second are rarer and would be lost among the first.
ORDINARY = ("ordinary", "numbered")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile("[0-9]")
#: Words, names with a short number and numbers, joined by marks. However many keys without a label a corpus holds, they stay out.
_ORDINARY = re.compile(r"(?:(?:[a-z]*(?:[A-Z][a-z]{2,})*|[A-Z]+|[a-z]{3,}[0-9]{1,4}|[0-9]{1,8})(?:[+/_.=-]|$))+")
#: Examples of each kind, and of ordinary strings, that automata are inferred from.
EXAMPLES = 1000
#: Merging states: chance of keeping alike states apart.
ALPHA = 0.05
#: Bits by which a credential's automaton must explain a string better than the ordinary one does.
MARGIN = 12.0
# letters and digits by class; inside a class all are equally likely
_CLASSES = {"0": string.digits, "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}
_SYMBOLS = str.maketrans({c: k for k, group in _CLASSES.items() for c in group})
_END = ""


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of each match of the fixed patterns, in order; ``kind`` is a position in ``KINDS``.

    A pattern's matches do not overlap one another. An assignment counts if its value has 12 or more characters.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, spans: list[tuple[int, int, int]]):
    """Strings long enough for a credential that touch no span, as matches."""
    at, covered = 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= m.start():
            yield m


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples."""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]  # times each symbol, or the end, followed
        for text in examples:
            state = 0
            for symbol in text.translate(_SYMBOLS):
                self._count(state, symbol, 1)
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                state = self.next[state][symbol]
            self._count(state, _END, 1)
        self._fold()
        self.bits = [{s: math.log2((n + 0.5) / (sum(seen.values()) + 8)) for s, n in seen.items()} for seen in self.seen]

    def _count(self, state: int, symbol: str, n: int) -> None:
        self.seen[state][symbol] = self.seen[state].get(symbol, 0) + n

    def _alike(self, a: int, b: int) -> bool:
        """No symbol's share differs by more than chance allows (Hoeffding's bound), here or further on."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            m, n = sum(self.seen[a].values()), sum(self.seen[b].values())
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (m ** -0.5 + n ** -0.5)
            if bound >= 1:  # too few examples to tell, and fewer still beyond
                continue
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(symbol, 0) / m - self.seen[b].get(symbol, 0) / n) > bound:
                    return False
            waiting += [(to, self.next[b][s]) for s, to in self.next[a].items() if s in self.next[b]]
        return True

    def _merge(self, into: int, other: int) -> None:
        """Add the tree below ``other`` to ``into``."""
        waiting = [(into, other)]
        while waiting:
            a, b = waiting.pop()
            for symbol, n in self.seen[b].items():
                self._count(a, symbol, n)
            for symbol, to in self.next[b].items():
                if symbol in self.next[a]:
                    waiting.append((self.next[a][symbol], to))
                else:
                    self.next[a][symbol] = to

    def _fold(self) -> None:
        """Go through the states from the root; each joins the first settled state that is alike, or settles itself."""
        settled, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            state, symbol = waiting.pop(0)
            to = self.next[state][symbol]
            if to in settled:
                continue
            twin = next((s for s in settled if self._alike(s, to)), None)
            if twin is None:
                settled.append(to)
                waiting += [(to, s) for s in sorted(self.next[to])]
            else:
                self.next[state][symbol] = twin
                self._merge(twin, to)
                waiting += [(s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in settled and (s, x) not in waiting]

    def explain(self, symbols: str) -> float:
        """Log-probability of a string of classes, in bits; an unseen step costs ten and starts afresh."""
        state, total, bits, step = 0, 0.0, self.bits, self.next
        for symbol in symbols:
            total += bits[state].get(symbol, -10.0)
            state = step[state].get(symbol, 0)
        return total + bits[state].get(_END, -10.0)


class Scanner:
    """The fixed patterns together with automata for the credentials' formats."""

    def __init__(self, examples: dict[str, list[str]]):
        self.ordinary = [Automaton(examples.get(name, [])) for name in ORDINARY if name == "ordinary" or examples.get(name)]
        self.formats = [(k, Automaton(examples[name])) for k, name in enumerate(KINDS) if examples.get(name)]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All credentials as ``start, kind, end``; what an automaton adds has the kind whose format fits best."""
        spans = pattern_spans(text)
        added = []
        if self.formats:
            for m in other_candidates(text, spans):
                symbols = m.group().translate(_SYMBOLS)
                best, kind = max((a.explain(symbols), -k) for k, a in self.formats)
                if best - max(a.explain(symbols) for a in self.ordinary) > MARGIN:
                    added.append((m.start(), -kind, m.end()))
        return sorted(spans + added)


def label_examples(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> dict[str, list[str]]:
    """Up to ``examples`` distinct credentials of each kind, and as many of each kind of ordinary strings, from all texts.

    Those with the smallest checksums are taken, so the choice depends on neither order nor partitions.
    """
    def run(batches):
        held: dict[str, set] = {k: set() for k in (*KINDS, *ORDINARY)}

        def least(values: set) -> set:
            return set(sorted(values)[:examples])

        for batch in batches:
            for t in batch.column(0).to_pylist():
                spans = pattern_spans(t)
                for start, kind, end in spans:
                    value = _ASSIGN.match(t, start).group(2) if kind == 0 else t[start:end]
                    held[KINDS[kind]].add((zlib.crc32(value.encode()), value))
                for value in (m.group() for m in other_candidates(t, spans)):
                    if _ORDINARY.fullmatch(value):
                        held[ORDINARY[bool(_DIGIT.search(value))]].add((zlib.crc32(value.encode()), value))
                for k, values in held.items():
                    if len(values) > 20 * examples:
                        held[k] = least(values)
        for k, values in held.items():
            rows = sorted(values)[:examples]
            yield pa.RecordBatch.from_pydict({"kind": pa.array([k] * len(rows), pa.string()), "h": pa.array([h for h, _ in rows], pa.int64()),
                                              "value": pa.array([v for _, v in rows], pa.string())})

    found = docs.select(F.col(text).alias("t")).filter("t is not null").mapInArrow(run, "kind string, h long, value string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("h", "value"))
    out: dict[str, list[str]] = {}
    for row in sorted(found.withColumn("place", place).filter(F.col("place") <= examples).select("kind", "place", "value").collect()):
        out.setdefault(row["kind"], []).append(row["value"])
    return out


def find_secrets(docs: DataFrame, examples: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add ``spans`` (all) and ``pattern_spans``: arrays of ``start, kind, end`` in characters, by start and kind.

    ``kind`` is a position in ``KINDS``. A null text has none. Existing columns of these names are replaced.
    """
    def make(texts):
        scanner = Scanner(examples)
        keys = ("start", "kind", "end")
        return [[[dict(zip(keys, s)) for s in find(t or "")] for t in texts] for find in (scanner.spans, pattern_spans)]
    span = "array<struct<start: int, kind: int, end: int>>"
    return add_columns(docs, text, f"spans {span}, pattern_spans {span}", make)


def redact(docs: DataFrame, examples: dict[str, list[str]], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of each credential; overlapping ones get one mark, null texts stay null."""
    def make(texts):
        scanner = Scanner(examples)

        def clean(t):
            out, at = [], 0
            for start, _, end in scanner.spans(t):
                if start >= at:
                    out += [t[at:start], mark]
                at = max(at, end)
            return "".join(out) + t[at:]
        return [[t and clean(t) for t in texts]]
    return add_columns(docs, text, f"`{text}` string", make).select(*(f"`{c}`" for c in docs.columns))
