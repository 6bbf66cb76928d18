"""Finding e-mail and network addresses, card and phone numbers in texts, also where they are disguised.

Fixed patterns find what is written plainly. Transducers then rewrite a copy of the text: characters that only look like
others, invisible ones, spelled digits, and words or brackets in place of ``@`` and dots. Each keeps where its output came
from, so what the same patterns find in the copy is reported as a span of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame

from pingwise.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds change no match; they keep the search linear in texts of any form.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9](?<![0-9][0-9])[0-9]*+)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is the check digit of the others."""
    ends = [int(d) for d in reversed(digits)]
    return (sum(ends[::2]) + sum(sum(divmod(2 * d, 10)) for d in ends[1::2])) % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, 0, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of each plainly written identifier, in order; ``kind`` is a position in ``KINDS``.

    Numbers of an address are at most 255, a card has 12 to 19 digits with a right check digit, a phone number 9 to 15 after its plus.
    """
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


class Rewritten:
    """A text after some of its parts were replaced, with the way back to the original positions."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        """``edits`` are ``start, end, new text``, in order and apart from one another."""
        parts, self.pieces, at, length = [], [], 0, 0  # start in the new text, start and end in the old, whether replaced
        for start, end, new in edits:
            for old_start, old_end, part, replaced in ((at, start, text[at:start], False), (start, end, new, True)):
                if part:
                    self.pieces.append((length, old_start, old_end, replaced))
                    parts.append(part)
                    length += len(part)
            at = end
        self.pieces.append((length, at, len(text), False))
        self.text = "".join(parts) + text[at:]
        self._starts = [p[0] for p in self.pieces]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The part of the old text that the new text's span came from."""
        new, old, _, replaced = self.pieces[bisect_right(self._starts, start) - 1]
        first = old if replaced else old + start - new
        new, old, old_end, replaced = self.pieces[bisect_right(self._starts, end - 1) - 1]
        return first, old_end if replaced else old + end - new


#: Letters of other alphabets, each with the Latin letter it looks like.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧοναι", "aeopcyxijsdhqwABEKMHOPCTXIJSABEZHIKMNOPTYXovai", strict=True))
#: Marks that look like a hyphen or a full stop.
_MARKS = dict.fromkeys("‐‑‒–—―−", "-") | dict.fromkeys("․。", ".")


class _Plain(dict):
    """The plain form of a character: itself, one or more ASCII characters, or nothing for an invisible one."""

    def __missing__(self, c: str) -> str:
        if c in _LOOKALIKES or c in _MARKS:
            plain = _LOOKALIKES.get(c) or _MARKS[c]
        elif unicodedata.category(c) == "Cf":
            plain = ""
        elif unicodedata.category(c) == "Nd":
            plain = str(unicodedata.decimal(c))
        else:
            same = unicodedata.normalize("NFKC", c)  # full-width, circled, mathematical and other styles
            plain = same if same.isascii() else c
        self[c] = plain
        return plain


_plain = _Plain({chr(c): chr(c) for c in range(128)})


def plain_characters(text: str) -> list[tuple[int, int, str]]:
    """Edits that put plain characters in place of lookalikes and drop invisible ones."""
    if text.isascii():
        return []
    odd = [c for c in set(text) if _plain[c] != c]
    return [(m.start(), m.end(), "".join(_plain[c] for c in m.group())) for m in re.finditer(f"[{re.escape(''.join(odd))}]", text)] if odd else []


#: Digits as spelled in English, German, French and Spanish.
_SPELLED = {word: str(d) for d, words in enumerate([
    "zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve"]) for word in words.split()}
_DOTS = ("dot", "punkt", "point", "punto")
_DOT, _AT = f"(?:{'|'.join(_DOTS)})", "(?:at|ät|arobase|arroba)"
_DIGIT = f"(?:{'|'.join(sorted(_SPELLED, key=len, reverse=True))})"
#: At least three spelled digits in a row, with or without dots between them.
_NUMBER = re.compile(rf"\b(?:plus\x20)?{_DIGIT}(?:[\x20,-]{{1,2}}(?:{_DOT}\x20)?{_DIGIT}\b){{2,}}", re.I)
_TWO_DIGITS = re.compile(rf"{_DIGIT}[\x20,-]{{1,2}}(?:{_DOT}\x20)?{_DIGIT}")
_TOKEN = re.compile(rf"(plus)|({_DOT})|({_DIGIT})\b", re.I)
_BRACKETS = re.compile(rf"[\[({{<]\x20?(?:({_AT})|{_DOT})\x20?[\])}}>]\x20{{0,2}}", re.I)
#: Endings of an address written without any mark; a sentence with "at" and "dot" rarely has them.
_ENDINGS = "com org net edu gov info io eu de fr es uk"
_BARE = re.compile(rf"(?:\x20{_DOT}\x20[\w%+-]{{1,64}}){{0,3}}\x20{_AT}\x20[a-z0-9-]{{1,63}}(?:\x20{_DOT}\x20[a-z0-9-]{{1,63}}){{0,4}}"
                   rf"\x20{_DOT}\x20(?:{_ENDINGS.replace(' ', '|')})\b", re.I)
_BARE_MARK = re.compile(rf"\x20(?:({_AT})|{_DOT})\x20", re.I)


def plain_numbers(text: str) -> list[tuple[int, int, str]]:
    """Edits that write spelled numbers in digits."""
    def written(spelled: str) -> str:
        return "".join("+" if plus else "." if dot else _SPELLED[digit.lower()] for plus, dot, digit in _TOKEN.findall(spelled))
    if not _TWO_DIGITS.search(text.lower()):  # far quicker than the full pattern, and nearly always enough
        return []
    return [(m.start(), m.end(), written(m.group())) for m in _NUMBER.finditer(text)]


def plain_marks(text: str) -> list[tuple[int, int, str]]:
    """Edits that put ``@`` and dots where brackets or words stand for them."""
    edits = []
    for m in _BRACKETS.finditer(text):
        before = text[max(0, m.start() - 2):m.start()]
        edits.append((m.start() - len(before) + len(before.rstrip(" ")), m.end(), "@" if m[1] else "."))
    lower = text.lower()
    for address in _BARE.finditer(text) if any(f" {dot} " in lower for dot in _DOTS) else ():
        marks = list(_BARE_MARK.finditer(text, *address.span()))
        if sum(1 for m in marks if m[1]) == 1:
            edits += [(m.start(), m.end(), "@" if m[1] else ".") for m in marks]
    apart = []
    for start, end, mark in sorted(edits):  # two marks may claim the space between them
        start = max(start, apart[-1][1]) if apart else start
        if start < end:
            apart.append((start, end, mark))
    return apart


def all_spans(text: str) -> list[tuple[int, int, int]]:
    """Plain identifiers as :func:`pattern_spans` finds them, and disguised ones that reach beyond a plain one."""
    plain = pattern_spans(text)
    steps, copy = [], text
    for transducer in (plain_characters, plain_numbers, plain_marks):
        if edits := transducer(copy):
            steps.append(Rewritten(copy, edits))
            copy = steps[-1].text
    added = []
    for start, kind, end in pattern_spans(copy) if steps else ():
        for step in reversed(steps):
            start, end = step.source(start, end)
        added.append((start, kind, end))
    return sorted(plain + _beyond(added, plain))


def _beyond(added, plain):
    """Those of ``added`` that lie inside no span of ``plain`` of the same kind; both are in order."""
    kept = []
    for k in range(len(KINDS)):
        known, at = [s for s in plain if s[1] == k], 0
        for start, kind, end in added:
            if kind == k:
                while at < len(known) and known[at][2] <= start:
                    at += 1
                if at == len(known) or start < known[at][0] or end > known[at][2]:
                    kept.append((start, kind, end))
    return kept


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` (all) and ``pattern_spans`` (plain ones): arrays of ``start, kind, end`` in characters, by start and kind.

    ``kind`` is a position in ``KINDS``. A null or empty text has none; the text itself is dropped, as are existing columns of these names.
    """
    def make(texts):
        keys = ("start", "kind", "end")
        return [[[dict(zip(keys, s)) for s in find(t or "")] for t in texts] for find in (all_spans, pattern_spans)]
    span = "array<struct<start: int, kind: int, end: int>>"
    return add_columns(docs, text, f"spans {span}, pattern_spans {span}", make, keep=False)
