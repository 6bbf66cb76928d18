"""Byte-level BPE with a table of each prefix's last token.

For every prefix of a byte string, BPE's encoding ends in exactly one token. That
token is the one whose left neighbour, the last token of the prefix before it, would
stay apart from it if BPE merged the two from single bytes. So the table is filled
from left to right, each entry from earlier ones, and the encoding of the whole string is
read off backwards. Appending bytes only adds entries. An edit renews entries until the
table agrees with the old one over the length of the longest token.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import struct
import sys
import unicodedata

from pyspark.sql import DataFrame

from pingwise.llm.batches import add_columns

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Distinct words and token pairs that a Python worker remembers; beyond this it starts afresh.
REMEMBERED = 400_000
#: Characters of text that are split into words at a time.
BLOCK_CHARS = 1_000_000
#: White space by Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0  -     　"


class Vocabulary:
    """Byte strings with their ranks; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.apart = Borders(self)

    @classmethod
    def from_text(cls, text: str) -> Vocabulary:
        """From lines of a base64 byte string, a blank and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [self.ranks[bytes([b])] for b in self.bytes[token]]
            while len(parts) > 2:
                _, at = min((self.ranks.get(self.bytes[a] + self.bytes[b], sys.maxsize), i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [self.ranks[self.bytes[parts[at]] + self.bytes[parts[at + 1]]]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]


class Borders(dict):
    """Whether BPE leaves the border between two neighbouring tokens unmerged."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> bool:
        """``pair``: the left token in the upper 32 bits, the right one in the lower."""
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = answer = self._holds(pair >> 32, pair & 0xFFFFFFFF)
        return answer

    def _holds(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens from the last to the first.

        The two pieces that then meet at the border must not form a token that would
        have merged before the merge just undone.
        """
        v, first = self.vocabulary, sys.maxsize
        while v.ranks.get(v.bytes[left] + v.bytes[right], sys.maxsize) >= first:
            a, b = v.halves(left), v.halves(right)
            if a and (left > right or not b):
                first, left = left, a[1]
            elif b:
                first, right = right + 1, b[0]  # of equal merges the left one comes first
            else:
                return True
        return False


class PrefixTable:
    """The last token of every prefix of ``data``; grows by ``append`` and changes by ``edit``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Add the entries up to ``stop``; only one token fits each, so short ones, the likeliest, go first."""
        rank, apart, data, last = self.vocabulary.ranks.get, self.vocabulary.apart, self.data, self.last
        longest = self.vocabulary.longest
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = rank(data[start:end])
                if token is not None and (not start or apart[last[start - 1] << 32 | token]):
                    last.append(token)
                    break

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def become(self, data: bytes) -> None:
        """Hold ``data`` instead; entries of the beginning that both share stay."""
        shared = 0
        for a, b in zip(self.data, data):
            if a != b:
                break
            shared += 1
        del self.last[shared:]
        self.data = data
        self._extend(len(data))

    def edit(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``stop``; returns the number of entries renewed."""
        tail, old = self.data[stop:], self.last[stop:]
        self.data, self.last = self.data[:start] + data + tail, self.last[:start]
        same, changed = 0, start + len(data)
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            same = same + 1 if end > changed and self.last[-1] == old[end - changed - 1] else 0
            if same == self.vocabulary.longest:  # later entries depend on no earlier ones
                self.last += old[end - changed:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.bytes[out[-1]])
        return out[::-1]


@functools.cache
def split_pattern() -> re.Pattern:
    """Contractions, words, numbers, other signs and white space; a word may take one blank before it."""
    def ranges(kind: str) -> str:
        points = [i for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i))[0] == kind]
        starts = [p for p, q in zip(points, [-2, *points]) if p != q + 1]
        stops = [p for p, q in zip(points, [*points[1:], -2]) if p != q - 1]
        return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, stops))
    letters, numbers = ranges("L"), ranges("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
                      f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


_rare_space = re.compile(r"[^\S \n]")
_between = re.compile(r"(?<=\S) (?=\S)")


def blank_separated(text: str) -> list[str]:
    """Cut ``text`` at each single blank between two signs; the blank goes with what follows.

    No piece of :func:`split_pattern` reaches over such a cut, so parts can be
    encoded apart. Returned without those blanks.
    """
    uneven = ("  " in text or " \n" in text or "\n " in text or text.startswith(" ") or text.endswith(" ")
              or _rare_space.search(text))
    return _between.split(text) if uneven else text.split(" ")


def in_blocks(texts: list, chars: int = BLOCK_CHARS):
    """Runs of consecutive texts of about ``chars`` characters."""
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t)
        if size >= chars:
            yield block
            block, size = [], 0
    yield block


class WordwiseEncoder:
    """Encodes texts word by word and remembers the words.

    ``encode_words`` turns a list of strings into their token ids as little-endian unsigned 32-bit integers. It gets every new
    word of a block of texts at once, each with the blank before it; ``encode_firsts``, by default the same, gets what
    the texts begin with.
    """

    def __init__(self, encode_words, encode_firsts=None):
        self.encode_words, self.encode_firsts = encode_words, encode_firsts or encode_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for block in in_blocks([t or "" for t in texts]):
            words = [blank_separated(t) for t in block]
            firsts = self.encode_firsts([w[0] for w in words])
            rest = [w[1:] for w in words]
            met = set().union(*rest)
            if len(self.known) >= REMEMBERED:  # common words are in this block too, and stay
                self.known = {w: self.known[w] for w in met & self.known.keys()}
            new = sorted(met.difference(self.known))
            made = dict(zip(new, self.encode_words([" " + w for w in new])))
            if sum(map(len, new)) <= BLOCK_CHARS:
                self.known.update(made)
                made = self.known
            else:  # hardly any blanks: too long to keep
                made.update((w, self.known[w]) for ws in rest for w in ws if w in self.known)
            out += [first + b"".join(map(made.__getitem__, ws)) for first, ws in zip(firsts, rest)]
        return out


class Codec:
    """Encodes texts to token ids and decodes them, with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.encode = WordwiseEncoder(self._encode_words).encode

    def _encode_words(self, words: list[str]) -> list[bytes]:
        table, ranks, out = PrefixTable(self.vocabulary), self.vocabulary.ranks, []
        for word in words:
            ids: list[int] = []
            for piece in [word] if word[1:].isalpha() and word[0] == " " else split_pattern().findall(word):
                data = piece.encode("utf-8", "replace")
                token = ranks.get(data)
                if token is None:
                    table.become(data)
                    ids += table.tokens()
                else:
                    ids.append(token)
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out

    def decode(self, ids: bytes | None) -> bytes:
        """Bytes of the tokens; an id that is not in the vocabulary raises KeyError."""
        ids = ids or b""
        return b"".join(map(self.vocabulary.bytes.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


_codecs: dict[str, Codec] = {}


def _codec(ranks: str) -> Codec:
    """One codec per vocabulary and Python worker, kept from task to task."""
    key = hashlib.sha256(ranks.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(Vocabulary.from_text(ranks))
    return _codecs[key]


def read_ranks(folder: str | None = None) -> str:
    """The rank file of the tokenizer folder (default: the environment's TOKENIZER_DIR), under 1 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), encoding="ascii") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add a binary column of each text's token ids, little-endian unsigned 32-bit; a null text has none.

    With ``decoded``, a column of that name holds the bytes that the ids decode to.
    """
    def make(texts):
        codec = _codec(ranks)
        coded = codec.encode(texts)
        return [coded, [codec.decode(i) for i in coded]] if decoded else [coded]
    return add_columns(docs, text, f"`{ids}` binary" + f", `{decoded}` binary" * bool(decoded), make)


def decode_ids(docs: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add a binary column with the bytes that the token ids stand for; null ids stand for none."""
    def make(values):
        codec = _codec(ranks)
        return [[codec.decode(v) for v in values]]
    return add_columns(docs, ids, f"`{decoded}` binary", make)
