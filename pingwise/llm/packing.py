"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import struct
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.llm.byte_bpe import WordwiseEncoder
from pingwise.session import shuffled, store_rows

SEQUENCE_LENGTH = 1024
#: Documents that are tokenised at once; their words, ids and pieces take many times the memory of their texts.
ROWS_AT_ONCE = 1000
#: Pieces that are packed together.
GROUP_PIECES = 50_000
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words that the tokenizer gets as one string.
_JOINED = 256


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file of the folder (default: the environment's TOKENIZER_DIR), under 2 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _encoder(tokenizer: str) -> WordwiseEncoder:
    """An encoder for one task; its memory goes when the task ends."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer
    t = Tokenizer.from_str(tokenizer)
    t.encode_special_tokens = True  # their strings in a text are ordinary text
    n_bytes = np.zeros(t.get_vocab_size(), np.int64)
    for token, i in t.get_vocab().items():  # one character stands for each byte
        n_bytes[i] = len(token)

    def encode_apart(texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in t.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[bytes]:
        """No token reaches from one word into the blank before the next, so many words are encoded as one string and cut again."""
        joined = ["".join(words[k:k + _JOINED]) for k in range(0, len(words), _JOINED)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in t.encode_batch_fast(joined, add_special_tokens=False)), "<u4")
        word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        cuts = (4 * (np.searchsorted(np.cumsum(n_bytes[ids]), word_ends) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    return WordwiseEncoder(encode_words, encode_apart)


def cut_into_pieces(docs: DataFrame, tokenizer: str, text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of at most ``length`` token ids: all whole ones, then the rest.

    A document's ids are those of its whole text (null: none) and a closing 0. The
    other columns of ``docs`` stay; ``start``, ``length``, ``ids`` and ``doc_tokens`` are added.
    """
    def run(batches):
        encoder = _encoder(tokenizer)
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids = [i + bytes(4) for i in encoder.encode(batch.column(batch.num_columns - 1).to_pylist())]
            rows, starts = [], []
            for k, i in enumerate(ids):
                starts += range(0, len(i) // 4, length)
                rows += [k] * (len(starts) - len(rows))
            pieces = [ids[k][4 * s:4 * (s + length)] for k, s in zip(rows, starts)]
            kept = pa.Table.from_batches([batch]).drop_columns([batch.schema.names[-1]]).take(pa.array(rows, pa.int64()))
            for name, values, kind in (("start", starts, pa.int64()), ("length", [len(p) // 4 for p in pieces], pa.int64()),
                                       ("ids", pieces, pa.binary()), ("doc_tokens", [len(ids[k]) // 4 for k in rows], pa.int64())):
                kept = kept.append_column(name, pa.array(values, kind))
            yield from kept.to_batches(max_chunksize=10_000)

    rest = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("start", "length", "ids", "doc_tokens", text.lower())]
    sent = docs.select(*rest, F.col(text).alias("\x00text"))
    added = T.StructType.fromDDL("start long, length long, ids binary, doc_tokens long")
    return sent.mapInArrow(run, T.StructType(sent.schema.fields[:-1] + added.fields))


class Tournament:
    """Bins of equal size, with the largest free space of each pair of neighbours, pair of pairs and so on."""

    def __init__(self, bins: int, size: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [size] * (2 * self.leaves)

    def place(self, amount: int) -> tuple[int, int]:
        """Put ``amount`` in the first bin with space for it; returns the bin and its free space before."""
        free, at = self.free, 1
        while at < self.leaves:
            at *= 2
            at += free[at] < amount
        had, bin_ = free[at], at - self.leaves
        free[at] -= amount
        while at > 1:
            at //= 2
            most = max(free[2 * at], free[2 * at + 1])
            if free[at] == most:
                break
            free[at] = most
        return bin_, had


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; the longest go first, each into the first bin that can hold it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = Tournament(len(lengths), size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], had = tree.place(int(lengths[i]))
        offsets[i] = size - had
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    Pieces are dealt at random to groups of about ``group_pieces``, which are packed apart
    from one another, so no task's share depends on how alike the documents are. Every sequence holds
    at most ``length`` tokens without gaps before its end. ``pieces`` should be a stored table:
    the random deal then stays the same if a task runs again.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    schema = T.StructType([f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
                          + T.StructType.fromDDL("sequence_id long, offset long").fields)

    def pack(key, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.drop(columns="\x00group").assign(sequence_id=bins * groups + key[0], offset=offsets)[schema.names]

    dealt = pieces.withColumn("\x00group", F.floor(F.rand(seed=17) * groups))
    return dealt.groupBy("\x00group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents and pack them: one row per piece, with its token ``ids`` and their checksum ``ids_crc32``.

    Repeated rows are packed as often as they occur; an empty table gives no sequences. Places are found from the
    pieces' lengths alone, so a group that is packed together takes little memory.
    """
    pieces = cut_into_pieces(docs, tokenizer, text, length).withColumns(
        {"ids_crc32": F.crc32("ids"), "\x00piece": F.monotonically_increasing_id()})
    pieces = store_rows(pieces.drop("sequence_id", "offset"), "pieces")
    places = pack_pieces(pieces.select("\x00piece", "length"), length).drop("length")
    return pieces.join(shuffled(places), "\x00piece").drop("\x00piece")
