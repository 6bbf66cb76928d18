"""Token ids equal the public library's, and decoding gives the text back."""

import random

import numpy as np
import tiktoken

from pingwise.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = byte_bpe.read_ranks()
VOCABULARY = byte_bpe.Vocabulary.from_text(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})


def test_random_texts_encode_as_in_the_library():
    signs = " \n\t\r\x1c　\xa0\x85'stdrevmSTé²½ªßİ漢字😀0123٣.,!?_-́aaaaeeeethinon"
    draw = random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(5000)] + ["ab" * 9000, "abc" * 900 + " " * 900]
    for text, ids in zip(texts, byte_bpe.Codec(VOCABULARY).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text), text[:80]


def test_appends_and_edits_equal_a_fresh_table():
    draw = random.Random(6)
    word = lambda n: "".join(draw.choices("theinon ab", k=n)).encode()
    for _ in range(300):
        data, new, start = word(300), word(4), draw.randint(0, 100)
        table = byte_bpe.PrefixTable(VOCABULARY, data[:50])
        table.append(data[50:])
        renewed = table.edit(start, start + 3, new)
        assert table.last == byte_bpe.PrefixTable(VOCABULARY, data[:start] + new + data[start + 3:]).last
        assert renewed < 250


def test_tables_with_odd_rows_survive_the_round_trip(odd_docs, no_docs):
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, RANKS, decoded="at_once"), RANKS)
    assert coded.columns.count("ids") == 1
    rows = coded.collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert bytes(r["decoded"]).decode() == bytes(r["at_once"]).decode() == (r["text"] or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == LIBRARY.encode_ordinary(r["text"] or "")
    assert byte_bpe.encode_texts(no_docs, RANKS).count() == 0
