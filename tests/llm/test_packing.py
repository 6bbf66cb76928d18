"""Every token id lies in one place of one sequence, and little space is left."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pingwise.llm import packing


def check_layout(pieces):
    for _, seq in pieces.sort_values("offset").groupby("sequence_id"):
        assert (seq["offset"] == seq["length"].cumsum() - seq["length"]).all() and seq["length"].sum() <= 1024


def test_first_fit_decreasing_equals_a_plain_scan():
    draw = random.Random(3)
    for n in (1, 2, 3, 50, 333):
        lengths = np.array([draw.randint(1, 100) for _ in range(n)])
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        used = []
        for i in np.argsort(-lengths, kind="stable"):
            at = next((b for b, u in enumerate(used) if u + lengths[i] <= 100), len(used))
            used += [0] * (at == len(used))
            assert (bins[i], offsets[i]) == (at, used[at])
            used[at] += lengths[i]


def test_odd_documents_are_packed_whole(odd_docs, no_docs):
    tokenizer = packing.read_tokenizer()
    got = packing.pack_documents(odd_docs, tokenizer).toPandas()
    check_layout(got)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    library.encode_special_tokens = True
    want = []
    for r in odd_docs.collect():
        ids = np.array(library.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(str(r["doc_id"]), s, len(ids), zlib.crc32(ids[s:s + 1024].tobytes())) for s in range(0, len(ids), 1024)]
    have = got[["doc_id", "start", "doc_tokens", "ids_crc32"]].itertuples(index=False)
    assert sorted((str(None if d != d else int(d)), s, n, c) for d, s, n, c in have) == sorted(want)
    assert all(len(i) == 4 * n and zlib.crc32(i) == c for i, n, c in zip(got["ids"], got["length"], got["ids_crc32"]))
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_cutting_a_large_batch_takes_little_memory(no_docs, monkeypatch):
    monkeypatch.setattr(type(no_docs), "mapInArrow", lambda self, run, schema: run)
    run = packing.cut_into_pieces(no_docs.select("doc_id", "text"), packing.read_tokenizer())
    texts = ["some words " * 100] * 4000
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    rows = [row for cut in run(iter([batch])) for row in cut.column(0).to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(set(rows)) == list(range(len(texts))) and most < 40e6


def test_stored_documents_leave_little_padding(spark, sf001):
    from pingwise.llm import jobs
    got = jobs.packed_sequences(spark, sf001).toPandas()
    check_layout(got)
    assert got["length"].sum() / (1024 * got["sequence_id"].nunique()) > 0.98
