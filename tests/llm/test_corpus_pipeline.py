"""Stages keep the documents' columns and rows that they should not touch."""

from pyspark.sql import functions as F

import corpus_pipeline
from pingwise.llm import jobs
from tests.llm.conftest import TEXTS


def test_stages_on_stored_documents(spark, sf001):
    docs = jobs._documents(spark, sf001, "*")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store_rows(stage(spark, docs, sf001), name)
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_odd_documents_and_an_empty_table(spark):
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(TEXTS)] + [(None, "no id at all", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.store_rows(stage(spark, table, ""), name)
        assert table.filter(F.col("doc_id").isNull()).count() <= 1


def test_repeated_passages_of_over_fifty_short_words_go(spark):
    """Invented texts that share 51 words in 203 bytes."""
    shared = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(51))
    texts = [f"{own * 30} {shared} {own.upper() * 30}" for own in ("one ", "two ")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    rest = [r["text"] for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()]
    assert len(rest) == 2 and not any(shared[20:-20] in t for t in rest)


def test_one_of_equal_rows_stays(spark):
    """Invented texts; copies share an id or have none."""
    texts = {1: "seven grey geese cross the frozen lake at dawn", None: "nobody knows who painted that old red barn door", 3: "trains to the coast leave twice an hour in summer"}
    rows = [(i, t, "en", "a", len(t)) for i, t in texts.items()] * 2 + [(9, texts[None], "en", "a", 47)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, texts[1]), (3, texts[3]), (9, texts[None])]


def test_columns_named_like_results_keep_their_values(spark):
    """Invented texts; no ``n_chars``, but columns that share names with what the stages compute."""
    names = ["score", "lang_pred", "before", "kept", "n_bytes", "n_removed", "n_spans", "spans", "others", "clean", "number", "doc", "row_key"]
    texts = ["The harbour was quiet that night and nobody saw the boat leave.", "Bread rises slowly in a cold kitchen, so begin the evening before."]
    rows = [(i, t, "en", *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    stages = dict(corpus_pipeline.STAGES[:-1])
    for name, stage in stages.items():
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect())) == rows, name
