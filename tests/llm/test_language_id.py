"""Held-out accuracy on stored documents, and odd texts."""

from pyspark.sql import functions as F

from pingwise.llm import jobs, language_id


def test_held_out_documents_are_recognised(spark, sf001):
    got = jobs.predicted_languages(spark, sf001)
    truth = jobs._documents(spark, sf001, "doc_id", "lang")
    right = got.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.97


def test_odd_texts_and_no_training_rows(odd_docs, no_docs):
    profiles = language_id.learn_profiles(odd_docs)
    assert set(profiles) == {"en"}
    rows = language_id.identify_languages(odd_docs, profiles).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        letters = any(map(str.isalpha, r["text"] or ""))
        assert r["lang_pred"] == ("en" if letters else "und") and 0 <= r["score"] <= 1
    unlearned = language_id.identify_languages(odd_docs, language_id.learn_profiles(no_docs))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


def test_counts_do_not_depend_on_where_a_long_text_is_cut(monkeypatch):
    text = "Ein Satz, der länger ist. " * 40
    whole = language_id.count_ngrams(text)
    monkeypatch.setattr(language_id, "_STRIDE", 7)
    cut = language_id.count_ngrams(text)
    assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()
