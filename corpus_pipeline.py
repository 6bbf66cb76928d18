"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored and read again as the next
stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.llm import language_id, packing, secrets, simhash_dedup, suffix_dedup
from pingwise.session import store_rows
from pingwise.sources.tables import table_path

#: Texts further than this from every language's profile are in none of them.
LEAST_LANGUAGE_SCORE = 0.1
#: Bytes of a repeated passage: 51 words of three letters, with the spaces between them, are longer.
PASSAGE_BYTES = 200


def _bundled(docs: DataFrame) -> DataFrame:
    """``text`` and, in one column, all others, so that no result of a stage can meet a column of its name."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others"))


def _unbundled(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The documents' ``columns`` again. With a new ``text``, ``n_chars`` (where there is such a column) counts it anew if it changed."""
    kept = {c: F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in columns}
    if text is not None:
        if "n_chars" in kept:
            kind = rows.schema["others"].dataType["n_chars"].dataType
            kept["n_chars"] = F.when(text.eqNullSafe(F.col("text")), kept["n_chars"]).otherwise(F.char_length(text).cast(kind))
        kept["text"] = text
    return rows.select(*(value.alias(c) for c, value in kept.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language in the corpus."""
    found = language_id.identify_languages(_bundled(docs), language_id.learn_profiles(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _unbundled(found.filter(known), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of those that share the id or have none."""
    numbered = store_rows(docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
                                      .alias("row_key"), F.struct(*docs.columns).alias("doc")), "numbered_documents")
    found = simhash_dedup.near_duplicates(numbered.select("row_key", F.col("doc.text").alias("text")), "row_key")
    others = found.filter("row_key.number != component_id.number").select("row_key.number")
    return numbered.select("row_key.number", "doc").join(others, "number", "left_anti").select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that occur again; a character that a cut divides goes too.

    No copy stays: what separate documents share word for word is boilerplate or a benchmark's text, not theirs.
    """
    whole = _bundled(docs)
    rest = suffix_dedup.remove_repeats(whole.select("text", F.struct("text", "others").alias("before")), length=PASSAGE_BYTES)
    cut = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(cut)
    return _unbundled(rest.select("before.*", "kept", "n_removed"), docs.columns, text)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of each credential."""
    whole = _bundled(docs).withColumn("before", F.col("text"))
    clean = secrets.redact(whole, secrets.label_examples(docs)).withColumnsRenamed({"text": "clean", "before": "text"})
    return _unbundled(clean, docs.columns, F.col("clean"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1,024; one row per piece."""
    return packing.pack_documents(docs.select("doc_id", "text"), packing.read_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = store_rows(stage(spark, docs, data_dir), name)
    return docs
