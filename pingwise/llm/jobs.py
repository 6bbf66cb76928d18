"""One function per corpus job, ``(spark, data_dir)``, reading ``NAME.parquet`` tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.llm import (
    byte_bpe, language_id, lm_scoring, packing, personal_data, quality, secrets, sharding, simhash_dedup, source_audit,
    suffix_dedup, vector_search,
)
from pingwise.session import store_rows
from pingwise.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def byte_balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Assign every document to one of 16 contiguous shards of near-equal bytes; equal texts lie side by side."""
    docs = _documents(spark, data_dir, "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    shards = sharding.shard_by_bytes(docs, n_shards, ["text_hash", "doc_id"], "size")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text to token ids and decode them again; both sides as counts and digests."""
    ranks = byte_bpe.read_ranks(tokenizer_dir)
    coded = byte_bpe.encode_texts(_documents(spark, data_dir, "doc_id", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learned on the two thirds that are not held out."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return (language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents' tokens into sequences of 1,024 with little padding; one row per piece."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    return packing.pack_documents(docs, packing.read_tokenizer(tokenizer_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products, over all vectors, of each vector whose id is divisible by 100."""
    vectors = vector_search.quantize(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id", "embedding")
    return vector_search.exact_top_k(vectors.filter(F.col("id") % 100 == 0), vectors)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether its quality is normal for its language and source."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang", "source")
    return quality.judge(quality.measure(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_letters", "n_capitals", "n_marks")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word SimHash fingerprints differ in at most 4 bits, directly or in a chain."""
    found = simhash_dedup.near_duplicates(_documents(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind and a digest of ``pattern_spans``, and all ``spans`` as ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, kinds))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(counted(k).alias(f"n_{name}") for k, name in enumerate(kinds)),
                        F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in every whole text: by fixed patterns, and by formats inferred from what those find."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    return _span_digests(secrets.find_secrets(docs, secrets.label_examples(docs)), secrets.KINDS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and network addresses, card and phone numbers in every whole text, plain and disguised."""
    return _span_digests(personal_data.find_personal_data(_documents(spark, data_dir, "doc_id", "text")), personal_data.KINDS)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte that a passage of 400 bytes covers which also starts elsewhere; sizes and a digest of the rest."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how well a network trained on the corpus predicts each word from its neighbours."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    classed = store_rows(lm_scoring.classify_words(docs), "word_classes")
    return lm_scoring.score_documents(classed, lm_scoring.train_network(classed))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wording of all sources of each language, and list the terms that set each source apart."""
    return source_audit.audit_sources(_documents(spark, data_dir, "lang", "source", "text"))
