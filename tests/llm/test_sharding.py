"""Shards are contiguous, near equal in bytes and numbered without gaps."""

from pyspark.sql import functions as F

from pingwise.llm.sharding import shard_by_bytes


def test_shards_follow_the_law_on_one_hot_text(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("h"),
                                      (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("size"))
    got = shard_by_bytes(rows, 16, ["h", "id"], "size").toPandas().sort_values(["h", "id"])
    assert len(got) == 20_000 and got["shard"].is_monotonic_increasing and set(got["shard"]) == set(range(16))
    sizes = got.groupby("shard")["size"].sum()
    assert (sizes - got["size"].sum() / 16).abs().max() <= 90
    assert (got["slot"] == got.groupby("shard").cumcount()).all()


def test_odd_rows_all_get_a_slot(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", F.octet_length("text"))
    got = shard_by_bytes(sized.withColumn("size", F.col("size") + 1), 4, ["text", "doc_id"], "size").toPandas()
    assert len(got) == odd_docs.count() and not got.duplicated(["shard", "slot"]).any()
    assert shard_by_bytes(no_docs, 4, ["text", "doc_id"], "extra").count() == 0
