"""Numbering rows over many partitions loses and repeats nothing."""

import pytest
from pyspark.sql import functions as F

from pingwise.operators.catalog import assign_new_ids
from pingwise.operators.dashboards import ranked
from pingwise.operators.sequences import with_running_totals


@pytest.fixture
def sixteen(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows(spark, n):
    key = F.xxhash64("id")
    return spark.range(n).select(key.alias("k"), F.col("id").alias("payload"), F.repeat(F.lit("x"), 20).alias("text"))


@pytest.mark.parametrize("n", [100_000, 1_000_000])
def test_full_rankings_number_every_row_once(spark, sixteen, n):
    got = ranked(rows(spark, n), [F.desc("k")], None).select("rank")
    assert got.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (n, n, 1, n)


def test_new_shop_ids_are_complete(spark, sixteen):
    n = 200_000
    feed = spark.range(n).select(
        F.col("id").alias("_rid"), F.lit("new").alias("outcome"), F.lit("x").alias("name"),
        F.lit(None).cast("long").alias("_target"), F.col("id").alias("_ord"))
    current = spark.range(5).select(F.col("id").alias("shop_id"))
    got = assign_new_ids(feed, current)
    assert got.agg(F.count("*"), F.countDistinct("_new_id"), F.min("_new_id"), F.max("_new_id")).first() == (n, n, 5, n + 4)


def test_running_totals_equal_a_plain_sum(spark, sixteen):
    df = rows(spark, 5000).withColumn("size", F.col("payload") % 7)
    got = with_running_totals(df, ["k"], {"before": F.col("size")}).orderBy("k").collect()
    total = 0
    for r in got:
        assert r["before"] == total
        total += r["size"]
