"""Cutting a corpus into contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.llm.batches import without
from pingwise.session import store_rows


def with_prefix_sums(docs: DataFrame, order: list[str], amounts: dict) -> DataFrame:
    """Add, for each ``name: amount``, the sum of the amount over all rows before the row in ``order``.

    Rows are sorted into ranges and stored once. The totals of the ranges, one row for each, give what comes before a range; a running sum
    gives what comes before a row inside its own. Rows that tie in ``order`` must have equal amounts.
    """
    rows = store_rows(docs.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    ranges = totals.select("_range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in amounts))
    return rows.join(F.broadcast(ranges), "_range").select(
        *(rows[f"`{c}`"] for c in docs.columns),
        *((F.col(f"_{name}") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).alias(name) for name, amount in amounts.items()))


def shard_by_bytes(docs: DataFrame, n_shards: int, order: list[str], size: str) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, without gaps inside a shard).

    Rows are put in the order of the columns ``order`` and every row learns how many bytes
    come before it: the totals of all earlier ranges plus a running sum inside its
    own range. Cuts lie at equal fractions of the total; a row goes to the shard
    that holds its middle byte, so a shard misses its target by at most one row's size.

    ``size`` names a column of positive whole numbers; a null size counts as one byte. Rows
    that tie in ``order`` are neighbours in any order. Columns ``shard`` and ``slot``
    that ``docs`` already has are replaced. An empty table gives an empty result.
    """
    docs = without(docs, ["shard", "slot"])
    amount = F.coalesce(F.col(size), F.lit(1))
    keys = [*order, size]
    placed = with_prefix_sums(docs, keys, {"_bytes_before": amount, "_rows_before": F.lit(1)})
    total = placed.agg(F.sum(amount)).scalar()
    middle = (2 * F.col("_bytes_before") + amount).cast("decimal(38,0)")
    placed = placed.withColumn("shard", F.floor(middle * n_shards / (2 * total)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_rows_before").alias("_first"))  # one row per shard
    return (placed.join(F.broadcast(first), "shard")
            .withColumn("slot", (F.col("_rows_before") - F.col("_first")).cast("long"))
            .select(*docs.columns, "shard", "slot"))
