"""Per-key sequences that stay balanced when one key holds a large share of rows.

A window over ``partitionBy(user)`` sends all of a user's rows to one task; a
demo or bot account with a third of all rows would then run alone. These
helpers split each key's timeline into chunks (days), number and accumulate
inside each chunk in parallel, and carry offsets between chunks through a small
per-(key, chunk) summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.session import store_rows


def chunked_row_number(df: DataFrame, key: str, chunk, order: list, name: str = "seq") -> DataFrame:
    """1-based position of each row within its ``key`` in ``order``; ``chunk`` must be monotone in ``order``."""
    df = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(key, "_chunk").orderBy(*order)
    df = df.withColumn("_pos", F.row_number().over(inner))
    sizes = df.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (df.join(offsets, [key, "_chunk"])
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_chunk", "_pos", "_offset"))


def with_running_totals(df: DataFrame, order: list, totals: dict) -> DataFrame:
    """Add, for each ``name: amount``, the sum of the amount over all rows sorting before the row.

    The rows are split by ranges of ``order`` and stored once, each with the number of
    its range. Range totals (one row per range) and positions inside a range are both
    taken from that one copy, so they always agree, whatever columns a later step reads.
    ``order`` must be a total order, or rows that tie must have equal amounts.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    rows = store_rows(ranged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(*(F.sum(a).alias(f"_sum_{n}") for n, a in totals.items()))
    offsets = sums.select("_range", *(F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_off_{n}")
                                      for n in totals))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumns({f"_in_{n}": F.coalesce(F.sum(a).over(inside), F.lit(0)) for n, a in totals.items()})
            .join(F.broadcast(offsets), "_range")
            .withColumns({n: F.col(f"_off_{n}") + F.col(f"_in_{n}") for n in totals})
            .drop("_range", *(f"_off_{n}" for n in totals), *(f"_in_{n}" for n in totals)))
