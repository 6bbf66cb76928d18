"""Erasing what the stored tables hold about users who ask for it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.plans.summaries import refresh_periodic_summaries

#: A text names a user by one of these words and a number, with only these signs between them.
NAMED_USER = r"(?i)(?:utente|user[ _]id|user)[\p{IsWhite_Space}:=\"\\]*([0-9]+)"


def names_user(text: str, users: list[int]) -> Column:
    """Whether a text names one of the users; null names nobody."""
    numbers = F.transform(F.regexp_extract_all(text, F.lit(NAMED_USER), F.lit(1)), lambda n: F.regexp_replace(n, "^0+(?=.)", ""))
    return F.coalesce(F.arrays_overlap(numbers, F.array(*(F.lit(str(u)) for u in users))), F.lit(False))


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], users: list[int], as_of, out_dir: str) -> DataFrame:
    """Write every table anew under ``out_dir`` without the users' rows: ``table_name, rows_before, rows_erased, rows_left``.

    Rows belong to a user by their ``user_id``, or by what their ``value`` says where a table has none. Summaries are then built
    again from the events that are left. The old tables stay as they are: once this returns, all new ones are complete, and whoever owns the
    old ones points readers at the new folder and removes them.
    """
    counts = []
    for name, rows in tables.items():
        theirs = F.col("user_id").isin(users) if "user_id" in rows.columns else names_user("value", users)
        path = os.path.join(out_dir, f"{name}.parquet")
        rows.filter(~theirs).write.parquet(path)
        before, left = rows.count(), spark.read.schema(rows.schema).parquet(path).count()
        counts.append((name, before, before - left, left))
    events = spark.read.schema(tables["user_events"].schema).parquet(os.path.join(out_dir, "user_events.parquet"))
    refresh_periodic_summaries(spark, events, as_of, os.path.join(out_dir, "summaries"))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
