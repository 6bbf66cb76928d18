"""Reading the stored tables of a data folder (one ``NAME.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pingwise.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               spread: bool = True) -> DataFrame:
    """Read one table with its declared schema, projected to ``columns``.

    Projection happens at the scan, so Parquet reads only the listed columns.
    A table stored in fewer splits than the session has cores (a small table in
    one file) is spread round-robin so that all cores work; large tables are
    left as scanned.
    """
    ensure_utc(spark)
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return spread_small(df) if spread else df


def ensure_utc(spark: SparkSession) -> None:
    """Evaluate times in UTC: stored times are UTC, and hour, day and month buckets depend on the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a DataFrame over all cores when it arrives in fewer partitions than cores.

    Round-robin references no column, so later projections still prune the
    scan; Spark sorts rows before a round-robin split, so a retried task sends
    every row to the same partition again.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
