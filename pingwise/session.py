"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pingwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    On a cluster pass ``master=None`` and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder, so tests and laptops work; a cluster
    session without it is an error, because a machine-local folder is not
    visible to every executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="pingwise-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one intermediate table."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


_stored = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove what :func:`store_rows` writes inside the block when it ends, and nothing else.

    For work that leaves its results elsewhere, like each batch of a stream that never ends.
    """
    outer, _stored.paths = getattr(_stored, "paths", None), []
    try:
        yield
    finally:
        made, _stored.paths = _stored.paths, outer
        for path in made:
            table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(table, True)


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps all see the same rows, and a lost executor costs no recomputation
    of the steps before. The table stays for as long as the result may be read, unless :func:`temporary_tables` surrounds the call.
    """
    path = scratch_path(df.sparkSession, name)
    if getattr(_stored, "paths", None) is not None:
        _stored.paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Rows that grow with the input, as one side of a join: both sides are dealt out by key.

    Spark would judge such a table by its files. Compressed or multiplied rows are many times larger in memory, where a
    broadcast holds them whole on the driver and on every executor.
    """
    return df.hint("merge")
