"""Tables that change by adding files: every batch is a folder of its own, and the newest row of a key counts.

A batch costs what it holds, not what the table holds, and no stored file is ever changed or removed. A batch that comes again, as
after a stop, is recognised by its name and left out.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Begins the name of a folder that holds the newest rows of all batches up to its version.
MERGED = "merged"
#: Folders after which :meth:`VersionedTable.append` merges them for the next reader.
MERGE_AFTER = 50


class Part(NamedTuple):
    version: int
    batch: str
    folder: str


class VersionedTable:
    """A table under ``path``, partitioned by ``partition``, in which ``keys`` tell rows apart and determine the partition.

    One writer at a time. ``schema`` lists the rows' columns, ``partition`` among them. A folder counts once Spark has
    marked it complete; what a failed write leaves is never read. Folders that a merged one replaces stay for :meth:`history`; they
    may be archived once no reader needs it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], partition: str):
        self.spark, self.path, self.keys, self.partition = spark, path, keys, partition
        rest = [f for f in schema.fields if f.name != partition]
        self.schema = T.StructType([*rest, schema[partition]])
        self._stored = T.StructType([*rest, T.StructField("batch", T.StringType()), T.StructField("version", T.LongType()), schema[partition]])

    def _glob(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, pattern))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [s.getPath().toString() for s in found or []]

    def parts(self) -> list[Part]:
        """All complete folders, oldest first."""
        found = []
        for marker in self._glob("batch=*/version=*/_SUCCESS"):
            folder = os.path.dirname(marker)
            batch, version = (name.split("=", 1)[1] for name in folder.split("/")[-2:])
            found.append(Part(int(version), batch, folder))
        return sorted(found)

    def _write(self, rows: DataFrame, batch: str) -> None:
        # an unfinished folder keeps its number, so a new attempt never writes into it
        taken = [int(folder.rsplit("=", 1)[1]) for folder in self._glob("batch=*/version=*")]
        (rows.select(*self.schema.names).hint("rebalance", self.partition)
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(self.partition)
         .parquet(os.path.join(self.path, f"batch={batch}", f"version={max(taken, default=0) + 1}")))

    def append(self, rows: DataFrame, batch: str) -> None:
        """Add a batch with unique keys; nothing happens if one of this name is complete."""
        parts = self.parts()
        if batch in {p.batch for p in parts}:
            return
        self._write(rows, batch)
        since = next((i for i, p in enumerate(reversed(parts)) if p.batch.startswith(MERGED)), len(parts))
        if since >= MERGE_AFTER:
            self.merge()

    def merge(self, keep=None) -> None:
        """Store the newest row of every key in one folder, which later reads start from; ``keep`` may leave rows out for good."""
        parts, rows = self.parts(), self.current()
        self._write(rows if keep is None else rows.filter(keep), f"{MERGED}-{parts[-1].version if parts else 0}")

    def _read(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).option("basePath", self.path).parquet(*(p.folder for p in parts))

    def history(self, batch: str | None = None) -> DataFrame:
        """Rows as each batch (or one of them) wrote them, with its name as ``batch``."""
        return self._read([p for p in self.parts() if not p.batch.startswith(MERGED) and batch in (None, p.batch)]).drop("version")

    def current(self, without: str | None = None) -> DataFrame:
        """The newest row of each key. A filter on ``partition`` reaches the files. A batch named by ``without`` is passed over."""
        parts = self.parts()
        base = max((i for i, p in enumerate(parts) if p.batch.startswith(MERGED)), default=0)
        parts = [p for p in parts[base:] if p.batch != without]
        rows = self._read(parts)
        if len(parts) > 1:
            newest = Window.partitionBy(self.partition, *(k for k in self.keys if k != self.partition)).orderBy(F.desc("version"))
            rows = rows.withColumn("_newest", F.row_number().over(newest)).filter("_newest = 1")
        return rows.select(*self.schema.names)

    def partitions(self, folders: set[str]) -> set[str]:
        """Values of the partition column in some complete folders, as text; reads no file."""
        found = (folder.rsplit("/", 1) for folder in self._glob(f"batch=*/version=*/{self.partition}=*"))
        return {value.split("=", 1)[1] for folder, value in found if folder in folders}
