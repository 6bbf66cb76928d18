"""Adding columns to a DataFrame from a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def without(df: DataFrame, names) -> DataFrame:
    """``df`` without columns named like ``names`` in any letter case."""
    taken = {n.lower() for n in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in taken))


def add_columns(df: DataFrame, reads: str, schema: str, make: Callable, keep: bool = True) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``make`` computes from the column ``reads``.

    ``make`` gets the values of one batch as a list and returns one list per new
    column. Other columns pass through as Arrow data, ``reads`` only if ``keep`` is true. A column that already has
    the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(schema)
    rest = [c for c in df.columns if c.lower() not in {f.name.lower() for f in new} and c.lower() != reads.lower()]
    passed = keep and reads.lower() not in {f.name.lower() for f in new}
    # the column that is read travels last and once
    sent = df.select(*(df[f"`{c}`"] for c in rest), df[f"`{reads}`"])
    out = T.StructType(sent.schema.fields[:len(rest) + passed] + new.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            made = make(batch.column(batch.num_columns - 1).to_pylist())
            arrays = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(rest) + passed] + arrays, names=out.names)

    return sent.mapInArrow(run, out)
