"""Text normalisation shared by message keys and prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware leading/trailing white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized_interests(c: Column) -> Column:
    """Comma-separated interests: items stripped, lower-cased, empties dropped, sorted, re-joined (repeats kept)."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.lower(strip(x)))
    return F.array_join(F.array_sort(F.filter(items, lambda x: x != "")), ",")


def age_band(age: Column) -> Column:
    """Five-year band 'L-H' (30 -> '30-34'); a NULL age counts as 0."""
    low = F.floor(F.coalesce(age, F.lit(0)) / 5) * 5
    return F.concat(low.cast("string"), F.lit("-"), (low + 4).cast("string"))
