"""Array helpers that tolerate missing elements (Spark's ANSI mode raises on an out-of-range index)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(arr, index) -> Column:
    """Element ``index`` (1-based; negative counts from the end) of an array, or null when there is none."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.try_element_at(arr if isinstance(arr, Column) else F.col(arr), idx)
