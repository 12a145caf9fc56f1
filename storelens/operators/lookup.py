"""Look up many search texts in a table with one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_texts(records: DataFrame, values: Column, texts: Sequence[str | None]) -> DataFrame:
    """Every record once per text that one of its ``values`` (array of strings) contains, as column ``text``.

    Texts are trimmed and taken literally, in any case; blank and repeated ones
    are left out, and null values match nothing. The list of texts is part of
    the plan, so it should be one that a person or a form has entered.
    """
    wanted = dict.fromkeys(t.strip() for t in texts if t and t.strip())
    found = records.withColumn("_values", F.transform(F.array_compact(values), F.lower))
    hits = F.array_compact(F.array(*[F.when(F.exists("_values", lambda v: v.contains(F.lower(F.lit(t)))), F.lit(t)) for t in wanted]))
    return found.withColumn("text", F.explode(hits.cast("array<string>"))).drop("_values")
