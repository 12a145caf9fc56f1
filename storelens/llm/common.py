"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.identity import connected_components
from storelens.session import fresh_dir

MASK_BITS = 22


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Cuts the lineage: later stages read files that survive a lost executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; ``links`` has bigint columns ``a`` and ``b``."""
    edges = stored(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(edges, nodes)


def id_mask(ids: DataFrame, column: str) -> np.ndarray:
    """A bit per hash bucket that holds one of the ids: half a megabyte whatever the number of ids.

    A pre-filter without false negatives; an exact join must follow it.
    """
    bucket = F.col(column).bitwiseAND(F.lit((1 << MASK_BITS) - 1))
    words = ids.select(F.shiftright(bucket, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
    mask = np.zeros(1 << (MASK_BITS - 6), np.int64)
    for word, bits in words.groupBy("word").agg(F.expr("bit_or(bit)")).collect():
        mask[word] = bits
    return mask


def in_mask(mask: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids fall in a bucket of the mask."""
    bucket = ids.astype(np.int64) & ((1 << MASK_BITS) - 1)
    return (mask[bucket >> 6] >> (bucket & 63)) & 1 == 1


def by_bytes(texts: list[str], most: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``most`` characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def long(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())
