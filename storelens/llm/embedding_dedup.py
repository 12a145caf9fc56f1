"""Group near-duplicate embeddings with spherical k-means cells and blocked cosine products.

Centres are fitted on a bounded sample; every vector then goes to the cell of
its nearest centre. A vector near a border may have partners across it, so it
is also compared with each cell that can hold one: with unit vectors, a partner
within the angle limit can lie beyond the plane between two centres only if the
vector is closer to that plane than the sine of the angle. No pair is missed.

Equal vectors are compared as one. Cells are cut into blocks, and every pair of
blocks is compared once, by matrix products in a task of its own, so no task
holds a cell. A vector is sent once for each block that it is compared with.
Where the data has no clear clusters these are all blocks, so blocks are as
large as a task can hold with ease.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.common import group_roots, stored
from storelens.sources.tables import load_table

SIMILARITY = 0.9
SAMPLE = 10_000
CELL_ROWS = 28_000
MAX_CELLS = 1024
BLOCK_ROWS = 32_768
BLOCK_NUMBERS = 1 << 21  # vector components in a block: long vectors make shorter blocks
TILE = (512, 4096)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means on unit vectors: assign by cosine, then renormalise the means."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(rounds):
        cell = np.argmax(sample @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.array(vectors.tolist(), float)
    # Scaled by a power of two, which changes no digit, so that squares of huge or tiny components stay finite and above 0.
    found = np.ldexp(found, -np.frexp(np.abs(found).max(axis=1, keepdims=True))[1])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _in_cells(vectors: DataFrame, centres: np.ndarray, similarity: float) -> DataFrame:
    """``vectors`` with the home ``cell`` of each and all cells that can hold its partners (``near_cells``)."""
    reach = np.sqrt(1 - similarity**2) + 1e-9
    gaps = np.maximum(np.linalg.norm(centres[:, None] - centres[None], axis=2), 1e-12)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = _unit(batch["embedding"]) @ centres.T
                home = np.argmax(cosine, 1)
                apart = (cosine[np.arange(len(batch)), home][:, None] - cosine) / gaps[home]
                yield batch.assign(cell=home, near_cells=[np.flatnonzero(row) for row in apart <= reach])

    schema = T.StructType([*vectors.schema, T.StructField("cell", T.LongType()), T.StructField("near_cells", T.ArrayType(T.LongType()))])
    return vectors.mapInPandas(assign, schema)


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors that are null, empty, zero, without an id or hold a null or
    non-finite component link with nothing, and so do vectors of different lengths. Repeated vectors
    link with each other. ``component_id`` is the smallest ``vec_id`` reachable.
    """
    spark = vectors.sparkSession
    # Single-precision vectors are stored and sent as they come; every product that decides is in double precision.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    exact = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    sound = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    rows = stored(exact.withColumn("sound", F.coalesce(F.expr(sound), F.lit(False))), "vectors")
    distinct = stored(
        rows.where("sound").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    links = None
    for (width,) in distinct.select(F.size("embedding")).distinct().collect():
        same = distinct.where(F.size("embedding") == width)
        sample = _unit(same.orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas()["embedding"])
        cells = int(min(MAX_CELLS, len(sample), 1 + same.count() // CELL_ROWS))
        block_rows = max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // width))
        found = stored(_compare(_in_cells(same, fit_centres(sample, cells), similarity), similarity, block_rows), "compared")
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = spark.createDataFrame([], "a long, b long, others long")
    counts = links.groupBy("a").agg(F.sum("others").alias("others")).withColumnRenamed("a", "node")
    roots = group_roots(links.select("a", "b"))
    groups = stored(
        distinct.drop("embedding").join(counts, "node", "left").join(roots, "node", "left").select(
            "node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")),
        "vector-groups",
    )
    named = rows.where("sound").join(distinct.select("embedding", "node"), "embedding").select("vec_id", "node").join(groups, "node").drop("node")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare(vectors: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """(a, b, others): how many others a vector links with in a pair of blocks (``b`` is itself), and links that join the groups found there."""
    cells = stored(vectors, "cells")
    sizes = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")))  # a row per cell
    block = lambda part: F.shiftleft("cell", 32) + part
    own = cells.join(sizes, "cell").withColumn("own", block(F.pmod(F.xxhash64("node"), "blocks"))).drop("cell", "blocks")
    met = own.withColumn("cell", F.explode("near_cells")).drop("near_cells").join(sizes, "cell")
    other = met.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("other", block(F.col("part")))
    pairs = other.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "embedding")

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        sides = [rows[rows["own"] == low], rows[rows["own"] == high]]
        out = [(np.zeros(0, np.int64),) * 3]
        if len(sides[0]) and len(sides[1]):
            (x, y), (a, b) = [_unit(side["embedding"]) for side in sides], [side["node"].to_numpy() for side in sides]
            copies = [side["copies"].to_numpy() for side in sides]
            others = [np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)]
            for r, c, near in _near_tiles(x, y, similarity):
                near &= a[r, None] != b[c]
                others[0][r] += near @ copies[1][c]
                if low != high:
                    others[1][c] += copies[0][r] @ near
                i, j = _joining(near)
                out.append((a[r[i]], b[c[j]], np.zeros(len(i), np.int64)))
            for ids, count in zip((a, b), others, strict=True):
                out.append((ids[count > 0], ids[count > 0], count[count > 0]))
        return pd.DataFrame({name: np.concatenate(column) for name, column in zip(("a", "b", "others"), zip(*out, strict=True), strict=True)})

    return pairs.groupBy("low", "high").applyInPandas(compare, "a long, b long, others long")


def _near_tiles(x: np.ndarray, y: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, which of them are near) wherever rows of ``x`` are near rows of ``y``.

    Single precision finds where to look, with room for its rounding; double precision decides.
    """
    short_x, short_y = x.astype("f4"), np.ascontiguousarray(y.T, "f4")
    for i in range(0, len(x), TILE[0]):
        for j in range(0, len(y), TILE[1]):
            likely = short_x[i: i + TILE[0]] @ short_y[:, j: j + TILE[1]] >= similarity - 1e-4
            r = np.flatnonzero(likely.any(1))
            if len(r):
                c = np.flatnonzero(likely[r].any(0))
                yield i + r, j + c, x[i + r] @ y[j + c].T >= similarity


def _joining(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that join the same groups as all links of ``near`` do, about one for each row and column."""
    r, c = np.nonzero(near)
    if len(r) <= sum(near.shape):
        return r, c
    first_column, first_row = np.argmax(near, 1), np.argmax(near, 0)
    rows, columns = np.unique(r), np.unique(c)
    spare = _unjoined(r, c, first_column, first_row, len(near))
    return np.concatenate([rows, first_row[columns], r[spare]]), np.concatenate([first_column[rows], columns, c[spare]])


def _unjoined(rows: np.ndarray, columns: np.ndarray, first_column: np.ndarray, first_row: np.ndarray, n: int) -> np.ndarray:
    """Positions of links that join groups which each row's and column's first link leave apart."""
    root = list(range(n + len(first_row)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for r in np.unique(rows).tolist():
        root[find(r)] = find(n + int(first_column[r]))
    for c in np.unique(columns).tolist():
        root[find(n + c)] = find(int(first_row[c]))
    label = np.array([find(k) for k in range(len(root))])
    kept = []
    for k in np.flatnonzero(label[rows] != label[n + columns]).tolist():
        a, b = find(int(rows[k])), find(n + int(columns[k]))
        if a != b:
            root[a] = b
            kept.append(k)
    return np.array(kept, int)


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of the folder with its near-duplicate group."""
    return near_duplicates(load_table(spark, folder, "embeddings"))
