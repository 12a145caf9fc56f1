"""Deal documents into shards of near-equal bytes, tokens and rows by vector bin packing.

Documents with equal texts form a group with a vector of shares: of all bytes,
all tokens and all rows. Every group goes to the shard whose remaining room has
the largest dot product with that vector, largest groups first, among those that
have bytes to spare: bytes are the measure that must come out equal.

Groups above ``HEAVY`` of any measure are few however large the corpus (their
shares add up to one per measure), so they are placed first, in one step. Only
those larger than a whole shard are split, into as few pieces as fit. All others
are placed per partition, each partition filling every shard in proportion to the
room that the heavy groups left, which evens out the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.sources.tables import load_table

HEAVY = 1 / 4096
ROWS_PER_BUCKET = 1000
MEASURES = ["bytes", "tokens", "rows"]


def place(vectors: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each vector: the largest dot product with the remaining room, which is updated in place.

    Only shards with room for the first measure count; where none has, the one with most room for it is taken.
    """
    order, shard = np.argsort(-vectors.max(1), kind="stable"), np.zeros(len(vectors), int)
    for k in order.tolist():
        fits = room[:, 0] >= vectors[k, 0]
        shard[k] = best = int(np.argmax(np.where(fits, room @ vectors[k], -np.inf)) if fits.any() else np.argmax(room[:, 0]))
        room[best] -= vectors[k]
    return shard


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, to rows (doc_id, group_key, bytes, tokens, ...).

    Measures must not be null. Ties go to the lower shard. An empty table stays empty.
    """
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens")).first()
    whole = {m: float(total[m] or 1) for m in MEASURES}
    sums = [F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens")]
    share = F.greatest(*[F.col(m) / whole[m] for m in MEASURES])
    groups = stored(rows.groupBy("group_key").agg(*sums).withColumn("share", share), "groups")

    # At most one per HEAVY of each measure, so both tables below are small by construction.
    large = groups.where(F.col("share") > HEAVY).select("group_key", F.ceil(F.col("share") * shards).alias("pieces"))
    dealt = rows.join(F.broadcast(large), "group_key").withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).drop("pieces")
    heavy = dealt.groupBy("group_key", "piece").agg(*sums).orderBy("group_key", "piece").toPandas()
    room = np.full((shards, len(MEASURES)), 1 / shards)
    heavy["shard"] = place((heavy[MEASURES] / [whole[m] for m in MEASURES]).to_numpy(float), room)
    left = np.maximum(room, 0)
    spark = rows.sparkSession
    placed = spark.createDataFrame(heavy[["group_key", "piece", "shard"]].values.tolist(), "group_key long, piece long, shard int")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := [batch for batch in batches if len(batch)]:
            held = pd.concat(parts)
            vectors = (held[MEASURES] / [whole[m] for m in MEASURES]).to_numpy(float)
            own = left * vectors.sum(0) / np.maximum(left.sum(0), 1e-12)
            yield pd.DataFrame({"group_key": held["group_key"], "shard": place(vectors, own)})

    light = groups.where(F.col("share") <= HEAVY).select("group_key", *MEASURES).repartition("group_key")
    filled = light.mapInPandas(fill, "group_key long, shard int")
    both = dealt.join(F.broadcast(placed), ["group_key", "piece"]).drop("piece").unionByName(rows.join(filled, "group_key"))
    return _numbered(stored(both.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(1 + total.rows // (shards * ROWS_PER_BUCKET)))), "placed"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Gapless ``slot`` per shard, counted bucket by bucket so that no task holds a whole shard."""
    sizes = rows.groupBy("shard", "bucket").count()
    before = sizes.selectExpr("shard", "bucket", "sum(count) over (partition by shard order by bucket) - count as before")
    numbered = rows.selectExpr("*", "row_number() over (partition by shard, bucket order by doc_id) - 1 as place")
    return numbered.join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("place")).drop("bucket", "before", "place")


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document of the folder in one of the shards; a null text counts as empty. Tokens are runs of non-blanks."""
    text = F.coalesce("text", F.lit(""))
    measured = stored(
        load_table(spark, folder, "documents").select(
            "doc_id", F.xxhash64(text).alias("group_key"), (F.octet_length(text) + 1).cast("long").alias("bytes"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.crc32(text).alias("text_crc32"),
        ),
        "measured",
    )
    return shard_rows(measured, shards).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens",
    )
