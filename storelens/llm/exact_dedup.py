"""Exact de-duplication with a keyed streaming state that never expires.

Documents are landed as small fingerprint rows: digest, id and the file that
holds the content. A streaming aggregation keeps, per digest, the row to keep
and the number of copies; its state lives on disk in RocksDB and has no
watermark, so a copy is recognised however late it comes. Copies are combined
before the shuffle, so a text that makes up a third of the corpus costs each
task one row. Every hit is then checked on the full bytes: a document whose
text differs from the kept one in spite of an equal digest is grouped anew by
its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.session import fresh_dir
from storelens.sources.tables import load_table

#: Keyed state on disk. Reserving disk ahead of writing would cost 4 MB for every partition of the state, however small;
#: all partitions of an executor share one bounded cache.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def land_fingerprints(docs: DataFrame, landing: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append one row per document to the landing folder: digest, size, id and content file."""
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", digest(text).alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"),
        F.input_file_name().alias("content_file"),
    ).write.mode("append").parquet(landing)


def update_state(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Fold newly landed rows into the keyed state; returns the kept row and copies of every digest so far.

    ``state`` holds the stream's progress, its keyed state and the rows it has
    reported. Call it again after landing more documents: only those are read.
    A batch that runs again after a failure overwrites its own report.
    """
    rows = spark.readStream.schema("doc_id long, digest string, bytes long, content_file string").parquet(landing)
    groups = rows.groupBy("digest", "bytes").agg(
        F.max(F.struct("doc_id", "content_file")).alias("keep"), F.count(F.lit(1)).alias("copies")
    )
    reports = f"{state}/reports"

    def report(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{reports}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/progress")
            .trigger(availableNow=True).foreachBatch(report).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    reported = spark.read.schema(
        "digest string, bytes long, keep struct<doc_id: long, content_file: string>, copies long, batch int"
    ).parquet(reports)
    return reported.groupBy("digest", "bytes").agg(F.max_by("keep", "copies").alias("keep"), F.max("copies").alias("copies"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: the document that stays for its text, and how many share the text.

    Equal texts are byte-for-byte equal; a null text counts as empty. Of equal
    texts the largest ``doc_id`` stays, a null one only where no other has the
    text; repeated rows with that id are all marked as kept. An empty table
    gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    landing, state = fresh_dir(spark, "fingerprints"), fresh_dir(spark, "dedup-state")
    land_fingerprints(docs, landing, digest)
    groups = stored(  # as a table of its own, so that Spark can split the rows of a hot text when it joins them
        update_state(spark, landing, state).select(
            "digest", "bytes", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size")
        ),
        "texts",
    )
    rows = spark.read.schema("doc_id long, digest string, bytes long").parquet(landing)
    grouped = stored(rows.join(groups, ["digest", "bytes"]), "grouped")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
    colliding = stored(_colliding(texts, grouped), "colliding")
    if not colliding.isEmpty():
        grouped = _regroup(grouped, colliding, texts)
    return grouped.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _colliding(texts: DataFrame, grouped: DataFrame) -> DataFrame:
    """Digests that more than one text has.

    Each task first reduces its copies of a text to one row, so a hot text is
    compared once per task and not once per copy.
    """
    hits = grouped.where(F.col("group_size") > 1).select("doc_id", "digest").distinct()
    found = texts.join(hits, ["doc_id", "digest"], "left_semi").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
    return found.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > 1).select("digest")


def _regroup(grouped: DataFrame, colliding: DataFrame, texts: DataFrame) -> DataFrame:
    """Group the documents of colliding digests by their texts."""
    differing = stored(texts.join(colliding, "digest", "left_semi"), "differing")
    own = differing.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    mended = differing.join(own, "text").select("doc_id", "keep_id", "group_size", "digest")
    rest = grouped.join(colliding, "digest", "left_anti")
    return rest.select(*mended.columns).unionByName(mended)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the document that stays for its text."""
    found = deduplicate(load_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
