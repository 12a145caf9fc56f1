"""Prepare a folder of documents for instruction training, stage by stage.

Toxic documents go, then exact copies, then near copies; what stays is packed
into training sequences. Every stage reads all that the one before it kept,
from files, so a lost executor costs a few tasks and not an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.llm.exact_dedup import deduplicate, sha256
from storelens.llm.jaccard_join import similar_groups
from storelens.llm.packing import pack_examples, word_vocabulary
from storelens.llm.toxicity import THRESHOLD, fit_toxicity, held_out, toxicity
from storelens.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    model = fit_toxicity(docs, load_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(toxicity(model)("text")["score"] < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; a repeated row stays once."""
    found = deduplicate(docs).where("kept").groupBy("doc_id", "digest").count()
    kept = stored(found.select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"), "count"), "kept")
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (sha256(F.coalesce(docs["text"], F.lit(""))) == kept["kept_digest"])
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return docs.join(kept, same, "left_semi")
    once = docs.join(repeated, same, "left_semi").withColumn("text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "text"])
    return docs.join(kept.where("count = 1"), same, "left_semi").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles; documents without an id stay."""
    first = similar_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4,096."""
    return pack_examples(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
