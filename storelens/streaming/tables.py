"""Rows that streams have landed, one folder per micro-batch.

A sink only ever writes the folder of its own batch, so its work grows with the
batch and not with what has landed before, and a batch that runs again after a
failure replaces its own rows. Readers keep, per key, the rows of the version
that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = ["modified_at", "date_modified"]


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All landed rows with the ``batch`` that brought them."""
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return spark.read.schema(T.StructType([*fields, T.StructField("batch", T.LongType())])).parquet(path)


def latest_batch(rows: DataFrame, *key: str) -> DataFrame:
    """The rows that the last batch to write a key gave it."""
    last = rows.groupBy(*key).agg(F.max("batch").alias("batch"))
    return rows.join(last, [*key, "batch"]).drop("batch")


def current_orders(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of every order's latest version.

    ``versions`` says for each order and batch how new the order's document was.
    It also knows orders whose latest version gives no rows, whose older rows
    therefore go. Only the versions of orders in ``rows`` are compared.
    """
    wanted = versions.join(rows.select("order_id").distinct(), "order_id", "left_semi")
    latest = wanted.groupBy("order_id").agg(F.max(F.struct(*VERSION, "batch"))["batch"].alias("batch"))
    return rows.join(latest, ["order_id", "batch"])
