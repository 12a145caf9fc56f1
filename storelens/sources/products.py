"""Product documents (catalogue and stock snapshot) flattened to tables.

The catalogue is small next to the order feed, but nothing here relies on it:
every step is a projection or an equi-join on the product id, planned by Spark.
HTML entities are decoded by a vectorised pandas UDF only for text that holds
an ``&``; tags and white space are handled by native regular expressions.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from pyspark.sql import types as T

from storelens.functions.parsing import number_or_zero

NAMED = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

PRODUCT_DOC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("regular_price", T.StringType()),
        T.StructField("sale_price", T.StringType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("stock_status", T.StringType()),
        T.StructField("manage_stock", T.BooleanType()),
        T.StructField("categories", NAMED),
        T.StructField("tags", NAMED),
        T.StructField(
            "attributes",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("option", T.StringType())])),
        ),
        T.StructField("description", T.StringType()),
        T.StructField("images", T.ArrayType(T.StructType([T.StructField("src", T.StringType())]))),
        T.StructField("date_modified", T.StringType()),
    ]
)


def read_product_docs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_DOC_SCHEMA).parquet(path)


@F.pandas_udf(T.StringType())
def _unescape_entities(text: pd.Series) -> pd.Series:
    """Decode named and numeric HTML entities; a non-breaking space becomes a plain space."""
    return text.map(lambda v: None if v is None else html.unescape(v).replace("\xa0", " "))


def clean_html_text(c: Column) -> Column:
    """Tags removed, entities decoded, white space collapsed, trimmed; null stays null."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    decoded = F.when(no_tags.contains("&"), _unescape_entities(no_tags)).otherwise(no_tags)
    return F.trim(F.regexp_replace(decoded, r"\s+", " "))


def ingest_products(docs: DataFrame) -> DataFrame:
    """One row per product document: clean names, numeric prices, category and tag lists, counts."""
    variations = (
        docs.where(F.col("parent_id") > 0).groupBy(F.col("parent_id").alias("_pid")).agg(F.count(F.lit(1)).alias("variation_count"))
    )
    base = docs.select(
        F.col("id").alias("product_id"),
        "parent_id",
        "type",
        "status",
        clean_html_text(F.col("name")).alias("name"),
        "sku",
        number_or_zero(F.col("price")).alias("price"),
        number_or_zero(F.col("regular_price")).alias("regular_price"),
        number_or_zero(F.col("sale_price")).alias("sale_price"),
        "stock_quantity",
        "stock_status",
        F.transform("categories", lambda c: c["name"]).alias("categories"),
        F.transform("tags", lambda c: c["name"]).alias("tags"),
        F.coalesce(F.size("images"), F.lit(0)).cast("int").alias("image_count"),
        clean_html_text(F.col("description")).alias("description_text"),
    )
    joined = base.join(variations, base["product_id"] == variations["_pid"], "left")
    return joined.select(
        "product_id", "parent_id", "type", "status", "name", "sku", "price", "regular_price", "sale_price",
        "stock_quantity", "stock_status", "categories", "tags", "image_count",
        F.coalesce(F.col("variation_count"), F.lit(0)).cast("bigint").alias("variation_count"),
        "description_text",
    )


def ingest_stock(docs: DataFrame) -> DataFrame:
    """Published products and their published variations, with inherited names and categories."""
    published = docs.where(F.col("status") == "publish")
    parents = published.where(F.coalesce(F.col("type"), F.lit("")) != "variation").select(
        F.col("id").alias("product_id"),
        F.col("parent_id"),
        clean_html_text(F.col("name")).alias("name"),
        F.col("sku"),
        at(F.transform("categories", lambda c: c["name"]), 1).alias("category"),
        F.col("stock_quantity"),
        F.col("stock_status"),
        number_or_zero(F.col("price")).alias("price"),
        F.col("type"),
    )
    variations = published.where(F.col("type") == "variation")
    p = parents.select(
        F.col("product_id").alias("_pid"), F.col("name").alias("_pname"), F.col("category").alias("_pcat")
    )
    var_rows = variations.join(p, variations["parent_id"] == p["_pid"], "inner").select(
        F.col("id").alias("product_id"),
        F.col("parent_id"),
        F.concat_ws(" - ", F.col("_pname"), F.transform("attributes", lambda a: a["option"])).alias("name"),
        F.col("sku"),
        F.coalesce(at(F.transform("categories", lambda c: c["name"]), 1), F.col("_pcat")).alias("category"),
        F.col("stock_quantity"),
        F.col("stock_status"),
        number_or_zero(F.col("price")).alias("price"),
        F.col("type"),
    )
    rows = parents.unionByName(var_rows)
    qty = F.coalesce(F.col("stock_quantity"), F.lit(0).cast("bigint"))
    return rows.select(
        "product_id",
        "parent_id",
        "name",
        "sku",
        "category",
        qty.alias("stock_quantity"),
        F.coalesce(F.col("stock_status"), F.when(qty != 0, F.lit("instock")).otherwise(F.lit("unknown"))).alias(
            "stock_status"
        ),
        "price",
        (F.col("type") == "variation").alias("is_variation"),
        "type",
    )
