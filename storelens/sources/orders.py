"""Order documents as fetched from the shop's REST API, flattened to tables.

A document may be fetched several times (later versions carry a later
``date_modified``; replays are exact copies). Every table here starts from the
latest version of each order, chosen with one shuffle on the order id; the
nested line items are then flattened with ``posexplode`` inside the same stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.parsing import MONEY, blank_to_null, money_or_zero, number_or_zero, parse_iso_ntz

KV = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))

BILLING = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ["first_name", "last_name", "phone", "email", "address_1", "address_2", "city", "state", "postcode"]
    ]
)

LINE_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("variation_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("subtotal", T.StringType()),
        T.StructField("total", T.StringType()),
        T.StructField("meta_data", KV),
    ]
)

ORDER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("date_created", T.StringType()),
        T.StructField("date_modified", T.StringType()),
        T.StructField("total", T.StringType()),
        T.StructField("discount_total", T.StringType()),
        T.StructField("shipping_total", T.StringType()),
        T.StructField("payment_method_title", T.StringType()),
        T.StructField("billing", BILLING),
        T.StructField("line_items", T.ArrayType(LINE_ITEM)),
        T.StructField("coupon_lines", T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))),
        T.StructField("meta_data", KV),
    ]
)

#: Size of the filter that finds orders with several documents: half a million words at most.
ORDER_BITS = 1 << 25


def read_order_docs(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed order documents (Parquet) with the declared nested schema."""
    return spark.read.schema(ORDER_DOC_SCHEMA).parquet(*paths)


def latest_order_docs(docs: DataFrame) -> DataFrame:
    """Keep the version with the greatest ``date_modified`` per order id.

    Exact replays tie and are interchangeable; the raw text breaks the rare
    tie between different texts of one instant so the choice is deterministic.
    Documents are dealt out by id first and sorted afterwards: sorting whole
    input files, to thin out replays before they travel, would spill to disk.
    Cut ``docs`` down to the columns you need, since all of them are shuffled.
    """
    w = Window.partitionBy("id").orderBy(
        F.col("_modified_at").desc_nulls_last(), F.col("date_modified").desc_nulls_last()
    )
    return (
        docs.repartition("id")
        .withColumn("_modified_at", parse_iso_ntz(F.col("date_modified")))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "_modified_at")
    )


def _orders_with_versions(docs: DataFrame) -> tuple[DataFrame, Column]:
    """A small table, and the condition under which a document matches it: always if its order has several documents.

    Each id hashes to one of ``ORDER_BITS`` bits, kept in words of 64, so the table can be broadcast however many orders
    there are. A few orders with a single document share a bit with others and match too.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(ORDER_BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    repeated = docs.groupBy("id").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    return F.broadcast(words), (word == F.col("_word")) & (F.getbit(F.col("_bits"), place) == 1)


def latest_landed_docs(docs: DataFrame) -> DataFrame:
    """``latest_order_docs`` for all the documents of a shop, most of whose orders have only one.

    Only documents of orders with several are shuffled. In return ``docs`` is read three times, once for its ids alone.
    """
    repeated, matches = _orders_with_versions(docs)
    return latest_order_docs(docs.join(repeated, matches, "left_semi")).unionByName(docs.join(repeated, matches, "left_anti"))


def _last_meta(entries: Column, key: str) -> Column:
    """Value of the last entry with exactly this key (a repeated key takes its last entry)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def customer_key_expr(customer_id: Column, email: Column, phone: Column, order_id: Column) -> Column:
    """``reg_<id>`` for accounts, else ``guest_<email>``, ``guest_phone_<phone>``, ``guest_anon_<order>``."""
    e = F.lower(F.trim(email))
    p = F.trim(phone)
    return (
        F.when(customer_id > 0, F.concat(F.lit("reg_"), customer_id.cast("string")))
        .when(F.coalesce(e, F.lit("")) != "", F.concat(F.lit("guest_"), e))
        .when(F.coalesce(p, F.lit("")) != "", F.concat(F.lit("guest_phone_"), p))
        .otherwise(F.concat(F.lit("guest_anon_"), order_id))
    )


def _joined_names(*parts: Column) -> Column:
    """Trimmed non-empty parts joined by one space; null when none."""
    return blank_to_null(F.concat_ws(" ", *[blank_to_null(p) for p in parts]))


ORDER_LINE_COLUMNS = [
    "order_id", "line_no", "order_date", "shipped_date", "year", "status", "customer_id", "customer_key",
    "customer_name", "phone", "email", "city", "state", "item_name", "sku", "product_id", "variation_id",
    "qty", "unit_price", "item_revenue", "order_total", "coupons", "tracking",
]


def order_lines_from_docs(docs: DataFrame) -> DataFrame:
    """Flatten documents (already one per order) into canonical sales lines."""
    order_id = F.col("id").cast("string")
    b = F.col("billing")
    tracking = F.try_element_at(F.filter("meta_data", _is_tracking), F.lit(1))["value"]
    codes = F.transform("coupon_lines", lambda c: c["code"])
    header = docs.select(
        order_id.alias("order_id"),
        parse_iso_ntz(F.col("date_created")).alias("order_date"),
        parse_iso_ntz(F.col("date_modified")).alias("shipped_date"),
        F.lower(F.trim("status")).alias("status"),
        F.col("customer_id"),
        customer_key_expr(F.col("customer_id"), b["email"], b["phone"], order_id).alias("customer_key"),
        _joined_names(b["first_name"], b["last_name"]).alias("customer_name"),
        blank_to_null(b["phone"]).alias("phone"),
        blank_to_null(b["email"]).alias("email"),
        blank_to_null(b["city"]).alias("city"),
        blank_to_null(b["state"]).alias("state"),
        money_or_zero(F.col("total")).alias("order_total"),
        F.when(F.size(codes) > 0, F.array_join(codes, ", ")).alias("coupons"),
        F.coalesce(tracking, F.lit("N/A")).alias("tracking"),
        F.posexplode("line_items").alias("_pos", "_li"),
    )
    li = F.col("_li")
    return header.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "order_date",
        "shipped_date",
        F.year("order_date").alias("year"),
        "status",
        "customer_id",
        "customer_key",
        "customer_name",
        "phone",
        "email",
        "city",
        "state",
        F.trim(li["name"]).alias("item_name"),
        blank_to_null(li["sku"]).alias("sku"),
        li["product_id"].alias("product_id"),
        li["variation_id"].alias("variation_id"),
        li["quantity"].alias("qty"),
        li["price"].alias("unit_price"),
        money_or_zero(li["total"]).alias("item_revenue"),
        "order_total",
        "coupons",
        "tracking",
    )


def order_rows_from_docs(docs: DataFrame) -> DataFrame:
    """One row per order with lines, as ``order_rollup`` of the order's lines gives it, without exploding them.

    Every header field of a line is copied from its document, so the roll-up's
    "first non-empty value" of a header field is the document's (non-empty)
    value, the greatest order total is the document total and units are the
    sum of the line quantities. ``docs`` must already hold one version per order.
    """
    return _order_rows(docs.select(*_order_fields()))


def latest_order_rows(docs: DataFrame, latest: Callable[[DataFrame], DataFrame] = latest_order_docs) -> DataFrame:
    """``order_rows_from_docs`` of every order's latest version.

    Each version is cut down to its fields before the latest is chosen, so line items are not shuffled. Columns that
    follow from these fields are added afterwards.
    """
    return _order_rows(latest(docs.select(*_order_fields())))


def _order_fields() -> list[Column]:
    b = F.col("billing")
    qty = F.transform("line_items", lambda x: x["quantity"])
    units = F.aggregate(qty, F.lit(0).cast("bigint"), lambda acc, q: acc + F.coalesce(q, F.lit(0).cast("bigint")))
    status = F.lower(F.trim("status"))
    return [
        F.col("id"),
        F.col("date_modified"),
        parse_iso_ntz(F.col("date_created")).alias("order_date"),
        money_or_zero(F.col("total")).alias("order_total"),
        units.alias("units"),
        F.size("line_items").cast("bigint").alias("line_count"),
        F.when(status != "", status).alias("status"),
        _joined_names(b["first_name"], b["last_name"]).alias("customer_name"),
        blank_to_null(b["phone"]).alias("phone"),
        blank_to_null(b["email"]).alias("email"),
        blank_to_null(b["city"]).alias("city"),
        blank_to_null(b["state"]).alias("state"),
        F.col("customer_id"),
    ]


def _order_rows(fields: DataFrame) -> DataFrame:
    order_id = F.col("id").cast("string")
    return fields.where("line_count > 0").select(
        order_id.alias("order_id"), "order_date", "order_total", "units", "line_count", "status",
        customer_key_expr(F.col("customer_id"), F.col("email"), F.col("phone"), order_id).alias("customer_key"),
        "customer_name", "phone", "email", "city", "state", "customer_id", parse_iso_ntz(F.col("date_modified")).alias("shipped_date"),
    )


def _is_tracking(entry: Column) -> Column:
    return F.lower(entry["key"]).contains("tracking")


def _fields(struct: Column, *names: str) -> Column:
    return F.struct(*[struct[n].alias(n) for n in names])


def ingest_order_lines(docs: DataFrame, latest: Callable[[DataFrame], DataFrame] = latest_order_docs) -> DataFrame:
    """Latest version of every order, one row per line item, canonical columns.

    Documents are cut down to the fields that sales lines keep before the latest is chosen, so the rest is not shuffled.
    """
    item = ("name", "sku", "product_id", "variation_id", "quantity", "price", "total")
    return order_lines_from_docs(latest(docs.select(
        "id", "customer_id", "status", "date_created", "date_modified", "total", "coupon_lines",
        _fields(F.col("billing"), "first_name", "last_name", "phone", "email", "city", "state").alias("billing"),
        F.slice(F.filter("meta_data", _is_tracking), 1, 1).alias("meta_data"),
        F.transform("line_items", lambda x: _fields(x, *item)).alias("line_items"),
    )))


def ingest_order_headers(docs: DataFrame, latest: Callable[[DataFrame], DataFrame] = latest_order_docs) -> DataFrame:
    """One row per order (latest version) with counts, product ids, coupons and money totals.

    Each version is cut down to its row before the latest is chosen, so line items are not shuffled.
    """
    qty = F.transform("line_items", lambda x: F.coalesce(x["quantity"], F.lit(0).cast("bigint")))
    pids = F.filter(F.transform("line_items", lambda x: x["product_id"]), lambda p: p.isNotNull())
    headers = docs.select(
        "id",
        "date_modified",
        F.col("id").cast("string").alias("order_id"),
        F.col("customer_id"),
        F.lower(F.trim("status")).alias("status"),
        parse_iso_ntz(F.col("date_created")).alias("order_date"),
        parse_iso_ntz(F.col("date_modified")).alias("modified_at"),
        money_or_zero(F.col("total")).alias("total"),
        money_or_zero(F.col("discount_total")).alias("discount_total"),
        money_or_zero(F.col("shipping_total")).alias("shipping_total"),
        F.coalesce(F.size("line_items"), F.lit(0)).cast("int").alias("line_count"),
        F.aggregate(qty, F.lit(0).cast("bigint"), lambda acc, q: acc + q).alias("item_count"),
        F.array_sort(F.array_distinct(pids)).alias("product_ids"),
        F.transform("coupon_lines", lambda c: F.trim(c["code"])).alias("coupon_codes"),
        F.col("payment_method_title").alias("payment_method"),
    )
    return latest(headers).drop("id", "date_modified")


def ingest_line_attributes(docs: DataFrame) -> DataFrame:
    """Order lines with colour, size and fit from line metadata and order-level attributes."""
    latest = latest_order_docs(docs.select("id", "date_modified", "meta_data", "coupon_lines", F.transform(
        "line_items", lambda x: _fields(x, "product_id", "sku", "meta_data", "price", "total")).alias("line_items")))
    exploded = latest.select(
        F.col("id").cast("string").alias("order_id"),
        F.coalesce(_last_meta(F.col("meta_data"), "platform"), F.lit("E-commerce")).alias("platform"),
        F.coalesce(_last_meta(F.col("meta_data"), "location"), F.lit("Online")).alias("location"),
        F.transform("coupon_lines", lambda c: c["code"]).alias("coupons"),
        (F.size("line_items") > 1).alias("is_bundle"),
        F.posexplode("line_items").alias("_pos", "_li"),
    )
    li = F.col("_li")
    meta = li["meta_data"]

    def attr(primary: str, secondary: str) -> Column:
        return F.coalesce(_last_meta(meta, primary), _last_meta(meta, secondary), F.lit("N/A"))

    return exploded.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        li["product_id"].alias("product_id"),
        li["sku"].alias("sku"),
        attr("pa_color", "Color").alias("colour"),
        attr("pa_size", "Size").alias("size"),
        attr("pa_fit", "Fit").alias("fit"),
        "platform",
        "location",
        "coupons",
        "is_bundle",
        li["price"].alias("price"),
        number_or_zero(li["total"]).alias("item_total"),
    )


__all__ = [
    "ORDER_DOC_SCHEMA",
    "MONEY",
    "read_order_docs",
    "latest_order_docs",
    "latest_landed_docs",
    "order_lines_from_docs",
    "ingest_order_lines",
    "ingest_order_headers",
    "ingest_line_attributes",
    "customer_key_expr",
]


# Expected-result SQL (DuckDB dialect) over the raw ``order_docs`` table for ``ingest_order_headers``.
INGEST_ORDER_HEADERS_SQL = r"""
WITH docs AS (
  SELECT *,
    try_strptime(regexp_replace(trim(date_modified), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS modified_at,
    try_strptime(regexp_replace(trim(date_created), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS created_at
  FROM order_docs
),
latest AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, date_modified DESC) = 1)
SELECT CAST(id AS VARCHAR) AS order_id, customer_id, lower(trim(status)) AS status, created_at AS order_date,
  modified_at,
  CASE WHEN regexp_full_match(trim(total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(total) AS DECIMAL(18,2)) ELSE 0 END AS total,
  CASE WHEN regexp_full_match(trim(discount_total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(discount_total) AS DECIMAL(18,2)) ELSE 0 END
    AS discount_total,
  CASE WHEN regexp_full_match(trim(shipping_total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(shipping_total) AS DECIMAL(18,2)) ELSE 0 END
    AS shipping_total,
  CAST(len(line_items) AS INTEGER) AS line_count,
  CAST(coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS item_count,
  list_sort(list_distinct(list_filter(list_transform(line_items, lambda x: x.product_id), lambda p: p IS NOT NULL))) AS product_ids,
  list_transform(coupon_lines, lambda c: trim(c.code)) AS coupon_codes,
  payment_method_title AS payment_method
FROM latest
"""
