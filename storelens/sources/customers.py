"""Registered customer accounts, flattened with readable names and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import blank_to_null, parse_iso_ntz


def join_parts(sep: str, *parts: Column) -> Column:
    """Trimmed non-empty parts joined by ``sep``; null when every part is empty."""
    return blank_to_null(F.concat_ws(sep, *[blank_to_null(p) for p in parts]))


def ingest_customers(docs: DataFrame) -> DataFrame:
    """One row per account: normalised email, full name, phone and addresses from non-empty parts."""
    b = F.col("billing")
    s = F.col("shipping")
    return docs.select(
        F.col("id").alias("customer_id"),
        blank_to_null(F.lower(F.col("email"))).alias("email"),
        join_parts(" ", F.col("first_name"), F.col("last_name")).alias("full_name"),
        blank_to_null(b["phone"]).alias("phone"),
        join_parts(", ", b["address_1"], b["address_2"], b["city"], b["state"], b["postcode"]).alias("billing_address"),
        F.when(s.isNotNull(), join_parts(", ", s["address_1"], s["city"], s["state"], s["postcode"])).alias(
            "shipping_address"
        ),
        parse_iso_ntz(F.col("date_created")).alias("created_at"),
    )


# Expected-result SQL (DuckDB dialect) over the raw ``customer_docs`` table for ``ingest_customers``.
INGEST_CUSTOMERS_SQL = r"""
SELECT id AS customer_id,
  nullif(trim(lower(email)), '') AS email,
  nullif(concat_ws(' ', nullif(trim(first_name), ''), nullif(trim(last_name), '')), '') AS full_name,
  nullif(trim(billing.phone), '') AS phone,
  nullif(concat_ws(', ', nullif(trim(billing.address_1), ''), nullif(trim(billing.address_2), ''),
                   nullif(trim(billing.city), ''), nullif(trim(billing.state), ''), nullif(trim(billing.postcode), '')), '')
    AS billing_address,
  CASE WHEN shipping IS NULL THEN NULL
       ELSE nullif(concat_ws(', ', nullif(trim(shipping.address_1), ''), nullif(trim(shipping.city), ''),
                             nullif(trim(shipping.state), ''), nullif(trim(shipping.postcode), '')), '') END
    AS shipping_address,
  try_strptime(regexp_replace(trim(date_created), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
               ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS created_at
FROM customer_docs
"""
