"""Shop orders and hand-entered sheet orders as one history with one customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import MONEY
from storelens.operators.common import money_sum
from storelens.operators.identity import assign_customer_ids, standardize_contacts

HISTORY_COLUMNS = ["channel", "order_id", "customer_id", "status", "order_date", "order_total", "units"]


def sheet_orders(lines: DataFrame) -> DataFrame:
    """One row per order of de-duplicated sheet lines; contacts and status are the smallest that its lines name."""
    return lines.where("order_id is not null").groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.max("order_total").cast(MONEY).alias("order_total"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.min("status").alias("status"), F.min("phone").alias("phone"), F.min("email").alias("email"),
    )


def sheet_customer_ids(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """order_id and customer_id: the identity that holds the order's phone, else its email, else the order itself."""
    contacts = standardize_contacts(orders.withColumns({"customer_id": F.lit(0), "customer_name": F.lit(None).cast("string")}))
    own = contacts.withColumn("fallback_id", F.concat(F.lit("sheet_"), "order_id"))
    return assign_customer_ids(own, ledger).select("order_id", "customer_id")


def channel_months(history: DataFrame) -> DataFrame:
    """Orders, units, revenue and customers of every month and channel.

    New customers placed their first order of all in that month and channel (a
    tie between channels counts in both). ``both_channels`` counts customers who
    at any time also ordered through the other channel. Orders are summed per
    customer, month and channel first, so a customer's window holds two rows per
    calendar month at most.
    """
    month = F.trunc(F.to_date("order_date"), "MM")
    per_customer = history.groupBy("customer_id", "channel", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("order_total").alias("revenue"), F.min("order_date").alias("first"))
    customer = Window.partitionBy("customer_id")
    told = per_customer.withColumns({
        "new": F.col("first") == F.min("first").over(customer),
        "both": F.min("channel").over(customer) != F.max("channel").over(customer),
    })
    return told.groupBy("month", "channel").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), money_sum(F.col("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("customers"), F.count_if("new").alias("new_customers"), F.count_if("both").alias("both_channels"))
