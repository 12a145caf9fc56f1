"""Signals for the business: daily anomalies, operational alerts and the management highlights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.common import as_datetime, money_sum, norm_status, with_scalars


def daily_order_metrics(orders: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per calendar day with orders."""
    d = orders.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("order_total").cast("double").alias("revenue"), F.count(F.lit(1)).cast("double").alias("orders")
    )
    return d.withColumn("aov", F.col("revenue") / F.col("orders"))


def sales_anomalies(orders: DataFrame, window: int = 7, z: float = 1.5) -> DataFrame:
    """Days whose revenue, orders or AOV depart from the previous ``window`` observed days by |z| ≥ bound.

    The daily series is one row per calendar day, partitioned by metric, so
    each window task holds one metric's calendar, not the orders.
    """
    d = daily_order_metrics(orders)
    long = d.select("day", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("revenue", "orders", "aov")
    ])))
    w = Window.partitionBy("metric").orderBy("day").rowsBetween(-window, -1)
    need = max(3, window // 2)
    s = long.select(
        "day", "metric", "value", F.avg("value").over(w).alias("baseline_mean"), F.stddev_samp("value").over(w).alias("_sd"),
        F.count("value").over(w).alias("_n"),
    )
    s = s.where((F.col("_n") >= need) & (F.col("_sd") > 0))
    s = s.withColumn("z_score", (F.col("value") - F.col("baseline_mean")) / F.col("_sd"))
    return s.where(F.abs("z_score") >= z).select(
        "day", "metric", "value", "baseline_mean", "z_score",
        F.when(F.col("z_score") > 0, F.lit("Spike")).otherwise(F.lit("Drop")).alias("label"),
    )


def business_alerts(orders: DataFrame, lines: DataFrame, returns: DataFrame, as_of) -> DataFrame:
    """Alert rows (kind, subject, value): stale open orders, hot SKUs, courier return spikes, refund bursts."""
    now = as_datetime(as_of)
    def ts(v) -> Column:
        return F.lit(v).cast("timestamp_ntz")

    st = norm_status(F.col("status"))
    stale = orders.where(st.isin("pending", "on-hold") & (F.col("order_date") < ts(now - dt.timedelta(days=5)))).select(
        F.lit("stale_order").alias("kind"), F.col("order_id").alias("subject"), F.col("order_total").cast("double").alias("value")
    )
    week = lines.where((F.col("order_date") > ts(now - dt.timedelta(days=7))) & (F.col("order_date") <= ts(now)))
    skus = week.where(F.col("sku").isNotNull()).groupBy(F.lower(F.trim("sku")).alias("subject")).agg(F.sum("qty").alias("u"))
    mean_u = skus.agg(F.avg("u").alias("_m"))
    hot = with_scalars(skus, mean_u).where(F.col("u") > 3 * F.col("_m")).select(
        F.lit("hot_sku").alias("kind"), "subject", F.col("u").cast("double").alias("value")
    )
    fortnight = returns.where((F.col("date") > ts(now - dt.timedelta(days=14))) & (F.col("date") <= ts(now)))
    couriers = fortnight.groupBy(F.col("courier").alias("subject")).agg(F.count(F.lit(1)).alias("n"))
    mean_c = couriers.agg(F.avg("n").alias("_m"))
    courier = with_scalars(couriers, mean_c).where(F.col("n") > 1.5 * F.col("_m")).select(
        F.lit("courier_returns").alias("kind"), "subject", F.col("n").cast("double").alias("value")
    )
    refunds = week.agg(F.count_if(st == "refunded").alias("n")).where(F.col("n") > 5).select(
        F.lit("refund_burst").alias("kind"), F.lit("all").alias("subject"), F.col("n").cast("double").alias("value")
    )
    return stale.unionByName(hot).unionByName(courier).unionByName(refunds)
