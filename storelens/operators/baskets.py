"""Basket analysis: item-pair rules, attachment, top bundles and the stock of bought-together pairs.

Pairs are counted by joining each order's distinct items with themselves on
the order id. An order holds at most a handful of lines, so the pair rows are
bounded per order; for rules with a support floor, items under the floor are
dropped first (a pair's support never exceeds either item's), which is exact
and shrinks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.common import with_scalars


def basket_items(lines: DataFrame, item: str = "item_name") -> DataFrame:
    """Distinct (order_id, item) pairs."""
    return lines.select("order_id", F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct()


def pair_counts(baskets: DataFrame, ordered: bool) -> DataFrame:
    """(a, b, orders) for items sharing an order: a ≠ b if ``ordered`` else a < b."""
    left = baskets.select("order_id", F.col("item").alias("a"))
    right = baskets.select("order_id", F.col("item").alias("b"))
    cond = (left["a"] != right["b"]) if ordered else (left["a"] < right["b"])
    return left.join(right, "order_id").where(cond).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def association_rules(baskets: DataFrame, min_support: float = 0.005, min_lift: float = 1.1) -> DataFrame:
    """Directed pair rules with support, confidence and lift at or above the thresholds."""
    n_orders = baskets.agg(F.countDistinct("order_id").alias("_n"))
    item_counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_c"))
    frequent = with_scalars(item_counts, n_orders).where(F.col("_c") / F.col("_n") >= min_support).select("item", "_c")
    pruned = baskets.join(frequent.select("item"), "item", "left_semi")
    pairs = pair_counts(pruned, ordered=True)
    ca = frequent.select(F.col("item").alias("a"), F.col("_c").alias("_ca"))
    cb = frequent.select(F.col("item").alias("b"), F.col("_c").alias("_cb"))
    j = with_scalars(pairs.join(ca, "a").join(cb, "b"), n_orders)
    support = F.col("orders") / F.col("_n")
    conf = support / (F.col("_ca") / F.col("_n"))
    lift = conf / (F.col("_cb") / F.col("_n"))
    out = j.select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"), F.col("orders").cast("bigint").alias("frequency"),
        support.alias("support"), conf.alias("confidence"), lift.alias("lift"),
    )
    return out.where((F.col("support") >= min_support) & (F.col("lift") >= min_lift))


def attachment_rates(baskets: DataFrame) -> DataFrame:
    """Each product's most attached partner and the share of its orders that contain it."""
    pairs = pair_counts(baskets, ordered=True)
    best = pairs.groupBy("a").agg(F.min(F.struct((-F.col("orders")).alias("neg"), F.col("b"))).alias("t"))
    counts = baskets.groupBy(F.col("item").alias("a")).agg(F.count(F.lit(1)).alias("orders_a"))
    j = best.join(counts, "a")
    return j.select(
        F.col("a").alias("master_name"), F.col("t.b").alias("partner"), (-F.col("t.neg")).cast("bigint").alias("pair_orders"),
        F.col("orders_a").cast("bigint").alias("orders_a"), ((-F.col("t.neg")) / F.col("orders_a")).alias("attach_rate"),
    )


def top_bundles(baskets: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent unordered pairs of different products (a bounded top-k)."""
    pairs = pair_counts(baskets, ordered=False)
    order = [F.col("orders").desc(), F.col("a").asc(), F.col("b").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("orders").cast("bigint").alias("orders"),
    )


def master_stock(stock: DataFrame) -> DataFrame:
    """Stock units per master product (rows of type 'variable' excluded); needs a ``master_name`` column."""
    return (
        stock.where(F.coalesce(F.col("type"), F.lit("")) != "variable")
        .groupBy("master_name")
        .agg(F.sum("stock_quantity").cast("bigint").alias("stock"))
    )


def orphan_stock(rules: DataFrame, stock_by_master: DataFrame) -> DataFrame:
    """Products in stock whose strongest associated partner (by lift) is out of stock."""
    sa = stock_by_master.select(F.col("master_name").alias("antecedent"), F.col("stock").alias("stock_a"))
    sb = stock_by_master.select(F.col("master_name").alias("consequent"), F.col("stock").alias("stock_b"))
    j = rules.join(sa, "antecedent", "left").join(sb, "consequent", "left").select(
        "antecedent", "consequent", "lift",
        F.coalesce("stock_a", F.lit(0)).cast("bigint").alias("stock_a"),
        F.coalesce("stock_b", F.lit(0)).cast("bigint").alias("stock_b"),
    )
    orphan = j.where((F.col("stock_a") > 0) & (F.col("stock_b") <= 0))
    best = orphan.groupBy("antecedent").agg(
        F.min(F.struct((-F.col("lift")).alias("neg"), "consequent", "lift", "stock_a", "stock_b")).alias("t")
    )
    return best.select(
        F.col("antecedent").alias("master_name"), F.col("t.consequent").alias("partner"), F.col("t.lift").alias("lift"),
        F.col("t.stock_a").alias("stock_a"), F.col("t.stock_b").alias("stock_b"),
    )


def bundle_fulfillment(pairs: DataFrame, stock_by_master: DataFrame) -> DataFrame:
    """Complete sets, weak link, balance and status for the top pairs."""
    sa = stock_by_master.select(F.col("master_name").alias("product_a"), F.col("stock").alias("_sa"))
    sb = stock_by_master.select(F.col("master_name").alias("product_b"), F.col("stock").alias("_sb"))
    j = pairs.join(sa, "product_a", "left").join(sb, "product_b", "left")
    a = F.coalesce("_sa", F.lit(0)).cast("bigint")
    b = F.coalesce("_sb", F.lit(0)).cast("bigint")
    lo, hi = F.least(a, b), F.greatest(a, b)
    status = F.when((a > 0) & (b > 0), F.lit("Fulfilled")).when((a > 0) | (b > 0), F.lit("Orphaned")).otherwise(F.lit("Both OOS"))
    return j.select(
        "rank", "product_a", "product_b", a.alias("stock_a"), b.alias("stock_b"),
        F.greatest(lo, F.lit(0)).cast("bigint").alias("complete_sets"),
        F.when(a < b, F.col("product_a")).otherwise(F.col("product_b")).alias("weak_link"),
        F.when(hi > 0, lo / hi).otherwise(F.lit(0.0)).alias("balance"),
        status.alias("status"),
    )
