"""Stock operators: valuation, health, days of cover, dead stock, and stock on past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.common import as_date, with_scalars


def _sku(c: Column) -> Column:
    return F.lower(F.trim(c))


def sellable(stock: DataFrame) -> DataFrame:
    """Stock rows except variable parents (their variations carry the units)."""
    return stock.where(F.coalesce(F.col("type"), F.lit("")) != "variable")


def sku_stock(stock: DataFrame, positive_only: bool = False) -> DataFrame:
    """Units and the largest price per normalised SKU (repeated SKUs summed)."""
    s = sellable(stock).where(F.col("sku").isNotNull())
    if positive_only:
        s = s.where(F.col("stock_quantity") > 0)
    return s.groupBy(_sku(F.col("sku")).alias("sku")).agg(
        F.sum("stock_quantity").cast("bigint").alias("stock"), F.max("price").alias("price")
    )


def sku_velocity(lines: DataFrame, span: DataFrame) -> DataFrame:
    """Units per day per normalised SKU over the span of the data (``span`` is a one-row ``span_days``)."""
    units = lines.where(F.col("sku").isNotNull()).groupBy(_sku(F.col("sku")).alias("sku")).agg(F.sum("qty").alias("_u"))
    return with_scalars(units, span).select("sku", (F.col("_u") / F.col("span_days")).alias("velocity"))


def restock_plan(stock: DataFrame, lines: DataFrame, span: DataFrame) -> DataFrame:
    """Days of stock left at the selling rate, flagged critical (< 3), warning (< 7) or healthy."""
    s = sku_stock(stock, positive_only=True)
    j = s.join(sku_velocity(lines, span), "sku", "left")
    v = F.coalesce(F.col("velocity"), F.lit(0.0))
    days = F.when(v > 0, F.floor(F.col("stock") / v)).otherwise(F.lit(999)).cast("bigint")
    status = F.when(days < 3, F.lit("critical")).when(days < 7, F.lit("warning")).otherwise(F.lit("healthy"))
    return j.select("sku", "stock", v.alias("velocity"), days.alias("days_left"), status.alias("status"), "price")


def dead_stock(plan: DataFrame, threshold: float = 0.05) -> DataFrame:
    return plan.where(F.col("velocity") < threshold).select(
        "sku", "stock", "velocity", (F.col("stock") * F.col("price")).alias("capital")
    )


def inventory_valuation(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Units, regular and sale value and SKU count by main category, subcategory and master product.

    ``stock`` carries ``main_category``, ``sub_category`` and ``master_name``.
    One ``GROUPING SETS`` pass answers all three levels.
    """
    s = sellable(stock).where((F.col("stock_quantity") > 0) | (F.col("stock_status") == "instock"))
    p = products.select("product_id", "regular_price", "sale_price")
    j = s.join(p, "product_id", "left")
    sale_unit = F.when(F.col("sale_price") > 0, F.col("sale_price")).otherwise(F.col("price"))
    rows = j.select(
        "main_category",
        F.concat_ws(" - ", "main_category", "sub_category").alias("sub"),
        "master_name",
        "sku",
        "stock_quantity",
        (F.col("stock_quantity") * F.coalesce("regular_price", F.lit(0.0))).alias("rv"),
        (F.col("stock_quantity") * F.coalesce(sale_unit, F.lit(0.0))).alias("sv"),
    )
    return stock.sparkSession.sql(
        """
        SELECT CASE WHEN grouping(main_category) = 0 THEN 'main'
                    WHEN grouping(sub) = 0 THEN 'sub' ELSE 'master' END AS level,
               coalesce(main_category, sub, master_name) AS name,
               CAST(sum(stock_quantity) AS BIGINT) AS units,
               sum(rv) AS regular_value,
               sum(sv) AS sale_value,
               count(DISTINCT sku) AS skus
        FROM {rows}
        GROUP BY GROUPING SETS ((main_category), (sub), (master_name))
        """,
        rows=rows,
    )


def stock_health(stock: DataFrame) -> DataFrame:
    """Per main category and overall ('All'): SKUs, out-of-stock rate, low stock and value (``rollup``)."""
    s = sellable(stock)
    q = F.col("stock_quantity")
    agg = s.rollup("main_category").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if((q <= 0) | (F.col("stock_status") == "outofstock")).alias("out_of_stock"),
        F.count_if((q > 0) & (q <= 5)).alias("low_stock"),
        F.coalesce(F.sum(F.when(q > 0, q * F.col("price"))), F.lit(0.0)).alias("value"),
        F.grouping("main_category").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("main_category")).alias("main_category"),
        F.col("skus").cast("bigint"), F.col("out_of_stock").cast("bigint"),
        (100.0 * F.col("out_of_stock") / F.col("skus")).alias("oos_rate_pct"), F.col("low_stock").cast("bigint"), "value",
    )


def stock_on_date(stock: DataFrame, lines: DataFrame, returned_items: DataFrame, day) -> DataFrame:
    """Stock on a past day: current units + units sold after it − returned units restocked after it.

    ``returned_items`` holds (sku, qty, date) of Paid and Non Paid returns.
    """
    d = as_date(day)
    s = sku_stock(stock).select("sku", F.col("stock").alias("stock_now"))
    sold = (
        lines.where(F.col("sku").isNotNull() & (F.to_date("order_date") > F.lit(d)))
        .groupBy(_sku(F.col("sku")).alias("sku"))
        .agg(F.sum("qty").alias("sold_after"))
    )
    back = (
        returned_items.where(F.col("sku").isNotNull() & (F.to_date("date") > F.lit(d)))
        .groupBy(_sku(F.col("sku")).alias("sku"))
        .agg(F.sum("qty").alias("returned_after"))
    )
    j = s.join(sold, "sku", "left").join(back, "sku", "left")
    sa = F.coalesce("sold_after", F.lit(0)).cast("bigint")
    ra = F.coalesce("returned_after", F.lit(0)).cast("bigint")
    out = j.select("sku", "stock_now", sa.alias("sold_after"), ra.alias("returned_after"),
                   (F.col("stock_now") + sa - ra).alias("balance"))
    return out.where(F.col("balance") > 0)


def stock_timeline(stock: DataFrame, lines: DataFrame, restocked: DataFrame) -> DataFrame:
    """Stock of every SKU before and after each day on which it sold or came back.

    Starts from today's stock and goes back through sales and ``restocked``
    items (sku, qty, date); both may show a negative stock where records are
    missing. Movements are summed per day first, so a SKU's window holds one row
    per calendar day at most.
    """
    now = sku_stock(stock).where("sku != ''").select("sku", F.col("stock").alias("stock_now"))

    def moved(df: DataFrame, date: str, sold: Column, back: Column) -> DataFrame:
        return df.where(F.col(date).isNotNull()).select(_sku(F.col("sku")).alias("sku"), F.to_date(date).alias("day"), sold.alias("sold"), back.alias("restocked"))

    none = F.lit(0).cast("bigint")
    moves = moved(lines, "order_date", F.col("qty"), none).unionByName(moved(restocked, "date", none, F.col("qty")))
    days = moves.groupBy("sku", "day").agg(*[F.coalesce(F.sum(c), none).cast("bigint").alias(c) for c in ("sold", "restocked")])
    later = Window.partitionBy("sku").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closing = (F.col("stock_now") + F.coalesce(F.sum(F.col("sold") - F.col("restocked")).over(later), none)).cast("bigint")
    return days.where("sold != 0 or restocked != 0").join(now, "sku").withColumn("closing", closing).select(
        "sku", "day", (F.col("closing") + F.col("sold") - F.col("restocked")).alias("opening"), "sold", "restocked", "closing")
