"""Reports that the shop's buying, sales and support desks work from.

Each is a function of (spark, folder of raw tables). Those whose result others
pick up write it as a table below the session's shared folder and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.catalog import add_master, add_variants
from storelens.functions.parsing import MONEY, whole_days_between
from storelens.operators import baskets as B
from storelens.operators import channels as CH
from storelens.operators import forecast as FC
from storelens.operators import inventory as INV
from storelens.operators import returns as R
from storelens.operators import sales as S
from storelens.operators.common import date_range_filter, in_scope, money_sum, period_label, period_windows, scoped, with_scalars
from storelens.operators.lookup import find_texts
from storelens.plans import reports
from storelens.plans.shop import AS_OF, Shop
from storelens.session import fresh_dir
from storelens.sources.orders import ingest_order_headers, latest_landed_docs
from storelens.sources.returns import classify_return_reasons
from storelens.sources.sheets import dedupe_sales
from storelens.sources.store import export_report, year_filter

FASHION = ("Polo", "Shirt", "T-Shirt", "Jeans", "Pants", "Winter")


def _written(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attribute_sales_report(
    spark: SparkSession, folder: str, categories=FASHION, price=(500.0, 2000.0), colours=("mint", "sand", "lilac", "mustard", "ash"),
    sizes=("S", "M", "L", "XL", "XXL", "32"), fits=("slim", "regular"), platforms=("Website", "App", "E-commerce"), is_bundle=True,
) -> DataFrame:
    """Orders, units and revenue per SKU still in stock, over the lines that pass every attribute filter."""
    shop = Shop(spark, folder)
    chosen = reports.filter_line_attributes(
        spark, folder, categories, price, (), colours=colours, sizes=sizes, fits=fits, platforms=platforms, is_bundle=is_bundle)
    in_stock = shop.stock.where("stock_quantity > 0").select("sku").distinct()
    lines = chosen.join(in_stock, "sku", "left_semi").select("order_id", "line_no", "sku")
    sold = lines.join(shop.lines.select("order_id", "line_no", "qty", "item_revenue"), ["order_id", "line_no"])
    per = sold.groupBy("sku").agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        money_sum(F.col("item_revenue")).alias("revenue"),
    )
    units = F.col("units")
    return per.withColumn("movement", F.when(units >= 20, "Fast Moving").when(units > 0, "Slow Moving").otherwise("Non-Moving"))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's orders in sequence, with the days since the one before and the spend so far.

    Orders without a date come last; cancelled, failed and trashed ones add nothing to the spend.
    """
    shop = Shop(spark, folder)
    headers = ingest_order_headers(shop.order_docs, latest_landed_docs).select(
        "order_id", "item_count", "discount_total", "shipping_total", "payment_method")
    orders = (
        S.order_rollup(shop.lines).select("order_id", "order_date", "status", F.col("order_total").alias("total"))
        .join(headers, "order_id", "left").join(shop.customer_ids.select("order_id", "customer_id"), "order_id", "left")
    )
    sequence = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last(), "order_id")
    so_far = sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.sum(F.when(in_scope(F.col("status"), "active"), F.col("total"))).over(so_far)
    return orders.select(
        "customer_id", F.row_number().over(sequence).cast("bigint").alias("order_no"), "order_id", "order_date", "status",
        F.col("item_count").alias("items"), "total", "discount_total", "shipping_total", "payment_method",
        F.datediff(F.to_date("order_date"), F.to_date(F.lag("order_date").over(sequence))).alias("days_since_previous"),
        F.coalesce(spent, F.lit(0)).cast(MONEY).alias("spend_to_date"),
    )


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Trend labels of the category report, one row per category and measure."""
    measures = [("units", "units", "prev_units"), ("revenue", "revenue", "prev_revenue"), ("asp", "asp", "prev_asp")]
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(now).cast("double").alias("current"), F.col(before).cast("double").alias("previous"),
                 F.col(f"{name}_trend").alias("trend"))
        for name, now, before in measures
    ])
    return reports.category_performance(spark, folder).select("main_category", "sub_category", F.inline(rows))


def business_series(lines: DataFrame) -> DataFrame:
    """Daily revenue, orders, units and average order value, zero on days without orders, one series per metric."""
    orders = S.order_rollup(scoped(lines, "active")).where("order_date is not null")
    daily = orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("order_total").cast("double").alias("revenue"), F.count(F.lit(1)).cast("double").alias("orders"), F.sum("units").cast("double").alias("units"))
    daily = daily.withColumn("aov", F.col("revenue") / F.col("orders"))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    metrics = ["revenue", "orders", "units", "aov"]
    every = days.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    values = F.array(*[F.struct(F.lit(m).alias("master_name"), F.coalesce(m, F.lit(0.0)).alias("value")) for m in metrics])
    return every.select("day", F.inline(values)).select("master_name", "day", "value")


def forecast_business_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The coming week's revenue, orders, units and average order value, each by the model that did best on held-out days."""
    series = _written(business_series(Shop(spark, folder).lines), "business-series")
    best = _written(FC.forecast_best(series), "best-models")
    last = series.agg(F.max("day").alias("last"))
    return with_scalars(FC.forecast_with(series, best).join(best, "master_name"), last).select(
        F.col("master_name").alias("metric"), F.date_add("last", F.col("step")).alias("day"), F.col("winner").alias("best_model"),
        F.col("winner_mae").alias("mae"), "forecast")


def product_deep_dive(
    spark: SparkSession, folder: str, categories=("Pants", "T-Shirt", "Jeans - Denim"), statuses=("completed", "shipped"), products=(),
    sizes=("M", "L", "XL", "30", "32", "34"), tiers=("Fast", "Regular", "Slow"), as_of: str = AS_OF, n: int = 90, top: int = 20, bottom: int = 15,
) -> DataFrame:
    """Best and worst variants of a chosen slice of sales in the last ``n`` days, beside the ``n`` days before.

    The filtered lines are stored by period, so the current ones are a table of their own.
    """
    shop = Shop(spark, folder)
    named = shop.with_categories(add_variants(add_master(shop.lines, "item_name"), "item_name"))
    named = named.withColumn("label", F.concat_ws(" - ", "main_category", "sub_category"))
    tiered = S.filter_sales(named, list(categories), list(statuses), category_col="label").join(
        S.product_velocity(shop.lines).select("master_name", "tier"), "master_name", "left")
    lines = S.filter_variants(tiered, None, list(products), list(sizes), list(tiers)).withColumn("period", period_label(F.to_date("order_date"), as_of, n))
    path = fresh_dir(spark, "deep-dive-lines")
    kept = lines.where("period is not null").select("order_id", "line_no", "order_date", "master_name", "size", "sku", "qty", "item_revenue", "period")
    kept.write.partitionBy("period").parquet(path)

    now = F.col("period") == "current"
    variants = spark.read.schema(kept.schema).parquet(path).groupBy("master_name", "size", "sku").agg(
        F.count_if(now).alias("lines"), F.coalesce(F.sum(F.when(now, F.col("qty"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum(F.when(now, F.col("item_revenue"))).alias("revenue"), money_sum(F.when(~now, F.col("item_revenue"))).alias("prev_revenue"),
    ).where("lines > 0")

    def board(name: str, first, rows: int) -> DataFrame:
        order = [first, *[F.col(c).asc_nulls_first() for c in ("master_name", "size", "sku")]]
        listed = variants.orderBy(*order).limit(rows)
        total = F.sum("revenue").over(Window.partitionBy("board"))
        share = F.when(total == 0, 0.0).otherwise(100.0 * F.col("revenue").cast("double") / total.cast("double"))
        return listed.withColumn("board", F.lit(name)).select(
            "board", F.row_number().over(Window.partitionBy("board").orderBy(*order)).alias("rank"), "master_name", "size", "sku", "units", "revenue",
            share.alias("share_pct"), "prev_revenue")

    return board("top", F.col("revenue").desc(), top).unionByName(board("bottom", F.col("revenue").asc(), bottom))


def reorder_plan(spark: SparkSession, folder: str, cover_days: int = 15, critical_days: int = 7) -> DataFrame:
    """What to buy now: products that run out within ``cover_days``, how many, and the partner they sell with.

    The quantity covers those days of demand plus a quarter. Names that differ only in case are one product.
    """
    shop = Shop(spark, folder)
    product = F.lower("master_name")
    sold = add_master(shop.active_lines.select("order_id", "order_date", "item_name", "qty"), "item_name").withColumn("product", product)
    dated = sold.where("order_date is not null")
    span = dated.agg(F.greatest(F.lit(1), whole_days_between(F.max("order_date"), F.min("order_date"))).cast("bigint").alias("span_days"))
    units = dated.groupBy("product").agg(F.sum("qty").cast("bigint").alias("units")).where("units > 0")
    stock = B.master_stock(shop.stock.withColumn("master_name", product)).where("master_name is not null").select(
        F.col("master_name").alias("product"), F.greatest("stock", F.lit(0)).cast("bigint").alias("stock"))
    short = with_scalars(stock.join(units, "product"), span).withColumn("days_left", F.expr("stock * span_days div units"))
    needed = F.expr(f"(5 * {cover_days} * units + 4 * span_days - 1) div (4 * span_days) - stock")  # rounded up in whole numbers
    plan = _written(short.where(F.col("days_left") < cover_days).withColumn("order_qty", needed), "short-products")
    partners = B.attachment_rates(B.basket_items(sold, "product")).select(F.col("master_name").alias("product"), "partner")
    planned = plan.select(F.col("product").alias("partner"), F.lit(True).alias("planned"))
    return _written(
        plan.join(partners, "product", "left").join(planned, "partner", "left").select(
            "product", "stock", "units", "days_left", F.when(F.col("days_left") < critical_days, "critical").otherwise("warning").alias("status"),
            "order_qty", "partner", F.coalesce("planned", F.lit(False)).alias("buy_together")),
        "reorder-plan",
    )


def returns_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every return with its reason, loss, returned and kept items, follow-up, restocking and days to the next order."""
    shop = Shop(spark, folder)
    key = ["order_id_raw", "date"]
    returns = shop.returns_full
    loss = R.attribute_return_loss(returns, shop.return_items, shop.lines).select(*key, "loss", "source")
    states = R.split_returned_delivered(shop.returns, shop.return_items, shop.lines).select(*key, "order_id", "line_no", "state")
    named = states.join(shop.lines.select("order_id", "line_no", "item_name"), ["order_id", "line_no"]).where("item_name is not null")

    def names(state: str):
        found = F.array_sort(F.collect_list(F.when(F.col("state") == state, F.struct("line_no", "item_name"))))
        return F.transform(found, lambda x: x["item_name"]).alias(f"{state}_items")

    items = named.groupBy(*key).agg(names("returned"), names("delivered"))
    again = R.reorders_after_return(shop.returns, shop.active_orders).select(*key, "days_to_reorder")
    none = F.array().cast("array<string>")
    ledger = returns.join(classify_return_reasons(returns), key).join(loss, key).join(items, key, "left").join(again, key, "left")
    return _written(
        ledger.select(
            *key, "order_id", "issue_type", "return_reason", "partial_amount", "loss", "source",
            F.coalesce("returned_items", none).alias("returned_items"),
            F.when(F.col("issue_type") == "Partial", F.coalesce("delivered_items", none)).otherwise(none).alias("delivered_items"),
            "follow_up", "restocked", "days_to_reorder"),
        "returns-ledger",
    )


def all_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's orders, revenue and customers per channel, over shop and sheet orders with one customer id.

    The joined order history is stored as a table of its own. Cancelled, failed
    and trashed orders and those without a date are left out.
    """
    shop = Shop(spark, folder)
    web = S.order_rollup(shop.active_lines).drop("customer_id").join(shop.customer_ids.select("order_id", "customer_id"), "order_id")
    sheet = scoped(CH.sheet_orders(dedupe_sales(shop.sheet)), "active")
    sheet = sheet.join(CH.sheet_customer_ids(sheet, shop.ledger), "order_id")
    both = web.withColumn("channel", F.lit("shop")).select(*CH.HISTORY_COLUMNS).unionByName(
        sheet.withColumn("channel", F.lit("sheet")).select(*CH.HISTORY_COLUMNS))
    return CH.channel_months(_written(both.where("order_date is not null"), "all-orders"))


def look_up_records(spark: SparkSession, folder: str, texts=("polo", "RIYA", "01101", "10015-", "%")) -> DataFrame:
    """Customers and returned items that contain any of the texts, one row per text and record.

    Customers are searched by name, phone and email, returned items by name,
    order and SKU. A returned item's id joins its order, date and number.
    """
    shop = Shop(spark, folder)
    people = find_texts(shop.ledger, F.concat("names", "phones", "emails"), texts).select(
        "text", F.lit("ledger").alias("source"), F.col("identity_id").alias("record_id"), F.col("primary_name").alias("label"))
    key = ["order_id_raw", "date", "item_no"]
    items = shop.return_items.drop("sku").join(reports.matched_items(shop).select(*key, "sku"), key)
    number = F.concat_ws("|", "order_id_raw", F.date_format("date", "yyyy-MM-dd HH:mm:ss"), "item_no")
    returned = find_texts(items, F.array("item_name", "order_id_raw", "sku"), texts).select(
        "text", F.lit("return_item").alias("source"), number.alias("record_id"), F.col("item_name").alias("label"))
    return people.unionByName(returned)


def stock_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every SKU's stock before and after each day with sales or restocked returns, back from today's stock.

    The restocking events are stored as a table of their own.
    """
    shop = Shop(spark, folder)
    key = ["order_id_raw", "date"]
    back = shop.returns_full.where("restocked and date is not null").select(*key, "order_id")
    items = shop.return_items.drop("sku").join(back, key).join(
        reports.matched_items(shop).select(*key, "item_no", "product_id", "sku"), [*key, "item_no"])
    events = _written(items.select("date", "order_id_raw", "order_id", "item_no", "product_id", "item_name", "sku", "qty"), "restocking-events")
    return INV.stock_timeline(shop.stock, shop.active_lines, events)


def management_report(spark: SparkSession, folder: str, n: int = 90, as_of: str = AS_OF) -> DataFrame:
    """Gross, return loss and net revenue per subcategory and per SKU over the last ``n`` days.

    Stored beside it, each as a table: the sales lines, the key figures, the
    briefing, the demand forecast and the sales anomalies.
    """
    shop = Shop(spark, folder)
    start, end, _, _ = period_windows(as_of, n)
    recent = shop.active_lines.where(year_filter(start, end)).where(date_range_filter(F.col("order_date"), start, end))
    lines = _written(R.with_return_loss(shop.with_categories(recent), reports.priced_items(shop)), "report-lines")
    sections = {name: R.net_revenue(lines, name) for name in ("category", "sku")}
    path = fresh_dir(spark, "management-report")
    export_report(spark, sections | {
        "summary": reports.executive_kpis(spark, folder, n, as_of), "briefing": reports.executive_highlights(spark, folder, as_of=as_of),
        "demand_forecast": reports.demand_forecast(spark, folder), "sales_anomalies": reports.sales_anomalies(spark, folder),
    }, path)
    category, sku = (spark.read.schema(df.schema).parquet(f"{path}/{name}") for name, df in sections.items())
    return category.unionByName(sku)
