"""Sales operators over canonical order lines.

Input lines carry ``order_id, line_no, order_date, status, customer_key,
item_name, sku, qty, item_revenue, order_total`` (see
``storelens.sources.orders``). The order total repeats on every line of an
order, so anything that sums it first rolls lines up to orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.catalog import Rule, add_categories, add_master, add_variants
from storelens.functions.parsing import MONEY, week_start, month_start, whole_days_between
from storelens.operators.common import (
    as_date,
    as_datetime,
    money_sum,
    norm_status,
    pct_change,
    period_label,
    period_windows,
    date_range_filter,
    scoped,
    with_scalars,
    with_rank,
)
from storelens.session import fresh_dir

ROLLUP_ATTRIBUTES = ["status", "customer_key", "customer_name", "phone", "email", "city", "state"]


def _first_non_empty(c: str) -> Column:
    """Value of the lowest line_no whose value is non-null and non-empty (min_by skips null orderings)."""
    col = F.col(c)
    return F.min_by(col, F.when(col.isNotNull() & (col.cast("string") != ""), F.col("line_no")))


def order_rollup(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per order: earliest date, the (repeated) total once, units, line count, first non-empty attributes."""
    attrs = [c for c in ROLLUP_ATTRIBUTES if c in lines.columns]
    aggs = [
        F.min("order_date").alias("order_date"),
        F.max("order_total").cast(MONEY).alias("order_total"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    ] + [_first_non_empty(c).alias(c) for c in attrs]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return lines.groupBy("order_id").agg(*aggs)


def executive_kpis(lines: DataFrame, as_of, n: int = 90, scope: str = "active") -> DataFrame:
    """Last ``n`` days against the ``n`` before: revenue, orders, customers, units, AOV, orders per day.

    Lines are cut to the two windows before the roll-up, so a date-partitioned
    or date-sorted store is pruned at the scan and only in-window orders shuffle.
    """
    cs, ce, ps, pe = period_windows(as_of, n)
    window_lines = scoped(lines, scope).where(date_range_filter(F.col("order_date"), ps, ce))
    orders = order_rollup(window_lines).withColumn("period", period_label(F.to_date("order_date"), as_of, n))
    orders = orders.where(F.col("period").isNotNull())

    def both(name: str, cur: Column, prev: Column) -> list[Column]:
        return [cur.alias(f"{name}_c"), prev.alias(f"{name}_p")]

    is_c = F.col("period") == "current"
    is_p = F.col("period") == "previous"
    agg = orders.agg(
        *both("revenue", F.sum(F.when(is_c, F.col("order_total"))), F.sum(F.when(is_p, F.col("order_total")))),
        *both("orders", F.count_if(is_c), F.count_if(is_p)),
        *both(
            "customers",
            F.count_distinct(F.when(is_c, F.col("customer_key"))),
            F.count_distinct(F.when(is_p, F.col("customer_key"))),
        ),
        *both("units", F.sum(F.when(is_c, F.col("units"))), F.sum(F.when(is_p, F.col("units")))),
    )
    d = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    metrics = {
        "revenue": (d("revenue_c"), d("revenue_p")),
        "orders": (d("orders_c"), d("orders_p")),
        "customers": (d("customers_c"), d("customers_p")),
        "units": (d("units_c"), d("units_p")),
        "aov": (
            F.when(d("orders_c") > 0, d("revenue_c") / d("orders_c")).otherwise(0.0),
            F.when(d("orders_p") > 0, d("revenue_p") / d("orders_p")).otherwise(0.0),
        ),
        "orders_per_day": (d("orders_c") / F.lit(float(n)), d("orders_p") / F.lit(float(n))),
    }
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), cur.alias("current"), prev.alias("previous"))
            for name, (cur, prev) in metrics.items()
        ]
    )
    out = agg.select(F.inline(rows))
    return out.select(
        "metric",
        "current",
        "previous",
        (F.col("current") - F.col("previous")).alias("difference"),
        pct_change(F.col("current"), F.col("previous")).alias("pct_change"),
    )


def sales_timeseries(lines: DataFrame, grain: str = "week", scope: str = "active") -> DataFrame:
    """Revenue, orders, units, AOV, unique and new customers per period (week: Monday start)."""
    orders = order_rollup(scoped(lines, scope)).where(F.col("order_date").isNotNull())
    period = {
        "day": F.to_date("order_date"),
        "week": week_start(F.col("order_date")),
        "month": month_start(F.col("order_date")),
        "quarter": F.trunc(F.to_date("order_date"), "quarter"),
        "year": F.trunc(F.to_date("order_date"), "year"),
    }[grain]
    orders = orders.withColumn("period", period)
    firsts = (
        orders.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.min("period").alias("period"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    per = orders.groupBy("period").agg(
        money_sum(F.col("order_total")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("customer_key").alias("customers"),
    )
    return (
        per.join(firsts, "period", "left")
        .select(
            "period",
            "revenue",
            "orders",
            "units",
            (F.col("revenue").cast("double") / F.col("orders")).alias("aov"),
            "customers",
            F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        )
    )


def sales_mix(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Revenue, units and orders by status, account type, size, colour and main category.

    Each product name is parsed once, however many lines carry it, and the
    names are stored so that Spark knows their size when it joins them. Lines are
    dealt out by order before they are repeated for each breakdown, so that orders
    are counted where their lines are.
    """
    path = fresh_dir(lines.sparkSession, "item-names")
    names = add_categories(add_variants(lines.select("item_name").distinct(), "item_name"), "item_name", rules, sub=None)
    names.write.parquet(path)
    parsed = lines.sparkSession.read.schema(names.schema).parquet(path).withColumnRenamed("item_name", "_name")
    account = F.when(F.col("customer_id") > 0, "registered").otherwise("guest")
    by_order = lines.join(parsed, F.col("item_name").eqNullSafe(F.col("_name"))).select(
        "order_id", "qty", "item_revenue", "status", account.alias("account_type"), "size", "colour", "main_category").repartition("order_id")
    dims = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
        for name in ("status", "account_type", "size", "colour", "main_category")
    ])
    per_order = by_order.select("order_id", "qty", "item_revenue", F.inline(dims)).groupBy("dimension", "value", "order_id").agg(
        F.sum("item_revenue").alias("revenue"), F.sum("qty").alias("units"))
    return per_order.groupBy("dimension", "value").agg(
        money_sum(F.col("revenue")).alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.count("order_id").alias("orders"),
    )


def basket_profile(lines: DataFrame, scope: str = "active") -> DataFrame:
    """Mean basket value and units; shares of single-unit, three-plus and other orders."""
    orders = order_rollup(scoped(lines, scope))
    agg = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("order_total").cast("double")).alias("mbv"),
        F.avg(F.col("units").cast("double")).alias("mu"),
        F.count_if(F.col("units") == 1).alias("n1"),
        F.count_if(F.col("units") >= 3).alias("n3"),
    )
    n = F.col("orders")
    s1 = F.when(n > 0, F.col("n1") / n).otherwise(0.0)
    s3 = F.when(n > 0, F.col("n3") / n).otherwise(0.0)
    return agg.select(
        "orders",
        F.coalesce("mbv", F.lit(0.0)).alias("mean_basket_value"),
        F.coalesce("mu", F.lit(0.0)).alias("mean_units"),
        s1.alias("share_single"),
        s3.alias("share_three_plus"),
        F.when(n > 0, 1.0 - s1 - s3).otherwise(0.0).alias("share_other"),
    )


def sales_pulse(lines: DataFrame, scope: str = "active") -> DataFrame:
    """Headline pulse of a slice of lines: price, top size, buyers, repeat rate, pending lines, latest order."""
    sl = add_variants(scoped(lines, scope), "item_name")
    size = F.col("size")
    head = sl.agg(
        F.sum("item_revenue").cast("double").alias("rev"),
        F.sum("qty").alias("units"),
        F.count_if(norm_status(F.col("status")).isin("pending", "processing")).alias("pending_lines"),
        F.max("order_date").alias("latest_order"),
    )
    top = (
        sl.groupBy(size.alias("size"))
        .agg(F.sum("qty").alias("u"))
        .agg(F.min_by("size", F.struct((-F.col("u")).alias("nu"), F.col("size"))).alias("top_size"))
    )
    buyers = (
        sl.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.count_distinct("order_id").alias("o"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("o").alias("buyer_orders"),
            F.count_if(F.col("o") >= 2).alias("repeaters"),
        )
    )
    both = with_scalars(with_scalars(head, top), buyers)
    b = F.col("buyers")
    return both.select(
        F.when(F.coalesce(F.col("units"), F.lit(0)) > 0, F.col("rev") / F.col("units")).otherwise(0.0).alias("avg_item_price"),
        "top_size",
        b.alias("buyers"),
        F.when(b > 0, F.col("buyer_orders") / b).otherwise(0.0).alias("orders_per_buyer"),
        F.col("pending_lines").cast("bigint").alias("pending_lines"),
        F.when(b > 0, F.col("repeaters") / b).otherwise(0.0).alias("repeat_rate"),
        "latest_order",
    )


def _cycle_end(ts: Column, cutoff_hour: int, cutoff_minute: int, closed_dow: int) -> Column:
    """End of the ``(previous cutoff, cutoff]`` cycle holding ts; the closed weekday is never a boundary.

    ``closed_dow`` uses Spark's ``dayofweek`` numbering (Sunday 1 ... Saturday 7).
    """
    day = F.to_date(ts)
    cut_today = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(cutoff_hour), F.lit(cutoff_minute), F.lit(0)
    )
    end_day = F.when(ts <= cut_today, day).otherwise(F.date_add(day, 1))
    end_day = F.when(F.dayofweek(end_day) == closed_dow, F.date_add(end_day, 1)).otherwise(end_day)
    return F.make_timestamp_ntz(
        F.year(end_day), F.month(end_day), F.dayofmonth(end_day), F.lit(cutoff_hour), F.lit(cutoff_minute), F.lit(0)
    )


def _cycle_start(end: Column, closed_dow: int) -> Column:
    prev = end - F.expr("INTERVAL 1 DAY")
    return F.when(F.dayofweek(prev) == closed_dow, prev - F.expr("INTERVAL 1 DAY")).otherwise(prev)


def cycle_events(orders: DataFrame) -> DataFrame:
    """Kind and event time of each order: completed or shipped count when shipped, the rest when placed."""
    st = norm_status(F.col("status"))
    shipped = st.isin("completed", "shipped")
    return orders.select(
        "*",
        F.when(shipped, "shipped").otherwise("new").alias("kind"),
        F.when(shipped, F.coalesce("shipped_date", "order_date")).otherwise(F.col("order_date")).alias("event_at"),
    ).where(F.col("event_at").isNotNull())


def business_cycle_metrics(
    lines: DataFrame, cutoff: str = "17:00", closed_dow: int = 6, scope: str = "active"
) -> DataFrame:
    """Orders, units and revenue per business cycle between daily cutoffs (Friday's skipped), new vs shipped."""
    hh, mm = (int(x) for x in cutoff.split(":"))
    orders = order_rollup(scoped(lines, scope), extra={"shipped_date": F.max("shipped_date")})
    ev = cycle_events(orders).withColumn("cycle_end", _cycle_end(F.col("event_at"), hh, mm, closed_dow))
    return (
        ev.groupBy("cycle_end", "kind")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            money_sum(F.col("order_total")).alias("revenue"),
        )
        .select("cycle_end", _cycle_start(F.col("cycle_end"), closed_dow).alias("cycle_start"), "kind", "orders", "units", "revenue")
    )


def latest_cutoff(as_of, hour: int = 17, minute: int = 30, closed_weekday: int = 4) -> dt.datetime:
    """The latest cutoff strictly before ``as_of``; one on the closed weekday (Python: Friday 4) moves back a day."""
    now = as_datetime(as_of)
    cut = now.replace(hour=hour, minute=minute, second=0, microsecond=0)
    if cut >= now:
        cut -= dt.timedelta(days=1)
    if cut.weekday() == closed_weekday:
        cut -= dt.timedelta(days=1)
    return cut


def operational_slots(lines: DataFrame, as_of) -> DataFrame:
    """Today's dispatch, yesterday's dispatch and the on-hold backlog at a moment, zero-filled."""
    now = as_datetime(as_of)
    cut = latest_cutoff(now)
    orders = order_rollup(lines)
    st = norm_status(F.col("status"))
    od = F.col("order_date")
    lit = lambda v: F.lit(v).cast("timestamp_ntz")
    done = st.isin("completed", "shipped")
    today = st.isin("pending", "processing") | (done & (od > lit(cut)) & (od <= lit(now)))
    yesterday = done & (od > lit(cut - dt.timedelta(hours=24))) & (od <= lit(cut))
    backlog = st == "on-hold"
    slot = F.when(today, "today").when(yesterday, "yesterday").when(backlog, "backlog")
    tagged = orders.select(slot.alias("slot"), "units", "order_total")
    agg = tagged.agg(
        *[
            x
            for s in ("today", "yesterday", "backlog")
            for x in (
                F.count_if(F.col("slot") == s).alias(f"{s}_o"),
                F.coalesce(F.sum(F.when(F.col("slot") == s, F.col("units"))), F.lit(0)).alias(f"{s}_u"),
                money_sum(F.when(F.col("slot") == s, F.col("order_total"))).alias(f"{s}_r"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("slot"),
                F.col(f"{s}_o").cast("bigint").alias("orders"),
                F.col(f"{s}_u").cast("bigint").alias("units"),
                F.col(f"{s}_r").alias("revenue"),
            )
            for s in ("today", "yesterday", "backlog")
        ]
    )
    return agg.select(F.inline(rows))


SNAPSHOT_WINDOWS = ("today", "yesterday", "last_7_days", "this_month", "last_365_days")


def metric_snapshots(lines: DataFrame, rules: list[Rule], as_of, scope: str = "active") -> DataFrame:
    """Revenue, orders, best and worst category and best sellers for five standard windows.

    Each line is tagged with every window it falls in (an array of labels,
    exploded), so one pass answers all windows with no join to a window table.
    """
    end = as_date(as_of)
    bounds = {
        "today": (end, end),
        "yesterday": (end - dt.timedelta(days=1), end - dt.timedelta(days=1)),
        "last_7_days": (end - dt.timedelta(days=6), end),
        "this_month": (end.replace(day=1), end),
        "last_365_days": (end - dt.timedelta(days=364), end),
    }
    lo = min(b[0] for b in bounds.values())
    day = F.to_date("order_date")
    labels = F.filter(
        F.array(*[F.when(day.between(F.lit(a), F.lit(b)), F.lit(w)) for w, (a, b) in bounds.items()]),
        lambda x: x.isNotNull(),
    )
    tagged = (
        add_categories(scoped(lines, scope).where(date_range_filter(F.col("order_date"), lo, end)), "item_name", rules, sub=None)
        .select("order_id", "item_name", "qty", "item_revenue", "order_total", "main_category",
                F.explode(labels).alias("window"))
    )
    money = (
        tagged.groupBy("window", "order_id")
        .agg(F.max("order_total").alias("t"))
        .groupBy("window")
        .agg(money_sum(F.col("t")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    cats = (
        tagged.groupBy("window", "main_category")
        .agg(F.sum("item_revenue").alias("r"))
        .groupBy("window")
        .agg(
            F.min_by("main_category", F.struct((-F.col("r")).alias("k"), F.col("main_category"))).alias("best_category"),
            F.min_by("main_category", F.struct(F.col("r").alias("k"), F.col("main_category"))).alias("worst_category"),
        )
    )
    sellers = (
        tagged.groupBy("window", "item_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("u"))
        .groupBy("window")
        .agg(
            F.min_by("item_name", F.struct((-F.col("n")).alias("k"), F.col("item_name"))).alias("best_seller_lines"),
            F.min_by("item_name", F.struct((-F.col("u")).alias("k"), F.col("item_name"))).alias("best_seller_units"),
        )
    )
    spine = lines.sparkSession.createDataFrame([(w,) for w in SNAPSHOT_WINDOWS], "window string")
    return (
        spine.join(money, "window", "left")
        .join(cats, "window", "left")
        .join(sellers, "window", "left")
        .select(
            "window",
            F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "best_category",
            "worst_category",
            "best_seller_lines",
            "best_seller_units",
        )
    )


def velocity_tier(v: Column) -> Column:
    return (
        F.when(v > 3, "Fast").when(v > 0.8, "Regular").when(v > 0.01, "Slow").otherwise("Non-Moving")
    )


def span_days(lines: DataFrame) -> DataFrame:
    """One row: whole days between the earliest and latest order date (at least 1)."""
    return lines.agg(
        F.greatest(F.lit(1), whole_days_between(F.max("order_date"), F.min("order_date"))).alias("span_days")
    ).select(F.coalesce("span_days", F.lit(1)).cast("bigint").alias("span_days"))


def product_velocity(lines: DataFrame, scope: str = "active") -> DataFrame:
    """Units per day over the span of the whole input, per master product, with a velocity tier."""
    sl = add_master(scoped(lines, scope).where(F.col("order_date").isNotNull()), "item_name")
    per = sl.groupBy("master_name").agg(
        F.sum("qty").cast("bigint").alias("units"),
        F.min("order_date").alias("lo"),
        F.max("order_date").alias("hi"),
    )
    span = per.agg(
        F.greatest(F.lit(1), whole_days_between(F.max("hi"), F.min("lo"))).cast("bigint").alias("span_days")
    )
    v = F.col("units") / F.col("span_days")
    return with_scalars(per, span).select("master_name", "units", v.alias("velocity"), velocity_tier(v).alias("tier"))


def product_leaderboard(lines: DataFrame, k: int = 10, ascending: bool = False, scope: str = "active") -> DataFrame:
    """Top (or bottom) k master products by line revenue; share is of the k rows shown."""
    per = add_master(scoped(lines, scope), "item_name").groupBy("master_name").agg(
        money_sum(F.col("item_revenue")).alias("revenue"), F.sum("qty").cast("bigint").alias("units")
    )
    order = F.col("revenue").asc() if ascending else F.col("revenue").desc()
    top = per.orderBy(order, F.col("master_name").asc()).limit(k)
    w = Window.orderBy(order, F.col("master_name").asc())
    total = F.sum("revenue").over(Window.partitionBy())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "master_name",
        "revenue",
        "units",
        F.when(total > 0, F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double")).otherwise(0.0).alias("share_pct"),
    )


def rising_products(lines: DataFrame, as_of, n: int = 30, scope: str = "active", min_units: int = 5) -> DataFrame:
    """Items with at least ``min_units`` this period and more than double the previous period, by gain."""
    cs, ce, ps, pe = period_windows(as_of, n)
    sl = scoped(lines, scope).where(date_range_filter(F.col("order_date"), ps, ce))
    p = period_label(F.to_date("order_date"), as_of, n)
    per = sl.groupBy(F.trim("item_name").alias("item_name")).agg(
        F.coalesce(F.sum(F.when(p == "current", F.col("qty"))), F.lit(0)).cast("bigint").alias("cur_units"),
        F.coalesce(F.sum(F.when(p == "previous", F.col("qty"))), F.lit(0)).cast("bigint").alias("prev_units"),
    )
    kept = per.where((F.col("cur_units") >= min_units) & (F.col("cur_units") > 2 * F.col("prev_units")))
    gain = F.col("cur_units") - F.col("prev_units")
    kept = kept.withColumn("gain", gain.cast("bigint"))
    return with_rank(kept, F.col("gain").desc(), F.col("item_name").asc()).select(
        "rank",
        "item_name",
        "cur_units",
        "prev_units",
        "gain",
        (F.lit(100.0) * F.col("gain") / F.greatest(F.col("prev_units"), F.lit(1))).alias("growth_pct"),
    )


def categorization_audit(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Share of lines the taxonomy leaves in Others, and those items by revenue."""
    lines = add_categories(lines, "item_name", rules, sub=None)
    main = F.col("main_category")
    per = lines.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        money_sum(F.col("item_revenue")).alias("revenue"),
        F.max(main == "Others").alias("is_others"),
    )
    totals = per.agg(
        F.sum("lines").alias("all_lines"), F.sum(F.when(F.col("is_others"), F.col("lines"))).alias("others_lines")
    )
    return with_scalars(per.where("is_others"), totals).select(
        "item_name",
        "lines",
        "units",
        "revenue",
        (F.coalesce(F.col("others_lines"), F.lit(0)) / F.col("all_lines")).alias("others_share"),
    )


def facet_values(lines: DataFrame, rules: list[Rule], main_categories: list[str] | None = None) -> DataFrame:
    """Distinct statuses, product labels, sizes and velocity tiers under a category selection."""
    sel = add_categories(lines, "item_name", rules, sub=None)
    if main_categories:
        sel = sel.where(F.col("main_category").isin(*main_categories))
    sel = add_master(add_variants(sel, "item_name"), "item_name")
    size = F.col("size")
    m = F.col("master_name")
    label = F.concat(m, F.lit(" ["), F.coalesce(F.col("sku"), F.lit("N/A")), F.lit("]"))
    facets = sel.select(
        F.inline(
            F.array(
                F.struct(F.lit("status").alias("facet"), F.col("status").alias("value")),
                F.struct(F.lit("product").alias("facet"), label.alias("value")),
                F.struct(F.lit("size").alias("facet"), size.alias("value")),
            )
        )
    )
    masters = sel.select("master_name").distinct()
    tiers = masters.join(product_velocity(lines), "master_name").select(F.lit("tier").alias("facet"), F.col("tier").alias("value"))
    return facets.unionByName(tiers).where(F.col("value").isNotNull()).distinct()


def refund_rate(lines: DataFrame) -> DataFrame:
    """Refunded orders as a percentage of orders, per Monday week and overall (week null)."""
    orders = order_rollup(lines).where(F.col("order_date").isNotNull()).withColumn("week", week_start(F.col("order_date")))
    agg = orders.rollup("week").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(norm_status(F.col("status")) == "refunded").alias("refunded"),
    )
    return agg.select(
        "week",
        "orders",
        F.col("refunded").cast("bigint").alias("refunded"),
        (F.lit(100.0) * F.col("refunded") / F.col("orders")).alias("refund_rate_pct"),
    )


def shipping_latency(lines: DataFrame, target_days: int = 3) -> DataFrame:
    """Histogram of whole days from order to shipment for shipped orders, against a target."""
    orders = order_rollup(lines, extra={"shipped_date": F.max("shipped_date")})
    shipped = orders.where(
        norm_status(F.col("status")).isin("completed", "shipped")
        & F.col("order_date").isNotNull()
        & F.col("shipped_date").isNotNull()
    )
    hist = shipped.groupBy(whole_days_between(F.col("shipped_date"), F.col("order_date")).alias("days")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return hist.select(
        "days",
        "orders",
        (F.lit(100.0) * F.col("orders") / total).alias("share_pct"),
        (F.col("days") <= target_days).alias("on_target"),
    )


def approx_order_value_quantiles(
    lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1000, scope: str = "active"
) -> DataFrame:
    """Approximate order-value quantiles per month (rank error about 1/accuracy of the month's orders)."""
    orders = order_rollup(scoped(lines, scope)).where(F.col("order_date").isNotNull())
    per = orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.percentile_approx(F.col("order_total").cast("double"), list(quantiles), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("orders"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per.select(
        "month",
        F.inline(F.arrays_zip(qs.alias("quantile"), F.col("vals").alias("value"))),
        "orders",
    ).select("month", F.col("quantile").cast("double"), F.col("value").cast("double"), "orders")


def approx_product_reach(lines: DataFrame, rsd: float = 0.01, exact_below: int = 100, scope: str = "active") -> DataFrame:
    """Approximate distinct buyers per master product (HyperLogLog++), exact for small products.

    Products whose estimate is near the exact-count threshold are recounted
    exactly; only their lines take part in the second, distinct-count pass.
    """
    sl = add_master(scoped(lines, scope), "item_name").select("master_name", "customer_key")
    est = sl.groupBy("master_name").agg(
        F.approx_count_distinct("customer_key", rsd).alias("est"), F.count(F.lit(1)).alias("lines")
    )
    small = est.where(F.col("est") <= int(exact_below * 1.5) + 10).select("master_name")
    exact = (
        sl.join(small, "master_name", "left_semi")
        .groupBy("master_name")
        .agg(F.count_distinct("customer_key").alias("exact"))
    )
    out = est.join(exact, "master_name", "left").select(
        "master_name",
        F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("buyers_est"),
        F.col("lines").cast("bigint").alias("lines"),
    )
    return out.where(F.col("buyers_est") > 0)


# Expected-result SQL (DuckDB dialect) over the raw ``order_docs`` table, used to test the reports above.
# ORDERS_CTE rebuilds order_rollup's input: the latest document per order, one row per order with lines.
ORDERS_CTE = r"""
WITH docs AS (
  SELECT *,
    try_strptime(regexp_replace(trim(date_modified), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS modified_at,
    try_strptime(regexp_replace(trim(date_created), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS created_at
  FROM order_docs
),
latest AS (
  SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, date_modified DESC) = 1
),
orders AS (
  SELECT id, created_at AS order_date, modified_at AS shipped_date, CAST(created_at AS DATE) AS day,
    coalesce(lower(trim(status)), '') AS status,
    CASE WHEN regexp_full_match(trim(total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(total) AS DECIMAL(18,2)) ELSE 0 END AS total,
    (SELECT coalesce(sum(x.quantity), 0) FROM unnest(line_items) AS t(x)) AS units,
    CASE WHEN customer_id > 0 THEN 'reg_' || customer_id
         WHEN coalesce(lower(trim(billing.email)), '') <> '' THEN 'guest_' || lower(trim(billing.email))
         WHEN coalesce(trim(billing.phone), '') <> '' THEN 'guest_phone_' || trim(billing.phone)
         ELSE 'guest_anon_' || id END AS customer_key
  FROM latest
  WHERE len(line_items) > 0
)
"""

# executive_kpis with N = 90 and as_of = 2026-04-30, active statuses.
EXECUTIVE_KPIS_SQL = ORDERS_CTE + r"""
, tagged AS (
  SELECT *, CASE WHEN day BETWEEN DATE '2026-01-31' AND DATE '2026-04-30' THEN 'c'
                 WHEN day BETWEEN DATE '2025-11-02' AND DATE '2026-01-30' THEN 'p' END AS period
  FROM orders WHERE status NOT IN ('cancelled', 'failed', 'trash')
),
agg AS (
  SELECT
    coalesce(CAST(sum(total) FILTER (WHERE period = 'c') AS DOUBLE), 0) AS rc,
    coalesce(CAST(sum(total) FILTER (WHERE period = 'p') AS DOUBLE), 0) AS rp,
    CAST(count(*) FILTER (WHERE period = 'c') AS DOUBLE) AS oc,
    CAST(count(*) FILTER (WHERE period = 'p') AS DOUBLE) AS op,
    CAST(count(DISTINCT customer_key) FILTER (WHERE period = 'c') AS DOUBLE) AS cc,
    CAST(count(DISTINCT customer_key) FILTER (WHERE period = 'p') AS DOUBLE) AS cp,
    coalesce(CAST(sum(units) FILTER (WHERE period = 'c') AS DOUBLE), 0) AS uc,
    coalesce(CAST(sum(units) FILTER (WHERE period = 'p') AS DOUBLE), 0) AS up
  FROM tagged
),
metrics AS (
  SELECT 'revenue' AS metric, rc AS cur, rp AS prev FROM agg
  UNION ALL SELECT 'orders', oc, op FROM agg
  UNION ALL SELECT 'customers', cc, cp FROM agg
  UNION ALL SELECT 'units', uc, up FROM agg
  UNION ALL SELECT 'aov', CASE WHEN oc > 0 THEN rc / oc ELSE 0 END, CASE WHEN op > 0 THEN rp / op ELSE 0 END FROM agg
  UNION ALL SELECT 'orders_per_day', oc / 90.0, op / 90.0 FROM agg
)
SELECT metric, cur AS current, prev AS previous, cur - prev AS difference,
       CASE WHEN prev > 0 THEN 100.0 * (cur - prev) / prev END AS pct_change
FROM metrics
"""

# order_rollup: one row per order with lines; header fields are the document's non-empty values.
ORDER_ROLLUP_SQL = ORDERS_CTE + r"""
SELECT CAST(o.id AS VARCHAR) AS order_id, o.order_date, o.total AS order_total, CAST(o.units AS BIGINT) AS units,
       CAST(len(l.line_items) AS BIGINT) AS line_count, nullif(o.status, '') AS status, o.customer_key,
       nullif(concat_ws(' ', nullif(trim(l.billing.first_name), ''), nullif(trim(l.billing.last_name), '')), '') AS customer_name,
       nullif(trim(l.billing.phone), '') AS phone, nullif(trim(l.billing.email), '') AS email,
       nullif(trim(l.billing.city), '') AS city, nullif(trim(l.billing.state), '') AS state
FROM orders o JOIN latest l ON l.id = o.id
"""

# sales_timeseries: active orders with a date, per Monday week; new customers by their first active week.
SALES_TIMESERIES_SQL = ORDERS_CTE + r"""
, active AS (
  SELECT *, CAST(date_trunc('week', day) AS DATE) AS period FROM orders
  WHERE status NOT IN ('cancelled', 'failed', 'trash') AND order_date IS NOT NULL
),
firsts AS (SELECT customer_key, min(period) AS period FROM active GROUP BY customer_key),
news AS (SELECT period, count(*) AS new_customers FROM firsts GROUP BY period)
SELECT a.period, sum(total) AS revenue, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(total) AS DOUBLE) / count(*) AS aov, count(DISTINCT customer_key) AS customers,
       coalesce(any_value(n.new_customers), 0) AS new_customers
FROM active a LEFT JOIN news n ON n.period = a.period
GROUP BY a.period
"""

# refund_rate: all statuses, orders with a date, per Monday week and overall (week null).
REFUND_RATE_SQL = ORDERS_CTE + r"""
SELECT CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS orders,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       100.0 * count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate_pct
FROM orders WHERE order_date IS NOT NULL
GROUP BY ROLLUP (CAST(date_trunc('week', day) AS DATE))
"""

# shipping_latency: whole days from order to the modification (shipment) time of shipped orders.
SHIPPING_LATENCY_SQL = ORDERS_CTE + r"""
, shipped AS (
  SELECT CAST(floor(epoch(shipped_date - order_date) / 86400) AS BIGINT) AS days FROM orders
  WHERE status IN ('completed', 'shipped') AND order_date IS NOT NULL AND shipped_date IS NOT NULL
)
SELECT days, count(*) AS orders, 100.0 * count(*) / (SELECT count(*) FROM shipped) AS share_pct, days <= 3 AS on_target
FROM shipped GROUP BY days
"""

# basket_profile: active orders.
BASKET_PROFILE_SQL = ORDERS_CTE + r"""
, a AS (
  SELECT count(*) AS n, avg(CAST(total AS DOUBLE)) AS mbv, avg(CAST(units AS DOUBLE)) AS mu,
         count(*) FILTER (WHERE units = 1) AS n1, count(*) FILTER (WHERE units >= 3) AS n3
  FROM orders WHERE status NOT IN ('cancelled', 'failed', 'trash')
)
SELECT n AS orders, coalesce(mbv, 0.0), coalesce(mu, 0.0),
       CASE WHEN n > 0 THEN n1 / n ELSE 0.0 END, CASE WHEN n > 0 THEN n3 / n ELSE 0.0 END,
       CASE WHEN n > 0 THEN 1.0 - n1 / n - n3 / n ELSE 0.0 END
FROM a
"""


def filter_sales(lines: DataFrame, categories: list[str] | None = None, statuses: list[str] | None = None,
                 scope: str = "all", category_col: str = "main_category") -> DataFrame:
    """Category prefix match, case-insensitive status list and status scope; empty or 'All' disables a filter."""
    out = scoped(lines, scope)
    cats = [c for c in (categories or []) if c and c != "All"]
    if cats:
        cond = F.lit(False)
        for c in cats:
            cond = cond | F.coalesce(F.col(category_col).startswith(c), F.lit(False))
        out = out.where(cond)
    sts = [s.strip().lower() for s in (statuses or []) if s and s != "All"]
    if sts:
        out = out.where(norm_status(F.col("status")).isin(*sts))
    return out


def filter_variants(df: DataFrame, categories: list[str] | None = None, products: list[str] | None = None,
                    sizes: list[str] | None = None, tiers: list[str] | None = None) -> DataFrame:
    """AND of category prefix, product label ``master [sku]``, size and velocity tier (columns already present)."""
    out = df
    if categories:
        cond = F.lit(False)
        for c in categories:
            cond = cond | F.coalesce(F.col("main_category").startswith(c), F.lit(False))
        out = out.where(cond)
    if products:
        label = F.concat(F.col("master_name"), F.lit(" ["), F.coalesce(F.col("sku"), F.lit("N/A")), F.lit("]"))
        out = out.where(label.isin(*products))
    if sizes:
        out = out.where(F.col("size").isin(*sizes))
    if tiers:
        out = out.where(F.col("tier").isin(*tiers))
    return out


PERIOD_DAYS = (1, 3, 7, 15, 30, 90, 180, 270, 365)


def report_periods(as_of, custom: tuple) -> list[tuple[str, dt.date, dt.date]]:
    """(name, first day, last day) of every period choice: the last N days, month and year to date, a custom range."""
    end = as_date(as_of)
    last = [(f"last_{n}_days", end - dt.timedelta(days=n - 1), end) for n in PERIOD_DAYS]
    to_date = [("month_to_date", end.replace(day=1), end), ("year_to_date", end.replace(month=1, day=1), end)]
    return [*last, *to_date, ("custom", as_date(custom[0]), as_date(custom[1]))]


def sales_period_report(orders: DataFrame, as_of, custom: tuple, scope: str = "active") -> DataFrame:
    """Revenue, orders, customers and units of every period choice beside the equally long period before it.

    Orders are first summed per day and customer, so only those sums are copied
    to the periods that they fall in. A period without orders shows zeros.
    """
    periods = report_periods(as_of, custom)
    spans = []
    for name, start, end in periods:
        before = start - dt.timedelta(days=1)
        spans += [(name, "", start, end), (name, "prev_", before - (end - start), before)]
    windows = F.array(*[
        F.struct(F.lit(name).alias("period"), F.lit(prefix).alias("prefix"), F.lit(a).alias("a"), F.lit(b).alias("b"))
        for name, prefix, a, b in spans
    ])
    daily = (
        scoped(orders, scope).where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day"), "customer_key")
        .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
    )
    placed = daily.select("*", F.explode(F.filter(windows, lambda w: F.col("day").between(w["a"], w["b"]))).alias("w"))
    sums = placed.groupBy(F.col("w.period").alias("period"), F.col("w.prefix").alias("prefix")).agg(
        money_sum(F.col("revenue")).alias("revenue"), F.sum("orders").alias("orders"),
        F.count_distinct("customer_key").alias("customers"), F.sum("units").alias("units"),
    )
    measures = ["revenue", "orders", "customers", "units"]
    wide = sums.groupBy("period").agg(*[
        F.max(F.when(F.col("prefix") == prefix, F.col(m))).alias(prefix + m) for prefix in ("", "prev_") for m in measures
    ])
    shown = orders.sparkSession.createDataFrame(periods, "period string, start_date date, end_date date").join(wide, "period", "left")
    filled = [
        F.coalesce(prefix + m, F.lit(0)).cast("decimal(18,2)" if m == "revenue" else "bigint").alias(prefix + m)
        for prefix in ("", "prev_") for m in measures
    ]
    return shown.select("period", "start_date", "end_date", *filled).withColumn(
        "revenue_pct", pct_change(F.col("revenue").cast("double"), F.col("prev_revenue").cast("double")))


def coupon_performance(headers: DataFrame, scope: str = "active") -> DataFrame:
    """Orders, revenue and discount per coupon code (trimmed, upper case), and each code's share of coupon orders.

    ``headers`` are order rows with ``coupon_codes``, ``total``, ``discount_total`` and ``status``; an order
    using one code twice counts once for it.
    """
    rows = scoped(headers, scope).select(
        "order_id", "total", "discount_total",
        F.explode(F.array_distinct(F.transform("coupon_codes", lambda c: F.upper(F.trim(c))))).alias("code"),
    ).where(F.col("code") != "")
    per = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("total")).alias("revenue"),
        money_sum(F.col("discount_total")).alias("discount"),
    )
    all_orders = rows.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    return with_scalars(per, all_orders).select(
        "code", F.col("orders").cast("bigint").alias("orders"), "revenue", "discount",
        (F.col("revenue").cast("double") / F.col("orders")).alias("aov"),
        (100.0 * F.col("orders") / F.col("_n")).alias("share_pct"),
    )
