"""Customer operators: metrics, return rates, RFM scores, segments, risk, tiers, cohorts, CRM links.

Inputs are order-level rows carrying ``customer_id`` (from identity
resolution) and, where needed, sales lines. Every per-customer result is one
``groupBy`` on the customer id, which Spark combines map-side; whole-table
statistics (a median, a maximum) are one-row aggregates broadcast back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from storelens.functions.contacts import phone_crm
from storelens.functions.parsing import MONEY, whole_days_between
from storelens.operators.common import as_date, money_sum, period_windows, with_scalars

RANK_BUCKETS = 64


def customer_metrics(orders: DataFrame, as_of) -> DataFrame:
    """One row per customer_id over order rows (order_id, order_date, order_total, phone, email, name)."""
    end = as_date(as_of)
    agg = orders.groupBy("customer_id").agg(
        F.max_by("name", F.struct(F.col("order_date"), F.col("order_id"))).alias("name"),
        F.array_sort(F.collect_set("phone")).alias("phones"),
        F.array_sort(F.collect_set("email")).alias("emails"),
        F.countDistinct("order_id").alias("orders"),
        money_sum(F.col("order_total")).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    lifespan = F.coalesce(whole_days_between(F.col("last_order"), F.col("first_order")), F.lit(0).cast("bigint"))
    recency = F.coalesce(F.datediff(F.lit(end), F.to_date("last_order")).cast("bigint"), F.lit(9999).cast("bigint"))
    cycle = F.when(F.col("orders") > 1, F.bround(lifespan / (F.col("orders") - 1), 0)).otherwise(F.lit(0))
    return agg.select(
        "customer_id",
        "name",
        "phones",
        "emails",
        F.col("orders").cast("bigint").alias("orders"),
        "revenue",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).otherwise(F.lit(0.0)).alias("aov"),
        "first_order",
        "last_order",
        lifespan.alias("lifespan_days"),
        recency.alias("recency_days"),
        cycle.cast("bigint").alias("purchase_cycle_days"),
        F.col("revenue").alias("ltv"),
    )


def customer_lifetime_view(orders: DataFrame, as_of, n: int = 90) -> DataFrame:
    """Lifetime metrics beside metrics within the current window, for customers active in it."""
    cs, ce, _, _ = period_windows(as_of, n)
    day = F.to_date("order_date")
    life = orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        money_sum(F.col("order_total")).alias("revenue"),
        F.min("order_date").alias("first_order"),
    )
    cur = (
        orders.where(day.between(F.lit(cs), F.lit(ce)))
        .groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("current_orders"),
            money_sum(F.col("order_total")).alias("current_revenue"),
            F.min("order_date").alias("current_first_order"),
            F.max("order_date").alias("current_last_order"),
        )
    )
    return cur.join(life, "customer_id").select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"), "revenue", "first_order",
        F.col("current_orders").cast("bigint").alias("current_orders"), "current_revenue", "current_first_order",
        "current_last_order",
    )


def customer_return_rates(metrics: DataFrame, returns: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Returns per lifetime order, through the orders the returns name."""
    per = (
        returns.select("order_id")
        .join(customer_ids.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    j = metrics.select("customer_id", "orders").join(per, "customer_id", "left")
    r = F.coalesce(F.col("returns"), F.lit(0)).cast("bigint")
    return j.select(
        "customer_id",
        "orders",
        r.alias("returns"),
        F.when((r > 0) & (F.col("orders") > 0), r / F.col("orders")).otherwise(F.lit(0.0)).alias("return_rate"),
    )


def rank_bucket_bounds(df: DataFrame, specs: list[tuple[str, bool]], buckets: int = RANK_BUCKETS) -> dict[str, list[float]]:
    """Approximate quantile cut points of several ranking keys in one aggregate job (a few dozen numbers each)."""
    probs = [i / buckets for i in range(1, buckets)]
    aggs = []
    for value, higher_is_better in specs:
        s = F.col(value).cast("double") if higher_is_better else -F.col(value).cast("double")
        aggs.append(F.percentile_approx(s, probs, 10000).alias(value))
    row = df.agg(*aggs).first()
    return {v: sorted(set(float(b) for b in (row[v] or []) if b is not None)) for v, _ in specs}


def tie_rank_scores(df: DataFrame, key: str, specs: list[tuple[str, bool, str]],
                    buckets: int = RANK_BUCKETS) -> DataFrame:
    """Scores 1–5 from average-tie ranks over distinct values, cut into five equal-width bins, for several keys.

    ``specs`` holds (value column, higher is better, score name). For each key and
    distinct value, ``r = 2 × (rows with a worse value) + (rows with it) + 1``;
    score = max(1, ceil(5 (r − min r) / (max r − min r))), or 3 when all tie.
    The keys are stacked into one long table so all of them share each shuffle.
    The running count is exact but never global: each key's distinct values are
    cut into range buckets by approximate quantiles, bucket totals (a few dozen
    rows per key) give each bucket's offset, and the running sum is a window per
    (key, bucket). Returns one row per row of ``df`` with one column per score; a null value has none.
    """
    cuts = rank_bucket_bounds(df, [(v, hib) for v, hib, _ in specs], buckets)
    entries = [
        F.struct(F.lit(name).alias("m"), (F.col(v).cast("double") if hib else -F.col(v).cast("double")).alias("s"))
        for v, hib, name in specs
    ]
    long = df.select(F.explode(F.array(*entries)).alias("_x")).select("_x.m", "_x.s")
    vals = long.where("s is not null").groupBy("m", "s").agg(F.count(F.lit(1)).alias("_cnt"))
    bucket = F.lit(0)
    for v, _, name in specs:
        b = cuts[v]
        if b:
            bucket = F.when(F.col("m") == name, F.size(F.filter(F.array(*[F.lit(x) for x in b]), lambda x: x < F.col("s")))).otherwise(bucket)
    vals = vals.withColumn("_bucket", bucket)
    totals = vals.groupBy("m", "_bucket").agg(F.sum("_cnt").alias("_bt"))
    offsets = totals.select(
        "m", "_bucket",
        F.coalesce(F.sum("_bt").over(Window.partitionBy("m").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    before = F.coalesce(
        F.sum("_cnt").over(Window.partitionBy("m", "_bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranked = vals.join(F.broadcast(offsets), ["m", "_bucket"]).withColumn("_r", 2 * (before + F.col("_off")) + F.col("_cnt") + 1)
    span = ranked.groupBy("m").agg(F.min("_r").alias("_rmin"), F.max("_r").alias("_rmax"))
    score = F.when(F.col("_rmax") == F.col("_rmin"), F.lit(3)).otherwise(
        F.greatest(F.lit(1), F.ceil(5 * (F.col("_r") - F.col("_rmin")) / (F.col("_rmax") - F.col("_rmin"))))
    )
    scored = ranked.join(F.broadcast(span), "m").select("m", "s", score.cast("int").alias("_score"))
    # Scores rise with the value, so the least value of each score (at most five per key) scores every row without a join.
    least = scored.groupBy("m", "_score").agg(F.min("s").alias("low")).orderBy("m", F.desc("_score")).collect()

    def scored_by_value(value: str, higher_is_better: bool, name: str) -> Column:
        s = F.col(value).cast("double") if higher_is_better else -F.col(value).cast("double")
        return F.coalesce(*[F.when(s >= r["low"], F.lit(r["_score"])) for r in least if r["m"] == name], F.lit(None).cast("int")).alias(name)

    return df.select(key, *[scored_by_value(*spec) for spec in specs])


def tie_rank_score(df: DataFrame, key: str, value: str, higher_is_better: bool, name: str,
                   buckets: int = RANK_BUCKETS) -> DataFrame:
    """One score column; see ``tie_rank_scores``."""
    return tie_rank_scores(df, key, [(value, higher_is_better, name)], buckets)


def rfm_scores(metrics: DataFrame, return_rates: DataFrame) -> DataFrame:
    """R, F, M and return-rate scores (5 best), the three-digit code and the mean of the four."""
    base = metrics.select("customer_id", "recency_days", "orders", "revenue").join(
        return_rates.select("customer_id", "return_rate"), "customer_id", "left"
    ).withColumn("return_rate", F.coalesce("return_rate", F.lit(0.0)))
    j = tie_rank_scores(
        base,
        "customer_id",
        [("recency_days", False, "r_score"), ("orders", True, "f_score"), ("revenue", True, "m_score"),
         ("return_rate", False, "ret_score")],
    )
    return j.select(
        "customer_id", "r_score", "f_score", "m_score", "ret_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_code"
        ),
        ((F.col("r_score") + F.col("f_score") + F.col("m_score") + F.col("ret_score")) / 4.0).alias("rfm_mean"),
    )


def segment_expr(recency: Column, orders: Column, revenue: Column, r: Column | None, f: Column | None,
                 m: Column | None, use_rfm: bool = True) -> Column:
    if use_rfm:
        return (
            F.when(recency > 180, F.lit("Churned"))
            .when((r >= 4) & (f >= 4) & (m >= 4), F.lit("VIP"))
            .when((f <= 2) & (r >= 4), F.lit("New"))
            .when((recency > 60) & ((f >= 3) | (m >= 4)), F.lit("At Risk"))
            .when((r >= 3) & (f >= 2), F.lit("Potential Loyalist"))
            .otherwise(F.lit("Regular"))
        )
    return (
        F.when(recency > 180, F.lit("Churned"))
        .when(orders <= 1, F.lit("New"))
        .when(recency > 60, F.lit("At Risk"))
        .when((orders >= 5) & (revenue > 0), F.lit("VIP"))
        .when(orders >= 2, F.lit("Potential Loyalist"))
        .otherwise(F.lit("Regular"))
    )


def customer_segments(metrics: DataFrame, rfm: DataFrame | None, use_rfm: bool = True) -> DataFrame:
    if use_rfm:
        j = metrics.join(rfm, "customer_id")
        seg = segment_expr(F.col("recency_days"), F.col("orders"), F.col("revenue"), F.col("r_score"), F.col("f_score"),
                           F.col("m_score"), True)
    else:
        j = metrics
        seg = segment_expr(F.col("recency_days"), F.col("orders"), F.col("revenue"), None, None, None, False)
    return j.select("customer_id", seg.alias("segment"))


def customer_risk(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Churn risk score and band, the expected purchase window and a follow-up action."""
    # The exact median keeps a count per distinct recency value: whole days, so bounded by the calendar.
    stats = metrics.agg(
        F.percentile(F.col("recency_days").cast("double"), 0.5).alias("_median_recency"),
        F.max("orders").alias("_max_orders"),
        F.max("revenue").cast("double").alias("_max_revenue"),
    )
    j = with_scalars(metrics.join(segments, "customer_id"), stats)
    gap_raw = F.when(F.col("orders") >= 2, F.col("purchase_cycle_days").cast("double")).otherwise(F.col("_median_recency"))
    gap = F.least(F.greatest(gap_raw, F.lit(7.0)), F.lit(120.0))
    ratio = F.least(F.greatest(F.col("recency_days") / gap, F.lit(0.0)), F.lit(5.0))
    score = (
        55 * ratio
        + 20 * (1 - F.col("orders") / F.greatest(F.col("_max_orders"), F.lit(1)))
        + 25 * (1 - F.col("revenue").cast("double") / F.greatest(F.col("_max_revenue"), F.lit(1.0)))
    )
    score = F.bround(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)), 1)
    band = F.when(F.col("risk_score") >= 70, F.lit("High")).when(F.col("risk_score") >= 40, F.lit("Medium")).otherwise(
        F.lit("Low")
    )
    out = j.select("customer_id", "segment", score.alias("risk_score"), F.bround(gap, 0).cast("bigint").alias("window_days"))
    out = out.withColumn("risk_band", band)
    action = (
        F.when((F.col("segment") == "VIP") & (F.col("risk_band") != "Low"), F.lit("vip_recovery"))
        .when(F.col("risk_band") == "High", F.lit("win_back"))
        .when(F.col("segment") == "New", F.lit("second_order"))
        .when(F.col("segment") == "Potential Loyalist", F.lit("loyalty_follow_up"))
        .otherwise(F.lit("retain"))
    )
    return out.select("customer_id", "risk_score", "risk_band", "window_days", action.alias("action"))


def vip_churn(metrics: DataFrame, segments: DataFrame, revenue: float = 10000, orders: int = 3, days: int = 30) -> DataFrame:
    j = metrics.join(segments, "customer_id")
    vip = (F.col("segment") == "VIP") | (F.col("revenue") > revenue) | (F.col("orders") >= orders)
    level = F.when(F.col("recency_days") > 2 * days, F.lit("Critical")).when(F.col("recency_days") > days, F.lit("High")).otherwise(
        F.lit("Low")
    )
    return j.where(vip).select("customer_id", "last_order", "orders", "revenue", "segment", "recency_days", level.alias("risk_level"))


def loyalty_tiers(metrics: DataFrame) -> DataFrame:
    pts = F.bround(
        50 * F.least(F.col("orders") / 10.0, F.lit(1.0)) + 50 * F.least(F.col("revenue").cast("double") / 20000.0, F.lit(1.0)), 0
    ).cast("int")
    tier = (
        F.when(F.col("points") >= 80, F.lit("Platinum"))
        .when(F.col("points") >= 50, F.lit("Gold"))
        .when(F.col("points") >= 20, F.lit("Silver"))
        .otherwise(F.lit("Bronze"))
    )
    return metrics.select("customer_id", pts.alias("points")).withColumn("tier", tier)


def cohort_retention(orders: DataFrame, period: str = "month") -> DataFrame:
    """Share of each acquisition cohort active at every later period offset."""
    if period == "month":
        p = F.trunc(F.to_date("order_date"), "MM")
    elif period == "week":
        d = F.to_date("order_date")
        p = F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
    else:
        raise ValueError(f"unknown period {period!r}")
    acts = orders.where(F.col("order_date").isNotNull()).select("customer_id", p.alias("p")).distinct()
    first = acts.groupBy("customer_id").agg(F.min("p").alias("cohort"))
    j = acts.join(first, "customer_id")
    if period == "month":
        offset = F.months_between("p", "cohort").cast("int")
    else:
        offset = (F.datediff("p", "cohort") / 7).cast("int")
    counts = j.groupBy("cohort", offset.alias("offset")).agg(F.countDistinct("customer_id").alias("customers"))
    size = counts.where(F.col("offset") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return counts.join(size, "cohort").select(
        "cohort", "offset", "customers", "cohort_size", (100.0 * F.col("customers") / F.col("cohort_size")).alias("retention_pct")
    )


def favorite_products(lines: DataFrame) -> DataFrame:
    """Each customer's item on the most lines; ties go to the alphabetically first name."""
    per = lines.select("customer_id", F.trim("item_name").alias("item_name")).where(F.col("item_name").isNotNull())
    counts = per.groupBy("customer_id", "item_name").agg(F.count(F.lit(1)).alias("lines"))
    best = counts.groupBy("customer_id").agg(F.min(F.struct((-F.col("lines")).alias("neg"), F.col("item_name"))).alias("b"))
    return best.select("customer_id", F.col("b.item_name").alias("favorite_product"), (-F.col("b.neg")).cast("bigint").alias("lines"))


def rank_customers(metrics: DataFrame, by: str = "revenue", ascending: bool = False, k: int = 100) -> DataFrame:
    """The first k customers by a metric, nulls last, ties by customer id; a bounded top-k."""
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    top = metrics.orderBy(order, F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(order, F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "name", "revenue", "orders", "last_order")


def select_audience(lines: DataFrame, categories: list[str], spend: tuple[float, float], orders: tuple[int, int],
                    mode: str = "total") -> DataFrame:
    """Buyers of the chosen categories whose spend and order counts lie within inclusive bounds."""
    sel = lines.where(F.col("main_category").isin(*categories))
    if mode == "any_order":
        per_order = sel.groupBy("customer_id", "order_id").agg(F.sum("item_revenue").alias("_os"))
        ok = per_order.where(F.col("_os").between(spend[0], spend[1])).select("customer_id", "order_id")
        sel = sel.join(ok, ["customer_id", "order_id"], "left_semi")
    agg = sel.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), money_sum(F.col("item_revenue")).alias("spend")
    )
    cond = F.col("orders").between(orders[0], orders[1])
    if mode == "total":
        cond = cond & F.col("spend").between(spend[0], spend[1])
    elif mode != "any_order":
        raise ValueError(f"unknown mode {mode!r}")
    return agg.where(cond).select("customer_id", F.col("orders").cast("bigint").alias("orders"), "spend")


def customer_spend_history(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily spend and orders per account, matching orders by email or CRM phone (each order once)."""
    acc = accounts.select("customer_id", F.lower(F.trim("email")).alias("email"), phone_crm(F.col("phone")).alias("phone_crm"))
    o = orders.select("order_id", "order_date", "order_total", "email", "phone_crm")
    by_email = acc.where(F.col("email").isNotNull()).select("customer_id", "email").join(o.drop("phone_crm"), "email")
    by_phone = (
        acc.where(F.col("phone_crm").isNotNull() & (F.col("phone_crm") != "01700000000"))
        .select("customer_id", "phone_crm")
        .join(o.drop("email"), "phone_crm")
    )
    cols = ["customer_id", "order_id", "order_date", "order_total"]
    matched = by_email.select(*cols).unionByName(by_phone.select(*cols)).distinct()
    return matched.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(
        F.countDistinct("order_id").alias("orders"), money_sum(F.col("order_total")).alias("spend")
    ).where(F.col("day").isNotNull())


def segment_summary(metrics: DataFrame, segments: DataFrame, rfm: DataFrame) -> DataFrame:
    j = metrics.join(segments, "customer_id").join(rfm, "customer_id")
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("revenue")).alias("revenue"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg("orders").alias("mean_orders"),
        F.avg("aov").alias("mean_aov"),
        F.avg("recency_days").alias("mean_recency"),
        F.avg("r_score").alias("mean_r"),
        F.avg("f_score").alias("mean_f"),
        F.avg("m_score").alias("mean_m"),
    )


def customer_base_growth(identities: DataFrame, start, end) -> DataFrame:
    s, e = as_date(start), as_date(end)
    d = F.to_date("first_order")
    return identities.agg(
        F.count_if(d <= F.lit(e)).alias("customers_by_end"),
        F.count_if(d.between(F.lit(s), F.lit(e))).alias("new_in_range"),
    )


def _ema_fold(values: Column, alpha: float) -> Column:
    """EMA over an ordered array, seeded with its first value."""
    a = F.lit(alpha)
    init = F.array().cast("array<double>")
    return F.aggregate(
        values,
        init,
        lambda acc, x: F.concat(
            acc,
            F.array(F.when(F.size(acc) == 0, x.cast("double")).otherwise(a * x + (1 - a) * at(acc, -1))),
        ),
    )


def daily_buyer_mix(lines: DataFrame) -> DataFrame:
    """Distinct registered and guest buyers per day with lines."""
    key = F.col("customer_key")
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(
            F.countDistinct(F.when(key.startswith("reg_"), key)).alias("registered"),
            F.countDistinct(F.when(~key.startswith("reg_"), key)).alias("guests"),
        )
    )


def with_ema(daily: DataFrame, cols: list[str], span: int, suffix: str = "_ema") -> DataFrame:
    """Add span-``span`` EMAs of ``cols`` over the day-ordered series.

    The series has one row per calendar day, so its length is bounded by the
    calendar, not by the data; it is folded in one ordered pass.
    """
    alpha = 2.0 / (span + 1)
    packed = daily.agg(F.array_sort(F.collect_list(F.struct("day", *cols))).alias("s"))
    def field(name: str):
        return lambda r: r[name].cast("double")

    emas = [_ema_fold(F.transform("s", field(c)), alpha).alias(f"e_{c}") for c in cols]
    zipped = packed.select("s", *emas).select(
        F.explode(F.arrays_zip(F.col("s").alias("s"), *[F.col(f"e_{c}").alias(f"e_{c}") for c in cols])).alias("z")
    )
    return zipped.select(
        F.col("z.s.day").alias("day"),
        *[F.col("z.s")[c].alias(c) for c in cols],
        *[F.col(f"z.e_{c}").alias(f"{c}{suffix}") for c in cols],
    )


def account_mix_trend(lines: DataFrame, span: int = 14) -> DataFrame:
    daily = daily_buyer_mix(lines)
    return with_ema(daily, ["registered", "guests"], span).select(
        "day", F.col("registered").cast("bigint"), F.col("guests").cast("bigint"), "registered_ema", "guests_ema"
    )


def estimate_guest_base(lines: DataFrame, accounts: DataFrame, span: int = 30) -> DataFrame:
    """Estimated number of distinct guest shoppers beside the registered accounts: one row, also without any dated order."""
    daily = daily_buyer_mix(lines)
    totals = lines.agg(
        F.countDistinct(F.when(F.col("customer_key").startswith("reg_"), F.col("customer_key"))).alias("_reg"),
        F.countDistinct(F.when(~F.col("customer_key").startswith("reg_"), F.col("customer_key"))).alias("_gst"),
    )
    ratio_daily = daily.select("day", (F.col("guests") / F.greatest(F.col("registered"), F.lit(1))).alias("ratio"))
    last = with_ema(ratio_daily, ["ratio"], span).agg(F.max_by("ratio_ema", "day").alias("ratio_ema"))
    acc = accounts.agg(F.count(F.lit(1)).alias("accounts"))
    j = with_scalars(with_scalars(acc, totals), last)
    overall = F.col("_gst") / F.greatest(F.col("_reg"), F.lit(1))
    base = F.coalesce(F.when((F.col("_reg") > 0) & (F.col("_gst") > 0), F.col("ratio_ema")), overall)
    m = F.when(F.col("accounts") > 1000, F.log10("accounts") / 5).otherwise(F.lit(1.0))
    adj = F.col("base_ratio") * F.greatest(F.lit(0.7), 1.1 - 0.15 * m)
    out = j.select(F.col("accounts").cast("bigint"), base.cast("double").alias("base_ratio"), m.alias("_m"))
    out = out.withColumn("adjusted_ratio", adj)
    est = F.floor(F.col("accounts") * F.col("adjusted_ratio")).cast("bigint")
    return out.select("accounts", "base_ratio", "adjusted_ratio", est.alias("est_guests")).withColumn(
        "est_total", F.col("accounts") + F.col("est_guests")
    )


def link_conversations(threads: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach support threads to customers by normalised phone, else by exact lower-case name."""
    by_phone = (
        customers.select("customer_id", F.explode("phones").alias("ph"))
        .select("customer_id", phone_crm(F.col("ph")).alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.min("customer_id").alias("_cid_phone"))
    )
    by_name = (
        customers.select("customer_id", F.lower(F.trim("name")).alias("n"))
        .where(F.col("n").isNotNull() & (F.col("n") != ""))
        .groupBy("n")
        .agg(F.min("customer_id").alias("_cid_name"))
    )
    t = threads.select(
        "id", phone_crm(F.col("customer_id")).alias("_k"), F.lower(F.trim("customer")).alias("_n")
    )
    j = t.join(by_phone, t["_k"] == by_phone["k"], "left").join(by_name, t["_n"] == by_name["n"], "left")
    linked = j.select("id", F.coalesce("_cid_phone", "_cid_name").alias("customer_id"))
    info = customers.select("customer_id", "segment", "orders", "revenue", "favorite_product")
    return linked.join(info, "customer_id", "left").select(
        "id", F.col("customer_id").isNotNull().alias("linked"), "customer_id", "segment", "orders", "revenue",
        "favorite_product",
    )


def crm_summary(threads: DataFrame, linked: DataFrame) -> DataFrame:
    j = threads.select("id", F.coalesce(F.lower(F.trim("status")), F.lit("")).alias("st"), "response_minutes").join(
        linked.select("id", "linked", "segment"), "id", "left"
    )
    attention = F.col("st").isin("escalated", "open", "pending")
    agg = j.agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(attention).alias("needs_attention"),
        F.count_if(F.coalesce(F.col("linked"), F.lit(False))).alias("linked"),
        F.count_if(F.col("st") == "resolved").alias("_resolved"),
        F.coalesce(F.bool_or(attention & (F.col("segment") == "VIP")), F.lit(False)).alias("vip_waiting"),
        F.avg(F.coalesce(F.col("response_minutes"), F.lit(0.0))).alias("_mean_resp"),
    )
    return agg.select(
        "conversations",
        "needs_attention",
        "linked",
        F.when(F.col("conversations") > 0, F.bround(100.0 * F.col("_resolved") / F.col("conversations"), 1)).otherwise(
            F.lit(0.0)
        ).alias("resolution_rate"),
        "vip_waiting",
        ((F.col("needs_attention") > 0) & (F.coalesce(F.col("_mean_resp"), F.lit(0.0)) > 3)).alias("slow_response"),
        (F.col("linked") < F.col("conversations")).alias("unlinked"),
    )


def search_records(customers: DataFrame, query: str) -> DataFrame:
    """Customers whose name, emails, phones or segment contain the text (literal, any case), or an RFM code."""
    q = (query or "").strip()
    code = None
    if q.lower().startswith("rfm:"):
        code = q[4:].strip()
    elif len(q) == 3 and q.isdigit():
        code = q
    if code is not None:
        cond = F.col("rfm_code") == F.lit(code)
    else:
        ql = F.lit(q.lower())
        cond = (
            F.coalesce(F.lower("name").contains(ql), F.lit(False))
            | F.coalesce(F.exists("emails", lambda e: F.lower(e).contains(ql)), F.lit(False))
            | F.coalesce(F.exists("phones", lambda p: F.lower(p).contains(ql)), F.lit(False))
            | F.coalesce(F.lower("segment").contains(ql), F.lit(False))
        )
    return customers.where(cond).select("customer_id", "name", "segment")



# Expected-result SQL (DuckDB dialect) over the raw ``order_docs`` and ``customer_docs`` tables for
# ``customer_spend_history``: phones as digits, a leading 0 for ten digits starting with 1, the last 11 digits.
CUSTOMER_SPEND_HISTORY_SQL = r"""
WITH docs AS (
  SELECT *,
    try_strptime(regexp_replace(trim(date_modified), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS modified_at,
    try_strptime(regexp_replace(trim(date_created), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                 ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS created_at
  FROM order_docs
),
latest AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, date_modified DESC) = 1),
digits AS (
  SELECT id, created_at,
    CASE WHEN regexp_full_match(trim(total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(total) AS DECIMAL(18,2)) ELSE 0 END AS total,
    nullif(lower(trim(billing.email)), '') AS email,
    regexp_replace(coalesce(billing.phone, ''), '\D', '', 'g') AS d
  FROM latest
  WHERE len(line_items) > 0 AND coalesce(lower(trim(status)), '') NOT IN ('cancelled', 'failed', 'trash')
),
o AS (
  SELECT id, created_at, total, email,
    nullif(right(CASE WHEN length(d) = 10 AND starts_with(d, '1') THEN '0' || d ELSE d END, 11), '') AS phone_crm
  FROM digits
),
acc_digits AS (
  SELECT id AS customer_id, nullif(lower(trim(email)), '') AS email,
         regexp_replace(coalesce(trim(billing.phone), ''), '\D', '', 'g') AS d
  FROM customer_docs
),
acc AS (
  SELECT customer_id, email,
    nullif(right(CASE WHEN length(d) = 10 AND starts_with(d, '1') THEN '0' || d ELSE d END, 11), '') AS phone_crm
  FROM acc_digits
),
matched AS (
  SELECT DISTINCT a.customer_id, o.id, o.created_at, o.total FROM acc a JOIN o ON a.email = o.email
  UNION
  SELECT DISTINCT a.customer_id, o.id, o.created_at, o.total FROM acc a JOIN o ON a.phone_crm = o.phone_crm
  WHERE a.phone_crm <> '01700000000'
)
SELECT customer_id, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS orders, sum(total) AS spend
FROM matched WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
