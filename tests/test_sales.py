import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.catalog import Rule
from storelens.operators import sales as S

LINE_SCHEMA = (
    "order_id string, line_no int, order_date timestamp_ntz, shipped_date timestamp_ntz, status string, "
    "customer_id bigint, customer_key string, customer_name string, phone string, email string, city string, "
    "state string, item_name string, sku string, qty bigint, item_revenue decimal(18,2), order_total decimal(18,2)"
)


def lines(spark, rows):
    base = dict(shipped_date=None, customer_id=0, customer_key=None, customer_name=None, phone=None, email=None,
                city=None, state=None, sku=None)
    full = []
    for r in rows:
        d = {**base, **r}
        full.append((d["order_id"], d["line_no"], d["order_date"], d["shipped_date"], d["status"], d["customer_id"],
                     d["customer_key"], d["customer_name"], d["phone"], d["email"], d["city"], d["state"],
                     d["item_name"], d["sku"], d["qty"], Decimal(str(d["item_revenue"])), Decimal(str(d["order_total"]))))
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_order_total_counts_once(spark):
    day = dt.datetime(2026, 4, 1, 10)
    df = lines(spark, [
        dict(order_id="1", line_no=1, order_date=day, status="completed", item_name="A", qty=1, item_revenue=500, order_total=1000),
        dict(order_id="1", line_no=2, order_date=day, status="completed", item_name="B", qty=1, item_revenue=500, order_total=1000),
        dict(order_id="2", line_no=1, order_date=day, status="completed", item_name="C", qty=1, item_revenue=500, order_total=500),
    ])
    r = S.order_rollup(df)
    assert r.count() == 2
    assert r.agg(F.sum("order_total")).first()[0] == Decimal("1500.00")


def test_first_non_empty_attribute(spark):
    day = dt.datetime(2026, 4, 1, 10)
    df = lines(spark, [
        dict(order_id="1", line_no=1, order_date=day, status="completed", item_name="A", qty=1, item_revenue=1,
             order_total=1, city=""),
        dict(order_id="1", line_no=2, order_date=day, status="completed", item_name="B", qty=2, item_revenue=1,
             order_total=1, city="Zone X"),
    ])
    row = S.order_rollup(df).first()
    assert row["city"] == "Zone X" and row["units"] == 3 and row["line_count"] == 2


def test_executive_kpis_windows(spark):
    as_of = "2026-04-30"
    df = lines(spark, [
        dict(order_id="c1", line_no=1, order_date=dt.datetime(2026, 4, 30, 23), status="completed", customer_key="a",
             item_name="A", qty=2, item_revenue=100, order_total=100),
        dict(order_id="c2", line_no=1, order_date=dt.datetime(2026, 4, 21), status="cancelled", customer_key="a",
             item_name="A", qty=2, item_revenue=100, order_total=100),
        dict(order_id="p1", line_no=1, order_date=dt.datetime(2026, 4, 20, 5), status="completed", customer_key="b",
             item_name="A", qty=1, item_revenue=50, order_total=50),
        dict(order_id="x", line_no=1, order_date=dt.datetime(2026, 4, 10), status="completed", customer_key="b",
             item_name="A", qty=1, item_revenue=50, order_total=50),
    ])
    out = {r["metric"]: r for r in S.executive_kpis(df, as_of, 10).collect()}
    assert out["revenue"]["current"] == 100 and out["revenue"]["previous"] == 50
    assert out["orders"]["current"] == 1 and out["revenue"]["pct_change"] == 100.0
    assert out["orders_per_day"]["current"] == 0.1


def test_business_cycles_skip_friday(spark):
    # Saturday 4 April 2026, 18:00 lies in the cycle ending Sunday 17:00; Thursday 17:00 to Saturday 17:00 is one cycle.
    df = lines(spark, [
        dict(order_id="1", line_no=1, order_date=dt.datetime(2026, 4, 4, 18), status="processing", item_name="A", qty=3,
             item_revenue=1000, order_total=1000),
        dict(order_id="2", line_no=1, order_date=dt.datetime(2026, 4, 3, 9), status="processing", item_name="A", qty=1,
             item_revenue=1, order_total=1),
        dict(order_id="3", line_no=1, order_date=dt.datetime(2026, 3, 30, 9), shipped_date=dt.datetime(2026, 4, 3, 12),
             status="shipped", item_name="A", qty=1, item_revenue=700, order_total=700),
    ])
    rows = {(r["cycle_end"], r["kind"]): r for r in S.business_cycle_metrics(df).collect()}
    sun = dt.datetime(2026, 4, 5, 17)
    sat = dt.datetime(2026, 4, 4, 17)
    assert rows[(sun, "new")]["orders"] == 1
    assert rows[(sat, "new")]["cycle_start"] == dt.datetime(2026, 4, 2, 17)
    assert rows[(sat, "shipped")]["revenue"] == Decimal("700.00")


def test_operational_slots_zero_filled(spark):
    df = lines(spark, [
        dict(order_id="1", line_no=1, order_date=dt.datetime(2026, 4, 29, 18), status="completed", item_name="A", qty=1,
             item_revenue=1, order_total=10),
        dict(order_id="2", line_no=1, order_date=dt.datetime(2026, 4, 28, 20), status="completed", item_name="A", qty=1,
             item_revenue=1, order_total=20),
    ])
    got = {r["slot"]: r["orders"] for r in S.operational_slots(df, "2026-04-30 12:00:00").collect()}
    assert got == {"today": 1, "yesterday": 1, "backlog": 0}


def test_filter_sales_prefix_status_and_scope(spark):
    day = dt.datetime(2026, 4, 1)
    df = lines(spark, [
        dict(order_id="1", line_no=1, order_date=day, status="Completed ", item_name="A", qty=1, item_revenue=1, order_total=1),
        dict(order_id="2", line_no=1, order_date=day, status="cancelled", item_name="B", qty=1, item_revenue=1, order_total=1),
        dict(order_id="3", line_no=1, order_date=day, status="pending", item_name="C", qty=1, item_revenue=1, order_total=1),
    ]).withColumn("main_category", F.when(F.col("order_id") == "3", "Polo").otherwise("Polo Shirt"))
    assert S.filter_sales(df, ["Polo"], ["completed"]).count() == 1
    assert S.filter_sales(df, ["All"], [], scope="active").count() == 2
    assert S.filter_sales(df, [], [], scope="strict").count() == 1


def test_coupon_performance_normalises_codes(spark):
    headers = spark.createDataFrame(
        [("1", "completed", Decimal("100"), Decimal("10"), [" eid20", "EID20 "]),
         ("2", "completed", Decimal("300"), Decimal("0"), ["EID20", "new"]),
         ("3", "cancelled", Decimal("999"), Decimal("0"), ["EID20"]),
         ("4", "completed", Decimal("50"), Decimal("0"), [])],
        "order_id string, status string, total decimal(18,2), discount_total decimal(18,2), coupon_codes array<string>",
    )
    got = {r["code"]: r for r in S.coupon_performance(headers).collect()}
    assert got["EID20"]["orders"] == 2 and got["EID20"]["revenue"] == Decimal("400.00") and got["EID20"]["share_pct"] == 100.0
    assert got["NEW"]["orders"] == 1 and got["NEW"]["share_pct"] == 50.0


def test_approx_quantiles_within_rank_error(spark, sf_small):
    import math

    from storelens.plans.shop import Shop

    shop = Shop(spark, sf_small)
    got = S.approx_order_value_quantiles(shop.lines).collect()
    orders = shop.active_orders.where(F.col("order_date").isNotNull()).select(
        F.trunc(F.to_date("order_date"), "MM").alias("month"), F.col("order_total").cast("double").alias("v")
    ).toPandas()
    by_month = {m: sorted(g["v"]) for m, g in orders.groupby("month")}
    assert got
    for r in got:
        values = by_month[r["month"]]
        n = len(values)
        assert r["orders"] == n and r["value"] in values
        lo = sum(1 for v in values if v < r["value"]) + 1
        hi = sum(1 for v in values if v <= r["value"])
        target, slack = math.ceil(r["quantile"] * n), math.ceil(0.01 * n)
        assert lo - slack <= target <= hi + slack


def test_approx_reach_within_bounds(spark, sf_small):
    from storelens.functions.catalog import add_master
    from storelens.plans.shop import Shop

    lines = Shop(spark, sf_small).active_lines
    got = {r["master_name"]: r for r in S.approx_product_reach(lines).collect()}
    exact = {
        r["master_name"]: (r["buyers"], r["lines"])
        for r in add_master(lines, "item_name").groupBy("master_name").agg(
            F.countDistinct("customer_key").alias("buyers"), F.count(F.lit(1)).alias("lines")
        ).collect()
        if r["buyers"] > 0
    }
    assert set(got) == set(exact)
    for name, (buyers, n) in exact.items():
        est = got[name]["buyers_est"]
        assert got[name]["lines"] == n
        assert est == buyers if buyers <= 100 else abs(est - buyers) <= 0.05 * buyers


def test_period_report_compares_each_period_with_the_one_before(spark):
    def order(k, day, total, customer="a", status="completed"):
        return str(k), dt.datetime.fromisoformat(day), status, customer, Decimal(total), 2

    orders = spark.createDataFrame(
        [order(1, "2026-04-18T23:59:00", 100), order(2, "2026-04-17T00:00:00", 50, "b"), order(3, "2026-04-01T08:00:00", 30),
         order(4, "2026-03-31T08:00:00", 20), order(5, "2026-04-18T08:00:00", 999, status="cancelled"),
         order(6, "2025-04-20T22:00:00", 7), order(7, "2025-03-09T22:00:00", 14)],
        "order_id string, order_date timestamp_ntz, status string, customer_key string, order_total decimal(18,2), units bigint",
    )
    got = {r.period: r for r in S.sales_period_report(orders, "2026-04-18", ("2025-03-10", "2025-04-20")).collect()}
    assert len(got) == 12
    one, month, year, custom = (got[p] for p in ("last_1_days", "month_to_date", "year_to_date", "custom"))
    assert (one.revenue, one.prev_revenue, one.revenue_pct, one.units) == (100, 50, 100.0, 2)
    assert (month.revenue, month.orders, month.customers, month.prev_revenue) == (180, 3, 2, 20)
    assert (year.start_date, year.revenue, year.prev_orders, year.revenue_pct) == (dt.date(2026, 1, 1), 200, 0, None)
    assert (custom.revenue, custom.prev_revenue, custom.revenue_pct) == (7, 14, -50.0)


def test_ranks_over_ranges_equal_one_global_order(spark):
    from storelens.operators.common import with_rank

    df = spark.range(3000).select((F.col("id") % 7).alias("gain"), F.format_string("n%04d", F.col("id")).alias("name")).repartition(9)
    rows = with_rank(df, F.desc("gain"), F.asc("name")).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r.gain, r.name))] == list(range(1, 3001))
    assert with_rank(df.limit(0), F.desc("gain"), F.asc("name")).collect() == []


def test_sales_mix_counts_each_order_once_per_value(spark):
    rows = [("1", "completed", 5, "Polo - Navy - M", 2, Decimal("10.00")), ("1", "completed", 5, "Polo - Navy - L", None, Decimal("5.00")),
            ("2", None, 0, "Polo - Navy - M", 1, Decimal("7.50")), ("3", None, None, None, 1, None)]
    lines = spark.createDataFrame(rows, "order_id string, status string, customer_id long, item_name string, qty long, item_revenue decimal(18,2)")
    mix = S.sales_mix(lines, [Rule(1, "Polo", "Polo Shirt", (("polo",),), ())])
    got = {(r.dimension, r.value): (r.revenue, r.units, r.orders) for r in mix.collect()}
    assert got["status", "completed"] == (Decimal("15.00"), 2, 1) and got["status", None] == (Decimal("7.50"), 2, 2)
    assert got["account_type", "guest"] == (Decimal("7.50"), 2, 2)
    assert got["size", "M"] == (Decimal("17.50"), 3, 2) and got["size", "L"] == (Decimal("5.00"), 0, 1)
    assert got["colour", "Navy"] == got["main_category", "Polo"] == (Decimal("22.50"), 3, 2)
    # Lines are repeated for the breakdowns only after they have been shuffled.
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning(order_id")
