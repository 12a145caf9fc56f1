from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators.returns import _trend
from storelens.plans import desks
from storelens.plans.shop import Shop
from storelens.sources import store as ST
from storelens.sources.orders import ORDER_DOC_SCHEMA, ingest_order_lines


def test_trend_labels(spark):
    cases = [(537, 500, "▲ +7.4%"), (88, 100, "▼ 12.0%"), (5, 0, "new"), (0, 0, "flat"), (100_000_001, 100_000_000, "▲ +0.0%"), (0, 4, "▼ 100.0%")]
    rows = spark.createDataFrame(cases, "now long, before long, label string").withColumn("found", _trend(F.col("now"), F.col("before")))
    assert all(r.found == r.label for r in rows.collect())


def test_order_history_counts_and_sums_in_sequence(spark, odd_dir):
    by_customer = defaultdict(list)
    for r in desks.customer_order_history(spark, odd_dir).collect():
        by_customer[r.customer_id].append(r)
    for rows in by_customer.values():
        rows.sort(key=lambda r: (r.order_date is None, r.order_date, r.order_id) if r.order_date else (True, None, r.order_id))
        assert [r.order_no for r in rows] == list(range(1, len(rows) + 1))
        spent, before = Decimal(0), None
        for r in rows:
            spent += 0 if r.status in ("cancelled", "failed", "trash") else r.total
            assert r.spend_to_date == spent
            assert r.days_since_previous == ((r.order_date.date() - before.date()).days if r.order_date and before else None)
            before = r.order_date


def test_reorder_plan_covers_the_demand(spark, sf_small):
    shop = Shop(spark, sf_small)
    plan = desks.reorder_plan(spark, sf_small).collect()
    low, high = shop.active_lines.agg(F.min("order_date"), F.max("order_date")).first()
    days, names = max(1, (high - low).days), {r["product"] for r in plan}
    assert plan and len(names) == len(plan)
    for r in plan:
        assert r.days_left == r.stock * days // r.units < 15 and r.status == ("critical" if r.days_left < 7 else "warning")
        assert 0 <= r.order_qty - (Decimal("18.75") * r.units / days - r.stock) < 1
        assert r.buy_together == (r.partner in names)


def test_deep_dive_boards_hold_the_extremes(spark, sf_small):
    rows = desks.product_deep_dive(spark, sf_small, (), (), (), (), (), top=5, bottom=3).collect()
    top, bottom = ([r for r in rows if r.board == b] for b in ("top", "bottom"))
    assert [r.rank for r in top] == [1, 2, 3, 4, 5] and [r.rank for r in bottom] == [1, 2, 3]
    assert sorted((r.revenue for r in top), reverse=True) == [r.revenue for r in top] and top[-1].revenue >= bottom[-1].revenue
    assert abs(sum(r.share_pct for r in top) - 100) < 1e-6


def test_business_series_has_every_day(spark):
    lines = spark.createDataFrame(
        [("1", 1, "2025-01-01 10:00", "completed", 2, "30.00"), ("1", 2, "2025-01-01 10:00", "completed", 1, "30.00"),
         ("2", 1, "2025-01-03 09:00", "shipped", 4, "10.00"), ("3", 1, "2025-01-04 09:00", "failed", 4, "10.00")],
        "order_id string, line_no int, at string, status string, qty long, total string",
    ).selectExpr("*", "cast(at as timestamp_ntz) as order_date", "cast(total as decimal(18,2)) as order_total")
    found = {(r.master_name, r.day.day): r.value for r in desks.business_series(lines).collect()}
    assert len(found) == 12
    assert [found[m, 1] for m in ("revenue", "orders", "units", "aov")] == [30, 1, 3, 30] and found["aov", 2] == 0 and found["units", 3] == 4


def test_batches_of_documents_replace_only_older_versions(spark, tmp_path):
    def batch(*docs):  # order id, modification time and number of lines, made up for the test
        item = {"id": 1, "quantity": 1, "name": "Polo", "total": "5"}
        return spark.createDataFrame([
            {"id": i, "status": "completed", "date_created": "2025-01-01T00:00:00", "date_modified": m, "line_items": [item] * n,
             "meta_data": [], "coupon_lines": []} for i, m, n in docs], ORDER_DOC_SCHEMA)

    path = f"{tmp_path}/store"
    march = "2025-03-01T00:00:00"
    steps = [batch((1, march, 2), (2, march, 1), (2, march, 1)), batch((1, "2025-02-01T00:00:00", 5), (3, march, 1)), batch((2, "2025-04-01T00:00:00", 0)), batch()]
    for step in steps:
        log = ST.fold_in_documents(spark, step, path)
    found = [tuple(r) for r in log.select("documents", "added", "replaced", "stored_orders", "stored_lines").orderBy("refresh_no").collect()]
    assert found == [(3, 2, 0, 2, 3), (2, 1, 0, 3, 4), (1, 0, 1, 2, 3), (0, 0, 0, 2, 3)]
    assert ingest_order_lines(steps[0]).count() == 3
