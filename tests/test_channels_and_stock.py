from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from storelens.operators.channels import channel_months, sheet_orders
from storelens.operators.inventory import stock_timeline
from storelens.operators.lookup import find_texts
from storelens.operators.returns import net_revenue, with_return_loss
from storelens.plans import desks
from storelens.plans.shop import Shop


def test_months_count_customers_across_channels(spark):
    history = spark.createDataFrame(
        [("shop", "1", "a", "2025-01-05 10:00", 10, 1), ("shop", "2", "a", "2025-01-09 10:00", 20, 2), ("sheet", "3", "a", "2025-02-01 10:00", 5, 1),
         ("sheet", "4", "b", "2025-01-31 23:59", 7, 1), ("shop", "5", "c", "2025-02-02 08:00", 1, 1), ("sheet", "6", "c", "2025-02-02 08:00", 2, 0)],
        "channel string, order_id string, customer_id string, at string, order_total long, units long",
    ).withColumn("order_date", F.expr("cast(at as timestamp_ntz)"))
    found = {(r.month.month, r.channel): tuple(r)[2:] for r in channel_months(history).collect()}
    assert found == {
        (1, "shop"): (2, 3, 30, 1, 1, 1), (1, "sheet"): (1, 1, 7, 1, 1, 0),
        (2, "sheet"): (2, 1, 7, 2, 1, 2), (2, "shop"): (1, 1, 1, 1, 1, 1),
    }


def test_sheet_order_takes_the_smallest_contact_of_its_lines(spark):
    lines = spark.createDataFrame(
        [("1", None, 5, 2, None, "012", None), ("1", None, 9, None, "shipped", "011", "x@y.z"), (None, None, 9, 1, None, None, None)],
        "order_id string, order_date timestamp_ntz, order_total long, qty long, status string, phone string, email string")
    assert [tuple(r) for r in sheet_orders(lines).collect()] == [("1", None, 9, 2, "shipped", "011", "x@y.z")]


def test_all_orders_of_both_channels_are_counted(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    rows = desks.all_channel_sales(spark, odd_dir).collect()
    web = shop.active_lines.where("order_date is not null").select("order_id").distinct().count()
    assert sum(r.orders for r in rows if r.channel == "shop") == web and {r.channel for r in rows} == {"shop", "sheet"}
    assert all(r.new_customers <= r.customers <= r.orders and r.both_channels <= r.customers for r in rows)
    assert any(r.both_channels for r in rows)


def test_texts_are_found_literally_and_once(spark):
    people = spark.createDataFrame([(1, ["Riya Das", "riya"]), (2, ["100% cotton", None]), (3, None), (4, [])], "id int, names array<string>")
    found = find_texts(people, F.col("names"), [" RIYA ", "riya", "%", "%", "", None, "_", "."])
    assert sorted((r.text, r.id) for r in found.collect()) == [("%", 2), ("RIYA", 1), ("riya", 1)]
    assert find_texts(people, F.col("names"), []).isEmpty()


def test_lookup_finds_both_kinds_in_any_case(spark, sf_small):
    found = defaultdict(list)
    for r in desks.look_up_records(spark, sf_small, ("polo", "POLO", "riya", "RIYA")).collect():
        found[r.text].append((r.source, r.record_id))
    assert sorted(found["polo"]) == sorted(found["POLO"]) and sorted(found["riya"]) == sorted(found["RIYA"])
    named = Shop(spark, sf_small).return_items.where("lower(item_name) like '%polo%'").count()
    assert len(set(found["polo"])) == len(found["polo"]) >= named > 0


def test_stock_is_traced_back_day_by_day(spark):
    stock = spark.createDataFrame([("A-1", 5, None), (" a-1", 1, "simple"), ("A-1", 50, "variable"), ("", 3, None)], "sku string, stock_quantity long, type string")
    stock = stock.withColumn("price", F.lit(1.0))
    day = "cast(day as timestamp_ntz)"
    lines = spark.createDataFrame(
        [("a-1", "2025-01-03 10:00", 2), ("A-1 ", "2025-01-03 23:00", 1), ("A-1", "2025-01-01 10:00", 4), ("A-1", None, 9), ("B", "2025-01-01 10:00", 1),
         ("", "2025-01-01 10:00", 1), ("A-1", "2025-01-04 10:00", 0)], "sku string, day string, qty long").withColumn("order_date", F.expr(day))
    back = spark.createDataFrame([("a-1", "2025-01-02 09:00", 3), ("a-1", "2025-01-03 09:00", 1)], "sku string, day string, qty long").withColumn("date", F.expr(day))
    found = sorted(tuple(r) for r in stock_timeline(stock, lines, back).collect())
    assert found == [("a-1", date(2025, 1, 1), 9, 4, 0, 5), ("a-1", date(2025, 1, 2), 5, 0, 3, 8), ("a-1", date(2025, 1, 3), 8, 3, 1, 6)]


def test_each_day_opens_where_the_last_one_closed(spark, sf_small):
    days = defaultdict(list)
    for r in desks.stock_timeline(spark, sf_small).collect():
        days[r.sku].append(r)
    assert sum(r.restocked for rows in days.values() for r in rows) > 0
    for rows in days.values():
        rows.sort(key=lambda r: r.day)
        assert all(a.closing == b.opening for a, b in zip(rows, rows[1:]))


def test_loss_falls_on_the_matched_line_only(spark):
    lines = spark.createDataFrame(
        [("1", 1, "Polo", "P", 1, 10), ("1", 2, "Polo", "P", 1, 10), ("2", 1, None, None, 1, 4)],
        "order_id string, line_no int, item_name string, sku string, qty long, item_revenue long",
    ).selectExpr("*", "'Tops' as main_category", "'Polo' as sub_category")
    priced = spark.createDataFrame(
        [("1", 1, "Partial", 3), ("1", 1, "Paid Return", 10), ("1", 2, "Exchange", 10), ("1", None, "Paid Return", 10), ("9", 1, "Paid Return", 10)],
        "order_id string, line_no int, issue_type string, impact long")
    told = with_return_loss(lines, priced)
    assert [tuple(r) for r in net_revenue(told, "category").collect()] == [("category", "Tops", "Polo", None, None, 3, 24, 13, 11)]
    assert sorted(tuple(r)[4:] for r in net_revenue(told, "sku").collect() if r.sku) == [("P", 2, 20, 13, 7)]
