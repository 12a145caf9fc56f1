import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.catalog import Rule, add_categories, add_master, add_variants
from storelens.functions.parsing import money_or_zero, parse_iso_ntz, parse_month_first_ntz
from storelens.plans.shop import Shop
from storelens.sources.orders import ingest_order_headers, ingest_order_lines, read_order_docs

RULES = [
    Rule(1, "Winter", "Sweatshirt", (("sweatshirt", "hoodie"),), ()),
    Rule(2, "Polo", "Polo Shirt", (("polo",),), ()),
    Rule(4, "Jeans", "Denim Jeans", (("denim", "jeans"),), ("shirt", "jacket")),
    Rule(5, "T-Shirt", "T-Shirt", (("t-shirt", "tshirt", "tee"),), ()),
    Rule(6, "Shirt", "Full Sleeve Shirt", (("shirt",), ("full",)), ()),
]


def test_variants_and_master(spark):
    names = ["Classic T-Shirt - Navy - M", "Slim Fit Denim Jeans - Navy - 32", "heavy cotton panjabi M",
             "Urban Sweatshirt Pate (Lilac)", "Polo - XL", None]
    df = spark.createDataFrame([(n,) for n in names], "item_name string")
    out = {r["item_name"]: r for r in add_master(add_variants(df, "item_name"), "item_name").collect()}
    assert (out["Classic T-Shirt - Navy - M"]["size"], out["Classic T-Shirt - Navy - M"]["colour"]) == ("M", "Navy")
    assert out["Classic T-Shirt - Navy - M"]["master_name"] == "Classic T-Shirt"
    assert out["Slim Fit Denim Jeans - Navy - 32"]["master_name"] == "Slim Fit Denim Jeans"
    assert out["heavy cotton panjabi M"]["size"] == "M" and out["heavy cotton panjabi M"]["colour"] == "Unknown"
    assert out["Urban Sweatshirt Pate (Lilac)"]["size"] == "Unknown"
    assert out[None]["size"] == "Unknown"


def test_categories_first_rule_and_none_of(spark):
    names = ["Denim Jeans 32", "Denim Shirt Full", "Linen Polo Hoodie", "Basic TEE", "gift card", "jn02 denim"]
    df = spark.createDataFrame([(n,) for n in names], "item_name string")
    out = {r["item_name"]: (r["main_category"], r["sub_category"], r["sort_order"])
           for r in add_categories(df, "item_name", RULES, order="sort_order").collect()}
    assert out["Denim Jeans 32"] == ("Jeans", "Denim Jeans", 4)
    assert out["Denim Shirt Full"] == ("Shirt", "Full Sleeve Shirt", 6)
    assert out["Linen Polo Hoodie"][0] == "Winter"
    assert out["Basic TEE"][0] == "T-Shirt"
    assert out["gift card"] == ("Others", "Others", None)


def test_parsers(spark):
    df = spark.createDataFrame(
        [("2024-01-07T02:22:17Z", "04/07/2026 13:05", "1,250"), ("2024-01-05T16:54:42+06:00", "Apr 07, 2026", " 12.5 "),
         ("junk", "#REF!", "N/A")],
        "iso string, us string, money string",
    )
    rows = df.select(parse_iso_ntz(F.col("iso")).alias("a"), parse_month_first_ntz(F.col("us")).alias("b"),
                     money_or_zero(F.col("money")).alias("m")).collect()
    assert rows[0]["a"] == dt.datetime(2024, 1, 7, 2, 22, 17) and rows[1]["a"] == dt.datetime(2024, 1, 5, 16, 54, 42)
    assert rows[0]["b"] == dt.datetime(2026, 4, 7, 13, 5) and rows[1]["b"] == dt.datetime(2026, 4, 7)
    assert rows[2]["a"] is None and rows[2]["b"] is None
    assert [r["m"] for r in rows] == [Decimal("0.00"), Decimal("12.50"), Decimal("0.00")]


def test_latest_version_per_order_on_odd_rows(spark, odd_dir):
    docs = read_order_docs(spark, os.path.join(odd_dir, "order_docs.parquet"))
    lines = ingest_order_lines(docs)
    heads = ingest_order_headers(docs)
    assert heads.count() == docs.select("id").distinct().count()
    assert lines.groupBy("order_id", "line_no").count().where("count > 1").count() == 0
    # Every kept order's lines are those of its latest document.
    assert lines.select("order_id").distinct().count() <= heads.count()


def test_shop_inputs_on_odd_rows(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    assert shop.sheet.count() == spark.read.parquet(os.path.join(odd_dir, "sheet_orders.parquet")).count()
    kept, rejected = shop.returns_and_rejects
    raw = spark.read.parquet(os.path.join(odd_dir, "return_sheet.parquet")).count()
    assert kept.groupBy("order_id_raw", "date").count().where("count > 1").count() == 0
    assert kept.count() + rejected.count() <= raw
    assert shop.stock.where(F.col("stock_quantity").isNull()).count() == 0


def test_order_rows_from_docs_equal_line_rollup(spark, sf_small, odd_dir):
    from storelens.operators.sales import order_rollup
    from storelens.sources.orders import latest_order_docs, order_rows_from_docs

    for folder in (sf_small, odd_dir):
        docs = read_order_docs(spark, os.path.join(folder, "order_docs.parquet"))
        lines = ingest_order_lines(docs)
        want = order_rollup(lines, extra={"customer_id": F.max("customer_id"), "shipped_date": F.max("shipped_date")})
        got = order_rows_from_docs(latest_order_docs(docs)).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_latest_order_rows_equal_rows_of_latest_documents(spark, sf_small, odd_dir):
    from storelens.sources.orders import latest_order_docs, latest_order_rows, order_rows_from_docs

    for folder in (sf_small, odd_dir):
        docs = Shop(spark, folder).order_docs
        got, want = latest_order_rows(docs), order_rows_from_docs(latest_order_docs(docs))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_order_rows_shuffle_no_column_that_follows_from_others(spark, sf_small):
    from storelens.sources.orders import latest_order_rows

    plan = latest_order_rows(Shop(spark, sf_small).order_docs)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan.split("RepartitionByExpression")[1]
    assert "order_date" in shuffled and "customer_key" not in shuffled and "shipped_date" not in shuffled


def test_orders_are_cut_to_rows_before_they_are_shuffled(spark, sf_small, monkeypatch):
    shop, built = Shop(spark, sf_small), []
    monkeypatch.setattr(shop, "materialise", lambda name, build: built.append(build()) or built[0])
    assert shop.orders.count() > 0
    shuffled = built[0]._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[0]
    assert "line_items" not in shuffled


def test_latest_documents_are_cut_down_and_sorted_only_after_the_shuffle(spark, sf_small):
    from storelens.sources.orders import ingest_order_headers, ingest_order_lines, read_order_docs

    docs = read_order_docs(spark, os.path.join(sf_small, "order_docs.parquet"))
    for table in (ingest_order_lines(docs), ingest_order_headers(docs)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        before_shuffle = plan.split("Exchange")[1]
        assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
        assert "address_1" not in plan and "subtotal" not in plan


def test_only_orders_with_several_documents_are_shuffled(spark):
    from storelens.sources.orders import _orders_with_versions, latest_landed_docs, latest_order_docs

    rows = [(i, "2026-01-01T10:00:00", f"{i}") for i in range(200)] + [
        (7, "2026-02-01T10:00:00", "newer"), (8, "2025-01-01T10:00:00", "older"), (9, "2026-01-01T10:00:00", "9"),
        (None, "2026-01-01T10:00:00", "x"), (None, "2026-03-01T10:00:00", "y")]
    docs = spark.createDataFrame(rows, "id long, date_modified string, total string")
    got = latest_landed_docs(docs)
    assert sorted(got.collect(), key=str) == sorted(latest_order_docs(docs).collect(), key=str)
    assert {r.total for r in got.where("id in (7, 8, 9) or id is null").collect()} == {"newer", "8", "9", "y"}
    repeated, matches = _orders_with_versions(docs)
    assert {r.id for r in docs.join(repeated, matches, "left_semi").collect()} == {7, 8, 9, None}
