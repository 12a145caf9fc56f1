import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import returns as R
from storelens.sources import returns as RS

ITEM_SCHEMA = "order_id_raw string, date timestamp_ntz, item_no int, item_name string, qty bigint, sku string"
RET_SCHEMA = "order_id_raw string, order_id string, date timestamp_ntz, issue_type string, partial_amount decimal(18,2)"
LINE_SCHEMA = "order_id string, line_no int, order_date timestamp_ntz, status string, item_name string, sku string, qty bigint, item_revenue decimal(18,2)"


def test_order_id_normalisation(spark):
    df = spark.createDataFrame([("D-194829",), ("194829 RI",), ("194829w",), ("#1000000023",), ("",), ("12345678901234",)], "raw string")
    got = [r[0] for r in df.select(RS.normalise_order_id(F.col("raw"))).collect()]
    assert got == ["194829", "194829", "194829", "1000000023", None, "5678901234"]


def test_partial_amounts(spark):
    texts = ["1442tk - Get Return: shirt", "3258tk= polo", "589=jeans", "ok (1957TK)", "ok => 810TK", "nothing here"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(RS.partial_amount_expr(F.col("d"))).collect()]
    assert got == [Decimal(x) for x in ("1442", "3258", "589", "1957", "810", "0")]


def test_issue_type_precedence(spark):
    rows = [
        ("Paid Return/Reverse", "1", "", "", "Paid Return"),
        ("reverse", "1", "", "", "Paid Return"),
        ("Delivered", "D-1", "", "", "Delivered"),
        ("", "D-12", "", "", "Exchange"),
        ("Cust issue", "12", "wants size change", "", "Exchange"),
        ("Cust issue", "12", "", "missing items", "Partial"),
        ("paid return (customer)", "12", "", "", "Paid Return"),
        ("return", "12", "", "", "Non Paid Return"),
        ("something", "12", "", "", "Other"),
        ("", "12", "", "", "Unknown"),
    ]
    df = spark.createDataFrame(rows, "di string, oid string, det string, cr string, want string")
    got = df.select(RS.issue_type_expr(F.col("di"), F.col("oid"), F.col("det"), F.col("cr")).alias("t"), "want").collect()
    assert [r["t"] for r in got] == [r["want"] for r in got]


def test_return_items_split(spark):
    df = spark.createDataFrame(
        [("1", dt.datetime(2026, 1, 1), "1718tk - Get Return: Urban Sweatshirt (Lilac) 10017-6-4; ok; Polo Shirt - Mint - S x2")],
        "order_id_raw string, date timestamp_ntz, details string",
    )
    got = [(r["item_no"], r["item_name"], r["qty"], r["sku"]) for r in RS.extract_return_items(df).orderBy("item_no").collect()]
    assert got == [(1, "Urban Sweatshirt (Lilac)", 1, "10017-6-4"), (2, "Polo Shirt - Mint - S", 2, None)]


def _fixture(spark, returns, items, lines):
    return (spark.createDataFrame(returns, RET_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA),
            spark.createDataFrame(lines, LINE_SCHEMA))


def test_loss_exact_match_and_stated_partial(spark):
    d = dt.datetime(2026, 4, 9)
    o = dt.datetime(2026, 4, 1)
    returns, items, lines = _fixture(
        spark,
        [("A", "A", d, "Paid Return", Decimal(0)), ("B", "B", d, "Partial", Decimal(250))],
        [("A", d, 1, "shirt", 1, "sku-1"), ("B", d, 1, "other", 1, None)],
        [("A", 1, o, "completed", "Shirt", "SKU-1", 1, Decimal(400)), ("A", 2, o, "completed", "Jeans", "sku-2", 1, Decimal(600)),
         ("B", 1, o, "completed", "Cap", "sku-3", 1, Decimal(800))],
    )
    att = R.attribute_return_loss(returns, items, lines)
    got = {r["order_id"]: (r["loss"], r["source"]) for r in att.collect()}
    assert got == {"A": (Decimal("400.00"), "matched"), "B": (Decimal("250.00"), "stated")}
    k = R.net_sales_kpis(lines, att).first()
    assert (k["gross"], k["total_loss"], k["net"], k["confidence"]) == (Decimal("1800.00"), Decimal("650.00"), Decimal("1150.00"), 100.0)


def test_loss_falls_back_to_order_total(spark):
    d = dt.datetime(2026, 4, 9)
    returns, items, lines = _fixture(
        spark,
        [("A", "A", d, "Paid Return", Decimal(0)), ("Z", "Z", d, "Paid Return", Decimal(0))],
        [("A", d, 1, "mystery", 2, None)],
        [("A", 1, d, "completed", "Shirt", None, 1, Decimal(500)), ("A", 2, d, "completed", "Jeans", None, 1, Decimal(700))],
    )
    got = {r["order_id"]: r for r in R.attribute_return_loss(returns, items, lines).collect()}
    assert got["A"]["loss"] == Decimal("1200.00") and got["A"]["source"] == "estimated" and got["A"]["estimated_units"] == 2
    assert got["Z"]["source"] == "unattributed" and got["Z"]["loss"] == Decimal("0.00")


def test_no_line_consumed_twice(spark):
    d = dt.datetime(2026, 4, 9)
    returns, items, lines = _fixture(
        spark,
        [("A", "A", d, "Paid Return", Decimal(0))],
        [("A", d, 1, "shirt", 1, None), ("A", d, 2, "shirt", 1, None), ("A", d, 3, "shirt", 1, None)],
        [("A", 1, d, "completed", "Shirt red", None, 1, Decimal(100)), ("A", 2, d, "completed", "Shirt blue", None, 1, Decimal(300))],
    )
    r = R.attribute_return_loss(returns, items, lines).first()
    assert r["consumed_lines"] == [2, 1] and r["loss"] == Decimal("400.00") and r["matched_units"] == 2
    split = R.split_returned_delivered(returns.select("order_id_raw", "order_id", "date"), items, lines)
    assert sorted((x["line_no"], x["state"]) for x in split.collect()) == [(1, "returned"), (2, "returned")]


def test_daily_net_sales_union_of_days(spark):
    returns, items, lines = _fixture(
        spark,
        [("B", "B", dt.datetime(2026, 4, 9), "Paid Return", Decimal(0))],
        [("B", dt.datetime(2026, 4, 9), 1, "jeans", 1, None)],
        [("A", 1, dt.datetime(2026, 4, 7), "completed", "Shirt", None, 1, Decimal(300)),
         ("B", 1, dt.datetime(2026, 4, 8), "completed", "Jeans", None, 1, Decimal(900))],
    )
    att = R.attribute_return_loss(returns, items, lines)
    got = {r["day"]: (r["gross"], r["loss"], r["net"]) for r in R.daily_net_sales(lines, att).collect()}
    assert len(got) == 3
    assert got[dt.date(2026, 4, 8)] == (Decimal("900.00"), Decimal("0.00"), Decimal("900.00"))
    assert got[dt.date(2026, 4, 9)] == (Decimal("0.00"), Decimal("900.00"), Decimal("0.00"))


def test_reorders_after_return(spark):
    orders = spark.createDataFrame(
        [("o1", "k", dt.datetime(2026, 1, 1, 9)), ("o2", "k", dt.datetime(2026, 1, 5, 9)), ("o3", "k", dt.datetime(2026, 1, 5, 8)),
         ("o4", "k", dt.datetime(2026, 1, 2, 23))],
        "order_id string, customer_key string, order_date timestamp_ntz",
    )
    returns = spark.createDataFrame(
        [("o1", "o1", dt.datetime(2026, 1, 2, 10)), ("zz", "zz", dt.datetime(2026, 1, 2, 10))],
        "order_id_raw string, order_id string, date timestamp_ntz",
    )
    got = {r["order_id_raw"]: r for r in R.reorders_after_return(returns, orders).collect()}
    assert got["o1"]["next_order_id"] == "o3" and got["o1"]["days_to_reorder"] == 3 and got["o1"]["recovered"]
    assert got["zz"]["customer_key"] is None and not got["zz"]["recovered"]


def test_match_items_rules_in_order(spark):
    from storelens.functions.catalog import Rule

    d = dt.datetime(2026, 1, 1)
    stock = spark.createDataFrame(
        [(1, "Linen Polo - Mint - S", "10000-18-1"), (2, "Linen Polo", "10000-18"),
         (3, "Striped Trousers - Mint - 32", "20000-1-1"), (4, "Heavy Cotton Panjabi Deluxe", None)],
        "product_id bigint, name string, sku string",
    )
    items = spark.createDataFrame(
        [("r", d, 1, "whatever", 1, "10000-18"), ("r", d, 2, "whatever", 1, "10000"),
         ("r", d, 3, "Striped Trousers - Olive - 30", 1, None), ("r", d, 4, "heavy cotton panjabi deluxe XL", 1, None),
         ("r", d, 5, "random thing", 1, None)],
        ITEM_SCHEMA,
    )
    rules = [Rule(1, "Polo", "Polo Shirt", (("polo",),), ()), Rule(2, "Pants", "Trousers", (("trousers",),), ())]
    got = {r["item_no"]: (r["product_id"], r["rule"], r["score"], r["main_category"])
           for r in R.match_items_to_catalog(items, stock, rules).collect()}
    assert got[1] == (2, 1, None, "Polo")
    assert got[2] == (1, 2, None, "Polo")
    assert got[3] == (3, 3, None, "Pants")
    assert got[4][:2] == (4, 4) and abs(got[4][2] - 0.8) < 1e-9 and got[4][3] == "Others"
    assert got[5] == (None, 0, None, "Others")


def test_amount_prefix_with_tk_and_equals(spark):
    df = spark.createDataFrame(
        [("1", dt.datetime(2026, 1, 1), "876tk= ok; Slim Fit T-Shirt XL"), ("2", dt.datetime(2026, 1, 1), "589=Classic Boxer (Olive) 10013-10-3")],
        "order_id_raw string, date timestamp_ntz, details string",
    )
    got = sorted((r["order_id_raw"], r["item_name"], r["sku"]) for r in RS.extract_return_items(df).collect())
    assert got == [("1", "Slim Fit T-Shirt XL", None), ("2", "Classic Boxer (Olive)", "10013-10-3")]


def test_courier_scorecard_counts(spark):
    d = dt.datetime(2024, 1, 2)
    typed = spark.createDataFrame(
        [("1", "1", d, "Paid Return", "Swift"), ("2", "2", d, "Partial", "Swift"), ("3", "3", d, "Exchange", "Hop")],
        "order_id_raw string, order_id string, date timestamp_ntz, issue_type string, courier string",
    )
    sheet = spark.createDataFrame(
        [("01/02/2024", "1", "Yes", "01/05/2024"), ("01/02/2024", "2", "no", ""), ("01/02/2024", "3", None, None)],
        "entry_date string, order_id string, on_time string, received_date string",
    )
    got = {r["courier"]: r for r in R.courier_scorecard(typed, sheet).collect()}
    assert (got["Swift"]["issues"], got["Swift"]["returns"], got["Swift"]["partials"]) == (2, 1, 1)
    assert got["Swift"]["on_time_pct"] == 50.0 and got["Swift"]["received_pct"] == 50.0
    assert got["Hop"]["exchanges"] == 1 and got["Hop"]["on_time_pct"] == 0.0


def test_catalogue_match_takes_the_first_rule_and_the_lowest_product(spark):
    stock = [(30, "Blue Polo - M", "blu-polo-m"), (20, "Blue Polo - L", "blu-polo-l"), (10, "Green Polo - L", "grn-polo-l"), (11, "Green Polo - L", "GRN-POLO-L "),
             (40, "soft winter wool scarf red", None), (41, "soft winter wool scarf", None), (42, "soft winter wool scarf", None)]
    items = ["grn-polo-l|whatever", "blu-polo|whatever", "|Blue Polo - XL", "|soft wool winter scarf !", "|nothing alike", "|soft wool winter scarf !"]
    day = dt.datetime(2025, 1, 1)
    item_rows = [("1", day, k, name, sku or None, 1) for k, (sku, name) in enumerate(i.split("|") for i in items)]
    it = spark.createDataFrame(item_rows, "order_id_raw string, date timestamp_ntz, item_no int, item_name string, sku string, qty long")
    st = spark.createDataFrame(stock, "product_id long, name string, sku string")
    rows = {r.item_no: (r.rule, r.product_id, r.score) for r in R.match_items_to_catalog(it, st, []).collect()}
    assert rows == {0: (1, 10, None), 1: (2, 20, None), 2: (3, 20, None), 3: (4, 41, 1.0), 4: (0, None, None), 5: (4, 41, 1.0)}
