"""Return operators: catalogue matching, pricing, loss attribution and return KPIs.

Returns refer to orders by id, so every pairing of a returned item with order
lines is an equi-join on the order id (an order holds a handful of lines)
followed by a residual text test. Greedy consumption, where each item uses up
a line so the next item cannot take it, is a fold over the order's line array
with higher-order functions: the state is one order's lines, never a group
that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from storelens.functions.catalog import Rule, add_categories, add_master, add_variants
from storelens.functions.parsing import MONEY, parse_month_first_ntz
from storelens.operators.common import money_sum, period_label, scoped, with_scalars
from storelens.session import checkpoint_root
from storelens.sources.returns import RETURN_TYPES

OVERLAP_THRESHOLD = 0.6


def _lt(c: Column) -> Column:
    return F.lower(F.trim(c))


def _words(c: Column) -> Column:
    """Distinct maximal runs of letters and digits, lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^a-z0-9]+"), lambda w: w != ""))


def _sku_prefixes(sku: Column) -> Column:
    """Every leading part of a SKU that ends just before one of its hyphens ('a-b-c' gives 'a', 'a-b')."""
    parts = F.split(sku, "-")
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "-")),
    ).otherwise(F.array().cast("array<string>"))


def _prefix_len(n: Column, t: float) -> Column:
    """Prefix length for overlap > t·max(|A|,|B|): any such pair shares a word within both prefixes."""
    need = F.floor(F.lit(t) * n) + 1
    return F.greatest(n - need + 1, F.lit(1)).cast("int")


def overlap_candidates(left: DataFrame, right: DataFrame, lkey: str, rkey: str, threshold: float) -> DataFrame:
    """Pairs whose word sets overlap by more than ``threshold`` of the larger set, with their score.

    Exact prefix filtering: words are ordered by how rare they are across both
    sides; a pair above the threshold must share a word among the rarest few of
    each side, so only those prefix words are joined, and each candidate is then
    scored on its full word sets.
    """
    lw = left.select(F.col(lkey).alias("_lk"), F.col("_words").alias("_lw"))
    rw = right.select(F.col(rkey).alias("_rk"), F.col("_words").alias("_rw"))
    freq = (
        lw.select(F.explode("_lw").alias("w")).unionByName(rw.select(F.explode("_rw").alias("w")))
        .groupBy("w").agg(F.count(F.lit(1)).alias("f"))
    )

    def prefixes(df: DataFrame, key: str, words: str) -> DataFrame:
        ex = df.select(key, F.explode(words).alias("w")).join(freq, "w")
        per = ex.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("f", "w"))).alias("_o"))
        return per.select(
            key, F.explode(F.slice(F.transform("_o", lambda s: s["w"]), 1, _prefix_len(F.size("_o"), threshold))).alias("w")
        )

    cand = prefixes(lw, "_lk", "_lw").join(prefixes(rw, "_rk", "_rw"), "w").select("_lk", "_rk").distinct()
    scored = cand.join(lw, "_lk").join(rw, "_rk").select(
        F.col("_lk").alias(lkey),
        F.col("_rk").alias(rkey),
        (F.size(F.array_intersect("_lw", "_rw")) / F.greatest(F.size("_lw"), F.size("_rw"))).alias("score"),
    )
    return scored.where(F.col("score") > threshold)


def match_by_words(items: DataFrame, stock: DataFrame) -> DataFrame:
    """The catalogue row whose name shares most words with each item's, if enough: _ik, score, product_id.

    Names are compared once per distinct set of words, however many items or
    variations share it.
    """
    words = lambda name: F.array_sort(_words(F.col(name)))
    named = items.select("_ik", words("item_name").alias("_words")).where(F.size("_words") > 0).withColumn("_name", F.array_join("_words", " "))
    sold = stock.select("product_id", words("_sname").alias("_words")).where(F.size("_words") > 0).groupBy("_words").agg(F.min("product_id").alias("product_id"))
    pairs = overlap_candidates(named.select("_name", "_words").distinct(), sold, "_name", "product_id", OVERLAP_THRESHOLD)
    best = pairs.groupBy("_name").agg(F.min(F.struct((-F.col("score")).alias("neg"), "product_id")).alias("b"))
    return named.join(best, "_name").select("_ik", (-F.col("b.neg")).alias("score"), F.col("b.product_id").alias("product_id"))


def match_items_to_catalog(items: DataFrame, stock: DataFrame, rules: list[Rule]) -> DataFrame:
    """One catalogue row per returned item by SKU, SKU prefix, master name, then word overlap."""
    key = ["order_id_raw", "date", "item_no"]
    checkpoint_root(items.sparkSession)  # both sides are read several times, and parsing names is most of the work
    it = add_master(items, "item_name", "_im").select(
        *key, "item_name", "sku",
        F.struct(*key).alias("_ik"),
        _lt(F.col("sku")).alias("_isku"),
        _lt(F.col("_im")).alias("_imaster"),
    ).checkpoint()
    st = add_master(stock.where(F.col("sku").isNotNull() | F.col("name").isNotNull()), "name", "_sm").select(
        "product_id",
        F.col("name").alias("_sname"),
        F.col("sku").alias("_ssku_raw"),
        _lt(F.col("sku")).alias("_ssku"),
        _lt(F.col("_sm")).alias("_smaster"),
    ).checkpoint()
    # Rules 1-3 as one equi-join on (rule, key): an item offers its SKU (rules 1 and 2) and master name
    # (rule 3); a catalogue row offers its SKU, every SKU prefix ending before a hyphen, and its master name.
    def keyed(df: DataFrame, keys: Column, ident: list[str]) -> DataFrame:
        return df.select(*ident, F.explode(keys).alias("_k")).where(F.col("_k.key").isNotNull() & (F.col("_k.key") != "")).select(
            *ident, F.col("_k.rule").alias("rule"), F.col("_k.key").alias("key")
        )

    def kv(rule: int, key: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), key.alias("key"))

    item_keys = keyed(it, F.array(kv(1, F.col("_isku")), kv(2, F.col("_isku")), kv(3, F.col("_imaster"))), ["_ik"])
    stock_keys = keyed(
        st,
        F.concat(
            F.array(kv(1, F.col("_ssku")), kv(3, F.col("_smaster"))),
            F.transform(_sku_prefixes(F.col("_ssku")), lambda p: kv(2, p)),
        ),
        ["product_id"],
    )
    # The lowest product id of each key is all that can win, so the join gives an item one row per rule at most.
    index = stock_keys.groupBy("rule", "key").agg(F.min("product_id").alias("product_id"))
    by_key = item_keys.join(index, ["rule", "key"]).groupBy("_ik").agg(
        F.min(F.struct("rule", F.lit(0.0).alias("neg"), "product_id")).alias("b")
    )
    by_words = match_by_words(it.join(by_key, "_ik", "left_anti"), st)
    best = by_key.unionByName(by_words.select("_ik", F.struct(F.lit(4).alias("rule"), (-F.col("score")).alias("neg"), "product_id").alias("b")))
    j = it.join(best, "_ik", "left").join(
        st.select(F.col("product_id").alias("_pid"), "_sname", "_ssku_raw"), F.col("b.product_id") == F.col("_pid"), "left"
    )
    matched = F.col("b.product_id").isNotNull()
    j = j.withColumn("_name", F.when(matched, F.col("_sname")).otherwise(F.col("item_name")))
    j = add_categories(add_variants(j, "_name", "size", "_colour"), "_name", rules, sub=None)
    return j.select(
        *key,
        F.col("b.product_id").alias("product_id"),
        F.coalesce(F.col("b.rule"), F.lit(0)).cast("int").alias("rule"),
        F.when(F.col("b.rule") == 4, -F.col("b.neg")).alias("score"),
        F.when(matched, F.col("_ssku_raw")).otherwise(F.col("sku")).alias("sku"),
        "size",
        "main_category",
    )


def price_return_items(items: DataFrame, returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Price each returned item from the first matching line of its order, and its revenue impact."""
    rkey = ["order_id_raw", "date"]
    n_items = items.groupBy(*rkey).agg(F.count(F.lit(1)).alias("_n"))
    it = items.join(returns.select(*rkey, "order_id", "issue_type", "partial_amount"), rkey).join(n_items, rkey)
    ln = lines.select(
        F.col("order_id").alias("_oid"), "line_no", _lt(F.col("item_name")).alias("_ln"), _lt(F.col("sku")).alias("_ls"),
        F.col("sku").alias("_lsku"), F.col("item_revenue").alias("_rev"), F.col("qty").alias("_lqty"),
    )
    name = F.lower(F.col("item_name"))
    cond = (
        (it["order_id"] == ln["_oid"])
        & (
            F.col("_ln").contains(name)
            | name.contains(F.col("_ln"))
            | (F.col("_ls").isNotNull() & name.contains(F.col("_ls")))
        )
    )
    pairs = it.select(*rkey, "item_no", "order_id", "item_name").join(ln, cond)
    first = pairs.groupBy(*rkey, "item_no").agg(
        F.min_by(F.struct("line_no", "_lsku", "_rev", "_lqty"), F.col("line_no")).alias("m")
    )
    j = it.join(first, rkey + ["item_no"], "left")
    unit = F.when(F.col("m._lqty") != 0, (F.col("m._rev") / F.col("m._lqty")).cast(MONEY))
    value = F.coalesce(unit * F.col("qty"), F.lit(0))
    impact = (
        F.when(F.col("issue_type") == "Exchange", F.lit(0))
        .when(F.col("issue_type").isin("Paid Return", "Non Paid Return"), value)
        .when(F.col("issue_type") == "Partial",
              F.when((F.col("_n") == 1) & (F.col("partial_amount") > 0), F.col("partial_amount")).otherwise(value / 2))
        .otherwise(F.lit(0))
    )
    return j.select(
        *rkey, "item_no", "order_id", "issue_type", F.col("m.line_no").alias("line_no"),
        F.coalesce(F.col("m._lsku"), F.col("sku")).alias("sku"), unit.alias("unit_price"), "qty",
        impact.cast(MONEY).alias("impact"),
    )


def order_line_arrays(lines: DataFrame) -> DataFrame:
    """One row per order with its lines as an array (revenue desc, line_no asc): an order holds a handful."""
    return lines.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("item_revenue")).alias("neg_rev"),
                    F.col("line_no").cast("int").alias("line_no"),
                    F.col("item_revenue").cast(MONEY).alias("rev"),
                    _lt(F.col("sku")).alias("sku"),
                    _lt(F.col("item_name")).alias("name"),
                    F.col("qty").alias("qty"),
                )
            )
        ).alias("lines")
    )


def lines_of_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Lines of orders that have a return: few of all orders, so the rest never reaches the grouping."""
    return lines.join(returns.select("order_id").distinct(), "order_id", "left_semi")


def _return_item_arrays(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id_raw", "date").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("item_no").cast("int").alias("item_no"),
                    _lt(F.col("sku")).alias("sku"),
                    F.lower(F.col("item_name")).alias("name"),
                    F.coalesce(F.col("qty"), F.lit(1)).cast("bigint").alias("qty"),
                )
            )
        ).alias("items")
    )


def _consume(items: Column, lines: Column, by_sku: bool) -> Column:
    """Fold items over the order's lines; each item takes one unused line. Returns the final state."""
    init = F.struct(
        F.array().cast("array<int>").alias("used"),
        F.lit(0).cast(MONEY).alias("matched"),
        F.lit(0).cast("bigint").alias("units"),
    )

    def step(acc: Column, x: Column) -> Column:
        free = F.filter(lines, lambda l: ~F.array_contains(acc["used"], l["line_no"]))
        by_name = F.filter(free, lambda l: l["name"].contains(x["name"]))
        if by_sku:
            sku_hits = F.filter(free, lambda l: x["sku"].isNotNull() & l["sku"].isNotNull() & (l["sku"] == x["sku"]))
            cand = F.when(F.size(sku_hits) > 0, sku_hits).otherwise(by_name)
        else:
            cand = F.array_sort(by_name, lambda a, b: (a["line_no"] - b["line_no"]).cast("int"))
        pick = at(cand, 1)
        hit = F.size(cand) > 0
        return F.struct(
            F.when(hit, F.concat(acc["used"], F.array(pick["line_no"]))).otherwise(acc["used"]).alias("used"),
            F.when(hit, (acc["matched"] + pick["rev"]).cast(MONEY)).otherwise(acc["matched"]).alias("matched"),
            F.when(hit, acc["units"] + x["qty"]).otherwise(acc["units"]).alias("units"),
        )

    return F.aggregate(items, init, step)


def attribute_return_loss(returns: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue lost to each return: greedy whole-line matching, with order-total and stated-amount fallbacks."""
    rkey = ["order_id_raw", "date"]
    r = returns.select(*rkey, "order_id", "issue_type", "partial_amount").join(_return_item_arrays(items), rkey, "left")
    r = r.withColumn("items", F.coalesce("items", F.array().cast(r.schema["items"].dataType)))
    j = r.join(order_line_arrays(lines_of_returns(lines, returns)), "order_id", "left")
    st = _consume(F.col("items"), F.col("lines"), by_sku=True)
    j = j.withColumn("_st", F.when(F.col("lines").isNotNull(), st))
    total = F.aggregate(F.col("lines"), F.lit(0).cast(MONEY), lambda a, l: (a + l["rev"]).cast(MONEY))
    any_match = F.size(F.col("_st.used")) > 0
    all_units = F.aggregate(F.col("items"), F.lit(0).cast("bigint"), lambda a, x: a + x["qty"])
    t = F.col("issue_type")
    no_lines = F.col("lines").isNull()
    source = (
        F.when(no_lines, F.lit("unattributed"))
        .when(t.isin("Paid Return", "Non Paid Return"), F.when(any_match, F.lit("matched")).otherwise(F.lit("estimated")))
        .when(t == "Partial", F.when(F.col("partial_amount") > 0, F.lit("stated")).when(any_match, F.lit("matched")).otherwise(F.lit("none")))
        .when(t == "Exchange", F.lit("exchange"))
        .otherwise(F.lit("none"))
    )
    j = j.withColumn("source", source)
    s = F.col("source")
    loss = (
        F.when(s == "matched", F.col("_st.matched"))
        .when(s == "estimated", total)
        .when(s == "stated", F.col("partial_amount"))
        .otherwise(F.lit(0))
    )
    return j.select(
        *rkey, "order_id", "issue_type", loss.cast(MONEY).alias("loss"), "source",
        F.coalesce(F.col("_st.units"), F.lit(0)).cast("bigint").alias("matched_units"),
        F.when(s == "estimated", all_units).otherwise(F.lit(0)).cast("bigint").alias("estimated_units"),
        F.coalesce(F.col("_st.used"), F.array().cast("array<int>")).alias("consumed_lines"),
    )


def split_returned_delivered(returns: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of a returned order marked returned (consumed by an item, lowest line first) or delivered."""
    rkey = ["order_id_raw", "date"]
    r = returns.select(*rkey, "order_id").join(_return_item_arrays(items), rkey, "left")
    r = r.withColumn("items", F.coalesce("items", F.array().cast(r.schema["items"].dataType)))
    j = r.join(order_line_arrays(lines_of_returns(lines, returns)), "order_id", "inner")
    j = j.withColumn("_used", _consume(F.col("items"), F.col("lines"), by_sku=False)["used"])
    ex = j.select(*rkey, "order_id", "_used", F.explode("lines").alias("l"))
    return ex.select(
        *rkey, F.col("l.line_no").alias("line_no"), "order_id",
        F.when(F.array_contains("_used", F.col("l.line_no")), F.lit("returned")).otherwise(F.lit("delivered")).alias("state"),
        F.col("l.qty").alias("qty"), F.col("l.rev").alias("item_revenue"),
    )


def reorders_after_return(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """For every return, the customer's first order on a later calendar day (a forward as-of join).

    Orders are first reduced to one row per (customer, day) and returns to
    distinct (customer, day), so the per-customer window holds at most two rows
    per calendar day however many orders a customer (or a shared guest key) has.
    """
    o = orders.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    def day_no(c) -> Column:
        return F.datediff(F.to_date(c), F.lit("1970-01-01"))

    od = o.groupBy("customer_key", day_no("order_date").alias("d")).agg(
        F.min(F.struct("order_date", "order_id")).alias("first")
    )
    rk = returns.select("order_id_raw", "date", "order_id").join(
        orders.select("order_id", F.col("customer_key").alias("_ck")), "order_id", "left"
    )
    rd = rk.where(F.col("_ck").isNotNull() & F.col("date").isNotNull()).select(
        F.col("_ck").alias("customer_key"), day_no("date").alias("d")
    ).distinct().withColumn("first", F.lit(None).cast(od.schema["first"].dataType))
    both = od.withColumn("_is_return", F.lit(False)).unionByName(rd.withColumn("_is_return", F.lit(True)))
    w = Window.partitionBy("customer_key").orderBy("d").rangeBetween(1, Window.unboundedFollowing)
    nxt = both.withColumn("_next", F.min("first").over(w)).where("_is_return").select(
        F.col("customer_key").alias("_ck"), F.col("d").alias("_rd"), "_next"
    )
    j = rk.withColumn("_rd", day_no("date")).join(nxt, ["_ck", "_rd"], "left")
    return j.select(
        "order_id_raw", "date", F.col("_ck").alias("customer_key"), F.col("_next.order_id").alias("next_order_id"),
        F.col("_next.order_date").alias("next_order_date"),
        F.datediff(F.to_date("_next.order_date"), F.to_date("date")).cast("int").alias("days_to_reorder"),
        F.col("_next").isNotNull().alias("recovered"),
    )


def sku_net_revenue(lines: DataFrame, priced: DataFrame) -> DataFrame:
    sales = (
        lines.where(F.col("sku").isNotNull())
        .groupBy("order_id", _lt(F.col("sku")).alias("sku"))
        .agg(F.sum("qty").alias("units"), money_sum(F.col("item_revenue")).alias("gross"))
    )
    loss = (
        priced.where((F.col("issue_type") != "Exchange") & F.col("sku").isNotNull())
        .groupBy("order_id", _lt(F.col("sku")).alias("sku"))
        .agg(money_sum(F.col("impact")).alias("loss"))
    )
    j = sales.join(loss, ["order_id", "sku"], "left")
    agg = j.groupBy("sku").agg(
        F.sum("units").cast("bigint").alias("units"), money_sum(F.col("gross")).alias("gross"),
        money_sum(F.coalesce(F.col("loss"), F.lit(0))).alias("return_loss"),
    )
    return agg.withColumn("net", (F.col("gross") - F.col("return_loss")).cast(MONEY))


def net_sales_kpis(lines: DataFrame, attributed: DataFrame) -> DataFrame:
    """One-row net sales picture (lines already scoped)."""
    s = lines.agg(money_sum(F.col("item_revenue")).alias("gross"), F.countDistinct("order_id").alias("orders"))
    t = F.col("issue_type")
    a = attributed.agg(
        money_sum(F.when(t.isin("Paid Return", "Non Paid Return"), F.col("loss"))).alias("full_loss"),
        money_sum(F.when(t == "Partial", F.col("loss"))).alias("partial_loss"),
        F.count_if(t.isin("Paid Return", "Non Paid Return")).alias("returns"),
        F.count_if(t == "Partial").alias("partials"),
        F.count_if(t == "Exchange").alias("exchanges"),
        F.count_if(F.col("source").isin("matched", "stated")).alias("matched"),
        F.count_if(F.col("source") == "estimated").alias("estimated"),
    )
    returned = attributed.select("order_id").distinct().join(lines.select("order_id").distinct(), "order_id").agg(
        F.count(F.lit(1)).alias("_returned_orders")
    )
    j = with_scalars(with_scalars(s, a), returned)
    total = (F.col("full_loss") + F.col("partial_loss")).cast(MONEY)
    gross = F.col("gross")
    return j.select(
        "gross", "full_loss", "partial_loss", total.alias("total_loss"),
        F.greatest(gross - total, F.lit(0)).cast(MONEY).alias("net"),
        F.when(gross != 0, 100.0 * (gross - total).cast("double") / gross.cast("double")).alias("yield_pct"),
        "returns", "partials", "exchanges", F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("orders") > 0, (F.col("returns") + F.col("partials") + F.col("exchanges")) / F.col("orders")).alias("return_rate"),
        F.when(F.col("orders") > 0, F.col("_returned_orders") / F.col("orders")).alias("returned_order_share"),
        "matched", "estimated",
        F.when(F.col("matched") + F.col("estimated") > 0, 100.0 * F.col("matched") / (F.col("matched") + F.col("estimated"))).alias("confidence"),
    )


def daily_net_sales(lines: DataFrame, attributed: DataFrame) -> DataFrame:
    g = lines.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day")).agg(
        money_sum(F.col("item_revenue")).alias("gross")
    )
    l = attributed.where(F.col("date").isNotNull()).groupBy(F.to_date("date").alias("day")).agg(
        money_sum(F.col("loss")).alias("loss")
    )
    j = g.join(l, "day", "full")
    gross = F.coalesce(F.col("gross"), F.lit(0).cast(MONEY))
    loss = F.coalesce(F.col("loss"), F.lit(0).cast(MONEY))
    return j.select("day", gross.alias("gross"), loss.alias("loss"), F.greatest(gross - loss, F.lit(0)).cast(MONEY).alias("net"))


def category_yield(lines: DataFrame, priced: DataFrame) -> DataFrame:
    """Gross, loss, net and yield per main category (lines carry ``main_category``)."""
    gross = lines.groupBy("main_category").agg(money_sum(F.col("item_revenue")).alias("gross"))
    lc = lines.select("order_id", "line_no", "main_category")
    loss = (
        priced.where((F.col("issue_type") != "Exchange") & F.col("line_no").isNotNull())
        .select("order_id", "line_no", "impact")
        .join(lc, ["order_id", "line_no"])
        .groupBy("main_category")
        .agg(money_sum(F.col("impact")).alias("loss"))
    )
    j = gross.join(loss, "main_category", "left")
    l = F.coalesce(F.col("loss"), F.lit(0).cast(MONEY))
    net = (F.col("gross") - l).cast(MONEY)
    return j.select(
        "main_category", "gross", l.alias("loss"), net.alias("net"),
        F.when(F.col("gross") != 0, 100.0 * net.cast("double") / F.col("gross").cast("double")).alias("yield_pct"),
    )


def with_return_loss(lines: DataFrame, priced: DataFrame) -> DataFrame:
    """Sales lines with the loss of the returned items that match them; exchanges cost nothing."""
    loss = priced.where((F.col("issue_type") != "Exchange") & F.col("line_no").isNotNull()).groupBy("order_id", "line_no").agg(
        money_sum(F.col("impact")).alias("return_loss"))
    return lines.join(loss, ["order_id", "line_no"], "left").withColumn("return_loss", F.coalesce("return_loss", F.lit(0)).cast(MONEY))


def net_revenue(lines: DataFrame, section: str) -> DataFrame:
    """Units, gross, return loss and net revenue per subcategory (``category``) or per product and SKU (``sku``)."""
    product = ["item_name", "sku"]
    groups = ["main_category", "sub_category", *(product if section == "sku" else [])]
    sums = lines.groupBy(*groups).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"), money_sum(F.col("item_revenue")).alias("gross"),
        money_sum(F.col("return_loss")).alias("return_loss"))
    named = [F.col(c) if c in groups else F.lit(None).cast("string").alias(c) for c in product]
    return sums.select(
        F.lit(section).alias("section"), "main_category", "sub_category", *named, "units", "gross", "return_loss",
        (F.col("gross") - F.col("return_loss")).cast(MONEY).alias("net"))


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Issues and distinct orders per month and type, plus an 'All' total over every month in the span."""
    r = returns.where(F.col("date").isNotNull()).withColumn("month", F.trunc(F.to_date("date"), "MM"))
    by_type = r.groupBy("month", "issue_type").agg(
        F.count(F.lit(1)).alias("issues"), F.countDistinct("order_id").alias("orders")
    )
    total = r.groupBy("month").agg(F.count(F.lit(1)).alias("issues"), F.countDistinct("order_id").alias("orders"))
    span = r.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    all_rows = spine.join(total, "month", "left").select(
        "month", F.lit("All").alias("issue_type"),
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    return by_type.select("month", "issue_type", F.col("issues").cast("bigint"), F.col("orders").cast("bigint")).unionByName(all_rows)


def _top3(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy(group).agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))), 1, 3).alias("_t")
    )
    return top.select(group, F.transform("_t", lambda s: s["v"]).alias(name))


def return_reason_breakdown(returns: DataFrame, reasons: DataFrame, items: DataFrame, matched: DataFrame) -> DataFrame:
    rkey = ["order_id_raw", "date"]
    rr = returns.select(*rkey, "order_id").join(reasons, rkey)
    per = rr.groupBy("return_reason").agg(F.count(F.lit(1)).alias("issues"), F.countDistinct("order_id").alias("orders"))
    total = rr.agg(F.count(F.lit(1)).alias("_all"))
    it = items.select(*rkey, "item_no", "qty").join(matched.select(*rkey, "item_no", "sku", "size", "main_category"), rkey + ["item_no"])
    it = it.join(rr.select(*rkey, "return_reason"), rkey)
    item_agg = it.groupBy("return_reason").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("qty"), F.lit(0)).alias("units"),
        F.countDistinct("sku").alias("skus"),
    )
    cats = _top3(it.where(F.col("main_category").isNotNull()), "return_reason", "main_category", "top_categories")
    sizes = _top3(it.where(F.col("size") != "Unknown"), "return_reason", "size", "top_sizes")
    j = with_scalars(per, total).join(item_agg, "return_reason", "left").join(cats, "return_reason", "left").join(
        sizes, "return_reason", "left"
    )
    empty = F.array().cast("array<string>")
    return j.select(
        "return_reason", F.col("issues").cast("bigint"), (100.0 * F.col("issues") / F.col("_all")).alias("share_pct"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.col("orders").cast("bigint"), F.coalesce("skus", F.lit(0)).cast("bigint").alias("skus"),
        F.coalesce("top_categories", empty).alias("top_categories"), F.coalesce("top_sizes", empty).alias("top_sizes"),
    )


def return_heatmap(returns: DataFrame, matched: DataFrame) -> DataFrame:
    rkey = ["order_id_raw", "date"]
    it = matched.select(*rkey, "main_category").join(returns.select(*rkey, "order_id", "issue_type"), rkey)
    counts = it.groupBy("main_category", "issue_type").agg(F.countDistinct("order_id").alias("orders"))
    grid = it.select("main_category").distinct().select(
        "main_category", F.explode(F.array(*[F.lit(t) for t in RETURN_TYPES])).alias("issue_type")
    )
    return grid.join(counts, ["main_category", "issue_type"], "left").select(
        "main_category", "issue_type", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def _trend(cur: Column, prev: Column) -> Column:
    """Change against the period before as readers see it: ``▲ +7.4%``, ``▼ 12.0%``, ``new`` or ``flat``."""
    share = F.bround(F.abs(100.0 * (cur - prev).cast("double") / F.nullif(prev, F.lit(0)).cast("double")), 1)
    return (
        F.when(cur == prev, F.lit("flat"))
        .when(prev == 0, F.lit("new"))
        .when(cur > prev, F.format_string("▲ +%.1f%%", share))
        .otherwise(F.format_string("▼ %.1f%%", share))
    )


def category_performance(lines: DataFrame, priced: DataFrame, as_of, n: int = 30) -> DataFrame:
    """Per subcategory, this period against the last, with return-adjusted net yield (lines carry categories)."""
    lab = lines.withColumn("_p", period_label(F.to_date("order_date"), as_of, n)).where(F.col("_p").isNotNull())
    cur = F.col("_p") == "current"
    agg = lab.groupBy("main_category", "sub_category").agg(
        F.coalesce(F.sum(F.when(cur, F.col("qty"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum(F.when(cur, F.col("item_revenue"))).alias("revenue"),
        F.coalesce(F.sum(F.when(~cur, F.col("qty"))), F.lit(0)).cast("bigint").alias("prev_units"),
        money_sum(F.when(~cur, F.col("item_revenue"))).alias("prev_revenue"),
    )
    cur_lines = lab.where(cur).select("order_id", "line_no", "main_category", "sub_category")
    loss = (
        priced.where((F.col("issue_type") != "Exchange") & F.col("line_no").isNotNull())
        .select("order_id", "line_no", "impact")
        .join(cur_lines, ["order_id", "line_no"])
        .groupBy("main_category", "sub_category")
        .agg(money_sum(F.col("impact")).alias("return_loss"))
    )
    j = agg.join(loss, ["main_category", "sub_category"], "left")
    rl = F.coalesce(F.col("return_loss"), F.lit(0).cast(MONEY))
    asp = F.col("revenue").cast("double") / F.greatest(F.col("units"), F.lit(1))
    pasp = F.col("prev_revenue").cast("double") / F.greatest(F.col("prev_units"), F.lit(1))
    y = F.when(F.col("revenue") == 0, F.lit(100.0)).otherwise(100.0 * (F.col("revenue") - rl).cast("double") / F.col("revenue").cast("double"))
    out = j.select(
        "main_category", "sub_category", "units", "revenue", asp.alias("asp"), "prev_units", "prev_revenue", pasp.alias("prev_asp"),
        rl.alias("return_loss"), F.least(F.greatest(y, F.lit(0.0)), F.lit(100.0)).alias("net_yield"),
    )
    return out.select(
        "*",
        _trend(F.col("units"), F.col("prev_units")).alias("units_trend"),
        _trend(F.col("revenue"), F.col("prev_revenue")).alias("revenue_trend"),
        _trend(F.col("asp"), F.col("prev_asp")).alias("asp_trend"),
    )


def category_top_n(lines: DataFrame, returns: DataFrame, as_of, n_days: int = 30, n: int = 5) -> DataFrame:
    """Top ``n`` subcategories per main category by current revenue; the rest folded into Others."""
    lab = lines.withColumn("_p", period_label(F.to_date("order_date"), as_of, n_days)).where(F.col("_p").isNotNull())
    cur = F.col("_p") == "current"
    returned = lab.where(cur).join(returns.select("order_id").distinct(), "order_id", "left_semi")
    ret = returned.groupBy("main_category", "sub_category").agg(F.sum("qty").alias("_ret"))
    agg = lab.groupBy("main_category", "sub_category").agg(
        money_sum(F.when(cur, F.col("item_revenue"))).alias("revenue"),
        F.coalesce(F.sum(F.when(cur, F.col("qty"))), F.lit(0)).alias("units"),
        money_sum(F.when(~cur, F.col("item_revenue"))).alias("prev_revenue"),
    ).join(ret, ["main_category", "sub_category"], "left")
    w = Window.partitionBy("main_category").orderBy(F.col("revenue").desc(), F.col("sub_category").asc())
    lab2 = agg.withColumn("_rk", F.row_number().over(w)).withColumn(
        "sub_category", F.when(F.col("_rk") <= n, F.col("sub_category")).otherwise(F.lit("Others"))
    )
    folded = lab2.groupBy("main_category", "sub_category").agg(
        money_sum(F.col("revenue")).alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("prev_revenue")).alias("prev_revenue"), F.coalesce(F.sum("_ret"), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return folded.select(
        "main_category", "sub_category", "revenue", "units", "prev_revenue",
        F.when(F.col("prev_revenue") != 0, 100.0 * (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double")).alias("growth_pct"),
        (F.col("revenue").cast("double") / F.greatest(F.col("units"), F.lit(1))).alias("asp"),
        "returned_units",
        (F.col("returned_units") >= 0.1 * F.col("units")).alias("returns_flag"),
    )


def courier_scorecard(typed: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per courier: classified issues by type, distinct orders, and the shares marked on time and received.

    ``typed`` are classified returns with ``courier``; ``sheet`` the raw sheet rows, whose ``on_time`` and
    ``received_date`` columns are free text ('yes'/'no', a date or blank), read per (order_id_raw, date).
    """
    flags = sheet.select(
        F.trim("order_id").alias("order_id_raw"),
        parse_month_first_ntz(F.col("entry_date")).alias("date"),
        F.lower(F.trim("on_time")).isin("yes", "y", "true", "1").alias("_on_time"),
        (F.coalesce(F.trim("received_date"), F.lit("")) != "").alias("_received"),
    )
    keyed = flags.groupBy("order_id_raw", "date").agg(F.max("_on_time").alias("on_time"), F.max("_received").alias("received"))
    j = typed.join(keyed, ["order_id_raw", "date"], "left")
    t = F.col("issue_type")
    agg = j.groupBy(F.coalesce(F.col("courier"), F.lit("")).alias("courier")).agg(
        F.count(F.lit(1)).alias("issues"),
        F.countDistinct("order_id").alias("orders"),
        F.count_if(t.isin("Paid Return", "Non Paid Return")).alias("returns"),
        F.count_if(t == "Partial").alias("partials"),
        F.count_if(t == "Exchange").alias("exchanges"),
        F.count_if(F.coalesce(F.col("on_time"), F.lit(False))).alias("_on"),
        F.count_if(F.coalesce(F.col("received"), F.lit(False))).alias("_rec"),
    )
    return agg.select(
        "courier", F.col("issues").cast("bigint"), F.col("orders").cast("bigint"), F.col("returns").cast("bigint"),
        F.col("partials").cast("bigint"), F.col("exchanges").cast("bigint"),
        (100.0 * F.col("_on") / F.col("issues")).alias("on_time_pct"),
        (100.0 * F.col("_rec") / F.col("issues")).alias("received_pct"),
    )



# Expected-result SQL (DuckDB dialect) over the raw ``return_sheet`` table. CLASSIFIED_RETURNS_CTE classifies
# the sheet again (dates, order ids, issue types, one row per order and date) for the checks below. Plain SQL
# has no sheet row order, so it keeps distinct rows of the fields it needs; that is one row per order and date
# only while the repeated versions of an entry agree on those fields (true of the given sheets), whereas the
# job itself always takes the version later in the sheet.
CLASSIFIED_RETURNS_CTE = r"""
WITH raw AS (
  SELECT trim(entry_date) AS e, trim(order_id) AS order_id_raw, coalesce(trim(delivery_issue), '') AS delivery_issue,
         coalesce(trim(issue_or_product_details), '') AS details, coalesce(trim(courier_reason), '') AS courier_reason
  FROM return_sheet
),
dated AS (
  SELECT *,
    coalesce(
      try_strptime(regexp_replace(e, '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
                   ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y-%m-%dT%H:%M', '%Y-%m-%d %H:%M']),
      try_strptime(e, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%b %d, %Y', '%b %d %Y'])
    ) AS date,
    nullif(CASE WHEN length(regexp_replace(coalesce(order_id_raw, ''), '\D', '', 'g')) > 10
                THEN right(regexp_replace(coalesce(order_id_raw, ''), '\D', '', 'g'), 10)
                ELSE regexp_replace(coalesce(order_id_raw, ''), '\D', '', 'g') END, '') AS order_id,
    lower(delivery_issue) AS di,
    lower(concat_ws(' ', lower(delivery_issue), details, courier_reason)) AS txt
  FROM raw
),
typed AS (
  SELECT *,
    CASE
      WHEN starts_with(di, 'paid return/reverse') THEN 'Paid Return'
      WHEN starts_with(di, 'paid return') THEN 'Paid Return'
      WHEN starts_with(di, 'non paid return') THEN 'Non Paid Return'
      WHEN starts_with(di, 'partial') THEN 'Partial'
      WHEN starts_with(di, 'exchange') THEN 'Exchange'
      WHEN starts_with(di, 'reverse') THEN 'Paid Return'
      WHEN starts_with(di, 'refund') THEN 'Refund'
      WHEN starts_with(di, 'cancel') THEN 'Cancel'
      WHEN starts_with(di, 'delivered') THEN 'Delivered'
      WHEN starts_with(di, 'items lost') THEN 'Items Lost'
      WHEN starts_with(di, 'delivery issue') THEN 'Delivery Issue'
      WHEN starts_with(lower(coalesce(order_id_raw, '')), 'd-') THEN 'Exchange'
      WHEN txt LIKE '%exchange%' OR txt LIKE '%size change%' OR txt LIKE '%product change%' OR txt LIKE '%replace%'
        OR txt LIKE '%reverse%' OR txt LIKE '%wrong product sent%' OR txt LIKE '%wrong colour sent%'
        OR txt LIKE '%wrong color sent%' THEN 'Exchange'
      WHEN txt LIKE '%partial%' OR txt LIKE '%returned%' OR txt LIKE '%refunded%' OR txt LIKE '%missing items%'
        OR txt LIKE '%get return%' OR txt LIKE '%get back%' THEN 'Partial'
      WHEN di LIKE '%return%' THEN CASE WHEN di LIKE '%paid%' THEN 'Paid Return' ELSE 'Non Paid Return' END
      WHEN di <> '' THEN 'Other'
      ELSE 'Unknown'
    END AS issue_type
  FROM dated
),
kept AS (
  SELECT DISTINCT order_id_raw, date, order_id, issue_type, details FROM typed
  WHERE date IS NOT NULL AND order_id IS NOT NULL AND details <> ''
    AND issue_type IN ('Paid Return', 'Non Paid Return', 'Partial', 'Exchange')
)
"""

# monthly_returns: issues and distinct orders per month and type, and an 'All' row for every month in the span.
MONTHLY_RETURNS_SQL = CLASSIFIED_RETURNS_CTE + r"""
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, issue_type, order_id FROM kept),
span AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m)
SELECT month, issue_type, count(*) AS issues, count(DISTINCT order_id) AS orders FROM m GROUP BY month, issue_type
UNION ALL
SELECT CAST(s.month AS DATE), 'All', count(m.order_id), count(DISTINCT m.order_id)
FROM span s LEFT JOIN m ON m.month = CAST(s.month AS DATE) GROUP BY s.month
"""

# extract_partial_amounts: the first amount written at the start, in brackets, or after an arrow; else 0.
EXTRACT_PARTIAL_AMOUNTS_SQL = CLASSIFIED_RETURNS_CTE + r"""
SELECT order_id_raw, date,
  CAST(coalesce(nullif(regexp_extract(details, '(?i)^\s*(\d+)\s*(?:tk|=)', 1), ''),
                nullif(regexp_extract(details, '(?i)\((\d+)\s*tk?\)', 1), ''),
                nullif(regexp_extract(details, '(?i)[=>]+\s*(\d+)\s*tk', 1), ''), '0') AS DECIMAL(18,2)) AS partial_amount
FROM kept
"""
