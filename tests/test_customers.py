import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import baskets as B
from storelens.operators import customers as C
from storelens.operators import identity as I

REC_SCHEMA = "nodes array<string>, names array<string>, first_order timestamp_ntz, last_order timestamp_ntz, order_ids array<string>, sources array<string>"


def _union_find(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in records:
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), set()).add(n)
    return {frozenset(g) for g in groups.values()}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # Made-up contact nodes forming long chains so that several rounds are needed.
    records = []
    for i in range(300):
        a = f"p:{rng.randrange(120):03d}"
        b = f"e:{rng.randrange(120):03d}"
        records.append([a, b] if rng.random() < 0.8 else [a])
    for i in range(40):
        records.append([f"p:chain{i:02d}", f"e:chain{i + 1:02d}"])
    rows = [(r, ["N"], None, None, [str(k)], ["shop"]) for k, r in enumerate(records)]
    ledger = I.resolve_identity_ledger(spark.createDataFrame(rows, REC_SCHEMA))
    got = {frozenset(r["nodes"]) for r in ledger.collect()}
    assert got == _union_find(records)
    # No node in two identities.
    assert ledger.select(F.explode("nodes")).distinct().count() == sum(len(g) for g in got)


def test_update_equals_full_rebuild(spark):
    rows = [
        (["p:1", "e:a"], ["A"], dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), ["o1"], ["shop"]),
        (["p:2"], ["B"], dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1), ["o2"], ["shop"]),
        (["e:c"], ["C"], dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1), ["o3"], ["sheet"]),
    ]
    new = [
        (["p:2", "e:a"], ["B"], dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5), ["o4"], ["shop"]),
        (["p:9"], ["Z"], dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 6), ["o5"], ["shop"]),
    ]
    old_df = spark.createDataFrame(rows, REC_SCHEMA)
    new_df = spark.createDataFrame(new, REC_SCHEMA)
    ledger, orders = I.resolve_identity_tables(old_df)
    once = I.update_identity_tables(ledger, orders, new_df)
    twice = I.update_identity_tables(*once, new_df)
    full = I.resolve_identity_tables(old_df.unionByName(new_df))

    def norm(tables):
        ids, pairs = tables
        return (sorted((r["identity_id"], tuple(r["nodes"]), r["orders"], tuple(r["names"])) for r in ids.collect()),
                sorted(map(tuple, pairs.collect())))

    assert norm(once) == norm(full) == norm(twice)


def test_standardize_contacts(spark):
    # Made-up phone numbers and emails in several formatting shapes.
    df = spark.createDataFrame(
        [("1", 0, "+88 01712-345678", " A@B.COM ", "  jane   DOE "), ("2", 0, "1712345678", "", None),
         ("3", 5, "", None, "x"), ("4", 0, "", "", "")],
        "order_id string, customer_id bigint, phone string, email string, customer_name string",
    )
    got = {r["order_id"]: r for r in I.standardize_contacts(df).collect()}
    assert got["1"]["phone_crm"] == got["2"]["phone_crm"] == "01712345678"
    assert got["1"]["email"] == "a@b.com" and got["1"]["name"] == "Jane Doe"
    assert got["2"]["fallback_id"] == "guest_p_01712345678"
    assert got["3"]["fallback_id"] == "reg_5" and got["4"]["fallback_id"] == "anon_4"


def _brute_scores(values, higher_is_better):
    vals = sorted(set(values), reverse=not higher_is_better)
    before, r = 0, {}
    for v in vals:
        c = values.count(v)
        r[v] = 2 * before + c + 1
        before += c
    lo, hi = min(r.values()), max(r.values())
    if lo == hi:
        return {v: 3 for v in r}
    import math
    return {v: max(1, math.ceil(5 * (x - lo) / (hi - lo))) for v, x in r.items()}


def test_tie_rank_score_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([0, 1, 1, 2, 3, 5, 8, 13, 21]) + rng.choice([0, 0, 0.5]) for _ in range(500)]
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(values)], "customer_id string, v double")
    for better in (True, False):
        got = {r["customer_id"]: r["s"] for r in C.tie_rank_score(df, "customer_id", "v", better, "s", buckets=8).collect()}
        want = _brute_scores(values, better)
        assert all(got[str(i)] == want[v] for i, v in enumerate(values))


def test_segments_first_rule_wins(spark):
    m = spark.createDataFrame(
        [("a", 200, 9, Decimal(1)), ("b", 5, 9, Decimal(1)), ("c", 5, 1, Decimal(1)), ("d", 90, 3, Decimal(1))],
        "customer_id string, recency_days bigint, orders bigint, revenue decimal(18,2)",
    )
    rfm = spark.createDataFrame([("a", 5, 5, 5), ("b", 5, 5, 4), ("c", 5, 1, 1), ("d", 2, 3, 1)],
                                "customer_id string, r_score int, f_score int, m_score int")
    got = {r["customer_id"]: r["segment"] for r in C.customer_segments(m, rfm).collect()}
    assert got == {"a": "Churned", "b": "VIP", "c": "New", "d": "At Risk"}


def test_link_conversations_and_summary(spark):
    # Made-up customers, phone numbers and support threads.
    customers = spark.createDataFrame(
        [("c1", "Rahim Uddin", ["8801712345678"], "VIP", 3, Decimal(100), "Polo"),
         ("c2", "Karim", ["01811111111"], "Regular", 1, Decimal(5), None)],
        "customer_id string, name string, phones array<string>, segment string, orders bigint, revenue decimal(18,2), favorite_product string",
    )
    threads = spark.createDataFrame(
        [("t1", "someone", "+8801712345678", "escalated", 5.0), ("t2", " karim ", "@karim", "resolved", 1.0)],
        "id string, customer string, customer_id string, status string, response_minutes double",
    )
    linked = C.link_conversations(threads, customers)
    got = {r["id"]: r["customer_id"] for r in linked.collect()}
    assert got == {"t1": "c1", "t2": "c2"}
    s = C.crm_summary(threads, linked).first()
    assert (s["conversations"], s["needs_attention"], s["linked"], s["resolution_rate"], s["vip_waiting"]) == (2, 1, 2, 50.0, True)


def test_association_rules_match_brute_force(spark):
    rng = random.Random(11)
    baskets = {f"o{i}": set(rng.sample("ABCDEFG", rng.randint(1, 4))) for i in range(200)}
    df = spark.createDataFrame([(o, it) for o, items in baskets.items() for it in items], "order_id string, item string")
    got = {(r["antecedent"], r["consequent"]): r["frequency"] for r in B.association_rules(df, 0.05, 1.0).collect()}
    n = len(baskets)
    want = {}
    for a in "ABCDEFG":
        for b in "ABCDEFG":
            if a == b:
                continue
            f = sum(1 for s in baskets.values() if a in s and b in s)
            sa = sum(1 for s in baskets.values() if a in s) / n
            sb = sum(1 for s in baskets.values() if b in s) / n
            if f / n >= 0.05 and (f / n / sa) / sb >= 1.0:
                want[(a, b)] = f
    assert got == want


def test_stacked_scores_match_single_key_scores(spark):
    rng = random.Random(5)
    rows = [(str(i), float(rng.choice([1, 2, 2, 3, 9])), float(rng.randrange(50)), float(rng.random())) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double")
    specs = [("a", True, "sa"), ("b", False, "sb"), ("c", True, "sc")]
    got = {r["customer_id"]: (r["sa"], r["sb"], r["sc"]) for r in C.tie_rank_scores(df, "customer_id", specs, buckets=4).collect()}
    cols = {"a": [r[1] for r in rows], "b": [r[2] for r in rows], "c": [r[3] for r in rows]}
    want = {v: _brute_scores(cols[v], hib) for v, hib, _ in specs}
    for i, (cid, a, b, c) in enumerate(rows):
        assert got[cid] == (want["a"][a], want["b"][b], want["c"][c])


def test_guest_base_has_one_row_without_dated_orders(spark):
    lines = spark.createDataFrame([("1", None, "reg_1"), ("2", None, "guest_a"), ("3", None, "guest_b")], "order_id string, order_date timestamp_ntz, customer_key string")
    accounts = spark.createDataFrame([(k,) for k in range(10)], "customer_id long")
    for some, base in [(lines, 2.0), (lines.limit(0), 0.0)]:
        row, = C.estimate_guest_base(some, accounts).collect()
        assert (row.accounts, row.base_ratio, row.est_total) == (10, base, 10 + int(10 * base * 0.95))


def test_customer_ids_keep_order_columns_and_read_each_order_once(spark):
    """Phone wins over email; the placeholder phone and unknown contacts never match; all contacts are made up."""
    contacts = spark.createDataFrame(
        [("1", "01101000001", "a@post.invalid", "f1", 10), ("2", None, "b@post.invalid", "f2", 20), ("3", "01700000000", "b@post.invalid", "f3", 30),
         ("4", "01101000001", None, "f4", 40), ("5", None, None, "f5", 50), ("6", None, None, "f6", 60), ("7", "01101000009", "a@post.invalid", "f7", 70)],
        "order_id string, phone_crm string, email string, fallback_id string, total int")
    ledger = spark.createDataFrame([("p", ["p:01101000001"]), ("q", ["e:b@post.invalid"]), ("r", ["e:a@post.invalid"])], "identity_id string, nodes array<string>")
    got = I.assign_customer_ids(contacts, ledger, "total")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", "p", "phone", 10), ("2", "q", "email", 20), ("3", "q", "email", 30), ("4", "p", "phone", 40), ("5", "f5", "fallback", 50),
        ("6", "f6", "fallback", 60), ("7", "r", "email", 70)]


def test_components_of_texts_start_at_the_smallest_text(spark):
    edges = spark.createDataFrame([("p:2", "e:b"), ("p:2", "e:c"), ("p:10", "e:c"), ("p:9", "e:é")], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in ("p:2", "e:b", "e:c", "p:10", "p:9", "e:é", "anon_1")], "node string")
    got = {r["node"]: r["root"] for r in I.text_components(edges, nodes).collect()}
    assert got == {"p:2": "e:b", "e:b": "e:b", "e:c": "e:b", "p:10": "e:b", "p:9": "e:é", "e:é": "e:é", "anon_1": "anon_1"}


def test_identities_and_their_orders_come_from_one_stored_table(spark):
    """The second order links the phone of the first with the email of the third; all contacts are made up."""
    contacts = spark.createDataFrame(
        [("1", "01101000001", None, "Ana"), ("2", "01101000001", "a@post.invalid", "Ana"), ("3", None, "a@post.invalid", "Bo"), ("4", None, None, None)],
        "order_id string, phone_crm string, email string, name string").withColumn("order_date", F.lit("2026-01-01").cast("timestamp_ntz"))
    identities, orders = I.resolve_identity_tables(I.shop_records(contacts))
    assert "Join" not in identities._jdf.queryExecution().optimizedPlan().toString()
    names = {r["identity_id"]: (r["nodes"], r["names"], r["orders"]) for r in identities.collect()}
    assert sorted(names.values()) == [(["anon_4"], [], 1), (["e:a@post.invalid", "p:01101000001"], ["Ana", "Bo"], 3)]
    assert sorted((r["order_id"], names[r["identity_id"]][2]) for r in orders.collect()) == [("1", 3), ("2", 3), ("3", 3), ("4", 1)]
