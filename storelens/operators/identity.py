"""Customer identity resolution: contacts used together belong to one customer.

Every order, sheet line and account is a *record* holding up to two nodes,
``p:<phone>`` and ``e:<email>``. Records link their nodes; a customer is a
connected component of that graph. Components are found with the alternating
large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each round is a few joins and grouped minima on
the edge list, so a heavily shared contact is handled by partial aggregation
and adaptive skew splitting rather than by gathering its neighbours. The edge
list is checkpointed every round to the shared checkpoint folder, and the loop
stops when the edges form disjoint stars around each component's smallest
node, or raises if that does not happen within the round limit.

A record with no usable contact gets a private pseudo node (``anon_<order>``
or ``acct_<account>``), so it forms its own identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from storelens.functions.contacts import clean_email, clean_name, phone_crm, phone_digits, short_md5, usable_phone
from storelens.session import checkpoint_root

MAX_ROUNDS = 64

IDENTITY_COLUMNS = [
    "identity_id", "phones", "emails", "names", "primary_name", "first_order", "last_order", "orders", "sources",
]


def standardize_contacts(orders: DataFrame, *kept: str) -> DataFrame:
    """Normalised phone, CRM phone, email and name per order, a fallback customer id, and the columns ``kept`` as they are."""
    phone = phone_digits(F.col("phone"))
    crm = phone_crm(F.col("phone"))
    email = clean_email(F.col("email"))
    fallback = (
        F.when(F.col("customer_id") > 0, F.concat(F.lit("reg_"), F.col("customer_id").cast("string")))
        .when(phone.isNotNull(), F.concat(F.lit("guest_p_"), phone))
        .when(email.isNotNull(), F.concat(F.lit("guest_e_"), short_md5(email)))
        .otherwise(F.concat(F.lit("anon_"), F.col("order_id")))
    )
    return orders.select(
        "order_id",
        phone.alias("phone"),
        crm.alias("phone_crm"),
        email.alias("email"),
        clean_name(F.col("customer_name")).alias("name"),
        fallback.alias("fallback_id"),
        *kept,
    )


def _nodes(phone: Column, email: Column, pseudo: Column) -> Column:
    p = usable_phone(phone)
    nodes = F.array_compact(
        F.array(
            F.when(p.isNotNull(), F.concat(F.lit("p:"), p)),
            F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        )
    )
    return F.when(F.size(nodes) > 0, nodes).otherwise(F.array(pseudo))


def _record(df: DataFrame, source: str, phone: Column, email: Column, name: Column, order_id: Column | None,
            order_date: Column | None, pseudo: Column) -> DataFrame:
    nm = clean_name(name)
    return df.select(
        _nodes(phone, email, pseudo).alias("nodes"),
        F.array_compact(F.array(nm)).alias("names"),
        (order_date if order_date is not None else F.lit(None).cast("timestamp_ntz")).alias("first_order"),
        (order_date if order_date is not None else F.lit(None).cast("timestamp_ntz")).alias("last_order"),
        (F.array_compact(F.array(order_id)) if order_id is not None else F.array().cast("array<string>")).alias(
            "order_ids"
        ),
        F.array(F.lit(source)).alias("sources"),
    )


def shop_records(contacts: DataFrame) -> DataFrame:
    """Records from standardised shop orders (needs ``order_date`` beside the contact columns)."""
    return _record(
        contacts, "shop", F.col("phone_crm"), F.col("email"), F.col("name"), F.col("order_id"),
        F.col("order_date"), F.concat(F.lit("anon_"), F.col("order_id")),
    )


def sheet_records(sheet_lines: DataFrame) -> DataFrame:
    """Records from conformed sheet lines, contacts normalised as for shop orders."""
    return _record(
        sheet_lines, "sheet", phone_crm(F.col("phone")), clean_email(F.col("email")), F.col("customer_name"),
        F.col("order_id"), F.col("order_date"), F.concat(F.lit("anon_"), F.coalesce(F.col("order_id"), F.lit(""))),
    )


def account_records(accounts: DataFrame) -> DataFrame:
    """Records from registered accounts (no orders of their own)."""
    return _record(
        accounts, "account", phone_crm(F.col("phone")), F.col("email"), F.col("full_name"), None, None,
        F.concat(F.lit("acct_"), F.col("customer_id").cast("string")),
    )


def _edges_of(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges (a > b) linking each node to its record's smallest node, every node)."""
    links = records.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).distinct().checkpoint()
    return links.where(F.col("a") != F.col("b")), links.select(F.col("a").alias("node")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    leaves = oriented.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points a leaf at a centre that is no one's leaf, and each leaf has one centre.

    One aggregate job: per node, whether it is a leaf, a centre, and how many centres it points at.
    """
    roles = edges.select(F.col("a").alias("n"), F.lit(True).alias("leaf"), F.col("b").alias("c")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(False).alias("leaf"), F.lit(None).cast(edges.schema["b"].dataType).alias("c"))
    )
    per = roles.groupBy("n").agg(
        F.bool_or("leaf").alias("is_leaf"), F.bool_or(~F.col("leaf")).alias("is_centre"), F.countDistinct("c").alias("centres")
    )
    bad = per.where((F.col("is_leaf") & F.col("is_centre")) | (F.col("centres") > 1))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node, root being the smallest node of its component."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = edges.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        if not _is_star_forest(current):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    mapped = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = nodes.join(mapped, "node", "left_anti").select("node", F.col("node").alias("root"))
    return mapped.unionByName(roots)


def numbered_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``connected_components`` of nodes that are texts, with a number in place of each root.

    The numbers sort as the texts do and take a fraction of their room.
    """
    checkpoint_root(nodes.sparkSession)
    ranges = nodes.repartitionByRange("node").sortWithinPartitions("node")
    numbered = ranges.select("node", F.monotonically_increasing_id().alias("no")).checkpoint()
    a, b = (numbered.select(F.col("node").alias(c), F.col("no").alias(f"_{c}")) for c in "ab")
    numbers = edges.join(a, "a").join(b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    found = connected_components(numbers, numbered.select(F.col("no").alias("node")), max_rounds)
    return numbered.join(found.withColumnRenamed("node", "no"), "no").select("node", "root")


def _smallest_nodes(node_root: DataFrame) -> DataFrame:
    return node_root.groupBy("root").agg(F.min("node").alias("smallest"))


def text_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``connected_components`` of nodes that are texts."""
    found = numbered_components(edges, nodes, max_rounds)
    return found.join(_smallest_nodes(found), "root").select("node", F.col("smallest").alias("root"))


def _component_values(records: DataFrame, node_root: DataFrame) -> DataFrame:
    """Every distinct node, name, source and order id of each component, from records and the node -> root map.

    Set-valued fields are exploded into (root, kind, value) rows, which carry
    their records' time span, and de-duplicated before they are gathered, so Spark combines them map-side and
    an identity's order ids never travel as one array: they stay a long
    (identity_id, order_id) table, and ``orders`` is its count.
    """
    keyed = records.select(F.col("nodes")[0].alias("node"), "names", "sources", "order_ids", "first_order", "last_order").join(node_root, "node")

    def tag(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("k"), v.alias("v")))

    values = F.concat(tag("n", F.array("node")), tag("m", F.col("names")), tag("s", F.col("sources")), tag("o", F.col("order_ids")))
    never = F.lit(None).cast("timestamp_ntz")
    return keyed.select("root", F.inline(values), "first_order", "last_order").unionByName(
        node_root.select("root", F.lit("n").alias("k"), F.col("node").alias("v"), never.alias("first_order"), never.alias("last_order"))
    ).groupBy("root", "k", "v").agg(F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))


def _identities(values: DataFrame) -> DataFrame:
    """One row per component, named after its smallest node."""

    def gathered(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("k") == kind, F.col("v"))))

    agg = values.groupBy("root").agg(
        gathered("n").alias("nodes"), gathered("m").alias("names"), gathered("s").alias("sources"),
        F.count(F.when(F.col("k") == "o", F.lit(1))).alias("orders"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
    )
    return agg.select(
        short_md5(at("nodes", 1)).alias("identity_id"),
        F.transform(F.filter("nodes", lambda n: n.startswith("p:")), lambda n: F.substring(n, 3, 1 << 20)).alias("phones"),
        F.transform(F.filter("nodes", lambda n: n.startswith("e:")), lambda n: F.substring(n, 3, 1 << 20)).alias("emails"),
        "names",
        at("names", 1).alias("primary_name"),
        "first_order",
        "last_order",
        F.col("orders").cast("bigint").alias("orders"),
        "sources",
        "nodes",
    )


def _resolved(records: DataFrame, max_rounds: int) -> tuple[DataFrame, DataFrame]:
    """(values of each component, node -> root map) of records.

    The records are checkpointed once to the shared folder: the edge list, the
    node list and the final aggregation all read them, and a checkpoint both
    avoids recomputing their ingest lineage and keeps the later plans small.
    """
    checkpoint_root(records.sparkSession)
    records = records.checkpoint()
    node_root = numbered_components(*_edges_of(records), max_rounds)
    return _component_values(records, node_root), node_root


def resolve_identity_tables(records: DataFrame, max_rounds: int = MAX_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Identities (with their internal ``nodes`` column, the stored ledger form) and (identity_id, order_id) pairs.

    Both tables come from the same values, which are checkpointed for them.
    """
    values, node_root = _resolved(records, max_rounds)
    values = values.checkpoint()
    orders = values.where(F.col("k") == "o").join(_smallest_nodes(node_root), "root")
    return _identities(values), orders.select(short_md5(F.col("smallest")).alias("identity_id"), F.col("v").alias("order_id"))


def resolve_identity_ledger(records: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    return _identities(_resolved(records, max_rounds)[0])


def resolve_identities(records: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    return resolve_identity_ledger(records, max_rounds).select(*IDENTITY_COLUMNS)


def ledger_as_records(ledger: DataFrame, identity_orders: DataFrame) -> DataFrame:
    """Stored identities as records: one linking all of an identity's nodes, one per order it holds."""
    whole = ledger.select(
        "nodes", "names", "first_order", "last_order", F.array().cast("array<string>").alias("order_ids"), "sources"
    )
    anchor = ledger.select("identity_id", F.array(at("nodes", 1)).alias("nodes"))
    per_order = identity_orders.join(anchor, "identity_id").select(
        "nodes",
        F.array().cast("array<string>").alias("names"),
        F.lit(None).cast("timestamp_ntz").alias("first_order"),
        F.lit(None).cast("timestamp_ntz").alias("last_order"),
        F.array("order_id").alias("order_ids"),
        F.array().cast("array<string>").alias("sources"),
    )
    return whole.unionByName(per_order)


def update_identity_tables(ledger: DataFrame, identity_orders: DataFrame, new_records: DataFrame,
                           max_rounds: int = MAX_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Fold new records into a stored ledger: touched identities are recomputed with them, the rest kept."""
    new_nodes = new_records.select(F.explode("nodes").alias("node")).distinct()
    exploded = ledger.select("identity_id", F.explode("nodes").alias("node"))
    touched_ids = exploded.join(new_nodes, "node", "left_semi").select("identity_id").distinct()
    touched = ledger.join(touched_ids, "identity_id", "left_semi")
    touched_orders = identity_orders.join(touched_ids, "identity_id", "left_semi")
    untouched = ledger.join(touched_ids, "identity_id", "left_anti")
    untouched_orders = identity_orders.join(touched_ids, "identity_id", "left_anti")
    merged, merged_orders = resolve_identity_tables(
        ledger_as_records(touched, touched_orders).unionByName(new_records), max_rounds
    )
    return untouched.unionByName(merged.select(*ledger.columns)), untouched_orders.unionByName(merged_orders)


def node_identities(ledger: DataFrame) -> DataFrame:
    """(node, identity_id) for every contact node of every identity."""
    return ledger.select(F.explode("nodes").alias("node"), "identity_id")


def assign_customer_ids(contacts: DataFrame, ledger: DataFrame, *kept: str) -> DataFrame:
    """customer_id per order: identity by phone, else by email, else the fallback id; with the columns ``kept`` of the contacts.

    Identities are looked up once per distinct pair of phone and email, so each order is shuffled once.
    """
    ni = node_identities(ledger)
    by_phone = ni.where(F.col("node").startswith("p:")).select(F.col("node").alias("_pn"), F.col("identity_id").alias("_by_phone"))
    by_email = ni.where(F.col("node").startswith("e:")).select(F.col("node").alias("_en"), F.col("identity_id").alias("_by_email"))
    phone, email = F.concat(F.lit("p:"), usable_phone(F.col("phone_crm"))), F.concat(F.lit("e:"), F.col("email"))
    # An order without a contact looks for a key of its own that no identity has; a shared key would send all of them to one task.
    none = F.when(email.isNull(), F.concat(F.lit("none:"), F.coalesce("order_id", F.lit("")))).otherwise("")
    c = contacts.select("order_id", "fallback_id", *kept, F.coalesce(phone, none).alias("_pk"), F.coalesce(email, F.lit("")).alias("_ek"))
    pairs = c.select("_pk", "_ek").where(~F.col("_pk").startswith("none:")).distinct()
    pairs = pairs.withColumns({
        "_pn": F.when(F.col("_pk") == "", F.concat(F.lit("none:"), "_ek")).otherwise(F.col("_pk")),
        "_en": F.when(F.col("_ek") == "", F.concat(F.lit("none:"), "_pk")).otherwise(F.col("_ek")),
    }).join(by_phone, "_pn", "left").join(by_email, "_en", "left").select("_pk", "_ek", "_by_phone", "_by_email")
    return c.join(pairs, ["_pk", "_ek"], "left").select(
        "order_id",
        F.coalesce("_by_phone", "_by_email", "fallback_id").alias("customer_id"),
        F.when(F.col("_by_phone").isNotNull(), F.lit("phone"))
        .when(F.col("_by_email").isNotNull(), F.lit("email"))
        .otherwise(F.lit("fallback"))
        .alias("matched_by"),
        *kept,
    )
