"""Binding of the shop's raw tables in one folder to the inputs the reports share.

``Shop(spark, folder)`` reads each feed lazily (declared schemas where the
feed is nested) and exposes the derived inputs: canonical order lines and
orders, the taxonomy rules, the catalogue and stock, the conformed sheet,
classified returns and their items, and the customer identity chain. Each
property is built once per ``Shop`` and reused, so a report that needs the
same input twice plans it once.

Sales lines come from a store partitioned by year. Set ``SALES_STORE`` in the
session to keep it between sessions; each use brings it up to date first.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.catalog import Rule, add_categories, add_master, load_rules
from storelens.operators import identity as I
from storelens.operators.common import scoped
from storelens.session import checkpoint_root, fresh_dir
from storelens.sources.customers import ingest_customers
from storelens.sources.orders import latest_landed_docs, latest_order_docs, latest_order_rows, read_order_docs
from storelens.sources.products import ingest_products, ingest_stock, read_product_docs
from storelens.sources.returns import classify_returns_split, extract_return_items, partial_amount_expr
from storelens.sources.sheets import conform_sheet_sales, read_sheet_text
from storelens.sources.store import read_sales, refresh_sales
from storelens.sources.tables import load_table, table_path

AS_OF = "2026-04-30"

#: Session setting that names the shared folder of lasting sales stores.
SALES_STORE = "spark.storelens.sales.store"

# Where sessions without that setting keep their sales stores, by application.
_SESSION_STORES: dict[str, str] = {}

# What the folder of raw tables held when its sales store was last brought up to date, by store.
_REFRESHED: dict[str, tuple] = {}

# Derived tables checkpointed in this process, keyed by input signature and name.
_SHARED: dict[tuple, DataFrame] = {}


def clear_shared() -> None:
    """Forget the reusable derived tables (the checkpoint files stay in the checkpoint folder)."""
    _SHARED.clear()


class Shop:
    def __init__(self, spark: SparkSession, folder: str, as_of: str = AS_OF):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    # ---- orders -------------------------------------------------------------------------------------
    @cached_property
    def order_docs(self) -> DataFrame:
        return read_order_docs(self.spark, self.path("order_docs"))

    @cached_property
    def latest_docs(self) -> DataFrame:
        """The latest version of every order document."""
        return latest_order_docs(self.order_docs)

    @cached_property
    def sales_store(self) -> str:
        """The stored sales lines of this folder of raw tables, up to date with its order documents."""
        root = self.spark.conf.get(SALES_STORE, None)
        if not root:
            application = self.spark.sparkContext.applicationId
            if application not in _SESSION_STORES:
                _SESSION_STORES[application] = fresh_dir(self.spark, "sales-stores")
            root = _SESSION_STORES[application]
        path = f"{root}/{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        landed = self._signature()
        if _REFRESHED.get(path) != landed:
            refresh_sales(self.spark, self.path("order_docs"), path)
            _REFRESHED[path] = landed
        return path

    @cached_property
    def lines(self) -> DataFrame:
        """Canonical order lines of the latest version of every order (all statuses), read from the sales store."""
        return read_sales(self.spark, self.sales_store)

    @cached_property
    def active_lines(self) -> DataFrame:
        return scoped(self.lines, "active")

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.table("category_rules"))

    def with_categories(self, df: DataFrame, name: str = "item_name") -> DataFrame:
        return add_categories(df, name, self.rules)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order (all statuses) with customer id and shipped date, straight from the latest documents.

        Narrow and reused by the customer, geography, alert and reorder reports, so it is checkpointed once
        rather than derived from the largest feed for each use.
        """
        return self.materialise("orders", lambda: latest_order_rows(self.order_docs, latest_landed_docs))

    @cached_property
    def active_orders(self) -> DataFrame:
        return scoped(self.orders, "active")

    # ---- catalogue ----------------------------------------------------------------------------------
    @cached_property
    def product_docs(self) -> DataFrame:
        return read_product_docs(self.spark, self.path("product_docs"))

    @cached_property
    def products(self) -> DataFrame:
        return ingest_products(self.product_docs)

    @cached_property
    def stock(self) -> DataFrame:
        """Stock rows with master product and categories of their names (a catalogue-sized table, checkpointed once)."""
        return self.materialise("stock", lambda: add_master(self.with_categories(ingest_stock(self.product_docs), "name"), "name"))

    @cached_property
    def item_names(self) -> DataFrame:
        """Distinct product names from order lines and stock."""
        a = self.lines.select("item_name")
        b = ingest_stock(self.product_docs).select(F.col("name").alias("item_name"))
        return a.unionByName(b).where(F.col("item_name").isNotNull()).distinct()

    # ---- sheets and accounts ------------------------------------------------------------------------
    @cached_property
    def sheet(self) -> DataFrame:
        return conform_sheet_sales(read_sheet_text(self.spark, self.path("sheet_orders")))

    @cached_property
    def accounts(self) -> DataFrame:
        return ingest_customers(self.table("customer_docs"))

    # ---- returns ------------------------------------------------------------------------------------
    @cached_property
    def return_sheet(self) -> DataFrame:
        return read_sheet_text(self.spark, self.path("return_sheet"))

    @cached_property
    def returns_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return classify_returns_split(self.table("return_sheet"))

    @cached_property
    def returns_full(self) -> DataFrame:
        """Classified returns with delivery issue text and the stated partial amount (checkpointed once)."""
        kept, _ = self.returns_and_rejects
        return self.materialise("returns_full", lambda: kept.withColumn("partial_amount", partial_amount_expr(F.col("details"))))

    @cached_property
    def returns(self) -> DataFrame:
        return self.returns_full.select(
            "order_id_raw", "order_id", "date", "issue_type", "courier", "details", "courier_reason", "customer_reason"
        )

    @cached_property
    def return_items(self) -> DataFrame:
        return extract_return_items(self.returns_full)

    # ---- customers ----------------------------------------------------------------------------------
    @cached_property
    def contacts(self) -> DataFrame:
        """Standardised contacts per shop order, with the order date."""
        return I.standardize_contacts(self.orders.where("order_id is not null"), "order_date")

    def identity_records(self, shop_contacts: DataFrame | None = None) -> DataFrame:
        shop = I.shop_records(shop_contacts if shop_contacts is not None else self.contacts)
        return shop.unionByName(I.sheet_records(self.sheet)).unionByName(I.account_records(self.accounts))

    def _signature(self) -> tuple:
        """Identity of the input: session, folder, as-of date and the tables' sizes and modification times."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found, files = fs.listFiles(root, True), []
        while found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return (self.spark.sparkContext.applicationId, self.folder, self.as_of, tuple(sorted(files)))

    def materialise(self, name: str, build) -> DataFrame:
        """A derived table many reports reuse, checkpointed once per session and input.

        The checkpoint (in the shared checkpoint folder) cuts the lineage, so
        later plans start from stored files; the registry lets the next report
        in the same session reuse it while the input tables are unchanged.
        """
        key = (self._signature(), name)
        if key not in _SHARED:
            checkpoint_root(self.spark)
            _SHARED[key] = build().checkpoint()
        return _SHARED[key]

    @cached_property
    def ledger(self) -> DataFrame:
        return self.materialise("ledger", lambda: I.resolve_identity_ledger(self.identity_records()))

    @cached_property
    def identified_orders(self) -> DataFrame:
        """Every order with its identity customer_id and standardised contacts."""
        kept = ["order_date", "order_total", "status"]
        contacts = lambda: I.standardize_contacts(self.orders.where("order_id is not null"), *kept)
        return self.materialise("identified_orders", lambda: I.assign_customer_ids(contacts(), self.ledger, "phone", "email", "name", *kept))

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.identified_orders.select("order_id", "customer_id", "matched_by")

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Active orders with identity customer_id and standardised contacts."""
        return scoped(self.identified_orders, "active").drop("matched_by")

    @cached_property
    def customer_lines(self) -> DataFrame:
        """Active lines with identity customer_id."""
        ids = self.customer_ids.select("order_id", F.col("customer_id").alias("_cid"))
        return self.active_lines.drop("customer_id").join(ids, "order_id").withColumnRenamed("_cid", "customer_id")

    @cached_property
    def metrics(self) -> DataFrame:
        from storelens.operators.customers import customer_metrics

        return self.materialise("metrics", lambda: customer_metrics(self.customer_orders, self.as_of))

    @cached_property
    def return_rates(self) -> DataFrame:
        from storelens.operators.customers import customer_return_rates

        return customer_return_rates(self.metrics, self.returns, self.customer_ids)

    @cached_property
    def rfm(self) -> DataFrame:
        from storelens.operators.customers import rfm_scores

        return self.materialise("rfm", lambda: rfm_scores(self.metrics, self.return_rates))

    @cached_property
    def segments(self) -> DataFrame:
        from storelens.operators.customers import customer_segments

        return customer_segments(self.metrics, self.rfm)

    @cached_property
    def favorites(self) -> DataFrame:
        from storelens.operators.customers import favorite_products

        return favorite_products(self.customer_lines)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer metrics with segment, RFM scores and favourite product."""
        return (
            self.metrics.join(self.segments, "customer_id")
            .join(self.rfm, "customer_id")
            .join(self.favorites.select("customer_id", "favorite_product"), "customer_id", "left")
        )
