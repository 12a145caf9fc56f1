"""Structured Streaming twins of the refresh jobs.

Sources are landed files read with declared schemas; progress lives in a
checkpoint folder, so a restart resumes where the last committed batch ended.
The sinks are ``foreachBatch`` functions that write what a batch brought into a
folder of its own. An order's version is kept apart from its lines, so an order
that loses its lines, changes its buyer or comes again in an old version ends as
its latest version says, in whatever order the documents land.

A backlog may be taken file by file, as it landed, or with ``files_per_batch=None``
as one batch, which reads what has landed before only once.

- sales lines: the lines of every order's latest version;
- returns: classification, a one-day lateness cutoff, latest version wins;
- business cycles: recomputed for the cycles that a batch touched;
- sliding SKU windows: published once, when the data has passed their end;
- the customer ledger: keyed state holds each order's latest version, and the
  customers that gain or lose an order get new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.parsing import parse_iso_ntz
from storelens.operators.common import scoped
from storelens.operators.sales import _cycle_end, _cycle_start, cycle_events, order_rollup
from storelens.sources.orders import ORDER_DOC_SCHEMA, customer_key_expr, latest_order_docs, order_lines_from_docs
from storelens.sources.returns import RETURN_SHEET_COLUMNS, latest_per_return, typed_returns
from storelens.streaming.tables import current_orders, latest_batch, read_batches, write_batch

LINE_COLUMNS = ["order_id", "line_no", "order_date", "status", "customer_key", "item_name", "sku", "qty", "item_revenue", "order_total"]


def _landed(spark: SparkSession, schema: T.StructType | str, files: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(files)


def order_doc_stream(
    spark: SparkSession, folder: str, file_glob: str = "order_docs*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    """Landed order documents as a stream (declared nested schema)."""
    return _landed(spark, ORDER_DOC_SCHEMA, f"{folder}/{file_glob}", files_per_batch)


def return_sheet_stream(
    spark: SparkSession, folder: str, file_glob: str = "return_sheet*.parquet", files_per_batch: int | None = 1
) -> DataFrame:
    return _landed(spark, ", ".join(f"{c} string" for c in RETURN_SHEET_COLUMNS), f"{folder}/{file_glob}", files_per_batch)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], work: str, mode: str = "append") -> None:
    """Feed everything that has landed to the sink, then resume from the checkpoint once more and find nothing new."""
    for _ in range(2):
        query: StreamingQuery = (
            stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", f"{work}/_checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()


# ---- orders -------------------------------------------------------------------------------------------

VERSION_SCHEMA = "order_id string, modified_at timestamp_ntz, date_modified string"


class OrderFeed:
    """Landed order versions, and the rows that some function makes of the lines of each version."""

    def __init__(self, spark: SparkSession, work: str, rows_of: Callable[[DataFrame], DataFrame], *partitions: str):
        self.spark, self.work, self.rows_of, self.partitions = spark, work, rows_of, partitions
        self.schema = rows_of(order_lines_from_docs(spark.createDataFrame([], ORDER_DOC_SCHEMA))).schema

    def land(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_order_docs(batch).persist()
        try:
            version = latest.select(F.col("id").cast("string").alias("order_id"), parse_iso_ntz(F.col("date_modified")).alias("modified_at"), "date_modified")
            write_batch(version, f"{self.work}/versions", batch_id)
            write_batch(self.rows_of(order_lines_from_docs(latest)), f"{self.work}/rows", batch_id, *self.partitions)
        finally:
            latest.unpersist()

    @property
    def rows(self) -> DataFrame:
        return read_batches(self.spark, f"{self.work}/rows", self.schema)

    @property
    def versions(self) -> DataFrame:
        return read_batches(self.spark, f"{self.work}/versions", VERSION_SCHEMA)

    def current(self, rows: DataFrame | None = None) -> DataFrame:
        """The rows, of all or of those given, that belong to the latest version of their order."""
        return current_orders(self.rows if rows is None else rows, self.versions).drop("batch")


def stream_sales_upsert(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep sales lines, partitioned by year, current as order documents land; returns the lines of the latest versions."""
    feed = OrderFeed(spark, work, lambda lines: lines.select(*LINE_COLUMNS, "year"), "year")
    run_available(order_doc_stream(spark, folder, files_per_batch=files_per_batch), feed.land, work)
    return feed.current().select(*LINE_COLUMNS)


# ---- returns -----------------------------------------------------------------------------------------

RETURN_COLUMNS = ["order_id_raw", "order_id", "date", "issue_type", "courier", "details"]


def stream_returns(spark: SparkSession, folder: str, work: str, lateness_days: int = 1, files_per_batch: int | None = 1) -> DataFrame:
    """Classify delivery issues as rows land; drop rows older than the accepted high-water mark less the lateness.

    Below ``work``, ``returns`` holds what was accepted, ``rejected`` the rows
    that could not be read and ``late`` those that came too late.
    """
    def returns() -> DataFrame:
        return read_batches(spark, f"{work}/returns", T.StructType([T.StructField(c, types[c]) for c in [*RETURN_COLUMNS, "year"]]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = typed_returns(batch).persist()
        read = typed.where(F.col("reject_reason").isNull())
        newest = returns().where(F.col("batch") < batch_id).agg(F.max("date")).first()[0] if batch_id else None
        late = F.lit(False) if newest is None else F.col("date") < F.lit(newest - dt.timedelta(days=lateness_days)).cast("timestamp_ntz")
        write_batch(typed.where(F.col("reject_reason").isNotNull()).drop("_sheet_pos"), f"{work}/rejected", batch_id)
        write_batch(read.where(late).select(*RETURN_COLUMNS), f"{work}/late", batch_id)
        write_batch(latest_per_return(read.where(~late), RETURN_COLUMNS).withColumn("year", F.year("date")), f"{work}/returns", batch_id, "year")
        typed.unpersist()

    place = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    stream = return_sheet_stream(spark, folder, files_per_batch=files_per_batch).withColumn("_sheet_pos", place)
    types = {f.name: f.dataType for f in typed_returns(stream).withColumn("year", F.year("date")).schema}
    run_available(stream, sink, work)
    return latest_batch(returns(), "order_id_raw", "date").select(*RETURN_COLUMNS)


# ---- business cycles ----------------------------------------------------------------------------------

def _cycle_rows(lines: DataFrame, cutoff=(17, 0), closed_dow: int = 6) -> DataFrame:
    orders = order_rollup(scoped(lines, "active"), extra={"shipped_date": F.max("shipped_date")})
    return cycle_events(orders).withColumn("cycle_end", _cycle_end(F.col("event_at"), cutoff[0], cutoff[1], closed_dow))


CYCLE_SCHEMA = "cycle_end timestamp_ntz, cycle_start timestamp_ntz, kind string, orders long, units long, revenue decimal(18,2)"


def stream_cycle_kpis(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Orders, units and revenue per business cycle, kept current as documents land."""
    feed = OrderFeed(spark, work, lambda lines: _cycle_rows(lines).select("order_id", "cycle_end", "kind", "units", "order_total"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        feed.land(batch, batch_id)
        landed = feed.versions.where(F.col("batch") == batch_id)
        touched = feed.rows.join(landed, "order_id", "left_semi").select("cycle_end").distinct()
        fresh = feed.current(feed.rows.join(touched, "cycle_end", "left_semi")).groupBy("cycle_end", "kind").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        )
        # A cycle that lost its last order is written without a kind.
        cycles = touched.join(fresh, "cycle_end", "left").withColumn("cycle_start", _cycle_start(F.col("cycle_end"), 6))
        write_batch(cycles.select(*T.StructType.fromDDL(CYCLE_SCHEMA).names), f"{work}/cycles", batch_id)

    run_available(order_doc_stream(spark, folder, files_per_batch=files_per_batch), sink, work)
    cycles = latest_batch(read_batches(spark, f"{work}/cycles", CYCLE_SCHEMA), "cycle_end")
    return cycles.where(F.col("kind").isNotNull()).select(*T.StructType.fromDDL(CYCLE_SCHEMA).names)


# ---- sliding SKU windows ------------------------------------------------------------------------------

WINDOW_DAYS = 7
ALERT_SCHEMA = "window_start timestamp_ntz, sku string, units long, mean_units double"


def sku_days(lines: DataFrame) -> DataFrame:
    """Units per order, day and SKU of active orders."""
    sold = scoped(lines, "active").where(F.col("sku").isNotNull() & F.col("order_date").isNotNull())
    key = [F.col("order_id"), F.to_date("order_date").alias("day"), F.lower(F.trim("sku")).alias("sku")]
    return sold.groupBy(*key).agg(F.sum("qty").cast("bigint").alias("units"))


def velocity_alerts(days: DataFrame, after: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """SKUs that sold over three times the mean SKU of a seven-day window, for windows that end after one day and until another."""
    day = days.groupBy("day", "sku").agg(F.sum("units").alias("units"))
    last_end = F.date_add("day", WINDOW_DAYS)
    ends = F.sequence(F.date_add("day", 1), last_end)
    windows = day.where(F.lit(True) if after is None else last_end > F.lit(after)).select(F.explode(ends).alias("end"), "sku", "units")
    inside = windows.where((F.lit(True) if after is None else F.col("end") > F.lit(after)) & (F.lit(True) if until is None else F.col("end") <= F.lit(until)))
    units = inside.groupBy("end", "sku").agg(F.sum("units").cast("bigint").alias("units"))
    means = units.groupBy("end").agg(F.avg("units").alias("mean_units"))
    return units.join(means, "end").where(F.col("units") > 3 * F.col("mean_units")).select(
        F.date_sub("end", WINDOW_DAYS).cast("timestamp_ntz").alias("window_start"), "sku", "units", "mean_units"
    )


def stream_velocity_alerts(
    spark: SparkSession, folder: str, work: str, lateness_days: int = 30, feed_ended: bool = True, files_per_batch: int | None = 1
) -> DataFrame:
    """Seven-day SKU sales in windows sliding by a day, flagged when above three times the window's mean SKU.

    The watermark is the latest sale landed so far, less ``lateness_days`` for
    orders that are still revised. A batch publishes the windows that the
    watermark has passed since the batch before, and none is published twice.
    With ``feed_ended`` no more data is to come, so the result also has the
    windows that were still open.
    """
    feed = OrderFeed(spark, work, sku_days)

    def watermark(rows: DataFrame) -> dt.date | None:
        newest = rows.agg(F.max("day")).first()[0]
        return newest and newest - dt.timedelta(days=lateness_days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        feed.land(batch, batch_id)
        before, now = watermark(feed.rows.where(F.col("batch") < batch_id)), watermark(feed.rows)
        closed = velocity_alerts(feed.current(), before, now)
        write_batch(closed if now else closed.limit(0), f"{work}/alerts", batch_id)

    run_available(order_doc_stream(spark, folder, files_per_batch=files_per_batch), sink, work)
    published = read_batches(spark, f"{work}/alerts", ALERT_SCHEMA).drop("batch")
    return published.unionByName(velocity_alerts(feed.current(), watermark(feed.rows))) if feed_ended else published


# ---- customer ledger ----------------------------------------------------------------------------------

BUYER_SCHEMA = VERSION_SCHEMA + ", customer_key string, order_date timestamp_ntz"
LEDGER_SCHEMA = "customer_key string, first_order timestamp_ntz, last_order timestamp_ntz, orders long"


def stream_customer_ledger(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Running first order, last order and order count per customer key.

    Keyed state holds the latest dated version of every order. When that names
    another buyer, both the old and the new buyer are counted anew, and a batch
    writes only the customers whose orders it touched.
    """
    billing, order_id = F.col("billing"), F.col("id").cast("string")
    dated = order_doc_stream(spark, folder, files_per_batch=files_per_batch).select(
        order_id.alias("order_id"),
        F.struct(
            parse_iso_ntz(F.col("date_modified")).alias("modified_at"), "date_modified",
            customer_key_expr(F.col("customer_id"), billing["email"], billing["phone"], order_id).alias("customer_key"),
            parse_iso_ntz(F.col("date_created")).alias("order_date"),
        ).alias("version"),
    ).where(F.col("version.order_date").isNotNull())
    latest = dated.groupBy("order_id").agg(F.max("version").alias("version")).select("order_id", "version.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/buyers", batch_id)
        buyers = read_batches(spark, f"{work}/buyers", BUYER_SCHEMA)
        landed = buyers.where(F.col("batch") == batch_id)
        touched = buyers.join(landed, "order_id", "left_semi").select("customer_key").distinct()
        orders = current_orders(buyers.join(touched, "customer_key", "left_semi"), buyers)
        counted = orders.groupBy("customer_key").agg(
            F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders")
        )
        # A customer who lost the last order is written without a count.
        write_batch(touched.join(counted, "customer_key", "left"), f"{work}/ledger", batch_id)

    run_available(latest, sink, work, "update")
    ledger = latest_batch(read_batches(spark, f"{work}/ledger", LEDGER_SCHEMA), "customer_key")
    return ledger.where(F.col("orders").isNotNull()).select(*T.StructType.fromDDL(LEDGER_SCHEMA).names)
