"""Stored tables: the year-partitioned sales store, the returns store, star-schema and report exports.

Writes go below a folder the caller names (on a cluster, a shared one). The
sales store is a Parquet table partitioned by year. Spark replaces the years
that a merge touches in one write, and a file stream's checkpoint knows which
landed documents the store already holds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storelens.operators.common import as_date, date_range_filter
from storelens.session import checkpoint_root
from storelens.functions.parsing import parse_iso_ntz
from storelens.sources.orders import ORDER_DOC_SCHEMA, ingest_order_lines, latest_landed_docs

SALES_KEY = ["order_id", "line_no"]


def _replace_years(lines: DataFrame, path: str, years: list[int | None]) -> None:
    """Store ``lines`` in place of the years they fall in and of ``years``; other years stay.

    Spark replaces only years that get rows, so each of ``years`` gets a blank
    row that readers leave out. So does year 0, which gives an empty store its
    columns.
    """
    blank = lines.sparkSession.createDataFrame([(year,) for year in [0, *years]], "year int")
    lines.unionByName(blank, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{path}/lines")


def write_sales(lines: DataFrame, path: str) -> None:
    """Store sales lines by year, replacing the years present (a rerun on the same lines changes nothing)."""
    _replace_years(lines, path, [])


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines, with ``year`` as the last column."""
    return spark.read.parquet(f"{path}/lines").where("order_id is not null")


def year_filter(start: dt.date, end: dt.date) -> Column:
    """Partition predicate on ``year`` that lets the reader skip untouched folders."""
    return F.col("year").between(start.year, end.year)


def read_sales_range(spark: SparkSession, path: str, start=None, end=None, as_of=None, days: int = 30) -> DataFrame:
    """Stored lines with ``start 00:00 <= order_date < end + 1 day``; default: the 30 days up to ``as_of``."""
    if start is None or end is None:
        if as_of is None:
            raise ValueError("give start and end, or as_of")
        end = as_date(as_of)
        start = end - dt.timedelta(days=days)
    s, e = as_date(start), as_date(end)
    return read_sales(spark, path).where(year_filter(s, e)).where(date_range_filter(F.col("order_date"), s, e))


def merge_sales(existing: DataFrame, new: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """Whole-order upsert: orders present in ``new`` or in ``replaced`` (order_id) keep only their new lines."""
    ids = (new if replaced is None else replaced.select("order_id").unionByName(new.select("order_id"))).select("order_id").distinct()
    kept = existing.join(ids, "order_id", "left_anti")
    return kept.unionByName(new.select(*existing.columns))


def merge_sales_into_store(spark: SparkSession, path: str, new: DataFrame, replaced: DataFrame | None = None) -> None:
    """Upsert a batch of lines into the stored table, rewriting only the touched years.

    ``replaced`` (order_id) names all orders of the batch, so that one whose new
    version has no lines loses its old ones; without it, only orders with new
    lines are replaced. Touched years are those of the new lines and of the
    lines they replace: as many as calendar years, so they are collected.
    """
    stored = read_sales(spark, path)
    ids = (new if replaced is None else replaced.select("order_id").unionByName(new.select("order_id"))).select("order_id").distinct()
    old_years = stored.join(ids, "order_id", "left_semi").select("year")
    years = [r["year"] for r in new.select("year").union(old_years).distinct().collect()]
    if not years:  # nothing new and nothing replaced
        return
    in_touched = F.col("year").isin(*[y for y in years if y is not None])
    if None in years:
        in_touched = F.col("year").isNull() | F.coalesce(in_touched, F.lit(False))
    _replace_years(merge_sales(stored.where(in_touched), new.select(*stored.columns), replaced), path, years)


#: One row per refresh: what landed and what the store held afterwards.
REFRESHES = (
    "refresh_no int, documents long, added long, replaced long, stored_orders long, stored_lines long, "
    "range_start timestamp_ntz, range_end timestamp_ntz, refreshed_at timestamp_ntz"
)
VERSIONS = "id long, version struct<modified: timestamp_ntz, text: string>, refresh_no int"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty if nothing has been written to it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _fold_in(docs: DataFrame, path: str, refresh_no: int) -> Row:
    """Merge the orders that are new or newer than the store's; returns the numbers of documents, added and replaced orders.

    The versions it takes in are stored last, under the refresh's number. A
    refresh that runs again after a failure looks only at those before it, and
    so repeats the whole merge.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    known = _table(spark, f"{path}/versions", VERSIONS).where(F.col("refresh_no") < refresh_no).groupBy("id").agg(F.max("version").alias("known"))
    version = F.struct(parse_iso_ntz(F.col("date_modified")).alias("modified"), F.col("date_modified").alias("text"))
    batch = docs.groupBy("id").agg(F.max(version).alias("version"), F.count(F.lit(1)).alias("documents")).join(known, "id", "left").checkpoint()
    later = F.col("known").isNotNull() & (F.col("version") > F.col("known"))
    counts = batch.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.count_if(F.col("known").isNull()).alias("added"),
                       F.count_if(later).alias("replaced")).first()
    taken = batch.where(F.col("known").isNull() | later).select("id", "version")
    if refresh_no == 1:
        write_sales(ingest_order_lines(docs, latest_landed_docs), path)
    elif counts.added or counts.replaced:
        lines = ingest_order_lines(docs.join(taken.select("id"), "id", "left_semi")).checkpoint()
        merge_sales_into_store(spark, path, lines, taken.select(F.col("id").cast("string").alias("order_id")))
    taken.write.mode("overwrite").parquet(f"{path}/versions/refresh_no={refresh_no}")
    return counts


def refresh_sales(spark: SparkSession, order_docs: str, path: str) -> None:
    """Fold the documents that have landed in the table ``order_docs`` since the last refresh into the store at ``path``.

    Landed files are taken as final: a file that changes later is not read again.
    """
    # A stream takes a table of one file only as a pattern, here one that fits just this name.
    landed = spark.readStream.schema(ORDER_DOC_SCHEMA).parquet(f"{order_docs[:-1]}[{order_docs[-1]}]")
    stream = landed.writeStream.foreachBatch(lambda docs, batch: _fold_in(docs, path, batch + 1))
    stream.option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start().awaitTermination()


def refreshes(spark: SparkSession, path: str) -> DataFrame:
    """The record of all finished refreshes of a store that is fed batch by batch."""
    return _table(spark, f"{path}/refreshes", REFRESHES)


def fold_in_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Fold a batch of order documents into the store at ``path``; returns the record of all refreshes.

    A later version of an order replaces all its lines, even if it has none; an
    equal or older one changes nothing. A refresh that fails is not on record,
    and running it again completes it.
    """
    number = 1 + (refreshes(spark, path).agg(F.max("refresh_no")).first()[0] or 0)
    counts = _fold_in(docs, path, number)
    state = read_sales(spark, path).agg(
        F.count_distinct("order_id").alias("stored_orders"), F.count(F.lit(1)).alias("stored_lines"),
        F.min("order_date").alias("range_start"), F.max("order_date").alias("range_end"))
    values = {"refresh_no": number, **counts.asDict()}
    row = state.withColumns({name: F.lit(value) for name, value in values.items()}).withColumn("refreshed_at", F.localtimestamp())
    row.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in REFRESHES.split(", ")]).write.mode("append").parquet(
        f"{path}/refreshes")
    return refreshes(spark, path)


def merge_returns(existing: DataFrame, fresh: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Existing returns plus fresh rows past the high-water mark less the lateness; fresh wins per key."""
    hwm = existing.agg(F.max("date").alias("_hwm"))
    from storelens.operators.common import with_scalars

    cutoff = F.col("_hwm") - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    recent = with_scalars(fresh, hwm).where(F.col("_hwm").isNull() | (F.col("date") > cutoff)).drop("_hwm")
    keys = recent.select("order_id_raw", "date")
    old = existing.join(keys, ["order_id_raw", "date"], "left_anti")
    return old.unionByName(recent.select(*existing.columns)).select(*existing.columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    if fmt == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def export_report(spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each named table whole into ``folder/<name>`` and a manifest; return the manifest rows."""
    generated = dt.datetime.now().replace(microsecond=0)
    rows = []
    for name, df in tables.items():
        target = os.path.join(folder, name)
        write_table(df, target, fmt)
        rows.append((name, read_table(spark, target, fmt).count(), fmt, generated))
    manifest = spark.createDataFrame(
        rows, "table_name string, row_count bigint, format string, generated_at timestamp_ntz"
    )
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(folder, "_manifest"))
    return spark.read.schema(manifest.schema).json(os.path.join(folder, "_manifest"))


def surrogate_key(*cols: Column) -> Column:
    """64-bit hash of a natural key; uniqueness is checked when a dimension is written."""
    return F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols])


def _check_unique(dim: DataFrame, key: str, label: str) -> None:
    dup = dim.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise RuntimeError(f"surrogate key collision in the {label} dimension")


WEEKEND_DAYS = (6, 7)  # Friday and Saturday, by Spark's dayofweek (Sunday = 1)


def star_schema(sales: DataFrame, returns: DataFrame) -> dict[str, DataFrame]:
    """Date, product and customer dimensions, and the sales and returns facts."""
    bounds = sales.agg(F.min(F.to_date("order_date")).alias("lo"), F.max(F.to_date("order_date")).alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date")).where(F.col("date").isNotNull())
    dim_date = dates.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.dayofweek("date").isin(*WEEKEND_DAYS).alias("weekend"),
    )
    dim_product = sales.select("item_name", "sku").distinct().withColumn(
        "product_key", surrogate_key(F.col("item_name"), F.col("sku"))
    )
    dim_customer = sales.select("customer_key").distinct().withColumn(
        "customer_key_sk", surrogate_key(F.col("customer_key"))
    )
    fact_sales = sales.select(
        "order_id",
        "line_no",
        F.date_format("order_date", "yyyyMMdd").cast("int").alias("date_key"),
        surrogate_key(F.col("item_name"), F.col("sku")).alias("product_key"),
        surrogate_key(F.col("customer_key")).alias("customer_key_sk"),
        "qty",
        "item_revenue",
    )
    fact_returns = returns.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "order_id", "order_id_raw", "issue_type"
    )
    return {
        "dim_date": dim_date,
        "dim_product": dim_product,
        "dim_customer": dim_customer,
        "fact_sales": fact_sales,
        "fact_returns": fact_returns,
    }


def export_star_schema(spark: SparkSession, sales: DataFrame, returns: DataFrame, folder: str) -> DataFrame:
    """Write the five star-schema tables as Parquet and return the stored sales fact."""
    tables = star_schema(sales, returns)
    for name, df in tables.items():
        write_table(df, os.path.join(folder, name))
    _check_unique(spark.read.parquet(os.path.join(folder, "dim_product")), "product_key", "product")
    _check_unique(spark.read.parquet(os.path.join(folder, "dim_customer")), "customer_key_sk", "customer")
    return spark.read.parquet(os.path.join(folder, "fact_sales"))
