"""Hand-kept sales sheets conformed to the canonical line schema.

Sheet headers vary between exports, so each canonical column has an ordered
list of header aliases; headers match trimmed and case-insensitively and the
first alias present wins. The mapping is resolved once from the schema while
the plan is built; the data itself goes through one ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.parsing import MONEY, blank_to_null, money_or_zero, number_or_zero, parse_month_first_ntz

# Canonical column -> accepted sheet headers, in order of preference (compared trimmed, lower case).
SHEET_ALIASES: dict[str, list[str]] = {
    "order_id": ["order_number", "order number", "order id", "order_id", "order no"],
    "order_date": ["order_date", "order date", "date"],
    "shipped_date": ["shipped_date", "shipped date", "ship date"],
    "status": ["order_status", "order status", "status"],
    "customer_name": ["customer_name", "customer name", "full name (billing)", "name"],
    "phone": ["phone_billing", "phone (billing)", "phone", "mobile"],
    "email": ["email", "email (billing)", "e-mail"],
    "item_name": ["item_name", "item name", "product name (main)", "product name", "product"],
    "sku": ["sku"],
    "qty": ["qty", "quantity"],
    "unit_price": ["item_cost", "item cost", "unit price", "price"],
    "order_total": ["order_total_amount", "order total amount", "order total", "total"],
    "tracking": ["tracking", "tracking number"],
    "city": ["city", "city (billing)"],
    "state": ["state", "state (billing)"],
}

REQUIRED = ["order_id", "order_date", "item_name", "qty"]

SHEET_SALES_COLUMNS = [
    "order_id", "order_date", "shipped_date", "year", "status", "customer_name", "phone", "email", "customer_key",
    "item_name", "sku", "qty", "unit_price", "line_revenue", "order_total", "tracking", "city", "state",
    "order_item_key",
]


@dataclass(frozen=True)
class ConformReport:
    mapping: dict[str, str]
    unmapped: list[str]
    missing: list[str]


def resolve_headers(columns: list[str], aliases: dict[str, list[str]] | None = None) -> ConformReport:
    """Map canonical names to sheet headers; report unmatched headers and missing canonical columns."""
    aliases = aliases or SHEET_ALIASES
    by_norm: dict[str, str] = {}
    for c in columns:
        by_norm.setdefault(c.strip().lower(), c)
    mapping: dict[str, str] = {}
    for canon, names in aliases.items():
        for n in names:
            if n in by_norm and by_norm[n] not in mapping.values():
                mapping[canon] = by_norm[n]
                break
    used = set(mapping.values())
    unmapped = [c for c in columns if c not in used]
    missing = [c for c in aliases if c not in mapping]
    return ConformReport(mapping, unmapped, missing)


BAD_RECORD = "_bad_record"


def read_sheet_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed Parquet sheet with every column as text."""
    df = spark.read.parquet(path)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_sheet_file(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV or TSV export with every field as text, bad records kept with their own text.

    ``path`` is a file or a folder of files, each with the same header line. A
    quoted field may hold the separator, line breaks and doubled quotes; a
    backslash is an ordinary character. White space is kept, empty fields are
    null and blank lines are no records. ``_bad_record`` holds the whole text of
    a record that has more or fewer fields than the header, and null for others.
    A file is read by one task, because only its start tells which line breaks
    are quoted.
    """
    reader = spark.read.options(header=True, multiLine=True, sep=sep, escape='"', emptyValue="", mode="PERMISSIVE")
    fields = [T.StructField(name, T.StringType()) for name in [*reader.csv(path).columns, BAD_RECORD]]
    read = reader.schema(T.StructType(fields)).option("columnNameOfCorruptRecord", BAD_RECORD).csv(path)
    return read.select(*[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).alias(f.name) for f in fields[:-1]], BAD_RECORD)


def import_sheets(spark: SparkSession, files: dict[str, tuple[str, str]], target: str) -> DataFrame:
    """Store the records of several sheet exports and report on every one.

    ``files`` maps a sheet's name to its path and separator. Good records go to
    ``<target>/<name>/good=true`` with the sheet's own columns, bad ones to
    ``good=false`` with their text. Returns, from what was stored, source, good,
    the field values in header order (null for a bad record) and the raw text
    (null for a good one).
    """
    reports = []
    for name, (path, sep) in files.items():
        records = read_sheet_file(spark, path, sep).withColumn("good", F.col(BAD_RECORD).isNull())
        stored = f"{target}/{name}"
        records.write.partitionBy("good").parquet(stored)
        values = F.array(*[F.col(f"`{c}`") for c in records.columns if c not in (BAD_RECORD, "good")])
        reports.append(spark.read.schema(records.schema).parquet(stored).select(
            F.lit(name).alias("source"), "good", F.when(F.col("good"), values).alias("values"), F.col(BAD_RECORD).alias("raw")
        ))
    return reduce(DataFrame.unionByName, reports)


def whole_number_or_zero(c: Column) -> Column:
    """Numeric text to a whole number (fraction dropped); anything else is 0."""
    return F.coalesce(number_or_zero(c).cast("bigint"), F.lit(0).cast("bigint"))


def line_item_key(order_id: Column, item_name: Column, qty: Column, order_total: Column) -> Column:
    """``order|item|qty|rounded total`` with nulls as empty text: the sheet's line identity."""
    total = F.bround(order_total, 0).cast("bigint").cast("string")
    parts = [order_id, item_name, qty.cast("string"), total]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def conform_sheet_sales(sheet: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Typed canonical sheet lines, one per sheet row, with customer and line keys."""
    rep = resolve_headers(sheet.columns, aliases)

    def text(canon: str) -> Column:
        src = rep.mapping.get(canon)
        return blank_to_null(F.col(f"`{src}`").cast("string")) if src else F.lit(None).cast("string")

    order_date = parse_month_first_ntz(text("order_date"))
    qty = whole_number_or_zero(text("qty"))
    unit_price = number_or_zero(text("unit_price"))
    order_total = money_or_zero(text("order_total"))
    email = text("email")
    phone = text("phone")
    out = sheet.select(
        text("order_id").alias("order_id"),
        order_date.alias("order_date"),
        parse_month_first_ntz(text("shipped_date")).alias("shipped_date"),
        F.year(order_date).alias("year"),
        F.lower(text("status")).alias("status"),
        text("customer_name").alias("customer_name"),
        phone.alias("phone"),
        email.alias("email"),
        F.coalesce(F.lower(email), phone).alias("customer_key"),
        text("item_name").alias("item_name"),
        text("sku").alias("sku"),
        qty.alias("qty"),
        unit_price.alias("unit_price"),
        (unit_price * qty).cast(MONEY).alias("line_revenue"),
        order_total.alias("order_total"),
        text("tracking").alias("tracking"),
        text("city").alias("city"),
        text("state").alias("state"),
    )
    return out.withColumn(
        "order_item_key", line_item_key(F.col("order_id"), F.col("item_name"), F.col("qty"), F.col("order_total"))
    ).select(*SHEET_SALES_COLUMNS)


def dedupe_sales(lines: DataFrame, key: str = "order_item_key") -> DataFrame:
    """One row per line key: the smallest row comparing all columns in order, nulls first.

    ``min(struct(...))`` is an ordinary aggregate, so Spark combines it map-side
    and a key repeated many times never gathers in one task.
    """
    cols = [c for c in lines.columns]
    best = lines.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def line_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per line, with the method chosen once for the whole table.

    If unit prices sum to a positive number, revenue is unit price × quantity;
    otherwise each line takes the order total × its share of the order's units.
    The table-wide sum is one small aggregate job; only the share method needs
    the per-order window (a shuffle on the order id), so it is planned only
    when chosen.
    """
    price_sum = lines.agg(F.sum("unit_price").alias("s")).first()["s"] or 0.0
    if price_sum > 0:
        revenue = (F.col("unit_price") * F.col("qty")).cast(MONEY)
    else:
        order_qty = F.sum("qty").over(Window.partitionBy("order_id"))
        revenue = (
            F.col("order_total") * F.col("qty") / F.when(order_qty == 0, F.lit(1)).otherwise(order_qty)
        ).cast(MONEY)
    return lines.select(
        "order_id", "item_name", "qty", "unit_price", "order_total", "order_item_key", revenue.alias("line_revenue")
    )
