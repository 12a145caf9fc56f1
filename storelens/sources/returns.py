"""The support team's delivery-issue sheet turned into typed return records.

Every rule here is a native column expression (prefix tests, substring tests,
regular expressions), so classification runs inside whole-stage code
generation on whatever partition the row lands in. The sheet is re-read and
edited by hand, so the same (order, date) can appear several times; the row
that comes later in the sheet wins, using the Parquet row index as the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import MONEY, parse_month_first_ntz

RETURN_SHEET_COLUMNS = [
    "entry_date", "order_id", "courier_id", "delivery_issue", "courier", "issue_or_product_details",
    "courier_reason", "customer_reason", "follow_up_date", "fu_status", "on_time", "inventory_updated",
    "received_date", "assigned_to", "remarks",
]

RETURN_TYPES = ["Paid Return", "Non Paid Return", "Partial", "Exchange"]

# Issue-text prefixes and the issue type each one means, tested in this order
# (after the special case "paid return/reverse", which is a Paid Return).
ISSUE_PREFIXES = [
    ("paid return", "Paid Return"),
    ("non paid return", "Non Paid Return"),
    ("partial", "Partial"),
    ("exchange", "Exchange"),
    ("reverse", "Paid Return"),
    ("refund", "Refund"),
    ("cancel", "Cancel"),
    ("delivered", "Delivered"),
    ("items lost", "Items Lost"),
    ("delivery issue", "Delivery Issue"),
]
# Words anywhere in the issue, details or courier reason that mark an exchange, then a partial delivery.
EXCHANGE_WORDS = [
    "exchange", "size change", "product change", "replace", "reverse", "wrong product sent",
    "wrong colour sent", "wrong color sent",
]
PARTIAL_WORDS = ["partial", "returned", "refunded", "partial delivery", "missing items", "get return", "get back"]

# Return reason categories and their keywords, tested in this order; the first hit wins.
REASON_KEYWORDS = [
    ("Size Issue", ["size", "over-size", "over sized", "too tight", "too loose", "too slim", "too short", "too long",
                    "thigh", "sleeve"]),
    ("Quality Issue", ["quality", "fabric", "stitch", "faded", "dirty", "damaged", "gsm", "overpriced", "swing"]),
    ("Color Issue", ["colour", "color"]),
    ("Wrong Product", ["wrong product", "wrong colour", "wrong color"]),
    ("CNR", ["cnr", "call not receive", "unreachable", "not available", "unresponsive", "denied to rec",
             "not in location", "out of location", "not responded"]),
    ("Changed Mind", ["changed mind", "doesn't need", "doesn't want", "will order later", "reorder", "cancel"]),
    ("Fraud", ["fraud", "fake customer"]),
    ("Timing Issue", ["timing", "late", "rider didn't call", "delivery man didn't call", "deliveryman didn't call"]),
]

# Amount written at the start of the details ("1442tk - ...", "589=..."), in brackets ("(1957TK)") or after an arrow ("=> 810TK").
AMOUNT_LEADING = r"(?i)^\s*(\d+)\s*(?:tk|=)"
AMOUNT_BRACKET = r"(?i)\((\d+)\s*tk?\)"
AMOUNT_ARROW = r"(?i)[=>]+\s*(\d+)\s*tk"

SKU_TAIL = r"(?:^|\s)(\d+-\d+-\d+)\s*$"
QTY_TAIL = r"(?i)\s*x(\d+)\s*$"


def _t(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit(""))


def _any_substring(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def issue_type_expr(delivery_issue: Column, order_id_raw: Column, details: Column, courier_reason: Column) -> Column:
    """Canonical issue type by precedence: issue prefix, exchange order id, exchange words, partial words, 'return'."""
    di = F.lower(_t(delivery_issue))
    t = F.lower(F.concat_ws(" ", di, _t(details), _t(courier_reason)))
    expr = F.when(di.startswith("paid return/reverse"), F.lit("Paid Return"))
    for prefix, kind in ISSUE_PREFIXES:
        expr = expr.when(di.startswith(prefix), F.lit(kind))
    expr = expr.when(F.lower(_t(order_id_raw)).startswith("d-"), F.lit("Exchange"))
    expr = expr.when(_any_substring(t, EXCHANGE_WORDS), F.lit("Exchange"))
    expr = expr.when(_any_substring(t, PARTIAL_WORDS), F.lit("Partial"))
    expr = expr.when(di.contains("return"), F.when(di.contains("paid"), F.lit("Paid Return")).otherwise(F.lit("Non Paid Return")))
    return expr.when(di != "", F.lit("Other")).otherwise(F.lit("Unknown"))


def normalise_order_id(raw: Column, keep_digits: int = 10) -> Column:
    """Digits of the written order id; the last ``keep_digits`` when longer; null when there are none."""
    digits = F.regexp_replace(F.coalesce(raw, F.lit("")), r"\D", "")
    n = F.length(digits)
    return F.when(n == 0, F.lit(None)).when(n > keep_digits, F.substring(digits, -keep_digits, keep_digits)).otherwise(digits)


def _sheet_position(sheet: DataFrame) -> DataFrame:
    """Add the sheet row position (file, row index) used to pick the later of two versions."""
    if "_sheet_pos" in sheet.columns:
        return sheet
    return sheet.select(
        "*",
        F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")).alias("_sheet_pos"),
    )


def typed_returns(sheet: DataFrame) -> DataFrame:
    """Every sheet row, trimmed, dated, with its normalised order id, issue type and a reject reason (null if kept)."""
    s = _sheet_position(sheet)

    def txt(c: str) -> Column:
        return F.trim(F.col(c).cast("string"))

    date = parse_month_first_ntz(txt("entry_date"))
    raw = txt("order_id")
    order_id = normalise_order_id(raw)
    details = txt("issue_or_product_details")
    issue = issue_type_expr(txt("delivery_issue"), raw, details, txt("courier_reason"))
    reject = (
        F.when(date.isNull(), F.lit("no date"))
        .when(order_id.isNull(), F.lit("no order id"))
        .when(F.coalesce(details, F.lit("")) == "", F.lit("no details"))
        .when(~issue.isin(*RETURN_TYPES), F.lit("other type"))
    )
    return s.select(
        raw.alias("order_id_raw"),
        order_id.alias("order_id"),
        date.alias("date"),
        issue.alias("issue_type"),
        txt("courier").alias("courier"),
        details.alias("details"),
        txt("courier_reason").alias("courier_reason"),
        txt("customer_reason").alias("customer_reason"),
        txt("delivery_issue").alias("delivery_issue"),
        F.nullif(txt("fu_status"), F.lit("")).alias("follow_up"),
        F.coalesce(F.lower(txt("inventory_updated")).isin("yes", "true", "1"), F.lit(False)).alias("restocked"),
        reject.alias("reject_reason"),
        F.col("_sheet_pos"),
    )


CLASSIFIED_COLUMNS = [
    "order_id_raw", "order_id", "date", "issue_type", "courier", "details", "courier_reason", "customer_reason",
]


def latest_per_return(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (order_id_raw, date): the one latest in the sheet (``max_by`` combines map-side)."""
    payload = F.struct(*[F.col(c) for c in keep if c not in ("order_id_raw", "date")])
    agg = rows.groupBy("order_id_raw", "date").agg(F.max_by(payload, F.col("_sheet_pos")).alias("_p"))
    return agg.select("order_id_raw", "date", *[F.col("_p")[c].alias(c) for c in keep if c not in ("order_id_raw", "date")]).select(*keep)


def classify_returns_split(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept returns, rejected rows with their reason)."""
    typed = typed_returns(sheet)
    kept = latest_per_return(typed.where(F.col("reject_reason").isNull()), CLASSIFIED_COLUMNS + ["delivery_issue", "follow_up", "restocked"])
    rejected = typed.where(F.col("reject_reason").isNotNull()).drop("_sheet_pos")
    return kept, rejected


def classify_returns(sheet: DataFrame) -> DataFrame:
    """Typed return records (one per order and date), without the rejected rows."""
    kept, _ = classify_returns_split(sheet)
    return kept.select(*CLASSIFIED_COLUMNS)


def return_issue_types(sheet: DataFrame) -> DataFrame:
    """The issue type of every distinct (issue text, order id, details, courier reason) in the sheet."""
    base = sheet.select(
        *[_t(F.col(c).cast("string")).alias(a) for c, a in [
            ("delivery_issue", "delivery_issue"), ("order_id", "order_id_raw"),
            ("issue_or_product_details", "details"), ("courier_reason", "courier_reason")]]
    ).distinct()
    return base.withColumn(
        "issue_type", issue_type_expr(F.col("delivery_issue"), F.col("order_id_raw"), F.col("details"), F.col("courier_reason"))
    )


def reason_expr(customer_reason: Column, courier_reason: Column, details: Column, delivery_issue: Column) -> Column:
    """Reason category: first keyword family found in the joined, lower-case text fields."""
    t = F.lower(F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in (customer_reason, courier_reason, details, delivery_issue)]))
    blank = F.trim(t).isin("", "nan", "#ref!")
    expr = F.when(blank, F.lit("Unknown"))
    for category, words in REASON_KEYWORDS:
        expr = expr.when(_any_substring(t, words), F.lit(category))
    return expr.otherwise(F.lit("Other"))


def classify_return_reasons(returns: DataFrame) -> DataFrame:
    """Reason category for each classified return."""
    return returns.select(
        "order_id_raw",
        "date",
        reason_expr(F.col("customer_reason"), F.col("courier_reason"), F.col("details"), F.col("delivery_issue")).alias(
            "return_reason"
        ),
    )


def partial_amount_expr(details: Column) -> Column:
    """Amount kept back by a partial delivery, read from the details text; 0 when none is written."""
    d = F.coalesce(details, F.lit(""))

    def grab(pattern: str) -> Column:
        v = F.regexp_extract(d, pattern, 1)
        return F.when(v != "", v.try_cast(MONEY))

    return F.coalesce(grab(AMOUNT_LEADING), grab(AMOUNT_BRACKET), grab(AMOUNT_ARROW), F.lit(0).cast(MONEY))


def extract_partial_amounts(returns: DataFrame) -> DataFrame:
    return returns.select("order_id_raw", "date", partial_amount_expr(F.col("details")).alias("partial_amount"))


def _strip_amounts(details: Column) -> Column:
    d = F.coalesce(details, F.lit(""))
    d = F.regexp_replace(d, r"(?i)^\s*\d+\s*(?:tk\s*=?|=)\s*(?:-\s*)?(?:[^:;]*:)?\s*", "")
    d = F.regexp_replace(d, r"(?i)\(\s*\d+\s*tk?\s*\)", "")
    return F.regexp_replace(d, r"(?i)[=>]+\s*\d+\s*tk", "")


def item_pieces(details: Column) -> Column:
    """Array of (item_name, qty, sku) structs parsed from the details, short names dropped."""
    pieces = F.split(_strip_amounts(details), ";")

    def parse(p: Column) -> Column:
        t = F.trim(p)
        q = F.regexp_extract(t, QTY_TAIL, 1)
        t1 = F.trim(F.regexp_replace(t, QTY_TAIL, ""))
        sku = F.regexp_extract(t1, SKU_TAIL, 1)
        t2 = F.when(sku != "", F.regexp_replace(t1, SKU_TAIL, "")).otherwise(t1)
        name = F.trim(F.regexp_replace(t2, r"\s+", " "))
        return F.struct(
            name.alias("item_name"),
            F.coalesce(F.when(q != "", q.try_cast("bigint")), F.lit(1).cast("bigint")).alias("qty"),
            F.when(sku != "", sku).alias("sku"),
        )

    return F.filter(F.transform(pieces, parse), lambda s: F.length(s["item_name"]) >= 3)


def extract_return_items(returns: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per item named in each return's details, numbered from 1 in written order."""
    keep = ["order_id_raw", "date"] + (extra or [])
    exploded = returns.select(*keep, F.posexplode(item_pieces(F.col("details"))).alias("_pos", "_it"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        F.col("_it.item_name").alias("item_name"),
        F.col("_it.qty").alias("qty"),
        F.col("_it.sku").alias("sku"),
    )


# Expected-result SQL (DuckDB dialect) over the raw ``return_sheet`` table for ``return_issue_types``.
RETURN_ISSUE_TYPES_SQL = """
WITH base AS (
  SELECT DISTINCT coalesce(trim(delivery_issue), '') AS delivery_issue, coalesce(trim(order_id), '') AS order_id_raw,
         coalesce(trim(issue_or_product_details), '') AS details, coalesce(trim(courier_reason), '') AS courier_reason
  FROM return_sheet
), t AS (
  SELECT *, lower(delivery_issue) AS di, lower(concat_ws(' ', lower(delivery_issue), details, courier_reason)) AS txt FROM base
)
SELECT delivery_issue, order_id_raw, details, courier_reason,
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
    WHEN starts_with(lower(order_id_raw), 'd-') THEN 'Exchange'
    WHEN txt LIKE '%exchange%' OR txt LIKE '%size change%' OR txt LIKE '%product change%' OR txt LIKE '%replace%'
      OR txt LIKE '%reverse%' OR txt LIKE '%wrong product sent%' OR txt LIKE '%wrong colour sent%'
      OR txt LIKE '%wrong color sent%' THEN 'Exchange'
    WHEN txt LIKE '%partial%' OR txt LIKE '%returned%' OR txt LIKE '%refunded%' OR txt LIKE '%missing items%'
      OR txt LIKE '%get return%' OR txt LIKE '%get back%' THEN 'Partial'
    WHEN di LIKE '%return%' THEN CASE WHEN di LIKE '%paid%' THEN 'Paid Return' ELSE 'Non Paid Return' END
    WHEN di <> '' THEN 'Other'
    ELSE 'Unknown'
  END AS issue_type
FROM t
"""
