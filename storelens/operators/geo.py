"""Delivery geography: districts from state codes, readable region labels, zones in addresses.

The district table is a fixed gazetteer of 64 rows, so it is broadcast; the
zone list is the capital's areas, a short array attached to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from storelens.operators.common import money_sum, with_scalars


def district_code(state: Column) -> Column:
    """1–64 from 'BD-13', '13' or '05'; null for anything else."""
    s = F.upper(F.trim(F.coalesce(state, F.lit(""))))
    digits = F.regexp_extract(s, r"^(?:BD-)?(\d+)$", 1)
    code = F.when(digits != "", digits.try_cast("int"))
    return F.when(code.between(1, 64), code)


def resolve_regions(places: DataFrame, districts: DataFrame) -> DataFrame:
    """District code and name and a region label per distinct (city, state)."""
    p = places.select(F.coalesce(F.col("city"), F.lit("")).alias("city"), F.coalesce(F.col("state"), F.lit("")).alias("state")).distinct()
    p = p.withColumn("district_code", district_code(F.col("state")))
    d = districts.select(F.col("code").alias("district_code"), F.col("name").alias("_dname"), "is_capital", "areas")
    j = p.join(d, "district_code", "left")
    collapsed = F.trim(F.regexp_replace(F.col("state"), r"\s+", " "))
    district = F.when(F.col("district_code").isNotNull(), F.col("_dname")).otherwise(F.when(collapsed != "", collapsed))
    city = F.trim(F.col("city"))
    area = at(F.filter(F.coalesce("areas", F.array().cast("array<string>")), lambda a: F.lower(city).contains(F.lower(a))), 1)
    capital = F.coalesce(area, F.when(city != "", city), F.concat(F.col("district"), F.lit(" City")))
    other = F.when((city == "") | (F.lower(city) == F.lower(F.coalesce(F.col("district"), F.lit("")))), F.col("district")).otherwise(
        F.concat_ws(", ", city, F.col("district"))
    )
    j = j.withColumn("district", district)
    label = F.when(F.coalesce(F.col("is_capital"), F.lit(False)), capital).otherwise(other)
    return j.select("city", "state", "district_code", "district", label.alias("region_label"))


def standardize_addresses(addresses: DataFrame, districts: DataFrame) -> DataFrame:
    """Rebuild each address from its distinct parts, with the longest recognised zone and the city at the end."""
    zones = districts.where("is_capital").agg(F.flatten(F.collect_list("areas")).alias("zones"))
    a = addresses.select(
        F.coalesce(F.col("address_1"), F.lit("")).alias("address_1"), F.coalesce(F.col("city"), F.lit("")).alias("city")
    ).distinct()
    j = with_scalars(a, zones)
    z = F.col("zones")
    idx = F.transform(F.sequence(F.lit(1), F.greatest(F.size(z), F.lit(1))), lambda i: i)
    hits = F.filter(
        F.transform(idx, lambda i: F.struct((-F.length(at(z, i))).alias("neg"), i.alias("i"), at(z, i).alias("zone"))),
        lambda s: s["zone"].isNotNull() & F.lower(F.col("address_1")).contains(F.lower(s["zone"])),
    )
    zone = at(F.array_sort(hits), 1)["zone"]
    j = j.withColumn("zone", zone)
    parts = F.filter(F.transform(F.split(F.col("address_1"), "[,;]"), lambda s: F.trim(s)), lambda s: s != "")
    # keep the first of parts equal ignoring case
    lowered = F.transform(parts, lambda s: F.lower(s))
    firsts = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))), lambda i: F.struct(i.alias("i"), at(parts, i).alias("p"))),
        lambda s: s["p"].isNotNull() & (F.array_position(lowered, F.lower(s["p"])) == s["i"]),
    )
    city = F.trim(F.col("city"))
    kept = F.filter(
        F.transform(firsts, lambda s: s["p"]),
        lambda p: (F.lower(p) != F.lower(F.coalesce(F.col("zone"), F.lit("\u0000")))) & (F.lower(p) != F.lower(city)),
    )
    tail = F.array_compact(F.array(F.col("zone"), F.when(city != "", city)))
    return j.select("address_1", "city", "zone", F.array_join(F.concat(kept, tail), ", ").alias("address"))


def district_sales(orders: DataFrame, districts: DataFrame) -> DataFrame:
    """Orders and revenue for every district (zero-filled) and a row for orders without a district."""
    per = orders.groupBy(district_code(F.col("state")).alias("district_code")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("order_total")).alias("revenue")
    )
    d = districts.select(F.col("code").alias("district_code"), F.col("name").alias("district"))
    known = d.join(per, "district_code", "left")
    unknown = per.where(F.col("district_code").isNull()).select("district_code", F.lit(None).cast("string").alias("district"), "orders", "revenue")
    unknown_row = unknown.unionByName(
        unknown.sparkSession.createDataFrame([(None, None, 0, None)], "district_code int, district string, orders bigint, revenue decimal(18,2)")
    ).groupBy("district_code").agg(F.first("district").alias("district"), F.sum("orders").alias("orders"), F.max("revenue").alias("revenue"))
    out = known.unionByName(unknown_row.select("district_code", "district", "orders", "revenue"))
    return out.select(
        "district_code", "district", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"),
    )


def region_hotspots(orders: DataFrame, districts: DataFrame, top: int = 20) -> DataFrame:
    """The delivery areas with most revenue and those with most orders, ties by label: two boards of ``top`` rows at most.

    Orders are added up per written place first, so labels are worked out once
    per place and a busy area is no more than one row per task.
    """
    places = orders.groupBy(F.coalesce("city", F.lit("")).alias("city"), F.coalesce("state", F.lit("")).alias("state")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("order_total")).alias("revenue")
    )
    labelled = places.join(resolve_regions(places, districts), ["city", "state"]).where(F.col("region_label") != "")
    regions = labelled.groupBy("region_label").agg(money_sum(F.col("revenue")).alias("revenue"), F.sum("orders").alias("orders"))

    def board(measure: str) -> DataFrame:
        first = regions.orderBy(F.desc(measure), "region_label").limit(top).withColumn("board", F.lit(measure))
        rank = F.row_number().over(Window.partitionBy("board").orderBy(F.desc(measure), "region_label"))
        return first.select("board", rank.alias("rank"), "region_label", "revenue", "orders")

    return board("revenue").unionByName(board("orders"))


# Expected-result SQL (DuckDB dialect) over the raw ``order_docs`` and ``districts`` tables for ``district_sales``:
# active orders of the latest documents, district code read from the state text, every district zero-filled.
DISTRICT_SALES_SQL = r"""
WITH docs AS (
  SELECT *, try_strptime(regexp_replace(trim(date_modified), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
             ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS modified_at
  FROM order_docs
),
latest AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, date_modified DESC) = 1),
o AS (
  SELECT CASE WHEN regexp_full_match(trim(total), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(total) AS DECIMAL(18,2)) ELSE 0 END AS total,
         upper(trim(coalesce(billing.state, ''))) AS st
  FROM latest
  WHERE len(line_items) > 0 AND coalesce(lower(trim(status)), '') NOT IN ('cancelled', 'failed', 'trash')
),
coded AS (
  SELECT total, CASE WHEN regexp_full_match(st, '(BD-)?\d+') AND CAST(regexp_extract(st, '(\d+)$', 1) AS INTEGER) BETWEEN 1 AND 64
                     THEN CAST(regexp_extract(st, '(\d+)$', 1) AS INTEGER) END AS code
  FROM o
)
SELECT d.code AS district_code, d.name AS district, count(c.code) AS orders, coalesce(sum(c.total), 0) AS revenue
FROM districts d LEFT JOIN coded c ON c.code = d.code GROUP BY d.code, d.name
UNION ALL
SELECT NULL, NULL, count(*), coalesce(sum(total), 0) FROM coded WHERE code IS NULL
"""


# Expected-result SQL (DuckDB dialect) for ``resolve_regions``: distinct (city, state) of the latest orders' lines.
RESOLVE_REGIONS_SQL = r"""
WITH docs AS (
  SELECT *, try_strptime(regexp_replace(trim(date_modified), '\s*(Z|[+-]\d{2}:?\d{2})$', ''),
             ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M']) AS modified_at
  FROM order_docs
),
latest AS (SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, date_modified DESC) = 1),
p AS (
  SELECT DISTINCT coalesce(nullif(trim(billing.city), ''), '') AS city, coalesce(nullif(trim(billing.state), ''), '') AS state
  FROM latest WHERE len(line_items) > 0
),
c AS (
  SELECT *, CASE WHEN regexp_full_match(upper(trim(state)), '(BD-)?\d+')
                  AND CAST(regexp_extract(upper(trim(state)), '(\d+)$', 1) AS INTEGER) BETWEEN 1 AND 64
                 THEN CAST(regexp_extract(upper(trim(state)), '(\d+)$', 1) AS INTEGER) END AS code
  FROM p
),
k AS (
  SELECT c.city, c.state, c.code, d.is_capital, d.areas,
         CASE WHEN c.code IS NOT NULL THEN d.name ELSE nullif(trim(regexp_replace(c.state, '\s+', ' ', 'g')), '') END AS district
  FROM c LEFT JOIN districts d ON d.code = c.code
)
SELECT city, state, code AS district_code, district,
  CASE WHEN coalesce(is_capital, false) THEN
         coalesce(list_filter(coalesce(areas, []), lambda a: contains(lower(trim(city)), lower(a)))[1],
                  nullif(trim(city), ''), district || ' City')
       WHEN trim(city) = '' OR lower(trim(city)) = lower(coalesce(district, '')) THEN district
       ELSE concat_ws(', ', trim(city), district) END AS region_label
FROM k
"""


# Expected-result SQL (DuckDB dialect) for ``standardize_addresses`` over all order documents' billing addresses.
STANDARDIZE_ADDRESSES_SQL = r"""
WITH zl AS (SELECT flatten(list(areas)) AS z FROM districts WHERE is_capital),
zones AS (SELECT unnest(z) AS zone, generate_subscripts(z, 1) AS pos FROM zl),
a AS (SELECT DISTINCT coalesce(billing.address_1, '') AS address_1, coalesce(billing.city, '') AS city FROM order_docs),
hits AS (
  SELECT a.address_1, a.city, arg_min(zones.zone, (-length(zones.zone)) * 100000 + zones.pos) AS zone
  FROM a JOIN zones ON contains(lower(a.address_1), lower(zones.zone))
  GROUP BY a.address_1, a.city
),
parts AS (
  SELECT a.address_1, a.city, h.zone,
    list_filter(list_transform(string_split_regex(a.address_1, '[,;]'), lambda x: trim(x)), lambda x: x <> '') AS p
  FROM a LEFT JOIN hits h ON h.address_1 = a.address_1 AND h.city = a.city
),
firsts AS (
  SELECT *, list_filter(p, lambda x, i: list_position(list_transform(p, lambda y: lower(y)), lower(x)) = i) AS f FROM parts
)
SELECT address_1, city, zone,
  array_to_string(
    list_concat(
      list_filter(f, lambda x: lower(x) <> lower(coalesce(zone, chr(0))) AND lower(x) <> lower(trim(city))),
      CASE WHEN zone IS NULL THEN [] ELSE [zone] END,
      CASE WHEN trim(city) = '' THEN [] ELSE [trim(city)] END),
    ', ') AS address
FROM firsts
"""
