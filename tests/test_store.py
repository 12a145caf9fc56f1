import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storelens.functions.parsing import parse_iso_ntz
from storelens.plans.shop import Shop
from storelens.sources import store as ST
from storelens.sources.orders import ingest_order_lines, read_order_docs


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_upsert_into_year_store_equals_full_ingest_and_is_idempotent(spark, sf_small):
    docs = read_order_docs(spark, os.path.join(sf_small, "order_docs.parquet"))
    modified = parse_iso_ntz(F.col("date_modified"))
    cut = F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz")
    old, new = docs.where(modified < cut), docs.where(~(modified < cut) | modified.isNull())
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "sales")
    ST.write_sales(ingest_order_lines(old), path)
    ST.merge_sales_into_store(spark, path, ingest_order_lines(new))
    once = _rows(ST.read_sales(spark, path).select("order_id", "line_no", "item_name", "qty", "order_total", "year"))
    ST.merge_sales_into_store(spark, path, ingest_order_lines(new))
    twice = _rows(ST.read_sales(spark, path).select("order_id", "line_no", "item_name", "qty", "order_total", "year"))
    full = _rows(ingest_order_lines(docs).select("order_id", "line_no", "item_name", "qty", "order_total", "year"))
    assert once == full == twice


def test_read_range_prunes_years_and_covers_whole_end_day(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "sales")
    lines = Shop(spark, sf_small).lines
    ST.write_sales(lines, path)
    got = ST.read_sales_range(spark, path, "2025-03-01", "2025-03-31")
    want = lines.where((F.col("order_date") >= F.lit("2025-03-01").cast("timestamp_ntz"))
                       & (F.col("order_date") < F.lit("2025-04-01").cast("timestamp_ntz")))
    assert got.count() == want.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_star_schema_keys_resolve_to_one_dimension_row(spark, sf_small):
    shop = Shop(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="star-test-")
    fact = ST.export_star_schema(spark, shop.lines, shop.returns, folder)
    assert fact.count() == shop.lines.count()
    for dim, key in (("dim_product", "product_key"), ("dim_customer", "customer_key_sk")):
        d = spark.read.parquet(os.path.join(folder, dim))
        assert d.count() == d.select(key).distinct().count()
        assert fact.join(d, key, "left_anti").count() == 0


def test_dedupe_and_merge_laws(spark, odd_dir):
    from storelens.sources.sheets import dedupe_sales

    shop = Shop(spark, odd_dir)
    once = dedupe_sales(shop.sheet)
    assert once.groupBy("order_item_key").count().where("count > 1").count() == 0
    assert _rows(dedupe_sales(once)) == _rows(once)
    cols = ["order_id_raw", "order_id", "date", "issue_type", "courier", "details"]
    fresh = shop.returns.select(*cols)
    existing = fresh.where(F.col("date") < F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    merged = ST.merge_returns(existing, fresh)
    assert merged.groupBy("order_id_raw", "date").count().where("count > 1").count() == 0
    assert _rows(ST.merge_returns(merged, fresh)) == _rows(merged) == _rows(fresh)


LINE = "order_id string, line_no int, year int"


def test_merge_clears_a_year_that_its_only_order_leaves(spark, tmp_path):
    path = f"{tmp_path}/sales"
    ST.write_sales(spark.createDataFrame([("1", 1, 2024), ("2", 1, 2025), ("3", 1, None)], LINE), path)
    ST.merge_sales_into_store(spark, path, spark.createDataFrame([("1", 1, 2025), ("3", 1, 2023)], LINE))
    assert _rows(ST.read_sales(spark, path)) == [("1", "1", "2025"), ("2", "1", "2025"), ("3", "1", "2023")]


def test_merge_drops_the_lines_of_an_order_that_has_none_any_more(spark, tmp_path):
    path = f"{tmp_path}/sales"
    lines = spark.createDataFrame([("1", 1, 2024), ("2", 1, 2025)], LINE)
    ST.write_sales(lines, path)
    for gone, left in (("1", [("2", "1", "2025")]), ("2", [])):
        ST.merge_sales_into_store(spark, path, lines.limit(0), spark.createDataFrame([(gone,)], "order_id string"))
        assert _rows(ST.read_sales(spark, path)) == left


def test_a_merge_that_fails_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/sales"
    ST.write_sales(spark.createDataFrame([("1", 1, 2024)], LINE), path)
    broken = spark.createDataFrame([("1", 1, 2025)], LINE).withColumn("line_no", F.expr("cast(raise_error('made-up failure') as int)"))
    with pytest.raises(Exception, match="made-up failure"):
        ST.merge_sales_into_store(spark, path, broken)
    assert _rows(ST.read_sales(spark, path)) == [("1", "1", "2024")]


def test_an_empty_store_has_columns(spark, tmp_path):
    lines = spark.createDataFrame([("1", 1, 2024)], LINE)
    ST.write_sales(lines.limit(0), f"{tmp_path}/sales")
    stored = ST.read_sales(spark, f"{tmp_path}/sales")
    assert stored.isEmpty() and stored.dtypes == lines.dtypes


def test_refresh_reads_only_what_has_landed_since(spark, sf_small, tmp_path):
    docs = read_order_docs(spark, os.path.join(sf_small, "order_docs.parquet"))
    modified = parse_iso_ntz(F.col("date_modified")) < F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz")
    landing, path = f"{tmp_path}/order_docs.parquet", f"{tmp_path}/sales"
    columns = ["order_id", "line_no", "status", "item_name", "qty", "order_total", "year"]
    for part in (docs.where(~F.coalesce(modified, F.lit(False))), docs.where(modified)):  # later versions land first
        part.write.mode("append").parquet(landing)
        for _ in range(2):
            ST.refresh_sales(spark, landing, path)
        assert _rows(ST.read_sales(spark, path).select(columns)) == _rows(ingest_order_lines(spark.read.parquet(landing)).select(columns))
    assert spark.read.parquet(f"{path}/versions").select("refresh_no").distinct().count() == 2
