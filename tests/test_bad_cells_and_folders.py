"""Cells that hold an over-long number, and tables stored as folders of part files."""

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import forecast, geo
from storelens.sources import returns, store
from storelens.streaming.jobs import order_doc_stream

LONG = "12345678901234567890123"


def test_long_state_is_no_district(spark):
    codes = spark.createDataFrame([("13",), ("BD-05",), (LONG,), (None,)], "state string").select(geo.district_code(F.col("state")).alias("c"))
    assert [r.c for r in codes.collect()] == [13, 5, None, None]


def test_long_amounts_and_quantities_do_not_end_the_job(spark):
    df = spark.createDataFrame([(f"{LONG}tk - Shirt",), (f"Shirt - Red x{LONG}",), ("589=Shirt",)], "details string")
    rows = df.select(returns.partial_amount_expr(F.col("details")).alias("amount"), returns.item_pieces(F.col("details")).alias("items")).collect()
    assert [float(r.amount) for r in rows] == [0, 0, 589]
    assert rows[1]["items"][0].qty == 1


def test_every_day_of_a_long_history_counts(spark):
    start = dt.date(2020, 1, 1)
    days = [("Shirt", start + dt.timedelta(days=k), float(k % 7)) for k in range(5 * 365)]
    df = spark.createDataFrame(days, "master_name string, day date, value double")
    assert forecast.forecast_best(df).first().points == 5 * 365


def test_streams_read_a_folder_of_part_files(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/order_docs.parquet")
    docs.repartition(3).write.parquet(f"{tmp_path}/order_docs.parquet")
    query = (order_doc_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("folder_docs")
             .option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_docs").count() == docs.count()


def test_an_empty_batch_leaves_the_store_alone(spark, tmp_path):
    lines = spark.createDataFrame([("1", 1, 2024)], "order_id string, line_no int, year int")
    path = f"{tmp_path}/sales"
    store.write_sales(lines, path)
    store.merge_sales_into_store(spark, path, lines.limit(0))
    assert store.read_sales(spark, path).count() == 1
