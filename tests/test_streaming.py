"""Each streaming twin, run over the landed tables, ends equal to its batch job."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storelens.operators import sales as S
from storelens.plans.shop import Shop
from storelens.sources.orders import ORDER_DOC_SCHEMA, latest_order_docs, order_lines_from_docs, read_order_docs
from storelens.streaming import jobs


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def _work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_sales_upsert_equals_batch(spark, sf_small):
    got = jobs.stream_sales_upsert(spark, sf_small, _work())
    want = Shop(spark, sf_small).lines.select(*jobs.LINE_COLUMNS)
    assert _rows(got) == _rows(want)


def test_returns_equals_batch(spark, sf_small):
    got = jobs.stream_returns(spark, sf_small, _work())
    want = Shop(spark, sf_small).returns.select(*jobs.RETURN_COLUMNS)
    assert _rows(got) == _rows(want)


def test_cycles_equal_batch(spark, sf_small):
    got = jobs.stream_cycle_kpis(spark, sf_small, _work())
    want = S.business_cycle_metrics(Shop(spark, sf_small).lines)
    assert _rows(got, want.columns) == _rows(want)


def test_customer_ledger_equals_batch(spark, sf_small):
    got = jobs.stream_customer_ledger(spark, sf_small, _work())
    lines = Shop(spark, sf_small).lines.where(F.col("order_date").isNotNull())
    want = lines.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("orders"),
    )
    assert _rows(got, want.columns) == _rows(want)


def test_velocity_alerts_equal_batch(spark, sf_small):
    got = jobs.stream_velocity_alerts(spark, sf_small, _work())
    want = jobs.velocity_alerts(jobs.sku_days(Shop(spark, sf_small).lines))
    assert _rows(got, want.columns) == _rows(want)


def _land_in_batches(spark, sf_small, parts=3):
    """Copy the order documents into several landed files, in modification order (made-up landing for the test)."""
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="landed-")
    table = pq.read_table(os.path.join(sf_small, "order_docs.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: str(table.column("date_modified")[i].as_py() or ""))
    size = (len(order) + parts - 1) // parts
    for k in range(parts):
        idx = order[k * size:(k + 1) * size]
        pq.write_table(table.take(idx), os.path.join(folder, f"order_docs_{k}.parquet"))
        os.utime(os.path.join(folder, f"order_docs_{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def test_multi_batch_upsert_and_cycles_equal_batch(spark, sf_small):
    landed = _land_in_batches(spark, sf_small)
    lines = Shop(spark, sf_small).lines
    got = jobs.stream_sales_upsert(spark, landed, _work())
    assert _rows(got) == _rows(lines.select(*jobs.LINE_COLUMNS))
    cycles = jobs.stream_cycle_kpis(spark, landed, _work())
    want = S.business_cycle_metrics(lines)
    assert _rows(cycles, want.columns) == _rows(want)


def test_multi_batch_windows_and_ledger_equal_batch(spark, sf_small):
    landed = _land_in_batches(spark, sf_small)
    lines = Shop(spark, sf_small).lines
    alerts = jobs.stream_velocity_alerts(spark, landed, _work(), lateness_days=1000)
    want = jobs.velocity_alerts(jobs.sku_days(lines))
    assert _rows(alerts, want.columns) == _rows(want)
    ledger = jobs.stream_customer_ledger(spark, landed, _work())
    dated = lines.where(F.col("order_date").isNotNull())
    want = dated.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("orders"),
    )
    assert _rows(ledger, want.columns) == _rows(want)


def test_returns_stream_drops_late_rows(spark, sf_small):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from storelens.sources.returns import classify_returns, typed_returns

    raw = spark.read.parquet(os.path.join(sf_small, "return_sheet.parquet"))
    typed = typed_returns(raw).select("_sheet_pos.r", "date").toPandas().set_index("r")["date"]
    table = pq.read_table(os.path.join(sf_small, "return_sheet.parquet"))
    dates = [typed.get(i) for i in range(table.num_rows)]
    known = sorted(d for d in dates if d is not None and d == d)
    cut = known[len(known) // 2]
    first = [i for i, d in enumerate(dates) if d is None or d != d or d <= cut]
    second = [i for i, d in enumerate(dates) if d is not None and d == d and d > cut]
    old = [i for i in first if dates[i] is not None and dates[i] == dates[i] and dates[i] < cut - dt.timedelta(days=30)][:5]
    # Made-up edits: old rows landing again later with another courier.
    late = table.take(old)
    late = late.set_column(late.schema.get_field_index("courier"), "courier", pa.array(["Late Courier"] * len(old)))
    landed, expected = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="expected-")
    pq.write_table(table.take(first), os.path.join(landed, "return_sheet_0.parquet"))
    pq.write_table(pa.concat_tables([table.take(second), late]), os.path.join(landed, "return_sheet_1.parquet"))
    os.utime(os.path.join(landed, "return_sheet_0.parquet"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(landed, "return_sheet_1.parquet"), (1_700_000_001, 1_700_000_001))
    pq.write_table(table.take(first), os.path.join(expected, "return_sheet_0.parquet"))
    pq.write_table(table.take(second), os.path.join(expected, "return_sheet_1.parquet"))
    got = jobs.stream_returns(spark, landed, _work())
    want = classify_returns(spark.read.parquet(expected)).select(*jobs.RETURN_COLUMNS)
    assert len(old) > 0
    assert _rows(got) == _rows(want)
    # Without the lateness cutoff the edited copies would win: the check above is sensitive to them.
    everything = classify_returns(spark.read.parquet(landed)).select(*jobs.RETURN_COLUMNS)
    assert _rows(everything) != _rows(want)


def _land_orders(spark, *batches):
    """Land order documents made up for the test, one file per batch, in order."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for k, docs in enumerate(batches):
        rows = []
        for number, buyer, created, modified, skus in docs:
            items = [{"name": sku, "sku": sku, "quantity": n, "price": 5.0, "total": "5"} for sku, n in skus]
            rows.append({"id": number, "customer_id": buyer, "status": "completed", "date_created": created, "date_modified": modified,
                         "total": "5", "line_items": items, "billing": {}, "coupon_lines": [], "meta_data": []})
        spark.createDataFrame(rows, ORDER_DOC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"order_docs_{k}.parquet"))
    return folder


REVISED = [
    [(1, 5, "2025-01-01T10:00:00", "2025-01-01T10:00:00", [("a", 1), ("b", 2)]), (2, 5, "2025-01-02T10:00:00", "2025-01-02T10:00:00", [("a", 3)]),
     (3, 7, "2025-01-03T10:00:00", "2025-01-05T10:00:00", [("c", 1)]), (4, 8, "2025-01-03T10:00:00", "2025-01-03T10:00:00", [("a", 1)])],
    [(1, 5, "2025-01-01T10:00:00", "2025-01-06T10:00:00", []),  # loses its lines
     (2, 6, "2025-01-02T10:00:00", "2025-01-06T10:00:00", [("a", 3)]),  # changes buyer
     (3, 9, "2025-01-03T10:00:00", "2025-01-04T10:00:00", [("c", 9)]),  # an older version, landed late
     (4, 5, "2025-01-03T10:00:00", "2025-01-07T10:00:00", [("a", 1)])],  # the only order of its buyer moves
]


def test_later_versions_take_back_what_older_ones_said(spark):
    landed = _land_orders(spark, *REVISED)
    lines = order_lines_from_docs(latest_order_docs(read_order_docs(spark, os.path.join(landed, "*.parquet"))))
    got = _rows(jobs.stream_sales_upsert(spark, landed, _work()))
    assert got == _rows(lines.select(*jobs.LINE_COLUMNS)) and [r[0] for r in got] == ["2", "3", "4"]
    want = S.business_cycle_metrics(lines)
    assert _rows(jobs.stream_cycle_kpis(spark, landed, _work()), want.columns) == _rows(want)
    ledger = {r.customer_key: r.orders for r in jobs.stream_customer_ledger(spark, landed, _work()).collect()}
    assert ledger == {"reg_5": 2, "reg_6": 1, "reg_7": 1}


def test_a_batch_writes_only_changed_customers(spark):
    work = _work()
    jobs.stream_customer_ledger(spark, _land_orders(spark, REVISED[0], [(2, 6, "2025-01-02T10:00:00", "2025-01-06T10:00:00", [("a", 3)])]), work)
    assert {r.customer_key for r in spark.read.parquet(f"{work}/ledger/batch=1").collect()} == {"reg_5", "reg_6"}


def test_a_window_appears_once_after_its_end(spark):
    day = lambda d, n: [(100 * d + k, 1, f"2025-03-{d:02}T10:00:00", f"2025-03-{d:02}T10:00:00", [(sku, q)]) for k, (sku, q) in enumerate(
        [("hot", n), *((f"s{i}", 1) for i in range(9))])]
    landed, work = _land_orders(spark, day(1, 50), day(9, 60), day(12, 70)), _work()
    got = jobs.stream_velocity_alerts(spark, landed, work, lateness_days=0, feed_ended=False)
    ends = lambda rows: sorted((r.window_start + dt.timedelta(days=7)).day for r in rows)
    batches = [ends(spark.read.parquet(f"{work}/alerts/batch={k}").collect()) for k in range(3)]
    assert batches == [[], [2, 3, 4, 5, 6, 7, 8], [10, 11, 12]] and ends(got.collect()) == sum(batches, [])
    everything = jobs.stream_velocity_alerts(spark, landed, _work(), lateness_days=0)
    lines = order_lines_from_docs(latest_order_docs(read_order_docs(spark, os.path.join(landed, "*.parquet"))))
    assert _rows(everything) == _rows(jobs.velocity_alerts(jobs.sku_days(lines)))
