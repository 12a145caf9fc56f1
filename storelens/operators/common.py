"""Small helpers shared by the operators: status scopes, period windows, scalar attachment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

INACTIVE_STATUSES = ("cancelled", "failed", "trash")
STRICT_STATUSES = ("completed", "shipped")


def norm_status(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)), F.lit(""))


def in_scope(status: Column, scope: str) -> Column:
    """``all`` keeps everything; ``active`` drops cancelled, failed and trash; ``strict`` keeps completed and shipped."""
    s = norm_status(status)
    if scope == "all":
        return F.lit(True)
    if scope == "active":
        return ~s.isin(*INACTIVE_STATUSES)
    if scope == "strict":
        return s.isin(*STRICT_STATUSES)
    raise ValueError(f"unknown scope {scope!r}")


def scoped(df: DataFrame, scope: str, status_col: str = "status") -> DataFrame:
    return df if scope == "all" else df.where(in_scope(F.col(status_col), scope))


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def period_windows(as_of, n: int) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """Current ``[as_of - n + 1, as_of]`` and the ``n`` days before it, as inclusive dates."""
    end = as_date(as_of)
    cur_start = end - dt.timedelta(days=n - 1)
    prev_end = cur_start - dt.timedelta(days=1)
    prev_start = prev_end - dt.timedelta(days=n - 1)
    return cur_start, end, prev_start, prev_end


def period_label(day: Column, as_of, n: int) -> Column:
    """'current', 'previous' or null for a date column."""
    cs, ce, ps, pe = period_windows(as_of, n)
    return F.when(day.between(F.lit(cs), F.lit(ce)), F.lit("current")).when(
        day.between(F.lit(ps), F.lit(pe)), F.lit("previous")
    )


def date_range_filter(ts: Column, start, end_inclusive) -> Column:
    """``start 00:00 <= ts < end + 1 day`` on a naive timestamp: a range the Parquet reader can push down."""
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end_inclusive) + dt.timedelta(days=1), dt.time())
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it
    is bounded by construction; the join is an equi-join on a constant key.
    """
    key = "__one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalars.withColumn(key, F.lit(1))), key).drop(key)


def pct_change(cur: Column, prev: Column) -> Column:
    return F.when(prev > 0, F.lit(100.0) * (cur - prev) / prev)


def money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number all rows from 1 in a total order, each range of the order in a task of its own.

    The rows are dealt into consecutive ranges and written once, so that every
    later step sees the same ranges; a range then starts where the ones before
    it end.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    starts, before = [], 0
    for part, rows in sorted(ranged.groupBy("_range").count().collect()):
        starts.append((part, before))
        before += rows
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_range int, _before long"))
    return ranged.join(offsets, "_range").withColumn(name, (inside + F.col("_before")).cast("int")).drop("_range", "_before")
