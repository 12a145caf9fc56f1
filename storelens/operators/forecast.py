"""Demand forecasting over many daily series at once, one series per master product.

Series are zero-filled daily unit counts. Features, the blended-rate demand
forecast, the naive and Croston forecasts are native Spark expressions;
fitted models (ridge regression, Holt-Winters, seasonal ARIMA) and the model
router run per series in ``groupBy().applyInPandas`` with NumPy, so each task
holds one product's calendar-bounded history and the series run in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arrays import at
from storelens.functions.catalog import add_master
from storelens.operators.common import with_scalars

HORIZON = 7
FEATURES = ["day_of_week", "month", "is_weekend", "lag_1", "lag_7", "lag_14", "mean_7", "std_7"]


def daily_series(lines: DataFrame) -> DataFrame:
    """(master_name, day, value): units per day, zero-filled from each series' first sale to the last order day."""
    sl = add_master(lines.where(F.col("order_date").isNotNull()), "item_name").select(
        "master_name", F.to_date("order_date").alias("day"), "qty"
    )
    daily = sl.groupBy("master_name", "day").agg(F.sum("qty").cast("double").alias("value"))
    last = sl.agg(F.max("day").alias("_last"))
    firsts = daily.groupBy("master_name").agg(F.min("day").alias("_first"))
    spine = with_scalars(firsts, last).select("master_name", F.explode(F.sequence("_first", "_last")).alias("day"))
    return spine.join(daily, ["master_name", "day"], "left").select(
        "master_name", "day", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def series_features(series: DataFrame) -> DataFrame:
    """Calendar, lag and trailing-window features; a feature without enough earlier days is 0."""
    w = Window.partitionBy("master_name").orderBy("day")
    prev7 = w.rowsBetween(-7, -1)
    n7 = F.count("value").over(prev7)

    def lag(k: int) -> Column:
        return F.coalesce(F.lag("value", k).over(w), F.lit(0.0))

    return series.select(
        "master_name", "day", "value",
        ((F.dayofweek("day") + 5) % 7).cast("int").alias("day_of_week"),
        F.month("day").cast("int").alias("month"),
        F.dayofweek("day").isin(1, 7).cast("int").alias("is_weekend"),
        lag(1).alias("lag_1"), lag(7).alias("lag_7"), lag(14).alias("lag_14"),
        F.when(n7 == 7, F.avg("value").over(prev7)).otherwise(F.lit(0.0)).alias("mean_7"),
        F.when(n7 == 7, F.coalesce(F.stddev_samp("value").over(prev7), F.lit(0.0))).otherwise(F.lit(0.0)).alias("std_7"),
    )


def demand_forecast(lines: DataFrame, horizon: int = 7, top_n: int = 12) -> DataFrame:
    """Next-period demand from blended 7- and 28-day rates, a safety buffer and a trend label; top n."""
    sl = lines.where(F.col("order_date").isNotNull()).select(
        F.trim("item_name").alias("item_name"), F.to_date("order_date").alias("day"), "qty", "item_revenue"
    ).where(F.col("item_name") != "")
    bounds = sl.agg(F.max("day").alias("_latest"), F.min("day").alias("_first"))
    j = with_scalars(sl, bounds).where(F.col("day") >= F.date_sub("_latest", 27))
    in7 = F.col("day") >= F.date_sub("_latest", 6)
    per = j.groupBy("item_name", "_latest", "_first").agg(
        F.coalesce(F.sum(F.when(in7, F.col("qty"))), F.lit(0)).alias("u7"),
        F.sum("qty").alias("u28"),
        F.sum("item_revenue").alias("rev28"),
    )
    d7 = F.least(F.lit(7), F.datediff("_latest", F.greatest(F.date_sub("_latest", 6), F.col("_first"))) + 1)
    d28 = F.least(F.lit(28), F.datediff("_latest", F.greatest(F.date_sub("_latest", 27), F.col("_first"))) + 1)
    r7 = F.col("u7") / d7
    r28 = F.col("u28") / d28
    out = per.select("item_name", r7.alias("r7"), r28.alias("r28"), (F.col("rev28").cast("double") / d28).alias("revenue_28"))
    daily = 0.65 * F.col("r7") + 0.35 * F.col("r28")
    out = out.withColumn("daily", daily).withColumn("forecast_units", F.greatest(F.col("daily") * horizon, F.lit(0.0)))
    ratio = (
        F.when(F.col("r28") > 0, F.col("r7") / F.col("r28"))
        .when(F.col("r7") > 0, F.lit(1.5))
        .otherwise(F.lit(1.0))
    )
    out = out.withColumn("ratio", ratio)
    label = F.when(F.col("ratio") >= 1.2, F.lit("High Demand")).when(F.col("ratio") <= 0.8, F.lit("Cooling")).otherwise(F.lit("Steady"))
    order = [F.col("forecast_units").desc(), F.col("revenue_28").desc(), F.col("item_name").asc()]
    return out.select(
        "item_name", "r7", "r28", "daily", "forecast_units", F.ceil(1.25 * F.col("forecast_units")).cast("bigint").alias("buffer"),
        "ratio", label.alias("label"), "revenue_28",
    ).orderBy(*order).limit(top_n)


def _steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def _series_arrays(series: DataFrame) -> DataFrame:
    return series.groupBy("master_name").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("_s")).select(
        "master_name", F.transform("_s", lambda s: s["value"]).alias("v")
    )


def forecast_naive(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    last = series.groupBy("master_name").agg(F.max_by("value", "day").alias("_v"))
    return last.select("master_name", _steps(horizon), F.greatest(F.col("_v"), F.lit(0.0)).alias("forecast"))


def forecast_croston(series: DataFrame, alpha: float = 0.15, beta: float = 0.15, variant: str = "sba",
                     horizon: int = HORIZON) -> DataFrame:
    """Croston's intermittent-demand forecast per series (SBA bias correction by default)."""
    arr = _series_arrays(series)
    v = F.col("v")
    first = F.array_position(F.transform(v, lambda x: x > 0), True)
    i = first - 1
    # State [a, p, q]: smoothed size, smoothed interval, periods since the last demand.
    init = F.array(
        at(v, F.greatest(first, F.lit(1)).cast("int")).cast("double"),
        F.greatest(F.lit(1.0), (i + 1).cast("double")),
        F.lit(1.0),
    )
    a_, b_ = F.lit(alpha), F.lit(beta)

    def step(s: Column, d: Column) -> Column:
        a, p, q = at(s, 1), at(s, 2), at(s, 3)
        return F.when(d > 0, F.array(a_ * d + (1 - a_) * a, b_ * q + (1 - b_) * p, F.lit(1.0))).otherwise(
            F.array(a, p, q + 1)
        )

    final = F.aggregate(v, init, step)
    f = at(final, 1) / at(final, 2)
    if variant == "sba":
        f = (1 - beta / 2) * f
    elif variant != "classic":
        raise ValueError(f"unknown variant {variant!r}")
    value = F.when(first == 0, F.lit(0.0)).otherwise(F.greatest(f, F.lit(0.0)))
    return arr.select("master_name", _steps(horizon), value.alias("forecast"))


# ---- per-series models (NumPy), run inside applyInPandas -------------------------------------------

def _feature_row(values: list[float], day: pd.Timestamp) -> list[float]:
    """Features of the next day given all earlier values, as series_features defines them."""
    n = len(values)
    dow = day.dayofweek
    def lag(k: int) -> float:
        return values[n - k] if n >= k else 0.0

    if n >= 7:
        prev = np.asarray(values[n - 7:], dtype=float)
        mean7, std7 = float(prev.mean()), float(prev.std(ddof=1))
    else:
        mean7, std7 = 0.0, 0.0
    return [float(dow), float(day.month), float(dow >= 5), lag(1), lag(7), lag(14), mean7, std7]


def ridge_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Ridge regression with an unpenalised intercept (closed form on centred data)."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    coef = np.linalg.solve(xc.T @ xc + penalty * np.eye(x.shape[1]), xc.T @ yc)
    return float(ym - xm @ coef), coef


def ridge_forecast(days: pd.Series, values: np.ndarray, horizon: int, penalty: float = 1.0) -> np.ndarray:
    vals = list(map(float, values))
    d = pd.to_datetime(days).reset_index(drop=True)
    x = np.array([_feature_row(vals[:t], d[t]) for t in range(len(vals))])
    intercept, coef = ridge_fit(x, np.asarray(vals), penalty)
    out = []
    last = d.iloc[-1]
    for h in range(1, horizon + 1):
        f = max(0.0, intercept + float(np.asarray(_feature_row(vals, last + pd.Timedelta(days=h))) @ coef))
        vals.append(f)
        out.append(f)
    return np.asarray(out)


def _hw_run(y: np.ndarray, a: float, b: float, g: float, m: int = 7) -> tuple[float, float, np.ndarray, float]:
    level = y[:m].mean()
    trend = (y[m:2 * m].mean() - y[:m].mean()) / m
    season = list(y[:m] - level)
    sse = 0.0
    for t in range(len(y)):
        s = season[t % m]
        pred = level + trend + s
        sse += (y[t] - pred) ** 2
        new_level = a * (y[t] - s) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[t % m] = g * (y[t] - new_level) + (1 - g) * s
        level = new_level
    return level, trend, np.asarray(season), sse


def holt_winters_forecast(values: np.ndarray, horizon: int, m: int = 7) -> np.ndarray:
    """Additive trend, additive season; smoothing weights chosen on a fixed grid by in-sample error."""
    y = np.asarray(values, dtype=float)
    grid = (0.1, 0.3, 0.5, 0.8)
    best = None
    for a in grid:
        for b in (0.01, 0.1, 0.3):
            for g in (0.05, 0.2, 0.5):
                res = _hw_run(y, a, b, g, m)
                if best is None or res[3] < best[0][3]:
                    best = (res, (a, b, g))
    level, trend, season, _ = best[0]
    n = len(y)
    return np.maximum(0.0, np.array([level + h * trend + season[(n + h - 1) % m] for h in range(1, horizon + 1)]))


def sarima_forecast(values: np.ndarray, horizon: int, m: int = 7) -> np.ndarray:
    """SARIMA(1,1,1)(1,1,0)_m by conditional least squares (Hannan–Rissanen two-stage regression)."""
    y = np.asarray(values, dtype=float)
    w = np.diff(y)
    w = w[m:] - w[:-m]
    n = len(w)
    if n < 3 * m:
        raise ValueError(f"a seasonal model needs {3 * m} differenced days, not {n}")
    p = min(2 * m, n // 3)
    xa = np.column_stack([w[p - k - 1:n - k - 1] for k in range(p)])
    ya = w[p:]
    phi_long = np.linalg.lstsq(xa, ya, rcond=None)[0]
    e = np.zeros(n)
    e[p:] = ya - xa @ phi_long
    start = max(p, m + 1) + 1
    rows = range(start, n)
    x = np.array([[w[t - 1], w[t - m], w[t - m - 1], e[t - 1]] for t in rows])
    target = np.array([w[t] for t in rows])
    coef = np.linalg.lstsq(x, target, rcond=None)[0] if len(target) > 4 else np.zeros(4)
    wf, ef = list(w), list(e)
    for _ in range(horizon):
        t = len(wf)
        wf.append(coef[0] * wf[t - 1] + coef[1] * wf[t - m] + coef[2] * wf[t - m - 1] + coef[3] * ef[t - 1])
        ef.append(0.0)
    # Undo the seasonal and the ordinary difference.
    d1 = list(np.diff(y))
    for k in range(horizon):
        d1.append(wf[n + k] + d1[len(d1) - m])
    levels = [y[-1]]
    for k in range(horizon):
        levels.append(levels[-1] + d1[len(y) - 1 + k])
    return np.maximum(0.0, np.asarray(levels[1:]))


def croston_value(values: np.ndarray, alpha: float = 0.15, beta: float = 0.15, sba: bool = True) -> float:
    nz = np.flatnonzero(np.asarray(values) > 0)
    if len(nz) == 0:
        return 0.0
    i = int(nz[0])
    a, p, q = float(values[i]), float(max(1, i + 1)), 1.0
    for d in values:
        if d > 0:
            a = alpha * d + (1 - alpha) * a
            p = beta * q + (1 - beta) * p
            q = 1.0
        else:
            q += 1.0
    f = a / p
    return max(0.0, (1 - beta / 2) * f if sba else f)


MODEL_RANK = ["sarima", "holt_winters", "ridge", "croston", "naive"]


def _model_forecast(model: str, days: pd.Series, values: np.ndarray, horizon: int) -> np.ndarray:
    if model == "naive":
        return np.full(horizon, max(0.0, float(values[-1])))
    if model == "croston":
        return np.full(horizon, croston_value(values))
    if model == "ridge":
        return ridge_forecast(days, values, horizon)
    if model == "holt_winters":
        return holt_winters_forecast(values, horizon)
    if model == "sarima":
        return sarima_forecast(values, horizon)
    raise ValueError(model)


def eligible_models(n: int, intermittent: bool) -> list[str]:
    models = ["naive"]
    if intermittent:
        models.append("croston")
    if n >= 10:
        models.append("ridge")
    if n >= 14 and not intermittent:
        models.append("holt_winters")
    if n >= 30 and not intermittent:
        models.append("sarima")
    return models


def _per_series(fn, schema: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        return fn(str(pdf["master_name"].iloc[0]), pdf["day"], pdf["value"].to_numpy(dtype=float))

    return run, schema


def _forecast_rows(name: str, values: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"master_name": name, "step": np.arange(1, len(values) + 1, dtype=np.int32), "forecast": values})


FORECAST_SCHEMA = "master_name string, step int, forecast double"


def forecast_ridge(series: DataFrame, horizon: int = HORIZON, min_days: int = 10) -> DataFrame:
    def fn(name, days, values):
        if len(values) < min_days:
            return _forecast_rows(name, np.zeros(0))
        return _forecast_rows(name, ridge_forecast(days, values, horizon))

    run, schema = _per_series(fn, FORECAST_SCHEMA)
    return series.groupBy("master_name").applyInPandas(run, schema)


def forecast_holt_winters(series: DataFrame, horizon: int = HORIZON, min_days: int = 14) -> DataFrame:
    def fn(name, days, values):
        if len(values) < min_days:
            return _forecast_rows(name, np.zeros(0))
        return _forecast_rows(name, holt_winters_forecast(values, horizon))

    run, schema = _per_series(fn, FORECAST_SCHEMA)
    return series.groupBy("master_name").applyInPandas(run, schema)


def forecast_sarima(series: DataFrame, horizon: int = HORIZON, min_days: int = 30) -> DataFrame:
    def fn(name, days, values):
        if len(values) < min_days:
            return _forecast_rows(name, np.zeros(0))
        return _forecast_rows(name, sarima_forecast(values, horizon))

    run, schema = _per_series(fn, FORECAST_SCHEMA)
    return series.groupBy("master_name").applyInPandas(run, schema)


def forecast_with(series: DataFrame, models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each series with its own model from ``models`` (master_name, winner, ...), over its whole history."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        values = pdf["value"].to_numpy(dtype=float)
        return _forecast_rows(str(pdf["master_name"].iloc[0]), _model_forecast(pdf["winner"].iloc[0], pdf["day"], values, horizon))

    return series.join(models.select("master_name", "winner"), "master_name").groupBy("master_name").applyInPandas(run, FORECAST_SCHEMA)


BEST_SCHEMA = (
    "master_name string, points int, intermittent boolean, holdout int, models array<string>, "
    "maes array<double>, winner string, winner_mae double"
)


def forecast_best(series: DataFrame, min_points: int = 10) -> DataFrame:
    """Per series: eligible models by length and intermittency, holdout MAE of each, and the winner.

    Every day of a series counts; series with fewer than ``min_points`` days are skipped.
    """

    def fn(name, days, values):
        n = len(values)
        if n < min_points:
            return pd.DataFrame(columns=["master_name", "points", "intermittent", "holdout", "models", "maes", "winner", "winner_mae"])
        intermittent = bool((values == 0).mean() > 0.3)
        hold = 7 if n > 21 else 3
        train, test = values[:-hold], values[-hold:]
        tdays = days.iloc[:-hold]
        models = eligible_models(len(train), intermittent)
        maes = []
        for mname in models:
            try:
                f = _model_forecast(mname, tdays, train, hold)
                maes.append(float(np.mean(np.abs(f - test))))
            except (np.linalg.LinAlgError, ValueError, IndexError):
                maes.append(math.inf)
        best = min(range(len(models)), key=lambda k: (maes[k], MODEL_RANK.index(models[k])))
        return pd.DataFrame(
            {"master_name": [name], "points": [n], "intermittent": [intermittent], "holdout": [hold], "models": [models],
             "maes": [maes], "winner": [models[best]], "winner_mae": [maes[best]]}
        )

    run, schema = _per_series(fn, BEST_SCHEMA)
    return series.groupBy("master_name").applyInPandas(run, schema)
