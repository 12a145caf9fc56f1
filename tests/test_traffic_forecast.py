import datetime as dt

import numpy as np

from storelens.operators import forecast as FC
from storelens.operators import traffic as T

EV = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def test_sessions_and_funnel(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    def m(k):
        return t0 + dt.timedelta(minutes=k)

    rows = [
        (1, m(0), 1, "view", 0.0, '{"k": 5}'), (2, m(5), 1, "click", 0.0, '{"k": 9}'), (3, m(6), 1, "purchase", 1.0, None),
        (4, m(100), 1, "view", 0.0, '{"k": 7}'),
        (5, m(0), 2, "click", 0.0, None), (6, m(1), 2, "view", 0.0, None),
        (6, m(1), 2, "view", 0.0, None),  # an exact repeat counts once
        (7, None, 3, "view", 0.0, None),
    ]
    ev = spark.createDataFrame(rows, EV)
    conv = {r["channel"]: r for r in T.channel_conversion(ev, 30).collect()}
    assert conv["5"]["sessions"] == 1 and conv["5"]["orders"] == 1 and conv["7"]["bounce_pct"] == 100.0
    assert conv["unknown"]["sessions"] == 1
    funnel = {r["stage"]: r["sessions"] for r in T.conversion_funnel(ev, 30).collect()}
    assert funnel == {"view": 3, "click": 1, "purchase": 1}
    nr = T.new_returning_sessions(ev, 30).first()
    assert (nr["new_sessions"], nr["returning_sessions"]) == (2, 1)


def test_funnel_takes_the_first_later_event_of_each_stage(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    users = [["purchase", "click", "view"], ["view", "purchase", "click"], ["click", "view", "click", "view", "purchase"], ["view", "click", "purchase"]]
    # The last user's events all fall on one instant and are ordered by their ids.
    rows = [(10 * u + k, t0 + dt.timedelta(minutes=k * (u < 3)), u, kind, 0.0, None) for u, kinds in enumerate(users) for k, kind in enumerate(kinds)]
    funnel = T.conversion_funnel(spark.createDataFrame(rows, EV)).collect()
    assert sorted((r.stage_no, r.sessions, r.share_pct) for r in funnel) == [(1, 4, 100.0), (2, 3, 75.0), (3, 2, 50.0)]


def test_croston_native_matches_numpy(spark):
    vals = [0, 0, 3, 0, 0, 2, 0, 5, 0, 0, 0, 1]
    start = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("p", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)],
                               "master_name string, day date, value double")
    got = FC.forecast_croston(df).where("step = 1").first()["forecast"]
    assert abs(got - FC.croston_value(np.asarray(vals, dtype=float))) < 1e-9
    zero = spark.createDataFrame([("z", start, 0.0)], "master_name string, day date, value double")
    assert FC.forecast_croston(zero).first()["forecast"] == 0.0


def test_ridge_recovers_a_linear_weekly_pattern():
    days = __import__("pandas").Series(__import__("pandas").date_range("2024-01-01", periods=70, freq="D"))
    values = np.array([10.0 + 5.0 * (d.dayofweek >= 5) for d in days])
    f = FC.ridge_forecast(days, values, 7)
    assert f.shape == (7,) and (f >= 0).all()
    assert abs(f.mean() - values[-7:].mean()) < 1.5


def test_series_features_zero_fill(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), "A - M", 2), ("a", dt.datetime(2024, 1, 4), "A - M", 1),
         ("b", dt.datetime(2024, 1, 10), "B - L", 3)],
        "order_id string, order_date timestamp_ntz, item_name string, qty bigint",
    )
    feats = FC.series_features(FC.daily_series(df))
    rows = {(r["master_name"], r["day"]): r for r in feats.collect()}
    assert len([k for k in rows if k[0] == "A"]) == 10
    assert rows[("A", dt.date(2024, 1, 2))]["value"] == 0.0 and rows[("A", dt.date(2024, 1, 2))]["lag_1"] == 2.0
    assert rows[("A", dt.date(2024, 1, 8))]["mean_7"] == 3.0 / 7


def test_session_numbers_do_not_depend_on_bucket_size(spark, sf_small):
    import os

    ev = spark.read.parquet(os.path.join(sf_small, "events.parquet"))
    key = ["event_id", "user_id", "session_no"]
    fine = sorted(map(tuple, T.sessionize(ev, 30, bucket_minutes=7).select(*key).collect()))
    coarse = sorted(map(tuple, T.sessionize(ev, 30, bucket_minutes=60 * 24 * 365).select(*key).collect()))
    assert fine == coarse


def _seasonal_series(n=84, seed=1):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    weekly = np.array([0, 1, 2, 1, 0, 6, 7])[t % 7]
    return 20.0 + 0.05 * t + weekly + rng.normal(0, 0.3, n)


def test_holt_winters_and_sarima_hold_out_accuracy():
    y = _seasonal_series()
    train, test = y[:-7], y[-7:]
    naive_mae = np.abs(train[-1] - test).mean()
    for f in (FC.holt_winters_forecast(train, 7), FC.sarima_forecast(train, 7)):
        mae = np.abs(f - test).mean()
        assert mae < 1.0 and mae < naive_mae


def test_forecast_best_prefers_a_seasonal_model(spark):
    import pandas as pd

    y = _seasonal_series()
    days = pd.date_range("2025-01-01", periods=len(y), freq="D")
    df = spark.createDataFrame([("p", d.date(), float(v)) for d, v in zip(days, y)], "master_name string, day date, value double")
    row = FC.forecast_best(df).first()
    assert row["winner"] in ("holt_winters", "sarima", "ridge")
    assert row["winner_mae"] <= dict(zip(row["models"], row["maes"]))["naive"]
