"""Segmentation and forecasting checked against NumPy closed forms and brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast as fc


def planted_points(spark, per=60, seed=7):
    rng = np.random.default_rng(seed)
    centres = np.array([[-3.0, 0.0, 0.0], [3.0, 0.0, 0.0], [0.0, 3.0, 3.0], [0.0, -3.0, 3.0]])
    rows, truth = [], {}
    for c, centre in enumerate(centres):
        for i in range(per):
            p = centre + rng.normal(scale=0.3, size=3)
            pid = f"p{c}_{i}"
            rows.append((pid, *map(float, p)))
            truth[pid] = c
    df = spark.createDataFrame(rows, "customer_unique_id string, recency_z double, frequency_z double, monetary_z double")
    return df, truth


def numpy_deterministic_kmeans(x, k, rounds):
    centres = np.array([[np.quantile(x[:, j], (c + 0.5) / k) for j in range(3)] for c in range(k)])
    for _ in range(rounds):
        lab = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
        for c in range(k):
            if (lab == c).any():
                centres[c] = np.round(x[lab == c].mean(0), 9)
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    return np.argmin(d, axis=1), d.min(1)


def brute_silhouette(x, lab):
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def series_df(spark, values, start=dt.date(2017, 1, 2), key="all"):
    rows = [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{fc.KEY} string, date date, revenue double")


def numpy_ridge(values, start):
    n = len(values)
    y = np.array(values, dtype=float)
    smooth = np.array([y[max(0, i - 3): i + 4].mean() for i in range(n)])
    t = np.arange(n, dtype=float)
    dates = [start + dt.timedelta(days=i) for i in range(n)]
    feats = np.column_stack([
        t, np.sin(2 * np.pi * t / 365.25), np.cos(2 * np.pi * t / 365.25), np.sin(2 * np.pi * t / 7),
        np.cos(2 * np.pi * t / 7), np.sin(4 * np.pi * t / 365.25), np.cos(4 * np.pi * t / 365.25),
        [d.month for d in dates], [d.weekday() for d in dates],
    ])
    h = min(max(30, math.floor(0.15 * n)), n - 14)
    train = slice(0, n - h)
    m, s = feats[train].mean(0), feats[train].std(0)
    s[s == 0] = 1.0
    z = (feats[train] - m) / s
    yc = smooth[train] - smooth[train].mean()
    w = np.linalg.solve(z.T @ z + np.eye(9), z.T @ yc)
    pred = smooth[train].mean() + ((feats[n - h:] - m) / s) @ w
    return w, smooth[n - h:], pred, h


def test_ridge_and_backtest_match_closed_form(spark):
    start = dt.date(2017, 1, 2)
    values = [100 + 0.5 * i + 20 * math.sin(2 * math.pi * i / 7) + (i % 5) for i in range(200)]
    f = fc.RevenueForecast(series_df(spark, values, start), horizon=30)
    w, y, p, h = numpy_ridge(values, start)
    coef = f.coefs.where("fit = 'train'").first()
    assert [coef[f"w_{n}"] for n in fc.FEATURES] == pytest.approx(list(w), rel=1e-7, abs=1e-7)
    sc = f.scores.first()
    assert sc.backtest_days == h
    assert sc.mae == pytest.approx(np.mean(np.abs(y - p)), rel=1e-7)
    assert sc.r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-7)
    assert f.forecast.count() == 30


def test_flat_series_gives_zero_band_and_short_baseline_growth(spark):
    f = fc.RevenueForecast(series_df(spark, [100.0] * 200), horizon=30)
    k = f.kpis().first()
    assert k.backtest_days == 30 and k.r2 == 1.0
    assert k.growth_pct == pytest.approx((3000 - 3100) / 3100 * 100)
    band = f.forecast.agg(F.max(F.col("upper") - F.col("lower"))).first()[0]
    assert band == pytest.approx(0.0, abs=1e-9)


def test_short_series_is_rejected_or_flagged(spark):
    with pytest.raises(Exception, match="at least 60"):
        fc.RevenueForecast(series_df(spark, [1.0] * 59), horizon=30)
    keyed = series_df(spark, [1.0] * 59, key="a").unionByName(series_df(spark, [2.0] * 80, key="b"))
    status = {r.series_key: r.status for r in fc.RevenueForecast(keyed, 30, strict=False).series_status().collect()}
    assert status == {"a": "too_short", "b": "ok"}


def test_horizon_must_be_offered(spark):
    with pytest.raises(ValueError):
        fc.check_horizon(45)


@pytest.mark.parametrize("key", ["category_display", "seller_id"])
def test_keyed_forecasts_by_category_and_seller(spark, sf0001, key):
    from marketlens.plans import jobs

    f = jobs._keyed(spark, sf0001, key=key, horizon=30)
    status = f.series_status()
    rows = status.collect()
    assert rows and all(r.status in ("ok", "too_short") for r in rows)
    ok = {r.series_key for r in rows if r.status == "ok"}
    assert all((r.backtest_days is None) == (r.status == "too_short") for r in rows)
    fc_keys = {r.series_key for r in f.forecast.select(fc.KEY).distinct().collect()}
    assert fc_keys == ok
    assert f.forecast.count() == 30 * len(ok)
