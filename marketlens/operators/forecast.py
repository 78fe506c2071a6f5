"""Daily revenue forecasting with a seasonal ridge regression.

Every step is keyed by ``series_key``, so one job fits one series (the whole
marketplace) or thousands (per state, category or seller) alike:

* the gap-free daily series comes from a grouped sum (the only step whose
  work grows with the data) and ``sequence`` over each key's date span;
* after that a key holds one row per calendar day, so per-key windows (the
  centred seven-day mean, series length, feature moments) are bounded by
  the calendar, not by the data volume;
* the ridge fit is solved from per-(key, fit) sufficient statistics (feature
  means, deviations and the 9 x 9 cross-product matrix), which are grouped
  aggregates; only the tiny 9 x 9 solve runs in Python, one row per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.store import reliable_checkpoint

KEY = "series_key"
FEATURES = ["t", "sin_year", "cos_year", "sin_week", "cos_week", "sin_half", "cos_half", "month", "weekday"]
ALPHA = 1.0
MIN_DAYS = 60
HORIZONS = (30, 60, 90)


# ---------------------------------------------------------------- series

def keyed_daily_values(rows: DataFrame, key: Column | str | None, value: str, date: str = "order_date") -> DataFrame:
    """(series_key, date, value) rows summed per key and day; NULL keys dropped."""
    k = F.lit("all") if key is None else (F.col(key) if isinstance(key, str) else key)
    return (
        rows.select(k.cast("string").alias(KEY), F.col(date).alias("date"), F.col(value).alias("_v"))
        .where(F.col(KEY).isNotNull() & F.col("date").isNotNull())
        .groupBy(KEY, "date")
        .agg(F.sum("_v").cast("double").alias("revenue"))
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Gap-free series per key from its first to last day, missing days 0.

    ``t`` counts days from the key's first day. A key's days are bounded by
    the calendar (not by data volume), so each key's daily values are gathered
    into one map and the full day range is generated from it, which takes one
    shuffle on the key instead of a generated range joined back to the data.
    """
    per_key = daily.groupBy(KEY).agg(
        F.min("date").alias("_d0"),
        F.max("date").alias("_d1"),
        F.map_from_entries(F.collect_list(F.struct("date", "revenue"))).alias("_by_day"),
    )
    days = per_key.select(KEY, "_by_day", F.posexplode(F.sequence("_d0", "_d1")).alias("t", "date"))
    return days.select(
        KEY,
        "date",
        F.col("t").cast("int").alias("t"),
        F.coalesce(F.element_at("_by_day", F.col("date")), F.lit(0.0)).alias("revenue"),
    )


def smoothed(series: DataFrame, half_width: int = 3, centred: bool = True) -> DataFrame:
    """Centred mean over days ``date - 3 .. date + 3`` that exist in the series.

    ``centred=False`` uses the trailing window ``date - 6 .. date`` instead,
    which does not look ahead into the holdout days.

    The series is gap-free, so that is a window of rows; at both ends it
    shrinks to the days that exist. The window is partitioned by series key,
    and a key holds one row per calendar day, so no partition outgrows the
    calendar.
    """
    lo, hi = (-half_width, half_width) if centred else (-2 * half_width, 0)
    w = Window.partitionBy(KEY).orderBy("date").rowsBetween(lo, hi)
    return series.select(KEY, "date", "t", "revenue", F.avg("revenue").over(w).alias("revenue_smooth"))


def seasonal_columns(t: Column, date: Column) -> dict[str, Column]:
    """The nine regressors of a day with index ``t``."""
    tt = t.cast("double")
    year = 2 * math.pi * tt / 365.25
    week = 2 * math.pi * tt / 7.0
    half = 4 * math.pi * tt / 365.25
    return {
        "t": tt,
        "sin_year": F.sin(year),
        "cos_year": F.cos(year),
        "sin_week": F.sin(week),
        "cos_week": F.cos(week),
        "sin_half": F.sin(half),
        "cos_half": F.cos(half),
        "month": F.month(date).cast("double"),
        "weekday": F.weekday(date).cast("double"),
    }


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(seasonal_columns(F.col("t"), F.col("date")))


def holdout(series: DataFrame, strict: bool = True) -> DataFrame:
    """Adds ``n`` (series length), ``holdout_days`` and ``is_holdout``.

    h = min(max(30, floor(0.15 n)), n - 14); the last h days are the holdout.
    With ``strict`` a series shorter than 60 days fails the job with a clear
    error when it runs, an empty one at once; otherwise such a series gets NULL holdout columns.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY)).cast("int")
    h = F.least(F.greatest(F.lit(30), F.floor(0.15 * F.col("n")).cast("int")), F.col("n") - 14)
    short = F.col("n") < MIN_DAYS
    if strict:
        if series.isEmpty():
            raise ValueError(f"the revenue series is empty; at least {MIN_DAYS} days are needed to backtest a forecast")
        h = F.when(
            short,
            F.raise_error(
                F.concat(
                    F.lit("the revenue series has "),
                    F.col("n").cast("string"),
                    F.lit(f" days; at least {MIN_DAYS} are needed to backtest a forecast"),
                )
            ).cast("int"),
        ).otherwise(h)
    else:
        h = F.when(~short, h)
    with_n = series.withColumn("n", n)
    return with_n.withColumn("holdout_days", h.cast("int")).withColumn(
        "is_holdout", F.col("t") >= F.col("n") - F.col("holdout_days")
    )


# ---------------------------------------------------------------- ridge

def _fit_rows(prepared: DataFrame) -> DataFrame:
    """Rows of each fit: 'train' (not holdout) and 'full' (all days)."""
    fits = F.when(
        F.col("is_holdout"), F.array(F.lit("full"))
    ).otherwise(F.array(F.lit("train"), F.lit("full")))
    return prepared.select("*", F.explode(fits).alias("fit"))


def ridge_statistics(prepared: DataFrame) -> DataFrame:
    """Per (key, fit): means, population deviations and centred cross-products.

    The moments are windows over (key, fit) and the cross-products a grouped
    aggregate on the same keys, so both share one shuffle. A (key, fit)
    partition holds at most one row per series day.
    """
    rows = _fit_rows(prepared)
    w = Window.partitionBy(KEY, "fit")
    moments = {
        "y_mean": F.avg("revenue_smooth").over(w),
        **{f"m_{f}": F.avg(f).over(w) for f in FEATURES},
        **{f"s_{f}": F.stddev_pop(f).over(w) for f in FEATURES},
    }
    rows = rows.withColumns(moments)
    z = {
        f: (F.col(f) - F.col(f"m_{f}")) / F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}"))
        for f in FEATURES
    }
    yc = F.col("revenue_smooth") - F.col("y_mean")
    return rows.groupBy(KEY, "fit").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.first(c).alias(c) for c in moments],
        *[F.sum(z[a] * z[b]).alias(f"zz_{i}_{j}") for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j >= i],
        *[F.sum(z[a] * yc).alias(f"zy_{i}") for i, a in enumerate(FEATURES)],
    )


COEF_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("fit", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        *[T.StructField(f"m_{f}", T.DoubleType()) for f in FEATURES],
        *[T.StructField(f"s_{f}", T.DoubleType()) for f in FEATURES],
        *[T.StructField(f"w_{f}", T.DoubleType()) for f in FEATURES],
    ]
)


def _solve(batches):
    p = len(FEATURES)
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            r = r._asdict()
            a = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    a[i, j] = a[j, i] = r[f"zz_{i}_{j}"]
            b = np.array([r[f"zy_{i}"] for i in range(p)])
            w = np.linalg.solve(a + ALPHA * np.eye(p), b)
            row = {KEY: r[KEY], "fit": r["fit"], "intercept": r["y_mean"]}
            for i, f in enumerate(FEATURES):
                s = r[f"s_{f}"]
                row[f"m_{f}"] = r[f"m_{f}"]
                row[f"s_{f}"] = 1.0 if s == 0 else s
                row[f"w_{f}"] = float(w[i])
            out.append(row)
        yield pd.DataFrame(out, columns=[f.name for f in COEF_SCHEMA.fields])


def ridge_coefficients(prepared: DataFrame) -> DataFrame:
    """Wide coefficients per (key, fit): intercept, feature means, scales and weights.

    Minimises sum (y - b - w . z)^2 + alpha * |w|^2 over z-scored features
    (population deviation, 1 when 0); with centred features the intercept is
    the mean of y and w solves (Z'Z + alpha I) w = Z'(y - mean y). The statistics
    table has one row per series and fit, so the solve is tiny and runs
    in a vectorised Python step over those rows.
    """
    return ridge_statistics(prepared).mapInPandas(_solve, COEF_SCHEMA)


def ridge_fit_table(coefs: DataFrame) -> DataFrame:
    """Long form: one row per (key, fit, feature) plus the intercept row."""
    feats = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"m_{f}").alias("mean"),
                F.col(f"s_{f}").alias("scale"),
                F.col(f"w_{f}").alias("coefficient"),
            )
            for f in FEATURES
        ],
        F.struct(
            F.lit("intercept").alias("feature"),
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("scale"),
            F.col("intercept").alias("coefficient"),
        ),
    )
    return coefs.select(KEY, "fit", F.explode(feats).alias("r")).select(KEY, "fit", "r.*")


def predict(df: DataFrame, coefs: DataFrame, fit: str, name: str = "prediction") -> DataFrame:
    """Adds the ``fit`` model's prediction from the feature columns of ``df``."""
    c = coefs.where(F.col("fit") == fit).drop("fit")
    joined = df.join(c, KEY)
    pred = F.col("intercept") + sum(
        F.col(f"w_{f}") * (F.col(f) - F.col(f"m_{f}")) / F.col(f"s_{f}") for f in FEATURES
    )
    return joined.withColumn(name, pred).drop(*[x for x in c.columns if x != KEY])


# ---------------------------------------------------------------- backtest and forecast

def prepare(smooth: DataFrame, strict: bool = True) -> DataFrame:
    """The smoothed series with features and holdout flags; short series are
    dropped when not strict."""
    prepared = with_features(holdout(smooth, strict=strict))
    if not strict:
        prepared = prepared.where(F.col("holdout_days").isNotNull())
    return prepared


def backtest(prepared: DataFrame, coefs: DataFrame) -> DataFrame:
    """Per key: holdout length, R^2, MAE, MAPE and the residual deviation."""
    hold = predict(prepared.where("is_holdout"), coefs, "train", "p")
    y, p = F.col("revenue_smooth"), F.col("p")
    y1 = F.when(y == 0, F.lit(1.0)).otherwise(y)
    agg = hold.groupBy(KEY).agg(
        F.max("holdout_days").alias("backtest_days"),
        F.sum((y - p) ** 2).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(F.abs(y1 - p) / F.abs(y1)).alias("mape"),
        F.stddev_pop(y - p).alias("sigma"),
    )
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - F.col("_sse") / F.col("_sst")
    )
    return agg.select(KEY, F.col("backtest_days").cast("int"), r2.alias("r2"), "mae", "mape", "sigma")


def forecast(prepared: DataFrame, coefs: DataFrame, scores: DataFrame, horizon: int = 90) -> DataFrame:
    """Per key: the next ``horizon`` days after the last series day with a 95% band.

    predicted = max(0, full-fit prediction); band = predicted +- 1.96 sigma,
    sigma being the holdout residual deviation, lower bound floored at 0.
    """
    last = prepared.groupBy(KEY).agg(F.max("date").alias("_last"), F.max("n").alias("_n"))
    future = last.select(KEY, "_last", "_n", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("_i"))
    future = future.select(
        KEY,
        F.date_add("_last", F.col("_i")).alias("date"),
        (F.col("_n") - 1 + F.col("_i")).cast("int").alias("t"),
    )
    pred = predict(with_features(future), coefs, "full", "_p").join(scores.select(KEY, "sigma"), KEY)
    predicted = F.greatest(F.col("_p"), F.lit(0.0))
    band = 1.96 * F.col("sigma")
    return pred.select(
        KEY,
        "date",
        F.col("t").cast("int").alias("t"),
        predicted.alias("predicted"),
        F.greatest(predicted - band, F.lit(0.0)).alias("lower"),
        (predicted + band).alias("upper"),
        F.date_format("date", "yyyy-MM").alias("month"),
    )


def check_horizon(horizon: int) -> int:
    if int(horizon) not in HORIZONS:
        raise ValueError(f"horizon must be one of {HORIZONS}, not {horizon}")
    return int(horizon)


class RevenueForecast:
    """All stages of the forecast for one set of series, built lazily.

    ``daily`` holds (series_key, date, revenue). ``strict`` makes a series
    under 60 days an error (the single-series case); otherwise short series
    are skipped by the model and reported as too short.
    """

    def __init__(self, daily: DataFrame, horizon: int = 90, strict: bool = True) -> None:
        self.horizon = check_horizon(horizon)
        self.strict = strict
        # The zero-filled series and the prepared series (one row per key and
        # day) and the coefficients (one row per key and fit) are small and
        # feed every later stage, so they are stored once instead of
        # recomputed from the facts.
        everything = reliable_checkpoint(daily_series(daily))
        self.series_lengths = everything.groupBy(KEY).agg(F.count(F.lit(1)).cast("int").alias("days"))
        self.prepared = reliable_checkpoint(prepare(smoothed(everything), strict))
        self.series = self.prepared.select(KEY, "date", "t", "revenue")
        self.smooth = self.prepared.select(KEY, "date", "t", "revenue", "revenue_smooth")
        self.coefs = reliable_checkpoint(ridge_coefficients(self.prepared))
        self.scores = backtest(self.prepared, self.coefs)
        self.forecast = forecast(self.prepared, self.coefs, self.scores, self.horizon)

    def kpis(self, baseline_days: int = 31) -> DataFrame:
        """Per key: totals, peak month, growth against recent actuals, scores.

        Growth compares the first 30 forecast days with the last
        ``baseline_days`` actual days (31 by default, so a flat series shows a
        small decline).
        """
        f = self.forecast
        months = f.groupBy(KEY, "month").agg(F.sum("predicted").alias("_mv"))
        peak = months.groupBy(KEY).agg(
            F.min_by(F.struct("month", "_mv"), F.struct(-F.col("_mv"), F.col("month"))).alias("_peak")
        )
        last = self.series.groupBy(KEY).agg(F.max("date").alias("_last"))
        recent = (
            self.series.join(last, KEY)
            .where(F.col("date") >= F.date_sub("_last", int(baseline_days) - 1))
            .groupBy(KEY)
            .agg(F.sum("revenue").alias("_recent"))
        )
        first30 = (
            f.join(last, KEY)
            .where(F.col("date") <= F.date_add("_last", 30))
            .groupBy(KEY)
            .agg(F.sum("predicted").alias("_next30"))
        )
        totals = f.groupBy(KEY).agg(F.sum("predicted").alias("total_forecast"), F.avg("predicted").alias("avg_daily"))
        out = totals.join(peak, KEY).join(recent, KEY).join(first30, KEY).join(self.scores, KEY)
        return out.select(
            KEY,
            "total_forecast",
            "avg_daily",
            F.col("_peak.month").alias("peak_month"),
            F.col("_peak._mv").alias("peak_month_value"),
            ((F.col("_next30") - F.col("_recent")) / F.greatest(F.col("_recent"), F.lit(1.0)) * 100.0).alias(
                "growth_pct"
            ),
            F.lit(95).alias("confidence_pct"),
            "backtest_days",
            "r2",
            "mae",
            "mape",
        )

    def monthly(self) -> DataFrame:
        """Monthly sums of actual revenue and of the forecast, tagged by kind."""
        actual = self.series.groupBy(KEY, F.date_format("date", "yyyy-MM").alias("month")).agg(
            F.sum("revenue").alias("value")
        ).withColumn("kind", F.lit("actual"))
        fc = self.forecast.groupBy(KEY, "month").agg(F.sum("predicted").alias("value")).withColumn(
            "kind", F.lit("forecast")
        )
        return actual.unionByName(fc).select(KEY, "kind", "month", "value")

    def timeline(self, history_days: int = 180) -> DataFrame:
        """The last ``history_days`` series days, then the forecast with its band."""
        n = self.series.groupBy(KEY).agg(F.max("t").alias("_tmax"))
        hist = (
            self.smooth.join(n, KEY)
            .where(F.col("t") > F.col("_tmax") - int(history_days))
            .select(KEY, "date", F.lit("history").alias("kind"), "revenue", "revenue_smooth")
        )
        fc = self.forecast.select(KEY, "date", F.lit("forecast").alias("kind"), "predicted", "lower", "upper")
        return hist.unionByName(fc, allowMissingColumns=True).select(
            KEY, "date", "kind", "revenue", "revenue_smooth", "predicted", "lower", "upper"
        )

    def series_status(self) -> DataFrame:
        """Per key: series length, 'ok' or 'too_short', and backtest scores when ok."""
        return self.series_lengths.join(self.scores, KEY, "left").select(
            KEY,
            "days",
            F.when(F.col("days") >= MIN_DAYS, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
            "backtest_days",
            "r2",
            "mae",
            "mape",
        )


def forecast_accuracy(status: DataFrame) -> DataFrame:
    """The series that are long enough to backtest, ranked by mean absolute percentage error, ties by key.

    ``status`` comes from ``RevenueForecast.series_status``. Series are ranked
    within steps of a thousandth, behind a count of those in smaller steps, so
    that no task sorts all of them.
    """
    scored = reliable_checkpoint(status.where("status = 'ok'"))
    step = F.coalesce(F.least(F.floor(F.col("mape") * 1000), F.lit(1_000_000)), F.lit(1_000_001)).alias("step")
    before = F.coalesce(F.sum("n").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = scored.groupBy(step).agg(F.count("*").alias("n")).select("step", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("step").orderBy(F.asc_nulls_last("mape"), KEY))
    ranked = scored.select("*", step).join(steps, "step").withColumn("rank", (F.col("before") + within).cast("int"))
    return ranked.select("rank", KEY, "days", "backtest_days", "r2", "mae", "mape")
