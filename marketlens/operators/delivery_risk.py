"""How likely an open order is to arrive late, learned from delivered orders.

A penalised logistic regression on what is known when an order is placed. It is
fitted by Newton steps: every task adds up its rows' part of the gradient and of
the curvature with NumPy, Spark sums the parts, and only these sums (a square
matrix of the few coefficients) reach the driver. The fitted model scores orders
as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
NUMBERS = ("promised_days", "item_price", "item_freight", "num_items", "num_sellers")


@dataclass(frozen=True)
class LateRisk:
    """Standardised coefficients: those of ``NUMBERS`` first, then one for each state."""

    intercept: float
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    states: list[str]

    def probability(self) -> Column:
        """The chance of a late delivery, from the columns of ``risk_features``."""
        slopes = (self.weights / self.scales).tolist()
        fixed = self.intercept - float(self.weights @ (self.means / self.scales))
        # an unknown number counts as the mean, an unknown state as none of the known ones
        numbers = [F.coalesce(F.col(c), F.lit(m)) * s for c, m, s in zip(NUMBERS, self.means.tolist(), slopes)]
        logit = sum(numbers, F.lit(fixed))
        if self.states:
            by_state = F.create_map(*[F.lit(x) for pair in zip(self.states, slopes[len(NUMBERS) :]) for x in pair])
            logit += F.coalesce(F.try_element_at(by_state, F.col("customer_state")), F.lit(0.0))
        return 1 / (1 + F.exp(-logit))


def risk_features(orders_fact: DataFrame) -> DataFrame:
    """What is known of an order when it is placed, and ``late`` (1 or 0) once it has arrived."""
    promised = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    return orders_fact.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        (promised / 86_400_000_000).alias("promised_days"),
        *[F.col(c).cast("double").alias(c) for c in NUMBERS[1:]],
        "customer_state",
        (~F.col("is_on_time")).cast("double").alias("late"),
    )


def _sums(states: list[str], means: np.ndarray, scales: np.ndarray, at: np.ndarray):
    """Each task's part of the loss, the gradient and the curvature at coefficients ``at``, laid out in one array."""
    place = {s: i for i, s in enumerate(states)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + len(at) + len(at) ** 2)
        for batch in batches:
            x = np.zeros((len(batch), len(at)))
            x[:, 1 : 1 + len(NUMBERS)] = batch[list(NUMBERS)]
            known = batch["customer_state"].map(place)
            rows = np.flatnonzero(known.notna())
            x[rows, 1 + len(NUMBERS) + known.iloc[rows].astype(int)] = 1
            x[:, 1:] = (x[:, 1:] - means) / scales
            x[:, 0] = 1
            y, logit = batch["late"].to_numpy(), x @ at
            p = 1 / (1 + np.exp(-logit))
            parts = [[np.logaddexp(0, logit).sum() - y @ logit], x.T @ (p - y), (x.T @ (x * (p * (1 - p))[:, None])).ravel()]
            total += np.concatenate(parts)
        yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    return run


def fit_late_risk(training: DataFrame, penalty: float = 1.0, most_steps: int = 100) -> LateRisk:
    """The coefficients that minimise the log loss plus half ``penalty`` times their squares.

    ``training`` has the columns of ``risk_features`` with ``late`` known. Numbers
    and state indicators are standardised over its rows (a constant one is only
    centred); the intercept is not penalised. If all orders are alike in being
    late or not, the model returns exactly that. Without rows it is an error.
    """
    kept = reliable_checkpoint(training.select(*NUMBERS, "customer_state", "late").where("late is not null"))
    moments = [f(c).alias(f"{k}_{c}") for c in NUMBERS for k, f in (("m", F.avg), ("s", F.stddev_pop))]
    first = kept.agg(F.count("*").alias("n"), F.sum("late").alias("late"), *moments).first()
    n, late = first["n"], first["late"]
    if not n:
        raise ValueError("no delivered order to learn late deliveries from")
    by_state = sorted(tuple(r) for r in kept.where("customer_state is not null").groupBy("customer_state").count().collect())
    share = np.array([c / n for _, c in by_state])
    means = np.concatenate([[first[f"m_{c}"] for c in NUMBERS], share])
    scales = np.concatenate([[first[f"s_{c}"] for c in NUMBERS], np.sqrt(share * (1 - share))])
    scales[scales == 0] = 1
    states, size = [s for s, _ in by_state], 1 + len(means)
    if late in (0, n):
        return LateRisk(np.inf if late else -np.inf, np.zeros(size - 1), means, scales, states)
    ridge = penalty * np.append(0, np.ones(size - 1))
    at, step, least = np.zeros(size), np.zeros(size), np.inf
    at[0] = np.log(late / (n - late))
    for _ in range(most_steps):
        parts = kept.mapInPandas(_sums(states, means, scales, at), "place long, part double")
        sums = np.array([r.part for r in parts.groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").collect()])
        loss = sums[0] + ridge @ at**2 / 2
        if loss > least + 1e-9 * abs(least):
            # the step went too far: go half of it back
            step /= 2
            at = at - step
            continue
        least = loss
        step = -np.linalg.solve(sums[1 + size :].reshape(size, size) + np.diag(ridge), sums[1 : 1 + size] + ridge * at)
        at = at + step
        if np.abs(step).max() < 1e-9:
            return LateRisk(float(at[0]), at[1:], means, scales, states)
    raise RuntimeError(f"the coefficients still move after {most_steps} steps")


def late_delivery_risk(features: DataFrame, model: LateRisk) -> DataFrame:
    """The chance of a late delivery for every order that is still open."""
    still_open = features.where(F.col("order_status").isin(*OPEN_STATUSES))
    return still_open.select("order_id", "order_status", model.probability().alias("late_probability"))


def backtest_late_risk(features: DataFrame, newest: float = 0.2) -> DataFrame:
    """How well late deliveries of the ``newest`` share of delivered orders were foreseeable.

    The model knows only orders that had arrived before the first of them was
    placed. One row: orders learned from and tested, the share that was late, the
    log loss of the model and of that share in the training orders alone, the
    mean squared error, and the chance that a late order scores above a punctual
    one (probabilities to four decimals). Without orders to learn from or to test it is empty.
    """
    known = reliable_checkpoint(features.where("late is not null"))
    start = known.agg(F.percentile_approx(F.col("order_purchase_timestamp"), 1 - newest, 10_000)).scalar()
    cut = known.select(start.alias("cut")).first()
    earlier = known.where(F.col("order_delivered_customer_date") < F.lit(cut and cut["cut"]))
    learned = earlier.agg(F.count("*").alias("n"), F.avg("late").alias("rate")).first()
    names = "train_orders long, test_orders long, late_rate double, log_loss double, base_log_loss double, squared_error double, auc double"
    if not learned["n"]:
        return features.sparkSession.createDataFrame([], names)
    within = lambda p: F.greatest(F.least(p, F.lit(1 - 1e-12)), F.lit(1e-12))
    scored = known.where(F.col("order_purchase_timestamp") >= F.lit(cut["cut"])).select("late", within(fit_late_risk(earlier).probability()).alias("p"))
    loss = lambda p: F.avg(-F.col("late") * F.log(p) - (1 - F.col("late")) * F.log(1 - p))
    # at most 10,001 rounded probabilities, so one task can put them in order
    steps = scored.groupBy(F.round("p", 4).alias("p")).agg(F.sum("late").alias("late"), F.sum(1 - F.col("late")).alias("punctual"))
    below = F.coalesce(F.sum("punctual").over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    wins = steps.select("late", "punctual", (F.col("late") * (below + F.col("punctual") / 2)).alias("won"))
    auc = wins.agg(F.try_divide(F.sum("won"), F.sum("late") * F.sum("punctual")))
    scores = scored.agg(
        F.count("*").alias("test_orders"),
        F.avg("late").alias("late_rate"),
        loss(F.col("p")).alias("log_loss"),
        loss(within(F.lit(learned["rate"]))).alias("base_log_loss"),
        F.avg((F.col("p") - F.col("late")) ** 2).alias("squared_error"),
    )
    return scores.where("test_orders > 0").select(F.lit(learned["n"]).cast("long").alias("train_orders"), "*", auc.scalar().alias("auc"))
