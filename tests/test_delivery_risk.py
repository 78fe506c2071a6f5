"""The late-delivery model against a NumPy fit, its odd cases and its backtest."""

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import delivery_risk as risk

SCHEMA = (
    "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "promised_days double, item_price double, item_freight double, num_items double, num_sellers double, customer_state string, late double"
)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(7)
    out = []
    for i in range(600):
        promised, state = float(r.uniform(5, 40)), [None, "SP", "RJ", "AM"][r.choice(4, p=[0.05, 0.6, 0.25, 0.1])]
        late = float(r.random() < 1 / (1 + np.exp(1 + 0.12 * (promised - 20) - (state == "AM") * 2)))
        placed = dt.datetime(2018, 1, 1) + dt.timedelta(hours=6 * i)
        out.append((f"o{i}", "delivered", placed, placed + dt.timedelta(days=3), promised, float(r.lognormal(4, 1)), float(r.uniform(0, 30)), 1.0 + i % 3, 1.0, state, late))
    return out


@pytest.fixture(scope="module")
def features(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _plain_fit(rows, states=("AM", "RJ", "SP")):
    x = np.array([[*r[4:9], *[float(r[9] == s) for s in states]] for r in rows])
    y = np.array([r[10] for r in rows])
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    ridge, w = np.diag([0.0] + [1.0] * x.shape[1]), np.zeros(1 + x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - y) + ridge @ w)
    return w, mean, scale


def test_coefficients_equal_a_plain_fit(features, rows):
    model = risk.fit_late_risk(features)
    w, mean, scale = _plain_fit(rows)
    assert model.states == ["AM", "RJ", "SP"]
    assert np.allclose([model.intercept, *model.weights], w, atol=1e-7)
    assert np.allclose(model.means, mean) and np.allclose(model.scales, scale)


def test_only_open_orders_are_scored(spark, features, rows):
    w, mean, scale = _plain_fit(rows)
    placed = dt.datetime(2018, 6, 1)
    made = [(s, s, placed, None, 10.0, 50.0, 10.0, 1.0, 1.0, "AM" if s != "shipped" else "new state", None) for s in (*risk.OPEN_STATUSES, "canceled", "unavailable", "delivered", "Created")]
    got = {r.order_id: r.late_probability for r in risk.late_delivery_risk(spark.createDataFrame(made, SCHEMA), risk.fit_late_risk(features)).collect()}
    assert set(got) == set(risk.OPEN_STATUSES)
    for order, state in (("created", [1.0, 0, 0]), ("shipped", [0.0, 0, 0])):
        z = (np.array([10.0, 50.0, 10.0, 1.0, 1.0, *state]) - mean) / scale
        assert got[order] == pytest.approx(1 / (1 + np.exp(-(w[0] + w[1:] @ z))), abs=1e-7)


@pytest.mark.parametrize("late", [0.0, 1.0])
def test_orders_that_are_all_alike(spark, rows, late):
    alike = spark.createDataFrame([(*r[:10], late) for r in rows[:20]], SCHEMA)
    model = risk.fit_late_risk(alike)
    assert {r.p for r in alike.select(model.probability().alias("p")).collect()} == {late}


def test_nothing_to_learn_from(features):
    with pytest.raises(ValueError, match="no delivered order"):
        risk.fit_late_risk(features.where("late is null"))
    assert risk.backtest_late_risk(features.where("late is null")).count() == 0


def test_backtest_learns_from_arrived_orders_only(features, rows):
    found = risk.backtest_late_risk(features).first()
    cut = found.test_orders
    start = rows[600 - cut][2]
    earlier, newest = [r for r in rows if r[3] < start], rows[600 - cut :]
    assert abs(cut - 120) <= 1 and found.train_orders == len(earlier) < 600 - cut
    w, mean, scale = _plain_fit(earlier)
    z = (np.array([[*r[4:9], *[float(r[9] == s) for s in ("AM", "RJ", "SP")]] for r in newest]) - mean) / scale
    p, y = 1 / (1 + np.exp(-(w[0] + z @ w[1:]))), np.array([r[10] for r in newest])
    assert found.late_rate == pytest.approx(y.mean())
    assert found.log_loss == pytest.approx(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)), abs=1e-6)
    assert found.squared_error == pytest.approx(np.mean((p - y) ** 2), abs=1e-6)
    wins = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    assert found.auc == pytest.approx(wins.mean(), abs=2e-3) and found.log_loss < found.base_log_loss
