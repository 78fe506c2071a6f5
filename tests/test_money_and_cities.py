"""Payments against order lines, and spellings of cities, on hand-made rows."""

from decimal import Decimal as D

from marketlens.operators import geography, payments


def test_every_kind_of_money_issue(spark):
    orders = spark.createDataFrame(
        [(i, s) for i, s in [("even", "delivered"), ("even", "delivered"), ("short", "canceled"), ("over", "shipped"), ("unpaid", "created"), ("bare", "approved"), ("nothing", "created"), ("free", "delivered")]],
        "order_id string, order_status string",
    )
    lines = spark.createDataFrame(
        [("even", D("10.10"), D("0.20")), ("even", D("1.00"), D("0.00")), ("short", D("5.00"), D("0.01")), ("over", D("5.00"), D("0.00")),
         ("unpaid", D("3.00"), D("1.00")), ("lost", D("2.00"), D("0.00")), ("free", D("0.00"), D("0.00"))],
        "order_id string, price decimal(12,2), freight_value decimal(12,2)",
    )
    paid = spark.createDataFrame(
        [("even", D("11.00")), ("even", D("0.30")), ("short", D("5.00")), ("over", D("2.50")), ("over", D("2.51")), ("bare", D("7.00")), ("ghost", D("0.00")), ("lost", D("2.00"))],
        "order_id string, payment_value decimal(12,2)",
    )
    found = payments.payment_reconciliation(orders, lines, paid)
    assert [f.dataType.simpleString() for f in found.schema][3:] == ["decimal(22,2)", "decimal(22,2)", "decimal(23,2)"]
    assert {r.order_id: tuple(r)[1:] for r in found.collect()} == {
        "short": ("underpaid", "canceled", D("5.01"), D("5.00"), D("-0.01")),
        "over": ("overpaid", "shipped", D("5.00"), D("5.01"), D("0.01")),
        "unpaid": ("no_payment", "created", D("4.00"), D("0.00"), D("-4.00")),
        "bare": ("no_lines", "approved", D("0.00"), D("7.00"), D("7.00")),
        "lost": ("unknown_order", None, D("2.00"), D("2.00"), D("0.00")),
        "ghost": ("unknown_order", None, D("0.00"), D("0.00"), D("0.00")),
    }


def test_reconciliation_shuffles_once(spark, sf0001):
    from marketlens.plans import jobs

    plan = jobs.payment_reconciliation(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_spellings_of_a_city_get_one_name(spark):
    # "são paulo" (once with a combining tilde, so another clean form) and "sao paulo" compete for the name
    spelled = {
        ("são paulo", "SP"): 3, ("SAO PAULO ", "SP"): 2, ("são  paulo", "SP"): 1, ("sao paulo", "MG"): 1,
        ("santa bárbara d'oeste", "SP"): 1, ("santa barbara d'oeste", "SP"): 1, ("santa barbara d oeste", "SP"): 1,
        (" Embu-Guaçu", "SP"): 1, ("", "SP"): 1,
    }
    buyers = [k for k, n in spelled.items() for _ in range(n)]
    found = geography.canonical_cities(
        spark.createDataFrame(buyers, "customer_city string, customer_state string"),
        spark.createDataFrame([("sao paulo", "SP"), (None, "SP")], "seller_city string, seller_state string"),
    ).collect()
    names = {(r.city, r.state): r.canonical_city for r in found}
    # both have three rows, so the first by code point wins
    assert {names[c, "SP"] for c in ("são paulo", "SAO PAULO ", "são  paulo", "sao paulo")} == {"Sao Paulo"}
    assert names["sao paulo", "MG"] == "Sao Paulo"
    assert names["santa bárbara d'oeste", "SP"] == names["santa barbara d'oeste", "SP"] == "Santa Barbara D'Oeste"
    assert names["santa barbara d oeste", "SP"] == "Santa Barbara D Oeste"
    assert names[" Embu-Guaçu", "SP"] == "Embu-Guaçu"
    assert names["", "SP"] == "" and names[None, "SP"] is None
    assert {(r.city, r.state): r.row_count for r in found} == {**spelled, ("sao paulo", "SP"): 1, (None, "SP"): 1}
