"""Formatting and routing helpers over made-up rows."""

from decimal import Decimal

from marketlens.operators import reporting as rep


def test_money_percent_and_stars(spark):
    rows = [("a", Decimal("1234567.89"), 0.875, 4.5), ("b", Decimal("2500.00"), None, 2.5),
            ("c", Decimal("999.50"), 1.0, 0.2), ("d", None, 0.0, None)]
    sc = spark.createDataFrame(rows, "seller_id string, revenue decimal(33,2), on_time_rate double, avg_rating double")
    got = {r.seller_id: (r.revenue_display, r.on_time_display, r.rating_stars) for r in rep.formatted_report(sc).collect()}
    assert got["a"] == ("R$ 1.2M", "87.5%", "****-")
    assert got["b"] == ("R$ 2.5K", None, "**---")
    assert got["c"] == ("R$ 1,000", "100.0%", "*----")
    assert got["d"] == ("R$ -", "0.0%", None)


def test_routing_substrings_and_whole_words(spark):
    # made-up user messages for the test
    rows = [(1, 1, "user", "Which state sells most?"), (1, 2, "assistant", "hello"), (2, 1, "user", None),
            (3, 1, "user", "Shipping time please"), (4, 1, "user", "كم مبيعات اليوم")]
    conv = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    sub = {(r.conv_id, r.turn): r.topic for r in rep.question_routing(conv).collect()}
    assert sub == {(1, 1): "greeting", (2, 1): "help", (3, 1): "greeting", (4, 1): "revenue"}
    whole = {(r.conv_id, r.turn): r.topic for r in rep.question_routing(conv, whole_words=True).collect()}
    assert whole[(1, 1)] == "state" and whole[(3, 1)] == "delivery"


def test_executive_summary_lines(spark):
    sc = spark.createDataFrame([("s1", Decimal("1234.5"), 3, 4.125, None)],
                               "seller_id string, revenue decimal(33,2), orders bigint, avg_rating double, on_time_rate double")
    text = rep.executive_summaries(sc, "2017-01-01", "2018-08-31").first().summary.split("\n")
    assert text[0] == "Executive summary for Seller s1"
    assert text[1] == "- Scope: Period: 2017-01-01 to 2018-08-31"
    assert text[3:7] == ["- Revenue: 1234.50", "- Orders: 3", "- Avg Rating: 4.12", "- On Time Rate: n/a"]


def test_routed_answers_attach_the_digest_section(spark):
    # made-up user messages and digest rows for the test
    conv = spark.createDataFrame([(1, 1, "user", "best payment type?"), (2, 1, "user", "hello")],
                                 "conv_id bigint, turn bigint, role string, text string")
    digest = spark.createDataFrame(
        [("payments", 2, "boleto", 10.0), ("payments", 1, "credit_card", 90.0), ("totals", 1, "revenue", 100.0)],
        "section string, rank int, label string, value double",
    )
    got = {r.conv_id: (r.topic, r.answer) for r in rep.routed_answers(rep.question_routing(conv), digest).collect()}
    assert got[1] == ("payment", "credit_card: 90.00; boleto: 10.00")
    assert got[2] == ("greeting", None)
