"""Reports served from published tables: the same figures as from raw tables, reading only the range."""

import math

import pytest

from marketlens.plans import jobs, publish, serving


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    return publish.ensure_published(spark, sf0001, str(tmp_path_factory.mktemp("store")))[:2]


def test_served_figures_equal_the_raw_tables(spark, sf0001):
    served = {(r.report, r.label, r.measure): r.value for r in jobs.mart_served_reports(spark, sf0001).collect()}
    want = {}
    for name, (_, labels) in serving.REPORTS.items():
        for row in getattr(jobs, name)(spark, sf0001).collect():
            row = row.asDict()
            label = "|".join(row[c] for c in labels)
            want |= {(name, label, c): None if v is None else float(v) for c, v in row.items() if c not in (*labels, "rank", "city_display")}
    assert served.keys() == want.keys()
    assert all(v == w or math.isclose(v, w, rel_tol=1e-9) for v, w in ((served[k], want[k]) for k in want))


def test_only_the_years_of_the_range_are_opened(spark, published):
    facts = serving.published_range(spark, *published, "2018-02-01", "2018-03-31")
    for name in publish.PUBLISHED:
        plan = getattr(facts, name)._jdf.queryExecution().executedPlan().toString()
        assert "stored_year" in plan[plan.index("PartitionFilters") : plan.index("PushedFilters")]


def test_reports_need_no_file_of_another_year(spark, sf0001, tmp_path):
    base = publish.ensure_published(spark, sf0001, str(tmp_path / "store"))[:2]
    days = ("2018-02-01", "2018-03-31")
    before = sorted(map(tuple, serving.export_reports(serving.published_range(spark, *base, *days), *days)[1].collect()), key=str)
    for file in (tmp_path / "store").glob("publications/*/*/stored_year=2017/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    tables, measures = serving.export_reports(serving.published_range(spark, *base, *days), *days)
    assert sorted(map(tuple, measures.collect()), key=str) == before and before
    assert set(tables) == {*serving.REPORTS, "value_vs_delivery"}
    assert tables["value_vs_delivery"].count() > 0


def test_an_empty_range_gives_only_totals(spark, published):
    days = ("2016-01-01", "2016-01-02")
    _, measures = serving.export_reports(serving.published_range(spark, *published, *days), *days)
    assert {r.report for r in measures.collect()} == {"payment_delivery_kpis"}
