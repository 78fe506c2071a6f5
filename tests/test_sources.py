"""Reading raw tables: declared schemas, CSV exports, missing inputs."""

import os

import pytest

from fixture_tables import fixture_sources
from marketlens.sources.readers import SourceError, Sources, read_parquet_source
from marketlens.sources.schemas import SCHEMAS


def test_csv_export_round_trips(spark, tmp_path):
    src = fixture_sources(spark)
    for name in SCHEMAS:
        df = src[name]
        cols = list(reversed(df.columns))  # a different column order in the file
        df.select(*cols).coalesce(1).write.option("header", True).option("escape", '"').csv(str(tmp_path / f"{name}.csv"))
    back = Sources(spark, str(tmp_path), fmt="csv")
    for name in SCHEMAS:
        a = sorted(map(tuple, src[name].collect()), key=str)
        b = sorted(map(tuple, back[name].collect()), key=str)
        assert a == b, name
        assert back[name].schema == SCHEMAS[name]


def test_missing_table_and_column_stop_the_job(spark, tmp_path):
    with pytest.raises(SourceError, match="missing"):
        Sources(spark, str(tmp_path))["shop_orders"]
    path = os.path.join(str(tmp_path), "buyers.parquet")
    fixture_sources(spark)["buyers"].drop("customer_state").write.parquet(path)
    with pytest.raises(SourceError, match="customer_state"):
        read_parquet_source(spark, path, "buyers", check_columns=True)
    with pytest.raises(SourceError, match="customer_state"):
        Sources(spark, str(tmp_path), check_columns=True)["buyers"]


def test_given_tables_conform(spark, sf0001):
    src = Sources(spark, sf0001)
    for name in SCHEMAS:
        assert src[name].schema == SCHEMAS[name]


def test_csv_null_tokens(spark, tmp_path):
    from marketlens.sources.readers import read_csv_source

    path = tmp_path / "category_names.csv"
    path.write_text("product_category_name,product_category_name_english\ncasa,home\nNA,x\n", encoding="utf-8")
    rows = read_csv_source(spark, str(path), "category_names", null_values=["NA"]).collect()
    assert sorted(rows, key=str)[0].product_category_name in ("casa", None)
    assert sum(r.product_category_name is None for r in rows) == 1


def _points(first, rows):
    """Made-up zip points as CSV lines."""
    names = [f.name for f in SCHEMAS["zip_points"].fields if f.name != "source_order"]
    row = {"geolocation_zip_code_prefix": "100", "geolocation_lng": "-46.0", "geolocation_city": "x", "geolocation_state": "SP"}
    lines = [",".join({**row, "geolocation_lat": str(first + i)}[n] for n in names) for i in range(rows)]
    return "\n".join([",".join(names), *lines]) + "\n"


def test_csv_export_order_runs_over_files(spark, tmp_path):
    folder = tmp_path / "zip_points.csv"
    folder.mkdir()
    # the larger file comes second, but Spark deals larger files out first
    (folder / "part a.csv").write_text(_points(0, 3), encoding="utf-8")
    (folder / "part b.csv").write_text(_points(3, 500), encoding="utf-8")
    rows = Sources(spark, str(tmp_path), fmt="csv")["zip_points"].collect()
    by_place = sorted(rows, key=lambda r: r.source_order)
    assert [r.geolocation_lat for r in by_place] == [float(i) for i in range(503)]
    assert len({r.source_order for r in rows}) == 503


def test_unreadable_csv_value_is_reported(spark, tmp_path):
    text = _points(0, 2).replace("-46.0", "west", 1)
    (tmp_path / "zip_points.csv").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="geolocation_lng.*west"):
        Sources(spark, str(tmp_path), fmt="csv")["zip_points"].collect()
