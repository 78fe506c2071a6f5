"""Publish the facts and marts as stored tables, and serve them after a restart.

A publication is a folder ``<store>/publications/<id>/`` holding the fourteen
tables and, written last, ``_manifest`` (JSON: schema version, publication
time, row counts and a signature of every raw table's files). Readers only
consider publications that have a manifest, and take the newest, so they see
either the old set or the new one, never a mix. Older publications are left
in place for readers that still hold them.

``orders_fact`` is written first. The other facts take their orders from the
stored table and the marts are computed from the stored facts, so orders are
joined with their lines, payments, reviews and buyers once per publication.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions import as_date
from marketlens.operators import marts as mt
from marketlens.plans.catalog import Marketplace, PublishedFacts
from marketlens.sources.readers import table_path
from marketlens.sources.schemas import RAW_TABLES

SCHEMA_VERSION = 3
FACTS = ("orders_fact", "order_items_fact", "payments_fact", "seller_orders_fact")
MARTS = (
    "orders_daily", "status_daily", "dow_hour_daily", "category_daily", "state_daily", "city_daily",
    "payments_daily", "delivery_state_daily", "cancellations_daily", "orders_sample",
)
PUBLISHED = FACTS + MARTS
MART_BUILDERS = {
    "orders_daily": lambda f: mt.orders_daily(f.orders_fact),
    "status_daily": lambda f: mt.status_daily(f.orders_fact),
    "dow_hour_daily": lambda f: mt.dow_hour_daily(f.orders_fact),
    "category_daily": lambda f: mt.category_daily(f.order_items_fact),
    "state_daily": lambda f: mt.state_daily(f.orders_fact),
    "city_daily": lambda f: mt.city_daily(f.orders_fact),
    "payments_daily": lambda f: mt.payments_daily(f.payments_fact),
    "delivery_state_daily": lambda f: mt.delivery_state_daily(f.orders_fact),
    "cancellations_daily": lambda f: mt.cancellations_daily(f.orders_fact),
    "orders_sample": lambda f: mt.orders_sample(f.orders_fact),
}
# Every table is stored in one folder per purchase year, so a report opens only the years of its range.
YEAR = "stored_year"


def file_signatures(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per named path: number of files, total bytes and a hash of (path, size, mtime).

    File metadata comes from the ``binaryFile`` source without reading file
    contents; the hash is a sum of per-file hashes, so it is independent of
    listing order and aggregates partially.
    """
    parts = []
    for name, path in paths.items():
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path", "length", "modificationTime")
        )
        parts.append(
            files.agg(
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                F.coalesce(
                    F.sum(F.xxhash64("path", "length", F.col("modificationTime").cast("string")).cast("decimal(38,0)")),
                    F.lit(0).cast("decimal(38,0)"),
                ).cast("string").alias("file_hash"),
            ).select(F.lit(name).alias("table_name"), "files", "bytes", "file_hash")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_signatures(spark: SparkSession, raw_root: str, fmt: str = "parquet") -> DataFrame:
    """Signature of every raw table's files."""
    return file_signatures(spark, {name: table_path(raw_root, name, fmt) for name in RAW_TABLES})


def published_signatures(spark: SparkSession, base: str) -> list[dict]:
    """Signature of every published table's files."""
    return [r.asDict() for r in file_signatures(spark, {name: f"{base}/{name}" for name in PUBLISHED}).collect()]


def _unchanged(then: dict | None, now: dict | None) -> bool:
    return then is not None and now is not None and all(then[k] == now[k] for k in ("files", "bytes", "file_hash"))


def _publications(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.json(f"{store}/publications/*/_manifest")
    except AnalysisException:
        return None


def latest_manifest(spark: SparkSession, store: str) -> dict | None:
    """The manifest of the newest complete publication, or None."""
    pubs = _publications(spark, store)
    if pubs is None or "published_at" not in pubs.columns:
        return None
    row = pubs.orderBy(F.desc("published_at"), F.desc("publication_id")).first()
    return None if row is None else json.loads(row["manifest_json"])


def publish_marts(spark: SparkSession, raw_root: str, store: str, fmt: str = "parquet") -> DataFrame:
    """Build and publish the fourteen tables; returns (table_name, row_count)."""
    pub_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = f"{store}/publications/{pub_id}"
    signatures = [r.asDict() for r in source_signatures(spark, raw_root, fmt).collect()]
    m = Marketplace.open(spark, raw_root, fmt)
    stored: dict[str, DataFrame] = {}
    schemas: dict[str, dict] = {}
    facts = PublishedFacts(stored)
    for name in PUBLISHED:
        df = getattr(m, name) if name in FACTS else MART_BUILDERS[name](facts)
        schemas[name] = _write_by_year(df, f"{base}/{name}")
        stored[name] = read_table(spark, base, name, schemas)
        if name == "orders_fact":
            m = m.with_stored_orders(stored[name])
    counts = {name: df.count() for name, df in stored.items()}
    manifest = {
        "schema_version": SCHEMA_VERSION,
        "publication_id": pub_id,
        "published_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "raw_root": raw_root,
        "tables": counts,
        "schemas": schemas,
        "sources": signatures,
        "files": published_signatures(spark, base),
    }
    spark.createDataFrame(
        [(pub_id, manifest["published_at"], SCHEMA_VERSION, json.dumps(manifest))],
        "publication_id string, published_at string, schema_version int, manifest_json string",
    ).coalesce(1).write.mode("overwrite").json(f"{base}/_manifest")
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def _write_by_year(df: DataFrame, path: str) -> dict:
    """Stores a table by purchase year and returns its schema."""
    date = "order_date" if "order_date" in df.columns else "order_purchase_timestamp"
    dated = df.withColumn(YEAR, F.year(date))
    dated.write.mode("overwrite").partitionBy(YEAR).parquet(path)
    return dated.schema.jsonValue()


def read_table(spark: SparkSession, base: str, name: str, schemas: dict[str, dict], start=None, end=None) -> DataFrame:
    """One stored table of a publication; with ``start`` and ``end``, the years from the one to the other alone.

    The schema comes from the manifest, so no file is opened to find it, and a table without rows has one.
    """
    df = spark.read.schema(StructType.fromJson(schemas[name])).parquet(f"{base}/{name}")
    if start is not None and end is not None:
        df = df.where(F.col(YEAR).between(as_date(start).year, as_date(end).year))
    return df.drop(YEAR)


def source_freshness(spark: SparkSession, raw_root: str, store: str, fmt: str = "parquet") -> DataFrame:
    """Whether the newest publication can be served, with the reason if not.

    One row per check: ``publication`` (a complete one exists),
    ``schema_version``, ``table:<name>`` for each published table (its files
    are those that were written),
    and ``source:<name>`` for each raw table (its files' signature is
    unchanged). ``stale`` is true when any check fails.
    """
    manifest = latest_manifest(spark, store)
    rows: list[tuple[str, bool, str]] = []
    if manifest is None:
        rows.append(("publication", False, "no complete publication"))
    else:
        pub = manifest["publication_id"]
        rows.append(("publication", True, pub))
        ok = manifest.get("schema_version") == SCHEMA_VERSION
        rows.append(("schema_version", ok, str(manifest.get("schema_version"))))
        base = f"{store}/publications/{pub}"
        then = {s["table_name"]: s for s in manifest.get("files", [])}
        try:
            now = {s["table_name"]: s for s in published_signatures(spark, base)}
        except AnalysisException:  # a whole table is gone
            now = {}
        for name in PUBLISHED:
            whole = _unchanged(then.get(name), now.get(name))
            rows.append((f"table:{name}", whole, "complete" if whole else "files missing or changed"))
    then = {s["table_name"]: s for s in (manifest or {}).get("sources", [])}
    now = {r["table_name"]: r.asDict() for r in source_signatures(spark, raw_root, fmt).collect()}
    for name in RAW_TABLES:
        same = _unchanged(then.get(name), now.get(name))
        rows.append((f"source:{name}", same, "unchanged" if same else "changed" if name in then else "not published"))
    df = spark.createDataFrame(rows, "check string, ok boolean, detail string")
    return df.withColumn("stale", F.lit(not all(ok for _, ok, _ in rows)))


def ensure_published(spark: SparkSession, raw_root: str, store: str, fmt: str = "parquet") -> tuple[str, dict, bool]:
    """Folder and manifest of a publication of the raw tables as they are now, and whether it had to be made."""
    stale = bool(source_freshness(spark, raw_root, store, fmt).select("stale").first()["stale"])
    if stale:
        publish_marts(spark, raw_root, store, fmt)
    manifest = latest_manifest(spark, store)
    return f"{store}/publications/{manifest['publication_id']}", manifest, stale


def load_marts(spark: SparkSession, raw_root: str, store: str, fmt: str = "parquet") -> tuple[dict[str, DataFrame], DataFrame]:
    """Serve the published tables, rebuilding them first when stale.

    Returns the tables by name (also registered as temporary views under those
    names) and a report of (table_name, row_count, publication_id, rebuilt).
    """
    base, manifest, rebuilt = ensure_published(spark, raw_root, store, fmt)
    tables = {name: read_table(spark, base, name, manifest["schemas"]) for name in PUBLISHED}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    report = spark.createDataFrame(
        [(n, int(manifest["tables"][n]), manifest["publication_id"], rebuilt) for n in PUBLISHED],
        "table_name string, row_count bigint, publication_id string, rebuilt boolean",
    )
    return tables, report
