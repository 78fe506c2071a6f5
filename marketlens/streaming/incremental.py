"""Keep a published daily mart equal to a full rebuild as raw rows arrive.

Each batch of raw rows is appended to the mart's own store of everything
received so far, the purchase days the batch touches are found, those days
are recomputed from the stored rows with the same fact and mart operators as
the batch jobs, and a new version of the mart is written: untouched days keep
their rows, touched days are replaced as a whole. A log of applied batches
makes a repeated batch, or a restart in the middle of one, change nothing.

Layout under ``store``::

    raw/<table>/batch=<id>/   rows received in batch <id>
    mart/v=<id>/              the mart after batch <id>
    log/<id>/                 written last: batch <id> is applied

The mart itself is small (one row per day and label), so each version is a
full copy; the raw store grows with the input and is read with the order set
restricted to the touched days, so the semi joins prune the children.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import facts as fx
from marketlens.operators import marts as mt
from marketlens.plans.catalog import Marketplace
from marketlens.sources.readers import Sources
from marketlens.sources.schemas import SCHEMAS

# Mart name -> (raw tables streamed in, function of the catalog giving the mart)
MARTS: dict[str, tuple[tuple[str, ...], Callable[[Marketplace], DataFrame]]] = {
    "orders_daily": (("shop_orders", "order_lines", "order_reviews"), lambda m: mt.orders_daily(m.orders_fact)),
    "category_daily": (("shop_orders", "order_lines"), lambda m: mt.category_daily(m.order_items_fact)),
    "payments_daily": (("shop_orders", "order_payments"), lambda m: mt.payments_daily(m.payments_fact)),
}
# Child tables whose rows touch the day of the order they name.
CHILDREN = ("order_lines", "order_reviews", "order_payments")


class DailyMartMaintainer:
    """Applies raw batches to one daily mart stored under ``store``."""

    def __init__(
        self,
        spark: SparkSession,
        mart: str,
        store: str,
        static: Mapping[str, DataFrame] | None = None,
        window: tuple[str, str] = fx.DEFAULT_WINDOW,
    ) -> None:
        if mart not in MARTS:
            raise ValueError(f"unknown mart {mart}; one of {sorted(MARTS)}")
        self.spark = spark
        self.mart = mart
        self.store = store.rstrip("/")
        self.streamed, self.build = MARTS[mart]
        self.static = dict(static or {})
        self.window = window

    # -------------------------------------------------------------- storage
    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _log(self) -> DataFrame | None:
        return self._read(f"{self.store}/log/*")

    def is_applied(self, batch_id) -> bool:
        """Whether batch ``batch_id`` was merged already."""
        log = self._log()
        return log is not None and log.where(F.col("batch") == str(batch_id)).limit(1).count() > 0

    def applied_count(self) -> int:
        log = self._log()
        return 0 if log is None else log.count()

    def _latest_version(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.desc("seq")).select("version").first()
        return None if row is None else str(row["version"])

    def received(self, table: str) -> DataFrame:
        """Every raw row of ``table`` received so far (empty when none)."""
        df = self._read(f"{self.store}/raw/{table}")
        if df is None:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])

    def current(self) -> DataFrame:
        """The mart as of the last applied batch (empty before the first)."""
        version = self._latest_version()
        if version is None:
            empty = self._recompute(self.spark.range(0).select(F.lit(None).cast("date").alias("order_date")))
            return empty
        return self.spark.read.parquet(f"{self.store}/mart/v={version}")

    # -------------------------------------------------------------- work
    def _catalog(self, orders: DataFrame) -> Marketplace:
        # Tables the mart does not read are supplied empty; Catalyst prunes
        # the lookups that would use them.
        tables = {t: self.spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
        tables.update({t: self.received(t) for t in self.streamed})
        tables["shop_orders"] = orders
        tables.update(self.static)
        return Marketplace(Sources(self.spark, tables=tables), self.window)

    def _recompute(self, days: DataFrame) -> DataFrame:
        """Mart rows of the given purchase days, from everything received."""
        orders = self.received("shop_orders")
        on_days = orders.join(
            F.broadcast(days.select(F.col("order_date").alias("_day"))),
            F.to_date("order_purchase_timestamp") == F.col("_day"),
            "left_semi",
        )
        return self.build(self._catalog(on_days))

    def _touched_days(self, batch: Mapping[str, DataFrame]) -> list[dt.date]:
        """Purchase days of orders in the batch or named by its child rows.

        Only orders of days that the batch's own orders leave untouched are
        matched with its child rows; without such days nothing is joined.
        """
        day = F.to_date("order_purchase_timestamp")

        def days(orders: DataFrame) -> set[dt.date]:
            return {r["day"] for r in orders.select(day.alias("day")).where("day is not null").distinct().collect()}

        touched = days(batch["shop_orders"]) if "shop_orders" in batch else set()
        named = [batch[c].select("order_id") for c in CHILDREN if c in batch and c in self.streamed]
        if named:
            received = self.received("shop_orders")
            others = sorted(days(received) - touched)
            if others:
                on_others = received.join(F.broadcast(self._days(others)), day == F.col("order_date"), "left_semi")
                touched |= days(on_others.join(reduce(DataFrame.union, named), "order_id", "left_semi"))
        return sorted(touched)

    def _days(self, days: list[dt.date]) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in days], "order_date date")

    def apply(self, batch_id, batch: Mapping[str, DataFrame]) -> bool:
        """Merge one batch; returns False when it was applied before."""
        bid = str(batch_id)
        if self.is_applied(bid):
            return False
        previous = self._latest_version()
        stored = {}
        for table, rows in batch.items():
            if table not in self.streamed:
                continue
            conformed = rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
            path = f"{self.store}/raw/{table}/batch={bid}"
            conformed.write.mode("overwrite").parquet(path)
            stored[table] = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        days_df = self._days(self._touched_days(stored))
        fresh = self._recompute(days_df)
        if previous is None:
            merged = fresh
        else:
            kept = self.spark.read.parquet(f"{self.store}/mart/v={previous}").join(
                F.broadcast(days_df), "order_date", "left_anti"
            )
            merged = kept.unionByName(fresh)
        merged.write.mode("overwrite").parquet(f"{self.store}/mart/v={bid}")
        seq = self.applied_count() + 1
        self.spark.createDataFrame(
            [(bid, bid, seq)], "batch string, version string, seq int"
        ).withColumn("applied_at", F.current_timestamp()).write.mode("overwrite").parquet(
            f"{self.store}/log/{bid}"
        )
        return True
