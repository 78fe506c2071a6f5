"""``Marketplace``: the lazy catalog of facts built from the raw tables.

Every attribute is a DataFrame built on first access and shared afterwards,
so a report that asks for ``orders_fact`` and ``order_items_fact`` builds one
plan in which Spark can reuse exchanges. Nothing runs until an action.
Catalyst removes roll-ups and lookups that a report does not use, so narrow
questions do not pay for the wide fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import facts as fx
from marketlens.sources.readers import Sources


class Marketplace:
    """Facts of one analysis window over a set of raw tables."""

    def __init__(self, sources: Sources, window: tuple[str, str] = fx.DEFAULT_WINDOW) -> None:
        self.sources = sources
        self.window = window

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        window: tuple[str, str] = fx.DEFAULT_WINDOW,
    ) -> Marketplace:
        """Catalog over the raw tables stored under ``root``."""
        return cls(Sources(spark, root, fmt), window)

    def with_stored_orders(self, orders_fact: DataFrame) -> Marketplace:
        """The same catalog over a stored ``orders_fact``, so the other facts don't build it again."""
        out = Marketplace(self.sources, self.window)
        out.orders = out.orders_fact = orders_fact
        return out

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # order set and restricted children
    @cached_property
    def orders(self) -> DataFrame:
        return fx.orders_in_window(self.sources["shop_orders"], *self.window)

    @cached_property
    def lines(self) -> DataFrame:
        return fx.restrict_to_orders(self.sources["order_lines"], self.orders)

    @cached_property
    def payments(self) -> DataFrame:
        return fx.restrict_to_orders(self.sources["order_payments"], self.orders)

    @cached_property
    def reviews(self) -> DataFrame:
        return fx.restrict_to_orders(self.sources["order_reviews"], self.orders)

    # roll-ups and dimensions
    @cached_property
    def item_rollup(self) -> DataFrame:
        return fx.order_item_rollup(self.lines)

    @cached_property
    def payment_rollup(self) -> DataFrame:
        return fx.order_payment_rollup(self.payments)

    @cached_property
    def review_rollup(self) -> DataFrame:
        return fx.order_review_rollup(self.reviews)

    @cached_property
    def zip_geolocation(self) -> DataFrame:
        return fx.zip_geolocation(self.sources["zip_points"])

    @cached_property
    def product_dimension(self) -> DataFrame:
        return fx.product_dimension(self.sources["products"], self.sources["category_names"])

    # facts
    @cached_property
    def orders_fact(self) -> DataFrame:
        return fx.orders_fact(
            self.orders,
            self.item_rollup,
            self.payment_rollup,
            self.review_rollup,
            self.sources["buyers"],
            self.zip_geolocation,
        )

    @cached_property
    def order_items_fact(self) -> DataFrame:
        return fx.order_items_fact(
            self.sources["order_lines"], self.orders_fact, self.product_dimension, self.sources["merchants"]
        )

    @cached_property
    def payments_fact(self) -> DataFrame:
        return fx.payments_fact(self.sources["order_payments"], self.orders_fact)

    @cached_property
    def sold_lines(self) -> DataFrame:
        return fx.sold_lines(self.sources["order_lines"], self.orders_fact)

    @cached_property
    def seller_orders(self) -> DataFrame:
        return fx.seller_orders(self.lines, self.orders_fact)

    @cached_property
    def seller_orders_fact(self) -> DataFrame:
        return fx.seller_orders_fact(self.seller_orders, self.sources["merchants"])


class PublishedFacts:
    """The same fact attributes, read from a publication instead of built.

    Reports accept either object: both expose ``orders_fact``,
    ``order_items_fact``, ``payments_fact`` and ``seller_orders_fact``.
    """

    def __init__(self, tables: dict[str, DataFrame]) -> None:
        self.tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)
