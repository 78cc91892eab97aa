"""Lazily built layers over one folder of landed feeds.

``Warehouse(spark, raw_dir)`` exposes bronze, silver, star and mart frames
as memoised attributes.  Each is a lazy plan; the silver tables, which
nearly every mart reads, are persisted (memory, spilling to disk) so one
session computes them once.  A batch run
writes the same frames to storage instead (:mod:`tillwise.plans.batch`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import silver as S
from tillwise.operators import star
from tillwise.sources.feeds import ENTITIES, bronze_lines, read_feed


class Warehouse:
    """All layers derived from the feeds in ``raw_dir``.

    ``tables`` stand in for tables of that folder. ``bronze`` holds bronze
    tables that a run has stored: they are read as they are, while the feeds
    stay what they are compared with.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, persist: bool = True,
                 tables: dict[str, DataFrame] | None = None, bronze: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.persist = persist
        self._tables = tables or {}
        self._bronze: dict[str, DataFrame] = dict(bronze or {})
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Unpersist every frame this warehouse persisted."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # -- raw and bronze ----------------------------------------------------
    def raw(self, entity: str) -> DataFrame:
        """The landed feed table of ``entity`` (or an injected replacement)."""
        if entity in self._tables:
            return self._tables[entity]
        return read_feed(self.spark, self.raw_dir, entity)

    def bronze(self, entity: str) -> DataFrame:
        if entity not in self._bronze:
            # Of the feed itself nothing is kept: reading it again costs no more than reading a copy.
            self._bronze[entity] = bronze_lines(self.raw(entity), entity, self._keep)
        return self._bronze[entity]

    def table(self, name: str) -> DataFrame:
        """Any non-feed table of the folder, e.g. ``landed_files``."""
        if name in self._tables:
            return self._tables[name]
        return self.spark.read.parquet(f"{self.raw_dir.rstrip('/')}/{name}.parquet")

    # -- silver ------------------------------------------------------------
    @cached_property
    def silver_orders(self) -> DataFrame:
        return self._keep(S.silver_orders(self.bronze("orders")))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._keep(S.silver_customers(self.bronze("customers")))

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._keep(S.silver_products(self.bronze("products")))

    @cached_property
    def silver_payments(self) -> DataFrame:
        return self._keep(S.silver_payments(self.bronze("payments")))

    @cached_property
    def silver_returns(self) -> DataFrame:
        return self._keep(S.silver_returns(self.bronze("returns")))

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return self._keep(S.silver_inventory(self.bronze("inventory")))

    @cached_property
    def silver_marketing(self) -> DataFrame:
        return self._keep(S.silver_marketing(self.bronze("marketing")))

    def silver(self, entity: str) -> DataFrame:
        return getattr(self, f"silver_{entity}")

    # -- star --------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.silver_orders, "order_date")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(star.dim_customer(self.silver_customers))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(star.dim_product(self.silver_products))

    @cached_property
    def dim_lookups(self) -> DataFrame:
        return self._keep(star.dim_lookups(self.silver_orders, self.silver_products, self.silver_payments))

    @property
    def dim_channel(self) -> DataFrame:
        return star.lookup_rows(self.dim_lookups, "channel")

    @property
    def dim_location(self) -> DataFrame:
        return star.lookup_rows(self.dim_lookups, "location")

    @property
    def dim_supplier(self) -> DataFrame:
        return star.lookup_rows(self.dim_lookups, "supplier")

    @property
    def dim_payment_method(self) -> DataFrame:
        return star.lookup_rows(self.dim_lookups, "payment_method")

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return self._keep(star.dim_campaign(self.silver_marketing))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Enriched order lines: silver columns, cost, profit and keys, without that of the customer.

        Not kept: small dimensions are looked up as fast as a second copy of all lines is read.
        """
        return star.order_lines(self.silver_orders, self.dim_product, self.dim_lookups)

    @cached_property
    def keyed_lines(self) -> DataFrame:
        """:attr:`order_lines` with the customer's key."""
        return self._keep(star.with_customer_keys(self.order_lines, self.dim_customer))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.keyed_lines)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.silver_payments, self.dim_lookups)

    @cached_property
    def return_lines(self) -> DataFrame:
        """Return fact with the silver product_id and return_date kept."""
        return self._keep(star.fact_returns_enriched(self.silver_returns, self.silver_orders, self.dim_product))

    @cached_property
    def fact_returns(self) -> DataFrame:
        return self.return_lines.select(
            "return_id", "order_id", "product_key", "date_key", "quantity_returned", "order_unit_price",
            "return_value", "return_reason")

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return star.fact_inventory(self.silver_inventory, self.silver_products, self.dim_product,
                                   self.dim_lookups)

    @cached_property
    def fact_marketing(self) -> DataFrame:
        return star.fact_marketing(self.silver_marketing, self.dim_campaign, self.dim_lookups)

    @cached_property
    def as_of(self):
        """Greatest order date: the reference day of recency windows."""
        return self.silver_orders.agg(F.max("order_date")).first()[0]


_OPEN: dict[tuple, Warehouse] = {}


PERSIST_SETTING = "tillwise.persist"


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The session's shared :class:`Warehouse` for ``raw_dir``.

    Shared layers are persisted (memory, spilling to disk) unless the
    session sets ``tillwise.persist=false``, e.g. for one-off jobs over very
    large feeds where the written layers of a batch run are the better cut.
    """
    key = (id(spark), raw_dir.rstrip("/"))
    if key not in _OPEN:
        keep = spark.conf.get(PERSIST_SETTING, "true").lower() != "false"
        _OPEN[key] = Warehouse(spark, raw_dir, persist=keep)
    return _OPEN[key]


__all__ = ["Warehouse", "warehouse", "ENTITIES"]
