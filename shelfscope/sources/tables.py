"""Loading the raw tables.

``load_source`` reads one table from a folder of Parquet files (one
``<name>.parquet`` per table) or from the session catalog, and casts it to its
declared schema. ``Sources`` bundles the tables of one data set and loads each
lazily, so a job only scans what its plan needs; Catalyst then prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_source(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Read table ``name`` and cast it to its declared schema.

    ``location`` is a folder holding ``<name>.parquet``; without it the table is
    read from the session catalog under the same name.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLES)}")
    if location is None:
        df = spark.table(name)
    else:
        df = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
    return _conform(df, name)


class Sources:
    """The raw tables of one data set, loaded on first use."""

    def __init__(self, spark: SparkSession, location: str | None = None, overrides: dict | None = None):
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return _conform(self._overrides[name], name)
        return load_source(self.spark, name, self.location)

    def replace(self, **frames: DataFrame) -> "Sources":
        merged = {**self._overrides, **frames}
        return Sources(self.spark, self.location, merged)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def customer_tiers(self) -> DataFrame:
        return self.table("customer_tiers")

    @cached_property
    def app_events(self) -> DataFrame:
        return self.table("app_events")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def products_fallback(self) -> DataFrame:
        return self.table("products_fallback")

    @cached_property
    def pack_components(self) -> DataFrame:
        return self.table("pack_components")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @cached_property
    def stock_daily(self) -> DataFrame:
        return self.table("stock_daily")

    @cached_property
    def curated_links(self) -> DataFrame:
        return self.table("curated_links")

    @cached_property
    def competitor_scrapes(self) -> DataFrame:
        return self.table("competitor_scrapes")

    @cached_property
    def product_matches(self) -> DataFrame:
        return self.table("product_matches")

    @cached_property
    def cost_changes(self) -> DataFrame:
        return self.table("cost_changes")

    @cached_property
    def sku_catalog(self) -> DataFrame:
        return self.table("sku_catalog")
