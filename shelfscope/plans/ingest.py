"""Loading raw feeds into typed, de-duplicated, day-partitioned tables.

Each loader reads through the declared schema, drops exact repeats, sets
invalid rows aside in a quarantine table with a reason, and writes the rest
partitioned by day. Loads are idempotent:

* order lines and app events are appended only when not stored yet (NULL-safe
  anti-join against the stored partitions the batch touches), so a rerun or a
  restart after a stop adds no repeats;
* competitor scrapes replace each day they carry (dynamic partition
  overwrite), so reloading a day replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.search import cart_items, event_params
from .store import TableStore, new_rows

LINE_COLUMNS = [
    "order_id", "created_at", "sold_sku", "item_pack_sku", "category", "description", "reseller_id", "facility",
    "country", "status", "coupon", "quantity", "gross_value", "net_value", "loaded_at",
]


def _append_new(store: TableStore, rows: DataFrame, name: str, partition: str) -> None:
    if store.exists(name):
        rows = new_rows(rows, store.read(name, schema=rows.schema), rows.columns, partition)
    store.append(rows, name, partition)


def order_line_reason():
    return (
        F.when(F.col("sold_sku").isNull(), "missing sold_sku")
        .when(F.col("created_at").isNull(), "missing created_at")
        .when(F.col("quantity").isNull(), "missing quantity")
        .when(F.col("gross_value").isNull(), "missing gross_value")
        .when(F.col("quantity") < 0, "negative quantity")
        .when(F.col("gross_value") < 0, "negative gross_value")
    )


def ingest_order_lines(raw: DataFrame, store: TableStore, name: str = "order_lines") -> DataFrame:
    """Store valid distinct order lines partitioned by ``order_day``; quarantine the rest with a reason."""
    rows = raw.select(*LINE_COLUMNS).distinct().withColumn("_reason", order_line_reason())
    rows = rows.withColumn("order_day", F.to_date("created_at"))
    valid = rows.where(F.col("_reason").isNull()).drop("_reason")
    bad = rows.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    _append_new(store, valid, name, "order_day")
    _append_new(store, bad, f"{name}_quarantine", "order_day")
    return store.read(name, schema=valid.schema)


def event_reason():
    object_ok = event_params("params").isNotNull()
    items_ok = F.col("items").isNull() | cart_items("items").isNotNull()
    return F.when(~F.coalesce(object_ok, F.lit(False)), "params is not a JSON object").when(
        ~F.coalesce(items_ok, F.lit(False)), "items is not a JSON array"
    )


def ingest_app_events(raw: DataFrame, store: TableStore, name: str = "app_events") -> DataFrame:
    """Store parsed distinct app events partitioned by ``event_date``; quarantine unparseable payloads."""
    cols = ["event_name", "event_date", "event_ts", "platform", "geo_country", "geo_region", "params", "items"]
    rows = raw.select(*cols).distinct().withColumn("_reason", event_reason())
    bad = rows.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    params = event_params("params")
    valid = rows.where(F.col("_reason").isNull()).select(
        "event_name", "event_date", "event_ts", "platform", "geo_country", "geo_region",
        params["ga_session_id"].alias("session_id"),
        params["search_term"].alias("search_term"),
        cart_items("items").alias("cart_items"),
        F.col("params").alias("_params"), F.col("items").alias("_items"),
    )
    # The raw payloads stay in the stored rows (as _params, _items) so that a
    # rerun recognises stored events exactly; readers select the parsed fields.
    _append_new(store, valid, name, "event_date")
    _append_new(store, bad, f"{name}_quarantine", "event_date")
    return store.read(name, schema=valid.schema).drop("_params", "_items")


def scrape_reason():
    no_price = F.col("regular").isNull() & F.col("current").isNull() & F.col("card").isNull()
    return (
        F.when(F.col("url").isNull(), "missing url")
        .when(F.col("day").isNull(), "missing day")
        .when(no_price, "no price")
    )


def ingest_competitor_scrapes(raw: DataFrame, store: TableStore, name: str = "competitor_scrapes") -> DataFrame:
    """Store distinct valid scrapes partitioned by ``day``; each loaded day replaces the stored one."""
    cols = ["site", "url", "day", "regular", "current", "card", "scraped_at"]
    rows = raw.select(*cols).distinct().withColumn("_reason", scrape_reason())
    valid = rows.where(F.col("_reason").isNull()).drop("_reason")
    bad = rows.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    # A day without valid rows is overwritten by one empty row, which readers leave out.
    emptied = rows.groupBy("day").agg(F.max(F.col("_reason").isNull()).alias("some")).where("day is not null and not some")
    replaced = valid.unionByName(emptied.select("day"), allowMissingColumns=True)
    store.overwrite_partitions(replaced, name, "day")
    _append_new(store, bad, f"{name}_quarantine", "site")
    return store.read(name, schema=valid.schema).where(F.col("url").isNotNull()).select(*cols)
