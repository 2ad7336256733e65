"""Structured Streaming jobs over app events.

Both jobs read app events as a stream (a Parquet file, or the files that
arrive in a folder), keep the rows they need, and hand each micro-batch to ``foreachBatch``:

* an event is identified by a hash of all its columns, so an exact repeat is
  the same event;
* events already stored by earlier batches are dropped (anti-join on the key
  against the stored batches), which makes repeats across batches count once;
* the batch's contribution is written to its own partitions
  ``event_date=D/batch_id=N`` with dynamic partition overwrite, so a batch
  re-run after a failure replaces its own output instead of adding to it,
  and the repeat check reads only the event dates a batch touches.

Progress lives in the stream's checkpoint folder, so a restarted query
resumes after the last committed batch. The maintained result is the
aggregate of all stored contributions, read as a batch query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions.text import normalize_text
from ..operators.search import WHITE_SPACE, cart_items, event_params
from ..plans.store import TableStore
from ..sources.schemas import SCHEMAS

EVENT_COLUMNS = ["event_name", "event_date", "event_ts", "platform", "geo_country", "geo_region", "params", "items"]


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """App events of the table at ``path``, one Parquet file or a folder in which more arrive."""
    reader = spark.readStream.schema(SCHEMAS["app_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path has to be a folder; a pattern may match a file as well.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def event_key() -> F.Column:
    """A stable identity of an event: SHA-256 of all its columns (exact repeats share it).

    The event time enters as epoch microseconds, so the key does not depend on
    the session time zone of the run that computes it.
    """
    cols = [F.unix_micros("event_ts").alias("event_ts") if c == "event_ts" else F.col(c) for c in EVENT_COLUMNS]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def cart_item_contributions(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per counted cart item of distinct events: event_date, sku, quantity and the event key."""
    carts = events.where(
        (F.col("event_name") == cfg.cart_event) & F.col("platform").isNotNull() & (F.col("platform") != cfg.web_platform)
    )
    items = carts.select("event_date", "event_key", F.explode(cart_items("items")).alias("it"))
    space = F.lit(WHITE_SPACE)
    qty = F.trim(F.col("it.quantity"), space).try_cast("bigint")
    return items.select(
        "event_date", "event_key", F.trim(F.col("it.item_id"), space).alias("sku"), qty.alias("quantity")
    ).where(F.col("sku").isNotNull() & F.col("quantity").isNotNull())


def search_contributions(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per counted search of distinct events: event_date, normalised term, session id and the event key."""
    searches = events.where((F.col("event_name") == cfg.search_event) & F.col("platform").isin(*cfg.app_platforms))
    params = event_params("params")
    rows = searches.select(
        "event_date", "event_key", params["ga_session_id"].alias("session_id"),
        normalize_text(params["search_term"]).alias("term"),
    )
    return rows.where(F.col("session_id").isNotNull() & F.col("term").isNotNull() & (F.col("term") != ""))


class ContributionSink:
    """``foreachBatch`` sink: de-duplicate events, drop those stored earlier, store the batch's contributions.

    ``contribute`` turns distinct new events (with their ``event_key``) into
    the rows to store (with ``event_date``); they are written under
    ``event_date=D/batch_id=N``.
    """

    def __init__(self, store: TableStore, name: str, contribute):
        self.store = store
        self.name = name
        self.contribute = contribute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.withColumn("event_key", event_key()).dropDuplicates(["event_key"])
        if self.store.exists(self.name):
            # Exact repeats share their event date, so only the stored dates
            # this batch touches are compared (partition pruning on event_date).
            days = events.select("event_date").distinct()
            stored = self.store.read(self.name, "event_key string, event_date date, batch_id long")
            seen = (
                stored.where(F.col("batch_id") < batch_id)
                .join(days, "event_date", "left_semi")
                .select("event_key")
                .distinct()
            )
            events = events.join(seen, "event_key", "left_anti")
        rows = self.contribute(events).withColumn("batch_id", F.lit(batch_id))
        self.store.overwrite_partitions(rows, self.name, ["event_date", "batch_id"])


def run_stream(events: DataFrame, contribute, store: TableStore, name: str, available_now: bool = True):
    """Start the stream into its sink; with ``available_now`` it processes what is there and stops."""
    writer = (
        events.writeStream.foreachBatch(ContributionSink(store, name, contribute))
        .option("checkpointLocation", store.path(f"{name}__checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def cart_quantities(store: TableStore, name: str = "stream_cart_items") -> DataFrame:
    rows = store.read_or_empty(name, "event_key string, sku string, quantity long, event_date date, batch_id long")
    return rows.groupBy("event_date", "sku").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.countDistinct("event_key").alias("cart_events")
    )


def search_sessions(store: TableStore, name: str = "stream_searches") -> DataFrame:
    rows = store.read_or_empty(name, "event_key string, session_id string, term string, event_date date, batch_id long")
    return rows.groupBy("event_date", "term").agg(
        F.countDistinct("session_id").alias("sessions"), F.countDistinct("event_key").alias("searches")
    )


def stream_cart_quantities(spark: SparkSession, path: str, store: TableStore,
                           cfg: ReportConfig = DEFAULT, name: str = "stream_cart_items") -> DataFrame:
    """Maintain cart quantities per UTC day and product from the event stream; return the current totals."""
    run_stream(event_stream(spark, path), lambda ev: cart_item_contributions(ev, cfg), store, name)
    return cart_quantities(store, name)


def stream_search_sessions(spark: SparkSession, path: str, store: TableStore,
                           cfg: ReportConfig = DEFAULT, name: str = "stream_searches") -> DataFrame:
    """Maintain distinct searching sessions per UTC day and term from the event stream; return the current counts."""
    run_stream(event_stream(spark, path), lambda ev: search_contributions(ev, cfg), store, name)
    return search_sessions(store, name)
