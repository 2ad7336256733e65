"""Storing the daily report as a named table, and refreshing it incrementally.

A version of the report is a table of its days, ``<name>_days``. For every
order day it says which run's folder holds the day's order-line roll-up and
which holds its report rows. A refresh writes new folders for the days that
changed and names the old ones for all others, whose files stay as they are.
The table of days is written last, so a run that stops leaves the version
before it current, for any session. Earlier folders stay until an operator's
retention policy removes them.

What changed is found in two steps:

* *Days.* A fingerprint of each day's order lines and of its month's customer
  tiers tells which days have to be rolled up again. Only their lines are read
  a second time.
* *Products.* Every other table reaches the report through one of three small
  ones: the priced daily sales, the competitor prices and the top-searched
  products. Each is fingerprinted by product. From there on, all steps
  (simulated price, look-backs, comparison) stay within one product, so only
  products with a new fingerprint are computed again.

Their rows are then compared with the stored ones, and only days on which they
differ are replaced. Settings are not compared: after a change of
``ReportConfig`` the report has to be published anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import DEFAULT, ReportConfig
from ..operators.economics import simulate_regular_price
from ..sources import Sources
from .pipeline import PricingPipeline
from .report import build_report
from .store import TableStore, run_id

DAYS = "order_day date, lines decimal(38,0), tiers decimal(38,0), rollup_run string, report_run string"
SERIES = "layer string, sku string, rows decimal(38,0)"


def current_version(store: TableStore, name: str) -> str | None:
    """The id of the report's newest complete version, or None before the first publication."""
    folder = store.latest_version(f"{name}_days")
    return folder and folder.rsplit("=", 1)[1]


def _fingerprint(table: DataFrame) -> Column:
    """A sum over whole rows, whatever their order. NULLs count by their place, which the hash alone would skip."""
    missing = [F.col(c).isNull() for c in table.columns]
    return F.sum(F.xxhash64(*table.columns, *missing).cast("decimal(20,0)")).cast("decimal(38,0)")


def day_fingerprints(sources: Sources) -> DataFrame:
    """``order_day, lines, tiers``: changes whenever a day's lines or its month's tiers do."""
    lines, tiers = sources.order_lines.where("created_at is not null"), sources.customer_tiers
    days = lines.groupBy(F.to_date("created_at").alias("order_day")).agg(_fingerprint(lines).alias("lines"))
    months = tiers.groupBy("month").agg(_fingerprint(tiers).alias("tiers"))
    days = days.join(months, F.trunc("order_day", "month") == F.col("month"), "left")
    # Taken now: lines that arrive while a version is built belong to the next one.
    return days.select("order_day", "lines", "tiers").checkpoint()


def _by_series(layer: str, table: DataFrame) -> DataFrame:
    rows = table.where(F.col("sku").isNotNull())
    return rows.groupBy("sku").agg(_fingerprint(rows).alias("rows")).select(F.lit(layer).alias("layer"), "sku", "rows")


def _changed(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """The distinct keys of rows that only one of two tables has, as the column ``changed``."""
    rows = now.exceptAll(before).union(before.exceptAll(now))
    return rows.select(F.col(key).alias("changed")).distinct().checkpoint()


def stored_days(store: TableStore, name: str, days: DataFrame, run: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a table whose days lie in the folders of different runs; column ``run`` of ``days`` names them.

    The list of folders has one entry for each calendar day.
    """
    places = days.where(F.col(run).isNotNull()).select("order_day", run).collect()
    if not places and schema is not None:
        return store.spark.createDataFrame([], schema)
    paths = [store.path(f"{name}/version={place[run]}/order_day={place['order_day']}") for place in places]
    reader = store.spark.read.option("basePath", store.path(name))
    rows = (reader.schema(schema) if schema is not None else reader).parquet(*paths)
    return rows.select(*(schema.names if schema is not None else [c for c in rows.columns if c != "version"]))


def published_report(store: TableStore, name: str, schema: StructType | None = None) -> DataFrame:
    """The current version of the stored report, also registered as the view ``name`` of this session."""
    days = store.read(f"{name}_days/version={current_version(store, name)}", DAYS)
    report = stored_days(store, name, days, "report_run", schema)
    report = report.select("order_day", *[c for c in report.columns if c != "order_day"])
    report.createOrReplaceTempView(name)
    return report


def _written_days(store: TableStore, name: str, run: str, schema: StructType) -> DataFrame:
    """The days for which a run wrote rows, as the column ``written_day``."""
    rows = store.read(f"{name}/version={run}", schema)
    return rows.select(F.col("order_day").alias("written_day")).distinct()


def _replaced_days(store: TableStore, name: str, run: str, old: DataFrame, new: DataFrame, products: DataFrame) -> DataFrame:
    """Write the days on which the rows of ``products`` differ; ``changed, written`` says which, and whether rows are left."""
    def of_products(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(products, F.col("sku") == F.col("changed"), how)

    def by_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_day").agg(_fingerprint(rows).alias("rows"))

    days = _changed(by_day(new), by_day(of_products(old, "left_semi")), "order_day")
    rows = of_products(old, "left_anti").unionByName(new)
    rows = rows.join(days, F.col("order_day") == F.col("changed"), "left_semi").checkpoint()
    store.write_version(rows, name, run, "order_day")
    left = rows.select(F.col("order_day").alias("left_day")).distinct()
    return days.join(left, F.col("changed") == F.col("left_day"), "left").select("changed", F.col("left_day").isNotNull().alias("written"))


def _bring_up_to_date(sources: Sources, store: TableStore, name: str, cfg: ReportConfig, version: str | None) -> DataFrame:
    """Write what differs from ``version`` as a new version; everything does if it is None."""
    spark, run = store.spark, run_id()
    pipe = PricingPipeline(sources, cfg)
    schema = build_report(pipe).schema
    if version:
        before, series_before = store.read(f"{name}_days/version={version}", DAYS), store.read(f"{name}_series/version={version}", SERIES)
    else:
        before, series_before = spark.createDataFrame([], DAYS), spark.createDataFrame([], SERIES)

    now = day_fingerprints(sources)
    changed_days = _changed(now, before.select(*now.columns), "order_day")
    fresh = sources.order_lines.join(changed_days, F.to_date("created_at") == F.col("changed"), "left_semi")
    rolled = PricingPipeline(sources.replace(order_lines=fresh), cfg).rolled_lines
    # A changed day without lines in scope has no folder.
    if changed_days.isEmpty():
        fresh_days = spark.createDataFrame([], "written_day date")
    else:
        store.write_version(rolled, f"{name}_rollup", run, "order_day")
        fresh_days = _written_days(store, f"{name}_rollup", run, rolled.schema)
    earlier = before.select(F.col("order_day").alias("_day"), F.col("rollup_run").alias("_rollup"), "report_run").join(
        changed_days.withColumnRenamed("changed", "again"), F.col("_day") == F.col("again"), "left"
    )
    days = now.join(earlier, F.col("order_day") == F.col("_day"), "full").join(
        fresh_days, F.col("order_day") == F.col("written_day"), "left"
    ).select(
        F.coalesce("order_day", "_day").alias("order_day"), "lines", "tiers",
        F.when(F.col("written_day").isNotNull(), F.lit(run)).when(F.col("again").isNull(), F.col("_rollup")).alias("rollup_run"),
        "report_run",
    ).checkpoint()

    priced = pipe.priced_from(pipe.daily_from(stored_days(store, f"{name}_rollup", days, "rollup_run", rolled.schema))).checkpoint()
    prices, top = pipe.competitor_prices.checkpoint(), pipe.search["top"].checkpoint()
    series = _by_series("sales", priced).union(_by_series("prices", prices)).union(_by_series("searches", top)).checkpoint()
    products = _changed(series, series_before, "sku")
    if version and changed_days.isEmpty() and products.isEmpty():
        return published_report(store, name, schema)

    affected = simulate_regular_price(priced.join(products, F.col("sku") == F.col("changed"), "left_semi"))
    new = build_report(pipe, economics=affected, prices=prices, top=top)
    if version:
        old = stored_days(store, name, before, "report_run", schema)
        replaced = _replaced_days(store, name, run, old, new.checkpoint(), products)
    else:  # no stored rows to compare with: all days are new
        store.write_version(new, name, run, "order_day")
        replaced = _written_days(store, name, run, schema).select(F.col("written_day").alias("changed"), F.lit(True).alias("written"))
    days = days.join(replaced, F.col("order_day") == F.col("changed"), "left").withColumn(
        "report_run", F.when(F.col("written"), F.lit(run)).when(F.col("written").isNull(), F.col("report_run"))
    )
    # Days that lost all their lines are left out, so that they count as new if lines return.
    store.write_version(series, f"{name}_series", run)
    store.write_version(days.where("lines is not null").select(*now.columns, "rollup_run", "report_run").coalesce(1), f"{name}_days", run)
    return published_report(store, name, schema)


def publish_pricing_report(sources: Sources, store: TableStore, name: str = "pricing_comparison",
                           cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Compute the daily report from all its tables and publish it as a new version."""
    return _bring_up_to_date(sources, store, name, cfg, None)


def refresh_pricing_report_incremental(sources: Sources, store: TableStore, name: str = "pricing_comparison",
                                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Publish a new version if any table changed the report, computing only the products and replacing only the days affected."""
    return _bring_up_to_date(sources, store, name, cfg, current_version(store, name))
