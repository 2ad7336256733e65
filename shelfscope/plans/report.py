"""The daily pricing comparison report.

One row per day, product, sold SKU, customer segment and promotion/pack
attributes, with unit sales, combo allocation, discount, simulated regular
price, both competitors' prices and the comparison with them, week and month
look-backs, costs and the top-search flag.

``pricing_comparison_report`` is the current report. With
``cfg.as_written`` it reproduces the legacy report's literal figures (first
competitor's card price copied to the second, one look-back value per series,
discount against the net price, secondary prices in whole currency units).
``pricing_comparison_basic_report`` is the earlier version: curated links
only, no costs, no plausibility band and no search flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators import search
from ..sources import Sources
from .pipeline import PricingPipeline

KEY_COLUMNS = ["order_day", "sku", "sold_sku"]
PRODUCT_COLUMNS = ["category", "description", "label", "family", "brand", "segment"]
FLAG_COLUMNS = ["in_promo", "pack_factor", "regular_price", "campaign", "is_nbo", "abc_class", "is_pack", "is_combo"]


def _competitor_columns(cfg: ReportConfig) -> list[str]:
    cols = []
    for kind in ("regular", "current", "card"):
        cols += [f"{c.column}_{kind}" for c in cfg.competitors]
    for c in cfg.competitors:
        cols += [f"{c.column}_{k}_revenue" for k in ("regular", "current", "card")]
    for c in cfg.competitors:
        cols += [f"{c.column}_current_discount", f"{c.column}_card_discount"]
    for c in cfg.competitors:
        cols += [f"{c.column}_current_index", f"{c.column}_card_index"]
    return cols


def report_columns(cfg: ReportConfig = DEFAULT, with_cost: bool = True, with_search: bool = True) -> list[str]:
    sales = ["units", "revenue", "month_price", "ratio", "allocated_revenue"]
    if with_cost:
        sales.append("allocated_cost")
    sales += ["simulated_revenue", "unit_price", "regular_unit_price"]
    if with_cost:
        sales.append("unit_cost")
    sales += ["simulated_price", "regular_revenue", "discount", "discount_value"]
    lookback = ["price_lw", "price_lm"] + (["cost_lw", "cost_lm"] if with_cost else [])
    lookback += ["revenue_at_lw", "revenue_at_lm"] + (["cost_at_lw", "cost_at_lm"] if with_cost else [])
    cols = KEY_COLUMNS + PRODUCT_COLUMNS + FLAG_COLUMNS + sales + _competitor_columns(cfg) + lookback + ["month", "week"]
    if with_search:
        cols += ["is_top_search", "estimated_searches"]
    return cols


def finalize_report(rows: DataFrame, cfg: ReportConfig = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """Add label, month and week; cap the simulated price; drop warm-up days and repeated rows.

    The simulated price is capped at the regular unit price (the simulated
    revenue keeps the uncapped price). Rows before ``report_from`` only served
    the look-backs and are dropped here, after every window has run.
    """
    capped = F.when(
        F.col("simulated_price") > F.col("regular_unit_price"), F.col("regular_unit_price")
    ).otherwise(F.col("simulated_price"))
    out = (
        rows.withColumn("label", F.concat(F.col("description"), F.lit(" ("), F.col("sku"), F.lit(")")))
        .withColumn("month", F.month("order_day"))
        .withColumn("week", F.weekofyear("order_day"))
        .withColumn("simulated_price", capped)
        .where(F.col("order_day") >= F.lit(cfg.report_from))
    )
    if columns is not None:
        out = out.select(*columns)
    return out.distinct()


def build_report(pipe: PricingPipeline, with_cost: bool = True, with_search: bool = True, band: bool = True,
                 prices: DataFrame | None = None, economics: DataFrame | None = None, top: DataFrame | None = None) -> DataFrame:
    """Economics, look-backs, competitor comparison, finishing, top-search flag.

    The look-back windows run right after the simulated-price window, whose
    (sku, segment) partitioning they reuse; the competitor prices and the
    top-search products are then joined.
    """
    cfg = pipe.cfg
    econ = pipe.economics if economics is None else economics
    prices = pipe.competitor_prices if prices is None else prices
    rows = pipe.compare(pipe.with_history(econ), prices, band=band)
    cols = report_columns(cfg, with_cost=with_cost, with_search=False)
    out = finalize_report(rows, cfg, cols)
    if with_search:
        out = search.flag_top_searched(out, pipe.search["top"] if top is None else top)
    return out


def pricing_comparison_report(sources: Sources, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The 63-column daily report."""
    return build_report(PricingPipeline(sources, cfg))


def pricing_comparison_report_as_written(sources: Sources, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The daily report with the legacy report's literal figures."""
    return build_report(PricingPipeline(sources, cfg.as_written))


def pricing_comparison_basic_report(sources: Sources, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The 55-column earlier report: curated competitor links only, no cost, no band, no search flag.

    Products that the first master lacks are described by the logistics master.
    """
    pipe = PricingPipeline(sources, cfg.with_(use_matches=False), (sources.products_fallback,))
    return build_report(pipe, with_cost=False, with_search=False, band=False)


def sku_history(report: DataFrame, sku: str) -> DataFrame:
    """All report rows of one product."""
    return report.where(F.col("sku") == F.lit(sku))


def best_selling_sku(daily: DataFrame) -> DataFrame:
    """The unit product with the most units sold in the reported days; the smallest SKU of equals."""
    sold = daily.where(F.col("sku").isNotNull() & (F.col("order_day") >= F.lit(DEFAULT.report_from)))
    return sold.groupBy("sku").agg(F.sum("units").alias("_units")).orderBy(F.desc("_units"), "sku").limit(1).select("sku")


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("order_day").asc_nulls_last(), F.col("sku").asc_nulls_last())


def preview_rows(df: DataFrame, n: int = 100, order_by: tuple[str, ...] = ("day", "sku")) -> DataFrame:
    """First ``n`` rows in the given order (a top-n sort, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
