"""The pricing pipeline as a set of lazily built DataFrames.

``PricingPipeline`` wires the operators into the daily report. Each stage is a
property returning a DataFrame (a logical plan; nothing runs until an action),
so a caller asking for one stage only pays for the plan under it, and Catalyst
sees the whole chain to prune columns and push filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators import competitors as comp
from ..operators import costs, economics, history, orders, promos, search
from ..sources import Sources


class PricingPipeline:
    """``fallback_products`` are further product masters, asked in turn for what the first one lacks."""

    def __init__(self, sources: Sources, cfg: ReportConfig = DEFAULT, fallback_products: tuple[DataFrame, ...] = ()):
        self.src = sources
        self.cfg = cfg
        self.fallback_products = fallback_products

    # ------------------------------------------------------------ order lines

    @cached_property
    def scoped_lines(self) -> DataFrame:
        return orders.scope_order_lines(self.src.order_lines, self.cfg)

    @cached_property
    def segmented_lines(self) -> DataFrame:
        return orders.assign_segment(self.scoped_lines, self.src.customer_tiers, self.cfg)

    @cached_property
    def deduped_promos(self) -> DataFrame:
        return promos.dedupe_promos(self.src.promotions, self.cfg)

    @cached_property
    def cost_intervals(self) -> DataFrame:
        return costs.cost_validity_intervals(self.src.cost_changes, self.cfg)

    @cached_property
    def rolled_lines(self) -> DataFrame:
        """Scoped lines rolled up per day, sold SKU, pack SKU, facility, segment and line text.

        Exact repeats are removed first, which spreads the lines evenly by all
        their columns. The roll-up then aggregates on the map side, so a
        best-selling SKU reaches its task as a few partial sums.
        """
        return economics.rollup_lines(self.segmented_lines, self.cfg)

    # ------------------------------------------------------------ economics

    def daily_from(self, rolled: DataFrame) -> DataFrame:
        return economics.daily_sales(
            rolled,
            self.src.pack_components,
            self.src.products,
            self.deduped_promos,
            self.src.stock_daily.distinct(),
            self.cost_intervals,
            self.cfg,
            self.fallback_products,
        )

    @cached_property
    def daily(self) -> DataFrame:
        return self.daily_from(self.rolled_lines)

    def priced_from(self, daily: DataFrame) -> DataFrame:
        allocated = economics.allocate_combos(economics.with_month_prices(daily))
        return economics.regular_price_and_discount(allocated, self.cfg)

    @cached_property
    def allocated(self) -> DataFrame:
        return economics.allocate_combos(economics.with_month_prices(self.daily))

    @cached_property
    def priced(self) -> DataFrame:
        return economics.regular_price_and_discount(self.allocated, self.cfg)

    @cached_property
    def economics(self) -> DataFrame:
        return economics.simulate_regular_price(self.priced)

    # ------------------------------------------------------------ competitors

    @cached_property
    def best_matches(self) -> DataFrame:
        return comp.match_pipeline(self.src.product_matches, self.src.products, self.src.pack_components, self.cfg)

    @cached_property
    def competitor_prices(self) -> DataFrame:
        feeds = [comp.curated_price_rows(self.src.curated_links, self.src.competitor_scrapes, self.cfg)]
        if self.cfg.use_matches:
            feeds.append(comp.matched_price_rows(self.best_matches, self.src.competitor_scrapes))
        return comp.merge_price_feeds(*feeds, cfg=self.cfg)

    def compare(self, econ: DataFrame, prices: DataFrame, band: bool = True) -> DataFrame:
        rows = comp.attach_competitor_prices(econ, prices, self.cfg)
        if band:
            rows = comp.plausible_competitor_prices(rows, self.cfg)
        return comp.discount_index(comp.competitor_revenue(rows, self.cfg), self.cfg)

    @cached_property
    def compared(self) -> DataFrame:
        return self.compare(self.economics, self.competitor_prices)

    # ------------------------------------------------------------ search

    @cached_property
    def search(self) -> dict[str, DataFrame]:
        return search.search_demand(self.src.app_events, self.src.sku_catalog, self.cfg)

    @cached_property
    def sold_skus(self) -> DataFrame:
        units = orders.explode_packs(self.scoped_lines, self.src.pack_components)
        return units.select("sku").where(F.col("sku").isNotNull()).distinct()

    # ------------------------------------------------------------ history

    def with_history(self, rows: DataFrame) -> DataFrame:
        return history.value_at_prior_prices(history.with_prior_values(rows, self.cfg))
