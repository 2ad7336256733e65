"""Runnable jobs: one function per report query, each taking ``(spark, location)``.

``location`` is a folder holding one ``<table>.parquet`` per raw table. Each
job builds the lazy plan of its result and returns the DataFrame; the caller
decides the action (show, write, count). Column names and types are those
documented on each job.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT, ReportConfig
from .operators import (
    analytics, baskets, competitors as comp, costs, economics, forecast, history, matching, orders, promos, quality, search,
)
from .functions import text
from .plans import ingest, publish
from .plans import report as rpt
from .plans.pipeline import PricingPipeline
from .plans.store import TableStore, checkpoint_root, run_id, source_slug
from .sources import Sources
from .streaming import app_events


def _pipe(spark: SparkSession, location: str, cfg: ReportConfig = DEFAULT) -> PricingPipeline:
    return PricingPipeline(Sources(spark, location), cfg)


def _cast(df: DataFrame, spec: str) -> DataFrame:
    """Select columns in order with the given types: ``"a bigint, b string"``."""
    cols = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(type_).alias(name))
    return df.select(*cols)


# ---------------------------------------------------------------- order lines

LINE_SPEC = (
    "order_id bigint, created_at timestamp_ntz, sold_sku string, item_pack_sku string, category string, "
    "description string, reseller_id bigint, facility string, country string, status string, coupon string, "
    "quantity bigint, gross_value decimal(18,2), net_value decimal(18,2), loaded_at timestamp_ntz, order_day date"
)


def scope_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Order lines in scope of the report (Peru, Lima facility or none, not cancelled, from 2021-11-01)."""
    return _cast(_pipe(spark, location).scoped_lines, LINE_SPEC)


def scope_promos(spark: SparkSession, location: str) -> DataFrame:
    """Primary-feed promotions of the report's states without placeholder SKUs."""
    df = promos.scope_promos(Sources(spark, location).promotions)
    return _cast(df, "day date, country string, state string, sku string, campaign string, regular_price decimal(18,2)")


DEDUPED_SPEC = "feed string, day date, state string, sku string, campaign string, regular_price decimal(18,2)"


def dedupe_promos(spark: SparkSession, location: str) -> DataFrame:
    """One campaign and regular price per feed, day, state and SKU, for Peru."""
    return _cast(_pipe(spark, location).deduped_promos, DEDUPED_SPEC)


def dedupe_promos_as_written(spark: SparkSession, location: str) -> DataFrame:
    """As dedupe_promos, with secondary prices rounded to whole currency units."""
    return _cast(_pipe(spark, location, DEFAULT.as_written).deduped_promos, DEDUPED_SPEC)


def explode_packs(spark: SparkSession, location: str) -> DataFrame:
    """In-scope lines broken into one row per unit component."""
    p = _pipe(spark, location)
    df = orders.explode_packs(p.scoped_lines, p.src.pack_components)
    return _cast(
        df,
        "order_id bigint, order_day date, sold_sku string, item_pack_sku string, sku string, component_qty bigint, "
        "is_pack int, is_combo int, pack_factor bigint, units bigint",
    )


def enrich_products(spark: SparkSession, location: str) -> DataFrame:
    """Unit rows with category, description, family and brand from the product master."""
    p = _pipe(spark, location)
    df = orders.enrich_products(orders.explode_packs(p.scoped_lines, p.src.pack_components), p.src.products)
    return _cast(
        df,
        "order_id bigint, order_day date, sold_sku string, sku string, category string, description string, "
        "family string, brand string",
    )


def assign_segment(spark: SparkSession, location: str) -> DataFrame:
    """In-scope lines labelled wholesale or not from the reseller's monthly tier."""
    return _cast(
        _pipe(spark, location).segmented_lines,
        "order_id bigint, order_day date, sold_sku string, reseller_id bigint, segment string",
    )


def attach_promos(spark: SparkSession, location: str) -> DataFrame:
    """In-scope lines with the day's campaign and regular price from both feeds."""
    p = _pipe(spark, location)
    df = promos.attach_promos(p.scoped_lines, p.deduped_promos)
    return _cast(
        df,
        "order_id bigint, order_day date, sold_sku string, item_pack_sku string, in_promo int, campaign string, "
        "regular_price decimal(18,2), primary_price decimal(18,2), secondary_price decimal(18,2)",
    )


def attach_stock_flags(spark: SparkSession, location: str) -> DataFrame:
    """Unit rows with the product's NBO flag and ABC class on the day and facility."""
    p = _pipe(spark, location)
    units = orders.explode_packs(p.scoped_lines, p.src.pack_components)
    df = orders.attach_stock_flags(units, p.src.stock_daily.distinct())
    return _cast(df, "order_id bigint, order_day date, sku string, facility string, is_nbo int, abc_class string")


def coupon_aware_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per day and sold SKU: net value under staff and partner coupons, else gross."""
    return _cast(
        orders.coupon_aware_revenue(_pipe(spark, location).scoped_lines),
        "order_day date, sold_sku string, revenue decimal(18,2), lines bigint",
    )


def cost_validity_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of each registered Lima cost."""
    return _cast(
        _pipe(spark, location).cost_intervals,
        "sku string, registered_at timestamp_ntz, cost decimal(18,2), tax decimal(5,2), valid_from date, valid_to date",
    )


def attach_cost(spark: SparkSession, location: str) -> DataFrame:
    """Unit cost of each in-scope line's sold SKU on its day, and the line cost."""
    p = _pipe(spark, location)
    df = costs.attach_cost(p.scoped_lines, p.cost_intervals)
    return _cast(
        df,
        "order_id bigint, order_day date, sold_sku string, quantity bigint, unit_cost decimal(18,2), "
        "line_cost decimal(18,2)",
    )


DAILY_SPEC = (
    "order_day date, sku string, sold_sku string, category string, description string, family string, "
    "brand string, segment string, in_promo int, campaign string, is_nbo int, abc_class string, is_pack int, "
    "is_combo int, pack_factor bigint, regular_price decimal(18,2), primary_price decimal(18,2), "
    "secondary_price decimal(18,2), units bigint, cost decimal(18,2), revenue decimal(18,2), "
    "gross decimal(18,2), net decimal(18,2)"
)


def daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Daily roll-up of in-scope unit sales with units, cost and revenue."""
    return _cast(_pipe(spark, location).daily, DAILY_SPEC)


def net_unit_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Net unit price and per-row valuations of each daily sales row."""
    df = economics.net_unit_metrics(_pipe(spark, location).daily)
    return _cast(
        df,
        "order_day date, sku string, sold_sku string, segment string, campaign string, pack_factor bigint, "
        "is_pack int, is_combo int, net_price decimal(18,2), implicit_price decimal(18,2), gross_r decimal(18,2), "
        "net_r decimal(18,2), regular_value decimal(18,2), net_discount decimal(18,2), "
        "net_discount_value decimal(18,2)",
    )


def monthly_standalone_price(spark: SparkSession, location: str) -> DataFrame:
    """Average unit price and cost per product and month over sales outside packs."""
    df = economics.monthly_standalone_price(_pipe(spark, location).daily)
    return _cast(df, "sku string, month date, month_price decimal(18,2), month_cost decimal(18,2)")


def allocate_combos(spark: SparkSession, location: str) -> DataFrame:
    """Combo revenue and cost split across components by monthly standalone value."""
    return _cast(
        _pipe(spark, location).allocated,
        "order_day date, sku string, sold_sku string, segment string, campaign string, is_pack int, is_combo int, "
        "pack_factor bigint, units bigint, revenue decimal(18,2), ratio double, allocated_revenue decimal(18,2), "
        "cost_ratio double, allocated_cost decimal(18,2)",
    )


PRICED_SPEC = (
    "order_day date, sku string, sold_sku string, segment string, is_pack int, is_combo int, in_promo int, "
    "units bigint, unit_price decimal(18,2), unit_cost decimal(18,2), regular_unit_price double, "
    "regular_revenue decimal(18,2), discount decimal(18,2), discount_value decimal(18,2)"
)


def regular_price_and_discount(spark: SparkSession, location: str) -> DataFrame:
    """Unit price and cost, regular unit price and our discount per allocated row."""
    return _cast(_pipe(spark, location).priced, PRICED_SPEC)


def regular_price_and_discount_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Discount columns measured against the unallocated net unit price, as the legacy report computed them."""
    cfg = DEFAULT.with_(discount_against_net=True)
    return _cast(_pipe(spark, location, cfg).priced, PRICED_SPEC)


def simulate_regular_price(spark: SparkSession, location: str) -> DataFrame:
    """Simulated price without promotions and the revenue at that price."""
    return _cast(
        _pipe(spark, location).economics,
        "order_day date, sku string, sold_sku string, segment string, in_promo int, units bigint, "
        "unit_price decimal(18,2), simulated_price double, simulated_revenue double",
    )


def product_daily_economics(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue, cost, combo allocation, discount and simulated price per product, sold SKU and segment."""
    df = _pipe(spark, location).economics
    return df.select(
        *economics.GROUP_COLUMNS, "units", "cost", "revenue", "gross", "net", "month_price", "month_cost",
        "ratio", "cost_ratio", "allocated_revenue", "allocated_cost", "unit_price", "unit_cost",
        "regular_unit_price", "regular_revenue", "discount", "discount_value", "simulated_price",
        "simulated_revenue",
    )


# ---------------------------------------------------------------- history

LOOKBACK_SPEC = (
    "sku string, segment string, is_pack int, is_combo int, order_day date, price_lw decimal(18,2), "
    "price_lm decimal(18,2), cost_lw decimal(18,2), cost_lm decimal(18,2)"
)


def prior_period_values(spark: SparkSession, location: str) -> DataFrame:
    """Week and month look-back unit price and cost per series and day."""
    return _cast(history.prior_period_values(_pipe(spark, location).priced), LOOKBACK_SPEC)


def prior_period_values_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Look-back values as the legacy report computed them: one value per series."""
    cfg = DEFAULT.with_(lookback_per_series=True)
    return _cast(history.prior_period_values(_pipe(spark, location).priced, cfg), LOOKBACK_SPEC)


def value_at_prior_prices(spark: SparkSession, location: str) -> DataFrame:
    """Each day's units valued at last week's and last month's unit price and cost."""
    p = _pipe(spark, location)
    return _cast(
        p.with_history(p.priced),
        "order_day date, sku string, sold_sku string, segment string, is_pack int, is_combo int, units bigint, "
        "price_lw decimal(18,2), price_lm decimal(18,2), revenue_at_lw decimal(18,2), "
        "revenue_at_lm decimal(18,2), cost_at_lw decimal(18,2), cost_at_lm decimal(18,2)",
    )


# ---------------------------------------------------------------- competitors

MATCH_SPEC = (
    "sku string, description string, their_sku string, their_description string, url string, score double"
)
WIDE_SPEC = (
    "sku string, day date, alfa_regular decimal(18,2), alfa_current decimal(18,2), alfa_card decimal(18,2), "
    "beta_regular decimal(18,2), beta_current decimal(18,2), beta_card decimal(18,2)"
)


def union_match_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Scored match candidates of both sites."""
    return _cast(comp.union_match_candidates(Sources(spark, location).product_matches), MATCH_SPEC)


def exclude_pack_components(spark: SparkSession, location: str) -> DataFrame:
    """Match candidates whose product is no pack component."""
    src = Sources(spark, location)
    df = comp.exclude_pack_components(comp.union_match_candidates(src.product_matches), src.pack_components)
    return _cast(df, MATCH_SPEC)


def label_competitor(spark: SparkSession, location: str) -> DataFrame:
    """Competitor named from each candidate page address."""
    urls = Sources(spark, location).product_matches.select("url").where(F.col("url").isNotNull()).distinct()
    return _cast(comp.label_competitor(urls), "url string, competitor string")


def eligible_matches(spark: SparkSession, location: str) -> DataFrame:
    """Candidates fit for price comparison, with their competitor."""
    src = Sources(spark, location)
    cands = comp.exclude_pack_components(comp.union_match_candidates(src.product_matches), src.pack_components)
    return _cast(comp.eligible_matches(cands, src.products), MATCH_SPEC + ", competitor string")


def best_match(spark: SparkSession, location: str) -> DataFrame:
    """One competitor product per SKU across both sites."""
    return _cast(_pipe(spark, location).best_matches, MATCH_SPEC + ", competitor string, diff int")


def score_match_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Our products with all competitor products of a similar description, scored anew."""
    src = Sources(spark, location)
    return _cast(matching.score_match_candidates(src.products, src.product_matches), MATCH_SPEC)


def assign_competitor_pages(spark: SparkSession, location: str) -> DataFrame:
    """Competitor pages matched one to one with our products."""
    checkpoint_root(spark)
    src = Sources(spark, location)
    cands = comp.exclude_pack_components(comp.union_match_candidates(src.product_matches), src.pack_components)
    return matching.assign_competitor_pages(comp.eligible_matches(cands, src.products))


def link_scraped_prices(spark: SparkSession, location: str) -> DataFrame:
    """Curated links with the scraped prices of their pages."""
    src = Sources(spark, location)
    return _cast(
        comp.link_scraped_prices(src.curated_links, src.competitor_scrapes),
        "sku string, description string, competitor string, url string, day date, regular decimal(18,2), "
        "current decimal(18,2), card decimal(18,2)",
    )


def pivot_competitor_prices(spark: SparkSession, location: str) -> DataFrame:
    """Curated competitor prices, one row per SKU and day."""
    src = Sources(spark, location)
    return _cast(comp.pivot_prices(comp.curated_price_rows(src.curated_links, src.competitor_scrapes)), WIDE_SPEC)


def pivot_competitor_prices_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Curated price pivot with the first competitor's card price copied to the second."""
    src = Sources(spark, location)
    cfg = DEFAULT.with_(copy_first_card_price=True)
    rows = comp.curated_price_rows(src.curated_links, src.competitor_scrapes, cfg)
    return _cast(comp.pivot_prices(rows, cfg), WIDE_SPEC)


def matched_competitor_prices(spark: SparkSession, location: str) -> DataFrame:
    """Competitor prices per SKU and day from the best automatic match only."""
    p = _pipe(spark, location)
    return _cast(comp.pivot_prices(comp.matched_price_rows(p.best_matches, p.src.competitor_scrapes)), WIDE_SPEC)


def competitor_daily_prices_frame(spark: SparkSession, location: str) -> DataFrame:
    """Wide daily prices of both competitors per SKU, from curated links and automatic matches (not stored)."""
    return _cast(_pipe(spark, location).competitor_prices, WIDE_SPEC)


def preview_rows_frame(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    """First ``n`` rows of the competitor price table in day and SKU order."""
    return rpt.preview_rows(competitor_daily_prices_frame(spark, location), n, ("day", "sku"))


COMPARE_BASE = "order_day date, sku string, sold_sku string, segment string"
PRICE_SPEC = (
    "alfa_regular decimal(18,2), alfa_current decimal(18,2), alfa_card decimal(18,2), "
    "beta_regular decimal(18,2), beta_current decimal(18,2), beta_card decimal(18,2)"
)


def attach_competitor_prices(spark: SparkSession, location: str) -> DataFrame:
    """Same-day competitor prices on each priced daily sales row."""
    p = _pipe(spark, location)
    df = comp.attach_competitor_prices(p.priced, p.competitor_prices)
    return _cast(df, f"{COMPARE_BASE}, units bigint, unit_price decimal(18,2), discount decimal(18,2), {PRICE_SPEC}")


def plausible_competitor_prices(spark: SparkSession, location: str) -> DataFrame:
    """Competitor prices blanked when implausibly far from our unit price."""
    p = _pipe(spark, location)
    df = comp.plausible_competitor_prices(comp.attach_competitor_prices(p.priced, p.competitor_prices))
    return _cast(df, f"{COMPARE_BASE}, units bigint, unit_price decimal(18,2), discount decimal(18,2), {PRICE_SPEC}")


def competitor_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Our units valued at each competitor's prices."""
    p = _pipe(spark, location)
    df = p.compare(p.priced, p.competitor_prices)
    return _cast(
        df,
        f"{COMPARE_BASE}, units bigint, alfa_regular_revenue decimal(18,2), alfa_current_revenue decimal(18,2), "
        "alfa_card_revenue decimal(18,2), beta_regular_revenue decimal(18,2), beta_current_revenue decimal(18,2), "
        "beta_card_revenue decimal(18,2)",
    )


def discount_index(spark: SparkSession, location: str) -> DataFrame:
    """Competitor discounts and how our discount compares with each."""
    p = _pipe(spark, location)
    df = p.compare(p.priced, p.competitor_prices)
    return _cast(
        df,
        f"{COMPARE_BASE}, discount decimal(18,2), alfa_current_discount decimal(18,2), "
        "alfa_card_discount decimal(18,2), beta_current_discount decimal(18,2), beta_card_discount decimal(18,2), "
        "alfa_current_index decimal(18,2), alfa_card_index decimal(18,2), beta_current_index decimal(18,2), "
        "beta_card_index decimal(18,2)",
    )


# ---------------------------------------------------------------- search

def recent_events(spark: SparkSession, location: str) -> DataFrame:
    """Search events of the 31 days ending the day before the as-of date."""
    return search.recent_events(Sources(spark, location).app_events, DEFAULT.search_event)


def classify_app_events(spark: SparkSession, location: str) -> DataFrame:
    """App events with platform group, facility and search-demand usability."""
    df = search.classify_app_events(Sources(spark, location).app_events.distinct())
    return _cast(
        df,
        "event_name string, event_ts timestamp, platform string, platform_group string, facility_id int, "
        "usable boolean, params string",
    )


def extract_event_params(spark: SparkSession, location: str) -> DataFrame:
    """Session id and search term read from each event's parameters."""
    df = search.extract_event_params(Sources(spark, location).app_events.distinct())
    return _cast(df, "event_name string, event_ts timestamp, params string, session_id string, search_term string")


def flatten_cart_items(spark: SparkSession, location: str) -> DataFrame:
    """One row per item added to cart in the app over the recent window."""
    return _pipe(spark, location).search["carts"]


def normalize_text(spark: SparkSession, location: str) -> DataFrame:
    """Each raw search term with its normalised form."""
    terms = search.extract_event_params(Sources(spark, location).app_events).select(
        F.col("search_term").alias("raw_term")
    )
    terms = terms.where(F.col("raw_term").isNotNull()).distinct()
    return terms.withColumn("normalized", text.normalize_text("raw_term"))


def latest_search_per_term(spark: SparkSession, location: str) -> DataFrame:
    """Latest usable search per session, platform and normalised term."""
    return _pipe(spark, location).search["latest"]


def drop_refined_searches(spark: SparkSession, location: str) -> DataFrame:
    """Each session's final searches, refinements dropped."""
    return _pipe(spark, location).search["final"]


def join_search_to_cart(spark: SparkSession, location: str) -> DataFrame:
    """Final searches paired with every catalogue product their session carted."""
    return _pipe(spark, location).search["pairs"]


def tag_search_promos(spark: SparkSession, location: str) -> DataFrame:
    """Search and cart pairs tagged with the day's secondary-feed promotion."""
    p = _pipe(spark, location)
    df = search.tag_search_promos(p.search["pairs"], p.src.promotions)
    return _cast(
        df,
        "session_id string, term string, event_ts timestamp, facility_id int, sku string, product string, "
        "quantity string, campaign string, is_promo string",
    )


def match_terms_to_products(spark: SparkSession, location: str) -> DataFrame:
    """Search and cart pairs whose product name contains the term."""
    return _pipe(spark, location).search["matched"]


def count_search_terms(spark: SparkSession, location: str) -> DataFrame:
    """Matched pairs per normalised term and facility."""
    return search.count_search_terms(_pipe(spark, location).search["matched"])


def apportion_searches(spark: SparkSession, location: str) -> DataFrame:
    """Each term's matched searches shared among its carted products."""
    return _pipe(spark, location).search["apportioned"]


def product_search_totals(spark: SparkSession, location: str) -> DataFrame:
    """Estimated searches per product and their share of all."""
    return _pipe(spark, location).search["totals"]


def pareto_cut(spark: SparkSession, location: str) -> DataFrame:
    """Products that together stay within 80% of estimated searches."""
    return _pipe(spark, location).search["pareto"]


def top_searched_products(spark: SparkSession, location: str) -> DataFrame:
    """Top-searched products of the last 31 days with their estimated searches."""
    return _pipe(spark, location).search["top"]


def flag_top_searched(spark: SparkSession, location: str) -> DataFrame:
    """Top-search flag and estimate for every sold unit SKU."""
    p = _pipe(spark, location)
    df = search.flag_top_searched(p.sold_skus, p.search["top"])
    return _cast(df, "sku string, is_top_search int, estimated_searches decimal(18,2)")


def search_promo_share(spark: SparkSession, location: str) -> DataFrame:
    """Daily share of matched search and cart pairs on promotion, per facility."""
    p = _pipe(spark, location)
    return search.search_promo_share(search.tag_search_promos(p.search["pairs"], p.src.promotions))


def search_demand_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Estimated searches and distinct terms and SKUs per product category."""
    p = _pipe(spark, location)
    return search.search_demand_by_category(p.search["apportioned"], p.src.products)


def unmet_search_terms(spark: SparkSession, location: str) -> DataFrame:
    """Searches per term and facility, and how many led to no matching product in the cart."""
    steps = _pipe(spark, location).search
    return search.unmet_search_terms(steps["final"], steps["matched"])


# ---------------------------------------------------------------- analytics and quality

def forecast_weekly_units(spark: SparkSession, location: str, start: dt.date = dt.date(2022, 10, 4)) -> DataFrame:
    """Expected units of each product in the four weeks from ``start``, from the order lines before it."""
    src = Sources(spark, location)
    known = src.order_lines.where(F.col("created_at") < F.lit(start).cast("timestamp_ntz"))
    daily = PricingPipeline(src.replace(order_lines=known)).daily
    return forecast.forecast_weekly_units(daily, start, DEFAULT.lines_since)


def repricing_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Products we sell dearer than a competitor, with the margin left at the competitor's price."""
    return analytics.repricing_candidates(pricing_comparison_report(spark, location))


def reconcile_report_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue sold per day and sold SKU against the revenue in the report."""
    sold = orders.coupon_aware_revenue(_pipe(spark, location).scoped_lines)
    return analytics.reconcile_report_revenue(sold, pricing_comparison_report(spark, location))


def suggest_packs(spark: SparkSession, location: str) -> DataFrame:
    """Product sets often bought together that are not a pack yet."""
    checkpoint_root(spark)
    p = _pipe(spark, location)
    return baskets.suggest_packs(orders.explode_packs(p.scoped_lines, p.src.pack_components), p.src.pack_components)


def price_elasticity_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Response of each product's daily unit sales to its unit price."""
    return analytics.price_elasticity_by_product(_pipe(spark, location).allocated)


def competitor_price_gap_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue against the same units at each competitor's current price, per category."""
    return analytics.competitor_price_gap_by_category(_pipe(spark, location).compared)


def promo_depth_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    """Monthly units, revenue, regular-price revenue and discount depth per campaign."""
    return analytics.promo_depth_by_campaign(_pipe(spark, location).priced)


def margin_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue, cost and gross margin per category and segment."""
    return analytics.margin_by_category_month(_pipe(spark, location).allocated)


def late_order_lines_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Lines per order day, how many arrived late, and the last load day."""
    return quality.late_order_lines_by_day(Sources(spark, location).order_lines)


def orphan_sold_skus(spark: SparkSession, location: str) -> DataFrame:
    """Sold SKUs missing from the product master or the pack table, with their sales."""
    src = Sources(spark, location)
    return quality.orphan_sold_skus(src.order_lines, src.products, src.pack_components)


def source_quality_summary(spark: SparkSession, location: str) -> DataFrame:
    """Rows, distinct rows and NULL first columns per raw table."""
    return quality.source_quality_summary(Sources(spark, location))


# ---------------------------------------------------------------- reports

def pricing_comparison_report(spark: SparkSession, location: str) -> DataFrame:
    """The daily pricing comparison report."""
    return rpt.pricing_comparison_report(Sources(spark, location))


def pricing_comparison_report_as_written(spark: SparkSession, location: str) -> DataFrame:
    """The daily report reproducing the legacy report's literal figures."""
    return rpt.pricing_comparison_report_as_written(Sources(spark, location))


def pricing_comparison_basic_report(spark: SparkSession, location: str) -> DataFrame:
    """The earlier 55-column daily report."""
    return rpt.pricing_comparison_basic_report(Sources(spark, location))


def finalize_report(spark: SparkSession, location: str) -> DataFrame:
    """The report after labelling, capping and dropping warm-up days and repeats (the 63 columns without the search flag)."""
    p = _pipe(spark, location)
    return rpt.build_report(p, with_search=False)


def sku_history(spark: SparkSession, location: str, sku: str | None = None) -> DataFrame:
    """All report rows of one product; by default the one of which most units were sold, packs broken up."""
    pipe = _pipe(spark, location)
    report = rpt.build_report(pipe)
    if sku is not None:
        return rpt.sort_report(rpt.sku_history(report, sku))
    top = rpt.best_selling_sku(pipe.daily).withColumnRenamed("sku", "_pick")
    return rpt.sort_report(report.join(top, F.col("sku") == F.col("_pick"), "left_semi"))


# ---------------------------------------------------------------- stored tables and streams

def _store(spark: SparkSession, location: str):
    """The stored tables derived from one source folder, kept apart from other sources' tables."""
    return TableStore(spark, f"{checkpoint_root(spark)}/shelfscope/{source_slug(location)}")


def _report_name(location: str) -> str:
    """Catalog name of the stored report of one source: ``pricing_comparison_<source>``."""
    return "pricing_comparison_" + source_slug(location).replace("-", "_").lower()


def competitor_daily_prices(spark: SparkSession, location: str) -> DataFrame:
    """Wide daily competitor prices, stored as a new version partitioned by day.

    Each run writes its own folder (``competitor_daily_prices/version=<run>``),
    so readers of an earlier version keep a consistent table.
    """
    store = _store(spark, location)
    prices = competitor_daily_prices_frame(spark, location)
    return store.read(store.write_version(prices, "competitor_daily_prices", run_id(), "day"), WIDE_SPEC).select(prices.columns)


def preview_rows(spark: SparkSession, location: str) -> DataFrame:
    """First 100 rows of the newest stored competitor price table in day and SKU order; stores one if there is none."""
    store = _store(spark, location)
    stored = store.latest_version("competitor_daily_prices")
    prices = store.read(stored, WIDE_SPEC) if stored else competitor_daily_prices(spark, location)
    return rpt.preview_rows(_cast(prices, WIDE_SPEC), 100, ("day", "sku"))


def ingest_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Load order lines into a de-duplicated table partitioned by order day, quarantining invalid rows."""
    return _cast(ingest.ingest_order_lines(Sources(spark, location).order_lines, _store(spark, location)), LINE_SPEC)


def ingest_app_events(spark: SparkSession, location: str) -> DataFrame:
    """Load app events with parsed session, search term and cart items, quarantining unparseable payloads."""
    return ingest.ingest_app_events(Sources(spark, location).app_events, _store(spark, location))


def ingest_competitor_scrapes(spark: SparkSession, location: str) -> DataFrame:
    """Load competitor scrapes into a table partitioned by scrape day; reloading a day replaces it."""
    df = ingest.ingest_competitor_scrapes(Sources(spark, location).competitor_scrapes, _store(spark, location))
    return _cast(
        df,
        "site string, url string, day date, regular decimal(18,2), current decimal(18,2), card decimal(18,2), "
        "scraped_at timestamp_ntz",
    )


def publish_pricing_report(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily report and publish it as a new version of the stored report."""
    return publish.publish_pricing_report(Sources(spark, location), _store(spark, location), _report_name(location))


def refresh_pricing_report_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Bring the stored report up to date with order lines and customer tiers that changed since its last version."""
    return publish.refresh_pricing_report_incremental(
        Sources(spark, location), _store(spark, location), _report_name(location)
    )


def stream_cart_quantities(spark: SparkSession, location: str) -> DataFrame:
    """Cart quantities per UTC day and product maintained from the app event stream."""
    return app_events.stream_cart_quantities(spark, f"{location}/app_events.parquet", _store(spark, location))


def stream_search_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Distinct searching sessions per UTC day and term maintained from the app event stream."""
    return app_events.stream_search_sessions(spark, f"{location}/app_events.parquet", _store(spark, location))


def approx_daily_search_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Distinct searching sessions per day; exact, which is within any tolerance."""
    return search.daily_search_sessions(Sources(spark, location).app_events)


def competitor_price_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per day and competitor, the share of daily sales rows and units that carry a plausible current price."""
    return analytics.competitor_price_coverage(_pipe(spark, location).compared)


def promo_lift_by_product(spark: SparkSession, location: str) -> DataFrame:
    """Per month and product, average daily units on promotion days against regular days, and the lift."""
    return analytics.promo_lift_by_product(_pipe(spark, location).daily)
