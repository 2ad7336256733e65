"""Competitor prices: curated links, automatic matches, the daily wide price
table, and the comparison of our sales with it.

Prices arrive in long form (one row per sku, day, competitor and scrape) and
are pivoted in one aggregation with a conditional ``max`` per competitor and
price, instead of chained pivots; the competitor list is configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions.money import cents, from_scaled, half_up_div, money, times_units

MATCH_COLUMNS = ("sku", "description", "their_sku", "their_description", "url", "score")
PRICE_KINDS = ("regular", "current", "card")


def price_columns(cfg: ReportConfig = DEFAULT) -> list[str]:
    return [f"{c.column}_{k}" for c in cfg.competitors for k in PRICE_KINDS]


# ---------------------------------------------------------------- matching


def union_match_candidates(*feeds: DataFrame) -> DataFrame:
    """Distinct match candidates of all feeds that carry a similarity score."""
    rows = None
    for feed in feeds:
        part = feed.select(*MATCH_COLUMNS).where(F.col("score").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    return rows.distinct()


def exclude_pack_components(candidates: DataFrame, pack_components: DataFrame) -> DataFrame:
    """Drop candidates whose product is a component of any pack or combo."""
    components = pack_components.select(F.col("component_sku").alias("_component")).distinct()
    return candidates.join(components, F.col("sku") == F.col("_component"), "left_anti").distinct()


def competitor_label(url: str = "url", cfg: ReportConfig = DEFAULT):
    """Competitor name from a product page address: the first whose marker it contains, else the default."""
    label = F.lit(cfg.default_competitor)
    for c in reversed(cfg.competitors):
        if c.url_marker:
            label = F.when(F.col(url).contains(c.url_marker), F.lit(c.name)).otherwise(label)
    return label


def label_competitor(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return df.withColumn("competitor", competitor_label("url", cfg))


def eligible_matches(candidates: DataFrame, products: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Candidates fit for price comparison.

    The product is known with a status other than gift or pack, and its own
    description shows no gift ('YAPA'), no bundle ('+') and no 'PACK' unless
    it is a 'DOYPACK' pouch. Case-sensitive.
    """
    known = (
        products.where(F.col("status").isNotNull() & ~F.col("status").isin("YAPA", "PACK"))
        .select(F.col("sku").alias("_known"))
        .distinct()
    )
    d = F.col("description")
    text_ok = ~d.contains("YAPA") & ~d.contains("+") & (~d.contains("PACK") | d.contains("DOYPACK"))
    rows = candidates.join(known, F.col("sku") == F.col("_known"), "left_semi").where(text_ok).distinct()
    return label_competitor(rows, cfg)


def best_match(eligible: DataFrame) -> DataFrame:
    """One candidate per SKU: smallest ``length(ours) - length(theirs)``, then url, then their SKU.

    A remaining tie (the same page listed twice with different scores) keeps
    the higher score, so the pick is deterministic.
    """
    diff = (F.length("description") - F.length("their_description")).cast("int")
    rows = eligible.withColumn("diff", diff)
    w = Window.partitionBy("sku").orderBy(
        F.col("diff").asc_nulls_last(), F.col("url").asc_nulls_last(), F.col("their_sku").asc_nulls_last(),
        F.col("score").desc_nulls_last(), F.col("their_description").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ---------------------------------------------------------------- scraped prices


def _scrape_link_key(cfg: ReportConfig):
    key = F.lit(None).cast("string")
    for c in reversed(cfg.competitors):
        key = F.when(F.col("site") == c.site, F.concat(F.col("url"), F.lit(c.link_suffix))).otherwise(key)
    return key


def link_scraped_prices(links: DataFrame, scrapes: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each curated link with the scraped prices of its page; links without a scrape keep NULLs.

    A scrape matches when the link equals the scraped address plus the
    competitor's link suffix; a link with a query string matches nothing.
    """
    scraped = scrapes.distinct().select(
        _scrape_link_key(cfg).alias("_link"), F.col("day"), *[F.col(k) for k in PRICE_KINDS]
    ).where(F.col("_link").isNotNull())
    rows = links.select("sku", "description", "competitor", "url").distinct()
    joined = rows.join(scraped, F.col("url") == F.col("_link"), "left")
    return joined.select("sku", "description", "competitor", "url", "day", *PRICE_KINDS)


def pivot_prices(long_rows: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per (sku, day) with each competitor's highest regular, current and card price.

    ``long_rows`` has sku, day, competitor and the three prices; rows without
    a day are ignored, and unknown competitor labels add a row but no price.
    """
    aggs = [
        F.max(F.when(F.col("competitor") == c.name, F.col(k))).cast("decimal(18,2)").alias(f"{c.column}_{k}")
        for c in cfg.competitors
        for k in PRICE_KINDS
    ]
    out = long_rows.where(F.col("day").isNotNull()).groupBy("sku", "day").agg(*aggs)
    return copy_card_price(out, cfg) if cfg.copy_first_card_price else out


def copy_card_price(wide: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Overwrite every other competitor's card price with the first competitor's."""
    first = cfg.competitors[0].column
    for c in cfg.competitors[1:]:
        wide = wide.withColumn(f"{c.column}_card", F.col(f"{first}_card"))
    return wide


def matched_price_rows(best: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Scrape rows of each SKU's chosen candidate page (exact address), labelled with its competitor."""
    scraped = scrapes.distinct().select(F.col("url").alias("_url"), "day", *PRICE_KINDS)
    chosen = best.select("sku", "url", "competitor")
    return chosen.join(scraped, F.col("url") == F.col("_url")).select("sku", "day", "competitor", *PRICE_KINDS)


def curated_price_rows(links: DataFrame, scrapes: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return link_scraped_prices(links, scrapes, cfg).select("sku", "day", "competitor", *PRICE_KINDS)


def match_pipeline(matches: DataFrame, products: DataFrame, pack_components: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Candidates -> no pack components -> eligible -> best per SKU."""
    candidates = exclude_pack_components(union_match_candidates(matches), pack_components)
    return best_match(eligible_matches(candidates, products, cfg))


def merge_price_feeds(*feeds: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Stack long-form price rows of several feeds and pivot them: the highest price per column wins.

    Neither feed has priority; each of the six columns is the maximum over all
    feeds for that SKU, day and competitor.
    """
    rows = None
    for feed in feeds:
        part = feed.select("sku", "day", "competitor", *PRICE_KINDS)
        rows = part if rows is None else rows.unionByName(part)
    return pivot_prices(rows, cfg)


def competitor_daily_prices(
    links: DataFrame,
    scrapes: DataFrame,
    matches: DataFrame | None = None,
    products: DataFrame | None = None,
    pack_components: DataFrame | None = None,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """Wide daily prices per SKU from curated links and, when given, automatic matches."""
    feeds = [curated_price_rows(links, scrapes, cfg)]
    if matches is not None and cfg.use_matches:
        feeds.append(matched_price_rows(match_pipeline(matches, products, pack_components, cfg), scrapes))
    return merge_price_feeds(*feeds, cfg=cfg)


# ---------------------------------------------------------------- comparison


def attach_competitor_prices(sales: DataFrame, prices: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Same-day competitor prices for each sales row; NULL when that day has none."""
    cols = price_columns(cfg)
    right = prices.select(F.col("sku").alias("_p_sku"), F.col("day").alias("_p_day"), *cols)
    out = sales.join(
        right, (F.col("sku") == F.col("_p_sku")) & (F.col("order_day") == F.col("_p_day")), "left"
    )
    return out.drop("_p_sku", "_p_day")


def plausible_competitor_prices(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Blank each competitor price p unless ``low*p <= unit_price <= high*p``."""
    low = F.lit(cfg.plausible_low).cast("decimal(10,4)")
    high = F.lit(cfg.plausible_high).cast("decimal(10,4)")
    for name in price_columns(cfg):
        p = F.col(name)
        df = df.withColumn(name, F.when(F.col("unit_price").between(p * low, p * high), p).cast("decimal(18,2)"))
    return df


def competitor_revenue(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Our units valued at each competitor price."""
    for name in price_columns(cfg):
        df = df.withColumn(f"{name}_revenue", times_units(name, "units"))
    return df


def discount_index(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Competitor discounts and ``1 - round(our discount / their discount, 2)``; NULL when theirs is 0."""
    for c in cfg.competitors:
        regular = F.col(f"{c.column}_regular")
        for kind in ("current", "card"):
            d = f"{c.column}_{kind}_discount"
            df = df.withColumn(d, money(regular - F.col(f"{c.column}_{kind}")))
            ratio = from_scaled(half_up_div(cents("discount") * F.lit(100), cents(d)))
            df = df.withColumn(f"{c.column}_{kind}_index", (F.lit(1) - ratio).cast("decimal(18,2)"))
    return df
