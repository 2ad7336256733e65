"""Promotion feeds: scope, one campaign per key, and lookup by order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig

PROMO_COLUMNS = ("day", "country", "state", "sku", "campaign", "regular_price")


def scope_promos(promotions: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct primary-feed rows of the report's states, without placeholder SKUs."""
    rows = promotions.where((F.col("feed") == cfg.primary_feed) & F.col("state").isin(*cfg.promo_states))
    for marker in cfg.placeholder_markers:
        rows = rows.where(~F.lower("sku").contains(marker))
    return rows.select(*PROMO_COLUMNS).distinct()


def _first_campaign(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: smallest campaign, then smallest price, NULLs last in both."""
    pick = F.min(
        F.struct(
            F.col("campaign").isNull().alias("cn"), F.col("campaign").alias("c"),
            F.col("regular_price").isNull().alias("pn"), F.col("regular_price").alias("p"),
        )
    )
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(
        *keys, F.col("_pick.c").alias("campaign"), F.col("_pick.p").alias("regular_price")
    )


def promo_rows(promotions: DataFrame, cfg: ReportConfig = DEFAULT, country: str | None = "use_config") -> DataFrame:
    """Rows of both feeds fit for lookup, in one scan: the scoped primary feed and the whole secondary feed."""
    primary = (F.col("feed") == cfg.primary_feed) & F.col("state").isin(*cfg.promo_states)
    for marker in cfg.placeholder_markers:
        primary = primary & ~F.lower("sku").contains(marker)
    rows = promotions.where(primary | (F.col("feed") == cfg.secondary_feed))
    country = cfg.country if country == "use_config" else country
    if country is not None:
        rows = rows.where(F.col("country") == country)
    return rows.select("feed", *PROMO_COLUMNS)


def dedupe_promos(promotions: DataFrame, cfg: ReportConfig = DEFAULT, country: str | None = "use_config") -> DataFrame:
    """One campaign and regular price per (feed, day, state, sku).

    With ``cfg.secondary_price_scale`` set, the secondary feed's prices are
    rounded to that many decimals, as a cast to a bare ``decimal`` would.
    """
    out = _first_campaign(promo_rows(promotions, cfg, country), ["feed", "day", "state", "sku"])
    if cfg.secondary_price_scale is not None:
        out = out.withColumn(
            "regular_price",
            F.when(
                F.col("feed") == cfg.secondary_feed,
                F.round("regular_price", cfg.secondary_price_scale),
            ).otherwise(F.col("regular_price")).cast("decimal(18,2)"),
        )
    return out.select("feed", "day", "state", "sku", "campaign", "regular_price")


def _pick(feed: str):
    return F.min(
        F.when(
            F.col("feed") == feed,
            F.struct(
                F.col("campaign").isNull().alias("cn"), F.col("campaign").alias("c"),
                F.col("regular_price").isNull().alias("pn"), F.col("regular_price").alias("p"),
            ),
        )
    )


def promo_lookup(deduped: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per (day, lower(state), sku) with each feed's campaign and price.

    Within a feed the smallest campaign wins, then the smallest price, NULLs
    last; both feeds come out of one aggregation so lines need one join.
    """
    rows = deduped.withColumn("state_key", F.lower("state"))
    picked = rows.groupBy("day", "state_key", "sku").agg(
        _pick(cfg.primary_feed).alias("_pri"), _pick(cfg.secondary_feed).alias("_sec")
    )
    return picked.select(
        "day", "state_key", "sku",
        F.col("_pri.c").alias("primary_campaign"), F.col("_pri.p").alias("primary_price"),
        F.col("_sec.c").alias("secondary_campaign"), F.col("_sec.p").alias("secondary_price"),
    )


def attach_promos(lines: DataFrame, deduped: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add the day's campaign and regular price from both feeds to each line.

    A feed row matches on the order day, ``coalesce(item_pack_sku, sold_sku)``
    and the facility compared with the state case-insensitively. The primary
    feed wins; ``in_promo`` says whether either feed has a campaign.
    """
    look = (
        promo_lookup(deduped, cfg).select(
            F.col("day").alias("_p_day"), F.col("state_key").alias("_p_state"), F.col("sku").alias("_p_sku"),
            F.col("primary_campaign").alias("_pri_campaign"), F.col("primary_price").alias("_pri_price"),
            F.col("secondary_campaign").alias("_sec_campaign"), F.col("secondary_price").alias("_sec_price"),
        )
    )
    out = lines.join(
        look,
        (F.col("order_day") == F.col("_p_day"))
        & (F.coalesce(F.col("item_pack_sku"), F.col("sold_sku")) == F.col("_p_sku"))
        & (F.lower(F.col("facility")) == F.col("_p_state")),
        "left",
    )
    campaign = F.coalesce(F.col("_pri_campaign"), F.col("_sec_campaign"))
    return (
        out.withColumn("in_promo", F.when(campaign.isNotNull(), 1).otherwise(0).cast("int"))
        .withColumn("campaign", F.coalesce(campaign, F.lit(cfg.no_promo_label)))
        .withColumn("regular_price", F.coalesce("_pri_price", "_sec_price").cast("decimal(18,2)"))
        .withColumn("primary_price", F.col("_pri_price").cast("decimal(18,2)"))
        .withColumn("secondary_price", F.col("_sec_price").cast("decimal(18,2)"))
        .drop("_p_day", "_p_state", "_p_sku", "_pri_campaign", "_pri_price", "_sec_campaign", "_sec_price")
    )
