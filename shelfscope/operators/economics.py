"""Daily sales economics: roll-up, monthly standalone price, combo allocation,
regular price, discount and simulated price without promotions.

The roll-up is where data volume collapses: order lines (the only input that
grows with the business) are first pre-aggregated per day, sold SKU, pack SKU,
facility, segment and line text, with map-side partial aggregation absorbing
hot SKUs before any shuffle. Every later step works on rows bounded by
days x catalogue x segments, so its windows stay small whatever the order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions.money import MONEY_TYPE, cents, from_scaled, half_up_div, money, r2, round_div, times_units
from .orders import attach_stock_flags, enrich_products, explode_packs, line_revenue
from .costs import attach_cost
from .promos import attach_promos

GROUP_COLUMNS = (
    "order_day", "sku", "sold_sku", "category", "description", "family", "brand", "segment",
    "in_promo", "campaign", "is_nbo", "abc_class", "is_pack", "is_combo", "pack_factor",
    "regular_price", "primary_price", "secondary_price",
)

ROLLUP_KEYS = ("order_day", "sold_sku", "item_pack_sku", "facility", "segment", "category", "description")


def rollup_lines(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Pre-aggregate scoped, segmented lines by everything the report's lookups depend on.

    Sums quantity, coupon-aware revenue, gross and net values. Every lookup
    downstream (packs, products, promotions, stock, cost) is a function of
    these keys, so the roll-up gives the same daily sales as line-level joins.
    """
    return lines.groupBy(*ROLLUP_KEYS).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(line_revenue(cfg)).alias("revenue"),
        F.sum("gross_value").alias("gross"),
        F.sum("net_value").alias("net"),
    )


def daily_sales(
    rolled: DataFrame,
    pack_components: DataFrame,
    products: DataFrame,
    deduped_promos: DataFrame,
    stock: DataFrame,
    cost_intervals: DataFrame,
    cfg: ReportConfig = DEFAULT,
    fallback_products: tuple[DataFrame, ...] = (),
) -> DataFrame:
    """Daily unit sales per the 18 group columns, with units, cost, revenue, gross and net."""
    priced = attach_promos(attach_cost(rolled, cost_intervals), deduped_promos, cfg)
    units = explode_packs(priced, pack_components)
    units = attach_stock_flags(enrich_products(units, products, *fallback_products), stock)
    return units.groupBy(*GROUP_COLUMNS).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("line_cost").cast(MONEY_TYPE).alias("cost"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("gross").cast(MONEY_TYPE).alias("gross"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
    )


def net_unit_metrics(daily: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per-row valuations at the unallocated net unit price."""
    net_price = round_div("net", "units")
    out = daily.withColumn("net_price", net_price)
    return (
        out.withColumn("implicit_price", r2(F.col("net_price") * F.lit(cfg.implicit_factor).cast("decimal(10,4)")))
        .withColumn("gross_r", r2("gross"))
        .withColumn("net_r", r2("net"))
        .withColumn("regular_value", times_units("regular_price", "units"))
        .withColumn("net_discount", money(F.col("regular_price") - F.col("net_price")))
        .withColumn("net_discount_value", times_units("net_discount", "units"))
    )


def _standalone_sums():
    standalone = F.col("is_pack") == 0
    return (
        F.when(standalone, F.coalesce(F.col("revenue"), F.lit(0))).otherwise(F.lit(0)),
        F.when(standalone, F.coalesce(F.col("cost"), F.lit(0))).otherwise(F.lit(0)),
        F.when(standalone, F.coalesce(F.col("units"), F.lit(0))).otherwise(F.lit(0)),
    )


def _month_price(r, c, u):
    zero = F.lit(0).cast(MONEY_TYPE)
    return (
        F.when(u == 0, zero).otherwise(round_div(r, u)),
        F.when(u == 0, zero).otherwise(round_div(c, u)),
    )


def monthly_standalone_price(daily: DataFrame) -> DataFrame:
    """Average unit price and cost per (sku, month) over rows sold outside packs; 0 without such units."""
    r, c, u = _standalone_sums()
    sums = daily.groupBy("sku", F.trunc("order_day", "month").alias("month")).agg(
        F.sum(r).alias("_r"), F.sum(c).alias("_c"), F.sum(u).alias("_u")
    )
    price, cost = _month_price(F.col("_r"), F.col("_c"), F.col("_u"))
    return sums.select("sku", "month", price.alias("month_price"), cost.alias("month_cost"))


def with_month_prices(daily: DataFrame) -> DataFrame:
    """Attach each row's (sku, month) standalone price and cost with one window, no join."""
    w = Window.partitionBy("sku", "_month")
    r, c, u = _standalone_sums()
    sums = daily.withColumn("_month", F.trunc("order_day", "month")).select(
        "*", F.sum(r).over(w).alias("_mr"), F.sum(c).over(w).alias("_mc"), F.sum(u).over(w).alias("_mu")
    )
    price, cost = _month_price(F.col("_mr"), F.col("_mc"), F.col("_mu"))
    return sums.withColumn("month_price", price).withColumn("month_cost", cost).drop("_month", "_mr", "_mc", "_mu")


def allocate_combos(daily: DataFrame) -> DataFrame:
    """Split combo revenue and cost over components in proportion to monthly standalone value.

    Weights are whole cents times the pack factor, and allocated amounts are
    rounded from exact integer quotients. Needs ``month_price`` and
    ``month_cost`` (see ``with_month_prices``).
    """
    w = Window.partitionBy("sold_sku", "order_day", "segment")
    combo = F.col("is_combo") == 1
    out = daily.withColumn("_w", cents("month_price") * F.col("pack_factor")).withColumn(
        "_wc", cents("month_cost") * F.col("pack_factor")
    )
    out = out.withColumn("_wsum", F.sum("_w").over(w)).withColumn("_wcsum", F.sum("_wc").over(w))

    def part(amount: str, weight: str, total: str):
        # An unknown amount stays unknown, whatever the weights.
        alloc = F.when(F.col(amount).isNotNull() & (F.col(total) == 0), F.lit(0)).otherwise(
            half_up_div(cents(amount) * F.col(weight), F.nullif(F.col(total), F.lit(0)))
        )
        return F.when(combo, from_scaled(alloc)).otherwise(money(amount))

    def ratio(weight: str, total: str):
        r = F.when(F.col(total) == 0, F.lit(0.0)).otherwise(
            F.col(weight).cast("double") / F.col(total).cast("double")
        )
        return F.when(combo, r).otherwise(F.lit(1.0))

    return (
        out.withColumn("ratio", ratio("_w", "_wsum"))
        .withColumn("cost_ratio", ratio("_wc", "_wcsum"))
        .withColumn("allocated_revenue", part("revenue", "_w", "_wsum"))
        .withColumn("allocated_cost", part("cost", "_wc", "_wcsum"))
    )


def regular_price_and_discount(allocated: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Unit price and cost, regular unit price, regular revenue and our discount.

    The regular unit price on promotion is ``regular_price x ratio /
    pack_factor``; it is kept as an exact fraction of cents (``_rn / _rd``) so
    that regular revenue and discount round from exact values. With
    ``cfg.discount_against_net`` the discount is measured against the
    unallocated net unit price, as the legacy report computed it.
    """
    combo = F.col("is_combo") == 1
    promo = F.col("in_promo") == 1
    out = allocated.withColumn("unit_price", round_div("allocated_revenue", "units")).withColumn(
        "unit_cost", round_div("allocated_cost", "units")
    )
    p_c = cents("regular_price")
    pf = F.col("pack_factor").cast("decimal(20,0)")
    zero_share = (pf == 0) | (combo & (F.col("_wsum") == 0))
    promo_num = F.when(zero_share, F.lit(0)).otherwise(F.when(combo, p_c * F.col("_w")).otherwise(p_c))
    promo_den = F.when(zero_share, F.lit(1)).otherwise(F.when(combo, F.col("_wsum") * pf).otherwise(pf))
    num = F.when(promo, F.when(F.col("regular_price").isNotNull(), promo_num)).otherwise(cents("unit_price"))
    den = F.when(promo, promo_den).otherwise(F.lit(1))
    out = out.withColumn("_rn", num.cast("decimal(38,0)")).withColumn("_rd", den.cast("decimal(38,0)"))
    out = out.withColumn(
        "regular_unit_price", F.col("_rn").cast("double") / (F.col("_rd").cast("double") * F.lit(100.0))
    ).withColumn("regular_revenue", from_scaled(half_up_div(F.col("_rn") * F.col("units"), F.col("_rd"))))
    if cfg.discount_against_net:
        net_c = cents(round_div("net", "units"))
        out = out.withColumn(
            "discount", from_scaled(half_up_div(F.col("_rn") - net_c * F.col("_rd"), F.col("_rd")))
        ).withColumn(
            "discount_value",
            from_scaled((p_c - net_c) * F.col("units")),
        )
    else:
        out = out.withColumn(
            "discount", from_scaled(half_up_div(F.col("_rn") - cents("unit_price") * F.col("_rd"), F.col("_rd")))
        ).withColumn("discount_value", times_units("discount", "units"))
    return out


SERIES_ORDER = tuple(c for c in GROUP_COLUMNS if c not in ("sku", "segment"))


def simulate_regular_price(df: DataFrame) -> DataFrame:
    """Price the product would have had without promotions.

    Within a (sku, segment) series ordered by day and then the other group
    columns, the unit price of the nearest earlier row sold without promotion,
    else of the nearest later one, else the row's regular unit price. The row
    itself never counts. ``simulated_revenue`` is that price times units.

    Later rows are read in reverse order, as a frame that only grows: a frame
    up to the end of the series would be computed anew for every row.
    """
    series = Window.partitionBy("sku", "segment")
    forward = series.orderBy(*[F.col(c).asc_nulls_first() for c in SERIES_ORDER])
    backward = series.orderBy(*[F.col(c).desc_nulls_last() for c in SERIES_ORDER])
    candidate = F.when((F.col("in_promo") == 0) & F.col("unit_price").isNotNull(), F.col("unit_price"))
    before = F.last(candidate, ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last(candidate, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(
        "simulated_price",
        F.coalesce(before.cast("double"), after.cast("double"), F.col("regular_unit_price")),
    ).withColumn("simulated_revenue", F.col("simulated_price") * F.col("units").cast("double"))
