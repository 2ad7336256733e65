"""Order-line operators: scope, segment, packs, product attributes, stock flags.

Each operator takes a DataFrame holding at least the columns it reads and
passes all other columns through, so the same function serves line-level
inspection and the pre-aggregated rows the daily report is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig

LINE_COLUMNS = (
    "order_id", "created_at", "sold_sku", "item_pack_sku", "category", "description",
    "reseller_id", "facility", "country", "status", "coupon", "quantity", "gross_value",
    "net_value", "loaded_at",
)


def scope_filter(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Order lines of the report's country and facility, not cancelled, from ``lines_since``, with ``order_day``.

    A NULL facility is in scope; a NULL status is not. Comparisons are exact.
    Exact repeats are kept; see ``scope_order_lines``.
    """
    order_day = F.to_date("created_at")
    kept = lines.where(
        (F.col("country") == cfg.country)
        & (F.col("facility").isNull() | (F.col("facility") == cfg.facility))
        & (F.col("status") != cfg.cancelled_status)
        & (order_day >= F.lit(cfg.lines_since))
    )
    return kept.select(*LINE_COLUMNS).withColumn("order_day", F.to_date("created_at"))


def scope_order_lines(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct in-scope order lines (see ``scope_filter``)."""
    return scope_filter(lines, cfg).distinct()


def line_revenue(cfg: ReportConfig = DEFAULT):
    """Revenue of one line: net value under a staff or partner coupon, gross value otherwise."""
    net_coupon = F.lit(False)
    for prefix in cfg.net_coupon_prefixes:
        net_coupon = net_coupon | F.col("coupon").startswith(prefix)
    return F.when(F.coalesce(net_coupon, F.lit(False)), F.col("net_value")).otherwise(F.col("gross_value"))


def coupon_aware_revenue(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue and line count per order day and sold SKU, coupon-aware."""
    return (
        lines.groupBy("order_day", "sold_sku")
        .agg(F.sum(line_revenue(cfg)).cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def wholesale_months(tiers: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per (reseller_id, month): whether any of its tiers marks a wholesale customer.

    Reducing the tier table to unique keys first keeps the join with order
    lines from multiplying rows when a reseller has two tiers in a month.
    """
    return tiers.groupBy("reseller_id", "month").agg(
        F.max(F.coalesce(F.col("tier").startswith(cfg.wholesale_prefix), F.lit(False))).alias("is_wholesale")
    )


def assign_segment(lines: DataFrame, tiers: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``segment``: wholesale when the reseller's tier in the order month starts with the wholesale prefix."""
    wm = wholesale_months(tiers, cfg).withColumnRenamed("reseller_id", "_tier_reseller").withColumnRenamed(
        "month", "_tier_month"
    )
    joined = lines.join(
        wm,
        (F.col("reseller_id") == F.col("_tier_reseller")) & (F.trunc("order_day", "month") == F.col("_tier_month")),
        "left",
    )
    return joined.withColumn(
        "segment",
        F.when(F.coalesce(F.col("is_wholesale"), F.lit(False)), F.lit(cfg.wholesale_label)).otherwise(
            F.lit(cfg.retail_label)
        ),
    ).drop("_tier_reseller", "_tier_month", "is_wholesale")


def _components(pack_components: DataFrame, prefix: str) -> DataFrame:
    return pack_components.distinct().select(
        F.col("pack_sku").alias(f"{prefix}_pack"),
        F.col("component_sku").alias(f"{prefix}_sku"),
        F.col("qty").alias(f"{prefix}_qty"),
        F.col("is_combo").alias(f"{prefix}_combo"),
    )


def explode_packs(lines: DataFrame, pack_components: DataFrame, quantity_col: str = "quantity") -> DataFrame:
    """One row per unit component of each line sold as a pack or combo.

    The sold SKU's components (C) give the unit ``sku``; the components of the
    ``item_pack_sku`` (P) give fallbacks for ``is_combo`` and ``pack_factor``,
    and repeat the line once per component of that pack. Adds ``sku``,
    ``component_qty``, ``is_pack``, ``is_combo``, ``pack_factor`` and ``units``.
    """
    c = _components(pack_components, "_c")
    p = _components(pack_components, "_p")
    out = lines.join(c, F.col("sold_sku") == F.col("_c_pack"), "left").join(
        p, F.col("item_pack_sku") == F.col("_p_pack"), "left"
    )
    return out.select(
        *[x for x in lines.columns],
        F.coalesce(F.col("_c_sku"), F.col("sold_sku")).alias("sku"),
        F.col("_c_qty").alias("component_qty"),
        F.when(F.col("_c_pack").isNotNull() | F.col("item_pack_sku").isNotNull(), 1).otherwise(0).alias("is_pack"),
        F.coalesce(F.col("_c_combo"), F.col("_p_combo"), F.lit(0)).cast("int").alias("is_combo"),
        F.coalesce(F.col("_c_qty"), F.col("_p_qty"), F.lit(1)).cast("bigint").alias("pack_factor"),
        (F.col(quantity_col) * F.coalesce(F.col("_c_qty"), F.lit(1))).cast("bigint").alias("units"),
    )


def enrich_products(units: DataFrame, products: DataFrame, *fallbacks: DataFrame) -> DataFrame:
    """Category, description, family and brand of each unit row's product.

    Each attribute comes from the first product master that has the SKU
    (``products``, then each of ``fallbacks``, whose SKU may be stored as a
    number); category and description fall back to the line's own text.
    ``units`` carries the line's text as ``category`` and ``description``,
    which are replaced. One row per input row (SKUs are unique per master).
    """
    out = units
    attrs = ("category", "description", "family", "brand")
    masters = (products, *fallbacks)
    for i, master in enumerate(masters):
        m = (
            master.select(
                F.col("sku").cast("string").alias(f"_m{i}_sku"), *[F.col(a).alias(f"_m{i}_{a}") for a in attrs]
            )
        )
        out = out.join(m, F.col("sku") == F.col(f"_m{i}_sku"), "left")
    for a in attrs:
        chain = [F.col(f"_m{i}_{a}") for i in range(len(masters))]
        if a in ("category", "description"):
            chain.append(F.col(a))
        out = out.withColumn(a, F.coalesce(*chain) if len(chain) > 1 else chain[0])
    return out.drop(*[f"_m{i}_{x}" for i in range(len(masters)) for x in ("sku", *attrs)])


def stock_flags(stock: DataFrame) -> DataFrame:
    """One row per (day, sku, facility): NBO flag set if any row has an NBO value; smallest ABC class."""
    return stock.groupBy("day", "sku", "facility").agg(
        F.max(F.when(F.col("nbo").isNotNull(), 1).otherwise(0)).alias("is_nbo"),
        F.min("abc_class").alias("abc_class"),
    )


def attach_stock_flags(units: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``is_nbo`` and ``abc_class`` of each unit row's product on its day and facility."""
    flags = (
        stock_flags(stock).select(
            F.col("day").alias("_s_day"), F.col("sku").alias("_s_sku"), F.col("facility").alias("_s_facility"),
            F.col("is_nbo").alias("_s_nbo"), F.col("abc_class").alias("_s_abc"),
        )
    )
    out = units.join(
        flags,
        (F.col("order_day") == F.col("_s_day"))
        & (F.col("sku") == F.col("_s_sku"))
        & (F.col("facility") == F.col("_s_facility")),
        "left",
    )
    return (
        out.withColumn("is_nbo", F.coalesce(F.col("_s_nbo"), F.lit(0)).cast("int"))
        .withColumn("abc_class", F.col("_s_abc"))
        .drop("_s_day", "_s_sku", "_s_facility", "_s_nbo", "_s_abc")
    )
