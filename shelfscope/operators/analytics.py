"""Monthly roll-ups of the daily report for category, campaign and competitor views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions.money import MONEY_TYPE, round_div


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def price_elasticity_by_product(allocated: DataFrame) -> DataFrame:
    """How a product's daily units respond to its unit price: the slope of log units on log price.

    Only sales outside packs count, and only products whose highest daily
    price is at least 5% above the lowest; others say nothing about prices.
    """
    sales = allocated.where("is_pack = 0 AND sku IS NOT NULL AND units IS NOT NULL AND allocated_revenue IS NOT NULL")
    daily = (
        sales.groupBy("sku", "order_day")
        .agg(F.sum("units").alias("units"), F.sum("allocated_revenue").alias("revenue"))
        .where("units > 0")
        .select("sku", "units", round_div("revenue", "units").alias("price"))
        .where("price > 0")
    )
    slope = F.regr_slope(F.log(F.col("units").cast("double")), F.log(F.col("price").cast("double")))
    return (
        daily.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("days"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            (F.round(slope, 6) + F.lit(0.0)).alias("elasticity"),
        )
        .where("max_price >= 1.05 * min_price")
    )


def competitor_price_gap_by_category(compared: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per month, category and competitor: our allocated revenue against the same units at their current price.

    The competitors are unpivoted with one ``explode`` over an array of
    structs, so the input is read once for all of them.
    """
    per = F.explode(
        F.array(
            *[
                F.struct(F.lit(c.column).alias("competitor"), F.col(f"{c.column}_current_revenue").alias("theirs"))
                for c in cfg.competitors
            ]
        )
    )
    rows = compared.select("order_day", "category", "units", "allocated_revenue", per.alias("_c")).where(
        F.col("_c.theirs").isNotNull() & F.col("allocated_revenue").isNotNull()
    )
    out = rows.groupBy(F.trunc("order_day", "month").alias("month"), "category", F.col("_c.competitor").alias("competitor")).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("allocated_revenue").cast(MONEY_TYPE).alias("our_revenue"),
        F.sum("_c.theirs").cast(MONEY_TYPE).alias("their_revenue"),
    )
    return out.withColumn("price_index", _ratio(F.col("our_revenue"), F.col("their_revenue")))


def promo_depth_by_campaign(priced: DataFrame) -> DataFrame:
    """Per month and campaign on promotion: units, revenue, regular revenue, discount value and depth."""
    rows = priced.where(F.col("in_promo") == 1)
    both = F.col("allocated_revenue").isNotNull() & F.col("regular_revenue").isNotNull()
    out = rows.groupBy(F.trunc("order_day", "month").alias("month"), "campaign").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("allocated_revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("regular_revenue").cast(MONEY_TYPE).alias("regular_revenue"),
        F.sum("discount_value").cast(MONEY_TYPE).alias("discount_value"),
        F.sum(F.when(both, F.col("allocated_revenue"))).alias("_r"),
        F.sum(F.when(both, F.col("regular_revenue"))).alias("_g"),
    )
    return out.withColumn("depth", F.lit(1.0) - _ratio(F.col("_r"), F.col("_g"))).drop("_r", "_g")


def margin_by_category_month(allocated: DataFrame) -> DataFrame:
    """Per month, category and segment: allocated revenue, cost, margin and margin rate."""
    both = F.col("allocated_revenue").isNotNull() & F.col("allocated_cost").isNotNull()
    out = allocated.groupBy(F.trunc("order_day", "month").alias("month"), "category", "segment").agg(
        F.sum("allocated_revenue").cast(MONEY_TYPE).alias("revenue"),
        F.sum("allocated_cost").cast(MONEY_TYPE).alias("cost"),
        F.sum(F.when(both, F.col("allocated_revenue") - F.col("allocated_cost"))).cast(MONEY_TYPE).alias("margin"),
        F.sum(F.when(both, F.col("allocated_revenue"))).alias("_r"),
    )
    return out.withColumn("margin_rate", _ratio(F.col("margin"), F.col("_r"))).drop("_r")


def competitor_price_coverage(compared: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per order day and competitor: daily sales rows and units, and how many carry a plausible current price.

    Falling coverage means scrapes stopped, links broke or matches went stale;
    the report's comparison columns are only as good as this share.
    """
    per = F.explode(
        F.array(
            *[
                F.struct(F.lit(c.column).alias("competitor"), F.col(f"{c.column}_current").alias("price"))
                for c in cfg.competitors
            ]
        )
    )
    rows = compared.select("order_day", "units", per.alias("_c"))
    priced = F.col("_c.price").isNotNull()
    out = rows.groupBy("order_day", F.col("_c.competitor").alias("competitor")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(priced, 1).otherwise(0)).cast("bigint").alias("priced_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.when(priced, F.col("units"))).cast("bigint").alias("priced_units"),
    )
    return out.withColumn("row_coverage", _ratio(F.col("priced_rows"), F.col("rows"))).withColumn(
        "unit_coverage", _ratio(F.col("priced_units"), F.col("units"))
    )


def promo_lift_by_product(daily: DataFrame) -> DataFrame:
    """Per month and product: average daily units on promotion days against regular days.

    A day counts as a promotion day of the product when any of its daily
    sales rows is on promotion, and as a regular day when any row is not; the
    units of each kind are divided by the number of such days. ``lift`` is
    ``promo_daily_units / regular_daily_units - 1``, NULL without both kinds
    of days. Input is the daily roll-up, so the grouping never touches order
    lines.
    """
    promo = F.col("in_promo") == 1
    rows = daily.where(F.col("sku").isNotNull())
    out = rows.groupBy(F.trunc("order_day", "month").alias("month"), "sku").agg(
        F.sum(F.when(promo, F.col("units"))).cast("bigint").alias("promo_units"),
        F.sum(F.when(~promo, F.col("units"))).cast("bigint").alias("regular_units"),
        F.countDistinct(F.when(promo, F.col("order_day"))).alias("promo_days"),
        F.countDistinct(F.when(~promo, F.col("order_day"))).alias("regular_days"),
    )
    promo_daily = _ratio(F.coalesce(F.col("promo_units"), F.lit(0)), F.col("promo_days"))
    regular_daily = _ratio(F.coalesce(F.col("regular_units"), F.lit(0)), F.col("regular_days"))
    return (
        out.withColumn("promo_daily_units", promo_daily)
        .withColumn("regular_daily_units", regular_daily)
        .withColumn("lift", F.col("promo_daily_units") / F.when(F.col("regular_daily_units") != 0, F.col("regular_daily_units")) - F.lit(1.0))
    )


def repricing_candidates(report: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Products that a competitor sells cheaper, on the latest day on which both prices are known.

    Only sales outside packs count. ``margin_at_match`` is what is left of the
    competitor's price after our cost; it is NULL where a cost is missing.
    """
    prices = [f"{c.column}_current" for c in cfg.competitors]
    known = F.coalesce(*[F.col(p) for p in prices]).isNotNull()
    days = (
        report.where((F.col("is_pack") == 0) & known).groupBy("sku", "order_day").agg(
            F.sum("allocated_revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("allocated_cost").alias("cost"),
            F.count_if(F.col("allocated_cost").isNull()).alias("without_cost"), *[F.min(p).alias(p) for p in prices],
            F.max("is_top_search").alias("is_top_search"), F.max("estimated_searches").alias("estimated_searches"),
        )
    )
    fields = [c for c in days.columns if c != "sku"]
    latest = days.groupBy("sku").agg(F.max_by(F.struct(*fields), "order_day").alias("last")).select("sku", "last.*")
    lowest = F.least(*prices) if len(prices) > 1 else F.col(prices[0])
    competitor = F.coalesce(*[F.when(F.col(p) == F.col("their_price"), c.name) for c, p in zip(cfg.competitors, prices, strict=True)])
    return (
        latest.withColumn("our_price", round_div("revenue", "units")).withColumn("their_price", lowest.cast(MONEY_TYPE))
        .where("our_price > their_price").withColumn("competitor", competitor)
        .withColumn("gap", (F.col("our_price") - F.col("their_price")).cast(MONEY_TYPE))
        .withColumn("unit_cost", F.when(F.col("without_cost") == 0, round_div("cost", "units")))
        .withColumn("margin_at_match", (F.col("their_price") - F.col("unit_cost")).cast(MONEY_TYPE))
        .select("sku", "order_day", "our_price", "competitor", "their_price", "gap", "unit_cost", "margin_at_match",
                "is_top_search", F.col("estimated_searches").cast(MONEY_TYPE).alias("estimated_searches"))
    )


def reconcile_report_revenue(sold: DataFrame, report: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Revenue sold per day and sold SKU beside what the report shows for it.

    ``difference`` is negative where the report loses revenue and positive
    where it counts some more than once. Missing amounts count as 0.
    """
    reported = report.groupBy(F.col("order_day").alias("_day"), F.col("sold_sku").alias("_sold")).agg(
        F.sum("allocated_revenue").alias("_reported")
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    rows = sold.where(F.col("order_day") >= F.lit(cfg.report_from)).join(
        reported, (F.col("order_day") == F.col("_day")) & F.col("sold_sku").eqNullSafe(F.col("_sold")), "left"
    )
    return rows.select(
        "order_day", "sold_sku", F.coalesce("revenue", zero).cast(MONEY_TYPE).alias("sold_revenue"),
        F.coalesce("_reported", zero).cast(MONEY_TYPE).alias("reported_revenue"),
    ).withColumn("difference", (F.col("reported_revenue") - F.col("sold_revenue")).cast(MONEY_TYPE))
