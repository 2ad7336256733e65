"""Products that shoppers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the baskets in which a set must stand, as one in so many.
ONE_IN = 1000


def baskets(units: DataFrame) -> DataFrame:
    """``skus``: the distinct products of each order that were not bought as part of a pack."""
    single = units.where((F.col("is_pack") == 0) & F.col("sku").isNotNull())
    return single.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus")).select("skus")


def suggest_packs(units: DataFrame, pack_components: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``skus, orders, support, lift`` of product sets that stand in one of ``one_in`` baskets and more often than by chance.

    ``units`` has one row per order and unit component (see ``explode_packs``).
    Sets that already are a pack are left out. Frequent sets are grown from
    prefix trees that are dealt out by product, so no task sees all baskets.
    """
    orders = baskets(units).checkpoint()
    n = orders.count()
    # A little below the wanted share, since it is a rounded number; the exact test follows.
    model = FPGrowth(itemsCol="skus", minSupport=(1 - 1e-9) / one_in).fit(orders)
    frequent = model.freqItemsets.select(F.array_sort("items").alias("skus"), F.col("freq").alias("orders")).where(
        F.col("orders") * one_in >= n
    ).checkpoint()
    shares = frequent.where(F.size("skus") == 1).select(F.element_at("skus", 1).alias("sku"), (F.col("orders") / F.lit(n)).alias("share"))
    by_chance = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda x, y: x * y)
    packs = pack_components.where(F.col("component_sku").isNotNull()).groupBy("pack_sku").agg(
        F.array_sort(F.collect_set("component_sku")).alias("skus")
    )
    support = F.col("orders") / F.lit(n)
    return (
        frequent.where(F.size("skus") > 1).join(packs, "skus", "left_anti")
        .select("skus", "orders", F.explode("skus").alias("sku")).join(shares, "sku")
        .groupBy("skus", "orders").agg(by_chance.alias("by_chance"))
        .select("skus", "orders", support.alias("support"), F.round(support / F.col("by_chance"), 6).alias("lift"))
        .where("lift > 1")
    )
