"""Checks of the raw tables, run before a report refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY_TYPE
from ..sources import TABLES, Sources


def late_order_lines_by_day(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order day: distinct lines, lines loaded ``late_after_days`` or more days later, last load day."""
    rows = lines.distinct().select(F.to_date("created_at").alias("order_day"), F.to_date("loaded_at").alias("load_day"))
    late = F.col("load_day") >= F.date_add("order_day", late_after_days)
    return rows.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max("load_day").alias("last_load_day"),
    )


def orphan_sold_skus(lines: DataFrame, products: DataFrame, pack_components: DataFrame) -> DataFrame:
    """Sold SKUs with no product master row, or marked as pack without components."""
    sold = lines.where(F.col("sold_sku").isNotNull()).distinct()
    per_sku = sold.groupBy("sold_sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_value").cast(MONEY_TYPE).alias("gross")
    )
    master = products.select(F.col("sku").alias("_m_sku"), F.col("status").alias("_m_status")).dropDuplicates(["_m_sku"])
    packs = pack_components.select(F.col("pack_sku").alias("_pack")).distinct()
    out = per_sku.join(master, F.col("sold_sku") == F.col("_m_sku"), "left").join(
        packs, F.col("sold_sku") == F.col("_pack"), "left"
    )
    reason = F.when(F.col("_m_sku").isNull(), F.lit("no_master")).when(
        (F.col("_m_status") == "PACK") & F.col("_pack").isNull(), F.lit("no_components")
    )
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("sold_sku", "reason", "lines", "gross")


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, rows, distinct rows and rows whose first column is NULL.

    Rows and NULL first columns come from one grouped pass over the distinct
    rows with their multiplicity, so the table is scanned once.
    """
    first = df.columns[0]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col(first).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_first"),
    ).select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows", F.coalesce("null_first", F.lit(0)).alias("null_first"))


#: The tables that feed the daily report; the fallback master serves its earlier version alone.
REPORT_TABLES = tuple(name for name in TABLES if name != "products_fallback")


def source_quality_summary(sources: Sources, tables: tuple[str, ...] = REPORT_TABLES) -> DataFrame:
    out = None
    for name in tables:
        part = table_quality(sources.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out
