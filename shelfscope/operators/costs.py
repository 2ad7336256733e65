"""Cost log: validity intervals and the cost of a sale on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig


def cost_validity_intervals(changes: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per SKU of the cost facility, the days each registered cost is valid.

    A cost runs from its registration day to the day before the next
    registration; the first is back-dated to ``cost_floor`` and the last runs
    to ``as_of``. Of two registrations on one day the earlier gets an empty
    interval (``valid_to`` before ``valid_from``) unless it is the first.
    """
    rows = changes.where(F.col("facility") == cfg.cost_facility).select("sku", "registered_at", "cost", "tax").distinct()
    w = Window.partitionBy("sku").orderBy(F.col("registered_at").asc(), F.col("cost").asc_nulls_first(), F.col("tax").asc_nulls_first())
    day = F.to_date("registered_at")
    return rows.select(
        "sku", "registered_at", "cost", "tax",
        F.when(F.row_number().over(w) == 1, F.lit(cfg.cost_floor)).otherwise(day).alias("valid_from"),
        F.coalesce(F.date_sub(F.lead(day).over(w), 1), F.lit(cfg.as_of)).alias("valid_to"),
    )


def attach_cost(rows: DataFrame, intervals: DataFrame, quantity_col: str = "quantity") -> DataFrame:
    """Add ``unit_cost`` of the sold SKU valid on the order day, and ``line_cost`` = unit cost x quantity.

    The non-empty intervals of one SKU never overlap (each ends the day before
    the next registration starts), so at most one holds a day. They are listed
    by the months they touch and met by SKU and month: a sale is compared with
    the costs of its month only, however many the SKU has had.
    """
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc("valid_to", "month"), F.expr("INTERVAL 1 MONTH"))
    iv = (
        intervals.where(F.col("valid_from") <= F.col("valid_to")).select(
            F.col("sku").alias("_c_sku"), F.col("cost").alias("_c_cost"),
            F.col("valid_from").alias("_c_from"), F.col("valid_to").alias("_c_to"), F.explode(months).alias("_c_month"),
        )
    )
    out = rows.join(
        iv,
        (F.col("sold_sku") == F.col("_c_sku"))
        & (F.trunc("order_day", "month") == F.col("_c_month"))
        & F.col("order_day").between(F.col("_c_from"), F.col("_c_to")),
        "left",
    )
    unit = F.col("_c_cost")
    return (
        out.withColumn("unit_cost", unit.cast("decimal(18,2)"))
        .withColumn("line_cost", (unit * F.col(quantity_col).cast("decimal(20,0)")).cast("decimal(18,2)"))
        .drop("_c_sku", "_c_cost", "_c_from", "_c_to", "_c_month")
    )
