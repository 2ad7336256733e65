"""Look-back of unit price and cost a week and a calendar month earlier.

Written as range-frame windows over each series rather than a band self-join:
each row takes the maximum of ``struct(day, value)`` over the rows of its
series inside the frame, which is the latest day's value (the largest on
ties). That replaces pairing every row with up to 61 days of rows by one
sorted pass per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions.money import times_units

SERIES = ("sku", "segment", "is_pack", "is_combo")
LOOKBACK_COLUMNS = ("price_lw", "price_lm", "cost_lw", "cost_lm")


def with_prior_values(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``price_lw``, ``price_lm``, ``cost_lw`` and ``cost_lm`` to rows with a non-null sku.

    Week: the latest row between ``horizon`` and ``lookback_days`` days back.
    Month: the latest row at least ``lookback_months`` calendar months back
    (month ends clamped) and at most ``horizon`` days back. With
    ``cfg.lookback_per_series`` each series gets one value per column: the
    latest pick of any of its rows, as the legacy report computed it.
    """
    rows = df.where(F.col("sku").isNotNull())
    series = list(SERIES)
    part_sql = ", ".join(series)
    # Both frames order by the day itself, so one sort of each series serves both.
    week_frame = (
        f"PARTITION BY {part_sql} ORDER BY order_day RANGE BETWEEN "
        f"INTERVAL {int(cfg.lookback_horizon_days)} DAYS PRECEDING AND INTERVAL {int(cfg.lookback_days)} DAYS PRECEDING"
    )
    month_frame = (
        f"PARTITION BY {part_sql} ORDER BY order_day "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {int(cfg.lookback_months)} MONTH PRECEDING"
    )
    horizon_start = F.date_sub("order_day", cfg.lookback_horizon_days)
    temp = []
    for value, out_week, out_month in (("unit_price", "price_lw", "price_lm"), ("unit_cost", "cost_lw", "cost_lm")):
        pick = f"_pick_{value}"
        rows = rows.withColumn(
            pick, F.when(F.col(value).isNotNull(), F.struct(F.col("order_day").alias("d"), F.col(value).alias("v")))
        )
        rows = rows.withColumn(f"_{out_week}", F.expr(f"max({pick}) OVER ({week_frame})"))
        month_pick = F.expr(f"max({pick}) OVER ({month_frame})")
        rows = rows.withColumn(f"_{out_month}", month_pick)
        rows = rows.withColumn(
            f"_{out_month}", F.when(F.col(f"_{out_month}.d") >= horizon_start, F.col(f"_{out_month}"))
        )
        temp += [pick, f"_{out_week}", f"_{out_month}"]
    if cfg.lookback_per_series:
        whole = Window.partitionBy(*series)
        for name in LOOKBACK_COLUMNS:
            rows = rows.withColumn(f"_{name}", F.max(f"_{name}").over(whole))
    for name in LOOKBACK_COLUMNS:
        rows = rows.withColumn(name, F.col(f"_{name}.v").cast("decimal(18,2)"))
    return rows.drop(*temp)


def prior_period_values(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per series and day with its week and month look-back price and cost."""
    return (
        with_prior_values(df, cfg)
        .select(*SERIES, "order_day", *LOOKBACK_COLUMNS)
        .distinct()
    )


def value_at_prior_prices(df: DataFrame) -> DataFrame:
    """Value each row's units at its look-back prices and costs (exact, 2 decimals)."""
    return (
        df.withColumn("revenue_at_lw", times_units("price_lw", "units"))
        .withColumn("revenue_at_lm", times_units("price_lm", "units"))
        .withColumn("cost_at_lw", times_units("cost_lw", "units"))
        .withColumn("cost_at_lm", times_units("cost_lm", "units"))
    )
