"""Weekly unit sales of the coming weeks.

A product's level is its mean weekly sales, in which recent weeks count more.
All products together show how far sales have moved away from these levels
lately; that growth is fitted once and applied to each level. Both need only a
few sums per product, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks after which sales count half, and weeks from which the growth is fitted.
HALF_LIFE, RECENT_WEEKS = 20, 26


def forecast_weekly_units(daily: DataFrame, start: dt.date, since: dt.date, weeks: int = 4) -> DataFrame:
    """``sku, week_start, predicted_units`` for each of ``weeks`` weeks from ``start``.

    ``daily`` has ``sku``, ``order_day`` and ``units``. Only days from
    ``since`` to the day before ``start`` are used; a product without any is
    left out. Weeks without sales count as 0.
    """
    history = daily.where(F.col("sku").isNotNull() & (F.col("order_day") >= F.lit(since)) & (F.col("order_day") < F.lit(start)))
    age = F.ceil(F.datediff(F.lit(start), "order_day") / 7)

    def weight(weeks_ago):
        return F.pow(F.lit(0.5), weeks_ago / HALF_LIFE)

    n_weeks = max(1, (start - since).days // 7)
    every, recent = (sum(0.5 ** (k / HALF_LIFE) for k in range(1, n + 1)) for n in (n_weeks, min(n_weeks, RECENT_WEEKS)))
    weighted = F.coalesce(F.col("units"), F.lit(0)) * weight(age)
    levels = history.groupBy("sku").agg(
        (F.sum(weighted) / every).alias("level"), (F.sum(F.when(age <= RECENT_WEEKS, weighted).otherwise(0.0)) / recent).alias("lately")
    )
    # Least squares over all products and recent weeks; a catalogue of products fits one task.
    catalogue = Window.partitionBy()
    growth = F.sum(F.col("level") * F.col("lately")).over(catalogue) / F.nullif(F.sum(F.col("level") ** 2).over(catalogue), F.lit(0.0))
    predicted = F.greatest(F.coalesce(F.col("level") * growth, F.lit(0.0)), F.lit(0.0))
    starts = F.array(*[F.lit(start + dt.timedelta(days=7 * k)) for k in range(weeks)])
    return levels.withColumn("predicted_units", predicted).select("sku", F.explode(starts).alias("week_start"), "predicted_units")
