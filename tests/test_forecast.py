"""The sales forecast: its error on the stored tables, and that it never looks ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.operators.forecast import forecast_weekly_units
from shelfscope.plans.pipeline import PricingPipeline
from shelfscope.sources import Sources

START = dt.date(2022, 10, 4)


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_error_is_near_that_of_half_a_years_mean(spark, request, size):
    location = request.getfixturevalue(size)
    daily = PricingPipeline(Sources(spark, location)).daily.where("sku is not null").groupBy("sku", "order_day").agg(F.sum("units").alias("units"))
    sold = {(r.sku, r.order_day): r.units or 0 for r in daily.collect()}

    def units(sku: str, first: dt.date, days: int) -> int:
        return sum(sold.get((sku, first + dt.timedelta(days=k)), 0) for k in range(days))

    forecast = jobs.forecast_weekly_units(spark, location).collect()
    skus = {sku for sku, day in sold if day < START}
    assert {(r.sku, r.week_start) for r in forecast} == {(s, START + dt.timedelta(days=7 * k)) for s in skus for k in range(4)}
    assert len(forecast) == 4 * len(skus) and all(r.predicted_units >= 0 for r in forecast)
    means = {s: units(s, dt.date(2022, 4, 5), 182) / 26 for s in skus}
    error = sum((r.predicted_units - units(r.sku, r.week_start, 7)) ** 2 for r in forecast)
    plain = sum((means[r.sku] - units(r.sku, r.week_start, 7)) ** 2 for r in forecast)
    assert error <= 1.1 * plain


def test_later_days_change_nothing(spark):
    rows = [("A", START - dt.timedelta(days=k), k % 5) for k in range(1, 200)] + [("B", START - dt.timedelta(days=3), None), (None, START, 1)]
    daily = spark.createDataFrame(rows, "sku string, order_day date, units long")
    later = spark.createDataFrame([("A", START, 999), ("C", START, 5)], daily.schema)
    since = dt.date(2021, 11, 1)
    found = [sorted(map(tuple, forecast_weekly_units(x, START, since).collect())) for x in (daily, daily.union(later))]
    assert found[0] == found[1] and {x[0] for x in found[0]} == {"A", "B"}
    assert all(p == 0 for s, _, p in found[0] if s == "B")
    assert forecast_weekly_units(daily.limit(0), START, since).count() == 0
