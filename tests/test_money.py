"""Money arithmetic against whole numbers in Python."""

from __future__ import annotations

from decimal import Decimal

from shelfscope.functions.money import LARGE, from_scaled, half_up_div


def test_division_is_exact_for_small_and_large_numbers(spark):
    sizes = [0, 1, 2, 3, 5, 7, 250, 10**17 + 1, LARGE, LARGE + 1, 4 * LARGE - 1, 10**25]
    pairs = [(s * a, t * b) for a in sizes for b in sizes for s in (1, -1) for t in (1, -1) if not b or a // b < 2 * LARGE]
    rows = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in [*pairs, (1, 0)]], "a decimal(38,0), b decimal(38,0)")
    for a, b, found in rows.select("a", "b", half_up_div("a", "b")).collect():
        a, b = int(a), int(b)
        size = (2 * abs(a) + abs(b)) // (2 * abs(b)) if b else None
        assert found == (None if size is None else -size if (a < 0) != (b < 0) else size), (a, b)


def test_scaled_numbers_come_back_exactly(spark):
    wholes = [0, 1, -1, 99, -12345, 10**18 - 1, 1 - 10**18]
    rows = spark.createDataFrame([(x,) for x in wholes], "a long")
    found = rows.select("a", from_scaled("a"), from_scaled("a", 4, "decimal(20,4)")).collect()
    assert [(x[1], x[2]) for x in found] == [(Decimal(a).scaleb(-2), Decimal(a).scaleb(-4)) for a in wholes]
