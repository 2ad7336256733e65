"""Exact money arithmetic as Spark column expressions.

Amounts are ``decimal(18,2)``. Rounding is half away from zero to a fixed
number of places. Quotients are rounded with whole-number arithmetic on cents
(``half_up_div``), so a value such as 2.345 never passes through a binary
double or an intermediate decimal rounding before its final rounding.
Everything stays inside Spark's code-generated expressions; no Python runs
per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WIDE_INT = "decimal(38,0)"
#: Sums of three such numbers still fit a bigint.
LARGE = 2**61


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """A 2-decimal amount as a whole number of cents (``decimal(38,0)``)."""
    return (col(amount) * F.lit(100)).cast(WIDE_INT)


def scaled(amount: Column | str, places: int) -> Column:
    """An amount times 10**places as a whole number; exact for amounts with at most ``places`` decimals."""
    return (col(amount) * F.lit(10**places)).cast(WIDE_INT)


def nonzero(c: Column | str) -> Column:
    """NULL where the value is 0, so that a division by it yields NULL instead of an error."""
    c = col(c)
    return F.when(c != 0, c)


def _bigint(whole: Column) -> Column:
    """A whole number as a bigint, NULL if it is large."""
    return F.when(whole.between(-LARGE, LARGE), whole).cast("bigint")


def _half_up(n: Column, d: Column) -> Column:
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2)).cast(WIDE_INT)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def half_up_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero to a whole number.

    Both arguments are whole numbers (integers or ``decimal(p,0)``). NULL when
    either is NULL or ``den`` is 0. Numbers that fit are divided as bigints,
    which is many times faster than the division of decimals.
    """
    n = col(num).cast(WIDE_INT)
    d = nonzero(col(den).cast(WIDE_INT))
    return F.coalesce(_half_up(_bigint(n), _bigint(d)), _half_up(n, d))


def from_scaled(whole: Column | str, places: int = 2, type_: str = MONEY_TYPE) -> Column:
    """A whole number of 10**-places units back as a decimal of the given type."""
    return (col(whole).cast(WIDE_INT) * F.lit(Decimal(1).scaleb(-places))).cast(type_)


def round_div(num: Column | str, den: Column | str, places: int = 2, type_: str = MONEY_TYPE) -> Column:
    """``round(num / den, places)``, half away from zero, for a 2-decimal ``num`` and whole ``den``.

    NULL when ``den`` is 0 or NULL.
    """
    return from_scaled(half_up_div(scaled(num, places), den), places, type_)


def r2(amount: Column | str) -> Column:
    """Round a decimal to 2 places, half away from zero (Spark's decimal ``round``)."""
    return F.round(col(amount), 2).cast(MONEY_TYPE)


def money(amount: Column | str) -> Column:
    return col(amount).cast(MONEY_TYPE)


def times_units(price: Column | str, units: Column | str) -> Column:
    """A 2-decimal price times whole units; exact, so rounding to 2 places changes nothing."""
    return (col(price) * col(units).cast("decimal(20,0)")).cast(MONEY_TYPE)
