"""Exact money arithmetic.

Unit prices carry at most two decimals, so every line amount is a whole number
of pence.  Amounts are therefore carried as ``long`` pence inside aggregates:
sums stay exact, stay inside whole-stage codegen and avoid the slow
``BigDecimal`` path that wide decimal sums take.  All rounding that the reports
need (half away from zero, to a fixed number of decimals) is done with exact
integer arithmetic on ``decimal(38,0)`` values, never on doubles, so a value
such as 1.005 rounds the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal places of a unit price; one line amount is an integer in these units.
PRICE_DECIMALS = 2
_UNITS_PER_POUND = 10**PRICE_DECIMALS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_units(price: Column | str) -> Column:
    """Unit price as a ``long`` number of pence (exact for prices with two decimals)."""
    return F.round(_col(price) * _UNITS_PER_POUND).cast("long")


def line_units(quantity: Column | str, price: Column | str) -> Column:
    """Exact line amount in pence: integer quantity times the price in pence."""
    return _col(quantity).cast("long") * price_units(price)


def units_to_money(units: Column | str) -> Column:
    """A whole number of pence as a double in pounds (the nearest double to the exact value)."""
    return (_col(units).cast("decimal(38,0)") / F.lit(_UNITS_PER_POUND)).cast("double")


def div_round(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    Both inputs must be integral columns.  The quotient is formed with exact
    integer arithmetic, so there is no intermediate rounding.  Returns null when
    ``den`` is null or zero.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.abs(n) * F.lit(10**digits).cast("decimal(38,0)")
    b = F.abs(d)
    top = a * 2 + b
    bottom = b * 2
    # floor(top / bottom) without a rounded decimal quotient: the division of
    # (top - top % bottom) by bottom is exact.
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = q * F.signum(n).cast("decimal(38,0)") * F.signum(d).cast("decimal(38,0)")
    value = (signed / F.lit(10**digits).cast("decimal(38,0)")).cast("double")
    return F.when(d.isNotNull() & (d != 0), value)


def money_mean(total_units: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean amount in pounds, from a sum in pence and a count, rounded to ``digits``."""
    return div_round(_col(total_units), _col(count) * _UNITS_PER_POUND, digits)


def money_ratio_pct(part_units: Column | str, whole_units: Column | str, digits: int = 2) -> Column:
    """``part / whole * 100`` from exact pence sums, rounded half away from zero."""
    return div_round(_col(part_units) * 100, _col(whole_units), digits)


def growth_pct(current_units: Column | str, previous_units: Column | str, digits: int = 2) -> Column:
    """Percentage change from ``previous`` to ``current`` (both in pence, already rounded).

    Null when the previous value is null or zero.
    """
    cur = _col(current_units)
    prev = _col(previous_units)
    return div_round((cur - prev) * 100, prev, digits)


def round_half_away(value: Column | str, digits: int) -> Column:
    """Round a double half away from zero via its exact decimal expansion."""
    return F.round(_col(value).cast("decimal(38,18)"), digits).cast("double")
