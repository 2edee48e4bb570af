"""Lenient parsing of numbers received as text, and the ledger's arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal numeral: optional sign, digits with an optional fraction,
# optional exponent. Anything else (thousands commas, currency signs, units,
# full-width digits, empty text) does not parse.
NUMERAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str, scale: int = 0) -> Column:
    """Parse numeric text to ``decimal(38, scale)``, rounding halves away from zero.

    Leading and trailing ASCII spaces are ignored. Text that is not an ASCII
    numeral, or does not fit, gives NULL rather than an error.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(NUMERAL_PATTERN), trimmed.try_cast(f"decimal(38,{scale})"))


def line_total(unit_price: Column | str, amount: Column | str) -> Column:
    """Price times quantity as ``decimal(38,0)``; NULL if either is NULL or it overflows."""
    return F.try_multiply(_col(unit_price), _col(amount)).cast("decimal(38,0)")


def age_decade(age: Column | str) -> Column:
    """Age rounded down to a multiple of ten (-1 gives -10), for ages of any size."""
    whole = F.floor(_col(age)).cast("decimal(38,0)")
    return F.try_subtract(whole, F.pmod(whole, F.lit(10).cast("decimal(38,0)"))).cast("decimal(38,0)")


def discount_amount(max_price: Column | str, unit_price: Column | str, amount: Column | str) -> Column:
    """Gap to the highest price times quantity, floored at zero.

    NULL when any input is NULL (the floor never turns an unknown into 0).
    """
    gap = line_total(F.try_subtract(_col(max_price), _col(unit_price)), amount)
    return F.when(gap.isNotNull(), F.greatest(gap, F.lit(0).cast("decimal(38,0)")))
