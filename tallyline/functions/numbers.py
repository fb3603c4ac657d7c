"""Strict number parsing and exact money arithmetic.

Text is accepted as a number only when it is a plain decimal numeral, so ``'12.0'`` is not a
whole number, ``'NaN'`` and ``'1.5d'`` are not numbers, and an out-of-range integer is rejected
rather than wrapped.  Money is summed and rounded as decimals so that ties between totals do not
depend on the order of floating-point addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Money carried as decimal(18, 2): exact for amounts with at most two decimals.
MONEY_PRECISION = 18
MONEY_SCALE = 2
# Whole cents are carried as decimal(28, 0), whose sums have ten more digits.
CENTS_PRECISION = 28


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_text(text: Column | str, type_name: str = "bigint") -> Column:
    """Whole number with optional sign, surrounding spaces ignored; NULL if invalid or out of range."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_WHOLE), trimmed.try_cast(type_name))


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def parse_decimal_text(text: Column | str, type_name: str = "double") -> Column:
    """Finite decimal numeral (optionally with exponent), spaces ignored; NULL otherwise."""
    trimmed = F.trim(_col(text))
    value = trimmed.try_cast(type_name)
    return F.when(trimmed.rlike(_DECIMAL) & is_finite(value), value)


def exact_amount(amount: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A money value as ``decimal(18, scale)`` so sums and comparisons are exact."""
    return _col(amount).cast(f"decimal({MONEY_PRECISION},{scale})")


def cents(amount: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A money value as an exact whole number of hundredths, NULL stays NULL.

    The value is first taken at two decimals.  Amounts of up to 24 digits before the point fit, far
    more than whole cents in a ``bigint`` could hold, so one huge amount does not fail a report.
    """
    exact = _col(amount).cast(f"decimal({CENTS_PRECISION},{scale})")
    return (exact * (10 ** scale)).cast(f"decimal({CENTS_PRECISION},0)")


def money_from_cents(value: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Hundredths back to a money ``double`` (correctly rounded division of exact integers)."""
    return _col(value).cast("double") / (10 ** scale)


def round_half_up(amount: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(_col(amount), scale)


def unit_price(subtotal: Column | str, quantity: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact ``subtotal / quantity`` rounded half away from zero; NULL for a NULL subtotal or zero quantity."""
    q = _col(quantity)
    quotient = F.try_divide(exact_amount(subtotal, scale), q.cast("decimal(10,0)"))
    return F.when(q != 0, round_half_up(quotient, scale)).cast(f"decimal({MONEY_PRECISION},{scale})")
