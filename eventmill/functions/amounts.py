"""Monetary amounts, represented as exact decimals with a scale of 9."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.schemas import MONEY

_MONEY_SQL_TYPE = MONEY.simpleString()
_MANTISSA_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)"
_CASTABLE_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,4})?\z"
# Zeros and underflows that a cast would reject or take minutes to evaluate: 0e99, 1e-99999999.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+\z|"
    + _MANTISSA_PATTERN
    + r"[eE]-0*+\d{5,}\z"
)


def zero_amount() -> Column:
    """Return a zero literal of the money type."""
    return F.lit(0).cast(_MONEY_SQL_TYPE)


def parse_amount(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, rounding half away from zero.

    Surrounding spaces are trimmed. Blank strings, other formats and overflow return null.
    """
    trimmed = F.trim(text)
    return F.coalesce(
        F.when(trimmed.rlike(_CASTABLE_PATTERN), trimmed.try_cast(_MONEY_SQL_TYPE)),
        F.when(trimmed.rlike(_ZERO_OR_UNDERFLOW_PATTERN), zero_amount()),
    )


def is_not_blank(text: Column) -> Column:
    """Return whether a string is non-empty after trimming spaces. Null input returns false."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), zero_amount())


def add_amounts(left: Column, right: Column) -> Column:
    """Add two amounts, treating nulls as 0.

    Spark's ``+`` loses the ninth decimal place when its operands have precision 38, so
    they are cast to precision 37 whenever they fit.
    """
    left = F.coalesce(left, zero_amount())
    right = F.coalesce(right, zero_amount())
    exact_sum = left.try_cast("decimal(37,9)") + right.try_cast("decimal(37,9)")
    return F.coalesce(exact_sum, (left + right).cast(_MONEY_SQL_TYPE))
