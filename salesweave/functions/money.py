"""Exact decimal arithmetic for money, so totals do not depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, lit, when
from pyspark.sql.types import DecimalType

from salesweave.functions.numbers import (
    MAX_PRECISION,
    WHOLE_DIGITS,
    divide_half_even,
    parse_number,
)
from salesweave.schema import MONEY_TYPE

RATE = DecimalType(12, 4)

# Fast path: nearly every price fits in a compact decimal, which Spark stores as a long.
_SHORT_PRICE = DecimalType(WHOLE_DIGITS + 4, 4)
_SHORT_PRICE_TEXT = rf"\A\d{{1,{WHOLE_DIGITS}}}\.\d{{1,{_SHORT_PRICE.scale}}}\z"


def round_money(amount: Column) -> Column:
    """Round a decimal half-even to whole paise. A plain cast would round half-up."""
    return bround(amount, 2).cast(MONEY_TYPE)


def price_in_inr(text: Column, rate: Decimal | Column = Decimal(1)) -> Column:
    """Parse a price and convert it at ``rate``, rounding once to whole paise; null if invalid.

    ``rate`` is a constant or a column of type ``RATE``. The price is parsed at the largest scale
    that keeps the product exact, which is at least 18 decimal places.
    """
    if isinstance(rate, Decimal):
        rate_precision = sum(char.isdigit() for char in f"{rate:f}")
        rate = lit(Decimal(f"{rate:f}"))
    else:
        rate_precision = RATE.precision
    scale = MAX_PRECISION - 1 - WHOLE_DIGITS - rate_precision
    fast_path = round_money(text.cast(_SHORT_PRICE) * rate)
    slow_path = round_money(parse_number(text, scale) * rate)
    return when(text.rlike(_SHORT_PRICE_TEXT), fast_path).otherwise(slow_path)


def line_total(result_type: DecimalType = MONEY_TYPE) -> Column:
    """Multiply ``quantity`` by the already rounded ``unit_price_inr``; null for a null price."""
    quantity = col("quantity").cast(DecimalType(WHOLE_DIGITS, 0))
    return (quantity * col("unit_price_inr")).cast(result_type)


def average_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-even to whole paise, or null if ``count`` is 0."""
    return divide_half_even(total, count, 2)
