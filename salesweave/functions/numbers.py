"""Numeric parsing of untrusted strings, and exact division.

A valid number is an ASCII decimal string below ten million in magnitude, with an optional sign,
decimal point, exponent and surrounding spaces. Spark's built-in casts are both too lenient
(``3d``, ``NaN``, non-ASCII digits) and too strict (``3.7`` as an integer), so strings are
validated before casting.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    overlay,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType

WHOLE_DIGITS = 7
MAX_PRECISION = 38

_NUMBER = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_WITH_EXPONENT = r"\A( *+[+-]?)(\d*+)\.?(\d*+)[eE]([+-]?\d++)"
_PLAIN_INTEGER = rf"\A\d{{1,{WHOLE_DIGITS}}}\z"


def parse_number(text: Column, places: int = MAX_PRECISION - WHOLE_DIGITS) -> Column:
    """Parse ``text`` as a decimal with scale ``places``, returning null if invalid."""
    # Rescaling a decimal such as 1e-999999999 takes minutes, so detect underflow with a double.
    is_underflow = F.abs(text.cast("double")) < 10.0**-MAX_PRECISION
    # The cast would round excess digits, possibly to an exact integer or tie. Replacing them with
    # a sticky digit of 1 keeps the value on the same side of both boundaries.
    excess_digits_pattern = rf"(?<=\.\d{{{places - 1}}})\d0*+[1-9]\d*+ *+\z"
    normalized = regexp_replace(
        _expand_scientific_notation(text), excess_digits_pattern, "1"
    )
    safe_text = when(is_underflow, "0").otherwise(normalized)
    number = safe_text.try_cast(DecimalType(WHOLE_DIGITS + places, places))
    return when(text.rlike(_NUMBER), number)


def _expand_scientific_notation(text: Column) -> Column:
    """Convert scientific notation, if present, to plain decimal notation.

    Uses few expressions because the JVM will not compile a cleaning step whose code is too large.
    """
    zeros = "0" * MAX_PRECISION
    digits = regexp_replace(text, _WITH_EXPONENT, f"$1{zeros}$2$3{zeros}")
    exponent = regexp_extract(text, _WITH_EXPONENT, 4).try_cast("smallint")
    point_position = regexp_instr(text, lit("[.eE]")) + exponent + len(zeros)
    return coalesce(overlay(digits, lit("."), point_position, 0), text)


def truncate(number: Column) -> Column:
    """Truncate a decimal toward zero: 3.7 becomes 3 and -3.7 becomes -3."""
    return number.cast("long")


def parse_quantity(text: Column) -> Column:
    """Parse ``text`` as whole units; null if invalid. Plain integers skip decimal parsing."""
    is_integer = text.rlike(_PLAIN_INTEGER)
    return when(is_integer, text.cast("long")).otherwise(truncate(parse_number(text)))


def divide_half_even(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide exactly and round half-even to ``decimal(18, places)``; null if ``divisor`` is 0.

    Spark rounds the quotient of high-precision decimals half-up to as few as six places. Double
    rounding could treat a near tie as a tie, so the last digit is derived from the remainder.
    """
    abs_divisor = F.abs(divisor)
    scaled_dividend = F.abs(dividend) * 10**places
    truncated = call_function("div", scaled_dividend, abs_divisor)
    twice_rem = (scaled_dividend % abs_divisor) * 2
    round_up = (twice_rem > abs_divisor) | (
        (twice_rem == abs_divisor) & (truncated % 2 == 1)
    )
    magnitude = truncated + round_up.cast("long")
    signed = when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)
    quotient = signed * lit(Decimal(1).scaleb(-places))
    return when(divisor != 0, quotient.cast(DecimalType(18, places)))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` (one decimal, half-even); null for a 0 total."""
    return divide_half_even(part * 100, total, 1)
