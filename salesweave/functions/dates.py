"""Strict date parsing and calendar month helpers."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    lit,
    substring,
    substring_index,
    when,
    year,
)

from salesweave.errors import ParameterError
from salesweave.schema import UNDATED_MONTH

# Dates outside this year range are treated as invalid. This caps every daily and monthly table
# at about 213,000 days or 7,008 months, regardless of order volume.
FIRST_YEAR = 1678
LAST_YEAR = 2261
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"


@dataclass(frozen=True)
class DateLayout:
    """A date format defined by its field order, such as ``"dmy"``, and separator."""

    order: str
    separator: str

    def __post_init__(self) -> None:
        if sorted(self.order) != ["d", "m", "y"] or not self.separator:
            raise ParameterError(
                "a date layout needs d, m and y once each, and a separator"
            )


YEAR_FIRST = DateLayout("ymd", "-")
DAY_FIRST = DateLayout("dmy", "-")
MONTH_FIRST = DateLayout("mdy", "/")


def parse_date(text: Column, layout: DateLayout) -> Column:
    """Parse the entire string as a date, returning null if invalid. Zero padding is optional."""
    separator = layout.separator
    patterns = [_YEAR_PATTERN if part == "y" else r"\d\d?" for part in layout.order]
    is_well_formed = text.rlike(rf"\A{re.escape(separator).join(patterns)}\z")
    if layout == YEAR_FIRST:
        return when(is_well_formed, text.try_cast("date"))

    first = substring_index(text, separator, 1)
    middle = substring_index(substring_index(text, separator, 2), separator, -1)
    last = substring_index(text, separator, -1)
    parts = dict(zip(layout.order, (first, middle, last)))
    ymd_text = concat_ws("-", parts["y"], parts["m"], parts["d"])
    return when(is_well_formed, ymd_text.try_cast("date"))


def format_date(date_col: Column, layout: DateLayout) -> Column:
    """Format a date as a string in ``layout``. Inverse of ``parse_date``."""
    patterns = {"y": "yyyy", "m": "MM", "d": "dd"}
    parts = [date_format(date_col, patterns[part]) for part in layout.order]
    return when(date_col.isNotNull(), concat_ws(layout.separator, *parts))


def month_key(date_col: Column | str) -> Column:
    """Return the month as ``YYYY-MM``. Null dates map to ``UNDATED_MONTH``, which sorts last."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return coalesce(
        substring(date_col.cast("date").cast("string"), 1, 7), lit(UNDATED_MONTH)
    )


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by exactly one."""
    return year(date_col) * 12 + F.month(date_col) - 1


def first_day(month: str) -> date:
    """Return the first day of a month given as ``YYYY-MM``."""
    try:
        return date.fromisoformat(f"{month}-01")
    except ValueError:
        raise ParameterError(f"a month is written as YYYY-MM, not {month!r}") from None
