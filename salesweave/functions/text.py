"""String cleaning for names and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    substring,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property. Spark's default trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    # Trimming decodes the whole string, so skip it in the common case of visible ASCII at both ends.
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def markers_to_null(text: Column, markers: Sequence[str] = ("",)) -> Column:
    """Replace exact matches of ``markers`` (by default, the empty string) with null."""
    if not markers:
        return text
    return when(text.isin(*markers), None).otherwise(text)


def fill_missing(label: Column, stand_in: str | None) -> Column:
    """Fill nulls in ``label`` with ``stand_in``, if provided."""
    return label if stand_in is None else coalesce(label, lit(stand_in))


def map_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``label`` in a small, static mapping, returning null if there is no exact match."""
    if not mapping:
        return lit(None).cast("string")
    map_col = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return try_element_at(map_col, label)
