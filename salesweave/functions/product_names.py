"""Product name normalization and conversion of pack sizes to standard units."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    map_from_arrays,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
)
from pyspark.sql.types import DecimalType, StringType

from salesweave.functions.text import WHITE_SPACE, markers_to_null

PACK_SIZE = DecimalType(12, 3)

# Maps each pack unit label to its standard unit and conversion factor.
PACK_UNITS = {
    "g": ("g", 1),
    "gm": ("g", 1),
    "kg": ("g", 1000),
    "ml": ("ml", 1),
    "l": ("ml", 1000),
    "litre": ("ml", 1000),
    "pcs": ("pcs", 1),
}
_PACK_SIZE_PATTERN = rf" (\d{{1,6}}(?:\.\d{{1,3}})?) ?({'|'.join(PACK_UNITS)})\z"


def normalize_product_name(name: Column) -> Column:
    """Normalize a name to lowercase NFC, trimming and collapsing whitespace; null if blank.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names.
    """
    whitespace_pattern = f"[{WHITE_SPACE}]+"

    @pandas_udf(StringType())
    def normalize_udf(names: pd.Series) -> pd.Series:
        lowercased = names.str.normalize("NFC").str.lower()
        normalized = lowercased.str.replace(
            whitespace_pattern, " ", regex=True
        ).str.strip(" ")
        return normalized.where(normalized != "", None)

    return normalize_udf(name)


def parse_pack_size(name: Column) -> dict[str, Column]:
    """Extract ``base_name``, ``pack_size`` and ``pack_unit`` from a normalized product name.

    Without a pack size suffix, ``base_name`` is the full name and the other two columns are null.
    """
    labels = array(*map(lit, PACK_UNITS))
    targets = [
        struct(lit(unit).alias("to"), lit(factor).alias("by"))
        for unit, factor in PACK_UNITS.values()
    ]
    conversions = map_from_arrays(labels, array(*targets))
    amount = markers_to_null(regexp_extract(name, _PACK_SIZE_PATTERN, 1)).cast(
        PACK_SIZE
    )
    conversion = try_element_at(
        conversions, regexp_extract(name, _PACK_SIZE_PATTERN, 2)
    )
    return {
        "base_name": regexp_replace(name, _PACK_SIZE_PATTERN, ""),
        "pack_size": (amount * conversion["by"]).cast(PACK_SIZE),
        "pack_unit": conversion["to"],
    }
