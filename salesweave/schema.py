"""Shared silver table definitions: schema, keys and placeholders for missing values."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(28, 2)

SILVER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price_inr", MONEY_TYPE),
        StructField("region", StringType()),
        StructField("payment_mode", StringType()),
        StructField("source_company", StringType()),
        StructField("line_total_inr", MONEY_TYPE),
    ]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames())

# An order's non-key columns, the fields required of every feed, and the cleaned output columns.
ORDER_VALUE_COLUMNS = (
    "order_date",
    "product_name",
    "category",
    "quantity",
    "unit_price_inr",
    "region",
    "payment_mode",
)
FEED_FIELDS = ("order_id", *ORDER_VALUE_COLUMNS)
CLEAN_COLUMNS = (*FEED_FIELDS, "source_company")

# Rankings include the category in the product key; pricing and catalogue jobs do not.
PRODUCT_RANKING_KEYS = ("product_name", "category", "source_company")
PRODUCT_KEYS = ("source_company", "product_name")
# The same key reordered for windows. Spark sorts fastest with a high-cardinality leading column.
PRODUCT_KEYS_NAME_FIRST = ("product_name", "source_company")

UNKNOWN_REGION = "Unknown"
UNMAPPED_CATEGORY = "Unmapped"
UNDATED_MONTH = "NaT"
