"""Declarative sales feed definitions. To onboard a company, add a new ``Feed``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame

from salesweave.errors import FeedError
from salesweave.functions.dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST, DateLayout
from salesweave.schema import FEED_FIELDS

TEXT_FIELDS = ("order_id", "product_name", "category", "region", "payment_mode")
LABEL_FIELDS = ("category", "region", "payment_mode")


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for mapping one company's records to the unified schema.

    Attributes:
        company: The value of ``source_company`` for the feed's rows.
        name: Prefix of the feed's raw tables, ``<name>_sales`` and ``<name>_files``.
        fields: Mapping from unified column name to source field name.
        date_layout: Date format used by the feed.
        inr_per_unit: Exchange rate, in rupees per unit of the feed's currency.
        currency_sign: Currency symbol to strip when repairing prices.
        file_format: Format of the feed's source files.
        missing_markers: Strings treated as null in id, name and label columns.
        stripped: String columns to trim of leading and trailing whitespace.
        vocabularies: Per-column lookups from source labels to unified labels. Each is a mapping
            or a DataFrame with one ``unified_label`` per ``source_label``.
    """

    company: str
    name: str
    fields: Mapping[str, str]
    date_layout: DateLayout
    inr_per_unit: Decimal = Decimal(1)
    currency_sign: str = ""
    file_format: Literal["csv", "json"] = "csv"
    missing_markers: tuple[str, ...] = ()
    stripped: tuple[str, ...] = ("product_name",)
    vocabularies: Mapping[str, Mapping[str, str] | DataFrame] = field(
        default_factory=dict
    )

    def __post_init__(self) -> None:
        if set(self.fields) != set(FEED_FIELDS):
            raise FeedError(
                f"{self.company} must name a source for exactly {FEED_FIELDS}"
            )
        if not set(self.vocabularies) <= set(LABEL_FIELDS):
            raise FeedError(f"{self.company} can only translate {LABEL_FIELDS}")
        if not set(self.stripped) <= set(TEXT_FIELDS):
            raise FeedError(f"{self.company} can only strip {TEXT_FIELDS}")
        if not isinstance(self.inr_per_unit, Decimal) or self.inr_per_unit <= 0:
            raise FeedError(
                f"{self.company} needs a positive Decimal as its exchange rate"
            )

    @property
    def source_fields(self) -> list[str]:
        """Source field names, in unified schema order."""
        return [self.fields[column] for column in FEED_FIELDS]

    @property
    def raw_columns(self) -> list[str]:
        """Lowercased source field names, as used in the raw tables."""
        return [name.lower() for name in self.source_fields]

    def require_columns(self, raw_df: DataFrame, *extra_columns: str) -> None:
        """Fail fast if ``raw_df`` is missing a source field or any of ``extra_columns``."""
        present = {name.lower() for name in raw_df.columns}
        missing = [
            name for name in (*self.raw_columns, *extra_columns) if name not in present
        ]
        if missing:
            raise FeedError(
                f"the feed of {self.company} has no column {', '.join(missing)}"
            )


# Strings that represent null in CSV exports and spreadsheets.
CSV_NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The original company. Its CSV export already uses the unified column names, labels and currency.
COMPANY_A = Feed(
    company="Company A",
    name="company_a",
    fields={column: column for column in FEED_FIELDS},
    date_layout=YEAR_FIRST,
    currency_sign="₹",
    missing_markers=CSV_NULL_VALUES,
    stripped=("product_name", "category"),
)

# The acquired company. Its API fields, departments and sales regions are mapped to the unified
# names and labels, and USD prices are converted at the accounting rate.
COMPANY_B = Feed(
    company="Company B",
    name="company_b",
    fields={
        "order_id": "transactionId",
        "order_date": "txnDate",
        "product_name": "itemName",
        "category": "department",
        "quantity": "qtySold",
        "unit_price_inr": "unitPriceUsd",
        "region": "salesRegion",
        "payment_mode": "paymentType",
    },
    date_layout=DAY_FIRST,
    inr_per_unit=Decimal("83"),
    currency_sign="$",
    file_format="json",
    vocabularies={
        "category": {
            "Cooking Oils": "Edible Oils",
            "Household": "Home Care",
            "Beverages": "Beverages",
            "Personal Care": "Personal Care",
            "Snacks & Confectionery": "Snacks",
            "Staples & Grains": "Staples",
        },
        "region": {
            "North": "North Zone",
            "South": "South Zone",
            "East": "East Zone",
            "West": "West Zone",
        },
    },
)

# A third company that bills in euros. Its codes are looked up in the maintained mapping table,
# which the onboarding job attaches.
COMPANY_C = Feed(
    company="Company C",
    name="company_c",
    fields={
        "order_id": "invoice_ref",
        "order_date": "billed_on",
        "product_name": "article",
        "category": "product_group",
        "quantity": "units",
        "unit_price_inr": "price_eur",
        "region": "territory",
        "payment_mode": "tender",
    },
    date_layout=MONTH_FIRST,
    inr_per_unit=Decimal("90.35"),
    currency_sign="€",
)

# Feeds merged into the silver table. For duplicate order ids, the first listed takes precedence.
MERGED_FEEDS = (COMPANY_A, COMPANY_B)
