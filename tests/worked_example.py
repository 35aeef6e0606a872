"""Eleven synthetic raw rows, each exercising a different consolidation rule."""

from tests.support import DEFAULT_LANDED_AT

_COMPANY_A_ROWS = [
    ("A-1", "2023-01-05", " Tea\t", " Beverages ", "2", "100.01", "North Zone", "Cash"),
    ("A-2", "2023-01-06", "Rice", "Staples", None, "50.00", None, "Card"),
    ("A-3", "2023-02-30", "Rice", "Staples", "3.7", "50.00", None, "UPI"),
    ("A-1", "2023-01-01", "Tea", "Beverages", "9", "100.00", "East Zone", "Cash"),
    ("A-5", "2023-2-1", "Soap", None, "1", "40.01", "Central", None),
    ("A-6", "2023-03-01", "Chips", "Snacks", "4", None, "West Zone", "Credit"),
]
_COMPANY_B_ROWS = [
    ("B-1", "05-01-2023", "Oil", "Cooking Oils", "2", "1.50", "North", "UPI"),
    ("A-1", "06-01-2023", "Oil", "Cooking Oils", "1", "1.50", "South", "UPI"),
    ("A-2", "07-01-2023", "Powder", "Household", "1", "2.00", None, "Card"),
    ("B-4", "02-02-2023", "Powder", "Household ", "1", "1.00", "Central", "Cash"),
    ("B-5", "2023-01-09", "Kibble", "Pet Care", "abc", "3.00", None, "Cash"),
]

TABLES = {
    name: [
        (row_no, *fields, DEFAULT_LANDED_AT) for row_no, fields in enumerate(rows, 1)
    ]
    for name, rows in (
        ("company_a_sales", _COMPANY_A_ROWS),
        ("company_b_sales", _COMPANY_B_ROWS),
    )
}
