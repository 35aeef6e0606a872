"""Edge-case raw rows. All values, including the corrupted text, are synthetic test data.

The data is skewed: a third of the rows share one order id and a third share one product. The rest
collide on a small set of ids, land on window and month boundaries, and sample every field from
values that have caused parsing errors.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

QUANTITIES = [
    *("1", "2", "7", "12", "50") * 6,
    *("0", "-3", "3.7", "-3.7", " 4 ", "+5", "1e1", "2.5E1", ".5", "6.", "007", "9999"),
    *("10000000", "1e7", "1,200", "3d", "NaN", "Infinity", "0x10", "१२"),
    *("4\n", "\t4", "", " ", None),
]
PRICES = [
    *("1.50", "2.25", "10.00", "10.01", "99.99") * 6,
    *(
        "0.005",
        "0.015",
        "1.005",
        "2.675",
        "-1.005",
        "-0.015",
        "0",
        "12",
        " 3.10",
        "1.5e2",
        "1e-9",
    ),
    *("1.00500000001", "99999.99", "10000000", "₹5", "5,50", "free", "NA", "", None),
]
NAMES = [
    *(
        "Zed Lite Tea 1.5L",
        "ZED Lite Tea 1500 ML",
        "Zed  Lite\tTea 1.5 Litre",
        "Zed Lite Tae 1.5L",
    ),
    *(
        "Añejo Rum 1kg",
        "An\N{COMBINING TILDE}ejo Rum 1000 GM",
        "Anejo Rum 1kg",
        "Rum 1234567g",
    ),
    *(
        " Padded\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}Padded",
        "\N{ZERO WIDTH SPACE}Padded",
    ),
    *('Say "cheese", twice', "back\\slash\\", "#hash"),
    *("two\r\nlines", "two\nlines", "lone\rreturn"),
    *("\N{GRINNING FACE} 5g", "\N{FULLWIDTH TILDE} 5g", "5g", "x", "long " * 700),
    *("NA", " ", "", None),
]
CATEGORIES = [
    *("Snacks", "Beverages", "Household", "Cooking Oils", "SNACK") * 3,
    *(
        " Snacks ",
        "snacks",
        "Household ",
        "Seasonal",
        "Unmapped",
        "null",
        " ",
        "",
        None,
    ),
]
REGIONS = [
    *("North", "North Zone", "T-E") * 3,
    "Central",
    "north",
    "Unknown",
    "N/A",
    " ",
    "",
    None,
]
PAYMENT_MODES = [*("Cash", "UPI", "CSH") * 3, "cash", " Cash", "None", "", None]
EDGE_CASE_IDS = [
    "A-007",
    "a-7",
    " A-7",
    "A-7\n",
    "A-999999999999999999",
    "B-4194304",
    "A-",
    "NA",
    "",
    None,
]
DAYS = [
    *(
        (2023, 6, 1),
        (2023, 6, 30),
        (2023, 5, 31),
        (2024, 2, 29),
        (2024, 5, 9),
        (2024, 6, 2),
    )
    * 4,
    *((2023, 2, 29), (2023, 13, 1), (2023, 0, 10), (1970, 1, 1), (9999, 12, 31)),
    *((1677, 12, 31), (1678, 1, 1), (2261, 12, 31), (2262, 1, 1)),
]
_ONE_MICROSECOND = timedelta(microseconds=1)
LANDING_TIMES = [
    start + offset
    for start in (datetime(2023, 7, 1), datetime(2024, 4, 1), datetime(2024, 8, 20))
    for hours in (0, 2, 6, 168)
    for offset in (
        timedelta(hours=hours) - _ONE_MICROSECOND,
        timedelta(hours=hours),
        timedelta(hours=hours) + _ONE_MICROSECOND,
    )
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    company_c_rows = _sales(rng, "{1}/{2}/{0}", 150)
    return {
        "company_a_sales": _sales(rng, "{0}-{1}-{2}", 900),
        "company_b_sales": _sales(rng, "{2}-{1}-{0}", 900),
        "company_c_sales": company_c_rows + company_c_rows[:20],
        "product_catalog": _generate_listings(rng),
        "fx_rates": [
            (date(1500, 1, 1), "USD", Decimal("1.0001"), datetime(2023, 1, 1)),
            (date(2023, 6, 1), "USD", Decimal("90.0050"), datetime(2030, 1, 1)),
            (date(2023, 6, 1), "USD", Decimal("90.0049"), datetime(2030, 1, 1)),
            (date(2023, 6, 30), "USD", Decimal("-5"), datetime(2030, 1, 1)),
            (date(2023, 6, 30), "usd", Decimal("5"), datetime(2030, 1, 1)),
            (date(9999, 1, 1), "USD", Decimal("7"), datetime(2023, 1, 1)),
        ],
    }


def _sales(rng: random.Random, date_template: str, count: int) -> list[tuple]:
    def random_order_id() -> str | None:
        edge_case_id = rng.choice(EDGE_CASE_IDS)
        regular_id = f"A-{rng.randrange(9000, 9600)}"
        return rng.choice(
            ["A-00000", "A-00000", edge_case_id, regular_id, regular_id, regular_id]
        )

    def random_date() -> str | None:
        text = date_template.format(
            *(f"{part:0{rng.choice((1, 2, 2))}}" for part in rng.choice(DAYS))
        )
        return rng.choice(
            [text] * 20 + [f" {text}", f"{text}\n", f"{text} 10:00", "", None]
        )

    def random_name() -> str | None:
        return rng.choice([NAMES[0], rng.choice(NAMES), rng.choice(NAMES)])

    choices = (CATEGORIES, QUANTITIES, PRICES, REGIONS, PAYMENT_MODES, LANDING_TIMES)
    row_numbers = rng.sample([*range(-count, 0), *range(10**12, 10**12 + count)], count)
    return [
        (
            row_no,
            random_order_id(),
            random_date(),
            random_name(),
            *map(rng.choice, choices),
        )
        for row_no in row_numbers
    ]


def _generate_listings(rng: random.Random) -> list[tuple]:
    ids = rng.sample(range(10**6, 10**6 + 500), 90)
    chain, cycle = ids[:40], ids[40:45]
    successors = dict(zip(chain, chain[1:])) | dict(zip(cycle, [*cycle[1:], cycle[0]]))
    successors |= {ids[45]: cycle[0], ids[46]: ids[46], ids[47]: -1}
    successors |= dict.fromkeys(ids[48:60], chain[20])
    barcodes = [*["2900000000001"] * 2, "0000000000000", "00", "", None, None]
    return [
        (
            listing_id,
            rng.choice(["Company A", "Company B"]),
            rng.choice(NAMES[::4]),
            rng.choice(CATEGORIES),
            None if listing_id in chain else rng.choice(barcodes),
            successors.get(listing_id),
        )
        for listing_id in ids
    ]
