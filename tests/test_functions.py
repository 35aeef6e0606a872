"""Test column expressions against reference implementations that use exact Python arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from salesweave.errors import ParameterError
from salesweave.functions import dates
from salesweave.functions.money import RATE, price_in_inr
from salesweave.functions.numbers import divide_half_even, parse_quantity, percentage
from salesweave.functions.text import WHITE_SPACE, strip, map_label
from salesweave.plans.products.names import with_standard_name
from salesweave.sources.tables import create_small_dataframe
from tests import by_hand, odd_rows
from tests.support import collect_rows


def apply(spark, column_fn, texts) -> list:
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


@pytest.fixture(scope="module")
def number_texts() -> list[str | None]:
    # Synthetic random strings, most of them malformed.
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("001559.+-e ", k=rng.randint(1, 6))) for _ in range(1500)
    ]
    ties = [f"{rng.randint(-999, 999)}.{rng.randint(0, 99):02}5" for _ in range(300)]
    edge_cases = [
        "9999999.999",
        "-9999999",
        "-10000000",
        "0.5000000000000001",
        "0" * 60 + "1",
    ]
    return [*odd_rows.QUANTITIES, *odd_rows.PRICES, *noise, *ties, *edge_cases]


def test_parse_quantity_truncates_toward_zero(spark, number_texts):
    numbers = map(by_hand.number, number_texts)
    expected = [None if n is None else int(n) for n in numbers]
    assert apply(spark, parse_quantity, number_texts) == expected


@pytest.mark.parametrize("rate", ["1", "83", "82.25", "0.0125", "1E+2"])
def test_prices_are_converted_exactly_and_rounded_once(spark, number_texts, rate):
    rate = Decimal(rate)
    numbers = map(by_hand.number, number_texts)
    expected = [
        None if n is None else by_hand.round_half_even(n * Fraction(rate), 2)
        for n in numbers
    ]
    assert apply(spark, lambda text: price_in_inr(text, rate), number_texts) == expected
    rate_col = lit(f"{rate:f}").cast(RATE)
    assert (
        apply(spark, lambda text: price_in_inr(text, rate_col), number_texts)
        == expected
    )


def test_parsing_is_exact_beyond_max_decimal_precision(spark):
    nines, zeros = "9" * 50, "0" * 50
    assert apply(spark, parse_quantity, [f"0.{nines}", f"-9999999.{nines} "]) == [
        0,
        -9999999,
    ]
    prices = apply(
        spark, price_in_inr, [f"1.005{zeros}1", f"1.005{zeros}", f"1.014{nines}"]
    )
    assert prices == [Decimal("1.01"), Decimal("1.00"), Decimal("1.01")]
    assert apply(spark, parse_quantity, [f"0.{nines}e0", f" -{nines}E-49"]) == [0, -9]
    assert apply(spark, price_in_inr, [f"100.5{zeros}1e-2"]) == [Decimal("1.01")]


def test_extreme_exponents_do_not_hang_or_fail(spark):
    texts = ["1e-999999999", "0e999999999", "1e999999999", "1e-99999999999999999999"]
    assert apply(spark, parse_quantity, texts) == [0, 0, None, 0]


@pytest.mark.parametrize(
    "layout",
    [
        dates.YEAR_FIRST,
        dates.DAY_FIRST,
        dates.MONTH_FIRST,
        dates.DateLayout("dmy", "."),
    ],
)
def test_dates_are_parsed_strictly(spark, layout):
    parts = [(str(year), "2", "29") for year in range(1660, 2280)]
    parts += [(str(year), "12", "31") for year in range(1660, 2280)]
    parts += [
        ("2023", month, day)
        for month in ("0", "04", "4", "004", "13", "")
        for day in ("0", "5", "05", "31")
    ]
    parts += [
        ("23", "1", "1"),
        ("02023", "1", "1"),
        ("+2023", "1", "1"),
        ("२०२३", "1", "1"),
    ]
    texts = [
        layout.separator.join(dict(zip("ymd", part))[key] for key in layout.order)
        for part in parts
    ]
    valid_date = texts[364]
    texts += [
        f" {valid_date}",
        f"{valid_date}\n",
        f"{valid_date}T00:00",
        valid_date.replace(layout.separator, "x"),
        "",
        None,
    ]
    expected = [
        by_hand.parse_date(text, layout.order, layout.separator) for text in texts
    ]
    assert apply(spark, lambda text: dates.parse_date(text, layout), texts) == expected


def test_malformed_layouts_and_months_raise_parameter_error():
    with pytest.raises(ParameterError):
        dates.DateLayout("ymm", "-")
    with pytest.raises(ParameterError):
        dates.first_day("2023-6")


def test_division_rounds_the_exact_quotient(spark):
    rng = random.Random(2)
    pairs = [
        (Decimal(rng.randint(-500, 500)) / 100, Decimal(rng.randint(-8, 8)))
        for _ in range(500)
    ]
    # These differ from a rounding tie only beyond the precision of Spark's built-in division.
    pairs += [
        (Decimal("2500000000000000.01"), Decimal(10**17)),
        (Decimal("50000000000000.01"), Decimal(10**17)),
    ]
    a, b = col("a"), col("b")
    df = create_small_dataframe(spark, pairs, "a decimal(28, 2), b decimal(28, 2)")
    quotients = [Fraction(x) / Fraction(y) if y else None for x, y in pairs]
    assert collect_rows(df.select(divide_half_even(a, b, 2), percentage(a, b))) == [
        (by_hand.round_half_even(q, 2), by_hand.round_half_even(q and q * 100, 1))
        for q in quotients
    ]


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    spaces = {chr(code) for code in range(0x3100) if chr(code).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(WHITE_SPACE) == spaces
    texts = [f"{space}a b{space * 2}" for space in WHITE_SPACE]
    texts += ["é ", " é", "\x00a", *odd_rows.NAMES]
    assert apply(spark, strip, texts) == [
        text and text.strip(WHITE_SPACE) for text in texts
    ]


def test_labels_are_mapped_by_exact_match(spark):
    labels = ["North", "north", "North ", None]
    mapped = apply(spark, lambda label: map_label(label, {"North": "N"}), labels)
    assert mapped == ["N", None, None, None]
    assert apply(spark, lambda label: map_label(label, {}), labels) == [None] * 4


def test_product_names_are_split_into_base_name_and_pack_size(spark):
    expected = [
        ("ZED  Tea\t1.5 Litre ", "zed tea", Decimal(1500), "ml"),
        ("AN\N{COMBINING TILDE}EJO 999999.999kg", "añejo", Decimal(999999999), "g"),
        ("No. 7 Bars 6 PCS", "no. 7 bars", Decimal(6), "pcs"),
        ("Tea 5g 10gm", "tea 5g", Decimal(10), "g"),
        ("Tea5g", "tea5g", None, None),
        ("5g", "5g", None, None),
        ("Tea 1.2345kg", "tea 1.2345kg", None, None),
        (" \t", None, None, None),
        (None, None, None, None),
    ]
    names_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "product_name string"
    )
    assert collect_rows(with_standard_name(names_df)) == expected
