"""Unoptimized pure-Python reference parsers that the tests compare Spark's results against."""

import json
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

from salesweave.feeds import Feed


def number(text: str | None) -> Fraction | None:
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    value = Fraction(Decimal(text))
    return value if abs(value) < 10**7 else None


def round_half_even(value: Fraction | None, places: int) -> Decimal | None:
    return None if value is None else Decimal(round(value * 10**places)).scaleb(-places)


def parse_date(text: str | None, field_order: str, separator: str) -> date | None:
    parts = dict(zip(field_order, (text or "").split(separator, 2)))
    if not all(
        re.fullmatch("[0-9]{4}" if key == "y" else "[0-9]{1,2}", parts.get(key, ""))
        for key in "ymd"
    ):
        return None
    try:
        parsed_date = date(*(int(parts[key]) for key in "ymd"))
    except ValueError:
        return None
    return parsed_date if 1678 <= parsed_date.year <= 2261 else None


def parse_file_records(
    content: str | None, feed: Feed
) -> tuple[list[tuple], set[str]] | None:
    """Return a delivered file's records and all field names, or None if it should be rejected."""
    parser = _parse_csv_records if feed.file_format == "csv" else _parse_json_records
    return parser(content or "", feed.source_fields)


def _parse_csv_records(text: str, fields: list[str]):
    rows = _parse_csv_rows(text.removeprefix("\N{BYTE ORDER MARK}"))
    if (
        not rows
        or not set(fields) <= set(rows[0])
        or max(map(len, rows)) > len(rows[0])
    ):
        return None
    header, *records = (row + [""] * (len(rows[0]) - len(row)) for row in rows)
    return (
        [
            tuple(record[header.index(name)] or None for name in fields)
            for record in records
        ],
        set(header),
    )


def _parse_csv_rows(text: str) -> list[list[str]] | None:
    rows, row, state = [], [""], "start"
    for token in re.findall(r"(?s)\r\n|.", text) + ["\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            row[-1] += "" if token == '"' else token
        elif token == '"' and state != "bare":
            row[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            row, state = [*row, ""], "start"
        elif token in ("\n", "\r\n"):
            rows += [row] if (row, state) != ([""], "start") else []
            row, state = [""], "start"
        else:
            row[-1], state = row[-1] + token, "bare"
    return None if state == "quoted" else rows


def _parse_json_records(text: str, fields: list[str]):
    try:
        items = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if type(items) is not list or any(type(item) is not dict for item in items):
        return None
    return [tuple(map(item.get, fields)) for item in items], {
        key for item in items for key in item
    }
