"""Pure-Python reference implementations of the value cleaning and file ingestion rules."""

import csv
import io
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from starloom.specs.retail import DIMENSIONS, FACTS, KEYS, RETAIL

TOKENS = {"cust_id": "Cust_", "prod_id": "Prod_", "ship_id": "SHP_"}
DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def parse_integer(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def parse_decimal(text: str | None, precision: int) -> Decimal | None:
    """Parse text as ``decimal(precision, 2)``, returning None if invalid or out of range."""
    if (
        text is None
        or not DECIMAL.fullmatch(text)
        or Decimal(text).copy_abs() > 10**precision
    ):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10 ** (precision - 2) else None


def key_of(column: str, raw: str | None) -> int | None:
    if raw is None:
        return None
    if column in TOKENS:
        return parse_integer(lower(raw).replace(TOKENS[column].lower(), ""))
    return parse_integer(raw[4:])


def date_of(text: str | None, order: str = "dmy") -> date | None:
    date_part, separator, time_part = (text or "").strip(" ").partition(" ")
    time_match = re.fullmatch(
        r"(\d\d?):(\d\d)(?::(\d\d)(?:\.\d+)?)?", time_part, re.ASCII
    )
    if separator and not (
        time_match
        and int(time_match[1]) < 24
        and max(time_match[2], time_match[3] or "") < "60"
    ):
        return None
    parts = re.split("[-/.]", date_part)
    if len(parts) == 1 and len(date_part) == 8:
        parts = [date_part[:4], date_part[4:6], date_part[6:]]
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    fields = dict(zip("ymd" if len(parts[0]) == 4 else order, parts))
    if len(fields["y"]) not in (2, 4) or max(len(fields["m"]), len(fields["d"])) > 2:
        return None
    century = 0 if len(fields["y"]) == 4 else 2000 if fields["y"] < "50" else 1900
    try:
        return date(century + int(fields["y"]), int(fields["m"]), int(fields["d"]))
    except ValueError:
        return None


class ParsedFile(NamedTuple):
    file_id: int
    delivery_id: int
    table: str | None
    outcome: str
    records: list[list[str | None]]
    short: int
    long: int


def parse_file(raw_file: Mapping) -> ParsedFile:
    """Parse a raw input file with the standard library's CSV reader."""
    ids = raw_file["file_id"], raw_file["delivery_id"]
    table = lower(raw_file["file_name"].partition(".")[0])
    if table not in RETAIL.table_names:
        return ParsedFile(*ids, None, "ignored", [], 0, 0)
    text = raw_file["file_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    columns = RETAIL[table].column_names
    if not records or list(map(lower, records[0])) != columns:
        return ParsedFile(*ids, table, "bad_header" if records else "empty", [], 0, 0)
    valid_records = [
        [field or None for field in r] for r in records[1:] if len(r) == len(columns)
    ]
    short_count = sum(len(record) < len(columns) for record in records)
    return ParsedFile(
        *ids,
        table,
        "loaded",
        valid_records,
        short_count,
        len(records) - 1 - len(valid_records) - short_count
    )


def dated_facts(raw: Mapping[str, Sequence[Sequence[str | None]]]) -> list[tuple]:
    """Compute the published facts, with order and ship dates, from the five raw string tables."""
    dimension_lookups = []
    for table in DIMENSIONS:
        keys = [key_of(table.key_column, row[0]) for row in raw[table.name]]
        unique_keys = {key for key, count in Counter(keys).items() if count == 1} - {
            None
        }
        dimension_lookups.append(
            {key: row for key, row in zip(keys, raw[table.name]) if key in unique_keys}
        )
    facts = []
    for *ids, quantity, discount, amount in raw[FACTS.name]:
        keys = list(map(key_of, KEYS, ids))
        if all(key in lookup for key, lookup in zip(keys, dimension_lookups)):
            measures = (
                parse_integer(quantity),
                parse_decimal(discount, 4),
                parse_decimal(amount, 12),
            )
            dates = [date_of(dimension_lookups[i][keys[i]][1]) for i in (1, 3)]
            facts.append((*keys, *measures, *dates))
    return facts
