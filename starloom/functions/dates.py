"""Parse date strings using a caller-specified field order that is never inferred per row."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    make_date,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
    year,
)

DATE_ORDERS = ("dmy", "mdy", "ymd")
FIRST_VALID_YEAR = 1753

_TIME_OF_DAY = r" (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_DATE_PART = rf"^ *([\d./-]+)(?:{_TIME_OF_DAY})? *\z"
_YEAR_FIRST = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_PADDED_YEAR_LAST = r"^\d\d[./-]\d\d[./-](?!0000)\d{4}\z"

# Year patterns, each paired with the century prefix to prepend.
_CENTURY_RULES = ((r"\d{4}", ""), (r"[0-4]\d", "20"), (r"[5-9]\d", "19"))


def parse_date(text: Column, order: str = "dmy") -> Column:
    """Parse a date in the given field ``order``, returning null if it is malformed or invalid.

    ``yyyy-M-d`` and ``yyyyMMdd`` are always accepted. ``/`` and ``.`` are treated as ``-``,
    a valid trailing time of day is dropped, and two-digit years map to 1950 through 2049.
    """
    if order not in DATE_ORDERS:
        raise ValueError(f"order must be one of {DATE_ORDERS}, not {order!r}")
    date_part = translate(regexp_extract(text, _DATE_PART, 1), "/.", "--")
    normalized = reduce(
        lambda acc, rule: regexp_replace(acc, *rule),
        _build_rewrite_rules(order),
        date_part,
    )
    year_first = regexp_extract(normalized, _YEAR_FIRST, 0)
    if order != "ymd":
        # Fast path: reorder the common zero-padded format by position to skip the regex rewrites.
        month, day = (substring(text, 1 + 3 * order.index(field), 2) for field in "md")
        reordered = concat_ws("-", substring(text, 7, 4), month, day)
        year_first = when(text.rlike(_PADDED_YEAR_LAST), reordered).otherwise(
            year_first
        )
    return year_first.try_cast("date")


def _build_rewrite_rules(order: str) -> list[tuple[str, str]]:
    """Build (pattern, replacement) pairs that convert each format for ``order`` to ``yyyy-M-d``."""
    rules = [(r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")]
    year_group, month_group, day_group = (order.index(field) + 1 for field in "ymd")
    for year_pattern, century in _CENTURY_RULES:
        date_pattern = "-".join(
            f"({year_pattern})" if field == "y" else r"(\d\d?)" for field in order
        )
        rules.append(
            (
                rf"^{date_pattern}\z",
                f"{century}${year_group}-${month_group}-${day_group}",
            )
        )
    return rules


def is_date(text: Column, order: str = "dmy") -> Column:
    """Return 1 if the text parses in ``order`` to a date in 1753 or later, else 0 (never null)."""
    return is_valid_parsed_date(parse_date(text, order))


def is_valid_parsed_date(date: Column) -> Column:
    """Apply the ``is_date`` check to an already parsed date."""
    return when(year(date) >= FIRST_VALID_YEAR, 1).otherwise(0)


def to_iso_text(text: Column, order: str = "dmy") -> Column:
    """Reformat a date string as ``yyyy-MM-dd``, returning null if it cannot be parsed."""
    return parse_date(text, order).cast("string")


def swap_day_and_month(date: Column) -> Column:
    """Swap a date's day and month, returning null if the day is greater than 12."""
    day = dayofmonth(date)
    return make_date(year(date), when(day <= 12, day), F.month(date))
