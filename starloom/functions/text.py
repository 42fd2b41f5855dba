"""String column expressions. "Space" means U+0020 only, and case folding is ASCII-only."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    substr,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalize_for_comparison(text: Column) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return trim(ascii_lower(text))


def collapse_spaces(text: Column) -> Column:
    """Replace consecutive spaces with a single space."""
    return regexp_replace(text, " {2,}", " ")


def remove_token(text: Column, token: str, ignore_case: bool = True) -> Column:
    """Remove every occurrence of a literal token in a single left-to-right pass."""
    return regexp_replace(text, ("(?i)" if ignore_case else "") + re.escape(token), "")


def trimmed_length(text: Column) -> Column:
    """Return the character count, excluding trailing spaces."""
    return length(rtrim(text))


def substring_from(text: Column, start: int) -> Column:
    """Return up to ``trimmed_length`` characters from the 1-based position ``start``."""
    if start < 1:
        raise ValueError(f"start must be at least 1, not {start}")
    return substr(text, lit(start), trimmed_length(text))


def digit_pattern(text: Column) -> Column:
    """Replace each digit sequence with a single 9, so values can be grouped by format."""
    return regexp_replace(text, "[0-9]+", "9")


def digits_only(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")
