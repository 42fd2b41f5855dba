"""Parse numbers from strings. Blank strings and values that overflow become null, never zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Spark decimals hold at most 38 digits on either side of the decimal point.
_SMALLEST_DECIMAL = 1e-39
_LARGEST_DECIMAL = 1e39


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits, with an optional sign and surrounding spaces, as integer ``data_type``."""
    return when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))


def integer_parse_status(text: Column, value: Column) -> Column:
    """Classify the parse of ``text`` into ``value`` as ok, null, blank, overflow or not_integer."""
    return (
        when(value.isNotNull(), "ok")
        .when(text.isNull(), "null")
        .when(trim(text) == "", "blank")
        .when(text.rlike(INTEGER_TEXT), "overflow")
        .otherwise("not_integer")
    )


def to_decimal(text: Column, data_type: str) -> Column:
    """Parse a string as ``decimal(p,s)``, rounding half away from zero.

    The magnitude is checked as a double first. This short-circuits extreme exponents such as
    ``1e-999999999``, which exact arithmetic would expand digit by digit.
    """
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < _SMALLEST_DECIMAL, "0").when(
        magnitude < _LARGEST_DECIMAL, text
    )
    return when(text.rlike(DECIMAL_TEXT), bounded_text.try_cast(data_type))
