"""Rules for parsing prefixed string ids, such as ``Cust_7``, into integer keys."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    octet_length,
    substr,
    substring,
    when,
)

from starloom.functions.numbers import to_integer
from starloom.functions.text import substring_from, remove_token

_AFTER_NINE = chr(ord("9") + 1)


@dataclass(frozen=True)
class RemoveToken:
    """Clean an id by removing every occurrence of a token."""

    token: str
    ignore_case: bool = True

    def __post_init__(self) -> None:
        if not self.token.strip("0123456789"):
            raise ValueError(
                f"the token {self.token!r} cannot be told from the key's own digits"
            )

    @property
    def usual_prefix(self) -> str:
        return self.token

    @property
    def prefix_bytes(self) -> int:
        return len(self.token.encode())

    def digit_follows_prefix(self, raw_id: Column) -> Column:
        return (raw_id >= f"{self.token}0") & (raw_id < f"{self.token}{_AFTER_NINE}")

    def clean(self, raw_id: Column) -> Column:
        return remove_token(raw_id, self.token, self.ignore_case)


@dataclass(frozen=True)
class DropPrefix:
    """Clean an id by dropping its first ``length`` characters.

    Setting ``usual_prefix`` does not affect results, but reduces shuffle size during a load.
    """

    length: int
    usual_prefix: str = ""

    def __post_init__(self) -> None:
        if self.length < 0:
            raise ValueError(f"a prefix cannot have {self.length} characters")

    @property
    def prefix_bytes(self) -> int:
        return self.length

    def digit_follows_prefix(self, raw_id: Column) -> Column:
        n_bytes = octet_length(raw_id)
        return (
            (n_bytes == F.length(raw_id))
            & (n_bytes > self.length)
            & _is_digit(raw_id, self.length + 1)
        )

    def clean(self, raw_id: Column) -> Column:
        return substring_from(raw_id, self.length + 1)


IdRule = RemoveToken | DropPrefix


def to_key(raw_id: Column, rule: IdRule, data_type: str = "int") -> Column:
    """Clean an id with ``rule`` and parse it as an integer, returning null on failure.

    Nearly every id is a prefix followed by digits. A fast path slices those by byte offset and
    casts them, which takes half the time of a regex. The cast is strict except that it ignores
    leading and trailing whitespace, so checking for a digit at both ends is sufficient.
    """
    is_well_formed = rule.digit_follows_prefix(raw_id) & _is_digit(raw_id, -1)
    digits = substr(raw_id.cast("binary"), lit(rule.prefix_bytes + 1)).cast("string")
    fast_path_key = when(is_well_formed, digits.try_cast(data_type))
    return coalesce(fast_path_key, to_integer(rule.clean(raw_id), data_type))


def _is_digit(text: Column, byte_position: int) -> Column:
    return contains(
        lit(b"0123456789"), substring(text.cast("binary"), byte_position, 1)
    )
