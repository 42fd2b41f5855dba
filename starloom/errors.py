"""Errors that callers are expected to handle."""

from collections.abc import Sequence

from pyspark.sql import Row


class DataRefused(Exception):
    """The data failed strict validation, and nothing was published."""


class ConstraintsBroken(DataRefused):
    """A write would violate constraints. ``violations`` has one audit row per failed constraint."""

    def __init__(self, violations: Sequence[Row]) -> None:
        details = (
            f"{r.table_name}.{r.constraint_name} ({r.violating_rows})"
            for r in violations
        )
        super().__init__(f"rows violate {', '.join(sorted(details))}")
        self.violations = list(violations)


class ConcurrentChange(Exception):
    """Another writer committed first; retry from the latest version."""
