"""Validate raw rows before publishing and record the reason for each rejection."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starloom.operators.cleaning import (
    RAW_COLUMN,
    restore_raw_columns,
    fill_defaults,
    nullify_redundant_raw,
    get_raw_column_names,
    reconstruct_raw_text,
    cast_preserving_raw,
)
from starloom.operators.constraints import find_duplicate_values
from starloom.operators.frames import (
    all_not_null,
    literal_at_index,
    quoted,
    require_columns_absent,
)
from starloom.operators.joins import bitmap_lookup, fits_bitmap, adaptive_lookup_join
from starloom.parallel import parallel_map
from starloom.specs.model import Constraint, ForeignKey, NotNull, SchemaSpec, TableSpec
from starloom.storage.scratch import Scratch

REJECTED_PARENT = "rejected_parent"
VIOLATION_COLUMNS = ("failed_column", "constraint_name", "reason", "own_fault")


class ViolationRule(NamedTuple):
    """A constraint, a rejection reason and the SQL predicate that matches violating rows."""

    constraint: Constraint
    reason: str
    holds: str


@dataclass(frozen=True)
class ValidationResult:
    """A table's typed rows, each tagged with the index of its first violation, if any.

    Only rows that are rejected or have a failed cast are flagged ``_flawed`` and retain their
    raw text.
    """

    table: TableSpec
    rows: DataFrame
    faults: list[ViolationRule]

    def staged(self, scratch: Scratch) -> ValidationResult:
        """Materialize the results once, writing the few ``_flawed`` rows to separate files."""
        return replace(self, rows=scratch.keep(self.rows, apart_by=["_flawed"]))

    def accepted(self) -> DataFrame:
        return self.rows.filter("_fault IS NULL").drop(
            RAW_COLUMN, "_fault", "own_fault", "_flawed"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and the ``VIOLATION_COLUMNS``.

        ``own_fault`` is false for a row that would pass if its parents had not been rejected.
        """
        labels = {
            "failed_column": [
                ",".join(rule.constraint.columns) for rule in self.faults
            ],
            "constraint_name": [rule.constraint.name for rule in self.faults],
            "reason": [rule.reason for rule in self.faults],
        }
        violation_cols = {
            name: literal_at_index("_fault", values or [""])
            for name, values in labels.items()
        }
        return (
            restore_raw_columns(self._faulty())
            .withColumns(violation_cols)
            .drop("_fault")
        )

    def flawed(self) -> DataFrame:
        """Return the rows that are rejected or have a failed cast."""
        return self.rows.filter("_flawed").drop("_flawed")

    def parent_keys(self) -> DataFrame:
        return parent_keys(self.table, self.accepted(), self._faulty())

    def _faulty(self) -> DataFrame:
        return self.flawed().filter("_fault IS NOT NULL")


def parent_keys(
    table: TableSpec, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return the distinct primary keys of the typed rows, followed by a ``published`` flag."""
    key_cols = table.primary_key.columns
    rejected_keys_df = (
        rejected_df.filter(all_not_null(key_cols)).select(*key_cols).distinct()
    )
    published_keys_df = accepted_df.selectExpr(
        *map(quoted, key_cols), "true AS published"
    )
    return published_keys_df.union(rejected_keys_df.selectExpr("*", "false"))


def validate_table(
    raw_df: DataFrame,
    table: TableSpec,
    parents: Mapping[str, DataFrame],
    date_order: str = "dmy",
) -> ValidationResult:
    """Cast a raw table to its schema and validate its constraints.

    ``parents`` holds the ``parent_keys`` of each referenced table. Keys are compared after
    cleaning, since ``03`` and ``3`` collide. All rows that share a duplicate key are rejected.
    A row with several violations is reported under the one on its leftmost declared column.
    """
    require_columns_absent(raw_df, VIOLATION_COLUMNS)
    typed_df = cast_preserving_raw(fill_defaults(raw_df, table), table, date_order)
    raw_cols = get_raw_column_names(typed_df)
    if table.foreign_keys:
        typed_df = nullify_redundant_raw(typed_df, table)
    flagged_df, key_rules = _flag_key_violations(typed_df, table, parents)
    check_rules = [
        ViolationRule(check, "broken_rule", f"({check.rule}) IS FALSE")
        for check in table.checks
    ]
    rules = [*_missing_value_rules(table, raw_cols), *key_rules, *check_rules]
    rules.sort(key=lambda rule: _last_position(table, rule.constraint))
    validated_df = flagged_df.selectExpr(
        *map(quoted, typed_df.columns), *_violation_exprs(rules)
    )
    cast_failures = [
        f"{name} IS NULL AND {RAW_COLUMN}.{name} IS NOT NULL"
        for name in map(quoted, raw_cols)
    ]
    validated_df = validated_df.withColumn(
        "_flawed", expr(" OR ".join(["_fault IS NOT NULL", *cast_failures]))
    )
    if raw_cols:
        validated_df = validated_df.withColumn(
            RAW_COLUMN, when(col("_flawed"), reconstruct_raw_text(typed_df, table))
        )
    return ValidationResult(table, validated_df, rules)


def validate_tables(
    raw_tables: Mapping[str, DataFrame], spec: SchemaSpec
) -> dict[str, ValidationResult]:
    """Build validation plans for every table in a schema, parents first, without writing data."""
    results = {}
    for table in chain.from_iterable(spec.levels()):
        parent_names = [fk.parent for fk in table.foreign_keys]
        parents = {name: results[name].parent_keys() for name in parent_names}
        results[table.name] = validate_table(
            raw_tables[table.name], table, parents, spec.date_order
        )
    return results


def _flag_key_violations(
    df: DataFrame, table: TableSpec, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[ViolationRule]]:
    """Add duplicate-key and foreign-key flag columns, and return the rules that check them."""
    flagged_df, rules = df, []
    for index, key in enumerate(table.unique_keys):
        flag_col = f"_copies_{index}"
        duplicates_df = find_duplicate_values(df, key.columns).toDF(
            *key.columns, flag_col
        )
        flagged_df = adaptive_lookup_join(
            flagged_df, duplicates_df, key.columns, "left"
        )
        rules.append(ViolationRule(key, "repeated_key", f"{flag_col} IS NOT NULL"))

    def can_use_bitmap(fk: ForeignKey) -> bool:
        return fits_bitmap(
            df, parents[fk.parent].toDF(*fk.columns, "_mark").drop("_mark")
        )

    use_bitmap = parallel_map(df.sparkSession, can_use_bitmap, table.foreign_keys)
    for index, fk in enumerate(table.foreign_keys):
        flag_col = f"_parent_{index}"
        parent_keys_df = parents[fk.parent].toDF(*fk.columns, flag_col)
        if use_bitmap[index]:
            flagged_df = bitmap_lookup(flagged_df, parent_keys_df)
        else:
            flagged_df = adaptive_lookup_join(
                flagged_df, parent_keys_df, fk.columns, "left"
            )
        fk_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in fk.columns)
        rules.append(ViolationRule(fk, REJECTED_PARENT, f"{flag_col} IS FALSE"))
        rules.append(
            ViolationRule(fk, "no_parent", f"{flag_col} IS NULL AND {fk_not_null}")
        )
    return flagged_df, rules


def _violation_exprs(rules: Sequence[ViolationRule]) -> list[str]:
    """Build SQL expressions for the index of a row's first violation and its ``own_fault`` flag."""
    cases = " ".join(
        f"WHEN {rule.holds} THEN {index}" for index, rule in enumerate(rules)
    )
    first_violation = f"CASE {cases} END" if rules else "int(NULL)"
    direct_violation = " OR ".join(
        rule.holds for rule in rules if rule.reason != REJECTED_PARENT
    )
    return [
        f"{first_violation} AS _fault",
        f"{direct_violation or 'false'} AS own_fault",
    ]


def _missing_value_rules(
    table: TableSpec, raw_cols: Collection[str]
) -> list[ViolationRule]:
    key_cols = {
        name
        for key in [*table.unique_keys, *table.foreign_keys]
        for name in key.columns
    }
    rules = []
    for name in table.required:
        reason_suffix = "id" if name in key_cols else "value"
        is_null = f"{quoted(name)} IS NULL"
        null_in_source = (
            f"{is_null} AND {RAW_COLUMN}.{is_null}" if name in raw_cols else is_null
        )
        rules.append(
            ViolationRule(NotNull.on(name), f"null_{reason_suffix}", null_in_source)
        )
        if name in raw_cols:
            rules.append(
                ViolationRule(NotNull.on(name), f"bad_{reason_suffix}", is_null)
            )
    return rules


def _last_position(table: TableSpec, constraint: Constraint) -> int:
    positions = {name: index for index, name in enumerate(table.column_names)}
    end_position = len(positions)
    return max(
        (positions.get(name, end_position) for name in constraint.columns),
        default=end_position,
    )
