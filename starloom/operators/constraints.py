"""Constraint checks on typed tables. Each check returns its violations without rejecting rows."""

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.errors import ConstraintsBroken
from starloom.operators.frames import (
    all_not_null,
    any_of,
    has_fixed_width,
    filter_without_pushdown,
    literal,
    alias_columns,
    empty_dataframe,
    quoted,
    total,
    union_all,
)
from starloom.operators.joins import (
    count_keys_by_side,
    lookup_join,
    adaptive_lookup_join,
)
from starloom.specs.model import (
    Check,
    Constraint,
    Default,
    ForeignKey,
    NotNull,
    SchemaSpec,
    TableSpec,
)

MAX_BROADCAST_BAD_KEYS = 500_000
# Bad keys are broadcast in hash buckets, so each row is compared with at most a few dozen keys.
_BAD_KEY_BUCKETS = 8192
_CONSTRAINT_COLUMNS = (
    "schema_name",
    "table_name",
    "constraint_name",
    "type_desc",
    "column_name",
)

# Aggregate expressions keyed by (table name, constraint).
Measures = dict[tuple[str, Constraint], Column]


def find_null_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing those in ``missing_columns``."""
    missing = concat_ws(",", *[when(isnull(name), name) for name in columns])
    return filter_without_pushdown(rows, ~all_not_null(columns)).withColumn(
        "missing_columns", missing
    )


def breaks(check: Check) -> Column:
    """Return a predicate that is true where the check fails. A null result is not a violation."""
    return expr(f"({check.rule}) IS FALSE")


def find_check_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed check, with ``constraint_name`` prepended."""
    failed_checks = array(*[when(breaks(check), check.name) for check in checks])
    return (
        rows.filter(any_of(~expr(check.rule) for check in checks))
        .select(explode(failed_checks).alias("constraint_name"), *rows.columns)
        .filter(isnotnull("constraint_name"))
    )


def find_duplicate_values(
    rows: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Return duplicate values with their ``row_count`` and ``measures``. Nulls compare equal."""
    counts = rows.groupBy(*columns).agg(
        *alias_columns(row_count=count("*"), **measures)
    )
    return counts.filter("row_count > 1")


def find_primary_key_violations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    counts = alias_columns(
        row_count=count("*"), _complete=count_if(all_not_null(columns))
    )
    return (
        rows.groupBy(*columns).agg(*counts).filter("_complete != 1").drop("_complete")
    )


def filter_unique_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a unique, fully non-null key. Even exact duplicates are all dropped.

    Fixed-width rows are carried through the aggregation that counts their keys. With string
    columns that would take two sorts, so such rows are anti-joined against the bad keys instead.
    The bad keys are collected eagerly and broadcast if few, which avoids shuffling the wide rows.
    """
    if not has_fixed_width(rows):
        bad_keys = find_primary_key_violations(rows, columns).drop("row_count")
        return _exclude_keys(rows, bad_keys)
    non_key_columns = [quoted(name) for name in rows.columns if name not in columns]
    first_values = [expr(f"first({name}) AS {name}") for name in non_key_columns]
    grouped = rows.groupBy(*columns).agg(
        count_if(all_not_null(columns)).alias("_rows"), *first_values
    )
    return grouped.filter("_rows = 1").selectExpr(*map(quoted, rows.columns))


def _exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against distinct ``keys`` using null-safe equality.

    Keys are bucketed into arrays by hash before being broadcast. With one row per key, each would
    take many times its own size, once in the plan and again in the broadcast.
    """
    if has_fixed_width(keys):
        columns_sql = ", ".join(map(quoted, keys.columns))
        key = f"struct({columns_sql})" if len(keys.columns) > 1 else columns_sql
        bucket_id = expr(f"pmod(hash({columns_sql}), {_BAD_KEY_BUCKETS})").alias(
            "_list"
        )
        aggregates = alias_columns(_keys=collect_list(expr(key)), _count=count("*"))
        buckets = (
            keys.limit(MAX_BROADCAST_BAD_KEYS + 1).groupBy(bucket_id).agg(*aggregates)
        )
        collected = buckets.toArrow()
        if sum(collected["_count"].to_pylist()) <= MAX_BROADCAST_BAD_KEYS:
            buckets = broadcast(
                rows.sparkSession.createDataFrame(collected, buckets.schema)
            )
            # A null key is included in _count but skipped by collect_list.
            is_excluded = (
                f"if({key} IS NULL, _count > size(_keys), array_contains(_keys, {key}))"
            )
            joined = lookup_join(rows.select("*", bucket_id), buckets, "_list", "left")
            return joined.filter(f"{is_excluded} IS NOT TRUE").drop(*buckets.columns)
    return adaptive_lookup_join(rows, keys, keys.columns, "left_anti")


def get_referenced_keys(
    rows: DataFrame, child: TableSpec, parent: TableSpec
) -> DataFrame:
    """Return the ``parent`` keys referenced by ``child``, one per row and foreign key."""
    return union_all(
        rows.select(*fk.columns).toDF(*parent.primary_key.columns)
        for fk in child.links_to(parent.name)
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Return fully non-null ``child`` keys missing from ``parent``, with aggregate ``measures``.

    Aggregating the union of both sides replaces an anti join and avoids shuffling child rows.
    """
    combined = child.unionByName(
        parent.select(*columns, lit(True).alias("_parent")), True
    )
    is_orphan = bool_and(isnull("_parent") & all_not_null(columns))
    grouped = combined.groupBy(*columns).agg(
        *alias_columns(_orphaned=is_orphan, **measures)
    )
    return grouped.filter("_orphaned").drop("_orphaned")


def audit(
    tables: Mapping[str, DataFrame],
    spec: SchemaSpec,
    table_names: Collection[str] | None = None,
    kinds: Collection[str] | None = None,
    only: Collection[tuple[str, Constraint]] | None = None,
) -> DataFrame:
    """Count the rows that violate each constraint of the typed ``tables``.

    Constraints are evaluated independently. ``table_names``, ``kinds`` and ``only`` filter them,
    and excluded ones are not computed. A primary key, the foreign keys referencing it and the
    not-null constraints on their columns share one aggregation, so each key column is read once.
    """
    pending = [
        (name, constraint)
        for name, constraint in spec.constraints
        if table_names is None or name in table_names
        if kinds is None or constraint.kind in kinds
        if only is None or (name, constraint) in only
    ]
    if not pending:
        schema = (
            "".join(f"{name} string, " for name in _CONSTRAINT_COLUMNS)
            + "violating_rows bigint"
        )
        return empty_dataframe(next(iter(tables.values())).sparkSession, schema)
    reports = []
    for rows, measures in _iter_constraint_measures(tables, spec, set(pending)):
        if selected := {
            entry: measures[entry] for entry in pending if entry in measures
        }:
            reports.append(list_constraints(rows, selected, spec))
            pending = [entry for entry in pending if entry not in selected]
    return union_all(reports)


def require_valid(violations: DataFrame) -> None:
    """Raise ``ConstraintsBroken`` if an ``audit`` result contains any violations."""
    if failed := [row for row in violations.collect() if row.violating_rows]:
        raise ConstraintsBroken(failed)


def list_constraints(
    rows: DataFrame,
    measures: Measures,
    spec: SchemaSpec,
    count_name: str = "violating_rows",
) -> DataFrame:
    """Return one row per constraint with its metadata and its measure aggregated over ``rows``."""
    entries = []
    for i, (table_name, constraint) in enumerate(measures):
        columns = ",".join(constraint.columns)
        metadata = (spec.name, table_name, constraint.name, constraint.kind, columns)
        entries.append(f"struct({', '.join(map(literal, metadata))}, counts[{i}])")
    counts = rows.agg(array(*measures.values()).alias("counts"))
    return counts.selectExpr(f"inline(array({', '.join(entries)}))").toDF(
        *_CONSTRAINT_COLUMNS, count_name
    )


def _iter_constraint_measures(
    tables: Mapping[str, DataFrame],
    spec: SchemaSpec,
    requested: Collection[tuple[str, Constraint]],
) -> Iterator[tuple[DataFrame, Measures]]:
    """Yield each DataFrame to aggregate, with the constraint measures it can provide."""
    for table in spec.tables:
        declared = [(child.name, fk) for child, fk in spec.links_to(table.name)]
        foreign_keys = [entry for entry in declared if entry in requested]
        if foreign_keys or (table.name, table.primary_key) in requested:
            yield _key_measures(tables, table, foreign_keys)
    for table in spec.tables:
        for unique in table.uniques:
            if (table.name, unique) in requested:
                duplicates = find_duplicate_values(tables[table.name], unique.columns)
                yield duplicates, {(table.name, unique): total("row_count")}
        if any(name == table.name for name, _ in requested):
            yield tables[table.name], _row_measures(table)


def _key_measures(
    tables: Mapping[str, DataFrame],
    parent: TableSpec,
    foreign_keys: Sequence[tuple[str, ForeignKey]],
) -> tuple[DataFrame, Measures]:
    key_constraints = [(parent.name, parent.primary_key), *foreign_keys]
    keys = [f"key_{i}" for i in range(len(parent.primary_key.columns))]
    not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    sides, measures = {}, {}
    for i, (name, constraint) in enumerate(key_constraints):
        side = f"rows_{i}"
        sides[side] = tables[name].select(*constraint.columns).toDF(*keys)
        violations = {
            NotNull.on(c): f"{key} IS NULL" for c, key in zip(constraint.columns, keys)
        }
        if isinstance(constraint, ForeignKey):
            violations[constraint] = f"{not_null} AND rows_0 = 0"
        else:
            violations[constraint] = f"NOT ({not_null}) OR rows_0 > 1"
        for violated, condition in violations.items():
            measures[name, violated] = total(expr(f"if({condition}, {side}, 0)"))
    return count_keys_by_side(sides), measures


def _row_measures(table: TableSpec) -> Measures:
    measures = {}
    for constraint in table.constraints:
        if isinstance(constraint, NotNull):
            measures[table.name, constraint] = count_if(
                ~all_not_null(constraint.columns)
            )
        elif isinstance(constraint, Check):
            measures[table.name, constraint] = count_if(breaks(constraint))
        elif isinstance(constraint, Default):
            measures[table.name, constraint] = count_if(lit(False))
    return measures
