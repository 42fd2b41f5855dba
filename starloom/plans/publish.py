"""Shared job helpers for naming auxiliary tables and writing tables in their declared sort order."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starloom.operators.constraints import audit, require_valid
from starloom.operators.frames import quoted
from starloom.operators.ordering import cluster
from starloom.operators.star import Star
from starloom.parallel import parallel_map
from starloom.specs.model import Check, Constraint, SchemaSpec, TableSpec
from starloom.storage.ranges import record_key_ranges
from starloom.storage.runs import append_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse


def quarantine_table_name(name: str) -> str:
    """Return the quarantine table name for a table, feed or file type."""
    return f"quarantine/{name}"


def archive_table_name(name: str) -> str:
    return f"archive/{name}"


def start_full_load(base: Version) -> Draft:
    """Create the draft for a full load, carrying over only the archive tables."""
    draft = base.draft(keep_tables=False)
    draft.tables |= {
        n: table
        for n, table in base.tables.items()
        if n.startswith(archive_table_name(""))
    }
    return draft


def cluster_by_index(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Cluster rows so that each output file holds one sorted range of the table's index."""
    index, key = table.clustering, table.primary_key
    if not index:
        return rows
    return cluster(
        rows, index.columns, unique=bool(key) and set(key.columns) <= set(index.columns)
    )


def store_clustered(draft: Draft, table: TableSpec, rows: DataFrame) -> None:
    """Overwrite a table in its declared sort order and record each file's key range."""
    draft.replace(table.name, cluster_by_index(rows, table))
    if table.order:
        record_key_ranges(draft, table.name, table.order[0])


def store_all_clustered(
    draft: Draft, spec: SchemaSpec, tables: Mapping[str, DataFrame]
) -> None:
    parallel_map(
        draft.spark,
        lambda name: store_clustered(draft, spec[name], tables[name]),
        tables,
    )


def append_sorted(draft: Draft, table: TableSpec, rows: DataFrame) -> None:
    """Append rows sorted within each file, without a shuffle; ``recluster`` restores clustering."""
    append_run(draft, table.name, rows, table.order)


def publish_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> Version:
    """Write the given tables as is and publish them atomically, leaving other tables unchanged."""
    return warehouse.current().draft().replace_all(tables).commit()


def publish_table(warehouse: Warehouse, name: str, rows: DataFrame) -> Version:
    return publish_tables(warehouse, {name: rows})


def publish_star(warehouse: Warehouse, star: Star) -> Version:
    """Publish a star schema's tables in key order. Unlike a full load, this writes no quarantine."""
    fact = star.spec.fact
    draft = start_full_load(warehouse.current())

    def store_dimension(table: TableSpec) -> None:
        store_clustered(draft, table, star.dimension(table.name))

    # Write the facts after the dimensions, so that their broadcasts are not built at the same time
    # and the cleaned parent keys are read back instead of being recomputed.
    dimensions = [table for table in star.spec.tables if table != fact]
    parallel_map(warehouse.spark, store_dimension, dimensions)
    dimension_dfs = draft.read_all([table.name for table in dimensions])
    facts_df = replace(star, tables={**star.tables, **dimension_dfs}).facts()
    with Scratch(warehouse.spark) as scratch:
        # Materialize the facts so the extra pass for range boundaries does not recompute the joins.
        store_clustered(draft, fact, scratch.keep(facts_df))
    return draft.declare(star.spec).commit(enforced=star.spec)


def publish_verified(
    warehouse: Warehouse, spec: SchemaSpec, tables: Mapping[str, DataFrame]
) -> Version:
    """Write typed tables in key order and publish them if the stored rows pass a constraint audit."""
    draft = start_full_load(warehouse.current())
    store_all_clustered(draft, spec, tables)
    return draft.declare(spec).commit()


def rewrite(
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    sets: Collection[str] | None = None,
) -> Version:
    """Overwrite a stored table with the result of ``transform``, in its recorded sort order.

    The table's constraints and the foreign keys referencing it are validated before the commit.
    A violation raises ``ConstraintsBroken``; after any failure, the old table remains current.

    If the transform preserves every row, ``sets`` can list the only columns it modifies, and
    constraints on other columns are not revalidated. If it is also deterministic, validation runs
    before the table is sorted and written, so a violation writes nothing.
    """
    draft = warehouse.current().draft()
    table = draft.spec[name] if name in draft.spec.table_names else TableSpec(name)
    rows = transform(draft.read(name))
    if sets is None:
        store_clustered(draft, table, rows)
        return draft.commit()
    unchanged = {column.lower() for column in rows.columns} - {
        column.lower() for column in sets
    }
    affected_constraints = _constraints_at_risk(draft.spec, table, unchanged)

    def validate(updated_df: DataFrame) -> None:
        if affected_constraints:
            tables = {**draft.read_all(draft.spec.table_names), name: updated_df}
            require_valid(audit(tables, draft.spec, only=affected_constraints))

    if _is_deterministic(rows):
        validate(rows)
        store_clustered(draft, table, rows)
    else:
        store_clustered(draft, table, rows)
        validate(draft.read(name))
    return draft.commit(enforced=draft.spec)


def _constraints_at_risk(
    spec: SchemaSpec, table: TableSpec, unchanged: Collection[str]
) -> list[tuple[str, Constraint]]:
    """Return the constraints an update could violate, given lowercase ``unchanged`` column names."""

    def is_affected(rule: Constraint) -> bool:
        # A check constraint is arbitrary SQL and may reference more columns than it declares.
        return isinstance(rule, Check) or any(
            c.lower() not in unchanged for c in rule.columns
        )

    affected = [(table.name, rule) for rule in table.constraints if is_affected(rule)]
    inbound_fks = [(child.name, fk) for child, fk in spec.links_to(table.name)]
    return (
        affected + inbound_fks
        if inbound_fks and is_affected(table.primary_key)
        else affected
    )


def _is_deterministic(rows: DataFrame) -> bool:
    """Return whether the plan is deterministic, with no current-time function, UDF or subquery."""
    plan = rows._jdf.queryExecution().analyzed()
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    volatile = (
        patterns.CURRENT_LIKE(),
        patterns.PYTHON_UDF(),
        patterns.SCALA_UDF(),
        patterns.PLAN_EXPRESSION(),
    )
    return plan.deterministic() and not any(map(plan.containsPattern, volatile))


def update(
    warehouse: Warehouse,
    name: str,
    condition: Column | None = None,
    /,
    **columns: Column,
) -> Version:
    """Update columns through ``rewrite``, on all rows or only those matching ``condition``.

    Column types and order are preserved, and updates do not cascade to other tables.
    """

    def apply_updates(rows: DataFrame) -> DataFrame:
        predicate = lit(True) if condition is None else condition
        updates = {}
        fields_by_name = {field.name.lower(): field for field in rows.schema}
        for column, value in columns.items():
            if field := fields_by_name.get(column.lower()):
                original = col(quoted(field.name))
                updates[field.name] = when(
                    predicate, value.cast(field.dataType)
                ).otherwise(original)
            else:
                updates[column] = when(predicate, value)
        return rows.withColumns(updates)

    return rewrite(warehouse, name, apply_updates, sets=columns)


def recluster(warehouse: Warehouse, table: TableSpec) -> Version:
    """Merge appended files back into sorted key ranges without changing any rows."""
    draft = warehouse.current().draft()
    store_clustered(draft, table, draft.read(table.name))
    return draft.commit(enforced=draft.spec)


def compact(warehouse: Warehouse, name: str) -> Version:
    """Compact the small files of an unsorted table, such as a feed's quarantine table."""
    draft = warehouse.current().draft()
    metadata = draft.tables[name]
    if "one_row_per" in metadata or any(
        bucket is not None for bucket in metadata["folders"].values()
    ):
        raise ValueError(
            f"{name} is kept by bucket or by key, and merges its files by itself"
        )
    draft.replace(name, draft.read(name).hint("rebalance"))
    return draft.commit(enforced=draft.spec)
