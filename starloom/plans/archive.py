"""Move old rows of a dimension and their facts from the live star schema to an archive schema.

The archive tables are in the same warehouse, so both schemas are updated in one atomic commit.
An interrupted job cannot duplicate or lose a fact.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from starloom.operators.constraints import get_referenced_keys
from starloom.operators.joins import adaptive_lookup_join
from starloom.parallel import background
from starloom.plans.publish import (
    archive_table_name,
    store_all_clustered,
    store_clustered,
)
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse


def archive_rows(
    warehouse: Warehouse,
    spec: SchemaSpec,
    dimension: str,
    condition: Column,
    followers: Collection[str] = (),
) -> Version:
    """Archive the rows of ``dimension`` that match ``condition``, along with all their facts.

    Rows of other dimensions referenced by those facts are copied to the archive. For dimensions
    in ``followers``, they are also deleted from the live schema unless a live fact still
    references them. Both schemas are audited and clustered by key.

    An existing archive is appended to, and copied dimension rows are upserted. Moving a key that
    is already archived is rejected, since it could duplicate facts.
    """
    draft = warehouse.current().draft()
    fact = spec.fact
    (dimension_fk,) = fact.links_to(dimension)
    should_archive = coalesce(condition, lit(False))
    archived = {dimension: draft.read(dimension).filter(should_archive)}
    live = {dimension: draft.read(dimension).filter(~should_archive)}
    archived_keys_df = archived[dimension].select(
        *spec[dimension].primary_key.columns, lit(True)
    )
    flagged_df = adaptive_lookup_join(
        draft.read(fact.name),
        archived_keys_df.toDF(*dimension_fk.columns, "_old"),
        dimension_fk.columns,
        "left",
    )
    with Scratch(draft.spark) as scratch, background(draft.spark) as submit:
        facts_df = scratch.keep(flagged_df.fillna({"_old": False}), apart_by=["_old"])
        archived[fact.name] = facts_df.filter("_old").drop("_old")
        live[fact.name] = facts_df.filter("NOT _old").drop("_old")
        for table in spec.tables:
            if table.name not in (dimension, fact.name):
                df, referenced_keys_df = draft.read(table.name), get_referenced_keys(
                    archived[fact.name], fact, table
                )
                keys_df = referenced_keys_df.distinct()
                archived[table.name] = adaptive_lookup_join(
                    df, keys_df, keys_df.columns, "left_semi"
                )
                if table.name in followers:
                    live_keys_df = get_referenced_keys(
                        live[fact.name], fact, table
                    ).distinct()
                    delete_keys_df = adaptive_lookup_join(
                        keys_df, live_keys_df, keys_df.columns, "left_anti"
                    )
                    live[table.name] = adaptive_lookup_join(
                        df, delete_keys_df, referenced_keys_df.columns, "left_anti"
                    )
        submit(store_all_clustered, draft, spec, live)
        for table in spec.tables:
            is_copied = table.name not in (dimension, fact.name)
            submit(
                _add_to_archive,
                draft,
                _archive_spec(table),
                archived[table.name],
                is_copied,
            )
    combined_spec = replace(
        spec, tables=(*spec.tables, *map(_archive_spec, spec.tables))
    )
    return draft.declare(combined_spec).commit()


def _add_to_archive(
    draft: Draft, table: TableSpec, rows: DataFrame, is_copied: bool
) -> None:
    if table.name in draft:
        existing_df = draft.read(table.name)
        if is_copied:
            key_columns = table.primary_key.columns
            existing_df = adaptive_lookup_join(
                existing_df, rows.select(*key_columns), key_columns, "left_anti"
            )
        rows = existing_df.unionByName(rows, allowMissingColumns=True)
    store_clustered(draft, table, rows)


def _archive_spec(table: TableSpec) -> TableSpec:
    foreign_keys = tuple(
        replace(fk, parent=archive_table_name(fk.parent)) for fk in table.foreign_keys
    )
    return replace(
        table, name=archive_table_name(table.name), foreign_keys=foreign_keys
    )
