"""Reprocess quarantined rows whose parent rows may have arrived since they were rejected."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.cleaning import fill_defaults, cast_to_schema
from starloom.operators.constraints import get_referenced_keys
from starloom.operators.joins import prefilter_by_keys
from starloom.operators.screening import VIOLATION_COLUMNS, parent_keys, validate_table
from starloom.parallel import background, parallel_map
from starloom.plans.publish import append_sorted, quarantine_table_name
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.ranges import read_near
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse


def replay_quarantine(warehouse: Warehouse, spec: SchemaSpec, name: str) -> Version:
    """Move quarantined rows that now pass validation into their fact table, in a single commit.

    The rest stay quarantined with an updated reason. ``Version.read_added`` returns the moved rows.
    """
    draft = warehouse.current().draft()
    stage_replay(draft, spec, name)
    return draft.commit(enforced=spec)


def stage_replay(
    draft: Draft,
    spec: SchemaSpec,
    name: str,
    incoming_df: DataFrame | None = None,
    **extra_columns: Column,
) -> None:
    """Stage a replay of the quarantine and raw ``incoming_df``. Accepted rows get ``extra_columns``."""
    table = spec[name]
    if table.unique_keys:
        raise ValueError(
            f"{name} has a unique key; send repaired rows through its feed instead"
        )
    sources = [] if incoming_df is None else [fill_defaults(incoming_df, table)]
    if quarantine_table_name(name) in draft:
        sources.insert(
            0, draft.read(quarantine_table_name(name)).drop(*VIOLATION_COLUMNS)
        )
    if not sources:
        return
    pending_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    )
    with Scratch(draft.spark) as scratch, background(draft.spark) as submit:
        parents = _stage_parent_keys(pending_df, table, spec, draft, scratch)
        result = validate_table(pending_df, table, parents, spec.date_order).staged(
            scratch
        )
        submit(
            append_sorted, draft, table, result.accepted().withColumns(extra_columns)
        )
        submit(draft.replace, quarantine_table_name(name), result.rejected())


def _stage_parent_keys(
    pending_df: DataFrame,
    table: TableSpec,
    spec: SchemaSpec,
    version: Version,
    scratch: Scratch,
) -> dict[str, DataFrame]:
    """Materialize the parent keys for validating raw rows, scanning the rows and each parent once.

    The lookup reads the rows' foreign keys several times, and validation reads the parent keys
    twice. Both have few columns, so they are materialized rather than recomputed for each use.
    """
    fk_columns = sorted({column for fk in table.foreign_keys for column in fk.columns})
    if not fk_columns:
        return {}
    fk_df = scratch.keep(
        cast_to_schema(pending_df, table, spec.date_order).select(fk_columns)
    )
    parents = _get_parent_keys(fk_df, table, spec, version)
    return dict(
        zip(parents, parallel_map(version.spark, scratch.keep, parents.values()))
    )


def _get_parent_keys(
    df: DataFrame, table: TableSpec, spec: SchemaSpec, version: Version
) -> dict[str, DataFrame]:
    """Return the parent keys for validating ``df``. A rejected key may since have been published."""
    row_count = df.count()
    parent_names = sorted({fk.parent for fk in table.foreign_keys})

    def lookup_keys(name: str) -> DataFrame:
        referenced_df = get_referenced_keys(df, table, spec[name])
        candidates_df = read_near(version, name, referenced_df).select(
            referenced_df.columns
        )
        rejected_df = candidates_df.limit(0)
        if quarantine_table_name(name) in version:
            rejected_df = cast_to_schema(
                version.read(quarantine_table_name(name)), spec[name], spec.date_order
            )
        stored_df = prefilter_by_keys(
            referenced_df, row_count, candidates_df, exactly=True
        )
        keys_df = parent_keys(spec[name], stored_df, rejected_df)
        return keys_df.groupBy(referenced_df.columns).agg(F.max("published"))

    return dict(
        zip(parent_names, parallel_map(version.spark, lookup_keys, parent_names))
    )
