"""Deduplicate dimension records of the same entity and remap their facts to the master key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from starloom.functions.keys import to_key
from starloom.operators.duplicates import group_linked_records
from starloom.operators.joins import adaptive_lookup_join
from starloom.plans.publish import store_all_clustered
from starloom.specs.model import Field, SchemaSpec
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Version, Warehouse


def master_mapping_name(name: str) -> str:
    """Return the name of the table that maps each removed dimension key to its ``master``."""
    return f"masters/{name}"


def merge_duplicate_keys(
    warehouse: Warehouse,
    spec: SchemaSpec,
    name: str,
    match_columns: Sequence[Column],
    self_references: Sequence[str] = (),
) -> Version:
    """Merge records that match transitively on ``match_columns``, keeping each group's lowest key.

    Rows that reference a removed key are remapped to its master, and none are dropped.
    ``self_references`` are string columns that hold raw IDs of the same dimension. They are also
    remapped, or set to null if that would make a master reference itself. All constraints are
    audited before the change is published.
    """
    draft = warehouse.current().draft()
    key = spec[name].key_column
    with scratch_scope(draft.spark) as scratch:
        dimension_df = draft.read(name)
        groups_df = group_linked_records(dimension_df, key, match_columns)
        mapping_df = scratch.keep(
            groups_df.filter(col(key) != col("master")).select(key, "master")
        )
        tables = {
            name: adaptive_lookup_join(dimension_df, mapping_df, key, "left_anti")
        }
        for column in self_references:
            tables[name] = _remap_raw_ids(
                tables[name], column, spec[name].field(key), mapping_df
            )
        for child, fk in spec.links_to(name):
            child_df = tables.get(child.name, draft.read(child.name))
            tables[child.name] = _remap_keys(child_df, fk.columns[0], mapping_df)
        store_all_clustered(draft, spec, tables)
        if master_mapping_name(name) in draft:
            mapping_df = _remap_keys(
                draft.read(master_mapping_name(name)), "master", mapping_df
            ).union(mapping_df)
        draft.replace(master_mapping_name(name), mapping_df)
    return draft.declare(spec).commit()


def _remap_keys(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = adaptive_lookup_join(
        df, mapping_df.toDF(column, "_master"), column, "left"
    )
    return joined_df.withColumn(column, coalesce("_master", column)).drop("_master")


def _remap_raw_ids(
    df: DataFrame, column: str, key: Field, mapping_df: DataFrame
) -> DataFrame:
    keyed_df = df.withColumn("_target", to_key(col(column), key.id_rule, key.type))
    master = col("_master")
    raw_id = concat(lit(key.id_rule.usual_prefix), master.cast("string"))
    remapped_id = when(master.isNull(), col(column)).when(
        master != col(key.name), raw_id
    )
    joined_df = adaptive_lookup_join(
        keyed_df, mapping_df.toDF("_target", "_master"), "_target", "left"
    )
    return joined_df.withColumn(column, remapped_id).drop("_target", "_master")
