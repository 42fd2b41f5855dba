"""Load a star schema, retaining orphaned facts by adding a placeholder for each missing parent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, first, when

from starloom.operators.cleaning import cast_to_schema
from starloom.operators.constraints import get_referenced_keys
from starloom.operators.frames import (
    all_not_null,
    filter_without_pushdown,
    alias_columns,
)
from starloom.plans.publish import publish_verified
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse


def prepare_with_placeholders(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse, spec: SchemaSpec
) -> Version:
    """Publish all facts with non-null keys, adding placeholder dimension rows where needed.

    Each dimension gains ``origin`` and ``fact_rows`` columns. The origin is ``extract`` for a
    source row. For a placeholder, whose attributes are null, it is ``repeated`` if the key is
    duplicated in the extract and ``absent`` if it is missing.
    """
    fact = spec.fact
    tables = {
        name: cast_to_schema(raw_tables[name], spec[name], spec.date_order)
        for name in spec.table_names
    }
    with Scratch(warehouse.spark) as scratch:
        facts_df = scratch.keep(
            filter_without_pushdown(tables[fact.name], all_not_null(fact.required))
        )
        output_tables = {fact.name: facts_df}
        for table in spec.tables:
            if table != fact:
                referenced_keys_df = get_referenced_keys(facts_df, fact, table)
                output_tables[table.name] = _add_placeholder_rows(
                    tables[table.name], table, referenced_keys_df
                )
        return publish_verified(warehouse, spec, output_tables)


def _add_placeholder_rows(
    df: DataFrame, table: TableSpec, referenced_keys_df: DataFrame
) -> DataFrame:
    key_columns = table.primary_key.columns
    attribute_columns = [name for name in df.columns if name not in key_columns]
    key_count = count_if(all_not_null(key_columns))
    first_values = [first(name).alias(name) for name in attribute_columns]
    extract_df = df.groupBy(*key_columns).agg(key_count.alias("_copies"), *first_values)
    fact_counts_df = referenced_keys_df.groupBy(*key_columns).agg(
        key_count.alias("fact_rows")
    )
    joined_df = extract_df.join(fact_counts_df, list(key_columns), "full").fillna(
        0, ["_copies", "fact_rows"]
    )
    is_unique = col("_copies") == 1
    origin = (
        when(is_unique, "extract")
        .when(col("_copies") > 1, "repeated")
        .otherwise("absent")
    )
    return (
        joined_df.filter(is_unique | (col("fact_rows") > 0))
        .withColumns({name: when(is_unique, col(name)) for name in attribute_columns})
        .select(*df.columns, *alias_columns(origin=origin), "fact_rows")
    )
