"""Validate and load multiple deliveries, accepting or rejecting each as an independent dataset.

All deliveries share the same few aggregations, with ``delivery_id`` included in every key.
There is no per-delivery overhead, and a large delivery is distributed across many tasks.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from starloom.operators.cleaning import RAW_COLUMN, cast_to_schema, cast_preserving_raw
from starloom.operators.constraints import breaks, find_duplicate_values
from starloom.operators.frames import (
    all_not_null,
    literal_at_index,
    case_when,
    union_all,
)
from starloom.operators.joins import count_keys_by_side, lookup_join
from starloom.operators.ordering import cluster
from starloom.parallel import background
from starloom.plans.publish import quarantine_table_name
from starloom.sources.csv_files import RAGGED, REJECTED_OUTCOMES, CsvImport
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.runs import append_run, delete_keys
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Version, Warehouse

DELIVERY_RESULTS_TABLE = "deliveries"
_DELIVERY = "delivery_id"

# A DataFrame to validate, with its (step name, failure condition) pairs.
DeliveryCheck = tuple[DataFrame, list[tuple[str, Column]]]


def prepare_deliveries(
    landed_df: DataFrame, warehouse: Warehouse, spec: SchemaSpec
) -> Version:
    """Load valid deliveries and record all validation results in ``DELIVERY_RESULTS_TABLE``.

    Previously loaded deliveries are retained. A resubmitted delivery overwrites its rows if it
    passes. Otherwise, the failed step is recorded and its previously published rows are unchanged.
    """
    draft = warehouse.current().draft()

    def overwrite_deliveries(
        name: str, df: DataFrame, deliveries_df: DataFrame, *sort_columns: str
    ) -> None:
        delete_keys(
            draft, name, deliveries_df.select(_DELIVERY), [_DELIVERY, *sort_columns]
        )
        append_run(draft, name, df, [_DELIVERY, *sort_columns])

    with Scratch(warehouse.spark) as scratch, background(warehouse.spark) as submit:
        csv_import = CsvImport.of(landed_df, spec).staged(scratch)
        results_df = scratch.keep(validate_deliveries(csv_import))
        valid_ids_df = results_df.filter("failed_step IS NULL").select(_DELIVERY)
        submit(overwrite_deliveries, DELIVERY_RESULTS_TABLE, results_df, results_df)
        submit(
            overwrite_deliveries,
            quarantine_table_name("csv_files"),
            csv_import.quarantine(),
            results_df,
        )
        for table in spec.tables:
            raw_df = lookup_join(
                csv_import.table(table.name), valid_ids_df, _DELIVERY, "left_semi"
            )
            clustered_df = cluster(
                cast_to_schema(raw_df, table, spec.date_order),
                [_DELIVERY, *table.order],
            )
            submit(
                overwrite_deliveries,
                table.name,
                clustered_df,
                valid_ids_df,
                *table.order,
            )
    return draft.commit()


def steps(spec: SchemaSpec) -> list[str]:
    """Return the validation step names in order.

    The import comes first, then the date columns, then each key's columns, primary key and
    referencing foreign keys, and finally the remaining constraints.
    """
    names = [
        "import",
        *(f.name for t in spec.tables for f in t.fields if f.type == "date"),
    ]
    for table in spec.tables:
        if table.primary_key:
            keys = [table.primary_key, *(fk for _, fk in spec.links_to(table.name))]
            names += [name for key in keys for name in key.columns] + [
                key.name for key in keys
            ]
    for table in spec.tables:
        names += [
            *table.required,
            *(rule.name for rule in (*table.uniques, *table.checks)),
        ]
    return list(dict.fromkeys(names))


def validate_deliveries(csv_import: CsvImport) -> DataFrame:
    """Return one row per delivery with its first ``failed_step``, or null if all steps pass."""
    step_order = steps(csv_import.spec)
    failures = []
    for df, conditions in _delivery_checks(csv_import):
        sorted_conditions = sorted(
            conditions, key=lambda condition: step_order.index(condition[0])
        )
        step_index = case_when(
            (has_failed, step_order.index(name))
            for name, has_failed in sorted_conditions
        )
        failures.append(df.select(_DELIVERY, step_index.alias("step")))
    failed_step = literal_at_index(F.min("step"), step_order)
    return union_all(failures).groupBy(_DELIVERY).agg(failed_step.alias("failed_step"))


def _delivery_checks(csv_import: CsvImport) -> Iterator[DeliveryCheck]:
    spec = csv_import.spec
    yield _import_check(csv_import)
    raw_tables = csv_import.tables()
    tables = {
        name: cast_to_schema(df, spec[name], spec.date_order)
        for name, df in raw_tables.items()
    }
    for table in spec.tables:
        if date_columns := [
            field.name for field in table.fields if field.type == "date"
        ]:
            parse_failures = [
                (name, isnull(name) & col(RAW_COLUMN)[name].isNotNull())
                for name in date_columns
            ]
            yield cast_preserving_raw(
                raw_tables[table.name], table, spec.date_order
            ), parse_failures
        if table.primary_key:
            yield _key_check(tables, spec, table)
        for unique in table.uniques:
            duplicates_df = find_duplicate_values(
                tables[table.name], [_DELIVERY, *unique.columns]
            )
            yield duplicates_df, [(unique.name, lit(True))]
        key_columns = [
            c
            for key in (table.primary_key, *table.foreign_keys)
            if key
            for c in key.columns
        ]
        row_rules = [
            (name, isnull(name)) for name in table.required if name not in key_columns
        ]
        row_rules += [(check.name, breaks(check)) for check in table.checks]
        if row_rules:
            yield tables[table.name], row_rules


def _import_check(csv_import: CsvImport) -> DeliveryCheck:
    is_invalid = col("outcome").isin(*REJECTED_OUTCOMES) | col("kind").isin(*RAGGED)
    per_table_df = csv_import.entries.groupBy(_DELIVERY, "table_name").agg(
        F.max(is_invalid).alias("flawed")
    )
    is_incomplete = count("table_name") < len(csv_import.spec.tables)
    deliveries_df = per_table_df.groupBy(_DELIVERY).agg(
        (F.max("flawed") | is_incomplete).alias("failed")
    )
    return deliveries_df, [("import", col("failed"))]


def _key_check(
    tables: Mapping[str, DataFrame], spec: SchemaSpec, parent: TableSpec
) -> DeliveryCheck:
    """Check primary key uniqueness, referential integrity and null keys in one aggregation."""
    key_columns = parent.primary_key.columns
    sides, conditions = {}, []
    key_constraints = [(parent, parent.primary_key), *spec.links_to(parent.name)]
    for index, (table, key) in enumerate(key_constraints):
        side = f"rows_{index}"
        sides[side] = (
            tables[table.name]
            .select(_DELIVERY, *key.columns)
            .toDF(_DELIVERY, *key_columns)
        )
        is_present = col(side) > 0
        parent_count = col("rows_0")
        is_violated = (
            is_present & all_not_null(key_columns) & (parent_count == 0)
            if index
            else parent_count > 1
        )
        conditions.append((key.name, is_violated))
        for column, parent_column in zip(key.columns, key_columns):
            if column in table.required:
                conditions.append((column, is_present & isnull(parent_column)))
    return count_keys_by_side(sides), conditions
