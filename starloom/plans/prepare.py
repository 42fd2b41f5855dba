"""Full load from raw tables into a typed, validated, clustered schema.

Parent tables are validated before their children, so rejections cascade to dependent rows.
Alongside each table, a load publishes ``quarantine/<table>`` with the rejected rows and, where
optional columns are cast, ``unreadable/<table>`` with the values that a failed cast set to null.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from typing import NoReturn
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.errors import DataRefused
from starloom.operators.cleaning import cast_to_schema, find_cast_failures
from starloom.operators.constraints import list_constraints
from starloom.operators.frames import literal
from starloom.operators.screening import ValidationResult, parent_keys, validate_table
from starloom.parallel import background, parallel_map
from starloom.plans.publish import (
    cluster_by_index,
    quarantine_table_name,
    start_full_load,
)
from starloom.sources.csv_files import CsvImport
from starloom.sources.large_csv import import_large_files
from starloom.sources.tables import read_extract
from starloom.sources.workbooks import WorkbookImport
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage import files
from starloom.storage.ranges import record_key_ranges
from starloom.storage.reports import file_listing, table_size_from_listing, table_size
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Draft, Version, Warehouse


class Load:
    """A full load that, when published, replaces everything in a warehouse except the archive.

    Each completed table writes a completion marker under ``load_id``. Restarting a load with
    the same id skips those tables, and rerunning a published load is a no-op, so an id must
    identify exactly one input. With ``strict``, any rejected row or cast failure raises
    ``DataRefused`` and invalidates the id, since the corrected data is a different input.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: SchemaSpec,
        load_id: str | None = None,
        strict: bool = False,
    ) -> None:
        if load_id is not None and not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(f"a load id must be a plain name, not {load_id!r}")
        self.spark = warehouse.spark
        self.spec = spec
        self.load_id = load_id or uuid4().hex
        self.strict = strict
        self.base = warehouse.current()
        self._draft = start_full_load(self.base)
        # Track completion per mode: a table written in lenient mode may not pass strict validation.
        mode = "strict" if strict else "lenient"
        self._receipts = f"{warehouse.root}/_loads/{self.load_id}/{mode}"
        self._refusal = f"{self._receipts}/_refusal.json"
        if files.exists(self.spark, self._refusal):
            reason = files.read_json(self.spark, self._refusal)
            raise DataRefused(
                f"load {load_id} was refused before ({reason}); use a new id"
            )

    @property
    def is_published(self) -> bool:
        return self.load_id in self.base.loads

    def store(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        """Validate and write raw tables without publishing. Pass parents in this call or earlier."""
        if self.is_published:
            return
        self._take_over_receipts()
        pending = [name for name in raw_dfs if name not in self._draft]
        results: dict[str, ValidationResult] = {}
        with Scratch(self.spark) as scratch, background(self.spark) as submit:

            def stage_table(table: TableSpec) -> None:
                parents = {
                    fk.parent: self._parent_keys(fk.parent, results)
                    for fk in table.foreign_keys
                }
                result = validate_table(
                    raw_dfs[table.name], table, parents, self.spec.date_order
                )
                results[table.name] = staged = result.staged(scratch)
                if self.strict and (invalid_count := staged.flawed().count()):
                    self._refuse(
                        f"{invalid_count} rows of {table.name} are rejected or unreadable"
                    )
                submit(self._write, staged)

            for level in self.spec.levels():
                parallel_map(
                    self.spark,
                    stage_table,
                    [table for table in level if table.name in pending],
                )

    def store_refusals(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine the files, sheets or records that an import rejected before row validation."""
        if self.strict and (count := rejected_df.count()):
            self._refuse(
                f"the import of {name} refused {count} files, sheets or records"
            )
        self._draft.replace(quarantine_table_name(name), rejected_df)

    def store_reports(self) -> None:
        """Write each fact table's constraint, layout and size reports to ``reports/<table>/``."""
        if self.is_published:
            return
        with background(self.spark) as submit:
            for table in filter(self._is_fact, self.spec.tables):
                submit(_report_rejections, self._draft, self.spec, table)
                submit(_report_files, self._draft, table)

    def publish(self) -> Version:
        """Publish all tables atomically."""
        if self.is_published:
            return self.base
        if missing := [
            name for name in self.spec.table_names if name not in self._draft
        ]:
            raise ValueError(f"the load has not stored {', '.join(missing)}")
        parallel_map(self.spark, self._record_ranges, self.spec.tables)
        self._draft.loads.append(self.load_id)
        self.base = self._draft.declare(self.spec).commit(enforced=self.spec)
        return self.base

    def _is_fact(self, table: TableSpec) -> bool:
        return bool(table.foreign_keys) and not self.spec.links_to(table.name)

    def _record_ranges(self, table: TableSpec) -> None:
        if table.order:
            record_key_ranges(self._draft, table.name, table.order[0])

    def _parent_keys(
        self, name: str, results: Mapping[str, ValidationResult]
    ) -> DataFrame:
        if name in results:
            return results[name].parent_keys()
        table = self.spec[name]
        rejected_df = cast_to_schema(
            self._draft.read(quarantine_table_name(name)), table, self.spec.date_order
        )
        return parent_keys(table, self._draft.read(name), rejected_df)

    def _write(self, result: ValidationResult) -> None:
        table = result.table
        outputs = {
            table.name: cluster_by_index(result.accepted(), table),
            quarantine_table_name(table.name): result.rejected(),
        }
        if (cast_failures_df := find_cast_failures(result.flawed(), table)) is not None:
            outputs[f"unreadable/{table.name}"] = cast_failures_df
        self._draft.replace_all(outputs)
        # Defer key ranges for fact tables, since the layout report provides them if it is requested.
        if not self._is_fact(table):
            self._record_ranges(table)
        completion_marker = {name: self._draft.tables[name] for name in outputs}
        files.create_json(self.spark, self._receipt_path(table.name), completion_marker)

    def _take_over_receipts(self) -> None:
        for name in self.spec.table_names:
            if files.exists(self.spark, self._receipt_path(name)):
                self._draft.tables.update(
                    files.read_json(self.spark, self._receipt_path(name))
                )

    def _receipt_path(self, name: str) -> str:
        return f"{self._receipts}/{name}.json"

    def _refuse(self, reason: str) -> NoReturn:
        # Several tables can fail concurrently; only the first reason needs to be recorded.
        with suppress(FileExistsError):
            files.create_json(self.spark, self._refusal, reason)
        raise DataRefused(reason)


def _report_rejections(draft: Draft, spec: SchemaSpec, table: TableSpec) -> None:
    counts = {
        (table.name, constraint): expr(
            f"count_if(constraint_name = {literal(constraint.name)})"
        )
        for constraint in table.constraints
    }
    report_df = list_constraints(
        draft.read(quarantine_table_name(table.name)), counts, spec, "rejected_rows"
    )
    draft.replace(f"reports/{table.name}/constraints", report_df)


def _report_files(draft: Draft, table: TableSpec) -> None:
    """Record a table's file layout, size and key ranges in a single scan."""
    stored_df = draft.read(table.name)
    layout_table, size_table = (
        f"reports/{table.name}/{suffix}" for suffix in ("layout", "size")
    )
    if not table.order:
        draft.replace(size_table, table_size(stored_df))
        return
    draft.replace(layout_table, file_listing(stored_df, table.order[0], sized=True))
    with background(draft.spark) as submit:
        submit(
            draft.replace, size_table, table_size_from_listing(draft.read(layout_table))
        )
        record_key_ranges(draft, table.name, table.order[0], listed_in=layout_table)


def prepare(
    raw_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    spec: SchemaSpec,
    load_id: str | None = None,
    strict: bool = False,
    report: bool = True,
) -> Version:
    """Run a full ``Load`` from raw DataFrames."""
    load = Load(warehouse, spec, load_id, strict)
    load.store(raw_dfs)
    if report:
        load.store_reports()
    return load.publish()


def prepare_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    spec: SchemaSpec,
    load_id: str | None = None,
    strict: bool = False,
) -> Version:
    """Run a full ``Load`` from a folder of raw Parquet tables."""
    raw_dfs = read_extract(spark, input_folder, spec)
    return prepare(raw_dfs, Warehouse(spark, output_folder), spec, load_id, strict)


def prepare_csv(
    landed_df: DataFrame,
    output_folder: str,
    spec: SchemaSpec,
    load_id: str | None = None,
    strict: bool = False,
) -> Version:
    """Run a full ``Load`` from landed CSV files. Rows retain their file and delivery ids."""
    load = Load(Warehouse(landed_df.sparkSession, output_folder), spec, load_id, strict)
    if not load.is_published:
        with Scratch(load.spark) as scratch:
            imported = CsvImport.of_tables(landed_df, spec).staged(scratch)
            _store_import(load, imported.tables(), "csv_files", imported.quarantine())
    return load.publish()


def prepare_large_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    spec: SchemaSpec,
    load_id: str | None = None,
    strict: bool = False,
) -> Version:
    """Like ``prepare_csv``, for a folder of UTF-8 files of any size, each split across tasks."""
    load = Load(Warehouse(spark, output_folder), spec, load_id, strict)
    if not load.is_published:
        with Scratch(spark) as scratch:
            imported = import_large_files(spark, input_folder, spec, scratch)
            _store_import(load, imported.tables(), "csv_files", imported.quarantine())
    return load.publish()


def prepare_workbooks(
    landed_df: DataFrame,
    output_folder: str,
    spec: SchemaSpec,
    load_id: str | None = None,
    strict: bool = False,
) -> Version:
    """Run a full ``Load`` from landed workbooks. Rows retain their file id and sheet row number."""
    load = Load(Warehouse(landed_df.sparkSession, output_folder), spec, load_id, strict)
    if not load.is_published:
        with Scratch(load.spark) as scratch:
            imported = WorkbookImport.of(landed_df, spec, scratch)
            _store_import(load, imported.tables(), "workbooks", imported.refused())
    return load.publish()


def _store_import(
    load: Load, raw_dfs: Mapping[str, DataFrame], source: str, rejected_df: DataFrame
) -> None:
    with background(load.spark) as submit:
        submit(load.store_refusals, source, rejected_df)
        load.store(raw_dfs)
    load.store_reports()
