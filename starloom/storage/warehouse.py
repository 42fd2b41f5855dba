"""Versioned Parquet storage with atomic multi-table commits.

Data is always written to new folders. A version is a small manifest listing each table's folders,
and it is committed by creating that manifest under the next version number. A job that fails
before committing leaves only unreferenced folders. Earlier versions remain readable.
The manifest also records the table constraints, which every commit must satisfy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import replace
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentChange
from starloom.operators.constraints import audit, require_valid
from starloom.operators.frames import get_latest_rows, empty_dataframe
from starloom.parallel import background
from starloom.specs.model import ForeignKey, SchemaSpec
from starloom.storage import files
from starloom.storage.scratch import new_folder

ROWS_PER_FILE = 8_000_000
WRITTEN_IN = "_written_in"
_BUCKET = "bucket_no"
_UNCONSTRAINED = SchemaSpec("stored", ())

_written_here: set[str] = set()


class StoredTable(TypedDict, total=False):
    """A table's manifest entry: its schema and its folders, mapped to bucket ids if bucketed.

    ``notes`` holds per-folder metadata: size in bytes, source versions and key ranges. If
    ``one_row_per`` is set, reads deduplicate on that key and keep the most recently written row.
    """

    schema: dict[str, Any]
    folders: dict[str, int | None]
    notes: dict[str, dict[str, Any]]
    one_row_per: str


class Warehouse:
    """Versioned tables under ``root``, supporting concurrent readers and a single writer."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_file = rows_per_file

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_folder(spark))

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        # Manifests are numbered consecutively and never deleted, which allows exponential search.
        upper_bound = 1
        while files.exists(self.spark, self.manifest_path(upper_bound)):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not files.exists(self.spark, self.manifest_path(number)),
        )
        return self.version(latest) if latest else Version(self)

    def version(self, number: int) -> Version:
        if self._is_retired(number):
            raise LookupError(f"version {number} of {self.root} was retired")
        manifest = files.read_json(self.spark, self.manifest_path(number))
        spec = (
            SchemaSpec.from_dict(manifest["spec"])
            if "spec" in manifest
            else _UNCONSTRAINED
        )
        return Version(self, number, manifest["tables"], manifest["loads"], spec)

    def readable_versions(self) -> range:
        numbers = range(1, self.current().number + 1)
        return numbers[
            bisect_left(numbers, True, key=lambda n: not self._is_retired(n)) :
        ]

    def retire(self, number: int) -> None:
        """Mark the oldest readable version as unreadable so that its folders can be deleted."""
        files.create_json(self.spark, f"{self.manifest_path(number)}.retired", True)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def manifest_path(self, number: int) -> str:
        return self.path(f"_versions/{number:010d}.json")

    def _is_retired(self, number: int) -> bool:
        return files.exists(self.spark, f"{self.manifest_path(number)}.retired")


class Version:
    """A snapshot of the tables, their constraints (``spec``) and the load ids committed so far."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int = 0,
        tables: Mapping[str, StoredTable] | None = None,
        loads: Collection[str] = (),
        spec: SchemaSpec = _UNCONSTRAINED,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.tables = dict(tables or {})
        self.loads = list(loads)
        self.spec = spec

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(
                f"version {self.number} of {self.warehouse.root} has no table {name}"
            )
        return self.visible(name, self.read_paths(name, self.tables[name]["folders"]))

    def visible(self, name: str, rows: DataFrame) -> DataFrame:
        """Apply merge-on-read to ``rows``, keeping the latest row per key for upserted tables."""
        key = self.tables[name].get("one_row_per")
        if key and len(self.tables[name]["folders"]) > 1:
            rows = get_latest_rows(rows, key, WRITTEN_IN)
        return rows.drop(WRITTEN_IN) if key else rows

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def notes(self, name: str, folder: str) -> dict[str, Any]:
        return self.tables[name].get("notes", {}).get(folder, {})

    def read_all(self, names: Collection[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def read_buckets(self, name: str, buckets: Collection[int]) -> DataFrame:
        folders = self.tables[name]["folders"]
        if None in folders.values():
            raise ValueError(f"{name} has rows that were not written by bucket")
        return self.read_paths(
            name, [folder for folder in folders if folders[folder] in buckets]
        )

    def read_added(self, name: str, since: Version) -> DataFrame:
        """Read rows added after ``since``; raise ``LookupError`` if compacted with older rows."""
        previous_folders = since.tables[name]["folders"] if name in since else {}
        added_folders = []
        for folder in sorted(
            self.tables[name]["folders"].keys() - previous_folders.keys()
        ):
            first, last = self.notes(name, folder).get("versions", [self.number] * 2)
            if first > since.number:
                added_folders.append(folder)
            elif last > since.number:
                raise LookupError(
                    f"{name} has merged its rows of versions {first} to {last}"
                )
        return self.read_paths(name, added_folders)

    def read_paths(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read the given folders or files of a table. Paths are relative to the warehouse root."""
        if not paths:
            return empty_dataframe(self.spark, self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(self.warehouse.path, paths)
        )

    def draft(self, keep_tables: bool = True) -> Draft:
        """Start the next version, with or without these tables. It always inherits ``spec``."""
        return Draft(self, keep_tables)


class Draft(Version):
    """An uncommitted version. It reads its own writes, which others see only after ``commit``.

    Different tables of one draft can be written from different threads.
    """

    def __init__(self, base: Version, keep_tables: bool = True) -> None:
        tables = base.tables if keep_tables else {}
        super().__init__(base.warehouse, base.number + 1, tables, base.loads, base.spec)
        self._base = base

    def declare(self, spec: SchemaSpec) -> Draft:
        """Register a schema, preserving earlier constraints on tables that still exist."""
        merged = spec.with_constraints(
            rule for rule in self.spec.constraints if rule[0] in self
        )
        inherited = {
            t.name: t for t in self.spec.tables if t.name not in spec.table_names
        }
        self.spec = replace(
            merged, tables=tuple(inherited.get(t.name, t) for t in merged.tables)
        )
        return self

    def replace(self, name: str, rows: DataFrame) -> None:
        folder = self.write(name, rows)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "folders": {}}
        self._add_folder(name, folder, [self.number])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> Draft:
        with background(self.spark) as submit:
            for name, df in tables.items():
                submit(self.replace, name, df)
        return self

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows as new files, merging schemas. Columns missing on either side are null."""
        if name not in self:
            self.replace(name, rows)
            return
        schema = self.schema(name)
        for field in rows.schema:
            if field.name not in schema.names:
                schema.add(field.name, field.dataType)
            elif field.simpleString() != schema[field.name].simpleString():
                raise TypeError(
                    f"{name} holds {schema[field.name].simpleString()}, not {field.simpleString()}"
                )
        folder = self.write(name, rows)
        self.tables[name] = {**self.tables[name], "schema": schema.jsonValue()}
        self._add_folder(name, folder, [self.number])

    def swap(self, name: str, folders: Collection[str], rows: DataFrame) -> None:
        """Replace ``folders`` with a new folder of ``rows``, which must be derived from them."""
        versions = [
            n
            for folder in folders
            for n in self.notes(name, folder).get("versions", [0])
        ]
        self._add_folder(name, self.write(name, rows), versions)
        table = self.tables[name]
        retained = {
            key: {
                folder: value
                for folder, value in table[key].items()
                if folder not in folders
            }
            for key in ("folders", "notes")
        }
        self.tables[name] = {**table, **retained}

    def add_notes(self, name: str, folder: str, **metadata: Any) -> None:
        table = self.tables[name]
        updates = {folder: {**self.notes(name, folder), **metadata}}
        self.tables[name] = {**table, "notes": {**table.get("notes", {}), **updates}}

    def write_buckets(
        self,
        name: str,
        rows: DataFrame,
        bucket_expr: Column,
        replacing: Collection[int] = (),
    ) -> None:
        """Append rows partitioned by ``bucket_expr``, overwriting the buckets in ``replacing``."""
        bucketed_df = rows.withColumn(_BUCKET, bucket_expr).hint("rebalance", _BUCKET)
        parent = self.write(name, bucketed_df, _BUCKET)
        existing = self.tables[name]["folders"] if name in self else {}
        folders = {
            folder: bucket
            for folder, bucket in existing.items()
            if bucket not in replacing
        }
        for child in files.child_names(self.spark, self.warehouse.path(parent)):
            if child.startswith(f"{_BUCKET}="):
                folders[f"{parent}/{child}"] = int(child.partition("=")[2])
        self.tables[name] = {"schema": rows.schema.jsonValue(), "folders": folders}

    def commit(self, enforced: SchemaSpec = _UNCONSTRAINED) -> Version:
        """Atomically commit all changes in the draft, or raise ``ConstraintsBroken``.

        New constraints and constraints on changed tables are validated first, unless the caller
        has already ``enforced`` them.
        """
        self._audit(enforced)
        manifest = {
            "tables": self.tables,
            "loads": self.loads,
            "spec": self.spec.to_dict(),
        }
        try:
            files.create_json(
                self.spark, self.warehouse.manifest_path(self.number), manifest
            )
        except FileExistsError:
            raise ConcurrentChange(
                f"version {self.number} of {self.warehouse.root} was published by another writer"
            ) from None
        return Version(self.warehouse, self.number, self.tables, self.loads, self.spec)

    def write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        """Write rows to a new folder and return it, without adding it to any table."""
        folder = f"{name}/{self.number:06d}-{uuid4().hex}"
        _written_here.add(self.warehouse.path(folder))
        writer = rows.write.option("maxRecordsPerFile", self.warehouse.rows_per_file)
        writer.partitionBy(*partition_by).parquet(self.warehouse.path(folder))
        return folder

    def _add_folder(self, name: str, folder: str, versions: Collection[int]) -> None:
        table = self.tables[name]
        self.tables[name] = {**table, "folders": {**table["folders"], folder: None}}
        size_bytes = files.total_bytes(self.spark, self.warehouse.path(folder))
        self.add_notes(
            name, folder, bytes=size_bytes, versions=[min(versions), max(versions)]
        )

    def _audit(self, enforced: SchemaSpec) -> None:
        changed = {
            name
            for name in self.tables
            if self.tables[name] != self._base.tables.get(name)
        }
        base_rules = set(self._base.spec.constraints)
        enforced_rules = set(enforced.constraints)
        to_validate = [
            (name, rule)
            for name, rule in self.spec.constraints
            if (name, rule) not in enforced_rules
            if (name, rule) not in base_rules
            or name in changed
            or (isinstance(rule, ForeignKey) and rule.parent in changed)
        ]
        if to_validate:
            require_valid(
                audit(self.read_all(self.spec.table_names), self.spec, only=to_validate)
            )


def remove_if_written_here(spark: SparkSession, path: str) -> bool:
    """Delete a data folder only if a draft in the current process wrote it."""
    if path not in _written_here:
        return False
    fs, jpath = files.hadoop_path(spark, path)
    removed = fs.delete(jpath, True)
    _written_here.discard(path)
    return removed
