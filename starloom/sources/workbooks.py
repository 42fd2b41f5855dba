"""Import .xlsx workbooks in parallel and report an outcome for each sheet.

Executors parse the workbooks into rows of cells. Name collision checks, header validation, serial
date conversion and table assembly then use ordinary aggregations, joins and projections.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from starloom.functions.text import ascii_lower
from starloom.operators.frames import any_of, alias_columns, explode_rows
from starloom.operators.joins import lookup_join
from starloom.sources import xlsx
from starloom.specs.model import Field, SchemaSpec, TableSpec
from starloom.storage.scratch import Scratch

# Serialize the parser with the job so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 8192
_TASKS_PER_SPLIT = 8
_ENTRIES_SCHEMA = (
    "file_id bigint, table_name string, sheet_name string, sheet_row int, "
    "cells array<string>, numeric array<int>"
)

# Excel stores dates as days since this epoch; the bounds below cover years 1 through 9999.
_EXCEL_EPOCH = "1899-12-30"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465


@dataclass(frozen=True)
class WorkbookImport:
    """Parsed workbooks: their rows in ``entries``, and one row per file and table in ``sheets``.

    Sheets are matched to tables by name, ignoring case and one trailing ``$``. A sheet's
    ``outcome`` is ``missing``, ``bad_header``, ``loaded``, ``unreadable`` or ``name_clash``.
    The last two reject the whole workbook.
    """

    spec: SchemaSpec
    entries: DataFrame
    sheets: DataFrame

    @classmethod
    def of(
        cls,
        files_df: DataFrame,
        spec: SchemaSpec,
        scratch: Scratch,
        only: Sequence[str] = (),
    ) -> WorkbookImport:
        """Parse rows of ``file_id`` and ``file_bytes``, for all tables or those in ``only``."""
        selected_tables = [spec[name] for name in only or spec.table_names]
        column_counts = {
            table.name: len(table.fields) if table in selected_tables else 0
            for table in spec.tables
        }
        entries_df = scratch.keep(_unpack(files_df, column_counts))
        return cls(
            spec,
            entries_df,
            scratch.keep(_validate_sheets(files_df, entries_df, spec, selected_tables)),
        )

    def table(self, name: str) -> DataFrame:
        """Return a raw table: ``file_id``, ``sheet_row`` and the declared columns as strings."""
        matches_table = col("table_name") == name
        rows_df = self.entries.where(matches_table & (col("sheet_row") > 1))
        loaded_df = lookup_join(
            rows_df,
            self.refused().where(matches_table).select("file_id"),
            "file_id",
            "left_anti",
        )
        fields = enumerate(self.spec[name].fields)
        field_exprs = [
            _cell_text(field, position).alias(field.name) for position, field in fields
        ]
        return loaded_df.select("file_id", "sheet_row", *field_exprs)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.spec.table_names}

    def refused(self) -> DataFrame:
        return self.sheets.where(col("outcome") != "loaded").drop("loaded_rows")


def _unpack(files_df: DataFrame, column_counts: Mapping[str, int]) -> DataFrame:
    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = (
            (file_id, *entry)
            for batch in batches
            for file_id, content in batch.itertuples(index=False)
            for entry in xlsx.workbook_entries(content, column_counts)
        )
        while rows := list(islice(entries, _ROWS_PER_BATCH)):
            yield pd.DataFrame(rows, dtype=object)

    # Repartition first: parsing costs far more per byte than shuffling the compressed files.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, _TASKS_PER_SPLIT * files_df.rdd.getNumPartitions()
    )
    repartitioned_df = files_df.select("file_id", "file_bytes").repartition(
        num_partitions, "file_id"
    )
    return repartitioned_df.mapInPandas(parse_batches, _ENTRIES_SCHEMA)


def _validate_sheets(
    files_df: DataFrame,
    entries_df: DataFrame,
    spec: SchemaSpec,
    selected_tables: Sequence[TableSpec],
) -> DataFrame:
    summary_df = entries_df.groupBy("file_id").agg(
        bool_or(isnull("table_name")).alias("_damaged"),
        *[_sheet_summary(table).alias(table.name) for table in spec.tables],
    )
    has_name_clash = any_of(col(name)["sheets"] > 1 for name in spec.table_names)
    rejection_reason = when(col("_damaged"), "unreadable").when(
        has_name_clash, "name_clash"
    )
    per_table_df = (
        files_df.select("file_id")
        .join(summary_df, "file_id", "left")
        .select(
            "file_id",
            rejection_reason.alias("refusal"),
            explode_rows(
                alias_columns(table_name=lit(t.name), sheet=t.name)
                for t in selected_tables
            ),
        )
    )
    outcome = coalesce(
        "refusal",
        when(isnull("sheet.name"), "missing")
        .when(col("sheet.header_fits"), "loaded")
        .otherwise("bad_header"),
    )
    return per_table_df.select(
        "file_id",
        "table_name",
        *alias_columns(
            outcome=outcome,
            sheet_name=when(isnull("refusal"), col("sheet.name")),
            loaded_rows=when(outcome == "loaded", col("sheet.rows")).otherwise(0),
        ),
    )


def _sheet_summary(table: TableSpec) -> Column:
    """Aggregate a table's sheet count, sheet name, header validity and row count in a workbook."""
    matches_table = col("table_name") == table.name
    row_number = col("sheet_row")
    expected_header = lit([name.lower() for name in table.column_names])
    return struct(
        *alias_columns(
            sheets=count_if(matches_table & row_number.isNull()),
            name=F.max(when(matches_table, col("sheet_name"))),
            header_fits=bool_or(
                matches_table
                & (row_number == 1)
                & (transform("cells", ascii_lower) == expected_header)
            ),
            rows=count_if(matches_table & (row_number > 1)),
        )
    )


def _cell_text(field: Field, position: int) -> Column:
    """Return a cell's raw text, formatting serial dates in date columns as ``yyyy-MM-dd``.

    Out-of-range serials become text such as ``day 20240229``, so no load can parse them as dates.
    """
    text = get("cells", position)
    if field.type != "date":
        return text
    serial = when(array_contains("numeric", position), text)
    days = serial.try_cast("double").try_cast("int")
    valid_days = when(days.between(_FIRST_DAY, _LAST_DAY), days)
    date_text = date_add(lit(_EXCEL_EPOCH).cast("date"), valid_days).cast("string")
    return coalesce(date_text, concat(lit("day "), serial), text)
