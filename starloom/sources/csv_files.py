"""CSV import that preserves raw values and reports a status for every file and record.

Spark's CSV reader fails the whole job on one invalid header and cannot distinguish an empty file
from a missing one. Files from external senders must be validated individually, so ``CsvImport``
parses their text into records and fields with column expressions. This loads each file as a single
value; ``large_csv`` applies the same validation to files that must be split across tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    get,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from starloom.functions.text import ascii_lower
from starloom.operators.frames import case_when, literal, alias_columns, quoted
from starloom.specs.model import SchemaSpec, TableSpec
from starloom.storage.scratch import Scratch

REJECTED_OUTCOMES = ("empty", "bad_header")
RAGGED = ("short", "long")
_RECORDS_PER_CHUNK = 1024

# All quantifiers are possessive, which avoids backtracking and stack growth on long input.
# A quote opens a quoted field only at the start of the field; a lone CR terminates a record.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?!\A\x{{FEFF}})(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def read_csv_table(
    spark: SparkSession, path: str, table: TableSpec, multiline: bool = False
) -> DataFrame:
    """Read CSV files of any size into a raw table of string columns.

    An invalid header raises an error. So does a record with the wrong field count, provided all
    columns are read, as in a load. Set ``multiline`` if fields can contain line breaks; each file
    is then read by a single task.
    """
    return spark.read.csv(
        path,
        schema=", ".join(f"{quoted(name)} string" for name in table.column_names),
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        multiLine=multiline,
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z')


def file_outcome(header: Column, spec: SchemaSpec) -> Column:
    """Return a file's import outcome based on its ``table_name`` and its header, if any."""
    table_name = col("table_name")
    header_matches = case_when(
        (table_name == t.name, header.rlike(_header_pattern(t))) for t in spec.tables
    )
    return (
        when(table_name.isNull(), "ignored")
        .when(header.isNull(), "empty")
        .when(header_matches, "loaded")
        .otherwise("bad_header")
    )


def table_of_file(spec: SchemaSpec) -> Column:
    """Return the table name matching ``file_name`` up to its first dot (ignoring case), or null."""
    map_args = [lit(text) for name in spec.table_names for text in (name.lower(), name)]
    stem = ascii_lower(substring_index("file_name", ".", 1))
    return try_element_at(create_map(*map_args), stem)


@dataclass(frozen=True)
class CsvImport:
    """CSV files parsed into ``entries``: one row per file, plus one per record of a loaded file.

    Each entry carries its file's ``file_id``, ``delivery_id``, ``table_name`` and ``outcome``. Its
    ``kind`` is ``file`` for a file, and ``loaded``, ``short`` or ``long`` for a record. Loaded
    records have ``fields``; other entries keep the raw ``record`` text (the header, for a file).
    """

    spec: SchemaSpec
    entries: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame, spec: SchemaSpec) -> CsvImport:
        """Parse rows of ``file_id``, ``delivery_id``, ``file_name`` and ``file_text``."""
        return cls(spec, split_fields(_split_records(files_df, spec), spec))

    @classmethod
    def of_tables(cls, files_df: DataFrame, spec: SchemaSpec) -> CsvImport:
        """Parse files like ``of``, but skip those that match no table."""
        return cls.of(files_df.filter(table_of_file(spec).isNotNull()), spec)

    def staged(self, scratch: Scratch) -> CsvImport:
        """Materialize the entries so that jobs with several outputs parse only once.

        Entries are partitioned by table, so each table scans only its own files.
        """
        return replace(
            self, entries=scratch.keep(self.entries, apart_by=["table_name"])
        )

    def table(self, name: str) -> DataFrame:
        """Return a raw table: ``file_id``, ``delivery_id`` and the declared columns as strings."""
        columns = enumerate(self.spec[name].column_names)
        field_exprs = [
            f"fields[{position}] AS {quoted(column)}" for position, column in columns
        ]
        records_df = self.entries.filter(
            f"kind = 'loaded' AND table_name = {literal(name)}"
        )
        return records_df.selectExpr("file_id", "delivery_id", *field_exprs)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.spec.table_names}

    def values(self) -> DataFrame:
        """Unpivot loaded records to ``file_id``, ``table_name``, ``column_name`` and ``value``."""
        column_names = case_when(
            (col("table_name") == table.name, lit(table.column_names))
            for table in self.spec.tables
        )
        cells = explode(map_from_arrays(column_names, "fields")).alias(
            "column_name", "value"
        )
        return self.entries.select("file_id", "table_name", cells)

    def quarantine(self) -> DataFrame:
        """Return rejected files and ragged records with their raw text and a ``reason``."""
        is_ragged = col("kind").isin(*RAGGED)
        reason = when(is_ragged, concat("kind", lit("_record"))).otherwise(
            col("outcome")
        )
        return self.entries.filter(
            is_ragged | col("outcome").isin(*REJECTED_OUTCOMES)
        ).select(
            "file_id",
            "delivery_id",
            "table_name",
            "record_no",
            "record",
            reason.alias("reason"),
        )

    def report(self) -> DataFrame:
        """Return one row per file with its table, outcome, and loaded and ragged record counts."""
        kinds = ("loaded", *RAGGED)
        counts = {f"{kind}_records": count_if(col("kind") == kind) for kind in kinds}
        by_file = self.entries.groupBy(
            "file_id", "delivery_id", "table_name", "outcome"
        )
        return by_file.agg(*alias_columns(**counts))


def _split_records(files_df: DataFrame, spec: SchemaSpec) -> DataFrame:
    """Explode files into one row per record, rebalancing to avoid skew from uneven file sizes."""
    table_name = col("table_name")
    records = col("records")
    outcome = file_outcome(get(records, 0), spec)
    matches = when(
        table_name.isNotNull(), regexp_extract_all("file_text", lit(_RECORD), 0)
    )
    retained = when(col("outcome") == "loaded", records).otherwise(
        array(get(records, 0))
    )
    return (
        files_df.withColumn("table_name", table_of_file(spec))
        .withColumn("records", matches)
        .withColumn("outcome", outcome)
        .select(
            "file_id",
            "delivery_id",
            "table_name",
            "outcome",
            posexplode(retained).alias("record_no", "record"),
        )
        .withColumn("_run", floor(col("record_no") / _RECORDS_PER_CHUNK))
        .hint("rebalance", "file_id", "_run")
        .drop("_run")
    )


def _header_pattern(table: TableSpec) -> str:
    escaped_names = [re.escape(name) for name in table.column_names]
    return "(?i)^" + ",".join(f'(?:{name}|"{name}")' for name in escaped_names) + r"\z"


def split_fields(records_df: DataFrame, spec: SchemaSpec) -> DataFrame:
    """Parse rows with ``record`` and ``record_no`` columns into ``CsvImport`` entries."""
    record, parts = col("record"), col("parts")
    regex_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    raw_fields = when(record.contains('"'), regex_fields).otherwise(split(record, ","))
    expected_count = case_when(
        (col("table_name") == t.name, len(t.fields)) for t in spec.tables
    )
    kind = (
        when(col("record_no") == 0, "file")
        .when(size(parts) == expected_count, "loaded")
        .when(size(parts) < expected_count, "short")
        .otherwise("long")
    )
    fields = transform(parts, _field_value)
    is_loaded = col("kind") == "loaded"
    return (
        records_df.withColumn("parts", raw_fields)
        .withColumn("kind", kind)
        .withColumns(
            {"fields": when(is_loaded, fields), "record": when(~is_loaded, record)}
        )
        .drop("parts")
    )


def _field_value(part: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unquoted = F.replace(substr(part, lit(2), length(part) - 2), lit('""'), lit('"'))
    return (
        when(part.isin("", '""'), None)
        .when(part.startswith('"') & part.endswith('"') & (part != '"'), unquoted)
        .otherwise(part)
    )
