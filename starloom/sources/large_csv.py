"""Import CSV files of any size in parallel splits, even when fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field, so it tracks the quote
state under both assumptions. One summary row per split then resolves the actual state, and the few
multiline records are reassembled. Files, records and fields are validated as in ``csv_files``,
except that ``record_no`` counts lines from the header and a lone carriage return does not
terminate a record.

Most lines are "plain": a complete record with the expected field count. These are partitioned by
table and the rest are stored separately, so finding headers, partial lines and ragged records does
not require a full scan.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    input_file_block_start,
    input_file_name,
    isnotnull,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starloom.operators.frames import alias_columns, union_all
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import scan_groups
from starloom.sources.csv_files import (
    CsvImport,
    ends_inside_quotes,
    file_outcome,
    split_fields,
    table_of_file,
)
from starloom.sources.landing import file_identity
from starloom.specs.model import SchemaSpec
from starloom.storage.files import listed_paths
from starloom.storage.scratch import Scratch

# A quote still open past this size is treated as unmatched, and its lines are parsed individually.
MAX_RECORD_BYTES = 256 * 2**20

_SPLIT_KEY = ["file_id", "split"]
_FILE_COLUMNS = ["file_id", "delivery_id", "table_name", "outcome"]
_RECORD_COLUMNS = [*_FILE_COLUMNS, "record_no", "record"]


def import_large_files(
    spark: SparkSession, folder: str, spec: SchemaSpec, scratch: Scratch
) -> CsvImport:
    """Parse the UTF-8 files under ``folder`` into entries, skipping files that match no table."""
    scan_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    files_df = listed_paths(scan_df).select(*file_identity(col("path")))
    files_df = files_df.withColumn("table_name", table_of_file(spec)).filter(
        "table_name IS NOT NULL"
    )
    quote_state_df = _track_quote_state(_lines(scan_df, spec))
    lines_df = scratch.keep(_mark_plain(quote_state_df, spec), apart_by=["plain_in"])
    is_plain = isnotnull("plain_in")
    splits_df = scratch.keep(_resolve_split_states(lines_df.filter(~is_plain)))
    files_df = lookup_join(
        files_df, _headers(lines_df.filter(~is_plain), splits_df), "file_id", "left"
    )
    files_df = scratch.keep(
        files_df.withColumns(
            {"outcome": file_outcome(col("record"), spec), "record_no": lit(0)}
        )
    )

    # Materialize the few split rows for accurate size statistics, to avoid shuffling the lines.
    loaded_files_df = files_df.filter("outcome = 'loaded'").select(
        *_FILE_COLUMNS, "header_no"
    )
    splits_df = scratch.keep(
        lookup_join(splits_df.drop("place"), loaded_files_df, "file_id")
    )
    body_df = lookup_join(lines_df, splits_df, _SPLIT_KEY).selectExpr(
        "*",
        "if(entered_open, open_if_open, open_if_closed) AS starts_open",
        "lines_before + place - header_no AS record_no",
    )
    is_partial = col("starts_open") | col("opens")
    partial_df = body_df.filter(~is_plain & is_partial).union(
        _plain_inside_quotes(body_df, splits_df)
    )
    complete_df = body_df.filter(~is_partial).withColumnRenamed("line", "record")
    records_df = (
        complete_df.filter(~is_plain)
        .select(_RECORD_COLUMNS)
        .unionByName(_reassemble_multiline_records(partial_df, scratch))
    )
    non_plain_df = split_fields(
        union_all([files_df.select(_RECORD_COLUMNS), _data_records(records_df)]), spec
    )
    plain_df = _plain_entries(complete_df.filter(is_plain), spec)
    return CsvImport(spec, plain_df.unionByName(scratch.keep(non_plain_df)))


def _data_records(records: DataFrame) -> DataFrame:
    """Return the non-empty records after each file's header."""
    records = records.select(_RECORD_COLUMNS).withColumn(
        "record", _strip_trailing_cr("record")
    )
    return records.filter("record_no > 0 AND record != ''")


def _plain_entries(records: DataFrame, spec: SchemaSpec) -> DataFrame:
    """Build entries for plain lines. Their status is constant, so filtering on it skips parsing."""
    entries_df = split_fields(
        _data_records(records.withColumn("table_name", col("plain_in"))), spec
    )
    return entries_df.withColumns({"outcome": lit("loaded"), "kind": lit("loaded")})


def _plain_inside_quotes(body_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return lines misclassified as plain because their split starts inside a quoted field."""
    (table_names,) = (
        splits_df.filter("entered_open").agg(collect_set("table_name")).first()
    )
    return body_df.filter(col("plain_in").isin(table_names)).filter(
        "entered_open AND open_if_open"
    )


def _strip_trailing_cr(column: str) -> Column:
    text = col(column)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _lines(scan_df: DataFrame, spec: SchemaSpec) -> DataFrame:
    """Return each line with flags for whether it ends inside a quoted field.

    ``opens`` assumes the line starts outside quotes; ``stays_open`` assumes it starts inside.
    """
    file_id, _, file_name = file_identity(input_file_name())
    line = col("line")
    has_quote = col("line").contains('"')
    line_columns = alias_columns(
        split=input_file_block_start(), line=make_valid_utf8("value")
    )
    return (
        scan_df.select(file_id, file_name, *line_columns)
        .withColumn("table_name", table_of_file(spec))
        .filter("table_name IS NOT NULL")
        .select(
            *_SPLIT_KEY,
            "table_name",
            "line",
            (~line.isin("", "\r")).alias("has_text"),
            (has_quote & ends_inside_quotes(line)).alias("opens"),
            (~has_quote | ends_inside_quotes(concat(lit('"'), line))).alias(
                "stays_open"
            ),
        )
    )


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's index in its split (``place``) and whether it starts inside quotes.

    The quote state is computed for both possible initial states of the split. ``at_edge`` flags
    the first non-empty line and the last line of each batch, and likewise of each split.
    """

    def compute_end_states(
        opens: np.ndarray, stays_open: np.ndarray, initial_state: bool
    ) -> np.ndarray:
        # Each line preserves, toggles or resets the state, so count toggles since the last reset.
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            (opens == stays_open) * np.arange(1, len(opens) + 1)
        )
        return (
            np.append(initial_state, opens ^ toggle_parity)[last_reset] ^ toggle_parity
        )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, offset, states = None, 0, {}
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _SPLIT_KEY])
            boundaries = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                if keys[start].tolist() != current_split:
                    current_split, offset = keys[start].tolist(), 0
                    states = {"open_if_closed": False, "open_if_open": True}
                chunk = batch[start:end].append_column(
                    "place", offset + np.arange(end - start)
                )
                flags = np.asarray(chunk["opens"]), np.asarray(chunk["stays_open"])
                for name, initial_state in states.items():
                    end_states = compute_end_states(*flags, initial_state)
                    chunk = chunk.append_column(
                        name, np.append(initial_state, end_states[:-1])
                    )
                    states[name] = end_states[-1]
                offset += end - start
                at_edge = np.zeros(end - start, bool)
                at_edge[[np.asarray(chunk["has_text"]).argmax(), -1]] = True
                yield chunk.append_column("at_edge", at_edge)

    added_ddl = (
        "place bigint, open_if_closed boolean, open_if_open boolean, at_edge boolean"
    )
    quote_state_df = lines.mapInArrow(
        annotate_batches, f"{lines.schema.toNullable().toDDL()}, {added_ddl}"
    )
    return quote_state_df.drop("has_text")


def _mark_plain(lines: DataFrame, spec: SchemaSpec) -> DataFrame:
    """Replace ``table_name`` with ``plain_in``, which is null for lines that need further checks.

    Assumes each split starts outside quotes. Lines flagged ``at_edge`` are never plain.
    """
    records_df = lines.withColumns(
        {"record": _strip_trailing_cr("line"), "record_no": lit(1)}
    )
    is_plain = expr("NOT (at_edge OR opens OR open_if_closed) AND kind = 'loaded'")
    return split_fields(records_df, spec).select(
        *lines.drop("table_name", "at_edge").columns,
        when(is_plain, col("table_name")).alias("plain_in"),
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, line offset and first non-empty line index.

    Only the first non-empty line and the last line of each split are required.
    """

    def get_final_state(state_column: str) -> Column:
        ends_open = when(col(state_column), col("stays_open")).otherwise(col("opens"))
        return max_by(ends_open, "place")

    splits_df = lines.groupBy(*_SPLIT_KEY).agg(
        *alias_columns(
            lines=F.max("place") + 1,
            opens=get_final_state("open_if_closed"),
            stays_open=get_final_state("open_if_open"),
            place=F.min(when(~col("line").isin("", "\r"), col("place"))),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_parity = col("flipped")
    last_reset = last(when(opens == stays_open, opens != toggle_parity), True).over(
        preceding_window
    )
    lines_before = zeroifnull(F.sum("lines").over(preceding_window))
    toggle_count = count_if(opens & ~stays_open).over(preceding_window)
    starts_in_quotes = coalesce(last_reset, lit(False)) != toggle_parity
    return splits_df.withColumn("flipped", toggle_count % 2 == 1).select(
        *_SPLIT_KEY,
        "place",
        *alias_columns(entered_open=starts_in_quotes, lines_before=lines_before),
    )


def _headers(lines: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return each file's first non-empty line as ``record``, with its line number."""
    first_position = F.min(struct("split", "place", "lines_before")).alias("first")
    positions_df = (
        splits_df.filter("place IS NOT NULL").groupBy("file_id").agg(first_position)
    )
    headers_df = lookup_join(
        lines, positions_df.select("file_id", "first.*"), [*_SPLIT_KEY, "place"]
    )
    header_no = col("lines_before") + col("place")
    return headers_df.select(
        "file_id",
        *alias_columns(header_no=header_no, record=_strip_trailing_cr("line")),
    )


def _reassemble_multiline_records(partial_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Concatenate the lines of each multiline record in their original order."""
    lines_df = partial_df.withColumnRenamed("line", "record").select(
        *_RECORD_COLUMNS, "starts_open"
    )
    record_starts = {"number": (~col("starts_open")).cast("long")}
    numbered_df = scan_groups(
        scratch.keep(lines_df), "file_id", ["record_no"], record_starts, scratch=scratch
    )
    record_bytes = F.sum(octet_length("record")).alias("bytes")
    sizes_df = numbered_df.groupBy("file_id", "number").agg(record_bytes)
    oversized_df = sizes_df.filter(col("bytes") > MAX_RECORD_BYTES)
    oversized_line_key = when(isnotnull("bytes"), col("record_no")).alias("apart")
    sorted_lines = sort_array(collect_list(struct("record_no", "record")))["record"]
    return (
        lookup_join(numbered_df, oversized_df, ["file_id", "number"], "left")
        .groupBy(*_FILE_COLUMNS, "number", oversized_line_key)
        .agg(
            *alias_columns(
                record_no=F.min("record_no"), record=array_join(sorted_lines, "\n")
            )
        )
        .select(_RECORD_COLUMNS)
    )
