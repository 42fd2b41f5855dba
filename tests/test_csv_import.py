"""Test CSV ingestion against Python's built-in CSV reader."""

from collections import defaultdict

import pytest

from starloom.functions.dates import DATE_ORDERS
from starloom.sources.csv_files import CsvImport, read_csv_table
from starloom.sources.landing import CSV_FILES_SCHEMA, landed_csv_files
from starloom.specs.retail import (
    DATE_COLUMNS,
    DIMENSIONS,
    FACTS,
    ORDERS,
    RETAIL,
    SHIPMENTS,
)
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.brute_force import (
    DECIMAL,
    date_of,
    dated_facts,
    parse_integer,
    key_of,
    parse_file,
)
from tests.support.datasets import csv_text
from tests.support.frames import create_dataframe


def parse_input_files(answer):
    return [parse_file(landed_file) for landed_file in answer.input("csv_files")]


def group_records_by_table(files):
    return {
        name: [
            record for file in files if file.table == name for record in file.records
        ]
        for name in RETAIL.table_names
    }


@parametrize_queries("csv_import")
def test_import_preserves_raw_values(answer):
    order_files = [
        file for file in parse_input_files(answer) if file.table == ORDERS.name
    ]
    assert row_multiset(answer.table) == row_multiset(
        (f.file_id, *record) for f in order_files for record in f.records
    )


@parametrize_queries("csv_import_report")
def test_import_report_includes_every_file(answer):
    files = parse_input_files(answer)
    assert row_multiset(answer.table) == row_multiset(
        file._replace(records=len(file.records)) for file in files
    )


@parametrize_queries("star_prepare_csv")
def test_all_deliveries_load_into_one_star_schema(answer):
    assert row_multiset(answer.table) == row_multiset(
        dated_facts(group_records_by_table(parse_input_files(answer)))
    )


def find_failing_steps(files):
    tables = group_records_by_table(files)
    has_malformed_file = any(
        f.outcome in ("empty", "bad_header") or f.short or f.long for f in files
    )
    if has_malformed_file or not {file.table for file in files} >= set(tables):
        yield "import"
    for table, column in DATE_COLUMNS:
        if any(record[1] and not date_of(record[1]) for record in tables[table.name]):
            yield column
    for index, table in enumerate(DIMENSIONS):
        dimension_keys = [
            key_of(table.key_column, record[0]) for record in tables[table.name]
        ]
        fact_keys = {
            key_of(table.key_column, record[index]) for record in tables[FACTS.name]
        }
        if None in {*dimension_keys, *fact_keys}:
            yield table.key_column
        if len(set(dimension_keys)) < len(dimension_keys):
            yield f"pk_{index + 1}"
        if not fact_keys <= set(dimension_keys):
            yield f"fk_{index + 1}"


@parametrize_queries("star_prepare_strict")
def test_each_delivery_passes_or_fails_atomically(answer):
    files_by_delivery = defaultdict(list)
    expected = []
    for file in parse_input_files(answer):
        files_by_delivery[file.delivery_id].append(file)
    for delivery_id, files in files_by_delivery.items():
        failed_step = next(find_failing_steps(files), None)
        row_counts = {
            name: 0 if failed_step else len(rows)
            for name, rows in group_records_by_table(files).items()
        }
        expected.append(
            (
                delivery_id,
                not failed_step,
                failed_step,
                row_counts.pop(FACTS.name),
                sum(row_counts.values()),
            )
        )
    assert row_multiset(answer.table) == row_multiset(expected)


@parametrize_queries("import_type_inference")
def test_type_inference_picks_first_matching_type_per_file(answer):
    type_checks = {
        "unknown": lambda value: False,
        "int": lambda value: parse_integer(value) is not None,
        "decimal": DECIMAL.fullmatch,
        "date": date_of,
        "string": lambda value: True,
    }
    values_by_group = defaultdict(list)
    for file in parse_input_files(answer):
        for index, column in enumerate(zip(*file.records)):
            values = list(filter(None, column))
            inferred_type = next(
                type_name
                for type_name, check in type_checks.items()
                if all(map(check, values))
            )
            values_by_group[
                file.table, RETAIL[file.table].column_names[index], inferred_type
            ].append(values)
    assert row_multiset(answer.table) == row_multiset(
        (
            *group,
            len(file_values),
            sum(map(len, file_values)),
            max(map(len, sum(file_values, [])), default=None),
        )
        for group, file_values in values_by_group.items()
    )


def infer_date_orders(answer):
    """Yield (file, date strings, best date order, is_ambiguous) for each file containing dates."""
    for file in parse_input_files(answer):
        date_strings = [record[1] for record in file.records if record[1]]
        if date_strings and file.table in (ORDERS.name, SHIPMENTS.name):
            dates_by_order = {
                order: [date_of(text, order) for text in date_strings]
                for order in DATE_ORDERS
            }
            failure_counts = {
                order: dates.count(None) for order, dates in dates_by_order.items()
            }
            best_order = min(DATE_ORDERS, key=failure_counts.get)
            tied_orders = [
                order
                for order in DATE_ORDERS
                if failure_counts[order] == failure_counts[best_order]
            ]
            yield file, date_strings, best_order, any(
                dates_by_order[order] != dates_by_order[best_order]
                for order in tied_orders
            )


@parametrize_queries("date_order_by_file")
def test_infers_one_date_order_per_file(answer):
    expected = []
    for file, date_strings, order, is_ambiguous in infer_date_orders(answer):
        parsed_dates = [
            date_of(text, order) for text in date_strings if date_of(text, order)
        ]
        date_range = min(parsed_dates, default=None), max(parsed_dates, default=None)
        expected.append(
            (
                file.file_id,
                len(date_strings),
                order,
                len(parsed_dates),
                is_ambiguous,
                *date_range,
            )
        )
    assert row_multiset(answer.table) == row_multiset(expected)


@parametrize_queries("csv_date_repair")
def test_misparsed_dates_are_reparsed_with_inferred_date_order(answer):
    assert row_multiset(answer.table.drop_columns("record_no")) == row_multiset(
        (file.file_id, text, order, date_of(text), date_of(text, order))
        for file, date_strings, order, is_ambiguous in infer_date_orders(answer)
        for text in date_strings
        if not is_ambiguous and date_of(text) != date_of(text, order)
    )


@parametrize_queries("stream_csv_ingest")
def test_streaming_ingest_deduplicates_resent_files(answer):
    landed_files, expected = defaultdict(list), []
    for row, file in zip(answer.input("csv_files"), parse_input_files(answer)):
        if file.table:
            landed_files[file.delivery_id, file.table].append((row["file_text"], file))
    for (delivery_id, table), received_files in landed_files.items():
        unique_files = dict(received_files).values()
        records = [record for file in unique_files for record in file.records]
        rejected_count = sum(file.outcome != "loaded" for file in unique_files)
        malformed_count = sum(file.short + file.long for file in unique_files)
        null_key_count = sum(
            None in map(key_of, RETAIL[table].required, record) for record in records
        )
        counts = (
            len(received_files),
            len(unique_files),
            rejected_count,
            len(records),
            malformed_count,
            null_key_count,
        )
        expected.append((delivery_id, table, *counts))
    assert row_multiset(answer.table) == row_multiset(expected)


def test_rejected_records_are_quarantined_with_raw_text(spark, tmp_path):
    header = ",".join(ORDERS.column_names)
    (tmp_path / "orders_dimen.1.csv").write_text(
        f'{header}\n1,2\n1,2,3,4,\n1,2,17" wide,4\n'
    )
    (tmp_path / "orders_dimen.2.csv").write_text("order_date,ord_id\n1,2\n")
    (tmp_path / "orders_dimen.3.csv").write_text("\n")
    # Synthetic binary content that does not represent text in any encoding.
    (tmp_path / "logo.png").write_bytes(b"\xff\xfe\x00\xc3")
    csv_import = CsvImport.of(landed_csv_files(spark, str(tmp_path)), RETAIL)
    assert row_multiset(
        csv_import.quarantine().select("record_no", "record", "reason")
    ) == row_multiset(
        [
            (1, "1,2", "short_record"),
            (2, "1,2,3,4,", "long_record"),
            (0, "order_date,ord_id", "bad_header"),
            (0, None, "empty"),
        ]
    )
    assert row_multiset(
        csv_import.table(ORDERS.name).select("order_priority")
    ) == row_multiset([['17" wide']])


def test_landed_file_listing_includes_empty_files(spark, tmp_path):
    contents = {
        "first one/a + %20.csv": "x",
        "first one/b +.csv": "",
        "second/b +.csv": "y",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    files_by_text = {
        row.file_text: row for row in landed_csv_files(spark, str(tmp_path)).collect()
    }
    assert [files_by_text[text].file_name for text in contents.values()] == [
        path.split("/")[1] for path in contents
    ]
    assert (
        files_by_text["x"].delivery_id
        == files_by_text[""].delivery_id
        != files_by_text["y"].delivery_id
    )


def test_large_quoted_field_is_not_truncated(spark):
    note = 'say "so",\r\n' * 200_000
    text = csv_text([ORDERS.column_names, ["Ord_1", None, None, note], ["x"] * 100_000])
    files_df = create_dataframe(
        spark, CSV_FILES_SCHEMA, [(1, 1, None, "orders_dimen.csv", text)]
    )
    assert CsvImport.of(files_df, RETAIL).table(ORDERS.name).first().order_note == note


def test_splittable_reader_preserves_values_and_rejects_mismatched_columns(
    spark, tmp_path
):
    rows = [["007", " 1-2-2024 ", None, 'a "b",\n\\c']]
    (tmp_path / "good.csv").write_text(
        csv_text([ORDERS.column_names, *rows], lineterminator="\n")
    )
    (tmp_path / "swapped.csv").write_text(csv_text([ORDERS.column_names[::-1], "1234"]))
    assert row_multiset(
        read_csv_table(spark, str(tmp_path / "good.csv"), ORDERS, True)
    ) == row_multiset(rows)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_table(spark, str(tmp_path / "swapped.csv"), ORDERS).collect()
    (tmp_path / "ragged.csv").write_text(csv_text([ORDERS.column_names, "12345"]))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_table(spark, str(tmp_path / "ragged.csv"), ORDERS).collect()
