"""Test Excel workbook import against a reference reader and with write/read round trips."""

from random import Random

import pytest

from starloom.operators.cleaning import cast_preserving_raw, find_cast_failures
from starloom.sources.landing import WORKBOOK_FILES_SCHEMA
from starloom.sources.workbooks import WorkbookImport
from starloom.sources.xlsx import workbook_entries
from starloom.specs.retail import ORDERS, RETAIL
from starloom.storage.scratch import Scratch
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.brute_force import dated_facts
from tests.support.frames import create_dataframe
from tests.support.workbooks import (
    build_workbook_from_xml,
    read_workbook,
    build_workbook,
)

HEADER = "".join(f'<c t="str"><v>{name}</v></c>' for name in ORDERS.column_names)


def read_input_workbooks(answer):
    files = answer.input("workbook_files")
    return {file["file_id"]: read_workbook(file["file_bytes"]) for file in files}


def import_orders(spark, *contents):
    files = [
        (file_id, None, "export.xlsx", content)
        for file_id, content in enumerate(contents)
    ]
    files_df = create_dataframe(spark, WORKBOOK_FILES_SCHEMA, files)
    return WorkbookImport.of(files_df, RETAIL, Scratch(spark), only=[ORDERS.name])


@parametrize_queries("excel_import")
def test_reads_orders_sheet_from_every_workbook(answer):
    assert row_multiset(answer.table) == row_multiset(
        (file_id, row_number, *values)
        for file_id, tables in read_input_workbooks(answer).items()
        for row_number, values in tables[ORDERS.name][2].items()
    )


@parametrize_queries("multi_table_import")
def test_reports_import_outcome_per_workbook_and_table(answer):
    assert row_multiset(answer.table) == row_multiset(
        (file_id, table, outcome, sheet, len(rows))
        for file_id, tables in read_input_workbooks(answer).items()
        for table, (outcome, sheet, rows) in tables.items()
    )


@parametrize_queries("star_prepare_excel")
def test_combines_all_workbooks_into_one_star_schema(answer):
    workbooks = read_input_workbooks(answer).values()
    raw_tables = {
        t: [row for wb in workbooks for row in wb[t][2].values()]
        for t in RETAIL.table_names
    }
    assert row_multiset(answer.table) == row_multiset(dated_facts(raw_tables))


@pytest.mark.parametrize("strings", ["inline", "shared", "rich"])
def test_text_round_trips_in_every_string_storage_format(strings):
    values = [" Ord_1 ", None, "<é & 📦>", "a\r\nb"]
    content = build_workbook({"Orders_Dimen$": [[], [], values]}, strings)
    assert list(workbook_entries(content, {ORDERS.name: 4})) == [
        (ORDERS.name, "Orders_Dimen$", None, None, None),
        (ORDERS.name, "Orders_Dimen$", 3, values, []),
    ]


def test_handles_missing_cell_references_formulas_escapes_and_phonetic_hints():
    cells = (
        '<c t="s"><v>0</v></c><c s="1"/><c><f>1+1</f><v>2</v></c><c t="b"><v>1</v></c>'
    )
    shared_strings = ["<t>a_x000D_b_x005F_x000D_</t><rPh><t>hint</t></rPh>"]
    content = build_workbook_from_xml(
        {ORDERS.name: f'<row/><row>{cells}<c r="AB2"><v>9</v></c></row>'},
        shared_strings,
    )
    _, row = workbook_entries(content, {ORDERS.name: 4})
    assert row[2:] == (2, ["a\rb_x000D_", None, "2", "1"], [2])


def test_corrupt_workbook_does_not_raise():
    rng = Random(8)
    valid_bytes = build_workbook({ORDERS.name: [ORDERS.column_names, ["Ord_1", 45000]]})
    for _ in range(5000):
        # Corrupt one byte on purpose; 12 and 14 also select other ZIP compression methods.
        corrupt_bytes = bytearray(valid_bytes)
        corrupt_bytes[rng.randrange(len(valid_bytes))] = rng.choice(
            [rng.randrange(256), 12, 14, 255]
        )
        assert list(workbook_entries(bytes(corrupt_bytes), {ORDERS.name: 4}))


def test_converts_serial_dates_only_in_date_columns(spark):
    cases = {
        45000.99: "2023-03-15",
        0: "1899-12-30",
        1e30: "day 1e+30",
        "45000": "45000",
    }
    rows = [[None, serial_date, 45000] for serial_date in cases]
    imported = import_orders(
        spark, build_workbook({ORDERS.name: [ORDERS.column_names, *rows]})
    )
    actual_df = imported.table(ORDERS.name).select("order_date", "order_priority")
    assert row_multiset(actual_df) == row_multiset(
        (text, "45000") for text in cases.values()
    )


def test_out_of_range_serial_date_is_reported_as_cast_failure(spark):
    sheet = [ORDERS.column_names, ["Ord_1", 20240229]]
    raw_df = import_orders(spark, build_workbook({ORDERS.name: sheet})).table(
        ORDERS.name
    )
    failures_df = find_cast_failures(cast_preserving_raw(raw_df, ORDERS), ORDERS)
    assert row_multiset(failures_df) == row_multiset(
        [(1, "order_date", "day 20240229", "unreadable_date")]
    )


def test_corruption_at_end_of_sheet_rejects_all_rows(spark):
    rows_xml = f"<row>{HEADER}</row>" + "<row><c><v>1</v></c></row>" * 3000
    # The non-empty suffixes are deliberately corrupt: malformed XML and a missing shared string.
    suffixes = ["", "<row><c></row>", '<row><c t="s"><v>5</v></c></row>']
    imported = import_orders(
        spark,
        *[
            build_workbook_from_xml({ORDERS.name: rows_xml + suffix})
            for suffix in suffixes
        ],
    )
    assert row_multiset(imported.table(ORDERS.name).select("file_id")) == {(0,): 3000}
    assert row_multiset(imported.refused().select("outcome")) == {("unreadable",): 2}
