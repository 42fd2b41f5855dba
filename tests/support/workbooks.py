"""Build small .xlsx workbooks and read workbooks back with a DOM parser."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from starloom.specs.retail import RETAIL
from tests.support.brute_force import lower

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

Cell = str | int | float | None


def build_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from the raw XML of each sheet's rows and each shared string."""

    def build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{n}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships}</Relationships>'

    parts = [f"worksheets/s{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheet_list_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="r{n}"/>' for n, s in enumerate(sheets)
    )
    targets = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/strings.xml"),
    ]
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><sheets>{sheet_list_xml}</sheets></workbook>',
        )
        archive.writestr("xl/_rels/workbook.xml.rels", build_relationships_xml(targets))
        archive.writestr(
            "xl/strings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        )
        for part, rows_xml in zip(parts, sheets.values()):
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{part}", sheet_xml)
    return buffer.getvalue()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence[Cell]]], string_mode: str = "inline"
) -> bytes:
    """Build a workbook from rows, storing strings as ``inline``, ``shared`` or ``rich``."""
    shared_strings = []

    def build_cell_xml(address: str, value: Cell) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = [value[:2], value[2:]] if string_mode == "rich" else [value]
        texts = ["<t>" + escape(run, {"\r": "&#13;"}) + "</t>" for run in runs]
        string_xml = (
            "".join(f"<r>{text}</r>" for text in texts)
            if string_mode == "rich"
            else texts[0]
        )
        if string_mode == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{string_xml}</is></c>'
        shared_strings.append(string_xml)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, values: Sequence[Cell]) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(65 + n)}{row_number}", value)
            for n, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    xml_by_sheet = {
        name: "".join(build_row_xml(*r) for r in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return build_workbook_from_xml(xml_by_sheet, shared_strings)


def read_workbook(content: bytes) -> dict[str, tuple[str, str | None, dict[int, list]]]:
    """Return each table's load status, sheet name and loaded rows keyed by row number."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return dict.fromkeys(RETAIL.table_names, ("unreadable", None, {}))
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item, "t")
        for part in parts.values()
        for item in find_elements(part, "si")
    ]
    results = dict.fromkeys(RETAIL.table_names, ("missing", None, {}))
    for sheet in find_elements("workbook.xml", "sheet"):
        sheet_name = sheet.getAttribute("name")
        if (table := lower(sheet_name).removesuffix("$")) not in results:
            continue
        if results[table][0] != "missing":
            return dict.fromkeys(results, ("name_clash", None, {}))
        column_names = RETAIL[table].column_names
        grid = _parse_cells(
            find_elements(parts[sheet.getAttribute("r:id")], "c"),
            shared_strings,
            column_names,
        )
        header = {column: lower(value) for column, value in grid.pop(1, {}).items()}
        rows = {
            n: [row.get(column) for column in range(len(column_names))]
            for n, row in grid.items()
        }
        if header == dict(enumerate(column_names)):
            results[table] = (
                "loaded",
                sheet_name,
                {n: row for n, row in rows.items() if any(row)},
            )
        else:
            results[table] = "bad_header", sheet_name, {}
    return results


def _parse_cells(
    cells: list, shared_strings: list[str], column_names: list[str]
) -> dict[int, dict[int, str]]:
    grid = {}
    date_columns = [
        index for index, name in enumerate(column_names) if name.endswith("_date")
    ]
    for cell in cells:
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        column = ord(address[0]) - 65
        value = _extract_text(cell, "t") + _extract_text(cell, "v")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif value and not cell_type and column in date_columns:
            value = (date(1899, 12, 30) + timedelta(int(float(value)))).isoformat()
        if value:
            grid.setdefault(int(address[1:]), {})[column] = value
    return grid


def _extract_text(parent: minidom.Element, tag: str) -> str:
    elements = parent.getElementsByTagName(tag)
    return "".join(node.data for element in elements for node in element.childNodes)
