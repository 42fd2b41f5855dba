"""Parse .xlsx bytes into rows of cells, the only step of the workbook import that needs Python."""

import posixpath
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from lzma import LZMAError
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Errors raised while reading the zip and XML of a truncated, encrypted or non-xlsx file.
_ARCHIVE_ERRORS = (BadZipFile, LZMAError, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ParseError, LookupError, ValueError)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

Entry = tuple[
    str | None, str | None, int | None, list[str | None] | None, list[int] | None
]


def workbook_entries(
    content: bytes, column_counts: Mapping[str, int]
) -> Iterator[Entry]:
    """Yield table, sheet name, row number, cells and the positions of the numeric cells.

    ``column_counts`` maps each table to its number of columns, or to 0 to list its sheets without
    reading them. Each matched sheet starts with an entry that has no row number. If the workbook
    is corrupt, parsing stops with an entry that has no table.
    """
    table_lookup = {name.lower(): name for name in column_counts}
    try:
        with ZipFile(BytesIO(content)) as archive:
            sheets, shared_strings = _read_workbook_metadata(archive)
            for name, part in sheets:
                table = (
                    table_lookup.get(name.removesuffix("$").lower())
                    if name.isascii()
                    else None
                )
                if table:
                    yield table, name, None, None, None
                if table and column_counts[table]:
                    for row in _rows(
                        archive, part, shared_strings, column_counts[table]
                    ):
                        yield table, name, *row
    except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS):
        yield None, None, None, None, None


def _read_workbook_metadata(
    archive: ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return the name and part path of each sheet, and the workbook's shared strings."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheets = []
    for sheet in fromstring(archive.read(workbook_part)).iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        sheets.append((attributes["name"], relationships[attributes["id"]][1]))
    strings_part = dict(relationships.values()).get("sharedStrings")
    return sheets, (
        [_text(item) for item in _iter_elements(archive, strings_part, "}si")]
        if strings_part
        else []
    )


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    relationships = fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _rows(
    archive: ZipFile, part: str, shared_strings: list[str], column_count: int
) -> Iterator[tuple[int, list[str | None], list[int]]]:
    """Yield rows with a value in the first ``column_count`` columns; never truncate the header."""
    row_number = 0
    for row in _iter_elements(archive, part, "}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 2**31:
            raise ValueError(f"row number {row_number}")
        values, numeric_positions, position = {}, [], -1
        for cell in row:
            address = cell.get("r")
            position = _column_position(address) if address else position + 1
            if (position < column_count or row_number == 1) and (
                value := _cell_value(cell, shared_strings)
            ):
                values[position] = value
                if cell.get("t", "n") == "n":
                    numeric_positions.append(position)
        if values:
            yield row_number, [
                values.get(n) for n in range(max(values) + 1)
            ], numeric_positions


def _cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
        if child.tag.endswith("}is"):
            return _text(child)
    return None


def _text(item: Element) -> str:
    """Extract a plain or rich text string, ignoring formatting and phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t") and child.text:
            text += _ESCAPED_CHARACTER.sub(
                lambda match: chr(int(match[1], 16)), child.text
            )
        elif child.tag.endswith("}r"):
            text += _text(child)
    return text


def _column_position(address: str) -> int:
    """Return the zero-based column index of a cell address: 0 for ``A7``, 27 for ``AB7``."""
    letters = address.rstrip("0123456789").upper()
    if not (letters.isascii() and letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"cell address {address}")
    position = 0
    for letter in letters:
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1


def _iter_elements(archive: ZipFile, part: str, tag_suffix: str) -> Iterator[Element]:
    """Stream elements matching ``tag_suffix``, clearing each to save memory on large sheets."""
    with archive.open(part) as source:
        for _, element in iterparse(source):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()
