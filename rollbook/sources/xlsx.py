"""Parse the first sheet of an XLSX file into text cells."""

import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from itertools import count, filterfalse
from string import digits
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

# Strings that represent missing values in spreadsheets.
NA_VALUES = frozenset(
    {
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(map(str, [*range(14, 23), *range(45, 48)]))
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F|FFF[EF])_")
_SMALL_PART_BYTES = 1 << 20
_HELD_CELLS = 500_000
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)

Row = list[str | None]
# A row number and its non-empty cells keyed by column number; error cells are None.
_SparseRow = tuple[int, dict[int, str | None]]


class UnreadableWorkbookError(ValueError):
    """Raised when the content is missing, truncated or not an XLSX workbook."""


class Sheet(NamedTuple):
    """A sheet's headers, its data row count and a lazy iterator over those rows."""

    headers: list[str]
    data_rows: int
    rows: Iterator[Row]


def open_first_sheet(content: bytes | None) -> Sheet:
    """Open the first listed sheet, validating it and computing its dimensions in one full pass.

    Trailing empty rows and columns are dropped; interior ones are kept. Rows are not padded past
    their last cell. The non-empty cells of a small sheet are cached during that pass; a large
    sheet is parsed a second time instead.
    """
    if not content:
        raise UnreadableWorkbookError("the file has no bytes")
    cached_rows, header, cell_count, width, height, is_ordered = [], {}, 0, 0, 0, True
    try:
        for row_no, row in _iter_non_empty_rows(content):
            header = row if row_no == 1 else header
            is_ordered &= row_no > height
            cell_count, width, height = (
                cell_count + len(row),
                max(width, *row),
                max(height, row_no),
            )
            if cell_count <= _HELD_CELLS:
                cached_rows.append((row_no, row))
    except _CORRUPT_WORKBOOK_ERRORS as exc:
        raise UnreadableWorkbookError(f"{type(exc).__name__}: {exc}") from exc
    sparse_rows = (
        cached_rows if cell_count <= _HELD_CELLS else _iter_non_empty_rows(content)
    )
    headers = _deduplicate_headers(
        [header.get(column_no) for column_no in range(1, width + 1)]
    )
    return Sheet(headers, max(height - 1, 0), _iter_data_rows(sparse_rows, is_ordered))


def read_first_sheet(content: bytes | None) -> tuple[list[str], list[Row]]:
    """Eagerly read the headers and all data rows from `open_first_sheet`."""
    sheet = open_first_sheet(content)
    return sheet.headers, list(sheet.rows)


def _iter_data_rows(
    sparse_rows: Iterable[_SparseRow], is_ordered: bool
) -> Iterator[Row]:
    prev_row_no = 1
    for row_no, cells in (
        sparse_rows if is_ordered else sorted(dict(sparse_rows).items())
    ):
        if row_no > 1:
            yield from ([] for _ in range(row_no - prev_row_no - 1))
            row: Row = [None] * max(cells)
            for column_no, text in cells.items():
                if text not in NA_VALUES:
                    row[column_no - 1] = text
            yield row
            prev_row_no = row_no


def _iter_non_empty_rows(content: bytes) -> Iterator[_SparseRow]:
    """Yield the first sheet's non-empty rows in file order."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
    attributes = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}
    read_cell = _make_cell_reader(archive, parts, workbook, namespace)
    parse_column_no = cache(_parse_column_letters)

    row_no = 0
    for element in _iter_elements(archive, parts[attributes["id"]], f"{namespace}row"):
        row_no = int(element.get("r", row_no + 1))
        row = {}
        column_no = 0
        for cell in element.findall(f"{namespace}c"):
            column_no = (
                parse_column_no(cell.get("r", "").rstrip(digits)) or column_no + 1
            )
            if (text := read_cell(cell)) != "":
                row[column_no] = text
        if row:
            if not 1 <= row_no <= MAX_SHEET_ROWS:
                raise ValueError(f"row {row_no} is outside the sheet")
            yield row_no, row


def _make_cell_reader(
    archive: zipfile.ZipFile, parts: dict[str, str], workbook: Element, namespace: str
) -> Callable[[Element], str | None]:
    """Build a cell-to-text converter from the workbook's shared strings, styles and epoch."""
    value_tag, text_tag, run_tag, inline_tag = (
        namespace + tag for tag in ("v", "t", "r", "is")
    )

    def read_rich_text(item: Element) -> str:
        runs = (item, *item.findall(run_tag))
        return _unescape("".join([run.findtext(text_tag, "") for run in runs]))

    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = list(
            map(
                read_rich_text,
                _iter_elements(archive, parts["sharedStrings"], f"{namespace}si"),
            )
        )
    date_styles = (
        _find_date_styles(archive.read(parts["styles"])) if "styles" in parts else set()
    )
    properties = workbook.findall(f"{namespace}workbookPr")
    uses_1904_epoch = any(
        entry.get("date1904") in ("1", "true") for entry in properties
    )

    def read_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            return "".join(map(read_rich_text, cell.findall(inline_tag)))
        if not value:
            return ""
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in date_styles
            return (
                _format_serial_date(float(value), uses_1904_epoch)
                if is_date
                else _format_number(value)
            )
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return None if cell_type == "e" else _unescape(value)

    return read_cell


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield elements matching `tag`. Large parts are streamed, which is slower but saves memory."""
    if archive.getinfo(part).file_size <= _SMALL_PART_BYTES:
        yield from fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _find_date_styles(styles_xml: bytes) -> set[str]:
    styles = fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for number_format in styles.findall("{*}numFmts/{*}numFmt"):
        pattern = _FORMAT_LITERAL.sub("", number_format.get("formatCode", "")).split(
            ";"
        )[0]
        is_date_format[number_format.get("numFmtId")] = bool(
            set(pattern.lower()) & set("ymdhs")
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _parse_column_letters(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    if not 0 <= number <= MAX_SHEET_COLUMNS:
        raise ValueError(f"column {letters} is outside the sheet")
    return number


def _format_number(value: str) -> str:
    if value.lstrip("+-").isdigit():
        return str(int(value))
    number = float(value)
    return str(int(number)) if number.is_integer() else repr(number)


def _format_serial_date(days: float, uses_1904_epoch: bool) -> str | None:
    if uses_1904_epoch:
        epoch = datetime(1904, 1, 1)
    else:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = datetime(1899, 12, 31 if 1 <= days < 60 else 30)
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return None


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _deduplicate_headers(cells: Row) -> list[str]:
    """Suffix duplicate headers with the lowest unused number. Non-empty headers take precedence."""
    headers = [cell or f"Unnamed: {index}" for index, cell in enumerate(cells)]
    original_names = frozenset(headers)
    indices_by_name = defaultdict(list)
    for index in sorted(range(len(cells)), key=lambda index: not cells[index]):
        indices_by_name[headers[index]].append(index)
    for name, (_, *duplicate_indices) in indices_by_name.items():
        candidates = (f"{name}.{number}" for number in count(1))
        for index, header in zip(
            duplicate_indices, filterfalse(original_names.__contains__, candidates)
        ):
            headers[index] = header
    return headers
