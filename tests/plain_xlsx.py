"""Naive reference XLSX reader. Supports only the simple XML used in the test workbooks."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

NA_VALUES = {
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
_CELL_PATTERN = re.compile(r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', re.S)
_DATE_STYLE_PATTERN = re.compile(r's="[123]"')


def read_sheet(content):
    """Return the first listed sheet's headers and data rows, or None for non-workbook content."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        f'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    uses_1904_epoch = "date1904" in parts["xl/workbook.xml"]
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    grid = {}
    for letters, row_no, attributes, body in _CELL_PATTERN.findall(
        parts[f"xl/{target}"]
    ):
        column_no = sum(
            (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
        )
        if (text := _parse_cell_text(attributes, body, shared_strings, epoch)) != "":
            grid[int(row_no), column_no] = text
    height, width = (
        max((position[axis] for position in grid), default=0) for axis in (0, 1)
    )
    headers = deduplicate_headers(
        [grid.get((1, column + 1)) for column in range(width)]
    )
    values = {
        position: text for position, text in grid.items() if text not in NA_VALUES
    }
    rows = [
        [values.get((r, c + 1)) for c in range(width)] for r in range(2, height + 1)
    ]
    return headers, rows


def deduplicate_headers(cells):
    """Suffix duplicate headers with the lowest unused number, left to right, empty headers last."""
    headers = [cell or f"Unnamed: {index}" for index, cell in enumerate(cells)]
    seen = []
    for is_named in (True, False):
        for index, name in enumerate(headers):
            if bool(cells[index]) == is_named:
                if name in seen:
                    candidates = (
                        f"{name}.{suffix}" for suffix in range(1, len(cells) + 1)
                    )
                    headers[index] = next(
                        candidate
                        for candidate in candidates
                        if candidate not in headers
                    )
                seen.append(headers[index])
    return headers


def _parse_cell_text(attributes, body, shared_strings, epoch):
    if "inlineStr" in attributes:
        return _extract_text(body)
    value = html.unescape(re.search("<v>(.*?)</v>", body, re.S)[1])
    if 't="s"' in attributes:
        return _extract_text(shared_strings[int(value)])
    if 't="' in attributes:
        cell_type = re.search(r't="(\w+)"', attributes)[1]
        return {"str": value, "e": None, "b": "True" if value == "1" else "False"}[
            cell_type
        ]
    if _DATE_STYLE_PATTERN.search(attributes):
        return str(epoch + timedelta(seconds=round(Decimal(value) * 86_400)))
    return str(int(Decimal(value))) if Decimal(value) % 1 == 0 else str(float(value))


def _extract_text(xml):
    return html.unescape("".join(re.findall("<t[^>]*>(.*?)</t>", xml, re.S)))
