"""Render the XML of a single-sheet XLSX workbook from Arrow arrays."""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.sinks.zip_pieces import (
    ChunkMetadata,
    CompressedChunk,
    compress,
    write_zip,
)

MAX_CELL_CHARACTERS = 32_767
TEXT_TYPES = (pa.string(), pa.large_string())

# Static workbook parts (ECMA-376). Cell style 1 is the datetime format.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_RELATIONSHIPS_TEMPLATE = f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{{}}</Relationships>'
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types"><Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
        "</styleSheet>"
    ),
}

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Invalid XML characters are encoded as _xHHHH_, so literal text in that format is escaped too.
_INVALID_XML_CHARS = "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_NEEDS_ESCAPE = re.compile(f"{_INVALID_XML_CHARS}|_(?=x[0-9A-Fa-f]{{4}})")
_UNIX_EPOCH_SERIAL = 25_569


class RenderedRows(NamedTuple):
    """Per-row XML, with per-row counts of non-empty and truncated cells."""

    xml: pa.Array
    filled_cells: np.ndarray
    cut_cells: np.ndarray


def render_rows(columns: Sequence[pa.Array], row_numbers: pa.Array) -> RenderedRows:
    """Render rows as worksheet XML at the given row numbers.

    Nulls and empty strings produce no cell. Text is truncated to `MAX_CELL_CHARACTERS`.
    """
    row_refs = row_numbers.cast(pa.string())
    filled_counts, truncated_counts = np.zeros((2, len(row_refs)), np.int64)
    cells = []
    for index, values in enumerate(columns):
        if values.type in TEXT_TYPES:
            # Report columns have low cardinality, so only distinct values are measured and escaped.
            encoded = values.cast(pa.string()).fill_null("").dictionary_encode()
            is_truncated = (
                pc.utf8_length(encoded.dictionary).to_numpy() > MAX_CELL_CHARACTERS
            )
            truncated_counts += is_truncated[encoded.indices.to_numpy()]
            body = _render_text_cells(encoded.dictionary).take(encoded.indices)
        else:
            body = _render_value_cells(values)
        cell = _concat(f'<c r="{_column_letters(index + 1)}', row_refs, body)
        filled_counts += cell.is_valid().to_numpy(zero_copy_only=False)
        cells.append(cell)
    xml = _concat('<row r="', row_refs, '">', *cells, "</row>", null_handling="replace")
    return RenderedRows(xml, filled_counts, truncated_counts)


def compress_rows(xml: pa.Array) -> CompressedChunk:
    """Concatenate consecutive rendered rows and compress them into one worksheet chunk."""
    row_list = pa.ListArray.from_arrays([0, len(xml)], xml)
    return compress(pc.binary_join(row_list, "")[0].as_buffer())


def workbook_writer(headers: Sequence[str]) -> Callable[..., None]:
    """Return a function that writes a workbook with a header row followed by the given row chunks.

    As in `write_zip`, chunks may be `ChunkMetadata`, with their bytes supplied through `packed`.
    """
    header_row = render_rows(
        [pa.array([header]) for header in headers], pa.array([1])
    ).xml[0]
    sheet_start = f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{header_row}'
    header_chunk = compress(sheet_start.encode())
    footer_chunk = compress(b"</sheetData></worksheet>")
    static_parts = {
        name: [compress((_XML_DECLARATION + xml).encode())]
        for name, xml in _STATIC_PARTS.items()
    }

    def write_workbook(
        stream: BinaryIO,
        row_chunks: Sequence[CompressedChunk | ChunkMetadata],
        packed: Iterable[bytes] = (),
    ) -> None:
        write_zip(
            stream,
            {**static_parts, _SHEET_PART: [header_chunk, *row_chunks, footer_chunk]},
            packed,
        )

    return write_workbook


def _render_text_cells(texts: pa.Array) -> pa.Array:
    """Render the XML that follows the cell reference for each string."""
    texts = pc.utf8_slice_codeunits(texts, 0, MAX_CELL_CHARACTERS)
    if pc.any(pc.match_substring_regex(texts, f"{_INVALID_XML_CHARS}|_x")).as_py():
        escaped = (
            _NEEDS_ESCAPE.sub(_escape_character, text) for text in texts.to_pylist()
        )
        texts = pa.array(escaped, pa.string())
    is_padded = pc.not_equal(texts, pc.ascii_trim_whitespace(texts))
    for character, entity in _XML_ENTITIES.items():
        texts = pc.replace_substring(texts, character, entity)
    has_text = pc.not_equal(texts, "")
    tag = pc.case_when(
        pc.make_struct(is_padded, has_text), '<t xml:space="preserve">', "<t>"
    )
    return _concat('" t="inlineStr"><is>', tag, texts, "</t></is></c>")


def _render_value_cells(values: pa.Array) -> pa.Array:
    """Render the XML that follows the cell reference for each number, date or boolean."""
    prefix = '"><v>'
    if pa.types.is_timestamp(values.type) or pa.types.is_date(values.type):
        prefix = '" s="1"><v>'
        values = _to_excel_serials(values)
    elif pa.types.is_boolean(values.type):
        prefix = '" t="b"><v>'
        values = values.cast(pa.int8())
    elif pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_finite(values), values, None)
    return _concat(prefix, values.cast(pa.string()), "</v></c>")


def _to_excel_serials(timestamps: pa.Array) -> pa.Array:
    microseconds = (
        timestamps.cast(pa.timestamp("us"))
        .cast(pa.int64())
        .cast(pa.float64(), safe=False)
    )
    days = pc.add(pc.divide(microseconds, 86_400e6), _UNIX_EPOCH_SERIAL)
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as serial 60.
    before_leap_day = pc.and_(pc.greater_equal(days, 2), pc.less(days, 61))
    return pc.if_else(before_leap_day, pc.subtract(days, 1), days)


def _escape_character(match: re.Match) -> str:
    return f"_x{ord(match[0]):04X}_"


def _column_letters(column_number: int) -> str:
    quotient, remainder = divmod(column_number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _concat(*parts: pa.Array | str, null_handling: str = "emit_null") -> pa.Array:
    return pc.binary_join_element_wise(*parts, "", null_handling=null_handling)
