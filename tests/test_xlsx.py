"""Test the XLSX reader with hand-written XML and the writer with round trips."""

import io
import random
import re
import tracemalloc
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from rollbook.sinks import zip_pieces
from rollbook.sinks.workbooks import (
    _compress_runs,
    export_workbooks,
    write_workbook_files,
)
from rollbook.sinks.xlsx import (
    MAX_CELL_CHARACTERS,
    compress_rows,
    render_rows,
    workbook_writer,
)
from rollbook.sources.xlsx import (
    UnreadableWorkbookError,
    open_first_sheet,
    read_first_sheet,
)
from tests.handmade_xlsx import build_workbook, workbook_from_xml
from tests.usage import workbook_memory

SHARED_STRINGS = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>reading</t></rPh></si>"


def read_cell_value(cell_xml, **options):
    rows_xml = f'<row r="1"/><row r="2">{cell_xml}<c><v>1</v></c></row>'
    return read_first_sheet(workbook_from_xml(rows_xml, SHARED_STRINGS, **options))[1][
        0
    ][0]


def write_workbook_bytes(*columns):
    rendered = render_rows(columns, pa.array(range(2, len(columns[0]) + 2)))
    stream = io.BytesIO()
    chunks = [
        compress_rows(rendered.xml[row : row + 1]) for row in range(len(rendered.xml))
    ]
    workbook_writer([f"h{index}" for index in range(len(columns))])(stream, chunks)
    return stream.getvalue(), rendered


@pytest.mark.parametrize(
    ("cell_xml", "value"),
    [
        ('<c t="s"><v>0</v></c>', "plain"),
        ('<c t="s"><v>1</v></c>', "rich "),
        ('<c t="inlineStr"><is><r><t> a</t></r><r><t>&amp;b</t></r></is></c>', " a&b"),
        ('<c t="inlineStr"><is><t>N/A</t></is></c>', None),
        ('<c t="inlineStr"><is><t>N/A </t></is></c>', "N/A "),
        ('<c t="str"><f>TRIM(" x")</f><v>x</v></c>', "x"),
        ("<c><f>6*2</f><v>12.0</v></c>", "12"),
        ("<c><f>6*2</f></c>", None),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ("<c><v>1.85E+04</v></c>", "18500"),
        ("<c><v>98765432109876543210123</v></c>", "98765432109876543210123"),
        ('<c s="4"><v>-3495.70</v></c>', "-3495.7"),
        ('<c s="5"><v>45000</v></c>', "45000"),
        ('<c s="1"><v>45139</v></c>', "2023-08-01 00:00:00"),
        ('<c s="2"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="3"><v>45138.999999</v></c>', "2023-08-01 00:00:00"),
        ('<c s="1"><v>1e12</v></c>', None),
        ('<c t="d"><v>2023-08-01T10:00:00</v></c>', "2023-08-01 10:00:00"),
    ],
)
def test_reads_cells_as_strings(cell_xml, value):
    assert read_cell_value(cell_xml) == value


def test_dates_use_workbook_epoch():
    assert (
        read_cell_value('<c s="3"><v>0.5</v></c>', from_1904=True)
        == "1904-01-01 12:00:00"
    )


def test_drops_only_trailing_empty_rows_and_cells():
    content = build_workbook(
        ["a", None, "b", ""], [], ["1", "", "", None, "NA"], [""], [None, ""]
    )
    headers = ["a", "Unnamed: 1", "b", "Unnamed: 3", "Unnamed: 4"]
    assert read_first_sheet(content) == (headers, [[], ["1", *[None] * 4]])
    assert read_first_sheet(build_workbook()) == ([], [])


def test_duplicate_headers_get_unique_suffixes():
    headers, _ = read_first_sheet(
        build_workbook(["a", "b", "a", "b", "b.1", "a", "NA"])
    )
    assert headers == ["a", "b", "a.1", "b.2", "b.1", "a.2", "NA"]


def test_corrupt_input_raises_only_unreadable_workbook_error():
    # Workbooks corrupted on purpose for the test.
    valid_bytes = build_workbook(["a"], ["1"])
    rng = random.Random(2)
    out_of_range = workbook_from_xml(
        '<row r="99999999999"><c r="A1"><v>1</v></c></row>'
    )
    for content in (
        None,
        b"",
        b"a,b\n",
        valid_bytes[:-1],
        workbook_from_xml("<row>"),
        out_of_range,
    ):
        with pytest.raises(UnreadableWorkbookError):
            read_first_sheet(content)
    for offset in range(len(valid_bytes)):
        try:
            read_first_sheet(
                valid_bytes[:offset] + rng.randbytes(1) + valid_bytes[offset + 1 :]
            )
        except UnreadableWorkbookError:
            continue


def test_text_round_trips():
    texts = [
        " a ",
        "<&>\"'",
        "a\r\nb\r",
        "\x00\x1c\ufffe",
        "_x001C_",
        "_x0041\x01",
        "é🎓",
        "=1+1",
    ]
    content, rendered = write_workbook_bytes(
        pa.array(["sliced off", None, "", *texts]).slice(1)
    )
    assert read_first_sheet(content)[1] == [[], [], *([text] for text in texts)]
    assert rendered.filled_cells.tolist() == [0, 0, *[1] * len(texts)]


def test_truncates_long_text_by_code_points():
    content, rendered = write_workbook_bytes(
        pa.array(["🎓" * MAX_CELL_CHARACTERS, "é&" * MAX_CELL_CHARACTERS])
    )
    assert [len(row[0]) for row in read_first_sheet(content)[1]] == [
        MAX_CELL_CHARACTERS
    ] * 2
    assert rendered.cut_cells.tolist() == [0, 1]


def test_numbers_and_dates_are_not_stored_as_text():
    values = {
        2**62: str(2**62),
        Decimal("-262144.01"): "-262144.01",
        True: "True",
        float("nan"): None,
        datetime(2024, 7, 31, 23, 59, 59): "2024-07-31 23:59:59",
        datetime(1900, 2, 28): "1900-02-28 00:00:00",
        datetime(1678, 1, 1, 6): "1678-01-01 06:00:00",
        date(1900, 3, 1): "1900-03-01 00:00:00",
    }
    content, _ = write_workbook_bytes(*(pa.array([value]) for value in [*values] * 4))
    assert read_first_sheet(content)[1] == [[*values.values()] * 4]
    sheet_xml = (
        zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml").decode()
    )
    assert "inlineStr" not in sheet_xml.partition('<row r="2">')[2]


def test_large_sheets_use_zip64_sizes(monkeypatch):
    monkeypatch.setattr(zip_pieces, "_ZIP64_FROM", 2_000)
    content, _ = write_workbook_bytes(pa.array(["x" * 3_000]))
    assert zipfile.ZipFile(io.BytesIO(content)).infolist()[-1].extract_version == 45
    assert read_first_sheet(content)[1] == [["x" * 3_000]]


def test_large_workbooks_use_zip64_central_directory(monkeypatch):
    monkeypatch.setattr(zip_pieces, "_ZIP64_FROM", 500)
    content, _ = write_workbook_bytes(pa.array(["x"]))
    assert b"PK\x06\x06" in content[-100:] and content[-6:-2] == b"\xff" * 4
    assert zipfile.ZipFile(io.BytesIO(content)).testzip() is None
    assert read_first_sheet(content)[1] == [["x"]]


def test_reader_memory_scales_with_non_empty_cells():
    sparse_rows_xml = "".join(
        f'<row><c r="XFD{row_no}"><v>1</v></c></row>' for row_no in range(1, 3_001)
    )
    content = workbook_from_xml(sparse_rows_xml)
    tracemalloc.start()
    try:
        assert sum(map(len, open_first_sheet(content).rows)) == 2_999 * 16_384
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("order", [(1, 2, 5), (5, 1, 2)])
def test_reparses_sheet_exceeding_buffer_limit(monkeypatch, order):
    monkeypatch.setattr("rollbook.sources.xlsx._HELD_CELLS", 1)
    content = workbook_from_xml(
        "".join(f'<row r="{row_no}"><c><v>{row_no}</v></c></row>' for row_no in order)
    )
    assert read_first_sheet(content) == (["1"], [["2"], [], [], ["5"]])


def test_writes_rows_in_order_from_unsorted_input(spark, tmp_path):
    rows = [
        (f"{name}.xlsx", row_no, row_no) for name in "ab" for row_no in range(1, 41)
    ]
    random.Random(6).shuffle(rows)
    df = spark.createDataFrame(rows, ["file", "row_no", "row_id"])
    write_workbook_files(df, str(tmp_path), {"row_id": "N"})
    for name in "ab":
        sheet = read_first_sheet((tmp_path / f"{name}.xlsx").read_bytes())
        assert sheet == (["N"], [[str(row_no)] for row_no in range(1, 41)])
        xml = (
            zipfile.ZipFile(tmp_path / f"{name}.xlsx")
            .read("xl/worksheets/sheet1.xml")
            .decode()
        )
        assert re.findall(r'<row r="(\d+)"', xml) == [
            str(row_no) for row_no in range(1, 42)
        ]


@pytest.mark.parametrize("size", [1, 36, 100])
def test_all_shards_except_last_are_full(spark, tmp_path, size):
    groups = {
        None: [-(2**63), -5, 2**40, 2**63 - 1],
        "a/b": list(range(65_500, 65_600)),
    }
    rows = [
        (group, row_id)
        for group, row_ids in groups.items()
        for row_id in reversed(row_ids)
    ]
    df = spark.createDataFrame(rows, "g string, row_id long")
    manifest = export_workbooks(
        df, str(tmp_path), "out", {"row_id": "N"}, ["g"], size
    ).collect()
    assert sum(entry.data_rows for entry in manifest) == len(rows)
    for entry in manifest:
        expected = groups[entry.g][(entry.shard - 1) * size : entry.shard * size]
        _, sheet_rows = read_first_sheet((tmp_path / entry.file).read_bytes())
        assert sheet_rows == [[str(row_id)] for row_id in expected]


def test_sparse_row_ids_do_not_inflate_file_size(spark, tmp_path):
    for step in (1, 10_000):
        df = spark.range(5_000).selectExpr(
            f"id * {step} AS row_id", "'the same text' AS a"
        )
        export_workbooks(df, str(tmp_path), str(step), {"a": "A"})
    assert (tmp_path / "10000.xlsx").stat().st_size < 1.1 * (
        tmp_path / "1.xlsx"
    ).stat().st_size


def test_writer_does_not_buffer_entire_workbook(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 4), n -> sha2(concat(id, '-', n), 512)), '') AS a"
    df = spark.range(200_000).selectExpr("id AS row_id", text_expr)
    with workbook_memory(tmp_path) as peaks:
        assert (
            export_workbooks(df, str(tmp_path), "out", {"a": "A"}).first().data_rows
            == 200_000
        )
    assert max(peaks) < 0.3 * (tmp_path / "out.xlsx").stat().st_size
    assert zipfile.ZipFile(tmp_path / "out.xlsx").testzip() is None


def test_renders_large_batch_in_chunks():
    notes = ["short"] * 5_000 + [f"{number:030000}" for number in range(300)]
    row_numbers = range(1, len(notes) + 1)
    batch = pa.record_batch(
        {
            "file": ["out.xlsx"] * len(notes),
            "row_id": row_numbers,
            "row_no": row_numbers,
            "cells": [{"note": note} for note in notes],
        }
    )
    runs = pa.Table.from_batches(_compress_runs([batch])).select(
        zip_pieces.CompressedChunk._fields
    )
    chunks = [zip_pieces.CompressedChunk(**run) for run in runs.to_pylist()]
    assert max(chunk.size for chunk in chunks) < 0.2 * batch.nbytes
    stream = io.BytesIO()
    workbook_writer(["Note"])(stream, chunks)
    assert read_first_sheet(stream.getvalue()) == (["Note"], [[note] for note in notes])
