"""Test column expressions against exact Python results on hand-picked and generated edge cases."""

import itertools
import math
import posixpath
import random
import re
import sys
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.functions import csv_text, dates, numbers, payloads, text


def evaluate_expressions(spark, cells, *expressions):
    """Apply the expressions to each cell and return a dict mapping cells to their results."""
    df = spark.createDataFrame(pa.table({"cell": pa.array(list(cells), pa.string())}))
    rows = df.select(
        "cell", *(expr_fn(F.col("cell")) for expr_fn in expressions)
    ).collect()
    return {row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows}


def reference_parse_number(cell):
    """Return the expected (exact integer, truncated integer, monetary amount) for a cell."""
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell):
        return None, 0, None
    value = Fraction(Decimal(cell))
    fits_int64 = -(2**63) <= int(value) < 2**63
    cents = math.floor(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
    return (
        int(value) if fits_int64 and value.denominator == 1 else None,
        int(value) if fits_int64 else 0,
        Decimal(cents) / 100 if abs(cents) < 10**18 else None,
    )


NUMBER_PARSERS = (numbers.whole_number, numbers.whole_number_or_zero, numbers.money)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_exactly(spark, ansi):
    integers = [
        "",
        "0",
        "12",
        "0" * 50 + "7",
        "9" * 16,
        str(2**63 - 1),
        str(2**63),
        "1" + "0" * 45,
    ]
    fractions = ["", ".", ".0", ".5", ".005", ".995", ".0049999", "." + "0" * 45 + "1"]
    fractions.append("." + "9" * 25)
    exponents = ["", "e0", "E+1", "e-1", "e-045", "e18", "e46", "e400", "e", "e1.0"]
    cells = [
        "".join(parts)
        for parts in itertools.product("+- ", integers, fractions, exponents)
    ]
    cells += [cell.strip() for cell in cells]
    cells += [
        "12 ",
        "12\n",
        "\t12",
        "1 2",
        "1,250.00",
        "(500)",
        "£9",
        "NaN",
        "１２",
        "0x1",
        "1d",
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate_expressions(session, cells, *NUMBER_PARSERS) == {
        cell: reference_parse_number(cell) for cell in cells
    }


def test_extreme_exponents_do_not_fail_or_hang(spark):
    expected = {
        "1e999999999": (None, 0, None),
        "1e-999999999": (None, 0, 0),
        "-1e-" + "9" * 40: (None, 0, 0),
        "0e" + "9" * 40: (0, 0, 0),
        None: (None, 0, None),
    }
    assert evaluate_expressions(spark, expected, *NUMBER_PARSERS) == expected


def test_parses_mixed_date_formats_per_cell(spark):
    valid_dates = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2011-12-30T23:59:59": datetime(2011, 12, 30, 23, 59, 59),
        "30-dEc-2011": datetime(2011, 12, 30),
        "02/04/2025": datetime(2025, 4, 2),
        "1678-01-01": datetime(1678, 1, 1),
        "31/12/2261": datetime(2261, 12, 31),
    }
    invalid_dates = [
        "2023-02-29",
        "31-Apr-2024",
        "13/13/2024",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-1-1",
        "2024-01-01\n",
        "1677-12-31",
        "01-Jan-2262",
        "01-Foo-2024",
        "2024-00-10",
        "2024",
        "now",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert evaluate_expressions(spark, expected, dates.timestamp) == expected


def test_academic_years_start_in_august_or_july(spark):
    expected = {
        "2023-08-01": ("2023-24", "23-24"),
        "2023-07-31": ("2022-23", "23-24"),
        "2023-06-30": ("2022-23", "22-23"),
        "2000-01-15": ("1999-00", "99-00"),
        None: (None, None),
    }
    assert expected == evaluate_expressions(
        spark,
        expected,
        lambda cell: dates.academic_year(dates.timestamp(cell)),
        lambda cell: dates.academic_year_short(dates.timestamp(cell)),
    )


def test_validates_academic_year_labels():
    assert [dates.parse_start_year(label) for label in ("1999-00", "23-24")] == [
        1999,
        2023,
    ]
    for label in ("2023-25", "2023", "2023/24"):
        with pytest.raises(ValueError, match="not an academic year"):
            dates.parse_start_year(label)


def test_text_functions_handle_unicode_whitespace(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    rng = random.Random(1)
    alphabet = [*whitespace, *"\ufeff\u200b\x00-----aB.~É🎓_"]
    cells = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4_000)}

    def compute_expected(cell):
        is_blank = cell.strip() in ("", "--")
        name = None if is_blank else " ".join(cell.split()).lower()
        header = re.sub(r"[\s_]+", " ", cell.strip()).casefold()
        return cell.strip(), is_blank, "?" if is_blank else cell.strip(), name, header

    assert {cell: compute_expected(cell) for cell in cells} == evaluate_expressions(
        spark,
        cells,
        text.strip,
        text.is_blank,
        lambda cell: text.blank_to_placeholder(cell, "?"),
        text.name_key,
        text.header_key,
    )


def test_space_is_both_blank_and_non_empty(spark):
    expected = {
        None: (True, False),
        "": (True, False),
        " ": (True, True),
        "a": (False, True),
    }
    assert (
        evaluate_expressions(spark, expected, text.is_blank, text.is_non_empty)
        == expected
    )


def test_base64_ignores_non_alphabet_ascii_but_requires_padding(spark):
    valid = {"": b"", '"QU\r\nI="': b"AB", "Q-Q_==": b"A", "!?": b"", "QR==": b"A"}
    invalid = [None, "QQ", "QQ=", "Q===", "QQ=A", "QQ==QQ==", "QUJé", "===="]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expressions(spark, expected, payloads.payload_bytes) == expected


def test_regexes_do_not_overflow_or_hang_on_long_input(spark):
    size = 400_000
    csv_cases = {
        '"' + 'a""\n' * size: (1, 1),
        '"a",\r' * size: (1, size + 1),
        "a,b\r\n" * size: (size, 2),
    }
    assert csv_cases == evaluate_expressions(
        spark,
        csv_cases,
        lambda cell: F.size(csv_text.split_csv_records(cell)),
        lambda cell: F.size(
            csv_text.parse_csv_fields(csv_text.split_csv_records(cell)[0])
        ),
    )
    cells = [
        "0" * size + "é",
        "1e" + "0" * size + "é",
        " " * size + "é",
        "9" * size + ".5é",
    ]
    results = evaluate_expressions(
        spark, cells, *NUMBER_PARSERS, dates.timestamp, payloads.payload_bytes
    )
    assert set(results.values()) == {(None, 0, None, None, None)}


def test_file_stem_strips_only_last_extension(spark):
    names = [
        "".join(name)
        for size in range(7)
        for name in itertools.product("a./\n", repeat=size)
    ]
    expected = {name: posixpath.splitext(name)[0] for name in names}
    assert evaluate_expressions(spark, names, payloads.file_stem) == expected
