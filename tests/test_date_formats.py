"""Test explicit and inferred date formats on sample uploads and in reports."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollbook import cli
from rollbook.functions.dates import parse_timestamp_strict
from rollbook.operators.date_formats import compare_date_rules, infer_formats
from rollbook.plans import reports
from rollbook.rules import Rules
from rollbook.schemas import KINDS
from rollbook.streaming.report import ReportStream
from tests.support import assert_same_rows, make_extracts, write_tables

# Request 1 is month-first. Request 2 is day-first, but only its unregistered row is unambiguous.
UPLOADS = [
    {"request_id": request_id, "application_date": cell, "registration_code": code}
    for request_id, cell, code in [
        (1, "09/02/2023", "EN"),
        (1, "09/30/2023", "EN"),
        (2, "02/09/2023", "EN"),
        (2, "30/09/2023", "WD"),
        (3, "2023-09-01 10:30", "EN"),
    ]
]


def test_strict_parsing_requires_exact_format_match(spark):
    cases = [
        ("MM/dd/yyyy", " 12/30/2011  ", datetime(2011, 12, 30)),
        ("MM/dd/yyyy", "02/29/2024", datetime(2024, 2, 29)),
        *(
            ("MM/dd/yyyy", cell, None)
            for cell in ("02/29/2023", "9/30/2024", "09/30/2024\n", None)
        ),
        *(
            ("MM/dd/yyyy", cell, None)
            for cell in ("01/01/1677", "01/01/2262", "٠٩/30/2024", "")
        ),
        ("yyyy-MM-dd HH:mm", "2261-12-31 23:59", datetime(2261, 12, 31, 23, 59)),
        ("yyyy-MM-dd HH:mm", "2024-09-01 24:00", None),
        ("yyyy-MM-dd HH:mm", "2024-09-01 10:30:00", None),
        (
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
            "2024-09-01T10:30:59Z",
            datetime(2024, 9, 1, 10, 30, 59),
        ),
        ("yyyy-MM-dd HH:mm:ss", "2016-12-31 23:59:60", None),
        ("d.M.yyyy H:mm", "1.9.2024 7:05", datetime(2024, 9, 1, 7, 5)),
        ("d.M.yyyy", "1x9x2024", None),
        ("MMM d, yyyy", "sEp 3, 2024", datetime(2024, 9, 3)),
        ("MMM d, yyyy", "Sop 3, 2024", None),
        ("yyyyMMdd", "20240903", datetime(2024, 9, 3)),
    ]
    parsed_cols = (
        parse_timestamp_strict(F.lit(cell).cast("string"), fmt)
        for fmt, cell, _ in cases
    )
    assert list(spark.range(1).select(*parsed_cols).first()) == [
        expected for *_, expected in cases
    ]


@pytest.mark.parametrize(
    "date_format", ["yy-MM-dd", "MM/yyyy", "dd/MM/yyyy dd", "yyyy-MM-ddTHH"]
)
def test_rejects_unsupported_format(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_timestamp_strict(F.col("cell"), date_format)


def test_first_and_best_rules_infer_expected_formats(spark):
    mdy = "MM/dd/yyyy"
    dmy = "dd/MM/yyyy"
    iso = "yyyy-MM-dd"
    march_4 = datetime(2024, 3, 4)
    april_3 = datetime(2024, 4, 3)
    april_25 = datetime(2024, 4, 25)
    cases = [
        # The first date is ambiguous. Only "best", which counts matches, uses the second date.
        ("a", "", mdy, None, dmy, None),
        ("a", "03/04/2024", mdy, march_4, dmy, april_3),
        ("a", "25/04/2024", mdy, None, dmy, april_25),
        # A space counts as the first value but matches no format. Ties go to the earlier format.
        ("b", " ", None, None, dmy, None),
        ("b", "2024-03-04", None, march_4, dmy, None),
        ("b", "25/04/2024", None, april_25, dmy, april_25),
        # Duplicate values each add to the match count.
        (None, "25/04/2024", dmy, april_25, iso, None),
        *[(None, "2024-03-04", dmy, None, iso, march_4)] * 2,
        ("d", None, None, None, None, None),
        ("d", "soon", None, None, None, None),
    ]
    rows = [(row_id, *case) for row_id, case in enumerate(cases)]
    schema = "row_id bigint, upload string, cell string"
    cells_df = spark.createDataFrame([row[:3] for row in reversed(rows)], schema)
    assert_same_rows(compare_date_rules(cells_df, "cell", ["upload"]), rows)
    inferred_df = infer_formats(
        cells_df.filter("upload = 'a'"), ["cell"], formats=[dmy, mdy]
    )
    assert inferred_df.first().cell == (dmy, dmy, 2, [2, 1])


@pytest.mark.parametrize(
    ("rules", "cohort"),
    [
        (Rules(), [3]),
        (
            Rules(date_formats=["yyyy-MM-dd HH:mm", "dd/MM/yyyy", "MM/dd/yyyy"]),
            [2, 3, 5],
        ),
        (Rules(date_rule="first"), [1, 2, 5]),
        (Rules(date_rule="best"), [1, 2, 3, 5]),
    ],
)
def test_date_rule_determines_cohort_membership(spark, rules, cohort):
    inputs = make_extracts(spark, UPLOADS)
    expected = [(row_id,) for row_id in cohort]
    assert_same_rows(
        reports.cohort_report(inputs, "2023-24", rules).select("row_id"), expected
    )
    assert_same_rows(
        reports.net_report(inputs, "23-24", rules).select("row_id"), expected
    )
    current_df = reports.current_report(inputs, rules=rules).filter(
        "application_year = '2023-24'"
    )
    assert_same_rows(current_df.filter("row_id != 4").select("row_id"), expected)


def test_cli_infers_date_format_for_single_extract(spark, tmp_path):
    write_tables(tmp_path, agents=[], fees=[])
    rows = [(1, "1", "1.2.2024"), (2, "2", "1.13.2024")]
    applications_df = spark.createDataFrame(rows, ["row_id", "ID", "APPLICATION DATE"])
    applications_df.write.parquet(f"{tmp_path}/applications.parquet")
    options = [
        *(f"--{kind}={tmp_path}/{kind}.parquet" for kind in KINDS),
        f"--output={tmp_path}",
    ]
    date_options = ["--date-rule=best", "--date-formats", "d.M.yyyy", "M.d.yyyy"]
    assert cli.main(["report", "--table-only", *options, *date_options]) == 0
    report_df = spark.read.parquet(f"{tmp_path}/final_reports/table").select(
        "application_date"
    )
    assert_same_rows(report_df, [(datetime(2024, 1, 2),), (datetime(2024, 1, 13),)])


def test_rejects_inference_on_partial_uploads_and_unknown_date_rule(spark, tmp_path):
    with pytest.raises(ValueError, match="whole uploads"):
        ReportStream(spark, str(tmp_path), rules=Rules(date_rule="best"))
    with pytest.raises(ValueError, match="date rule"):
        Rules(date_rule="most")
