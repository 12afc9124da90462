"""Test data for seven applications, with a manually calculated expected report."""

from tests.support import DEPOSIT, REDUCTION, make_fee_row

_APPLICATION_CELLS = (
    "student_id",
    "agency_code",
    "agency_name",
    "application_date",
    "levl_code",
    "program_code",
    "oncampus",
)
APPLICATIONS = [
    dict(zip(_APPLICATION_CELLS, values), registration_code="EN")
    for values in [
        ("1", "B1", "Alpha", "2023-08-01", "PC", "4287", "Y"),
        ("2", None, None, "2023-07-31", "PR", "9541", "N"),
        ("3", " ", None, "not a date", "UG", "1000", "y"),
        ("4", "B4", None, "2000-01-15", None, "1000", None),
        ("5", None, None, None, "UG", "1000", "N"),
        (None, None, None, "2024-07-01", "UG", "1000", "N"),
        ("1", None, None, "2024-08-01", "PC", "1000", "N"),
    ]
]
AGENTS = [
    {"student_id": student_id, "assisting_code": code, "assisting_name": name}
    for student_id, code, name in [
        ("1", "D1", "Delta"),
        ("2", "D2", "Echo"),
        ("2", "D9", "Late"),
        ("3", "D3", "Foxtrot"),
        ("4", "D4", "Golf"),
        (None, "D0", "Orphan"),
    ]
]
FEES = [
    make_fee_row("1", "20000"),
    make_fee_row("1", "18000"),
    make_fee_row("1", "-2000", REDUCTION),
    make_fee_row("1", "-500", REDUCTION),
    make_fee_row("1", "1500", DEPOSIT, program_code="4287"),
    make_fee_row("2", "1000"),
    make_fee_row("2", "-3000", REDUCTION),
    make_fee_row("3", "-700", REDUCTION),
    make_fee_row("4", "9000", enrolment_status="WD"),
    make_fee_row("4", "800", DEPOSIT, program_code="1000"),
    make_fee_row(None, "5000"),
]
TABLES = {"applications": APPLICATIONS, "agents": AGENTS, "fees": FEES}

CHECKED_COLUMNS = (
    "row_id",
    "agent_code",
    "agent_name",
    "application_year",
    "level",
    "pres_sessional_course",
    "summer_school",
    "pathway",
    "tuition_fee",
    "scholarship",
    "commissionable_amount",
    "pres_sessional_fee",
)
EXPECTED_CURRENT_REPORT = [
    # Tuition is the maximum fee, not the sum, and the scholarship is the smallest discount.
    (1, "B1", "Alpha", "2023-24", "PGT", "Y", "N", "CEG", 20000, 500, 19500, 1500),
    # The first agent record is used, July falls in the previous academic year, and the
    # commissionable amount is floored at 0.
    (2, "D2", "Echo", "2022-23", "PGR", "N", "Y", "", 1000, 3000, 0, 0),
    # A whitespace-only code prevents the fallback to the agent record's code and is then
    # replaced with the placeholder.
    (3, "--", "Foxtrot", None, "UG", "N", "N", "", 0, 700, 0, 0),
    # Agent code and name come from different source systems; withdrawn fees are excluded.
    (4, "B4", "Golf", "1999-00", None, "N", "N", "", 0, 0, 0, 0),
    (5, "--", "--", None, "UG", "N", "N", "", 0, 0, 0, 0),
    # A null student ID joins to the agent record with a null ID, but not to any fees.
    (6, "D0", "Orphan", "2023-24", "UG", "N", "N", "", 0, 0, 0, 0),
    # A second application from the same student gets the same amounts.
    (7, "D1", "Delta", "2024-25", "PGT", "N", "N", "", 20000, 500, 19500, 1500),
]
