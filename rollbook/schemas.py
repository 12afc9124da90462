"""Table schemas, workbook header mappings and column type conversions."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.functions.dates import timestamp
from rollbook.functions.numbers import (
    money,
    money_or_zero,
    whole_number,
    whole_number_or_zero,
)
from rollbook.functions.text import PLACEHOLDER

TypeMap = Mapping[str, Callable[[Column], Column]]

CELL_TYPES: TypeMap = {
    "student_id": whole_number,
    "program_code": whole_number,
    "amount": money,
    "application_date": timestamp,
    "decision_date": timestamp,
}
ZERO_FILLED_IDS: TypeMap = {**CELL_TYPES, "student_id": whole_number_or_zero}
ZERO_FILLED_NUMBERS: TypeMap = {
    **ZERO_FILLED_IDS,
    "program_code": whole_number_or_zero,
    "amount": money_or_zero,
}

# Column name to sheet header mappings for the four versions of the applications export.
DIALECTS = {
    "current": {
        "student_id": "ID",
        "agency_code": "AGENCY CODE",
        "agency_name": "AGENCY NAME",
        "application_date": "APPLICATION DATE",
        "entry_term": "ENTRY TERM",
        "domicile_desc": "DOMICILE DESC",
        "residence_description": "Residence_Description",
        "levl_code": "LEVL_CODE",
        "faculty": "FACULTY NAME",
        "program_code": "PROGRAM",
        "program_description": "PROGRAM DESCRIPTION",
        "oncampus": "OnCampus",
        "decision": "LATEST DECISION",
        "decision_description": "APDC DESC2",
        "decision_date": "DECISION DATE",
        "ests_code": "ESTS CODE",
        "ests_desc": "ESTS DESC",
        "last_institution_code": "Last Institution Code",
        "resd_desc": "RESD_DESC",
    },
    "previous": {
        "student_id": "ID",
        "agency_code": "Agency Code (Banner)",
        "agency_name": "Agency Name (Banner)",
        "application_date": "APPLICATION DATE",
        "entry_term": "ENTRY TERM",
        "domicile_desc": "DOMICILE DESC",
        "residence_description": "Residence_Description",
        "levl_code": "LEVL_CODE",
        "faculty": "Faculty",
        "program_code": "PROGRAM",
        "program_description": "PROGRAM DESCRIPTION",
        "oncampus": "OnCampus",
        "decision": "Latest Decision",
        "decision_description": "Decision_Description",
        "decision_date": "DECISION DATE",
        "ests_code": "ESTS CODE",
        "ests_desc": "ESTS DESC",
        "last_institution_code": "Last Institution Code",
    },
    "cohort": {
        "student_id": "ID",
        "agency_code": "Agency Code (Banner)",
        "agency_name": "Agency Name (Banner)",
        "application_date": "Application Date",
        "entry_term": "ENTRY TERM",
        "domicile_desc": "Domicile",
        "residence_description": "Residence_Description",
        "levl_code": "Level_Code",
        "faculty": "Faculty",
        "program_code": "Program_Code",
        "program_description": "Program_Description",
        "oncampus": "OnCampus",
        "decision": "Latest Decision",
        "decision_description": "Decision_Description",
        "registration_code": "Registration_Code",
    },
    "detail": {
        "student_id": "ID",
        "agency_code": "Agency Code (Banner)",
        "agency_name": "Agency Name (Banner)",
        "application_date": "Application Date",
        "levl_code": "Level_Code",
        "faculty": "Faculty",
        "program_code": "Program Code",
        "program_description": "Program Description",
    },
}
AGENT_HEADERS = {
    "student_id": "Banner ID",
    "assisting_code": "Agent_Code_Agency_Assisting_Application",
    "assisting_name": "Agency_Assisting_Application",
    "agent_code_post_app": "Agent_Code_Post_App",
    "post_app_agent": "Post_App_Agent",
}
FEE_HEADERS = {
    "student_id": "Student ID",
    "transaction_type": "Transaction Type",
    "sponsor_code": "Sponsor Code",
    "enrolment_status": "Enrolment Status",
    "amount": "Original Transaction Value",
    "fee_type": "Fee Type(T)",
    "sponsor_desc": "Sponsor Code(T)",
    "program_code": "Programme",
    "study_level": "Study Level(T)",
}

KINDS = ("applications", "agents", "fees")
HEADERS = {
    "applications": DIALECTS["current"],
    "agents": AGENT_HEADERS,
    "fees": FEE_HEADERS,
}
CELLS = {
    "applications": (*DIALECTS["current"], "registration_code"),
    "agents": tuple(AGENT_HEADERS),
    "fees": tuple(FEE_HEADERS),
}
# Columns required to build a report.
ESSENTIAL_CELLS = {
    "applications": ("student_id",),
    "agents": ("student_id",),
    "fees": ("student_id", "amount"),
}

INTAKE_KEYS = ("uni_id", "intake_id")
TAG_COLUMNS = (*INTAKE_KEYS, "bi_log_hint", "requested_by")


class Extracts(NamedTuple):
    """Report input tables. In applications and agents, `row_id` is unique and defines file order."""

    applications: DataFrame
    agents: DataFrame
    fees: DataFrame


def header_candidates(
    kind: str, dialects: Iterable[str] = ("current",)
) -> dict[str, list[str]]:
    """Map each column of a sheet kind to its candidate headers, in the order of `dialects`."""
    header_maps = (
        [DIALECTS[name] for name in dialects]
        if kind == "applications"
        else [HEADERS[kind]]
    )
    candidates = {
        column: list(
            dict.fromkeys(
                header_map[column] for header_map in header_maps if column in header_map
            )
        )
        for column in CELLS[kind]
    }
    return {column: headers for column, headers in candidates.items() if headers}


def missing_column_defaults(
    kind: str, types: TypeMap = CELL_TYPES
) -> dict[str, str | None]:
    """Return default values for missing columns: the placeholder for text, otherwise null."""
    return {column: None if column in types else PLACEHOLDER for column in CELLS[kind]}


_NON_STRING_TYPES: Mapping[str, DataType] = {
    "row_id": LongType(),
    "request_id": LongType(),
    "workbook_id": LongType(),
    "bundle_id": LongType(),
    "file_no": IntegerType(),
    "file_bytes": BinaryType(),
    "received_at": TimestampNTZType(),
    "requested_at": TimestampNTZType(),
    "submitted_at": TimestampNTZType(),
}


def _table(*columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NON_STRING_TYPES.get(name, StringType()))
            for name in columns
        ]
    )


TABLE_SCHEMAS = {
    "applications": _table(
        "row_id", "request_id", *CELLS["applications"], "received_at"
    ),
    "agents": _table("row_id", "request_id", *CELLS["agents"], "received_at"),
    "fees": _table(*CELLS["fees"], "request_id", "received_at"),
    "report_requests": _table("request_id", *TAG_COLUMNS, "requested_at"),
    "workbooks": _table(
        "workbook_id", "request_id", "kind", "file_name", "file_bytes", "received_at"
    ),
    "bundles": _table(
        "bundle_id",
        "merge_type",
        "output_filename",
        "destination",
        "object_key",
        "submitted_at",
    ),
    "bundle_files": _table(
        "bundle_id", "file_no", "file_name", "payload", "received_at"
    ),
}
