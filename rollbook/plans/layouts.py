"""Report layouts: the columns each requires from uploaded workbooks, and its export headers."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.text import string_array_literal
from rollbook.operators.columns import rename_columns
from rollbook.operators.ordering import add_row_number
from rollbook.plans import reports
from rollbook.plans.headers import infer_dialect
from rollbook.plans.intakes import REQUEST_SCOPE
from rollbook.plans.uploads import validate_upload_requests
from rollbook.rules import ENROLLED, Rules
from rollbook.schemas import (
    AGENT_HEADERS,
    CELLS,
    DIALECTS,
    KINDS,
    Extracts,
    header_candidates,
)

COHORT_YEAR = "2023-24"
# Headers of the derived columns in the layouts that keep the extracts' original headers.
DERIVED_HEADERS = {
    "agent_code": "Agent Code",
    "agent_source": "Agent Source",
    "agent_name": "Agent Name",
    "student_id": "Student ID",
    "application_year": "Application_Year",
    "pres_sessional_course": "PresessionalCourse",
    "summer_school": "Summer_School",
    "pathway": "Pathway",
    "tuition_fee": "Tuition_Fees",
    "scholarship": "Scholarship_Discount",
    "commissionable_amount": "Commissionable_Amount",
    "pres_sessional_fee": "Presessional_Fee",
    "tuition_fees": "Tuition_Fees",
    "fees_deductions": "Fees_Deductions",
    "net_amount": "Net_Amount",
}
# The three columns that the 'mapped' layout renames, and the four that keep their source header.
MAPPED_NAMES = {
    name: reports.OUTPUT_COLUMN_NAMES[name]
    for name in ("student_id", "residence_description", "oncampus")
}
_UNMAPPED_COLUMNS = (
    "application_date",
    "domicile_desc",
    "program_code",
    "program_description",
)


@dataclass(frozen=True)
class ReportLayout:
    """A report builder with its input requirements and export headers.

    `report` builds each request's rows, numbered by `row_id`, from extracts in one of `dialects`.
    A request fails if any sheet lacks a `required` column, or if the agents sheet lacks the
    fallback that `falls_back_on` lists for a column present in the applications sheet. Other
    missing columns are handled by `sheets_to_extracts` according to `stand_ins`. Columns are
    exported with their entry in `headers`, defaulting to the upper-cased column name.
    """

    report: Callable[[Extracts, Rules], DataFrame]
    dialects: Sequence[str]
    headers: Mapping[str, str] = field(default_factory=dict)
    required: Mapping[str, Sequence[str]] = field(default_factory=dict)
    falls_back_on: Mapping[str, str] = field(default_factory=dict)
    stand_ins: Mapping[str, str] | None = None
    header_map: Mapping[str, str] = field(default_factory=dict)

    def missing_headers(self) -> Column:
        """Return a request's first sheet `kind` with missing `headers` as a struct, or null."""

        def has_column(kind: str, column: str) -> Column:
            candidates = string_array_literal(
                header_candidates(kind, self.dialects)[column]
            )
            return F.arrays_overlap(f"{kind}_headers", candidates)

        def find_missing(kind: str) -> Column:
            is_required = {
                column: F.lit(True) for column in self.required.get(kind, ())
            }
            if kind == "agents":
                for application_column, column in self.falls_back_on.items():
                    is_required[column] = has_column("applications", application_column)
            candidates = header_candidates(kind, self.dialects)
            missing = (
                F.when(
                    is_required[column] & ~has_column(kind, column),
                    candidates[column][0],
                )
                for column in is_required
            )
            headers = F.array_compact(F.array(*missing).cast("array<string>")).alias(
                "headers"
            )
            return F.when(
                F.size(headers) > 0, F.struct(F.lit(kind).alias("kind"), headers)
            )

        return F.coalesce(*map(find_missing, KINDS))


def resolve_export_headers(
    columns: Sequence[str], headers: Mapping[str, str], header_map: Mapping[str, str]
) -> dict[str, str]:
    """Map each column to its entry in `headers` or its upper-cased name, then apply `header_map`."""
    default_headers = {name: headers.get(name, name.upper()) for name in columns}
    export_headers = {
        name: header_map.get(header, header) for name, header in default_headers.items()
    }
    header_counts = Counter(export_headers.values())
    if duplicates := [
        header for header in header_map.values() if header_counts[header] > 1
    ]:
        raise ValueError(f"several columns would be called {duplicates[0]!r}")
    return export_headers


def assign_layouts(sheets: DataFrame, layouts: Mapping[str, ReportLayout]) -> DataFrame:
    """Run `validate_upload_requests` and add each request's `layout` and `missing_headers`.

    Missing headers fail the request. If there are several layouts, a request gets the one whose
    name matches the dialect of its applications sheet.
    """
    header_aggs = (
        F.max(F.when(F.col("kind") == kind, F.col("headers"))).alias(f"{kind}_headers")
        for kind in KINDS
    )
    layout_name = (
        infer_dialect(F.col("applications_headers"))
        if len(layouts) > 1
        else F.lit(*layouts)
    )
    header_errors = (
        F.when(F.col("layout") == name, layouts[name].missing_headers())
        for name in layouts
    )
    status = F.when(F.isnull("fault"), F.col("status")).otherwise("missing_column")
    return (
        validate_upload_requests(sheets, *header_aggs)
        .withColumn("layout", F.when(F.col("status") == "ok", layout_name))
        .withColumn("fault", F.coalesce(*header_errors))
        .select(
            "request_id",
            "layout",
            status.alias("status"),
            F.coalesce("failed_kind", "fault.kind").alias("failed_kind"),
            F.col("fault.headers").alias("missing_headers"),
        )
    )


def _get_dialect_headers(dialect: str) -> dict[str, str]:
    return DIALECTS[dialect] | AGENT_HEADERS | DERIVED_HEADERS


def _scope_to_request(
    report_fn: Callable[..., DataFrame],
) -> Callable[[Extracts, Rules], DataFrame]:
    return lambda extracts, rules: report_fn(extracts, rules=rules, scope=REQUEST_SCOPE)


def _build_cohort_lines(extracts: Extracts, rules: Rules) -> DataFrame:
    rows = storage.stage(
        reports.cohort_report(extracts, COHORT_YEAR, rules, REQUEST_SCOPE)
    )
    numbered = add_row_number(rows, REQUEST_SCOPE, "row_id", "line")
    return numbered.withColumn("row_id", F.col("line")).drop("line")


def _make_library_layout(
    renames: Mapping[str, str], source_header_columns: Sequence[str]
) -> ReportLayout:
    return replace(
        _LIBRARY_LAYOUT,
        report=lambda extracts, rules: rename_columns(
            _LIBRARY_LAYOUT.report(extracts, rules), renames
        ),
        headers={
            column: DIALECTS["previous"][column] for column in source_header_columns
        },
    )


_LIBRARY_LAYOUT = ReportLayout(
    _scope_to_request(reports.library_report),
    ["previous"],
    _get_dialect_headers("previous"),
    required={
        "applications": (
            "application_date",
            "decision_date",
            "domicile_desc",
            "levl_code",
            "oncampus",
        ),
        "fees": ("fee_type", "sponsor_code", "sponsor_desc", "program_code"),
    },
    falls_back_on={"agency_code": "assisting_code"},
    stand_ins={"enrolment_status": ENROLLED},
)
LAYOUTS = {
    "current": ReportLayout(_scope_to_request(reports.current_report), ["current"]),
    "previous": ReportLayout(_scope_to_request(reports.previous_report), ["previous"]),
    "cohort": ReportLayout(
        _build_cohort_lines,
        ["cohort"],
        _get_dialect_headers("cohort") | {"level": DIALECTS["cohort"]["levl_code"]},
        required={**CELLS, "applications": tuple(DIALECTS["cohort"])},
    ),
    "detail": ReportLayout(
        lambda extracts, rules: reports.build_ordered_detail_report(
            extracts, REQUEST_SCOPE
        ),
        ["detail"],
        required={"fees": ("enrolment_status",)},
        stand_ins={},
    ),
    "library": _LIBRARY_LAYOUT,
    "renamed": _make_library_layout(reports.OUTPUT_COLUMN_NAMES, ["application_date"]),
    "mapped": _make_library_layout(MAPPED_NAMES, _UNMAPPED_COLUMNS),
}
LAYOUTS_BY_DIALECT = {dialect: LAYOUTS[dialect] for dialect in DIALECTS}
