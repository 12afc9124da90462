"""Business rules, code lists and labels for the enrolment report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

ENROLLED = "EN"

# Exact-match column values that identify each type of ledger entry used in the report.
TUITION_ENTRY = {
    "fee_type": "Tuition Fees",
    "sponsor_code": "SELF",
    "sponsor_desc": "Self",
}
REDUCTION_ENTRY = {
    "fee_type": "Tuition Fees",
    "sponsor_code": "DET",
    "sponsor_desc": "Tuition Fee Reduction",
}
DEPOSIT_ENTRY = {"fee_type": "Pre-Sessional Fee Deposit", "sponsor_code": "SELF"}
DEDUCTION_ENTRY = {
    "transaction_type": "T",
    "sponsor_code": "DET",
    "enrolment_status": ENROLLED,
}
PAYMENT_ENTRY = {"transaction_type": "P"}

DATE_RULES = ("each", "first", "best")


@dataclass(frozen=True)
class Rules:
    """Per-university report configuration."""

    # Programme codes for pre-sessional and summer school courses.
    pre_sessional_programmes: Sequence[int] = (
        4287,
        4291,
        8332,
        8383,
        8384,
        8454,
        8802,
        8809,
        8810,
        8811,
    )
    summer_school_programmes: Sequence[int] = (9541, 9544, 9546, 9547)
    flag_yes: str = "Y"
    flag_no: str = "N"

    # The `oncampus` value that identifies a pathway entrant, and the label assigned to them.
    pathway_marker: str = "Y"
    pathway_label: str = "CEG"

    level_names: Mapping[str, str] = field(
        default_factory=lambda: {"PC": "PGT", "PR": "PGR"}
    )
    first_month: int = 8

    # Report labels for the source system of an agent code.
    applications_source: str = "Banner"
    agents_source: str = "Dynamics"

    # Whether to use a null-safe join, so a null student ID matches the first null-ID agent record.
    match_missing_ids: bool = True
    # Whether all layouts populate the agent source; by default only the cohort report does.
    always_name_source: bool = False

    # Date parsing strategy: 'each' parses values independently, 'first' infers one format per
    # upload from its first value, and 'best' uses the format that best matches the upload.
    # Custom formats such as 'MM/dd/yyyy' replace the defaults.
    date_rule: str = "each"
    date_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.date_rule not in DATE_RULES:
            raise ValueError(f"the date rule must be one of {', '.join(DATE_RULES)}")


DEFAULT_RULES = Rules()
