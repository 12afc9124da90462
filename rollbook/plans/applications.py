"""Attributes derived from the application alone: academic year, level and course type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import (
    academic_start_year,
    academic_year,
    parse_start_year,
    parse_timestamp_strict,
)
from rollbook.functions.text import recode
from rollbook.operators.columns import cast_columns, get_present_columns
from rollbook.operators.date_formats import (
    UPLOAD_FORMATS,
    compare_date_rules,
    parse_date_columns,
)
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.rules import DEFAULT_RULES, ENROLLED, Rules
from rollbook.schemas import CELL_TYPES

DATE_COLUMNS = ("application_date", "decision_date")
LABEL_COLUMNS = (
    "application_year",
    "pres_sessional_course",
    "summer_school",
    "pathway",
)


def is_registered() -> Column:
    """Return whether the application resulted in enrolment. Never null."""
    return F.col("registration_code").eqNullSafe(ENROLLED)


def is_dated_before(cutoff_date: str) -> Column:
    """Whether the typed application date is before a day such as '2024-08-01'; null if undated."""
    return F.col("application_date") < F.lit(cutoff_date).cast("timestamp_ntz")


def with_typed_id(extract: DataFrame) -> DataFrame:
    """Cast `student_id`, leaving the other columns unchanged."""
    return cast_columns(extract, {"student_id": CELL_TYPES["student_id"]})


def get_first_applications(
    applications: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the first application of each student with a valid ID, casting only `student_id`."""
    with_valid_id = with_typed_id(applications).filter(F.col("student_id").isNotNull())
    return keep_first_per_key(with_valid_id, [*scope, "student_id"], "row_id")


def programme_flag(programmes: Sequence[int], rules: Rules = DEFAULT_RULES) -> Column:
    """Return `flag_yes` if the typed programme code is in `programmes`; `flag_no` if not, or if null."""
    return F.when(F.col("program_code").isin(*programmes), rules.flag_yes).otherwise(
        rules.flag_no
    )


def pathway_label(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the pathway label if `oncampus` exactly matches the pathway marker, else ''."""
    return F.when(
        F.col("oncampus") == rules.pathway_marker, rules.pathway_label
    ).otherwise("")


def parse_application_dates(
    applications: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the raw `DATE_COLUMNS` up front if the rules override the default per-cell parsing.

    Formats are inferred from all rows of each request, so call this before any filter.
    """
    raw_columns = [
        name
        for name, dtype in applications.dtypes
        if name in DATE_COLUMNS and dtype == "string"
    ]
    if raw_columns and rules.date_rule != "each":
        if applications.isStreaming:
            raise ValueError(
                "date formats are inferred from whole uploads, not from streams"
            )
        upload_keys = get_present_columns(applications, ["request_id"])
        formats = rules.date_formats or UPLOAD_FORMATS
        return parse_date_columns(
            applications, raw_columns, rules.date_rule, upload_keys, formats
        )
    if not rules.date_formats:
        return applications

    def parse_with_first_matching_format(value: Column) -> Column:
        return F.coalesce(
            *(parse_timestamp_strict(value, fmt) for fmt in rules.date_formats)
        )

    return cast_columns(
        applications, dict.fromkeys(raw_columns, parse_with_first_matching_format)
    )


def audit_upload_date_formats(
    applications: DataFrame, formats: Sequence[str] = UPLOAD_FORMATS
) -> DataFrame:
    """Report each rule's format, parse counts and mismatches, per request and date column."""
    cells = applications.unpivot(
        ["row_id", "request_id"], list(DATE_COLUMNS), "column_name", "cell"
    )
    group_keys = ["request_id", "column_name"]
    return (
        compare_date_rules(cells, "cell", group_keys, formats)
        .groupBy(*group_keys, "first_format", "best_format")
        .agg(
            F.count_if(F.col("cell") != "").alias("cells"),
            F.count("first_value").alias("read_by_first"),
            F.count("best_value").alias("read_by_best"),
            F.count_if(F.col("first_value") != F.col("best_value")).alias(
                "read_differently"
            ),
        )
    )


def classify(applications: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the raw columns, then add `LABEL_COLUMNS` and the recoded `level`."""
    return cast_columns(
        parse_application_dates(applications, rules), CELL_TYPES
    ).withColumns(
        {
            "application_year": academic_year("application_date", rules.first_month),
            "pres_sessional_course": programme_flag(
                rules.pre_sessional_programmes, rules
            ),
            "summer_school": programme_flag(rules.summer_school_programmes, rules),
            "pathway": pathway_label(rules),
            "level": recode("levl_code", rules.level_names),
        }
    )


def filter_enrolled_cohort(
    applications: DataFrame, year: str, first_month: int
) -> DataFrame:
    """Return the enrolled applications dated in an academic year, with `application_date` parsed."""
    date_type = {"application_date": CELL_TYPES["application_date"]}
    in_year = academic_start_year("application_date", first_month) == parse_start_year(
        year
    )
    return cast_columns(applications.filter(is_registered()), date_type).filter(in_year)
