"""Data quality checks on the extracts and report, for data the rules mask, drop or double-count."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import (
    MONEY_TOTAL,
    money,
    null_to_zero,
    safe_divide,
    whole_number,
)
from rollbook.functions.text import blank_to_null, is_blank, is_non_empty, strip
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.columns import cast_columns, get_present_columns, quoted
from rollbook.operators.joins import null_safe_join
from rollbook.operators.partitioning import group_by_high_cardinality
from rollbook.plans.agents import AGENT_COLUMNS, join_agent_records
from rollbook.plans.applications import is_registered, with_typed_id
from rollbook.plans.fees import filter_enrolled_entries
from rollbook.rules import ENROLLED
from rollbook.schemas import CELLS, CELL_TYPES, KINDS, Extracts, TypeMap


def compute_completeness(
    report: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the completeness of each of `columns`, overall or per group.

    `populated` counts the placeholder as a value; `non_blank` does not. A column missing from the
    report has `present` set to false and zero values.
    """
    present_columns = get_present_columns(report, columns)

    def build_column_stats(name: str) -> Column:
        value = (F.col(quoted(name)) if name in present_columns else F.lit(None)).cast(
            "string"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in present_columns).alias("present"),
            F.count("*").alias("total_rows"),
            F.count_if(is_non_empty(strip(value))).alias("populated"),
            F.count_if(~is_blank(value)).alias("non_blank"),
        )

    stats = report.groupBy(*group_keys).agg(
        F.array(*map(build_column_stats, columns)).alias("tallies")
    )
    return stats.select(*group_keys, F.inline("tallies")).withColumns(
        {
            f"{metric}_percent": null_to_zero(
                safe_divide(100 * F.col(metric), F.col("total_rows"))
            )
            for metric in ("populated", "non_blank")
        }
    )


def count_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named stage with its `row_count`."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)


def stage_counts(
    applications: DataFrame, student_facts: DataFrame, report: DataFrame
) -> DataFrame:
    """Count the rows after each stage of a run, from its stored `build_student_facts` output and report.

    Unlike in-flight metrics, counts of materialized rows stay exact when a stage is re-executed.
    """
    has_fees = F.col("student_id").isNotNull() & F.col("fee_rows").isNotNull()
    fact_counts = student_facts.agg(
        F.count("agent_row_id").alias("agents_deduplicated"),
        null_to_zero(F.sum("fee_rows")).alias("fees_enrolled"),
        F.count_if(has_fees).alias("fee_students"),
    ).unpivot([], None, "stage", "row_count")
    return count_rows(
        {"applications_loaded": applications, "report_rows": report}
    ).union(fact_counts)


def count_request_rows(extracts: Extracts, report: DataFrame) -> DataFrame:
    """Count each request's rows per stage, and its non-blank `report` rows per agent column."""

    def count_per_student(df: DataFrame) -> DataFrame:
        return with_typed_id(df).groupBy("request_id", "student_id").count()

    def is_non_blank(name: str) -> Column:
        present_columns = get_present_columns(report, [name, f"{name}_x", f"{name}_y"])
        return reduce(
            operator.or_,
            (~is_blank(column) for column in present_columns),
            F.lit(False),
        )

    one = F.lit(1)
    fee_metrics = {
        "fees_enrolled": F.col("count"),
        "fee_students": F.isnotnull("student_id"),
    }
    stages = (
        (extracts.applications, {"applications_loaded": one}),
        (count_per_student(extracts.agents), {"agents_deduplicated": one}),
        (count_per_student(filter_enrolled_entries(extracts.fees)), fee_metrics),
        (
            report,
            {
                "report_rows": one,
                **{f"{name}_rows": is_non_blank(name) for name in AGENT_COLUMNS},
            },
        ),
    )
    stage_metrics = (
        df.select(
            "request_id",
            *(expr.cast("bigint").alias(name) for name, expr in metrics.items()),
        )
        for df, metrics in stages
    )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stage_metrics
    )
    totals = (F.sum(name).alias(name) for name in unioned.columns[1:])
    return unioned.groupBy("request_id").agg(*totals)


def build_request_audit(validated_requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `count_request_rows` counts and percentages to each request; null unless `status` is 'ok'."""
    metrics = {name: F.col(name) for name in counts.drop("request_id").columns}
    for name in AGENT_COLUMNS:
        metrics[f"{name}_percent"] = safe_divide(
            100 * F.col(f"{name}_rows"), F.col("report_rows")
        )
    is_ok = F.col("status") == "ok"
    joined = null_safe_join(validated_requests, counts, ["request_id"])
    return joined.withColumns(
        {name: F.when(is_ok, null_to_zero(metrics[name])) for name in metrics}
    )


def quarantine_invalid_rows(
    extract: DataFrame, types: TypeMap = CELL_TYPES
) -> tuple[DataFrame, DataFrame]:
    """Split an extract into typed valid rows and raw quarantined rows with a `bad_cells` map.

    A cell is invalid if it is non-blank but cannot be cast. `bad_cells` is keyed by column name.
    """
    invalid_by_column = {
        name: types[name](F.col(name)).isNull() & ~is_blank(name)
        for name in get_present_columns(extract, types)
    }
    has_invalid_cell = reduce(operator.or_, invalid_by_column.values())
    entries = (
        F.when(is_invalid, F.create_map(F.lit(name), name)).otherwise(F.create_map())
        for name, is_invalid in invalid_by_column.items()
    )
    quarantined = extract.filter(has_invalid_cell).withColumn(
        "bad_cells", F.map_concat(*entries)
    )
    return cast_columns(extract.filter(~has_invalid_cell), types), quarantined


def count_invalid_values(quarantined_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each invalid value per table, column and request."""
    invalid_cells = (
        df.select(
            F.lit(table).alias("table_name"),
            F.explode("bad_cells").alias("column_name", "raw_value"),
            "request_id",
        )
        for table, df in quarantined_by_table.items()
    )
    return (
        reduce(DataFrame.unionByName, invalid_cells)
        .groupBy("table_name", "column_name", "request_id", "raw_value")
        .agg(F.count("*").alias("cells"))
    )


def reconcile_students(extracts: Extracts) -> DataFrame:
    """Count each student's rows in every extract and check whether enrolment and billing agree."""
    student_id = whole_number(F.col("student_id")).alias("student_id")
    is_billed = F.col("enrolment_status").eqNullSafe(ENROLLED)
    student_flags = [
        extracts.applications.select(student_id, is_registered().alias("registered")),
        extracts.agents.select(student_id, F.lit(True).alias("recorded")),
        extracts.fees.select(student_id, is_billed.alias("billed")),
    ]
    any_registered = F.count_if("registered") > 0
    any_billed = F.count_if("billed") > 0
    finding = (
        F.when(F.count("registered") == 0, "no_application")
        .when(any_registered & ~any_billed, "registered_not_billed")
        .when(any_billed & ~any_registered, "billed_not_registered")
        .otherwise("consistent")
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), student_flags)
        .filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count("registered").alias("application_rows"),
            F.count("recorded").alias("agent_rows"),
            F.count("billed").alias("fee_rows"),
            finding.alias("finding"),
        )
    )


@storage.settled
def repeated_entries(fees: DataFrame) -> DataFrame:
    """Find duplicate ledger entries within each request and the amount by which they inflate totals.

    A row with a unique hash cannot be a duplicate, so only the rest are compared on all columns.
    """
    key_columns = ["request_id", *CELLS["fees"]]
    hashed = fees.select(*key_columns, F.xxhash64(*key_columns).alias("_row_hash"))
    hash_counts = group_by_high_cardinality(
        hashed.select("_row_hash"), ["_row_hash"], fees.count()
    ).count()
    duplicate_hashes = storage.stage(
        hash_counts.filter(F.col("count") > 1).select("_row_hash")
    )
    num_duplicate_hashes = duplicate_hashes.count()
    candidates = BloomFilter.of(duplicate_hashes, num_duplicate_hashes).screen(hashed)
    surplus = money(F.col("amount")) * (F.col("copies") - 1).cast("decimal(19,0)")
    return (
        group_by_high_cardinality(candidates, key_columns, num_duplicate_hashes)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("surplus_amount", surplus.cast(MONEY_TOTAL))
    )


@storage.settled
def repeated_applications(applications: DataFrame) -> DataFrame:
    """Find applications that exactly duplicate an earlier one in the same request.

    Each adds an extra row to the report. Rows are compared by digest, so only keys are shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*CELLS["applications"])), 256))
    hashed = storage.stage(
        applications.select("row_id", "request_id", digest.alias("digest"))
    )
    originals = (
        hashed.groupBy("request_id", "digest")
        .agg(F.min("row_id").alias("original_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = null_safe_join(hashed, originals, ["request_id", "digest"], "inner")
    return duplicates.filter(F.col("row_id") > F.col("original_row_id")).drop("digest")


def find_recoverable_ids(extracts: Extracts, min_digits: int = 8) -> DataFrame:
    """Find malformed IDs, such as 'S30090138' or '30113403/1', that contain a known student ID.

    An ID is known if it appears in valid form in any of the three extracts. Values with a decimal
    point or more than one long number are skipped as ambiguous.
    """
    raw_ids = (
        extract.select(
            F.lit(kind).alias("table_name"), F.col("student_id").alias("raw_value")
        )
        for kind, extract in zip(KINDS, extracts)
    )
    raw_id_counts = (
        reduce(DataFrame.union, raw_ids)
        .groupBy("table_name", "raw_value")
        .agg(F.count("*").alias("cells"))
    )
    raw_value = F.col("raw_value")
    known_ids = raw_id_counts.select(
        whole_number(raw_value).alias("student_id")
    ).distinct()
    numbers = F.regexp_extract_all(raw_value, F.lit(rf"\d{{{min_digits},}}"), 0)
    return (
        raw_id_counts.filter(
            whole_number(raw_value).isNull() & ~raw_value.contains(".")
        )
        .withColumn(
            "student_id", F.when(F.size(numbers) == 1, numbers[0].try_cast("bigint"))
        )
        .join(known_ids, "student_id", "semi")
        .select(*raw_id_counts.columns, "student_id")
    )


def find_discarded_agent_codes(agents: DataFrame) -> DataFrame:
    """Find students whose later agent records have an agency code that differs from the first."""
    student_codes = (
        agents.groupBy(
            whole_number(F.col("student_id")).alias("student_id"),
            blank_to_null("assisting_code").alias("code"),
        )
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("records"),
        )
        .filter(F.col("student_id").isNotNull())
    )
    first_records = student_codes.groupBy("student_id").agg(
        F.min("first_row_id").alias("kept_row_id"),
        F.min_by("code", "first_row_id").alias("kept_code"),
        (F.sum("records") - 1).alias("dropped_rows"),
    )
    return (
        null_safe_join(
            student_codes.filter(F.col("code").isNotNull()),
            first_records,
            ["student_id"],
        )
        .filter(~F.col("code").eqNullSafe(F.col("kept_code")))
        .groupBy(*first_records.columns)
        .agg(
            F.count("*").alias("lost_codes"),
            F.max_by("code", "last_row_id").alias("latest_lost_code"),
        )
    )


def find_agent_conflicts(applications: DataFrame, agents: DataFrame) -> DataFrame:
    """Find applications with a suspect agent attribution, labelled with the first matching reason.

    * 'null_id_match': the agent comes from a record that matched only because both IDs are null.
    * 'blocked_fallback': a placeholder on the application prevents fallback to the record's code.
    * 'different_code': the two source systems have different agency codes.
    * 'mixed_sources': code and name come from different source systems.
    """
    has_code = is_non_empty("agency_code")
    has_name = is_non_empty("agency_name")
    conflict = (
        F.when(F.col("student_id").isNull() & ~has_code, "null_id_match")
        .when(has_code & is_blank("agency_code"), "blocked_fallback")
        .when(
            has_code & (strip("agency_code") != strip("assisting_code")),
            "different_code",
        )
        .when(is_non_empty("assisting_name") & (has_code != has_name), "mixed_sources")
    )
    return (
        join_agent_records(applications, agents)
        .filter(~is_blank("assisting_code"))
        .select(
            "row_id",
            "student_id",
            conflict.alias("conflict"),
            "agency_code",
            "assisting_code",
        )
        .filter(F.col("conflict").isNotNull())
    )
