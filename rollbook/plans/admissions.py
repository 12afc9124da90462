"""Admissions statistics: volumes, decision turnaround and distinct applicants per agency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import null_to_zero, safe_divide
from rollbook.functions.text import PLACEHOLDER, blank_to_placeholder
from rollbook.operators.columns import fill_placeholder
from rollbook.operators.profiling import SKETCH_BITS
from rollbook.plans.applications import classify, is_registered
from rollbook.plans.commission import has_agent
from rollbook.plans.reports import with_reported_agents
from rollbook.rules import DEFAULT_RULES, Rules

ALL = "ALL"


def build_enrolment_rollup(
    applications: DataFrame, agents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up counts by academic year, faculty and level; `depth` 0 is the grand total."""
    dimensions = ("application_year", "faculty", "level")
    enriched = with_reported_agents(classify(applications, rules), agents, rules=rules)
    counts = {
        "applications": F.count("*"),
        "applicants": F.count_distinct("student_id"),
        "enrolled": F.count_if(is_registered()),
        "with_agent": F.count_if(has_agent()),
        "pres_sessional": F.count_if(F.col("pres_sessional_course") == rules.flag_yes),
        "summer_school": F.count_if(F.col("summer_school") == rules.flag_yes),
        "pathway": F.count_if(F.col("pathway") == rules.pathway_label),
    }
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        fill_placeholder(enriched, dimensions)
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"), *(count.alias(name) for name, count in counts.items())
        )
        .fillna(ALL)
        .select("depth", *dimensions, *counts)
    )


def compute_decision_turnaround(
    applications: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the days from application to decision, per academic year and faculty.

    Percentiles are exact. They are computed from a histogram of day counts, whose size is bounded
    by the range of valid dates regardless of the number of applications.
    """
    group_keys = ("application_year", "faculty")
    wait_days = F.col("wait")
    row_count = F.col("count")
    histogram = (
        classify(applications, rules)
        .groupBy(
            "application_year",
            blank_to_placeholder("faculty").alias("faculty"),
            F.datediff("decision_date", "application_date").alias("wait"),
        )
        .count()
        .filter(F.col("application_year").isNotNull())
    )
    decided_count = F.sum(F.when(wait_days >= 0, row_count))
    cumulative_counts = histogram.withColumns(
        {
            "decided_so_far": decided_count.over(
                Window.partitionBy(*group_keys).orderBy(wait_days)
            ),
            "decided_in_all": decided_count.over(Window.partitionBy(*group_keys)),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("decided_so_far") * 100 >= F.col("decided_in_all") * percent
        )
        return F.min(F.when(meets_threshold, wait_days))

    return cumulative_counts.groupBy(*group_keys).agg(
        null_to_zero(F.sum(F.when(wait_days.isNull(), row_count))).alias("undecided"),
        null_to_zero(F.sum(F.when(wait_days < 0, row_count))).alias("backdated"),
        null_to_zero(decided_count).alias("decided"),
        safe_divide(
            F.sum(F.when(wait_days >= 0, wait_days * row_count)), decided_count
        ).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def build_applicant_sketches(
    applications: DataFrame, agents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return application counts and mergeable applicant HLL sketches per agency and academic year."""
    year = F.coalesce("application_year", F.lit(PLACEHOLDER)).alias("application_year")
    return (
        with_reported_agents(classify(applications, rules), agents, rules=rules)
        .filter(F.col("student_id").isNotNull())
        .groupBy("agent_code", year)
        .agg(
            F.count("*").alias("applications"),
            F.hll_sketch_agg("student_id", SKETCH_BITS).alias("applicants"),
        )
    )


def estimate_distinct_applicants(sketches: DataFrame) -> DataFrame:
    """Estimate each agency's distinct applicants, per year and overall, from the sketches alone."""
    agency_totals = sketches.groupBy("agent_code").agg(
        F.lit(ALL).alias("application_year"),
        F.sum("applications").alias("applications"),
        F.hll_union_agg("applicants").alias("applicants"),
    )
    return (
        sketches.unionByName(agency_totals)
        .withColumn("applicants_estimate", F.hll_sketch_estimate("applicants"))
        .drop("applicants")
    )
