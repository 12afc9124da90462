"""Tuition estimation for students who have not been billed yet.

The model is multiplicative: a base fee, one factor for each grouping of students, and a yearly
trend. Each factor is fitted to the median residual of the previous ones, which makes it robust to
instalments and 100x data-entry errors in the ledger.
"""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import null_to_zero
from rollbook.functions.text import name_key
from rollbook.operators.columns import cast_columns
from rollbook.operators.joins import null_safe_join
from rollbook.plans.applications import is_dated_before, get_first_applications
from rollbook.plans.fees import compute_fee_metrics, filter_priced_entries
from rollbook.schemas import CELL_TYPES
from rollbook.sinks.publish import publishing

FEATURES = (
    "program_code",
    "levl_code",
    "residence_description",
    "resd_desc",
    "entry_term",
)
GROUPINGS = {
    "residency": ["residency"],
    "level": ["residency", "study_level"],
    "programme": ["program_code"],
}
# Group size at which a group's log-scale effect is shrunk by half.
_PRIOR_STRENGTH = 1
_MAX_EXTRAPOLATION_YEARS = 3


def publish_tuition_estimates(
    applications: DataFrame, fees: DataFrame, cutoff: str, output: str
) -> DataFrame:
    """Train on billed students who first applied before `cutoff` and predict for later applicants.

    Writes the `model`, the `estimates` from that saved model, and `errors` for both the model and a
    baseline that uses only level and residence to `<output>/tuition`.
    """
    billed = compute_fee_metrics(filter_priced_entries(fees)).filter(
        F.col("tuition_fee") > 0
    )
    students = (
        cast_columns(get_first_applications(applications), CELL_TYPES)
        .join(
            billed.withColumnRenamed("tuition_fee", "known_tuition"),
            "student_id",
            "left",
        )
        .select("student_id", "known_tuition", "application_date", *FEATURES)
    )
    location = posixpath.join(output, "tuition")
    with storage.staged(students) as students, publishing(
        fees.sparkSession, location
    ) as staging_dir:
        train_df = students.filter(
            is_dated_before(cutoff) & F.col("known_tuition").isNotNull()
        )
        train_tuition_model(train_df, posixpath.join(staging_dir, "model"))
        scored = estimate_tuition(
            posixpath.join(staging_dir, "model"),
            students.filter(~is_dated_before(cutoff)),
        )
        prediction_columns = ["estimated_tuition", "baseline"]
        estimates = storage.store(
            _with_baseline(scored, train_df).select(
                "student_id", "known_tuition", *prediction_columns
            ),
            posixpath.join(staging_dir, "estimates"),
        )
        abs_error = F.abs(F.col("estimate") - F.col("known_tuition"))
        errors = (
            estimates.unpivot("known_tuition", prediction_columns, "scorer", "estimate")
            .groupBy("scorer")
            .agg(
                F.count(abs_error).alias("students"),
                _approx_median(abs_error).alias("median_absolute_error"),
            )
        )
        errors.write.parquet(posixpath.join(staging_dir, "errors"))
    return storage.read_materialized(
        estimates, posixpath.join(location, "estimates")
    ).drop("baseline")


def train_tuition_model(train_df: DataFrame, model_path: str) -> None:
    """Fit on students with a positive `known_tuition`, and save the factors under `model_path`."""
    residual = F.col("residual")
    df = _with_features(train_df).withColumn("residual", F.log("known_tuition"))
    log_base_fee = (
        _save_model_part(
            df.agg(_approx_median(residual).alias("typical")), model_path, "typical"
        )
        .first()
        .typical
    )
    df = df.withColumn("residual", residual - log_base_fee)
    for name, keys in GROUPINGS.items():
        effect = (
            _approx_median(residual) * F.count("*") / (F.count("*") + _PRIOR_STRENGTH)
        )
        effects = _save_model_part(
            df.groupBy(*keys).agg(effect.alias(name + "_effect")), model_path, name
        )
        df = null_safe_join(df, effects, keys)
        df = df.withColumn("residual", residual - F.col(name + "_effect"))
    _save_model_part(_fit_yearly_trend(df), model_path, "trend")


def estimate_tuition(model_path: str, students: DataFrame) -> DataFrame:
    """Add `estimated_tuition` using the saved model. Unseen categories have no effect."""

    def load_model_part(name: str) -> DataFrame:
        return students.sparkSession.read.parquet(posixpath.join(model_path, name))

    df = _with_features(students)
    log_estimate = F.lit(load_model_part("typical").first().typical)
    for name, keys in GROUPINGS.items():
        df = null_safe_join(df, load_model_part(name), keys)
        log_estimate += null_to_zero(name + "_effect")
    trend = load_model_part("trend").first()
    if trend.slope is not None:
        year = F.greatest(
            F.coalesce("entry_year", F.lit(trend.last_year)), F.lit(trend.first_year)
        )
        year = F.least(year, F.lit(trend.last_year + _MAX_EXTRAPOLATION_YEARS))
        log_estimate += trend.intercept + trend.slope * year
    return df.select(
        *students.columns, null_to_zero(F.exp(log_estimate)).alias("estimated_tuition")
    )


def _fit_yearly_trend(df: DataFrame) -> DataFrame:
    """Fit a linear trend to each entry year's median residual, weighted by student count.

    A mistyped outlier year would skew the slope, so weights also decay with distance from the
    median year.
    """
    dated = df.dropna(subset="entry_year")
    year_percentiles = F.percentile_approx("entry_year", [0.01, 0.5, 0.99])
    first_year, median_year, last_year = dated.agg(year_percentiles).first()[0] or (
        0,
        0,
        0,
    )
    yearly_residuals = dated.groupBy("entry_year").agg(
        _approx_median(F.col("residual")).alias("residual"),
        F.count("*").alias("students"),
    )
    year = F.col("entry_year") - median_year
    residual = F.col("residual")
    weight = F.col("students") / (1 + (year / (last_year - first_year + 1)) ** 4)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_mean(year * year) - weighted_mean(year) ** 2
    slope = F.try_divide(
        weighted_mean(year * residual) - weighted_mean(year) * weighted_mean(residual),
        variance,
    )
    return yearly_residuals.agg(
        slope.alias("slope"),
        (weighted_mean(residual) - slope * (weighted_mean(year) + median_year)).alias(
            "intercept"
        ),
        F.lit(first_year).alias("first_year"),
        F.lit(last_year).alias("last_year"),
    )


def _with_features(students: DataFrame) -> DataFrame:
    # 'Home' and 'Home fee' are equivalent, so residency can be derived from either column.
    residency = F.coalesce(name_key("residence_description"), name_key("resd_desc"))
    return students.withColumns(
        {
            "residency": F.substring_index(residency, " ", 1),
            "study_level": name_key("levl_code"),
            "entry_year": F.regexp_substr("entry_term", F.lit(r"(?<!\d)\d{4}")).cast(
                "int"
            ),
        }
    )


def _with_baseline(students: DataFrame, train_df: DataFrame) -> DataFrame:
    keys = ["levl_code", "residence_description"]
    median = _approx_median(F.col("known_tuition").cast("double"))
    global_median = train_df.agg(null_to_zero(median)).first()[0]
    group_medians = train_df.groupBy(*keys).agg(median.alias("baseline")).dropna()
    return null_safe_join(students, group_medians, keys).fillna(
        {"baseline": global_median}
    )


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _save_model_part(df: DataFrame, model_path: str, name: str) -> DataFrame:
    return storage.store(df, posixpath.join(model_path, name))
