"""Anomaly detection that ranks student ledgers by their deviation from similar students.

The baseline for each peer group (study level and residence) is the median and the 10th and 90th
percentiles of each signal; more extreme percentiles would be driven by the anomalies themselves. A
deviation of 1 equals the distance from the median to the percentile on that side. The smaller a
group, the more its percentiles are shrunk toward the global ones.
"""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import money, null_to_zero, safe_divide
from rollbook.functions.text import name_key
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ordering import add_prefix_sum
from rollbook.plans.applications import get_first_applications
from rollbook.plans.fees import compute_fee_metrics, matches_entry
from rollbook.rules import REDUCTION_ENTRY, TUITION_ENTRY
from rollbook.sinks.publish import publishing

# Maps each signal to its minimum spread, needed because many signals are constant for most
# students. Amounts and counts are log-transformed; the others are ratios.
SIGNALS = {
    "tuition": 0.25,
    "reduction_share": 0.15,
    "positive_reduction_share": 0.05,
    "reversal_share": 0.3,
    "uncovered_reduction": 0.25,
    "uncovered_reversal": 0.25,
    "largest_other_entry": 0.5,
    "unusable_amount_share": 0.2,
    "ledger_length": 0.5,
}
# Signals scored on both tails. For all others, only high values are anomalous.
LOW_TAIL_SIGNALS = ("tuition",)
# These are errors no matter how small or common, so any positive value triggers a review.
RULE_VIOLATION_SIGNALS = ("positive_reduction_share", "uncovered_reduction")
REVIEW_THRESHOLD = 3.0
GLOBAL_PEER_GROUP = "ALL"
# Group size at which the peer baseline and the global baseline are weighted equally.
_PRIOR_STRENGTH = 50


def compute_ledger_signals(applications: DataFrame, fees: DataFrame) -> DataFrame:
    """Return `peer_group`, the commissionable amount and the `SIGNALS` for each enrolled student.

    Amounts are aggregated with max, so duplicate entries from a resent intake do not distort them.
    """
    amount = money(F.col("amount"))
    is_tuition = matches_entry(TUITION_ENTRY)
    is_reduction = matches_entry(REDUCTION_ENTRY)
    is_other = ~F.col("fee_type").eqNullSafe(TUITION_ENTRY["fee_type"])
    ledgers = compute_fee_metrics(
        fees,
        extra=[
            F.max(F.when(is_reduction, F.abs(amount))).alias("reduction"),
            F.max(F.when(is_reduction, amount)).alias("positive_reduction"),
            F.max(F.when(is_tuition, -amount)).alias("reversal"),
            F.max(F.when(is_other, F.abs(amount))).alias("other"),
            F.count_if((is_tuition | is_reduction) & amount.isNull()).alias("unusable"),
        ],
    )
    peer_group = F.concat(
        name_key("levl_code"), F.lit(" / "), name_key("residence_description")
    )
    peers = get_first_applications(applications).select(
        "student_id", peer_group.alias("peer_group")
    )

    def share_of_tuition(amount_col: str) -> Column:
        """Return the amount's ratio to tuition, or 1 for a positive amount with no tuition."""
        clipped_amount = F.greatest(amount_col, F.lit(0))
        return F.coalesce(
            safe_divide(clipped_amount, F.abs("tuition_fee")), F.signum(clipped_amount)
        )

    def uncovered_share(credit_col: str) -> Column:
        """Return the fraction of a credit that exceeds the largest tuition charge."""
        excess = F.col(credit_col) - F.greatest("tuition_fee", F.lit(0))
        return F.when(excess > 0, safe_divide(excess, F.col(credit_col))).otherwise(0)

    return ledgers.join(peers, "student_id", "left").select(
        "student_id",
        "peer_group",
        "fee_rows",
        null_to_zero("commissionable_amount").alias("commissionable_amount"),
        F.log("tuition_fee").alias("tuition"),
        share_of_tuition("reduction").alias("reduction_share"),
        share_of_tuition("positive_reduction").alias("positive_reduction_share"),
        share_of_tuition("reversal").alias("reversal_share"),
        uncovered_share("reduction").alias("uncovered_reduction"),
        uncovered_share("reversal").alias("uncovered_reversal"),
        F.log("other").alias("largest_other_entry"),
        (F.col("unusable") / F.col("fee_rows")).alias("unusable_amount_share"),
        F.log("fee_rows").alias("ledger_length"),
    )


def fit_peer_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's 10th, 50th and 90th percentiles, globally and per peer group."""
    percentiles = (
        F.percentile_approx(signal, [0.1, 0.5, 0.9], 1_000).alias(f"{signal}_norm")
        for signal in SIGNALS
    )
    groups = F.explode(F.array_compact(F.array("peer_group", F.lit(GLOBAL_PEER_GROUP))))
    return (
        signals.withColumn("peer_group", groups)
        .groupBy("peer_group")
        .agg(F.count("*").alias("peers"), *percentiles)
    )


def score_ledgers(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each student's `anomaly_score` (L2 norm of the deviations) and `main_reason`."""
    global_baseline = baselines.filter(F.col("peer_group") == GLOBAL_PEER_GROUP).first()
    peer_weight = F.col("peers") / (F.col("peers") + _PRIOR_STRENGTH)

    def smoothed_percentile(signal: str, index: int) -> Column:
        global_percentiles = global_baseline and global_baseline[f"{signal}_norm"]
        prior = F.lit(global_percentiles and global_percentiles[index]).cast("double")
        return prior + null_to_zero(
            peer_weight * (F.col(f"{signal}_norm")[index] - prior)
        )

    def deviation(signal: str, min_spread: float) -> Column:
        p10, median, p90 = (smoothed_percentile(signal, index) for index in range(3))
        distance = F.col(signal) - median
        if signal not in LOW_TAIL_SIGNALS:
            distance = F.greatest(distance, F.lit(0))
        spread = F.when(distance < 0, median - p10).otherwise(p90 - median)
        scaled = null_to_zero(F.abs(distance) / F.greatest(spread, F.lit(min_spread)))
        if signal in RULE_VIOLATION_SIGNALS:
            scaled += F.when(F.col(signal) > 0, REVIEW_THRESHOLD).otherwise(0)
        return scaled.alias(signal)

    filled_signals = signals.fillna({"peer_group": GLOBAL_PEER_GROUP})
    student_columns = ("student_id", "peer_group", "fee_rows", "commissionable_amount")
    deviations = null_safe_join(filled_signals, baselines, ["peer_group"]).select(
        *student_columns, *(deviation(*signal) for signal in SIGNALS.items())
    )
    max_deviation = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return deviations.select(
        *student_columns,
        F.round(F.sqrt(sum(F.col(name) ** 2 for name in SIGNALS)), 3).alias(
            "anomaly_score"
        ),
        max_deviation["name"].alias("main_reason"),
    )


def publish_anomaly_scores(
    applications: DataFrame, fees: DataFrame, output: str
) -> DataFrame:
    """Publish the fitted baselines (`norms`) and the `scores` to `<output>/anomalies`.

    Returns the ranked scores. `review_rank` is 1 for the most anomalous ledger; ties share a rank.
    """
    location = posixpath.join(output, "anomalies")
    with (
        storage.staged(compute_ledger_signals(applications, fees)) as signals,
        publishing(fees.sparkSession, location) as staging_dir,
    ):
        baselines = storage.store(
            fit_peer_baselines(signals), posixpath.join(staging_dir, "norms")
        )
        scores = storage.store(
            score_ledgers(signals, baselines), posixpath.join(staging_dir, "scores")
        )
    scores = storage.read_materialized(scores, posixpath.join(location, "scores"))
    # Log-transform the score so that the sort key always fits in a bigint.
    sort_key = F.round(-1e15 * F.log1p("anomaly_score")).cast("bigint")
    keyed_scores = scores.withColumn("order", sort_key)
    ranks = add_prefix_sum(
        keyed_scores.groupBy("order").count(), [], "order", "count", order_bits=64
    )
    return null_safe_join(keyed_scores, ranks, ["order"]).select(
        *scores.columns,
        (F.col("anomaly_score") >= REVIEW_THRESHOLD).alias("needs_review"),
        (F.col("preceding") + 1).alias("review_rank"),
    )
