"""Net out reversals in the fee ledger against their matching charges.

The report uses a student's largest tuition entry, so a reversed charge still earns commission.
Among rows with the same `ACCOUNT_KEYS`, positive and negative amounts of equal magnitude cancel
one-to-one until no pairs remain. Only enrolled entries with a valid id are eligible, and duplicate
rows count individually. Netting preserves each account's total and is idempotent.

Reversals are rare, so candidates are found by a short hash and the remaining rows are never
shuffled. An aggregation then counts the pairs exactly. Only entries with at least one pair are
sorted, using range partitioning that spreads even heavily duplicated rows over many tasks.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import (
    MONEY,
    money,
    money_or_zero,
    sum_money,
    null_to_zero,
    whole_number,
)
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.columns import get_present_columns, quoted
from rollbook.operators.joins import broadcast_if_small, null_safe_join
from rollbook.operators.ordering import add_sorted_prefix_sum
from rollbook.operators.partitioning import group_by_high_cardinality
from rollbook.plans.applications import with_typed_id
from rollbook.plans.commission import attribute_students_to_agents
from rollbook.plans.fees import (
    clamped_commission,
    filter_enrolled_entries,
    compute_fee_metrics,
    aggregate_max_fees,
    filter_priced_entries,
)
from rollbook.rules import DEFAULT_RULES, ENROLLED, Rules
from rollbook.schemas import CELL_TYPES, Extracts

# A key column that is missing from the ledger is treated as constant across all rows.
ACCOUNT_KEYS = (
    "request_id",
    "student_id",
    "fee_type",
    "sponsor_code",
    "sponsor_desc",
    "program_code",
)


class NettedLedger(NamedTuple):
    """A ledger split into two disjoint DataFrames, with every row preserved unchanged."""

    standing: DataFrame
    cancelled: DataFrame


def net_out_reversals(
    fees: DataFrame, materialize: storage.Materializer = storage.stage
) -> NettedLedger:
    """Split the ledger into standing and cancelled rows, cancelling the earliest received first."""
    amount = money(F.col("amount"))
    columns = [*map(quoted, fees.columns)]
    candidates, non_candidates = _split_reversal_candidates(fees, materialize)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*_reversal_match_keys(fees))), 256))
    entries = candidates.filter(_is_reversible())
    entries = entries.withColumns({"_entry": digest, "_is_charge": amount > 0})
    n_pairs = F.least(F.count_if("_is_charge"), F.count_if(~F.col("_is_charge"))).alias(
        "_pairs"
    )
    pair_counts = materialize(
        entries.groupBy("_entry").agg(n_pairs).filter(F.col("_pairs") > 0)
    )
    pair_counts = broadcast_if_small(pair_counts)

    matched = null_safe_join(entries, pair_counts, ["_entry"], "inner")
    matched = materialize(matched.withColumn("_tie", F.xxhash64(*columns)))
    sort_keys = [*get_present_columns(fees, ["received_at"]), "_tie"]
    ranked = materialize(
        add_sorted_prefix_sum(
            matched, ["_entry", "_is_charge"], sort_keys, F.lit(1), materialize
        )
    )
    is_cancelled = F.col("preceding") < F.col("_pairs")
    unmatched = null_safe_join(entries, pair_counts, ["_entry"], "anti")
    standing_dfs = (
        non_candidates,
        candidates.filter(~_is_reversible()),
        unmatched,
        ranked.filter(~is_cancelled),
    )
    return NettedLedger(
        reduce(DataFrame.union, (df.select(*columns) for df in standing_dfs)),
        ranked.filter(is_cancelled).select(*columns),
    )


def compute_overstated_commission(ledger: NettedLedger) -> DataFrame:
    """Return the overstated commission for each request and student with cancelled `pairs`.

    `reversed_total` is the sum of the cancelled charges. `reported_amount` is the clamped
    commissionable amount over all entries, `standing_amount` is the same amount excluding the
    cancelled pairs, and `overstated_amount` is the difference.
    """
    scope = get_present_columns(ledger.cancelled, ["request_id"])
    student_keys = [*scope, "student_id"]
    amount = money(F.col("amount"))
    charges = with_typed_id(ledger.cancelled).filter(amount > 0)
    aggregates = F.count("*").alias("pairs"), sum_money(amount).alias("reversed_total")
    result = charges.groupBy(*student_keys).agg(*aggregates)

    affected_filter = BloomFilter.of(charges.select(*student_keys))
    standing = affected_filter.screen(with_typed_id(ledger.standing))
    all_entries = standing.union(with_typed_id(ledger.cancelled))
    commission = clamped_commission(F.col("peak_tuition"), F.col("peak_reduction"))
    for name, entries in {
        "reported_amount": all_entries,
        "standing_amount": standing,
    }.items():
        max_fees = aggregate_max_fees(filter_priced_entries(entries), scope=scope)
        result = result.join(
            max_fees.select(*student_keys, commission.alias(name)), student_keys, "left"
        )
        result = result.withColumn(name, null_to_zero(name).cast(MONEY))
    return result.withColumn(
        "overstated_amount", result.reported_amount - result.standing_amount
    )


def compute_commission_after_reversals(
    extracts: Extracts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each agency's `reported_total` from its statement and `standing_total` after netting.

    `students_affected` counts the agency's `students` whose reported and standing amounts differ.
    """
    reported = F.col("commissionable_amount")
    standing = null_to_zero("standing_amount")
    with storage.workspace(extracts.fees.sparkSession) as materialize:
        ledger = net_out_reversals(
            filter_priced_entries(filter_enrolled_entries(extracts.fees)), materialize
        ).standing
        amounts = compute_fee_metrics(ledger, rules=rules)
        amounts = amounts.select("student_id", reported.alias("standing_amount"))
        students = attribute_students_to_agents(extracts, rules).join(
            amounts, "student_id", "left"
        )
        return storage.stage(
            students.groupBy("agent_code").agg(
                F.count("*").alias("students"),
                F.count_if(reported != standing).alias("students_affected"),
                sum_money(reported).alias("reported_total"),
                sum_money(standing).alias("standing_total"),
            )
        )


def _split_reversal_candidates(
    fees: DataFrame, materialize: storage.Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split fees into materialized reversal candidates and all other rows.

    Candidates include every row whose match key occurs with both signs, plus a few false positives.
    """
    hashed = fees.withColumn("_entry_hash", F.xxhash64(*_reversal_match_keys(fees)))
    is_charge = (money(F.col("amount")) > 0).alias("_is_charge")
    signs = filter_enrolled_entries(hashed).select("_entry_hash", is_charge)
    has_both_signs = (F.min("_is_charge") != F.max("_is_charge")).alias("_has_both")
    sign_summary = group_by_high_cardinality(signs, ["_entry_hash"], signs.count()).agg(
        has_both_signs
    )
    reversed_hashes = materialize(
        sign_summary.filter("_has_both").select("_entry_hash")
    )
    bloom_filter = BloomFilter.of(reversed_hashes, reversed_hashes.count())
    return materialize(
        bloom_filter.screen(hashed).drop("_entry_hash")
    ), bloom_filter.screened_out(hashed)


def _is_reversible() -> Column:
    has_student_id = whole_number(F.col("student_id")).isNotNull()
    has_nonzero_amount = money_or_zero(F.col("amount")) != 0
    return (
        F.col("enrolment_status").eqNullSafe(ENROLLED)
        & has_student_id
        & has_nonzero_amount
    )


def _reversal_match_keys(fees: DataFrame) -> list[Column]:
    """Return the typed account key columns and the absolute amount."""
    abs_amount = F.abs(money(F.col("amount"))).alias("size")
    account_columns = (
        CELL_TYPES[name](F.col(name)).alias(name) if name in CELL_TYPES else F.col(name)
        for name in get_present_columns(fees, ACCOUNT_KEYS)
    )
    return [*account_columns, abs_amount]
