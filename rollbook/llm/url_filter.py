"""URL classification using explicit rules, with a naive Bayes fallback on host and path tokens.

Names such as `bestcasinobonus` are split into words by `segmentation`, using word counts from the
pages themselves. A multinomial naive Bayes model then weights each word by its frequency. The model
is trained on all labelled URLs. Without labels it is weakly supervised: a URL is labelled blocked
if its host contains one of `BLOCK_WORDS`, and the model learns which other words co-occur.

* Hosts are weighted equally, so neither a large site nor a very long URL dominates the counts.
* Blocked hosts are rare, so their word probabilities are shrunk towards those of allowed hosts
  (McCallum et al. 1998), and each block word gets a pseudocount of one in the blocked class.
* Hosts are hashed into `NUM_FOLDS` folds, and each is scored using counts from the other folds.
  All scores are therefore out-of-fold, and the threshold is chosen to maximize their F1.
* A long path whose evidence favours allowing the URL is scaled to `HOST_WORDS` words, as in
  training. Otherwise any site could evade the filter by padding its paths with benign words
  (Lowd and Meek 2005).

URLs are never truncated. A URL that is null or lacks `://` has an empty host and path, and is
allowed like any other URL with no evidence. Every row is classified, but URLs are deduplicated for
training. Extra columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.matches import ascii_lower
from rollbook.llm.segmentation import extract_letter_runs, segment_names
from rollbook.operators.joins import broadcast_if_small, null_safe_join

# Hostname keywords that indicate gambling, pornography, drugs, piracy, or advertising.
BLOCK_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "gambling",
    "jackpot",
    "poker",
    "roulette",
    "slots",
    "adult",
    "escort",
    "nude",
    "porn",
    "sex",
    "xxx",
    "cialis",
    "pills",
    "steroids",
    "viagra",
    "keygen",
    "torrent",
    "warez",
    "ads",
    "adserver",
    "clickbait",
    "payday",
    "spam",
)
NUM_FOLDS = 5
# Each host's counts are normalized to this many words. `SMOOTHING` is added to each word's count
# in the allowed class.
HOST_WORDS = 8
SMOOTHING = 0.01
# Fraction of a blocked URL's words assumed to follow the allowed class's distribution.
SHRINKAGE = 0.8

_TOKEN_KEYS = ["field", "word"]
# Threshold search grid, in log odds. All are non-negative, so blocking requires positive evidence.
_THRESHOLD_STEP = 0.25
_NUM_THRESHOLDS = 400
# Decimal sums are exact, which keeps scores independent of row order.
_EXACT_DECIMAL_TYPE = "decimal(28,14)"


class UrlRule(NamedTuple):
    """An `allow` or `block` rule matching a host and its subdomains, with `path` as a prefix."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    block_words: Sequence[str] = BLOCK_WORDS,
) -> DataFrame:
    """Classify `pages_df` (page_id, url, html), training on `examples` (url, blocked) if given.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, and the model's
    `block_score` from 0 to 1. Ties between rules are broken by longer host, then by `block`.
    """
    page_urls_df = _addresses(pages_df, "page_id")
    urls_df = page_urls_df.drop("page_id")
    if examples is not None:
        examples = _addresses(examples, "blocked").dropna()
        urls_df = urls_df.union(examples.drop("blocked"))
        examples = examples.select("url_key", "blocked").distinct()

    with storage.workspace(pages_df.sparkSession) as materialize:
        urls_df = materialize(urls_df.distinct())
        tokens_df = materialize(
            tokenize_urls(
                urls_df, materialize(_build_vocabulary(pages_df, block_words))
            )
        )
        if examples is None:
            is_host_block_word = (F.col("field") == "host") & F.col("word").isin(
                *block_words
            )
            examples = tokens_df.groupBy("url_key").agg(
                F.max(is_host_block_word).alias("blocked")
            )
        hosts_df = urls_df.select(
            "url_key", F.sha2("host", 256).alias("site"), _host_fold()
        )
        examples = materialize(
            _add_example_weights(examples.join(hosts_df, "url_key"), tokens_df)
        )
        weights_df = materialize(
            _compute_token_weights(tokens_df, examples, block_words, materialize)
        )
        evidence_df = materialize(
            _score_urls(hosts_df.drop("site"), tokens_df, weights_df)
        )
        log_odds = F.col("evidence") - _find_best_threshold(
            examples.join(evidence_df, "url_key")
        )
        scores_df = evidence_df.select(
            "url_key", ((1 + F.tanh(log_odds / 2)) / 2).alias("block_score")
        )
        classified_df = scores_df.join(
            _match_longest_rules(urls_df, rules), "url_key", "left"
        )
        model_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
        classified_df = storage.stage(
            classified_df.withColumn("verdict", F.coalesce("verdict", model_verdict))
        )
    columns = ["page_id", "host", "path", "rule", "verdict", "block_score"]
    return null_safe_join(page_urls_df, classified_df, ["url_key"]).select(*columns)


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased `host` and the `path` without its query or fragment."""
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def tokenize_urls(urls_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Segment `urls_df` (url_key, host, path) and count each `word` per URL and `field`."""
    fields = F.create_map(F.lit("host"), "host", F.lit("path"), "path")
    names_df = urls_df.select("url_key", F.explode(fields).alias("field", "text"))
    names_df = names_df.select(
        "url_key", "field", F.explode(extract_letter_runs(F.col("text"))).alias("name")
    )
    segmented_df = null_safe_join(
        names_df, segment_names(names_df, vocabulary_df), ["name"], "inner"
    )
    words_df = segmented_df.select("url_key", "field", F.explode("words").alias("word"))
    return words_df.groupBy("url_key", *_TOKEN_KEYS).count()


def _addresses(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Select `passthrough_col`, the `host` and `path` of `url`, and their 128-bit hash `url_key`.

    Using the hash as the join key avoids copying a long URL onto each of its exploded words.
    """
    digest = F.substring(F.unhex(F.sha2(F.concat("host", "path"), 256)), 1, 16)
    return df.select(passthrough_col, *split_url(F.col("url"))).withColumn(
        "url_key", digest
    )


def _build_vocabulary(pages_df: DataFrame, block_words: Sequence[str]) -> DataFrame:
    """Count words across all pages, including block words even if no page contains them.

    Each page's own host is removed from its text so the unsegmented name is not counted as a word.
    """
    host, _ = split_url(F.col("url"))
    text = F.replace(F.regexp_replace("html", "<[^<>]*+>", " "), host, F.lit(" "))
    block_words_df = pages_df.sparkSession.range(1).select(
        F.explode(_string_array_literal(block_words))
    )
    words_df = pages_df.select(
        F.explode_outer(extract_letter_runs(text)).alias("word")
    ).union(block_words_df)
    return words_df.groupBy("word").count()


def _host_fold() -> Column:
    return (F.crc32("host") % NUM_FOLDS).cast("int").alias("fold")


def _add_example_weights(examples: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Add `share` (the example's weight within its host) and `mass` (its per-word weight)."""
    site_keys = ["site", "blocked"]
    lengths_df = tokens_df.groupBy("url_key").agg(F.sum("count").alias("length"))
    weight_aggs = (1 / F.count("*")).alias("share"), (
        HOST_WORDS / F.sum("length")
    ).alias("mass")
    site_weights_df = (
        examples.join(lengths_df, "url_key", "left")
        .groupBy(*site_keys)
        .agg(*weight_aggs)
    )
    return null_safe_join(examples, site_weights_df, site_keys).drop("site")


def _compute_token_weights(
    tokens_df: DataFrame,
    examples: DataFrame,
    block_words: Sequence[str],
    materialize: storage.Materializer,
) -> DataFrame:
    """Compute each token's `weights`, an array with its out-of-fold log odds for each fold.

    A weight is null, and contributes no evidence, if the token is absent from the other folds.
    """
    weighted_count = (
        (F.col("count") * F.col("mass")).cast(_EXACT_DECIMAL_TYPE).alias("mass")
    )
    pseudocounts_df = tokens_df.sparkSession.range(1).select(
        F.lit("host"),
        F.explode(_string_array_literal(block_words)),
        F.lit(True),
        F.lit(NUM_FOLDS),
        F.lit(1),
    )
    training_df = (
        tokens_df.join(examples, "url_key")
        .select(*_TOKEN_KEYS, "blocked", "fold", weighted_count)
        .union(pseudocounts_df)
    )

    def sum_out_of_fold(fold: int, blocked: bool) -> Column:
        is_included = (F.col("fold") != fold) & (F.col("blocked") == blocked)
        return F.sum(F.when(is_included, F.col("mass")).otherwise(0)).alias(
            f"{blocked}_{fold}"
        )

    fold_counts_df = training_df.groupBy(*_TOKEN_KEYS, "blocked", "fold").agg(
        F.sum("mass").alias("mass")
    )
    count_aggs = [
        sum_out_of_fold(fold, blocked)
        for fold in range(NUM_FOLDS)
        for blocked in (True, False)
    ]
    counts_df = materialize(
        fold_counts_df.repartition(*_TOKEN_KEYS).groupBy(*_TOKEN_KEYS).agg(*count_aggs)
    )
    total_aggs = (
        F.sum(name).cast("double").alias(name)
        for name in counts_df.drop(*_TOKEN_KEYS).columns
    )
    totals = counts_df.agg(F.count("*").alias("kinds"), *total_aggs).fillna(0).first()

    def compute_log_odds(fold: int) -> Column:
        blocked_col, allowed_col = (f"{blocked}_{fold}" for blocked in (True, False))
        p_allowed = (F.col(allowed_col) + SMOOTHING) / (
            totals[allowed_col] + SMOOTHING * max(totals.kinds, 1)
        )
        p_blocked = F.col(blocked_col).cast("double") / (totals[blocked_col] or 1)
        likelihood_ratio = SHRINKAGE + (1 - SHRINKAGE) * p_blocked / p_allowed
        return F.when(
            F.col(blocked_col) + F.col(allowed_col) > 0, F.log(likelihood_ratio)
        )

    return counts_df.select(
        *_TOKEN_KEYS, F.array(*map(compute_log_odds, range(NUM_FOLDS))).alias("weights")
    )


def _score_urls(
    urls_df: DataFrame, tokens_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Combine token log odds into an `evidence` score for each URL in `urls_df` (url_key, fold)."""
    weighted_df = null_safe_join(
        tokens_df, broadcast_if_small(weights_df), _TOKEN_KEYS, "inner"
    )
    log_odds = (F.col("count") * F.col("weights")[F.col("fold")]).cast(
        _EXACT_DECIMAL_TYPE
    )

    def sum_for_field(field: str, value: Column) -> Column:
        has_evidence = (F.col("field") == field) & log_odds.isNotNull()
        return F.sum(F.when(has_evidence, value).otherwise(0)).cast("double")

    path_score = sum_for_field("path", log_odds)
    scaled_path_score = path_score / F.greatest(
        sum_for_field("path", F.col("count")) / HOST_WORDS, F.lit(1)
    )
    evidence = (
        sum_for_field("host", log_odds) + F.greatest(path_score, scaled_path_score)
    ).alias("evidence")
    return urls_df.join(weighted_df, "url_key", "left").groupBy("url_key").agg(evidence)


def _find_best_threshold(examples: DataFrame) -> float:
    """Return the median threshold with the best host-level F1, or 0 if none has a true positive."""
    bin_index = F.least(
        F.ceil(F.col("evidence") / _THRESHOLD_STEP), F.lit(_NUM_THRESHOLDS)
    )
    histogram = (
        examples.groupBy(F.col("blocked").cast("int"), F.greatest(bin_index, F.lit(0)))
        .agg(F.sum(F.col("share").cast(_EXACT_DECIMAL_TYPE)).cast("double"))
        .toArrow()
    )
    labels, bin_index, weights = (column.to_numpy() for column in histogram.columns)
    host_counts = np.zeros((2, _NUM_THRESHOLDS + 1))
    host_counts[labels, bin_index] = weights
    false_positives, true_positives = np.cumsum(host_counts[:, :0:-1], axis=1)[:, ::-1]
    if not true_positives.any():
        return 0.0
    f1 = 2 * true_positives / (true_positives + false_positives + host_counts[1].sum())
    best_indices = np.flatnonzero(f1 >= f1.max() - 1e-9)
    return float(best_indices[len(best_indices) // 2] * _THRESHOLD_STEP)


def _match_longest_rules(urls_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each URL that has a match.

    Rules are equi-joined on host suffix, so per-URL cost does not grow with the blocklist size.
    """
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in range(3)]
    rules_df = urls_df.sparkSession.createDataFrame(
        pa.table(columns, ["verdict", "suffix", "prefix"])
    )
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    suffixes = (
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    rule_name = F.concat("suffix", "prefix")
    priority = F.struct(
        F.length(rule_name), F.length("suffix"), "verdict", rule_name.alias("rule")
    )
    return (
        urls_df.withColumn("suffix", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(broadcast_if_small(rules_df), "suffix")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url_key")
        .agg(F.max(priority).alias("longest"))
        .select("url_key", "longest.rule", "longest.verdict")
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(sorted(set(values))).cast("array<string>")
