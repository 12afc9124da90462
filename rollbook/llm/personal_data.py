"""PII detection: high-precision regexes find seeds, and bootstrapping finds further identifiers.

1. Valid e-mail addresses, IP addresses, card and phone numbers are the *seeds*. Anything else that
   looks like an identifier (a long number, a handle, a code) is a *candidate*.
2. The words around each match form lexical *patterns*, such as `call me _`.
3. In the graph of patterns and distinct values, a pattern's confidence is the mean score of its
   values, and a value's score is the mean confidence of its contexts. Seeds score 1. In each round,
   the values accepted so far provide support for further patterns (Pantel and Pennacchiotti 2006).
   Frequent words co-occur with many seeds by chance, so their patterns need more support.
4. A candidate becomes a span of kind `identifier` where it occurs in an accepted pattern, or at
   every occurrence if its value is accepted.

Only DataFrame functions are used. Evidence is counted over distinct values and contexts, so
duplicate texts add none. Spans depend only on the text: null and empty texts have none, very long
texts are scanned in full in linear time, and rows with null or duplicate ids get no special
handling. Other columns are ignored or passed through, and an empty input produces an empty result.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.masking import mask_spans
from rollbook.llm.matches import find_matches
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.joins import broadcast_if_small, null_safe_join

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# on long runs and avoid stack overflows.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Additional seeds: values assigned to a name such as `token`, if quoted or containing a digit, and
# keys with a known issuer prefix. The first two checks only short-circuit the expensive ones.
CREDENTIAL_PATTERNS = {
    "secret": (
        r"""(?<![\w-])(?=[^\s"',;]{8})(?:(?<=[:="'\t]|[:=\t ] |earer )"""
        r"""(?<=(?i:token|secret|password|passwd|pwd|[a-z][_-]key|apikey)["']?[ \t]{0,24}[:=]"""
        r"""[ \t]{0,24}["']?|Bearer )(?:(?<=["'])|(?=[^\s"',;0-9]*+[0-9]))[^\s"',;]++"""
        r"""|AKIA[A-Z0-9]{16}|(?:gh[opsu]_|sk_live_|xox[abp]-)[\w-]{16,}+)"""
    ),
}
DISCOVERED_KIND = "identifier"

# Six or more digits with separators; or a token of six or more characters with a digit or an @.
_CANDIDATE_PATTERN = (
    r"(?<![\w@%+.-])(?:\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\w@])"
    r"|(?=[A-Za-z_%+.-]*+[0-9@])[\w@][\w@%+.-]{4,}\w)"
)
_IP_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Decimal sums are exact, which keeps the scores independent of row order.
_SCORE_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A pattern or value is accepted if it scores at least `confidence`.

    Each pattern is smoothed with `doubt` pseudo-counts of score 0, so a single seed is not enough.
    It gets one more for every `chance` occurrences of its rarest word in the corpus. `more_seeds`
    maps additional seed kinds to their regexes. `hint` is a cheap prefilter regex: only texts that
    match it are scanned, so it must match every text in which any kind can occur.
    """

    rounds: int = 3
    confidence: float = 0.7
    doubt: int = 1
    chance: int = 1_000
    more_seeds: Mapping[str, str] = field(default_factory=dict)
    hint: str = "[0-9@]"

    @property
    def kinds(self) -> dict[str, str]:
        """The regex for each span kind, with the seed kinds first."""
        return {**SEED_PATTERNS, **self.more_seeds, DISCOVERED_KIND: _CANDIDATE_PATTERN}


CONFIG_WITH_CREDENTIALS = BootstrapConfig(
    more_seeds=CREDENTIAL_PATTERNS, hint="[0-9@:=_-]|AKIA"
)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` in its `text`.

    A span is (start, kind, end, confidence), with offsets in code points and an exclusive end.
    Spans are sorted by start, then in the order of `kinds`.
    """
    rank = F.array_position(F.lit(list(config.kinds)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, "kind", "end", "confidence"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    spans_by_text = (
        _find_spans(docs, config).groupBy("text_key").agg(spans.alias("spans"))
    )
    doc_spans = null_safe_join(
        docs.select("doc_id", _text_key()), spans_by_text, ["text_key"]
    )
    return doc_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest.
    """
    may_contain_pii = _may_contain_pii(config)
    masked = mask_spans(
        docs.filter(may_contain_pii), _text_key(), _find_spans(docs, config)
    )
    return docs.filter(~may_contain_pii).union(masked)


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def _may_contain_pii(config: BootstrapConfig) -> Column:
    return F.coalesce(F.col("text").rlike(config.hint), F.lit(False))


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return a materialized DataFrame with one row per span of each distinct text."""
    with storage.workspace(docs.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(docs, config))
        patterns, value_scores = _bootstrap(
            mentions,
            _compute_pattern_frequencies(mentions, docs, materialize),
            config,
            materialize,
        )
        span_columns = ["text_key", "kind", "start", "end"]
        is_candidate = F.col("kind") == DISCOVERED_KIND
        candidate_patterns = mentions.filter(is_candidate).withColumn(
            "pattern", F.explode_outer("patterns")
        )
        discovered = (
            null_safe_join(
                null_safe_join(candidate_patterns, patterns, ["pattern"]),
                value_scores,
                ["value"],
            )
            .groupBy(*span_columns)
            .agg(
                F.max(F.greatest("confidence", "score"))
                .cast("double")
                .alias("confidence")
            )
            .dropna(subset="confidence")
        )
        seeds = mentions.filter(~is_candidate).select(
            *span_columns, F.lit(1.0).alias("confidence")
        )
        return storage.stage(seeds.union(discovered))


def _extract_mentions(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the seeds and the candidates not covered by a seed, with their context `patterns`."""
    texts = docs.filter(_may_contain_pii(config)).select(_text_key(), "text")
    matches = find_matches(texts, ["text_key"], config.kinds)
    is_seed = F.col("kind") != DISCOVERED_KIND
    running_window = Window.partitionBy("text_key").orderBy("start")
    return (
        matches.filter(_is_valid(F.col("kind"), F.col("value")))
        .withColumn(
            "covered",
            F.max(F.when(is_seed, F.col("end")).otherwise(0)).over(running_window),
        )
        .filter(is_seed | (F.col("covered") < F.col("end")))
        .select(
            "text_key",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"\A{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}\z"))
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), checksum_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _context_patterns() -> Column:
    """Build the lexical patterns for a match from its surrounding words.

    Two words are specific enough on their own. A single word is combined with the value's shape.
    """
    words_before = _extract_words(F.col("before"))
    words_after = _extract_words(F.col("after"))
    second_last, last = (
        F.try_element_at(words_before, F.lit(index)) for index in (-2, -1)
    )
    first, second = (F.try_element_at(words_after, F.lit(index)) for index in (1, 2))
    value_shape = (
        F.when(F.col("value").contains("@"), " <address>")
        .when(F.col("value").rlike("[A-Za-z]"), " <code>")
        .otherwise(" <number>")
    )
    patterns = (
        F.concat(last, value_shape),
        F.concat(second_last, F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), first),
        F.concat(F.lit("_ "), first, F.lit(" "), second),
    )
    return F.array_compact(F.array(*patterns))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def _compute_pattern_frequencies(
    mentions: DataFrame, docs: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Return each `pattern` that has a candidate, with the corpus `occurrences` of its rarest word.

    Patterns without a candidate are skipped because they cannot discover new values.
    """
    candidates = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    patterns = candidates.select(F.explode("patterns").alias("pattern")).distinct()
    word = F.explode(_extract_words(F.substring_index("pattern", "<", 1)))
    pattern_words = materialize(patterns.withColumn("word", word))
    corpus_words = docs.select(
        F.explode_outer(_extract_words(F.col("text"))).alias("word")
    )
    word_counts = (
        BloomFilter.of(pattern_words.select("word"))
        .screen(corpus_words)
        .groupBy("word")
        .count()
    )
    min_count = F.min(F.coalesce("count", F.lit(0))).alias("occurrences")
    return materialize(
        null_safe_join(pattern_words, word_counts, ["word"])
        .groupBy("pattern")
        .agg(min_count)
    )


def _bootstrap(
    mentions: DataFrame,
    pattern_frequencies: DataFrame,
    config: BootstrapConfig,
    materialize: storage.Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted (pattern, confidence) and (value, score) rows after the last round."""

    def filter_accepted(df: DataFrame, score_column: str) -> DataFrame:
        return df.filter(F.col(score_column) >= config.confidence)

    contexts = mentions.select("value", "patterns").distinct()
    edges = materialize(contexts.withColumn("pattern", F.explode("patterns")))
    is_seed = F.max(F.col("kind") != DISCOVERED_KIND).alias("is_seed")
    values = materialize(
        mentions.groupBy("value")
        .agg(is_seed)
        .withColumn("score", F.lit(1).cast(_SCORE_TYPE))
    )
    seeds = values.filter("is_seed").drop("is_seed")
    candidate_values = broadcast_if_small(
        values.filter(~F.col("is_seed")).select("value")
    )
    candidate_edges = null_safe_join(edges, candidate_values, ["value"], "inner")

    scores = broadcast_if_small(seeds)
    for _ in range(max(config.rounds, 1)):
        pseudo_count = config.doubt + F.floor(F.col("occurrences") / config.chance)
        confidence = (F.col("support") / (F.col("edges") + pseudo_count)).cast(
            _SCORE_TYPE
        )
        patterns = filter_accepted(
            null_safe_join(edges, scores, ["value"])
            .groupBy("pattern")
            .agg(F.sum("score").alias("support"), F.count("*").alias("edges"))
            .join(pattern_frequencies, "pattern")
            .select("pattern", confidence.alias("confidence")),
            "confidence",
        )
        patterns = broadcast_if_small(materialize(patterns))
        candidate_scores = (
            null_safe_join(candidate_edges, patterns, ["pattern"])
            .groupBy("value", "patterns")
            .agg(F.max("confidence").alias("confidence"))
            .groupBy("value")
            .agg((F.sum("confidence") / F.count("*")).cast(_SCORE_TYPE).alias("score"))
        )
        candidate_scores = materialize(filter_accepted(candidate_scores, "score"))
        if candidate_scores.isEmpty():
            break
        scores = broadcast_if_small(seeds.union(candidate_scores))
    return patterns, scores
