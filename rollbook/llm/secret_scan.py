"""Secret detection: a high-recall regex finds candidates and a random forest drops false positives.

The features are a candidate's length, character class transitions, dictionary word coverage, file
path and surrounding words. The forest is trained with Spark ML on a bounded sample of labelled
findings and then compiled to a single SQL expression, so scanning needs only built-in DataFrame
functions.

Null and empty texts produce no findings, long texts are not truncated, and a null path or context
is treated as empty. Duplicate rows are reported once, and a null id is treated like any other id.
Findings with a null label or value are excluded from training. If only one class remains, the model
always predicts that class; with no training data, it classifies every candidate as a secret. Extra
columns are ignored, and empty input produces an empty result.
"""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.masking import mask_spans
from rollbook.llm.matches import find_matches
from rollbook.operators.joins import null_safe_join

MAX_EXAMPLES = 20_000
MIN_WORD_COUNT = 3
NUM_TREES = 24
TREE_DEPTH = 8
SECRET_THRESHOLD = 0.5

# Matches any token of 16+ characters that is not a plain word, or an assigned value of 8+
# characters. If the preceding whitespace exceeds the lookbehind limit, an assignment is assumed.
_CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++={0,2}"""
    r"""|(?=[^\s"',;/=][^\s"',;]{7})(?<![\w.,] )(?<=(?:[:=][ \t]{0,23}|[ \t]{24})["']?)"""
    r"""[^\s"',;]++)"""
)
# Words used in placeholder secrets. Always included in the dictionary, regardless of the corpus.
PLACEHOLDER_WORDS = (
    "api",
    "change",
    "changeme",
    "dummy",
    "example",
    "fake",
    "here",
    "insert",
    "key",
    "password",
    "placeholder",
    "redacted",
    "replace",
    "sample",
    "secret",
    "test",
    "token",
    "your",
)
# Keyword patterns that categorize the text around a candidate.
_CONTEXT_PATTERNS = {
    "credential": "api|auth|bearer|credential|key|passw|private|pwd|secret|token",
    "digest": "checksum|commit|digest|etag|guid|hash|md5|revision|sha|uuid|version",
    "example": "demo|dummy|example|fake|mock|placeholder|sample|test",
}
# Patterns that categorize a file by its path.
_PATH_PATTERNS = {
    "settings": r"\.env|conf|credential|deploy|prod|secret|setting",
    "example": "demo|example|fixture|mock|sample|spec|test",
    "prose": r"\.md|\.rst|changelog|docs?/|readme",
    "generated": r"\.lock|\.min\.|dist/|node_modules|vendor",
}
_CHARACTER_CLASSES = {
    "small": "[a-z]",
    "capital": "[A-Z]",
    "digit": "[0-9]",
    "sign": "[^A-Za-z0-9]",
}
_FINDING_COLUMNS = ["path", "before", "value", "after"]


@dataclass(frozen=True)
class SecretModel:
    """A materialized `dictionary` (word) and one SQL expression per tree that votes 0 or 1."""

    dictionary: DataFrame
    trees: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Deduplicate `findings` and add `score`, the fraction of trees that predict a secret.

        Requires `path`, `before`, `value` and `after`. Other columns are passed through, except
        that an existing `score` column is replaced.
        """
        findings = findings.drop("score")
        features_df = _with_features(findings, self.dictionary)
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda acc, x: acc + x
        )
        return features_df.select("finding.*", (votes / len(self.trees)).alias("score"))


def build_corpus_dictionary(
    docs: DataFrame, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Materialize each standalone `word` seen at least `min_count` times, plus placeholders."""
    # Aggregate first so that the regex runs only once per distinct token.
    tokens = docs.select(F.explode_outer(F.split("text", " ")).alias("token"))
    tokens = tokens.groupBy("token").count()
    words = F.regexp_extract_all(
        "token", F.lit(r"(?<![\w+/-])[A-Z]?[a-z]{2,}+(?![\w+/-])"), 0
    )
    frequent_words = (
        tokens.select(F.explode(words).alias("word"), "count")
        .groupBy(F.lower("word").alias("word"))
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) & ~F.col("word").isin(*PLACEHOLDER_WORDS))
    )
    placeholders = docs.sparkSession.range(1).select(
        F.explode(F.lit(list(PLACEHOLDER_WORDS)))
    )
    return storage.stage(frequent_words.select("word").union(placeholders))


def find_secret_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Find candidate secrets in `docs` (doc_id, text and `path_col`) for labelling or scoring.

    Returns `doc_id`, `path`, `start`, `end`, the matched `value`, and its `before` and `after`
    context.
    """
    keyed_docs = docs.select("doc_id", docs[path_col].alias("path"), "text")
    keyed_docs = keyed_docs.withColumn("hash", F.xxhash64("text"))
    matches = find_matches(
        keyed_docs, ["doc_id", "path", "hash"], {"candidate": _CANDIDATE_PATTERN}
    )
    return matches.drop("hash", "kind")


def fit_secret_model(
    findings: DataFrame, dictionary: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SecretModel:
    """Train a random forest on `findings` (path, before, value, after, is_secret).

    The training sample is the `max_examples` distinct findings with the lowest hashes.
    """
    labelled = findings.select(*_FINDING_COLUMNS, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sampled = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_examples)
    )
    with storage.workspace(findings.sparkSession) as materialize:
        examples = _with_features(materialize(sampled), dictionary)
        feature_cols = examples.drop("finding").columns
        # Bootstrap sampling depends on row order, so sort to make training deterministic.
        examples = materialize(
            examples.repartition(1).sortWithinPartitions("finding")
        ).coalesce(1)
        examples = examples.withColumn("label", F.col("finding.is_secret").cast("int"))
        min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return SecretModel(dictionary, ("0" if min_label == 0 else "1",))
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples)
        forest = RandomForestClassifier(
            numTrees=NUM_TREES,
            maxDepth=TREE_DEPTH,
            featureSubsetStrategy="onethird",
            seed=1,
        ).fit(train_df)
    return SecretModel(
        dictionary, tuple(tree_to_sql(tree, feature_cols) for tree in forest.trees)
    )


def tree_to_sql(
    tree: DecisionTreeClassificationModel, feature_cols: Sequence[str]
) -> str:
    """Compile a decision tree to nested SQL `IF` expressions over `feature_cols`.

    Spark ML exposes the tree structure only as a debug string of `If`, `Else` and `Predict` lines.
    """
    lines = map(str.strip, tree.toDebugString.splitlines()[1:])

    def parse_subtree() -> str:
        line = next(lines)
        if line.startswith("Predict:"):
            return str(int(float(line.removeprefix("Predict:"))))
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_subtree()
        _ = next(lines)
        right = parse_subtree()
        return f"IF(`{feature_cols[int(feature)]}` <= {threshold}D, {left}, {right})"

    return parse_subtree()


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Return each candidate's `doc_id`, `start`, `end`, `score` and `is_secret` (score >= 0.5).

    To avoid leaking secrets, the result contains `value_sha256` instead of the raw value.
    """
    with storage.staged(find_secret_candidates(docs, path_col)) as candidates:
        return storage.stage(
            model.score(candidates).select(
                "doc_id",
                "start",
                "end",
                F.sha2("value", 256).alias("value_sha256"),
                "score",
                (F.col("score") >= SECRET_THRESHOLD).alias("is_secret"),
            )
        )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "source"
) -> DataFrame:
    """Replace the secrets `scan_secrets` would flag with `<SECRET>`, keeping all rows and columns.

    Rows are keyed by text and path, so null or duplicate ids do not affect the result.
    """
    key = F.unhex(F.sha2(F.to_json(F.struct(docs[path_col], F.sha2("text", 256))), 256))
    texts = docs.select(key.alias("text_key"), docs[path_col].alias("path"), "text")
    with storage.staged(
        find_matches(texts, ["text_key", "path"], {"secret": _CANDIDATE_PATTERN})
    ) as candidates:
        secrets = model.score(candidates).filter(F.col("score") >= SECRET_THRESHOLD)
        spans = storage.stage(secrets.select("text_key", "kind", "start", "end"))
    return mask_spans(docs, key, spans)


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each distinct row as a `finding` struct, plus one column per feature."""
    # Split snake_case and camelCase values into subwords.
    subwords = F.regexp_extract_all(
        "finding.value", F.lit("[A-Z]{3,}(?![a-z])|[A-Za-z][a-z]{2,}"), 0
    )
    hashed_df = findings.select(
        F.struct("*").alias("finding"), F.sha2("value", 256).alias("digest")
    )
    words = hashed_df.dropDuplicates(["digest"]).select(
        "digest", F.explode(subwords).alias("word")
    )
    coverage_df = (
        null_safe_join(
            words.withColumn("word", F.lower("word")), dictionary, ["word"], "semi"
        )
        .groupBy("digest")
        .agg(F.sum(F.length("word")).alias("covered"))
    )
    path, before, value, after = (
        F.coalesce(f"finding.{name}", F.lit("")) for name in _FINDING_COLUMNS
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def build_keyword_flags(
        text: Column, patterns: dict[str, str], prefix: str
    ) -> dict[str, Column]:
        return {
            f"{prefix}_{topic}": F.lower(text).rlike(pattern)
            for topic, pattern in patterns.items()
        }

    transitions = {
        f"{first}_to_{second}": match_ratio(
            f"{_CHARACTER_CLASSES[first]}(?={_CHARACTER_CLASSES[second]})"
        )
        for first in _CHARACTER_CLASSES
        for second in _CHARACTER_CLASSES
    }
    same_class_ratio = reduce(
        operator.add, (transitions[f"{kind}_to_{kind}"] for kind in _CHARACTER_CLASSES)
    )
    features = {
        "length": length,
        **transitions,
        "changes": 1 - same_class_ratio,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "hexadecimal": match_ratio("[0-9A-Fa-f]"),
        "dictionary_coverage": F.coalesce("covered", F.lit(0)) / length,
        **build_keyword_flags(path, _PATH_PATTERNS, "path"),
        **build_keyword_flags(
            F.substring_index(before, "\n", -1), _CONTEXT_PATTERNS, "before"
        ),
        **build_keyword_flags(
            F.substring_index(after, "\n", 1), _CONTEXT_PATTERNS, "after"
        ),
        "assigned": before.rlike(r"""(?:[:=][ \t]*+|[ \t]{24})["']?\z"""),
    }
    return null_safe_join(hashed_df.distinct(), coverage_df, ["digest"]).select(
        "finding",
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    )
