"""Extract regex matches with their offsets and context, using only Spark SQL functions."""

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    slow_path = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        slow_path
    )


def find_matches(
    texts: DataFrame, keys: Sequence[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern. Empty matches are not allowed.

    The `keys` columns of `texts` must determine `text`; matches from duplicate rows are
    deduplicated. The result has the keys, the pattern name as `kind`, the matched `value`, its
    `start` and `end` in code points, and the context `before` and `after` it, which stops at the
    adjacent match of the same kind.

    Spark has no function that returns the offsets of all matches. They are computed as running
    totals of the match and gap lengths, so the time is linear regardless of the number of matches.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match_struct(gaps: Column, value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                index.alias("place"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        def build_match_array(values: Column) -> Column:
            return let(
                F.when(F.size(values) > 0, F.split("text", pattern, -1)),
                lambda gaps: F.transform(
                    values, lambda value, index: build_match_struct(gaps, value, index)
                ),
            )

        return let(F.regexp_extract_all("text", F.lit(pattern), 0), build_match_array)

    matches = F.concat(
        *(extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    end = F.sum("advance").over(Window.partitionBy(*keys, "kind").orderBy("place"))
    return (
        texts.select(*keys, F.inline_outer(matches))
        .filter(F.col("kind").isNotNull())
        .distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
        .select(*keys, "kind", "value", "start", "end", "before", "after")
    )
