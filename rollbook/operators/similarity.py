"""Similarity self-join that finds all text pairs within edit distance 2 without a cross join.

Candidates are generated by equi-joins on signatures that every true match is guaranteed to share,
so the result is exact. Skewed signatures are salted across tasks. Each candidate pair is then
verified by computing the Levenshtein distance on the full texts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import salted_join, null_safe_join
from rollbook.operators.partitioning import repartition_if_needed

MAX_EDIT_DISTANCE = 2
SHORT_TEXT_LENGTH = 64
_SEGMENT_LENGTH = 6


def find_similar_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Return similar pairs `a < b` among the distinct values of `column`, with their edit `distance`.

    `texts` is scanned several times, so it should be materialized.
    """
    texts = texts.select(F.col(column).alias("text"), F.xxhash64(column).alias("id"))
    length = F.length("text")
    partitioned = repartition_if_needed(texts, "id")
    candidates = _find_pairs_by_deletion_variant(
        partitioned.filter(length <= SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE)
    ).union(_find_pairs_by_rare_segment(partitioned.filter(length > SHORT_TEXT_LENGTH)))
    return (
        candidates.distinct()
        .join(texts, "id")
        .join(texts.toDF("other", "other_id"), "other_id")
        .select(
            F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")
        )
        .withColumn("distance", F.levenshtein("a", "b", MAX_EDIT_DISTANCE))
        .filter(F.col("distance") > 0)
    )


def _find_pairs_by_deletion_variant(texts: DataFrame) -> DataFrame:
    """Return ID pairs whose texts are equal after deleting up to two characters from each.

    A deletion variant retains almost the whole text, so common suffixes do not skew the join.
    """
    variant, position = F.col("rest"), F.col("cut")
    # Deleting just past the end is a no-op. Deletions within a run of one character are equivalent.
    positions = F.explode(F.sequence(position, F.length(variant) + 1))
    is_run_start = (position == 1) | (
        F.substring(variant, position - 1, 1) != F.substring(variant, position, 1)
    )
    variants = texts.select("id", F.col("text").alias("rest"), F.lit(1).alias("cut"))
    for _ in range(MAX_EDIT_DISTANCE):
        variants = (
            variants.withColumn("cut", positions)
            .filter(is_run_start)
            .withColumn("rest", F.overlay(variant, F.lit(""), position, F.lit(1)))
        )
    signatures = storage.stage(
        variants.select(F.xxhash64(variant).alias("signature"), "id")
    )
    pairs = salted_join(
        signatures, signatures.toDF("signature", "other_id"), ["signature"], "inner"
    )
    return pairs.filter(F.col("id") < F.col("other_id")).drop("signature")


def _find_pairs_by_rare_segment(texts: DataFrame) -> DataFrame:
    """Return ID pairs where one text has one of the other's three rarest segments at a nearby offset.

    Two edits cannot affect all three non-overlapping segments. The number of segments is linear in
    the text length, whereas the number of deletion variants would be quadratic.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - _SEGMENT_LENGTH))
    segments = texts.withColumns({"length": F.length("text"), "place": offsets}).select(
        F.substring("text", F.col("place") + 1, _SEGMENT_LENGTH).alias("piece"),
        "id",
        "length",
        "place",
    )
    disjoint_segments = segments.filter(F.col("place") % _SEGMENT_LENGTH == 0)
    frequencies = segments.groupBy("piece").count().hint("merge")
    rarity_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("count", "place")
    )
    rarest_segments = storage.stage(
        null_safe_join(disjoint_segments, frequencies, ["piece"])
        .withColumn("rarity", rarity_rank)
        .filter(F.col("rarity") <= MAX_EDIT_DISTANCE + 1)
        .select("piece", F.struct("id", "length", "place").alias("owner"))
    )
    return (
        salted_join(segments, rarest_segments, ["piece"], "inner")
        .filter(F.col("id") < F.col("owner.id"))
        .filter(F.abs(F.col("length") - F.col("owner.length")) <= MAX_EDIT_DISTANCE)
        .filter(F.abs(F.col("place") - F.col("owner.place")) <= MAX_EDIT_DISTANCE)
        .select("id", F.col("owner.id").alias("other_id"))
    )
