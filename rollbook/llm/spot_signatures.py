"""Document fingerprinting with spot signatures.

Implements Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Articles and auxiliary verbs are
evenly distributed in prose but rare in menus and advertisements. Each such *anchor* and the chain
of content words after it form one signature, and a text's fingerprint is its set of signatures.
`set_matching` partitions the sets by length and clusters those with high Jaccard similarity.

Only built-in DataFrame functions are used, and texts are processed in linear time without
truncation. Words are lowercased runs of letters and digits. The start of a text counts as an
anchor. A text with no other anchor, such as a list or a text in an unsupported language, gets a
chain at every content word, and a text with no content words gets a single signature. Null and
empty texts have an empty fingerprint, which has similarity 1 with itself but is never clustered.
Rows with the same id are treated as one document, represented by the minimum fingerprint; rows with
a null id are never linked. Extra columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.matches import let
from rollbook.llm.set_matching import cluster_similar_sets
from rollbook.operators.joins import broadcast_if_small, null_safe_join

# Articles and auxiliary verbs in English, French, German and Spanish.
ANCHOR_WORDS = tuple("""
    a an the is are was were be been has have had can will
    le la les un une des du est sont ont
    der die das den dem ein eine ist sind hat
    el los las una es son fue
    """.split())
# Prepositions, conjunctions and pronouns in the same languages.
STOP_WORDS = tuple("""
    and as at by for from in it not of on or that this to with
    au avec dans de en et par pas pour que qui sur
    als auf für im mit nicht sich und von zu
    al con del lo no para por se su y
    """.split())
_HEX_DIGITS = 16


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for extracting spot signatures.

    A chain starts at the first content word after an anchor and takes every `distance`-th content
    word from there. It has `length` words, or fewer at the end of a text. Content words are those
    in neither `anchors` nor `skipped`.
    """

    anchors: Sequence[str] = ANCHOR_WORDS
    skipped: Sequence[str] = STOP_WORDS
    distance: int = 1
    length: int = 2


def compute_signatures(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the distinct spot signatures of `text` as a sorted array of 64-bit hashes."""
    text = F.coalesce(text, F.lit(""))
    offsets = range(0, config.length * config.distance, config.distance)

    def is_function_word(word: Column) -> Column:
        return word.isin(*config.anchors, *config.skipped)

    def build_signatures(words: Column, content_words: Column) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            return F.xxhash64(
                anchor, *(F.get(content_words, start + offset) for offset in offsets)
            )

        def signature_at(position: Column, n_function_words_before: Column) -> Column:
            start = position - n_function_words_before
            is_spot = words[position].isin(*config.anchors) & (
                start < F.size(content_words)
            )
            return F.when(is_spot, hash_chain(words[position], start))

        def finalize_signatures(signatures: Column) -> Column:
            return (
                F.when(
                    F.size(signatures) > 0,
                    F.array_append(signatures, hash_chain(F.lit(""), F.lit(0))),
                )
                .when(
                    F.size(content_words) > 0,
                    F.transform(content_words, lambda _, i: hash_chain(F.lit(""), i)),
                )
                .otherwise(F.array_repeat(F.xxhash64(text), (text != "").cast("int")))
            )

        positions = F.array_compact(
            F.transform(words, lambda word, i: F.when(is_function_word(word), i))
        )
        return let(
            F.array_compact(F.transform(positions, signature_at)), finalize_signatures
        )

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~is_function_word(word))
        return let(
            content_words, lambda bound_content: build_signatures(words, bound_content)
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return F.sort_array(F.array_distinct(let(words, extract_signatures)))


def to_fingerprint(hashes: Column) -> Column:
    """Serialize signature hashes as a comma-separated hex string."""
    hex_strings = F.transform(hashes, lambda x: F.lpad(F.hex(x), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(hex_strings, ","))


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a serialized fingerprint into an array of signature hashes."""
    hex_strings = F.array_remove(F.split(fingerprint, ","), "")
    return F.transform(hex_strings, lambda x: F.conv(x, 16, -10).cast("bigint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature arrays, or 1 if both are empty."""

    def divide_by_union(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        )

    return let(F.size(F.array_intersect(left, right)), divide_by_union)


def fingerprint_documents(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its `text`."""
    fingerprint = to_fingerprint(compute_signatures(F.col("text"), config))
    return docs.select("doc_id", fingerprint.alias("fingerprint"))


def group_by_fingerprint(
    docs: DataFrame,
    percent: int = 80,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster `docs` (doc_id, text), linking pairs with at least `percent` percent similarity.

    Returns one row per `doc_id` with `n_signatures`, `component_id` (the minimum id in its
    connected component) and `kept` (whether the two ids are equal). Matching is exact, so there are
    no false negatives.
    """
    members = compute_signatures(F.col("text"), config).alias("members")
    with storage.workspace(docs.sparkSession) as materialize:
        signatures_df = materialize(
            docs.select(F.col("doc_id").cast("bigint"), members)
        )
        sets = _merge_signatures_by_id(signatures_df, materialize)
        component_id = F.coalesce("component_id", "doc_id")
        components = cluster_similar_sets(
            sets.dropna(subset="doc_id"), percent, materialize
        )
        signature_counts = sets.select(
            "doc_id", F.size("members").cast("bigint").alias("n_signatures")
        )
        return storage.stage(
            signature_counts.join(components, "doc_id", "left").withColumns(
                {
                    "component_id": component_id,
                    "kept": component_id.eqNullSafe(F.col("doc_id")),
                }
            )
        )


def _merge_signatures_by_id(
    df: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Keep the minimum signature set per `doc_id`, shuffling only the sets of duplicate ids."""
    duplicate_ids = materialize(
        df.groupBy("doc_id").count().filter(F.col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates_df = null_safe_join(df, duplicate_ids, ["doc_id"], "semi")
    deduplicated_df = duplicates_df.groupBy("doc_id").agg(
        F.min("members").alias("members")
    )
    return materialize(
        null_safe_join(df, duplicate_ids, ["doc_id"], "anti").union(deduplicated_df)
    )
