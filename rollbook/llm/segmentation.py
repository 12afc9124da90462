"""Word segmentation of concatenated names, using Viterbi decoding with a unigram model.

The vocabulary grows with the corpus, so it is never broadcast. Instead, each distinct name's
substrings are joined to the vocabulary to look up their counts, and a UDF finds the best path
through the resulting lattice. The cost per name is linear in its length: the few words longer than
`PREFIX_LENGTH` are joined on their prefix and then compared in full.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import null_safe_join

PREFIX_LENGTH = 32
# Out-of-vocabulary penalty: each letter makes a word 10x less likely than a word seen once.
_UNKNOWN_LETTER_COST = math.log(10)


def extract_letter_runs(text: Column) -> Column:
    """Extract the lowercased runs of consecutive letters from `text`."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split each distinct `name` into its most probable `words`.

    `vocabulary` (word, count) must be materialized.
    """
    total_count = vocabulary.agg(F.sum("count")).first()[0] or 1

    @F.arrow_udf("array<string>")
    def viterbi(texts: pa.Array, lattices: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), lattices.to_pylist())
        paths = [
            find_best_segmentation(name, dict(counts or ()), total_count)
            for name, counts in rows
        ]
        return pa.array(paths, pa.list_(pa.string()))

    # Hash collisions are harmless: they only add unused counts to a name's lattice.
    names = names.select("name").distinct().withColumn("hash", F.xxhash64("name"))
    sliding_windows = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{PREFIX_LENGTH}}}))."), 1
    )
    prefixes = names.select(
        "hash", F.explode(F.array_distinct(sliding_windows)).alias("head")
    )
    prefix_lengths = prefixes.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("head")))
    )
    substrings = prefix_lengths.select(
        "hash", F.left("head", F.col("length")).alias("word")
    )
    lattices = (
        null_safe_join(substrings, vocabulary, ["word"], "inner")
        .unionByName(_find_long_words(names, prefixes, vocabulary))
        .groupBy("hash")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias("counts")
        )
    )
    words = viterbi("name", "counts").alias("words")
    return names.join(lattices, "hash", "left").select("name", words)


def find_best_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation that maximizes the product of word probabilities.

    Ties are broken in favour of the longer last word. Out-of-vocabulary (OOV) words can have any
    length and are handled in linear time.
    """
    singleton_cost = math.log(total_count + 1)
    # best[end] holds the minimum cost of name[:end] and the start index of its last word.
    best = [(0.0, 0)]
    best_oov = (math.inf, 0)
    word_lengths = set(map(len, counts))
    for end in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[end - 1][0] + singleton_cost, end - 1))
        best_oov = (cost + _UNKNOWN_LETTER_COST, start)
        vocab_candidates = (
            (
                best[end - length][0] + singleton_cost - math.log(counts[word]),
                end - length,
            )
            for length in word_lengths
            if length <= end and (word := name[end - length : end]) in counts
        )
        best.append(min([best_oov, *vocab_candidates]))

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _find_long_words(
    names: DataFrame, prefixes: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return (hash, word, count) for each word longer than `PREFIX_LENGTH` found in a name."""
    long_words = vocabulary.filter(F.length("word") > PREFIX_LENGTH)
    long_words = long_words.withColumn("head", F.left("word", F.lit(PREFIX_LENGTH)))
    full_prefixes = prefixes.filter(F.length("head") == PREFIX_LENGTH)
    candidates = null_safe_join(full_prefixes, long_words, ["head"], "inner")
    matches = null_safe_join(candidates, names, ["hash"], "inner").filter(
        F.contains("name", "word")
    )
    return matches.select("hash", "word", "count")
