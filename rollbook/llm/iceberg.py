"""Find each language's frequent terms with an iceberg query that prunes by prefix.

Most distinct terms are rare, and a term's document frequency cannot exceed that of any of its
prefixes. Byte prefixes are therefore extended level by level. A prefix below the threshold is
pruned along with all terms that start with it, so those are never aggregated across the corpus.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased.

A document may contain many terms with the same prefix, but only the first in byte order counts
toward that prefix's document frequency. A single pass over the texts records the first level at
which each term counts. A prefix's distinct document count is then a plain sum, and no document ids
are stored.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.batches import slice_batches, split_words, get_string_buffers
from rollbook.operators.bloom import BloomFilter

# Maps each byte to its normalized form, or to a space if it is a term delimiter.
_NORMALIZATION_TABLE = np.array(
    [
        *(
            ord(c.lower() if c in string.ascii_letters else " ")
            for c in map(chr, range(128))
        ),
        *range(128, 256),
    ],
    np.uint8,
)
_SLICE_BYTES = 8 << 20
# No text is long enough to need more levels.
_MAX_LEVELS = 64
# Rematerialize the remaining candidates once their row count has shrunk by this factor.
_REDUCTION_FACTOR = 4


def compute_partial_term_counts(texts: DataFrame) -> DataFrame:
    """Pre-aggregate term counts over `texts` (lang, source, text): one document per row, no nulls.

    Each output row has the number of a source's documents (`n_documents`) in which the binary `term`
    counts toward its prefixes from `level` on, and the term's `count` in those documents.
    Materialize the result before passing it to `find_frequent_terms`.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_slice_terms, slice_batches(batches, "text", _SLICE_BYTES))

    # Pre-aggregation works best with few sources per task. Salted ranges split even duplicate texts.
    range_cols = ["lang", "source", "salt"]
    salted = texts.withColumn("salt", F.xxhash64("text", F.spark_partition_id()))
    partitioned = salted.repartitionByRange(*range_cols).sortWithinPartitions(
        *range_cols[:2]
    )
    return partitioned.select("lang", "source", "text").mapInArrow(
        count_batches,
        "lang string, source string, term binary, level tinyint, n_documents bigint, count bigint",
    )


def prefix_widths() -> Iterator[int]:
    """Yield each level's prefix width in bytes. Widths grow geometrically to limit the level count."""
    width = 4
    while True:
        yield width
        width += width // 2 + 1


def find_frequent_terms(
    partial_counts: DataFrame, min_documents: int, materialize: storage.Materializer
) -> DataFrame:
    """Return each `lang` and `term` that occurs in at least `min_documents` documents.

    `partial_counts` is the output of `compute_partial_term_counts`.
    """
    levels = refine_prefixes(partial_counts, min_documents, materialize)
    frequent_terms = reduce(DataFrame.union, levels).filter("is_term")
    return frequent_terms.select("lang", F.col("prefix").alias("term"))


def refine_prefixes(
    partial_counts: DataFrame, min_documents: int, materialize: storage.Materializer
) -> Iterator[DataFrame]:
    """Yield the frequent prefixes (`lang`, `prefix`, `n_documents`, `is_term`) of each level."""
    rows = candidates = partial_counts
    n_rows, min_length = rows.count(), 0
    for level, width in enumerate(prefix_widths()):
        prefix = F.substring("term", 1, width).alias("prefix")
        doc_frequency = F.sum(F.when(F.col("level") <= level, F.col("n_documents")))
        frequent_prefixes = materialize(
            candidates.filter(F.length("term") >= min_length)
            .groupBy("lang", prefix)
            .agg(doc_frequency.alias("n_documents"), F.count("*").alias("n_rows"))
            .filter(F.col("n_documents") >= min_documents)
            .withColumn("is_term", F.length("prefix") < width)
        )
        yield frequent_prefixes.drop("n_rows")

        extendable = frequent_prefixes.filter(~F.col("is_term"))
        n_extendable, n_remaining_rows = extendable.agg(
            F.count("*"), F.sum("n_rows")
        ).first()
        if not n_extendable:
            return
        # A Bloom filter false positive has no frequent extension, so the next level prunes it.
        bloom_filter = BloomFilter.of(extendable.select("lang", "prefix"), n_extendable)
        candidates = bloom_filter.screen(rows.select("*", prefix)).drop("prefix")
        min_length = width
        if _REDUCTION_FACTOR * n_remaining_rows <= n_rows:
            grouped = candidates.groupBy("lang", "term", "level")
            rows = candidates = materialize(
                grouped.agg(F.sum("n_documents").alias("n_documents"))
            )
            n_rows = rows.count()


def _count_slice_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    offsets, data = get_string_buffers(batch["text"].cast(pa.string()))
    buffers = map(pa.py_buffer, (offsets, _NORMALIZATION_TABLE[data]))
    words = split_words(pa.StringArray.from_buffers(len(batch), *buffers))
    order = pc.sort_indices(words.distinct).to_numpy()
    terms = words.distinct.cast(pa.binary()).take(order)
    term_ranks = np.argsort(order)

    # Deduplicate each document's terms and sort them in byte order.
    n_terms = max(len(terms), 1)
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    pairs, counts = np.unique(
        doc_indices * n_terms + term_ranks[words.codes], return_counts=True
    )
    doc_indices, term_ranks = np.divmod(pairs, n_terms)

    # Identify each run of documents with the same language and source by its last row index.
    run_ends = np.union1d(
        *(pc.run_end_encode(batch[name]).run_ends for name in ("lang", "source"))
    )
    run_ids = np.repeat(run_ends.astype(np.int64) - 1, np.diff(run_ends, prepend=0))
    keys = (
        run_ids[doc_indices] * n_terms + term_ranks
    ) * _MAX_LEVELS + _first_distinct_prefix_levels(terms, doc_indices, term_ranks)
    by_key = pa.table({"key": keys, "count": counts}).group_by("key", use_threads=False)
    sums = by_key.aggregate([([], "count_all"), ("count", "sum")]).sort_by("key")
    keys, levels = np.divmod(sums["key"].to_numpy(), _MAX_LEVELS)
    return pa.record_batch(
        {
            **{name: batch[name].take(keys // n_terms) for name in ("lang", "source")},
            "term": terms.take(keys % n_terms),
            "level": levels.astype(np.int8),
            "n_documents": sums["count_all"].to_numpy(),
            "count": sums["count_sum"].to_numpy(),
        }
    )


def _first_distinct_prefix_levels(
    terms: pa.BinaryArray, doc_indices: np.ndarray, term_ranks: np.ndarray
) -> np.ndarray:
    """Return the first level where each term's prefix differs from its document's previous term."""
    levels = np.zeros(len(term_ranks), np.int64)
    tied_indices = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1
    widths = prefix_widths()
    while len(tied_indices):
        prefixes = (
            pc.binary_slice(terms, 0, next(widths))
            .dictionary_encode()
            .indices.to_numpy()
        )
        tied_indices = tied_indices[
            prefixes[term_ranks[tied_indices]] == prefixes[term_ranks[tied_indices - 1]]
        ]
        levels[tied_indices] += 1
    return levels
