"""Measure how each source's term distribution diverges from its language and from other sources.

The vocabulary of a language is the set of terms that meet a minimum document frequency (see
`iceberg`). Each *group* (one language and source) assigns every vocabulary term a *share*, its
smoothed and scaled relative frequency, and so does the language as a whole. Shares are integers, so
sums are exact and results do not depend on row order.

A null text, language or source is treated as ''. Texts are never truncated, and every row counts as
a document, including duplicates. A group with no vocabulary terms has uniform shares, and all
distances are 0 in a language with an empty vocabulary. Ties are broken by the item's byte order.
Other columns are ignored, and empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.iceberg import find_frequent_terms, compute_partial_term_counts
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.joins import broadcast_if_small, null_safe_join

_GROUP_KEY = ["lang", "source"]
_TERM_KEY = ["lang", "term"]


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for `compute_source_divergence`.

    Given N total occurrences of V vocabulary terms, a term that occurs `count` times has the share

        1 + floor(scale * (count + smoothing) / (N + smoothing * V)).

    Sources are compared in tiles of about `tile_terms` terms and twice `tile_sources` sources.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    tile_terms: int = 2_048
    tile_sources: int = 128

    def __post_init__(self) -> None:
        if self.smoothing < 1:
            raise ValueError(
                "without smoothing, a group without kept terms has no shares"
            )


def compute_source_divergence(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return two rankings (`item`, `value`, `rank`) per `lang` and `source`, labeled by `part`.

    'pair' ranks all other sources of the language by the L1 distance between their shares and the
    group's. 'term' ranks up to `top_terms` terms that occur in the group by how much their share
    exceeds the language-wide share.
    """
    texts = docs.select(
        *(F.col(name).cast("string") for name in (*_GROUP_KEY, "text"))
    ).fillna("")
    with storage.workspace(docs.sparkSession) as materialize:
        partial_counts = materialize(compute_partial_term_counts(texts))
        vocabulary = materialize(
            find_frequent_terms(partial_counts, config.min_documents, materialize)
        )
        counts = materialize(_count_terms(partial_counts, vocabulary))
        langs, groups = _compute_totals(texts, vocabulary, counts, materialize)
        shares = null_safe_join(counts, groups, _GROUP_KEY).withColumn(
            "share", _smoothed_share("count", config)
        )
        pairs = _rank_values(_distances(shares, groups, config), "pair")
        terms = _rank_values(
            _compute_excess_shares(shares, counts, langs, config), "term"
        )
        return storage.stage(
            pairs.union(terms.filter(F.col("rank") <= config.top_terms))
        )


def _count_terms(partial_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count vocabulary terms per group. A Bloom filter drops most others before the shuffle."""
    candidates = BloomFilter.of(vocabulary).screen(partial_counts)
    counts = candidates.groupBy(*_GROUP_KEY, "term").agg(F.sum("count").alias("count"))
    return null_safe_join(counts, broadcast_if_small(vocabulary), _TERM_KEY, "inner")


def _compute_totals(
    texts: DataFrame,
    vocabulary: DataFrame,
    counts: DataFrame,
    materialize: storage.Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the `total` per language and per group, with the language's `n_terms` and `n_sources`."""
    zero_counts = texts.select(*_GROUP_KEY, F.lit(0).alias("count")).distinct()
    totals = zero_counts.union(counts.drop("term")).groupBy(*_GROUP_KEY)
    totals = materialize(totals.agg(F.sum("count").alias("total")))
    langs = materialize(
        totals.groupBy("lang")
        .agg(F.sum("total").alias("total"), F.count("*").alias("n_sources"))
        .join(
            vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms")),
            "lang",
            "left",
        )
        .fillna({"n_terms": 0})
    )
    groups = materialize(null_safe_join(totals, langs.drop("total"), ["lang"]))
    return broadcast_if_small(langs), broadcast_if_small(groups)


def _smoothed_share(count_col: str, config: DivergenceConfig) -> Column:
    numerator = F.col(count_col).cast("bigint") + config.smoothing
    denominator = F.greatest(
        F.col("total") + config.smoothing * F.col("n_terms"), F.lit(1)
    )
    # Fall back to decimal: the product overflows 64 bits at about nine billion occurrences of a term.
    products = (
        F.try_multiply(numerator, F.lit(config.scale)),
        numerator.cast("decimal(19,0)") * config.scale,
    )
    return 1 + F.coalesce(
        *(F.call_function("div", product, denominator) for product in products)
    )


def _compute_excess_shares(
    shares: DataFrame, counts: DataFrame, langs: DataFrame, config: DivergenceConfig
) -> DataFrame:
    lang_counts = counts.groupBy(*_TERM_KEY).agg(F.sum("count").alias("count"))
    lang_shares = null_safe_join(lang_counts, langs, ["lang"]).withColumn(
        "usual", _smoothed_share("count", config)
    )
    return (
        null_safe_join(shares, lang_shares.select(*_TERM_KEY, "usual"), _TERM_KEY)
        .withColumn("item", F.col("term").cast("string"))
        .withColumn("value", F.col("share") - F.col("usual"))
        .filter(F.col("value") > 0)
    )


def _distances(
    shares: DataFrame, groups: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Compute the pairwise L1 distances between the sources of each language, summed over tiles.

    Terms are hash-partitioned into slices and sources into bands; a tile is one slice of two bands.
    The input is sparse: a group shuffles only the terms it contains, plus one null-term row per
    slice that holds the default share of its absent terms.
    """
    n_slices = F.greatest(F.ceil(F.col("n_terms") / config.tile_terms), F.lit(1))
    n_bands = F.ceil(F.col("n_sources") / config.tile_sources)
    default_shares = (
        groups.withColumn("count", F.lit(0))
        .withColumn("share", _smoothed_share("count", config))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    return (
        shares.withColumn("slice", F.pmod(F.xxhash64("term"), n_slices))
        .unionByName(default_shares, allowMissingColumns=True)
        .withColumn("band", F.pmod(F.xxhash64("source"), n_bands))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_bands - 1)))
        .withColumn(
            "tile", F.least("band", "partner") * n_bands + F.greatest("band", "partner")
        )
        .drop("count", "total", "n_sources")
        .groupBy("lang", "slice", "tile")
        .applyInArrow(
            _compute_tile_divergence,
            "lang string, source string, item string, value bigint",
        )
        .groupBy(*_GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergence(tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances.

    Slice 0 adds a baseline that treats all terms as absent; each slice corrects it for its own terms.
    """
    sources = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    default_shares, bands, partners = (
        sources[name].to_numpy() for name in ("share", "band", "partner")
    )
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(
        term_rows["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares[source_indices, terms.indices.to_numpy()] = term_rows["share"].to_numpy()

    n_absent = sources["n_terms"][0].as_py() if sources["slice"][0].as_py() == 0 else 0
    n_absent -= len(terms.dictionary)
    distances = np.stack(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    distances += n_absent * np.abs(default_shares[:, None] - default_shares)
    left_indices, right_indices = np.nonzero(
        (partners[:, None] == bands) & ~np.eye(len(sources), dtype=bool)
    )
    return pa.table(
        {
            "lang": sources["lang"].take(left_indices),
            "source": sources["source"].take(left_indices),
            "item": sources["source"].take(right_indices),
            "value": distances[left_indices, right_indices],
        }
    )


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return values.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
