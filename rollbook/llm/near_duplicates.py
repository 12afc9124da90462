"""Near-duplicate document clustering with similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are candidates whenever their
sketches share an LSH band (a *bucket*). Candidate pairs are never materialized. Instead, candidates
are partitioned into *tiles* of bounded size, where a task compares their full shingle sets and
emits one edge per linked document:

1. Each document is assigned to one tile of its largest bucket, and a small sample also probes a
   second tile. This connects a near-duplicate cluster of any size with linear work.
2. Buckets that still span several components are then searched exhaustively, skipping pairs within
   their largest component, so every candidate pair that could merge two components is checked.
3. Pages that share a template fill buckets without being linked, and their tile count would grow
   quadratically. These *oversized groups* go to the exact similarity join in `set_matching`
   instead, which filters on set size and on the rarest shingles.

Texts are never truncated. Null texts, texts without words and rows with a null id are never linked.
Rows with the same id count as one document, represented by the text with the smallest hash. Other
columns are ignored, and an empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.batches import in_small_batches, release_memory
from rollbook.llm.forests import min_id_per_component, union_components
from rollbook.llm.set_matching import cluster_similar_sets
from rollbook.llm.sketches import (
    compute_band_keys,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_similarity_sketches,
)
from rollbook.operators.components import contract_to_stars, relabel_with_component_ids
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.operators.joins import broadcast_if_small, null_safe_join

_PROBE_SAMPLE_ONE_IN = 8
_BYTES_PER_WEIGHT = 2_048
_LARGE_TILE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their `words`-word shingle sets reach `percent`% Jaccard similarity.

    LSH misses a pair of similarity s with probability about (1 - s ** band_bins) ** bands: by
    default 3 in a million at 0.8, and 1 in 10 ** 13 at 0.9. A tile holds one or two blocks of about
    `block_size` short documents, or fewer long ones. A group is oversized if the documents outside
    its largest component fill more than `crowd_blocks` blocks.
    """

    words: int = 5
    percent: int = 80
    bands: int = 42
    band_bins: int = 6
    block_size: int = 768
    crowd_blocks: int = 2


@in_small_batches
def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster `docs` (doc_id, text) into near-duplicate groups and return one row per `doc_id`.

    Each row has `n_shingles`, `component_id` (the smallest id in its connected component), `kept`
    (whether that is its own id), `n_rows` (the number of input rows with that id) and `version`
    (the hash of the text that was used).
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("version")
    )
    with storage.workspace(docs.sparkSession) as materialize:
        row_count = F.count("*").alias("n_rows")
        sketches = materialize(
            keep_first_per_key(
                _compute_sketches(rows, similarity), ["doc_id"], "version", row_count
            )
        )
        distinct_sets = materialize(
            keep_first_per_key(
                sketches.dropna(subset="fingerprint"), ["fingerprint"], "doc_id"
            )
        )

        doc_buckets = distinct_sets.select(
            "doc_id", "weight", F.explode("buckets").alias("bucket")
        )
        shared_buckets = (
            doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        candidates = materialize(
            null_safe_join(doc_buckets, shared_buckets, ["bucket"], "inner")
        )
        candidate_keys = materialize(
            distinct_sets.join(candidates, "doc_id", "semi").select("doc_id", "version")
        )
        texts = rows.join(
            broadcast_if_small(candidate_keys), candidate_keys.columns, "semi"
        ).drop("version")
        texts = materialize(texts.dropDuplicates(["doc_id"]))

        def build_stars(edges: DataFrame) -> DataFrame:
            return broadcast_if_small(contract_to_stars(edges, materialize))

        sampled_stars = build_stars(
            _verify_tiles(
                _sample_candidate_tiles(candidates, similarity, materialize),
                texts,
                similarity,
            )
        )
        labelled = relabel_with_component_ids(
            _as_singleton_components(candidates), "component_id", sampled_stars
        )
        members = _find_unresolved_groups(labelled, similarity, materialize)
        remaining_stars = build_stars(
            _find_group_edges(members, texts, similarity, materialize)
        )

        components = _as_singleton_components(distinct_sets).select(
            "fingerprint", "component_id"
        )
        for stars in (sampled_stars, remaining_stars):
            components = relabel_with_component_ids(components, "component_id", stars)
        component_id = F.coalesce("component_id", "doc_id")
        return storage.stage(
            null_safe_join(sketches, components, ["fingerprint"]).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                "n_rows",
                "version",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` in each near-duplicate group.

    All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, similarity)
    is_kept = F.col("kept")
    has_duplicate_id = F.col("n_rows") > 1
    affected_ids = broadcast_if_small(
        groups.filter(~is_kept | has_duplicate_id).select("doc_id")
    )
    kept_versions = broadcast_if_small(
        groups.filter(is_kept & has_duplicate_id).select("doc_id", "version")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(kept_versions, kept_versions.columns, "semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        rows.join(affected_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with the size, `fingerprint` and LSH `buckets` of its shingle set.

    The fingerprint is null for rows that cannot be linked.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], similarity.words)
            sketches = compute_similarity_sketches(
                shingle_sets, similarity.bands * similarity.band_bins
            )
            band_keys = compute_band_keys(sketches, similarity.bands)
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            is_unlinkable = (sizes == 0) | np.asarray(batch["doc_id"].is_null())
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "version", "weight")},
                    "n_shingles": sizes,
                    "fingerprint": pa.array(digests, pa.binary(), mask=is_unlinkable),
                    "buckets": pa.array(list(band_keys), pa.list_(pa.int64())),
                }
            )
            release_memory()

    weight = F.ceil(F.octet_length("text") / _BYTES_PER_WEIGHT).cast("int")
    return rows.withColumn(
        "weight", F.least(weight, F.lit(similarity.block_size))
    ).mapInArrow(
        sketch_batches,
        "doc_id bigint, version bigint, weight int, n_shingles bigint, fingerprint binary, "
        "buckets array<bigint>",
    )


def _as_singleton_components(df: DataFrame) -> DataFrame:
    return df.withColumn("component_id", F.col("doc_id"))


def _sample_candidate_tiles(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Assign each document to a random block of its largest bucket.

    A sample of documents also probes one block of a random bucket.
    """
    largest_bucket = F.max_by("bucket", F.struct("count", "bucket"))
    is_probe = F.pmod(F.xxhash64("doc_id"), _PROBE_SAMPLE_ONE_IN) == 0
    probe_bucket = F.when(is_probe, F.min_by("bucket", F.xxhash64("doc_id", "bucket")))
    assignments = materialize(
        candidates.groupBy("doc_id", "weight")
        .agg(F.array_compact(F.array(largest_bucket, probe_bucket)).alias("groups"))
        .select("doc_id", "weight", F.posexplode("groups").alias("visit", "group"))
    )
    block_counts = assignments.groupBy("group").agg(
        _num_blocks(F.sum("weight"), similarity).alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id", "visit"), "blocks")
    return _as_singleton_components(
        null_safe_join(assignments, block_counts, ["group"])
    ).select(
        "doc_id",
        "component_id",
        "group",
        block.alias("tile"),
        F.lit(False).alias("settled"),
    )


def _find_unresolved_groups(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Materialize the members of buckets that span several components, with group block counts.

    Buckets with the same minimum component id form one group, so that a pair is not compared again
    for each band it shares. The group's largest component by weight is treated as *settled*.
    """
    min_component = F.min("component_id")
    max_component = F.max("component_id")
    bucket_groups = candidates.groupBy("bucket").agg(
        F.when(min_component < max_component, min_component).alias("group")
    )
    members = null_safe_join(candidates, bucket_groups.dropna(), ["bucket"], "inner")
    members = materialize(
        members.select("group", "doc_id", "component_id", "weight").distinct()
    )
    group_stats = (
        members.groupBy("group", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("component_id", F.struct("weight", "component_id")).alias(
                "heaviest"
            ),
            _num_blocks(F.max("weight"), similarity).alias("settled_blocks"),
            _num_blocks(F.sum("weight") - F.max("weight"), similarity).alias(
                "open_blocks"
            ),
        )
    )
    return materialize(null_safe_join(members, group_stats, ["group"]))


def _find_group_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Return the edges within all unresolved groups.

    A group needs no tiles if all of its documents also belong to oversized groups.
    """
    oversized_members = members.filter(F.col("open_blocks") > similarity.crowd_blocks)
    if oversized_members.isEmpty():
        return _verify_tiles(_build_unresolved_tiles(members), texts, similarity)
    oversized_group_docs = materialize(
        oversized_members.select("doc_id", "component_id").distinct()
    )
    tiled_groups = (
        members.join(oversized_group_docs, "doc_id", "anti").select("group").distinct()
    )
    edges = _verify_tiles(
        _build_unresolved_tiles(
            null_safe_join(members, tiled_groups, ["group"], "semi")
        ),
        texts,
        similarity,
    )
    return edges.union(
        _match_linked_documents(oversized_group_docs, texts, similarity, materialize)
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a group, unless both are settled."""
    is_settled = F.col("component_id") == F.col("heaviest")
    salt = F.xxhash64("doc_id")
    open_blocks = F.col("open_blocks")
    total_blocks = open_blocks + F.col("settled_blocks")
    block = F.when(is_settled, open_blocks + F.pmod(salt, "settled_blocks"))
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, open_blocks).otherwise(total_blocks) - 1
    )
    tile_id = F.least("block", "partner") * total_blocks + F.greatest(
        "block", "partner"
    )
    return (
        members.withColumn("block", block.otherwise(F.pmod(salt, open_blocks)))
        .withColumn("partner", F.explode(partner_blocks))
        .filter(F.col("partner") != F.col("block"))
        .select(
            "doc_id",
            "component_id",
            "group",
            tile_id.alias("tile"),
            is_settled.alias("settled"),
        )
    )


def _match_linked_documents(
    doc_components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: storage.Materializer,
) -> DataFrame:
    """Find edges between components with an exact similarity join, reading each text once."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch["text"], similarity.words)
            ]
            yield batch.drop_columns("text").append_column(
                "members", pa.array(shingle_sets)
            )

    selected_texts = texts.join(
        broadcast_if_small(doc_components), "doc_id", "semi"
    ).select("doc_id", "text")
    shingle_sets = materialize(
        selected_texts.mapInArrow(
            shingle_batches, "doc_id bigint, members array<bigint>"
        )
    )
    edges = cluster_similar_sets(shingle_sets, similarity.percent, materialize).toDF(
        "one", "other"
    )
    edges = relabel_with_component_ids(
        relabel_with_component_ids(edges, "one", doc_components),
        "other",
        doc_components,
    )
    return edges.select(F.greatest("one", "other"), F.least("one", "other"))


def _num_blocks(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(weight / similarity.block_size)


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets in each tile and return edges between matching components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), similarity.words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unsettled_indices = np.flatnonzero(~tile["settled"].to_numpy())
        # Jaccard test: 100 * intersection >= percent * union, with the union expanded.
        scaled_intersections = (100 + similarity.percent) * compute_intersection_sizes(
            shingle_sets, unsettled_indices
        )
        rows, columns = np.nonzero(
            scaled_intersections
            >= similarity.percent * (sizes[unsettled_indices, None] + sizes)
        )
        ids = tile["component_id"].to_numpy()
        min_ids = min_id_per_component(
            union_components(
                np.arange(len(shingle_sets)), unsettled_indices[rows], columns
            ),
            ids,
        )
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return pa.table({"high": ids[min_ids < ids], "low": min_ids[min_ids < ids]})

    grouped_tiles = tiles.join(texts, "doc_id").groupBy("group", "tile")
    return grouped_tiles.applyInArrow(verify_tile, "high bigint, low bigint")
