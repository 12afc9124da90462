"""Exact clustering of sets by Jaccard similarity, without an all-pairs comparison.

1. Count member frequencies and prune sets with too many unique members to match anything. Reduce
   the rest to their size and *core* (the members shared with other sets), and deduplicate on those.
2. Partition sets by length, so that matches fall in the same or an adjacent partition. Within each
   partition, build posting lists for the rarest members of each core. Any matching set must
   contain one of these members (prefix filtering).
3. Compare each set with the leader (the most central set) of each of its posting lists. This
   connects a cluster of near-duplicates of any size in linear time.
4. Compare sets that share a posting list but are still in different components, unless the
   positional filter rules out a match. The filter is evaluated per *shape* (set size and number of
   remaining core members) rather than per set.

The bounds come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Only built-in DataFrame functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.components import contract_to_stars, relabel_with_component_ids
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.operators.joins import broadcast_if_small, salted_join, null_safe_join

# Skip generating intra-component pairs when a component has more sets than this in a posting list.
_CLAN_SIZE = 32
_POSTING_LIST_KEYS = ["member", "partition"]


def cluster_similar_sets(
    sets: DataFrame, percent: int, materialize: storage.Materializer
) -> DataFrame:
    """Return `doc_id` and `component_id` for each set that is connected to a set with a lower id.

    `sets` must be materialized, with a unique `doc_id` and an array of distinct integer `members`.
    Two non-empty sets are linked if their Jaccard similarity is at least `percent` percent.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    cores = materialize(_build_set_cores(sets, percent, materialize))
    distinct_cores = materialize(keep_first_per_key(cores, ["digest"], "doc_id"))
    postings = materialize(_entries(distinct_cores, percent))

    def build_components(pairs: DataFrame) -> DataFrame:
        return broadcast_if_small(
            contract_to_stars(_confirmed(pairs, distinct_cores, percent), materialize)
        )

    leader_stars = build_components(_pair_with_leaders(postings, percent))
    remaining_stars = build_components(
        _find_unresolved_pairs(
            relabel_with_component_ids(postings, "component_id", leader_stars),
            percent,
            materialize,
        )
    )

    # Sets with the same digest share a component only if they match each other or some other set.
    is_self_match = _meets_jaccard_threshold(
        F.size("core"), F.col("size"), F.col("size"), percent
    )
    components = distinct_cores.select("digest", "doc_id", is_self_match).toDF(
        "digest", "component_id", "whole"
    )
    for stars in (leader_stars, remaining_stars):
        components = relabel_with_component_ids(components, "component_id", stars)
    is_connected = (F.some("whole") | (F.count("*") > 1)).alias("holds")
    connected_ids = (
        components.groupBy("component_id")
        .agg(is_connected)
        .filter("holds")
        .select("component_id")
    )
    components = null_safe_join(components, connected_ids, ["component_id"], "semi")
    return (
        null_safe_join(
            cores.select("doc_id", "digest"), components, ["digest"], "inner"
        )
        .filter(F.col("component_id") < F.col("doc_id"))
        .select("doc_id", "component_id")
    )


def length_partition(size: Column, percent: int) -> Column:
    """Map a set size to a partition number that differs by at most 1 between matching sets."""
    # The extra 0.1 absorbs floating-point error in the logarithms and keeps the ratio above 1.
    return F.floor(F.log(size) / math.log(100.1 / percent))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check 100 * overlap >= percent * union, where union = size + other_size - overlap."""
    return (100 + percent) * overlap.cast("bigint") >= percent * (size + other_size)


def _passes_positional_filter(
    shape: Column, other_shape: Column, percent: int
) -> Column:
    """Check whether two shapes can match, given the members remaining from their first shared one."""
    return _meets_jaccard_threshold(
        F.least(shape["left"], other_shape["left"]),
        shape["size"],
        other_shape["size"],
        percent,
    )


def _build_set_cores(
    sets: DataFrame, percent: int, materialize: storage.Materializer
) -> DataFrame:
    """Return each candidate set's `size`, `core` (rarest member first) and a `digest` of both."""
    sized_sets = sets.select(
        "doc_id", "members", F.size("members").cast("bigint").alias("size")
    )
    member = F.explode("members").alias("member")
    is_unique = F.col("count") == 1
    # Compute each shared member's frequency and each set's unique member count in a single pass.
    counts = materialize(
        sets.select("doc_id", member)
        .groupBy("member")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
        .groupBy(
            F.when(~is_unique, F.col("member")).alias("member"),
            F.when(is_unique, F.col("doc_id")).alias("doc_id"),
        )
        .agg(F.sum("count").alias("count"))
    )
    unique_counts, shared_counts = (
        counts.select(key, "count").dropna() for key in ("doc_id", "member")
    )
    n_shared = F.col("size") - F.coalesce("count", F.lit(0))
    candidates = sized_sets.drop("members").join(unique_counts, "doc_id", "left")
    candidates = materialize(
        candidates.filter(100 * n_shared >= percent * F.col("size")).select("doc_id")
    )
    postings = sized_sets.join(broadcast_if_small(candidates), "doc_id", "semi")
    postings = postings.select("doc_id", "size", member)
    return (
        null_safe_join(postings, broadcast_if_small(shared_counts), ["member"], "inner")
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "member")))["member"].alias(
                "core"
            )
        )
        .withColumn("digest", F.unhex(F.sha2(F.to_json(F.struct("size", "core")), 256)))
    )


def _entries(kinds: DataFrame, percent: int) -> DataFrame:
    """Build the prefix index from the distinct cores in `kinds`.

    Returns one posting per set and prefix member, with the set's `shape` at that member. Posting
    lists with only one set are dropped.
    """
    min_overlap = F.ceil(F.col("size") * percent / 100)
    postings = (
        kinds.withColumn("n_core", F.size("core"))
        .withColumn(
            "core", F.slice("core", 1, (F.col("n_core") - min_overlap + 1).cast("int"))
        )
        .select(
            "doc_id", "size", "n_core", F.posexplode("core").alias("place", "member")
        )
        .select(
            "member",
            "doc_id",
            F.col("doc_id").alias("component_id"),
            (F.col("n_core") / F.col("size")).alias("centrality"),
            F.struct("size", (F.col("n_core") - F.col("place")).alias("left")).alias(
                "shape"
            ),
        )
    )
    shared_members = (
        postings.groupBy("member").count().filter(F.col("count") > 1).select("member")
    )
    return null_safe_join(postings, shared_members, ["member"], "semi")


def _explode_length_partitions(
    rows: DataFrame, percent: int, *offsets: int
) -> DataFrame:
    base_partition = length_partition(F.col("shape.size"), percent)
    return rows.withColumn(
        "partition",
        F.explode(F.array(*(base_partition + offset for offset in offsets))),
    )


def _pair_with_leaders(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each set with its posting lists' leaders: the sets with the fewest rare members."""
    partitioned = _explode_length_partitions(postings, percent, 0, 1)
    remaining_ratio = F.col("shape.left") / F.col("shape.size")
    leader = F.max(F.struct(remaining_ratio, "centrality", "doc_id", "shape")).alias(
        "leader"
    )
    return (
        null_safe_join(
            partitioned,
            partitioned.groupBy(*_POSTING_LIST_KEYS).agg(leader),
            _POSTING_LIST_KEYS,
        )
        .filter(
            _passes_positional_filter(F.col("shape"), F.col("leader.shape"), percent)
        )
        .withColumns(
            dict.fromkeys(["other_id", "other_component"], F.col("leader.doc_id"))
        )
    )


def _find_unresolved_pairs(
    postings: DataFrame, percent: int, materialize: storage.Materializer
) -> DataFrame:
    """Generate all candidate pairs that may still be in different components."""
    component_counts = postings.groupBy("member", "component_id").count()
    mixed_lists = (
        component_counts.groupBy("member")
        .agg((F.count("*") > 1).alias("mixed"))
        .filter("mixed")
    )
    component_counts = null_safe_join(
        component_counts, mixed_lists.select("member"), ["member"], "semi"
    )
    large_component_id = F.when(F.col("count") > _CLAN_SIZE, F.col("component_id"))
    postings = materialize(
        null_safe_join(postings, component_counts, ["member", "component_id"], "inner")
        .withColumn("shape", F.col("shape").withField("clan", large_component_id))
        .select("member", "doc_id", "component_id", "shape")
    )
    shapes = postings.select("member", "shape").distinct()
    shape = F.col("shape")
    other_shape = F.col("other_shape")
    larger_shapes = _explode_length_partitions(shapes, percent, 0).withColumnRenamed(
        "shape", "other_shape"
    )
    shape_pairs = materialize(
        salted_join(
            _explode_length_partitions(shapes, percent, 0, 1),
            larger_shapes,
            _POSTING_LIST_KEYS,
            "inner",
        )
        .filter(
            (shape <= other_shape)
            & _passes_positional_filter(shape, other_shape, percent)
        )
        .filter(F.coalesce(shape["clan"] != other_shape["clan"], F.lit(True)))
        .drop("partition")
    )
    left_postings = materialize(
        salted_join(postings, shape_pairs, ["member", "shape"], "inner")
    )
    right_postings = postings.toDF(
        "member", "other_id", "other_component", "other_shape"
    )
    return salted_join(
        left_postings, right_postings, ["member", "other_shape"], "inner"
    )


def _confirmed(pairs: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """Verify cross-component pairs on their full cores and return the edges between components."""
    doc_ids = (F.col("doc_id"), F.col("other_id"))
    component_ids = (F.col("component_id"), F.col("other_component"))
    edges = pairs.filter(component_ids[0] != component_ids[1]).select(
        F.greatest(*doc_ids).alias("doc_id"),
        F.least(*doc_ids).alias("other_id"),
        F.greatest(*component_ids).alias("high"),
        F.least(*component_ids).alias("low"),
    )
    cores = kinds.select("doc_id", "size", "core")
    edges_with_cores = null_safe_join(edges.distinct(), cores, ["doc_id"], "inner")
    other_cores = cores.toDF("other_id", "other_size", "other_core")
    overlap = F.size(F.array_intersect("core", "other_core"))
    return (
        null_safe_join(edges_with_cores, other_cores, ["other_id"], "inner")
        .filter(
            _meets_jaccard_threshold(
                overlap, F.col("size"), F.col("other_size"), percent
            )
        )
        .select("high", "low")
    )
