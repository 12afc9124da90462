"""Near-duplicate embedding detection by cosine similarity, using dual cover tree traversal.

Spark builds and traverses the top of the tree. The vectors of each label are partitioned around
pivots, level by level, until each *cell* fits in a task. At each level, a pair of cells is pruned
if their distance and covering radii rule out any match, and linked in full if they guarantee that
all points match, so a cluster of near duplicates costs linear work. Each remaining pair of cells
goes to a task, which continues with the cover trees of both cells. Tasks return link counts and
spanning edges, never the pairs themselves.

The result is exact, but pruning depends on the data. With uniformly distributed high-dimensional
vectors, most cell pairs survive and the work is quadratic in the number of vectors per label. The
same holds for a loose cluster whose members are more than half the distance threshold apart.

Vectors are never linked if they are null, empty or zero, contain a null or non-finite value, or
have a null label or id. Vectors of different lengths are not linked to each other. Rows with the
same id are deduplicated to the greatest (label, embedding). Other columns are ignored, and an empty
input produces an empty result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.cover_tree import TOLERANCE, link_points, cosine_to_distance
from rollbook.llm.forests import min_id_per_component
from rollbook.llm.matches import let
from rollbook.operators.components import contract_to_stars, relabel_with_component_ids
from rollbook.operators.joins import broadcast_if_small, null_safe_join

CELL_SIZE = 4_096
_MAX_CHILDREN = 16


def group_near_vectors(
    vectors: DataFrame, cosine: float = 0.93, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) with the same label and similarity >= `cosine`.

    Returns one row per `vec_id` with `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether that is its own
    id).
    """
    with storage.workspace(vectors.sparkSession) as materialize:
        normalized = materialize(
            vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.max(F.struct("label", "embedding")).alias("row"))
            .select(
                "vec_id",
                "row.label",
                _l2_normalize(F.col("row.embedding")).alias("unit"),
            )
        )
        # Deduplicate identical unit vectors into one point, identified by their smallest id.
        points = materialize(
            normalized.dropna()
            .groupBy("label", "unit")
            .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
        )
        links = materialize(_traverse_cells(points, cosine, cell_size, materialize))
        endpoints = F.greatest("point", "companion"), F.least("point", "companion")
        stars = contract_to_stars(
            links.select(*endpoints).toDF("high", "low"), materialize
        )
        link_counts = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))

        point_components = points.join(link_counts, "point", "left").withColumn(
            "component_id", F.col("point")
        )
        point_components = relabel_with_component_ids(
            point_components, "component_id", stars
        )
        keyed_vectors = normalized.withColumn(
            "unit", F.when(F.isnotnull("vec_id"), F.col("unit"))
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        component_id = F.coalesce("component_id", "vec_id")
        return storage.stage(
            null_safe_join(keyed_vectors, point_components, ["label", "unit"]).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _l2_normalize(embedding: Column) -> Column:
    """Return the unit vector in double precision, or null if the vector cannot be normalized."""

    def divide(vector: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda bound_divisor: F.transform(
                vector, lambda value: value / bound_divisor
            ),
        )

    def normalize(vector: Column) -> Column:
        max_abs = F.array_max(F.transform(vector, F.abs))
        is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
        # Dividing by a power of two is exact, and keeps the squares from overflow and underflow.
        rescaled = divide(
            vector, F.pow(2, F.least(F.floor(F.log2(max_abs)), F.lit(1023)))
        )
        return F.when(
            is_finite & (max_abs > 0), let(rescaled, lambda v: divide(v, _norm(v)))
        )

    return let(embedding.cast("array<double>"), normalize)


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(vector: Column | str, other: Column | str) -> Column:
    return _norm(F.zip_with(vector, other, lambda a, b: a - b))


def _traverse_cells(
    points: DataFrame, cosine: float, cell_size: int, materialize: storage.Materializer
) -> DataFrame:
    """Return (point, n_links, companion) rows, where `n_links` sums to each point's link count.

    The (point, companion) edges have the same connected components as the full set of links. A
    cell's id is the id of the point at its centre.
    """
    max_distance = cosine_to_distance(cosine)
    points = points.withColumn("dimensions", F.size("unit"))
    roots = points.groupBy("label", "dimensions").agg(F.min("point").alias("cell"))
    points = null_safe_join(
        points, broadcast_if_small(materialize(roots)), ["label", "dimensions"]
    )
    points = points.withColumns({"parent": F.col("cell"), "distance": F.lit(2.0)})
    cells = materialize(_compute_cell_stats(points))
    pairs = cells.select("cell", F.col("cell").alias("other"), "centre", "radius")

    link_dfs = []
    is_oversized = F.col("size") > cell_size
    while not (
        oversized_cells := cells.filter(is_oversized).join(pairs, "cell", "semi")
    ).isEmpty():
        points = materialize(
            _split_cells(points, oversized_cells, max_distance, cell_size, materialize)
        )
        cells = materialize(_compute_cell_stats(points))
        child_pairs = materialize(_expand_child_pairs(pairs, cells, max_distance))
        link_dfs.append(_link_fully_matched_cells(points, child_pairs.filter("whole")))
        pairs = child_pairs.filter(~F.col("whole")).select(*pairs.columns)

    visits = points.join(broadcast_if_small(pairs), "cell")
    visits = visits.filter(
        _euclidean_distance("unit", "centre")
        <= max_distance + TOLERANCE + F.col("radius")
    )
    link_dfs.append(
        _link_cells(visits.select("point", "copies", "unit", "cell", "other"), cosine)
    )
    return reduce(DataFrame.union, link_dfs)


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    return points.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.sum("copies").alias("n_vectors"),
        F.max(F.when(F.col("point") == F.col("cell"), F.col("unit"))).alias("centre"),
        F.max("distance").alias("radius"),
    )


def _expand_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return the (`cell`, `other`) child pairs that may contain a link.

    `whole` is true when every point of one cell is guaranteed to match every point of the other.
    """
    left_cells = cells.select(
        "parent", "cell", F.struct("centre", "radius").alias("own")
    )
    right_cells = cells.withColumnsRenamed({"parent": "other_parent", "cell": "other"})
    excess_distance = _euclidean_distance("own.centre", "centre") - max_distance
    radius_sum = F.col("own.radius") + F.col("radius") + TOLERANCE
    return (
        pairs.select(
            F.col("cell").alias("parent"), F.col("other").alias("other_parent")
        )
        .join(left_cells, "parent")
        .join(right_cells, "other_parent")
        .filter(excess_distance <= radius_sum)
        .select(
            "cell",
            "other",
            "centre",
            "radius",
            "n_vectors",
            (excess_distance < -radius_sum).alias("whole"),
        )
    )


def _split_cells(
    points: DataFrame,
    oversized_cells: DataFrame,
    max_distance: float,
    cell_size: int,
    materialize: storage.Materializer,
) -> DataFrame:
    """Sample pivots from each oversized cell and reassign its points to the nearest pivot.

    Pivots that lie close together indicate a cluster of near duplicates. The one with the smallest
    id becomes the *core* pivot, which takes only the points within `cover`, so that its radius stays
    small. The others are discarded, except that a cell's pivot with the largest id is always kept as
    a fallback for points that no other pivot takes.
    """
    n_children = F.least(F.ceil(2 * F.col("size") / cell_size), F.lit(_MAX_CHILDREN))
    cover_radius = F.least("radius", F.lit(max_distance)) / 2 - TOLERANCE
    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("point"), "point")
    )

    def classify_pivot(pivot: Column) -> Column:
        neighbours = F.filter(
            "pivots",
            lambda other: _euclidean_distance(other.unit, pivot.unit) < F.col("cover"),
        )
        has_min_id = F.array_min(neighbours["point"]) == pivot["point"]
        is_kept = has_min_id | (F.array_max("pivots.point") == pivot["point"])
        return F.when(
            is_kept, pivot.withField("core", (F.size(neighbours) > 1) & has_min_id)
        )

    pivots = materialize(
        # A constant limit lets each task prune its own rows before the shuffle.
        points.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= _MAX_CHILDREN)
        .join(
            oversized_cells.select(
                "cell", n_children.alias("children"), cover_radius.alias("cover")
            ),
            "cell",
        )
        .filter(F.col("drawn") <= F.col("children"))
        .groupBy("cell", "cover")
        .agg(F.collect_list(F.struct("point", "unit")).alias("pivots"))
        .withColumn("pivots", F.array_compact(F.transform("pivots", classify_pivot)))
    )

    def rank_pivot(pivot: Column) -> Column:
        def build_sort_key(distance: Column) -> Column:
            priority = (
                F.when(pivot["point"] == F.col("point"), 0)
                .when(pivot["core"], F.when(distance < F.col("cover"), 1).otherwise(3))
                .otherwise(2)
            )
            return F.struct(
                priority, distance.alias("distance"), pivot["point"].alias("cell")
            )

        return let(_euclidean_distance("unit", pivot["unit"]), build_sort_key)

    points_with_pivots = null_safe_join(points, broadcast_if_small(pivots), ["cell"])
    return points_with_pivots.withColumn(
        "nearest", F.array_min(F.transform("pivots", rank_pivot))
    ).select(
        "point",
        "copies",
        "unit",
        F.col("cell").alias("parent"),
        *(
            F.coalesce(f"nearest.{name}", name).alias(name)
            for name in ("cell", "distance")
        ),
    )


def _link_fully_matched_cells(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link each point to all vectors of its paired cells, using one edge to its own centre."""
    cell_link_counts = pairs.groupBy("cell").agg(
        F.sum("n_vectors").alias("gain"),
        F.some(F.col("cell") == F.col("other")).alias("own"),
    )
    n_links = F.col("gain") - F.when(F.col("own"), F.col("copies")).otherwise(0)
    member_edges = null_safe_join(points, cell_link_counts, ["cell"], "inner").select(
        "point", n_links, "cell"
    )
    centre_edges = pairs.select("cell", F.lit(0), "other")
    return member_edges.union(centre_edges).toDF("point", "n_links", "companion")


def _link_cells(visits: DataFrame, cosine: float) -> DataFrame:
    """Return `n_links` and the smallest connected id (`companion`) per cell pair and linked point."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("cell", "ascending"), ("point", "ascending")])
        cells = tile["cell"].to_numpy()
        ids = tile["point"].to_numpy()
        n_left = np.count_nonzero(cells == cells[0])
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        # If only one of two distinct cells contributed points, there is nothing to compare.
        if n_left < len(ids) or cells[0] == tile["other"][0].as_py():
            unit_vectors = (
                tile["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            )
            n_links, roots = link_points(
                unit_vectors, tile["copies"].to_numpy(), n_left, cosine
            )
        links = pa.table(
            {
                "point": ids,
                "n_links": n_links,
                "companion": min_id_per_component(roots, ids),
            }
        )
        return links.filter(n_links > 0)

    tiles = visits.withColumn("tile", F.sort_array(F.array("cell", "other"))).groupBy(
        "tile"
    )
    return tiles.applyInArrow(
        link_tile, "point bigint, n_links bigint, companion bigint"
    )
