"""Dataset manifest stored as a persistent Merkle tree, with an inclusion proof for each row.

Each row is a leaf. A source's leaves are sorted by `doc_id`, and groups of `arity` nodes are hashed
into a parent, level by level, until only the source's *subroot* remains; a single leaf is its own
subroot. The subroots, sorted by source, are combined into the *root* in the same way. Digests are
hex-encoded SHA-256.

The tree is immutable and stored in aligned *blocks* of a few levels each. A row that differs from
its leaf creates a new *version* of the tree by path copying: only the leaf's ancestors are copied,
first within its block and then along the block's path to the root, and all other nodes are shared.
Those paths are propagated down once, tier by tier, so versions are never gathered in the upper
blocks and no task holds more than one block of a source at a time.

Null has its own encoding in every column, so it hashes differently from '', and a null source or id
sorts first. Texts are never truncated before hashing. Every row is a leaf, including duplicates;
leaves with the same id are ordered by digest. Other columns are ignored, and an empty table has no
root.
"""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.matches import let
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ordering import add_sorted_prefix_sum
from rollbook.sinks.publish import publishing

_METADATA_FILE = "manifest.json"
_BLOCK_KEY = ["source", "block_no"]
# The left and right siblings of a node's ancestor at each level, from the bottom up.
_PROOF_PATH_TYPE = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class TreeConfig:
    """The `columns` hashed into each leaf and the tree's `arity`. `block_levels` affects no digest."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 5

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs two children or more, and a block one level or more"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes in the bottom level of a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return a row's digest. Values are encoded as `<byte length>:<value>`, or `-` if null."""
        values = (F.col(name).cast("string") for name in self.columns)
        length_prefixed = (
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


class Manifest:
    """Reader for the manifest `write_manifest` published at `location`. `root` is None if empty."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        metadata = json.loads(
            storage.read_text(spark, posixpath.join(location, _METADATA_FILE))
        )
        self.root: str | None = metadata["root"]
        self.shape = TreeConfig(**metadata["shape"])

    def leaves(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, `digest` and 0-based index in its source (`place`)."""
        return self._table("leaves")

    def subroots(self) -> DataFrame:
        """Return each `source` with its `digest` and its index among the sources (`place`)."""
        return self._table("subroots")

    def nodes(self) -> DataFrame:
        """Return the `digest` and `children` of each internal node. All versions share these."""
        levels = (
            self._table("blocks").select("levels").union(self._table("upper_blocks"))
        )
        child_levels = F.slice("levels", 1, F.size("levels") - 1)
        sibling_groups = F.flatten(
            F.transform(
                child_levels, lambda level: _chunk_level(level, self.shape.arity)
            )
        )
        return levels.select(F.inline(F.transform(sibling_groups, _build_node)))

    def proofs(self) -> DataFrame:
        """Return each leaf's inclusion proof: `doc_id`, `leaf`, `subroot`, `root` and sibling `path`."""
        return self._with_proofs(self.leaves().select("doc_id", "source", "place"))

    def versions(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs` against its matching leaf, or else the first leaf with its id.

        The result has that leaf's proof, the root of the version in which only this row replaces
        the leaf (`folded_root`), and the nodes (digest, children) `copied` for that version, from
        the new leaf upwards. An unchanged row copies nothing and is `verified`. A row with an
        unknown id has no proof and is not verified.
        """
        first_position = F.min(F.struct("source", "place"))
        rows = docs.select(
            F.col("doc_id").cast("bigint"), self.shape.leaf().alias("digest")
        )
        for join_key in ("digest", "doc_id"):
            positions = (
                self.leaves()
                .groupBy(join_key)
                .agg(first_position.alias(f"by_{join_key}"))
            )
            rows = null_safe_join(rows, positions, [join_key])
        rows = rows.withColumn("found", F.coalesce("by_digest", "by_doc_id"))
        rows_with_proofs = self._with_proofs(rows.select("doc_id", "digest", "found.*"))
        recomputed_root = F.element_at("copied", -1)["digest"]
        is_unchanged = F.col("digest") == F.col("leaf")
        return (
            rows_with_proofs.withColumn(
                "copied", recompute_path_nodes(F.col("digest"), F.col("path"))
            )
            .withColumns(
                {
                    "copied": F.when(is_unchanged, F.array()).otherwise(
                        F.col("copied")
                    ),
                    "folded_root": recomputed_root,
                    "verified": F.coalesce(
                        recomputed_root == F.col("root"), F.lit(False)
                    ),
                }
            )
            .drop("digest")
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` whose rows in `docs` differ from the manifest, with the `change` type.

        The type is 'added' if the id has more rows than leaves, 'removed' if fewer, else 'changed'.
        """
        rows = self.versions(docs).select(
            "doc_id", F.when(F.col("verified"), F.col("leaf"))
        )
        deltas = self.leaves().select("doc_id", "digest", F.lit(-1).alias("surplus"))
        deltas = deltas.union(rows.withColumn("surplus", F.lit(1)))
        net_count = F.sum("surplus")
        change = (
            F.when(net_count > 0, "added")
            .when(net_count < 0, "removed")
            .otherwise("changed")
        )
        net_deltas = deltas.groupBy("doc_id", "digest").agg(net_count.alias("surplus"))
        return (
            net_deltas.filter(F.col("surplus") != 0)
            .groupBy("doc_id")
            .agg(change.alias("change"))
        )

    def _with_proofs(self, rows: DataFrame) -> DataFrame:
        """Join each row to its block and replace `source` and `place` with the proof columns."""
        joined = null_safe_join(
            _assign_blocks(rows, self.shape), self._table("blocks"), _BLOCK_KEY
        )
        return joined.select(
            *rows.drop("source", "place").columns,
            F.col("levels")[0][F.col("slot")].alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            _proof_path(self.shape).alias("path"),
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(posixpath.join(self._location, name))


def write_manifest(
    docs: DataFrame, location: str, config: TreeConfig = TreeConfig()
) -> Manifest:
    """Publish the manifest of `docs`, which must have `doc_id`, `source` and `config.columns`."""
    spark = docs.sparkSession
    with publishing(spark, location) as staging_dir, storage.workspace(
        spark
    ) as materialize:

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return storage.store(df, posixpath.join(staging_dir, name))

        def add_positions(
            nodes: DataFrame, group_cols: list[str], order_cols: list[str]
        ) -> DataFrame:
            indexed = add_sorted_prefix_sum(
                nodes, group_cols, order_cols, F.lit(1), materialize
            )
            return indexed.withColumnRenamed("preceding", "place")

        keys = F.col("doc_id").cast("bigint"), F.col("source").cast("string")
        hashed = materialize(docs.select(*keys, config.leaf().alias("digest")))
        leaves = write_table(
            "leaves", add_positions(hashed, ["source"], ["doc_id", "digest"])
        )
        tiers = _build_tiers(leaves, config, materialize)
        subroots = write_table(
            "subroots", add_positions(_source_roots(tiers), [], ["source"])
        )
        # Build the top-level tree by treating the subroots as the leaves of a single source.
        root_tiers = _build_tiers(
            materialize(subroots.withColumn("source", F.lit(""))), config, materialize
        )

        root_path = _source_roots(root_tiers).select(
            "source", F.array().cast(_PROOF_PATH_TYPE).alias("above")
        )
        subroot_paths = _child_block_paths(
            _propagate_paths(root_tiers, root_path, config), config
        ).drop("source")
        top_block_paths = subroots.join(
            subroot_paths.withColumnRenamed("block_no", "place"), "place"
        )
        top_block_paths = materialize(
            top_block_paths.select("source", F.col("digest").alias("subroot"), "above")
        )
        write_table("blocks", _propagate_paths(tiers, top_block_paths, config))
        write_table(
            "upper_blocks",
            reduce(DataFrame.union, [*tiers[1:], *root_tiers]).select("levels"),
        )

        root = _source_roots(root_tiers).first()
        metadata = {"root": root and root.digest, "shape": asdict(config)}
        storage.write_text(
            spark, posixpath.join(staging_dir, _METADATA_FILE), json.dumps(metadata)
        )
    return Manifest(spark, location)


def recompute_path_nodes(leaf: Column, path: Column) -> Column:
    """Recompute the nodes (digest, children) from `leaf` up to the root, using the siblings in `path`.

    A proof is valid if the last node's digest equals the root.
    """

    def append_parent(nodes: Column, siblings: Column) -> Column:
        child = F.array(F.element_at(nodes, -1)["digest"])
        return F.array_append(
            nodes,
            let(F.concat(siblings["left"], child, siblings["right"]), _build_node),
        )

    leaf_node = F.struct(
        leaf.alias("digest"), F.array().cast("array<string>").alias("children")
    )
    return F.aggregate(path, F.array(leaf_node), append_parent)


def sibling_digests(path: Column) -> Column:
    """Flatten a proof path into its sibling digests, level by level and from left to right."""
    return F.flatten(
        F.transform(
            path, lambda siblings: F.concat(siblings["left"], siblings["right"])
        )
    )


def _build_node(children: Column) -> Column:
    return F.struct(
        _hash_children(children).alias("digest"), children.alias("children")
    )


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _chunk_level(level: Column, arity: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(level), F.lit(arity))
    return F.transform(starts, lambda start: F.slice(level, start, arity))


def _assign_blocks(nodes: DataFrame, config: TreeConfig) -> DataFrame:
    return nodes.withColumns(
        {
            "block_no": F.call_function("div", "place", F.lit(config.block_size)),
            "slot": (F.col("place") % config.block_size).cast("int"),
        }
    )


def _build_tiers(
    nodes: DataFrame, config: TreeConfig, materialize: storage.Materializer
) -> list[DataFrame]:
    """Build the tiers of blocks above `nodes` (source, place, digest), from the bottom up.

    Each block stores its digests in `levels`. Only a source's top block (`is_top`) may have fewer
    levels than the others, because a single trailing node in a wider level still gets a parent.
    """

    def append_parent_level(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        parents = F.transform(_chunk_level(level, config.arity), _hash_children)
        reached_root = F.col("is_top") & (F.size(level) == 1)
        return F.when(reached_root, levels).otherwise(F.array_append(levels, parents))

    bottom_level = F.sort_array(F.collect_list(F.struct("slot", "digest")))["digest"]
    levels = F.aggregate(
        F.array_repeat(F.lit(0), config.block_levels),
        F.array("bottom"),
        append_parent_level,
    )
    tiers = []
    while not tiers or not nodes.isEmpty():
        top_flags = nodes.groupBy("source").agg(
            (F.count("*") <= config.block_size).alias("is_top")
        )
        blocks = (
            _assign_blocks(nodes, config)
            .groupBy(*_BLOCK_KEY)
            .agg(bottom_level.alias("bottom"))
        )
        blocks = null_safe_join(blocks, top_flags, ["source"])
        tiers.append(
            materialize(blocks.select(*_BLOCK_KEY, "is_top", levels.alias("levels")))
        )
        non_top_blocks = tiers[-1].filter(~F.col("is_top"))
        nodes = non_top_blocks.select(
            "source", F.col("block_no").alias("place"), _root_digest()
        )
    return tiers


def _root_digest() -> Column:
    return F.element_at("levels", -1)[0].alias("digest")


def _source_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, tiers).filter("is_top").select("source", _root_digest())
    )


def _propagate_paths(
    tiers: Sequence[DataFrame], top_block_paths: DataFrame, config: TreeConfig
) -> DataFrame:
    """Return the bottom tier with each block's path to the root (`above`).

    `top_block_paths` has that path for each source's top block. Its other columns are propagated too.
    """
    bottom_tier, *upper_tiers = tiers
    blocks = null_safe_join(bottom_tier.filter("is_top"), top_block_paths, ["source"])
    if upper_tiers:
        child_paths = _child_block_paths(
            _propagate_paths(upper_tiers, top_block_paths, config), config
        )
        blocks = blocks.unionByName(
            null_safe_join(
                bottom_tier.filter(~F.col("is_top")), child_paths, _BLOCK_KEY
            )
        )
    return blocks.drop("is_top")


def _child_block_paths(blocks: DataFrame, config: TreeConfig) -> DataFrame:
    """Return the number and path of the child block rooted at each bottom-level node of `blocks`."""
    slots = F.sequence(F.lit(0), F.size(F.col("levels")[0]) - 1)
    child_block_no = F.col("block_no") * config.block_size + F.col("slot")
    nodes = blocks.withColumn("slot", F.explode(slots))
    return nodes.withColumns(
        {"block_no": child_block_no, "above": _proof_path(config)}
    ).drop("levels", "slot")


def _proof_path(config: TreeConfig) -> Column:
    """Build the proof path from `slot` through its block's `levels`, followed by the `above` path."""
    subtree_sizes = F.lit(
        [config.arity**height for height in range(config.block_levels)]
    )

    def get_siblings(level: Column, height: Column) -> Column:
        position = F.call_function("div", "slot", subtree_sizes[height]).cast("int")
        n_left = position % config.arity
        return F.struct(
            F.slice(level, position - n_left + 1, n_left).alias("left"),
            F.slice(level, position + 2, config.arity - n_left - 1).alias("right"),
        )

    return F.concat(
        F.transform(F.slice("levels", 1, F.size("levels") - 1), get_siblings), "above"
    )
