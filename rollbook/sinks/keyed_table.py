"""Merge-on-read upserts on plain Parquet.

Each commit is written to its own folder and becomes visible once its marker file exists, so commits
are atomic and their cost depends only on the rows they contain. Readers resolve each key to the
latest commit that contains it. Markers are named by commit number, so when two writers conflict,
the second one fails.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.operators.joins import (
    FEW_ROWS,
    broadcast_collected,
    collect_if_small,
    null_safe_join,
    key_range_filter,
    key_multi_range_filter,
)
from rollbook.operators.partitioning import group_by_high_cardinality

# Commit markers are paginated into numbered folders to avoid listing the full commit history.
_MARKERS_PER_PAGE = 100
_INTERNAL_COLUMNS = ("commit_no", "attempt", "bucket_no", "_cleared", "_newest")


class Commit(NamedTuple):
    """An incremental 'change', or a 'snapshot' that replaces commits `first` through `number`.

    `tier` is the compaction level, with 0 for an uncompacted change.
    """

    number: int
    kind: str
    first: int
    tier: int
    attempt: str


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports upserts by key.

    A key may have any number of rows. A table without `keys` is append-only. If `looked_up_by`
    names an integer column, the data is hash-partitioned by it into `buckets` folders and sorted by
    it; the bucketing must not change for the lifetime of the table. When a tier has more than
    `compact_every` commits, they are compacted into a single commit in the next tier.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compact_every: int = 16
    looked_up_by: str | None = None
    buckets: int = 8

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the table's active commits, oldest first."""
        commits_path = posixpath.join(self.location, "_commits")
        commits = []
        upper_bound = float("inf") if before is None else before
        for page in sorted(
            storage.list_names(self.spark, commits_path), key=int, reverse=True
        ):
            page_path = posixpath.join(commits_path, page)
            is_in_range = int(page) * _MARKERS_PER_PAGE < upper_bound
            marker_names = (
                storage.list_names(self.spark, page_path) if is_in_range else []
            )
            name_parts = (
                name.split("-") for name in marker_names if not name.startswith("_")
            )
            for number, kind in sorted(
                ((int(no), kind) for no, kind in name_parts), reverse=True
            ):
                if number < upper_bound:
                    marker_json = storage.read_text(
                        self.spark, f"{page_path}/{number}-{kind}"
                    )
                    commits.append(Commit(**json.loads(marker_json)))
                    upper_bound = commits[-1].first
        return commits[::-1]

    def has_commit(self, number: int) -> bool:
        """Return whether the table has a commit numbered `number` or higher."""
        return any(commit.number >= number for commit in self.commits())

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        like: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was before commit number `before`.

        `among` restricts the read with a semi join and may contain some or all of the key columns.
        `within` restricts it with a predicate on key columns. Both apply before version resolution,
        so only matching rows are compared. If the table has no commits, the result is an empty
        DataFrame with the schema of `like`.
        """
        commits = self.commits(before)
        if not commits:
            if like is None:
                raise FileNotFoundError(
                    f"nothing has been committed to {self.location}"
                )
            return like.limit(0)
        df = self._scan(commits)
        if within is not None:
            df = df.filter(within)
        if among is not None:
            df = self._matching(df, among.distinct())
        return _drop_tombstones(self._newest(df, commits, is_lookup=among is not None))

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, number: int | None = None
    ) -> DataFrame | None:
        """Delete all existing rows for the keys in `df` and `cleared`, and insert `df`.

        Returns `df` read back from storage. Streaming callers pass the batch ID as `number` for
        idempotency: if it is already committed, the write is skipped and None is returned.
        """
        commits = self.commits()
        next_number = commits[-1].number + 1 if commits else 0
        if number is not None and number < next_number:
            return None
        changes_df = df.withColumn("_cleared", F.lit(None).cast("boolean"))
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        number = next_number if number is None else number
        commits.append(self._commit(changes_df, number, "change", next_number, tier=0))
        self._compact(commits)
        return _drop_tombstones(self._scan(commits[-1:]))

    def _compact(self, commits: Sequence[Commit]) -> None:
        """Compact the latest commits if their tier is full, leaving higher tiers untouched."""
        start, tier = len(commits) - 1, 0
        while (
            tier_size := sum(commit.tier == tier for commit in commits[:start])
        ) >= self.compact_every:
            start, tier = start - tier_size, tier + 1
        if tier:
            to_compact = commits[start:]
            df = self._newest(self._scan(to_compact), to_compact).drop(
                "commit_no", "attempt", "_newest"
            )
            # Retain tombstones while older commits may still contain rows for the deleted keys.
            df = df if start else df.filter(F.col("_cleared").isNull())
            self._commit(
                df, to_compact[-1].number, "snapshot", to_compact[0].first, tier
            )

    def _matching(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi join `df` to `keys_df`, pruning buckets and Parquet pages for small key sets.

        Other key sets are never broadcast. Spark would estimate their size from their files, where
        a key takes a small fraction of the memory it needs in a join.
        """
        lookup_key = self.looked_up_by
        collected_keys = None
        if lookup_key in keys_df.columns:
            collected_keys = collect_if_small(
                keys_df.withColumn("bucket_no", self._bucket())
            )
        if collected_keys is not None:
            bucket_filter = F.col("bucket_no").isin(
                collected_keys["bucket_no"].unique().to_pylist()
            )
            pruned_df = df.filter(
                bucket_filter
                & key_multi_range_filter(lookup_key, collected_keys[lookup_key])
            )
            keys_df = broadcast_collected(
                collected_keys.drop_columns("bucket_no"), keys_df
            )
        else:
            pruned_df = df.filter(key_range_filter(keys_df))
            keys_df = keys_df.hint("merge")
        return null_safe_join(pruned_df, keys_df, keys_df.columns, "semi")

    def _newest(
        self, df: DataFrame, commits: Sequence[Commit], is_lookup: bool = False
    ) -> DataFrame:
        """Return the rows and tombstones from the latest commit for each key.

        Changed keys may be broadcast only if a row count confirms that the set is small. Lookups
        skip the count because it would run the lookup a second time.
        """
        if not self.keys or len(commits) == 1:
            return df
        changes_df = df.filter(F.col("commit_no") > commits[0].number).select(
            *self.keys, "commit_no"
        )
        change_count = 0 if is_lookup else changes_df.count()
        latest_df = group_by_high_cardinality(changes_df, self.keys, change_count).agg(
            F.max("commit_no").alias("_newest")
        )
        if is_lookup or change_count > FEW_ROWS:
            latest_df = latest_df.hint("merge")
        is_current = F.col("_newest").isNull() | (
            F.col("_newest") == F.col("commit_no")
        )
        return null_safe_join(df, latest_df, self.keys).filter(is_current)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema_json = storage.read_text(self.spark, self._schema_file(commits[-1]))
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.schema(
            schema.add("commit_no", "long").add("attempt", "string")
        )
        return reader.option("basePath", self.location).parquet(
            *map(self._folder, commits)
        )

    def _commit(
        self, df: DataFrame, number: int, kind: str, first_number: int, tier: int
    ) -> Commit:
        commit = Commit(number, kind, first_number, tier, uuid.uuid4().hex)
        partition_cols = list(self.partition_by)
        sort_cols = list(self.sort_by)
        if self.looked_up_by:
            df = df.withColumn("bucket_no", self._bucket())
            partition_cols = [*partition_cols, "bucket_no"]
            sort_cols = [self.looked_up_by, *sort_cols]
        if partition_cols:
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *sort_cols
            )
        elif sort_cols:
            df = df.orderBy(*sort_cols)
        df.write.partitionBy(*partition_cols).parquet(self._folder(commit))
        storage.write_text(self.spark, self._schema_file(commit), df.schema.json())

        page_path = posixpath.join(
            self.location, "_commits", str(number // _MARKERS_PER_PAGE)
        )
        temp_marker = posixpath.join(page_path, f"_{commit.attempt}")
        storage.write_text(self.spark, temp_marker, json.dumps(commit._asdict()))
        storage.rename(
            self.spark, temp_marker, posixpath.join(page_path, f"{number}-{kind}")
        )
        return commit

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.looked_up_by).cast("bigint")), F.lit(self.buckets)
        )

    def _folder(self, commit: Commit) -> str:
        return posixpath.join(
            self.location, f"commit_no={commit.number}", f"attempt={commit.attempt}"
        )

    def _schema_file(self, commit: Commit) -> str:
        return posixpath.join(self._folder(commit), "_schema.json")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_cleared").isNull()).drop(*_INTERNAL_COLUMNS)
