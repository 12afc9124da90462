"""Apply a vocabulary's byte pair encoding (BPE) merges to a whole batch of words at once.

All words share one flat token array. An inverted index maps each token pair, keyed by the rank of
the merged token, to its positions in that array. Merges are applied in rank order, each to all of
its positions in one vectorized step, and only the adjacent pairs are reindexed.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.batches import lengths_to_offsets

# Sentinel for word separators, slots vacated by a merge, and pairs that do not merge.
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules: two tokens merge if their concatenation is a token. Ranks are also token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (_NO_RANK << 32 | _NO_RANK, _NO_RANK)]
        ).T.copy()

    def replay(self, words: Sequence[str]) -> pa.ListArray:
        """Encode each word as token ids, merging the lowest rank first and the leftmost pair on ties.

        A word that is already in the vocabulary is encoded as that single token.
        """
        tokens, boundaries = self._lay_out(words)
        index = _PairIndex(np.append(self._rank(tokens[:-1], tokens[1:]), _NO_RANK))
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)

        while index.waiting:
            rank, positions = index.pop_lowest()
            if not len(positions):
                continue
            left = _drop_overlapping_pairs(positions, next_pos)
            successors = next_pos[next_pos[left]]
            # In a trained vocabulary, no merge creates a lower-ranked pair. If one does, that pair
            # must be merged before the occurrences further right.
            n_safe = self._safe_merges(rank, tokens[prev_pos[left]], tokens[successors])
            if n_safe < len(left):
                index.put(positions, np.full(len(positions), rank))
                left = left[:n_safe]
                successors = successors[:n_safe]

            right = next_pos[left]
            tokens[left], tokens[right], index.rank_at[right] = rank, _NO_RANK, _NO_RANK
            next_pos[left], prev_pos[successors] = successors, left
            affected = np.concatenate([left, prev_pos[left]])
            index.put(
                affected, self._rank(tokens[affected], tokens[next_pos[affected]])
            )

        is_token = tokens != _NO_RANK
        ids = tokens[is_token].astype(np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(is_token)[boundaries], ids)

    def _lay_out(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial tokens, with separators around each word, and the separator positions."""
        encoded = [word.encode() for word in words]
        lengths = np.array([len(word) + 1 for word in encoded], int)
        word_ranks = np.array(
            [self._ranks.get(word, _NO_RANK) for word in encoded], int
        )
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        ]
        boundaries = lengths_to_offsets(lengths)
        in_vocabulary = word_ranks != _NO_RANK
        tokens[boundaries] = tokens[:-1][np.repeat(in_vocabulary, lengths)] = _NO_RANK
        tokens[boundaries[:-1][in_vocabulary] + 1] = word_ranks[in_vocabulary]
        return tokens, boundaries

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _safe_merges(
        self, rank: int, prev_tokens: np.ndarray, next_tokens: np.ndarray
    ) -> int:
        """Return how many occurrences can be merged before a lower-ranked pair may appear."""
        min_ranks = np.minimum(
            self._rank(prev_tokens, rank), self._rank(rank, next_tokens)
        )
        conflicts = np.flatnonzero(np.minimum(min_ranks, self._rank(rank, rank)) < rank)
        return conflicts[0] + 1 if len(conflicts) else len(prev_tokens)


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale entries are removed lazily."""

    def __init__(self, rank_at: np.ndarray):
        self.rank_at = rank_at
        self.waiting: list[int] = []
        self._positions: dict[int, list[np.ndarray]] = {}
        order = rank_at.argsort()
        self._enter(order, rank_at[order])

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        self._enter(positions[order], ranks[order])

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()][
            : len(ranks)
        ]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NO_RANK:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self.waiting, rank)

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(positions[self.rank_at[positions] == rank])
        return rank, np.concatenate(
            [positions[:1], positions[1:][positions[1:] != positions[:-1]]]
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs like `aaaa`."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
