"""Shingling, fast similarity sketching and exact intersection sizes for batches of texts.

Each shingle is represented as a 64-bit hash of its words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import split_words

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_TEXTS_PER_BATCH = 128
_SHINGLES_PER_BATCH = 2_048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words yields a single shingle, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    return [
        _build_shingle_set(hashes[codes], shingle_size) for codes in words.by_text()
    ]


def compute_similarity_sketches(
    sets: Sequence[np.ndarray], num_bins: int
) -> np.ndarray:
    """Compute a similarity sketch of `num_bins` bins for each set, one row per set.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin and a value; a bin keeps the minimum value from the earliest round that
    hit it. After `num_bins` rounds, round `num_bins + j` assigns all elements to bin j, so no bin
    stays empty. Processing of a set stops once its sketch is full, usually after one or two rounds.
    The fraction of equal bins between two sketches is an unbiased estimate of Jaccard similarity
    and satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN, np.uint64)
    for start in range(0, len(sets), _TEXTS_PER_BATCH):
        batch = slice(start, start + _TEXTS_PER_BATCH)
        _fill_sketch_bins(sketches[batch], sets[batch])
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band's index and bin values to a signed 64-bit key, for every sketch."""
    banded = sketches.reshape(len(sketches), num_bands, sketches.shape[1] // num_bands)
    keys = np.arange(num_bands, dtype=np.uint64) * _GOLDEN_GAMMA
    for values in banded.transpose(2, 0, 1):
        keys = _mix64(keys + values)
    return keys.view(np.int64)


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], query_indices: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set selected by `query_indices` with every set.

    Multiplies the incidence matrix by its transpose, using only shingles shared by multiple sets.
    """
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_run_start = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(query_indices), len(sets)), np.int64)
    batch_boundaries = np.flatnonzero(np.diff(shingle_ids // _SHINGLES_PER_BATCH)) + 1
    for rows, cols in zip(
        np.split(set_ids, batch_boundaries), np.split(shingle_ids, batch_boundaries)
    ):
        cols = cols % _SHINGLES_PER_BATCH
        incidence = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        counts += (incidence[query_indices] @ incidence.T).astype(np.int32)
    counts[np.arange(len(query_indices)), query_indices] = sizes[query_indices]
    return counts


def _build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 32)) * _GOLDEN_GAMMA + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _fill_sketch_bins(sketches: np.ndarray, sets: Sequence[np.ndarray]) -> None:
    """Fill `sketches` in place. Rounds can be batched, as later ones never change a filled bin."""
    num_bins = sketches.shape[1]
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    start_round = 0
    while len(elements):
        end_round = min(start_round + start_round // 2 + 1, 2 * num_bins)
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = _mix64(elements + rounds * _GOLDEN_GAMMA)
        bins = np.where(
            rounds < num_bins, ((hashes >> 32) * num_bins) >> 32, rounds % num_bins
        )
        values = (rounds << _VALUE_BITS) | (
            (hashes * _GOLDEN_GAMMA) >> (64 - _VALUE_BITS)
        )
        flat_indices = set_ids * num_bins + bins.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        start_round = end_round


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
