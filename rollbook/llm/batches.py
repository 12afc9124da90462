"""Task-side Arrow utilities for text: limiting batch size, splitting words and expanding results.

Words repeat heavily in a corpus, so each batch is dictionary-encoded. Expensive work runs once per
distinct word, and the results are mapped back to the texts with array lookups.

Eager jobs lower Spark's Arrow batch size while they run. A lazy result is evaluated under the
caller's session config, so its tasks slice the incoming batches themselves.
"""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import defaults

BATCH_BYTES = 4 << 20
ID_LIST_TYPE = pa.list_(pa.int32())
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at `BATCH_BYTES`, unless the session already sets a limit."""
    return defaults(spark, {_BATCH_BYTES_CONF: str(BATCH_BYTES)})


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Like `limit_arrow_batch_size`, but for the rest of a session that the caller owns."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def in_small_batches(job: Callable) -> Callable:
    """Decorate a job to apply `limit_arrow_batch_size` to the session of its first DataFrame."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with limit_arrow_batch_size(df.sparkSession):
            return job(*args, **kwargs)

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about `target_bytes` of the text `column`."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in _slice_bounds(batch[column], target_bytes)
        )


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: pa.Array,
    target_bytes: int = BATCH_BYTES,
) -> pa.Array:
    """Apply `func` to texts or id lists in slices of about `target_bytes`, and concatenate."""
    bounds = _slice_bounds(values, target_bytes)
    if len(bounds) < 2:
        return func(values)
    return pa.concat_arrays([func(values[start:end]) for start, end in bounds])


def _slice_bounds(values: pa.Array, target_bytes: int) -> list[tuple[int, int]]:
    if pa.types.is_list(values.type):
        lengths = (
            values.value_lengths().fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return list(pairwise([*starts, len(values)]))


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks and count towards executor memory."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, which executors may not have.

    Each Python worker reuses its copy across tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


class Words(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        """Build from a flat array of words and the offsets that delimit each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across processes."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def by_text(self) -> Iterator[np.ndarray]:
        """Iterate over the dictionary codes of each text."""
        return (self.codes[start:end] for start, end in pairwise(self.bounds.tolist()))

    def spell_out(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words in order."""
        expanded = word_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.bounds), expanded.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts have no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    non_empty = pc.binary_length(lists.values).to_numpy() > 0
    return Words.of(
        lists.values.filter(non_empty),
        lengths_to_offsets(non_empty)[lists.offsets.to_numpy()],
    )


def build_split_table(*rules: tuple[str, str]) -> np.ndarray:
    """Build the byte-pair lookup table for `split_texts`.

    Each rule splits between any ASCII character of its first string and any of its second.
    """
    table = np.zeros((256, 256), bool)
    for before, after in rules:
        table[np.ix_(list(before.encode()), list(after.encode()))] = True
    return table.ravel()


def split_texts(texts: pa.Array, split_table: np.ndarray) -> Words:
    """Split texts with a `build_split_table` table, keeping all characters. Nulls have no words."""
    offsets, data = get_string_buffers(texts.fill_null("").cast(pa.string()))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = split_table[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Words.of(words, np.searchsorted(starts, offsets))


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of a string array that has no nulls."""
    if not len(strings):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass
class TokenCache:
    """Cache of token ids by word. New entries are added until it reaches `capacity` bytes."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    ids: pa.ListArray = field(default_factory=lambda: pa.array([], ID_LIST_TYPE))
    capacity: int = 24 << 20

    def look_up(
        self, words: pa.Array, encode: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the ids of distinct `words`, encoding all cache misses in one `encode` call."""
        # This argument order builds the hash table from the small query, not the large cache.
        query_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        if not len(misses):
            return self.ids.take(cache_indices)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        ids = pa.concat_arrays([self.ids, encode(misses.to_pylist())])
        if self.words.nbytes + misses.nbytes + ids.nbytes <= self.capacity:
            self.words, self.ids = pa.concat_arrays([self.words, misses]), ids
        return ids.take(cache_indices)


def serialize_ids(id_lists: pa.ListArray, dtype: str) -> list[bytes]:
    """Serialize each id list as the raw bytes of a NumPy array of `dtype`."""
    values = id_lists.flatten().to_numpy().astype(dtype)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
