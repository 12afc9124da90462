"""Word vectors by random indexing (Kanerva et al. 2000; Sahlgren et al. 2008).

Every word has a sparse *index vector* of +1s and -1s derived from its hash. Its *context vector* is
the sum of the index vectors of its neighbours across the corpus. Half of an index vector comes from
the word shape (the classes of its first and last character), so that `Word` and `word!!` are
similar to other words of the same shape in any language.

Words are hashed into the `NUM_HASH_BUCKETS` rows of the context table, so no word is out of
vocabulary and the table is always 16 MB. The sums are integers, so they do not depend on the
partitioning.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    Words,
    slice_batches,
    in_small_batches,
    release_memory,
    split_words,
    get_string_buffers,
)

NUM_HASH_BUCKETS = 1 << 17
DIMENSIONS = 64
CONTEXT_WINDOW = 2
POOLED_GAPS = (1, 2, 3, 4)
POOLED_WIDTH = 2 * DIMENSIONS + len(POOLED_GAPS) + 3

_SIGNS = (1, -1, 1, -1)
_NUM_BLOCKS = 128
_TASKS_PER_SUM = 1_024
_WORDS_PER_STEP = 16_384
_SLICE_BYTES = 1 << 20
# Character class per byte: lowercase or non-ASCII, uppercase, digit, or else the byte itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")


@in_small_batches
def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Learn the table of L2-normalized context vectors from all words in the `text` column.

    Each task computes partial sums, which are merged per block in a two-level tree aggregation.
    """
    schema = "block int, sums binary"
    totals = (
        docs.select("text")
        .mapInArrow(_sum_contexts, schema)
        .withColumn("team", F.floor(F.spark_partition_id() / _TASKS_PER_SUM))
        .groupBy("block", "team")
        .applyInArrow(_sum_blocks, schema)
        .groupBy("block")
        .applyInArrow(_sum_blocks, schema)
        .toArrow()
    )
    table = np.zeros(
        (_NUM_BLOCKS, NUM_HASH_BUCKETS // _NUM_BLOCKS, DIMENSIONS), np.float16
    )
    for block, packed in zip(totals["block"].to_pylist(), totals["sums"]):
        table[block] = _l2_normalize(
            _decode_block(packed.as_py()).reshape(-1, DIMENSIONS).astype(float)
        )
    return table.reshape(NUM_HASH_BUCKETS, DIMENSIONS)


def pool_texts(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Pool each full text into `POOLED_WIDTH` features, or zeros if it has no words.

    A word's vector is its context vector plus its own index vector. The features are the mean and
    standard deviation of these vectors, their mean cosine similarity at each of `POOLED_GAPS`, the
    norm of the mean, the fraction of distinct words, and the log word count.
    """
    words = split_words(texts)
    buckets, positions = _hash_words(words)
    release_memory()
    vectors = context_vectors[buckets].astype(np.float32)
    for position, sign in zip(positions, _SIGNS):
        vectors[np.arange(len(buckets)), position] += sign / 2
    vectors = _l2_normalize(vectors)

    pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
    for row, codes in zip(pooled, words.by_text()):
        if len(codes):
            row[:] = _pool_vectors(vectors, codes)
    return pooled


def _pool_vectors(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    count = len(codes)
    mean = np.zeros(DIMENSIONS)
    mean_sq = np.zeros(DIMENSIONS)
    cosines = np.zeros(len(POOLED_GAPS))
    for start in range(0, count, _WORDS_PER_STEP):
        with_lookahead = vectors[
            codes[start : start + _WORDS_PER_STEP + max(POOLED_GAPS)]
        ]
        chunk = with_lookahead[:_WORDS_PER_STEP]
        mean += chunk.sum(axis=0) / count
        mean_sq += np.einsum("ij,ij->j", chunk, chunk) / count
        shifted_chunks = (
            with_lookahead[gap : gap + _WORDS_PER_STEP] for gap in POOLED_GAPS
        )
        cosines += [
            np.vdot(chunk[: len(shifted)], shifted) / count
            for shifted in shifted_chunks
        ]
    std = np.sqrt(np.maximum(mean_sq - mean**2, 0))
    n_distinct = 1 + np.count_nonzero(np.diff(np.sort(codes)))
    summary_stats = [np.sqrt(mean @ mean), n_distinct / count, np.log1p(count) / 10]
    return np.concatenate([mean, std, cosines, summary_stats])


def _hash_words(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each distinct word's hash bucket and the positions of `_SIGNS` in its index vector."""
    hashes = words.hashes()
    offsets, data = get_string_buffers(words.distinct)
    word_shape = (_BYTE_CLASSES[data[offsets[:-1]]] << 8) | _BYTE_CLASSES[
        data[offsets[1:] - 1]
    ]
    sources = (hashes, word_shape * np.uint64(0x9E3779B97F4A7C15))
    positions = [
        (source >> shift) % DIMENSIONS for source in sources for shift in (40, 52)
    ]
    return (hashes % NUM_HASH_BUCKETS).astype(np.int64), [
        pos.astype(np.int8) for pos in positions
    ]


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    sums = np.zeros(NUM_HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = split_words(batch["text"])
        buckets, positions = _hash_words(words)
        row_offsets = (buckets * DIMENSIONS)[words.codes]
        text_ids = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        gap_masks = {
            gap: text_ids[:-gap] == text_ids[gap:]
            for gap in range(1, CONTEXT_WINDOW + 1)
        }
        for position, sign in zip(positions, _SIGNS):
            # Rotate a left neighbour's index vector by one position to encode word order.
            right = position[words.codes]
            left = ((position + 1) % DIMENSIONS)[words.codes]
            for gap, same_text in gap_masks.items():
                increments = same_text * sign
                np.add.at(sums, row_offsets[:-gap] + right[gap:], increments)
                np.add.at(sums, row_offsets[gap:] + left[:-gap], increments)
    for block, values in enumerate(sums.reshape(_NUM_BLOCKS, -1)):
        if values.any():
            yield _encode_block(block, values)


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    total = sum(_decode_block(packed.as_py()) for packed in blocks["sums"])
    return pa.Table.from_batches([_encode_block(blocks["block"][0].as_py(), total)])


def _encode_block(block: int, values: np.ndarray) -> pa.RecordBatch:
    """Zigzag-encode, byte-shuffle and compress a block of sums.

    Most sums are small, so they compress best with their bytes grouped by significance.
    """
    zigzag = ((values << 1) ^ (values >> 63)).astype("<i8")
    packed = zstandard.compress(zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)
    return pa.record_batch({"block": pa.array([block], pa.int32()), "sums": [packed]})


def _decode_block(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    zigzag = byte_planes.T.copy().view("<i8").ravel()
    return (zigzag >> 1) ^ -(zigzag & 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
        :, None
    ]
    return vectors
