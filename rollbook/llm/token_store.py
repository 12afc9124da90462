"""Compressed, sharded storage for token IDs with random access to individual documents.

Each document is a zstandard frame. Short documents compress poorly on their own, so all frames
share a dictionary trained on serialized ID arrays. A store is a directory containing:

* `dictionary.zdict`: the shared dictionary. If the corpus is too small to train one, the file is
  empty and a warning is issued.
* `shard-<n>.tok`: documents sorted by `doc_id` within and across shards. Each shard holds the
  frames, one index entry per frame (`_INDEX_ENTRY_DTYPE`), and a footer with the dictionary's
  SHA-256 (`_FOOTER_FORMAT`).
* `manifest/`: a Parquet table with each shard's `doc_id` range, starting token offset, and
  dictionary size.

Null or empty text is stored as just the end-of-document ID. Long text is stored in a single frame
without truncation. Rows are not deduplicated. Null IDs sort first, and ties on `doc_id` are broken
by text hash. Extra columns are ignored, and empty input produces a store with no shards.
"""

import hashlib
import posixpath
import struct
import warnings
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.batches import (
    BATCH_BYTES,
    in_small_batches,
    lengths_to_offsets,
    serialize_ids,
    broadcast_by_value,
)
from rollbook.llm.tokenizing import DocumentEncoder
from rollbook.operators.ordering import add_prefix_sum
from rollbook.sinks.files import TaskOutput
from rollbook.sinks.publish import publishing

DICTIONARY_BYTES = 110 << 10
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 8 << 10

# Minimum sample count and dictionary size required by the zstandard trainer.
_MIN_TRAINING_SAMPLES = 8
_MIN_DICTIONARY_BYTES = 256
_DICTIONARY_FILE = "dictionary.zdict"
_MAGIC = b"TOKZ0001"
# Index entry count, bytes per token ID, dictionary SHA-256, magic bytes.
_FOOTER_FORMAT = "<QB32s8s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("no_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_MANIFEST_SCHEMA = (
    "shard int, n_docs bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"


@in_small_batches
def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Publish `docs` (doc_id, text) as a token store and return its manifest.

    Writes one shard per non-empty shuffle partition. The dictionary is trained on up to
    `sample_documents` distinct texts sampled from the whole corpus. Each long text contributes a
    substring of `SAMPLE_CHARACTERS` characters, at an offset derived from its hash.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("version")
    )
    dictionary = _train_dictionary(texts_df, encoder, sample_documents)
    codec_broadcast = broadcast_by_value(spark, (encoder, dictionary))
    # Include the source partition ID so that even exact duplicates can spread across shards.
    sort_keys = ["doc_id", "version", "origin"]
    sorted_df = texts_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys)
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")

    with publishing(spark, folder) as staging_dir, storage.temporary_folder(
        spark, staging_dir
    ) as attempts_dir:
        with TaskOutput(spark, staging_dir, attempts_dir).open(
            _DICTIONARY_FILE
        ) as stream:
            stream.write(dictionary)
        output = TaskOutput(spark, staging_dir, attempts_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                shard_id = TaskContext.get().partitionId()
                with output.open(_shard_name(shard_id)) as stream:
                    index = _write_shard(
                        stream, chain([first_batch], batches), *codec_broadcast.value
                    )
                yield _build_manifest_row(shard_id, index)

        with storage.staged(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        ) as shards_df:
            manifest_df = add_prefix_sum(
                shards_df, [], "shard", "n_tokens", order_bits=20
            )
            manifest_df = manifest_df.withColumnRenamed("preceding", "start")
            manifest_df = manifest_df.withColumn(
                "dictionary_bytes", F.lit(len(dictionary))
            )
            manifest_df.write.parquet(posixpath.join(staging_dir, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store's manifest, which has one row per shard."""
    schema = f"{_MANIFEST_SCHEMA}, start bigint, dictionary_bytes int"
    return spark.read.schema(schema).parquet(posixpath.join(folder, "manifest"))


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    If `doc_ids` is given, other shards are pruned and only matching frames are read. The read fails
    if a shard was written with a different dictionary. If `packed` is true, `token_ids` is
    little-endian uint32 binary instead of an array, as expected by training data loaders.
    """
    shards_df = read_manifest(spark, folder)
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<bigint>")
        min_id = F.col("min_doc_id")
        max_id = F.col("max_doc_id")
        shards_df = shards_df.filter(
            F.exists(requested_ids, lambda doc_id: doc_id.between(min_id, max_id))
        )
    address = storage.address(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filesystem, path = address.open()
            with filesystem.open_input_file(
                posixpath.join(path, _DICTIONARY_FILE)
            ) as file:
                dictionary = file.read()
            for row in batch.to_pylist():
                shard_path = posixpath.join(path, _shard_name(row["shard"]))
                with filesystem.open_input_file(shard_path) as file:
                    yield from _read_shard(
                        file, dictionary, row["start"], doc_ids, packed
                    )

    schema = f"{_DOCUMENT_SCHEMA}, token_ids {'binary' if packed else 'array<int>'}"
    return shards_df.repartitionByRange(max(shards_df.count(), 1), "shard").mapInArrow(
        read_partition, schema
    )


def _train_dictionary(
    texts_df: DataFrame, encoder: DocumentEncoder, sample_documents: int
) -> bytes:
    non_empty_df = texts_df.filter(F.col("text") != "")
    sampled_hashes_df = (
        non_empty_df.select("version")
        .distinct()
        .orderBy("version")
        .limit(sample_documents)
    )
    max_offset = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))
    excerpt = F.substring(
        "text", (F.pmod("version", max_offset + 1) + 1).cast("int"), SAMPLE_CHARACTERS
    )
    sample_df = non_empty_df.join(F.broadcast(sampled_hashes_df), "version").select(
        "version", excerpt.alias("text")
    )
    sample_texts = sample_df.distinct().toArrow().sort_by("version")["text"]
    samples = encoder.serialize(sample_texts.combine_chunks())
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < _MIN_TRAINING_SAMPLES or dictionary_size < _MIN_DICTIONARY_BYTES:
        warnings.warn(
            "too little text to train a dictionary; the store has none", stacklevel=4
        )
        return b""
    return zstandard.train_dictionary(dictionary_size, samples, k=200, d=6).as_bytes()


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    dictionary: bytes,
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        dict_data=_load_zstd_dictionary(dictionary), write_checksum=True
    )
    index_chunks = []
    for batch in batches:
        serialized_docs = encoder.serialize(batch["text"])
        frames = [compressor.compress(doc) for doc in serialized_docs]
        stream.write(b"".join(frames))
        entries = np.zeros(len(batch), _INDEX_ENTRY_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        entries["no_id"] = batch["doc_id"].is_null()
        entries["n_bytes"] = [len(frame) for frame in frames]
        entries["n_tokens"] = [len(doc) // encoder.id_bytes for doc in serialized_docs]
        index_chunks.append(entries)
    index = np.concatenate(index_chunks)
    index["offset"] = lengths_to_offsets(index["n_bytes"])[:-1]
    digest = hashlib.sha256(dictionary).digest()
    stream.write(index.tobytes())
    stream.write(
        struct.pack(_FOOTER_FORMAT, len(index), encoder.id_bytes, digest, _MAGIC)
    )
    return index


def _build_manifest_row(shard_id: int, index: np.ndarray) -> pa.RecordBatch:
    doc_ids = index["doc_id"][~index["no_id"]].tolist()
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "n_docs": [len(index)],
            "n_tokens": [int(index["n_tokens"].sum())],
            "min_doc_id": pa.array([min(doc_ids, default=None)], pa.int64()),
            "max_doc_id": pa.array([max(doc_ids, default=None)], pa.int64()),
        }
    )


def _read_shard(
    file: pa.NativeFile,
    dictionary: bytes,
    shard_start: int,
    doc_ids: Sequence[int] | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    footer_offset = file.seek(file.size() - struct.calcsize(_FOOTER_FORMAT))
    num_docs, id_bytes, digest, magic = struct.unpack(_FOOTER_FORMAT, file.read())
    if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("a shard is damaged, or was written with another dictionary")
    index_bytes = num_docs * _INDEX_ENTRY_DTYPE.itemsize
    index = np.frombuffer(
        file.read_at(index_bytes, footer_offset - index_bytes), _INDEX_ENTRY_DTYPE
    )
    token_offsets = shard_start + lengths_to_offsets(index["n_tokens"])[:-1]

    if doc_ids is None:
        index_batches = np.split(
            np.arange(num_docs),
            np.flatnonzero(np.diff(4 * token_offsets // BATCH_BYTES)) + 1,
        )
    else:
        index_batches = np.flatnonzero(
            np.isin(index["doc_id"], doc_ids) & ~index["no_id"]
        )[:, None]
    decompressor = zstandard.ZstdDecompressor(
        dict_data=_load_zstd_dictionary(dictionary)
    )
    for row_indices in index_batches:
        entries = index[row_indices]
        frame_reader = pa.BufferReader(
            file.read_at(entries["n_bytes"].sum(), entries["offset"][0])
        )
        serialized_docs = (
            decompressor.decompress(frame_reader.read(size))
            for size in entries["n_bytes"]
        )
        flat_ids = np.frombuffer(b"".join(serialized_docs), f"<u{id_bytes}").astype(
            np.int32
        )
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(entries["n_tokens"]), flat_ids
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["no_id"].copy()
                ),
                "start": token_offsets[row_indices],
                "n_tokens": entries["n_tokens"].astype(np.int64),
                "token_ids": (
                    pa.array(serialize_ids(id_lists, "<u4")) if packed else id_lists
                ),
            }
        )


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.tok"
