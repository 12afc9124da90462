"""Byte-level BPE encoding and decoding that applies the merges to a corpus's distinct words.

Spark counts words across the corpus, encodes the most frequent ones and broadcasts their token
ids. Each task encodes the remaining, rarer words locally. Every word gets its exact ids, and the
document text is never shuffled.

Null and empty texts encode to no ids, null id lists decode to empty bytes, and a very long text is
encoded whole by a single task. Encoding and decoding are both column expressions, so duplicate
rows, other columns and empty tables pass through unchanged.
"""

import base64
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm.batches import (
    ID_LIST_TYPE,
    TokenCache,
    Words,
    build_split_table,
    split_texts,
    slice_batches,
    in_small_batches,
    map_slices,
    lengths_to_offsets,
    release_memory,
    serialize_ids,
    broadcast_by_value,
)
from rollbook.llm.merge_replay import MergeTable

# Pre-tokenization pattern: each match is a word, and merges never cross word boundaries.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16.0. They are treated as symbols to match tiktoken.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_RANGES
    )
    + "]"
)
TOKEN_CACHE_WORDS = 1 << 18
TOKEN_CACHE_WORD_BYTES = 32
# A `SPLIT_PATTERN` match always ends between a visible character and whitespace.
_SAFE_BOUNDARIES = build_split_table(
    (string.ascii_letters + string.digits + string.punctuation, string.whitespace),
    (string.ascii_letters, string.punctuation),
)

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file. Each line has a base64 token and its rank, which is also its id."""
    with open(path, "rb") as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


@in_small_batches
def corpus_lexicon(
    docs: DataFrame, ranks: Ranks, size: int = TOKEN_CACHE_WORDS
) -> TokenCache:
    """Build a token cache of up to `size` most frequent words in `text`, skipping long words."""
    sc = docs.sparkSession.sparkContext
    merges_bc = broadcast_by_value(docs.sparkSession, MergeTable(ranks))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if words := [word for batch in batches for word in batch["word"].to_pylist()]:
            yield pa.record_batch({"word": words, "ids": merges_bc.value.replay(words)})

    word_counts = (
        docs.select("text")
        .mapInArrow(_count_words, "word string, occurrences bigint")
        .filter(F.octet_length("word") <= TOKEN_CACHE_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    with storage.staged(word_counts) as staged_counts:
        # Derive the frequency cutoff from a small histogram of counts to avoid sorting the words.
        histogram = staged_counts.groupBy("occurrences").count()
        histogram = histogram.orderBy(F.desc("occurrences")).limit(size + 1).toArrow()
        excluded_counts = histogram["occurrences"].to_numpy()[
            np.cumsum(histogram["count"]) > size
        ]
        table = (
            staged_counts.filter(
                F.col("occurrences") > int(excluded_counts.max(initial=0))
            )
            .select("word")
            .repartition(sc.defaultParallelism, "word")
            .mapInArrow(encode_words, "word string, ids array<int>")
            .toArrow()
        )
    words, ids = (column.combine_chunks() for column in table.columns)
    return TokenCache(words.cast(pa.string()), ids.cast(ID_LIST_TYPE))


def encode(
    spark: SparkSession,
    text: Column,
    ranks: Ranks,
    token_cache: TokenCache | None = None,
) -> Column:
    """Encode `text` as token ids. A cache built from the same ranks only affects performance."""
    encoder_bc = broadcast_by_value(
        spark, (MergeTable(ranks), token_cache or TokenCache())
    )

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return map_slices(lambda chunk: encode_texts(chunk, *encoder_bc.value), texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the ids.
    return bpe_encode.asNondeterministic()(text)


def encode_corpus(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode `text` into a `token_ids` column, replacing any existing column of that name."""
    ids = encode(docs.sparkSession, F.col("text"), ranks, corpus_lexicon(docs, ranks))
    return docs.withColumn("token_ids", ids)


def decode(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode token ids to bytes. The result is null if any id is null or out of vocabulary."""
    decode_table_bc = spark.sparkContext.broadcast(_build_decode_table(ranks))

    @F.arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _decode_id_lists(chunk, decode_table_bc.value), id_lists
        )

    return bpe_decode(ids)


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode each `text`, returning `doc_id`, `packed_ids` and the `decoded` bytes.

    Ids are packed as little-endian unsigned 32-bit integers. Both steps run in one Python worker,
    whereas chaining `encode` and `decode` and keeping the intermediate ids would need two.
    """
    token_cache = corpus_lexicon(docs, ranks)
    codec_bc = broadcast_by_value(
        docs.sparkSession, (MergeTable(ranks), token_cache, _build_decode_table(ranks))
    )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merges, worker_cache, decode_table = codec_bc.value
        for batch in slice_batches(batches, "text"):
            ids = encode_texts(batch["text"], merges, worker_cache)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "packed_ids": pa.array(serialize_ids(ids, "<u4"), pa.binary()),
                    "decoded": _decode_id_lists(ids, decode_table),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, packed_ids binary, decoded binary"
    )


def encode_texts(
    texts: pa.Array, merges: MergeTable, token_cache: TokenCache
) -> pa.ListArray:
    """Encode a batch of texts, applying the merges to all uncached words in a single call."""
    segments, words = _pretokenize(texts)
    release_memory()
    ids = token_cache.look_up(words.distinct, merges.replay)
    release_memory()
    return segments.spell_out(words.spell_out(ids))


def _build_decode_table(ranks: Ranks) -> pa.BinaryArray:
    """Return the tokens indexed by id, with a trailing null entry for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _decode_id_lists(
    id_lists: pa.ListArray, decode_table: pa.BinaryArray
) -> pa.BinaryArray:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def _pretokenize(texts: pa.Array) -> tuple[Words, Words]:
    """Split texts into segments at safe boundaries, then each distinct segment into words."""
    segments = split_texts(texts, _SAFE_BOUNDARIES)
    distinct_segments = segments.distinct.to_numpy(zero_copy_only=False)
    has_new_unicode = pc.any(
        pc.match_substring_regex(segments.distinct, _NEW_UNICODE_CLASS)
    ).as_py()
    split = _split_with_new_unicode if has_new_unicode else SPLIT_PATTERN.findall
    matches = pa.array(map(split, distinct_segments), pa.list_(pa.string()))
    return segments, Words.of(matches.values, matches.offsets.to_numpy())


def _split_with_new_unicode(stretch: str) -> list[str]:
    masked = regex.sub(_NEW_UNICODE_CLASS, "!", stretch)
    return [
        stretch[match.start() : match.end()] for match in SPLIT_PATTERN.finditer(masked)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments, words = _pretokenize(batch["text"])
        weights = np.repeat(np.bincount(segments.codes), np.diff(words.bounds))
        counts = np.bincount(words.codes, weights).astype(np.int64)
        yield pa.record_batch({"word": words.distinct, "occurrences": counts})
