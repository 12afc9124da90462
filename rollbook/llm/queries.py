"""Queries that run each corpus operator on its full input table with production settings.

Each query takes the directory containing `<table>.parquet`. Tokenizer files are loaded from the
directory given by the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm import (
    bpe,
    decontamination,
    divergence,
    near_duplicates,
    near_vectors,
    personal_data,
    quality,
    token_store,
    url_filter,
    web_archives,
)
from rollbook.llm.tokenizing import DocumentEncoder
from rollbook.sources.tables import table_location

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_location(data_dir, name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: `TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout split (a third of all ids) used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = bpe.load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.floor(F.octet_length("packed_ids") / 4).alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, plus seed span counts and a digest."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    seed_kinds = personal_data.SEED_PATTERNS
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their bigrams."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilarityConfig(words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, index the files, and return each record's index entry."""
    archive_dir, index_dir = (
        storage.scratch_folder(spark, name) for name in ("archives", "captures")
    )
    web_archives.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = web_archives.add_visit_numbers(
        web_archives.index_archives(spark, archive_dir, index_dir)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(*record_cols, "position", "url_key", "visit", "n_visits")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the words in the URL."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store_dir = storage.scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(
        get_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), encoder, store_dir
    )
    return token_store.read_token_store(spark, store_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, linking same-label pairs with cosine >= 0.93."""
    return near_vectors.group_near_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.93
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched.

    `n_near_items` counts additional items whose 10-grams match with up to two inserted words.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    match_config = decontamination.MatchConfig(words=10, slop=2)
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark, match_config).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its overrepresented terms."""
    return divergence.compute_source_divergence(
        read_table(spark, data_dir, "documents")
    )
