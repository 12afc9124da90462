"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
All but the last preserve the input columns. Edge cases are documented in each operator's module:
null or empty text is still scored, never counts as a duplicate, and encodes to no token ids.

`run` restores the session config on exit. When called directly, the first and last stages leave
the Arrow batch size limit in place, because their results are evaluated lazily at write time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm import bpe, decontamination, near_duplicates, personal_data, quality
from rollbook.llm.batches import set_arrow_batch_limit, limit_arrow_batch_size
from rollbook.llm.queries import (
    BYTE_RANKS_FILE,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    set_arrow_batch_limit(spark)
    model = quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and credentials in every document, and recompute `n_chars` if present."""
    redacted_df = personal_data.redact_personal_data(
        docs, personal_data.CONFIG_WITH_CREDENTIALS
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens` and byte-level BPE `token_ids`."""
    set_arrow_batch_limit(spark)
    encoded_df = bpe.encode_corpus(
        docs, bpe.load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with limit_arrow_batch_size(spark), storage.workspace(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return storage.stage(final_stage(spark, docs, sf_dir))
