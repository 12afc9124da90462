"""The corpus operators as jobs: `python -m rollbook.llm --help`.

Each command reads the Parquet table `--input` and publishes its result at `--output`, whole or not
at all. Those that clean documents keep all columns, so one's output is the next one's input; with
`--report` they publish what they found instead.
"""

import argparse
import json
import posixpath
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm import (
    bpe,
    decontamination,
    divergence,
    merkle_manifest,
    near_duplicates,
    near_vectors,
    personal_data,
    quality,
    secret_scan,
    spot_signatures,
    token_store,
    url_filter,
    web_archives,
)
from rollbook.llm.batches import limit_arrow_batch_size
from rollbook.llm.tokenizing import DocumentEncoder
from rollbook.session import build_session
from rollbook.sinks.publish import publish_table, publishing


@storage.tidy()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if `spark` is not provided."""
    options = _build_parser().parse_args(argv)
    input_df = (spark or build_session(options.master)).read.parquet(options.input)
    with limit_arrow_batch_size(input_df.sparkSession):
        if (output_df := options.run(input_df, options)) is not None:
            publish_table(output_df, options.output)


def _run_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that resemble those labelled good."""
    model = quality.fit_quality_model(
        docs, docs.sparkSession.read.parquet(options.labels)
    )
    if options.report:
        return docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return quality.filter_by_quality(docs, model)


def _run_deduplicate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    config = near_duplicates.SimilarityConfig(options.words, options.percent)
    if options.report:
        return near_duplicates.group_near_duplicates(docs, config)
    return near_duplicates.drop_near_duplicates(docs, config)


def _run_decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    config = decontamination.MatchConfig(options.words, options.slop)
    if options.report:
        return decontamination.measure_contamination(docs, benchmark, config)
    return decontamination.drop_contaminated(docs, benchmark, config)


def _run_redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Mask personal data in all documents."""
    default_config = personal_data.BootstrapConfig()
    config = (
        personal_data.CONFIG_WITH_CREDENTIALS if options.credentials else default_config
    )
    if options.report:
        return personal_data.find_personal_data(docs, config)
    return personal_data.redact_personal_data(docs, config)


def _run_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score or mask candidate secrets; without labelled findings, list the candidates to label."""
    if options.findings is None:
        if options.mask:
            raise SystemExit("--mask needs --findings to learn from")
        return secret_scan.find_secret_candidates(docs, options.path_column)
    findings = docs.sparkSession.read.parquet(options.findings)
    model = secret_scan.fit_secret_model(
        findings, secret_scan.build_corpus_dictionary(docs)
    )
    if options.mask:
        return secret_scan.redact_secrets(docs, model, options.path_column)
    return secret_scan.scan_secrets(docs, model, options.path_column)


def _run_vectors(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Group the close embeddings of each label."""
    return near_vectors.group_near_vectors(vectors, options.cosine)


def _run_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each page's URL."""
    raw_rules = (
        json.loads(options.rules.read_text(encoding="utf-8")) if options.rules else []
    )
    examples = (
        pages.sparkSession.read.parquet(options.examples) if options.examples else None
    )
    return url_filter.classify_urls(
        pages, [url_filter.UrlRule(**rule) for rule in raw_rules], examples
    )


def _run_encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's byte-level BPE ids."""
    return bpe.encode_corpus(docs, bpe.load_ranks(options.ranks))


def _store(docs: DataFrame, options: Namespace) -> None:
    """Write all documents' token ids as compressed shards."""
    encoder = DocumentEncoder(options.tokenizer, options.end_id)
    token_store.write_token_store(docs, encoder, options.output)


def _run_archive(pages: DataFrame, options: Namespace) -> None:
    """Write pages as WARC files in archives/, and the index of their captures in index/."""
    capture_time = F.col(options.time_column) if options.time_column else None
    with publishing(pages.sparkSession, options.output) as staging_dir:
        archives_dir, index_dir = (
            posixpath.join(staging_dir, name) for name in ("archives", "index")
        )
        web_archives.write_archives(pages, archives_dir, capture_time)
        web_archives.index_archives(pages.sparkSession, archives_dir, index_dir)


def _run_snapshot(index: DataFrame, options: Namespace) -> DataFrame:
    """Read from archives what each URL last showed, now or at an earlier time."""
    latest_captures = web_archives.get_latest_captures(index, options.as_of)
    return web_archives.fetch_payloads(latest_captures, index, options.archives)


def _run_fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    """Fingerprint each document, or group those whose fingerprints are alike."""
    if options.group_from is None:
        return spot_signatures.fingerprint_documents(docs)
    return spot_signatures.group_by_fingerprint(docs, options.group_from)


def _run_seal(docs: DataFrame, options: Namespace) -> None:
    """Write the table's Merkle manifest, and print its root."""
    config = merkle_manifest.TreeConfig(options.columns)
    print(merkle_manifest.write_manifest(docs, options.output, config).root)


def _run_verify(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the rows that were changed, added or removed since a manifest was written."""
    manifest = merkle_manifest.Manifest(docs.sparkSession, options.manifest)
    if options.root not in (None, manifest.root):
        raise SystemExit(f"the manifest has another root: {manifest.root}")
    return manifest.differences(docs)


def _run_divergence(docs: DataFrame, options: Namespace) -> DataFrame:
    """Rank how far each source's vocabulary lies from the others', and the terms it overuses."""
    config = divergence.DivergenceConfig(
        options.min_documents, top_terms=options.top_terms
    )
    return divergence.compute_source_divergence(docs, config)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rollbook.llm", description=__doc__)
    parser.add_argument("--master", help="by default that of spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, columns: str, has_report: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help=f"a table of {columns}")
        subparser.add_argument("--output", required=True)
        if has_report:
            subparser.add_argument(
                "--report", action="store_true", help="publish the findings"
            )
        return subparser.add_argument

    doc_columns = "doc_id, text"
    page_columns = "page_id, url, html"
    add_arg = add_command("quality", _run_quality, doc_columns, has_report=True)
    add_arg("--labels", required=True, help="a table of doc_id, quality (0 or 1)")

    add_arg = add_command("deduplicate", _run_deduplicate, doc_columns, has_report=True)
    add_arg(
        "--words",
        type=int,
        default=near_duplicates.SimilarityConfig.words,
        help="per shingle",
    )
    add_arg(
        "--percent",
        type=int,
        default=near_duplicates.SimilarityConfig.percent,
        help="to be shared",
    )

    add_arg = add_command(
        "decontaminate", _run_decontaminate, doc_columns, has_report=True
    )
    add_arg("--benchmark", required=True, help="a table of item_id, text")
    add_arg(
        "--words",
        type=int,
        default=decontamination.MatchConfig.words,
        help="per passage",
    )
    add_arg(
        "--slop",
        type=int,
        default=decontamination.MatchConfig.slop,
        help="words put in between",
    )

    add_arg = add_command("redact", _run_redact, doc_columns, has_report=True)
    add_arg(
        "--credentials",
        action="store_true",
        help="also mask tokens, keys and passwords",
    )

    add_arg = add_command("secrets", _run_secrets, f"{doc_columns} and a path")
    add_arg("--findings", help="a table of path, before, value, after, is_secret")
    add_arg("--path-column", default="source")
    add_arg(
        "--mask",
        action="store_true",
        help="publish the documents without their secrets",
    )

    add_arg = add_command("vectors", _run_vectors, "vec_id, embedding, label")
    add_arg(
        "--cosine", type=float, default=0.93, help="from which two vectors are linked"
    )

    add_arg = add_command("urls", _run_urls, page_columns)
    add_arg(
        "--rules", type=Path, help="a JSON list of objects with verdict, host and path"
    )
    add_arg("--examples", help="a table of url, blocked")

    add_arg = add_command("encode", _run_encode, doc_columns)
    add_arg("--ranks", required=True, help="a .tiktoken file")

    add_arg = add_command("store", _store, doc_columns)
    add_arg("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    add_arg("--end-id", type=int, required=True, help="the id that ends each document")

    add_arg = add_command("archive", _run_archive, page_columns)
    add_arg("--time-column", help="the time of each capture, in UTC")

    add_arg = add_command(
        "snapshot", _run_snapshot, "captures, as `archive` writes it to index/"
    )
    add_arg("--archives", required=True, help="the folder of WARC files")
    add_arg(
        "--as-of", type=datetime.fromisoformat, help="in UTC, unless it names a zone"
    )

    add_arg = add_command("fingerprint", _run_fingerprint, doc_columns)
    add_arg(
        "--group-from",
        type=int,
        metavar="PERCENT",
        help="the likeness that links documents",
    )

    add_arg = add_command("seal", _run_seal, "doc_id, source and the covered columns")
    add_arg(
        "--columns",
        nargs="+",
        default=merkle_manifest.TreeConfig.columns,
        help="of each leaf",
    )

    add_arg = add_command("verify", _run_verify, "the columns that the manifest covers")
    add_arg("--manifest", required=True, help="the output of `seal`")
    add_arg("--root", help="what `seal` printed, to be sure of the manifest itself")

    add_arg = add_command("divergence", _run_divergence, "lang, source, text")
    add_arg(
        "--min-documents",
        type=int,
        default=divergence.DivergenceConfig.min_documents,
        help="per term",
    )
    add_arg(
        "--top-terms",
        type=int,
        default=divergence.DivergenceConfig.top_terms,
        help="per source",
    )
    return parser
