"""End-to-end tests for the corpus CLI commands. All texts and hosts are synthetic."""

import json

import pytest

from rollbook.llm import cli, queries, token_store, web_archives
from tests.llm.corpus import generate_text, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a table in tmp_path and returns the output path."""

    def run_command(command, table_name, *options):
        input_path = f"{tmp_path}/{table_name}.parquet"
        output_path = f"{tmp_path}/{command}.parquet"
        cli.main(
            [
                command,
                "--input",
                input_path,
                "--output",
                output_path,
                *map(str, options),
            ],
            spark,
        )
        return output_path

    return run_command


def test_commands_can_be_chained(spark, run, tmp_path, tokenizer_dir):
    first, second, third = (" ".join(generate_text(seed, 200)) for seed in range(3))
    docs = [
        (1, first),
        (2, f"{first} again"),
        (3, second),
        (4, f"{third} jo@example.org"),
    ]
    write_tables(
        tmp_path, documents=docs, labels=[(1, 1)], benchmark=[(7, second[:200])]
    )
    run("quality", "documents", "--labels", tmp_path / "labels.parquet")
    run("deduplicate", "quality")
    run("decontaminate", "deduplicate", "--benchmark", tmp_path / "benchmark.parquet")
    cleaned_df = spark.read.parquet(run("redact", "decontaminate"))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, first), (4, f"{third} <EMAIL>")]
    )

    tokenizer_path = queries.get_tokenizer_path(
        queries.WORD_TOKENIZER_FILE, tokenizer_dir
    )
    store_path = run("store", "redact", "--tokenizer", tokenizer_path, "--end-id", 1)
    assert_same_rows(
        token_store.read_token_store(spark, store_path).select("doc_id"), [(1,), (4,)]
    )


def test_applies_url_rules_and_archives_pages(spark, run, tmp_path):
    write_tables(
        tmp_path,
        pages=[(1, "http://b.test/x", "<p>b</p>"), (2, "http://a.test/", None)],
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"verdict": "block", "host": "b.test", "path": "/"}])
    )
    verdicts_df = spark.read.parquet(run("urls", "pages", "--rules", rules_path))
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )

    crawl_dir = run("archive", "pages")
    index_df = spark.read.parquet(f"{crawl_dir}/index")
    assert_same_rows(index_df.select("position", "page_id"), [(0, 2), (1, 1)])
    assert web_archives.read_archives(spark, f"{crawl_dir}/archives").count() == 2


def test_snapshot_returns_latest_capture_per_url(spark, run, tmp_path):
    old_html, new_html = "old " * 30, "new " * 30
    captures = [
        (1, "http://a.test/", old_html, "2011-12-29 12:00:00"),
        (2, "https://www.a.test", new_html, "2011-12-30 12:00:00"),
        (3, "http://a.test/", old_html, "2011-12-31 12:00:00"),
        (4, "http://b.test/", new_html, "2011-12-30 12:00:01"),
    ]
    pages_df = spark.createDataFrame(
        captures, "page_id long, url string, html string, time string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    crawl_dir = run("archive", "pages", "--time-column", "time")

    def run_snapshot(*options):
        input_args = [
            "--input",
            f"{crawl_dir}/index",
            "--archives",
            f"{crawl_dir}/archives",
        ]
        cli.main(
            ["snapshot", *input_args, "--output", f"{tmp_path}/snapshot", *options],
            spark,
        )
        return spark.read.parquet(f"{tmp_path}/snapshot").selectExpr(
            "page_id", "string(payload)"
        )

    assert_same_rows(run_snapshot(), [(3, old_html), (4, new_html)])
    assert_same_rows(run_snapshot("--as-of", "2011-12-30T14:00+02:00"), [(2, new_html)])
    assert run_snapshot("--as-of", "2011-01-01").isEmpty()


def test_seal_fingerprint_verify_and_divergence_commands(spark, run, tmp_path, capsys):
    write_tables(
        tmp_path, documents=[(1, "the one text"), (2, "The one text!"), (3, "a third")]
    )
    manifest_path = run("seal", "documents", "--columns", "doc_id", "text")
    verify_args = [
        "--manifest",
        manifest_path,
        "--root",
        capsys.readouterr().out.strip(),
    ]
    fingerprints_df = (
        spark.read.parquet(run("fingerprint", "documents"))
        .groupBy("fingerprint")
        .count()
    )
    assert_same_rows(fingerprints_df.select("count"), [(1,), (2,)])

    updated_rows = [
        (1, "en", "a", "the one text"),
        (2, "en", "b", "the the end"),
        (4, "en", "b", "one"),
    ]
    docs_df = spark.createDataFrame(updated_rows, ["doc_id", "lang", "source", "text"])
    docs_df.write.parquet(f"{tmp_path}/later.parquet")
    changes_df = spark.read.parquet(run("verify", "later", *verify_args))
    assert_same_rows(changes_df, [(2, "changed"), (3, "removed"), (4, "added")])
    with pytest.raises(SystemExit, match="another root"):
        run("verify", "later", *verify_args[:3], "0" * 64)
    divergence_df = spark.read.parquet(run("divergence", "later", "--min-documents", 2))
    top_terms_df = divergence_df.filter("part = 'term'").select("source", "item")
    assert_same_rows(top_terms_df, [("a", "one"), ("b", "the")])
