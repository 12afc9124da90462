"""Tests for table publishing, staging, keyed tables and binary file I/O."""

from unittest import mock

import pytest
from pyspark.errors import PythonException

from rollbook import storage
from rollbook.concurrency import run_concurrently
from rollbook.jobs.reports import publish_current_report
from rollbook.operators.joins import FEW_ROWS
from rollbook.queries.analytics import agency_alias_groups, similar_agency_names
from rollbook.queries.quality import repeated_applications
from rollbook.queries.reports import report_changes
from rollbook.sinks.files import TaskOutput, write_files
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.publish import publish_table, publishing
from rollbook.sources.files import read_payloads
from rollbook.sources.tables import extract_sources
from tests.support import assert_same_rows, fail_on_commit, list_files, write_tables


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def test_publish_archives_previous_version(spark, pairs, tmp_path):
    publish_table(pairs((1, "old")), f"{tmp_path}/out")
    assert_same_rows(publish_table(pairs((1, "new")), f"{tmp_path}/out"), [(1, "new")])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/_superseded/*"), [(1, "old")])


def test_failed_publish_removes_staging_files(spark, pairs, tmp_path):
    publish_table(pairs((1, "old")), f"{tmp_path}/out")
    files_before = list_files(tmp_path)
    with pytest.raises(InterruptedError), publishing(
        spark, f"{tmp_path}/out"
    ) as staging_path:
        pairs((1, "new")).write.parquet(staging_path)
        raise InterruptedError
    assert list_files(tmp_path) == files_before


def test_publish_restores_previous_version_after_interrupted_swap(
    spark, pairs, tmp_path
):
    publish_table(pairs((1, "old")), f"{tmp_path}/out")
    renames = [storage.rename]

    def rename_once(*args):
        renames.pop()(*args)

    with mock.patch.object(storage, "rename", rename_once), pytest.raises(IndexError):
        publish_table(pairs((1, "new")), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(InterruptedError), publishing(spark, f"{tmp_path}/out"):
        raise InterruptedError
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(1, "old")])


def test_staged_table_is_deleted_on_context_exit(spark, pairs):
    with storage.staged(pairs((1, "a"))) as staged_df:
        file_path = staged_df.inputFiles()[0]
        assert storage.scratch_root(spark).removeprefix("file:") in file_path
        assert storage.exists(spark, file_path)
    assert not storage.exists(spark, file_path)


def test_job_cleans_up_scratch_directory(spark, pairs, tmp_path, monkeypatch):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(storage, "scratch_root", lambda session: str(scratch_dir))
    with storage.tidy():
        assert run_concurrently(
            spark, lambda: storage.stage(pairs((1, "a"))).count()
        ) == [1]
        assert list_files(scratch_dir)
    (tmp_path / "applications.csv").write_text("ID\n1\n")
    sources = extract_sources(write_tables(tmp_path, agents=[], fees=[]))
    sources = sources._replace(applications=f"{tmp_path}/applications.csv")
    report = publish_current_report(spark, sources, str(tmp_path))
    assert not list(scratch_dir.iterdir()) and report.rows.count() == 1


@pytest.mark.parametrize(
    "query",
    [agency_alias_groups, similar_agency_names, repeated_applications, report_changes],
)
def test_materialized_query_keeps_only_final_output(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(storage, "scratch_root", lambda session: str(tmp_path))
    result_df = query(spark, odd_dir)
    (result_dir,) = tmp_path.iterdir()
    assert_same_rows(spark.read.parquet(str(result_dir)), result_df)


def test_materialized_query_is_cleaned_up_on_job_exit_or_failure(
    pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "scratch_root", lambda session: str(tmp_path))

    @storage.settled
    def select_column(index):
        staged_df = storage.stage(pairs((1, "a")))
        return staged_df.select(staged_df.columns[index])

    with storage.tidy():
        assert_same_rows(select_column(1), [("a",)])
    with pytest.raises(IndexError):
        select_column(2)
    assert not list(tmp_path.iterdir())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    assert storage.scratch_root(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_root(session)


def test_upsert_replaces_all_rows_for_matching_keys(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.upsert(pairs((1, "f"), (None, "g")), cleared=pairs((1, None), (2, None)))
    table.upsert(pairs())
    assert_same_rows(table.read(), [(1, "f"), (3, "d"), (None, "g")])
    assert table.read(before=1).count() == 5
    for keys, expected_values in {
        (1, 2): "f",
        (None,): "g",
        (3, None): "dg",
        (): "",
    }.items():
        keys_df = pairs(*((key, None) for key in keys)).select("key")
        assert_same_rows(table.read(among=keys_df).select("value"), expected_values)


@pytest.mark.parametrize("is_lookup", [False, True])
def test_large_key_set_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, is_lookup
):
    keys_df = storage.store(spark.range(FEW_ROWS + 1), f"{tmp_path}/keys")
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], looked_up_by="id")
    table.upsert(spark.range(-5, 5).selectExpr("id", "'old' AS value"))
    table.upsert(keys_df.selectExpr("id", "'new' AS value"))
    counts_df = (
        table.read(among=keys_df if is_lookup else None).groupBy("value").count()
    )
    unchanged_counts = [] if is_lookup else [("old", 5)]
    assert_same_rows(counts_df.collect(), [("new", FEW_ROWS + 1), *unchanged_counts])
    assert (
        "BroadcastExchange"
        not in counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_commits_are_idempotent_and_atomic(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "first")), number=0)
    table.upsert(pairs((1, "again")), number=0)
    with fail_on_commit("_commits"), pytest.raises(InterruptedError):
        table.upsert(pairs((1, "cut short"), (2, "cut short")), number=1)
    assert_same_rows(table.read(), [(1, "first")])
    table.upsert(pairs((2, "retried")), number=1)
    assert_same_rows(table.read(), [(1, "first"), (2, "retried")])


def test_compaction_merges_commits_and_preserves_rows(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for i in range(4):
        table.upsert(pairs((i, "kept"), (9, str(i))), cleared=pairs((i - 2, None)))
    assert [commit.kind for commit in table.commits()] == ["snapshot", "change"]
    assert_same_rows(table.read(), [(2, "kept"), (3, "kept"), (9, "3")])


def test_compaction_skips_higher_tiers_and_preserves_deletes(spark, pairs, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], compact_every=1, looked_up_by="key"
    )
    for i in range(6):
        table.upsert(pairs((i, "kept")), cleared=pairs((i - 4, None)))
    commit_ranges = [
        (commit.first, commit.number, commit.tier) for commit in table.commits()
    ]
    assert commit_ranges == [(0, 3, 2), (4, 5, 1)]
    assert_same_rows(table.read().select("key"), [(2,), (3,), (4,), (5,)])
    assert_same_rows(table.read(before=3).select("key"), [(0,), (1,), (2,)])


def test_second_concurrent_writer_fails_on_commit_conflict(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "first")))
    with mock.patch.object(KeyedTable, "commits", lambda self: []), pytest.raises(
        FileExistsError
    ):
        table.upsert(pairs((1, "second")))
    assert_same_rows(table.read(), [(1, "first")])


def test_binary_files_round_trip(spark, tmp_path):
    output_dir = f"{tmp_path}/my files 100%"
    (tmp_path / "secret").write_bytes(b"outside the folder")
    contents = {"_a": b"\xff" * 99, ".b": b"", "c d/é%20.gz": b"A"}
    files_df = spark.createDataFrame(
        list(contents.items()), "path string, file_bytes binary"
    )
    assert write_files(files_df, output_dir) == 3
    assert list_files(output_dir) == sorted(contents)
    missing = ["gone", "c d", "../secret", f"{tmp_path}/secret", None]
    manifest_df = spark.createDataFrame(
        [(p, p) for p in [*contents, *missing]], ["name", "path"]
    )
    expected = [
        ("_a", "ok", 99, "/" * 132),
        (".b", "empty", 0, ""),
        ("c d/é%20.gz", "ok", 1, "QQ=="),
        *((path, "missing", None, None) for path in missing),
    ]
    assert_same_rows(read_payloads(manifest_df, output_dir), expected)


def test_failed_task_leaves_no_partial_file(spark, tmp_path):
    with storage.temporary_folder(spark, str(tmp_path)) as attempts_dir:
        failed, retry = (
            TaskOutput(spark, str(tmp_path), attempts_dir) for _ in range(2)
        )
        with pytest.raises(InterruptedError), failed.open("report") as stream:
            stream.write(b"half")
            raise InterruptedError
        assert not (tmp_path / "report").exists()
        with retry.open("report") as stream:
            stream.write(b"whole")
    assert list_files(tmp_path) == ["report"]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escape", b"")], "path string, file_bytes binary"
    )
    with pytest.raises(PythonException, match="not a path inside"):
        write_files(files_df, f"{tmp_path}/out")
    assert list_files(tmp_path) == []


@pytest.mark.parametrize("configured", [False, True])
def test_only_auto_created_scratch_root_is_deleted_at_exit(tmp_path, configured):
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    session = mock.Mock(
        conf={"spark.checkpoint.dir": str(shared_dir)} if configured else {}
    )
    session.sparkContext.master = "local[2]"
    session.sparkContext.getCheckpointDir.return_value = None
    with mock.patch("tempfile.tempdir", str(tmp_path)), mock.patch(
        "atexit.register"
    ) as at_exit:
        storage.scratch_root(session)
    assert len(list(tmp_path.iterdir())) == (1 if configured else 2)
    for (callback, *args), kwargs in at_exit.call_args_list:
        callback(*args, **kwargs)
    assert list(tmp_path.iterdir()) == [shared_dir]
