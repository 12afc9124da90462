"""Tests for executor-side storage config and report events. All hosts and credentials are fake."""

import json
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from rollbook import addresses, cli, storage
from rollbook.buckets import BucketStore
from rollbook.jobs import reports as report_jobs
from rollbook.jobs.events import (
    REPORT_KEY,
    process_report_events,
    with_stored_report_metrics,
)
from rollbook.schemas import DIALECTS, KINDS
from tests.handmade_xlsx import build_workbook
from tests.support import assert_same_rows, list_files
from tests.test_reports import write_example_workbooks, read_exported_sheet

EVENTS_SCHEMA = (
    "request_id bigint, sequence bigint, bucket string,"
    " applications_key string, agents_key string, fees_key string"
)
OBJECT_KEYS = tuple(f"{kind}.xlsx" for kind in KINDS)


def session_with_config(spark, prefix, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(prefix + name, value)
    return session


def test_tasks_use_session_endpoint_and_per_bucket_credentials(spark):
    session = session_with_config(
        spark,
        "fs.s3a.",
        {
            "endpoint": "store.invalid:9000",
            "connection.ssl.enabled": "false",
            "path.style.access": "true",
            "access.key": "general-id",
            "secret.key": "general-secret",
            "bucket.own.access.key": "own-id",
            "bucket.own.session.token": "own-token",
        },
    )
    store = storage.address(session, "s3a://")

    def emit_filesystem_options(batches):
        for bucket in ("shared", "own"):
            filesystem, path = store.child(bucket).child("a 100%").open()
            options = json.dumps(filesystem.__reduce__()[1][0] | {"path": path})
            yield pa.record_batch({"options": [options]})

    rows = (
        session.range(1, numPartitions=1)
        .mapInArrow(emit_filesystem_options, "options string")
        .collect()
    )
    option_names = [
        "path",
        "endpoint_override",
        "scheme",
        "access_key",
        "secret_key",
        "session_token",
    ]
    assert [
        [json.loads(row.options)[name] for name in option_names] for row in rows
    ] == [
        [
            "shared/a 100%",
            "store.invalid:9000",
            "http",
            "general-id",
            "general-secret",
            "",
        ],
        [
            "own/a 100%",
            "store.invalid:9000",
            "http",
            "own-id",
            "general-secret",
            "own-token",
        ],
    ]
    assert "secret" not in repr(store)
    assert "access.key" not in storage.address(spark, "s3a://own/x").settings


@pytest.mark.parametrize(
    ("location", "settings", "kind", "call", "path"),
    [
        (
            "abfss://box@uni.dfs.invalid/a b",
            {
                "fs.azure.account.key": "other",
                "fs.azure.account.key.uni.dfs.invalid": "own",
            },
            "AzureFileSystem",
            mock.call(
                "uni",
                dfs_storage_authority=".dfs.invalid",
                blob_storage_authority=".blob.invalid",
                account_key="own",
            ),
            "box/a b",
        ),
        (
            "gs://box/a/",
            {
                "fs.gs.storage.root.url": "http://gs.invalid/",
                "fs.gs.auth.type": "UNAUTHENTICATED",
            },
            "GcsFileSystem",
            mock.call(scheme="http", endpoint_override="gs.invalid", anonymous=True),
            "box/a",
        ),
    ],
)
def test_azure_and_gcs_use_session_config(spark, location, settings, kind, call, path):
    address = storage.address(session_with_config(spark, "", settings), location)
    with mock.patch.object(addresses.fs, kind) as filesystem:
        assert address.open()[1] == path
    assert filesystem.call_args == call


def test_hdfs_uses_session_nameservices(spark):
    session = session_with_config(spark, "dfs.", {"nameservices": "pair"})
    address = storage.address(session, "hdfs://pair/a")
    with mock.patch.object(addresses.fs, "HadoopFileSystem") as filesystem:
        assert address.open()[1] == "/a"
    assert filesystem.call_args.args == ("pair", 0)
    assert filesystem.call_args.kwargs["extra_conf"]["dfs.nameservices"] == "pair"


@pytest.fixture
def store(tmp_path):
    for bucket in ("north", "south", "jammed", "idle"):
        bucket_dir = tmp_path / "store" / bucket
        bucket_dir.mkdir(parents=True)
        write_example_workbooks(bucket_dir, applications=DIALECTS["previous"])
        (bucket_dir / "none.xlsx").write_bytes(
            build_workbook(list(DIALECTS["previous"].values()))
        )
        (bucket_dir / "bare.xlsx").write_bytes(build_workbook(["ID"], ["1"]))
        (bucket_dir / "torn.xlsx").write_bytes(b"PK")
    # A file at this path prevents the output directory from being created.
    (tmp_path / "store/jammed/final_reports").write_text("a file")
    return tmp_path / "store"


def read_file_contents(directory):
    return {path: Path(directory, path).read_bytes() for path in list_files(directory)}


def test_publishes_latest_valid_event_per_bucket_and_failures_have_no_side_effects(
    spark, store
):
    cases = [
        (1, 9, "north", *OBJECT_KEYS, None),
        (2, 8, "north", "none.xlsx", *OBJECT_KEYS[1:], None),
        (
            3,
            10,
            "north",
            OBJECT_KEYS[0],
            "gone.xlsx",
            None,
            "agents: there is no object 'gone.xlsx'",
        ),
        (4, 1, "south", *OBJECT_KEYS, None),
        (5, 2, "south", "none.xlsx", *OBJECT_KEYS[1:], None),
        (6, 3, "idle", *OBJECT_KEYS[:2], "torn.xlsx", "fees: unreadable workbook"),
        (
            7,
            4,
            "idle",
            "bare.xlsx",
            *OBJECT_KEYS[1:],
            "applications: missing column: APPLICATION DATE",
        ),
        (
            8,
            5,
            "idle",
            "../north/applications.xlsx",
            *OBJECT_KEYS[1:],
            "is not a usable key",
        ),
        (9, 6, "..", *OBJECT_KEYS, "is not the name of a bucket"),
        (10, 7, None, None, None, None, "is not the name of a bucket"),
        (11, 11, "north", REPORT_KEY, *OBJECT_KEYS[1:], "kept for the report"),
        (12, 12, "jammed", *OBJECT_KEYS, "the report cannot be stored"),
    ]
    files_before = read_file_contents(store)
    events = spark.createDataFrame(
        [case[:-1] for case in cases + cases[:1]], EVENTS_SCHEMA
    )
    responses = with_stored_report_metrics(
        process_report_events(events, str(store)), str(store)
    )
    rows = responses.orderBy("request_id").collect()
    assert [row.request_id for row in rows] == [case[0] for case in cases]
    for row, (*_, error) in zip(rows, cases):
        if error is None:
            assert row[2:5] == (200, f"{store}/{row.bucket}/{REPORT_KEY}", None)
        else:
            assert row[2:4] == (500, None) and error in row.error
    expected_metrics = {1: (True, 7, 37_000), 5: (True, 0, 0)}
    assert [row[5:] for row in rows] == [
        expected_metrics.get(n, (False, None, None)) for n in range(1, 13)
    ]

    files_after = read_file_contents(store)
    assert files_after.keys() - files_before.keys() == {
        f"north/{REPORT_KEY}",
        f"south/{REPORT_KEY}",
    }
    assert files_before.items() <= files_after.items()
    direct_response = report_jobs.handle_report_request(
        spark, f"{store}/north", *OBJECT_KEYS, str(store.parent)
    )
    published_sheet = read_exported_sheet(store / "north/final_reports", "final_report")
    assert published_sheet == read_exported_sheet(
        direct_response["location"], "final_report"
    )


def test_interrupted_run_preserves_existing_report_and_retry_overwrites_it(
    spark, store
):
    (store / "north/final_reports").mkdir()
    (store / "north" / REPORT_KEY).write_bytes(b"the earlier report")
    files_before = read_file_contents(store)
    events = spark.createDataFrame([(1, 1, "north", *OBJECT_KEYS)], EVENTS_SCHEMA)
    with mock.patch.object(BucketStore, "put", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            process_report_events(events, str(store))
    assert read_file_contents(store) == files_before

    events.drop("sequence").write.parquet(f"{store.parent}/events")
    options = [f"--events={store.parent}/events", f"--output={store.parent}/answers"]
    assert cli.main(["serve", f"--store={store}", *options]) == 0
    assert_same_rows(
        spark.read.parquet(f"{store.parent}/answers").select("status_code"), [(200,)]
    )
    assert read_file_contents(store).keys() == files_before.keys()
    assert (
        len(read_exported_sheet(store / "north/final_reports", "final_report")[1]) == 7
    )
