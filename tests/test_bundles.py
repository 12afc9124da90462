"""Test bundle merging and storage against Python reference implementations and known results."""

import base64
import hashlib
import json
import posixpath
import random
from collections import Counter, defaultdict
from operator import itemgetter
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.functions import json_text
from rollbook.jobs.bundles import (
    publish_bundle_objects,
    publish_decoded_files,
    publish_merged_bundles,
)
from rollbook.plans import merges
from rollbook.queries import bundles, bundles_sql, streams
from rollbook.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    fail_on_commit,
    list_files,
    run_sql,
    read_table_rows,
    table,
    write_tables,
)


def make_bundle_rows(bundle_id, *files):
    """Build `bundle_files` rows from (name, text) pairs."""
    return [
        {
            "bundle_id": bundle_id,
            "file_no": file_no,
            "file_name": name,
            "payload": base64.b64encode(text.encode()).decode(),
        }
        for file_no, (name, text) in enumerate(files, start=1)
    ]


def decode_bundles(data_dir, merge_type=None):
    """Return (bundle, decoded files) pairs, with the files ordered by `file_no`."""
    files = defaultdict(list)
    for file in run_sql(
        data_dir, f"{bundles_sql.DECODED_FILES} ORDER BY file_no"
    ).to_pylist():
        files[file["bundle_id"]].append(file)
    bundle_rows = read_table_rows(data_dir, "bundles")
    return [
        (b, files[b["bundle_id"]])
        for b in bundle_rows
        if merge_type in (None, b["merge_type"])
    ]


def all_files_valid(files):
    return all(
        file["status"] == "ok" and file["file_name"] is not None for file in files
    )


def files_to_json(files):
    def parse_json_or_text(text):
        try:
            return json.loads(text)
        except ValueError:
            return text

    members = {
        posixpath.splitext(file["file_name"])[0]: parse_json_or_text(file["content"])
        for file in files
    }
    return json.dumps(members, indent=2)


def query_by_bundle(data_dir, sql, column):
    return {row["bundle_id"]: row[column] for row in run_sql(data_dir, sql).to_pylist()}


def make_merge_fn(data_dir):
    """Return a function that maps a bundle and its files to (merge type, merged content)."""
    concatenations = query_by_bundle(data_dir, bundles_sql.CONCATENATIONS, "content")
    csv_texts = query_by_bundle(data_dir, bundles_sql.MERGED_CSV_LINES, "content")

    def merge(bundle, files):
        if bundle["merge_type"] == "json_merge":
            return "json_merge", files_to_json(files)
        if bundle["merge_type"] == "csv_merge":
            return "csv_merge", csv_texts[bundle["bundle_id"]]
        return "concatenate", concatenations[bundle["bundle_id"]]

    return merge


def expected_bundle_results(data_dir):
    """Yield (bundle, file count, (error, merge type, location, content, size)) for each bundle."""
    errors = query_by_bundle(data_dir, bundles_sql.BUNDLE_VALIDATION_RESULTS, "error")
    merge = make_merge_fn(data_dir)
    for bundle, files in decode_bundles(data_dir):
        if error := errors[bundle["bundle_id"]]:
            yield bundle, len(files), (error, None, None, None, None)
            continue
        merge_type, content = merge(bundle, files)
        name = bundle["output_filename"]
        key = bundle["object_key"]
        if key is None:
            key = "merged_files/" + ("merged_file.txt" if name is None else name)
        location = f"s3://{bundle['destination']}/{key}"
        yield bundle, len(files), (
            None,
            merge_type,
            location,
            content,
            len(content.encode()),
        )


def parse_csv_records(text):
    """Parse CSV text into records, one character at a time."""
    records = []
    fields = [""]
    state = "opening"
    start = 0
    pos = 0
    while pos <= len(text):
        character = text[pos : pos + 1]
        pair = text[pos : pos + 2]
        if state == "quoted" and character:
            if character != '"' or pair == '""':
                fields[-1] += character
                pos += pair == '""'
            else:
                state = "plain"
        elif character in ("", "\n") or pair == "\r\n":
            if text[start:pos].strip(" "):
                records.append(fields)
            pos += pair == "\r\n"
            fields, state, start = [""], "opening", pos + 1
        elif character == ",":
            fields, state = [*fields, ""], "opening"
        elif character == '"' and state == "opening":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
        pos += 1
    return records


def test_merges_json_bundles(spark, data_dir):
    expected = [
        (bundle["bundle_id"], files_to_json(files))
        for bundle, files in decode_bundles(data_dir, "json_merge")
        if files and all_files_valid(files)
    ]
    assert_same_rows(bundles.merge_json(spark, data_dir), expected)


def test_unions_csv_bundles(spark, data_dir):
    expected = []
    for bundle, files in decode_bundles(data_dir, "csv_merge"):
        if any(file["status"] != "ok" for file in files):
            continue
        tables = {
            f["file_no"]: parse_csv_records(f["content"].removeprefix("\ufeff"))
            for f in files
        }
        header = next((records[0] for records in tables.values() if records), None)
        data = [
            (file_no, record)
            for file_no, records in tables.items()
            for record in records[1:]
        ]
        for record_no, (file_no, record) in enumerate(data, start=1):
            fields = [
                value or None for value in (record + [""] * len(header))[: len(header)]
            ]
            expected.append((bundle["bundle_id"], record_no, file_no, header, fields))
    assert_same_rows(bundles.union_csv(spark, data_dir), expected)


def test_merges_bundles_by_type(spark, data_dir):
    expected = [
        (bundle["bundle_id"], *result)
        for bundle, _, result in expected_bundle_results(data_dir)
    ]
    assert_same_rows(bundles.merge_bundles(spark, data_dir), expected)


def test_stores_latest_bundle_per_location(spark, data_dir):
    accepted = sorted(
        (bundle["submitted_at"], bundle["bundle_id"], *result[2:])
        for bundle, _, result in expected_bundle_results(data_dir)
        if result[0] is None
    )
    write_counts = Counter(location for _, _, location, _, _ in accepted)
    stored = {
        location: (location, bundle_id, write_counts[location], content, size)
        for _, bundle_id, location, content, size in accepted
    }
    assert_same_rows(bundles.write_bundles(spark, data_dir), stored.values())


def test_streaming_merge_matches_batch(spark, data_dir):
    expected = [
        (
            bundle["bundle_id"],
            file_count,
            "waiting" if file_count < 3 else status,
            *result[2:],
        )
        for bundle, file_count, result in expected_bundle_results(data_dir)
        for status in ["rejected" if result[0] else "merged"]
        if file_count
    ]
    assert_same_rows(streams.stream_merge_bundles(spark, data_dir), expected)


def test_chunked_merge_matches_full_merge(spark, data_dir):
    contents = defaultdict(bytes)
    for chunk in bundles.merge_in_pieces(spark, data_dir).orderBy("piece_no").collect():
        assert chunk.byte_offset == len(contents[chunk.bundle_id])
        contents[chunk.bundle_id] += chunk.piece.encode()
    merge = make_merge_fn(data_dir)
    assert contents == {
        bundle["bundle_id"]: merge(bundle, files)[1].encode()
        for bundle, files in decode_bundles(data_dir)
        if files and all_files_valid(files)
    }


def test_store_retains_objects_not_overwritten_by_later_runs(spark, data_dir):
    accepted = sorted(
        (bundle["submitted_at"], bundle["bundle_id"], result[2], result[3].encode())
        for bundle, _, result in expected_bundle_results(data_dir)
        if result[0] is None
    )
    stored, expected = {}, []
    for run_no in (1, 2, 3):
        written = {
            location: (bundle_id, len(content), hashlib.sha256(content).hexdigest())
            for submitted_at, bundle_id, location, content in accepted
            if min(max(submitted_at.year - 2022, 1), 3) == run_no
        }
        actions = {
            location: "replaced" if location in stored else "created"
            for location in written
        }
        stored |= written
        expected += [
            (run_no, uri, actions.get(uri, "kept"), *stored[uri]) for uri in stored
        ]
    assert_same_rows(bundles.bundle_store_history(spark, data_dir), expected)


def test_uploads_each_bundle_to_its_bucket_and_returns_response(spark, typical_dir):
    submission_order = itemgetter("submitted_at", "bundle_id")
    expected = sorted(
        expected_bundle_results(typical_dir), key=lambda x: submission_order(x[0])
    )
    latest_ids = {
        location: bundle["bundle_id"] for bundle, _, (_, _, location, *_) in expected
    }
    responses = {
        row.bundle_id: row
        for row in bundles.upload_bundles(spark, typical_dir).collect()
    }
    assert len(responses) == len(expected)
    for bundle, _, (error, _, location, content, size) in expected:
        response = responses[bundle["bundle_id"]]
        is_current = error is None and latest_ids[location] == response.bundle_id
        assert (response.error, response.is_current) == (error, is_current)
        assert (
            response.location is None
            if error
            else response.location.endswith(location[4:])
        )
        if is_current:
            assert (
                Path(response.location.removeprefix("file:")).read_bytes()
                == content.encode()
            )
            assert response.file_size == size


def test_failed_upload_does_not_block_other_uploads(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "store/jammed").write_text("a file, where a bucket should be")
    targets = [("open", "a/b"), ("jammed", "a/b"), ("open", "../out"), ("..", "out")]
    requests = [
        {"bundle_id": n, "destination": d, "object_key": k}
        for n, (d, k) in enumerate(targets)
    ]
    files = [
        row
        for bundle_id in range(4)
        for row in make_bundle_rows(bundle_id, ("f", "text"))
    ]
    write_tables(tmp_path / "in", bundles=requests, bundle_files=files)
    inputs = f"--bundles={tmp_path}/in/bundles.parquet --files={tmp_path}/in/bundle_files.parquet"
    options = [
        f"--store={tmp_path}/store",
        f"--output={tmp_path}",
        "--files-per-bundle=1",
    ]
    assert cli.main(["merge", *inputs.split(), *options]) == 0
    responses = sorted(spark.read.parquet(f"{tmp_path}/answers").collect())
    assert [row.error and row.error[:13] for row in responses] == [
        None,
        *["upload failed"] * 3,
    ]
    assert list_files(tmp_path / "store") == ["jammed", "open/a/b"]
    assert not (tmp_path / "out").exists()


def test_new_keys_can_be_parents_or_children_of_existing_keys(spark, tmp_path):
    def publish(*keys):
        requests = [
            {"bundle_id": len(key), "destination": "d", "object_key": key}
            for key in keys
        ]
        files = [row for key in keys for row in make_bundle_rows(len(key), ("f", key))]
        tables = table(spark, "bundles", requests), table(spark, "bundle_files", files)
        return publish_bundle_objects(*tables, str(tmp_path), files_per_bundle=1)

    publish("a", "bb/c")
    with fail_on_commit("objects/_commits"), pytest.raises(InterruptedError):
        publish("a/x", "bb")
    assert_same_rows(
        publish("a/x", "bb").select("location", "content"),
        [
            (f"s3://d/{key}", f"=== FILE 1: f ===\n{key}\n")
            for key in ("a", "bb/c", "a/x", "bb")
        ],
    )
    assert len(list_files(tmp_path / "object_store/files")) == 4


@pytest.mark.parametrize(
    "query",
    [
        bundles.merge_in_pieces,
        bundles.merge_json,
        bundles.union_csv,
        bundles.merge_bundles,
        bundles.write_bundles,
        bundles.upload_bundles,
        bundles.bundle_store_history,
        streams.stream_merge_bundles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_concatenation_adds_header_per_file(spark):
    files_df = table(
        spark, "bundle_files", make_bundle_rows(1, ("a.txt", "één\ntwo"), ("", ""))
    )
    content = "=== FILE 1: a.txt ===\néén\ntwo\n\n=== FILE 2:  ===\n\n"
    assert_same_rows(merges.concatenate_files(files_df), [(1, 2, content, 51)])


def test_csv_lines_are_merged_without_parsing(spark):
    cases = {
        "a,b\n1,2\n3,4": ["a,b\n1,2\n", "b,a\n3,4", "a,b"],
        "\n1\n1": ["", "a\n1", "a\n1"],
        "a\r\n1\n2": ["a\r\n1\r\n", "a\r\n2\r\n", "a\r\n"],
    }
    rows = [
        row
        for bundle_id, texts in enumerate(cases.values())
        for row in make_bundle_rows(bundle_id, *((None, text) for text in texts))
    ]
    merged_df = merges.merge_csv_lines(table(spark, "bundle_files", rows))
    assert_same_rows(
        merged_df, [(bundle_id, text, 3) for bundle_id, text in enumerate(cases)]
    )


def test_json_merge_preserves_large_integers_and_handles_deep_nesting(spark):
    digits, nested = "7" * 5_000, "[" * 100_000
    rows = make_bundle_rows(1, ("a.json", "{}"), ("deep", nested), ("a.txt", digits))
    merged_df = merges.merge_json_documents(table(spark, "bundle_files", rows))
    assert (
        merged_df.first().content == f'{{\n  "a": {digits},\n  "deep": "{nested}"\n}}'
    )


def test_iterative_json_parser_matches_stdlib_and_handles_any_depth():
    def try_round_trip(loads, text):
        try:
            return json.dumps(loads(text))
        except ValueError:
            return None

    rng = random.Random(0)
    tokens = [
        *"[[]]{}},,: \n",
        '"a":',
        '"b":',
        '"',
        "1",
        "-",
        "NaN",
        "null",
        "[]",
        '{"a":1}',
    ]
    for _ in range(100_000):
        text = "".join(rng.choices(tokens, k=rng.randint(0, 7)))
        assert try_round_trip(json_text._loads_iterative, text) == try_round_trip(
            json.loads, text
        ), text
    first_chunk = next(
        json_text._iter_member_chunks("deep", "[" * 200_000 + "]" * 200_000)
    )
    assert first_chunk.startswith('  "deep": [\n    [\n      [\n')


def test_oversized_json_is_rejected_as_column_value_but_written_as_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_text, "PART_BYTES", 1_000)
    monkeypatch.setattr(json_text, "_LARGEST_VALUE", 10_000)
    nested = {depth: "[" * depth + "]" * depth for depth in (1, 40, 300)}
    common_fields = {"merge_type": "json_merge", "destination": "d"}
    requests = [
        {"bundle_id": depth, "object_key": str(depth), **common_fields}
        for depth in nested
    ]
    requests = table(spark, "bundles", requests)
    rows = [
        row
        for n, text in nested.items()
        for row in make_bundle_rows(n, ("a", text), ("b", "1"))
    ]
    args = (requests, table(spark, "bundle_files", rows), str(tmp_path), 2)
    texts = {
        n: json.dumps({"a": json.loads(text), "b": 1}, indent=2)
        for n, text in nested.items()
    }

    merged_df = publish_merged_bundles(*args).select("bundle_id", "error", "content")
    assert_same_rows(
        merged_df,
        [(1, None, texts[1]), (40, None, texts[40]), (300, "too_large", None)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/merged_bundles/rejects").first().bundle_id
        == 300
    )
    stored_df = publish_bundle_objects(*args)
    assert_same_rows(stored_df.select("bundle_id", "content"), texts.items())


def test_rerun_overwrites_merged_bundles_and_rejects(spark, tmp_path):
    requests_df = table(
        spark, "bundles", [{"bundle_id": i, "destination": "store"} for i in (1, 2)]
    )
    files_df = table(spark, "bundle_files", make_bundle_rows(1, ("a", "x"), ("b", "y")))
    publish_merged_bundles(requests_df, files_df, str(tmp_path))
    merged_df = publish_merged_bundles(
        requests_df, files_df, str(tmp_path), files_per_bundle=2
    )
    assert_same_rows(
        merged_df.select("bundle_id", "error"), [(1, None), (2, "file_count")]
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/merged_bundles/rejects")
    assert_same_rows(rejects_df.select("bundle_id", "error"), [(2, "file_count")])


def test_cli_merges_files_from_manifest(spark, tmp_path):
    (tmp_path / "_first.csv").write_text("n\n1\n")
    (tmp_path / "second.csv").write_text("n\n2\n")
    entries = [(1, 2, "b", "second.csv"), (1, 1, "a", "_first.csv")]
    schema = "bundle_id long, file_no int, file_name string, path string"
    spark.createDataFrame(entries, schema).write.parquet(f"{tmp_path}/manifest")
    request = {"bundle_id": 1, "merge_type": "csv_merge", "object_key": "k.csv"}
    write_tables(tmp_path, bundles=[request])
    inputs = [f"--bundles={tmp_path}/bundles.parquet", f"--files={tmp_path}/manifest"]
    options = [
        f"--folder={tmp_path}",
        f"--output={tmp_path}",
        "--files-per-bundle=2",
        "--as-files",
    ]
    assert cli.main(["merge", *inputs, *options, "--default-destination=d"]) == 0
    assert (tmp_path / "object_store/files/d/k.csv").read_bytes() == b"n\n1\n2"


def test_undecodable_files_are_stored_as_rejects(spark, tmp_path):
    # Synthetic payloads: valid, unpadded, invalid UTF-8 and missing.
    payloads = ["QQ==", "QQ", "/w==", None]
    rows = [
        {"bundle_id": 1, "file_no": i, "payload": text}
        for i, text in enumerate(payloads)
    ]
    publish_decoded_files(table(spark, "bundle_files", rows), str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/decoded_files/rejects").select(
        "file_no", "status"
    )
    assert_same_rows(rejects_df, [(1, "bad_base64"), (2, "bad_utf8"), (3, "missing")])


def test_object_paths_match_keys_and_stay_within_output_dir(spark, odd_dir, tmp_path):
    tables = [read_table(spark, odd_dir, name) for name in ("bundles", "bundle_files")]
    location_count = publish_bundle_objects(*tables, f"{tmp_path}/a/b/c").count()
    written_paths = [path for path in list_files(tmp_path) if "/manifest/" not in path]
    assert len(written_paths) == location_count
    assert all(path.startswith("a/b/c/object_store/files/") for path in written_paths)
    for object_path in (
        "store/merged_files/merged_file.txt",
        "store/50% [1].gz",
        "store/_hidden",
    ):
        assert f"a/b/c/object_store/files/{object_path}" in written_paths
