"""Process a batch of report events against object storage in a single job.

An event specifies a bucket and the keys of three workbooks in it. Its zero-filled report
overwrites `REPORT_KEY` in that bucket, and its response contains that location or an error.
Reports are staged in scratch space first, and each object is replaced atomically. To recover from
an interrupted run, reprocess the same events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.buckets import BucketStore
from rollbook.functions.numbers import null_to_zero
from rollbook.jobs.reports import REPORT_FOLDER
from rollbook.jobs.uploads import write_report_workbooks
from rollbook.operators.dedupe import keep_last_per_key
from rollbook.operators.joins import null_safe_join
from rollbook.operators.partitioning import repartition_across_tasks
from rollbook.operators.sheets import select_columns_by_header, summarize_sheets
from rollbook.plans.intakes import REQUEST_SCOPE
from rollbook.plans.layouts import LAYOUTS, assign_layouts, resolve_export_headers
from rollbook.plans.uploads import sheets_to_extracts, filter_sheets_by_requests
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import KINDS
from rollbook.sources.workbooks import read_sheets

REPORT_KEY = f"{REPORT_FOLDER}/final_report.xlsx"
INPUT_KEYS = tuple(f"{kind}_key" for kind in KINDS)
SERVED, FAILED = 200, 500

_LAYOUT = LAYOUTS["library"]


def process_report_events(
    events: DataFrame, store: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Process `events` (request_id, bucket and `INPUT_KEYS`) against the `BucketStore` at `store`.

    Events are ordered by `sequence`, if present, and then by id. Duplicate ids are resolved to the
    latest event. Each response has the `request_id`, `bucket`, `status_code`, the report's
    `location` or an `error`, and whether the report `is_current` in its bucket.
    """
    spark = events.sparkSession
    buckets = BucketStore(spark, store)
    sequence = F.col("sequence" if "sequence" in events.columns else "request_id")
    sort_key = F.struct(
        sequence.alias("sequence"), "request_id", "bucket", *INPUT_KEYS
    ).alias("turn")
    with storage.workspace(spark) as materialize:
        requests = events.select("request_id", "bucket", *INPUT_KEYS, sort_key)
        requests = materialize(keep_last_per_key(requests, REQUEST_SCOPE, "turn"))
        sheets = materialize(read_sheets(_fetch_event_inputs(requests, buckets)))
        validated = materialize(
            null_safe_join(requests, _get_event_errors(sheets), REQUEST_SCOPE)
        )

        # Build only the latest report per bucket, since earlier ones would be overwritten.
        valid_requests = validated.filter(F.isnull("error")).select(
            "bucket", "request_id", "turn"
        )
        latest = materialize(
            keep_last_per_key(valid_requests, ["bucket"], "turn").drop("turn")
        )
        published = _publish_latest_reports(
            latest, sheets.drop("fault"), buckets, rules, materialize
        )

        error = F.coalesce(
            "error", F.concat(F.lit("the report cannot be stored: "), "fault")
        )
        responses = null_safe_join(validated, published, ["bucket"]).withColumn(
            "key", F.lit(REPORT_KEY)
        )
        return storage.stage(
            responses.select(
                "request_id",
                "bucket",
                F.when(error.isNull(), SERVED).otherwise(FAILED).alias("status_code"),
                F.when(error.isNull(), buckets.location()).alias("location"),
                error.alias("error"),
                (error.isNull() & F.equal_null("request_id", "latest_id")).alias(
                    "is_current"
                ),
            )
        )


def with_stored_report_metrics(responses: DataFrame, store: str) -> DataFrame:
    """Read back each current report to add its `stored_rows` and commissionable `stored_total`."""
    spark = responses.sparkSession
    current = responses.filter("is_current").withColumn("key", F.lit(REPORT_KEY))
    files = (
        BucketStore(spark, store)
        .fetch(repartition_across_tasks(current, "bucket"))
        .select("request_id", "file_bytes")
    )
    with storage.staged(read_sheets(files)) as sheets:
        amounts = select_columns_by_header(
            sheets, {"amount": [_LAYOUT.headers["commissionable_amount"]]}
        )
        total = F.sum(F.col("amount").try_cast("decimal(19,2)")).alias("total")
        totals = amounts.groupBy("request_id").agg(total)
        metrics = null_safe_join(
            summarize_sheets(sheets), totals, REQUEST_SCOPE
        ).select(
            "request_id",
            F.when(F.isnull("error"), F.col("data_rows")).alias("stored_rows"),
            F.when(F.isnull("error"), null_to_zero("total")).alias("stored_total"),
        )
        return storage.stage(null_safe_join(responses, metrics, REQUEST_SCOPE))


def _fetch_event_inputs(events: DataFrame, buckets: BucketStore) -> DataFrame:
    """Fetch each event's three input files. Reject `REPORT_KEY`, since publishing overwrites it."""
    keys = events.withColumnsRenamed(dict(zip(INPUT_KEYS, KINDS)))
    inputs = keys.unpivot(["request_id", "bucket"], list(KINDS), "kind", "key")
    fetched = buckets.fetch(repartition_across_tasks(inputs, "request_id", "kind"))
    reserved_key_error = F.when(
        F.col("key") == REPORT_KEY, "that key is kept for the report"
    )
    return fetched.withColumn("fault", F.coalesce(reserved_key_error, "fault")).drop(
        "bucket", "key"
    )


def _get_event_errors(sheets: DataFrame) -> DataFrame:
    """Return each event's `error`: its first fetch failure, or else its sheet validation error."""
    kind_position = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    first_error = F.min_by(F.concat_ws(": ", "kind", "fault"), kind_position)
    fetch_errors = (
        sheets.dropna(subset="fault")
        .groupBy("request_id")
        .agg(first_error.alias("fault"))
    )
    status = F.translate("status", "_", " ")
    validation_error = F.concat_ws(
        ": ", "failed_kind", status, F.array_join("missing_headers", ", ")
    )
    error = F.coalesce("fault", F.when(F.col("status") != "ok", validation_error))
    validated = assign_layouts(sheets, {"library": _LAYOUT})
    return null_safe_join(validated, fetch_errors, REQUEST_SCOPE).select(
        "request_id", error.alias("error")
    )


@storage.tidy()
def _publish_latest_reports(
    latest: DataFrame,
    sheets: DataFrame,
    buckets: BucketStore,
    rules: Rules,
    keep: storage.Materializer,
) -> DataFrame:
    """Upload each bucket's latest report; return its `latest_id` and any upload `fault`."""
    spark = latest.sparkSession
    extracts = sheets_to_extracts(
        filter_sheets_by_requests(latest, sheets), _LAYOUT.dialects, _LAYOUT.stand_ins
    )
    report_rows = _LAYOUT.report(extracts, rules).withColumnRenamed("row_id", "row_no")
    headers = resolve_export_headers(
        report_rows.drop("request_id", "row_no").columns, _LAYOUT.headers, {}
    )
    with storage.temporary_folder(spark, storage.scratch_root(spark)) as staging_dir:
        files = write_report_workbooks(
            latest, report_rows, staging_dir, headers, REQUEST_SCOPE
        )
        uploaded = buckets.put(
            repartition_across_tasks(
                files.withColumn("key", F.lit(REPORT_KEY)), "bucket"
            ),
            staging_dir,
        )
        return keep(
            uploaded.select("bucket", F.col("request_id").alias("latest_id"), "fault")
        )
