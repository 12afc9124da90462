"""Schema matching that suggests a target column for each unrecognised or missing header.

Columns with a recognised header are used to profile each target column across four feature views:
values, value shapes, fill rate and normalised header. An unrecognised column is scored against
each profile by the overlap of these distributions (the Bhattacharyya coefficient).
"""

import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.text import blank_to_null, header_key
from rollbook.operators.dedupe import keep_last_per_key
from rollbook.operators.joins import null_safe_join
from rollbook.operators.sheets import (
    filter_readable_sheets,
    explode_sheet_cells,
    summarize_sheets,
)
from rollbook.schemas import DIALECTS, KINDS, header_candidates
from rollbook.sinks.publish import publishing
from rollbook.sources.workbooks import read_sheets

# The three content weights sum to 1; a matching header counts as additional evidence.
VIEW_WEIGHTS = {"value": 0.4, "shape": 0.45, "filled": 0.15, "header": 0.6}
# Favour target columns missing from the workbook, as they are the more likely match.
MISSING_COLUMN_BONUS = 0.15
MIN_CONFIDENCE = 0.45

_COLUMN_KEY = ["workbook_id", "column_no"]
_TOKEN_KEY = ["kind", "view", "token"]


def publish_header_suggestions(workbooks: DataFrame, output: str) -> DataFrame:
    """Publish the `model` and `suggestions` to `<output>/header_mapping`; return the suggestions."""
    supported_workbooks = workbooks.filter(F.col("kind").isin(*KINDS))
    decoded = read_sheets(
        supported_workbooks.select("workbook_id", "kind", "file_bytes")
    )
    location = posixpath.join(output, "header_mapping")
    with (
        storage.staged(decoded) as sheets,
        storage.staged(compute_token_shares(sheets)) as tokens,
        publishing(workbooks.sparkSession, location) as staging_dir,
    ):
        columns = extract_sheet_columns(sheets)
        model = storage.store(
            fit_column_profiles(columns, tokens), posixpath.join(staging_dir, "model")
        )
        suggestions = suggest_header_mappings(columns, tokens, model)
        suggestions.write.parquet(posixpath.join(staging_dir, "suggestions"))
    return storage.read_materialized(
        suggestions, posixpath.join(location, "suggestions")
    )


def extract_sheet_columns(sheets: DataFrame) -> DataFrame:
    """List the columns of all readable sheets, with the target `cell` for recognised headers."""
    header_lookup = F.broadcast(_recognised_headers(sheets.sparkSession))
    return _explode_headers(sheets).join(header_lookup, ["kind", "header"], "left")


def compute_token_shares(sheets: DataFrame) -> DataFrame:
    """Compute the `share` of rows that have each `token`, per column and view."""
    content_tokens = (
        explode_sheet_cells(sheets.withColumn("column_rows", F.col("data_rows")))
        .withColumn("value", blank_to_null("value"))
        .withColumns(
            {
                "value": F.lower("value"),
                "shape": _value_shape(F.col("value")),
                "filled": F.col("value").isNotNull().cast("string"),
            }
        )
        .unpivot(
            [*_COLUMN_KEY, "kind", "column_rows"],
            ["value", "shape", "filled"],
            "view",
            "token",
        )
        .filter(F.col("token").isNotNull())
        .groupBy(*_COLUMN_KEY, *_TOKEN_KEY)
        .agg((F.count("*") / F.max("column_rows")).alias("share"))
    )
    header_tokens = _explode_headers(sheets).select(
        *_COLUMN_KEY, "kind", F.lit("header"), header_key("header"), F.lit(1.0)
    )
    return content_tokens.union(header_tokens)


def fit_column_profiles(columns: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute the `expected` share of each token per kind, target column and view."""
    labelled = columns.filter(F.col("cell").isNotNull()).select(
        *_COLUMN_KEY, "cell", "wanted_header"
    )
    weights = (
        tokens.join(labelled, _COLUMN_KEY)
        .groupBy(*_TOKEN_KEY, "cell", "wanted_header")
        .agg(F.sum("share").alias("expected"))
    )
    return _normalise_weights(weights, ["kind", "view", "cell"], "expected")


def suggest_header_mappings(
    columns: DataFrame, tokens: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the best target column for each unrecognised column, with a `confidence` capped at 1.

    The suggestion is null if no candidate reaches `MIN_CONFIDENCE`. `already_present` indicates
    that the workbook also has the suggested column under a recognised header.
    """
    unrecognised = columns.filter(F.col("cell").isNull()).select(
        *_COLUMN_KEY, "kind", "header"
    )
    observed = _normalise_weights(
        tokens.join(unrecognised, _COLUMN_KEY, "semi"), [*_COLUMN_KEY, "view"], "share"
    )
    weight = F.coalesce(
        *(F.when(F.col("view") == view, w) for view, w in VIEW_WEIGHTS.items())
    )
    overlap = F.sum(weight * F.sqrt(F.col("share") * F.col("expected")))
    present_columns = columns.select(
        "workbook_id", "cell", F.lit(True).alias("already_present")
    ).distinct()
    candidates = (
        null_safe_join(observed, model, _TOKEN_KEY, "inner")
        .groupBy(*_COLUMN_KEY, "cell", "wanted_header")
        .agg(F.round(overlap, 6).alias("fit"))
        .join(present_columns, ["workbook_id", "cell"], "left")
        .fillna({"already_present": False})
    )
    ranking_score = F.col("fit") + F.when(F.col("already_present"), 0).otherwise(
        MISSING_COLUMN_BONUS
    )
    confident_matches = candidates.filter(F.col("fit") >= MIN_CONFIDENCE)
    best_matches = keep_last_per_key(
        confident_matches, _COLUMN_KEY, F.struct(ranking_score, "cell")
    )
    return unrecognised.join(best_matches, _COLUMN_KEY, "left").select(
        *unrecognised.columns,
        F.col("cell").alias("suggested_column"),
        F.col("wanted_header").alias("suggested_header"),
        F.when(F.col("fit") > 1, 1.0).otherwise(F.col("fit")).alias("confidence"),
        "already_present",
    )


def _explode_headers(sheets: DataFrame) -> DataFrame:
    return (
        summarize_sheets(filter_readable_sheets(sheets))
        .select(
            "workbook_id", "kind", F.posexplode("headers").alias("column_no", "header")
        )
        .withColumn("column_no", F.col("column_no") + 1)
    )


def _recognised_headers(spark: SparkSession) -> DataFrame:
    """Build a small lookup from every dialect's headers to the target cell and its newest header."""
    entries = [
        {"kind": kind, "header": header, "cell": cell, "wanted_header": headers[0]}
        for kind in KINDS
        for cell, headers in header_candidates(kind, DIALECTS).items()
        for header in headers
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))


def _value_shape(value: Column) -> Column:
    """Mask digits as '9' and runs of letters as 'A' or 'a', so 'AG1196' and 'XY0042' match."""
    masked_digits = F.translate(value, "012345678", "9" * 9)
    return F.regexp_replace(
        F.regexp_replace(masked_digits, r"\p{Lu}+", "A"), r"[\p{Ll}\p{Lo}]+", "a"
    )


def _normalise_weights(
    df: DataFrame, group_keys: list[str], weight_col: str
) -> DataFrame:
    totals = df.groupBy(*group_keys).agg(F.sum(weight_col).alias("total"))
    normalised = null_safe_join(df, totals, group_keys).withColumn(
        weight_col, F.col(weight_col) / F.col("total")
    )
    return normalised.drop("total")
