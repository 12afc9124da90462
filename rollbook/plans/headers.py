"""Header checks for uploaded workbooks. All plans take the output of `read_sheets`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import null_to_zero
from rollbook.functions.text import header_key, string_array_literal
from rollbook.operators.sheets import (
    first_header_position,
    filter_readable_sheets,
    summarize_sheets,
)
from rollbook.rules import ENROLLED
from rollbook.schemas import DIALECTS, FEE_HEADERS, HEADERS


def audit_headers(sheets: DataFrame) -> DataFrame:
    """Report the position of each expected header per readable workbook, or else a near match.

    A near match is the leftmost header that differs only in case, spacing or underscores.
    """
    expected_by_kind = F.map_from_arrays(
        string_array_literal(HEADERS),
        F.array(
            *(string_array_literal(expected.values()) for expected in HEADERS.values())
        ),
    )
    position = F.array_position("headers", F.col("wanted"))
    near_match_position = F.array_position("keys", header_key("wanted")).cast("int")
    return (
        summarize_sheets(filter_readable_sheets(sheets))
        .withColumn("keys", F.transform("headers", header_key))
        .withColumn("wanted", F.explode(F.try_element_at(expected_by_kind, "kind")))
        .select(
            "workbook_id",
            "wanted",
            "kind",
            (position > 0).alias("present"),
            F.nullifzero(position).cast("int").alias("column_no"),
            F.when(position == 0, F.get("headers", near_match_position - 1)).alias(
                "near_match"
            ),
        )
    )


def detect_dialects(sheets: DataFrame) -> DataFrame:
    """Detect the dialect that best matches the headers of each readable applications workbook.

    Dialects are scored by Jaccard similarity, and ties go to the newer one. A workbook that shares
    no header with any dialect is 'unknown'.
    """
    matched_count = F.col("best.matched")
    return (
        summarize_sheets(filter_readable_sheets(sheets))
        .withColumn("best", _best_dialect_match(F.col("headers")))
        .select(
            "workbook_id",
            infer_dialect(F.col("headers")).alias("dialect"),
            matched_count,
            F.when(matched_count > 0, F.col("best.missing"))
            .otherwise(0)
            .alias("missing"),
            (F.size("headers") - matched_count).alias("extra"),
        )
    )


def infer_dialect(headers: Column) -> Column:
    """Return the best-matching dialect for `headers`, as described in `detect_dialects`."""
    best_match = _best_dialect_match(headers)
    return F.when(best_match["matched"] > 0, best_match["dialect"]).otherwise("unknown")


def count_enrolled_entries(sheets: DataFrame) -> DataFrame:
    """Count the entries that the current and library reports keep, per readable fees workbook.

    The counts differ only when the status column is missing: the current report then keeps no
    rows and the library report keeps all of them.
    """
    enrolled_rows = F.filter(
        "rows", lambda cells: F.try_element_at(cells, "place") == ENROLLED
    )
    kept_by_library = F.when(F.col("has_status"), F.col("kept_current"))
    return (
        filter_readable_sheets(sheets)
        .withColumn("place", first_header_position([FEE_HEADERS["enrolment_status"]]))
        .groupBy(
            "workbook_id", "data_rows", F.col("place").isNotNull().alias("has_status")
        )
        .agg(null_to_zero(F.sum(F.size(enrolled_rows))).alias("kept_current"))
        .withColumn("kept_library", kept_by_library.otherwise(F.col("data_rows")))
    )


def _best_dialect_match(headers: Column) -> Column:
    def score_dialect(index: int, name: str) -> Column:
        expected = DIALECTS[name].values()
        matched_count = F.size(
            F.array_intersect(headers, string_array_literal(expected))
        )
        return F.struct(
            (matched_count / (F.size(headers) + len(expected) - matched_count)).alias(
                "overlap"
            ),
            F.lit(-index).alias("newness"),
            F.lit(name).alias("dialect"),
            matched_count.alias("matched"),
            (len(expected) - matched_count).alias("missing"),
        )

    return F.greatest(
        *(score_dialect(index, name) for index, name in enumerate(DIALECTS))
    )
