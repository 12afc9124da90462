"""Infer the format of a date column from its values.

`03/04/2024` is ambiguous on its own, but one `03/25/2024` in the same upload identifies the month.
Two rules choose from an ordered list of formats, independently for each group of rows:

* 'first' picks the first format that parses the group's first non-empty value. If none does, each
  value is parsed with the first format that matches it.
* 'best' picks the format that parses the most values, breaking ties by list order. If no format
  parses any value, all results are null.

Counts are partially aggregated before the shuffle, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_timestamp_strict
from rollbook.functions.text import is_non_empty, string_array_literal
from rollbook.operators.joins import materialize_lookup, null_safe_join

DATE_FORMAT_RULES = ("first", "best")
UPLOAD_FORMATS = (
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd HH:mm:ss",
)


def infer_formats(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    formats: Sequence[str] = UPLOAD_FORMATS,
) -> DataFrame:
    """Infer date formats, returning one row per group. Input order is defined by `row_id`.

    Each of the raw `columns` becomes a struct with its `first` and `best` format, the number of
    non-empty values (`cells`), and the number that each of the `formats` parses (`counts`).
    """
    format_array = string_array_literal(formats)
    indices = range(len(formats))
    helper_cols, aggs = {}, []
    for col_index, column in enumerate(columns):
        order_col, match_cols = f"_order_{col_index}", [
            f"_fits_{col_index}_{i}" for i in indices
        ]
        helper_cols[order_col] = F.when(is_non_empty(column), F.col("row_id"))
        helper_cols |= {
            name: parse_timestamp_strict(F.col(column), f).isNotNull()
            for name, f in zip(match_cols, formats)
        }
        first_index = F.min_by(
            F.coalesce(*map(F.when, map(F.col, match_cols), indices)), order_col
        )
        counts = F.array(*map(F.count_if, match_cols))
        best_index = (
            F.array_position(counts, F.nullifzero(F.array_max(counts))).cast("int") - 1
        )
        summary = F.struct(
            format_array[first_index].alias("first"),
            format_array[best_index].alias("best"),
            F.count(order_col).alias("cells"),
            counts.alias("counts"),
        )
        aggs.append(summary.alias(column))
    return df.withColumns(helper_cols).groupBy(*group_cols).agg(*aggs)


def compare_date_rules(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    formats: Sequence[str] = UPLOAD_FORMATS,
) -> DataFrame:
    """Parse `column` under each rule, adding `<rule>_format` and `<rule>_value` columns."""
    rule_cols = {}
    for rule in DATE_FORMAT_RULES:
        rule_cols[f"{rule}_format"] = F.col("_formats")[column][rule]
        rule_cols[f"{rule}_value"] = _parse_timestamp(column, rule, formats)
    return (
        _with_inferred_formats(df, [column], group_cols, formats)
        .withColumns(rule_cols)
        .drop("_formats")
    )


def parse_date_columns(
    df: DataFrame,
    columns: Sequence[str],
    rule: str,
    group_cols: Sequence[str] = (),
    formats: Sequence[str] = UPLOAD_FORMATS,
) -> DataFrame:
    """Replace the raw `columns` with timestamps parsed under one of the `DATE_FORMAT_RULES`."""
    parsed_cols = {
        column: _parse_timestamp(column, rule, formats) for column in columns
    }
    return (
        _with_inferred_formats(df, columns, group_cols, formats)
        .withColumns(parsed_cols)
        .drop("_formats")
    )


def _with_inferred_formats(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    formats: Sequence[str],
) -> DataFrame:
    format_cols = (
        F.col(column).dropFields("cells", "counts").alias(column) for column in columns
    )
    formats_df = infer_formats(df, columns, group_cols, formats)
    formats_df = materialize_lookup(
        formats_df.select(*group_cols, F.struct(*format_cols).alias("_formats"))
    )
    if not group_cols:
        return df.withColumn("_formats", formats_df.scalar())
    return null_safe_join(df, formats_df, group_cols)


def _parse_timestamp(column: str, rule: str, formats: Sequence[str]) -> Column:
    inferred_format = F.col("_formats")[column][rule]

    def should_try(candidate: str) -> Column:
        return F.coalesce(inferred_format == candidate, F.lit(rule == "first"))

    return F.coalesce(
        *(
            F.when(should_try(f), parse_timestamp_strict(F.col(column), f))
            for f in formats
        )
    )
