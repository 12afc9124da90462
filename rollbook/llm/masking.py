"""Redact text spans with placeholders that name their kind, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.matches import let
from rollbook.operators.joins import null_safe_join


def mask_spans(docs: DataFrame, join_key: Column, spans: DataFrame) -> DataFrame:
    """Return all rows and columns of `docs`, with each span of `text` replaced by a mask like `<EMAIL>`.

    `spans` (text_key, kind, start, end) are joined to the rows whose `join_key` equals `text_key`.
    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    """
    window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cut = F.when(
        F.col("start") >= F.col("covered"), F.struct("covered", "start", "kind")
    )
    edits = (
        spans.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(cut)).alias("cuts"), F.max("end").alias("tail")
        )
    )
    keyed_docs = docs.select(join_key.alias("text_key"), F.struct("*").alias("row"))
    text = F.col("row.text")
    redacted = F.when(F.isnull("cuts"), text).otherwise(
        _apply_masks(text, F.col("cuts"), F.col("tail"))
    )
    joined = null_safe_join(keyed_docs, edits, ["text_key"])
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _apply_masks(text: Column, cuts: Column, tail_start: Column) -> Column:
    """Concatenate each cut's text from `covered` to `start` and its mask, then the remaining text.

    UTF-32 is fixed-width, so code point offsets need no scan and the running time stays linear.
    """

    def redact(utf32_text: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            segment = utf32_text.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve the text's own.
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def render_cut(cut: Column) -> Column:
            mask = F.format_string("<%s>", F.upper(cut["kind"]))
            return F.concat(decode_range(cut["covered"], cut["start"]), mask)

        suffix = decode_range(tail_start, F.length(utf32_text) / 4)
        return F.concat(F.array_join(F.transform(cuts, render_cut), ""), suffix)

    return let(F.encode(text, "UTF-32"), redact)
