"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader requires one schema for all rows, but each bundle has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field may start with a quoted section; an unterminated quote extends to the end of the input.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove a single leading byte order mark (BOM)."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def split_csv_records(text: Column | str) -> Column:
    """Split text into raw records without line terminators, skipping empty or space-only lines."""
    records = F.regexp_extract_all(strip_byte_order_mark(text), F.lit(_RECORD), 1)
    return F.filter(records, lambda record: F.trim(record) != "")


def parse_csv_fields(record: Column) -> Column:
    """Split a record into unquoted field values, preserving whitespace."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_BODY})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
