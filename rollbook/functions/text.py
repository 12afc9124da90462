"""Column functions for trimming text, handling placeholders and detecting missing values.

A cell is *blank* if it is null, or equals '' or the placeholder after trimming. It is *non-empty*
if it contains at least one character. The two are not opposites: a single space is both.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "--"

# Unicode whitespace and the four ASCII separators. The byte order mark is not whitespace.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters for use in a regex character class, in the form that Java matches fastest.
_SPACE_CLASS = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"


def strip(cell: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return _when_already_stripped(cell).otherwise(F.btrim(cell, F.lit(WHITE_SPACE)))


def is_blank(cell: Column | str) -> Column:
    """Return true if the value is null, or trims to '' or the placeholder. Never returns null."""
    return F.coalesce(strip(cell), F.lit("")).isin("", PLACEHOLDER)


def is_non_empty(cell: Column | str) -> Column:
    """Return true if the value is neither null nor ''. Never returns null."""
    return F.coalesce(cell, F.lit("")) != ""


def blank_to_null(cell: Column | str) -> Column:
    """Return the trimmed value, or null if it is blank."""
    stripped = F.btrim(cell, F.lit(WHITE_SPACE))
    return _when_already_stripped(cell).when(~stripped.isin("", PLACEHOLDER), stripped)


def blank_to_placeholder(cell: Column | str, placeholder: str = PLACEHOLDER) -> Column:
    """Return the trimmed value, or `placeholder` if it is blank."""
    return F.coalesce(blank_to_null(cell), F.lit(placeholder))


def first_non_empty(*cells: str) -> Column:
    """Return the first non-empty value among the columns, untrimmed, or null if there is none."""
    return F.coalesce(*(F.nullif(cell, F.lit("")) for cell in cells))


def first_non_empty_label(labels: Mapping[str, str]) -> Column:
    """Return the label of the column that `first_non_empty` selects from the keys of `labels`."""
    return F.coalesce(
        *(F.when(is_non_empty(cell), label) for cell, label in labels.items())
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal that has type `array<string>` even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def recode(cell: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key of `mapping`, leaving other values unchanged."""
    lookup = F.map_from_arrays(
        string_array_literal(mapping), string_array_literal(mapping.values())
    )
    return F.coalesce(F.try_element_at(lookup, cell), cell)


def name_key(cell: Column | str) -> Column:
    """Normalize a name for comparison: trim, lowercase and collapse whitespace. Null if blank."""
    return F.lower(F.regexp_replace(blank_to_null(cell), f"[{_SPACE_CLASS}]+", " "))


def header_key(header: Column | str) -> Column:
    """Normalize the case, whitespace and underscores of a header for matching."""
    collapsed = F.regexp_replace(strip(header), f"[_{_SPACE_CLASS}]+", " ")
    # Uppercase first to case-fold letters that have two lowercase forms.
    return F.lower(F.upper(collapsed))


def _when_already_stripped(cell: Column | str) -> Column:
    """Start a CASE that returns the value as is if it starts and ends with ASCII from '.' to '~'.

    Most values take this fast path, and checking two bytes is several times faster than trimming.
    """
    cell = F.col(cell) if isinstance(cell, str) else cell
    last_byte = cell.cast("binary").substr(-1, 1)
    return F.when(cell.between(".", "~") & last_byte.between(b".", b"~"), cell)
