"""Exact numeric parsing of raw cells. These expressions never raise on malformed input.

A valid number has an optional sign, ASCII digits with an optional decimal point, and an optional
exponent; surrounding spaces are ignored. Spark's casts are more lenient (tabs, non-ASCII digits),
so each cast is guarded by a regex. Possessive quantifiers keep matching linear in the cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
# Limit the exponent to five digits, because the decimal cast computes the full power of ten.
_NUMBER = rf"\A *+[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})? *+\z"
_ZERO = r"\A *+[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)? *+\z"
_UNDERFLOW = rf"\A *+[+-]?{_MANTISSA}[eE]-0*+\d{{6,}}+ *+\z"
_PLAIN_DECIMAL = r"\A *+[+-]?\d++(?:\.\d*+)? *+\z"


def whole_number(cell: Column) -> Column:
    """Parse an integer ('0012', '12.0', '1.2e1') as a bigint; null if not an in-range integer."""
    rounded = cell.try_cast("decimal(19,0)").try_cast("bigint")
    # A number is an integer if and only if rounding leaves its significant digits unchanged.
    significant_digits = F.btrim(F.regexp_replace(cell, r"[eE].*|\D", ""), F.lit("0"))
    is_integer = significant_digits == F.btrim(rounded.cast("string"), F.lit("-0"))
    return F.coalesce(
        _cast_if_digits(cell),
        F.when(cell.rlike(_NUMBER) & is_integer, rounded),
        F.when(cell.rlike(_ZERO), 0),
    )


def whole_number_or_zero(cell: Column) -> Column:
    """Parse as a bigint, truncating toward zero; 0 if null, non-numeric or out of range."""
    return null_to_zero(
        _cast_if_digits(cell)
        .when(
            cell.rlike(_PLAIN_DECIMAL),
            F.substring_index(cell, ".", 1).try_cast("bigint"),
        )
        .when(cell.rlike(_NUMBER), _integer_part(cell))
    )


def money(cell: Column) -> Column:
    """Parse an amount to the cent, rounding half away from zero; null if invalid or too large."""
    return F.coalesce(
        F.when(cell.rlike(_NUMBER), cell.try_cast(MONEY)),
        F.when(cell.rlike(f"{_ZERO}|{_UNDERFLOW}"), 0),
    )


def money_or_zero(cell: Column) -> Column:
    """Parse an amount like `money`, returning 0 instead of null."""
    return null_to_zero(money(cell))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _cast_if_digits(cell: Column) -> Column:
    return F.when(~cell.rlike(r"\D"), cell.try_cast("bigint"))


def _integer_part(cell: Column) -> Column:
    """Apply the exponent and truncate the digits as a string, since a cast would round."""
    digits = F.regexp_replace(cell, r"\A[^1-9eE]*+|[eE].*|\D", "")
    scale = F.length(F.regexp_extract(cell, r"\.(\d*+)", 1))
    exponent = null_to_zero(
        F.regexp_extract(cell, r"[eE]([+-]?\d++)", 1).try_cast("int")
    )
    # Cap the length at 20 digits, which already overflows a bigint.
    integer_length = F.least(F.length(digits) - scale + exponent, F.lit(20))
    sign = F.regexp_extract(cell, r"\A *+(-?)", 1)
    return F.concat(sign, F.rpad(digits, integer_length, F.lit("0"))).try_cast("bigint")
