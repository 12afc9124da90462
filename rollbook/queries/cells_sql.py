"""DuckDB SQL expressions for parsing cells. They share no code with the Spark ones they verify."""

_WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_DATE_PATTERN = (
    r" *(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}) *"
)
_DATE_FORMATS = (
    "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y', '%d-%b-%Y']"
)


def strip_whitespace(cell: str) -> str:
    """Strip leading and trailing whitespace from the cell."""
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def fill_blank(cell: str) -> str:
    """Strip the cell and replace a blank value with '--'."""
    return f"coalesce(nullif({strip_whitespace(cell)}, ''), '--')"


def name(cell: str) -> str:
    """Normalise case and whitespace for name comparison; blank values become null."""
    return f"lower(regexp_replace(nullif({fill_blank(cell)}, '--'), '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def whole(cell: str) -> str:
    """Cast the cell to a bigint, or null if it is not a whole number."""
    return f"CASE WHEN {_to_decimal(cell)} % 1 = 0 THEN TRY_CAST({_to_decimal(cell)} AS BIGINT) END"


def to_integer_or_zero(cell: str) -> str:
    """Truncate the cell toward zero as a bigint, defaulting to 0 if it is not numeric."""
    return f"coalesce(TRY_CAST(trunc({_to_decimal(cell)}) AS BIGINT), 0)"


def money(cell: str) -> str:
    """Parse the cell as a decimal rounded to two places."""
    return f"TRY_CAST(round({_to_decimal(cell)}, 2) AS DECIMAL(18, 2))"


def moment(cell: str) -> str:
    """Parse the cell as a timestamp."""
    parsed = f"try_strptime(trim({cell}, ' '), {_DATE_FORMATS})"
    return (
        f"CASE WHEN regexp_full_match({cell}, '{_DATE_PATTERN}') AND year({parsed}) BETWEEN 1678 AND 2261"
        f" THEN {parsed} END"
    )


def academic_year(timestamp: str, first_month: int) -> str:
    """Format the timestamp's academic year, e.g. '2023-24'."""
    start_year = f"(year({timestamp}) - (month({timestamp}) < {first_month})::INT)"
    return f"{start_year}::VARCHAR || '-' || right(({start_year} + 1)::VARCHAR, 2)"


def _to_decimal(cell: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({cell}, '{_NUMBER_PATTERN}')"
        f" THEN TRY_CAST(trim({cell}, ' ') AS DECIMAL(38, 18)) END"
    )
