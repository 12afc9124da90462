"""Date parsing and academic year helpers, all independent of the session time zone."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_1678_TO_2261 = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_ISO = rf"\A *+{_YEAR_1678_TO_2261}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *+\z"
_DAY_FIRST = rf"\A *+(\d\d)/(\d\d)/({_YEAR_1678_TO_2261}) *+\z"
_NAMED_MONTH = rf"\A *+\d\d-[A-Za-z]{{3}}-{_YEAR_1678_TO_2261} *+\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": _YEAR_1678_TO_2261,
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
    **dict.fromkeys(["M", "d", "H"], r"\d\d?"),
}


def timestamp(cell: Column) -> Column:
    """Parse 'yyyy-MM-dd[ HH:mm:ss]', 'dd/MM/yyyy' or 'dd-MMM-yyyy'; return null otherwise.

    The format is detected per cell, so a column may mix formats. Invalid dates and years
    outside 1678 to 2261 also return null.
    """
    trimmed = F.trim(cell)
    month = _month_number(trimmed.substr(4, 3))
    return (
        F.when(cell.rlike(_ISO), trimmed)
        .when(cell.rlike(_DAY_FIRST), F.regexp_replace(cell, _DAY_FIRST, "$3-$2-$1"))
        .when(
            cell.rlike(_NAMED_MONTH),
            F.concat_ws("-", trimmed.substr(8, 4), month, trimmed.substr(1, 2)),
        )
        .try_cast("timestamp_ntz")
    )


def parse_timestamp_strict(cell: Column, date_format: str) -> Column:
    """Parse a cell that exactly matches `date_format`, ignoring surrounding spaces; else null.

    The format requires a year (yyyy), month (M, MM or MMM) and day (d or dd), and may include H or
    HH, mm and ss. Literal letters must be single-quoted. Invalid dates and years outside 1678 to
    2261 return null.
    """
    format_regex, groups = "", {}
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", date_format, re.DOTALL):
        if not token[2]:
            format_regex += "".join(
                rf"\x{{{ord(char):X}}}" for char in token[1] or token[0][0]
            )
        elif token[0] in _FIELD_PATTERNS and token[2] not in groups:
            format_regex += f"({_FIELD_PATTERNS[token[0]]})"
            groups[token[2]] = len(groups) + 1
        else:
            raise ValueError(
                f"the date format {date_format!r} cannot have {token[0]!r}"
            )
    if not groups.keys() >= set("yMd"):
        raise ValueError(
            f"the date format {date_format!r} needs a year, a month and a day"
        )

    def reformat(template: str) -> Column:
        group_refs = {
            ord(name): f"${groups[name]}" if name in groups else "0"
            for name in "yMdHms"
        }
        return F.regexp_replace(cell, pattern, template.translate(group_refs))

    pattern = rf"\A *+{format_regex} *+\z"
    normalized = reformat("y-M-d H:m:s")
    if _FIELD_PATTERNS["MMM"] in format_regex:
        month = _month_number(reformat("M"))
        normalized = F.concat_ws("-", reformat("y"), month, reformat("d H:m:s"))
    return F.when(cell.rlike(pattern), normalized).try_cast("timestamp_ntz")


def academic_start_year(date_col: Column | str, first_month: int) -> Column:
    """Return the calendar year in which the date's academic year starts."""
    return F.year(F.add_months(date_col, 1 - first_month))


def academic_year(date_col: Column | str, first_month: int = 8) -> Column:
    """Return the academic year formatted as '2023-24'. By default it starts on 1 August."""
    start_year = academic_start_year(date_col, first_month)
    return F.concat(
        start_year.cast("string"),
        F.lit("-"),
        (start_year + 1).cast("string").substr(-2, 2),
    )


def academic_year_short(date_col: Column | str, first_month: int = 7) -> Column:
    """Return the academic year formatted as '23-24'. By default it starts on 1 July."""
    return academic_year(date_col, first_month).substr(-5, 5)


def parse_start_year(label: str) -> int:
    """Parse the start year from an academic year label such as '2023-24' or '23-24'."""
    match = re.fullmatch(r"(\d\d)?(\d\d)-(\d\d)", label)
    if not match or (int(match[2]) + 1) % 100 != int(match[3]):
        raise ValueError(
            f"{label!r} is not an academic year such as '2023-24' or '23-24'"
        )
    return int((match[1] or "20") + match[2])


def _month_number(month_name: Column) -> Column:
    upper_name = F.translate(month_name, string.ascii_lowercase, string.ascii_uppercase)
    return F.find_in_set(upper_name, F.lit(_MONTHS))
