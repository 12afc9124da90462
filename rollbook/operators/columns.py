"""Conform the columns of one table. For multiple sheets with differing headers, see `sheets`."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import null_to_zero
from rollbook.functions.text import PLACEHOLDER, blank_to_placeholder
from rollbook.schemas import TypeMap


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""

    def __init__(self, input_name: str, columns: Iterable[str]):
        super().__init__(
            f"{input_name} lacks the column {', '.join(map(repr, columns))}"
        )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that names such as 'Notes.1' are safe to select."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise `MissingColumnError`, naming the input and any of `columns` that `df` lacks."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(input_name, missing)


def get_present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, matched by exact name."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def add_missing_columns(df: DataFrame, defaults: Mapping[str, str | None]) -> DataFrame:
    """Add each missing column as a string literal with its default value."""
    available = set(df.columns)
    missing = {name: value for name, value in defaults.items() if name not in available}
    return df.withColumns(
        {name: F.lit(value).cast("string") for name, value in missing.items()}
    )


def cast_columns(df: DataFrame, types: TypeMap) -> DataFrame:
    """Cast raw string columns using a type map. Missing or already typed columns are skipped."""
    raw_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in types
    ]
    return df.withColumns(
        {name: types[name](F.col(quoted(name))) for name in raw_columns}
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name. If the target already exists, keep it and drop the source."""
    unchanged = {name for name in df.columns if mapping.get(name, name) == name}
    selected = [
        name
        for name in df.columns
        if name in unchanged or mapping[name] not in unchanged
    ]
    renamed = [mapping.get(name, name) for name in selected]
    duplicates = [name for name, count in Counter(renamed).items() if count > 1]
    if duplicates:
        raise ValueError(f"several columns would be called {duplicates[0]!r}")
    return df.select(*map(quoted, selected)).toDF(*renamed)


def move_columns_to_front(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Move the given columns to the front; missing columns are skipped."""
    column_order = dict.fromkeys([*get_present_columns(df, columns), *df.columns])
    return df.select(*map(quoted, column_order))


def fill_placeholder(
    df: DataFrame, columns: Iterable[str], placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Trim string columns and replace blanks with `placeholder`; missing columns are skipped."""
    present = get_present_columns(df, columns)
    return df.withColumns(
        {name: blank_to_placeholder(quoted(name), placeholder) for name in present}
    )


def fill_null_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null amounts with 0; missing columns are skipped."""
    present = get_present_columns(df, columns)
    return df.withColumns({name: null_to_zero(quoted(name)) for name in present})
