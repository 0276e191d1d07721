"""Generic DataFrame projections and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StringType

from statmirror.functions.text import strip, strip_code


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


class ColumnLabels:
    """Generates column names from data values, unique ignoring case as Spark requires."""

    def __init__(self, reserved_names: Iterable[str] = ()):
        self._taken = {"", *map(str.lower, reserved_names)}

    def claim(self, name: str) -> str:
        """Reserve and return `name`, appending underscores until it is unique even when trimmed."""
        while name.strip().lower() in self._taken:
            name = f"{name.rstrip()}_"
        self._taken.add(name.strip().lower())
        return name


def all_not_null(*names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, map(isnotnull, names))


def trim_all_strings(df: DataFrame, **known_codes: Sequence[str]) -> DataFrame:
    """Trim Unicode whitespace from all string columns, leaving other types unchanged.

    Passing a column's known codes is only an optimisation and does not affect the result.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    trimmed = {
        name: strip(_quoted_column(name))
        for name in string_columns
        if name not in known_codes
    }
    trimmed |= {
        name: strip_code(_quoted_column(name), codes)
        for name, codes in known_codes.items()
    }
    return df.withColumns(trimmed)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim the column names, raising `ValueError` if that produces duplicates."""
    names = [name.strip() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names clash once they are trimmed: {df.columns}")
    return df.toDF(*names)


def select_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in the order given."""
    return df.select(
        *(
            _quoted_column(name).alias(new_name)
            for name, new_name in column_mapping.items()
        )
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise `ValueError` if a column does not exist."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"no such columns: {missing_columns}")
    return df.drop(*names)


def filter_year_range(
    df: DataFrame, start_year: int, end_year: int | None = None
) -> DataFrame:
    """Filter to an inclusive year range, with no upper bound if `end_year` is None."""
    year = col("year")
    return df.filter(
        year >= start_year if end_year is None else year.between(start_year, end_year)
    )
