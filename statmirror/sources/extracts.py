"""Read CSV extracts whose schemas vary between files.

Spark's CSV reader uses one header for all files and matches columns by position. This module
matches each file's cells to its own header and infers types from every cell of every file.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from statmirror.functions.numbers import parse_bigint, parse_double
from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.functions.text import decode_lenient, has_content, null_if_missing
from statmirror.operators.frames import ColumnLabels

RECORD_ID = "_record"

# Quoted cells may contain commas and newlines. An unclosed quote consumes the rest of its line.
_QUOTED_PREFIX_PATTERN = r'"((?:[^"]++|"")*+)'
_CELL_PATTERN = rf'(?>{_QUOTED_PREFIX_PATTERN}"|"[^\n]*(?=\n|,\z))?+[^,\n]*+'
_NEXT_RECORD_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\n"
_NEXT_CELL_PATTERN = rf"\G({_CELL_PATTERN}),"


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A{_QUOTED_PREFIX_PATTERN}"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _split_cells(record: Column) -> Column:
    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    return transform(
        regexp_extract_all(terminated, lit(_NEXT_CELL_PATTERN), 1), _unquote
    )


def extract_records(objects_df: DataFrame) -> DataFrame:
    """Parse the `.csv` objects into one row per record, with an ID, header `names` and `cells`.

    Each header produces a row with null `cells`, so columns without data remain in the schema.
    Blank lines and records with more cells than their header are dropped.
    """
    text = concat(decode_lenient(col("body")), lit("\n"))
    files_df = objects_df.filter(col("key").endswith(".csv")).select(
        with_pushdown_barrier(
            regexp_extract_all(text, lit(_NEXT_RECORD_PATTERN), 1).alias("records")
        )
    )
    with_headers_df = files_df.select(
        "records", with_pushdown_barrier(_split_cells(col("records")[0]).alias("names"))
    )
    records_df = with_headers_df.select(
        "names", posexplode("records").alias("number", "record")
    )
    cells = when(col("number") > 0, _split_cells(col("record"))).alias("cells")
    return (
        records_df.filter(has_content(col("record")))
        .select("names", with_pushdown_barrier(cells))
        .filter(isnull("cells") | (size("cells") <= size("names")))
        .withColumn(RECORD_ID, monotonically_increasing_id())
    )


def _get_cell(column_name: Column) -> Column:
    """Return the cell in the first column named `column_name`, or null if missing."""
    position = array_position("names", column_name).cast("int")
    return null_if_missing(get("cells", position - 1))


def infer_columns(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each `column_name` and count its non-null and missing cells."""
    exploded_df = records_df.withColumn("column_name", explode(array_distinct("names")))
    cells_df = exploded_df.select(
        "column_name", _get_cell(col("column_name")).alias("cell")
    )
    cell = col("cell")
    non_null_count = count("cell")
    inferred_type = (
        when(non_null_count == 0, "double")
        .when(count(parse_bigint(cell)) == non_null_count, "bigint")
        .when(count(parse_double(cell)) == non_null_count, "double")
        .when(
            count_if(cell.rlike(r"(?i)\A(true|false)\z")) == non_null_count, "boolean"
        )
        .otherwise("string")
    )
    columns_df = cells_df.groupBy("column_name").agg(
        inferred_type.alias("inferred_type"), non_null_count.alias("filled")
    )
    return columns_df.withColumn(
        "missing", records_df.agg(count("cells")).scalar() - col("filled")
    )


def build_typed_columns(columns_df: DataFrame) -> Iterator[Column]:
    """Yield an expression that extracts and casts each inferred column, ordered by name."""
    labels = ColumnLabels([RECORD_ID])
    types_df = columns_df.select("column_name", "inferred_type").orderBy("column_name")
    for name, type_name in types_df.toLocalIterator():
        yield _get_cell(lit(name)).cast(type_name).alias(labels.claim(name))
