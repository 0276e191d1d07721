"""Read code lists: TSV files with a code in the first column and a different header per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    asc,
    col,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    split,
    transform,
)

from statmirror.functions.objects import strip_suffix
from statmirror.functions.text import decode_lenient, has_content, split_lines, strip
from statmirror.operators.frames import ColumnLabels
from statmirror.operators.ranking import first_per_group


def _split_and_trim(line: Column) -> Column:
    return transform(split(line, "\t"), strip)


def _read_files_with_headers(objects_df: DataFrame, suffix: str) -> DataFrame:
    """Return each `file` ending in `suffix`, with its `lines` and trimmed header `names`."""
    files_df = objects_df.filter(col("key").endswith(suffix)).select(
        col("key").alias("file"),
        split_lines(decode_lenient(col("body"))).alias("lines"),
    )
    return files_df.withColumn("names", _split_and_trim(col("lines")[0]))


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Return the `number` and trimmed `cells` of each non-blank line after the header."""
    lines_df = files_df.select(
        "file", "names", posexplode_outer("lines").alias("number", "line")
    )
    return lines_df.filter((col("number") > 0) & has_content(col("line"))).select(
        "file", "names", "number", _split_and_trim(col("line")).alias("cells")
    )


def _get_cell(column_name: str) -> Column:
    """Return the cell in the first column whose trimmed name matches, or null if absent."""
    return get("cells", array_position("names", column_name).cast("int") - 1)


def read_table_with_headers(objects_df: DataFrame, suffix: str) -> DataFrame:
    """Read files ending in `suffix` into one DataFrame of strings: `file`, then their columns.

    Columns are matched by trimmed name but keep their raw header name, including whitespace.
    """
    files_df = _read_files_with_headers(objects_df, suffix)
    header = arrays_zip("names", split(col("lines")[0], "\t").alias("written"))
    names_df = (
        files_df.select(posexplode(header))
        .groupBy("col.names")
        .agg(F.min("col.written"), F.min("pos").alias("pos"))
        .orderBy("pos", "names")
    )
    labels = ColumnLabels(["file"])
    columns = [
        _get_cell(name).alias(labels.claim(raw_name))
        for name, raw_name, _ in names_df.collect()
    ]
    return _explode_data_lines(files_df).select("file", *columns)


def read_series_titles(objects_df: DataFrame, suffix: str) -> DataFrame:
    """Return the `title` from the first catalog line for each `dataset` and `series_id`."""
    titles_df = _explode_data_lines(
        _read_files_with_headers(objects_df, suffix)
    ).select(
        strip_suffix(col("file"), [suffix]).alias("dataset"),
        _get_cell("series_id").alias("series_id"),
        nullif(_get_cell("title"), lit("")).alias("title"),
        "number",
    )
    return first_per_group(titles_df, ["dataset", "series_id"], [asc("number")]).drop(
        "number"
    )


def unpivot_code_lists(objects_df: DataFrame) -> DataFrame:
    """Unpivot all `.tsv` objects to long format: file, code_name, code, attribute and text.

    All values remain strings to preserve leading zeros in codes. Missing trailing cells are
    null; cells beyond the last header column are ignored.
    """
    cells_df = _explode_data_lines(_read_files_with_headers(objects_df, ".tsv")).select(
        "*", posexplode_outer("names").alias("column", "attribute")
    )
    return cells_df.filter(col("column") > 0).select(
        "file",
        col("names")[0].alias("code_name"),
        col("cells")[0].alias("code"),
        "attribute",
        get("cells", "column").alias("text"),
    )
