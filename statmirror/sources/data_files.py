"""Parse the publisher's data files: a header line, then five positional tab-separated fields.

Spark's CSV reader parses padded numbers as null, keeps NaN and silently drops extra fields.
Lines are therefore split as strings, and each field is trimmed and validated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    split,
    when,
)

from statmirror.defaults import DEFAULT_SUFFIXES, FileSuffixes
from statmirror.functions.numbers import parse_bigint, parse_double
from statmirror.functions.objects import has_suffix
from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.functions.text import (
    decode_lenient,
    has_content,
    null_if_missing,
    split_lines,
    strip,
)
from statmirror.sources.reports import publish

FIELDS = ("series_id", "year", "period", "value", "footnote_codes")

# Values of the `part` partition column: data rows, and lines with too many fields.
ROWS, QUARANTINE = "rows", "quarantine"


class ParsedLines(NamedTuple):
    """Parsed lines, with accessors for the accepted and quarantined rows."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed data rows."""
        accepted_df = self.lines.filter(col("part") == ROWS)
        return accepted_df.drop("part", "text", "short", "bad_year", "bad_value")

    @property
    def quarantined(self) -> DataFrame:
        """The `file` and `text` of each line with too many fields."""
        return self.lines.filter(col("part") == QUARANTINE).select("file", "text")


def select_current_files(
    objects_df: DataFrame, suffixes: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Select the data files for recent years, as `file`, `last_modified` and `body`."""
    return select_data_files(objects_df, suffixes._replace(history=()))


def select_data_files(
    objects_df: DataFrame, suffixes: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Select the current and history files, as `file`, `last_modified` and `body`."""
    is_data_file = has_suffix(col("key"), [*suffixes.current, *suffixes.history])
    return objects_df.filter(is_data_file).withColumnRenamed("key", "file")


def explode_body_lines(files_df: DataFrame) -> DataFrame:
    """Explode each `body` into one row per `line`, skipping the header and blank lines."""
    numbered_lines = posexplode(split_lines(decode_lenient(col("body")))).alias(
        "number", "line"
    )
    lines_df = files_df.select("*", numbered_lines).filter(
        (col("number") > 0) & has_content(col("line"))
    )
    return lines_df.drop("body", "number")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank data lines from text files at `path`, splitting large files across tasks."""
    # Only the CSV reader can skip a header in a split file. This delimiter never occurs in a line.
    lines_df = spark.read.csv(
        path, "line string", sep="\x1f\x00\x1f", quote="", header=True
    )
    return lines_df.filter(has_content(col("line"))).select(
        col("_metadata.file_path").alias("file"), "line"
    )


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Add the `fields` count and five trimmed string columns, null if absent or marked missing."""
    cells = col("cells")
    trimmed_df = lines_df.withColumn("cells", split("line", "\t")).withColumns(
        {
            "fields": size(cells),
            **{name: strip(get(cells, i)) for i, name in enumerate(FIELDS)},
        }
    )
    return trimmed_df.drop("cells").withColumns(
        {n: null_if_missing(col(n)) for n in FIELDS}
    )


def parse_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse lines into typed columns. An invalid year or value becomes null; the row is kept."""
    typed_df = split_fields(lines_df).withColumns(
        {
            "year_number": parse_bigint(col("year")),
            "value_number": parse_double(col("value")),
        }
    )
    has_extra_fields = col("fields") > len(FIELDS)
    parsed_columns = with_pushdown_barrier(
        col("series_id"),
        col("year_number").alias("year"),
        col("period"),
        col("value_number").alias("value"),
        col("footnote_codes"),
        (col("fields") < len(FIELDS)).alias("short"),
        (isnotnull("year") & isnull("year_number")).alias("bad_year"),
        (isnotnull("value") & isnull("value_number")).alias("bad_value"),
        when(has_extra_fields, col("line")).alias("text"),
        when(has_extra_fields, QUARANTINE).otherwise(ROWS).alias("part"),
    )
    return ParsedLines(
        typed_df.select(
            *(name for name in lines_df.columns if name != "line"), parsed_columns
        )
    )


def parse_files(files_df: DataFrame) -> ParsedLines:
    """Parse each `body`, preserving the other columns of `files_df` on every row."""
    return parse_lines(explode_body_lines(files_df))


def ingest_files(files_df: DataFrame, output_dir: str | None, name: str) -> ParsedLines:
    """Parse once and publish the `part=rows` and `part=quarantine` partitions together."""
    lines_df = parse_files(files_df.select("file", "body")).lines
    return ParsedLines(publish(lines_df, output_dir, name, split_by="part"))
