"""Publish reports, atomically replacing the previous version.

Each version is a subdirectory such as `version=00000007`, which readers treat as a partition. Once
it is complete, earlier versions written by this process are deleted. Versions from previous runs
are retained, and the highest version with a `_SUCCESS` file is the current one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from statmirror.functions.rowwise import row_checksum
from statmirror.sources.versions import VersionedFolder, write_version
from statmirror.sources.workspace import get_run_folder, writer_for

FORMATS = ("csv", "json", "parquet")
COLUMNS_PER_TABLE = 1000

# Options for a lossless CSV round trip: whitespace is preserved, quotes are doubled and fields may
# span lines. Null is written as an empty field and the empty string as "". The reader only
# distinguishes the two if its `nullValue` is set to something else.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS}
_READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\x00"}}


class ReportMismatchError(RuntimeError):
    """Raised when a report read back from storage does not match its source DataFrame."""


def _get_versioned_folder(
    spark: SparkSession, output_dir: str, name: str
) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/{name}", prefix="version=")


def publish(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    file_format: str = "parquet",
    split_by: str | None = None,
) -> DataFrame:
    """Write `rows` as the new current version of report `name` and return the written data.

    `split_by` partitions the output by that column, producing several outputs in one pass. Without
    `output_dir`, the report is written to a new subdirectory of the shared directory.
    """
    spark = rows.sparkSession
    output_dir = get_run_folder(spark, output_dir)
    writer = writer_for(rows, file_format).options(
        **_WRITE_OPTIONS.get(file_format, {})
    )
    if split_by:
        writer = writer.partitionBy(split_by)
    report_folder = _get_versioned_folder(spark, output_dir, name)
    version = report_folder.next_version()
    write_version(writer, version)
    report_folder.retire_before(version)
    options = _READ_OPTIONS.get(file_format, {})
    return spark.read.load(version.path, file_format, rows.schema, **options)


def publish_wide(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Iterable[Column],
    output_dir: str,
    name: str,
) -> None:
    """Publish `keys` and any number of additional columns from a materialized DataFrame.

    Spark and Parquet handle very wide schemas poorly, so columns beyond `COLUMNS_PER_TABLE`
    overflow into reports `name_2`, `name_3` and so on, with `keys` as the join keys.
    """
    columns = iter(columns)
    for part in itertools.count(1):
        chunk = list(itertools.islice(columns, COLUMNS_PER_TABLE))
        if part > 1 and not chunk:
            return
        publish(
            rows.select(*keys, *chunk),
            output_dir,
            f"{name}_{part}" if part > 1 else name,
        )


def publish_sorted(
    rows: DataFrame,
    sort_cols: Sequence[str],
    output_dir: str | None,
    name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a report that is globally sorted across its files.

    The input is cached because the sort reads it twice, first to sample range partition bounds.
    """
    rows.persist()
    try:
        return publish(rows.orderBy(*sort_cols), output_dir, name, file_format)
    finally:
        rows.unpersist()


def read_report(
    spark: SparkSession,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the latest successfully written version of a report."""
    version = _get_versioned_folder(spark, output_dir, name).latest()
    if version is None:
        raise FileNotFoundError(
            f"no report {name!r} has been published in {output_dir}"
        )
    options = _READ_OPTIONS.get(file_format, {})
    return spark.read.load(version.path, file_format, schema, **options)


def publish_in_all_formats(
    rows: DataFrame, output_dir: str | None, name: str, sort_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Publish sorted CSV, JSON and Parquet copies, and verify that each reads back unchanged."""
    output_dir = get_run_folder(rows.sparkSession, output_dir)
    sorted_df = rows.orderBy(*sort_cols).persist()
    try:
        reports = {
            fmt: publish(sorted_df, output_dir, f"{name}_{fmt}", fmt) for fmt in FORMATS
        }
        checksums = _compute_checksums({"given": sorted_df, **reports})
    finally:
        sorted_df.unpersist()
    mismatches = [
        fmt for fmt in FORMATS if checksums.get(fmt) != checksums.get("given")
    ]
    if mismatches:
        raise ReportMismatchError(
            f"{name} reads back differently from {', '.join(mismatches)}"
        )
    return reports


def _compute_checksums(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Return each table's row count and row hash sum, to compare tables without shuffling rows."""
    hash_dfs = [
        df.select(lit(name).alias("name"), row_checksum(df.columns).alias("hash"))
        for name, df in tables.items()
    ]
    totals_df = (
        reduce(DataFrame.union, hash_dfs).groupBy("name").agg(count("*"), F.sum("hash"))
    )
    return {
        name: (row_count, hash_sum) for name, row_count, hash_sum in totals_df.collect()
    }
