"""Data quality and profiling jobs to run on the time series before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.defaults import DEFAULT_SUFFIXES, FileSuffixes
from statmirror.operators import quality
from statmirror.operators.clipping import clip_outliers
from statmirror.operators.observations import get_quarterly_rows, get_valid_rows
from statmirror.sources.data_files import select_data_files, parse_files
from statmirror.sources.tables import read_table


def data_file_quality(
    spark: SparkSession, data_dir: str, endings: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Count the rows, malformed lines and unparseable numbers in each mirrored data file."""
    files = select_data_files(read_table(spark, data_dir, "stored_objects"), endings)
    counts = quality.count_lines(parse_files(files)).drop("bad_years")
    return files.select("file").join(counts, "file", "left").fillna(0)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys, whose values the best-year report silently averages."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "observations"))


def annual_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that annual rows, which the reports drop, match the mean of their four quarters."""
    return quality.compare_annual_to_quarters(
        get_valid_rows(read_table(spark, data_dir, "observations"))
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters, which cause a series' yearly sums to be understated."""
    return quality.find_missing_quarters(
        get_valid_rows(read_table(spark, data_dir, "observations"))
    )


def clipped_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation, with 3-sigma clipping of unit errors."""
    return clip_outliers(
        get_quarterly_rows(read_table(spark, data_dir, "observations"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the quarterly values in each year."""
    return quality.estimate_value_quantiles(
        get_quarterly_rows(read_table(spark, data_dir, "observations"))
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct series count per period, per year and overall."""
    return quality.estimate_series_counts(
        get_valid_rows(read_table(spark, data_dir, "observations"))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Sample retained and dropped rows from each year, unmodified, for manual review."""
    return quality.sample_audit_rows(
        read_table(spark, data_dir, "observations"), size, seed
    )
