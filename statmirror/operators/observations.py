"""Clean and filter time series observations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from statmirror.defaults import ANNUAL_PERIOD, PERIODS
from statmirror.functions.numbers import finite_or_null, is_finite, deterministic_mean
from statmirror.operators.frames import all_not_null, trim_all_strings
from statmirror.operators.ranking import first_per_group, build_descending_order, top_n
from statmirror.sources.task_sizes import bounded_tasks
from statmirror.sources.workspace import materialize

# Natural key of an observation. Revisions and duplicate deliveries share the same key.
OBSERVATION_KEY = ("series_id", "year", "period")


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim whitespace from all string columns."""
    return trim_all_strings(df, period=PERIODS)


def clean_rows(df: DataFrame) -> DataFrame:
    """Trim all string columns and replace NaN and infinite values with null."""
    return trim_string_columns(df).withColumn("value", finite_or_null(col("value")))


def filter_complete(df: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and a finite value."""
    return df.filter(all_not_null(*OBSERVATION_KEY) & is_finite(col("value")))


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the complete rows, trimmed. Filtering first allows Parquet predicate pushdown."""
    return trim_string_columns(filter_complete(df))


def is_annual() -> Column:
    """Return whether an already trimmed row has the annual period; false for a null period."""
    return col("period").eqNullSafe(ANNUAL_PERIOD)


def exclude_period(df: DataFrame, period: str = ANNUAL_PERIOD) -> DataFrame:
    """Drop rows with the given period (annual by default). Rows with a null period are kept."""
    return df.filter(~col("period").eqNullSafe(period))


def get_quarterly_rows(df: DataFrame) -> DataFrame:
    """Return the valid non-annual rows, which contribute to yearly totals."""
    return exclude_period(get_valid_rows(df))


def filter_codes(df: DataFrame, **codes: str) -> DataFrame:
    """Return the cleaned rows where each named column equals the given code."""
    # A predicate on trimmed strings cannot be pushed down to Parquet, but this looser one can.
    candidates_df = df.filter(
        reduce(and_, (col(name).contains(code) for name, code in codes.items()))
    )
    return clean_rows(candidates_df).filter(
        reduce(and_, (col(name) == code for name, code in codes.items()))
    )


def filter_series_period(df: DataFrame, series_id: str, period: str) -> DataFrame:
    """Return the cleaned rows for the given series and period."""
    return filter_codes(df, series_id=series_id, period=period)


def filter_and_select(
    df: DataFrame,
    start_year: int,
    upper_bound: float,
    prefix: str,
    columns: Sequence[str],
) -> DataFrame:
    """Select `columns` from `start_year` on, for values below `upper_bound` and a series `prefix`."""
    value = col("value")
    filtered_df = df.filter(
        (col("year") >= start_year) & (value < upper_bound) & is_finite(value)
    )
    return (
        trim_string_columns(filtered_df)
        .filter(col("series_id").startswith(prefix))
        .select(*columns)
    )


def count_annual_rows(df: DataFrame) -> DataFrame:
    """Return the annual filter's `total`, `kept` and `removed` counts. Expects trimmed input."""
    return df.agg(
        count("*").alias("total"), count_if(is_annual()).alias("removed")
    ).select("total", (col("total") - col("removed")).alias("kept"), "removed")


def compute_observation_means(df: DataFrame) -> DataFrame:
    """Return the row count `n` and mean `value` for each observation key.

    A task holds nearly one group per input row, so the result is materialized using small tasks.
    """
    means_df = df.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("n"), deterministic_mean(col("value")).alias("value")
    )
    with bounded_tasks(means_df):
        return materialize(means_df)


def get_peak_row(df: DataFrame, series_id: str, period: str) -> DataFrame:
    """Return the highest-value row for a series and period, breaking ties by earliest year."""
    series_df = filter_series_period(df, series_id, period).select(
        *OBSERVATION_KEY, "value"
    )
    return top_n(series_df, "value", ties=["year"])


def get_peaks(df: DataFrame) -> DataFrame:
    """Return the maximum value per series and period, with the earliest year in which it occurs."""
    projected_df = df.select("series_id", "period", "year", "value")
    return first_per_group(
        projected_df, ["series_id", "period"], build_descending_order("value", ["year"])
    )
