"""Time series reports and extracts.

All jobs trim Unicode whitespace and compare strings case-sensitively. Yearly sums exclude annual
rows and rows without a complete key or a finite value; see `statmirror.operators.yearly`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when

from statmirror.defaults import FIRST_QUARTER, HEADLINE_SERIES, REPORT_YEARS
from statmirror.functions.text import has_content
from statmirror.operators import observations, yearly
from statmirror.operators.observations import OBSERVATION_KEY
from statmirror.operators.ranking import (
    first_per_group,
    build_descending_order,
    add_row_numbers,
    filter_top_ranks,
)
from statmirror.sources.reports import publish, publish_in_all_formats, publish_sorted
from statmirror.sources.tables import read_table


def yearly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the period means and count the contributing periods for each series and year."""
    return yearly.compute_yearly_sums(
        observations.get_quarterly_rows(read_table(spark, data_dir, "observations"))
    )


def best_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the year with the largest sum of quarterly values per series, including ties."""
    report_df = yearly.get_best_years(yearly_sum(spark, data_dir))
    return publish_sorted(report_df, yearly.REPORT_ORDER, output_dir, "best_year")


def best_year_lookup(
    spark: SparkSession,
    data_dir: str,
    year: int = 2021,
    values: Sequence[float] = (13.3, 27.8),
    series_id: str = HEADLINE_SERIES,
) -> DataFrame:
    """Filter the best-year report by year, sum or series; `lookup` names the matching filter."""
    filters = {
        "year": col("year") == year,
        "value": col("value").isin(*values),
        "series": col("series_id") == series_id,
    }
    matches = array_compact(
        array(*(when(cond, name) for name, cond in filters.items()))
    )
    report_df = yearly.get_best_years(yearly_sum(spark, data_dir))
    return report_df.select(explode(matches).alias("lookup"), "*")


def top_series_per_year(
    spark: SparkSession, data_dir: str, ranks: int = 10
) -> DataFrame:
    """Return the series with the largest sums per year. Ties share a rank and are all included."""
    sums_df = yearly_sum(spark, data_dir).select("year", "series_id", "value")
    return filter_top_ranks(sums_df, ["year"], "value", ranks)


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year-over-year change, a three-year rolling mean and a record-high flag to the sums."""
    return yearly.add_growth_metrics(yearly_sum(spark, data_dir))


def publish_yearly_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all yearly sums as sorted CSV, JSON and Parquet, and return the CSV's rows."""
    sums_df = yearly_sum(spark, data_dir)
    return publish_in_all_formats(
        sums_df, output_dir, "yearly_sums", yearly.REPORT_ORDER
    )["csv"]


def series_peak(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series_id: str = HEADLINE_SERIES,
    period: str = FIRST_QUARTER,
) -> DataFrame:
    """Publish the highest-value row for a series and period, breaking ties by earliest year."""
    peak_df = observations.get_peak_row(
        read_table(spark, data_dir, "observations"), series_id, period
    )
    return publish(peak_df, output_dir, "series_peak")


def series_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row with the highest quarterly value per series, the earliest on ties."""
    quarterly_df = observations.get_quarterly_rows(
        read_table(spark, data_dir, "observations")
    )
    tiebreakers = ["year", "period", "released_at", "loaded_at", "footnote_codes"]
    return first_per_group(
        quarterly_df, ["series_id"], build_descending_order("value", tiebreakers)
    )


def clean_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table with strings trimmed, non-finite values nulled and annual rows removed."""
    cleaned_df = observations.clean_rows(read_table(spark, data_dir, "observations"))
    return publish(
        observations.exclude_period(cleaned_df), output_dir, "clean_observations"
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows and the rows kept and removed by the annual-row filter."""
    trimmed_df = observations.trim_string_columns(
        read_table(spark, data_dir, "observations")
    )
    return observations.count_annual_rows(trimmed_df)


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per year, series and period, including annual rows."""
    valid_df = observations.get_valid_rows(read_table(spark, data_dir, "observations"))
    return observations.compute_observation_means(valid_df).select(
        "year", "series_id", "period", "n", "value"
    )


def footnoted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a footnote, such as revised or preliminary values."""
    footnoted_df = read_table(spark, data_dir, "observations").filter(
        has_content(col("footnote_codes"))
    )
    return observations.clean_rows(footnoted_df).select(
        *OBSERVATION_KEY, "value", "footnote_codes"
    )


def filter_observations(
    spark: SparkSession,
    data_dir: str,
    from_year: int = REPORT_YEARS[0],
    below_value: float = 3000.0,
    prefix: str = "P",
    columns: Sequence[str] = ("series_id", "year", "value"),
) -> DataFrame:
    """Filter by start year, exclusive upper bound on value and series prefix; select `columns`."""
    observations_df = read_table(spark, data_dir, "observations")
    return observations.filter_and_select(
        observations_df, from_year, below_value, prefix, columns
    )


def rank_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to non-annual rows, ordered by value descending with nulls last."""
    cleaned_df = observations.clean_rows(read_table(spark, data_dir, "observations"))
    non_annual_df = observations.exclude_period(cleaned_df).select(
        *OBSERVATION_KEY, "value"
    )
    return add_row_numbers(
        non_annual_df,
        build_descending_order("value", ["year", "series_id", "period"]),
        "position",
    )
