"""Intermediate report steps, each exposed as a separate table.

Analysts can use them to trace a value from the raw file to the report, one step at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    inline,
    isnotnull,
    posexplode,
    stddev_samp,
)
from pyspark.sql.types import StructType

from statmirror.defaults import (
    DEFAULT_SUFFIXES,
    FIRST_QUARTER,
    HEADLINE_SERIES,
    REPORT_YEARS,
    FileSuffixes,
)
from statmirror.functions.envelope import RECORDS_FIELD, parse_envelope, parse_records
from statmirror.functions.members import parse_typed_records
from statmirror.functions.numbers import FixedPointAmount, parse_bigint, parse_double
from statmirror.operators import frames, observations, population, ranking, yearly
from statmirror.operators.observations import OBSERVATION_KEY
from statmirror.plans.series import yearly_sum
from statmirror.sources import code_lists, data_files
from statmirror.sources.reports import publish_sorted
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize

_TIEBREAK_COLUMNS = ("year", "series_id", "period")


def _read_quarterly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    quarterly_df = observations.get_quarterly_rows(
        read_table(spark, data_dir, "observations")
    )
    return quarterly_df.select(*OBSERVATION_KEY, "value")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.get_latest_snapshots(read_table(spark, data_dir, "api_responses"))


def read_observations(
    spark: SparkSession, data_dir: str, endings: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Parse the mirrored current files into typed rows."""
    files = data_files.select_current_files(
        read_table(spark, data_dir, "stored_objects"), endings
    )
    return data_files.parse_files(files.select("file", "body")).rows


def parse_values(
    spark: SparkSession, data_dir: str, endings: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Return each data line's year and value as both raw text and parsed numbers."""
    files = data_files.select_data_files(
        read_table(spark, data_dir, "stored_objects"), endings
    )
    year, value = col("year"), col("value")
    return data_files.split_fields(data_files.explode_body_lines(files)).select(
        "file",
        year.alias("year_text"),
        value.alias("value_text"),
        parse_bigint(year).alias("year"),
        parse_double(value).alias("value"),
    )


def strip_column_names(
    spark: SparkSession, data_dir: str, ending: str = DEFAULT_SUFFIXES.catalog
) -> DataFrame:
    """Read the mirrored catalogs as one table and strip whitespace from the column names."""
    objects = read_table(spark, data_dir, "stored_objects")
    return frames.strip_column_names(
        code_lists.read_table_with_headers(objects, ending)
    )


def parse_json(
    spark: SparkSession,
    data_dir: str,
    field: str = RECORDS_FIELD,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Return whether each response body is a JSON object, and the length of its `field` array.

    If a record `schema` is given, the parsed array is included as the `parsed` column.
    """
    responses = read_table(spark, data_dir, "api_responses")
    body = col("body")
    return responses.withColumn("envelope", parse_envelope(body, field)).select(
        "response_id",
        isnotnull("envelope").alias("is_object"),
        array_size(col("envelope")[field]).cast("bigint").alias("records"),
        *([parse_typed_records(body, field, schema).alias("parsed")] if schema else []),
    )


def read_json_records(
    spark: SparkSession,
    data_dir: str,
    field: str = RECORDS_FIELD,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Explode each snapshot's `field` array into records with their positions.

    Records have the fields in `schema`, or `year` and `population` if no schema is given.
    """
    snapshots = _read_snapshots(spark, data_dir)
    body = col("body")
    if not schema:
        return snapshots.select("endpoint", inline(parse_records(body, field)))
    records = snapshots.select(
        "endpoint", posexplode(parse_typed_records(body, field, schema))
    )
    return records.select("endpoint", col("pos").cast("bigint"), "col.*")


def filter_year_range(
    spark: SparkSession,
    data_dir: str,
    first: int = REPORT_YEARS[0],
    last: int | None = None,
) -> DataFrame:
    """Filter the snapshot records to a range of years."""
    return frames.filter_year_range(read_json_records(spark, data_dir), first, last)


def slice_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six records per snapshot that the population report selects by position."""
    return population.slice_by_position(read_json_records(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select snapshot record columns and rename them to their report display names."""
    column_mapping = {"endpoint": "area", "year": "year", "population": "residents"}
    return frames.select_columns(read_json_records(spark, data_dir), column_mapping)


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the populations selected for the report, across all endpoints."""
    return slice_by_position(spark, data_dir).agg(avg("population").alias("mean"))


def column_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the report's populations, across all endpoints."""
    return slice_by_position(spark, data_dir).agg(
        stddev_samp("population").alias("stddev")
    )


def trim_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all string columns in the observations, leaving other columns unchanged."""
    return frames.trim_all_strings(read_table(spark, data_dir, "observations"))


def exclude_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the annual rows from the mirrored current files, keeping rows with a null period."""
    return observations.exclude_period(read_observations(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop `footnote_codes` from the mirrored quarterly rows, as the reports do."""
    return frames.drop_columns(exclude_period(spark, data_dir), "footnote_codes")


def filter_series_period(
    spark: SparkSession,
    data_dir: str,
    series_id: str = HEADLINE_SERIES,
    period: str = FIRST_QUARTER,
) -> DataFrame:
    """Return the peak report's candidate rows for the given series and period."""
    df = read_table(spark, data_dir, "observations")
    return observations.filter_series_period(df, series_id, period)


def filter_equals(
    spark: SparkSession, data_dir: str, column: str = "year", value: object = 2020
) -> DataFrame:
    """Return the snapshot records where `column` equals `value`."""
    return read_json_records(spark, data_dir).filter(col(column) == value)


def filter_not_null(
    spark: SparkSession, data_dir: str, column: str = "footnote_codes"
) -> DataFrame:
    """Return the mirrored rows where `column` is not null."""
    return read_observations(spark, data_dir).filter(isnotnull(column))


def filter_compound(
    spark: SparkSession,
    data_dir: str,
    from_year: int = REPORT_YEARS[0],
    below_value: float = 3000.0,
    prefix: str = "P",
) -> DataFrame:
    """Filter the mirrored rows by year, value and series prefix, and include their source file."""
    df = read_observations(spark, data_dir)
    columns = ["file", *OBSERVATION_KEY, "value"]
    return observations.filter_and_select(df, from_year, below_value, prefix, columns)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average duplicate observations per quarter, producing the inputs to the yearly sums."""
    return observations.compute_observation_means(_read_quarterly_rows(spark, data_dir))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum duplicate observations per quarter, showing their contribution if not averaged."""
    total = FixedPointAmount.of(col("value")).total().to_double()
    return (
        _read_quarterly_rows(spark, data_dir)
        .groupBy(*OBSERVATION_KEY)
        .agg(total.alias("value"))
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the yearly sums by series, then year."""
    return yearly_sum(spark, data_dir).orderBy(*yearly.REPORT_ORDER)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum yearly sum for each series."""
    return ranking.group_max(yearly_sum(spark, data_dir), ["series_id"], "value")


def join_back_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best years by joining yearly sums to their maxima, to cross-check the ranking."""
    yearly_sums = materialize(yearly_sum(spark, data_dir))
    return ranking.join_group_max(
        yearly_sums, ranking.group_max(yearly_sums, ["series_id"], "value")
    )


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best years by ranking, including the number of periods in each sum."""
    return ranking.top_per_group(yearly_sum(spark, data_dir), ["series_id"], "value")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all quarterly rows by value in descending order."""
    return _read_quarterly_rows(spark, data_dir).orderBy(
        *ranking.build_descending_order("value", _TIEBREAK_COLUMNS)
    )


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` quarterly rows by value across all series."""
    return ranking.top_n(
        _read_quarterly_rows(spark, data_dir), "value", n, _TIEBREAK_COLUMNS
    )


def argmax_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrored quarterly row with the highest value, including its source file."""
    return ranking.top_n(
        drop_columns(spark, data_dir), "value", 1, [*_TIEBREAK_COLUMNS, "file"]
    )


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published national population to each yearly sum."""
    national_population = population.get_national_population(
        _read_snapshots(spark, data_dir)
    )
    return population.attach_population(
        yearly_sum(spark, data_dir), national_population
    )


def fill_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the national population to each yearly sum, using estimates for unpublished years."""
    national_population = population.get_national_population(
        _read_snapshots(spark, data_dir)
    )
    estimates = read_table(spark, data_dir, "population_estimates")
    return population.attach_population(
        yearly_sum(spark, data_dir), national_population, estimates
    )


def write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Publish the best-year report in `file_format`, then read it back and return it."""
    report = yearly.get_best_years(yearly_sum(spark, data_dir))
    name = f"best_year_{file_format}"
    return publish_sorted(report, yearly.REPORT_ORDER, output_dir, name, file_format)
