"""Population API reports, and time series reports enriched with population data.

An endpoint's snapshot is its latest response with status 200 and a non-null body. Its population
for a year is the first population value for that year in the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_element_at

from statmirror.defaults import FIRST_QUARTER, HEADLINE_SERIES, NATIONAL_ENDPOINT
from statmirror.operators import observations, population, yearly
from statmirror.operators.frames import all_not_null, trim_all_strings
from statmirror.operators.joins import materialize_and_join
from statmirror.operators.observations import OBSERVATION_KEY
from statmirror.plans.series import yearly_sum
from statmirror.sources.reports import publish
from statmirror.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.get_latest_snapshots(read_table(spark, data_dir, "api_responses"))


def _with_national_population(
    df: DataFrame, data_dir: str, estimates: DataFrame | None = None
) -> DataFrame:
    spark = df.sparkSession
    if estimates is None:
        estimates = read_table(spark, data_dir, "population_estimates")
    national_population = population.get_national_population(
        _read_snapshots(spark, data_dir)
    )
    return population.attach_population(df, national_population, estimates)


def population_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each snapshot's mean and sample standard deviation for positions 2 to 7."""
    report = population.compute_stats_by_position(
        _read_snapshots(spark, data_dir), "endpoint"
    )
    return publish(report, output_dir, "population_stats")


def population_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for 2013 to 2018 and flag whether those records match positions 2 to 7."""
    return population.compute_stats_by_year(_read_snapshots(spark, data_dir))


def validate_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each response is valid for a report that selects records by position."""
    return population.validate_responses(read_table(spark, data_dir, "api_responses"))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values revised between API calls, which overwriting the snapshot would hide."""
    return population.find_revisions(read_table(spark, data_dir, "api_responses"))


def census_cross_check(
    spark: SparkSession,
    data_dir: str,
    census: DataFrame | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare each snapshot's population values with the latest published census counts.

    `census` has the schema of `census_counts` and defaults to that table in `data_dir`.
    """
    if census is None:
        census = read_table(spark, data_dir, "census_counts")
    api_population = population.figures(_read_snapshots(spark, data_dir), "endpoint")
    return population.compare_with_census(
        api_population, population.get_latest_census_counts(census), tolerance
    )


def series_population_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series_id: str = HEADLINE_SERIES,
    period: str = FIRST_QUARTER,
    estimates: DataFrame | None = None,
) -> DataFrame:
    """Publish a series' peak with that year's national population, falling back to an estimate.

    `estimates` has one `estimate` per `year` and defaults to `population_estimates` in `data_dir`.
    """
    peak = observations.get_peak_row(
        read_table(spark, data_dir, "observations"), series_id, period
    )
    report = _with_national_population(peak, data_dir, estimates)
    return publish(report, output_dir, "series_population_report")


def first_quarter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published or estimated national population to each first-quarter row."""
    df = read_table(spark, data_dir, "observations")
    first_quarter_df = observations.filter_codes(df, period=FIRST_QUARTER)
    return _with_national_population(
        first_quarter_df.select(*OBSERVATION_KEY, "value"), data_dir
    )


def best_year_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published or estimated national population to each series' best year."""
    return _with_national_population(
        yearly.get_best_years(yearly_sum(spark, data_dir)), data_dir
    )


def all_series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak of each series and period with that year's national population."""
    quarterly_df = observations.get_quarterly_rows(
        read_table(spark, data_dir, "observations")
    )
    return _with_national_population(observations.get_peaks(quarterly_df), data_dir)


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' yearly sums with the published national population."""
    national_population = population.get_national_population(
        _read_snapshots(spark, data_dir)
    )
    return population.compute_correlation(
        yearly_sum(spark, data_dir), national_population
    )


def population_as_released(
    spark: SparkSession, data_dir: str, endpoint: str = NATIONAL_ENDPOINT
) -> DataFrame:
    """Join each release of a series and year to the population known as of its release time."""
    df = read_table(spark, data_dir, "observations")
    responses = read_table(spark, data_dir, "api_responses").filter(
        col("endpoint") == endpoint
    )
    population_as_of = population.get_population_as_of(
        df.select("released_at"), responses
    )
    release_keys = df.filter(all_not_null("series_id", "year")).select(
        "series_id", "year", "released_at"
    )
    releases = trim_all_strings(release_keys).distinct()
    return materialize_and_join(releases, population_as_of, "released_at").select(
        *releases.columns,
        "response_id",
        try_element_at("figures", "year").alias("population"),
    )
