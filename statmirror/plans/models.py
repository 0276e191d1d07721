"""Jobs that forecast unpublished years and cluster similar series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statmirror.operators import clustering, forecasting, population
from statmirror.operators.frames import filter_year_range
from statmirror.operators.observations import get_quarterly_rows, get_valid_rows
from statmirror.operators.yearly import compute_yearly_sums
from statmirror.sources.reports import publish
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize, get_run_folder


def _read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = population.get_latest_snapshots(
        read_table(spark, data_dir, "api_responses")
    )
    return population.figures(snapshots, "endpoint")


def population_trend(
    spark: SparkSession,
    data_dir: str,
    through: int = 2020,
    years: Sequence[int] = (2021, 2022),
) -> DataFrame:
    """Fit a linear trend to each endpoint's population and extrapolate it to `years`."""
    return forecasting.fit_linear_trend(
        _read_population(spark, data_dir), through, years
    )


def population_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: int = 2020,
    horizon: int = 2,
) -> DataFrame:
    """Forecast each endpoint's population after `through` and backtest on holdout years.

    Publishes `population_estimates` and `population_forecast_error`. The latter compares the
    holdout error with a naive baseline that repeats the last observed value.
    """
    output_dir = get_run_folder(spark, output_dir)
    actuals = materialize(_read_population(spark, data_dir))
    cutoffs = (through - horizon, through)
    forecasts = materialize(forecasting.forecast_population(actuals, cutoffs, horizon))
    is_final = col("trained_through") == through
    errors = forecasting.evaluate_population_forecasts(
        forecasts.filter(~is_final), actuals
    )
    publish(errors, output_dir, "population_forecast_error")
    estimates = forecasts.filter(is_final).select("endpoint", "year", "estimate")
    publish(estimates, output_dir, "population_estimates")
    return forecasts.drop("baseline")


def series_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2022
) -> DataFrame:
    """Forecast the four quarters of `year` for each series from its earlier years.

    Publishes `series_forecast_error`, which compares the error on the year's observed quarters
    with a seasonal naive baseline that repeats the previous year.
    """
    output_dir = get_run_folder(spark, output_dir)
    valid_df = get_valid_rows(read_table(spark, data_dir, "observations"))
    forecasts = publish(
        forecasting.forecast_quarters(valid_df, year), output_dir, "series_forecast"
    )
    publish(
        forecasting.evaluate_quarterly_forecasts(forecasts),
        output_dir,
        "series_forecast_error",
    )
    return forecasts.select("series_id", "period", "forecast")


def series_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = range(2013, 2023),
    clusters: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster series with similar yearly profiles and publish `cluster_profiles`."""
    quarterly_df = get_quarterly_rows(read_table(spark, data_dir, "observations"))
    yearly_sums = compute_yearly_sums(
        filter_year_range(quarterly_df, min(years), max(years))
    )
    assignments = clustering.assign_clusters(
        clustering.build_profiles(yearly_sums, years), clusters, seed
    )
    publish(
        clustering.compute_mean_profiles(assignments, years),
        output_dir,
        "cluster_profiles",
    )
    return assignments.select("series_id", "cluster")
