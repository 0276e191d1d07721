"""Forecast values for unpublished years and evaluate forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    percentile,
    percentile_approx,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from statmirror.defaults import QUARTERS

# Half-lives, in years, of the exponentially decaying weights. Every past observation contributes.
GROWTH_HALF_LIFE = 3.0
DRIFT_HALF_LIFE = 6.0
SEASON_HALF_LIFE = 6.0
LEVEL_HALF_LIFE = 0.4

# Minimum history: observations per endpoint, and most recent years with all quarters per series.
MIN_OBSERVATIONS = 3
COMPLETE_YEARS = 3

_FULL_WEIGHT = 2.0**30

# Cap growth so that forecasts stay finite even for extreme inputs.
_MAX_LOG_GROWTH = 50.0


def _decay_weighted_median(value: Column, age: Column, half_life: float) -> Column:
    """Aggregate to an outlier-robust median whose weights decay exponentially with age."""
    weight = greatest(ceil(_FULL_WEIGHT * F.pow(0.5, age / half_life)), lit(1))
    return percentile(value, 0.5, weight)


def fit_linear_trend(
    population_df: DataFrame, cutoff_year: int, years: Sequence[int]
) -> DataFrame:
    """Fit a least-squares trend per endpoint through `cutoff_year` and evaluate it at `years`."""
    slope = regr_slope("population", "year")
    estimates = (
        (avg("population") + slope * (year - avg("year"))).alias(f"estimate_{year}")
        for year in years
    )
    training_df = population_df.filter(col("year") <= cutoff_year)
    fitted_df = training_df.groupBy("endpoint").agg(
        count("*").alias("years"), *estimates
    )
    return fitted_df.filter(col("years") >= 2)


def forecast_population(
    population_df: DataFrame, cutoffs: Sequence[int], horizon: int
) -> DataFrame:
    """Extrapolate each endpoint's latest population at its recent growth rate.

    For each cutoff (`trained_through`), return an `estimate` and a zero-growth `baseline` for each
    of the next `horizon` years, using no data after the cutoff. An endpoint needs at least
    `MIN_OBSERVATIONS` observations up to the earliest cutoff.
    """
    year = col("year")
    population = col("population")
    training_df = population_df.withColumn(
        "trained_through", explode(lit(list(cutoffs)).cast("array<bigint>"))
    ).filter(year <= col("trained_through"))
    latest_first_window = Window.partitionBy("endpoint", "trained_through").orderBy(
        year.desc()
    )
    rate = try_divide(
        log(population) - log(lead(population).over(latest_first_window)),
        year.cast("double") - lead(year).over(latest_first_window),
    )
    age = first(year).over(latest_first_window).cast("double") - year
    median_rate = _decay_weighted_median(col("rate"), col("age"), GROWTH_HALF_LIFE)
    models_df = (
        training_df.withColumns({"rate": rate, "age": age})
        .groupBy("endpoint", "trained_through")
        .agg(
            count_if(year <= min(cutoffs)).alias("figures"),
            F.max(year).cast("double").alias("last_year"),
            max_by(population, year).cast("double").alias("baseline"),
            zeroifnull(median_rate).alias("rate"),
        )
        .filter(col("figures") >= MIN_OBSERVATIONS)
    )
    cutoff = col("trained_through")
    growth_factor = exp(
        least(col("rate") * (year - col("last_year")), lit(_MAX_LOG_GROWTH))
    )
    return models_df.withColumn(
        "year", explode(sequence(cutoff + 1, cutoff + horizon))
    ).select(
        "endpoint",
        "year",
        "trained_through",
        (greatest("baseline", lit(0.0)) * growth_factor).alias("estimate"),
        "baseline",
    )


def evaluate_population_forecasts(
    forecasts_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Return one row with the mean relative forecast and baseline errors for years with actuals."""
    actual = col("population")
    joined_df = forecasts_df.join(
        population_df.filter(actual > 0), ["endpoint", "year"]
    )
    errors_df = joined_df.agg(
        count("*").alias("figures"),
        avg(F.abs(col("estimate") - actual) / actual).alias("error"),
        avg(F.abs(col("baseline") - actual) / actual).alias("baseline_error"),
    )
    return errors_df.withColumn("ratio", try_divide("error", "baseline_error"))


def forecast_quarters(df: DataFrame, year: int) -> DataFrame:
    """Forecast the quarters of `year` for each series from its valid rows in earlier years.

    Level, drift and seasonality are all medians, so a tenfold data error does not reach `forecast`.
    The output includes a seasonal naive `baseline` (the prior year's value) and `actual`, if known.
    Data is repartitioned by series only after being aggregated to one row per quarter.
    """
    num_quarters = len(QUARTERS)
    value = col("value")
    age = col("age")
    quarter_idx = array_position(lit(list(QUARTERS)), col("period")) - 1
    series_window = Window.partitionBy("series_id")
    year_window = Window.partitionBy("series_id", "year")
    quarter_window = Window.partitionBy("series_id", "period")
    ordered_window = quarter_window.orderBy("year")
    past_value = when(col("year") < year, value)
    yearly_change = try_divide(
        past_value - lag(value).over(ordered_window),
        lag(age).over(ordered_window) - age,
    )
    drift = _decay_weighted_median(col("step"), age, DRIFT_HALF_LIFE).over(
        series_window
    )
    recent_count = count_if(col("year").between(year - COMPLETE_YEARS, year - 1)).over(
        series_window
    )
    detrended = past_value + col("drift") * age
    seasonal_offset = when(
        count(value).over(year_window) == num_quarters,
        detrended - avg(detrended).over(year_window),
    )
    seasonality = _decay_weighted_median(col("swing"), age, SEASON_HALF_LIFE).over(
        quarter_window
    )
    level = _decay_weighted_median(
        detrended - col("season"), age, LEVEL_HALF_LIFE
    ).over(series_window)
    return (
        df.filter((col("year") <= year) & col("period").isin(*QUARTERS))
        .groupBy("series_id", "year", "period")
        .agg(avg(value).alias("value"))
        .repartition("series_id")
        .withColumn("age", float(year) - col("year") - quarter_idx / num_quarters)
        .withColumns(
            {"step": yearly_change, "actual": lead(value).over(ordered_window)}
        )
        .withColumns({"drift": drift, "recent": recent_count})
        .filter(col("recent") == COMPLETE_YEARS * num_quarters)
        .withColumn("swing", seasonal_offset)
        .withColumn("season", seasonality)
        .withColumn("forecast", level + col("drift") * (1 - age) + col("season"))
        .filter(col("year") == year - 1)
        .select("series_id", "period", "forecast", value.alias("baseline"), "actual")
    )


def evaluate_quarterly_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return one row of medians across series: absolute forecast error, baseline error and ratio.

    Series with zero baseline error are excluded because their ratio is undefined.
    """
    series_errors_df = forecasts_df.groupBy("series_id").agg(
        F.sum(F.abs(col("forecast") - col("actual"))).alias("error"),
        F.sum(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )
    return series_errors_df.filter(col("baseline_error") >= 1e-6).agg(
        count("*").alias("series"),
        percentile_approx("error", 0.5).alias("error"),
        percentile_approx("baseline_error", 0.5).alias("baseline_error"),
        percentile_approx(col("error") / col("baseline_error"), 0.5).alias("ratio"),
    )
