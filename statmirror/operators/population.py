"""Population record parsing, statistics and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    exists,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from statmirror.defaults import NATIONAL_ENDPOINT, REPORT_POSITIONS, REPORT_YEARS
from statmirror.functions.envelope import (
    extract_envelope_records,
    parse_envelope,
    parse_yearly_population,
    parse_records,
)
from statmirror.operators.ranking import first_per_group, add_row_numbers
from statmirror.operators.timeline import Timeline
from statmirror.sources.publisher import status_is_ok

RESPONSE_ORDER = ("fetched_at", "response_id")


def is_successful_response() -> Column:
    """Check if a response may replace the snapshot: status 200 and a body, parseable or not."""
    return status_is_ok() & isnotnull("body")


def get_latest_snapshots(responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each endpoint."""
    newest_first = [desc(name) for name in RESPONSE_ORDER]
    return first_per_group(
        responses.filter(is_successful_response()), ["endpoint"], newest_first
    )


def explode_records(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each `body` into one row per record: `keep_cols`, `pos`, `year` and `population`."""
    return responses.select(*keep_cols, inline(parse_records(col("body"))))


def figures(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each `body` into one row per `year` that has a `population`, keeping the first."""
    return responses.select(*keep_cols, inline(parse_yearly_population(col("body"))))


def get_national_population(
    snapshots: DataFrame, endpoint: str = NATIONAL_ENDPOINT
) -> DataFrame:
    """Return `year` and `population` from the snapshot of the given endpoint."""
    return figures(snapshots.filter(col("endpoint") == endpoint))


def slice_by_position(
    df: DataFrame, positions: tuple[int, int] = REPORT_POSITIONS
) -> DataFrame:
    """Filter records to an inclusive range of positions."""
    return df.filter(col("pos").between(*positions))


def _population_agg_exprs(condition: Column) -> list[Column]:
    population = when(condition, col("population"))
    return [
        F.count(population).alias("n"),
        avg(population).alias("mean"),
        stddev_samp(population).alias("stddev"),
    ]


def _explode_records_outer(responses: DataFrame, *keep_cols: str) -> DataFrame:
    return responses.select(*keep_cols, inline_outer(parse_records(col("body"))))


def compute_stats_by_position(
    responses: DataFrame, *keys: str, positions: tuple[int, int] = REPORT_POSITIONS
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of `population` within `positions`."""
    in_positions = col("pos").between(*positions)
    return (
        _explode_records_outer(responses, *keys)
        .groupBy(*keys)
        .agg(*_population_agg_exprs(in_positions))
    )


def compute_stats_by_year(
    responses: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    positions: tuple[int, int] = REPORT_POSITIONS,
) -> DataFrame:
    """Compute statistics for a year range and check if `positions` selects the same records."""
    year = col("year")
    population = col("population")
    in_years = coalesce(year.between(*years), lit(False))
    is_mismatch = population.isNotNull() & (in_years != col("pos").between(*positions))
    return (
        _explode_records_outer(responses, "endpoint")
        .groupBy("endpoint")
        .agg(
            avg(when(year >= years[0], population)).alias(f"mean_since_{years[0]}"),
            *_population_agg_exprs(in_years),
            (count_if(is_mismatch) == 0).alias("same_as_positions"),
        )
    )


def attach_population(
    df: DataFrame, published: DataFrame, estimates: DataFrame | None = None
) -> DataFrame:
    """Left join `population` on year, preserving the row count.

    If `estimates` is given, years with no published value fall back to it and set `is_estimate`.
    Both lookup tables have one row per year for one endpoint, so they are safe to broadcast.
    """
    if estimates is None:
        return df.join(broadcast(published), "year", "left").select(
            *df.columns, "population"
        )
    return df.join(
        broadcast(published.join(estimates, "year", "full")), "year", "left"
    ).select(
        *df.columns,
        coalesce("population", "estimate").alias("population"),
        (isnull("population") & isnotnull("estimate")).alias("is_estimate"),
    )


def compute_correlation(yearly_sums: DataFrame, published: DataFrame) -> DataFrame:
    """Compute each series' Pearson `correlation` with population and count overlapping `years`."""
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("population") < F.max("population")
    )
    stddev_product = stddev_pop("value") * stddev_pop("population")
    pearson = when(
        both_vary, try_divide(covar_pop("value", "population"), stddev_product)
    )
    joined = yearly_sums.join(broadcast(published), "year")
    return joined.groupBy("series_id").agg(
        F.count("*").alias("years"), pearson.alias("correlation")
    )


def get_population_as_of(timestamps: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each distinct timestamp to the latest successful response of one endpoint.

    `timestamps` must have a single column. Adds `response_id` and `figures`, a map from year to
    population. Timestamps and responses are unioned into one timeline and the latest response is
    forward-filled, which avoids a range join against all earlier responses.
    """
    (time_col,) = timestamps.columns
    successful = responses.filter(is_successful_response())
    calls = successful.groupBy(col("fetched_at").alias(time_col)).agg(
        F.max("response_id").alias("id")
    )
    events = calls.withColumn("asked", lit(False)).unionByName(
        timestamps.distinct().withColumn("asked", lit(True)), allowMissingColumns=True
    )
    call = when(~col("asked"), struct(time_col, "id"))
    filled = Timeline.by_time([], time_col, "asked").with_running_max(
        events, "call", call
    )
    matched = filled.filter("asked").select(
        time_col, col("call.id").alias("response_id")
    )
    by_year = map_from_entries(parse_yearly_population(col("body")))
    return matched.join(
        successful.select("response_id", by_year.alias("figures")), "response_id"
    )


def find_revisions(responses: DataFrame) -> DataFrame:
    """Find population values that differ from the previous value for the same endpoint and year."""
    successful = responses.filter(is_successful_response()).select(
        "endpoint", *RESPONSE_ORDER, "body"
    )
    numbered = add_row_numbers(
        successful, [*map(col, ("endpoint", *RESPONSE_ORDER))], "place"
    )
    yearly_population = figures(numbered, "endpoint", "response_id", "place")
    lagged = Timeline.by_position(["endpoint", "year"], "place").with_previous(
        yearly_population, "previous", struct("response_id", "population")
    )
    return lagged.filter(col("previous.population") != col("population")).select(
        "response_id",
        "year",
        "endpoint",
        col("previous.response_id").alias("previous_id"),
        col("previous.population").alias("old_population"),
        col("population").alias("new_population"),
    )


def validate_responses(
    responses: DataFrame,
    years: tuple[int, int] = REPORT_YEARS,
    positions: tuple[int, int] = REPORT_POSITIONS,
) -> DataFrame:
    """Check that each response's records are laid out as position-based reports expect."""
    envelope = col("envelope")
    records = col("found")
    parsed = responses.withColumn(
        "envelope", when(status_is_ok(), parse_envelope(col("body")))
    ).withColumn("found", extract_envelope_records(envelope))
    count = zeroifnull(array_size(records))
    actual_years = records["year"]
    descending_years = transform(
        records, lambda _, i: try_subtract(records[0]["year"], i)
    )
    expected_years = lit(list(range(years[1], years[0] - 1, -1))).cast("array<bigint>")
    years_at_positions = F.slice(
        actual_years, positions[0] + 1, positions[1] - positions[0] + 1
    )
    has_null_field = exists(
        records, lambda r: r["year"].isNull() | r["population"].isNull()
    )
    verdict = (
        when(~status_is_ok(), "failed")
        .when(envelope.isNull(), "unreadable")
        .when(count == 0, "no_records")
        .when(has_null_field, "incomplete")
        .when(size(array_distinct(actual_years)) < count, "repeated_year")
        .when(actual_years != descending_years, "out_of_sequence")
        .when(years_at_positions != expected_years, "shifted")
        .otherwise("ok")
    )
    return parsed.select(
        "response_id",
        "endpoint",
        verdict.alias("verdict"),
        count.cast("bigint").alias("records"),
    )


def get_latest_census_counts(census: DataFrame) -> DataFrame:
    """Return the latest census count per `endpoint` and `year`, or null if it was withheld.

    Ties on publication time go to the row that arrived last.
    """
    valid = census.filter(isnotnull("endpoint") & isnotnull("year"))
    newest_first = [desc("published_at"), desc("count_id")]
    latest = first_per_group(valid, ["endpoint", "year"], newest_first)
    return latest.select("endpoint", "year", "population")


def compare_with_census(
    published: DataFrame, census: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare each endpoint's yearly population against census counts with the same schema.

    The `verdict` is `equal`, `close` (within a relative `tolerance` of the census count),
    `differs`, `not_in_census` or `not_in_api`.
    """
    joined = published.withColumnRenamed("population", "api_population").join(
        census.withColumnRenamed("population", "census_population"),
        ["endpoint", "year"],
        "full",
    )
    api_value = col("api_population")
    census_value = col("census_population")
    deviation = try_divide(api_value.cast("double") - census_value, census_value)
    verdict = (
        when(census_value.isNull(), "not_in_census")
        .when(api_value.isNull(), "not_in_api")
        .when(api_value == census_value, "equal")
        .when(F.abs(deviation) <= tolerance, "close")
        .otherwise("differs")
    )
    return joined.withColumns({"deviation": deviation, "verdict": verdict})
