"""Data quality checks and profiling for report inputs."""

from __future__ import annotations

from functools import reduce
from operator import add, sub

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    rand,
    when,
    xxhash64,
    zeroifnull,
)

from statmirror.defaults import ANNUAL_PERIOD, PERIODS, QUARTERS
from statmirror.functions.numbers import FixedPointMean, exact_mean
from statmirror.functions.text import strip_code
from statmirror.operators.frames import all_not_null
from statmirror.operators.observations import OBSERVATION_KEY, clean_rows
from statmirror.sources.data_files import ROWS, ParsedLines
from statmirror.sources.sieve import prefilter_duplicates

# Rank error of at most 0.1%, and a standard error of 0.8% in 8 KiB per distinct count.
QUANTILE_ACCURACY = 1_000
SKETCH_BITS = 14


def count_lines(parsed: ParsedLines) -> DataFrame:
    """Count the rows, malformed lines, and missing or unparseable fields in each data file."""
    is_row = col("part") == ROWS
    bad_value = col("bad_value")
    checks = {
        "data_rows": is_row,
        "over_long": ~is_row,
        "short_rows": is_row & col("short"),
        "missing_values": is_row & isnull("value") & ~bad_value,
        "bad_values": is_row & bad_value,
        "bad_years": is_row & col("bad_year"),
        "bad_keys": is_row & ~all_not_null(*OBSERVATION_KEY),
    }
    return parsed.lines.groupBy("file").agg(
        *(count_if(check).alias(name) for name, check in checks.items())
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Find duplicate observation keys, with their row count, release count and value range.

    Unique keys are filtered out during the scan. The rest are pre-aggregated per release, so hot
    keys are combined map-side. Each release is then counted on its first value only, because a
    second distinct count would make Spark shuffle three copies of every row.
    """
    cleaned = clean_rows(observations.filter(all_not_null(*OBSERVATION_KEY)))
    candidates = prefilter_duplicates(
        cleaned.select(*OBSERVATION_KEY, "released_at", "value"), OBSERVATION_KEY
    )
    # Adding zero normalizes -0.0 to 0.0.
    releases = candidates.groupBy(*OBSERVATION_KEY, "released_at").agg(
        count("*").alias("count"), collect_set(col("value") + 0.0).alias("values")
    )
    exploded = releases.select("*", posexplode_outer("values").alias("place", "value"))
    is_first = zeroifnull("place") == 0
    key_stats = exploded.groupBy(*OBSERVATION_KEY).agg(
        F.sum(when(is_first, col("count"))).alias("n"),
        count(when(is_first, col("released_at"))).alias("releases"),
        count_distinct("value").alias("distinct_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return key_stats.filter(col("n") > 1)


def compare_annual_to_quarters(df: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Compare each annual row with the mean of its year's four quarters."""
    values = {period: when(col("period") == period, col("value")) for period in PERIODS}
    means = df.groupBy("series_id", "year").agg(
        *(array(*exact_mean(value)).alias(period) for period, value in values.items())
    )
    annual, *quarters = (
        FixedPointMean(*(col(period)[i] for i in range(len(FixedPointMean._fields))))
        for period in (ANNUAL_PERIOD, *QUARTERS)
    )
    quarter_mean = FixedPointMean(
        *(reduce(add, terms) / len(quarters) for terms in zip(*quarters))
    )
    difference = FixedPointMean(*map(sub, annual, quarter_mean)).to_double()
    # Compare at six decimal places: anything below tolerance + 0.5e-6 rounds to within tolerance.
    within_tolerance = F.abs(difference) < (round(tolerance * 1e6) + 0.5) / 1e6
    return means.filter(annual.units.isNotNull()).select(
        "series_id",
        "year",
        annual.to_double().alias("annual"),
        reduce(add, (q.units.isNotNull().cast("bigint") for q in quarters)).alias(
            "quarters"
        ),
        quarter_mean.to_double().alias("quarter_mean"),
        within_tolerance.alias("agrees"),
    )


def find_missing_quarters(df: DataFrame) -> DataFrame:
    """Return one row per gap of missing quarters between two observed quarters of a series."""
    quarters_per_year = len(QUARTERS)
    quarter_names = lit(list(QUARTERS))
    observed_indexes = [
        F.max(when(col("period") == name, i)) for i, name in enumerate(QUARTERS)
    ]
    observed = (
        df.groupBy("series_id", "year")
        .agg(array(*observed_indexes).alias("seen"))
        .repartition("series_id")
        .select("series_id", "year", explode("seen").alias("quarter"))
        .filter(isnotnull("quarter"))
    )
    series_window = Window.partitionBy("series_id").orderBy("year", "quarter")
    lagged = observed.withColumns(
        {f"last_{name}": lag(name).over(series_window) for name in ("year", "quarter")}
    )

    def shift_quarter(
        year_col: str, quarter_col: str, offset: int, prefix: str
    ) -> list[Column]:
        shifted_index = col(quarter_col) + offset
        return [
            (col(year_col) + floor(shifted_index / quarters_per_year)).alias(
                f"{prefix}_year"
            ),
            get(quarter_names, pmod(shifted_index, quarters_per_year)).alias(
                f"{prefix}_period"
            ),
        ]

    years_apart = col("year") - col("last_year")
    gap_length = (
        years_apart * quarters_per_year + col("quarter") - col("last_quarter") - 1
    )
    return lagged.filter(gap_length > 0).select(
        "series_id",
        *shift_quarter("last_year", "last_quarter", 1, "from"),
        *shift_quarter("year", "quarter", -1, "to"),
        gap_length.alias("quarters"),
    )


def estimate_value_quantiles(df: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate 5%, 50% and 95% quantiles for each year."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return df.groupBy("year").agg(
        count("*").alias("n"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def estimate_series_counts(df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct series per year and period, per year, and overall.

    HyperLogLog sketches are built at the finest grain and merged for the coarser levels. A rollup
    would instead add every row to three sketches.
    """
    period_sketches = df.groupBy("year", "period").agg(
        count("*").alias("n"),
        hll_sketch_agg(xxhash64("series_id"), SKETCH_BITS).alias("sketch"),
    )
    # Union the sketch with itself to make its estimate independent of input row order.
    merged = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    levels = [
        period_sketches.groupBy(*keys).agg(
            zeroifnull(F.sum("n")).alias("n"),
            hll_sketch_estimate(merged).alias("series_count"),
        )
        for keys in (["year", "period"], ["year"], [])
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)


def sample_audit_rows(observations: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows per stratum, stratified by year and `removed` (annual rows).

    Rows with the lowest random sort keys are selected. Each task shuffles only its own lowest.
    """
    removed = (
        strip_code(col("period"), PERIODS).eqNullSafe(ANNUAL_PERIOD).alias("removed")
    )
    df = observations.select(*OBSERVATION_KEY, "value", "footnote_codes", removed)
    row_number = F.row_number().over(
        Window.partitionBy("year", "removed").orderBy("ticket")
    )
    ranked = df.withColumn("ticket", rand(seed)).withColumn("place", row_number)
    return ranked.filter(col("place") <= size).select(*df.columns)
