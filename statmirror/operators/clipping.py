"""Sigma clipping: iteratively drop values far from the mean until no outliers remain.

Rows are pre-aggregated into counts per series and value. Each iteration is then one aggregation
that tightens every series' bounds, so no series is ever collected into a single task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from statmirror.operators.joins import join_materialized
from statmirror.sources.workspace import materialize

# Keep values exactly on a bound, even if floating-point error puts them slightly outside it.
_TOLERANCE_FACTOR = 1 + 1e-12


def _compute_moments(counts_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Compute statistics of each series' in-bounds values, using offsets from its `centre`."""
    value, n = col("value"), col("n")
    offset = value - col("centre")
    mean_offset = F.sum(n * offset) / F.sum(n)
    sum_squares = greatest(
        F.sum(n * offset * offset) - F.sum(n) * mean_offset * mean_offset, lit(0.0)
    )
    return (
        join_materialized(counts_df, bounds_df, "series_id", "inner")
        .filter(value.between(col("low"), col("high")))
        .groupBy("series_id", "total", "centre", "rounds")
        .agg(
            F.sum(n).alias("kept"),
            (col("centre") + mean_offset).alias("mean"),
            sqrt(try_divide(sum_squares, F.sum(n) - 1)).alias("stddev"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )


def clip_outliers(df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Sigma-clip each series and return its `kept`, `dropped`, `rounds`, `mean` and `stddev`.

    A single-pass standard deviation is only accurate when centred near the mean. Otherwise the
    iteration recentres without dropping values. `rounds` counts only iterations that drop values.
    """
    if sigmas < 1:
        raise ValueError(
            "below one standard deviation a series could lose all its values"
        )
    low = col("low")
    high = col("high")
    mean = col("mean")
    is_accurate = F.abs(mean - col("centre")) <= zeroifnull("stddev")
    stddev = nanvl(zeroifnull("stddev"), lit(math.inf))
    max_deviation = when(is_accurate, stddev * sigmas * _TOLERANCE_FACTOR).otherwise(
        math.inf
    )
    has_outliers = (max_deviation < math.inf) & (
        (low < mean - max_deviation) | (high > mean + max_deviation)
    )
    has_converged = is_accurate & ~has_outliers
    counts_df = materialize(df.groupBy("series_id", "value").agg(count("*").alias("n")))
    initial_values = {"low": -math.inf, "high": math.inf, "rounds": 0}
    bounds_df = materialize(
        counts_df.groupBy("series_id")
        .agg(F.sum("n").alias("total"), avg("value").alias("centre"))
        .withColumns({name: lit(value) for name, value in initial_values.items()})
    )
    iteration_dfs = []
    series_count = bounds_df.count()
    while True:
        iteration_dfs.append(materialize(_compute_moments(counts_df, bounds_df)))
        bounds_df = iteration_dfs[-1].filter(~has_converged)
        if not (unconverged_count := bounds_df.count()):
            break
        if unconverged_count < series_count / 4:
            counts_df = materialize(
                join_materialized(counts_df, bounds_df, "series_id", "left_semi")
            )
            series_count = unconverged_count
        bounds_df = bounds_df.select(
            "series_id",
            "total",
            greatest(low, mean - max_deviation).alias("low"),
            least(high, mean + max_deviation).alias("high"),
            mean.alias("centre"),
            (col("rounds") + has_outliers.cast("int")).alias("rounds"),
        )
    dropped = (col("total") - col("kept")).alias("dropped")
    converged_df = reduce(DataFrame.unionByName, iteration_dfs).filter(has_converged)
    return converged_df.select(
        "series_id", "kept", dropped, col("rounds").cast("long"), mean, "stddev"
    )
