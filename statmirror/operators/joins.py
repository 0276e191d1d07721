"""Joins that handle skewed join keys.

Adaptive query execution splits a skewed partition across tasks, but only if both sides of the join
are plain shuffles and nothing downstream relies on the join's partitioning. These joins ensure both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.sources.workspace import materialize


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table with one row per join key.

    The planner knows a materialized table's size. Up to `spark.sql.autoBroadcastJoinThreshold`, it
    is broadcast and `df` is not shuffled; above that, skewed partitions are split.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    joined_df = df.join(lookup_df, join_keys, how)
    # Project the join keys as new columns. A downstream aggregation on them then does its own partial
    # aggregation and shuffle, instead of requiring each key to stay in a single join task.
    return joined_df.select(
        with_pushdown_barrier(*map(col, join_keys)),
        *joined_df.columns[len(join_keys) :],
    )


def materialize_and_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize `lookup_df` so the planner knows its size, then call `join_materialized`."""
    return join_materialized(df, materialize(lookup_df), on, how)
